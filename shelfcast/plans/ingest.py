"""Workbook ingestion from the drop folders, and a minimal job that builds and writes the ledger."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfcast.common.storage import materialize, overwrite_table
from shelfcast.functions.headers import STOCKS, SUPPLIES
from shelfcast.operators.ledger import build_ledger_from_rows
from shelfcast.sources import workbooks
from shelfcast.sources.csv_files import write_csv
from shelfcast.sources.drop_folders import read_drop_folders

logger = logging.getLogger(__name__)

SKIPPED_FILES = "skipped_files"
LEDGER = "ledger"


def load_workbooks(
    spark: SparkSession, folders: Mapping[str, str], output_dir: str
) -> DataFrame:
    """Read the drop folders and ingest their files with `load_files`."""
    return load_files(read_drop_folders(spark, folders), output_dir)


def load_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Parse the files, report skipped ones, and return the `workbooks.ingest_workbooks` table."""
    ingested = materialize(workbooks.ingest_workbooks(files), "intake")
    report_skipped_files(ingested, output_dir)
    return ingested


def report_skipped_files(ingested: DataFrame, output_dir: str) -> None:
    """Overwrite the ``skipped_files`` CSV with each skipped file and the reason."""
    report_path = f"{output_dir}/{SKIPPED_FILES}"
    if not write_csv(workbooks.skipped_files(ingested), report_path).isEmpty():
        logger.warning("some files were skipped; see %s", report_path)


def run_ledger_job(
    spark: SparkSession, stocks_dir: str, supplies_dir: str, output_dir: str
) -> DataFrame:
    """Overwrite and return the ``ledger`` Parquet table in ``output_dir``. No model is trained."""
    ingested = load_workbooks(
        spark, {STOCKS: stocks_dir, SUPPLIES: supplies_dir}, output_dir
    )
    ledger = build_ledger_from_rows(
        workbooks.stock_rows(ingested), workbooks.supply_rows(ingested)
    )
    return overwrite_table(ledger, f"{output_dir}/{LEDGER}")
