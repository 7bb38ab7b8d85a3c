"""Jobs that write data quality reports and distinct-count sketches for the incoming sheets."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.common.storage import overwrite_table
from shelfcast.operators import intake, sketches

logger = logging.getLogger(__name__)


def check_headers(sheets: DataFrame, output_dir: str) -> DataFrame:
    """Return each sheet's header validation result and overwrite the ``skipped_sheets`` table."""
    results = intake.validate_headers(sheets)
    report_path = f"{output_dir}/skipped_sheets"
    if not overwrite_table(results.filter(~F.col("accepted")), report_path).isEmpty():
        logger.warning("some sheets lack required columns; see %s", report_path)
    return results


def quarantine_lines(
    stock_rows: DataFrame, supply_rows: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite the ``quarantine`` table with rejected lines and their reasons, and return it."""
    rejected = intake.find_rejected_lines(
        intake.union_sheet_lines(stock_rows, supply_rows)
    )
    return overwrite_table(rejected, f"{output_dir}/quarantine")


def summarise_assortment(stock_lines: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``daily_sketches`` and estimate weekly distinct SKUs and product names from it."""
    daily_sketches = overwrite_table(
        sketches.build_daily_sketches(stock_lines), f"{output_dir}/daily_sketches"
    )
    return sketches.estimate_weekly_sku_counts(daily_sketches)
