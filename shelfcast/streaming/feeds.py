"""Single-feed live tables, built on the same operators as the batch jobs.

No watermarks are set: files arrive days late and corrections later still, and none may be
dropped. Aggregates are small enough to stay in Spark's state store indefinitely. Row-level state
goes in a stored table instead, from which each micro-batch reads only the dates it affects. This
also allows heavily duplicated rows to be deduplicated before the shuffle, whereas a streaming
``dropDuplicates`` would send them all to one task.
"""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfcast.common.storage import Scratch, cached
from shelfcast.operators import cleaning, intake, tills
from shelfcast.plans.incremental import IncrementalSnapshots, kept_lines
from shelfcast.plans.merge_scope import MergeScope
from shelfcast.session import SMALL_FILE_DEFAULTS
from shelfcast.settings import HORIZON_DAYS
from shelfcast.sources import workbooks
from shelfcast.sources.drop_folders import (
    FILE_KEY,
    read_hidden_and_empty_files,
    stream_drop_folders,
)
from shelfcast.sources.versioned import VersionedTable
from shelfcast.streaming.live_table import LiveTable, merged, upserted, with_heartbeat


def live_workbook_intake(
    spark: SparkSession, folders: Mapping[str, str], path: str
) -> LiveTable:
    """Maintain the `workbooks.ingest_workbooks` table: each new file's rows or its skip reason.

    Every trigger also scans for empty and hidden files, which Spark's file stream source ignores.
    """
    files = stream_drop_folders(spark, folders)
    table = VersionedTable(
        spark, f"{path}/table", workbooks.ingest_workbooks(files).schema
    )

    def ingest_new_files(batch_df: DataFrame) -> None:
        ingested_keys = table.read().select(*FILE_KEY).distinct()
        with Scratch(spark) as scratch:
            ignored_files = read_hidden_and_empty_files(folders, ingested_keys, scratch)
            with cached(
                batch_df.join(ingested_keys, FILE_KEY, "anti").unionByName(
                    ignored_files
                )
            ) as new_files:
                if new_files.count():
                    table.upsert(workbooks.ingest_workbooks(new_files))

    live_table = merged(with_heartbeat(files), ingest_new_files, [table], path)
    return replace(live_table, backlog_settings=SMALL_FILE_DEFAULTS)


def live_clean_stocks(stock_rows: DataFrame, path: str) -> LiveTable:
    """Maintain an append-only table of cleaned stock counts, deduplicated across micro-batches."""
    parsed_lines = cleaning.parse_stock_lines(stock_rows).select(
        *cleaning.CLEAN_STOCK_COLUMNS
    )
    table = VersionedTable(
        parsed_lines.sparkSession, f"{path}/table", parsed_lines.schema
    )

    def append_new_counts(batch_df: DataFrame) -> None:
        with cached(cleaning.clean_stocks(batch_df)) as batch_counts:
            existing_counts = MergeScope(batch_counts).own_days(table.read())
            table.upsert(
                batch_counts.join(existing_counts, batch_counts.columns, "anti")
            )

    return merged(parsed_lines, append_new_counts, [table], path)


def live_daily_supplies(supply_rows: DataFrame, path: str) -> LiveTable:
    """Maintain the total units delivered per SKU and day."""
    totals = cleaning.daily_supplies(cleaning.parse_supply_lines(supply_rows))
    return upserted(totals, cleaning.SKU_DATE_KEY, path)


def live_main_snapshots(stock_rows: DataFrame, path: str) -> LiveTable:
    """Maintain one stock count per SKU and day, selected independently of arrival order."""
    snapshots = IncrementalSnapshots(stock_rows.sparkSession, path)
    return merged(kept_lines(stock_rows), snapshots.merge, snapshots.tables, path)


def live_arrival_monitor(stock_rows: DataFrame, path: str) -> LiveTable:
    """Track volume, invalid rows and late-arriving rows per arrival hour."""
    return upserted(
        intake.aggregate_hourly_arrivals(stock_rows),
        ["arrival_date", "arrival_hour"],
        path,
    )


def live_trailing_sales(
    till_records: DataFrame, path: str, days: int = HORIZON_DAYS
) -> LiveTable:
    """Maintain sales per SKU over rolling ``days``-day windows, deduplicating resent records."""
    spark = till_records.sparkSession
    lookback_days = days - 1
    clean_records = tills.clean_till_records(till_records)
    records_table = VersionedTable(spark, f"{path}/records", clean_records.schema)
    totals_table = VersionedTable(
        spark,
        f"{path}/table",
        tills.trailing_sales(clean_records).schema,
        ["sku_id", "end_date"],
    )

    def recompute_totals(batch_df: DataFrame) -> None:
        scope = MergeScope(records_table.upsert(tills.clean_till_records(batch_df)))
        scoped_records = scope.own_skus(
            records_table.read().filter(
                scope.near_dates("date", lookback_days, lookback_days)
            )
        )
        totals = tills.trailing_sales(scoped_records.distinct(), days)
        totals_table.upsert(
            totals.filter(scope.near_dates("end_date", days_after=lookback_days))
        )

    return merged(till_records, recompute_totals, [records_table, totals_table], path)
