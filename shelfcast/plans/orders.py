"""Jobs that maintain the central open orders table and the daily order list history."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.common.changes import compare_states
from shelfcast.common.storage import Folder, Scratch, overwrite_table
from shelfcast.forecasting.splits import collect_sorted_dates
from shelfcast.functions.dates import date_literal
from shelfcast.operators.history import (
    build_recommendation_history,
    simulate_orders,
    summarize_simulation,
)
from shelfcast.operators.recommendations import RECOMMENDATION_SCHEMA, sku_order_list
from shelfcast.settings import HORIZON_DAYS
from shelfcast.sources.versioned import VersionedTable


def get_open_orders_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the open orders table at ``path``, with one row per SKU that needs ordering."""
    return VersionedTable(spark, path, RECOMMENDATION_SCHEMA, ["sku_id"])


def sync_open_orders(
    ledger: DataFrame, path: str, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Atomically sync the open orders table with the ledger.

    Returns the ``action`` taken and the old and new values per SKU that had or has an open order.
    """
    table = get_open_orders_table(ledger.sparkSession, path)
    old_orders = table.read()
    with Scratch(ledger.sparkSession) as scratch:
        # Materialize the ledger: the order list reads it twice, for dates and for sales rates.
        ledger = scratch.table(ledger, "ledger")
        table.sync(
            sku_order_list(ledger, horizon_days).filter(F.col("recommended_order") > 0)
        )

    cols = ["sku_id", "decision", F.col("recommended_order").alias("order")]
    return compare_states(
        old_orders.select(*cols), table.read().select(*cols), ["sku_id"]
    ).select(
        "sku_id",
        F.col("change").alias("action"),
        *[
            F.col(f"{state}.{field}").alias(f"{state}_{field}")
            for state in ("old", "new")
            for field in ("decision", "order")
        ],
    )


def store_history(
    ledger: DataFrame,
    path: str,
    only_date: datetime.date | None = None,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Write the order list for every ledger date, or ``only_date``, and return the full history.

    The table is partitioned by ``as_of_date``. A full run overwrites every partition; a single-date
    run overwrites only its own. Partitions for dates no longer in the ledger are truncated.
    """
    spark = ledger.sparkSession
    partition_prefix = f"as_of_date={only_date or ''}"
    if only_date:
        ledger = ledger.filter(F.col("date") <= date_literal(only_date))
    with Scratch(spark) as scratch:
        ledger = scratch.table(
            ledger.select("sku_id", "date", "stock", "sales"), "ledger"
        )
        history = build_recommendation_history(ledger, horizon_days)
        if only_date:
            history = history.filter(F.col("as_of_date") == date_literal(only_date))

        # Dynamic overwrite replaces only partitions with new rows, so truncate stale ones first.
        current_partitions = {
            f"as_of_date={date}" for date in collect_sorted_dates(ledger)
        }
        for partition in Folder(spark, path).names():
            if (
                partition.startswith(partition_prefix)
                and partition not in current_partitions
            ):
                overwrite_table(
                    history.drop("as_of_date").limit(0), f"{path}/{partition}"
                )
        return overwrite_table(history, path, partition_by=["as_of_date"])


def run_policy_simulation(
    ledger: DataFrame, output_dir: str, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Overwrite the ``simulation`` and ``daily_outcomes`` tables, and return ``simulation``."""
    simulation = overwrite_table(
        simulate_orders(ledger, horizon_days), f"{output_dir}/simulation"
    )
    overwrite_table(summarize_simulation(simulation), f"{output_dir}/daily_outcomes")
    return simulation
