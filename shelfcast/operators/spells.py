"""Gaps-and-islands analysis of each SKU's snapshots. Missing days do not end a run."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.ledger import sku_date_window, sku_cumulative_window


def build_product_name_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each SKU's name. A recurring name starts a new version."""
    return _group_consecutive_runs(snapshots, F.col("product")).select(
        "sku_id",
        F.col("run").cast("int").alias("version"),
        F.col("state").alias("product"),
        F.col("start_date").alias("valid_from"),
        F.col("next_date").alias("valid_to"),
        "row_count",
    )


def find_stockout_periods(snapshots: DataFrame) -> DataFrame:
    """Return each SKU's stockout periods with their restock dates, if any."""
    return (
        _group_consecutive_runs(snapshots, F.col("stock") <= 0)
        .filter("state")
        .select(
            "sku_id",
            "start_date",
            "end_date",
            "row_count",
            F.col("next_date").alias("restocked_date"),
            F.datediff("next_date", "start_date").alias("days_out"),
        )
    )


def _group_consecutive_runs(snapshots: DataFrame, state: Column) -> DataFrame:
    """Return one row per run of equal ``state``, numbered from 1, with the next run's start."""
    state_changed = ~F.col("state").eqNullSafe(F.lag("state").over(sku_date_window()))
    runs = (
        snapshots.select("sku_id", "date", state.alias("state"))
        .withColumn("changed", state_changed)
        .withColumn("run", F.count_if("changed").over(sku_cumulative_window()))
        .groupBy("sku_id", "run", "state")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("row_count"),
        )
    )
    next_start_date = F.lead("start_date").over(
        Window.partitionBy("sku_id").orderBy("run")
    )
    return runs.withColumn("next_date", next_start_date)
