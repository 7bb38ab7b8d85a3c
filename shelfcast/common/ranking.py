"""Ranking and running totals that avoid moving a whole table or group to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.common.storage import materialize


def get_top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows in the given order, with a 1-based ``position`` prepended."""
    return with_position(df.orderBy(*order_by).limit(n), order_by)


def with_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Prepend a 1-based ``position`` column. Uses a single partition, so ``df`` must be small."""
    return df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def first_per_group(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group in the given order.

    Spark also applies the limit map-side, so even a large group shuffles only one row per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Add the inclusive ``running_<col>`` and per-group ``total_<col>`` for each of ``sum_cols``.

    ``order_col`` must be unique within a group. Rows are range-partitioned and summed in parallel;
    only one subtotal per range and group passes through a group-wide window.
    """
    ranged_df = df.repartitionByRange(*keys, order_col).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to keep them consistent across both reads.
    ranged_df = materialize(ranged_df, "ranges")

    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals_df = ranged_df.groupBy(*keys, "_range").agg(
        *[F.sum(c).alias(c) for c in sum_cols]
    )
    offsets_df = subtotals_df.select(
        *keys,
        "_range",
        *[
            F.zeroifnull(F.sum(c).over(preceding_window)).alias(f"running_{c}")
            for c in sum_cols
        ],
        *[F.sum(c).over(group_window).alias(f"total_{c}") for c in sum_cols],
    )

    range_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"running_{c}": F.col(f"running_{c}") + F.sum(c).over(range_window)
        for c in sum_cols
    }
    return (
        ranged_df.join(offsets_df, [*keys, "_range"])
        .withColumns(running_totals)
        .drop("_range")
    )
