"""Exact summary statistics, including quartiles, for columns of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. This module instead
counts each value, ranks the values with a distributed running total, and selects the needed ranks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.common.ranking import with_running_totals

MEASURES = ("stock", "supply", "sales")
QUARTILE_PERCENTS = (25, 50, 75)


def unpivot_measures(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot stock, supply and sales into ``measure`` and ``value`` columns."""
    return df.unpivot(list(keep), list(MEASURES), "measure", "value")


def describe(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute a column's count, mean, sample stddev, min, max and interpolated quartiles by group."""
    value = F.col("value")
    frequency = F.col("times")
    total_count = F.col("total_times")
    value_counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(group_col, F.col(value_col).alias("value"))
        .agg(F.count("*").alias("times"))
        .withColumn("amount", value * frequency)
    )
    ranked = with_running_totals(
        value_counts, [group_col], "value", ["times", "amount"]
    )
    mean = F.col("total_amount") / total_count
    sum_squared_deviations = F.sum(frequency * (value - mean) * (value - mean))
    return ranked.groupBy(group_col).agg(
        F.max(total_count).alias("row_count"),
        F.max(mean).alias("mean"),
        F.sqrt(F.try_divide(sum_squared_deviations, F.max(total_count) - 1)).alias(
            "std"
        ),
        F.min(value).alias("min_value"),
        *[
            _interpolated_quantile(percent / 100).alias(f"q{percent}")
            for percent in QUARTILE_PERCENTS
        ],
        F.max(value).alias("max_value"),
    )


def describe_measures(ledger: DataFrame) -> DataFrame:
    """Apply `describe` to stock, supply and sales. An empty ledger still yields all three rows."""
    measures = ledger.sparkSession.range(1).select(
        F.explode(F.lit(list(MEASURES))).alias("measure")
    )
    stats = describe(unpivot_measures(ledger), "measure", "value")
    return measures.join(stats, "measure", "left").fillna(0, ["row_count"])


def _interpolated_quantile(quantile: float) -> Column:
    """Aggregate ranked values to a quantile, interpolating linearly between adjacent ranks."""
    position = quantile * (F.col("total_times") - 1)
    lower = F.min(F.when(F.col("running_times") > F.floor(position), F.col("value")))
    upper = F.min(F.when(F.col("running_times") > F.ceil(position), F.col("value")))
    return lower + (upper - lower) * F.max(position - F.floor(position))
