"""Distribution drift in each week's stock, supply and sales relative to all prior weeks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.common.ranking import with_running_totals
from shelfcast.common.storage import materialize
from shelfcast.forecasting.splits import collect_sorted_dates
from shelfcast.functions.dates import date_literal, week_start
from shelfcast.operators.statistics import unpivot_measures

_SAMPLE_KEYS = ["week_start", "measure"]


def weekly_drift(features: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov ``distance`` to all prior weeks, per measure and week.

    The first week has no baseline and is omitted. The input is scanned once and aggregated to
    counts per value and week. A week's empirical CDF increases only at its own values, so the
    maximum difference occurs at or just below one of them, and only those points are evaluated.
    """
    weekly_df = features.withColumn("week_start", week_start(F.col("date")))
    counts_df = unpivot_measures(weekly_df, keep=["week_start"]).groupBy(
        *_SAMPLE_KEYS, "value"
    )
    counts_df = materialize(counts_df.agg(F.count("*").alias("times")), "value-counts")

    history_window = Window.partitionBy("measure").orderBy("week_start")
    history_window = history_window.rowsBetween(Window.unboundedPreceding, -1)
    row_count = F.sum("times")
    value_sum = F.sum(F.col("value") * F.col("times"))
    stats_df = counts_df.groupBy(*_SAMPLE_KEYS).agg(
        row_count.alias("week_rows"),
        F.sum(row_count).over(history_window).alias("history_rows"),
        (value_sum / row_count).alias("week_mean"),
        (
            F.sum(value_sum).over(history_window)
            / F.sum(row_count).over(history_window)
        ).alias("history_mean"),
    )

    cumulative_df = with_running_totals(
        _with_baseline_counts(counts_df), _SAMPLE_KEYS, "value", ["times"]
    )
    cdf_diff_at = F.expr("running_times / week_rows - earlier_up_to / history_rows")
    cdf_diff_below = F.expr(
        "(running_times - times) / week_rows - earlier_below / history_rows"
    )
    distance = F.max(F.greatest(F.abs(cdf_diff_at), F.abs(cdf_diff_below))).alias(
        "distance"
    )
    return (
        cumulative_df.join(stats_df, _SAMPLE_KEYS)
        .groupBy(*stats_df.columns)
        .agg(distance)
    )


def _with_baseline_counts(counts_df: DataFrame) -> DataFrame:
    """Count the prior weeks' observations ``<=`` and ``<`` each value, omitting the first week.

    The weeks are recursively bisected into spans. Within each span, the later half reads a running
    total of the earlier half. Together, the spans in which a week is in the later half cover its
    full history, so each value is replicated once per level rather than once per later week.
    """
    weeks = collect_sorted_dates(counts_df, "week_start")
    num_levels = max(1, (len(weeks) - 1).bit_length())
    week_starts = F.array(*map(date_literal, weeks)).cast("array<date>")
    exploded_df = counts_df.select(
        "*",
        (F.array_position(week_starts, F.col("week_start")) - 1).alias("week"),
        F.explode(F.lit(list(range(num_levels)))).alias("level"),
    )
    is_later_half = F.bit_get("week", "level") == 1
    spans_df = exploded_df.groupBy(
        "measure", "level", F.expr("week >> (level + 1) AS span"), "value"
    ).agg(
        F.sum(F.when(is_later_half, 0).otherwise(F.col("times"))).alias("earlier"),
        F.collect_list(F.when(is_later_half, F.struct("week_start", "times"))).alias(
            "readers"
        ),
    )
    return (
        with_running_totals(
            spans_df, ["measure", "level", "span"], "value", ["earlier"]
        )
        .select("*", F.inline("readers"))
        .groupBy(*_SAMPLE_KEYS, "value", "times")
        .agg(
            F.sum("running_earlier").alias("earlier_up_to"),
            F.sum(F.col("running_earlier") - F.col("earlier")).alias("earlier_below"),
        )
    )
