"""Approximate aggregations using fixed-size sketches, for tables too large to aggregate exactly."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import cells, dates
from shelfcast.operators.statistics import MEASURES, QUARTILE_PERCENTS

# 2^14 HyperLogLog (HLL) registers: about 8 KB per sketch, with a standard error of 0.8%.
_DISTINCT_COUNT_BITS = 14
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# Top-k counters per reportable SKU; this bounds the estimation error at about 0.1%.
_COUNTERS_PER_FREQUENT_CODE = 40


def build_daily_sketches(stock_lines: DataFrame) -> DataFrame:
    """Count valid lines and build HLL sketches of distinct SKUs and product names per date."""
    # Hash the values first: HLL sketches ignore the empty string, which is a valid product name.
    return stock_lines.groupBy("date").agg(
        F.count("*").alias("line_count"),
        F.hll_sketch_agg(F.xxhash64("sku_id"), _DISTINCT_COUNT_BITS).alias("skus"),
        F.hll_sketch_agg(F.xxhash64("product"), _DISTINCT_COUNT_BITS).alias("products"),
    )


def estimate_weekly_sku_counts(daily_sketches: DataFrame) -> DataFrame:
    """Roll up `build_daily_sketches` by week, keyed by its Monday, plus an ``all`` total row."""
    with_period = daily_sketches.withColumn(
        "period", dates.week_start(F.col("date")).cast("string")
    )
    return (
        with_period.rollup("period")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("skus")).alias("approx_skus"),
            F.hll_sketch_estimate(F.hll_union_agg("products")).alias("approx_products"),
        )
        .fillna("all", ["period"])
    )


def estimate_measure_quartiles(ledger: DataFrame) -> DataFrame:
    """Estimate the quartiles of stock, supply and sales in one pass, without a sort."""
    quantiles = [percent / 100 for percent in QUARTILE_PERCENTS]
    summary = ledger.agg(
        F.count("*").alias("row_count"),
        *[
            F.percentile_approx(name, quantiles, _QUANTILE_ACCURACY).alias(name)
            for name in MEASURES
        ],
    )
    quartiles = summary.unpivot(
        "row_count", list(MEASURES), "measure", "values"
    ).select(
        "measure", "row_count", F.posexplode("values").alias("index", "approx_value")
    )
    percent = F.lit(list(QUARTILE_PERCENTS))[F.col("index")].alias("percent")
    return quartiles.select("measure", percent, "row_count", "approx_value")


def find_frequent_skus(lines: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Find SKUs estimated to make up at least ``min_share`` of a folder's `union_sheet_lines`."""
    top_k = math.ceil(1 / min_share)
    max_items_tracked = top_k * _COUNTERS_PER_FREQUENT_CODE
    skus = lines.select("folder", cells.strip_padding(F.col("raw_sku")).alias("sku_id"))
    top_skus = (
        skus.filter(F.col("sku_id") != "")
        .groupBy("folder")
        .agg(
            F.count("*").alias("total_lines"),
            F.expr(f"approx_top_k(sku_id, {top_k}, {max_items_tracked})").alias("top"),
        )
    )
    return top_skus.select(
        "folder", F.inline("top").alias("sku_id", "approx_lines"), "total_lines"
    ).filter(F.col("approx_lines") >= min_share * F.col("total_lines"))
