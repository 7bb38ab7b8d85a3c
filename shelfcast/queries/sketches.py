"""Approximate queries that accept a small, bounded error to keep memory use low and bounded."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.common.storage import create_temp_dir
from shelfcast.operators import sketches
from shelfcast.plans.quality import summarise_assortment
from shelfcast.queries.intake import sheet_lines
from shelfcast.queries.ledger import kept_stock_lines, sales_ledger


def approx_weekly_sku_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct SKU and product name counts per week and overall from daily sketches."""
    return summarise_assortment(
        kept_stock_lines(spark, data_dir), create_temp_dir(spark, "sketches")
    )


def approx_measure_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of stock, supply and sales."""
    return sketches.estimate_measure_quartiles(sales_ledger(spark, data_dir))


def approx_frequent_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter SKUs (catch-all codes) in the stock count or delivery sheets."""
    return sketches.find_frequent_skus(sheet_lines(spark, data_dir))
