"""Analyst reports on the sales ledger and the recommendations derived from it.

Every ranking uses deterministic tie-breakers, so top-N results do not depend on partitioning.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.common.ranking import with_position, get_top_n
from shelfcast.functions.ordering import velocity_class
from shelfcast.operators import products
from shelfcast.operators.cleaning import SKU_DATE_KEY
from shelfcast.operators.statistics import describe


def ledger_profile(ledger: DataFrame) -> DataFrame:
    """Return one row with the ledger's size, date range, distinct counts and zero-sales count."""
    return ledger.agg(
        F.count("*").alias("row_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("date").alias("date_count"),
        F.count_distinct("sku_id").alias("sku_count"),
        F.count_distinct("product").alias("product_count"),
        F.count_if(F.col("sales") == 0).alias("zero_sales_rows"),
    )


def preview_ledger(ledger: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` ledger rows, ordered by SKU and date."""
    return get_top_n(ledger, SKU_DATE_KEY, limit)


def preview_recommendations(recommendations: DataFrame, limit: int = 20) -> DataFrame:
    """Return the first ``limit`` recommendations, ordered by SKU."""
    return get_top_n(recommendations, ["sku_id", "sales_per_day"], limit)


def top_sellers(product_sales: DataFrame, limit: int = 20) -> DataFrame:
    """Return the products with the highest total sales."""
    return get_top_n(product_sales, [F.desc("sales"), "sku_id", "product"], limit)


def zero_sales_products(product_sales: DataFrame) -> DataFrame:
    """Return the products with zero total sales."""
    return product_sales.filter(F.col("sales") == 0)


def velocity_counts(product_sales: DataFrame) -> DataFrame:
    """Count products per velocity class, ranked by descending count."""
    categories = product_sales.select(velocity_class(F.col("sales")).alias("category"))
    return _rank_by_frequency(categories, "category", "product_count")


def top_risk_by_stock(positions: DataFrame, limit: int = 30) -> DataFrame:
    """Return the overstocked SKUs with the most stock, from `products.get_current_positions`."""
    overstocked = products.filter_overstocked(products.get_current_products(positions))
    return get_top_n(overstocked, [F.desc("stock"), "sku_id"], limit)


def top_risk_by_cover(overstock: DataFrame, limit: int = 30) -> DataFrame:
    """Return the overstock recommendations with the most days of stock cover."""
    return get_top_n(
        overstock, [F.desc("days_of_stock"), "sku_id", "sales_per_day"], limit
    )


def top_demand(recommendations: DataFrame, limit: int = 30) -> DataFrame:
    """Return the recommendations with the highest daily sales rate."""
    return get_top_n(recommendations, [F.desc("sales_per_day"), "sku_id"], limit)


def decision_counts(recommendations: DataFrame) -> DataFrame:
    """Count rows per purchase decision, ranked by descending count."""
    return _rank_by_frequency(recommendations, "decision", "row_count")


def order_stats_by_decision(recommendations: DataFrame) -> DataFrame:
    """Compute exact statistics of the recommended order quantity per purchase decision."""
    return describe(recommendations, "decision", "recommended_order")


def top_disagreement(comparison: DataFrame, limit: int = 20) -> DataFrame:
    """Return the rows where the rate-based order exceeds the model-based order the most."""
    return get_top_n(
        comparison, [F.desc("difference"), "sku_id", "sales_per_day"], limit
    )


def _rank_by_frequency(df: DataFrame, group_col: str, count_col: str) -> DataFrame:
    """Rank the values of a low-cardinality column by descending frequency."""
    counts = df.groupBy(group_col).agg(F.count("*").alias(count_col))
    return with_position(counts, [F.desc(count_col), group_col]).select(
        group_col, count_col, "position"
    )
