"""Standalone queries for the analyst reports."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import reports, statistics
from shelfcast.operators.products import get_current_positions
from shelfcast.queries.ledger import SALES_LEDGER_SQL, sales_ledger
from shelfcast.queries.products import (
    OVERSTOCKED_PRODUCTS_SQL,
    PRODUCT_SALES_SQL,
    PRODUCT_VELOCITY_SQL,
    product_sales,
)
from shelfcast.queries.recommendations import (
    BASELINE_RECOMMENDATIONS_SQL,
    CURRENT_RECOMMENDATIONS_SQL,
    RISK_RECOMMENDATIONS_SQL,
    baseline_recommendations,
    current_recommendations,
    risk_recommendations,
)

_STATISTICS = """
    count(value) AS row_count, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS min_value, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
    quantile_cont(value, 0.75) AS q75, max(value) AS max_value"""


def _top_n_sql(source_sql: str, order_by: str, limit: int) -> str:
    return f"""
        SELECT CAST(row_number() OVER (ORDER BY {order_by}) AS INTEGER) AS position, *
        FROM ({source_sql}) ORDER BY position LIMIT {limit}
    """


def ledger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger's row count, date range, distinct counts and zero-sales row count."""
    return reports.ledger_profile(sales_ledger(spark, data_dir))


LEDGER_PROFILE_SQL = f"""
    SELECT count(*) AS row_count, min(date) AS first_date, max(date) AS last_date,
           count(DISTINCT date) AS date_count, count(DISTINCT sku_id) AS sku_count,
           count(DISTINCT product) AS product_count, count(*) FILTER (sales = 0) AS zero_sales_rows
    FROM ({SALES_LEDGER_SQL})
"""


def ledger_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five ledger rows, ordered by SKU and date."""
    return reports.preview_ledger(sales_ledger(spark, data_dir))


LEDGER_PREVIEW_SQL = _top_n_sql(SALES_LEDGER_SQL, "sku_id, date", 5)


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for stock, supply and sales in the ledger."""
    return statistics.describe_measures(sales_ledger(spark, data_dir))


DESCRIBE_MEASURES_SQL = f"""
    WITH ledger AS ({SALES_LEDGER_SQL})
    SELECT 'stock' AS measure, {_STATISTICS} FROM (SELECT stock AS value FROM ledger)
    UNION ALL SELECT 'supply', {_STATISTICS} FROM (SELECT supply AS value FROM ledger)
    UNION ALL SELECT 'sales', {_STATISTICS} FROM (SELECT sales AS value FROM ledger)
"""


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 products with the highest total sales."""
    return reports.top_sellers(product_sales(spark, data_dir))


TOP_SELLERS_SQL = _top_n_sql(PRODUCT_SALES_SQL, "sales DESC, sku_id, product", 20)


def zero_sales_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products with zero total sales."""
    return reports.zero_sales_products(product_sales(spark, data_dir))


ZERO_SALES_PRODUCTS_SQL = f"SELECT * FROM ({PRODUCT_SALES_SQL}) WHERE sales = 0"


def velocity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products per velocity category: no sales, slow, medium and fast."""
    return reports.velocity_counts(product_sales(spark, data_dir))


VELOCITY_COUNTS_SQL = f"""
    SELECT category, count(*) AS product_count,
           CAST(row_number() OVER (ORDER BY count(*) DESC, category) AS INTEGER) AS position
    FROM ({PRODUCT_VELOCITY_SQL}) GROUP BY category
"""


def recommendations_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 recommendations, ordered by SKU."""
    return reports.preview_recommendations(baseline_recommendations(spark, data_dir))


RECOMMENDATIONS_PREVIEW_SQL = _top_n_sql(
    BASELINE_RECOMMENDATIONS_SQL, "sku_id, sales_per_day", 20
)


def top_risk_by_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 slow-moving or unsold products with the most stock."""
    return reports.top_risk_by_stock(
        get_current_positions(sales_ledger(spark, data_dir))
    )


TOP_RISK_BY_STOCK_SQL = _top_n_sql(OVERSTOCKED_PRODUCTS_SQL, "stock DESC, sku_id", 30)


def top_risk_by_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 overstock rows with the most days of cover."""
    return reports.top_risk_by_cover(risk_recommendations(spark, data_dir))


TOP_RISK_BY_COVER_SQL = _top_n_sql(
    RISK_RECOMMENDATIONS_SQL, "days_of_stock DESC, sku_id, sales_per_day", 30
)


def top_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 current recommendations with the highest daily sales rate."""
    return reports.top_demand(current_recommendations(spark, data_dir))


TOP_DEMAND_SQL = _top_n_sql(
    CURRENT_RECOMMENDATIONS_SQL, "sales_per_day DESC, sku_id", 30
)


def decision_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current recommendations per purchase decision."""
    return reports.decision_counts(current_recommendations(spark, data_dir))


DECISION_COUNTS_SQL = f"""
    SELECT decision, count(*) AS row_count,
           CAST(row_number() OVER (ORDER BY count(*) DESC, decision) AS INTEGER) AS position
    FROM ({CURRENT_RECOMMENDATIONS_SQL}) GROUP BY decision
"""


def order_stats_by_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics of recommended order quantity per purchase decision."""
    return reports.order_stats_by_decision(current_recommendations(spark, data_dir))


ORDER_STATS_BY_DECISION_SQL = f"""
    SELECT decision, {_STATISTICS}
    FROM (SELECT decision, recommended_order AS value FROM ({CURRENT_RECOMMENDATIONS_SQL}))
    GROUP BY decision
"""
