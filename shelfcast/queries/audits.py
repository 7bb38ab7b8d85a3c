"""Queries that reconcile inferred sales with stock counts, deliveries and till records."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import audits
from shelfcast.queries.ledger import (
    CLEAN_STOCKS_SQL,
    DAILY_SUPPLIES_SQL,
    MAIN_SNAPSHOTS_SQL,
    RECORDED_DAILY_SALES_SQL,
    SALES_LEDGER_SQL,
    first_stock_lines,
    kept_stock_lines,
    kept_supply_lines,
    recorded_daily_sales,
    sales_ledger,
)


def snapshot_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting stock counts for the same SKU, date and time of day."""
    return audits.find_snapshot_conflicts(first_stock_lines(spark, data_dir))


SNAPSHOT_CONFLICTS_SQL = f"""
    SELECT conflict.*, chosen.stock AS chosen_stock
    FROM (
        SELECT date, sku_id, time_of_day, count(DISTINCT stock) AS value_count,
               min(stock) AS min_stock, max(stock) AS max_stock
        FROM ({CLEAN_STOCKS_SQL}) GROUP BY ALL HAVING value_count > 1
    ) AS conflict
    LEFT JOIN ({MAIN_SNAPSHOTS_SQL}) AS chosen USING (date, sku_id, time_of_day)
"""


def lost_supplies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries missing from the ledger because the SKU has no stock count on that date."""
    return audits.find_unmatched_supplies(
        kept_stock_lines(spark, data_dir), kept_supply_lines(spark, data_dir)
    )


LOST_SUPPLIES_SQL = f"""
    SELECT d.date, sku_id, supply,
           max(c.date) FILTER (c.date < d.date) AS prev_count_date,
           min(c.date) FILTER (c.date > d.date) AS next_count_date
    FROM ({DAILY_SUPPLIES_SQL}) AS d LEFT JOIN ({MAIN_SNAPSHOTS_SQL}) AS c USING (sku_id)
    GROUP BY ALL HAVING count(*) FILTER (c.date = d.date) = 0
"""


def stock_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return opening stock, deliveries, sales, unexplained gains and closing stock per SKU."""
    return audits.stock_balance_check(sales_ledger(spark, data_dir))


STOCK_BALANCE_CHECK_SQL = f"""
    SELECT sku_id, arg_min(stock, date) AS opening_stock,
           coalesce(sum(supply) FILTER (prev_stock IS NOT NULL), 0) AS supplied,
           sum(sales) AS sales,
           coalesce(sum(-outflow) FILTER (outflow < 0), 0) AS unexplained_gain,
           count(*) FILTER (outflow < 0) AS gain_rows, arg_max(stock, date) AS closing_stock
    FROM (SELECT *, prev_stock - stock + supply AS outflow FROM ({SALES_LEDGER_SQL}))
    GROUP BY sku_id
"""


def inferred_vs_recorded_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile sales inferred from stock movements with recorded till sales, per SKU."""
    return audits.reconcile_sales(
        sales_ledger(spark, data_dir), recorded_daily_sales(spark, data_dir)
    )


INFERRED_VS_RECORDED_SALES_SQL = f"""
    WITH spans AS (
        SELECT sku_id, min(date) AS first_date, max(date) AS last_date, sum(sales) AS inferred
        FROM ({SALES_LEDGER_SQL}) GROUP BY sku_id
    ), tills AS (
        SELECT sku_id, sum(sales) AS total,
               sum(sales) FILTER (date > first_date AND date <= last_date) AS inside
        FROM ({RECORDED_DAILY_SALES_SQL}) LEFT JOIN spans USING (sku_id) GROUP BY sku_id
    )
    SELECT sku_id,
           CASE WHEN total IS NULL THEN 'ledger' WHEN inferred IS NULL THEN 'records'
                ELSE 'both' END AS found_in,
           coalesce(inferred, 0) AS inferred_sales, coalesce(inside, 0) AS recorded_sales,
           coalesce(total, 0) - recorded_sales AS outside_sales,
           inferred_sales - recorded_sales AS difference
    FROM spans FULL JOIN tills USING (sku_id)
"""
