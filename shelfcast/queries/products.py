"""Queries for stock levels and sales velocity."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import aliases, products, spells
from shelfcast.queries.ledger import (
    MAIN_SNAPSHOTS_SQL,
    SALES_LEDGER_SQL,
    kept_stock_lines,
    main_snapshots,
    sales_ledger,
)


def latest_stock_per_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's latest stock count and product name, with the count's age in days."""
    return products.get_latest_stock_per_sku(main_snapshots(spark, data_dir))


LATEST_STOCK_PER_SKU_SQL = f"""
    SELECT sku_id, date, product, stock, CAST(max(date) OVER () - date AS INTEGER) AS age_days
    FROM ({MAIN_SNAPSHOTS_SQL})
    QUALIFY date = max(date) OVER (PARTITION BY sku_id)
"""


def latest_date_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock levels for the SKUs counted on the latest date."""
    return products.latest_date_stock(kept_stock_lines(spark, data_dir))


LATEST_DATE_STOCK_SQL = f"""
    SELECT sku_id, product, stock FROM ({LATEST_STOCK_PER_SKU_SQL}) WHERE age_days = 0
"""


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per SKU and product name."""
    return products.product_sales(sales_ledger(spark, data_dir))


PRODUCT_SALES_SQL = f"""
    SELECT sku_id, product, sum(sales) AS sales FROM ({SALES_LEDGER_SQL}) GROUP BY ALL
"""


def product_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total sales, daily sales rate and velocity category for each product."""
    return products.compute_product_velocity(sales_ledger(spark, data_dir))


PRODUCT_VELOCITY_SQL = f"""
    WITH ledger AS ({SALES_LEDGER_SQL})
    SELECT sku_id, product, sum(sales) AS sales,
           sum(sales) / (SELECT count(DISTINCT date) FROM ledger) AS sales_per_day,
           CASE WHEN sum(sales) = 0 THEN 'no_sales' WHEN sum(sales) < 5 THEN 'slow'
                WHEN sum(sales) < 20 THEN 'medium' ELSE 'fast' END AS category
    FROM ledger GROUP BY sku_id, product
"""


def current_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SKUs counted on the latest date, with sales and velocity under their current name."""
    return products.get_current_products(
        products.get_current_positions(sales_ledger(spark, data_dir))
    )


CURRENT_PRODUCTS_SQL = f"""
    SELECT sku_id, product, stock, sales, category
    FROM ({LATEST_DATE_STOCK_SQL}) JOIN ({PRODUCT_VELOCITY_SQL}) USING (sku_id, product)
"""


def overstocked_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return slow-moving or unsold products with at least ten units on the latest date."""
    return products.filter_overstocked(current_products(spark, data_dir))


OVERSTOCKED_PRODUCTS_SQL = f"""
    SELECT * FROM ({CURRENT_PRODUCTS_SQL}) WHERE category IN ('no_sales', 'slow') AND stock >= 10
"""


def product_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's names with validity dates, showing renames that split its sales rate."""
    return spells.build_product_name_history(main_snapshots(spark, data_dir))


PRODUCT_NAME_HISTORY_SQL = f"""
    WITH islands AS (
        SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY date)
                  - row_number() OVER (PARTITION BY sku_id, product ORDER BY date) AS island
        FROM ({MAIN_SNAPSHOTS_SQL})
    )
    SELECT sku_id, CAST(row_number() OVER by_start AS INTEGER) AS version, product,
           min(date) AS valid_from, lead(min(date)) OVER by_start AS valid_to, count(*) AS row_count
    FROM islands GROUP BY sku_id, product, island
    WINDOW by_start AS (PARTITION BY sku_id ORDER BY min(date))
"""


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's stockout periods with their restock dates."""
    return spells.find_stockout_periods(main_snapshots(spark, data_dir))


STOCKOUT_SPELLS_SQL = f"""
    WITH counts AS (
        SELECT *, min(date) FILTER (stock > 0) OVER (PARTITION BY sku_id ORDER BY date DESC)
                      AS restocked_date
        FROM ({MAIN_SNAPSHOTS_SQL})
    )
    SELECT sku_id, min(date) AS start_date, max(date) AS end_date, count(*) AS row_count,
           restocked_date, CAST(restocked_date - min(date) AS INTEGER) AS days_out
    FROM counts WHERE stock <= 0 GROUP BY sku_id, restocked_date
"""


def sku_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group SKUs connected by shared product names and total each group's sales."""
    return aliases.find_sku_alias_groups(product_sales(spark, data_dir))


SKU_ALIAS_GROUPS_SQL = f"""
    WITH RECURSIVE names AS MATERIALIZED ({PRODUCT_SALES_SQL}), reachable(sku_id, other) AS (
        SELECT sku_id, sku_id FROM names
        UNION
        SELECT reachable.sku_id, there.sku_id
        FROM reachable
        JOIN names AS here ON here.sku_id = other
        JOIN names AS there ON there.product = here.product AND here.product NOT IN ('nan', '')
    )
    SELECT sku_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
           sum(sales) OVER (PARTITION BY group_id) AS group_sales
    FROM (SELECT sku_id, min(other) AS group_id FROM reachable GROUP BY ALL)
    JOIN (SELECT sku_id, sum(sales) AS sales FROM names GROUP BY ALL) USING (sku_id)
"""
