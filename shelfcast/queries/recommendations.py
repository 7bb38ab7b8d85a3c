"""Queries for current and historical order recommendations based on the average sales rate."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.common.storage import create_temp_dir
from shelfcast.operators import history, recommendations
from shelfcast.operators.products import get_current_positions
from shelfcast.plans.orders import run_policy_simulation, store_history
from shelfcast.queries.ledger import SALES_LEDGER_SQL, sales_ledger
from shelfcast.queries.products import (
    LATEST_DATE_STOCK_SQL,
    LATEST_STOCK_PER_SKU_SQL,
    OVERSTOCKED_PRODUCTS_SQL,
    PRODUCT_VELOCITY_SQL,
)

# The purchasing rules as SQL expressions over the stock and sales_per_day columns.
_DECISION_AND_ORDER = """
    CASE WHEN days_of_stock > 30 THEN 'no_order' WHEN days_of_stock > 10 THEN 'reduce_order'
         WHEN days_of_stock > 5 THEN 'normal_order' ELSE 'increase_order' END AS decision,
    greatest(0, sales_per_day * 7 - stock) AS recommended_order"""
_RECOMMENDATION_EXPRS = f"""
    CASE WHEN sales_per_day > 0 THEN stock / sales_per_day ELSE CAST('inf' AS DOUBLE) END
        AS days_of_stock, {_DECISION_AND_ORDER}"""
_SMOOTHED_RECOMMENDATION_EXPRS = (
    f"stock / (sales_per_day + 1e-4) AS days_of_stock, {_DECISION_AND_ORDER}"
)


def baseline_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to order today: days of cover, decision and quantity for every SKU ever counted."""
    return recommendations.baseline_recommendations(sales_ledger(spark, data_dir))


BASELINE_RECOMMENDATIONS_SQL = f"""
    SELECT sku_id, latest.product, stock, sales_per_day, {_RECOMMENDATION_EXPRS}
    FROM ({LATEST_STOCK_PER_SKU_SQL}) AS latest JOIN ({PRODUCT_VELOCITY_SQL}) USING (sku_id)
"""


def sku_order_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one recommendation per SKU, suitable for export to a purchasing system."""
    return recommendations.sku_order_list(sales_ledger(spark, data_dir))


SKU_ORDER_LIST_SQL = f"""
    WITH ledger AS ({SALES_LEDGER_SQL})
    SELECT *, {_RECOMMENDATION_EXPRS}
    FROM (
        SELECT sku_id, arg_max(product, date) AS product, arg_max(stock, date) AS stock,
               sum(sales) / (SELECT count(DISTINCT date) FROM ledger) AS sales_per_day
        FROM ledger GROUP BY sku_id
    )
"""


def current_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the analysts' cover, decision and order rules to SKUs counted on the latest date."""
    return recommendations.build_current_recommendations(
        get_current_positions(sales_ledger(spark, data_dir))
    )


CURRENT_RECOMMENDATIONS_SQL = f"""
    SELECT sku_id, latest.product, stock, sales, sales_per_day, {_SMOOTHED_RECOMMENDATION_EXPRS}
    FROM ({LATEST_DATE_STOCK_SQL}) AS latest JOIN ({PRODUCT_VELOCITY_SQL}) USING (sku_id)
"""


def risk_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days of cover, decision and order quantity for slow-moving or unsold overstock."""
    return recommendations.risk_recommendations(
        get_current_positions(sales_ledger(spark, data_dir))
    )


RISK_RECOMMENDATIONS_SQL = f"""
    SELECT risk.*, sales_per_day, {_SMOOTHED_RECOMMENDATION_EXPRS}
    FROM ({OVERSTOCKED_PRODUCTS_SQL}) AS risk JOIN ({PRODUCT_VELOCITY_SQL}) USING (sku_id)
"""


def horizon_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare order counts and volumes across order horizons."""
    return recommendations.sweep_order_horizons(
        baseline_recommendations(spark, data_dir)
    )


HORIZON_SWEEP_SQL = f"""
    SELECT target_days, decision, count(*) AS row_count,
           count(*) FILTER (sales_per_day * target_days - stock > 0) AS ordering_rows,
           sum(greatest(0, sales_per_day * target_days - stock)) AS order_units
    FROM (SELECT *, unnest([3, 7, 14, 30]) AS target_days FROM ({BASELINE_RECOMMENDATIONS_SQL}))
    GROUP BY ALL
"""


def daily_recommendation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a point-in-time order list for each date, using only data dated on or before it."""
    return store_history(
        sales_ledger(spark, data_dir), create_temp_dir(spark, "history")
    )


DAILY_RECOMMENDATION_HISTORY_SQL = f"""
    WITH ledger AS ({SALES_LEDGER_SQL}), calendar AS (
        SELECT date AS as_of_date, row_number() OVER (ORDER BY date) AS days
        FROM ledger GROUP BY date
    )
    SELECT *, {_RECOMMENDATION_EXPRS}
    FROM (
        SELECT as_of_date, sku_id, max(date) AS count_date, arg_max(stock, date) AS stock,
               sum(sales) / days AS sales_per_day
        FROM ledger JOIN calendar ON date <= as_of_date
        GROUP BY as_of_date, days, sku_id
    )
"""


def daily_inventory_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stockouts, overstock, order volume and decision changes per day."""
    return history.summarize_inventory_health(
        history.build_recommendation_history(sales_ledger(spark, data_dir))
    )


DAILY_INVENTORY_HEALTH_SQL = f"""
    SELECT as_of_date, count(*) AS sku_count,
           count(*) FILTER (count_date = as_of_date) AS counted_skus,
           count(*) FILTER (stock <= 0) AS stockout_skus,
           count(*) FILTER (stock > 0 AND decision = 'no_order') AS overstock_skus,
           coalesce(sum(stock) FILTER (stock > 0 AND decision = 'no_order'), 0) AS overstock_units,
           sum(recommended_order) AS order_units,
           count(*) FILTER (decision <> day_before) AS changed_decisions
    FROM (
        SELECT *, lag(decision) OVER (PARTITION BY sku_id ORDER BY as_of_date) AS day_before
        FROM ({DAILY_RECOMMENDATION_HISTORY_SQL})
    )
    GROUP BY as_of_date
"""


def order_cover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest whether stock plus the recommended order covers the next seven days' sales."""
    return history.order_cover_backtest(sales_ledger(spark, data_dir))


ORDER_COVER_BACKTEST_SQL = f"""
    WITH sold AS ({SALES_LEDGER_SQL}), outcomes AS (
        SELECT as_of_date, past.sku_id, decision, greatest(past.stock, sales_per_day * 7) AS cover,
               coalesce(sum(sales), 0) AS demand
        FROM ({DAILY_RECOMMENDATION_HISTORY_SQL}) AS past
        LEFT JOIN sold ON sold.sku_id = past.sku_id AND date > as_of_date AND date <= as_of_date + 7
        WHERE as_of_date + 7 <= (SELECT max(date) FROM sold)
        GROUP BY ALL
    )
    SELECT as_of_date, decision, count(*) AS sku_count,
           count(*) FILTER (demand > cover) AS short_skus,
           sum(demand) AS demand_units, sum(greatest(0, demand - cover)) AS shortfall_units,
           sum(greatest(0, cover - demand)) AS surplus_units
    FROM outcomes GROUP BY ALL
"""


def order_policy_simulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each SKU's stock and unmet sales, assuming every recommended order is placed."""
    return run_policy_simulation(
        sales_ledger(spark, data_dir), create_temp_dir(spark, "simulation")
    )


ORDER_POLICY_SIMULATION_SQL = f"""
    WITH RECURSIVE steps AS MATERIALIZED (
        SELECT sold.sku_id, date, sold.stock, sales, sales_per_day,
               row_number() OVER (PARTITION BY sold.sku_id ORDER BY date) AS step
        FROM ({SALES_LEDGER_SQL}) AS sold
        JOIN ({DAILY_RECOMMENDATION_HISTORY_SQL}) AS past
            ON past.sku_id = sold.sku_id AND as_of_date = date
    ), simulated AS (
        SELECT *, greatest(0, stock) AS balance FROM steps WHERE step = 1
        UNION ALL
        SELECT steps.*, greatest(0, balance, simulated.sales_per_day * 7) - steps.sales
        FROM simulated
        JOIN steps ON steps.sku_id = simulated.sku_id AND steps.step = simulated.step + 1
    )
    SELECT sku_id, date, stock, sales, sales_per_day, greatest(0, balance) AS simulated_stock,
           greatest(0, -balance) AS unmet_sales,
           greatest(0, sales_per_day * 7 - simulated_stock) AS simulated_order
    FROM simulated
"""
