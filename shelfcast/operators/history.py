"""Point-in-time recommendation history, backtests and order simulation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.common.timelines import forward_fill
from shelfcast.functions.ordering import clip_at_zero
from shelfcast.operators.ledger import sku_date_window, sku_cumulative_window
from shelfcast.operators.recommendations import (
    RECOMMENDATION_VALUE_COLUMNS,
    with_recommendations,
)
from shelfcast.settings import HORIZON_DAYS

# Simulated quantities below this are rounding noise, and are reported as 0.
_UNITS_EPSILON = 1e-9


def build_recommendation_history(
    ledger: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Build the recommendations as of each ledger date, using only rows up to that date."""
    recommendations = _build_daily_recommendations(ledger, horizon_days)
    return recommendations.select(
        "as_of_date", "sku_id", "count_date", "stock", *RECOMMENDATION_VALUE_COLUMNS
    )


def summarize_inventory_health(history: DataFrame) -> DataFrame:
    """Summarize stockouts, overstock, order volume and decision changes per as-of date."""
    stock = F.col("stock")
    decision = F.col("decision")
    prev_decision = F.lag(decision).over(
        Window.partitionBy("sku_id").orderBy("as_of_date")
    )
    is_overstock = (stock > 0) & (decision == "no_order")
    return (
        history.withColumn("changed", decision != prev_decision)
        .groupBy("as_of_date")
        .agg(
            F.count("*").alias("sku_count"),
            F.count_if(F.col("count_date") == F.col("as_of_date")).alias(
                "counted_skus"
            ),
            F.count_if(stock <= 0).alias("stockout_skus"),
            F.count_if(is_overstock).alias("overstock_skus"),
            F.sum(F.when(is_overstock, stock).otherwise(0.0)).alias("overstock_units"),
            F.sum("recommended_order").alias("order_units"),
            F.count_if("changed").alias("changed_decisions"),
        )
    )


def order_cover_backtest(
    ledger: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Backtest whether stock plus the order covers sales over the horizon, by date and decision.

    Dates whose horizon extends past the end of the ledger cannot be evaluated and are excluded.
    """
    date_window = Window.partitionBy("sku_id").orderBy(F.unix_date("as_of_date"))
    daily_sales = F.when(F.col("count_date") == F.col("as_of_date"), F.col("sales"))
    horizon_sales = F.sum(daily_sales).over(date_window.rangeBetween(1, horizon_days))
    demand, cover = F.col("demand"), F.col("cover")
    # Every SKU is forward-filled to the ledger's last date, so its own maximum equals that date.
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    outcomes = _build_daily_recommendations(ledger, horizon_days).select(
        "as_of_date",
        "decision",
        F.greatest("stock", F.col("sales_per_day") * horizon_days).alias("cover"),
        F.zeroifnull(horizon_sales).alias("demand"),
        F.datediff(F.max("as_of_date").over(unbounded_window), "as_of_date").alias(
            "days_left"
        ),
    )
    return (
        outcomes.filter(F.col("days_left") >= horizon_days)
        .groupBy("as_of_date", "decision")
        .agg(
            F.count("*").alias("sku_count"),
            F.count_if(demand > cover).alias("short_skus"),
            F.sum(demand).alias("demand_units"),
            F.sum(clip_at_zero(demand - cover)).alias("shortfall_units"),
            F.sum(clip_at_zero(cover - demand)).alias("surplus_units"),
        )
    )


def simulate_orders(ledger: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Simulate each SKU's stock if every recommended order is placed and arrives by the next count.

    Inferred sales are a proxy for demand, and unmet demand is lost. Each order replenishes stock to
    a target level, so available stock is the maximum, over all earlier targets, of the target minus
    the sales since. A running maximum therefore replaces a loop over days.
    """
    count_day_df = _build_daily_recommendations(ledger, horizon_days).filter(
        "count_date = as_of_date"
    )
    df = count_day_df.withColumnRenamed("count_date", "date")
    is_first = F.row_number().over(sku_date_window()) == 1
    target_stock = F.col("sales_per_day") * horizon_days
    cumulative_sales = F.col("sales_so_far")
    df = df.withColumn(
        "level", F.greatest(target_stock, F.when(is_first, F.col("stock")))
    )

    preceding_window = sku_date_window().rowsBetween(Window.unboundedPreceding, -1)
    replenishment = F.max_by(
        F.struct("level", cumulative_sales), F.col("level") + cumulative_sales
    ).over(preceding_window)
    net_stock = F.col("top_up.level") - (
        cumulative_sales - F.col("top_up.sales_so_far")
    )
    stock = clip_at_zero(F.coalesce(net_stock, "stock"))
    simulated_columns = {
        "simulated_stock": stock,
        "unmet_sales": -net_stock,
        "simulated_order": target_stock - stock,
    }
    return df.withColumn("top_up", replenishment).select(
        "sku_id",
        "date",
        "stock",
        "sales",
        "sales_per_day",
        *[
            F.when(units >= _UNITS_EPSILON, units).otherwise(0.0).alias(name)
            for name, units in simulated_columns.items()
        ],
    )


def summarize_simulation(simulation: DataFrame) -> DataFrame:
    """Compare actual and simulated stockouts and units on hand for the SKUs counted each day."""
    return simulation.groupBy("date").agg(
        F.count("*").alias("counted_skus"),
        F.count_if(F.col("stock") <= 0).alias("stockout_skus"),
        F.count_if(F.col("simulated_stock") <= 0).alias("simulated_stockout_skus"),
        F.sum(clip_at_zero(F.col("stock"))).alias("units_held"),
        F.sum("simulated_stock").alias("simulated_units_held"),
    )


def _build_daily_recommendations(ledger: DataFrame, horizon_days: int) -> DataFrame:
    stock_counts = ledger.select(
        "sku_id",
        F.col("date").alias("count_date"),
        "stock",
        "sales",
        F.sum("sales").over(sku_cumulative_window()).alias("sales_so_far"),
    )
    daily_df = forward_fill(stock_counts, ["sku_id"], "count_date")
    sales_rates = daily_df.withColumn(
        "sales_per_day", F.col("sales_so_far") / F.col("day_number")
    )
    return with_recommendations(sales_rates, horizon_days)
