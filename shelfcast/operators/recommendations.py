"""Order recommendations: days of cover, decision and quantity, based on sales rate or forecast.

Rates are computed per product name, so a renamed SKU has one row for each name it has had, all
showing the latest name. Only `sku_order_list` aggregates them into one row per SKU.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import ordering
from shelfcast.operators import products
from shelfcast.settings import HORIZON_DAYS

_STOCK_COLUMNS = ["sku_id", "product", "stock"]
RECOMMENDATION_VALUE_COLUMNS = [
    "sales_per_day",
    "days_of_stock",
    "decision",
    "recommended_order",
]
RECOMMENDATION_SCHEMA = (
    "sku_id string, product string, stock double, sales_per_day double, days_of_stock double, "
    "decision string, recommended_order double"
)

SWEEP_HORIZONS = (3, 7, 14, 30)


def with_recommendations(
    df: DataFrame,
    horizon_days: int = HORIZON_DAYS,
    cover_func: Callable[[Column, Column], Column] = ordering.days_of_cover,
) -> DataFrame:
    """Add days of cover, decision and order quantity based on ``stock`` and ``sales_per_day``."""
    stock = F.col("stock")
    sales_rate = F.col("sales_per_day")
    return df.withColumn("days_of_stock", cover_func(stock, sales_rate)).withColumns(
        {
            "decision": ordering.order_decision(F.col("days_of_stock")),
            "recommended_order": ordering.order_quantity(
                sales_rate, stock, horizon_days
            ),
        }
    )


def recommend_by_rate(
    positions: DataFrame,
    calendar: Column,
    horizon_days: int = HORIZON_DAYS,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Recommend orders for rows of ``sku_id, product, stock, sales`` using average daily sales."""
    recommendations = with_recommendations(
        products.with_sales_rate(positions, calendar), horizon_days
    )
    return recommendations.select(
        *_STOCK_COLUMNS, *RECOMMENDATION_VALUE_COLUMNS, *extra_columns
    )


def baseline_recommendations(
    ledger: DataFrame,
    horizon_days: int = HORIZON_DAYS,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Recommend orders for every SKU in the ledger from its latest count, regardless of age.

    ``extra_columns`` lists additional columns of `products.build_sku_positions` to pass through.
    """
    positions, calendar = products.build_positions_and_calendar(ledger)
    return recommend_by_rate(positions, calendar, horizon_days, extra_columns)


def sku_order_list(ledger: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Return exactly one recommendation per SKU, summing sales across all its product names."""
    positions, calendar = products.build_positions_and_calendar(ledger)
    sku_totals = positions.groupBy(*_STOCK_COLUMNS).agg(F.sum("sales").alias("sales"))
    return recommend_by_rate(sku_totals, calendar, horizon_days)


def build_current_recommendations(
    positions: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Build analyst recommendations from the output of `products.get_current_positions`.

    Days of cover are smoothed, so a SKU with no stock and no sales gets a decision to order more,
    whereas the baseline decision is not to order.
    """
    recommendations = with_recommendations(
        positions, horizon_days, ordering.smoothed_days_of_cover
    )
    return recommendations.select(
        *_STOCK_COLUMNS, "sales", *RECOMMENDATION_VALUE_COLUMNS
    )


def risk_recommendations(
    positions: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Build analyst recommendations for overstocked SKUs in `products.get_current_positions`."""
    overstocked_df = products.filter_overstocked(positions)
    recommendations = with_recommendations(
        overstocked_df, horizon_days, ordering.smoothed_days_of_cover
    )
    current_sales = F.col("current_sales").alias("sales")
    return recommendations.select(
        *_STOCK_COLUMNS, current_sales, "category", *RECOMMENDATION_VALUE_COLUMNS
    )


def join_forecast(recommendations: DataFrame, forecast: DataFrame) -> DataFrame:
    """Add each SKU's ``predicted_sales``, or null if its history is too short to forecast."""
    return recommendations.join(
        forecast.select("sku_id", "predicted_sales"), "sku_id", "left"
    )


def with_forecast_orders(
    recommendations: DataFrame, forecast: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Add the forecast, the forecast-based order, and how much the rate-based order exceeds it.

    The forecast-based order is 0 when there is no forecast. The rate-based decision is unchanged.
    """
    forecast_order = ordering.order_quantity(
        F.col("predicted_sales"), F.col("stock"), horizon_days
    )
    return (
        join_forecast(recommendations, forecast)
        .withColumn("ml_recommended_order", forecast_order)
        .withColumn(
            "difference", F.col("recommended_order") - F.col("ml_recommended_order")
        )
    )


def compare_orders(forecast_orders: DataFrame) -> DataFrame:
    """Select the sales rate, the forecast and their order quantities for comparison."""
    return forecast_orders.select(
        *_STOCK_COLUMNS,
        "sales_per_day",
        "predicted_sales",
        "recommended_order",
        "ml_recommended_order",
        "difference",
    )


def sweep_order_horizons(
    recommendations: DataFrame, horizons: Sequence[int] = SWEEP_HORIZONS
) -> DataFrame:
    """Compute the number of orders and total units ordered for each horizon and decision."""
    order_quantity = ordering.order_quantity(
        F.col("sales_per_day"), F.col("stock"), F.col("target_days")
    )
    return (
        recommendations.withColumn("target_days", F.explode(F.lit(list(horizons))))
        .groupBy("target_days", "decision")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(order_quantity > 0).alias("ordering_rows"),
            F.sum(order_quantity).alias("order_units"),
        )
    )
