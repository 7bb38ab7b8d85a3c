"""Demand forecasts per SKU."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.common.fence import select_for_shuffle_reuse
from shelfcast.forecasting.features import LAG_FEATURES, drop_missing_lags, with_lags
from shelfcast.forecasting.models import DemandModel
from shelfcast.functions.ordering import clip_at_zero
from shelfcast.operators.recommendations import (
    baseline_recommendations,
    with_forecast_orders,
)
from shelfcast.settings import HORIZON_DAYS


def two_lag_mean() -> Column:
    """Return the mean of the two sales lags, a baseline prediction that needs no training."""
    return (F.col("lag_1") + F.col("lag_2")) / 2


def mean_forecast(scored_df: DataFrame) -> DataFrame:
    """Average actual and predicted sales per SKU. This summarizes history, not a future day."""
    return scored_df.groupBy("sku_id").agg(
        F.count("*").alias("feature_rows"),
        F.avg("sales").alias("mean_sales"),
        F.avg("predicted_sales").alias("predicted_sales"),
    )


def two_lag_mean_recommendations(
    ledger: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Build the final recommendations using `two_lag_mean` instead of a trained model."""
    lagged_df = select_for_shuffle_reuse(
        with_lags(ledger), "date", "product", "stock", "sales", *LAG_FEATURES
    )
    forecast_df = mean_forecast(
        drop_missing_lags(lagged_df).withColumn("predicted_sales", two_lag_mean())
    )
    baseline_df = baseline_recommendations(lagged_df, horizon_days)
    return with_forecast_orders(baseline_df, forecast_df, horizon_days)


def next_day_forecast(latest_lags_df: DataFrame, model: DemandModel) -> DataFrame:
    """Predict sales for the day after each SKU's last row, from `features.get_latest_lags`."""
    return model.predict(latest_lags_df.select("sku_id", "last_date", *LAG_FEATURES))


def recursive_forecast(
    latest_lags_df: DataFrame, model: DemandModel, days: int = HORIZON_DAYS
) -> DataFrame:
    """Return one row per SKU and forecast day, feeding each prediction back as the next day's lag.

    ``order_so_far`` is the shortfall of the latest stock against cumulative predicted demand. The
    steps are chained projections over `features.get_latest_lags`, so they run in a single stage.
    """
    state_df = latest_lags_df.withColumn("demand", F.lit(0.0))
    for step in range(1, days + 1):
        prediction = F.col("predicted_sales")
        cumulative_demand = F.col("demand") + prediction
        step_forecast = F.struct(
            F.lit(step).alias("step"),
            F.date_add("last_date", step).alias("forecast_date"),
            "stock",
            *LAG_FEATURES,
            prediction,
            clip_at_zero(cumulative_demand - F.col("stock")).alias("order_so_far"),
        )
        state_df = model.predict(state_df).select(
            "sku_id",
            "last_date",
            "stock",
            prediction.alias("lag_1"),
            F.col("lag_1").alias("lag_2"),
            cumulative_demand.alias("demand"),
            *_day_columns(step - 1),
            step_forecast.alias(f"day_{step}"),
        )
    return state_df.select("sku_id", F.inline(F.array(*_day_columns(days))))


def _day_columns(days: int) -> list[str]:
    return [f"day_{step}" for step in range(1, days + 1)]
