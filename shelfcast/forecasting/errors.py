"""Forecast error metrics and naive baselines for model evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.forecasting.forecasts import two_lag_mean
from shelfcast.forecasting.splits import get_train_rows


def mean_absolute_error(prediction: Column) -> Column:
    """Return an aggregate expression for the MAE of ``prediction`` against ``sales``."""
    return F.avg(F.abs(prediction - F.col("sales")))


def naive_forecast_errors(split_df: DataFrame) -> DataFrame:
    """Compute the MAE of four naive baselines on the train and test splits."""
    predictions = {
        "zero": F.lit(0.0),
        "train_mean": F.col("mean_sales"),
        "last_value": F.col("lag_1"),
        "two_lag_mean": two_lag_mean(),
    }
    mean_sales = get_train_rows(split_df).select(F.zeroifnull(F.avg("sales"))).scalar()
    mae_exprs = [
        mean_absolute_error(expr).alias(name) for name, expr in predictions.items()
    ]
    return (
        split_df.withColumn("mean_sales", mean_sales)
        .groupBy("split")
        .agg(F.count("*").alias("row_count"), *mae_exprs)
        .unpivot(["split", "row_count"], list(predictions), "method", "mae")
        .select("method", "split", "row_count", "mae")
    )


def errors_by_group(scored_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute per-group MAE and bias of ``predicted_sales``, plus the last-value baseline MAE."""
    return scored_df.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"),
        F.avg("sales").alias("mean_sales"),
        mean_absolute_error(F.col("lag_1")).alias("naive_mae"),
        mean_absolute_error(F.col("predicted_sales")).alias("mae"),
        F.avg(F.col("predicted_sales") - F.col("sales")).alias("bias"),
    )
