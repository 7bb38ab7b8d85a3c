"""Queries that train a demand model. Training is deterministic for a given input."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.common.storage import create_temp_dir
from shelfcast.forecasting import (
    errors,
    features,
    forecasts,
    least_absolute,
    selection,
    splits,
    training,
)
from shelfcast.operators import recommendations, reports
from shelfcast.operators.products import get_current_positions
from shelfcast.plans import evaluation, promotion, scoring
from shelfcast.queries.features import calendar_demand_features, lag_features
from shelfcast.queries.ledger import sales_ledger


def train_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a single demand model across all SKUs and return its holdout error."""
    return _train_model(spark, data_dir).holdout_error()


def predict_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every feature row with the model's prediction."""
    return _train_model(spark, data_dir).scored()


def mean_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each SKU's demand as the mean prediction over its history."""
    return _train_model(spark, data_dir).forecast()


def forecast_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the model's daily error and bias alongside a naive baseline."""
    return errors.errors_by_group(predict_sales(spark, data_dir), "date", "split")


def ml_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return baseline recommendations with the forecast, model-based order and order difference."""
    lagged_df, training_result = _build_features_and_train(spark, data_dir)
    baseline_df = recommendations.baseline_recommendations(lagged_df)
    return recommendations.with_forecast_orders(baseline_df, training_result.forecast())


def current_ml_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest date's recommendations with the forecast and model-based order."""
    return _build_current_forecast_orders(spark, data_dir).drop("difference")


def compare_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rate-based and model-based orders for the SKUs counted on the latest date."""
    return recommendations.compare_orders(
        _build_current_forecast_orders(spark, data_dir)
    )


def top_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 rows where the rate-based order most exceeds the model-based order."""
    return reports.top_disagreement(compare_orders(spark, data_dir))


def recursive_week_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each of the next seven days, with the order needed to cover cumulative demand."""
    lagged_df, training_result = _build_features_and_train(spark, data_dir)
    return forecasts.recursive_forecast(
        features.get_latest_lags(lagged_df), training_result.model
    )


def saved_model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the model, then forecast the next day for each SKU."""
    temp_dir = create_temp_dir(spark, "saved-model")
    lagged_df = features.materialize_lagged_ledger(sales_ledger(spark, data_dir))
    scoring.run_training_job(features.drop_missing_lags(lagged_df), f"{temp_dir}/model")
    return scoring.run_scoring_job(lagged_df, f"{temp_dir}/model", temp_dir)


def later_dates_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions from a four-feature model using a chronological train/test split."""
    features_df = calendar_demand_features(spark, data_dir)
    return evaluation.run_later_dates_test(
        features_df, create_temp_dir(spark, "later-dates")
    )


def weekly_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's predictions from a model retrained on all earlier weeks."""
    return evaluation.run_weekly_backtest(
        lag_features(spark, data_dir), create_temp_dir(spark, "backtest")
    )


def monitored_model_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the serving model's weekly error and any retraining or promotion it triggered."""
    return promotion.run_promotion_job(
        lag_features(spark, data_dir), create_temp_dir(spark, "registry")
    )


def demand_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare boosted trees and a linear model against the random forest by holdout error."""
    return selection.compare_models(
        features.materialize_features(sales_ledger(spark, data_dir))
    )


def least_absolute_error_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear demand model that minimizes mean absolute error on the training set."""
    split_df = splits.holdout_split(
        features.materialize_features(sales_ledger(spark, data_dir))
    )
    return least_absolute.least_absolute_error_fit(split_df)


def _train_model(spark: SparkSession, data_dir: str) -> training.TrainingResult:
    return training.train_demand_model(
        features.materialize_features(sales_ledger(spark, data_dir))
    )


def _build_features_and_train(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, training.TrainingResult]:
    lagged_df = features.materialize_lagged_ledger(sales_ledger(spark, data_dir))
    return lagged_df, training.train_demand_model(features.drop_missing_lags(lagged_df))


def _build_current_forecast_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    lagged_df, training_result = _build_features_and_train(spark, data_dir)
    current_df = recommendations.build_current_recommendations(
        get_current_positions(lagged_df)
    )
    return recommendations.with_forecast_orders(current_df, training_result.forecast())
