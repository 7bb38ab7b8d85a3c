"""Training, scoring and evaluation of the global demand model shared by all SKUs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.forecasting import splits
from shelfcast.forecasting.errors import mean_absolute_error
from shelfcast.forecasting.features import CALENDAR_FEATURES
from shelfcast.forecasting.forecasts import mean_forecast
from shelfcast.forecasting.models import DemandModel, fit_forest
from shelfcast.settings import DEFAULT_MODEL, ModelSettings


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model with its settings and input feature rows, labelled by ``split``."""

    model: DemandModel
    settings: ModelSettings
    rows: DataFrame

    def scored(self) -> DataFrame:
        """Return all feature rows, including training rows, with ``predicted_sales``."""
        return self.model.predict_by_cell(self.rows)

    def forecast(self) -> DataFrame:
        """Return each SKU's mean prediction over its history."""
        return mean_forecast(self.scored())

    def holdout_error(self) -> DataFrame:
        """Return one row with the test MAE of the model and of a training-mean baseline."""
        return self.model.predict(splits.get_test_rows(self.rows)).agg(
            F.lit(self.model.train_rows).cast("long").alias("train_rows"),
            F.count("*").alias("test_rows"),
            mean_absolute_error(F.col("predicted_sales")).alias("mae"),
            mean_absolute_error(F.lit(self.model.mean_sales)).alias("constant_mae"),
        )


def train_demand_model(
    features_df: DataFrame, settings: ModelSettings = DEFAULT_MODEL
) -> TrainingResult:
    """Fit a random forest on both lag features, holding out the last rows by SKU and date.

    ``features_df`` is scanned several times and should be materialized. Raises
    `InsufficientHistoryError` if there are fewer than two rows.
    """
    split_df = splits.holdout_split(features_df, settings.test_share)
    model = fit_forest(splits.get_train_rows(split_df), settings=settings)
    return TrainingResult(model, settings, split_df)


def train_with_date_split(
    features_df: DataFrame, settings: ModelSettings = DEFAULT_MODEL
) -> TrainingResult:
    """Fit a random forest on the four calendar features, holding out the latest dates.

    ``features_df`` is scanned several times and should be materialized. Raises
    `InsufficientHistoryError` if there are fewer than two dates.
    """
    split_df = splits.split_by_date(features_df, settings.test_share)
    model = fit_forest(splits.get_train_rows(split_df), CALENDAR_FEATURES, settings)
    return TrainingResult(model, settings, split_df)
