"""MLlib sales regression models, fitted on the full, unaggregated training data.

MLlib's random sampling depends on partitioning and row order. Both are derived only from the data
and its row count, so the same input produces the same model on any cluster.
"""

import math
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml import PredictionModel, Predictor
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.common.concurrency import ACTIONS_AT_ONCE
from shelfcast.common.storage import cached
from shelfcast.forecasting.features import LAG_FEATURES
from shelfcast.operators.cleaning import SKU_DATE_KEY
from shelfcast.settings import DEFAULT_MODEL, ModelSettings

# Every task reports statistics for all tree nodes, so scale task size with the data in this range.
_MIN_ROWS_PER_TASK = 6_000
_MAX_ROWS_PER_TASK = 1_000_000
# Forest training caches a few hundred bytes per row and rescans them for every tree level.
_MAX_CACHED_ROWS_PER_CORE = 2_000_000
# Maximum number of grid cells in the broadcast prediction lookup table.
_MAX_CELLS = 100_000


class InsufficientHistoryError(ValueError):
    """Raised when there are too few feature rows to train and evaluate a model."""


@dataclass(frozen=True)
class DemandModel:
    """A fitted regressor with its training statistics and prediction bounds."""

    regressor: PredictionModel
    features: Sequence[str]
    train_rows: int
    mean_sales: float
    min_prediction: float
    max_prediction: float

    def predict(self, df: DataFrame, output_col: str = "predicted_sales") -> DataFrame:
        """Add predictions to a DataFrame containing the model's features, without a shuffle."""
        scored_df = self.regressor.transform(_assemble_features(df, self.features))
        bounded = F.least(
            F.greatest("prediction", F.lit(self.min_prediction)),
            F.lit(self.max_prediction),
        )
        return scored_df.select(*df.columns, bounded.alias(output_col))

    def predict_by_cell(self, df: DataFrame) -> DataFrame:
        """Compute `predict` for a tree model using a lookup join instead of per-row traversal.

        The split thresholds divide the feature space into grid cells with constant predictions, so
        only one point per cell is scored. The bin count bounds the grid size regardless of input.
        """
        debug_string = self.regressor.toDebugString
        thresholds = {
            name: sorted(
                {
                    0.0,
                    *map(
                        float,
                        re.findall(rf"\(feature {index} <= (\S+)\)", debug_string),
                    ),
                }
            )
            for index, name in enumerate(self.features)
        }
        if math.prod(len(cutoffs) + 1 for cutoffs in thresholds.values()) > _MAX_CELLS:
            return self.predict(df)

        join_keys = [f"{name}_cell" for name in self.features]
        binned_df = df
        grid_df = df.sparkSession.range(1, numPartitions=1).select()
        for key, (name, cutoffs) in zip(join_keys, thresholds.items()):
            # Tree splits include their upper bound, whereas Bucketizer includes the lower bound.
            edges = [math.nextafter(threshold, math.inf) for threshold in cutoffs]
            bucketizer = Bucketizer(
                splits=[-math.inf, *edges, math.inf], inputCol="_x", outputCol=key
            )
            binned_df = bucketizer.transform(
                binned_df.withColumn("_x", F.coalesce(name, F.lit(math.nan)))
            )
            grid_df = grid_df.select(
                "*", F.posexplode(F.lit([cutoffs[0], *edges])).alias(key, name)
            )
        lookup_df = F.broadcast(self.predict(grid_df).drop(*self.features))
        return binned_df.join(lookup_df, join_keys, "left").select(
            *df.columns, "predicted_sales"
        )


@dataclass(frozen=True)
class TrainingSet:
    """Training features and ``label``, partitioned and sorted for MLlib, with sales statistics."""

    rows: DataFrame
    count: int
    mean_sales: float
    least_sales: float
    greatest_sales: float


@contextmanager
def prepare_training_set(
    df: DataFrame, feature_cols: Sequence[str] = LAG_FEATURES
) -> Iterator[TrainingSet]:
    """Repartition, sort and cache the data once for all models fitted in the ``with`` block."""
    count, mean_sales, min_sales, max_sales = df.agg(
        F.count("*"), F.avg("sales"), F.min("sales"), F.max("sales")
    ).first()
    if not count:
        raise InsufficientHistoryError(
            "no training rows are left after the holdout: a model needs at least two feature "
            "rows, and a SKU has its first on the third day on which it is counted"
        )
    num_tasks = math.ceil(
        max(math.sqrt(count / _MIN_ROWS_PER_TASK), count / _MAX_ROWS_PER_TASK)
    )
    prepared_df = (
        df.repartition(num_tasks, *SKU_DATE_KEY)
        .select(*feature_cols, F.col("sales").alias("label"))
        .sortWithinPartitions(*feature_cols, "label")
    )
    with cached(prepared_df):
        yield TrainingSet(prepared_df, count, mean_sales, min_sales, max_sales)


def fit_forest(
    train_data: DataFrame | TrainingSet,
    feature_cols: Sequence[str] = LAG_FEATURES,
    settings: ModelSettings = DEFAULT_MODEL,
) -> DemandModel:
    """Fit a random forest on bootstrap samples, considering all features at every split."""
    forest = RandomForestRegressor(
        numTrees=settings.trees,
        seed=settings.seed,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        featureSubsetStrategy="all",
    )
    return _fit(forest, train_data, feature_cols)


def max_concurrent_forests(df: DataFrame) -> int:
    """Return how many forests can train concurrently on data up to this size without eviction."""
    max_cached_rows = (
        df.sparkSession.sparkContext.defaultParallelism * _MAX_CACHED_ROWS_PER_CORE
    )
    return max(1, min(ACTIONS_AT_ONCE, max_cached_rows // max(1, df.count())))


def fit_boosted_trees(
    train_data: DataFrame | TrainingSet,
    feature_cols: Sequence[str] = LAG_FEATURES,
    settings: ModelSettings = DEFAULT_MODEL,
) -> DemandModel:
    """Fit a small ensemble of shallow gradient-boosted trees."""
    gbt = GBTRegressor(
        maxIter=8,
        maxDepth=4,
        stepSize=0.2,
        seed=settings.seed,
        maxBins=settings.max_bins,
    )
    return _fit(gbt, train_data, feature_cols)


def fit_least_squares(
    train_data: DataFrame | TrainingSet, feature_cols: Sequence[str] = LAG_FEATURES
) -> DemandModel:
    """Fit OLS with an intercept. Unlike the tree models, its predictions are not clipped."""
    return _fit(
        LinearRegression(solver="normal"), train_data, feature_cols, bounded=False
    )


def _fit(
    estimator: Predictor,
    train_data: DataFrame | TrainingSet,
    feature_cols: Sequence[str],
    bounded: bool = True,
) -> DemandModel:
    if not isinstance(train_data, TrainingSet):
        with prepare_training_set(train_data, feature_cols) as training_set:
            return _fit(estimator, training_set, feature_cols, bounded)
    regressor = estimator.fit(_assemble_features(train_data.rows, feature_cols))
    bounds = (
        (train_data.least_sales, train_data.greatest_sales)
        if bounded
        else (-math.inf, math.inf)
    )
    return DemandModel(
        regressor, tuple(feature_cols), train_data.count, train_data.mean_sales, *bounds
    )


def _assemble_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)
