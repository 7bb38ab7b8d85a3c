"""Tests for features, train/test splits and models on small datasets with known results."""

import itertools
import math
import threading

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfcast.forecasting import features, forecasts, models, splits
from shelfcast.forecasting.least_absolute import least_absolute_error_fit
from shelfcast.forecasting.models import InsufficientHistoryError
from shelfcast.forecasting.smoothing import fit_exponential_smoothing
from shelfcast.forecasting.training import train_demand_model, train_with_date_split
from tests.support import (
    FEATURE_ROW_SCHEMA,
    day,
    make_ledger,
    collect_sorted_rows,
    table,
)


def make_demand_rows(skus=60, days=21):
    """Generate feature rows with a nonlinear target: sales are the larger lag plus small noise."""
    rng = np.random.default_rng(7)
    return [
        (f"{sku:03d}", day(day_number), *lags, max(lags) + rng.random())
        for sku in range(skus)
        for day_number in range(1, days + 1)
        for lags in [rng.integers(0, 10, 2).tolist()]
    ]


@pytest.fixture(scope="module")
def training(spark):
    return train_demand_model(table(spark, FEATURE_ROW_SCHEMA, make_demand_rows()))


def test_lags_are_row_based_and_partitioned_by_sku(spark):
    stock_counts = [
        ("1", 1, "A", 20),
        ("1", 2, "A", 15),
        ("1", 9, "B", 9),
        ("2", 1, "C", 7),
        ("2", 2, "C", 6),
    ]
    ledger_df = make_ledger(spark, [*stock_counts, ("3", 1, "D", 1)])
    features_df = features.build_lag_features(ledger_df)
    assert collect_sorted_rows(features_df, *features.MODEL_INPUT_COLUMNS) == [
        ("1", day(9), 5, 0, 6)
    ]
    latest_lags_df = features.get_latest_lags(features.with_lags(ledger_df))
    assert collect_sorted_rows(latest_lags_df) == [
        ("1", day(9), 9, 6, 5),
        ("2", day(2), 6, 1, 0),
    ]


@pytest.mark.parametrize(
    ("share", "test_rows"), [(0.2, 20), (0.07, 7), (0.255, 26), (0.999, 100)]
)
def test_holdout_takes_last_rows_in_lexicographic_order(
    spark, many_partitions, share, test_rows
):
    keys = sorted(
        (str(sku), day(day_number)) for sku in range(25) for day_number in range(1, 5)
    )
    features_df = table(
        spark, FEATURE_ROW_SCHEMA, [(*key, 0, 0, 0) for key in reversed(keys)]
    )
    expected = [(*key, "test" if key in keys[-test_rows:] else "train") for key in keys]
    assert (
        collect_sorted_rows(
            splits.holdout_split(features_df, share), "sku_id", "date", "split"
        )
        == expected
    )

    numbered_rows = collect_sorted_rows(
        splits.with_holdout_positions(features_df, share),
        "position",
        "sku_id",
        "date",
        "split",
    )
    assert numbered_rows == [
        (position, *row) for position, row in enumerate(expected, 1)
    ]


def test_two_rows_are_enough_to_train_and_test(spark):
    features_df = table(
        spark, FEATURE_ROW_SCHEMA, [("1", day(3), 6, 5, 7), ("1", day(4), 7, 6, 8)]
    )
    assert collect_sorted_rows(train_demand_model(features_df).holdout_error()) == [
        (1, 1, 1, 1)
    ]


@pytest.mark.parametrize("count", [0, 1])
def test_fewer_than_two_rows_raises_insufficient_history(spark, count):
    features_df = table(spark, FEATURE_ROW_SCHEMA, [("1", day(3), 6, 5, 7)][:count])
    with pytest.raises(InsufficientHistoryError, match="two feature rows"):
        train_demand_model(features_df)
    with pytest.raises(InsufficientHistoryError, match="two feature rows"):
        least_absolute_error_fit(splits.holdout_split(features_df))
    with pytest.raises(InsufficientHistoryError):
        train_with_date_split(features_df.selectExpr("*", "0d prev_stock", "0d supply"))


def test_forest_learns_known_function(training):
    metrics = training.holdout_error().first()
    assert (metrics.train_rows, metrics.test_rows) == (1008, 252)
    assert metrics.mae < 0.25 * metrics.constant_mae


def test_model_is_independent_of_row_order_partitioning_and_test_labels(
    spark, training
):
    rows = make_demand_rows()
    corrupted_rows = rows[:1008] + [(*row[:4], 1e6) for row in rows[1008:]]
    retrained = train_demand_model(
        table(spark, FEATURE_ROW_SCHEMA, reversed(corrupted_rows)).repartition(7)
    )
    columns = ("sku_id", "date", "predicted_sales")
    assert collect_sorted_rows(retrained.scored(), *columns) == collect_sorted_rows(
        training.scored(), *columns
    )


def make_feature_df(spark, num_rows, lag_expr, sales_expr):
    columns = [
        "string(id) sku_id",
        "date'2024-01-01' date",
        f"double({lag_expr}) lag_1",
        "0d lag_2",
    ]
    return (
        spark.range(num_rows)
        .selectExpr(*columns)
        .withColumn("sales", F.expr(f"double({sales_expr})"))
    )


def test_forest_distinguishes_closely_spaced_large_lags(spark):
    trained = train_demand_model(
        make_feature_df(spark, 20_000, "1000 + id % 60", "lag_1")
    )
    metrics = trained.holdout_error().first()
    assert metrics.mae < 0.05 and metrics.constant_mae > 14
    assert trained.model.regressor.getBootstrap()


def test_scoring_and_training_use_same_feature_values(spark):
    trained = train_demand_model(
        make_feature_df(spark, 900, "18 + id % 3", "if(lag_1 = 18, 0, 100)")
    )
    predictions_df = trained.scored().select("lag_1", "predicted_sales").distinct()
    assert collect_sorted_rows(predictions_df) == [(18, 0), (19, 100), (20, 100)]


def test_recursive_forecast_uses_previous_predictions_as_lags(spark, training):
    schema = "sku_id string, last_date date, stock double, lag_1 double, lag_2 double"
    forecast_df = forecasts.recursive_forecast(
        table(spark, schema, [("1", day(9), 12, 2, 5)]), training.model
    )
    rescored_rows = (
        training.model.predict(forecast_df, "again").orderBy("step").collect()
    )

    lags, cumulative_demand = (2, 5), 0
    assert [(row.step, row.forecast_date) for row in rescored_rows] == [
        (n, day(9 + n)) for n in range(1, 8)
    ]
    for row in rescored_rows:
        cumulative_demand += row.again
        assert (row.lag_1, row.lag_2, row.predicted_sales) == (*lags, row.again)
        assert row.order_so_far == max(0, cumulative_demand - 12)
        lags = (row.again, row.lag_1)


def brute_force_min_error(points):
    """Return the minimum MAE of a linear fit by trying every combination of three points.

    At least one optimal fit passes through as many points as it has coefficients.
    """
    design_matrix = np.c_[np.ones(len(points)), points[:, :2]]
    sales = points[:, 2]
    fits = [
        np.linalg.lstsq(design_matrix[list(indices)], sales[list(indices)])[0]
        for indices in itertools.combinations_with_replacement(range(len(points)), 3)
    ]
    return min(np.abs(design_matrix @ fit - sales).mean() for fit in fits)


@pytest.mark.parametrize(
    "shape",
    [
        pytest.param(lambda p: p, id="heavy tails"),
        pytest.param(
            lambda p: np.c_[p[:, :2], 1 + 2 * p[:, 0] - p[:, 1]], id="exact plane"
        ),
        pytest.param(lambda p: p[:, [0, 0, 2]], id="equal lags"),
        pytest.param(lambda p: p * [1e6, 0, 1], id="huge and constant lags"),
        pytest.param(lambda p: p * [1, 1, 0], id="no sales"),
        pytest.param(lambda p: p[:1] + 1, id="one row"),
    ],
)
def test_linear_fit_minimizes_absolute_error(spark, shape):
    points = shape(np.floor(np.random.default_rng(2).pareto(1, (24, 3)) * 3))
    rows = [(*point, "train") for point in points.tolist()] + [(1, 1, 1e9, "test")]
    schema = "lag_1 double, lag_2 double, sales double, split string"
    fit = least_absolute_error_fit(table(spark, schema, rows)).first()

    predicted = fit.intercept + points[:, :2] @ [fit.weight_1, fit.weight_2]
    assert (fit.train_rows, fit.test_rows) == (len(points), 1) and math.isfinite(
        fit.test_mae
    )
    assert fit.train_mae == pytest.approx(
        np.abs(predicted - points[:, 2]).mean(), abs=1e-9
    )
    assert fit.train_mae <= brute_force_min_error(points) * 1.002 + 1e-7


def test_smoothing_selects_smallest_weight_for_constant_sales(spark):
    steady_history = [
        ("steady", day_number, "A", 100 - 0.3 * day_number)
        for day_number in range(1, 9)
    ]
    short_history = [("short", 1, "B", 5), ("short", 2, "B", 4)]
    fits_df = fit_exponential_smoothing(
        make_ledger(spark, steady_history + short_history)
    )
    assert collect_sorted_rows(fits_df) == [("steady", 7, 0.1, 0, pytest.approx(0.3))]


def test_large_week_is_written_to_multiple_files(spark, monkeypatch):
    monkeypatch.setattr(features, "ROWS_PER_WEEKLY_FILE", 10)
    weekly_df = features.materialize_by_week(
        table(spark, FEATURE_ROW_SCHEMA, make_demand_rows(skus=5, days=7))
    )
    assert collect_sorted_rows(
        weekly_df.groupBy(F.input_file_name()).count(), "count"
    ) == [(5,), *[(10,)] * 3]


@pytest.mark.parametrize(
    "store",
    [
        features.materialize_features,
        features.materialize_lagged_ledger,
        features.materialize_by_week,
    ],
)
def test_materializing_model_inputs_temporarily_lowers_max_partition_bytes(
    spark, monkeypatch, store
):
    conf_key = "spark.sql.files.maxPartitionBytes"
    isolated_session = spark.newSession()
    isolated_session.conf.unset(conf_key)
    monkeypatch.setattr(
        features, "materialize", lambda *_: isolated_session.conf.get(conf_key, None)
    )
    assert (
        store(features.with_lags(make_ledger(isolated_session, [("1", 1, "A", 20)])))
        == "8m"
    )
    assert isolated_session.conf.get(conf_key, None) is None


def test_predict_by_cell_matches_predict_at_and_near_thresholds(spark, training):
    thresholds = [i / 2 for i in range(-1, 21)]
    adjacent_values = [
        math.nextafter(threshold, direction)
        for threshold in thresholds
        for direction in (-math.inf, math.inf)
    ]
    lags = itertools.product(
        [*thresholds, *adjacent_values, -1e300, math.inf], repeat=2
    )
    features_df = table(
        spark, FEATURE_ROW_SCHEMA, [("1", day(3), *pair, 0) for pair in lags]
    )
    assert collect_sorted_rows(
        training.model.predict_by_cell(features_df)
    ) == collect_sorted_rows(training.model.predict(features_df))


@pytest.mark.parametrize("lag", [None, math.nan])
def test_predict_by_cell_raises_on_missing_lag(spark, training, lag):
    features_df = table(spark, FEATURE_ROW_SCHEMA, [("1", day(3), lag, 0, 0)])
    with pytest.raises((Py4JJavaError, PySparkException)):
        training.model.predict_by_cell(features_df).collect()
