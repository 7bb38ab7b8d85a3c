"""Tests for the model queries on sample data: holdout accuracy and cross-query consistency."""

import numpy as np
import pytest

from shelfcast.queries import models, recommendations
from tests.support import assert_same_table, run_sql


@pytest.fixture(scope="module")
def larger_sample(test_data):
    return str(test_data / "sf0.01")


@pytest.fixture(scope="module")
def predictions(spark, data_dir):
    return models.predict_sales(spark, data_dir).toArrow()


def error_ratio(pdf, baseline):
    """Return the ratio of the prediction MAE to the MAE of a constant baseline."""
    return (pdf.predicted_sales - pdf.sales).abs().mean() / (
        baseline - pdf.sales
    ).abs().mean()


def test_forest_outperforms_mean_baseline_on_holdout_skus(spark, larger_sample):
    predictions_pdf = models.predict_sales(spark, larger_sample).toArrow().to_pandas()
    train_pdf = predictions_pdf[predictions_pdf.split == "train"]
    test_pdf = predictions_pdf[predictions_pdf.split == "test"]
    assert error_ratio(test_pdf, train_pdf.sales.mean()) < 0.75
    assert train_pdf.predicted_sales.mean() == pytest.approx(
        train_pdf.sales.mean(), rel=0.15
    )
    sku_means_pdf = predictions_pdf.groupby("sku_id")[
        ["sales", "predicted_sales"]
    ].mean()
    assert error_ratio(sku_means_pdf, train_pdf.sales.mean()) < 0.6


def test_mae_is_consistent_across_queries(spark, predictions, data_dir):
    test_pdf = predictions.to_pandas().query("split == 'test'")
    expected_mae = pytest.approx(
        (test_pdf.predicted_sales - test_pdf.sales).abs().mean(), rel=1e-12
    )
    assert models.train_demand_model(spark, data_dir).first().mae == expected_mae
    comparison_df = models.demand_model_selection(spark, data_dir)
    assert comparison_df.where("model = 'forest'").first().mae == expected_mae
    daily_errors_pdf = (
        models.forecast_error_monitor(spark, data_dir)
        .where("split = 'test'")
        .toPandas()
    )
    assert (
        np.average(daily_errors_pdf.mae, weights=daily_errors_pdf.row_count)
        == expected_mae
    )


def test_forecast_equals_mean_prediction_per_sku(spark, predictions, data_dir):
    expected = predictions.group_by("sku_id").aggregate(
        [("date", "count"), ("sales", "mean"), ("predicted_sales", "mean")]
    )
    columns = ["sku_id", "feature_rows", "mean_sales", "predicted_sales"]
    assert_same_table(
        models.mean_forecast(spark, data_dir), expected.rename_columns(columns)
    )


def with_model_orders(baseline_sql, predictions, data_dir):
    baseline_pdf = run_sql(baseline_sql, data_dir).to_pandas()
    forecast = baseline_pdf.sku_id.map(
        predictions.to_pandas().groupby("sku_id").predicted_sales.mean()
    )
    order_qty = (forecast * 7 - baseline_pdf.stock).clip(lower=0).fillna(0)
    return baseline_pdf.assign(
        predicted_sales=forecast,
        ml_recommended_order=order_qty,
        difference=baseline_pdf.recommended_order - order_qty,
    )


def test_ml_recommendations_add_model_orders_to_baseline(spark, predictions, data_dir):
    expected = with_model_orders(
        recommendations.BASELINE_RECOMMENDATIONS_SQL, predictions, data_dir
    )
    assert_same_table(models.ml_recommendations(spark, data_dir), expected)
