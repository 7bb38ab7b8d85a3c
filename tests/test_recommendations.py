"""Tests for baseline and forecast order recommendations against hand-computed values."""

import math

from shelfcast.operators import history, recommendations, reports
from shelfcast.operators.products import get_current_positions
from tests.support import (
    assert_same_table,
    day,
    make_ledger,
    collect_sorted_rows,
    table,
)

RENAMED_PRODUCT_ROWS = [
    ("1", 1, "A", 20),
    ("1", 2, "A", 16),
    ("1", 3, "B", 14),
    ("1", 4, "B", 12),
]


def test_baseline_order_covers_the_horizon(spark):
    ledger = make_ledger(spark, [("1", 1, "A", 13), ("1", 2, "A", 8)])
    assert collect_sorted_rows(recommendations.baseline_recommendations(ledger)) == [
        ("1", "A", 8, 2.5, 3.2, "increase_order", 9.5)
    ]
    two_week_orders = recommendations.baseline_recommendations(ledger, horizon_days=14)
    assert collect_sorted_rows(two_week_orders, "recommended_order") == [(27,)]


def test_renamed_product_has_duplicate_rows_unless_aggregated_by_sku(spark):
    ledger = make_ledger(spark, RENAMED_PRODUCT_ROWS)
    per_name_row = ("1", "B", 12, 1, 12, "reduce_order", 0)
    assert collect_sorted_rows(recommendations.baseline_recommendations(ledger)) == [
        per_name_row,
        per_name_row,
    ]
    per_sku_row = ("1", "B", 12, 2, 6, "normal_order", 2)
    assert collect_sorted_rows(recommendations.sku_order_list(ledger)) == [per_sku_row]


def test_current_recommendations_use_latest_date_and_finite_days_of_stock(spark):
    ledger = make_ledger(spark, [("gone", 1, "A", 5), ("empty", 2, "B", 0)])
    columns = ("sku_id", "days_of_stock", "decision")
    assert collect_sorted_rows(
        recommendations.baseline_recommendations(ledger), *columns
    ) == [
        ("empty", math.inf, "no_order"),
        ("gone", math.inf, "no_order"),
    ]
    current = recommendations.build_current_recommendations(
        get_current_positions(ledger)
    )
    assert collect_sorted_rows(current, *columns) == [("empty", 0, "increase_order")]


def test_overstock_check_uses_only_current_product_name(spark):
    ledger = make_ledger(
        spark, [("1", 1, "A", 44), ("1", 2, "A", 14), ("1", 3, "B", 11)]
    )
    assert collect_sorted_rows(
        recommendations.risk_recommendations(get_current_positions(ledger))
    ) == [
        ("1", "B", 11, 3, "slow", 1, 11 / 1.0001, "reduce_order", 0),
        ("1", "B", 11, 3, "slow", 10, 11 / 10.0001, "increase_order", 59),
    ]


def test_ml_order_is_zero_when_forecast_is_missing(spark):
    ledger = make_ledger(spark, [("known", 1, "A", 4), ("new", 1, "B", -3)])
    forecast = table(spark, "sku_id string, predicted_sales double", [("known", 2)])
    orders = recommendations.with_forecast_orders(
        recommendations.baseline_recommendations(ledger), forecast
    )
    ranked = reports.top_disagreement(recommendations.compare_orders(orders))
    columns = (
        "position",
        "sku_id",
        "predicted_sales",
        "ml_recommended_order",
        "difference",
    )
    assert collect_sorted_rows(ranked, *columns) == [
        (1, "new", None, 0, 3),
        (2, "known", 2, 10, -10),
    ]


def test_recommendation_history_is_point_in_time_correct(spark):
    counts = [*RENAMED_PRODUCT_ROWS, ("2", 2, "C", 5), ("3", 9, "D", 1)]
    full_history = history.build_recommendation_history(make_ledger(spark, counts))
    for as_of_day in (3, 9):
        as_of_ledger = make_ledger(
            spark, [count for count in counts if count[1] <= as_of_day]
        )
        expected = recommendations.sku_order_list(as_of_ledger).drop("product")
        snapshot = full_history.filter(full_history.as_of_date == day(as_of_day))
        assert_same_table(snapshot.select(*expected.columns), expected)
