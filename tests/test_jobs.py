"""End-to-end tests for the batch jobs, using files on disk."""

import pytest
from shelfcast.plans import orders, quality
from shelfcast.plans.promotion import ModelRegistry, run_promotion_job
from shelfcast.settings import ModelSettings
from tests.support import (
    FEATURE_ROW_SCHEMA,
    STOCK_ROW_SCHEMA,
    SUPPLY_ROW_SCHEMA,
    DropFolders,
    day,
    make_ledger,
    make_file_name,
    collect_sorted_rows,
    table,
)

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
SMALL_FOREST = ModelSettings(trees=3, max_depth=2)


@pytest.fixture
def folders(tmp_path):
    """Create drop folders with six evening stock counts for one SKU."""
    drop_folders = DropFolders(tmp_path)
    for day_number, stock in enumerate([10, 8, 7, 6, 5, 4], 1):
        drop_folders.add_count(day_number, ["001", "A", stock])
        drop_folders.add_delivery(day_number, ["001", 0])
    return drop_folders


def read_csv_text(csv_dir):
    return "".join(part.read_text("utf-8") for part in sorted(csv_dir.glob("*.csv")))


def test_rerun_overwrites_skipped_sheets_report(spark, tmp_path):
    def run_header_check(*sheets):
        schema = "folder string, file_name string, headers array<string>"
        quality.check_headers(table(spark, schema, sheets), str(tmp_path))
        report_df = spark.read.parquet(f"{tmp_path}/skipped_sheets")
        return collect_sorted_rows(report_df, "folder", "file_name", "missing_columns")

    valid_sheet = ("supplies", "a", ["count", "sku_id"])
    assert run_header_check(
        valid_sheet,
        ("stocks", "a", valid_sheet[2]),
        ("supplies", "b", None),
        ("old", "c", []),
    ) == [
        ("stocks", "a", "product,qty"),
        ("supplies", "b", "count,sku_id"),
    ]
    assert run_header_check(valid_sheet) == []


def test_rerun_overwrites_quarantine(spark, tmp_path):
    def run_quarantine(*stock_rows):
        supplies_df = table(
            spark, SUPPLY_ROW_SCHEMA, [(make_file_name("p", 1), 2, "1", "-2")]
        )
        quarantine_df = quality.quarantine_lines(
            table(spark, STOCK_ROW_SCHEMA, stock_rows), supplies_df, str(tmp_path)
        )
        return collect_sorted_rows(quarantine_df, "row_idx", "reason", "dropped")

    cells = [(" ", "?"), ("1", "\t"), ("1", "1,5"), ("1", "0")]
    dated_rows = [
        (make_file_name("s", 1), row_idx, sku, None, qty)
        for row_idx, (sku, qty) in enumerate(cells, 2)
    ]
    assert run_quarantine(*dated_rows) == [
        (2, "no_sku", True),
        (3, "missing_quantity", False),
        (4, "unreadable_quantity", False),
    ]
    assert run_quarantine(("undated.xlsx", 9, None, None, None)) == [
        (9, "no_date", True)
    ]


def test_sync_open_orders_applies_inserts_updates_and_deletes(spark, tmp_path):
    def run_sync(stock_by_sku):
        ledger_df = make_ledger(
            spark, [(sku, 1, "A", stock) for sku, stock in stock_by_sku.items()]
        )
        report_df = orders.sync_open_orders(ledger_df, str(tmp_path))
        return collect_sorted_rows(
            report_df, "sku_id", "action", "old_order", "new_order"
        )

    assert {row[1] for row in run_sync({"a": -1, "b": -2, "c": -3, "d": 5})} == {
        "inserted"
    }
    updated_stock = {"a": -1, "b": -4, "c": 0, "d": -5}
    assert run_sync(updated_stock) == [
        ("a", "unchanged", 1, 1),
        ("b", "updated", 2, 4),
        ("c", "deleted", 3, None),
        ("d", "inserted", None, 5),
    ]
    assert {row[1] for row in run_sync(updated_stock)} == {"unchanged"}
    open_orders_df = orders.get_open_orders_table(spark, str(tmp_path)).read()
    assert collect_sorted_rows(open_orders_df, "sku_id") == [("a",), ("b",), ("d",)]


def test_single_date_rerun_preserves_other_history_dates(spark, tmp_path):
    def make_ledger_with_stock(stock):
        return make_ledger(
            spark, [("1", day_number, "A", stock) for day_number in (1, 2, 3)]
        )

    orders.store_history(make_ledger_with_stock(5), str(tmp_path))
    history_df = orders.store_history(
        make_ledger_with_stock(9), str(tmp_path), only_date=day(2)
    )
    assert collect_sorted_rows(history_df, "as_of_date", "stock") == [
        (day(1), 5),
        (day(2), 9),
        (day(3), 5),
    ]


@pytest.mark.parametrize("only_date", [None, day(2)], ids=["full run", "one date"])
def test_date_removed_from_ledger_is_deleted_from_history(spark, tmp_path, only_date):
    def make_ledger_for_days(*day_numbers):
        return make_ledger(
            spark, [("1", day_number, "A", 5) for day_number in day_numbers]
        )

    orders.store_history(make_ledger_for_days(1, 2, 3), str(tmp_path))
    history_df = orders.store_history(
        make_ledger_for_days(1, 3), str(tmp_path), only_date
    )
    assert collect_sorted_rows(history_df, "as_of_date") == [(day(1),), (day(3),)]


def test_simulation_reports_actual_and_simulated_daily_outcomes(spark, tmp_path):
    ledger_df = make_ledger(
        spark, [("1", 1, "A", 4), ("1", 2, "A", -2), ("1", 5, "B", -2)]
    )
    simulated_df = orders.run_policy_simulation(ledger_df, str(tmp_path))
    assert collect_sorted_rows(
        simulated_df, "date", "simulated_stock", "unmet_sales", "simulated_order"
    ) == [(day(1), 4, 0, 0), (day(2), 0, 2, 21), (day(5), 21, 0, 0)]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/daily_outcomes")) == [
        (day(1), 1, 0, 0, 4, 4),
        (day(2), 1, 1, 1, 0, 0),
        (day(5), 1, 1, 0, 0, 21),
    ]


def test_promotion_requires_degraded_model_and_better_candidate(spark, tmp_path):
    # Demand spikes once in week 3 and increases permanently in week 4.
    sales_by_day = {
        day_number: 50 if day_number == 15 or day_number > 21 else 5
        for day_number in range(0, 29)
    }
    rows = [
        (str(sku), day(n), 1, 1, sales)
        for n, sales in sales_by_day.items()
        for sku in range(5)
    ]
    features_df = table(spark, FEATURE_ROW_SCHEMA, rows)

    run_promotion_job(
        features_df.filter(features_df.date < day(15)), str(tmp_path), SMALL_FOREST
    )
    checks_df = run_promotion_job(features_df, str(tmp_path), SMALL_FOREST)
    assert collect_sorted_rows(
        checks_df, "week_start", "action", "candidate_version", "serving_version"
    ) == [
        (day(-6), "waiting", None, None),
        (day(1), "promoted", 1, 1),
        (day(8), "kept", None, 1),
        (day(15), "rejected", 2, 1),
        (day(22), "promoted", 3, 3),
    ]
    registry = ModelRegistry(spark, str(tmp_path))
    assert registry.model(3).holdout_mae == registry.last_check.candidate_mae < 45
