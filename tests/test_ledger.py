"""Tests for cleaning, daily snapshot selection and sales inference."""

from pyspark.sql import functions as F

from shelfcast.operators import audits, cleaning, ledger, spells
from tests.support import (
    STOCK_ROW_SCHEMA,
    SUPPLY_ROW_SCHEMA,
    day,
    make_ledger,
    make_file_name,
    collect_sorted_rows,
    table,
)


def build_snapshots(spark, rows):
    lines_df = cleaning.parse_stock_lines(table(spark, STOCK_ROW_SCHEMA, rows))
    return cleaning.main_snapshots(cleaning.deduplicate_stock_lines(lines_df))


def make_stock_count_rows(*stocks_by_day):
    return [
        (make_file_name("вечер", day_number), 2, "1", "A", str(stock))
        for day_number, stock in stocks_by_day
    ]


def build_daily_supplies(spark, *units_by_day):
    rows = [
        (make_file_name("p", n), row_idx, "1", str(units))
        for row_idx, (n, units) in enumerate(units_by_day)
    ]
    return cleaning.daily_supplies(
        cleaning.parse_supply_lines(table(spark, SUPPLY_ROW_SCHEMA, rows))
    )


def test_clean_stocks_drops_duplicates_and_rows_with_missing_keys(spark):
    rows = [
        (make_file_name("утро", 1), 2, "007", "A", "5"),
        (make_file_name("утро копия", 1), 2, " 007\t", "A ", "5.0"),
        (make_file_name("утро", 1), 3, "7", None, "нет"),
        (make_file_name("утро", 1), 4, None, "footer", "12"),
        (make_file_name("утро", 1), 5, "\xa0", "blank", "12"),
        ("undated.xlsx", 2, "8", "B", "1"),
    ]
    cleaned_df = cleaning.clean_stocks(
        cleaning.parse_stock_lines(table(spark, STOCK_ROW_SCHEMA, rows))
    )
    assert collect_sorted_rows(cleaned_df) == [
        (day(1), "morning", "007", "A", 5),
        (day(1), "morning", "7", "nan", 0),
    ]


def test_daily_supplies_sum_repeated_deliveries_and_subtract_returns(spark):
    totals_df = build_daily_supplies(spark, (1, 5), (1, 5), (2, 3), (2, -4), (3, "нет"))
    assert collect_sorted_rows(totals_df) == [
        (day(1), "1", 10),
        (day(2), "1", -1),
        (day(3), "1", 0),
    ]


def test_snapshot_priority_is_evening_then_morning_then_unknown(spark):
    stock_by_label = {"я": "17", "утро": "13", "вечер": "10"}
    rows = [
        (make_file_name(label, 1), 2, "1", "A", stock)
        for label, stock in stock_by_label.items()
    ]
    rows += [
        (make_file_name(label, 2), 2, "1", "A", stock_by_label[label])
        for label in ("я", "утро")
    ]
    assert collect_sorted_rows(build_snapshots(spark, rows), "date", "stock") == [
        (day(1), 10),
        (day(2), 13),
    ]


def test_later_duplicate_does_not_override_correction(spark):
    same_file_rows = [
        (make_file_name("вечер", 1), row_idx, "1", "A", qty)
        for row_idx, qty in enumerate("949")
    ]
    cross_file_rows = [
        (make_file_name(f"вечер {file_idx}", 2), 9 - file_idx, "1", "A", qty)
        for file_idx, qty in enumerate("949")
    ]
    assert collect_sorted_rows(
        build_snapshots(spark, same_file_rows + cross_file_rows), "stock"
    ) == [(4,), (4,)]


def test_skewed_sku_snapshot_uses_last_distinct_stock_count(spark, many_partitions):
    skewed_df = spark.range(30_000, numPartitions=6).select(
        F.lit(make_file_name("вечер", 1)).alias("file_name"),
        F.col("id").alias("row_idx"),
        F.lit("000000").alias("sku_id"),
        F.lit("crate").alias("product"),
        (F.col("id") % 20_000).alias("qty"),
    )
    snapshots_df = cleaning.main_snapshots(
        cleaning.deduplicate_stock_lines(cleaning.parse_stock_lines(skewed_df))
    )
    assert collect_sorted_rows(snapshots_df, "stock") == [(19_999,)]


def test_sales_are_inferred_from_stock_and_supply(spark):
    snapshots_df = build_snapshots(
        spark, make_stock_count_rows((1, 10), (2, 12), (3, 20), (4, 18))
    )
    ledger_df = ledger.sales_ledger(
        snapshots_df, build_daily_supplies(spark, (1, 4), (2, 5))
    )
    assert collect_sorted_rows(ledger_df, "date", "supply", "prev_stock", "sales") == [
        (day(1), 4, None, 0),
        (day(2), 5, 10, 3),
        (day(3), 0, 12, 0),
        (day(4), 0, 20, 2),
    ]
    assert collect_sorted_rows(audits.stock_balance_check(ledger_df)) == [
        ("1", 10, 5, 5, 8, 1, 18)
    ]


def test_gap_aware_ledger_includes_deliveries_between_snapshots(spark):
    snapshots_df = build_snapshots(spark, make_stock_count_rows((2, 10), (5, 8)))
    supplies_df = build_daily_supplies(
        spark, (1, 100), (2, 1), (3, 5), (5, 2), (6, 100)
    )
    assert collect_sorted_rows(ledger.gap_aware_ledger(snapshots_df, supplies_df)) == [
        ("1", day(2), None, 10, None, 1, 0, 0),
        ("1", day(5), 3, 8, 10, 7, 9, 4),
    ]


def test_product_name_and_stockout_periods_span_missing_days(spark):
    ledger_df = make_ledger(
        spark, [("1", 1, "A", 0), ("1", 4, "A", -1), ("1", 6, "B", 3), ("1", 7, "A", 0)]
    )
    assert collect_sorted_rows(spells.build_product_name_history(ledger_df)) == [
        ("1", 1, "A", day(1), day(6), 2),
        ("1", 2, "B", day(6), day(7), 1),
        ("1", 3, "A", day(7), None, 1),
    ]
    assert collect_sorted_rows(spells.find_stockout_periods(ledger_df)) == [
        ("1", day(1), day(4), 2, day(6), 5),
        ("1", day(7), day(7), 1, None, None),
    ]
