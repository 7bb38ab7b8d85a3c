"""Unit tests for the column expressions."""

import datetime
import itertools
import math
import sys

from pyspark.sql import functions as F

from shelfcast.functions import cells, dates, headers, ordering
from tests.support import day, table


def assert_maps(spark, function, input_types, cases):
    """Assert that a column function matches ``{input or tuple of inputs: expected result}``."""
    columns = [f"input_{index}" for index in range(len(input_types))]
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in zip(columns, input_types)
    )
    input_df = table(
        spark, schema, [key if len(input_types) > 1 else (key,) for key in cases]
    )
    results = [
        row[0] for row in input_df.select(function(*map(F.col, columns))).collect()
    ]
    assert dict(zip(cases, results)) == cases


def test_strip_padding_matches_python_for_all_whitespace(spark):
    whitespace = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
    non_whitespace = [
        "\x00",
        "\x1b",
        "~",
        "\x7f",
        "\xa1",
        chr(0x180E),
        chr(0x200B),
        chr(0xFEFF),
    ]
    texts = [
        text
        for c in whitespace + non_whitespace
        for text in (c, f"{c}я", f"a{c}", f"{c}0{c}1{c} ")
    ]
    assert_maps(
        spark,
        cells.strip_padding,
        ["string"],
        {text: text.strip() for text in ["", *texts]},
    )


def test_numeric_cells_are_read_as_strings(spark):
    assert_maps(spark, cells.strip_padding, ["bigint"], {1: "1", None: None})
    assert_maps(spark, cells.quantity, ["double"], {2.5: 2.5, 1e21: 1e21, math.inf: 0})


def test_null_and_blank_product_names_remain_distinct(spark):
    assert_maps(
        spark,
        cells.clean_product_name,
        ["string"],
        {None: "nan", " \t": "", " A  b ": "A  b"},
    )


def test_quantity_parses_only_finite_decimal_numbers(spark):
    valid = {
        " 5\xa0": 5,
        "+5": 5,
        "005": 5,
        ".5": 0.5,
        "5.": 5,
        "1E3": 1000,
        "-3": -3,
        "5\n": 5,
    }
    invalid = [
        None,
        "",
        ".",
        "1,5",
        "1 200",
        "7d",
        "1f",
        "0x1p3",
        "NaN",
        "inf",
        "1e999",
        "٥",
    ]
    assert_maps(spark, cells.parsed_number, ["string"], valid | dict.fromkeys(invalid))
    assert_maps(spark, cells.quantity, ["string"], valid | dict.fromkeys(invalid, 0))


def test_quantity_normalizes_negative_zero(spark):
    assert str(spark.range(1).select(cells.quantity(F.lit("-0"))).first()[0]) == "0.0"


def test_parse_file_date_uses_first_match(spark):
    cases = {
        "a_02.01.2024.xlsx": day(2),
        "01.01.2024-05.01.2024.xlsx": day(1),
        "103.01.20245": day(3),
        "29.02.2024": day(60),
        "10.10.1582": datetime.date(1582, 10, 10),
    }
    invalid = [
        "1.1.2024",
        "31.02.2024 01.03.2024",
        "01.13.2024",
        "29.02.2023",
        "01.01.0000",
        "",
    ]
    assert_maps(
        spark, dates.parse_file_date, ["string"], cases | dict.fromkeys(invalid)
    )


def test_sale_dates_require_strict_iso_format(spark):
    invalid = [
        None,
        "2024-1-5",
        " 2024-01-05",
        "2024-01-05\n",
        "2024-02-30",
        "0000-01-05",
    ]
    assert_maps(
        spark,
        dates.parse_iso_date,
        ["string"],
        {"2024-01-05": day(5)} | dict.fromkeys(invalid),
    )


def test_time_of_day_and_stock_count_priority(spark):
    cases = {
        "УТРО": "morning",
        "вЕчЕрние": "evening",
        "вечер_утром": "morning",
        "день": "unknown",
    }
    assert_maps(spark, dates.time_of_day, ["string"], cases)
    priorities = {"evening": 2, "morning": 1, "unknown": 0, None: 0}
    assert_maps(spark, dates.stock_count_priority, ["string"], priorities)


def test_weeks_start_on_monday(spark):
    assert_maps(
        spark,
        dates.week_start,
        ["date"],
        {day(1): day(1), day(7): day(1), day(8): day(8)},
    )


def test_missing_columns_are_listed_alphabetically(spark):
    def find_missing_columns(folder, header_row):
        return headers.missing_columns(folder, headers.normalize_headers(header_row))

    cases = {
        ("stocks", (" SKU_ID\xa0", "note", "Product", "QTY", "qty")): None,
        ("stocks", ("sku id", None, "product")): "qty,sku_id",
        ("supplies", ("\x1csku_id\x1f", "count\u200b")): "count",
        ("supplies", None): "count,sku_id",
    }
    assert_maps(spark, find_missing_columns, ["string", "array<string>"], cases)


def test_sales_are_never_negative_or_null(spark):
    cases = {(10, 8, 0): 2, (10, 12, 5): 3, (12, 20, 0): 0, (None, 10, 4): 0}
    assert_maps(spark, ordering.implied_sales, ["double"] * 3, cases)


def test_days_of_cover_without_sales_is_infinite_unless_smoothed(spark):
    unsmoothed = {(8, 2.5): 3.2, (0, 0): math.inf, (-1, 0): math.inf}
    assert_maps(spark, ordering.days_of_cover, ["double"] * 2, unsmoothed)
    smoothed = {(10, 0): 100_000, (0, 0): 0}
    assert_maps(spark, ordering.smoothed_days_of_cover, ["double"] * 2, smoothed)


def test_order_decision_upper_bounds_are_inclusive(spark):
    cover_ranges = {
        "increase_order": (-1, 5),
        "normal_order": (5.01, 10),
        "reduce_order": (10.01, 30),
        "no_order": (30.01, math.inf),
    }
    cases = {
        cover: decision for decision, bounds in cover_ranges.items() for cover in bounds
    }
    assert_maps(spark, ordering.order_decision, ["double"], cases)


def test_order_quantity_covers_demand_over_horizon(spark):
    cases = {
        (2.5, 8, 7): 9.5,
        (1, 8, 7): 0,
        (0, -3, 7): 3,
        (None, -3, 7): 0,
        (1, 8, 14): 6,
    }
    assert_maps(spark, ordering.order_quantity, ["double", "double", "int"], cases)


def test_velocity_classes_and_overstock(spark):
    velocity_cases = {
        0: "no_sales",
        4.9: "slow",
        5: "medium",
        19.9: "medium",
        20: "fast",
    }
    assert_maps(spark, ordering.velocity_class, ["double"], velocity_cases)
    overstock_cases = {
        ("slow", 9): False,
        ("slow", 10): True,
        ("no_sales", 10): True,
        ("medium", 99): False,
    }
    assert_maps(spark, ordering.is_overstock, ["string", "double"], overstock_cases)


def test_quantity_skips_regex_for_plain_digits(spark, monkeypatch):
    fast_path_cases = {"0": 0, "007": 7, "9" * 15: 1e15 - 1}
    fallback_cases = {
        "9" * 20: 1e20,
        "1.5": 1.5,
        "1x1": 0,
        " 1": 1,
        "٥": 0,
        "": 0,
        None: 0,
    }
    assert_maps(spark, cells.quantity, ["string"], fast_path_cases | fallback_cases)
    monkeypatch.setattr(cells, "parsed_number", lambda _: F.lit(-1.0))
    assert_maps(
        spark,
        cells.quantity,
        ["string"],
        fast_path_cases | dict.fromkeys(fallback_cases, -1),
    )


def test_parse_file_date_does_not_use_split(spark):
    names_df = spark.range(1, 3).select(
        F.format_string("вечер 0%d.01.2024", "id").alias("name")
    )
    dates_df = names_df.select(dates.parse_file_date(F.col("name")).alias("date"))
    assert [row.date for row in dates_df.collect()] == [day(1), day(2)]
    assert "split(" not in dates_df._jdf.queryExecution().optimizedPlan().toString()


def test_time_of_day_is_case_insensitive(spark):
    words = {
        "утро": "morning",
        "вечер": "evening",
        "утра": "unknown",
        "печенье": "unknown",
    }
    case_variants = {
        f"зона {''.join(letters)}.xlsx": expected
        for word, expected in words.items()
        for letters in itertools.product(*zip(word, word.upper()))
    }
    edge_cases = {
        "ВЕЧЕР уТрО": "morning",
        "центр вечер": "evening",
        "": "unknown",
        None: "unknown",
    }
    assert_maps(spark, dates.time_of_day, ["string"], case_variants | edge_cases)


def test_time_of_day_skips_regex_for_common_file_names(spark, monkeypatch):
    fast_path_cases = {
        "утро": "morning",
        "Утро": "morning",
        "ВЕЧЕР": "evening",
        "день": "unknown",
    }
    for stub_pattern in ("", "(?!)"):
        monkeypatch.setattr(
            dates, "_in_any_case", lambda _, pattern=stub_pattern: pattern
        )
        assert_maps(spark, dates.time_of_day, ["string"], fast_path_cases)
