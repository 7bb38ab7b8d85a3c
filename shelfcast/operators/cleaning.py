"""Clean raw sheet lines into one stock count and one delivery total per SKU and day.

Only raw lines can be heavily skewed by SKU: a catch-all code may appear in every sheet. Lines for
these hot keys are therefore reduced on the map side before each shuffle. After cleaning, a SKU has
at most one row per day, so per-SKU windows are safe.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.common.fence import with_optimizer_barrier
from shelfcast.common.layout import Layout
from shelfcast.common.ranking import first_per_group
from shelfcast.functions import cells, dates

SKU_DATE_KEY = ["sku_id", "date"]
CLEAN_STOCK_COLUMNS = ["date", "time_of_day", "sku_id", "product", "stock"]
SNAPSHOT_COLUMNS = ["date", "sku_id", "time_of_day", "product", "stock"]
SNAPSHOT_SCHEMA = (
    "date date, sku_id string, time_of_day string, product string, stock double"
)

# Columns whose values repeat within a SKU are adjacent to improve shuffle compression.
_SHUFFLE_COLUMNS = ["stock", "row_idx", "sku_id", "product", "file_name"]


def parse_stock_lines(stock_rows: DataFrame, layout: Layout | None = None) -> DataFrame:
    """Parse stock sheet lines and drop those without a date or SKU. Duplicates are kept.

    Expects a batch or streaming DataFrame with ``file_name, row_idx, sku_id, product, qty``. If
    ``layout`` is given, the result is partitioned with `repartition_lines`.
    """
    parsed_columns = [
        cells.clean_product_name(F.col("product")).alias("product"),
        cells.quantity(F.col("qty")).alias("stock"),
    ]
    if layout:
        rows_with_sku = stock_rows.filter(_normalized_sku() != "")
        lines = rows_with_sku.select(
            "file_name", "row_idx", _normalized_sku().alias("sku_id"), *parsed_columns
        )
        return repartition_lines(lines, layout).select(
            "file_name", "row_idx", *CLEAN_STOCK_COLUMNS
        )
    time_of_day = dates.time_of_day(F.col("file_name")).alias("time_of_day")
    return _with_valid_keys(stock_rows).select(
        "file_name", "row_idx", "date", time_of_day, "sku_id", *parsed_columns
    )


def parse_supply_lines(supply_rows: DataFrame) -> DataFrame:
    """Parse delivery sheet lines and drop those without a date or SKU. Duplicates are kept.

    Expects a batch or streaming DataFrame with ``file_name, row_idx, sku_id, supply_count``.
    """
    supply = cells.quantity(F.col("supply_count")).alias("supply")
    return _with_valid_keys(supply_rows).select(
        "file_name", "row_idx", "date", "sku_id", supply
    )


def clean_stocks(stock_lines: DataFrame) -> DataFrame:
    """Return the distinct stock counts in the parsed lines."""
    return stock_lines.select(*CLEAN_STOCK_COLUMNS).distinct()


def deduplicate_stock_lines(stock_lines: DataFrame) -> DataFrame:
    """Keep the first occurrence of each distinct stock count, by file name and row index."""
    first_line = F.min(F.struct("file_name", "row_idx")).alias("first_line")
    return (
        stock_lines.groupBy(*SKU_DATE_KEY, "time_of_day", "stock", "product")
        .agg(first_line)
        .select("first_line.*", *CLEAN_STOCK_COLUMNS)
    )


def main_snapshots(stock_counts: DataFrame) -> DataFrame:
    """Select one stock count per SKU and day from the output of `deduplicate_stock_lines`.

    Priority is evening, then morning, then unknown. Ties go to the last count loaded, so a
    correction replaces the original, while a later duplicate of the original does not restore it.
    """
    return _select_preferred_lines(stock_counts).select(*SNAPSHOT_COLUMNS)


def daily_supplies(supply_lines: DataFrame) -> DataFrame:
    """Sum the units delivered per SKU and day, including duplicate lines and net of returns."""
    totals = supply_lines.groupBy(*SKU_DATE_KEY).agg(F.sum("supply").alias("supply"))
    return totals.select("date", "sku_id", "supply")


def plan_sku_layout(stock_rows: DataFrame, supply_rows: DataFrame) -> Layout:
    """Plan the SKU partitioning for the raw lines and all DataFrames derived from them."""
    sku_ids = stock_rows.select(_normalized_sku().alias("sku_id")).union(
        supply_rows.select(_normalized_sku())
    )
    return Layout.of(sku_ids, "sku_id")


def repartition_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Repartition parsed lines according to ``layout`` and add ``date`` and ``time_of_day``.

    Both columns are derived from the file name after the shuffle to reduce shuffle size. Lines
    without a date are dropped.
    """
    derived_columns = {"time_of_day": dates.time_of_day(F.col("file_name"))}
    extra_columns = [
        name
        for name in lines.columns
        if name not in {*_SHUFFLE_COLUMNS, *derived_columns, "date"}
    ]
    partitioned_df = layout.gather(lines.select(*extra_columns, *_SHUFFLE_COLUMNS))
    dated_df = with_optimizer_barrier(
        partitioned_df.withColumn("date", dates.parse_file_date(F.col("file_name"))),
        "date",
    )
    return dated_df.filter(F.col("date").isNotNull()).withColumns(derived_columns)


def build_snapshots_and_supplies(
    stock_rows: DataFrame, supply_rows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build `main_snapshots` and `daily_supplies` from raw lines, partitioned by `plan_sku_layout`.

    Stock lines are shuffled once. Only hot keys are first reduced to one line per day.
    """
    layout = plan_sku_layout(stock_rows, supply_rows)
    lines, hot_key_lines = _split_by_key_skew(stock_rows, layout)
    if layout.crowded:
        lines = lines.unionByName(
            layout.gather(
                _select_preferred_lines(deduplicate_stock_lines(hot_key_lines))
            )
        )
    snapshots = main_snapshots(deduplicate_stock_lines(lines))
    return snapshots, layout.gather(daily_supplies(parse_supply_lines(supply_rows)))


def deduplicate_with_skew_split(
    stock_rows: DataFrame, layout: Layout
) -> list[DataFrame]:
    """Parse and deduplicate raw stock lines, handling hot keys separately.

    Returns one split partitioned by SKU, plus a second split if there are hot keys.
    """
    regular_lines, hot_key_lines = _split_by_key_skew(stock_rows, layout)
    splits = [regular_lines, hot_key_lines] if layout.crowded else [regular_lines]
    return [deduplicate_stock_lines(split) for split in splits]


def select_snapshots_from_splits(
    splits: Sequence[DataFrame], layout: Layout
) -> DataFrame:
    """Union the `main_snapshots` of each split from `deduplicate_with_skew_split`.

    The result is partitioned by SKU. Only the hot-key split is shuffled.
    """
    return reduce(
        DataFrame.unionByName,
        [layout.gather(main_snapshots(split)) for split in splits],
    )


def _split_by_key_skew(stock_rows: DataFrame, layout: Layout) -> list[DataFrame]:
    """Parse and split lines into regular keys (repartitioned) and hot keys (not shuffled)."""
    is_hot_key = layout.is_crowded(_normalized_sku())
    regular_lines = parse_stock_lines(stock_rows.filter(~is_hot_key), layout)
    return [regular_lines, parse_stock_lines(stock_rows.filter(is_hot_key))]


def _select_preferred_lines(stock_counts: DataFrame) -> DataFrame:
    sort_order = [
        dates.stock_count_priority(F.col("time_of_day")).desc(),
        F.desc("file_name"),
        F.desc("row_idx"),
    ]
    return first_per_group(stock_counts, SKU_DATE_KEY, sort_order)


def _normalized_sku() -> Column:
    return cells.strip_padding(F.col("sku_id"))


def _with_valid_keys(df: DataFrame) -> DataFrame:
    """Parse the file date, normalize the SKU, and drop rows missing either."""
    parsed_df = df.withColumns(
        {"date": dates.parse_file_date(F.col("file_name")), "sku_id": _normalized_sku()}
    )
    return with_optimizer_barrier(parsed_df, *SKU_DATE_KEY).filter(
        F.col("date").isNotNull() & (F.col("sku_id") != "")
    )
