"""Data quality checks on the file names, headers and lines of incoming sheets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.common.fence import with_optimizer_barrier
from shelfcast.functions import cells, dates
from shelfcast.functions.headers import (
    STOCKS,
    SUPPLIES,
    normalize_headers,
    is_landing_folder,
    missing_columns,
)

FILE_KEY = ["folder", "file_name"]


def validate_headers(sheets: DataFrame) -> DataFrame:
    """Return the ``accepted`` flag and any ``missing_columns`` for each landing folder sheet."""
    missing = missing_columns(F.col("folder"), normalize_headers(F.col("headers")))
    return (
        sheets.filter(is_landing_folder(F.col("folder")))
        .withColumn("missing_columns", missing)
        .select(
            *FILE_KEY,
            F.col("missing_columns").isNull().alias("accepted"),
            "missing_columns",
        )
    )


def parse_file_names(files: DataFrame) -> DataFrame:
    """Derive the business date, time of day and stock count priority from each file name."""
    time_of_day = dates.time_of_day(F.col("file_name"))
    return files.select(
        *FILE_KEY,
        dates.parse_file_date(F.col("file_name")).alias("date"),
        time_of_day.alias("time_of_day"),
        dates.stock_count_priority(time_of_day).alias("priority"),
    )


def union_sheet_lines(stock_rows: DataFrame, supply_rows: DataFrame) -> DataFrame:
    """Union raw stock and supply lines into one DataFrame with ``raw_sku`` and ``raw_quantity``."""
    return _select_raw_lines(stock_rows, STOCKS, "qty").unionByName(
        _select_raw_lines(supply_rows, SUPPLIES, "supply_count")
    )


def find_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the rows of `union_sheet_lines` that cleaning drops or sets to zero.

    ``reason`` is the first check that the row failed.
    """
    validated_df = _with_rejection_reason(
        lines, F.col("raw_sku"), F.col("raw_quantity")
    )
    return validated_df.filter(F.col("reason").isNotNull()).select(
        *lines.columns, "reason", "dropped"
    )


def summarize_file_quality(lines: DataFrame, sheets: DataFrame) -> DataFrame:
    """Report each file's delay in days and its dropped, zeroed and duplicate-SKU line counts."""
    sku_id = F.nullif(cells.strip_padding(F.col("raw_sku")), F.lit(""))
    is_invalid_quantity = cells.parsed_number(F.col("raw_quantity")).isNull()
    line_counts = (
        with_optimizer_barrier(lines.withColumn("sku_id", sku_id), "sku_id")
        .groupBy(*FILE_KEY)
        .agg(
            F.count("*").alias("lines"),
            F.count("sku_id").alias("coded"),
            F.count_if(F.col("sku_id").isNotNull() & is_invalid_quantity).alias(
                "zeroed"
            ),
            F.count_distinct("sku_id").alias("skus"),
        )
    )
    # The date is constant per file, so parse it after aggregating. If null, all lines are dropped.
    date = dates.parse_file_date(F.col("file_name"))
    retained_count, zeroed_count, sku_count = (
        F.zeroifnull(F.when(F.col("date").isNotNull(), F.col(count_column)))
        for count_column in ("coded", "zeroed", "skus")
    )
    file_stats = (
        sheets.join(line_counts, FILE_KEY, "full")
        .fillna(0, ["lines"])
        .withColumn("date", date)
    )
    return file_stats.select(
        *FILE_KEY,
        "date",
        F.datediff(F.to_date("arrived_at"), "date").alias("days_late"),
        F.col("lines").alias("line_count"),
        (F.col("lines") - retained_count).alias("dropped_lines"),
        zeroed_count.alias("zeroed_lines"),
        sku_count.alias("sku_count"),
        (retained_count - sku_count).alias("repeat_lines"),
    )


def aggregate_hourly_arrivals(stock_rows: DataFrame) -> DataFrame:
    """Count total, dropped, zeroed and late lines per arrival hour. Supports streaming input."""
    is_late = ~F.col("dropped") & (F.col("date") < F.col("arrival_date"))
    return (
        _with_rejection_reason(stock_rows, F.col("sku_id"), F.col("qty"))
        .withColumns(
            {
                "arrival_date": F.to_date("arrived_at"),
                "arrival_hour": F.hour("arrived_at"),
            }
        )
        .groupBy("arrival_date", "arrival_hour")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if("dropped").alias("dropped_lines"),
            F.count_if(F.col("reason").isNotNull() & ~F.col("dropped")).alias(
                "zeroed_lines"
            ),
            F.count_if(is_late).alias("late_lines"),
        )
    )


def profile_raw_skus(lines: DataFrame) -> DataFrame:
    """Return each distinct raw SKU value with its normalized ``sku_id`` and line count."""
    value_counts = lines.groupBy("raw_sku").agg(F.count("*").alias("line_count"))
    return value_counts.select(
        "raw_sku", cells.strip_padding(F.col("raw_sku")).alias("sku_id"), "line_count"
    )


def profile_raw_quantities(lines: DataFrame) -> DataFrame:
    """Return each distinct raw quantity value with its parsed ``quantity`` and line count."""
    value_counts = lines.groupBy("raw_quantity").agg(F.count("*").alias("line_count"))
    quantity = cells.quantity(F.col("raw_quantity")).alias("quantity")
    return value_counts.select("raw_quantity", quantity, "line_count")


def _select_raw_lines(df: DataFrame, folder: str, quantity_column: str) -> DataFrame:
    return df.select(
        F.lit(folder).alias("folder"),
        "file_name",
        "row_idx",
        F.col("sku_id").alias("raw_sku"),
        F.col(quantity_column).alias("raw_quantity"),
    )


def _with_rejection_reason(
    lines: DataFrame, sku: Column, quantity: Column
) -> DataFrame:
    """Add the file ``date``, the first failed check as ``reason``, and a ``dropped`` flag."""
    reason = (
        F.when(F.col("date").isNull(), "no_date")
        .when(cells.is_blank(sku), "no_sku")
        .when(cells.parsed_number(quantity).isNotNull(), None)
        .when(cells.is_blank(quantity), "missing_quantity")
        .otherwise("unreadable_quantity")
    )
    is_dropped = F.coalesce(F.col("reason").isin("no_date", "no_sku"), F.lit(False))
    dated_df = with_optimizer_barrier(
        lines.withColumn("date", dates.parse_file_date(F.col("file_name"))), "date"
    )
    return with_optimizer_barrier(
        dated_df.withColumn("reason", reason), "reason"
    ).withColumn("dropped", is_dropped)
