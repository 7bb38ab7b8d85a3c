"""Queries for each stage from raw lines to the sales ledger, and for recorded till sales."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.common.storage import cached, create_temp_dir
from shelfcast.operators import cleaning, ledger, tills
from shelfcast.queries.intake import FILE_DATE, NUMBER, PRIORITY, STRIPPED, TIME_OF_DAY
from shelfcast.session import NARROW_ROW_DEFAULTS, temporary_settings
from shelfcast.sources.csv_files import read_csv, write_csv
from shelfcast.sources.feeds import STOCK_ROWS, SUPPLY_ROWS, TILL_RECORDS


def kept_stock_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed stock lines that have a date and a SKU, with their source file and row."""
    return cleaning.parse_stock_lines(STOCK_ROWS.read(spark, data_dir))


KEPT_STOCK_LINES_SQL = f"""
    SELECT * FROM (
        SELECT file_name, row_idx, {FILE_DATE} AS date, {TIME_OF_DAY} AS time_of_day,
               {STRIPPED.format("sku_id")} AS sku_id,
               coalesce({STRIPPED.format("product")}, 'nan') AS product,
               coalesce({NUMBER.format("qty")}, 0) AS stock
        FROM stock_rows
    )
    WHERE date IS NOT NULL AND sku_id <> ''
"""


def clean_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned, deduplicated stock counts."""
    return cleaning.clean_stocks(kept_stock_lines(spark, data_dir))


CLEAN_STOCKS_SQL = f"""
    SELECT DISTINCT date, time_of_day, sku_id, product, stock FROM ({KEPT_STOCK_LINES_SQL})
"""


def first_stock_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stock counts, keeping the file and row of each first occurrence."""
    return cleaning.deduplicate_stock_lines(kept_stock_lines(spark, data_dir))


FIRST_STOCK_LINES_SQL = f"""
    SELECT * FROM ({KEPT_STOCK_LINES_SQL})
    QUALIFY row_number() OVER (
        PARTITION BY date, time_of_day, sku_id, product, stock ORDER BY file_name, row_idx
    ) = 1
"""


def main_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the highest-priority stock count as the snapshot for each SKU and day."""
    return cleaning.main_snapshots(first_stock_lines(spark, data_dir))


MAIN_SNAPSHOTS_SQL = f"""
    SELECT date, sku_id, time_of_day, product, stock FROM ({FIRST_STOCK_LINES_SQL})
    QUALIFY row_number() OVER (
        PARTITION BY date, sku_id ORDER BY {PRIORITY} DESC, file_name DESC, row_idx DESC
    ) = 1
"""


def kept_supply_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed delivery lines that have a date and a SKU, with their source file and row."""
    return cleaning.parse_supply_lines(SUPPLY_ROWS.read(spark, data_dir))


KEPT_SUPPLY_LINES_SQL = f"""
    SELECT * FROM (
        SELECT file_name, row_idx, {FILE_DATE} AS date, {STRIPPED.format("sku_id")} AS sku_id,
               coalesce({NUMBER.format("supply_count")}, 0) AS supply
        FROM supply_rows
    )
    WHERE date IS NOT NULL AND sku_id <> ''
"""


def daily_supplies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the units delivered per SKU and day."""
    return cleaning.daily_supplies(kept_supply_lines(spark, data_dir))


DAILY_SUPPLIES_SQL = f"""
    SELECT date, sku_id, sum(supply) AS supply FROM ({KEPT_SUPPLY_LINES_SQL}) GROUP BY ALL
"""


def snapshots_with_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each daily snapshot to the units delivered on the same day."""
    return ledger.join_supplies(*_load_snapshots_and_supplies(spark, data_dir))


SNAPSHOTS_WITH_SUPPLY_SQL = f"""
    SELECT snapshot.*, coalesce(supply, 0) AS supply
    FROM ({MAIN_SNAPSHOTS_SQL}) AS snapshot LEFT JOIN ({DAILY_SUPPLIES_SQL}) USING (date, sku_id)
"""


def snapshots_with_previous_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the SKU's previous stock level to each daily snapshot."""
    return ledger.with_previous_stock(main_snapshots(spark, data_dir))


SNAPSHOTS_WITH_PREVIOUS_STOCK_SQL = f"""
    SELECT *, lag(stock) OVER (PARTITION BY sku_id ORDER BY date) AS prev_stock
    FROM ({MAIN_SNAPSHOTS_SQL})
"""


def sales_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer daily sales per SKU from the change in stock and same-day deliveries."""
    return ledger.build_ledger_from_rows(
        STOCK_ROWS.read(spark, data_dir), SUPPLY_ROWS.read(spark, data_dir)
    )


SALES_LEDGER_SQL = f"""
    SELECT *, lag(stock) OVER (PARTITION BY sku_id ORDER BY date) AS prev_stock,
           greatest(0, coalesce(prev_stock - stock + supply, 0)) AS sales
    FROM ({SNAPSHOTS_WITH_SUPPLY_SQL})
"""


def gap_aware_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer sales using all deliveries since the previous snapshot, alongside base ledger sales."""
    return ledger.gap_aware_ledger(*_load_snapshots_and_supplies(spark, data_dir))


GAP_AWARE_LEDGER_SQL = f"""
    WITH counted AS (
        SELECT *, lag(date) OVER (PARTITION BY sku_id ORDER BY date) AS prev_date
        FROM ({SALES_LEDGER_SQL})
    ), periods AS (
        SELECT c.sku_id, c.date, CAST(c.date - prev_date AS INTEGER) AS gap_days, stock, prev_stock,
               coalesce(sum(d.supply), 0) AS supply, sales AS ledger_sales
        FROM counted AS c
        LEFT JOIN ({DAILY_SUPPLIES_SQL}) AS d
            ON d.sku_id = c.sku_id AND d.date > coalesce(prev_date, c.date - 1) AND d.date <= c.date
        GROUP BY ALL
    )
    SELECT * EXCLUDE (ledger_sales), greatest(0, coalesce(prev_stock - stock + supply, 0)) AS sales,
           ledger_sales
    FROM periods
"""


def ledger_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger as CSV for analysts, overwrite it with a second export, and read it back."""
    path = create_temp_dir(spark, "ledger-csv")
    ledger_df = sales_ledger(spark, data_dir)
    with temporary_settings(spark, NARROW_ROW_DEFAULTS), cached(ledger_df):
        write_csv(ledger_df, path)
        write_csv(ledger_df, path)
    return read_csv(spark, path, ledger.LEDGER_SCHEMA)


LEDGER_CSV_ROUND_TRIP_SQL = SALES_LEDGER_SQL


def recorded_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate till sales per SKU and day after deduplicating resent records."""
    return tills.aggregate_daily_sales(
        tills.clean_till_records(TILL_RECORDS.read(spark, data_dir))
    )


RECORDED_DAILY_SALES_SQL = rf"""
    SELECT sku_id, date, sum(units_sold) AS sales, count(*) AS record_count
    FROM (
        SELECT DISTINCT ON (record_id)
               {STRIPPED.format("sku_id")} AS sku_id, TRY_CAST(sale_date AS DATE) AS date,
               units_sold
        FROM till_records
        WHERE regexp_full_match(sale_date, '\d\d\d\d-\d\d-\d\d')
    )
    WHERE year(date) > 0 AND sku_id <> '' AND isfinite(units_sold)
    GROUP BY ALL
"""


def _load_snapshots_and_supplies(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return cleaning.build_snapshots_and_supplies(
        STOCK_ROWS.read(spark, data_dir), SUPPLY_ROWS.read(spark, data_dir)
    )
