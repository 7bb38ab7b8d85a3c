"""Queries that validate and profile the raw incoming sheets, before cleaning."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.common.storage import create_temp_dir
from shelfcast.operators import intake
from shelfcast.plans import quality
from shelfcast.sources.feeds import SHEET_HEADERS, STOCK_ROWS, SUPPLY_ROWS

# SQL expressions for parsing cells and file names. "{0}" is a placeholder for the cell value.
STRIPPED = r"regexp_replace({0}, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')"
NUMBER = rf"""
    CASE WHEN regexp_full_match({STRIPPED}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST({STRIPPED} AS DOUBLE))
         THEN TRY_CAST({STRIPPED} AS DOUBLE) END"""
FILE_DATE = r"""
    CAST(try_strptime(
        regexp_replace(regexp_extract(file_name, '\d\d\.\d\d\.\d\d\d\d'), '0000$', 'no such year'),
        '%d.%m.%Y') AS DATE)"""
TIME_OF_DAY = """
    CASE WHEN contains(lower(file_name), 'утро') THEN 'morning'
         WHEN contains(lower(file_name), 'вечер') THEN 'evening'
         ELSE 'unknown' END"""
PRIORITY = "CASE time_of_day WHEN 'evening' THEN 2 WHEN 'morning' THEN 1 ELSE 0 END"


def validate_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each sheet has the required columns for its folder."""
    return quality.check_headers(
        SHEET_HEADERS.read(spark, data_dir), create_temp_dir(spark, "skipped")
    )


VALIDATE_HEADERS_SQL = f"""
    WITH required(folder, name) AS (
        VALUES ('stocks', 'sku_id'), ('stocks', 'product'), ('stocks', 'qty'),
               ('supplies', 'sku_id'), ('supplies', 'count')
    ), found AS (
        SELECT folder, file_name, lower({STRIPPED.format("unnest(headers)")}) AS name
        FROM sheet_headers
    ), missing AS (
        SELECT folder, file_name, string_agg(name, ',' ORDER BY name) AS missing_columns
        FROM sheet_headers JOIN required USING (folder)
        ANTI JOIN found USING (folder, file_name, name)
        GROUP BY ALL
    )
    SELECT folder, file_name, missing_columns IS NULL AS accepted, missing_columns
    FROM sheet_headers LEFT JOIN missing USING (folder, file_name)
    WHERE folder IN ('stocks', 'supplies')
"""


def file_name_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the business date, time of day and snapshot priority from each file name."""
    return intake.parse_file_names(SHEET_HEADERS.read(spark, data_dir))


FILE_NAME_DATES_SQL = f"""
    SELECT folder, file_name, {FILE_DATE} AS date, {TIME_OF_DAY} AS time_of_day,
           {PRIORITY} AS priority
    FROM sheet_headers
"""


def sheet_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw lines of all stock and delivery sheets."""
    return intake.union_sheet_lines(
        STOCK_ROWS.read(spark, data_dir), SUPPLY_ROWS.read(spark, data_dir)
    )


SHEET_LINES_SQL = """
    SELECT 'stocks' AS folder, file_name, row_idx, sku_id AS raw_sku, qty AS raw_quantity
    FROM stock_rows
    UNION ALL
    SELECT 'supplies', file_name, row_idx, sku_id, supply_count FROM supply_rows
"""


def sku_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw SKU with its normalized value and frequency."""
    return intake.profile_raw_skus(sheet_lines(spark, data_dir))


SKU_SPELLINGS_SQL = f"""
    SELECT raw_sku, {STRIPPED.format("raw_sku")} AS sku_id, count(*) AS line_count
    FROM ({SHEET_LINES_SQL}) GROUP BY raw_sku
"""


def quantity_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw quantity with its parsed value and frequency."""
    return intake.profile_raw_quantities(sheet_lines(spark, data_dir))


QUANTITY_SPELLINGS_SQL = f"""
    SELECT raw_quantity, coalesce({NUMBER.format("raw_quantity")}, 0) AS quantity,
           count(*) AS line_count
    FROM ({SHEET_LINES_SQL}) GROUP BY raw_quantity
"""


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined lines: those dropped by cleaning or whose quantity defaults to zero."""
    return quality.quarantine_lines(
        STOCK_ROWS.read(spark, data_dir),
        SUPPLY_ROWS.read(spark, data_dir),
        create_temp_dir(spark, "quarantine"),
    )


REJECTED_LINES_SQL = f"""
    SELECT *, reason IN ('no_date', 'no_sku') AS dropped
    FROM (
        SELECT *,
               CASE WHEN {FILE_DATE} IS NULL THEN 'no_date'
                    WHEN coalesce({STRIPPED.format("raw_sku")}, '') = '' THEN 'no_sku'
                    WHEN coalesce({STRIPPED.format("raw_quantity")}, '') = ''
                        THEN 'missing_quantity'
                    WHEN {NUMBER.format("raw_quantity")} IS NULL THEN 'unreadable_quantity'
               END AS reason
        FROM ({SHEET_LINES_SQL})
    )
    WHERE reason IS NOT NULL
"""


def file_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each file's arrival delay and its dropped, zeroed and repeated line counts."""
    return intake.summarize_file_quality(
        sheet_lines(spark, data_dir), SHEET_HEADERS.read(spark, data_dir)
    )


FILE_QUALITY_SUMMARY_SQL = f"""
    SELECT folder, file_name, {FILE_DATE} AS date,
           CAST(CAST(arrived_at AS DATE) - {FILE_DATE} AS INTEGER) AS days_late,
           count(row_idx) AS line_count,
           count(*) FILTER (dropped) AS dropped_lines,
           count(*) FILTER (NOT dropped) AS zeroed_lines,
           count(DISTINCT {STRIPPED.format("line.raw_sku")}) FILTER (dropped IS NOT TRUE)
               AS sku_count,
           line_count - dropped_lines - sku_count AS repeat_lines
    FROM ({SHEET_LINES_SQL}) AS line
    LEFT JOIN ({REJECTED_LINES_SQL}) AS rejected USING (folder, file_name, row_idx)
    FULL JOIN sheet_headers USING (folder, file_name)
    GROUP BY 1, 2, 3, 4
"""
