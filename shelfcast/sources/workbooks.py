"""Parse workbook files (``folder, file_name, file_bytes``) into cells, lines and an intake report.

Python only decodes the bytes into blocks of rows. Each block includes its sheet's header row, so
Spark can validate headers and map columns without a shuffle, in both batch and streaming queries.
"""

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.functions import dates
from shelfcast.functions.headers import (
    STOCKS,
    SUPPLIES,
    normalize_headers,
    is_landing_folder,
    missing_columns,
)
from shelfcast.sources import xlsx

# Pickle these modules by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(xlsx)

FILE_COLUMNS = ["folder", "file_name", "file_bytes"]
WORKBOOK_SUFFIX = ".xlsx"

_HEADER_ROW = 1
_ROWS_PER_BLOCK = 1_000
_ROWS_PER_BATCH = 10_000

_SHEET_ROW = pa.struct(
    [("row_idx", pa.int64()), ("cells", pa.map_(pa.int32(), pa.string()))]
)
_BLOCK_SCHEMA = pa.schema(
    [
        ("folder", pa.string()),
        ("file_name", pa.string()),
        ("readable", pa.bool_()),
        ("headers", pa.list_(pa.string())),
        ("rows", pa.list_(_SHEET_ROW)),
    ]
)


def extract_workbook_cells(files_df: DataFrame) -> DataFrame:
    """Return all non-empty cells, including headers, from each readable workbook's first sheet."""
    rows_df = _decode_workbooks(files_df.where(_is_workbook())).select(
        "folder", "file_name", F.inline("rows")
    )
    return rows_df.select(
        "folder",
        "file_name",
        "row_idx",
        F.explode("cells").alias("col_idx", "cell_text"),
    )


def ingest_workbooks(files_df: DataFrame) -> DataFrame:
    """Decode and validate files into the intake DataFrame used to derive lines and reports.

    Each line of a valid sheet produces a row with its raw ``sku_id``, ``product`` and ``quantity``.
    Files without lines appear with a null ``row_idx``. Every row includes its file's ``status``:
    ``ignored``, ``unreadable``, ``missing_columns`` or ``loaded``.
    """
    validated_df = (
        _decode_workbooks(
            files_df.withColumn(
                "file_bytes", F.when(_is_workbook(), F.col("file_bytes"))
            )
        )
        .withColumn("headers", normalize_headers(F.col("headers")))
        .withColumn(
            "missing_columns",
            F.when(
                F.col("readable"), missing_columns(F.col("folder"), F.col("headers"))
            ),
        )
    )
    status = (
        F.when(~_is_workbook(), "ignored")
        .when(~F.col("readable"), "unreadable")
        .when(F.col("missing_columns").isNotNull(), "missing_columns")
        .otherwise("loaded")
    )
    lines = F.filter(F.transform("rows", _to_line_struct), _is_nonempty_data_line)
    return validated_df.withColumn("status", status).select(
        "folder",
        "file_name",
        "status",
        "missing_columns",
        F.inline_outer(F.when(F.col("status") == "loaded", lines)),
    )


def build_intake_report(intake_df: DataFrame) -> DataFrame:
    """Aggregate `ingest_workbooks` output to one row per file, with its status and line count."""
    grouped_by_file = intake_df.groupBy(
        "folder", "file_name", "status", "missing_columns"
    )
    return grouped_by_file.agg(F.count("row_idx").alias("line_count"))


def skipped_files(intake_df: DataFrame) -> DataFrame:
    """Return the files that `ingest_workbooks` did not load, with the reason for each."""
    return build_intake_report(intake_df.where(F.col("status") != "loaded")).drop(
        "line_count"
    )


def select_workbook_lines(intake_df: DataFrame) -> DataFrame:
    """Select all raw lines from `ingest_workbooks` output, parsing date and time from file names."""
    time_of_day = F.when(
        F.col("folder") == STOCKS, dates.time_of_day(F.col("file_name"))
    )
    return intake_df.where(F.col("row_idx").isNotNull()).select(
        "folder",
        "file_name",
        "row_idx",
        dates.parse_file_date(F.col("file_name")).alias("date"),
        time_of_day.alias("time_of_day"),
        "sku_id",
        "product",
        "quantity",
    )


def stock_rows(intake_df: DataFrame) -> DataFrame:
    """Return stock lines from `select_workbook_lines` in the cleaning step's input schema."""
    lines_df = select_workbook_lines(intake_df).where(F.col("folder") == STOCKS)
    return lines_df.drop("folder").withColumnRenamed("quantity", "qty")


def supply_rows(intake_df: DataFrame) -> DataFrame:
    """Return delivery lines from `select_workbook_lines` in the cleaning step's input schema."""
    lines_df = (
        select_workbook_lines(intake_df)
        .where(F.col("folder") == SUPPLIES)
        .drop("folder")
    )
    return lines_df.drop("time_of_day", "product").withColumnRenamed(
        "quantity", "supply_count"
    )


def _is_workbook() -> Column:
    return is_landing_folder(F.col("folder")) & F.col("file_name").endswith(
        WORKBOOK_SUFFIX
    )


def _to_line_struct(row: Column) -> Column:
    def get_cell(header: str) -> Column:
        return F.try_element_at(
            row["cells"], F.array_position("headers", header).cast("int")
        )

    is_stock_sheet = F.col("folder") == STOCKS
    return F.struct(
        row["row_idx"].alias("row_idx"),
        get_cell("sku_id").alias("sku_id"),
        F.when(is_stock_sheet, get_cell("product")).alias("product"),
        F.when(is_stock_sheet, get_cell("qty"))
        .otherwise(get_cell("count"))
        .alias("quantity"),
    )


def _is_nonempty_data_line(line: Column) -> Column:
    first_non_null = F.coalesce(line["sku_id"], line["product"], line["quantity"])
    return (line["row_idx"] > _HEADER_ROW) & first_non_null.isNotNull()


def _decode_workbooks(files_df: DataFrame) -> DataFrame:
    return files_df.select(*FILE_COLUMNS).mapInArrow(
        _decode_batches, from_arrow_schema(_BLOCK_SCHEMA)
    )


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        for file_record in zip(*batch.columns):
            for block in _iter_file_blocks(*[value.as_py() for value in file_record]):
                buffer.append(block)
                buffered_rows += 1 + len(block["rows"])
                if buffered_rows >= _ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffer, _BLOCK_SCHEMA)
                    buffer, buffered_rows = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _BLOCK_SCHEMA)


def _iter_file_blocks(
    folder: str, file_name: str, content: bytes | None
) -> Iterator[dict]:
    """Yield row blocks, at least one per file so that invalid and empty files can be reported."""
    sheet = xlsx.read_first_sheet(content) if content else None
    rows = [(row_idx, list(cells.items())) for row_idx, cells in (sheet or {}).items()]
    header_cells = (sheet or {}).get(_HEADER_ROW, {})
    file_metadata = {
        "folder": folder,
        "file_name": file_name,
        "readable": sheet is not None,
        "headers": [
            header_cells.get(col_idx + 1)
            for col_idx in range(max(header_cells, default=0))
        ],
    }
    for start in range(0, max(len(rows), 1), _ROWS_PER_BLOCK):
        yield file_metadata | {"rows": rows[start : start + _ROWS_PER_BLOCK]}
