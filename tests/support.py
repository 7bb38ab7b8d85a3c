"""Test helpers for building small DataFrames and workbooks and comparing results."""

import datetime
import io
import zipfile
from collections.abc import Iterable, Sequence
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.operators.cleaning import SNAPSHOT_SCHEMA
from shelfcast.operators.ledger import infer_sales

AnyTable = DataFrame | pa.Table | pd.DataFrame

STOCK_ROW_SCHEMA = (
    "file_name string, row_idx bigint, sku_id string, product string, qty string"
)
SUPPLY_ROW_SCHEMA = (
    "file_name string, row_idx bigint, sku_id string, supply_count string"
)
FEATURE_ROW_SCHEMA = (
    "sku_id string, date date, lag_1 double, lag_2 double, sales double"
)

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def day(day_number: int) -> datetime.date:
    """Return the date for a day number, where day 1 is Monday, 1 January 2024."""
    return datetime.date(2023, 12, 31) + datetime.timedelta(days=day_number)


def make_file_name(label: str, day_number: int) -> str:
    """Build a workbook file name from a label and the date of the given day."""
    return f"{label}_{day(day_number):%d.%m.%Y}.xlsx"


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_ledger(
    spark: SparkSession, stock_counts: Iterable[tuple[str, int, str, float]]
) -> DataFrame:
    """Build a ledger with no deliveries from ``(sku_id, day, product, stock)`` tuples."""
    schema = f"{SNAPSHOT_SCHEMA}, supply double"
    rows = [
        (day(day_number), sku, "evening", product, stock, 0)
        for sku, day_number, product, stock in stock_counts
    ]
    return infer_sales(table(spark, schema, rows))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted by those columns."""
    selected_cols = list(columns) or df.columns
    return [
        tuple(row)
        for row in df.select(*selected_cols).orderBy(*selected_cols).collect()
    ]


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def as_arrow(data: AnyTable) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else pa.table(data)


def assert_same_table(actual: AnyTable, expected: AnyTable) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles use a tolerance."""
    actual_table, expected_table = as_arrow(actual), as_arrow(expected)
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected_table.schema
    ]
    assert actual_table.num_rows == expected_table.num_rows

    sort_fields = sorted(
        actual_table.schema, key=lambda field: field.type == pa.float64()
    )
    actual_table, expected_table = (
        t.sort_by([(f.name, "ascending") for f in sort_fields])
        for t in (actual_table, expected_table)
    )
    for field in actual_table.schema:
        actual_col = actual_table[field.name]
        expected_col = expected_table[field.name]
        if field.type == pa.float64():
            assert actual_col.null_count == expected_col.null_count, field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


def archive(parts: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for name, content in parts.items():
            zip_file.writestr(name, content)
    return buffer.getvalue()


def make_raw_workbook(rows_xml: str, shared_strings_xml: str = "") -> bytes:
    """Build a workbook with ``rows_xml`` in its first tab.

    A dummy sheet comes first by archive order and by name, to check that readers use tab order.
    """

    def build_rels_xml(*targets: tuple[str, str]) -> str:
        entries = "".join(
            f'<Relationship Id="rId{rel_id}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in enumerate(targets, 1)
        )
        return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{entries}</Relationships>'

    def build_sheet_xml(content: str) -> str:
        return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{content}</sheetData></worksheet>'

    sheets_xml = '<sheet name="b" sheetId="2" r:id="rId2"/><sheet name="a" sheetId="1" r:id="rId1"/>'
    return archive(
        {
            "_rels/.rels": build_rels_xml(("officeDocument", "xl/workbook.xml")),
            "xl/workbook.xml": (
                f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
            ),
            "xl/_rels/workbook.xml.rels": build_rels_xml(
                ("worksheet", "worksheets/sheet1.xml"),
                ("worksheet", "/xl/worksheets/sheet2.xml"),
                ("sharedStrings", "sharedStrings.xml"),
            ),
            "xl/worksheets/sheet1.xml": build_sheet_xml(
                '<row r="1"><c r="A1"><v>999</v></c></row>'
            ),
            "xl/worksheets/sheet2.xml": build_sheet_xml(rows_xml),
            "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings_xml}</sst>',
        }
    )


def make_workbook(*rows: Sequence[str | float | None]) -> bytes:
    """Build a workbook from ``rows``, starting at cell A1. None produces an empty cell."""

    def build_cell_xml(value: str | float | None) -> str:
        if isinstance(value, str):
            text = escape(value, {"\r": "&#13;"})
            return f'<c t="inlineStr"><is><t>{text}</t></is></c>'
        return "<c/>" if value is None else f"<c><v>{value!r}</v></c>"

    return make_raw_workbook(
        "".join(f"<row>{''.join(map(build_cell_xml, row))}</row>" for row in rows)
    )


class DropFolders:
    """Stock and supply input directories on disk, plus an output path."""

    def __init__(self, root: Path) -> None:
        self.stocks = root / "stocks"
        self.supplies = root / "supplies"
        self.output = root / "out"
        self.stocks.mkdir(parents=True)
        self.supplies.mkdir()

    @property
    def by_name(self) -> dict[str, str]:
        return {"stocks": str(self.stocks), "supplies": str(self.supplies)}

    @property
    def job_arguments(self) -> tuple[str, str, str]:
        return str(self.stocks), str(self.supplies), str(self.output)

    def add_count(self, day_number: int, *rows: Sequence, label: str = "вечер") -> None:
        content = make_workbook(["sku_id", "product", "qty"], *rows)
        (self.stocks / make_file_name(label, day_number)).write_bytes(content)

    def add_delivery(self, day_number: int, *rows: Sequence) -> None:
        content = make_workbook(["sku_id", "count"], *rows)
        (self.supplies / make_file_name("приход", day_number)).write_bytes(content)
