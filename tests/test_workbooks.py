"""Tests for reading drop folders, ingesting workbooks and building the intake report."""

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from shelfcast.common.storage import Folder
from shelfcast.operators.ledger import build_ledger_from_rows
from shelfcast.sources import drop_folders, workbooks
from shelfcast.sources.drop_folders import read_drop_folders, restore_drop_folders
from shelfcast.sources.feeds import WORKBOOK_FILES
from shelfcast.sources.xlsx import read_first_sheet
from tests.support import (
    DropFolders,
    day,
    make_file_name,
    collect_sorted_rows,
    table,
    make_workbook,
)

FILES_SCHEMA = "folder string, file_name string, file_bytes binary"
SINGLE_ROW_WORKBOOK = make_workbook(["sku_id", "product", "qty"], [1, "A", 10])


@pytest.fixture(scope="module")
def sample_sheets(spark, data_dir):
    """Return the first sheet of each readable sample workbook, keyed by (folder, file name)."""
    sheets = {
        (file.folder, file.file_name): read_first_sheet(file.file_bytes)
        for file in WORKBOOK_FILES.read(spark, data_dir).collect()
        if file.folder in ("stocks", "supplies") and file.file_name.endswith(".xlsx")
    }
    return {key: sheet for key, sheet in sheets.items() if sheet}


def brute_force_lines(sheets, target_folder, required_headers):
    lines = []
    for (folder, file_name), sheet in sheets.items():
        first_column_by_header = {
            text.strip().lower(): column
            for column, text in reversed(sheet.get(1, {}).items())
        }
        if folder == target_folder and set(required_headers) <= set(
            first_column_by_header
        ):
            for row_number, cells in sheet.items():
                values = [
                    cells.get(first_column_by_header[header])
                    for header in required_headers
                ]
                if row_number > 1 and any(values):
                    lines.append((file_name, row_number, *values))
    return sorted(lines, key=lambda line: line[:2])


def test_columns_are_matched_by_header(spark):
    stock_workbook = make_workbook(
        ["date", " QTY ", None, "Product", "sku_id", "qty"],
        ["1999-01-01", 10, "x", " A ", 1, 99],
        ["only other columns", None, "x"],
        [],
        [None, None, None, None, "007"],
    )
    supply_workbook = make_workbook(
        ["count", "product", "qty", "SKU_ID"], [5, "A", 9, 1], [None, "A", 9]
    )
    files = [
        ("stocks", make_file_name("утро", 1), stock_workbook),
        ("supplies", "undated.xlsx", supply_workbook),
    ]
    intake = workbooks.ingest_workbooks(table(spark, FILES_SCHEMA, files))
    assert collect_sorted_rows(workbooks.stock_rows(intake)) == [
        (make_file_name("утро", 1), 2, day(1), "morning", "1", " A ", "10"),
        (make_file_name("утро", 1), 5, day(1), "morning", "007", None, None),
    ]
    assert collect_sorted_rows(workbooks.supply_rows(intake)) == [
        ("undated.xlsx", 2, None, "1", "5")
    ]


def test_intake_report_includes_every_file(spark):
    large_workbook = make_workbook(
        ["sku_id", "count"], *[[sku_id, 1] for sku_id in range(12_345)]
    )
    outcomes = {
        ("stocks", "a.XLSX", SINGLE_ROW_WORKBOOK): ("ignored", None, 0),
        ("stocks", "a.xlsx", SINGLE_ROW_WORKBOOK): ("loaded", None, 1),
        ("stocks", "blank.xlsx", make_workbook()): (
            "missing_columns",
            "product,qty,sku_id",
            0,
        ),
        ("stocks", "empty.xlsx", b""): ("unreadable", None, 0),
        ("stocks", "long.xlsx", large_workbook): ("missing_columns", "product,qty", 0),
        ("stocks/old", "a.xlsx", SINGLE_ROW_WORKBOOK): ("ignored", None, 0),
        ("supplies", "a.xlsx", SINGLE_ROW_WORKBOOK): ("missing_columns", "count", 0),
        ("supplies", "headers.xlsx", make_workbook(["sku_id", "count"])): (
            "loaded",
            None,
            0,
        ),
        ("supplies", "long.xlsx", large_workbook): ("loaded", None, 12_345),
    }
    report = workbooks.build_intake_report(
        workbooks.ingest_workbooks(table(spark, FILES_SCHEMA, outcomes))
    )
    assert collect_sorted_rows(report) == [
        (*file[:2], *outcome) for file, outcome in outcomes.items()
    ]


@pytest.mark.parametrize("names_per_batch", [3, 1000])
def test_reads_top_level_files_regardless_of_name(
    spark, tmp_path, monkeypatch, names_per_batch
):
    monkeypatch.setattr(drop_folders, "NAMES_PER_BATCH", names_per_batch)
    names = [
        "18:30 b%20.xlsx",
        "_a.xlsx",
        "_a=b.xlsx",
        ".a.xlsx",
        "остаток [1] {2}+#.xlsx",
        "x.gz",
    ]
    files = [("stocks", name, name.encode()) for name in names] + [
        ("supplies", "empty.xlsx", b"")
    ]
    excluded_files = [
        ("stocks/year=2023", "old.xlsx", b"x"),
        ("stocks/../up", "out.xlsx", b"x"),
    ]
    root = tmp_path / "drop folders"
    folders = restore_drop_folders(
        table(spark, FILES_SCHEMA, files + excluded_files), str(root)
    )

    assert collect_sorted_rows(read_drop_folders(spark, folders)) == sorted(files)
    assert (root / "stocks/year=2023/old.xlsx").exists() and not (root / "up").exists()


def test_unsupported_filesystem_raises(spark, tmp_path, monkeypatch):
    def raise_unsupported_filesystem(location):
        raise pa.ArrowInvalid("Unrecognized filesystem type")

    monkeypatch.setattr(drop_folders, "open_storage", raise_unsupported_filesystem)
    with pytest.raises(ValueError, match="cannot open the stocks folder"):
        read_drop_folders(spark, DropFolders(tmp_path).by_name)


def test_remote_folder_is_listed_through_hadoop(spark, tmp_path):
    mount_key = "fs.viewfs.mounttable.listing.link./drop"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    (tmp_path / "archive").mkdir()
    for name, content in {
        "_a.xlsx": b"abc",
        "empty.xlsx": b"",
        "archive/old.xlsx": b"x",
    }.items():
        (tmp_path / name).write_bytes(content)
    listed_files = Folder(spark, "viewfs://listing/drop").files()
    assert sorted(listed_files) == [("_a.xlsx", 3), ("empty.xlsx", 0)]


def test_restore_rejects_path_traversal_in_file_name(spark, tmp_path):
    with pytest.raises(PythonException, match="not a file name"):
        restore_drop_folders(
            table(spark, FILES_SCHEMA, [("stocks", "../a.xlsx", b"x")]), str(tmp_path)
        )


def test_empty_folders_return_no_rows_and_missing_folder_raises(spark, tmp_path):
    folders = DropFolders(tmp_path).by_name
    lines = workbooks.stock_rows(
        workbooks.ingest_workbooks(read_drop_folders(spark, folders))
    )
    assert lines.isEmpty() and lines.columns[-3:] == ["sku_id", "product", "qty"]
    with pytest.raises(FileNotFoundError, match="supplies folder"):
        read_drop_folders(spark, folders | {"supplies": str(tmp_path / "missing")})
