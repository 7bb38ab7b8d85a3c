"""Tests for streaming tables across restarts, failures and late-arriving files."""

import datetime

import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.common.storage import Folder
from shelfcast.operators.ledger import build_ledger_from_rows
from shelfcast.operators.recommendations import baseline_recommendations
from shelfcast.session import SMALL_FILE_DEFAULTS, STREAM_DEFAULTS
from shelfcast.sources import workbooks
from shelfcast.sources.drop_folders import read_drop_folders
from shelfcast.sources.feeds import STOCK_ROWS, SUPPLY_ROWS, TILL_RECORDS
from shelfcast.streaming import feeds
from tests.support import (
    DropFolders,
    assert_same_table,
    day,
    make_file_name,
    collect_sorted_rows,
    table,
    make_workbook,
)

ARRIVAL_TIME = datetime.datetime(2024, 1, 9, 12)


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that appends rows as one Parquet file to a feed under ``tmp_path``."""

    def append_rows(feed, *rows):
        df = table(spark, feed.schema, [(*row, ARRIVAL_TIME) for row in rows])
        df.coalesce(1).write.parquet(feed.path(tmp_path), mode="append")

    return append_rows


def fail_once_after_commit(live_table, monkeypatch, table_name):
    """Run a micro-batch that commits to the table, then fails before Spark's checkpoint commit."""
    original_mark = Folder.mark

    def mark_then_fail(folder, name):
        original_mark(folder, name)
        if f"/{table_name}/" in folder.location:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "mark", mark_then_fail)
        live_table.catch_up()


def test_replayed_batch_does_not_double_count_deliveries(
    spark, tmp_path, land, monkeypatch
):
    land(SUPPLY_ROWS, (make_file_name("a", 1), 2, "1", "5"))
    live_table = feeds.live_daily_supplies(
        SUPPLY_ROWS.stream(spark, tmp_path), f"{tmp_path}/live"
    )
    live_table.catch_up()
    land(SUPPLY_ROWS, (make_file_name("b", 1), 2, " 1", "5"))
    fail_once_after_commit(live_table, monkeypatch, "table")
    live_table.catch_up()
    assert collect_sorted_rows(live_table.read()) == [(day(1), "1", 10)]


def test_stock_counts_are_deduplicated_across_batches_and_replays(
    spark, tmp_path, land, monkeypatch
):
    land(
        STOCK_ROWS,
        (make_file_name("утро", 1), 2, "1", "A", "5"),
        (make_file_name("утро", 1), 3, "1", "A", "5"),
    )
    live_table = feeds.live_clean_stocks(
        STOCK_ROWS.stream(spark, tmp_path), f"{tmp_path}/live"
    )
    live_table.catch_up()
    land(
        STOCK_ROWS,
        (make_file_name("УТРО", 1), 2, "1 ", "A", "5.0"),
        (make_file_name("утро", 2), 2, "1", "A", "5"),
    )
    fail_once_after_commit(live_table, monkeypatch, "table")
    live_table.catch_up()
    assert collect_sorted_rows(live_table.read(), "date") == [(day(1),), (day(2),)]


def test_till_records_are_deduplicated_across_batches(spark, tmp_path, land):
    record = (1, "a", "2024-01-01", 3)
    land(TILL_RECORDS, record)
    live_table = feeds.live_trailing_sales(
        TILL_RECORDS.stream(spark, tmp_path), f"{tmp_path}/live", days=2
    )
    query = live_table.start("0 seconds")
    try:
        query.processAllAvailable()
        land(TILL_RECORDS, record, (2, "a", "2024-01-02", -1))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(live_table.read()) == [
        ("a", day(1), 3, 1),
        ("a", day(2), 2, 2),
        ("a", day(3), -1, 1),
    ]


def test_workbooks_are_ingested_exactly_once_regardless_of_name_or_size(
    spark, tmp_path, monkeypatch
):
    folders = DropFolders(tmp_path)
    single_row_workbook = make_workbook(["sku_id", "product", "qty"], ["2", "B", 7])

    def create_live_intake():
        return feeds.live_workbook_intake(spark, folders.by_name, str(folders.output))

    def assert_caught_up(expected_quantities, expected_skipped):
        live_table = create_live_intake()
        batch_df = workbooks.ingest_workbooks(read_drop_folders(spark, folders.by_name))
        live_table.catch_up()
        assert_same_table(live_table.read(), batch_df)
        assert collect_sorted_rows(
            workbooks.select_workbook_lines(live_table.read()), "quantity"
        ) == [*zip(expected_quantities)]
        assert collect_sorted_rows(workbooks.skipped_files(live_table.read())) == [
            ("stocks", name, "unreadable", None) for name in expected_skipped
        ]

    folders.add_count(1, ["1", "A", 5])
    for name, content in {
        "broken.xlsx": b"no",
        "_x.xlsx": single_row_workbook,
        "y.xlsx.part": b"PK",
    }.items():
        (folders.stocks / name).write_bytes(content)
    assert_caught_up("57", ["broken.xlsx"])

    # Spark's file source ignores hidden and empty files, so it has no new input for this trigger.
    (folders.stocks / ".x.xlsx").write_bytes(single_row_workbook)
    (folders.stocks / "empty.xlsx").touch()
    assert_caught_up("577", ["broken.xlsx", "empty.xlsx"])

    folders.add_count(1, ["1", "A", 5], label="вечер [копия]")
    folders.add_delivery(1, ["1", 2])
    fail_once_after_commit(create_live_intake(), monkeypatch, "table")
    assert_caught_up("25577", ["broken.xlsx", "empty.xlsx"])


def test_reads_and_streams_preserve_external_session_config(spark, tmp_path, land):
    land(SUPPLY_ROWS, (make_file_name("a", 1), 2, "1", "5"))
    external_session = spark.newSession()
    external_session.conf.unset("spark.sql.files.openCostInBytes")
    external_session.conf.unset(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    )
    original_conf = external_session.conf.getAll
    assert SUPPLY_ROWS.read(external_session, tmp_path).count() == 1
    feeds.live_daily_supplies(
        SUPPLY_ROWS.stream(external_session, tmp_path), f"{tmp_path}/live"
    ).catch_up()
    assert external_session.conf.getAll == original_conf and not set(
        STREAM_DEFAULTS
    ) & set(original_conf)
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "live/checkpoint/offsets/0").read_text()
    )


def test_backlog_of_small_workbooks_is_read_in_few_tasks(spark, tmp_path):
    folders = DropFolders(tmp_path)
    external_session = spark.newSession()
    for key in SMALL_FILE_DEFAULTS:
        external_session.conf.unset(key)
    external_session.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    for day_number in range(40):
        folders.add_count(day_number, ["1", "A", 5])

    original_conf = external_session.conf.getAll
    live_table = feeds.live_workbook_intake(
        external_session, folders.by_name, str(folders.output)
    )
    live_table.catch_up()
    assert live_table.read().count() == 40 and len(live_table.read().inputFiles()) < 10
    assert external_session.conf.getAll == original_conf
