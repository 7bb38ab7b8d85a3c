"""Tests for WARC archives: round trips, the on-disk format, and indexed reads."""

import base64
import gzip
import hashlib
import random

import pytest
from pyspark.errors import AnalysisException, PythonException

from shelfcast.llm import queries
from shelfcast.llm.warc import WarcCollection, coalesce_ranges
from tests.llm.corpus import random_text, with_conflicting_columns
from tests.support import collect_sorted_rows, table

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic pages, including header injection attempts in a URL and in a payload.
PAGES = [
    (None, "http://example.com/none", "<p>é</p>"),
    (1, "http://example.com/a b\r\nWARC-Type: forged", "<p>é</p>"),
    (2, None, None),
    (3, "", ""),
    (4, "http://example.com/ü", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (5, "http://example.com/long", random_text(random.Random(8), 300_000)),
    (6, "http://example.com/twice", "<p>é</p>"),
    (6, "http://example.com/twice", "<p>é</p>"),
]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("collection")


@pytest.fixture(scope="module")
def collection(spark, folder):
    warc_collection = WarcCollection(
        spark, str(folder), max_gap_bytes=100, max_read_bytes=1000
    )
    pages = with_conflicting_columns(
        table(spark, PAGE_SCHEMA, PAGES), "payload digest offset"
    ).coalesce(1)
    warc_collection.write(pages, archive_bytes=1000)
    return warc_collection


def test_pages_round_trip_and_duplicate_payloads_refer_to_last_page(collection):
    pages = collection.read_pages(collection.index())
    actual = collect_sorted_rows(
        pages, "page_id", "refers_to", "payload", "payload_digest", "url"
    )
    assert [row[:4] for row in actual] == [
        (page_id, refers_to, (html or "").encode(), digest(html))
        for (page_id, _, html), refers_to in zip(
            PAGES, [6, 6, 3, None, None, None, None, None]
        )
    ]
    assert actual[1][4] == "http://example.com/a%20b%0D%0AWARC-Type:%20forged"
    assert [row[4] for row in actual[2:5]] == [
        "about:blank",
        "about:blank",
        PAGES[4][1],
    ]


def test_revisit_resolves_payload_from_unselected_response(collection):
    selected = collection.index().filter("page_id = 1")
    records = collection.read_records(selected)
    assert collect_sorted_rows(records, "record_type", "payload") == [("revisit", b"")]
    assert collect_sorted_rows(collection.read_pages(selected), "payload") == [
        (PAGES[1][2].encode(),)
    ]


def test_index_entries_point_to_valid_warc_records(collection, folder):
    entries = collection.index().collect()
    assert len({entry.archive for entry in entries}) > 1
    for entry in entries:
        content = (folder / "archives" / entry.archive).read_bytes()
        assert gzip.decompress(content).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )
        record = gzip.decompress(content[entry.offset : entry.offset + entry.length])
        header, block = record.removesuffix(b"\r\n\r\n").split(b"\r\n\r\n", 1)
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        assert int(fields["Content-Length"]) == len(block)
        assert (fields["WARC-Type"], fields["WARC-Target-URI"]) == (
            entry.record_type,
            entry.url,
        )
        assert fields["WARC-Payload-Digest"] == f"sha1:{entry.payload_digest}"


def test_write_fails_if_collection_exists(spark, collection):
    with pytest.raises(AnalysisException, match="already exists"):
        collection.write(table(spark, PAGE_SCHEMA, []))


def test_small_payloads_are_not_deduplicated_and_only_selected_records_are_read(
    spark, tmp_path
):
    warc_collection = WarcCollection(spark, str(tmp_path))
    pages = table(spark, PAGE_SCHEMA, [(1, "a", "x"), (2, "b", "x")])
    warc_collection.write(pages.coalesce(1), min_revisit_bytes=2)
    (archive,) = (tmp_path / "archives").iterdir()
    # Simulate a truncated archive and an orphaned file left by a lost task.
    archive.write_bytes(archive.read_bytes()[:-9])
    (tmp_path / "archives" / "pages-00000-lost-000.warc.gz").write_bytes(
        b"half a record"
    )

    first_record = warc_collection.read_records(
        warc_collection.index().filter("page_id = 1")
    )
    assert collect_sorted_rows(first_record, "record_type", "payload") == [
        ("response", b"x")
    ]
    with pytest.raises(PythonException, match="truncated"):
        warc_collection.read_records(warc_collection.index()).collect()


def test_coalesces_nearby_byte_ranges():
    ranges = [(0, 10), (10, 20), (25, 30), (40, 50), (50, 200), (200, 210)]
    assert list(coalesce_ranges(ranges, max_gap=5, max_read=100)) == [
        ranges[:3],
        [(40, 50)],
        [(50, 200)],
        [(200, 210)],
    ]


def test_empty_input_produces_no_records(spark, tmp_path):
    table(spark, PAGE_SCHEMA, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.warc_round_trip(spark, str(tmp_path)).collect() == []


def test_sample_data_round_trips(spark, test_data):
    sample_dir = str(test_data / "sf0.001")
    assert collect_sorted_rows(queries.warc_round_trip(spark, sample_dir)) == [
        (page_id, len(html.encode()), digest(html), "response", None, url)
        for page_id, url, html in collect_sorted_rows(
            queries.read_table(spark, sample_dir, "pages")
        )
    ]
