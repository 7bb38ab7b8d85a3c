"""Read and write web pages in indexed WARC archives.

Tasks write archives in parallel and emit each record's offset, length, URL and digest to a Parquet
index. Readers filter the index first and then fetch only the required byte ranges, in order,
coalescing nearby ranges into single reads.

Each task attempt writes its own files, and only the attempt that Spark commits is indexed. Orphaned
files from a lost executor are therefore never read.
"""

import datetime
import itertools
import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.common.storage import Folder, Scratch
from shelfcast.common.task_storage import open_storage
from shelfcast.llm import warc_records
from shelfcast.llm.columns import bytes_or_empty
from shelfcast.llm.warc_records import RESPONSE, REVISIT
from shelfcast.llm.workers import map_partition

INDEX_SCHEMA = (
    "archive string, offset long, length long, page_id long, url string, payload_digest string, "
    "record_type string"
)
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, "
    "payload binary"
)

_BYTES_PER_READ_TASK = 128 << 20
_WRITE_BUFFER_BYTES = 1 << 20
# The base32 alphabets used by Spark's conv() and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


@dataclass(frozen=True)
class WarcCollection:
    """A directory containing ``archives`` and their ``index``, on storage accessible to executors.

    Ranges up to ``max_gap_bytes`` apart are coalesced into reads of at most ``max_read_bytes``.
    """

    spark: SparkSession
    path: str
    max_gap_bytes: int = 64 << 10
    max_read_bytes: int = 8 << 20

    def write(
        self, pages: DataFrame, min_revisit_bytes: int = 0, archive_bytes: int = 1 << 30
    ) -> None:
        """Write one record per ``page_id, url, html`` row. The collection must not already exist.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
        highest id is written as a response and the rest as revisits. Rows tied for the highest id
        are all responses, and null ids sort lowest. A null ``html`` becomes an empty payload, and a
        null or empty URL becomes ``about:blank``. Other columns are ignored, and empty input writes
        an empty index. Archives roll over once they reach ``archive_bytes``. Records are never
        split, so the last one can exceed that limit by any amount.
        """
        date = datetime.datetime.now(datetime.timezone.utc).strftime(
            "%Y-%m-%dT%H:%M:%SZ"
        )
        payloads = pages.select(
            F.col("page_id").cast("long"),
            F.make_valid_utf8("url").alias("url"),
            bytes_or_empty("html").alias("payload"),
        ).withColumn("digest", F.unhex(F.sha1("payload")))
        duplicate_digests = (
            payloads.filter(F.length("payload") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(
                F.count("*").alias("pages"),
                F.max(F.struct("page_id", "url")).alias("last"),
            )
            .filter("pages > 1")
            .selectExpr(
                "digest", "last.page_id AS original_id", "last.url AS original_url"
            )
        )
        write_partition = partial(
            _write_archives, self._archives().create().location, date, archive_bytes
        )
        with Scratch(self.spark) as scratch:
            # Materialize the lookup so Spark knows its size and only shuffles payloads if it is large.
            joined_df = payloads.join(
                scratch.table(duplicate_digests, "shared-payloads"), "digest", "left"
            )
            map_partition(joined_df, write_partition, INDEX_SCHEMA).write.parquet(
                f"{self.path}/index"
            )

    def index(self) -> DataFrame:
        """Return one index row per record, to filter and pass to `read_records` or `read_pages`."""
        return self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.path}/index")

    def read_records(self, index_df: DataFrame) -> DataFrame:
        """Read the stored record for each index row. Revisit records have an empty payload."""
        ranges = index_df.select("archive", "offset", "length")
        total_bytes = ranges.agg(F.zeroifnull(F.sum("length"))).first()[0]
        # Spark would size partitions by the index rows, which are far smaller than their records.
        parallelism = min(
            self.spark.sparkContext.defaultParallelism,
            total_bytes / self.max_read_bytes,
        )
        num_partitions = math.ceil(
            max(1, parallelism, total_bytes / _BYTES_PER_READ_TASK)
        )
        sort_keys = ["archive", "offset"]
        sorted_ranges = ranges.repartitionByRange(
            num_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        limits = self.max_gap_bytes, self.max_read_bytes
        read_partition = partial(_read_ranges, self._archives().location, *limits)
        return map_partition(sorted_ranges, read_partition, RECORD_SCHEMA)

    def read_pages(self, index_df: DataFrame) -> DataFrame:
        """Like `read_records`, but resolve revisit payloads from responses in the full index."""
        is_response = F.col("record_type") == RESPONSE
        revisits = index_df.filter(~is_response)
        referenced_responses = (
            self.index()
            .filter(is_response)
            .join(
                revisits.select("payload_digest").distinct(),
                "payload_digest",
                "left_semi",
            )
            .groupBy("payload_digest")
            .agg(F.min(F.struct("archive", "offset", "length")).alias("first"))
        )
        payloads = self.read_records(referenced_responses.select("first.*"))
        resolved_revisits = (
            self.read_records(revisits)
            .drop("payload")
            .join(
                payloads.select("payload_digest", "payload"), "payload_digest", "left"
            )
        )
        return self.read_records(index_df.filter(is_response)).unionByName(
            resolved_revisits
        )

    def _archives(self) -> Folder:
        return Folder(self.spark, f"{self.path}/archives")


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase base32, as used in WARC headers."""
    digest = F.sha1(payload)
    # Every ten hex digits convert to eight base32 digits.
    groups = [
        F.conv(F.substring(digest, start, 10), 16, 32) for start in range(1, 41, 10)
    ]
    digits = F.concat(*[F.lpad(group, 8, "0") for group in groups])
    return F.translate(digits, _CONV_DIGITS, _BASE32_DIGITS)


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], max_gap: int, max_read: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted ``(start, end)`` ranges into reads. A range over ``max_read`` is read alone."""
    batch: list[tuple[int, int]] = []
    for start, end in ranges:
        if batch and (start - batch[-1][1] > max_gap or end - batch[0][0] > max_read):
            yield batch
            batch = []
        batch.append((start, end))
    if batch:
        yield batch


def _write_archives(
    location: str, date: str, archive_bytes: int, pages: Iterator[tuple]
) -> Iterator[tuple]:
    storage, folder = open_storage(location)
    attempt_id = f"{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:12]}"
    records = (_record(date, *page) for page in pages)
    for file_index, first_record in enumerate(records):
        file_name = f"pages-{attempt_id}-{file_index:03d}.warc.gz"
        with storage.open_output_stream(
            f"{folder}/{file_name}", None, _WRITE_BUFFER_BYTES
        ) as file:
            offset = file.write(warc_records.build_warcinfo_record(file_name, date))
            for member, *index_fields in itertools.chain([first_record], records):
                yield file_name, offset, len(member), *index_fields
                offset += file.write(member)
                if offset >= archive_bytes:
                    break


def _record(
    date: str,
    sha1: bytes,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
    original_url: str | None,
) -> tuple:
    uri = warc_records.encode_target_uri(url)
    digest = warc_records.encode_base32(sha1)
    if original_id in (None, page_id):
        member = warc_records.response(page_id, uri, date, digest, payload)
        return member, page_id, uri, digest, RESPONSE
    original = original_id, warc_records.encode_target_uri(original_url)
    member = warc_records.revisit(page_id, uri, date, digest, len(payload), original)
    return member, page_id, uri, digest, REVISIT


def _read_ranges(
    location: str, max_gap: int, max_read: int, entries: Iterator[tuple]
) -> Iterator[tuple]:
    storage, folder = open_storage(location)
    for file_name, group in itertools.groupby(entries, itemgetter(0)):
        ranges = ((offset, offset + length) for _, offset, length in group)
        with storage.open_input_file(f"{folder}/{file_name}") as file:
            for batch in coalesce_ranges(ranges, max_gap, max_read):
                read_start, read_end = batch[0][0], batch[-1][1]
                buffer = memoryview(file.read_at(read_end - read_start, read_start))
                for start, end in batch:
                    yield _record_to_row(
                        *warc_records.parse(
                            buffer[start - read_start : end - read_start]
                        )
                    )


def _record_to_row(fields: dict[str, str], payload: bytes) -> tuple:
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in (warc_records.PAGE_ID, warc_records.REFERS_TO_PAGE_ID)
    )
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    return (
        page_id,
        fields["WARC-Target-URI"],
        fields["WARC-Type"],
        refers_to,
        digest,
        payload,
    )
