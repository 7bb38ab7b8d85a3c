"""Tests for shard assignment against a pure-Python cumulative sum reference."""

import random
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shelfcast.llm import queries
from shelfcast.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import documents, physical_plan, with_conflicting_columns
from tests.support import collect_sorted_rows, table

SIZE_SCHEMA = "id long, bytes long"


def brute_force_shard_assignments(sizes, num_shards):
    assignments = []
    next_slot = Counter()
    offset = 0
    total = sum(sizes)
    for size in sizes:
        shard = (2 * offset + size) * num_shards // (2 * total)
        assignments.append((offset, shard, next_slot[shard]))
        next_slot[shard] += 1
        offset += size
    return assignments


def test_shards_are_contiguous_and_balanced_with_skewed_key(spark, many_partitions):
    rng = random.Random(6)
    rows = [(None, 9), (0, None), (1, 0)] + [(2, 50)] * 300
    rows += [(key, rng.randint(1, 99)) for key in range(3, 600)]
    shuffled = table(spark, SIZE_SCHEMA, rng.sample(rows, len(rows)))
    docs = with_conflicting_columns(shuffled, "shard key size range row")
    assigned = assign_shards(docs, 7, F.col("bytes"), ["id"])

    sizes = [max(size or 1, 1) for _, size in rows]
    expected = [
        (*assignment, *row)
        for assignment, row in zip(brute_force_shard_assignments(sizes, 7), rows)
    ]
    assert (
        collect_sorted_rows(assigned, "byte_offset", "shard", "slot", "id", "bytes")
        == expected
    )
    shard_sizes = [
        sum(size for size, row in zip(sizes, expected) if row[1] == n) for n in range(7)
    ]
    assert all(
        abs(shard_size - sum(sizes) / 7) <= max(sizes) for shard_size in shard_sizes
    )
    assert collect_sorted_rows(assigned.select("size", "row").distinct()) == [
        ("clash", "clash")
    ]
    assert not re.search("Python|Arrow|RDD", physical_plan(assigned))


def test_empty_input_produces_no_shards(spark):
    assert (
        assign_shards(
            table(spark, SIZE_SCHEMA, []), 4, F.col("bytes"), ["id"]
        ).collect()
        == []
    )


def test_written_shards_are_sorted_by_key(spark, many_partitions, tmp_path):
    df = table(spark, SIZE_SCHEMA, [(key, 2**55) for key in reversed(range(90))])
    write_shards(assign_shards(df, 3, F.col("bytes"), ["id"]), f"{tmp_path}/shards")
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        ids = [key for file in files for key in pq.read_table(file)["id"].to_pylist()]
        assert ids == list(range(30 * shard, 30 * shard + 30))


def test_document_size_is_measured_in_bytes(spark, tmp_path):
    texts = [None, "", "é", "x" * 3_000_000, *["text " * 9000] * 40]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    encoded = [(text or "").encode() for text in texts]
    assignments = brute_force_shard_assignments([len(data) + 1 for data in encoded], 16)
    assert collect_sorted_rows(queries.document_shards(spark, str(tmp_path))) == [
        (doc_id, len(data) + 1, zlib.crc32(data), "bytes", shard, slot, None, offset)
        for doc_id, (data, (offset, shard, slot)) in enumerate(
            zip(encoded, assignments)
        )
    ]
