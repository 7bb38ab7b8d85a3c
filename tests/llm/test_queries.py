"""Smoke tests for every corpus query on empty tables and synthetic null and duplicate rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfcast.llm import queries
from tests.llm.corpus import with_conflicting_columns
from tests.support import table

TABLES = {
    "documents": (
        "doc_id long, text string, lang string, source string",
        (0, "a b", "en", "s"),
    ),
    "labels": ("doc_id long, quality int", (0, 1)),
    "pages": ("page_id long, url string, html string", (0, "u", "<p>a")),
    "embeddings": ("vec_id long, embedding array<float>", (0, [1.0])),
}
CONFLICTING_COLUMNS = "size shard kept piece length offset score rank vector title token_ids payload n_words"
# Expected row count per query, given two all-null rows and two identical rows as input.
EXPECTED_ROW_COUNTS = {
    queries.near_duplicate_classes: 4,
    queries.page_texts: 4,
    queries.document_shards: 4,
    queries.warc_round_trip: 4,
    queries.repeated_span_digests: 4,
    queries.quality_verdicts: 4,
    queries.top_inner_products: 0,
    queries.packed_pieces: 4,
    queries.piece_round_trip: 4,
}


@pytest.mark.parametrize("copies", [0, 2], ids=["empty", "nulls and repeats"])
def test_queries_return_expected_row_counts(spark, tmp_path, copies):
    for name, (schema, row) in TABLES.items():
        df = table(spark, schema, [row, [None] * len(row)] * copies)
        with_conflicting_columns(df, CONFLICTING_COLUMNS).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    with ThreadPoolExecutor(4) as pool:
        counts = pool.map(
            lambda query: len(query(spark, str(tmp_path)).collect()),
            EXPECTED_ROW_COUNTS,
        )
    assert list(counts) == [
        count if copies else 0 for count in EXPECTED_ROW_COUNTS.values()
    ]
