"""Tests for histogram-based top-k selection against a full sort of all scores."""

import math
import random

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import queries
from shelfcast.llm.top_k import exact_top_k, quantize
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_table, collect_sorted_rows, run_sql, table

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_vectors, candidates, k):
    results = []
    for query_id, query in query_vectors:
        other_vectors = [
            (vec_id, vector) for vec_id, vector in candidates if vec_id != query_id
        ]
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in other_vectors
        ]
        ranked = enumerate(sorted(scored)[:k], 1)
        results += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked
        ]
    return sorted(results)


def test_handles_ties_and_skew_across_multiple_blocks_and_passes(
    spark, many_partitions
):
    rng = random.Random(7)
    vectors = [[rng.randint(-3, 3) for _ in range(4)] for _ in range(200)]
    vectors = [[0, 0, 0, 0], [], [3], *rng.sample(vectors + [[3, 3, -2, 1]] * 100, 300)]
    rows = list(enumerate(vectors, -3))
    invalid_rows = [(None, [9, 9, 9, 9]), (900, None), (901, [9, None, 9, 9])]
    candidates = with_conflicting_columns(
        table(spark, VECTOR_SCHEMA, rows + rows[:9] + invalid_rows), "tile low score"
    )
    query_vectors = table(spark, VECTOR_SCHEMA, rows[:70] * 2 + invalid_rows)
    actual = exact_top_k(query_vectors, candidates, 10, block_rows=50, bin_bits=3)
    assert collect_sorted_rows(actual) == brute_force_top_k(
        rows[:70], rows + rows[:9], 10
    )


def test_handles_fewer_than_k_candidates_with_scores_beyond_double_precision(spark):
    rows = [(0, [2**29, 1]), (1, [2**29, 2]), (2, [2**29, 3]), (3, [-(2**29), 1])]
    vectors = table(spark, VECTOR_SCHEMA, rows)
    assert collect_sorted_rows(
        exact_top_k(vectors, vectors, 5, bin_bits=16)
    ) == brute_force_top_k(rows, rows, 5)


@pytest.mark.parametrize("rows", [[], [(1, [1, 2])]], ids=["no rows", "only itself"])
def test_returns_no_rows_without_eligible_candidates(spark, rows):
    vectors = table(spark, VECTOR_SCHEMA, rows)
    assert exact_top_k(vectors, vectors, 3).collect() == []


def test_rejects_vectors_whose_scores_could_overflow(spark):
    vectors = table(spark, VECTOR_SCHEMA, [(1, [2**31]), (2, [2**31])])
    with pytest.raises(ValueError, match="overflow"):
        exact_top_k(vectors, vectors, 1)


def test_only_finite_vectors_are_quantized(spark):
    vectors = [[0.5, -0.0001], None, [None, 1], [math.nan, 1], [1, -math.inf]]
    df = table(spark, "id int, embedding array<float>", enumerate(vectors))
    actual = collect_sorted_rows(
        df.select("id", quantize(F.col("embedding"), 1024).alias("vector"))
    )
    assert [vector for _, vector in actual] == [[512, -1], None, None, None, None]


def test_top_inner_products_matches_reference_sql(spark, test_data):
    sample_dir = test_data / "sf0.01"
    expected = run_sql(queries.TOP_INNER_PRODUCTS_SQL, sample_dir)
    assert_same_table(queries.top_inner_products(spark, str(sample_dir)), expected)
