"""Tests for tokenization, the least-squares packing plan, and sequence packing."""

import math
import random
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from shelfcast.llm import packing, queries
from shelfcast.llm.byte_bpe import tokenize
from shelfcast.llm.least_squares import solve_nnls
from shelfcast.llm.packing_plan import enumerate_exact_patterns, plan_packing
from shelfcast.llm.token_ids import CachedWordEncoder, resolve_tokenizer_path
from shelfcast.llm.workers import slices_by_size
from tests.llm.corpus import (
    documents,
    random_text,
    unpack_token_ids,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, table

HISTOGRAM = strategies.dictionaries(
    strategies.integers(1, 24), strategies.integers(1, 10**9)
)
TOKENIZED_SCHEMA = "doc_id long, token_ids binary"


@pytest.fixture(scope="module")
def vocabulary():
    return resolve_tokenizer_path(queries.BYTE_BPE_FILE)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_file(str(vocabulary))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def sequence_lengths(packed):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    token_counts = Counter()
    for sequence_id, offset, length in collect_sorted_rows(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    assert list(token_counts) == list(range(len(token_counts)))
    return list(token_counts.values())


@settings(deadline=None)
@given(HISTOGRAM.filter(bool))
def test_nnls_solution_satisfies_kkt_conditions(histogram):
    patterns = enumerate_exact_patterns(24)
    weights = np.linspace(0, 1, 25)
    target = np.array([histogram.get(length, 0) for length in range(25)], float)
    repeats = solve_nnls(patterns, target, weights)
    matrix = np.array([np.bincount(pattern, minlength=25) for pattern in patterns]).T
    neg_gradient = matrix.T @ (weights * (target - matrix @ repeats)) / target.max()
    assert repeats.min() >= 0 and neg_gradient.max() < 1e-6
    assert np.abs(neg_gradient[repeats > 0]).max() < 1e-6


@settings(deadline=None)
@given(HISTOGRAM)
def test_plan_assigns_each_piece_once_within_capacity(histogram):
    assigned_counts = Counter()
    for pattern, repeats in plan_packing(histogram, 24).items():
        assert repeats > 0 and 0 < sum(pattern) <= 24
        for length in pattern:
            assigned_counts[length] += repeats
    assert assigned_counts == histogram


def test_plan_is_near_optimal_where_greedy_packing_is_not():
    lengths = np.random.default_rng(5).normal(43, 7, 30_000).astype(int)
    assert (
        sum(plan_packing(Counter(lengths.tolist()), 128).values())
        < 1.01 * lengths.sum() / 128
    )
    assert plan_packing({40: 1000, 35: 1000, 25: 1000}, 100) == {(40, 35, 25): 1000}


def test_token_ids_match_reference_tokenizer_on_edge_cases(spark, vocabulary, ids_of):
    # Generate synthetic texts from characters and strings that pre-tokenization treats specially.
    rng = random.Random(12)
    fragments = [
        *"   \n\n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000\0aéя7.'",
        "'s",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(5000)]
    texts += [None, "", "same", "same", random_text(rng, 50_000), "=" * 20_000]
    tokenized = tokenize(
        with_conflicting_columns(documents(spark, texts), "token_ids"),
        vocabulary,
        end_id=2,
    )
    actual = collect_sorted_rows(tokenized, "doc_id", "token_ids")
    assert [unpack_token_ids(ids) for _, ids in actual] == list(map(ids_of, texts))


def test_slices_cover_array_without_overlap():
    texts = pa.array(["", "abc", "d" * 20, "", "ef", "g"])[1:]
    assert slices_by_size(texts, 4) == [slice(0, 2), slice(2, 4), slice(4, 5)]


@pytest.mark.parametrize(
    ("memory", "encoded"), [(0, "abbcca"), (20, "abcc"), (99, "abc")]
)
def test_cached_words_are_not_reencoded(memory, encoded):
    def encode_words(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [word.upper().encode() for word in words.to_pylist()], pa.binary()
        )

    cache_misses = []
    encoder = CachedWordEncoder(lambda data: data > 0, encode_words, memory)
    for text in ("aba", "bc", "", "ca"):
        assert encoder.encode(pa.array([text, ""])).to_pylist() == [
            text.upper().encode(),
            b"",
        ]
    assert "".join(cache_misses) == encoded


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        tokenize(documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json"))


def test_packing_preserves_all_tokens_and_splits_only_long_documents(
    spark, many_partitions
):
    rng = random.Random(13)
    lengths = [16, 17, 32, 5000, *[7] * 200, *[rng.randint(1, 40) for _ in range(300)]]
    docs = [
        (doc_id, rng.choices(range(2**32), k=length))
        for doc_id, length in enumerate(lengths)
    ]
    docs += [docs[1], (None, [5, 6]), (-1, [])]
    rows = [(doc_id, pack_token_ids(ids)) for doc_id, ids in docs] + [(-2, None)]
    pieces = packing.split_into_pieces(
        with_conflicting_columns(table(spark, TOKENIZED_SCHEMA, rows), "piece start"),
        16,
    )
    packed = packing.pack_pieces(
        with_conflicting_columns(pieces, "offset key row units"), 16
    )

    expected = Counter()
    for doc_id, ids in docs:
        for piece, end in enumerate(reversed(range(len(ids), 0, -16))):
            expected[doc_id, piece, tuple(ids[max(0, end - 16) : end])] += 1
    assert expected == Counter(
        (
            piece.doc_id,
            piece.piece,
            tuple(unpack_token_ids(row.token_ids)[piece.offset :][: piece.length]),
        )
        for row in packing.assemble_sequences(packed).collect()
        for piece in row.pieces
    )
    token_counts = sequence_lengths(packed)
    assert (
        max(token_counts) <= 16 and len(token_counts) <= 1.03 * sum(token_counts) / 16
    )


def test_packing_is_independent_of_partitioning(spark, settings):
    pieces = spark.range(500).selectExpr(
        "id AS doc_id", "0 AS piece", "1 + id * id % 9 AS length"
    )
    baseline = collect_sorted_rows(packing.pack_pieces(pieces, 16))
    settings({"spark.sql.shuffle.partitions": "7"})
    assert (
        collect_sorted_rows(packing.pack_pieces(pieces.repartition(5), 16)) == baseline
    )


def test_long_sequences_are_planned_in_multi_token_units(spark):
    lengths = [3001, 3000, 1, *random.Random(14).choices(range(1, 3001), k=300)]
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    pieces = table(
        spark, "doc_id long, piece int, length long", [*rows, (0, 1, 0), (0, 2, None)]
    )
    token_counts = sequence_lengths(packing.pack_pieces(pieces, 3001))
    assert max(token_counts) <= 3001 and sum(token_counts) == sum(lengths)
    with pytest.raises(ValueError, match="more than 3000"):
        packing.pack_pieces(pieces, 3000)


def test_packed_pieces_match_reference_on_sample_data(spark, test_data, ids_of):
    sample_dir = str(test_data / "sf0.01")
    expected = []
    for doc_id, text in collect_sorted_rows(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        ids = ids_of(text)
        for piece, end in enumerate(reversed(range(len(ids), 0, -1024))):
            start = max(0, end - 1024)
            checksum = zlib.crc32(pack_token_ids(ids[start:end]))
            expected.append((doc_id, piece, start, end - start, checksum))
    packed = queries.packed_pieces(spark, sample_dir)
    assert collect_sorted_rows(packed.drop("sequence_id", "offset")) == expected
    token_counts = sequence_lengths(packed)
    assert max(token_counts) <= 1024 and len(token_counts) <= 1.01 * math.ceil(
        sum(token_counts) / 1024
    )
