"""Exact top-k inner product search using distributed histogram selection.

Queries and candidates are partitioned into blocks, and each pair of blocks is scored in one task as
a matrix product. The score matrix is never stored or shuffled. Tasks emit only partial histograms,
which are summed into a global histogram per query. The bin containing the kth score is subdivided
repeatedly until it covers a single value. A final pass returns the rows that meet this threshold.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.common.storage import Scratch
from shelfcast.llm.workers import ship_package

BLOCK_ROWS = 16_384
BIN_BITS = 11

_QUERY_BATCH_SIZE = 64
_MAX_SCORE = 2**60
_EXCLUDED_SCORE = -4 * _MAX_SCORE
# Doubles represent all integers up to this limit exactly, and multiply much faster than integers.
_MAX_EXACT_DOUBLE_INT = 2**53


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null, infinite or NaN."""
    doubles = vector.cast("array<double>")
    all_finite = F.forall(doubles, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.when(all_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int = BLOCK_ROWS,
    bin_bits: int = BIN_BITS,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id, rank, vec_id, score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. A query never matches its own id. Ties
    are broken by ascending ``vec_id``. Rows with a null id, vector or component are skipped, and
    shorter vectors are zero-padded. Queries are deduplicated, while duplicate candidates are ranked
    separately. Other columns are ignored, and empty input returns no rows. Raises ``ValueError`` if
    the vector norms are large enough that a score could exceed 2**60.

    ``block_rows`` only limits memory per task, and ``bin_bits`` only controls the number of passes.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    ship_package(spark)
    with Scratch(spark) as scratch:
        candidates = scratch.table(_filter_valid_vectors(candidates), "candidates")
        distinct_queries = (
            _filter_valid_vectors(queries)
            .distinct()
            .withColumn("query", F.monotonically_increasing_id())
        )
        distinct_queries = scratch.table(distinct_queries, "queries")
        grid = _Grid.covering(distinct_queries, candidates, block_rows)

        # Invariant: the kth score is the `needed`th highest score in [low, low + 2**bits).
        search_state = distinct_queries.withColumns(
            {"low": F.lit(-grid.bound).cast("long"), "needed": F.lit(k)}
        )
        bits = (2 * grid.bound).bit_length()
        while bits:
            shift = max(0, bits - bin_bits)
            histograms = grid.apply(
                search_state,
                partial(_build_score_histograms, bits, shift),
                "bin long, count long",
            )
            search_state, bits = (
                scratch.table(
                    _narrow_score_range(search_state, histograms, shift), "search"
                ),
                shift,
            )

        top_candidates = grid.apply(
            search_state,
            _select_top_k_candidates,
            "query_id long, vec_id long, score long",
        )
        rank = F.row_number().over(
            Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        )
        top_k_df = top_candidates.withColumn("rank", rank).filter(F.col("rank") <= k)
        top_k_df = top_k_df.select("query_id", "rank", "vec_id", "score")
        return scratch.keep(scratch.table(top_k_df, "top-k"))


@dataclass(frozen=True)
class _Grid:
    """Cartesian product of query blocks and candidate blocks. No score exceeds ``bound``."""

    candidates: DataFrame
    query_blocks: int
    candidate_blocks: int
    bound: int

    @classmethod
    def covering(
        cls, queries: DataFrame, candidates: DataFrame, block_rows: int
    ) -> "_Grid":
        (num_queries, query_norm), (num_candidates, candidate_norm) = map(
            _get_count_and_max_norm, (queries, candidates)
        )
        # Cauchy-Schwarz bound, with a margin for rounding error in the norms.
        bound = int(query_norm * candidate_norm * (1 + 1e-9)) + 1
        if bound > _MAX_SCORE:
            raise ValueError("the scores could overflow: quantize with a smaller scale")
        query_blocks = max(1, math.ceil(num_queries / block_rows))
        min_candidate_blocks = (
            queries.sparkSession.sparkContext.defaultParallelism / query_blocks
        )
        return cls(
            candidates,
            query_blocks,
            math.ceil(max(num_candidates / block_rows, min_candidate_blocks)),
            bound,
        )

    def apply(
        self, search_state: DataFrame, reduce_scores: Callable[..., dict], schema: str
    ) -> DataFrame:
        """Score every tile and return the output of ``reduce_scores``, keyed by ``query``."""
        block_counts = {"row": self.query_blocks, "column": self.candidate_blocks}

        def replicate_to_tiles(
            df: DataFrame, partition_axis: str, replication_axis: str, key_hash: Column
        ) -> DataFrame:
            blocks_df = df.withColumn(
                partition_axis,
                F.pmod(key_hash, F.lit(block_counts[partition_axis])).cast("int"),
            )
            replica_index = F.explode(
                F.sequence(F.lit(0), F.lit(block_counts[replication_axis] - 1))
            )
            tile = F.col("row") * block_counts["column"] + F.col("column")
            tiled_df = (
                blocks_df.withColumn(replication_axis, replica_index)
                .withColumn("tile", tile)
                .drop(*block_counts)
            )
            return tiled_df.repartitionById(
                block_counts["row"] * block_counts["column"], "tile"
            )

        # Partition candidates by file and row index so that duplicate ids do not cause skew.
        location_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index")
        queries = replicate_to_tiles(
            search_state, "row", "column", F.xxhash64("query")
        ).groupBy("tile")
        candidates = replicate_to_tiles(
            self.candidates, "column", "row", location_hash
        ).groupBy("tile")
        score_tile = partial(_score_tile, self.bound, reduce_scores)
        return queries.cogroup(candidates).applyInArrow(
            lambda left, right: pa.Table.from_batches(score_tile(left, right)),
            f"query long, {schema}",
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed_df.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _get_count_and_max_norm(vectors: DataFrame) -> tuple[int, float]:
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return vectors.agg(F.count("*"), F.sqrt(F.zeroifnull(F.max(squared_norm)))).first()


def _narrow_score_range(
    search_state: DataFrame, histograms: DataFrame, shift: int
) -> DataFrame:
    """Narrow each query's range to its kth score's bin, or its lowest bin if it has fewer than k."""
    bin_window = Window.partitionBy("query").orderBy(F.desc("bin"))
    count_above = F.sum(F.sum("count")).over(bin_window) - F.sum("count")
    bins = histograms.groupBy("query", "bin").agg(count_above.alias("above"))
    top_bins = bins.join(search_state.select("query", "needed"), "query").filter(
        "above < needed"
    )
    threshold_bins = top_bins.groupBy("query").agg(
        F.min("bin").alias("bin"), F.max("above").alias("above")
    )
    updates = {
        "low": F.col("low") + F.shiftleft("bin", shift),
        "needed": F.col("needed") - F.col("above"),
    }
    return (
        search_state.join(threshold_bins, "query")
        .withColumns(updates)
        .drop("bin", "above")
    )


def _score_tile(
    bound: int,
    reduce_scores: Callable[..., dict],
    queries: pa.Table,
    candidates: pa.Table,
) -> Iterator[pa.RecordBatch]:
    candidates = candidates.sort_by("vec_id")
    ids = candidates["vec_id"].to_numpy()
    dtype = np.float64 if bound < _MAX_EXACT_DOUBLE_INT else np.int64
    query_matrix, candidate_matrix = (
        _to_matrix(table["vector"], dtype) for table in (queries, candidates)
    )
    common_dims = min(query_matrix.shape[1], candidate_matrix.shape[1])
    state = {
        name: queries[name].to_numpy() for name in ("query", "vec_id", "low", "needed")
    }
    for start in range(0, max(1, len(query_matrix)), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        scores = (
            query_matrix[batch, :common_dims] @ candidate_matrix[:, :common_dims].T
        ).astype(np.int64)
        scores[state["vec_id"][batch, None] == ids] = _EXCLUDED_SCORE
        yield pa.record_batch(
            reduce_scores({name: state[name][batch] for name in state}, ids, scores)
        )


def _to_matrix(vectors: pa.ChunkedArray, dtype: type) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _build_score_histograms(
    bits: int, shift: int, queries: dict, _: np.ndarray, scores: np.ndarray
) -> dict:
    """Bin the scores in each query's range, keeping only bins with its top ``needed`` scores.

    Other tasks can only increase the counts, so the kth score cannot fall in a lower bin.
    """
    num_bins = 1 << bits - shift
    relative_scores = scores - queries["low"][:, None]
    flat_indices = (relative_scores >> shift) + np.arange(len(scores))[
        :, None
    ] * num_bins
    in_range = relative_scores >> bits == 0
    counts = np.bincount(
        flat_indices[in_range], minlength=len(scores) * num_bins
    ).reshape(-1, num_bins)
    count_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    query_indices, bin_indices = np.nonzero(
        (counts > 0) & (count_above < queries["needed"][:, None])
    )
    return {
        "query": queries["query"][query_indices],
        "bin": bin_indices,
        "count": counts[query_indices, bin_indices],
    }


def _select_top_k_candidates(
    queries: dict, ids: np.ndarray, scores: np.ndarray
) -> dict:
    """Select the candidates above the kth score, plus up to ``needed`` ties in id order."""
    kth_score = queries["low"][:, None]
    max_ties = queries["needed"][:, None]
    is_tied = scores == kth_score
    query_indices, candidate_indices = np.nonzero(
        (scores > kth_score) | is_tied & (is_tied.cumsum(axis=1) <= max_ties)
    )
    return {
        "query": queries["query"][query_indices],
        "query_id": queries["vec_id"][query_indices],
        "vec_id": ids[candidate_indices],
        "score": scores[query_indices, candidate_indices],
    }
