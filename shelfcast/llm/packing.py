"""Pack tokenized documents into few training sequences, splitting only oversized documents.

Only the length histogram is collected to the driver. `shelfcast.llm.packing_plan` turns it into a
plan that assigns the nth piece of each length to a sequence, so pieces only need to be ranked.
"""

import math
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.common.ranking import with_running_totals
from shelfcast.common.storage import materialize
from shelfcast.llm.columns import nest_row, unnest_row
from shelfcast.llm.packing_plan import Pattern, plan_packing
from shelfcast.llm.token_ids import ID_BYTES, token_count

SEQUENCE_TOKENS = 1024

# Above this capacity, the plan measures lengths in multi-token units, rounded up.
_MAX_UNITS = 1024
_ASSIGNMENT_COLUMNS = [
    "units",
    "first_rank",
    "end_rank",
    "first_sequence",
    "per_sequence",
]


def split_into_pieces(
    tokenized_df: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece`` index, ``start``, ``length``, ``token_ids``.

    A document that fits in a sequence yields one piece. A longer one is split into full-capacity
    pieces, with the remainder in the first. Null or empty ``token_ids`` yield no rows. Null and
    duplicate ``doc_id`` values pass through, and other columns are ignored.
    """
    num_tokens = token_count("token_ids")
    last_piece = F.floor((num_tokens - 1) / capacity).cast("int")
    end = num_tokens - (last_piece - F.col("piece")).cast("long") * capacity
    start = F.greatest(end - capacity, F.lit(0))
    ids = F.substring("token_ids", start * ID_BYTES + 1, (end - start) * ID_BYTES)
    piece_index = F.explode(
        F.when(num_tokens > 0, F.sequence(F.lit(0), last_piece))
    ).alias("piece")
    return tokenized_df.select("doc_id", "token_ids", piece_index).select(
        "doc_id",
        "piece",
        start.alias("start"),
        (end - start).alias("length"),
        ids.alias("token_ids"),
    )


def pack_pieces(pieces_df: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within it, without gaps.

    The input needs ``doc_id``, ``piece`` and ``length``. Equal-length pieces are ordered by a hash
    of ``doc_id`` and ``piece``, so the result does not depend on the partitioning.

    Every row gets a unique position, including duplicates and rows with null ids. Pieces with null
    or zero length are dropped, and a piece over capacity raises ``ValueError``. Empty input yields
    no rows. Other columns are preserved unless they collide with an output column, and are
    shuffled only once regardless of their width.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    spark = pieces_df.sparkSession
    tokens_per_unit = math.ceil(capacity / _MAX_UNITS)
    keyed_df = nest_row(
        pieces_df.filter(F.col("length") > 0),
        key=F.monotonically_increasing_id(),
        order=F.xxhash64("doc_id", "piece"),
        length=F.col("length").cast("long"),
    )
    keyed_df = materialize(keyed_df, "pieces")
    units = F.least(
        F.ceil(F.col("length") / tokens_per_unit), F.lit(capacity // tokens_per_unit)
    )
    sizes_df = keyed_df.drop("row").withColumn("units", units)

    histogram = sizes_df.groupBy("units").agg(F.count("*"), F.max("length")).collect()
    if any(max_length > capacity for _, _, max_length in histogram):
        raise ValueError(f"a piece has more than {capacity} tokens")
    plan = plan_packing(
        {size: count for size, count, _ in histogram}, capacity // tokens_per_unit
    )

    # Broadcast the plan: it has only a few rows per length, regardless of the number of pieces.
    assigned_df = _rank_within_size(sizes_df).join(
        F.broadcast(_build_assignments(spark, plan)), "units"
    )
    preceding_window = (
        Window.partitionBy("sequence_id")
        .orderBy(F.desc("length"), "order", "key")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    positions_df = (
        assigned_df.filter("rank >= first_rank AND rank < end_rank")
        .withColumn(
            "sequence_id",
            F.expr("first_sequence + (rank - first_rank) DIV per_sequence"),
        )
        .select(
            "key",
            "sequence_id",
            F.zeroifnull(F.sum("length").over(preceding_window)).alias("offset"),
        )
    )
    return unnest_row(
        keyed_df.join(positions_df.hint("shuffle_hash"), "key"), "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return the ``token_ids`` per ``sequence_id``, with ``pieces`` metadata for attention masking."""
    metadata_cols = ["offset", "length", "doc_id", "piece"]
    sorted_parts = F.sort_array(F.collect_list(F.struct(*metadata_cols, "token_ids")))
    pieces = F.transform("parts", lambda part: part.dropFields("token_ids"))
    ids = F.aggregate("parts.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    grouped_df = (
        packed_df.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"))
    )
    return grouped_df.select(
        "sequence_id", ids.alias("token_ids"), pieces.alias("pieces")
    )


def _rank_within_size(sizes_df: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` within each piece size. Skewed sizes are split across tasks."""
    counts_df = sizes_df.withColumns(
        {"place": F.struct("order", "key"), "pieces": F.lit(1)}
    )
    counts_df = with_running_totals(counts_df, ["units"], "place", ["pieces"])
    return counts_df.select(
        *sizes_df.columns, (F.col("running_pieces") - 1).alias("rank")
    )


def _build_assignments(spark: SparkSession, plan: Counter[Pattern]) -> DataFrame:
    """Build a lookup table mapping each size's rank ranges to the sequences of each pattern."""
    rows = []
    next_rank = Counter()
    next_sequence_id = 0
    for pattern, repeats in sorted(plan.items()):
        for units, per_sequence in Counter(pattern).items():
            end = next_rank[units] + per_sequence * repeats
            rows.append(
                dict(
                    zip(
                        _ASSIGNMENT_COLUMNS,
                        (units, next_rank[units], end, next_sequence_id, per_sequence),
                    )
                )
            )
            next_rank[units] = end
        next_sequence_id += repeats
    schema = pa.schema([(name, pa.int64()) for name in _ASSIGNMENT_COLUMNS])
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))
