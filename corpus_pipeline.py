"""Build packed training sequences from raw documents: filter, deduplicate twice, then pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All but the
last preserve the input columns. See each stage's underlying operator for how it handles nulls,
empty texts and duplicate rows. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.common.storage import Scratch
from shelfcast.llm import near_duplicates, packing, quality, repeated_spans
from shelfcast.llm.queries import document_pieces, read_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null texts and documents failing the base checks or cutoffs calibrated on ``labels``."""
    cutoffs = quality.calibrate_cutoffs(docs, read_table(spark, sf_dir, "labels"))
    return quality.drop_low_quality(docs, cutoffs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated 200-byte spans, drop documents left empty, and recompute ``n_chars``."""
    return repeated_spans.remove_repeated_spans(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a 1024-token sequence.

    A null or empty text yields a chunk containing only the end-of-document token.
    """
    return packing.pack_pieces(document_pieces(docs))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    with Scratch(spark) as scratch:
        for name, stage in STAGES:
            docs = scratch.table(stage(spark, docs, sf_dir), name)
            scratch.release(*previous_outputs)
            previous_outputs = [docs]
        return scratch.keep(docs)
