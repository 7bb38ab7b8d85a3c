"""Named queries that take ``(spark, data_dir)`` and run a corpus operator over a full table.

Each query reduces its operator's output to counts and digests that can be compared between runs.
Where plain SQL can express the result, the equivalent DuckDB query follows as ``<NAME>_SQL``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.common.storage import create_temp_dir
from shelfcast.llm import (
    byte_bpe,
    html_text,
    near_duplicates,
    packing,
    piece_encoding,
    quality,
    repeated_spans,
    sharding,
    top_k,
    warc,
)
from shelfcast.llm.columns import bytes_or_empty
from shelfcast.llm.minhash import MinHash
from shelfcast.llm.token_ids import token_count, resolve_tokenizer_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2
SHARDS = 16
VECTOR_SCALE = 1024
QUERY_EVERY = 100
NEIGHBOURS = 10


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those with at least 80% word-bigram similarity."""
    docs_df = read_table(spark, data_dir, "documents")
    return near_duplicates.cluster_near_duplicates(
        docs_df, MinHash(shingle_words=2, min_percent=80)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text of each page."""
    pages_df = read_table(spark, data_dir, "pages")
    return html_text.extract_text(pages_df).select("page_id", "url", "title", "text")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents in id order to 16 shards balanced by byte size, including separators."""
    text = bytes_or_empty("text")
    sizes_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return sharding.assign_shards(
        sizes_df, SHARDS, F.col("size"), ["doc_id", "text_crc32"]
    ).select(
        *sizes_df.columns,
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "byte_offset",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives with payload deduplication, then read them back."""
    collection = warc.WarcCollection(spark, create_temp_dir(spark, "warc"))
    collection.write(read_table(spark, data_dir, "pages"))
    return collection.read_pages(collection.index()).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        warc.payload_digest(F.col("payload")).alias("payload_digest"),
        "record_type",
        "refers_to",
        "url",
    )


def repeated_span_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and digests after removing all repeated 200-byte substrings."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept_size = F.length("kept_bytes").cast("long")
    removed_size = F.aggregate(
        "removed_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return repeated_spans.find_repeated_spans(docs_df).select(
        "doc_id",
        (kept_size + removed_size).alias("n_bytes"),
        removed_size.alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and pass/fail result under its language's cutoffs."""
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    results_df = quality.evaluate_quality(docs_df, labels_df)
    return results_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", failed_rules
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 100th vector, return the top 10 other vectors by inner product."""
    vectors_df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", top_k.quantize(F.col("embedding"), VECTOR_SCALE).alias("vector")
    )
    return top_k.exact_top_k(
        vectors_df.filter(F.col("vec_id") % QUERY_EVERY == 0), vectors_df, NEIGHBOURS
    )


TOP_INNER_PRODUCTS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, [floor({VECTOR_SCALE} * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % {QUERY_EVERY} = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= {NEIGHBOURS}
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all document pieces into 1024-token sequences and return each piece's position."""
    pieces_df = document_pieces(read_table(spark, data_dir, "documents"))
    return packing.pack_pieces(pieces_df.drop("token_ids"))


def document_pieces(docs_df: DataFrame) -> DataFrame:
    """Tokenize and split documents into pieces that fit a sequence, each with a token id checksum."""
    tokenized_df = byte_bpe.tokenize(
        docs_df, resolve_tokenizer_path(BYTE_BPE_FILE), END_OF_DOCUMENT_ID
    )
    return packing.split_into_pieces(tokenized_df).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece token ids and their decoded text."""
    docs_df = read_table(spark, data_dir, "documents")
    model_file = resolve_tokenizer_path(PIECE_MODEL_FILE)
    return piece_encoding.encode_pieces(docs_df, model_file, and_decode=True).select(
        "doc_id",
        token_count("token_ids").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
