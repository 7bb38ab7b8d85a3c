"""Cluster near-duplicate documents using b-bit MinHash and locality-sensitive hashing (LSH).

Two documents are candidates if they share an LSH bucket. Candidate pairs are filtered by the
similarity estimated from their packed signatures, then verified on their full shingle sets. A
cluster is a connected component of verified matches. Pairs are never materialised as rows, since
one skewed bucket may hold a third of all documents. Instead, they are compared within bounded-size
*tiles*, each of which emits only a spanning forest:

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Assign each representative to a *hub*: the highest-centrality document that shares a bucket with
   it. Split each hub's group into tiles that all include the hub. This resolves a group of near
   duplicates of any size in linear time.
3. Exhaustively resolve buckets that still span multiple components and tiles. Compare members
   outside the bucket's leading component with all its other members, one pair of blocks at a time.

Bucket sizes are never capped: every candidate pair is either compared or already in one cluster.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.common.components import connected_components
from shelfcast.common.ranking import first_per_group
from shelfcast.common.storage import Scratch
from shelfcast.llm.columns import nest_row, bytes_or_empty, unnest_row
from shelfcast.llm.minhash import MinHash, ShingleSets
from shelfcast.llm.workers import to_byte_buffers, map_partition, values

BLOCK_BYTES = 8 << 20

# Per-document overhead added to the text size when sizing blocks. Bounds the pair count per tile.
_DOCUMENT_BYTES = 4096
_SHINGLE_BATCH_SIZE = 1 << 16
_TEXT_KEYS = ["doc_id", "text_hash"]
_SKETCH_SCHEMA = (
    "doc_id long, text_hash long, weight long, n_shingles long, set_key binary, "
    "bands array<long>, signature binary"
)


def cluster_near_duplicates(
    docs_df: DataFrame, settings: MinHash = MinHash(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Assign each row to a near-duplicate cluster.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the cluster's minimum ID) and ``kept``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
    forms a single shingle. Null or blank texts form singleton clusters. The similarity threshold is
    inclusive. ``block_bytes`` only controls partitioning and does not affect the result.

    Rows with a null ``doc_id`` are never matched, have no cluster and are kept. Rows with duplicate
    IDs are all returned and may merge the clusters of their texts. Other columns are ignored, and
    empty input returns an empty DataFrame.
    """
    return _compute_clusters(docs_df, settings, block_bytes).drop("text_hash")


def drop_near_duplicates(
    docs_df: DataFrame, settings: MinHash = MinHash()
) -> DataFrame:
    """Return the rows that `cluster_near_duplicates` marks as kept, with all their columns.

    Rows with the same ID and text are deduplicated.
    """
    dropped_df = (
        _compute_clusters(docs_df, settings, BLOCK_BYTES)
        .filter(~F.col("kept"))
        .select(*_TEXT_KEYS)
    )
    doc_id = F.col("doc_id").cast("long")
    keyed_df = nest_row(
        docs_df, doc_id=doc_id, text_hash=_text_hash(), origin=F.spark_partition_id()
    )
    # Keep the first row per key. Dropped keys get a tombstone row whose null origin sorts first.
    # This shuffles the texts only once, and each map task emits just one row per key.
    first_df = first_per_group(
        keyed_df.unionByName(dropped_df, allowMissingColumns=True),
        _TEXT_KEYS,
        ["origin"],
    )
    return unnest_row(first_df.filter(F.col("origin").isNotNull()))


def _text_hash() -> Column:
    """Hash the text to distinguish different texts that share an ID."""
    return F.xxhash64("text").alias("text_hash")


def _compute_clusters(
    docs_df: DataFrame, settings: MinHash, block_bytes: int
) -> DataFrame:
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), _text_hash(), bytes_or_empty("text").alias("text")
    )
    with Scratch(docs_df.sparkSession) as scratch:
        sketches_df = map_partition(
            texts_df, partial(_compute_sketches, settings), _SKETCH_SCHEMA
        )
        sketches_df = scratch.table(sketches_df, "sketches")
        representatives = sketches_df.dropna(subset="set_key").groupBy("set_key")
        representatives = scratch.table(
            representatives.agg(F.min("doc_id").alias("node")), "distinct-sets"
        )
        distinct_df = sketches_df.join(
            representatives.withColumnRenamed("node", "doc_id"),
            ["set_key", "doc_id"],
            "left_semi",
        ).dropDuplicates(["set_key", "doc_id"])
        roots_df = _ComponentBuilder(settings, block_bytes, scratch).roots(
            distinct_df, texts_df
        )

        component_id = F.coalesce("root", "node", "doc_id")
        clusters_df = (
            sketches_df.join(representatives, "set_key", "left")
            .join(roots_df, "node", "left")
            .select(*_TEXT_KEYS, "n_shingles", component_id.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
        )
        return scratch.keep(scratch.table(clusters_df, "classes"))


class _ComponentBuilder:
    """Builds connected components from the sketches of distinct shingle sets."""

    def __init__(self, settings: MinHash, block_bytes: int, scratch: Scratch) -> None:
        self._settings = settings
        self._block_bytes = block_bytes
        self._table = scratch.table

    def roots(self, sketches_df: DataFrame, texts_df: DataFrame) -> DataFrame:
        """Map each matched ``node`` to its component's ``root``, omitting the roots themselves."""
        sketches_df = self._table(
            sketches_df.select(*_TEXT_KEYS, "weight", "bands", "signature"), "sketches"
        )
        members_df = self._table(_find_bucket_collisions(sketches_df), "bucket-members")
        hub_groups_df = self._table(
            _assign_hubs(members_df).join(sketches_df, "doc_id"), "families"
        )
        candidates_df = (
            self._in_blocks(hub_groups_df, "hub")
            .hint("shuffle_hash")
            .join(texts_df, _TEXT_KEYS)
        )
        candidates_df = self._table(
            candidates_df.dropDuplicates(_TEXT_KEYS), "candidates"
        )

        roots_df = connected_components(self._links(_build_hub_tiles(candidates_df)))
        assignments_df = candidates_df.select("doc_id", "weight", "hub", "block")
        assignments_df = _with_component(
            assignments_df, roots_df, "doc_id", "component"
        )
        assignments_df = self._table(
            _with_component(assignments_df, roots_df, "hub", "hub_component"),
            "components",
        )
        unresolved_df = self._table(
            _find_unresolved_members(members_df, assignments_df), "unsettled"
        )
        if unresolved_df.isEmpty():
            return roots_df

        merged_df = connected_components(
            self._links(self._pair_tiles(unresolved_df, assignments_df, candidates_df))
        )
        remapped_df = _with_component(
            roots_df.toDF("member", "old"), merged_df, "old", "new"
        )
        return remapped_df.select("member", "new").union(merged_df).toDF("node", "root")

    def _pair_tiles(
        self, unresolved_df: DataFrame, assignments_df: DataFrame, docs_df: DataFrame
    ) -> DataFrame:
        """Replicate each document to the block-pair tiles containing its remaining candidates."""
        # Documents outside their hub's component get separate blocks, so that a large hub group
        # is paired with only a few blocks.
        unresolved_docs_df = assignments_df.join(
            unresolved_df, "doc_id", "left_semi"
        ).withColumn("stray", F.col("component") != F.col("hub_component"))
        blocks_df = self._in_blocks(
            self._table(unresolved_docs_df, "involved"), "hub", "stray"
        )
        blocks_df = blocks_df.select("doc_id", "component", "block")
        members_df = self._table(
            unresolved_df.join(blocks_df, "doc_id"), "unsettled-blocks"
        )

        bucket_blocks_df = members_df.groupBy(
            "bucket", F.col("block").alias("other")
        ).agg(F.bool_or("outsider").alias("has_outsider"))
        # Use two joins to avoid self-joining the leading component of a skewed bucket.
        non_leading_df = members_df.filter("outsider").join(bucket_blocks_df, "bucket")
        leading_df = members_df.filter("NOT outsider").join(
            bucket_blocks_df.filter("has_outsider"), "bucket"
        )
        is_same_block = F.col("block") == F.col("other")
        tile_members_df = non_leading_df.union(leading_df).select(
            "doc_id",
            "component",
            F.least("block", "other").alias("one_block"),
            F.greatest("block", "other").alias("other_block"),
            F.when(is_same_block, F.col("doc_id"))
            .otherwise(F.col("block"))
            .alias("side"),
        )
        return tile_members_df.distinct().join(docs_df, "doc_id")

    def _in_blocks(self, docs_df: DataFrame, *group_cols: str) -> DataFrame:
        """Hash-partition each group into blocks, deriving the block count from its total weight."""
        n_blocks = F.ceil(F.sum("weight") / self._block_bytes).alias("slices")
        block_id = F.xxhash64(*group_cols, F.pmod(F.xxhash64("doc_id"), "slices"))
        sized_df = docs_df.join(
            docs_df.groupBy(*group_cols).agg(n_blocks), list(group_cols)
        )
        return sized_df.withColumn("block", block_id).drop("slices")

    def _links(self, tiles_df: DataFrame) -> DataFrame:
        tile_keys = ["one_block", "other_block"]
        doc_cols = ["side", "component", "centrality", "bands", "signature", "text"]
        projected_df = tiles_df.select(*tile_keys, *doc_cols)
        cluster_tile = partial(_cluster_tile, self._settings)
        return projected_df.groupBy(*tile_keys).applyInArrow(
            lambda tile: cluster_tile(tile), "one long, other long"
        )


def _find_bucket_collisions(sketches_df: DataFrame) -> DataFrame:
    """Return members of multi-document buckets, with their total collision count as ``centrality``."""
    entries_df = sketches_df.select("doc_id", F.explode("bands").alias("bucket"))
    collisions_df = (
        entries_df.groupBy("bucket")
        .agg((F.count("*") - 1).alias("mates"))
        .filter("mates > 0")
    )
    centrality = F.sum("mates").over(Window.partitionBy("doc_id")).alias("centrality")
    return entries_df.join(collisions_df.hint("shuffle_hash"), "bucket").select(
        "bucket", "doc_id", centrality
    )


def _assign_hubs(members_df: DataFrame) -> DataFrame:
    """Assign each document a ``hub``: the highest-centrality document in any of its buckets.

    Among edited copies, the hub tends to be the original.
    """
    bucket_hubs_df = members_df.groupBy("bucket").agg(
        F.max(F.struct("centrality", "doc_id")).alias("leader")
    )
    grouped_by_doc = members_df.join(bucket_hubs_df, "bucket").groupBy(
        "doc_id", "centrality"
    )
    return grouped_by_doc.agg(F.max("leader")["doc_id"].alias("hub"))


def _build_hub_tiles(candidates_df: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the hub into blocks that do not already contain it."""
    contains_hub = F.bool_or(F.col("doc_id") == F.col("hub")).alias("at_home")
    missing_hubs_df = (
        candidates_df.groupBy("hub", "block")
        .agg(contains_hub)
        .filter(~F.col("at_home"))
    )
    hubs_df = candidates_df.drop("block").join(
        missing_hubs_df.selectExpr("hub AS doc_id", "block"), "doc_id"
    )
    block_id, doc_id = F.col("block"), F.col("doc_id")
    return candidates_df.unionByName(hubs_df).withColumns(
        {
            "one_block": block_id,
            "other_block": block_id,
            "side": doc_id,
            "component": doc_id,
        }
    )


def _find_unresolved_members(
    members_df: DataFrame, assignments_df: DataFrame
) -> DataFrame:
    """Return members of buckets that may still hold uncompared pairs from different components."""
    entries_df = members_df.join(
        assignments_df.select("doc_id", "component", "block"), "doc_id"
    )
    has_multiple = [F.min(name) != F.max(name) for name in ("component", "block")]
    buckets_df = entries_df.groupBy("bucket").agg(
        (has_multiple[0] & has_multiple[1]).alias("unsettled"),
        F.max(F.struct("centrality", "component"))["component"].alias("leading"),
    )
    is_non_leading = (F.col("component") != F.col("leading")).alias("outsider")
    return entries_df.join(buckets_df.filter("unsettled"), "bucket").select(
        "bucket", "doc_id", is_non_leading
    )


def _with_component(
    df: DataFrame, roots_df: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    labelled_df = df.join(roots_df.toDF(node_col, output_col), node_col, "left")
    return labelled_df.withColumn(output_col, F.coalesce(output_col, node_col))


def _compute_sketches(settings: MinHash, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Compute MinHash sketches in batches sized to fit the CPU cache."""
    metadata_rows = []
    shingle_sets = []
    batch_size = 0
    for doc_id, text_hash, text in rows:
        shingles = settings.shingle_hashes(text)
        metadata = (doc_id, text_hash, len(text) + _DOCUMENT_BYTES, len(shingles))
        if doc_id is None or not len(shingles):
            yield *metadata, None, None, None
            continue
        metadata_rows.append((*metadata, xxhash.xxh3_128_digest(shingles)))
        shingle_sets.append(shingles)
        batch_size += len(shingles) + settings.hashes
        if batch_size >= _SHINGLE_BATCH_SIZE:
            yield from _append_signatures(settings, metadata_rows, shingle_sets)
            metadata_rows = []
            shingle_sets = []
            batch_size = 0
    if shingle_sets:
        yield from _append_signatures(settings, metadata_rows, shingle_sets)


def _append_signatures(
    settings: MinHash, rows: list[tuple], shingle_sets: list[np.ndarray]
) -> Iterator[tuple]:
    minima = settings.minima(shingle_sets)
    for row, bands, signature in zip(
        rows, settings.band_keys(minima), settings.signatures(minima)
    ):
        yield *row, bands, signature.tobytes()


def _cluster_tile(settings: MinHash, tile: pa.Table) -> pa.Table:
    """Merge the components of similar documents on different sides; return component-to-root edges."""
    # Process high-centrality documents first, since their merges eliminate later comparisons.
    tile = tile.sort_by([("centrality", "descending")]).combine_chunks().to_batches()[0]
    n_docs = len(tile)
    sides = tile["side"].to_numpy()
    components = tile["component"].to_numpy()
    bands = tile["bands"].flatten().to_numpy().reshape(n_docs, -1)
    signatures = (
        to_byte_buffers(tile["signature"])[0].view(np.uint64).reshape(n_docs, -1)
    )

    roots, shingle_sets = components.copy(), None
    for i in range(n_docs - 1):
        remaining = slice(i + 1, n_docs)
        needs_comparison = (roots[remaining] != roots[i]) & (
            sides[remaining] != sides[i]
        )
        candidates = np.flatnonzero(needs_comparison) + i + 1
        candidates = candidates[(bands[candidates] == bands[i]).any(axis=1)]
        if not len(candidates):
            continue
        estimates = settings.estimate(signatures[i], signatures[candidates])
        for j in candidates[estimates >= settings.least_plausible_estimate].tolist():
            shingle_sets = shingle_sets or ShingleSets(values(tile["text"]), settings)
            if roots[j] != roots[i] and shingle_sets.similar(i, j):
                min_root, max_root = sorted((roots[i], roots[j]))
                roots[roots == max_root] = min_root
    root_changed = roots != components
    return pa.table({"one": components[root_changed], "other": roots[root_changed]})
