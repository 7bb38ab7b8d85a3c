"""Distributed connected components for large graphs.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The edge count never grows, and the number of
iterations is polylogarithmic in the size of a component, regardless of its diameter.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.common.storage import Scratch

# Edges of a high-degree node are salted across this many buckets to avoid skew.
_NUM_SALT_BUCKETS = 256


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the smallest node in its component.

    Nodes that are themselves the ``root`` of their component are omitted.
    """
    with Scratch(edges_df.sparkSession) as scratch:
        current_df = scratch.table(_normalize_edges(edges_df), "links")
        while not _is_star_forest(current_df):
            for step in (_large_star, _small_star):
                previous_df, current_df = current_df, scratch.table(
                    step(current_df), "links"
                )
                scratch.release(previous_df)
        return scratch.keep(current_df).toDF("node", "root")


def with_min_per_key(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Add the minimum value per key as ``least``, salting keys to avoid skew."""
    salted_df = df.withColumn(
        "salt", F.pmod(F.xxhash64(value_col), F.lit(_NUM_SALT_BUCKETS))
    )
    min_value = F.min(F.min(value_col)).over(Window.partitionBy(key_col)).alias("least")
    return salted_df.join(
        salted_df.groupBy(key_col, "salt").agg(min_value), [key_col, "salt"]
    ).drop("salt")


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_df = links.toDF("node", "other").union(links.select("low", "high"))
    larger_df = with_min_per_key(symmetric_df, "node", "other").filter(
        F.col("other") > F.col("node")
    )
    return _normalize_edges(larger_df.select("other", F.least("node", "least")))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    source_node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return _normalize_edges(
        with_min_per_key(links, "high", "low").select(source_node, "least")
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints_df = links.unpivot([], ["high", "low"], "end", "node")
    degrees_df = endpoints_df.groupBy("node").agg(
        F.count("*").alias("links"),
        F.bool_or(F.col("end") == "high").alias("downwards"),
    )
    return degrees_df.filter(F.col("downwards") & (F.col("links") > 1)).isEmpty()


def _normalize_edges(df: DataFrame) -> DataFrame:
    edges_df = df.toDF("one", "other").filter(F.col("one") != F.col("other"))
    return edges_df.select(
        F.greatest("one", "other").alias("high"), F.least("one", "other").alias("low")
    ).distinct()
