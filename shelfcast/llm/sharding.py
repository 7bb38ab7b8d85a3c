"""Split a table into contiguous, size-balanced shards using only DataFrame functions.

Rows are sorted by key and assigned offsets with a distributed prefix sum: the total size of all
preceding partitions plus a running total within the row's own partition, so no task processes more
than one partition. The offset range is then divided into equal intervals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.common.storage import materialize
from shelfcast.llm.columns import nest_row, unnest_row


def assign_shards(
    df: DataFrame, num_shards: int, size: Column, order_by: Sequence[str]
) -> DataFrame:
    """Add each row's ``shard``, zero-based ``slot`` within the shard, and global ``byte_offset``.

    Ordering by shard and slot returns the rows in key order. Each row is assigned to the shard that
    contains its midpoint, so a shard deviates from its target size by at most the largest row. A
    row larger than the target size may leave an adjacent shard empty.

    Null keys sort first. Rows with equal keys, including duplicates, get distinct slots in
    ascending size order. Sizes that are null or below 1 count as 1. Empty input returns no rows.
    Other columns are preserved unless their names collide with an output column.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    sized_df = nest_row(
        df, key=F.struct(*order_by), size=F.greatest(size.cast("long"), F.lit(1))
    )
    # Break ties on the input partition id so that a skewed key can span several ranges.
    partitioned_df = (
        sized_df.withColumn("origin", F.spark_partition_id())
        .repartitionByRange("key", "size", "origin")
        .select("row", "key", "size", F.spark_partition_id().alias("range"))
    )
    # Range bounds are sampled, so materialize to fix them before the rows are read twice.
    offsets_df = _with_prefix_sums(materialize(partitioned_df, "shard-ranges"))

    double_midpoint = (2 * F.col("byte_offset") + F.col("size")).cast("decimal(20, 0)")
    shard = F.call_function(
        "div", double_midpoint * num_shards, 2 * F.col("total_size")
    )
    offsets_df = offsets_df.withColumn("shard", shard.cast("int"))
    shard_starts = offsets_df.groupBy("shard").agg(
        F.min("position").alias("first_position")
    )
    sharded_df = offsets_df.join(F.broadcast(shard_starts), "shard").withColumn(
        "slot", F.col("position") - F.col("first_position")
    )
    return unnest_row(sharded_df, "shard", "slot", "byte_offset")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new Parquet dataset partitioned by shard.

    Large shards are written by multiple tasks. Reading their files by name preserves slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _with_prefix_sums(partitioned_df: DataFrame) -> DataFrame:
    """Add the cumulative size and count of all preceding rows, and the total table size."""
    range_window = Window.orderBy("range")
    preceding_ranges = range_window.rowsBetween(Window.unboundedPreceding, -1)
    all_ranges = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    range_offsets = partitioned_df.groupBy("range").agg(
        F.zeroifnull(F.sum(F.sum("size")).over(preceding_ranges)).alias("size_before"),
        F.zeroifnull(F.sum(F.count("*")).over(preceding_ranges)).alias("rows_before"),
        F.sum(F.sum("size")).over(all_ranges).alias("total_size"),
    )
    preceding_rows = (
        Window.partitionBy("range")
        .orderBy("key", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return partitioned_df.join(F.broadcast(range_offsets), "range").withColumns(
        {
            "byte_offset": F.col("size_before")
            + F.zeroifnull(F.sum("size").over(preceding_rows)),
            "position": F.col("rows_before") + F.count("*").over(preceding_rows),
        }
    )
