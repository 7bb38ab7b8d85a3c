"""Hash partitioning by key, with partitions sized by row count.

Spark sizes tasks by compressed bytes. A spreadsheet row compresses to a few bytes but takes about
200 in a sort, so these tasks exceed their memory and spill. Rows with the same key also share most
of their text, which shuffle compression can only exploit if they are in the same partition.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_ROWS_PER_TASK = 800_000
# Keys with more rows than this are skewed and must be reduced before repartitioning.
MAX_ROWS_PER_KEY = 100_000

_MIN_ROWS_PER_TASK = 20_000


@dataclass(frozen=True)
class Layout:
    """A hash partitioning scheme on a key column. It never affects query results.

    DataFrames sharing a layout can be joined on the key, unioned, grouped and windowed without
    a shuffle.
    """

    key: str
    tasks: int
    crowded: tuple[str, ...] = ()

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "Layout":
        """Compute the layout for ``df`` by counting rows per key in a single pass."""
        row_count = F.col("count")
        skewed_keys_agg = F.collect_list(
            F.when(row_count > MAX_ROWS_PER_KEY, F.col(key))
        )
        total, skewed_keys = (
            df.groupBy(key).count().agg(F.sum(row_count), skewed_keys_agg).first()
        )
        return cls(
            key,
            estimate_num_partitions(df.sparkSession, total or 0),
            tuple(sorted(skewed_keys)),
        )

    def is_crowded(self, key: Column) -> Column:
        """Return a predicate matching skewed keys, which have too many rows for one task."""
        return key.isin(*self.crowded) if self.crowded else F.lit(False)

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by key. Spark skips the shuffle if the partitioning already matches."""
        return df.repartition(self.tasks, self.key)


def estimate_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Estimate the partitions needed to sort ``num_rows`` in memory, in full task waves."""
    cores = spark.sparkContext.defaultParallelism
    waves = math.ceil(num_rows / MAX_ROWS_PER_TASK / cores)
    return max(
        2, waves * cores if waves > 1 else min(cores, num_rows // _MIN_ROWS_PER_TASK)
    )
