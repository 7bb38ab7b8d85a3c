"""Spark session setup for the CLI and tests.

The library also works with any other session and leaves its configuration unchanged.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# The streams accept arbitrarily late data, so their state is unbounded and must stay off-heap.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# By default, a file stream micro-batch runs one listing task per file and then reads only
# 32 files per task, however small they are.
SMALL_FILE_DEFAULTS = {
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}

# A shuffle to more than 200 partitions buffers all rows of a scan task in memory. Sheet lines
# expand 50x when read, so Spark's default 128 MB splits would spill and be written twice.
NARROW_ROW_DEFAULTS = {"spark.sql.files.maxPartitionBytes": "8m"}

_COMMON_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of each expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job compiles several hundred classes, and a stream reuses them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A workbook is a few kilobytes and a sheet line compresses to a few bytes. With the 4 MB
    # default, a task would read only 32 workbooks, but never fewer than half a million lines.
    "spark.sql.files.openCostInBytes": "128k",
    # Let AQE coalesce shuffle partitions for cached summaries of only a few thousand rows.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

_LOCAL_DEFAULTS = {
    "spark.driver.memory": "8g",
    # By default, a file stream micro-batch runs one listing task per file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Without Hadoop's native library, the default manager spawns processes for every rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(
    local_cores: int | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a Spark session, or return the existing one.

    If ``local_cores`` is set, Spark runs in local mode. Otherwise, the master, resources
    and ``spark.checkpoint.dir`` come from ``spark-submit``.
    """
    settings = dict(_COMMON_DEFAULTS)
    if local_cores is not None:
        settings |= _LOCAL_DEFAULTS
        settings["spark.master"] = f"local[{local_cores}]"
        settings["spark.sql.shuffle.partitions"] = str(local_cores)
    settings |= config or {}
    return SparkSession.builder.appName("shelfcast").config(map=settings).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``defaults`` to any unset config keys for the duration of a ``with`` block."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
