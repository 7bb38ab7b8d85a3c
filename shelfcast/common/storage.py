"""Shared storage access and scratch space for intermediate tables."""

import os
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress

from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import temporary_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Write options for tables that grow with every batch. Their rows are tiny, so small row groups
# still hold many rows and let multiple tasks read a large file in parallel.
COMPACT_PARQUET = {"compression": "zstd", "parquet.block.size": str(8 << 20)}

# Upstream shuffle files are no longer needed once a table is materialized.
_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


class Folder:
    """A directory on any file system the session can access. Does not read or write table data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        unqualified_path = self._path_class(str(path))
        self._files = unqualified_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(unqualified_path)

    @property
    def location(self) -> str:
        """The fully qualified path, including the scheme, so it is unambiguous across nodes."""
        return self._path.toString()

    def exists(self) -> bool:
        return self._files.isDirectory(self._path)

    def create(self) -> "Folder":
        self._files.mkdirs(self._path)
        return self

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def files(self) -> Iterator[tuple[str, int]]:
        """Lazily yield the name and size of each file, including hidden files."""
        scheme, path = self.location.split(":", 1)
        if scheme == "file":
            # Hadoop's local file system would load the entire directory listing at once.
            with os.scandir(path) as entries:
                for entry in entries:
                    with suppress(FileNotFoundError):
                        if entry.is_file():
                            yield entry.name, entry.stat().st_size
            return
        entries = self._files.listStatusIterator(self._path)
        while entries.hasNext():
            entry = entries.next()
            if entry.isFile():
                yield entry.getPath().getName(), entry.getLen()

    def mark(self, name: str) -> None:
        """Create an empty marker file. Fails if the file already exists."""
        self.add_file(name, b"")

    def add_file(self, name: str, content: bytes) -> str:
        """Create a small file and return its location. Fails if the file already exists."""
        path = self._path_class(self._path, name)
        stream = self._files.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return path.toString()

    def temporary_child(self, label: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        child_path = self._path_class(
            self._path, f"shelfcast-{label}-{uuid.uuid4().hex}"
        )
        self._files.mkdirs(child_path)
        self._files.deleteOnExit(child_path)
        return child_path.toString()


def create_temp_dir(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return Folder(spark, _scratch_root(spark)).temporary_child(label)


def materialize(
    rows: DataFrame,
    label: str,
    partition_by: Sequence[str] = (),
    rows_per_file: int | None = None,
) -> DataFrame:
    """Write the DataFrame to shared scratch space and read it back.

    This truncates the lineage. Unlike a cache, the copy survives executor loss and lets each
    reader scan only the columns it needs.
    """
    path = f"{create_temp_dir(rows.sparkSession, label)}/rows"
    return overwrite_table(rows, path, partition_by, rows_per_file)


class Scratch:
    """Context manager that tracks a computation's intermediate tables and deletes them on exit.

    Each table gets its own directory, and only directories created by this instance are deleted.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: dict[DataFrame, Folder] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def table(self, rows: DataFrame, label: str) -> DataFrame:
        """Store the DataFrame as `materialize` does, and clean up its upstream shuffle files."""
        folder = Folder(self._spark, create_temp_dir(self._spark, label))
        with temporary_settings(self._spark, _FREE_SHUFFLES):
            stored_df = overwrite_table(rows, f"{folder.location}/rows")
        self._folders[stored_df] = folder
        return stored_df

    def keep(self, table: DataFrame) -> DataFrame:
        """Retain a table beyond the ``with`` block, until the application exits."""
        del self._folders[table]
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables that are no longer needed."""
        for table in tables:
            folder = self._folders.pop(table)
            folder._files.delete(folder._path, True)


def overwrite_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    rows_per_file: int | None = None,
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads from it.

    With ``partition_by``, only the partitions present in ``rows`` are overwritten.
    """
    writer = rows.write
    if partition_by:
        # Rebalance to avoid small files while still splitting partitions too large for one task.
        writer = rows.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    writer.parquet(path, mode="overwrite")
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(*rows.columns) if partition_by else stored_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return f"file:{os.path.abspath(tempfile.gettempdir())}"
