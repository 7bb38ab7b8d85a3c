"""Read workbook drop folders as DataFrames of ``folder, file_name, file_bytes``.

``paths`` maps a label, ``stocks`` or ``supplies``, to a folder. Only top-level files are read.
Files ending in ``.part`` are in-progress uploads and are skipped until renamed.
"""

import itertools
import math
import sys
from collections.abc import Callable, Iterator, Mapping
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.common.storage import Folder, Scratch, materialize
from shelfcast.common.task_storage import open_storage
from shelfcast.functions.headers import REQUIRED_HEADERS
from shelfcast.sources.workbooks import FILE_COLUMNS

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILE_KEY = ["folder", "file_name"]
UPLOAD_SUFFIX = ".part"
NAMES_PER_BATCH = 200_000

_FILES_PER_TASK = 2_000
_BYTES_PER_ARROW_BATCH = 16 << 20
_NAMES = pa.schema([(name, pa.string()) for name in FILE_KEY])
_SCAN_OPTIONS = {
    "format": "binaryFile",
    "schema": "path string, modificationTime timestamp, length long, content binary",
    # List recursively and prune subfolders afterwards. Otherwise, partition discovery would treat
    # a subfolder like "year=2023" as a partition and skip the top-level files.
    "recursiveFileLookup": True,
    # Copied files keep their modification time, so never skip a file based on age.
    "maxFileAge": "36500d",
    # On a mounted folder, Hadoop's checksum file lookup fails if a file name contains a colon.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}
_HIDDEN_PREFIXES = ("_", ".")


def read_drop_folders(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read all files in the drop folders, including hidden and empty ones.

    Each folder is listed once. File names are distributed in batches, and tasks read the contents
    in parallel. Raises an error if a folder is missing or PyArrow cannot open it.
    """
    return _read_files(
        spark, _resolve_locations(spark, paths), lambda name, size: True, materialize
    )


def stream_drop_folders(
    spark: SparkSession, paths: Mapping[str, str], max_files_per_batch: int = 100_000
) -> DataFrame:
    """Stream each file once on arrival, except those covered by `read_hidden_and_empty_files`."""
    streams = []
    for label, location in _resolve_locations(spark, paths).items():
        scan_df = spark.readStream.load(
            location, maxFilesPerTrigger=max_files_per_batch, **_SCAN_OPTIONS
        )
        streams.append(
            _select_visible_files(scan_df, location).select(
                F.lit(label).alias("folder"), "*"
            )
        )
    return reduce(DataFrame.unionByName, streams)


def read_hidden_and_empty_files(
    paths: Mapping[str, str], seen_files_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Read the hidden and empty files that Spark's file streams skip, excluding any already seen."""

    def is_hidden_or_empty(name: str, size: int) -> bool:
        return size == 0 or name.startswith(_HIDDEN_PREFIXES)

    spark = seen_files_df.sparkSession
    return _read_files(
        spark,
        _resolve_locations(spark, paths),
        is_hidden_or_empty,
        scratch.table,
        seen_files_df,
    )


def create_drop_folders(spark: SparkSession, root: str) -> dict[str, str]:
    """Create both drop folders under ``root`` if missing, and return their paths by label."""
    return {
        label: Folder(spark, f"{root}/{label}").create().location
        for label in REQUIRED_HEADERS
    }


def restore_drop_folders(files: DataFrame, root: str) -> dict[str, str]:
    """Restore archived files to the drop folders under ``root`` and return the folder paths.

    Tasks write the files in parallel, and retries are idempotent. Files from other folders are
    skipped. A file name containing a slash raises an error to prevent path traversal.
    """
    spark = files.sparkSession
    paths = create_drop_folders(spark, root)
    location = Folder(spark, root).location

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = open_storage(location)
        for batch in batches:
            for folder in batch["folder"].unique():
                fs.create_dir(f"{base_path}/{folder}")
            for folder, name, content in zip(*batch.columns):
                if "/" in name.as_py():
                    raise ValueError(f"{name.as_py()!r} is a path, not a file name")
                path = f"{base_path}/{folder}/{name}"
                with fs.open_output_stream(path, compression=None) as file:
                    file.write(content.as_buffer())
            yield batch.select(["file_name"])

    drop_folder_pattern = rf"\A({'|'.join(paths)})(/[^/.][^/]*)*\z"
    matching_df = files.filter(F.col("folder").rlike(drop_folder_pattern)).select(
        *FILE_COLUMNS
    )
    matching_df.mapInArrow(write_files, "file_name string").write.format("noop").mode(
        "append"
    ).save()
    return paths


def _resolve_locations(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, str]:
    folders = {label: Folder(spark, path) for label, path in paths.items()}
    for label, folder in folders.items():
        if not folder.exists():
            raise FileNotFoundError(
                f"the {label} folder {folder.location} does not exist"
            )
        try:
            open_storage(folder.location)
        except (pa.ArrowException, OSError) as error:
            raise ValueError(
                f"tasks cannot open the {label} folder {folder.location} with PyArrow: {error}"
            ) from error
    return {label: folder.location for label, folder in folders.items()}


def _select_visible_files(scan_df: DataFrame, location: str) -> DataFrame:
    def get_path_depth(path: Column) -> Column:
        return F.size(F.split(path, "/+"))

    # Filtering on the metadata column prunes files from the listing before they are opened.
    path = F.col("_metadata.file_path")
    is_top_level = get_path_depth(path) == get_path_depth(F.lit(f"{location}/"))
    top_level_df = scan_df.filter(is_top_level & ~path.endswith(UPLOAD_SUFFIX))
    name = F.substring_index("path", "/", -1)
    visible_df = top_level_df.filter(~F.substring(name, 1, 1).isin(*_HIDDEN_PREFIXES))
    return visible_df.select(
        name.alias("file_name"), F.col("content").alias("file_bytes")
    )


def _read_files(
    spark: SparkSession,
    locations: Mapping[str, str],
    file_filter: Callable[[str, int], bool],
    materialize_fn: Callable[[DataFrame, str], DataFrame],
    seen_files_df: DataFrame | None = None,
) -> DataFrame:
    listing = (
        {"folder": label, "file_name": name}
        for label, location in locations.items()
        for name, size in Folder(spark, location).files()
        if file_filter(name, size) and not name.endswith(UPLOAD_SUFFIX)
    )
    # Write full batches to shared storage so only the last batch stays in memory.
    materialized_batches = []
    while True:
        batch = list(itertools.islice(listing, NAMES_PER_BATCH))
        names_df = spark.createDataFrame(pa.Table.from_pylist(batch, _NAMES))
        if len(batch) < NAMES_PER_BATCH:
            break
        materialized_batches.append(materialize_fn(names_df, "file-names"))

    num_files = len(materialized_batches) * NAMES_PER_BATCH + len(batch)
    names_df = reduce(DataFrame.unionByName, materialized_batches, names_df)
    if seen_files_df is not None:
        names_df = names_df.join(seen_files_df, FILE_KEY, "anti")
    num_partitions = max(
        1,
        min(num_files, spark.sparkContext.defaultParallelism),
        num_files / _FILES_PER_TASK,
    )
    return names_df.repartition(math.ceil(num_partitions), *FILE_KEY).mapInArrow(
        lambda batches: _read_file_contents(locations, batches),
        "folder string, file_name string, file_bytes binary",
    )


def _read_file_contents(
    locations: Mapping[str, str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystems = {
        label: open_storage(location) for label, location in locations.items()
    }
    buffer, buffered_bytes = [], 0
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        fs, base_path = filesystems[entry["folder"]]
        with fs.open_input_file(f"{base_path}/{entry['file_name']}") as file:
            buffer.append(entry | {"file_bytes": file.read()})
            buffered_bytes += file.tell()
        if buffered_bytes >= _BYTES_PER_ARROW_BATCH:
            yield pa.RecordBatch.from_pylist(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)
