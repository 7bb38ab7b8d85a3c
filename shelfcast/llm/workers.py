"""Helpers for running Python code on executors over Arrow batches of bounded size."""

import io
import itertools
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

import shelfcast
from shelfcast.common.storage import Folder, create_temp_dir

Batches = Iterator[pa.RecordBatch]

_ROWS_PER_BATCH = 1024
_BYTES_PER_SLICE = 4 << 20
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they need not install it."""
    context = spark.sparkContext
    with _ship_lock:
        if context not in _shipped_contexts and (archive := _zip_package_sources()):
            folder = Folder(spark, create_temp_dir(spark, "code"))
            context.addPyFile(
                folder.add_file(f"shelfcast-{uuid.uuid4().hex}.zip", archive)
            )
        _shipped_contexts.add(context)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_partition(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream the rows of each partition, as tuples, through a function that yields tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in zip(*map(values, batch.columns)))
        results = iter(func(rows))
        while chunk := list(itertools.islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    return map_batches(df, process_partition, schema)


def map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``func`` over the rows, passing each row's values as positional arguments."""
    return map_partition(
        df, lambda rows: (out for row in rows for out in func(*row)), schema
    )


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF from a function that maps Arrow arrays to one array of the same length.

    The first argument must be a string or binary column, and ``func`` receives a few megabytes of
    it at a time. The UDF is marked nondeterministic only to stop the optimizer from evaluating it
    twice per row.
    """

    def apply_to_slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in slices_by_size(arrays[0], _BYTES_PER_SLICE):
                yield func(*[array[row_slice] for array in arrays])

    ship_package(spark)
    return F.arrow_udf(apply_to_slices, return_type).asNondeterministic()


def make_scalar_udf(
    spark: SparkSession, func: Callable[..., object], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a row-at-a-time function. See `make_arrow_udf`."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_to_rows(*arrays: pa.Array) -> pa.Array:
        return pa.array(list(map(func, *map(values, arrays))), arrow_type)

    return make_arrow_udf(spark, apply_to_rows, return_type)


def values(array: pa.Array) -> Sequence:
    """Return the array's values as Python objects. Lists become NumPy arrays."""
    if pa.types.is_primitive(array.type):
        return array.to_pylist()
    return array.to_numpy(zero_copy_only=False)


def to_byte_buffers(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the value offsets of a string or binary array."""
    array = array.cast(pa.large_binary())
    _, offset_buffer, data = array.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(array) + 1, 8 * array.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying the data. The inverse of `to_byte_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def slices_by_size(array: pa.Array, target_bytes: int) -> list[slice]:
    """Return row slices of about ``target_bytes`` each for a string or binary array."""
    _, offsets = to_byte_buffers(array)
    bounds = [0, *np.flatnonzero(np.diff(offsets[:-1] // target_bytes)) + 1, len(array)]
    return list(itertools.starmap(slice, itertools.pairwise(bounds)))


def rebatch_by_key(batches: Batches, key: str, target_rows: int) -> Batches:
    """Resize batches sorted by a numeric key to about ``target_rows``, never splitting a key."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, len(batch), target_rows):
            chunk = batch.slice(start, target_rows)
            keys = chunk[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start:
                yield pa.concat_batches([*pending, chunk.slice(0, last_group_start)])
                pending = []
            pending.append(chunk.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def _zip_package_sources() -> bytes | None:
    """Zip the package sources, or return None if running from an archive submitted with the job."""
    root = Path(shelfcast.__file__).parent
    if not root.is_dir():
        return None
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(root.rglob("*.py")):
            archive.writestr(
                source.relative_to(root.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
