"""Run NumPy and Arrow code inside Spark tasks, in chunks of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger.llm.frames import with_struct_fields
from linkledger.session import new_scratch_path
from linkledger.sources.files import write_file

# Text is processed in chunks of about this size to bound the memory used by a task's temporary arrays.
CHUNK_BYTES = 2 << 20
# The JVM and Python each hold several copies of a batch, so Spark's default size costs hundreds of MB per task.
BATCH_BYTES = 3 * CHUNK_BYTES
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def _iter_module_sources(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


@cache
def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors once per session, so it does not have to be installed on them."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for path, source in _iter_module_sources(
            resources.files("linkledger"), "linkledger"
        ):
            zip_file.writestr(path, source)
    zip_path = f"{new_scratch_path(spark, 'library')}.zip"
    write_file(spark, zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the library and lower the Arrow batch size, unless the user has already configured it."""
    ship_library(spark)
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def iter_chunk_slices(
    values: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Split a string, binary or list array into consecutive slices of about ``chunk_bytes``, keeping values whole."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = length_fn(values).fill_null(0).to_numpy()
    _, starts = np.unique(
        sizes_to_offsets(sizes)[:-1] // chunk_bytes, return_index=True
    )
    return map(slice, starts.tolist(), [*starts[1:].tolist(), len(values)])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to Arrow-style offsets: the start of each segment, followed by the end of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def unpack_binary(values: pa.Array, dtype: str = "u1") -> tuple[np.ndarray, np.ndarray]:
    """Unpack non-null string or binary values into a flat ``dtype`` array and the offsets of each value in it."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    flat_values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return flat_values, (offsets - offsets[0]) // flat_values.itemsize


def pack_binary(flat_values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of ``flat_values`` into one binary value. Inverse of :func:`unpack_binary`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * flat_values.itemsize),
        pa.py_buffer(flat_values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def with_arrow_columns(
    df: DataFrame, func: Callable[..., dict], input_cols: list[Column], schema: str
) -> DataFrame:
    """Add the columns declared in ``schema`` by applying ``func`` to Arrow arrays of ``input_cols``.

    Only the input columns are sent to Python. The value lengths of the first one determine the chunk boundaries.
    """
    _prepare_session(df.sparkSession)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch.field(0)):
                yield pa.record_batch(func(*batch[chunk].flatten())).to_struct_array()

    # Mark the UDF as nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    udf = F.arrow_udf(process_batches, schema).asNondeterministic()
    return with_struct_fields(
        df,
        udf(F.struct(*(column.alias(f"_{i}") for i, column in enumerate(input_cols)))),
    )


def map_chunks(df: DataFrame, func: Callable[..., dict], schema: str) -> DataFrame:
    """Like :func:`with_arrow_columns` over all columns of ``df``, but each chunk maps to any number of new rows."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch.column(0)):
                yield pa.record_batch(func(*batch[chunk].columns))

    return map_partitions(df, process_batches, schema)


def map_partitions(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, after making this library available on the executors."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)
