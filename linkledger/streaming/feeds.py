"""Parquet file stream sources and helpers for multiplexing several streams into one query."""

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkledger.session import new_scratch_path
from linkledger.sources.dataset import Dataset


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the Parquet files that arrive in ``folder`` as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def replay_table(dataset: Dataset, table_name: str, num_batches: int = 3) -> DataFrame:
    """Replay a stored table as a stream of about ``num_batches`` micro-batches, to backfill a live table.

    A table with enough files is streamed in place; otherwise it is first split into files in the shared directory.
    """
    df = dataset.table(table_name)
    folder = dataset.path(table_name)
    if len(df.inputFiles()) < max(num_batches, 2):
        folder = new_scratch_path(dataset.spark, "replay")
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(folder)
        df = dataset.spark.read.schema(df.schema).parquet(folder)
    return read_parquet_stream(
        dataset.spark,
        folder,
        df.schema,
        max(1, math.ceil(len(df.inputFiles()) / num_batches)),
    )


def union_streams(**streams: DataFrame) -> DataFrame:
    """Union streams, each in its own struct column, so that a single query (and thus a single writer) handles them all."""
    wrapped_streams = [
        stream.select(F.struct("*").alias(name)) for name, stream in streams.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        wrapped_streams,
    )


def select_stream_rows(batch_df: DataFrame, stream_name: str) -> DataFrame:
    """Extract one source stream's rows from a micro-batch of the :func:`union_streams` output."""
    return batch_df.where(F.col(stream_name).isNotNull()).select(f"{stream_name}.*")
