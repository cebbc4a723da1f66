"""DataFrame helpers shared by the corpus operators, using only built-in Spark functions."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkledger.operators.joins import join_on

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Matches the key's type when read back from Parquet. A mismatch would add a shuffle to joins on materialized keys.
KEY_TYPE = "struct<no_id: boolean, id: long, text_hash: long>"

# Number of largest groups to broadcast. Any other group holds at most 1 / BROADCAST_GROUPS of the rows.
BROADCAST_GROUPS = 10_000
MAX_BROADCAST_BYTES = 16 << 20


def text_or_empty(column: str = "text") -> Column:
    """Return ``column`` as a string, with nulls replaced by the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def document_key() -> Column:
    """Build a sortable key that identifies a document even if its id is null or duplicated. Null ids sort last.

    Rows with the same id and text are treated as one document.
    """
    return F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64(text_or_empty())).cast(
        KEY_TYPE
    )


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column, replacing any existing column of the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {name: F.col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def apply_preserving_columns(
    docs: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``step`` and return only the columns of ``docs``, protecting extra columns from name collisions."""
    safe_names = [
        name if name in DOCUMENT_COLUMNS else temp_column_name()
        for name in docs.columns
    ]
    return step(docs.toDF(*safe_names)).select(*safe_names).toDF(*docs.columns)


def join_lookup(
    docs: DataFrame, table: DataFrame, key: str, output_col: str, how: str
) -> DataFrame:
    """Null-safe join a materialized ``table`` on the string column ``key``, adding its row as struct ``output_col``.

    The table is broadcast if its estimated size is small enough. Otherwise, adaptive query execution handles skew.
    """
    lookup = table.select(F.struct("*").alias(output_col))
    if (
        lookup.agg(F.sum(F.octet_length(F.to_json(output_col)))).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES:
        lookup = F.broadcast(lookup)
    return docs.join(
        lookup, F.col(key).cast("string").eqNullSafe(F.col(output_col)[key]), how
    )


def join_skewed_groups(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``groups``, broadcasting the largest groups so that no hot key is shuffled to a single task.

    ``groups`` has one narrow row per key, including its ``group_size``. Both sides are read more than once, so
    they should be materialized.
    """
    largest_groups = (
        groups.where(F.col("group_size") > 1)
        .orderBy(F.desc("group_size"), *keys)
        .limit(BROADCAST_GROUPS)
    )
    largest_groups = F.broadcast(largest_groups)
    remaining_rows = join_on(df, largest_groups.select(*keys), keys, "left_anti")
    return join_on(df, largest_groups, keys).unionByName(
        join_on(remaining_rows, groups, keys, how)
    )
