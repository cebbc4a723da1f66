"""Null-safe equi-joins that allow skewed keys to be split.

Null campaigns and links are valid grouping keys, so a regular equi-join would drop their rows.

Also use these joins when the right side is aggregated on the join keys. A regular join would reuse the
aggregate's partitioning, and adaptive query execution (AQE) splits a skewed key across tasks only when both sides
are shuffled for the join itself.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a narrow, checkpointed ``df`` if it has few rows. Runs a count, as Spark can only estimate its size."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left join on ``keys``, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` that have a null-safe match in ``right`` on ``keys``."""
    return join_on(left, right.select(*keys).distinct(), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` that have no null-safe match in ``right`` on ``keys``."""
    return join_on(left, right.select(*keys).distinct(), keys, "left_anti")
