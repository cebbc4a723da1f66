"""Detect skewed keys, and salt joins to spread those keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.operators.joins import join_on

# Session config key for the skew threshold: a group with more rows than this is split across several tasks.
LARGE_GROUP_SETTING = "spark.linkledger.largeGroupRows"
DEFAULT_LARGE_GROUP_ROWS = 100_000

# Only the largest groups are split, which bounds the data collected and broadcast. Any other group holds at most
# 1 / MAX_LARGE_GROUPS of the rows and is processed unsplit.
MAX_LARGE_GROUPS = 20_000

_MAX_SALTS = 10_000
_LARGE_GROUP_SAMPLE_HITS = 100


def find_skewed_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame | None:
    """Return the skewed keys and the number of ``_parts`` to split each into, or None if there are none.

    Group sizes are estimated from a sample. The estimate affects only how a group is processed, never its result.
    """
    spark = df.sparkSession
    threshold = int(spark.conf.get(LARGE_GROUP_SETTING, str(DEFAULT_LARGE_GROUP_ROWS)))
    fraction = min(1.0, _LARGE_GROUP_SAMPLE_HITS / threshold)
    num_parts = F.ceil(F.count("*") / fraction / threshold).alias("_parts")
    group_sizes = (
        df.select(*key_cols).sample(fraction, seed=0).groupBy(*key_cols).agg(num_parts)
    )
    skewed_keys = (
        group_sizes.where(F.col("_parts") > 1)
        .orderBy(F.desc("_parts"))
        .limit(MAX_LARGE_GROUPS)
        .toArrow()
    )
    return (
        F.broadcast(spark.createDataFrame(skewed_keys, group_sizes.schema))
        if skewed_keys.num_rows
        else None
    )


def salted_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like :func:`join_on`, with salting for an unaggregated ``left`` side, which should be cheap to read twice.

    Left rows with a skewed key are distributed across several salts, and the matching right rows are replicated
    once per salt. All other keys have a single salt and are not replicated.
    """
    skewed_keys = find_skewed_keys(left, join_keys)
    if skewed_keys is None:
        return join_on(left, right, join_keys, how)
    num_salts = F.least(F.coalesce("_parts", F.lit(1)), F.lit(_MAX_SALTS))
    # Hashing the partition id spreads exact duplicates across salts. Unlike a random salt, it is stable on retry.
    salt = F.pmod(F.xxhash64(*left.columns, F.spark_partition_id()), num_salts)
    salted_left = join_on(left, skewed_keys, join_keys, "left").select(
        *left.columns, salt.alias("_salt")
    )
    exploded_salt = F.explode(F.sequence(F.lit(0).cast("long"), num_salts - 1))
    replicated_right = join_on(right, skewed_keys, join_keys, "left").select(
        *right.columns, exploded_salt.alias("_salt")
    )
    return join_on(salted_left, replicated_right, [*join_keys, "_salt"], how).drop(
        "_salt"
    )
