"""Deterministic range partitioning that depends only on the data, not on the input partitioning or the run."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

# Caps the size of the sample used to choose range boundaries. Beyond this limit, shards get larger instead.
MAX_SHARDS = 1 << 15
_SAMPLES_PER_SHARD = 32
_HASH_RANGE = 1 << 53


@dataclass(frozen=True)
class Ranges:
    """Contiguous ranges over ``keys``. ``cuts`` holds the JSON-encoded lower bound of each range after the first."""

    keys: tuple[str, ...]
    cuts: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], row_size: Column, shard_size: int
    ) -> "Ranges":
        """Compute ranges in which the sum of ``row_size`` is approximately ``shard_size``.

        Keys are sampled by hash with probability proportional to size, so the same data gives the same boundaries.
        """
        total_size = df.agg(F.sum(row_size)).first()[0] or 0
        n_shards = min(math.ceil(total_size / shard_size), MAX_SHARDS)
        if n_shards <= 1:
            return cls(tuple(keys), ())
        sample_probability = row_size * (n_shards * _SAMPLES_PER_SHARD / total_size)
        sampled_df = df.where(
            F.pmod(F.xxhash64(*keys), F.lit(_HASH_RANGE)) / _HASH_RANGE
            < sample_probability
        )
        sorted_keys_df = sampled_df.agg(
            F.sort_array(F.collect_set(F.struct(*keys))).alias("keys")
        )
        # Use evenly spaced quantiles of the sorted sample as the range boundaries.
        boundaries = F.filter(
            "keys",
            lambda _, index: (index > 0)
            & (index.cast("long") * n_shards % F.size("keys") < n_shards),
        )
        return cls(
            tuple(keys),
            tuple(
                sorted_keys_df.select(
                    F.transform(boundaries, lambda key: F.to_json(key))
                ).first()[0]
            ),
        )

    def sort(self, df: DataFrame, *secondary_keys: str | Column) -> DataFrame:
        """Add a ``shard`` column, repartition to one partition per shard, and sort each partition by the keys."""
        key_type = df.select(*self.keys).schema.toNullable()
        boundaries = F.from_json(F.lit(f"[{','.join(self.cuts)}]"), ArrayType(key_type))
        steps = [
            1 << power for power in reversed(range(len(self.cuts).bit_length() or 1))
        ]

        def bisect(shard: Column, step: Column) -> Column:
            return F.when(
                F.get(boundaries, shard + step - 1) <= F.struct(*self.keys),
                shard + step,
            ).otherwise(shard)

        sharded_df = df.withColumn("shard", F.aggregate(F.lit(steps), F.lit(0), bisect))
        return sharded_df.repartitionById(
            len(self.cuts) + 1, "shard"
        ).sortWithinPartitions(*self.keys, *secondary_keys)


def repartition_by_file(manifest_df: DataFrame) -> DataFrame:
    """Repartition a manifest into as many partitions as files, since each row is small but expensive to process."""
    return manifest_df.repartition(max(manifest_df.count(), 1))
