"""Exact deduplication by a tree merge of sorted digest runs, using only built-in Spark functions.

Each input partition forms a run of digests. Every pass shuffles adjacent runs together, as in a binomial tree,
and merges them in digest order, keeping only the smallest identifier among duplicates. As the number of runs
shrinks, each is split into more digest ranges, which maintains parallelism and ensures no task holds a whole
run. However many duplicates a text has, it contributes at most one entry per run to a merge.

The texts are not shuffled during the tree merge. Each match is verified by length and by a second hash, and a
final pass compares the full texts within each duplicate group.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkledger.llm.frames import join_skewed_groups, text_or_empty
from linkledger.operators.lookups import bloom_prefilter
from linkledger.session import materialize

# Entries are duplicates only if their digest, length and an independent checksum all match.
_CONTENT_KEYS = ("digest", "n_bytes", "checksum")
# Ranges are hash-partitioned, so there must be many more ranges than tasks to balance the load.
_RANGES_PER_RUN = 64


class DigestCollisionError(RuntimeError):
    """Raised when different texts have the same digest, length and checksum."""


def _content(text: Column) -> dict[str, Column]:
    return dict(
        zip(
            _CONTENT_KEYS,
            (F.unhex(F.sha2(text, 256)), F.octet_length(text), F.xxhash64(text)),
            strict=True,
        )
    )


def _merge_runs(entries: DataFrame, fan_in: int, ranges: int) -> DataFrame:
    """Merge every ``fan_in`` adjacent runs into one, partitioned into ``ranges`` digest ranges."""
    digest_prefix = F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long")
    repartitioned = entries.withColumns(
        {
            "run": F.floor(F.col("run") / fan_in),
            "range": F.shiftright(digest_prefix * ranges, 32),
        }
    ).repartition("run", "range")
    return _sort_and_deduplicate_runs(repartitioned, "run", "range").drop("range")


def _sort_and_deduplicate_runs(entries: DataFrame, *run: str) -> DataFrame:
    """Sort each run by digest and aggregate duplicates into one entry, in a single streaming pass."""
    grouped = entries.sortWithinPartitions(*run, *_CONTENT_KEYS).groupBy(
        *run, *_CONTENT_KEYS
    )
    return grouped.agg(
        F.min("identifier").alias("identifier"), F.sum("group_size").alias("group_size")
    )


def _check_digest_collisions(docs: DataFrame, groups: DataFrame) -> None:
    """Raise if a group contains different texts. A Bloom filter keeps unique texts out of the shuffle."""
    texts = docs.select(text_or_empty().alias("text")).withColumns(
        _content(F.col("text"))
    )
    candidates = bloom_prefilter(
        texts, groups.where("group_size > 1"), ["n_bytes", "checksum"]
    )
    collision = (
        candidates.distinct().groupBy(*_CONTENT_KEYS).count().where("count > 1").first()
    )
    if collision is not None:
        raise DigestCollisionError(
            f"{collision['count']} different texts have the digest {collision.digest.hex()}."
        )


def exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    fan_in: int = 8,
    compare_texts: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row of ``docs``.

    Among identical texts, the row with the smallest or largest ``doc_id`` is kept. A ``fan_in`` of 2 gives a
    plain binomial tree; 8 covers three of its levels in each multiway merge. Disabling ``compare_texts`` skips
    the collision check, saving a second pass over the texts.

    Null text is treated as an empty string. A row with a null id is kept only if every id in its group is null.
    Duplicate rows all count toward ``group_size``, and exactly one row per distinct text is ``kept``. Other
    columns are ignored.
    """
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2.")
    doc_id = F.col("doc_id").cast("long")
    # Bitwise NOT reverses the id order without overflow, so the merge can always keep the minimum.
    rank = doc_id if keep == "smallest" else F.bitwise_not(doc_id)
    identifier = F.struct(
        doc_id.isNull().alias("no_id"),
        rank.alias("rank"),
        F.monotonically_increasing_id().alias("row"),
    )
    # Materialize so that each text is hashed once and the run and row numbers are stable across task retries.
    digests = materialize(
        docs.select(
            doc_id,
            *(value.alias(name) for name, value in _content(text_or_empty()).items()),
            identifier.alias("identifier"),
            F.spark_partition_id().alias("run"),
        )
    )

    n_runs = (digests.agg(F.max("run")).first()[0] or 0) + 1
    merged = _sort_and_deduplicate_runs(
        digests.withColumn("group_size", F.lit(1)), "run"
    )
    merge_width = 1
    while merge_width < n_runs:
        merge_width *= fan_in
        merged = _merge_runs(
            merged, fan_in, ranges=min(merge_width, n_runs) * _RANGES_PER_RUN
        )
    groups = materialize(
        merged.select(*_CONTENT_KEYS, F.col("identifier").alias("winner"), "group_size")
    )
    if compare_texts:
        _check_digest_collisions(docs, groups)

    winner_rank = F.col("winner.rank")
    return join_skewed_groups(digests, groups, _CONTENT_KEYS).select(
        "doc_id",
        (winner_rank if keep == "smallest" else F.bitwise_not(winner_rank)).alias(
            "keep_id"
        ),
        "group_size",
        (F.col("identifier.row") == F.col("winner.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
