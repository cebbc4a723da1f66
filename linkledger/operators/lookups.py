"""Prefilter a large table to a set of lookup keys before any computation or shuffle.

The filters are approximate: they keep all rows of every lookup key, plus all rows of a few false-positive keys.
"""

import heapq
import math
from collections.abc import Iterable, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkledger.functions.names import name_literal

# Maximum number of 64-bit words in the Bloom filter. This bounds the broadcast size regardless of the key count;
# beyond tens of millions of keys, only the false-positive rate grows.
BLOOM_WORDS = 1 << 20

_ID_BLOCK_BITS = 10
_MAX_BLOCKS = 20_000
# Each range adds query planning time, so the range limit scales with table size, clamped to these bounds.
_BYTES_PER_RANGE = 4 << 20
_MIN_RANGES, _MAX_RANGES = 8, 512


class IdRange(NamedTuple):
    """An inclusive range of a tenant's ids, from ``low`` to ``high``."""

    tenant: str
    low: int
    high: int


class BloomSplit(NamedTuple):
    """The rows that pass a Bloom filter, including false positives (``near``), and those that don't (``rest``)."""

    near: DataFrame
    rest: DataFrame


def _build_bloom_filter(
    keys_df: DataFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return the Bloom filter's words as a broadcast DataFrame, and the join condition that tests membership."""
    key_hash = f"xxhash64({', '.join(key_cols)})"
    word_index = F.expr(f"pmod({key_hash}, {BLOOM_WORDS})")
    # A shift uses only the low six bits of its distance, so each term selects one bit of the word.
    bit_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned({key_hash}, {offset})))"
            for offset in (46, 52, 58)
        )
    )
    words = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bit_mask) == bit_mask
    )
    return F.broadcast(words), might_contain


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` that pass a Bloom filter of the keys in ``keys_df``, without shuffling ``df``."""
    return df.join(
        *_build_bloom_filter(keys_df.dropna(subset=list(key_cols)), key_cols),
        "left_semi",
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str]
) -> BloomSplit:
    """Split ``df``, without shuffling it, by a Bloom filter of the keys in ``keys_df``. Nulls count as key values.

    Given the same ``keys_df``, a key falls on the same side of the split in every table.
    """
    bloom_filter = _build_bloom_filter(keys_df, key_cols)
    return BloomSplit(
        df.join(*bloom_filter, "left_semi"), df.join(*bloom_filter, "left_anti")
    )


def coalesce_ranges(blocks: Iterable[IdRange], max_ranges: int) -> list[IdRange]:
    """Merge one or more disjoint ``blocks`` into at most ``max_ranges`` ranges, splitting at the widest gaps.

    A range cannot span tenants, so the number of tenants must not exceed ``max_ranges``.
    """
    blocks = sorted(blocks)
    gaps = {
        i: b.low - a.high if a.tenant == b.tenant else math.inf
        for i, (a, b) in enumerate(pairwise(blocks), 1)
    }
    split_candidates = [i for i, gap in gaps.items() if gap > 1 << _ID_BLOCK_BITS]
    boundaries = [
        0,
        *sorted(heapq.nlargest(max_ranges - 1, split_candidates, key=gaps.get)),
        len(blocks),
    ]
    return [
        blocks[start]._replace(high=blocks[end - 1].high)
        for start, end in pairwise(boundaries)
    ]


def _build_range_predicate(
    ranges: Sequence[IdRange], tenant_col: str, id_col: str
) -> str:
    """Build a SQL predicate matching any of the sorted ``ranges``, nested to evaluate as a binary search."""
    first = ranges[0]
    last = ranges[-1]
    middle = len(ranges) // 2
    if first.tenant == last.tenant:
        bounds = f"{tenant_col} = {name_literal(first.tenant)} AND {id_col} >= {first.low} AND {id_col} <= {last.high}"
    else:
        bounds = f"{tenant_col} >= {name_literal(first.tenant)} AND {tenant_col} <= {name_literal(last.tenant)}"
    if not middle:
        return bounds
    return f"{bounds} AND ({_build_range_predicate(ranges[:middle], tenant_col, id_col)} OR {_build_range_predicate(ranges[middle:], tenant_col, id_col)})"


def _get_range_limit(df: DataFrame) -> int:
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return min(max(estimated_bytes // _BYTES_PER_RANGE, _MIN_RANGES), _MAX_RANGES)


def prefilter_by_id(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Like :func:`bloom_prefilter`, for a (tenant, id) key. ``keys_df`` should be cheap to read twice.

    Range predicates covering the ids are pushed down to the scan, so a table sorted by ``key_cols`` reads only the
    matching pages. The more scattered the ids, the more of the gaps between them are read too. With too many
    tenants or id blocks for range predicates, only the Bloom filter is applied.
    """
    tenant_col, id_col = key_cols
    keys_by_block = keys_df.dropna(subset=list(key_cols)).groupBy(
        tenant_col, F.shiftright(id_col, _ID_BLOCK_BITS)
    )
    bounds = keys_by_block.agg(F.min(id_col), F.max(id_col)).take(_MAX_BLOCKS + 1)
    blocks = [IdRange(tenant, low, high) for tenant, _, low, high in bounds]
    max_ranges = _get_range_limit(df)
    if not blocks:
        return df.where("false")
    if (
        len(blocks) <= _MAX_BLOCKS
        and len({block.tenant for block in blocks}) <= max_ranges
    ):
        df = df.where(
            _build_range_predicate(
                coalesce_ranges(blocks, max_ranges), tenant_col, id_col
            )
        )
    return bloom_prefilter(df, keys_df, key_cols)
