"""Near-duplicate detection using SimHash fingerprints indexed in BK-trees.

Probing every tree with every fingerprint would take quadratic time. Following Manku, Jain and Das Sarma (2007),
the 64 bits are split into blocks: fingerprints within Hamming distance ``k`` differ in at most ``k`` blocks.
Each combination of matching blocks assigns a fingerprint to one *bucket*, each bucket has its own tree, and a
fingerprint only probes the trees of its own buckets. This produces no false negatives.

Trees are built in *shards* of bounded size and joined to the probes, using a broadcast join when the whole forest
is small. Identical fingerprints share one node, and each task emits only enough edges to connect its matches.

Many near duplicates of one text skew a few buckets. Their shards are split into *cells* by fingerprint parity bits,
and a cell probes only the cells within the radius: 176 of a thousand, or 1,351 of a million, at a radius of three.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from linkledger.llm.bk_forest import BKForest, build_forest, find_spanning_edges
from linkledger.llm.frames import (
    document_key,
    join_skewed_groups,
    temp_column_name,
    text_or_empty,
)
from linkledger.llm.tasks import map_partitions, with_arrow_columns
from linkledger.operators.components import connected_components
from linkledger.operators.joins import broadcast_if_small, join_on
from linkledger.session import materialize

SEED = 42
# Broadcast the forest if it has at most this many nodes (32 bytes each).
MAX_BROADCAST_NODES = 250_000

_MEAN_BUCKET_SIZE = 64
_SHINGLE_BATCH_SIZE = (1 << 16) - 1
_CELL_KEYS = ["shard", "cell"]
_SLICE_KEYS = [*_CELL_KEYS, "slice"]


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    # On bytes, lower() and split() only handle A-Z and ASCII whitespace.
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(
            *(islice(words, offset, None) for offset in range(shingle_size)),
            strict=False,
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _compute_simhash_batch(texts: pa.Array, shingle_words: int) -> dict:
    packed = b"".join(
        _compute_simhash(text, shingle_words) for text in texts.to_pylist()
    )
    return {"fingerprint": np.frombuffer(packed, "<i8")}


def with_fingerprint(docs_df: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a SimHash ``fingerprint`` column, whose bits are those set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text shorter than ``shingle_words`` forms a
    single shingle, and a text with no words has fingerprint zero.
    """
    compute_batch = partial(_compute_simhash_batch, shingle_words=shingle_words)
    return with_arrow_columns(
        docs_df, compute_batch, [text_or_empty().cast("binary")], "fingerprint long"
    )


def bucket_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``max_distance`` match under at least one.

    Larger inputs use more blocks, which produces more masks but keeps the buckets small.
    """
    target_bits = math.log2(max(n_fingerprints / _MEAN_BUCKET_SIZE, 1))
    n_blocks = min(
        max(max_distance + 1, math.ceil(max_distance / (1 - target_bits / 64))), 64
    )
    blocks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    return (
        np.uint64(list(map(sum, combinations(blocks, n_blocks - max_distance))))
        .view(np.int64)
        .tolist()
    )


def _parity_bits(n_segments: Column) -> Column:
    """Compute one parity bit per fingerprint segment. This mapping never increases Hamming distance."""

    def update_parity(acc: Column, bit: Column) -> Column:
        segment = F.floor(bit * n_segments / 64).cast("int")
        return acc.bitwiseXOR(
            F.call_function(
                "shiftleft", F.getbit("fingerprint", bit).cast("long"), segment
            )
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), update_parity
    )


def _find_oversized_cells(nodes_df: DataFrame, shard_nodes: int) -> DataFrame:
    slice_counts_df = nodes_df.groupBy(*_CELL_KEYS).agg(
        F.ceil(F.count("*") / (2 * shard_nodes)).alias("slices")
    )
    return materialize(slice_counts_df.where("slices > 1"))


def _partition_nodes(
    fingerprints_df: DataFrame,
    masks: list[int],
    n_shards: int,
    shard_nodes: int,
    radius: int,
) -> DataFrame:
    """Return one row per fingerprint and bucket, with its ``shard``, ``cell`` and ``slice`` (splits oversized cells)."""
    buckets = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    nodes_df = fingerprints_df.select(
        "fingerprint", F.explode(F.array(*buckets)).alias("bucket")
    )
    nodes_df = nodes_df.withColumns(
        {"shard": F.pmod("bucket", F.lit(n_shards)), "cell": F.lit(0).cast("long")}
    )
    oversized_cells_df = _find_oversized_cells(nodes_df, shard_nodes)
    # Only split a shard if it needs more parity bits than the radius; otherwise all its cells would be neighbours.
    skewed_shards_df = oversized_cells_df.select(
        "shard", F.ceil(F.log2("slices")).alias("bits")
    ).where(F.col("bits") > radius)
    if not skewed_shards_df.isEmpty():
        cell = F.when(F.isnull("bits"), F.col("cell")).otherwise(
            _parity_bits(F.col("bits"))
        )
        nodes_df = join_on(
            nodes_df, broadcast_if_small(skewed_shards_df), ["shard"], "left"
        ).withColumn("cell", cell)
        oversized_cells_df = _find_oversized_cells(nodes_df, shard_nodes)
    nodes_df = join_on(
        nodes_df, broadcast_if_small(oversized_cells_df), _CELL_KEYS, "left"
    ).fillna(1, "slices")
    return nodes_df.withColumn("slice", F.pmod(F.xxhash64("fingerprint"), "slices"))


def _row_to_numpy_arrays(
    batch: pa.RecordBatch, row_index: int, *names: str
) -> list[np.ndarray]:
    return [batch[name][row_index].values.to_numpy() for name in names]


def _build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            forest = build_forest(
                *_row_to_numpy_arrays(batch, row_index, "bucket", "fingerprint")
            )
            key_columns = {
                name: batch[name][row_index : row_index + 1] for name in _SLICE_KEYS
            }
            yield pa.record_batch(
                key_columns
                | {name: [values] for name, values in forest._asdict().items()}
            )


def _search_forests(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            forest = BKForest(
                *_row_to_numpy_arrays(batch, row_index, *BKForest._fields)
            )
            edges = find_spanning_edges(
                forest,
                *_row_to_numpy_arrays(batch, row_index, "probe_buckets", "probes"),
                radius,
            )
            yield pa.record_batch(list(edges), names=["a", "b"])


def neighbouring_cells(origin_cell: Column, radius: int) -> Column:
    """Return the cell IDs that are at most ``origin_cell`` and within Hamming distance ``radius`` of it.

    They are generated by flipping bits, so the cost scales with the number of neighbours rather than with the
    total number of cells in the shard.
    """

    def expand_neighbours(cells: Column, bit: Column) -> Column:
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
        expandable_cells = F.filter(
            cells, lambda cell: F.bit_count(cell.bitwiseXOR(origin_cell)) < radius
        )
        return F.concat(
            cells, F.transform(expandable_cells, lambda cell: cell.bitwiseXOR(mask))
        )

    bit_positions = F.sequence(F.lit(0), F.length(F.bin(origin_cell)) - 1)
    return F.filter(
        F.aggregate(bit_positions, F.array(origin_cell), expand_neighbours),
        lambda cell: cell <= origin_cell,
    )


def _searches(trees: DataFrame, n_nodes: int, radius: int) -> DataFrame:
    """Join each slice's trees with the probes of every slice that may contain a neighbour.

    Hamming distance is symmetric, so a slice only probes its own trees and those of preceding slices.
    """
    probes_df = trees.select(
        "shard",
        F.struct("cell", "slice").alias("origin"),
        F.explode(neighbouring_cells(F.col("cell"), radius)).alias("cell"),
        F.col("buckets").alias("probe_buckets"),
        F.col("fingerprints").alias("probes"),
    )
    trees = F.broadcast(trees) if n_nodes <= MAX_BROADCAST_NODES else trees
    return (
        probes_df.join(trees, _CELL_KEYS)
        .where(F.struct("cell", "slice") <= F.col("origin"))
        .repartition(*_SLICE_KEYS, "origin")
    )


def find_fingerprint_edges(
    fingerprints_df: DataFrame, max_distance: int = 3, shard_nodes: int = 2048
) -> DataFrame:
    """Return edges ``(a, b)`` that yield the same connected components as all pairs within ``max_distance``.

    ``fingerprints_df`` should be materialized and contain distinct ``fingerprint`` values.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63.")
    n_fingerprints = fingerprints_df.count()
    masks = bucket_masks(n_fingerprints, max_distance)
    n_nodes = n_fingerprints * len(masks)
    nodes_df = _partition_nodes(
        fingerprints_df, masks, n_nodes // shard_nodes + 1, shard_nodes, max_distance
    )
    slices_df = nodes_df.groupBy(*_SLICE_KEYS).agg(
        F.collect_list(F.struct("bucket", "fingerprint")).alias("nodes")
    )
    slices_df = slices_df.select(*_SLICE_KEYS, "nodes.bucket", "nodes.fingerprint")
    schema_fields = [
        *(f"{name} long" for name in _SLICE_KEYS),
        *(f"{name} array<long>" for name in BKForest._fields),
    ]
    searches_df = _searches(
        materialize(
            map_partitions(slices_df, _build_forests, ", ".join(schema_fields))
        ),
        n_nodes,
        max_distance,
    )
    return map_partitions(
        searches_df, partial(_search_forests, radius=max_distance), "a long, b long"
    )


def _cluster_documents(
    docs_df: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with its cluster's smallest key (``first``) and ``group_size``."""
    keyed_df = with_fingerprint(
        docs_df.select(document_key().alias("key"), "text"), shingle_words
    )
    keyed_df = materialize(keyed_df.drop("text"))
    fingerprints_df = keyed_df.groupBy("fingerprint").agg(
        F.min("key").alias("first"), F.count("*").alias("group_size")
    )
    fingerprints_df = materialize(fingerprints_df)

    edges_df = find_fingerprint_edges(fingerprints_df, max_distance).withColumn(
        "tenant", F.lit(0)
    )
    components_df = connected_components(edges_df, passes_by_value=3).withColumnRenamed(
        "node", "fingerprint"
    )
    connected_df = materialize(
        fingerprints_df.join(components_df.drop("tenant"), "fingerprint")
    )
    clusters_df = connected_df.groupBy("component").agg(
        F.min("first").alias("leader"), F.sum("group_size").alias("group_size")
    )
    assignments_df = join_skewed_groups(
        connected_df.select("fingerprint", "component"),
        materialize(clusters_df),
        ["component"],
    )
    assignments_df = assignments_df.select(
        "fingerprint", "leader", F.col("group_size").alias("component_size")
    )

    duplicates_df = fingerprints_df.join(assignments_df, "fingerprint", "left").where(
        "group_size > 1 OR leader IS NOT NULL"
    )
    return join_skewed_groups(
        keyed_df, materialize(duplicates_df), ["fingerprint"], "left"
    ).select(
        "key",
        "fingerprint",
        F.coalesce("leader", "first", "key").alias("first"),
        F.coalesce("component_size", "group_size", F.lit(1)).alias("group_size"),
    )


def find_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each row of ``docs_df``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``component_id`` is the
    smallest ID in the document's connected component, including its own.

    Null, empty and blank texts have fingerprint zero and are clustered like any other text. ``component_id`` is
    null only if every ID in the component is null. Duplicate rows are preserved. Other columns are ignored.
    """
    return _cluster_documents(docs_df, shingle_words, max_distance).select(
        F.col("key.id").alias("doc_id"),
        "fingerprint",
        F.col("first.id").alias("component_id"),
        F.col("group_size").alias("component_size"),
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of :func:`find_near_duplicates`.

    The row with the smallest ID is kept, with nulls ordered last. Ties are broken by a hash of the text; if both
    ID and hash are equal, an arbitrary row is kept.
    """
    key_col = temp_column_name()
    canonical_keys_df = (
        _cluster_documents(docs_df, shingle_words, max_distance)
        .where("key = first")
        .select(F.col("key").alias(key_col))
    )
    return (
        docs_df.withColumn(key_col, document_key())
        .dropDuplicates([key_col])
        .join(canonical_keys_df, key_col, "left_semi")
        .drop(key_col)
    )
