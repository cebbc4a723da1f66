"""Tests that SimHash fingerprints, BK-tree searches and connected components match brute-force results."""

import math
import random
import re
import string
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from linkledger.llm import queries, simhash
from linkledger.llm.bk_forest import build_forest, find_neighbours
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    create_df,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in component_by_node[left]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def find_near_duplicate_components(
    fingerprints: set[int], radius: int = 3
) -> dict[int, frozenset]:
    return find_connected_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if hamming_distance(*pair) <= radius
        ),
    )


def brute_force_cluster_docs(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = find_near_duplicate_components({fp for _, fp in doc_fingerprints})
    return [
        (
            doc_id,
            fp,
            min(
                (
                    i
                    for i, other_fp in doc_fingerprints
                    if i is not None and other_fp in components[fp]
                ),
                default=None,
            ),
        )
        for doc_id, fp in doc_fingerprints
    ]


def generate_clustered_fingerprints(count: int) -> list[int]:
    """Generate signed fingerprints, most within a few bits of an earlier one, so they form clusters and chains."""
    rng = random.Random(1)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 3, 4, 5, 30]))
        )
        fingerprints.append(
            rng.choice(fingerprints[:40] + fingerprints[-2:] * 10) ^ flip_mask
        )
    return np.unique(np.uint64(fingerprints)).view(np.int64).tolist()


@pytest.mark.parametrize("radius", [0, 3, 63])
def test_forest_search_matches_brute_force_per_bucket(radius):
    fingerprints = np.array(generate_clustered_fingerprints(700))
    buckets = np.arange(len(fingerprints)) % 3
    forest = build_forest(buckets[buckets > 0], fingerprints[buckets > 0])
    batches = find_neighbours(forest, buckets, fingerprints, radius)
    actual = [
        pair
        for probes, nodes in batches
        for pair in zip(fingerprints[probes], forest.fingerprints[nodes], strict=True)
    ]
    bucket_members = [fingerprints[buckets == bucket].tolist() for bucket in (1, 2)]
    assert sorted(actual) == sorted(
        (a, b)
        for members in bucket_members
        for a in members
        for b in members
        if hamming_distance(a, b) <= radius
    )


@pytest.mark.parametrize("n_fingerprints", [0, 10**6, 10**9, 10**11])
def test_any_three_bit_flips_miss_at_least_one_bucket_mask(n_fingerprints):
    masks = simhash.bucket_masks(n_fingerprints, 3)
    assert n_fingerprints / 2 ** min(hamming_distance(mask, 0) for mask in masks) <= 256
    for bits in combinations(range(64), 3):
        assert any(mask & sum(1 << bit for bit in bits) == 0 for mask in masks)


@pytest.mark.parametrize("max_broadcast_nodes", [0, 10**6])
def test_edges_from_sliced_shards_match_brute_force_components(
    spark, monkeypatch, max_broadcast_nodes
):
    monkeypatch.setattr(simhash, "MAX_BROADCAST_NODES", max_broadcast_nodes)
    fingerprints = generate_clustered_fingerprints(600)
    edges_df = simhash.find_fingerprint_edges(
        create_df(spark, [(fp,) for fp in fingerprints], "fingerprint long"),
        shard_nodes=8,
    )
    assert find_connected_components(
        fingerprints, collect_sorted_rows(edges_df)
    ) == find_near_duplicate_components(set(fingerprints))


def test_skewed_bucket_prunes_most_slice_pairs_without_losing_edges(spark, monkeypatch):
    rng, counts = random.Random(2), []
    unmasked_bits = [
        1 << bit for bit in range(64) if not simhash.bucket_masks(1200, 3)[0] >> bit & 1
    ]
    centres = [
        sum(bit for bit in unmasked_bits if rng.random() < 0.5) for _ in range(600)
    ]
    neighbours = [
        centre ^ sum(rng.sample(unmasked_bits, rng.choice([3, 3, 4])))
        for centre in centres
    ]
    fingerprints = np.uint64(centres + neighbours).view(np.int64).tolist()

    def spy_searches(trees_df, *args, original=simhash._searches):
        searches_df = original(trees_df, *args)
        counts.extend(
            max(collect_sorted_rows(df.groupBy("shard").count(), "count"))[0]
            for df in (trees_df, searches_df)
        )
        return searches_df

    monkeypatch.setattr(simhash, "_searches", spy_searches)
    edges_df = simhash.find_fingerprint_edges(
        create_df(spark, [(fp,) for fp in fingerprints], "fingerprint long"),
        shard_nodes=4,
    )
    assert find_connected_components(
        fingerprints, collect_sorted_rows(edges_df)
    ) == find_near_duplicate_components(set(fingerprints))
    n_slices, n_searches = counts
    assert n_slices > 100 and n_searches < 0.4 * n_slices * (n_slices + 1) / 2


def test_edge_case_rows_and_near_duplicates_match_brute_force(spark):
    original = generate_prose(7, 1500)
    rows = [
        *make_edge_case_rows(),
        *(
            (100 + n, f"{original} {generate_prose(n, 3 * n)}".upper())
            for n in range(25)
        ),
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows))
    expected = brute_force_cluster_docs(rows)
    actual = collect_sorted_rows(
        simhash.find_near_duplicates(docs_df), "doc_id", "fingerprint", "component_id"
    )
    assert_same_rows(
        [(doc_id, fp % 2**64, component_id) for doc_id, fp, component_id in actual],
        expected,
    )
    assert len({fp for _, fp, component_id in expected if component_id == 100}) > 3

    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    components = set(
        find_near_duplicate_components({fp for _, fp, _ in expected}).values()
    )
    representative_ids = [
        (next(component_id for _, fp, component_id in expected if fp in component),)
        for component in components
    ]
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id"), representative_ids)


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicates(create_df(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, samples):
    data_dir = str(samples / "sf0.001")
    expected = brute_force_cluster_docs(
        collect_sorted_rows(queries.load_documents(spark, data_dir), "doc_id", "text")
    )
    actual = collect_sorted_rows(
        queries.near_duplicate_groups(spark, data_dir),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert actual == [
        (doc_id, f"{fp:016x}", component_id) for doc_id, fp, component_id in expected
    ]


@pytest.mark.parametrize("radius", [0, 1, 3])
def test_neighbouring_cells_returns_lower_or_equal_cells_within_radius(spark, radius):
    for source_cell, cells in (
        spark.range(200)
        .select("id", simhash.neighbouring_cells(F.col("id"), radius))
        .collect()
    ):
        assert sorted(cells) == [
            cell
            for cell in range(source_cell + 1)
            if (cell ^ source_cell).bit_count() <= radius
        ]


def test_neighbouring_cells_handles_cell_space_too_large_to_enumerate(spark):
    cells = (
        spark.range(1)
        .select(simhash.neighbouring_cells(F.lit(2**40 - 1), 3))
        .first()[0]
    )
    assert (
        len(set(cells))
        == len(cells)
        == sum(math.comb(40, n_flips) for n_flips in range(4))
    )
