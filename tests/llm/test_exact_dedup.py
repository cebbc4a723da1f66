"""Tests that the tree merge finds the same duplicate groups as a dict, for any fan-in and partition count."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from linkledger.llm import exact_dedup
from linkledger.llm.exact_dedup import DigestCollisionError, exact_duplicates
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import create_df, make_edge_case_rows, with_conflicting_columns


@pytest.mark.parametrize(
    ("keep", "fan_in", "runs"),
    [("smallest", 2, 11), ("largest", 3, 10), ("largest", 8, 1)],
)
def test_groups_match_brute_force(spark, keep, fan_in, runs):
    rows = [
        *make_edge_case_rows(),
        *(
            (1000 + n, "a third of the rows" if n % 3 == 0 else f"text {n % 70}")
            for n in range(300)
        ),
    ]
    ids_by_digest = {}
    for doc_id, text in rows:
        ids_by_digest.setdefault(
            hashlib.sha256((text or "").encode()).hexdigest(), []
        ).append(doc_id)
    select_keep_id = min if keep == "smallest" else max
    expected = [
        (
            doc_id,
            select_keep_id((other for other in ids if other is not None), default=None),
            len(ids),
            digest,
        )
        for digest, ids in ids_by_digest.items()
        for doc_id in ids
    ]

    result_df = exact_duplicates(
        with_conflicting_columns(create_df(spark, rows)).repartition(runs), keep, fan_in
    )
    assert_same_rows(result_df.drop("kept"), expected)
    kept_rows = collect_sorted_rows(
        result_df.where("kept"), "text_sha256", "doc_id", "keep_id"
    )
    assert Counter(
        digest for digest, doc_id, keep_id in kept_rows if doc_id == keep_id
    ) == Counter(ids_by_digest.keys())
    assert len(kept_rows) == len(ids_by_digest)


def test_digest_collisions_do_not_merge_different_texts(spark, monkeypatch):
    docs_df = create_df(spark, list(enumerate(["one", "two", "one"])))
    original_content = exact_dedup._content
    hash_overrides = {"digest": F.lit(b"same")}
    monkeypatch.setattr(
        exact_dedup, "_content", lambda text: original_content(text) | hash_overrides
    )
    assert collect_sorted_rows(exact_duplicates(docs_df), "doc_id", "keep_id") == [
        (0, 0),
        (1, 1),
        (2, 0),
    ]
    hash_overrides["checksum"] = F.lit(0)
    with pytest.raises(DigestCollisionError):
        exact_duplicates(docs_df)


def test_handles_empty_input_and_rejects_invalid_fan_in(spark):
    assert exact_duplicates(create_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="fan_in"):
        exact_duplicates(create_df(spark, []), fan_in=1)
