"""Tests for shared DataFrame helpers and the guarantee that some operators run no Python on executors."""

import pytest
from pyspark.sql import functions as F

from linkledger.llm import exact_dedup, frames, mixing, pii
from linkledger.llm.preferences import format_preferences
from linkledger.llm.shards import Ranges
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import create_df


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_includes_groups_beyond_broadcast_limit(spark, monkeypatch, how):
    monkeypatch.setattr(frames, "BROADCAST_GROUPS", 3)
    df = spark.range(200).withColumn("key", F.floor(F.sqrt("id")))
    groups_df = (
        df.where("key != 5").groupBy("key").agg(F.count("*").alias("group_size"))
    )
    expected_df = df.join(groups_df, "key", how).select("id", "key", "group_size")
    assert_same_rows(
        frames.join_skewed_groups(df, groups_df, ["key"], how), expected_df
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(10, "SortMergeJoin"), (1000, "BroadcastHashJoin")]
)
def test_lookup_table_is_broadcast_only_within_size_limit(
    spark, monkeypatch, configure, limit, join
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", limit)
    docs_df = create_df(
        spark, [(1, "web"), (2, None), (3, "books")], "doc_id long, source string"
    )
    lookup_df = create_df(spark, [("web", 5), (None, 6)], "source string, rate long")
    joined_df = frames.join_lookup(docs_df, lookup_df, "source", "entry", "left")
    assert join in joined_df._jdf.queryExecution().executedPlan().toString()
    assert collect_sorted_rows(joined_df, "doc_id", "entry.rate") == [
        (1, 5),
        (2, 6),
        (3, None),
    ]


def test_range_partitions_are_ordered_and_balanced_with_many_null_keys(spark):
    df = spark.range(30_000).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("key"), F.col("id").alias("tie")
    )
    sharded_df = Ranges.of(df, ["key", "tie"], F.lit(1), shard_size=3000).sort(df)
    assignments = collect_sorted_rows(
        sharded_df.select("key", "tie", "shard", F.spark_partition_id())
    )
    shards = [shard for _, _, shard, _ in assignments]
    assert shards == sorted(shards) == [partition for *_, partition in assignments]
    assert all(1500 < shards.count(shard) < 4500 for shard in range(10))


def test_native_operator_plans_have_no_python_udfs_or_cartesian_products(
    spark, monkeypatch
):
    plans = []

    def record_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    for module in (exact_dedup, mixing, pii):
        monkeypatch.setattr(
            module,
            "materialize",
            lambda df, original=module.materialize: original(record_plan(df)),
        )
    docs_df = create_df(
        spark, [(1, "text", "web")], "doc_id long, text string, source string"
    )
    turns_df = docs_df.selectExpr(
        "doc_id AS conv_id", "0 AS turn", "source AS role", "text"
    )
    record_plan(format_preferences(turns_df, turns_df))
    for operator in (
        exact_dedup.exact_duplicates,
        mixing.mix_sources,
        pii.find_personal_data,
    ):
        record_plan(operator(docs_df))
    assert not [
        plan
        for plan in plans
        if any(
            keyword in plan for keyword in ("Python", "Pandas", "Arrow", "Cartesian")
        )
    ]
