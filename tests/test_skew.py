"""Tests that skew handling distributes large groups across tasks without changing results."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from linkledger.operators import skew
from linkledger.operators.joins import join_on
from linkledger.operators.ordered import OrderedGroups, with_position
from linkledger.operators.skew import LARGE_GROUP_SETTING, salted_join
from linkledger.schemas import LONG, STRING, build_schema
from linkledger.session import create_local_df
from tests.compare import assert_same_rows

SCHEMA = build_schema(owner=STRING, time=LONG, value=LONG)


@pytest.fixture(scope="module")
def groups() -> list[list[tuple]]:
    """Return ordered groups, each starting with a null time. One has a null key and one has mostly null values."""
    rng = random.Random(5)
    group_specs = {
        "hot": (400, [1, 1, 2, None]),
        None: (150, [1, 2]),
        "sparse": (300, [None] * 120 + [7]),
        "one": (1, [3]),
    }
    return [
        [(owner, time or None, rng.choice(values)) for time in range(size)]
        for owner, (size, values) in group_specs.items()
    ]


@pytest.fixture(params=["whole", "sliced", "more large groups than are sliced"])
def rows(request, spark, groups, configure, monkeypatch):
    if request.param != "whole":
        configure(
            {
                LARGE_GROUP_SETTING: "10",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
            }
        )
    if request.param.startswith("more"):
        monkeypatch.setattr(skew, "MAX_LARGE_GROUPS", 1)
    return create_local_df(
        spark, [row for group in groups for row in group], SCHEMA
    ).orderBy(F.rand(1))


def test_previous_next_and_running_sum_ignore_nulls(rows, groups):
    value_col = F.col("value")
    result = OrderedGroups.of(rows, ["owner"], ["time"])
    result = (
        result.with_previous("previous", value_col)
        .with_next("next", value_col)
        .with_sum_before("sum", value_col)
    )
    expected = []
    for group in groups:
        for i, row in enumerate(group):
            preceding, following = (
                [v for _, _, v in frame if v is not None]
                for frame in (group[:i], group[i + 1 :])
            )
            expected.append(
                (
                    *row,
                    preceding[-1] if preceding else None,
                    following[0] if following else None,
                    sum(preceding),
                )
            )
    assert_same_rows(result.rows, expected)


def test_run_starts_removes_consecutive_duplicates(rows, groups):
    expected = [
        next(run)
        for group in groups
        for _, run in groupby(group, key=lambda row: row[2])
    ]
    assert_same_rows(
        OrderedGroups.of(rows, ["owner"], ["time"]).run_starts("value").rows, expected
    )


def test_with_position_numbers_rows_within_each_group(rows, groups):
    expected = [
        (*row, position)
        for group in groups
        for position, row in enumerate(group, start=1)
    ]
    assert_same_rows(with_position(rows, ["owner"], ["time"]), expected)


def test_skewed_group_is_split_into_slices(spark, configure):
    configure(
        {
            LARGE_GROUP_SETTING: "100",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = spark.range(30_000).withColumn(
        "owner", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    )
    result = OrderedGroups.of(df, ["owner"], ["id"])
    slice_sizes = [
        row["count"] for row in result.sliced.groupBy("_slice").count().collect()
    ]
    assert sum(slice_sizes) == 10_000 and max(slice_sizes) < 2_500
    assert result.whole.count() == 20_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    labels = [("hot", "a"), ("hot", "b"), (None, "c"), ("one", "d"), ("absent", "e")]
    right_df = create_local_df(spark, labels, build_schema(owner=STRING, label=STRING))
    assert_same_rows(
        salted_join(rows, right_df, ["owner"], how),
        join_on(rows, right_df, ["owner"], how),
    )


def test_salted_join_distributes_duplicate_rows_without_aqe(spark, configure):
    configure(
        {
            LARGE_GROUP_SETTING: "200",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    left_df = spark.range(30_000, numPartitions=32).selectExpr(
        "if(id % 3 = 0, 0, id) AS id"
    )
    partition_counts = (
        salted_join(left_df, spark.range(30_000), ["id"])
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    partition_sizes = [row["count"] for row in partition_counts]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 3_000
