"""Tests that physical plans scale: join strategies, partition and column pruning, and skew handling."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.operators.joins import semi_join, join_on
from linkledger.operators.lookups import BLOOM_WORDS, bloom_prefilter
from linkledger.operators.report import dashboard_report
from linkledger.operators.visitors import left_join_participants
from linkledger.operators.windows import day_window, tenant_day_windows, get_tenant_days
from linkledger.plans.loading import seed_views
from linkledger.queries import analytics, jobs, steps
from linkledger.sources.dataset import Dataset
from linkledger.sources.warehouse import as_stored_views
from tests.builders import DAY, RUN_TIME
from tests.compare import assert_same_rows

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(autouse=True)
def full_plan_texts(configure):
    configure({"spark.sql.maxMetadataStringLength": "5000"})


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_prefilters_participants_and_joins_once_without_python_udfs(
    awkward, configure
):
    configure(NO_BROADCAST_CONF)
    plan = get_executed_plan(
        dashboard_report(day_window(awkward.views, DAY), awkward.participants, RUN_TIME)
    )
    assert (
        plan.count("SortMergeJoin") == plan.count("BroadcastHashJoin") == 1
        and plan.count("Join") == 2
    )
    assert (
        plan.count("GreaterThanOrEqual(created,2025-02-01T00:00)") == 2
        and plan.count("FileScan") == 3
    )
    assert (
        plan.index("regexp_extract")
        < plan.index("BroadcastHashJoin")
        < plan.index("participants.parquet")
    )
    assert re.search(
        rf"(?s)BroadcastExchange.*bit_or.*pmod\(xxhash64[^\n]*{BLOOM_WORDS}", plan
    )
    assert not re.search("Python|SinglePartition|SortAggregate", plan)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(300_000).selectExpr("string(id % 7) AS tenant", "id")
    filtered_df = bloom_prefilter(df, df.where("id % 10 = 0"), ["tenant", "id"])
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 10 = 0)", "count_if(id % 10 != 0)"
    ).first()
    assert true_positives == 30_000 and false_positives < 30


def test_reading_replaced_report_day_avoids_shuffle(spark, awkward):
    plan = get_executed_plan(
        jobs.report_replace_day(spark, awkward.folder).where(F.col("report_day") == DAY)
    )
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == plan.count(
        "BroadcastExchange"
    )
    assert re.search(r"PartitionFilters: \[[^\]]*2025-02-01", plan)


def test_single_metric_query_prunes_unused_columns(spark, awkward):
    read_schemas = " ".join(
        re.findall(
            "ReadSchema: (.*)", get_executed_plan(steps.leads(spark, awkward.folder))
        )
    )
    assert "email" in read_schemas and not re.search(
        "report_download_email|amount|points_scored", read_schemas
    )


@pytest.mark.parametrize("query", [analytics.top_links, analytics.game_leaderboard])
def test_rankings_apply_group_limit_before_shuffle(spark, awkward, query):
    assert re.search(
        "WindowGroupLimit .* Partial", get_executed_plan(query(spark, awkward.folder))
    )


def test_restating_a_day_reads_only_its_partition(awkward, warehouse):
    seed_views(warehouse, awkward.views)
    tenant_days = get_tenant_days(day_window(awkward.views, date(2025, 1, 26)))
    plan = get_executed_plan(tenant_day_windows(warehouse.views.read(), tenant_days))
    assert re.search(r"PartitionFilters: \[[^\]]*report_day#\d+ <?=>? 2025-01-26", plan)


def test_day_partitioned_dataset_is_pruned_and_matches_unpartitioned_report(
    spark, awkward, tmp_path
):
    as_stored_views(awkward.views).write.partitionBy("report_day").parquet(
        str(tmp_path / "page_views.parquet")
    )
    partitioned_df, unpartitioned_df = (
        dashboard_report(day_window(views_df, DAY), awkward.participants, RUN_TIME)
        for views_df in (Dataset(spark, str(tmp_path)).views, awkward.views)
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*2025-02-01", get_executed_plan(partitioned_df)
    )
    assert_same_rows(partitioned_df, unpartitioned_df)


def test_null_participant_ids_do_not_skew_join(spark, configure):
    configure({**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"})
    views_df = spark.range(8000).selectExpr(
        "'t' AS tenant", "id AS campaign_id", "if(id = 0, id, NULL) AS participant_id"
    )
    participants_df = spark.range(10).selectExpr(
        "'t' AS tenant", "id AS participant_id", "true AS matched"
    )
    joined_df = left_join_participants(views_df, participants_df)
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count("matched"))
        .collect()
    )
    assert (
        max(row[1] for row in partition_counts) < 1200
        and sum(row[2] for row in partition_counts) == 1
    )


@pytest.mark.parametrize(
    "join",
    [
        lambda df: join_on(
            df, df.groupBy("key").agg(F.min("id").alias("least")), ["key"]
        ),
        lambda df: semi_join(df, df.where("id < 5000"), ["key"]),
    ],
    ids=["with an aggregate of itself", "with a set of keys"],
)
def test_aqe_splits_skewed_join_key(spark, configure, join):
    configure(
        {
            **NO_BROADCAST_CONF,
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    joined_df = join(
        spark.range(60_000, numPartitions=8).withColumn(
            "key", F.expr("if(id % 3 = 0, 0, nullif(id, 1))")
        )
    )
    joined_df.collect()
    assert "skew=true" in get_executed_plan(joined_df)
