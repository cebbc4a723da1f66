"""Queries for the daily report, its underlying metrics and related breakdowns."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger.functions import display
from linkledger.operators import enrichment, metrics, report, tenants, totals
from linkledger.operators import metric_results as results
from linkledger.operators.visitors import LINK_KEY
from linkledger.queries.defaults import REPORT_DAY, RUN_TIME
from linkledger.queries.inputs import load_day_link_metrics, load_day_sources
from linkledger.sources.dataset import Dataset
from linkledger.sources.warehouse import Warehouse


def link_metrics(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return all eleven metrics and the first-seen time for each campaign link, typed and unformatted."""
    return load_day_link_metrics(spark, data_dir, day).drop("report_day")


def campaign_totals(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Aggregate link metrics into campaign totals using the report's rules, with unrounded ratios."""
    return totals.compute_campaign_totals(
        load_day_link_metrics(spark, data_dir, day)
    ).drop("report_day")


def dashboard_report(
    spark: SparkSession,
    data_dir: str,
    day: date = REPORT_DAY,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Build one day's report for all tenants, write it to a report table and read it back."""
    table = Warehouse.scratch(spark).reports
    table.overwrite(
        report.dashboard_report(*load_day_sources(spark, data_dir, day), run_time)
    )
    return table.read().drop("report_day")


def collated_link_metrics(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return link metrics grouped by the tenant databases' case- and accent-insensitive collation."""
    return metrics.compute_collated_link_metrics(
        *load_day_sources(spark, data_dir, day)
    ).drop("report_day")


def blank_link_bucket(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return each campaign's traffic and revenue that have no usable link and are not shown in the report."""
    return totals.aggregate_blank_links(
        load_day_link_metrics(spark, data_dir, day)
    ).drop("report_day")


def metric_results(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the eleven metrics as separate, ordered result sets, with a first-seen date on each row."""
    long_df = results.compute_metric_results(*load_day_sources(spark, data_dir, day))
    ordered_df = results.with_result_position(
        long_df.withColumn("value", F.col("value").cast("double"))
    )
    return ordered_df.select(
        "tenant", "metric", "campaign_id", "link", "value", "created_date", "position"
    )


def merge_metric_results(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY, lost: str = "views"
) -> DataFrame:
    """Merge the result sets into link rows, omitting the metric ``lost`` to simulate its failure."""
    long_df = results.compute_metric_results(*load_day_sources(spark, data_dir, day))
    return results.merge_metric_results(long_df.where(F.col("metric") != lost)).select(
        *LINK_KEY,
        *metrics.METRIC_COLUMNS,
        display.conversion_rate(F.col("leads"), F.col("views")).alias(
            "conversion_rate"
        ),
        display.answers_percentage(
            F.col("abandoned_transactions"), F.col("views")
        ).alias("answers_percentage"),
        F.col("first_seen").alias("date"),
        "date_from",
    )


def report_metric_fallback(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return link metrics under each tenant's schema; ``skipped`` lists the metrics that fell back to defaults."""
    catalogue = Dataset(spark, data_dir).catalogue
    Warehouse.scratch(spark).record(
        "skipped_metrics", tenants.skipped_metrics(catalogue)
    )
    metrics_df = tenants.with_metric_fallback(
        link_metrics(spark, data_dir, day), catalogue
    )
    return metrics_df.withColumn("skipped", F.array_join("skipped", ","))


def tenant_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tenants selected by each configured list, whether they exist, and their view counts."""
    dataset = Dataset(spark, data_dir)
    view_counts = dataset.views.groupBy("tenant").count()
    return (
        tenants.select_tenants(dataset.tenant_lists, dataset.tenants)
        .join(view_counts, "tenant", "left")
        .select(
            "list_name",
            "tenant",
            "chosen_by",
            F.col("online").isNotNull().alias("known"),
            F.zeroifnull("count").alias("view_rows"),
        )
    )


def enriched_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich views with participant flags and publish them, partitioned by report day, for ad hoc analysis."""
    dataset = Dataset(spark, data_dir)
    enriched_df = enrichment.enrich_views(dataset.views, dataset.participants)
    return Warehouse.scratch(spark).publish(
        "enriched_views", enriched_df, partition_by="report_day"
    )


def participant_sms_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each participant's SMS parts: those parsed from a JSON receipt, if any, plus the stored count."""
    sms_parts_df = enrichment.with_sms_parts(Dataset(spark, data_dir).participants)
    return sms_parts_df.select("tenant", "id", "is_json", "json_parts", "total_parts")
