"""Each step of the report pipeline, from source rows to stored rows, exposed as a standalone query.

Use these to debug a dashboard value: they show which views qualified, how they were aggregated,
and how the result was formatted. They call the same operators as the report itself.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkledger.functions import links, participant
from linkledger.operators import metric_results, report, tenants, totals, windows
from linkledger.operators.joins import join_on
from linkledger.operators.metrics import METRIC_COLUMNS
from linkledger.operators.ordered import with_position
from linkledger.operators.skew import salted_join
from linkledger.operators.visitors import (
    CAMPAIGN_KEY,
    LINK_KEY,
    PERSON,
    key_by_participant_id,
    with_link,
)
from linkledger.plans.publishing import delete_and_append
from linkledger.queries.defaults import ACTIVE_LIST, REPORT_DAY, RUN_TIME
from linkledger.queries.inputs import (
    load_day_link_metrics,
    load_day_sources,
    stored_reports,
    create_warehouse_with_reports,
)
from linkledger.queries.report import campaign_totals, link_metrics
from linkledger.schemas import REPORT
from linkledger.session import create_local_df
from linkledger.sources.dataset import Dataset

_VIEW_COLUMNS = (*LINK_KEY, "participant_id", "created")
_PARTICIPANT_OUTPUT_COLUMNS = ("telephone", "status", "amount", "time_spent")


def _load_qualifying_views(
    spark: SparkSession, data_dir: str, day: date, condition: Column
) -> DataFrame:
    day_views, participants = load_day_sources(spark, data_dir, day)
    keyed_df = key_by_participant_id(
        participants.where(condition), *_PARTICIPANT_OUTPUT_COLUMNS
    )
    return salted_join(
        with_link(day_views).select(*_VIEW_COLUMNS).dropna(subset="participant_id"),
        keyed_df,
        PERSON,
    )


def _report(
    spark: SparkSession, data_dir: str, day: date, run_time: datetime = RUN_TIME
) -> DataFrame:
    return report.dashboard_report(*load_day_sources(spark, data_dir, day), run_time)


def scan_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all page views with their declared schema."""
    return Dataset(spark, data_dir).views


def scan_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all participants, with no time filter because a view may reference one created years earlier."""
    return Dataset(spark, data_dir).participants


def tenant_allowlist(
    spark: SparkSession, data_dir: str, list_name: str = ACTIVE_LIST
) -> DataFrame:
    """Return the views of the tenants in an allowlist. Raise ``InvalidTenantListError`` if it is malformed."""
    dataset = Dataset(spark, data_dir)
    selection = tenants.validate_selection(
        tenants.select_tenants(dataset.tenant_list(list_name), dataset.tenants)
    )
    return dataset.views.where(
        tenants.build_tenant_filter(selection.where(F.col("chosen_by") == "list"))
    )


def tenant_pattern(
    spark: SparkSession, data_dir: str, pattern: str = tenants.TENANT_PATTERN
) -> DataFrame:
    """Return the views of tenants whose names match ``pattern``, the fallback for an empty allowlist."""
    return Dataset(spark, data_dir).views.where(tenants.matches_pattern(pattern))


def tenant_fanout(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Count each tenant's report rows, campaigns and views from a single multi-tenant run."""
    return (
        _report(spark, data_dir, day)
        .groupBy("tenant")
        .agg(
            F.count("*").alias("report_rows"),
            F.count_if("is_total").alias("campaigns"),
            F.sum(F.when(F.col("is_total"), F.col("views"))).alias("views"),
        )
    )


def metric_fallback(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return each link and metric that falls back to a default, with the columns the tenant is missing."""
    skipped_df = tenants.skipped_metrics(Dataset(spark, data_dir).catalogue)
    affected_df = join_on(link_metrics(spark, data_dir, day), skipped_df, ["tenant"])
    return affected_df.select(
        *LINK_KEY,
        "metric",
        F.array_join(F.sort_array("missing_columns"), ",").alias("missing")
    )


def day_window(spark: SparkSession, data_dir: str, day: date = REPORT_DAY) -> DataFrame:
    """Return the views in one day's report window."""
    return windows.day_window(Dataset(spark, data_dir).views, day)


def trailing_window(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the views in the trailing 24-hour report window."""
    return windows.trailing_window(Dataset(spark, data_dir).views, run_time)


def views_left_join(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Left-join the day's views to their participants."""
    day_views, participants = load_day_sources(spark, data_dir, day)
    keyed_df = key_by_participant_id(participants, *_PARTICIPANT_OUTPUT_COLUMNS)
    return salted_join(
        with_link(day_views).select(*_VIEW_COLUMNS), keyed_df, PERSON, "left"
    )


def views_inner_join(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Inner-join the day's views to their participants."""
    return _load_qualifying_views(spark, data_dir, day, F.lit(True))


def filter_leads(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the day's views from participants with contact details."""
    return _load_qualifying_views(spark, data_dir, day, participant.is_lead())


def filter_paid(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the day's views from participants who paid."""
    return _load_qualifying_views(spark, data_dir, day, participant.is_paid())


def filter_recurring(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the day's views from recurring supporters."""
    return _load_qualifying_views(spark, data_dir, day, participant.is_recurring())


def filter_sms(spark: SparkSession, data_dir: str, day: date = REPORT_DAY) -> DataFrame:
    """Return the day's views from participants with SMS data."""
    return _load_qualifying_views(spark, data_dir, day, participant.has_sms())


def filter_coupon(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the day's views from participants who were sent a gift card."""
    return _load_qualifying_views(spark, data_dir, day, participant.has_coupon())


def filter_abandoned(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the day's views from participants whose payment failed."""
    return _load_qualifying_views(spark, data_dir, day, participant.is_abandoned())


def filter_finished(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the day's views from participants with a game score."""
    return _load_qualifying_views(spark, data_dir, day, participant.is_finished())


def filter_present(
    spark: SparkSession,
    data_dir: str,
    day: date = REPORT_DAY,
    column: str = "time_spent",
) -> DataFrame:
    """Return the day's views from participants whose ``column`` is not null."""
    return _load_qualifying_views(spark, data_dir, day, F.col(column).isNotNull())


def link_bucket(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the day's views with the link bucket that determines their report row."""
    day_views = with_link(day_window(spark, data_dir, day))
    return day_views.select(
        *_VIEW_COLUMNS, links.link_bucket(F.col("link")).alias("bucket")
    )


def json_sms_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the SMS part count from each participant's JSON receipt, defaulting to 0 without a valid receipt."""
    participants = Dataset(spark, data_dir).participants
    return participants.select(
        "tenant", "id", participant.receipt_parts().alias("json_parts")
    )


def views(spark: SparkSession, data_dir: str, day: date = REPORT_DAY) -> DataFrame:
    """Count views per link, including repeat and anonymous views."""
    return link_metrics(spark, data_dir, day).select(*LINK_KEY, "views")


def leads(spark: SparkSession, data_dir: str, day: date = REPORT_DAY) -> DataFrame:
    """Count distinct participants with contact details per link."""
    return link_metrics(spark, data_dir, day).select(*LINK_KEY, "leads")


def paid_leads(spark: SparkSession, data_dir: str, day: date = REPORT_DAY) -> DataFrame:
    """Count distinct payers per link. The count may exceed the link's lead count."""
    return link_metrics(spark, data_dir, day).select(*LINK_KEY, "paid_leads")


def unique_leads(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Count distinct phone numbers among each link's payers."""
    return link_metrics(spark, data_dir, day).select(*LINK_KEY, "unique_leads")


def recurring_leads(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Count distinct phone numbers among each link's recurring supporters."""
    return link_metrics(spark, data_dir, day).select(*LINK_KEY, "recuring_leads")


def sms_parts(spark: SparkSession, data_dir: str, day: date = REPORT_DAY) -> DataFrame:
    """Sum SMS parts per link, counting a participant's parts once per view."""
    return link_metrics(spark, data_dir, day).select(*LINK_KEY, "sms_parts")


def giftcards_sent(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Count each link's views from participants who were sent a gift card."""
    return link_metrics(spark, data_dir, day).select(*LINK_KEY, "giftcards_sent")


def money_received(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Sum paid amounts per link, counting a participant's amount once per view."""
    return link_metrics(spark, data_dir, day).select(*LINK_KEY, "money_received")


def engagement_time(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return each link's mean time on page, weighted by views."""
    return link_metrics(spark, data_dir, day).select(*LINK_KEY, "engagement_seconds")


def abandoned_transactions(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Count each link's views from participants whose payment failed."""
    return link_metrics(spark, data_dir, day).select(
        *LINK_KEY, "abandoned_transactions"
    )


def games_finished(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Count each link's views from participants with a game score."""
    return link_metrics(spark, data_dir, day).select(*LINK_KEY, "games_finished")


def first_seen(spark: SparkSession, data_dir: str, day: date = REPORT_DAY) -> DataFrame:
    """Return each link's earliest sign-up time, using the view time for views without a sign-up."""
    return link_metrics(spark, data_dir, day).select(*LINK_KEY, "first_seen")


def metric_first_seen(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the earliest sign-up time among the qualifying visitors for each link and metric."""
    results = metric_results.compute_metric_results(
        *load_day_sources(spark, data_dir, day)
    )
    return results.select(*LINK_KEY, "metric", "created_date")


def sort_metrics(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return link metrics with a row number per tenant, ordered by campaign and link with nulls first."""
    return with_position(
        link_metrics(spark, data_dir, day), ["tenant"], ["campaign_id", "link"]
    )


def merge_metrics(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Merge all eleven result sets into link rows, reproducing the link metrics."""
    results = metric_results.compute_metric_results(
        *load_day_sources(spark, data_dir, day)
    )
    return metric_results.merge_metric_results(results).drop("report_day", "date_from")


def merge_first_date(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY, lost: str = "views"
) -> DataFrame:
    """Return each merged link row's date and its source metric when the result set for ``lost`` has failed."""
    results = metric_results.compute_metric_results(
        *load_day_sources(spark, data_dir, day)
    ).where(F.col("metric") != lost)
    return metric_results.merge_metric_results(results).select(
        *LINK_KEY, "first_seen", "date_from"
    )


def campaign_link_count(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Count the non-blank links in each campaign."""
    return campaign_totals(spark, data_dir, day).select(*CAMPAIGN_KEY, "link_count")


def campaign_money(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Sum revenue per campaign, excluding blank links and links whose name contains TOTAL."""
    return campaign_totals(spark, data_dir, day).select(*CAMPAIGN_KEY, "money_received")


def campaign_engagement(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return each campaign's engagement time, defined as the sum of its per-link means."""
    return campaign_totals(spark, data_dir, day).select(
        *CAMPAIGN_KEY, "engagement_seconds"
    )


def campaign_first_seen(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the earliest first-seen time among each campaign's links."""
    return campaign_totals(spark, data_dir, day).select(*CAMPAIGN_KEY, "first_seen")


def campaign_ratios(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return each campaign's ratios, computed from its totals rather than averaged over its links."""
    ratio_columns = ("conversion_pct", "answers_pct", "average_payment")
    return campaign_totals(spark, data_dir, day).select(*CAMPAIGN_KEY, *ratio_columns)


def links_with_totals(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return all link rows and campaign totals, before filtering and formatting."""
    combined_df = totals.add_campaign_totals(
        load_day_link_metrics(spark, data_dir, day)
    )
    return combined_df.select(*LINK_KEY, *METRIC_COLUMNS, "first_seen", "is_total")


def supersede_blank_link(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return unformatted link rows and totals, dropping the blank links that a campaign total supersedes."""
    return report.drop_blank_links(links_with_totals(spark, data_dir, day))


def filter_valid_rows(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the link rows and totals that have the campaign and date required for storage."""
    return report.filter_storable_rows(links_with_totals(spark, data_dir, day))


def conversion_rate(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return each report row's leads as a formatted percentage of views."""
    return _report(spark, data_dir, day).select(
        *LINK_KEY, "is_total", "conversion_rate"
    )


def average_payment(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return each report row's formatted revenue per payer."""
    return _report(spark, data_dir, day).select(
        *LINK_KEY, "is_total", "avarage_payment"
    )


def answers_percentage(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return each report row's failed payments as a formatted percentage of views."""
    return _report(spark, data_dir, day).select(
        *LINK_KEY, "is_total", "answers_percentage"
    )


def money_text(spark: SparkSession, data_dir: str, day: date = REPORT_DAY) -> DataFrame:
    """Return each report row's formatted revenue."""
    return _report(spark, data_dir, day).select(*LINK_KEY, "is_total", "money_received")


def games_finished_text(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return each report row's formatted count of finished games."""
    return _report(spark, data_dir, day).select(*LINK_KEY, "is_total", "games_finished")


def link_duration_text(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return each link row's formatted engagement time."""
    return (
        _report(spark, data_dir, day)
        .where(~F.col("is_total"))
        .select(*LINK_KEY, "engagement_time")
    )


def total_duration_text(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return each campaign total's formatted engagement time."""
    return (
        _report(spark, data_dir, day)
        .where("is_total")
        .select(*CAMPAIGN_KEY, "engagement_time")
    )


def total_label(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return each campaign total's display label."""
    return _report(spark, data_dir, day).where("is_total").select(*LINK_KEY)


def report_projection(
    spark: SparkSession,
    data_dir: str,
    day: date = REPORT_DAY,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Project the report to the tenant column and the columns that dashboards read."""
    return _report(spark, data_dir, day, run_time).drop("report_day", "is_total")


def sort_report(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return the report with a row number per tenant, in display order."""
    return report.with_display_position(_report(spark, data_dir, day)).drop(
        "report_day"
    )


def report_append(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Append the day's report to a copy of the stored reports and return the result."""
    warehouse = create_warehouse_with_reports(Dataset(spark, data_dir))
    warehouse.reports.append(_report(spark, data_dir, day))
    return stored_reports(warehouse)


def report_delete_day(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Delete the rows first seen on the run date from a copy of the stored reports and return the result."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_warehouse_with_reports(dataset)
    all_tenants = {part.tenant for part in warehouse.reports.latest().parts}
    delete_and_append(
        warehouse.reports,
        all_tenants,
        run_time.date(),
        create_local_df(spark, [], REPORT),
    )
    return stored_reports(warehouse)
