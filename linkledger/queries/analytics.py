"""Data quality audits and analytics queries for campaigns, supporters and payments."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from linkledger.analytics import (
    audits,
    campaigns,
    estimates,
    journeys,
    payments,
    supporters,
    trends,
)
from linkledger.operators.windows import day_window
from linkledger.queries.defaults import LAST_DAY, REPORT_DAY
from linkledger.sources.dataset import Dataset
from linkledger.sources.warehouse import Warehouse


def source_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source rows that the report silently drops, hides or miscounts, per tenant."""
    data = Dataset(spark, data_dir)
    return audits.source_quality(data.views, data.participants)


def report_overcount_audit(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Compare each campaign's reported totals with the same metrics deduplicated by participant."""
    data = Dataset(spark, data_dir)
    return audits.overcount(day_window(data.views, day), data.participants).drop(
        "report_day"
    )


def giftcard_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phone numbers that received multiple gift cards in one campaign, or received one without paying."""
    data = Dataset(spark, data_dir)
    return audits.giftcard_abuse(data.views, data.participants)


def metrics_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up lifetime metrics by link, campaign, tenant and platform, deduplicating participants at each level."""
    data = Dataset(spark, data_dir)
    return campaigns.metrics_rollup(data.views, data.participants)


def top_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's top three links by revenue."""
    data = Dataset(spark, data_dir)
    return campaigns.top_links(data.views, data.participants)


def campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's conversion funnel, from visit to recurring support."""
    data = Dataset(spark, data_dir)
    return campaigns.funnel(data.views, data.participants)


def link_conversion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the payment conversion rate of each entry link with that of the rest of its campaign."""
    data = Dataset(spark, data_dir)
    return campaigns.conversion_lift(data.views, data.participants)


def campaign_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the supporters shared by each pair of campaigns within a tenant."""
    data = Dataset(spark, data_dir)
    return campaigns.audience_overlap(data.views, data.participants)


def game_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's top ten game results."""
    data = Dataset(spark, data_dir)
    return campaigns.game_leaderboard(data.views, data.participants)


def weekly_campaign_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly metrics per campaign, with the week-over-week change in traffic."""
    data = Dataset(spark, data_dir)
    return trends.weekly_trend(data.views, data.participants)


def campaign_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily new leads and revenue per campaign, with running totals."""
    data = Dataset(spark, data_dir)
    return trends.running_totals(data.views, data.participants)


def rolling_week_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact rolling seven-day counts of distinct visitors, leads and payer phones per campaign and day."""
    data = Dataset(spark, data_dir)
    return trends.rolling_reach(data.views, data.participants)


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts of participants first seen in the same week."""
    data = Dataset(spark, data_dir)
    return trends.weekly_retention(data.views, data.participants)


def hourly_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each tenant's traffic by weekday and hour, to help schedule outbound messages."""
    data = Dataset(spark, data_dir)
    return trends.hourly_profile(data.views, data.participants)


def traffic_anomalies(
    spark: SparkSession, data_dir: str, through: date = LAST_DAY
) -> DataFrame:
    """Detect daily spikes and drops in each campaign's traffic against a trailing two-week baseline."""
    return trends.traffic_anomalies(Dataset(spark, data_dir).views, through)


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each participant's views, returning each session's length and its entry and exit links."""
    data = Dataset(spark, data_dir)
    return supporters.visit_sessions(data.views, data.participants)


def supporter_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one contact record per phone number, with donation history and a value band, for follow-up lists."""
    return supporters.supporter_profiles(Dataset(spark, data_dir).participants)


def contact_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sign-ups by shared phone numbers and emails, to count people and households instead of rows."""
    return supporters.identity_clusters(Dataset(spark, data_dir).participants)


def recurring_lead_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and churned recurring supporters per tenant and week."""
    data = Dataset(spark, data_dir)
    return supporters.recurring_churn(data.participants, data.changes)


def sms_monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute billable SMS parts per tenant and month, counting each participant once."""
    data = Dataset(spark, data_dir)
    return supporters.monthly_sms_usage(data.views, data.participants)


def revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each payment to links exactly once under each of the first-touch, last-touch and linear models."""
    data = Dataset(spark, data_dir)
    return payments.revenue_attribution(data.views, data.participants)


def markov_link_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each link's removal effect: the share of its campaign's payments that would be lost without it."""
    data = Dataset(spark, data_dir)
    return journeys.markov_attribution(data.views, data.participants)


def failed_payment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each failed payment to a successful one from the same phone number within a week.

    Unmatched failures are candidates for a follow-up call.
    """
    return payments.failed_payment_recovery(Dataset(spark, data_dir).participants)


def payment_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payment state transitions and measure the time spent in the preceding state."""
    data = Dataset(spark, data_dir)
    return payments.status_transitions(data.participants, data.changes)


def views_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each link's views by the participant's payment state as of the view time."""
    data = Dataset(spark, data_dir)
    return payments.views_by_point_in_time_state(
        data.views, data.participants, data.changes
    )


def report_restatement(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Find links whose metrics for a closed day were altered by later participant changes."""
    data = Dataset(spark, data_dir)
    closed_at = datetime.combine(day + timedelta(days=1), time.min)
    restated_df = payments.restatement(
        day_window(data.views, day), data.participants, data.changes, closed_at
    )
    return restated_df.drop("report_day")


def approx_link_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the report's four distinct counts over each link's lifetime."""
    data = Dataset(spark, data_dir)
    return estimates.link_reach(data.views, data.participants)


def reach_summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored daily summaries into weekly, monthly and lifetime reach without rescanning views."""
    data = Dataset(spark, data_dir)
    summaries_df = estimates.daily_reach_summaries(data.views, data.participants)
    return estimates.reach_by_period(
        Warehouse.scratch(spark).publish("reach_summaries", summaries_df)
    )


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate engagement time quantiles per campaign, since pages left open for days skew the mean."""
    data = Dataset(spark, data_dir)
    return estimates.engagement_quantiles(data.views, data.participants)


def approx_heavy_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter link names in each tenant's traffic, among a long tail of single-use links."""
    return estimates.heavy_hitter_links(Dataset(spark, data_dir).views)
