"""Check that every query with an exact result matches its reference SQL."""

import pytest

from linkledger.analytics.campaigns import audience_overlap
from linkledger.operators.skew import LARGE_GROUP_SETTING
from linkledger.queries import (
    analytics,
    analytics_sql,
    jobs,
    jobs_sql,
    live,
    live_sql,
    report,
    report_sql,
    shared_sql,
    steps,
    steps_sql,
)
from tests.compare import assert_matches_sql, fetch_sql_rows

SQL_BY_QUERY = {
    report.dashboard_report: report_sql.DASHBOARD_REPORT,
    report.link_metrics: report_sql.LINK_METRICS,
    report.campaign_totals: report_sql.CAMPAIGN_TOTALS,
    report.collated_link_metrics: report_sql.COLLATED_LINK_METRICS,
    report.blank_link_bucket: report_sql.BLANK_LINK_BUCKET,
    report.metric_results: report_sql.METRIC_RESULTS,
    report.merge_metric_results: report_sql.MERGED_WITHOUT_VIEWS,
    report.report_metric_fallback: report_sql.LINK_METRICS_WITH_FALLBACK,
    report.tenant_selection: report_sql.TENANT_SELECTION,
    report.enriched_views: report_sql.ENRICHED_VIEWS,
    report.participant_sms_parts: report_sql.PARTICIPANT_SMS_PARTS,
    jobs.daily_report_job: jobs_sql.REPORTS_AFTER_DAILY_JOB,
    jobs.scheduled_trailing_job: jobs_sql.REPORTS_AFTER_TWO_TRAILING_RUNS,
    jobs.participant_erasure: jobs_sql.ERASURE_SUMMARY,
    jobs.report_tenant_isolation: jobs_sql.TENANT_OUTCOMES,
    jobs.discovered_tenants_report: jobs_sql.DISCOVERED_TENANTS_REPORT,
    jobs.trailing_report_job: jobs_sql.TRAILING_REPORT,
    jobs.report_replace_day: jobs_sql.REPORTS_AFTER_REPLACING_DAY,
    jobs.report_overlapping_runs: jobs_sql.REPORTS_AFTER_OVERLAPPING_RUNS,
    jobs.report_backfill: jobs_sql.ALL_DAILY_REPORTS,
    jobs.report_incremental_refresh: jobs_sql.REPORTS_AFTER_REFRESH,
    jobs.report_sorted_export: jobs_sql.REPORT_IN_READING_ORDER,
    jobs.stored_report_compaction: jobs_sql.COMPACTED_REPORTS,
    jobs.stored_report_typed: jobs_sql.TYPED_REPORTS,
    jobs.stored_report_reconcile: jobs_sql.RECONCILED_REPORTS,
    jobs.participant_upsert: jobs_sql.MERGED_PARTICIPANTS,
    jobs.participant_history: jobs_sql.PARTICIPANT_HISTORY,
    live.view_message_ingest: live_sql.MESSAGE_VERDICTS,
    live.refresh_on_views: live_sql.REPORTS_OF_ALL_VIEWS,
    live.refresh_on_participants: live_sql.REPORTS_AFTER_ALL_CHANGES,
    live.live_report_service: live_sql.REPORTS_AFTER_BOTH_FEEDS,
    live.stream_minute_traffic: live_sql.MINUTE_TRAFFIC,
    live.stream_trailing_day: live_sql.TRAILING_DAY,
    live.stream_new_leads: live_sql.NEW_LEADS,
    live.stream_view_bursts: live_sql.VIEW_BURSTS,
    live.stream_payment_attribution: live_sql.PAYMENT_ATTRIBUTION,
    live.stream_payment_failure_alerts: live_sql.PAYMENT_FAILURES,
    live.stream_stalled_payments: live_sql.STALLED_PAYMENTS,
    analytics.source_quality_audit: analytics_sql.SOURCE_QUALITY,
    analytics.report_overcount_audit: analytics_sql.OVERCOUNT,
    analytics.giftcard_audit: analytics_sql.GIFTCARD_ABUSE,
    analytics.metrics_rollup: analytics_sql.METRICS_ROLLUP,
    analytics.top_links: analytics_sql.TOP_LINKS,
    analytics.campaign_funnel: analytics_sql.FUNNEL,
    analytics.link_conversion_lift: analytics_sql.CONVERSION_LIFT,
    analytics.campaign_audience_overlap: analytics_sql.AUDIENCE_OVERLAP,
    analytics.game_leaderboard: analytics_sql.GAME_LEADERBOARD,
    analytics.weekly_campaign_trend: analytics_sql.WEEKLY_TREND,
    analytics.campaign_running_totals: analytics_sql.RUNNING_TOTALS,
    analytics.rolling_week_reach: analytics_sql.ROLLING_REACH,
    analytics.weekly_retention: analytics_sql.WEEKLY_RETENTION,
    analytics.hourly_traffic_profile: analytics_sql.HOURLY_PROFILE,
    analytics.traffic_anomalies: analytics_sql.TRAFFIC_ANOMALIES,
    analytics.visit_sessions: analytics_sql.VISIT_SESSIONS,
    analytics.supporter_profiles: analytics_sql.SUPPORTER_PROFILES,
    analytics.recurring_lead_churn: analytics_sql.RECURRING_CHURN,
    analytics.sms_monthly_usage: analytics_sql.MONTHLY_SMS_USAGE,
    analytics.revenue_attribution: analytics_sql.REVENUE_ATTRIBUTION,
    analytics.failed_payment_recovery: analytics_sql.FAILED_PAYMENT_RECOVERY,
    analytics.payment_status_transitions: analytics_sql.STATUS_TRANSITIONS,
    analytics.views_state_as_of: analytics_sql.VIEWS_BY_STATE_AT_THE_TIME,
    analytics.report_restatement: analytics_sql.RESTATEMENT,
    steps.scan_views: steps_sql.ALL_VIEWS,
    steps.scan_participants: steps_sql.ALL_PARTICIPANTS,
    steps.tenant_allowlist: steps_sql.VIEWS_OF_LISTED_TENANTS,
    steps.tenant_pattern: steps_sql.VIEWS_OF_MATCHING_TENANTS,
    steps.tenant_fanout: steps_sql.REPORT_SIZE_PER_TENANT,
    steps.metric_fallback: steps_sql.DEFAULTED_METRICS,
    steps.day_window: shared_sql.DAY_VIEWS,
    steps.trailing_window: jobs_sql.TRAILING_VIEWS,
    steps.views_left_join: steps_sql.JOINED_VIEWS,
    steps.views_inner_join: steps_sql.MATCHED_VIEWS,
    steps.filter_leads: steps_sql.LEAD_VIEWS,
    steps.filter_paid: steps_sql.PAID_VIEWS,
    steps.filter_recurring: steps_sql.RECURRING_VIEWS,
    steps.filter_sms: steps_sql.SMS_VIEWS,
    steps.filter_coupon: steps_sql.COUPON_VIEWS,
    steps.filter_abandoned: steps_sql.ABANDONED_VIEWS,
    steps.filter_finished: steps_sql.FINISHED_VIEWS,
    steps.filter_present: steps_sql.TIMED_VIEWS,
    steps.link_bucket: steps_sql.VIEW_BUCKETS,
    steps.json_sms_parts: steps_sql.RECEIPT_PARTS,
    steps.views: steps_sql.LINK_VIEWS,
    steps.leads: steps_sql.LINK_LEADS,
    steps.paid_leads: steps_sql.LINK_PAID_LEADS,
    steps.unique_leads: steps_sql.LINK_UNIQUE_LEADS,
    steps.recurring_leads: steps_sql.LINK_RECURRING_LEADS,
    steps.sms_parts: steps_sql.LINK_SMS_PARTS,
    steps.giftcards_sent: steps_sql.LINK_GIFTCARDS,
    steps.money_received: steps_sql.LINK_MONEY,
    steps.engagement_time: steps_sql.LINK_ENGAGEMENT,
    steps.abandoned_transactions: steps_sql.LINK_ABANDONED,
    steps.games_finished: steps_sql.LINK_GAMES,
    steps.first_seen: steps_sql.LINK_FIRST_SEEN,
    steps.metric_first_seen: steps_sql.METRIC_FIRST_SEEN,
    steps.sort_metrics: steps_sql.SORTED_LINK_METRICS,
    steps.merge_metrics: report_sql.LINK_METRICS,
    steps.merge_first_date: steps_sql.MERGED_DATES,
    steps.campaign_link_count: steps_sql.CAMPAIGN_LINK_COUNT,
    steps.campaign_money: steps_sql.CAMPAIGN_MONEY,
    steps.campaign_engagement: steps_sql.CAMPAIGN_ENGAGEMENT,
    steps.campaign_first_seen: steps_sql.CAMPAIGN_FIRST_SEEN,
    steps.campaign_ratios: steps_sql.CAMPAIGN_RATIOS,
    steps.links_with_totals: steps_sql.TYPED_ROWS,
    steps.supersede_blank_link: steps_sql.ROWS_WITHOUT_BLANK_LINKS,
    steps.filter_valid_rows: steps_sql.STORABLE_ROWS,
    steps.conversion_rate: steps_sql.FORMATTED_CONVERSION_RATE,
    steps.average_payment: steps_sql.FORMATTED_AVERAGE_PAYMENT,
    steps.answers_percentage: steps_sql.FORMATTED_ANSWERS_PERCENTAGE,
    steps.money_text: steps_sql.FORMATTED_MONEY,
    steps.games_finished_text: steps_sql.FORMATTED_GAMES,
    steps.link_duration_text: steps_sql.FORMATTED_LINK_DURATION,
    steps.total_duration_text: steps_sql.FORMATTED_TOTAL_DURATION,
    steps.total_label: steps_sql.TOTAL_LABELS,
    steps.report_projection: steps_sql.DASHBOARD_COLUMNS,
    steps.sort_report: jobs_sql.REPORT_IN_READING_ORDER,
    steps.report_append: steps_sql.REPORTS_AFTER_APPEND,
    steps.report_delete_day: steps_sql.REPORTS_AFTER_DELETE,
}

SKEW_AWARE_QUERIES = [
    report.metric_results,
    report.enriched_views,
    jobs.participant_history,
    jobs.report_sorted_export,
    jobs.participant_erasure,
    steps.views_left_join,
    steps.filter_leads,
    analytics.supporter_profiles,
    analytics.recurring_lead_churn,
    analytics.failed_payment_recovery,
    analytics.payment_status_transitions,
    analytics.views_state_as_of,
    live.stream_stalled_payments,
]

# Step queries are stages of the report and streaming queries have their own tests, so edge-case data is enough for both.
SAMPLE_DATA_QUERIES = [
    query
    for query in SQL_BY_QUERY
    if query.__module__ not in (steps.__name__, live.__name__)
]


def name_of(query) -> str:
    return query.__name__


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=name_of)
def test_matches_sql_on_edge_cases(spark, awkward, query):
    assert_matches_sql(
        query(spark, awkward.folder), SQL_BY_QUERY[query], awkward.folder
    )


@pytest.mark.slow
@pytest.mark.parametrize("query", SAMPLE_DATA_QUERIES, ids=name_of)
def test_matches_sql_on_sample_data(spark, samples, query):
    data_dir = str(samples / "sf0.01")
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


@pytest.mark.slow
@pytest.mark.parametrize("query", SKEW_AWARE_QUERIES, ids=name_of)
def test_matches_sql_with_skew_handling(spark, awkward, configure, query):
    configure(
        {
            LARGE_GROUP_SETTING: "4",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert_matches_sql(
        query(spark, awkward.folder), SQL_BY_QUERY[query], awkward.folder
    )


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=name_of)
def test_reference_sql_returns_rows_on_edge_cases(awkward, query):
    assert fetch_sql_rows(awkward.folder, SQL_BY_QUERY[query])


def test_audience_overlap_matches_sql_with_one_campaign_per_block(awkward):
    overlap_df = audience_overlap(
        awkward.views, awkward.participants, block_campaigns=1
    )
    assert_matches_sql(overlap_df, analytics_sql.AUDIENCE_OVERLAP, awkward.folder)
