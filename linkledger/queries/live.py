"""Sandboxed runs of the streaming jobs. Each replays full tables in micro-batches and returns the final result."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from linkledger.plans.roster import Roster
from linkledger.queries.defaults import ACTIVE_LIST, END_OF_HISTORY
from linkledger.sources.dataset import Dataset
from linkledger.sources.warehouse import Warehouse
from linkledger.streaming.feeds import replay_table, union_streams
from linkledger.streaming.ingest import MessageIngest
from linkledger.streaming.payments import (
    PaymentAttribution,
    PaymentFailureAlerts,
    StalledPayments,
)
from linkledger.streaming.reports import (
    LiveReportService,
    RefreshOnParticipants,
    RefreshOnViews,
)
from linkledger.streaming.traffic import (
    MinuteTraffic,
    NewLeads,
    TrailingDayWindows,
    ViewBursts,
)


def view_message_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw view feed and return each message with its validation result and parsed view."""
    data = Dataset(spark, data_dir)
    return MessageIngest(Warehouse.scratch(spark)).drain(
        replay_table(data, "view_messages")
    )


def refresh_on_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily reports as views arrive."""
    data = Dataset(spark, data_dir)
    job = RefreshOnViews(Warehouse.scratch(spark), data.participants)
    return job.drain(replay_table(data, "page_views")).drop("created")


def refresh_on_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily reports whenever a participant changes."""
    data = Dataset(spark, data_dir)
    job = RefreshOnParticipants(Warehouse.scratch(spark), data.views, data.participants)
    return job.drain(replay_table(data, "participant_changes")).drop("created")


def live_report_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the active tenants' daily reports from both the view feed and the change log."""
    data = Dataset(spark, data_dir)
    load_roster = partial(Roster.of, data.tenant_list(ACTIVE_LIST), data.tenants)
    service = LiveReportService(
        Warehouse.scratch(spark), load_roster, data.views, data.participants
    )
    stream = union_streams(
        messages=replay_table(data, "view_messages"),
        changes=replay_table(data, "participant_changes"),
    )
    return service.drain(stream).drop("created")


def stream_minute_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute traffic counts for each campaign."""
    data = Dataset(spark, data_dir)
    return MinuteTraffic(Warehouse.scratch(spark), data.participants).drain(
        replay_table(data, "page_views")
    )


def stream_trailing_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each tenant's views, distinct leads and revenue over 24-hour sliding windows ending on each hour."""
    data = Dataset(spark, data_dir)
    return TrailingDayWindows(Warehouse.scratch(spark), data.participants).drain(
        replay_table(data, "page_views")
    )


def stream_new_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's deduplicated leads, with their first-touch link and timestamp."""
    data = Dataset(spark, data_dir)
    return NewLeads(Warehouse.scratch(spark), data.participants).drain(
        replay_table(data, "page_views")
    )


def stream_view_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of page reloads by a single participant, which inflate all per-view metrics."""
    data = Dataset(spark, data_dir)
    return ViewBursts(Warehouse.scratch(spark)).drain(replay_table(data, "page_views"))


def stream_payment_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each payment in the change log to the preceding view."""
    data = Dataset(spark, data_dir)
    stream = union_streams(
        changes=replay_table(data, "participant_changes"),
        views=replay_table(data, "page_views"),
    )
    return PaymentAttribution(Warehouse.scratch(spark)).drain(stream)


def stream_payment_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the payment failure rate per tenant and hour, flagging suspected provider outages."""
    data = Dataset(spark, data_dir)
    return PaymentFailureAlerts(Warehouse.scratch(spark)).drain(
        replay_table(data, "participant_changes")
    )


def stream_stalled_payments(
    spark: SparkSession, data_dir: str, as_of: datetime = END_OF_HISTORY
) -> DataFrame:
    """Find payments that stayed pending for more than an hour, including those that never resolved."""
    data = Dataset(spark, data_dir)
    return StalledPayments(Warehouse.scratch(spark), as_of).drain(
        replay_table(data, "participant_changes")
    )
