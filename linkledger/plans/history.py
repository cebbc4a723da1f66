"""Jobs that backfill and correct historical reports."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.functions.times import timestamp_literal
from linkledger.operators.changes import PARTICIPANT_KEY
from linkledger.operators.lookups import bloom_prefilter
from linkledger.operators.metrics import (
    LINK_DAY,
    aggregate_link_visitors,
    extract_metric_facts,
    compute_metrics_from_visitors,
)
from linkledger.operators.report import render, build_report_rows
from linkledger.operators.stored import typed_reports, deduplicate_reports
from linkledger.operators.visitors import get_referenced_participant_keys
from linkledger.operators.windows import (
    daily_windows,
    collect_distinct_days,
    build_report_day_filter,
    get_tenant_days,
)
from linkledger.plans.loading import store_messages
from linkledger.plans.publishing import replace_whole_days, restate_days
from linkledger.schemas import DATE, TIMESTAMP_NTZ, build_schema
from linkledger.session import checkpoint, materialize, create_local_df
from linkledger.sources.versioned import TableLayout
from linkledger.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_FINISHED_DAYS_SCHEMA = build_schema(report_day=DATE, run_time=TIMESTAMP_NTZ)


def backfill(
    warehouse: Warehouse,
    views: DataFrame,
    participants: DataFrame,
    run_time: datetime,
    first: date | None = None,
    last: date | None = None,
    days_per_step: int = 31,
) -> list[date]:
    """Build and store the report for every day with views from ``first`` through ``last``; return the days built.

    Both sources are scanned once and materialized as visitor counts and participant facts. Each step builds several
    days in one pass, overwrites them in the report table and then records them in ``backfilled_days``. Later runs
    skip the recorded days. A day that has not ended at ``run_time`` is built but not recorded.
    """
    progress = warehouse.table("backfilled_days", TableLayout(_FINISHED_DAYS_SCHEMA))
    pending_views = daily_windows(views, first, last).where(
        ~build_report_day_filter(collect_distinct_days(progress.read()))
    )
    # Sort by day so that each step can skip the other steps' rows.
    visitors = materialize(
        aggregate_link_visitors(pending_views).sortWithinPartitions("report_day")
    )
    facts = materialize(
        extract_metric_facts(
            bloom_prefilter(
                participants, get_referenced_participant_keys(visitors), PARTICIPANT_KEY
            )
        )
    )
    pending_days = collect_distinct_days(visitors)
    for offset in range(0, len(pending_days), days_per_step):
        days = pending_days[offset : offset + days_per_step]
        link_metrics = compute_metrics_from_visitors(
            daily_windows(visitors, days[0], days[-1]), facts
        )
        replace_whole_days(
            warehouse.reports, days, render(build_report_rows(link_metrics), run_time)
        )
        completed_days = [(day, run_time) for day in days if day < run_time.date()]
        progress.append(
            create_local_df(warehouse.spark, completed_days, _FINISHED_DAYS_SCHEMA)
        )
        logger.info("Backfilled %s to %s", days[0], days[-1])
    return pending_days


def refresh_affected_days(
    warehouse: Warehouse,
    messages: DataFrame,
    views: DataFrame,
    participants: DataFrame,
    run_time: datetime,
) -> None:
    """Restate the tenant days affected by the views in ``messages``, however late they arrive.

    These views are deduplicated by message, stored in ``feed_views`` and combined with ``views`` in every later
    refresh. Invalid messages are quarantined, and the restated days are logged to ``restated_days``.
    """
    new_views = store_messages(warehouse, warehouse.feed_views, messages)
    all_views = daily_windows(views).unionByName(
        daily_windows(warehouse.feed_views.read()), allowMissingColumns=True
    )
    restate_days(
        warehouse.reports, get_tenant_days(new_views), all_views, participants, run_time
    )
    warehouse.record(
        "restated_days",
        get_tenant_days(new_views).withColumn("run_time", timestamp_literal(run_time)),
    )


def compact_reports(warehouse: Warehouse) -> None:
    """Deduplicate the report table, keeping only the latest run for each campaign day.

    Readers see the old version until the new one is committed. If a report is published concurrently, this
    raises rather than overwrite it.
    """
    version = warehouse.reports.latest()
    warehouse.reports.overwrite(
        deduplicate_reports(warehouse.reports.read(version.parts)), based_on=version
    )


def migrate_to_typed(warehouse: Warehouse, stored_reports: DataFrame) -> DataFrame:
    """Parse the string values of ``stored_reports`` into numbers, publish to ``typed_reports`` and return the result.

    Rows with an unparseable value are also written to ``unreadable_reports`` with their original strings.
    """
    typed = checkpoint(typed_reports(stored_reports))
    malformed = typed.where(F.col("bad_fields") > 0).select(
        *LINK_DAY, "created", "bad_fields", "original.*"
    )
    warehouse.publish("unreadable_reports", malformed)
    return warehouse.publish("typed_reports", typed.drop("original"))
