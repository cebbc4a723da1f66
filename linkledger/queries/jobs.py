"""Sandboxed runs of the batch jobs. Jobs that modify stored reports operate on a copy."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from linkledger.functions.names import tenant_in
from linkledger.operators import changes, stored
from linkledger.operators.report import dashboard_report
from linkledger.operators.tenants import select_tenants, collect_tenant_names
from linkledger.operators.windows import day_window
from linkledger.plans import erasure, history, loading, publishing
from linkledger.plans.daily import DailyReportJob, WriteMode
from linkledger.plans.roster import Roster
from linkledger.queries.defaults import (
    ACTIVE_LIST,
    DISCOVERY_LIST,
    EARLIER_RUN_TIME,
    REPORT_DAY,
    RUN_TIME,
)
from linkledger.queries.inputs import stored_reports, create_warehouse_with_reports
from linkledger.session import run_concurrently, new_scratch_path
from linkledger.sources.dataset import Dataset
from linkledger.sources.warehouse import Warehouse


def _build_tenant_report(
    data: Dataset, tenants: list[str], day: date, run_time: datetime
) -> DataFrame:
    predicate = tenant_in(tenants)
    return dashboard_report(
        day_window(data.views.where(predicate), day),
        data.participants.where(predicate),
        run_time,
    )


def daily_report_job(
    spark: SparkSession,
    data_dir: str,
    day: date = REPORT_DAY,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the scheduled job and return the report table.

    The job deletes the active tenants' rows dated on the day of the run, then appends a new report.
    """
    data = Dataset(spark, data_dir)
    warehouse = create_warehouse_with_reports(data)
    DailyReportJob(data, warehouse, day, run_time, WriteMode.DELETE_AND_APPEND).run(
        data.tenant_list(ACTIVE_LIST)
    )
    return stored_reports(warehouse)


def scheduled_trailing_job(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = (EARLIER_RUN_TIME, RUN_TIME),
) -> DataFrame:
    """Run the scheduled job over a trailing 24-hour window at each of ``run_times`` and return the report table."""
    data = Dataset(spark, data_dir)
    warehouse = create_warehouse_with_reports(data)
    for run_time in run_times:
        DailyReportJob(
            data, warehouse, None, run_time, WriteMode.DELETE_AND_APPEND
        ).run(data.tenant_list(ACTIVE_LIST))
    return stored_reports(warehouse)


def report_tenant_isolation(
    spark: SparkSession,
    data_dir: str,
    day: date = REPORT_DAY,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Overwrite one report day and return each active tenant's outcome. Failures are isolated per tenant."""
    data = Dataset(spark, data_dir)
    job = DailyReportJob(
        data, create_warehouse_with_reports(data), day, run_time, metric_fallback=False
    )
    return job.run(data.tenant_list(ACTIVE_LIST)).dropna(subset="tenant")


def discovered_tenants_report(
    spark: SparkSession,
    data_dir: str,
    day: date = REPORT_DAY,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Discover online tenants by name pattern (empty tenant list) and append their reports to an empty table."""
    data = Dataset(spark, data_dir)
    online_tenants = collect_tenant_names(
        select_tenants(data.tenant_list(DISCOVERY_LIST), data.tenants).where("online")
    )
    table = Warehouse.scratch(spark).reports
    table.append(_build_tenant_report(data, online_tenants, day, run_time))
    return table.read().drop("report_day")


def trailing_report_job(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Publish the report for a trailing 24-hour window instead of a fixed day."""
    data = Dataset(spark, data_dir)
    return publishing.publish_trailing_report(
        Warehouse.scratch(spark), data.views, data.participants, run_time
    )


def report_replace_day(
    spark: SparkSession,
    data_dir: str,
    day: date = REPORT_DAY,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Idempotently overwrite one report day for all online tenants and return the report table."""
    data = Dataset(spark, data_dir)
    warehouse = create_warehouse_with_reports(data)
    online_tenants = collect_tenant_names(data.tenants.where("online"))
    report_df = _build_tenant_report(data, online_tenants, day, run_time)
    publishing.replace_day(warehouse.reports, online_tenants, day, report_df, run_time)
    return stored_reports(warehouse)


def report_overlapping_runs(
    spark: SparkSession,
    data_dir: str,
    day: date = REPORT_DAY,
    run_time: datetime = RUN_TIME,
    runs: int = 3,
) -> DataFrame:
    """Overwrite the same day from ``runs`` concurrent jobs, timestamped a minute apart, and return the report table.

    Each job processes every tenant with views or stored rows on that day. In every table version, a tenant-day
    contains rows from a single run. The run with the latest run time wins, regardless of completion order.
    """
    data = Dataset(spark, data_dir)
    warehouse = create_warehouse_with_reports(data)
    tenants_with_views = collect_tenant_names(
        day_window(data.views, day).select("tenant").distinct()
    )
    tenants_with_reports = [
        part.tenant for part in warehouse.reports.latest().parts_on([day])
    ]
    roster = Roster(dict.fromkeys([*tenants_with_views, *tenants_with_reports]))
    jobs = [
        DailyReportJob(data, warehouse, day, run_time - timedelta(minutes=offset))
        for offset in reversed(range(runs))
    ]
    run_concurrently(spark, lambda job: job.serve(roster), jobs, at_once=runs)
    return stored_reports(warehouse)


def report_backfill(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Backfill daily reports for the full history in resumable steps and return the report table."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    history.backfill(warehouse, data.views, data.participants, run_time)
    return warehouse.reports.read()


def report_incremental_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Recompute the tenant-days affected by the view feed and return the report table."""
    data = Dataset(spark, data_dir)
    warehouse = create_warehouse_with_reports(data)
    history.refresh_affected_days(
        warehouse, data.messages, data.views, data.participants, run_time
    )
    return stored_reports(warehouse)


def report_sorted_export(
    spark: SparkSession,
    data_dir: str,
    day: date = REPORT_DAY,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Export the report to one CSV file per tenant, sorted in display order, and read it back."""
    data = Dataset(spark, data_dir)
    report_df = dashboard_report(
        day_window(data.views, day), data.participants, run_time
    )
    return loading.export_report(report_df, new_scratch_path(spark, "export"))


def stored_report_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the duplicates appended by repeated runs and return the report table."""
    warehouse = create_warehouse_with_reports(Dataset(spark, data_dir))
    history.compact_reports(warehouse)
    return stored_reports(warehouse)


def stored_report_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored reports' display strings into numeric columns so they can be aggregated and charted."""
    return history.migrate_to_typed(
        Warehouse.scratch(spark), Dataset(spark, data_dir).stored_reports
    )


def stored_report_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored link rows against a fresh computation, flagging stale, missing and orphaned rows."""
    data = Dataset(spark, data_dir)
    return stored.reconcile(data.stored_reports, data.views, data.participants)


def participant_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log into the participant table and return the result."""
    data = Dataset(spark, data_dir)
    merged_df = changes.apply_changes(data.participants, data.changes)
    return Warehouse.scratch(spark).publish("merged_participants", merged_df)


def participant_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each participant's payment and subscription state, with validity intervals."""
    data = Dataset(spark, data_dir)
    history_df = changes.build_participant_history(data.participants, data.changes)
    return Warehouse.scratch(spark).publish("participant_history", history_df)


def participant_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase deleted participants' personal data from copies of the tables and return row counts per tenant."""
    return erasure.erase_participants(
        Dataset(spark, data_dir), new_scratch_path(spark, "erased")
    )
