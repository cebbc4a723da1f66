"""CLI command implementations. Each command returns an exit code, or None on success."""

import inspect
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from linkledger import schemas
from linkledger.operators.report import dashboard_report
from linkledger.operators.tenants import validate_selection, select_tenants
from linkledger.operators.windows import day_window
from linkledger.plans import (
    databases,
    erasure,
    history,
    loading,
    maintenance,
    publishing,
    training,
)
from linkledger.plans.daily import DailyReportJob, WriteMode
from linkledger.plans.roster import Roster
from linkledger.queries.catalogue import QUERIES
from linkledger.queries.defaults import ACTIVE_LIST
from linkledger.sources.database import Database
from linkledger.sources.dataset import Dataset, read_tenant_list
from linkledger.sources.warehouse import Warehouse
from linkledger.streaming.feeds import read_parquet_stream, union_streams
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

# Maps each streaming job's name to its class, its input feeds and the dataset tables passed to its constructor.
STREAM_JOBS = {
    job.name: (job, feeds, tables)
    for job, feeds, tables in (
        (MessageIngest, ["messages"], []),
        (RefreshOnViews, ["views"], ["participants"]),
        (RefreshOnParticipants, ["changes"], ["page_views", "participants"]),
        (MinuteTraffic, ["views"], ["participants"]),
        (TrailingDayWindows, ["views"], ["participants"]),
        (NewLeads, ["views"], ["participants"]),
        (ViewBursts, ["views"], []),
        (PaymentAttribution, ["changes", "views"], []),
        (PaymentFailureAlerts, ["changes"], []),
        (StalledPayments, ["changes"], []),
    )
}

_FEED_SCHEMAS = {
    "views": schemas.PAGE_VIEWS,
    "messages": schemas.VIEW_MESSAGES,
    "changes": schemas.PARTICIPANT_CHANGES,
}


class UsageError(ValueError):
    """Raised for an invalid combination of command-line options."""


def _load_tenant_list(data: Dataset, path: str | None) -> DataFrame:
    return (
        data.tenant_list(ACTIVE_LIST)
        if path is None
        else read_tenant_list(data.spark, path)
    )


def _read_feed_streams(
    spark: SparkSession, feed_paths: dict[str, str | None]
) -> DataFrame:
    missing_options = [f"--{feed}" for feed, path in feed_paths.items() if path is None]
    if missing_options:
        raise UsageError(f"this job needs {' and '.join(missing_options)}")
    streams = {
        feed: read_parquet_stream(spark, path, _FEED_SCHEMAS[feed])
        for feed, path in feed_paths.items()
    }
    return (
        union_streams(**streams) if len(streams) > 1 else next(iter(streams.values()))
    )


def _show_or_write(df: DataFrame, output: str | None) -> None:
    if output is None:
        df.show()
    else:
        df.write.parquet(output)


def _summarise_outcomes(outcomes: dict[str | None, str]) -> int:
    for tenant, outcome in outcomes.items():
        print(f"{outcome}\t{tenant or ''}")
    return int(
        any(outcome not in ("done", "overtaken") for outcome in outcomes.values())
    )


def daily(
    data: Dataset,
    warehouse: Warehouse,
    run_time: datetime,
    day: date | None = None,
    trailing: bool = False,
    tenant_list: str | None = None,
    mode: WriteMode = WriteMode.REPLACE_DAY,
) -> int:
    """Publish the daily or trailing 24-hour report for the listed tenants, and print each tenant's outcome.

    If no tenant list file is given, the dataset's 'active' list is used.
    """
    if trailing == (day is not None):
        raise UsageError("give either --day or --trailing")
    status_df = DailyReportJob(data, warehouse, day, run_time, mode).run(
        _load_tenant_list(data, tenant_list)
    )
    return _summarise_outcomes(
        dict(status_df.select("tenant", "outcome").orderBy("tenant").collect())
    )


def report(data: Dataset, warehouse: Warehouse, day: date, run_time: datetime) -> None:
    """Publish one day's report for every tenant with views, overwriting all stored rows for that day."""
    report_df = dashboard_report(
        day_window(data.views, day), data.participants, run_time
    )
    publishing.replace_whole_days(warehouse.reports, [day], report_df)


def trailing(data: Dataset, warehouse: Warehouse, run_time: datetime) -> None:
    """Publish the report for the 24 hours before the run to a separate table."""
    publishing.publish_trailing_report(
        warehouse, data.views, data.participants, run_time
    )


def backfill(
    data: Dataset,
    warehouse: Warehouse,
    run_time: datetime,
    first: date | None = None,
    last: date | None = None,
) -> None:
    """Backfill reports for past days, skipping days completed by an earlier backfill."""
    history.backfill(warehouse, data.views, data.participants, run_time, first, last)


def refresh(data: Dataset, warehouse: Warehouse, run_time: datetime) -> None:
    """Recompute the reports for each tenant and day affected by the dataset's view messages."""
    history.refresh_affected_days(
        warehouse, data.messages, data.views, data.participants, run_time
    )


def export(data: Dataset, output: str, day: date, run_time: datetime) -> None:
    """Export one day's report as one CSV file per tenant, sorted in display order."""
    loading.export_report(
        dashboard_report(day_window(data.views, day), data.participants, run_time),
        output,
    )


def database(
    spark: SparkSession,
    run_time: datetime,
    day: date | None = None,
    tenant_list: str | None = None,
    connections: int = 8,
    tenants_at_once: int = 4,
) -> int:
    """Build the report from the database server at LINKLEDGER_JDBC_URL and write it back to that server.

    With a tenant list, each tenant has its own database; otherwise all tenants share the same tables. If no
    day is given, the report covers the 24 hours before the run.
    """
    server = replace(Database.from_environment(spark), connections=connections)
    if tenant_list is None:
        print(
            f"{databases.report_shared_database(server, day, run_time)} rows inserted"
        )
        return 0
    tenants = read_tenant_list(spark, tenant_list)
    return _summarise_outcomes(
        databases.report_tenant_databases(
            server, tenants, day, run_time, tenants_at_once
        )
    )


def serve(
    data: Dataset,
    warehouse: Warehouse,
    messages: str,
    changes: str,
    tenant_list: str | None = None,
    unchecked: bool = False,
    drain: bool = False,
) -> None:
    """Continuously update the listed tenants' reports from the view feed and the change log.

    The tenant list, the tenants and their schemas are reloaded on every refresh.
    """

    def load_roster() -> Roster:
        current_data = Dataset(data.spark, data.folder)
        return Roster.of(
            _load_tenant_list(current_data, tenant_list),
            current_data.tenants,
            None if unchecked else current_data.catalogue,
        )

    validate_selection(
        select_tenants(_load_tenant_list(data, tenant_list), data.tenants)
    )
    service = LiveReportService(warehouse, load_roster, data.views, data.participants)
    service.wait(
        service.start(
            _read_feed_streams(data.spark, {"messages": messages, "changes": changes}),
            drain,
        )
    )


def stream(
    job: str,
    data: Dataset,
    warehouse: Warehouse,
    views: str | None = None,
    messages: str | None = None,
    changes: str | None = None,
    drain: bool = False,
) -> None:
    """Run the named streaming job on its required input feeds."""
    job_cls, feeds, tables = STREAM_JOBS[job]
    feed_paths = {"views": views, "messages": messages, "changes": changes}
    source_df = _read_feed_streams(
        data.spark, {feed: feed_paths[feed] for feed in feeds}
    )
    job_cls(warehouse, *map(data.table, tables)).start(
        source_df, drain
    ).awaitTermination()


def load_dumps(dumps: str, warehouse: Warehouse, crlf: bool = False) -> int:
    """Load the tenants' CSV dumps into the view and participant tables, and print any rejected tenants."""
    return _summarise_outcomes(
        dict.fromkeys(
            loading.load_tenant_dumps(warehouse, dumps, "\r\n" if crlf else "\n"),
            "refused",
        )
    )


def capture_changes(data: Dataset, previous: str, warehouse: Warehouse) -> None:
    """Diff the participants against a previous snapshot and publish the inserts, updates and deletes."""
    loading.capture_changes(
        warehouse, Dataset(data.spark, previous).participants, data.participants
    )


def erase(data: Dataset, output: str) -> None:
    """Rewrite the participants, changes and views without the personal data of deleted participants."""
    erasure.erase_participants(data, output).where("erased > 0").show()


def merge_changes(data: Dataset, warehouse: Warehouse) -> None:
    """Merge the change log into the participant table, which is seeded from the dataset's participants."""
    loading.seed_participants(warehouse, data.participants)
    loading.merge_changes(warehouse, data.changes)


def import_reports(data: Dataset, warehouse: Warehouse) -> None:
    """Overwrite the report table with the dataset's stored reports."""
    publishing.import_reports(warehouse.reports, data.stored_reports)


def compact_reports(warehouse: Warehouse) -> None:
    """Deduplicate the report table, keeping only the latest run per campaign and day."""
    history.compact_reports(warehouse)


def migrate_reports(warehouse: Warehouse) -> None:
    """Copy the report table to a typed table with numeric columns instead of formatted strings."""
    history.migrate_to_typed(warehouse, warehouse.reports.read())


def compact(warehouse: Warehouse, table: str) -> None:
    """Compact the small files left in a table by repeated writes, to speed up reads."""
    maintenance.compact_small_files(warehouse.open(table))


def unused(warehouse: Warehouse, table: str, keep_versions: int = 100) -> None:
    """Print a table's data folders that are over a day old and not referenced by any recent version."""
    for folder in maintenance.find_unreferenced_folders(
        warehouse.open(table), keep_versions
    ):
        print(folder)


def train(data: Dataset, warehouse: Warehouse, cutoff: date) -> None:
    """Train and save the payment and link segmentation models, and publish their scores."""
    training.run_payment_propensity(warehouse, data.views, data.participants, cutoff)
    training.run_payment_amounts(warehouse, data.views, data.participants, cutoff)
    training.run_link_segments(warehouse, data.views, data.participants)


def query(
    name: str, data: Dataset, day: date | None = None, output: str | None = None
) -> None:
    """Run a query on the dataset and print the first rows, or write the full result as Parquet."""
    if day is not None and "day" not in inspect.signature(QUERIES[name]).parameters:
        raise UsageError(f"{name} takes no --day")
    _show_or_write(
        QUERIES[name](data.spark, data.folder, **({} if day is None else {"day": day})),
        output,
    )


def show(warehouse: Warehouse, table: str, output: str | None = None) -> None:
    """Print the first rows of a warehouse table, or write the full table as plain Parquet."""
    _show_or_write(warehouse.read(table), output)
