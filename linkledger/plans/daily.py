"""Scheduled job that builds the report for one day, or the last 24 hours, for a list of tenants.

All tenants are computed in a single query plan. A tenant that can't be processed is skipped with a reason, and
its stored rows are left unchanged.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from enum import StrEnum
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.functions.names import tenant_in
from linkledger.functions.times import timestamp_literal
from linkledger.operators.metrics import compute_link_metrics
from linkledger.operators.windows import report_window
from linkledger.plans.publishing import delete_and_append, replace_day
from linkledger.plans.roster import Roster, compute_in_isolation
from linkledger.schemas import LONG, REPORT, STRING, build_schema
from linkledger.session import create_local_df
from linkledger.sources.dataset import Dataset
from linkledger.sources.versioned import TableVersion
from linkledger.sources.warehouse import Warehouse

_STATUS_SCHEMA = build_schema(
    tenant=STRING,
    outcome=STRING,
    rows_removed=LONG,
    rows_written=LONG,
    rows_stored=LONG,
)


class WriteMode(StrEnum):
    """How a run handles existing rows in the report table."""

    REPLACE_DAY = "replace-day"
    DELETE_AND_APPEND = "delete-and-append"


def _count_rows_per_tenant(version: TableVersion) -> Counter:
    row_counts = Counter()
    for part in version.parts:
        row_counts[part.tenant] += part.rows
    return row_counts


@dataclass(frozen=True)
class DailyReportJob:
    """Builds a report from ``data`` and publishes it to the warehouse's report table.

    The report covers ``day``. If that is None, it covers the 24 hours before ``run_time`` and is stored under the
    run date. With ``metric_fallback``, a metric uses its default for tenants missing one of its source columns.
    """

    data: Dataset
    warehouse: Warehouse
    day: date | None
    run_time: datetime
    mode: WriteMode = WriteMode.REPLACE_DAY
    metric_fallback: bool = True

    @property
    def report_day(self) -> date:
        """The day under which the report is stored."""
        return self.day or self.run_time.date()

    def run(self, tenant_list: DataFrame) -> DataFrame:
        """Validate the tenants selected by ``tenant_list`` and process them with :meth:`serve`."""
        roster = Roster.of(tenant_list, self.data.tenants, self.data.catalogue)
        return self.serve(
            roster if self.metric_fallback else replace(roster, catalogue=None)
        )

    def serve(self, roster: Roster) -> DataFrame:
        """Publish the report for the ready tenants and return the status rows logged to ``runs``.

        A tenant's ``outcome`` is 'done'; a pre-check failure ('unknown', 'offline', 'unreadable', 'unwritable');
        'failed' if its data caused the computation to fail; or 'overtaken' if a run with a later run time already
        published that day. A malformed list yields one row with a null tenant and the outcome 'invalid_list'.
        """
        report_dfs, failed = compute_in_isolation(
            roster.ready, lambda tenants: self._report(roster, tenants)
        )
        report = reduce(
            DataFrame.unionByName,
            report_dfs,
            create_local_df(self.data.spark, [], REPORT),
        )
        version, superseded = self._publish(
            sorted(set(roster.ready) - set(failed)), report
        )
        status = self._status(
            roster.outcomes(failed) | dict.fromkeys(superseded, "overtaken"),
            report,
            version,
        )

        audit_cols = {
            "report_day": F.lit(self.report_day),
            "run_time": timestamp_literal(self.run_time),
        }
        self.warehouse.record("runs", status.withColumns(audit_cols))
        if roster.catalogue is not None:
            self.warehouse.record(
                "skipped_metrics", roster.skipped_metrics().withColumns(audit_cols)
            )
        return status

    def _report(self, roster: Roster, tenants: Sequence[str]) -> DataFrame:
        tenant_filter = tenant_in(tenants)
        views = report_window(
            self.data.views.where(tenant_filter), self.day, self.run_time
        )
        return roster.report(
            compute_link_metrics(views, self.data.participants.where(tenant_filter)),
            self.run_time,
        )

    def _publish(
        self, tenants: Sequence[str], report: DataFrame
    ) -> tuple[TableVersion, list[str]]:
        if self.mode is WriteMode.DELETE_AND_APPEND:
            return (
                delete_and_append(
                    self.warehouse.reports, tenants, self.run_time.date(), report
                ),
                [],
            )
        return replace_day(
            self.warehouse.reports, tenants, self.report_day, report, self.run_time
        )

    def _status(
        self, outcomes: dict, report: DataFrame, version: TableVersion
    ) -> DataFrame:
        """Build per-tenant status rows. Stored row counts come from the pre- and post-write manifests, not a scan."""
        before, after = map(
            _count_rows_per_tenant,
            (self.warehouse.reports.version(version.number - 1), version),
        )
        computed = dict(report.groupBy("tenant").count().collect())
        written = Counter(
            {
                tenant: count
                for tenant, count in computed.items()
                if outcomes[tenant] == "done"
            }
        )
        status_rows = [
            (
                tenant,
                outcome,
                before[tenant] + written[tenant] - after[tenant],
                written[tenant],
                after[tenant],
            )
            for tenant, outcome in outcomes.items()
        ]
        return create_local_df(self.data.spark, status_rows, _STATUS_SCHEMA)
