"""Incrementally refresh the daily reports as views arrive and participants change.

Distinct counts are not additive, and a participant change can decrease a metric, so a streaming aggregation
cannot maintain the report. Instead, each micro-batch finds the affected visitors, rejoins only those to their
participants, and recomputes their *campaign days* from the stored visitors. Each tenant-day partition is
published atomically.
"""

import threading
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from linkledger.functions.times import timestamp_literal, utc_now
from linkledger.operators.changes import PARTICIPANT_KEY
from linkledger.operators.lookups import prefilter_by_id
from linkledger.operators.metrics import CAMPAIGN_DAY, extract_metric_facts
from linkledger.operators.report import render, build_report_rows
from linkledger.operators.visitors import PERSON, key_by_participant_id
from linkledger.operators.windows import daily_windows
from linkledger.plans.loading import (
    look_up_facts,
    merge_changes,
    seed,
    seed_participants,
    seed_views,
    store_messages,
)
from linkledger.plans.restating import VISITOR_DAY, ReportRestater, Touched
from linkledger.plans.roster import Roster, compute_in_isolation
from linkledger.schemas import DATE, LONG, STRING, build_schema
from linkledger.session import checkpoint, create_local_df
from linkledger.sources.versioned import TableLayout, WriterOffset
from linkledger.sources.warehouse import Warehouse, as_stored_views
from linkledger.streaming.feeds import select_stream_rows
from linkledger.streaming.job import REFRESH_SECONDS, StreamingJob

_VISITOR_DAYS_SCHEMA = build_schema(
    tenant=STRING, report_day=DATE, campaign_id=LONG, participant_id=LONG
)
_OUTCOMES_SCHEMA = build_schema(tenant=STRING, outcome=STRING)


def _get_campaign_days(views: DataFrame, *extra_columns: str) -> DataFrame:
    return (
        daily_windows(views).select(*CAMPAIGN_DAY, *extra_columns).dropna().distinct()
    )


def _get_visitor_days(views: DataFrame) -> DataFrame:
    return daily_windows(views).select(*VISITOR_DAY).dropna(subset=CAMPAIGN_DAY)


class _ParticipantIndex:
    """Index of the campaign days on which each participant has views, sorted by participant."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.table = warehouse.table(
            "participant_days", TableLayout(_VISITOR_DAYS_SCHEMA, order=PERSON)
        )

    def seed(self, views: DataFrame) -> None:
        seed(self.table, _get_campaign_days(views, "participant_id"))

    def add(self, views: DataFrame, offset: WriterOffset) -> None:
        self.table.append(_get_campaign_days(views, "participant_id"), offset)

    def touched_by(self, changes: DataFrame) -> DataFrame:
        return prefilter_by_id(
            self.table.read(), key_by_participant_id(changes), PERSON
        )


class _ReportRefresh(StreamingJob):
    restater: ReportRestater

    def read(self) -> DataFrame:
        """Return the report table."""
        return self.warehouse.reports.read()

    def _restate(self, affected: Touched, offset: WriterOffset | None = None) -> None:
        run_time = utc_now()
        self.restater.join_visitors(affected)
        report_rows = self.restater.compute(
            affected,
            lambda link_metrics: render(build_report_rows(link_metrics), run_time),
        )
        self.restater.publish(affected, report_rows, offset)


class RefreshOnViews(_ReportRefresh):
    """Refreshes reports from the page view stream, with static participants. Late views count on their event date."""

    name = "refresh_on_views"

    def __init__(self, warehouse: Warehouse, participants: DataFrame) -> None:
        super().__init__(warehouse)
        self.participants = participants
        self.restater = ReportRestater(
            warehouse, self.name, self._find_facts, resume=False
        )

    def update(self, batch: DataFrame, offset: WriterOffset) -> None:
        """Append the new views and recompute their campaign days."""
        affected = Touched.of(_get_visitor_days(batch))
        self.warehouse.views.append(
            as_stored_views(batch), offset, shuffle=not affected.in_bulk
        )
        self._restate(affected)

    def _find_facts(self, participant_keys: DataFrame) -> DataFrame:
        return extract_metric_facts(
            prefilter_by_id(self.participants, participant_keys, PARTICIPANT_KEY)
        )


class RefreshOnParticipants(_ReportRefresh):
    """Refreshes reports from the participant change stream, with static views.

    A change triggers a recompute of every day on which its participant has views.
    """

    name = "refresh_on_participants"

    def __init__(
        self, warehouse: Warehouse, views: DataFrame, participants: DataFrame
    ) -> None:
        super().__init__(warehouse)
        self.first_views = views
        self.first_participants = participants
        self.index = _ParticipantIndex(warehouse)
        self.restater = ReportRestater(
            warehouse, self.name, partial(look_up_facts, warehouse)
        )

    def prepare(self) -> None:
        """On the first run, seed the views, participants and index, and backfill the reports for all days."""
        seed_views(self.warehouse, self.first_views)
        seed_participants(self.warehouse, self.first_participants)
        views = self.warehouse.views.read()
        initial_offset = WriterOffset(f"{self.name}/start", 0)
        self.index.seed(views)
        if not self.warehouse.reports.latest().has_seen(initial_offset):
            tenant_days = {
                part.unit
                for part in self.warehouse.views.latest().parts
                if part.day is not None
            }
            self._restate(Touched(tenant_days), initial_offset)

    def update(self, batch: DataFrame, offset: WriterOffset) -> None:
        """Merge the changes and recompute the campaign days of the affected participants."""
        merge_changes(self.warehouse, batch, offset)
        self._restate(Touched.of(checkpoint(self.index.touched_by(batch))))


class LiveReportService(_ReportRefresh):
    """Refreshes reports for the tenants on a roster from the combined ``messages`` and ``changes`` streams.

    Views and participants are stored for all tenants, and the affected visitors are queued for refresh.
    Each refresh reloads the roster and processes the backlog of the tenants that are ready. A new, reconnected
    or repaired tenant therefore catches up on only what it missed, and a failing tenant does not block others.
    """

    name = "live_reports"

    def __init__(
        self,
        warehouse: Warehouse,
        load_roster: Callable[[], Roster],
        views: DataFrame,
        participants: DataFrame,
    ) -> None:
        super().__init__(warehouse)
        self.roster = load_roster
        self.first_views = views
        self.first_participants = participants
        self.index = _ParticipantIndex(warehouse)
        self.restater = ReportRestater(
            warehouse, self.name, partial(look_up_facts, warehouse)
        )
        self.due = warehouse.table(
            f"{self.name}_due", TableLayout(_VISITOR_DAYS_SCHEMA, by_tenant=True)
        )
        # Micro-batches and idle refreshes run in different threads and must never write concurrently.
        self._writing = threading.RLock()

    def prepare(self) -> None:
        """On the first run, seed the views, participants and index, and queue all days for refresh."""
        seed_views(self.warehouse, self.first_views)
        seed_participants(self.warehouse, self.first_participants)
        views = self.warehouse.views.read()
        self.index.seed(views)
        # A tenant-day partition is joined in full on its first refresh, so participant IDs can be omitted.
        seed(self.due, _get_campaign_days(views).to(_VISITOR_DAYS_SCHEMA))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process a micro-batch while holding the write lock."""
        with self._writing:
            super().process(batch, batch_id)

    def update(self, batch: DataFrame, offset: WriterOffset) -> None:
        """Store the rows from both streams, queue the affected visitor days, and refresh."""
        new_views = store_messages(
            self.warehouse,
            self.warehouse.views,
            select_stream_rows(batch, "messages"),
            offset,
        )
        self.index.add(new_views, offset)
        changes = select_stream_rows(batch, "changes")
        merge_changes(self.warehouse, changes, offset)
        self.due.append(
            _get_visitor_days(new_views)
            .union(self.index.touched_by(changes))
            .distinct(),
            offset,
        )
        self.refresh()

    def wait(self, query: StreamingQuery) -> None:
        """Await termination, refreshing after each idle minute and at the end so that recovered tenants catch up."""
        terminated = False
        while not terminated:
            previous_progress = query.lastProgress
            terminated = query.awaitTermination(REFRESH_SECONDS)
            progress = query.lastProgress
            if (
                progress is None
                or progress.numInputRows == 0
                or (previous_progress and previous_progress.batchId == progress.batchId)
            ):
                self.refresh()

    def refresh(self) -> None:
        """Recompute the queued days of all ready tenants and record each tenant's outcome in ``refreshes``."""
        with self._writing:
            roster = self.roster()
            run_time = utc_now()
            version = self.due.latest()

            def get_pending_parts(tenants: Sequence[str]) -> list:
                return version.parts_of((tenant, None) for tenant in tenants)

            affected = Touched.of(self.due.read(get_pending_parts(roster.ready)))

            def compute_report(tenants: Sequence[str]) -> DataFrame:
                affected_subset = affected.only(tenants)
                self.restater.join_visitors(affected_subset)
                return self.restater.compute(
                    affected_subset,
                    lambda link_metrics: roster.report(link_metrics, run_time),
                )

            pending_tenants = sorted(
                {part.tenant for part in get_pending_parts(roster.ready)}
            )
            reports, failed = compute_in_isolation(pending_tenants, compute_report)
            if succeeded := sorted(set(pending_tenants) - set(failed)):
                self.restater.publish(
                    affected.only(succeeded), reduce(DataFrame.unionByName, reports)
                )
                self.due.rewrite(version, get_pending_parts(succeeded), None)

            audit_columns = {"run_time": timestamp_literal(run_time)}
            outcomes = create_local_df(
                self.warehouse.spark,
                list(roster.outcomes(failed).items()),
                _OUTCOMES_SCHEMA,
            )
            self.warehouse.record("refreshes", outcomes.withColumns(audit_columns))
            if roster.catalogue is not None:
                self.warehouse.record(
                    "refresh_skipped_metrics",
                    roster.skipped_metrics().withColumns(audit_columns),
                )
