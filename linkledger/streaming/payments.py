"""Streaming payment metrics computed from the participant change stream."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.functions import participant
from linkledger.functions.aggregates import sum_money
from linkledger.functions.times import (
    hour_start,
    seconds_between,
    timestamp_literal,
    utc_now,
)
from linkledger.operators.changes import (
    CHANGE_ORDER,
    PARTICIPANT_KEY,
    order_versions,
    get_latest_changes,
)
from linkledger.operators.joins import broadcast_if_small, semi_join, join_on
from linkledger.operators.lookups import prefilter_by_id, bloom_prefilter
from linkledger.operators.visitors import with_link
from linkledger.operators.windows import collect_surrounding_days, collect_distinct_days
from linkledger.plans.publishing import replace_keys
from linkledger.schemas import (
    AMOUNT,
    DATE,
    DOUBLE,
    BOOLEAN,
    LONG,
    MONEY,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from linkledger.session import checkpoint
from linkledger.sources.versioned import TableLayout, WriterOffset
from linkledger.sources.warehouse import Warehouse
from linkledger.streaming.feeds import select_stream_rows
from linkledger.streaming.job import StreamingJob, tenant_day_layout

_CHANGE_SCHEMA = build_schema(
    tenant=STRING, id=LONG, changed_at=TIMESTAMP_NTZ, change_id=LONG, amount=AMOUNT
)
_VIEW_SCHEMA = build_schema(viewed_at=TIMESTAMP_NTZ, campaign_id=LONG, link=STRING)
_HOURLY_FAILURES_SCHEMA = build_schema(
    tenant=STRING,
    hour_start=TIMESTAMP_NTZ,
    attempts=LONG,
    failures=LONG,
    failed_money=MONEY,
    failure_rate=DOUBLE,
    alert=BOOLEAN,
    day=DATE,
)
_PARTICIPANT_CHANGE_KEY = (*PARTICIPANT_KEY, "change_id")


def _with_change_day(changes: DataFrame) -> DataFrame:
    return changes.withColumn("day", F.to_date("changed_at"))


class PaymentAttribution(StreamingJob):
    """Attributes each payment to a page view, consuming the combined ``changes`` and ``views`` streams.

    A payment is a participant's earliest paid change. It is attributed to their latest view in the 24 hours
    up to the payment. Either event may arrive arbitrarily late, which rules out a stream-stream join.
    """

    name = "payment_attribution"
    lookback_seconds = 86_400

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        view_log_schema = build_schema(*_VIEW_SCHEMA, tenant=STRING, id=LONG, day=DATE)
        self.views = warehouse.table(
            f"{self.name}_views",
            TableLayout(view_log_schema, day="day", order=PARTICIPANT_KEY),
        )
        self.paid = warehouse.table(
            f"{self.name}_changes",
            TableLayout(_CHANGE_SCHEMA, order=_PARTICIPANT_CHANGE_KEY),
        )
        self.matches = warehouse.table(
            self.name,
            tenant_day_layout(build_schema(*_CHANGE_SCHEMA, *_VIEW_SCHEMA, day=DATE)),
        )

    def update(self, batch: DataFrame, offset: WriterOffset) -> None:
        """Append the batch to the logs and recompute attribution for payments affected by its changes or views."""
        views = (
            with_link(select_stream_rows(batch, "views"))
            .dropna(subset=["created", "participant_id"])
            .withColumnsRenamed({"participant_id": "id", "created": "viewed_at"})
        )
        paid_changes = select_stream_rows(batch, "changes").where(
            participant.is_paid() & ~participant.is_delete()
        )
        self.views.append(views.withColumn("day", F.to_date("viewed_at")), offset)
        self.paid.append(paid_changes, offset)

        stored_payments = self.matches.read(
            self.matches.latest().parts_on(
                collect_surrounding_days(views, "viewed_at", 0, 1)
            )
        )
        viewer_payments = bloom_prefilter(
            stored_payments, views, PARTICIPANT_KEY
        ).select(*_CHANGE_SCHEMA.names)
        # A payer's existing row, if any, is in the day partition of one of these candidates.
        candidates = checkpoint(
            _with_change_day(
                prefilter_by_id(self.paid.read(), paid_changes, PARTICIPANT_KEY).union(
                    viewer_payments
                )
            )
        )
        earliest_changes = candidates.groupBy(*PARTICIPANT_KEY).agg(
            F.min(F.struct(*CHANGE_ORDER, "amount", "day")).alias("it")
        )
        payments = checkpoint(earliest_changes.select(*PARTICIPANT_KEY, "it.*"))
        attributed_payments = join_on(
            payments, self._last_views(payments), PARTICIPANT_KEY, "left"
        )
        replace_keys(
            self.matches, candidates, PARTICIPANT_KEY, attributed_payments, offset
        )

    def read(self) -> DataFrame:
        """Return one row per payment, with null view columns for unattributed payments."""
        return (
            self.matches.read()
            .withColumnRenamed("changed_at", "paid_at")
            .drop("change_id", "day")
        )

    def _last_views(self, payments: DataFrame) -> DataFrame:
        stored_views = self.views.read(
            self.views.latest().parts_on(
                collect_surrounding_days(payments, "changed_at", 1, 0)
            )
        )
        age_seconds = seconds_between(F.col("viewed_at"), F.col("changed_at"))
        return (
            join_on(
                prefilter_by_id(stored_views, payments, PARTICIPANT_KEY),
                broadcast_if_small(payments),
                PARTICIPANT_KEY,
            )
            .where(age_seconds.between(0, self.lookback_seconds))
            .groupBy(*PARTICIPANT_KEY)
            .agg(
                F.min(
                    F.struct(
                        age_seconds.alias("age"), "campaign_id", "link", "viewed_at"
                    )
                ).alias("view")
            )
            .select(*PARTICIPANT_KEY, "view.*")
        )


class PaymentFailureAlerts(StreamingJob):
    """Tracks each tenant's payment failure rate per clock hour and flags likely provider outages.

    Only a participant's latest outcome in each hour counts, so a successful retry clears the failure.
    """

    name = "payment_failures"

    def __init__(
        self, warehouse: Warehouse, min_failures: int = 3, min_failure_rate: float = 0.5
    ) -> None:
        super().__init__(warehouse)
        self.min_failures = min_failures
        self.min_failure_rate = min_failure_rate
        outcome_schema = build_schema(
            *_CHANGE_SCHEMA, failed=BOOLEAN, hour_start=TIMESTAMP_NTZ, day=DATE
        )
        self.outcomes = warehouse.table(
            f"{self.name}_outcomes", TableLayout(outcome_schema, day="day")
        )
        self.hours = warehouse.table(
            self.name, tenant_day_layout(_HOURLY_FAILURES_SCHEMA)
        )

    def update(self, batch: DataFrame, offset: WriterOffset) -> None:
        """Append the batch's payment outcomes to the log and recompute the affected hours."""
        is_outcome = (
            participant.is_paid() | participant.is_abandoned()
        ) & ~participant.is_delete()
        outcomes = batch.where(is_outcome).select(
            *_CHANGE_SCHEMA.names,
            participant.is_abandoned().alias("failed"),
            hour_start(F.col("changed_at")).alias("hour_start"),
            F.to_date("changed_at").alias("day"),
        )
        self.outcomes.append(outcomes, offset)

        hour_key = ("tenant", "hour_start", "day")
        stored_outcomes = self.outcomes.read(
            self.outcomes.latest().parts_on(collect_distinct_days(outcomes, "day"))
        )
        affected_outcomes = semi_join(stored_outcomes, outcomes, hour_key)
        failure_rate = F.col("failures") / F.col("attempts")
        should_alert = (F.col("failures") >= self.min_failures) & (
            failure_rate >= self.min_failure_rate
        )
        hourly_metrics = (
            get_latest_changes(affected_outcomes, [*hour_key, "id"])
            .groupBy(*hour_key)
            .agg(
                F.count("*").alias("attempts"),
                F.count_if("failed").alias("failures"),
                sum_money(F.when(F.col("failed"), F.col("amount"))).alias(
                    "failed_money"
                ),
            )
        )
        replace_keys(
            self.hours,
            outcomes,
            hour_key,
            hourly_metrics.withColumns(
                {"failure_rate": failure_rate, "alert": should_alert}
            ),
            offset,
        )

    def read(self) -> DataFrame:
        """Return one row per tenant and hour with at least one payment outcome."""
        return self.hours.read().drop("day")


class StalledPayments(StreamingJob):
    """Detects intervals in which a payment stayed pending for longer than ``limit_seconds``.

    Unresolved intervals are always stored, and their duration is computed at read time against ``as_of``
    (default: the current time). A stalled payment is therefore reported even if no further change arrives.
    """

    name = "stalled_payments"

    def __init__(
        self,
        warehouse: Warehouse,
        as_of: datetime | None = None,
        limit_seconds: int = 3600,
    ) -> None:
        super().__init__(warehouse)
        self.as_of = as_of
        self.limit_seconds = limit_seconds
        change_log_layout = TableLayout(
            build_schema(*_CHANGE_SCHEMA, pending=BOOLEAN),
            order=_PARTICIPANT_CHANGE_KEY,
        )
        self.changes = warehouse.table(f"{self.name}_changes", change_log_layout)
        self.spells = warehouse.table(
            self.name,
            tenant_day_layout(
                build_schema(*_CHANGE_SCHEMA, resolved_at=TIMESTAMP_NTZ, day=DATE)
            ),
        )

    def update(self, batch: DataFrame, offset: WriterOffset) -> None:
        """Append the batch to the change log and recompute its participants' pending intervals from their history."""
        is_pending = participant.is_pending() & ~participant.is_delete()
        self.changes.append(batch.withColumn("pending", is_pending), offset)

        history = order_versions(
            prefilter_by_id(self.changes.read(), batch, PARTICIPANT_KEY).distinct()
        )
        pending_intervals = (
            history.run_starts("pending")
            .with_next("resolved_at", F.col("changed_at"))
            .rows.where("pending")
        )
        duration = seconds_between(F.col("changed_at"), F.col("resolved_at"))
        stalled = _with_change_day(
            pending_intervals.where(duration.isNull() | (duration > self.limit_seconds))
        )
        replace_keys(
            self.spells,
            _with_change_day(history.rows.where("pending")),
            PARTICIPANT_KEY,
            stalled,
            offset,
        )

    def read(self) -> DataFrame:
        """Return one row per stalled interval, identified by its first change."""
        end_time = F.coalesce("resolved_at", timestamp_literal(self.as_of or utc_now()))
        stalled = self.spells.read().where(
            seconds_between(F.col("changed_at"), end_time) > self.limit_seconds
        )
        return stalled.select(
            "change_id",
            *PARTICIPANT_KEY,
            F.col("changed_at").alias("pending_since"),
            "amount",
            "resolved_at",
        )
