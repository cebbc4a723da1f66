"""Streaming traffic metrics computed from the page view stream."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkledger.functions import participant
from linkledger.functions.aggregates import sum_or_zero, sum_money, sum_views_where
from linkledger.functions.times import at_time, hour_start, minute_start
from linkledger.operators.changes import PARTICIPANT_KEY
from linkledger.operators.joins import semi_join, join_on, anti_join
from linkledger.operators.lookups import prefilter_by_id
from linkledger.operators.runs import sessionize_slots, get_time_slot
from linkledger.operators.visitors import (
    CAMPAIGN_KEY,
    PERSON,
    key_by_participant_id,
    get_referenced_participant_keys,
    inner_join_participants,
    extract_participant_facts,
    aggregate_views_per_visitor,
    with_link,
    left_join_participants,
)
from linkledger.operators.windows import collect_surrounding_days, collect_distinct_days
from linkledger.plans.publishing import replace_keys
from linkledger.schemas import DATE, LONG, MONEY, STRING, TIMESTAMP_NTZ, build_schema
from linkledger.session import checkpoint
from linkledger.sources.versioned import TableLayout, WriterOffset
from linkledger.sources.warehouse import Warehouse
from linkledger.streaming.job import StreamingJob, increment_counters, tenant_day_layout

_MINUTE_TRAFFIC_SCHEMA = build_schema(
    tenant=STRING,
    campaign_id=LONG,
    minute_start=TIMESTAMP_NTZ,
    views=LONG,
    lead_views=LONG,
    paid_views=LONG,
    abandoned_views=LONG,
    day=DATE,
)
_WINDOWS_SCHEMA = build_schema(
    tenant=STRING,
    window_end=TIMESTAMP_NTZ,
    views=LONG,
    leads=LONG,
    paid_leads=LONG,
    money_received=MONEY,
    day=DATE,
)
_COUNTED_PARTICIPANTS_SCHEMA = build_schema(
    tenant=STRING, participant_id=LONG, hours=LONG, day=DATE
)
_FIRST_VIEWS_SCHEMA = build_schema(
    tenant=STRING,
    campaign_id=LONG,
    participant_id=LONG,
    first_view=TIMESTAMP_NTZ,
    link=STRING,
)
_LEADS_SCHEMA = build_schema(
    *_FIRST_VIEWS_SCHEMA, telephone=STRING, name=STRING, email=STRING, day=DATE
)
_SPANS_SCHEMA = build_schema(
    tenant=STRING,
    participant_id=LONG,
    started=TIMESTAMP_NTZ,
    ended=TIMESTAMP_NTZ,
    views=LONG,
    day=DATE,
)

_LEAD_KEY = (*CAMPAIGN_KEY, "participant_id")
_ALL_HOURS_MASK = 2**24 - 1
_SECONDS_PER_DAY = 86_400


def _look_up_referenced_participants(
    views: DataFrame, participants: DataFrame
) -> DataFrame:
    return prefilter_by_id(
        participants, get_referenced_participant_keys(views), PARTICIPANT_KEY
    )


class MinuteTraffic(StreamingJob):
    """Counts each campaign's views per clock minute, for monitoring a broadcast in real time."""

    name = "minute_traffic"

    def __init__(self, warehouse: Warehouse, participants: DataFrame) -> None:
        super().__init__(warehouse)
        self.participants = participants
        self.minutes = warehouse.table(
            self.name, tenant_day_layout(_MINUTE_TRAFFIC_SCHEMA)
        )

    def update(self, batch: DataFrame, offset: WriterOffset) -> None:
        """Increment the per-minute counters with the batch's views."""
        minute = minute_start(F.col("created")).alias("minute_start")
        visitors = aggregate_views_per_visitor(
            batch.dropna(subset="created"), *CAMPAIGN_KEY, minute
        )
        increments = (
            left_join_participants(
                visitors,
                extract_participant_facts(
                    _look_up_referenced_participants(batch, self.participants)
                ),
            )
            .groupBy(*CAMPAIGN_KEY, "minute_start")
            .agg(
                F.sum("views").alias("views"),
                sum_views_where(F.col("is_lead")).alias("lead_views"),
                sum_views_where(F.col("is_paid")).alias("paid_views"),
                sum_views_where(F.col("is_abandoned")).alias("abandoned_views"),
            )
            .withColumn("day", F.to_date("minute_start"))
        )
        increment_counters(
            self.minutes, increments, [*CAMPAIGN_KEY, "minute_start", "day"], offset
        )

    def read(self) -> DataFrame:
        """Return one row per campaign and minute with at least one view."""
        return self.minutes.read().drop("day")


class TrailingDayWindows(StreamingJob):
    """Maintains 24-hour sliding windows per tenant, one ending on every hour, with exact distinct counts.

    A set of windows is encoded as a ``day`` and an ``hours`` bitmask of their end hours on that day. The job
    tracks the windows in which each participant is already counted, so a batch adds only the delta. Rows are
    aggregated before they are exploded into their 24 windows.
    """

    name = "trailing_day"

    def __init__(self, warehouse: Warehouse, participants: DataFrame) -> None:
        super().__init__(warehouse)
        self.participants = participants
        self.windows = warehouse.table(self.name, tenant_day_layout(_WINDOWS_SCHEMA))
        self.counted = warehouse.table(
            f"{self.name}_people",
            TableLayout(_COUNTED_PARTICIPANTS_SCHEMA, day="day", order=PERSON),
        )

    def update(self, batch: DataFrame, offset: WriterOffset) -> None:
        """Increment the window counters with the batch's views and previously uncounted participants."""
        hour = hour_start(F.col("created")).alias("hour")
        facts = extract_participant_facts(
            _look_up_referenced_participants(batch, self.participants)
        )
        lead_facts = facts.select(*PERSON, "is_lead", "is_paid", "paid_amount")
        visitors = left_join_participants(
            aggregate_views_per_visitor(batch.dropna(subset="created"), "tenant", hour),
            lead_facts,
        )
        visitor_windows = checkpoint(visitors).select(
            "*", self._windows_after(F.col("hour"))
        )
        uncounted_participants = checkpoint(self._not_yet_counted(visitor_windows))

        traffic_increments = visitor_windows.select(
            "tenant",
            "day",
            "hours",
            "views",
            (F.col("paid_amount") * F.col("views")).alias("money_received"),
        )
        lead_increments = uncounted_participants.select(
            "tenant",
            "day",
            "hours",
            F.col("is_lead").cast("long").alias("leads"),
            F.col("is_paid").cast("long").alias("paid_leads"),
        )
        increments = self._per_window(
            traffic_increments.unionByName(lead_increments, allowMissingColumns=True)
        )
        increment_counters(
            self.windows, increments, ["tenant", "window_end", "day"], offset
        )
        # Write this state last, so a batch replayed after a restart finds the same uncounted participants.
        self.counted.append(uncounted_participants, offset)

    def read(self) -> DataFrame:
        """Return one row per tenant and window with at least one view."""
        return self.windows.read().drop("day")

    @staticmethod
    def _windows_after(hour: Column) -> Column:
        """Return the 24 windows containing ``hour`` as two bitmask rows, by end day: the same day and the next."""
        next_day_mask = F.pow(2, F.hour(hour) + 1).cast("long") - 1
        return F.inline(
            F.array(
                F.struct(
                    F.to_date(hour).alias("day"),
                    (_ALL_HOURS_MASK - next_day_mask).alias("hours"),
                ),
                F.struct(
                    F.date_add(F.to_date(hour), 1).alias("day"),
                    next_day_mask.alias("hours"),
                ),
            )
        )

    def _not_yet_counted(self, visitor_windows: DataFrame) -> DataFrame:
        batch_masks = (
            visitor_windows.where(F.col("is_lead") | F.col("is_paid"))
            .groupBy(*PERSON, "day")
            .agg(
                F.bit_or("hours").alias("hours"),
                *(F.max(flag).alias(flag) for flag in ("is_lead", "is_paid")),
            )
        )
        stored_masks = self.counted.read(
            self.counted.latest().parts_on(
                collect_distinct_days(visitor_windows, "day")
            )
        )
        counted_masks = (
            prefilter_by_id(stored_masks, visitor_windows, PERSON)
            .groupBy(*PERSON, "day")
            .agg(F.bit_or("hours").alias("counted"))
        )
        uncounted_mask = F.col("hours").bitwiseAND(
            F.bitwise_not(F.coalesce("counted", F.lit(0)))
        )
        return (
            batch_masks.join(counted_masks, [*PERSON, "day"], "left")
            .withColumn("hours", uncounted_mask)
            .where("hours != 0")
        )

    @staticmethod
    def _per_window(increments: DataFrame) -> DataFrame:
        aggregations = [
            sum_or_zero(name).alias(name) for name in ("views", "leads", "paid_leads")
        ]
        aggregations.append(sum_money("money_received").alias("money_received"))
        end_hours = F.filter(
            F.sequence(F.lit(0), F.lit(23)), lambda hour: F.bit_get("hours", hour) == 1
        )
        return (
            increments.groupBy("tenant", "day", "hours")
            .agg(*aggregations)
            .withColumn("end_hour", F.explode(end_hours))
            .groupBy(
                "tenant",
                at_time(F.col("day"), F.col("end_hour")).alias("window_end"),
                "day",
            )
            .agg(*aggregations)
        )


class NewLeads(StreamingJob):
    """Maintains a deduplicated list of each campaign's leads, with their first view and contact details.

    State is kept only for leads. It holds each lead's earliest view, so a late-arriving earlier view corrects the row.
    """

    name = "new_leads"

    def __init__(self, warehouse: Warehouse, participants: DataFrame) -> None:
        super().__init__(warehouse)
        self.participants = participants.where(participant.is_lead())
        self.first_views = warehouse.table(
            f"{self.name}_first_views", TableLayout(_FIRST_VIEWS_SCHEMA, order=PERSON)
        )
        self.leads = warehouse.table(self.name, tenant_day_layout(_LEADS_SCHEMA))

    def update(self, batch: DataFrame, offset: WriterOffset) -> None:
        """Upsert leads that are new to their campaign or have an earlier view than the stored one."""
        views = (
            with_link(batch)
            .dropna(subset=["created", *_LEAD_KEY])
            .withColumnRenamed("created", "first_view")
        )
        contacts = key_by_participant_id(
            _look_up_referenced_participants(views, self.participants),
            "telephone",
            "name",
            "email",
        )
        batch_leads = inner_join_participants(
            self._earliest(views, "earliest"), contacts
        )
        known_leads = self._earliest(
            prefilter_by_id(self.first_views.read(), views, PERSON), "known"
        )
        changed_leads = checkpoint(
            join_on(batch_leads, known_leads, _LEAD_KEY, "left").where(
                "known IS NULL OR earliest < known"
            )
        )

        superseded_leads = changed_leads.where("known IS NOT NULL").withColumn(
            "day", F.to_date("known.first_view")
        )
        upserts = changed_leads.select("*", "earliest.*").withColumn(
            "day", F.to_date("first_view")
        )
        replace_keys(self.leads, superseded_leads, _LEAD_KEY, upserts, offset)
        # Write first views last, so a batch replayed after a restart produces the same upserts.
        self.first_views.append(upserts, offset)

    def read(self) -> DataFrame:
        """Return one row per campaign and lead."""
        return self.leads.read().drop("day")

    @staticmethod
    def _earliest(views: DataFrame, output_column: str) -> DataFrame:
        return views.groupBy(*_LEAD_KEY).agg(
            F.min(F.struct("first_view", "link")).alias(output_column)
        )


class ViewBursts(StreamingJob):
    """Detects reload bursts: sessions of at least ``min_views`` views with gaps of at most ``gap_seconds``."""

    name = "view_bursts"

    def __init__(
        self, warehouse: Warehouse, gap_seconds: int = 30, min_views: int = 10
    ) -> None:
        super().__init__(warehouse)
        self.gap_seconds = gap_seconds
        self.min_views = min_views
        self.slots = warehouse.table(
            f"{self.name}_slots", TableLayout(_SPANS_SCHEMA, day="day", order=PERSON)
        )
        self.bursts = warehouse.table(
            self.name, tenant_day_layout(_SPANS_SCHEMA, dated_by="ended")
        )

    def update(self, batch: DataFrame, offset: WriterOffset) -> None:
        """Merge the batch's time slots into adjacent sessions, then append the slots to the log.

        An adjacent session is either a stored burst or short enough that all its slots fall on the surrounding days.
        """
        views = batch.dropna(subset=["created", "participant_id"]).select(
            *PERSON,
            F.col("created").alias("started"),
            F.col("created").alias("ended"),
            F.lit(1).alias("views"),
        )
        slot = get_time_slot("started", self.gap_seconds)
        new_slots = checkpoint(self._merged(views, slot))
        margin_days = math.ceil(self.gap_seconds * self.min_views / _SECONDS_PER_DAY)
        days = collect_surrounding_days(new_slots, "started", margin_days, margin_days)
        tenants = {tenant for tenant, _ in self.bursts.units_of(new_slots)}

        version = self.bursts.latest()
        parts = [
            p
            for p in version.parts
            if p.tenant in tenants and any(p.day <= day <= p.latest for day in days)
        ]
        stored_bursts = self.bursts.read(parts)
        stored_slots = self.slots.read(self.slots.latest().parts_on(days))
        existing_slots = self._merged(
            semi_join(
                prefilter_by_id(stored_slots, new_slots, PERSON), new_slots, PERSON
            ),
            slot,
        )
        spans = self._each_view_once(
            semi_join(stored_bursts, new_slots, PERSON), existing_slots
        ).unionByName(new_slots)
        sessions = self._merged(sessionize_slots(spans, self.gap_seconds), F.col("run"))
        updated_bursts = anti_join(stored_bursts, new_slots, PERSON).unionByName(
            sessions.where(F.col("views") >= self.min_views)
        )
        self.bursts.rewrite(version, parts, updated_bursts, offset)
        self.slots.append(new_slots, offset)

    def read(self) -> DataFrame:
        """Return one row per burst, including bursts still in progress."""
        return self.bursts.read().drop("day")

    @staticmethod
    def _merged(spans: DataFrame, group_key: Column) -> DataFrame:
        merged = spans.groupBy(*PERSON, group_key).agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            F.sum("views").alias("views"),
        )
        return merged.withColumn("day", F.to_date("started")).select(
            *_SPANS_SCHEMA.names
        )

    @staticmethod
    def _each_view_once(bursts: DataFrame, slots: DataFrame) -> DataFrame:
        """Union ``bursts`` with the ``slots`` not covered by any burst, to avoid double-counting views."""
        spans = bursts.withColumn("burst_end", F.col("ended")).unionByName(
            slots, allowMissingColumns=True
        )
        spans = spans.withColumn(
            "covered",
            F.max("burst_end").over(Window.partitionBy(*PERSON).orderBy("started")),
        )
        return spans.where(
            "burst_end IS NOT NULL OR covered IS NULL OR covered < ended"
        ).select(*_SPANS_SCHEMA.names)
