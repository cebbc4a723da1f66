"""Payment analytics: revenue attribution, failure recovery, state transitions and report restatements."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.functions import participant
from linkledger.functions.aggregates import sum_or_zero, sum_money, sum_views_where
from linkledger.functions.times import seconds_between, timestamp_literal
from linkledger.operators.changes import (
    PARTICIPANT_KEY,
    apply_changes,
    get_changed_versions,
    order_versions,
)
from linkledger.operators.joins import join_on, anti_join
from linkledger.operators.metrics import LINK_DAY, compute_link_metrics
from linkledger.operators.ordered import OrderedGroups
from linkledger.operators.skew import salted_join
from linkledger.operators.visitors import (
    LINK_KEY,
    PERSON,
    key_by_participant_id,
    inner_join_participants,
    aggregate_views_per_visitor,
    left_join_participants,
)
from linkledger.session import checkpoint

# Metrics that trigger a restatement when they change, mapped to their output column prefixes.
_RESTATED_METRICS = {
    "leads": "leads",
    "paid_leads": "paid_leads",
    "abandoned_transactions": "abandoned",
    "money_received": "money",
}


def revenue_attribution(views: DataFrame, participants: DataFrame) -> DataFrame:
    """Attribute each payment to links exactly once under each model: first-touch, last-touch and linear."""
    amount = F.col("amount")
    payers = key_by_participant_id(
        participants.where(participant.is_paid() & amount.isNotNull()), amount
    )
    touchpoints = checkpoint(
        inner_join_participants(
            aggregate_views_per_visitor(views.dropna(subset="created"), *LINK_KEY),
            payers,
        )
    )
    first_touch = F.struct("first_view", "campaign_id", "link")
    last_touch = F.struct("last_view", "campaign_id", "link")
    journeys = touchpoints.groupBy(*PERSON).agg(
        F.min(first_touch).alias("first"),
        F.max(last_touch).alias("last"),
        F.sum("views").alias("all_views"),
    )
    return (
        join_on(touchpoints, journeys, PERSON)
        .groupBy(*LINK_KEY)
        .agg(
            F.count("*").alias("payers"),
            sum_money(F.when(first_touch == F.col("first"), amount)).alias(
                "first_touch_money"
            ),
            sum_money(F.when(last_touch == F.col("last"), amount)).alias(
                "last_touch_money"
            ),
            F.sum(amount.cast("double") * F.col("views") / F.col("all_views")).alias(
                "linear_money"
            ),
        )
    )


def failed_payment_recovery(
    participants: DataFrame, within_seconds: int = 7 * 86_400
) -> DataFrame:
    """Return every failed payment, with the same phone's next successful payment if it is ``within_seconds``.

    Attempts are ordered per phone, so a frequently used phone costs a sort rather than a quadratic self-join.
    """
    attempts = participants.where(
        participant.is_paid() | participant.is_abandoned()
    ).select(
        *PARTICIPANT_KEY,
        participant.normalized_phone().alias("phone"),
        "created",
        "amount",
        participant.is_paid().alias("paid"),
    )
    is_matchable = F.col("phone").isNotNull() & F.col("created").isNotNull()
    payment = F.when(F.col("paid"), F.struct("id", "amount", "created"))
    # Failures sort before payments with the same timestamp, so a simultaneous payment counts as a recovery.
    attempts_by_phone = OrderedGroups.of(
        attempts.where(is_matchable), ["tenant", "phone"], ["created", "paid", "id"]
    )
    delay = seconds_between(F.col("created"), F.col("next.created"))
    recovery_cols = {
        "recovered_id": F.col("next.id"),
        "recovered_amount": F.col("next.amount"),
        "seconds_to_recover": delay.cast("double"),
    }
    return (
        attempts_by_phone.with_next("next", payment)
        .rows.unionByName(attempts.where(~is_matchable), allowMissingColumns=True)
        .where(~F.col("paid"))
        .select(
            *PARTICIPANT_KEY,
            "phone",
            F.col("created").alias("failed_at"),
            "amount",
            *(
                F.when(delay <= within_seconds, value).alias(name)
                for name, value in recovery_cols.items()
            ),
        )
    )


def status_transitions(participants: DataFrame, changes: DataFrame) -> DataFrame:
    """Count payment state transitions, with the exact median and maximum time spent in the previous state.

    The median is derived from a cumulative count over the sorted durations, so no task has to hold all of a
    group's durations in memory.
    """
    versions = get_changed_versions(
        participants,
        changes,
        participant.payment_state().alias("state"),
        F.coalesce("changed_at", "created").alias("since"),
    )
    state_runs = (
        order_versions(versions)
        .run_starts("state")
        .with_previous("old", F.struct("state", "since"))
        .rows
    )
    transition_keys = ("tenant", "from_state", "to_state")
    duration_counts = (
        state_runs.dropna(subset="old")
        .groupBy(
            "tenant",
            F.col("old.state").alias("from_state"),
            F.col("state").alias("to_state"),
            seconds_between(F.col("old.since"), F.col("since")).alias("wait"),
        )
        .agg(F.count("*").alias("moves"), F.count("old.since").alias("timed"))
    )
    cumulative_counts = (
        OrderedGroups.of(duration_counts, transition_keys, ["wait"])
        .with_sum_before("shorter", F.col("timed"))
        .rows
    )
    group_totals = cumulative_counts.groupBy(*transition_keys).agg(
        F.sum("timed").alias("all_timed")
    )
    # A duration is a median value if at most half of the non-null durations are shorter and at most half are longer.
    longer_count = F.col("all_timed") - F.col("shorter") - F.col("timed")
    is_median = 2 * F.greatest(F.col("shorter"), longer_count) <= F.col("all_timed")
    return (
        join_on(cumulative_counts, group_totals, transition_keys)
        .groupBy(*transition_keys)
        .agg(
            F.sum("moves").alias("transitions"),
            F.avg(F.when(is_median, F.col("wait")))
            .cast("double")
            .alias("median_seconds"),
            F.max("wait").cast("double").alias("max_seconds"),
        )
    )


def views_by_point_in_time_state(
    views: DataFrame, participants: DataFrame, changes: DataFrame
) -> DataFrame:
    """Break down each link's views by the participant's payment state at the time of the view.

    Only participants with changes need an as-of join, which sorts each view after the version in effect at the time.
    """
    state = participant.payment_state().alias("state")
    dated_views = views.dropna(subset="created")
    changed_keys = key_by_participant_id(changes).distinct()

    versions = key_by_participant_id(
        get_changed_versions(participants, changes, state),
        F.col("changed_at").alias("created"),
        "change_id",
        "state",
    )
    changed_views = salted_join(
        dated_views.dropna(subset="participant_id"), changed_keys, PERSON, "left_semi"
    )
    view_events = aggregate_views_per_visitor(changed_views, *LINK_KEY, "created")
    events = view_events.select(
        *LINK_KEY, "participant_id", "created", "views"
    ).unionByName(versions, allowMissingColumns=True)
    # Version rows have null ``views``, so they sort before view rows with the same timestamp.
    timeline = OrderedGroups.of(
        events, PERSON, ["created", "views", "change_id", "campaign_id", "link"]
    )
    changed_with_state = timeline.with_previous("seen", F.col("state")).rows.dropna(
        subset="views"
    )

    snapshot_states = key_by_participant_id(
        participants.withColumn("op", F.lit("insert")), state.alias("seen")
    )
    unchanged_views = anti_join(
        aggregate_views_per_visitor(dated_views, *LINK_KEY), changed_keys, PERSON
    )
    unchanged_with_state = left_join_participants(unchanged_views, snapshot_states)

    state_at_view = F.coalesce("seen", F.lit("deleted"))
    return (
        changed_with_state.unionByName(unchanged_with_state, allowMissingColumns=True)
        .groupBy(*LINK_KEY)
        .agg(
            sum_or_zero("views").alias("views"),
            sum_views_where(state_at_view == "paid").alias("paid_views"),
            sum_views_where(state_at_view == "failed").alias("failed_views"),
            sum_views_where(state_at_view == "other").alias("other_views"),
            sum_views_where(state_at_view == "deleted").alias("unknown_views"),
        )
    )


def restatement(
    views: DataFrame, participants: DataFrame, changes: DataFrame, closed_at: datetime
) -> DataFrame:
    """Return the links in the windowed ``views`` whose metrics were altered by changes at or after ``closed_at``."""

    def compute_metrics(applied_changes: DataFrame, side: str) -> DataFrame:
        link_metrics = compute_link_metrics(
            views, apply_changes(participants, applied_changes)
        )
        return link_metrics.select(*LINK_DAY, F.struct(*_RESTATED_METRICS).alias(side))

    metrics_before = compute_metrics(
        changes.where(F.col("changed_at") < timestamp_literal(closed_at)), "before"
    )
    restated_links = join_on(
        metrics_before, compute_metrics(changes, "after"), LINK_DAY
    ).where(F.col("before") != F.col("after"))
    return restated_links.select(
        *LINK_DAY,
        *(
            F.col(side)[metric].alias(f"{prefix}_{side}")
            for metric, prefix in _RESTATED_METRICS.items()
            for side in ("before", "after")
        ),
    ).withColumn("money_change", F.col("money_after") - F.col("money_before"))
