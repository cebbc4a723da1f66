"""Join page views to the participants who made them.

Most metrics aggregate views by group and participant before joining to participants. This pre-aggregation
reduces a hot link, a shared kiosk or a reload script to a few rows on the map side. It also leaves one row
per participant and group, so a distinct count of participants becomes a plain count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkledger.functions import participant

CAMPAIGN_KEY = ("tenant", "campaign_id")
LINK_KEY = (*CAMPAIGN_KEY, "link")
PERSON = ("tenant", "participant_id")

_VISITOR_AGGREGATES = {
    "views": "count(*)",
    "first_view": "min(created)",
    "last_view": "max(created)",
}


def with_link(views: DataFrame) -> DataFrame:
    """Rename the source column ``view_r`` to its reporting name, ``link``."""
    return views.withColumnRenamed("view_r", "link")


def aggregate_views_per_visitor(
    views: DataFrame, *group_cols: Column | str
) -> DataFrame:
    """Aggregate ``views``, ``first_view`` and ``last_view`` by ``group_cols`` and participant id.

    ``group_cols`` must include the tenant. Each group's anonymous views form one row with a null participant id.
    """
    aggregates = [
        F.expr(expression).alias(name)
        for name, expression in _VISITOR_AGGREGATES.items()
    ]
    return with_link(views).groupBy(*group_cols, "participant_id").agg(*aggregates)


def get_campaign_visitors(views: DataFrame) -> DataFrame:
    """Return the distinct non-null pairs of campaign and participant id in ``views``."""
    return views.select(*CAMPAIGN_KEY, "participant_id").dropna().distinct()


def key_by_participant_id(participants: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` along with the join key that views use, ``tenant`` and ``participant_id``."""
    return participants.select("tenant", F.col("id").alias("participant_id"), *columns)


def get_referenced_participant_keys(views: DataFrame) -> DataFrame:
    """Return the participant key (``tenant``, ``id``) that each view or visitor row references."""
    return views.select("tenant", F.col("participant_id").alias("id"))


def extract_participant_facts(
    participants: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Project participants to flags and numeric columns to avoid shuffling long strings."""
    return key_by_participant_id(
        participants,
        F.lit(True).alias("matched"),
        participant.is_lead().alias("is_lead"),
        participant.is_paid().alias("is_paid"),
        participant.is_recurring().alias("is_recurring"),
        participant.has_sms().alias("has_sms"),
        participant.has_coupon().alias("has_coupon"),
        participant.is_abandoned().alias("is_abandoned"),
        participant.is_finished().alias("is_finished"),
        participant.paid_amount().alias("paid_amount"),
        "time_spent",
        *extra_cols,
    )


def left_join_participants(df: DataFrame, participants: DataFrame) -> DataFrame:
    """Left join ``participants`` to ``df``; the added columns are null for anonymous and orphaned views.

    A tenant's anonymous rows share the same null join key and would skew a single task. Null keys are salted
    with a hash of the grouping columns to distribute them evenly, and the join condition keeps them unmatched.
    """
    lookup = participants.withColumnsRenamed(
        {"tenant": "_tenant", "participant_id": "_id"}
    )
    group_cols = [name for name in df.columns if name not in _VISITOR_AGGREGATES]
    salted_id = F.coalesce("participant_id", F.xxhash64(*group_cols))
    join_condition = [
        F.col("tenant") == F.col("_tenant"),
        salted_id == F.col("_id"),
        F.col("participant_id").isNotNull(),
    ]
    return df.join(lookup, join_condition, "left").drop("_tenant", "_id")


def inner_join_participants(df: DataFrame, participants: DataFrame) -> DataFrame:
    """Inner join ``participants`` to ``df`` on tenant and participant id."""
    return df.join(participants, list(PERSON))
