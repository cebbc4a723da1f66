"""Supporter analytics: sessions, contact profiles, identity resolution, subscription churn and SMS usage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkledger.functions import participant
from linkledger.functions.aggregates import sum_or_zero, sum_money
from linkledger.functions.times import month_start, week_start
from linkledger.operators.changes import get_changed_versions, order_versions
from linkledger.operators.components import connected_components
from linkledger.operators.enrichment import with_sms_parts
from linkledger.operators.joins import join_on
from linkledger.operators.ordered import OrderedGroups
from linkledger.operators.runs import sessionize_slots, get_time_slot
from linkledger.operators.skew import salted_join
from linkledger.operators.visitors import (
    PERSON,
    key_by_participant_id,
    inner_join_participants,
    with_link,
)
from linkledger.session import checkpoint


def visit_sessions(
    views: DataFrame, participants: DataFrame, gap_seconds: int = 1800
) -> DataFrame:
    """Sessionize each participant's views into one row per visit, splitting on gaps longer than ``gap_seconds``."""
    view = F.struct("created", "link")
    session_aggs = [
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("views").alias("views"),
    ]
    slots = (
        with_link(views)
        .dropna(subset=["created", "participant_id"])
        .withColumns({"first": view, "last": view, "views": F.lit(1)})
        .groupBy(*PERSON, get_time_slot("created", gap_seconds), "campaign_id")
        .agg(*session_aggs)
    )
    slots = checkpoint(
        inner_join_participants(slots, key_by_participant_id(participants))
    )
    slot_bounds = slots.groupBy(*PERSON, "slot").agg(
        F.min("first.created").alias("started"), F.max("last.created").alias("ended")
    )
    slot_sessions = sessionize_slots(slot_bounds, gap_seconds).select(
        *PERSON, "slot", F.col("run").alias("visit")
    )
    return (
        slots.join(slot_sessions, [*PERSON, "slot"])
        .groupBy(*PERSON, "visit")
        .agg(*session_aggs, F.count_distinct("campaign_id").alias("campaigns"))
        .select(
            *PERSON,
            "visit",
            F.col("first.created").alias("started"),
            F.col("last.created").alias("ended"),
            "views",
            "campaigns",
            F.col("first.link").alias("entry_link"),
            F.col("last.link").alias("exit_link"),
        )
    )


def _latest_non_empty(col_name: str) -> Column:
    """Return the column's latest non-null, non-empty value, ordered by sign-up time."""
    return F.max(F.when(F.col(col_name) != "", F.struct("created", "id", col_name)))[
        col_name
    ].alias(col_name)


def supporter_profiles(participants: DataFrame, num_bands: int = 5) -> DataFrame:
    """Build one contact profile per tenant and valid phone number, including donation history.

    ``value_band`` is the quantile bucket of the supporter's total payments within the tenant, from 1 to
    ``num_bands``. Equal totals fall in the same band.
    """
    profiles = checkpoint(
        participants.withColumns(
            {"phone": participant.normalized_phone(), "paid": participant.is_paid()}
        )
        .dropna(subset="phone")
        .groupBy("tenant", "phone")
        .agg(
            _latest_non_empty("name"),
            _latest_non_empty("email"),
            F.count("*").alias("signups"),
            F.count_if("paid").alias("payments"),
            sum_money(F.when(F.col("paid"), F.col("amount"))).alias("money"),
            F.min("created").alias("first_signup"),
            F.max(F.when(F.col("paid"), F.col("created"))).alias("last_payment"),
            F.bool_or(participant.is_subscribed()).alias("recurring"),
        )
    )
    amount_counts = profiles.groupBy("tenant", "money").agg(
        F.count("*").alias("supporters")
    )
    cumulative_counts = (
        OrderedGroups.of(amount_counts, ["tenant"], ["money"])
        .with_sum_before("gave_less", F.col("supporters"))
        .rows
    )
    tenant_totals = cumulative_counts.groupBy("tenant").agg(
        F.sum("supporters").alias("everyone")
    )
    band = F.call_function("div", num_bands * F.col("gave_less"), F.col("everyone")) + 1
    band_lookup = join_on(cumulative_counts, tenant_totals, ["tenant"]).select(
        "tenant", "money", band.cast("int").alias("value_band")
    )
    return salted_join(profiles, band_lookup, ["tenant", "money"])


def identity_clusters(participants: DataFrame) -> DataFrame:
    """Cluster a tenant's sign-ups that share a phone or an email, directly or transitively.

    Returns each participant's ``cluster_id`` (the smallest id in its cluster) and ``cluster_size``. To avoid a
    pairwise self-join, each contact is represented by the smallest id that uses it, and each sign-up only adds
    an edge between its phone and email nodes. A phone shared by millions of sign-ups is therefore a single node.
    """
    contacts = participants.select(
        "tenant",
        "id",
        participant.normalized_phone().alias("phone"),
        participant.normalized_email().alias("email"),
    )
    # Phones are all digits and emails contain '@', so they can share a column without collisions.
    exploded_contacts = contacts.select(
        "tenant", "id", F.explode(F.array("phone", "email")).alias("contact")
    ).dropna()
    contact_nodes = exploded_contacts.groupBy("tenant", "contact").agg(
        F.min("id").alias("node")
    )
    edges = checkpoint(
        salted_join(exploded_contacts, contact_nodes, ["tenant", "contact"])
        .groupBy("tenant", "id")
        .agg(F.min("node").alias("a"), F.max("node").alias("b"))
    )
    components = connected_components(edges.where("a != b")).withColumnRenamed(
        "node", "a"
    )
    members = checkpoint(
        salted_join(edges, components, ["tenant", "a"], "left").select(
            "tenant", "id", F.coalesce("component", "a").alias("component")
        )
    )
    clusters = members.groupBy("tenant", "component").agg(
        F.min("id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    singletons = contacts.where(
        F.col("phone").isNull() & F.col("email").isNull()
    ).select(
        "tenant", "id", F.col("id").alias("cluster_id"), F.lit(1).alias("cluster_size")
    )
    return (
        salted_join(members, clusters, ["tenant", "component"])
        .drop("component")
        .unionByName(singletons)
    )


def recurring_churn(participants: DataFrame, changes: DataFrame) -> DataFrame:
    """Count new, churned and end-of-week active recurring supporters per tenant and week, with the churn rate."""
    recurring = F.col("recurring")
    is_recurring = participant.is_recurring() & ~participant.is_delete()
    versions = get_changed_versions(
        participants, changes, is_recurring.alias("recurring")
    )
    weekly_counts = (
        order_versions(versions)
        .with_previous("was_recurring", recurring)
        .rows.where(
            F.col("changed_at").isNotNull()
            & (recurring != F.coalesce("was_recurring", F.lit(False)))
        )
        .groupBy("tenant", week_start(F.col("changed_at")).alias("week_start"))
        .agg(
            F.count_if(recurring).alias("started"),
            F.count_if(~recurring).alias("stopped"),
        )
    )
    initial_counts = participants.groupBy("tenant").agg(
        F.count_if(participant.is_recurring()).alias("at_first")
    )
    net_growth = F.col("started") - F.col("stopped")
    cumulative_growth = F.sum(net_growth).over(
        Window.partitionBy("tenant").orderBy("week_start")
    )
    return (
        weekly_counts.join(initial_counts, "tenant", "left")
        .withColumn("active_at_end", F.zeroifnull("at_first") + cumulative_growth)
        .withColumn(
            "churn_rate", F.try_divide("stopped", F.col("active_at_end") - net_growth)
        )
        .drop("at_first")
    )


def monthly_sms_usage(views: DataFrame, participants: DataFrame) -> DataFrame:
    """Compute billable SMS parts per tenant and sign-up month, alongside the per-view total shown in reports."""
    view_counts = views.groupBy("tenant", F.col("participant_id").alias("id")).agg(
        F.count("*").alias("views")
    )
    is_malformed = F.col("report_download_email").isNotNull() & ~F.col("is_json")
    return (
        with_sms_parts(participants)
        .withColumn("unreadable", is_malformed)
        .join(view_counts, ["tenant", "id"], "left")
        .groupBy("tenant", month_start(F.col("created")).alias("month"))
        .agg(
            F.count("*").alias("recipients"),
            F.sum("json_parts").alias("json_parts"),
            sum_or_zero("sms_parts").alias("column_parts"),
            F.sum("total_parts").alias("total_parts"),
            F.count_if("unreadable").alias("unreadable_texts"),
            sum_or_zero(F.col("total_parts") * F.col("views")).alias("per_view_parts"),
        )
    )
