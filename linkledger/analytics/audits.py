"""Audits of source data quality, report overcounting and gift card abuse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.functions import participant
from linkledger.functions.aggregates import sum_or_zero, sum_money, sum_views_where
from linkledger.functions.links import TOTAL, is_named
from linkledger.functions.times import in_last_second
from linkledger.operators.metrics import CAMPAIGN_DAY, compute_link_metrics
from linkledger.operators.totals import compute_campaign_totals
from linkledger.operators.visitors import (
    CAMPAIGN_KEY,
    PERSON,
    key_by_participant_id,
    inner_join_participants,
    extract_participant_facts,
)
from linkledger.schemas import MONEY, PAGE_VIEWS


def source_quality(views: DataFrame, participants: DataFrame) -> DataFrame:
    """Count the source rows that the report drops, hides or miscounts, per tenant.

    The checks are independent, so a row can count toward more than one.
    """
    created, link = F.col("created"), F.col("view_r")
    view_counts = {
        "view_rows": F.sum("views"),
        "repeated_views": F.sum(F.col("views") - 1),
        "undated_views": sum_views_where(created.isNull()),
        "last_second_views": sum_views_where(in_last_second(created)),
        "no_campaign_views": sum_views_where(F.coalesce("campaign_id", F.lit(0)) == 0),
        "blank_link_views": sum_views_where(~is_named(link)),
        "total_link_views": sum_views_where(link.contains(TOTAL)),
        "anonymous_views": sum_views_where(F.col("participant_id").isNull()),
    }
    visitor_counts = (
        views.groupBy(*PAGE_VIEWS.names)
        .agg(F.count("*").alias("views"))
        .groupBy(*PERSON)
        .agg(*(count.alias(name) for name, count in view_counts.items()))
    )
    participant_facts = extract_participant_facts(
        participants, (F.trim("status") != F.col("status")).alias("padded")
    )
    is_orphaned = F.col("participant_id").isNotNull() & F.col("matched").isNull()
    return (
        visitor_counts.join(participant_facts, list(PERSON), "full")
        .groupBy("tenant")
        .agg(
            *(sum_or_zero(name).alias(name) for name in view_counts),
            sum_or_zero(F.when(is_orphaned, F.col("view_rows"))).alias(
                "dangling_views"
            ),
            F.count("matched").alias("participant_rows"),
            F.count_if(F.col("view_rows").isNull()).alias("unseen_participants"),
            F.count_if(F.col("is_paid") & F.col("paid_amount").isNull()).alias(
                "paid_without_amount"
            ),
            F.count_if("padded").alias("padded_statuses"),
        )
    )


def overcount(views: DataFrame, participants: DataFrame) -> DataFrame:
    """Compare each campaign's reported totals for the windowed ``views`` with totals deduplicated by participant."""
    reported_totals = compute_campaign_totals(compute_link_metrics(views, participants))
    visitors = views.select(*CAMPAIGN_DAY, "participant_id").distinct()
    deduplicated_totals = (
        inner_join_participants(visitors, extract_participant_facts(participants))
        .groupBy(*CAMPAIGN_DAY)
        .agg(
            F.count_if("is_lead").alias("true_leads"),
            F.count_if("is_paid").alias("true_paid_leads"),
            F.sum("paid_amount").alias("true_money"),
            F.avg("time_spent").alias("true_engagement_seconds"),
        )
    )
    true_money = F.zeroifnull("true_money").cast(MONEY)
    return reported_totals.join(deduplicated_totals, list(CAMPAIGN_DAY), "left").select(
        *CAMPAIGN_DAY,
        F.col("leads").alias("reported_leads"),
        F.zeroifnull("true_leads").alias("true_leads"),
        F.col("paid_leads").alias("reported_paid_leads"),
        F.zeroifnull("true_paid_leads").alias("true_paid_leads"),
        F.col("money_received").alias("reported_money"),
        true_money.alias("true_money"),
        (F.col("money_received") - true_money).alias("money_gap"),
        "true_engagement_seconds",
    )


def giftcard_abuse(views: DataFrame, participants: DataFrame) -> DataFrame:
    """Find phone numbers that received multiple gift cards in one campaign, or any card without paying.

    Each card is attributed to the first campaign its participant viewed, so it is counted only once.
    """
    gift_cards = key_by_participant_id(
        participants.where(participant.has_coupon()),
        participant.normalized_phone().alias("phone"),
        participant.is_paid().alias("is_paid"),
        participant.paid_amount().alias("paid_amount"),
    ).dropna(subset="phone")
    first_views = (
        views.dropna(subset="campaign_id")
        .groupBy(*CAMPAIGN_KEY, "participant_id")
        .agg(F.min("created").alias("created"))
    )
    nulls_last_key = F.struct(F.col("created").isNull(), "created", "campaign_id")
    return (
        inner_join_participants(first_views, gift_cards)
        .groupBy(*gift_cards.columns)
        .agg(F.min(nulls_last_key)["campaign_id"].alias("campaign_id"))
        .groupBy(*CAMPAIGN_KEY, "phone")
        .agg(
            F.count("*").alias("cards"),
            F.count_if(~F.col("is_paid")).alias("unpaid_cards"),
            sum_money("paid_amount").alias("money"),
        )
        .where((F.col("cards") > 1) | (F.col("unpaid_cards") > 0))
    )
