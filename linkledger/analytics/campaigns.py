"""Lifetime campaign and link metrics. Unlike the daily report, these count each participant once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkledger.functions import participant
from linkledger.functions.aggregates import sum_money, sum_views_where
from linkledger.functions.links import is_named
from linkledger.operators.joins import join_on
from linkledger.operators.ordered import with_position
from linkledger.operators.visitors import (
    CAMPAIGN_KEY,
    LINK_KEY,
    key_by_participant_id,
    get_campaign_visitors,
    inner_join_participants,
    extract_participant_facts,
    aggregate_views_per_visitor,
    with_link,
    left_join_participants,
)
from linkledger.session import checkpoint


def metrics_rollup(views: DataFrame, participants: DataFrame) -> DataFrame:
    """Roll up views, visitors, leads, payers and revenue by ``level``: 'link', 'campaign', 'tenant' and 'all'."""
    participant_cols = (
        "tenant",
        "participant_id",
        "matched",
        "is_lead",
        "is_paid",
        "paid_amount",
    )
    link_cols = (*participant_cols, "campaign_id", "link")
    level = (
        F.when(F.grouping("campaign_id") == 1, "tenant")
        .when(F.grouping("link") == 1, "campaign")
        .otherwise("link")
    )
    visitors_by_level = (
        left_join_participants(
            aggregate_views_per_visitor(views, *LINK_KEY),
            extract_participant_facts(participants),
        )
        .groupingSets(
            [link_cols, (*participant_cols, "campaign_id"), participant_cols],
            *link_cols,
        )
        .agg(level.alias("level"), F.sum("views").alias("views"))
    )
    # A participant belongs to only one tenant, so tenant-level rows can be reused for the 'all' level.
    levels = F.when(F.col("level") == "tenant", F.lit(["tenant", "all"])).otherwise(
        F.array("level")
    )
    return (
        visitors_by_level.withColumn("level", F.explode(levels))
        .withColumn("tenant", F.when(F.col("level") != "all", F.col("tenant")))
        .groupBy("level", *LINK_KEY)
        .agg(
            F.sum("views").alias("views"),
            F.count("matched").alias("visitors"),
            F.count_if("is_lead").alias("leads"),
            F.count_if("is_paid").alias("paid_leads"),
            sum_money("paid_amount").alias("money"),
        )
    )


def top_links(views: DataFrame, participants: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each campaign's top named links by revenue, with their share of the campaign's total views."""
    views = views.dropna(subset="campaign_id")
    rank_window = Window.partitionBy(*CAMPAIGN_KEY).orderBy(
        F.desc("money"), F.desc("views"), "link"
    )
    visitors = aggregate_views_per_visitor(
        views.where(is_named(F.col("view_r"))), *LINK_KEY
    )
    # Spark pushes the row_number limit below the shuffle, so no single task receives all of a campaign's links.
    ranked_links = (
        left_join_participants(visitors, extract_participant_facts(participants))
        .groupBy(*LINK_KEY)
        .agg(
            F.sum("views").alias("views"),
            F.count_if("is_paid").alias("paid_leads"),
            sum_money("paid_amount").alias("money"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
    )
    campaign_views = views.groupBy(*CAMPAIGN_KEY).agg(
        F.count("*").alias("campaign_views")
    )
    view_share = F.col("views") / F.col("campaign_views")
    return ranked_links.join(campaign_views, list(CAMPAIGN_KEY)).select(
        *CAMPAIGN_KEY,
        "place",
        "link",
        "views",
        "paid_leads",
        "money",
        view_share.alias("view_share"),
    )


def funnel(views: DataFrame, participants: DataFrame) -> DataFrame:
    """Count each campaign's visitors at each funnel stage. Every stage is a subset of the previous one."""
    is_lead = F.col("is_lead")
    is_paid_lead = is_lead & F.col("is_paid")
    visitors = aggregate_views_per_visitor(
        views.dropna(subset="campaign_id"), *CAMPAIGN_KEY
    )
    return (
        left_join_participants(visitors, extract_participant_facts(participants))
        .groupBy(*CAMPAIGN_KEY)
        .agg(
            F.sum("views").alias("views"),
            sum_views_where(F.col("matched").isNull()).alias("unknown_views"),
            F.count("matched").alias("visitors"),
            F.count_if(is_lead).alias("leads"),
            F.count_if(is_paid_lead | (is_lead & F.col("is_abandoned"))).alias(
                "attempted"
            ),
            F.count_if(is_paid_lead).alias("paid"),
            F.count_if(is_paid_lead & F.col("is_recurring")).alias("recurring"),
        )
        .withColumn("completion_rate", F.try_divide("paid", "attempted"))
    )


def conversion_lift(views: DataFrame, participants: DataFrame) -> DataFrame:
    """Compare each entry link's conversion rate with the rest of its campaign using a two-proportion z-test."""
    entry_links = (
        with_link(views)
        .dropna(subset=["created", "campaign_id"])
        .groupBy(*CAMPAIGN_KEY, "participant_id")
        .agg(F.min(F.struct("created", "link"))["link"].alias("link"))
    )
    link_counts = checkpoint(
        inner_join_participants(entry_links, extract_participant_facts(participants))
        .groupBy(*LINK_KEY)
        .agg(F.count("*").alias("visitors"), F.count_if("is_paid").alias("payers"))
    )
    campaign_totals = link_counts.groupBy(*CAMPAIGN_KEY).agg(
        F.sum("visitors").alias("all_visitors"), F.sum("payers").alias("all_payers")
    )
    other_visitors = F.col("all_visitors") - F.col("visitors")
    other_payers = F.col("all_payers") - F.col("payers")
    lift = F.col("payers") / F.col("visitors") - F.try_divide(
        other_payers, other_visitors
    )
    pooled_rate = F.col("all_payers") / F.col("all_visitors")
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * (1 / F.col("visitors") + F.try_divide(F.lit(1), other_visitors))
    )
    return join_on(link_counts, campaign_totals, CAMPAIGN_KEY).select(
        *link_counts.columns,
        other_visitors.alias("other_visitors"),
        other_payers.alias("other_payers"),
        lift.alias("lift"),
        F.try_divide(lift, F.sqrt(variance)).alias("z_score"),
    )


def audience_overlap(
    views: DataFrame, participants: DataFrame, block_campaigns: int = 128
) -> DataFrame:
    """Compute audience sizes, overlap and Jaccard index for each pair of a tenant's campaigns that share a phone.

    Campaign pairs are never generated per phone. Instead, each phone's campaigns are split into blocks, identical
    block pairs are aggregated with a count, and only those are exploded into campaign pairs, all of which appear
    in the result. This avoids skew: even a phone that appears in every campaign is spread across many tasks.
    """
    phones = key_by_participant_id(
        participants, participant.normalized_phone().alias("phone")
    ).dropna(subset="phone")
    members = (
        inner_join_participants(get_campaign_visitors(views), phones)
        .select(*CAMPAIGN_KEY, "phone")
        .distinct()
    )
    members = with_position(members, ["tenant", "phone"], ["campaign_id"])
    audience_sizes = members.groupBy(*CAMPAIGN_KEY).agg(F.count("*").alias("audience"))
    by_block = members.groupBy(
        "tenant", "phone", F.ceil(F.col("position") / block_campaigns).alias("block")
    )
    blocks = by_block.agg(
        F.sort_array(F.collect_list("campaign_id")).alias("ours")
    ).drop("block")
    campaign_pairs = (
        join_on(blocks, blocks.withColumnRenamed("ours", "theirs"), ["tenant", "phone"])
        .where(F.array_min("ours") < F.array_max("theirs"))
        .groupBy("tenant", "ours", "theirs")
        .agg(F.count("*").alias("phones"))
        .withColumn("campaign_a", F.explode("ours"))
        .withColumn("campaign_b", F.explode("theirs"))
        .where("campaign_a < campaign_b")
        .groupBy("tenant", "campaign_a", "campaign_b")
        .agg(F.sum("phones").alias("shared"))
    )
    for side in "ab":
        sizes = audience_sizes.withColumnsRenamed(
            {"campaign_id": f"campaign_{side}", "audience": f"audience_{side}"}
        )
        campaign_pairs = join_on(campaign_pairs, sizes, ["tenant", f"campaign_{side}"])
    jaccard = F.col("shared") / (
        F.col("audience_a") + F.col("audience_b") - F.col("shared")
    )
    return campaign_pairs.select(
        "tenant",
        "campaign_a",
        "campaign_b",
        "audience_a",
        "audience_b",
        "shared",
        jaccard.alias("jaccard"),
    )


def game_leaderboard(
    views: DataFrame, participants: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each campaign's top players by highest score, then lowest time spent. Ties share a rank.

    The window ranks distinct results rather than players, so even a tie among millions of players is a single row.
    """
    players = key_by_participant_id(
        participants, participant.game_score().alias("score"), "time_spent"
    ).dropna(subset="score")
    entries = checkpoint(inner_join_participants(get_campaign_visitors(views), players))
    result_keys = [*CAMPAIGN_KEY, "score", "time_spent"]
    rank_window = Window.partitionBy(*CAMPAIGN_KEY).orderBy(
        F.desc("score"), F.asc_nulls_last("time_spent")
    )
    top_results = (
        entries.groupBy(*result_keys)
        .agg(F.count("*").alias("tied"))
        .withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= top_n)
        .withColumn("place", F.sum("tied").over(rank_window) - F.col("tied") + 1)
        .where(F.col("place") <= top_n)
        .join(
            entries.groupBy(*CAMPAIGN_KEY).agg(F.count("*").alias("players")),
            list(CAMPAIGN_KEY),
        )
    )
    return join_on(entries, top_results, result_keys).select(
        *CAMPAIGN_KEY, "participant_id", "place", "score", "time_spent", "players"
    )
