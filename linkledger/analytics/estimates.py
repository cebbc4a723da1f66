"""Approximate metrics based on sketches: bounded-size summaries that can be stored and merged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkledger.functions.times import month_start, week_start
from linkledger.operators.visitors import (
    CAMPAIGN_KEY,
    LINK_KEY,
    key_by_participant_id,
    get_campaign_visitors,
    inner_join_participants,
    extract_participant_facts,
    aggregate_views_per_visitor,
    left_join_participants,
)

# Each HyperLogLog (HLL) sketch has at most 2^14 registers (16 KB), giving a standard error of 0.8%.
_SKETCH_BITS = 14

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000

# With this many counters, the error in a link's estimated views is well under 1% of its tenant's views.
_MAX_TRACKED_LINKS = 1000


def _hll_sketch_if(flag_col: str, value_col: str) -> Column:
    """Build an HLL sketch of the non-null ``value_col`` values in rows where ``flag_col`` is true.

    Values are hashed first because the sketch ignores empty strings.
    """
    return F.hll_sketch_agg(
        F.when(F.col(flag_col) & F.col(value_col).isNotNull(), F.xxhash64(value_col)),
        _SKETCH_BITS,
    )


def link_reach(views: DataFrame, participants: DataFrame) -> DataFrame:
    """Return each link's exact lifetime views and HLL estimates of the report's four distinct counts."""
    sketches = {
        "leads": _hll_sketch_if("is_lead", "participant_id"),
        "paid_leads": _hll_sketch_if("is_paid", "participant_id"),
        "unique_leads": _hll_sketch_if("is_paid", "telephone"),
        "recuring_leads": _hll_sketch_if("is_recurring", "telephone"),
    }
    return (
        left_join_participants(
            aggregate_views_per_visitor(views, *LINK_KEY),
            extract_participant_facts(participants, "telephone"),
        )
        .groupBy(*LINK_KEY)
        .agg(
            F.sum("views").alias("views"),
            *(
                F.hll_sketch_estimate(sketch).alias(name)
                for name, sketch in sketches.items()
            ),
        )
    )


def daily_reach_summaries(views: DataFrame, participants: DataFrame) -> DataFrame:
    """Aggregate exact ``views`` and a mergeable ``lead_sketch`` per campaign and day."""
    visitors = aggregate_views_per_visitor(
        views.dropna(subset="created"), *CAMPAIGN_KEY, F.to_date("created").alias("day")
    )
    return (
        left_join_participants(visitors, extract_participant_facts(participants))
        .groupBy(*CAMPAIGN_KEY, "day")
        .agg(
            F.sum("views").alias("views"),
            _hll_sketch_if("is_lead", "participant_id").alias("lead_sketch"),
        )
    )


def reach_by_period(daily_summaries: DataFrame) -> DataFrame:
    """Roll up daily summaries into each tenant's views and estimated leads by 'week', 'month' and 'all' time."""
    starts = {
        "week": week_start(F.col("day")),
        "month": month_start(F.col("day")),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(name).alias("period"), start.alias("period_start"))
        for name, start in starts.items()
    ]
    return (
        daily_summaries.select(
            "tenant", "views", "lead_sketch", F.inline(F.array(*periods))
        )
        .groupBy("tenant", "period", "period_start")
        .agg(
            F.sum("views").alias("views"),
            F.hll_sketch_estimate(F.hll_union_agg("lead_sketch")).alias("leads"),
        )
    )


def engagement_quantiles(views: DataFrame, participants: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of participants' time spent, per campaign."""
    durations = key_by_participant_id(participants, "time_spent").dropna(
        subset="time_spent"
    )
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "time_spent", [pct / 100 for pct in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        inner_join_participants(get_campaign_visitors(views), durations)
        .groupBy(*CAMPAIGN_KEY)
        .agg(
            F.count("*").alias("participants"),
            *(
                quantiles[i].alias(f"p{pct}_seconds")
                for i, pct in enumerate(percentiles)
            ),
            F.max("time_spent").alias("max_seconds"),
        )
    )


def heavy_hitter_links(views: DataFrame) -> DataFrame:
    """Find link names with at least 2% of their tenant's views. Links below 1% are never returned.

    A per-tenant frequent-items sketch avoids shuffling the long tail of links. Its error is below 0.5%, so a
    1.5% threshold satisfies both bounds, and fewer than 100 links can reach it.
    """
    top_k_links = F.call_function(
        "approx_top_k", F.col("view_r"), F.lit(100), F.lit(_MAX_TRACKED_LINKS)
    )
    return (
        views.groupBy("tenant")
        .agg(top_k_links.alias("frequent"), F.count("*").alias("tenant_views"))
        .select(
            "tenant",
            F.inline("frequent").alias("link", "estimated_views"),
            "tenant_views",
        )
        .where(F.col("estimated_views") >= 0.015 * F.col("tenant_views"))
    )
