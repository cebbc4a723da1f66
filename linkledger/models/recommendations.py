"""Recommend campaigns to supporters. A supporter is identified by tenant and valid phone number.

A campaign's score is the probability that the supporter views it next: the transition probability from their
last viewed campaign, smoothed towards the campaign's current popularity within the tenant.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkledger.functions import participant
from linkledger.functions.times import start_of_day
from linkledger.operators.joins import join_on
from linkledger.operators.ordered import with_position
from linkledger.operators.visitors import (
    CAMPAIGN_KEY,
    key_by_participant_id,
    inner_join_participants,
    aggregate_views_per_visitor,
)
from linkledger.session import checkpoint

_SUPPORTER_KEYS = ("tenant", "phone")
_CONTEXT_KEYS = ("tenant", "last_campaign")

# Half-life of the exponential decay applied to ``interest``.
_HALF_LIFE_DAYS = 4

# Weight of the popularity prior, as a number of undecayed campaign-to-campaign transitions.
_PRIOR_TRANSITIONS = 20


def _build_view_histories(
    views: DataFrame, participants: DataFrame, cutoff: date
) -> DataFrame:
    """Return one row per supporter and campaign viewed before ``cutoff``, with ``last_view`` and ``interest``."""
    past_views = views.where(
        F.col("campaign_id").isNotNull() & (F.col("created") < start_of_day(cutoff))
    )
    phones = key_by_participant_id(
        participants, participant.normalized_phone().alias("phone")
    ).dropna(subset="phone")
    half_lives = F.least(
        F.datediff(F.lit(cutoff), F.to_date("last_view")) / _HALF_LIFE_DAYS, F.lit(100)
    )
    return (
        inner_join_participants(
            aggregate_views_per_visitor(past_views, *CAMPAIGN_KEY), phones
        )
        .groupBy(*_SUPPORTER_KEYS, "campaign_id")
        .agg(F.max("last_view").alias("last_view"))
        .withColumn("interest", F.pow(0.5, half_lives))
    )


def _rank_by_score(
    df: DataFrame, group_keys: tuple[str, ...], score_col: str
) -> DataFrame:
    return with_position(
        df.withColumn("_worse", -F.col(score_col)),
        group_keys,
        ["_worse", "campaign_id"],
    ).drop("_worse")


def _fetch_top_ranked(
    requests: DataFrame, ranking: DataFrame, group_keys: tuple[str, ...]
) -> DataFrame:
    """Join each request to the top ``depth`` entries of its group's ranking, using an equi-join on position."""
    requested_positions = requests.withColumn(
        "position", F.explode(F.sequence(F.lit(1).cast("long"), "depth"))
    )
    return join_on(requested_positions, ranking, [*group_keys, "position"])


def _rank_next_campaigns(histories: DataFrame, supporters: DataFrame) -> DataFrame:
    """Rank candidate campaigns by ``score`` for each last campaign, to the maximum depth its supporters need.

    A campaign with no observed transition is scored on popularity alone, so it can't be recommended if its
    popularity rank is beyond that depth. Pruning these candidates does not change the recommendations.
    """
    campaign_interest = histories.groupBy(*CAMPAIGN_KEY).agg(
        F.sum("interest").alias("interest")
    )
    tenant_interest = campaign_interest.groupBy("tenant").agg(
        F.sum("interest").alias("all_interest")
    )
    popularity = join_on(campaign_interest, tenant_interest, ["tenant"]).select(
        *CAMPAIGN_KEY, (F.col("interest") / F.col("all_interest")).alias("popularity")
    )
    popularity_ranking = _rank_by_score(popularity, ("tenant",), "popularity")

    supporter_window = Window.partitionBy(*_SUPPORTER_KEYS).orderBy(
        "last_view", "campaign_id"
    )
    transitions = histories.withColumn(
        "last_campaign", F.lag("campaign_id").over(supporter_window)
    ).dropna(subset="last_campaign")
    contexts = supporters.groupBy(*_CONTEXT_KEYS).agg(F.max("depth").alias("depth"))
    candidates = checkpoint(
        _fetch_top_ranked(contexts, popularity_ranking, ("tenant",))
        .select(*_CONTEXT_KEYS, "campaign_id", F.lit(0.0).alias("interest"))
        .unionByName(transitions.select(*_CONTEXT_KEYS, "campaign_id", "interest"))
        .groupBy(*_CONTEXT_KEYS, "campaign_id")
        .agg(F.sum("interest").alias("moves"))
    )
    outgoing_totals = candidates.groupBy(*_CONTEXT_KEYS).agg(
        F.sum("moves").alias("all_moves")
    )
    score = (F.col("moves") + _PRIOR_TRANSITIONS * F.col("popularity")) / (
        F.col("all_moves") + _PRIOR_TRANSITIONS
    )
    candidate_stats = join_on(
        join_on(candidates, outgoing_totals, _CONTEXT_KEYS),
        popularity_ranking,
        CAMPAIGN_KEY,
    )
    return _rank_by_score(
        candidate_stats.select(*_CONTEXT_KEYS, "campaign_id", score.alias("score")),
        _CONTEXT_KEYS,
        "score",
    )


def recommend_campaigns(
    views: DataFrame, participants: DataFrame, cutoff: date, top_k: int = 3
) -> DataFrame:
    """Return the ``top_k`` campaigns each supporter has not yet viewed, using only views before ``cutoff``."""
    histories = checkpoint(_build_view_histories(views, participants, cutoff))
    # This depth leaves enough candidates even if all of a supporter's already viewed campaigns rank highest.
    supporters = histories.groupBy(*_SUPPORTER_KEYS).agg(
        F.max(F.struct("last_view", "campaign_id"))["campaign_id"].alias(
            "last_campaign"
        ),
        (F.count("*") + top_k).alias("depth"),
    )
    return (
        _fetch_top_ranked(
            supporters, _rank_next_campaigns(histories, supporters), _CONTEXT_KEYS
        )
        .join(histories, [*_SUPPORTER_KEYS, "campaign_id"], "left_anti")
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy(*_SUPPORTER_KEYS).orderBy("position")
            ),
        )
        .where(F.col("place") <= top_k)
        .select(*_SUPPORTER_KEYS, "place", "campaign_id", "score")
    )
