"""Compute anomaly scores for participants from their views, sign-ups and gift cards.

Each signal is a count. Its surprisal is the negative log of its empirical tail probability: the fraction of all
participants whose count is at least as high. The score is the sum of the surprisals, as in Li et al., "ECOD"
(IEEE TKDE 2022), but for upper tails only. It needs no labels or thresholds, and reports the top contributing signal.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkledger.functions import participant
from linkledger.functions.times import time_bucket
from linkledger.operators.skew import salted_join
from linkledger.operators.visitors import (
    PERSON,
    key_by_participant_id,
    get_campaign_visitors,
)
from linkledger.session import materialize

SIGNALS = (
    "views",
    "peak_minute_views",
    "campaigns",
    "phone_signups",
    "phone_cards",
    "phone_unpaid_cards",
)


def behaviour_signals(views: DataFrame, participants: DataFrame) -> DataFrame:
    """Compute each participant's signals. Phone signals aggregate over all sign-ups with the same phone number."""
    view_stats = (
        views.dropna(subset="participant_id")
        .groupBy(*PERSON, time_bucket(F.col("created"), 60).alias("minute"))
        .agg(F.count("*").alias("views"))
        .groupBy(*PERSON)
        .agg(
            F.sum("views").alias("views"),
            F.max(F.when(F.col("minute").isNotNull(), F.col("views"))).alias(
                "peak_minute_views"
            ),
        )
    )
    campaign_counts = (
        get_campaign_visitors(views)
        .groupBy(*PERSON)
        .agg(F.count("*").alias("campaigns"))
    )

    # Fall back to the participant ID so that participants without a valid phone are not grouped together.
    phone_key = F.coalesce(
        participant.normalized_phone(), F.concat(F.lit("#"), F.col("id").cast("string"))
    )
    signups = key_by_participant_id(
        participants,
        phone_key.alias("holder"),
        participant.has_coupon().alias("has_coupon"),
        participant.is_paid().alias("is_paid"),
    )
    phone_stats = signups.groupBy("tenant", "holder").agg(
        F.count("*").alias("phone_signups"),
        F.count_if("has_coupon").alias("phone_cards"),
        F.count_if(F.col("has_coupon") & ~F.col("is_paid")).alias("phone_unpaid_cards"),
    )
    return (
        salted_join(signups, phone_stats, ["tenant", "holder"])
        .join(view_stats, list(PERSON), "left")
        .join(campaign_counts, list(PERSON), "left")
        .select(*PERSON, *SIGNALS)
        .fillna(0)
    )


def suspicion_scores(signals: DataFrame) -> DataFrame:
    """Add ``score`` and ``main_signal``. ``main_signal`` is null when every signal has zero surprisal."""
    signals = materialize(signals)
    # Counts that sum to n take fewer than sqrt(2n) distinct values, which bounds the window and broadcast sizes.
    signal_window = Window.partitionBy("signal")
    tail_count = F.sum("count").over(signal_window.orderBy(F.desc("value")))
    surprisals = materialize(
        signals.unpivot([], list(SIGNALS), "signal", "value")
        .groupBy("signal", "value")
        .count()
        .withColumn("surprise", F.log(F.sum("count").over(signal_window) / tail_count))
    )
    scored = signals
    for name in SIGNALS:
        lookup = surprisals.where(F.col("signal") == name).select(
            F.col("value").alias(name),
            F.struct("surprise", "signal").alias(f"of_{name}"),
        )
        scored = scored.join(F.broadcast(lookup), name)
    contributions = [F.col(f"of_{name}") for name in SIGNALS]
    top_contribution = F.greatest(*contributions)
    return scored.select(
        *signals.columns,
        sum(contribution["surprise"] for contribution in contributions).alias("score"),
        F.when(top_contribution["surprise"] > 0, top_contribution["signal"]).alias(
            "main_signal"
        ),
    )
