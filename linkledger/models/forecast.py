"""Forecast each campaign's daily views."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkledger.analytics.trends import daily_views
from linkledger.operators.visitors import CAMPAIGN_KEY
from linkledger.session import checkpoint

# Lookback windows for estimating weekly seasonality and each campaign's level.
_SEASONALITY_DAYS = 28
_LEVEL_DAYS = (3, 7)

# Campaign traffic decays after launch, so the level is multiplied by this factor for each day ahead.
_DAILY_DAMPING_FACTOR = 0.97


def _explode_date_range(start: date, first_offset: int, last_offset: int) -> Column:
    return F.explode(
        F.sequence(
            F.date_add(F.lit(start), first_offset),
            F.date_add(F.lit(start), last_offset),
        )
    )


def forecast_views(views: DataFrame, start: date, horizon_days: int = 7) -> DataFrame:
    """Return daily ``forecast_views`` and ``actual_views`` for ``horizon_days`` days from ``start``.

    Covers campaigns with views before ``start``. The forecast is the campaign's damped recent level times the
    weekly seasonality across all campaigns. Both use medians, so a one-day spike from a broadcast distorts neither,
    and a mostly inactive campaign is forecast as 0.
    """
    daily_counts = checkpoint(daily_views(views))
    history = daily_counts.where(F.col("day") < start)
    age_days = F.datediff(F.lit(start), "day")
    # At most seven rows, so safe to broadcast. Adding 1 below avoids a zero factor for weekdays with no traffic.
    seasonality = F.broadcast(
        history.where(age_days <= _SEASONALITY_DAYS)
        .groupBy("day")
        .agg(F.sum("views").alias("views"))
        .groupBy(F.weekday("day").alias("weekday"))
        .agg(F.median("views").alias("typical"))
    )

    def with_views_and_seasonality(
        campaign_days: DataFrame, counts: DataFrame
    ) -> DataFrame:
        return (
            campaign_days.join(counts, [*CAMPAIGN_KEY, "day"], "left")
            .withColumn("weekday", F.weekday("day"))
            .join(seasonality, "weekday", "left")
            .withColumns(
                {"views": F.zeroifnull("views"), "rhythm": F.zeroifnull("typical") + 1}
            )
        )

    recent_days = (
        history.select(*CAMPAIGN_KEY)
        .distinct()
        .withColumn("day", _explode_date_range(start, -max(_LEVEL_DAYS), -1))
    )
    medians = [
        F.median(F.when(age_days <= lookback, F.col("views") / F.col("rhythm")))
        for lookback in _LEVEL_DAYS
    ]
    levels = (
        with_views_and_seasonality(recent_days, history)
        .groupBy(*CAMPAIGN_KEY)
        .agg((sum(medians) / len(medians)).alias("level"))
    )
    return with_views_and_seasonality(
        levels.withColumn("day", _explode_date_range(start, 0, horizon_days - 1)),
        daily_counts,
    ).select(
        *CAMPAIGN_KEY,
        "day",
        (
            F.col("level")
            * F.pow(_DAILY_DAMPING_FACTOR, 1 - age_days)
            * F.col("rhythm")
        ).alias("forecast_views"),
        F.col("views").alias("actual_views"),
    )
