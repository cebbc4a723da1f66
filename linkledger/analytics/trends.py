"""Time series of traffic, leads and revenue. Views with a null timestamp are excluded; a day's last second is included.

Every window function here runs over rows already aggregated by day, week or hour, so partition size is
bounded by the date range, even for a heavily skewed campaign or participant.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkledger.functions import participant
from linkledger.functions.aggregates import sum_or_zero, sum_money, sum_views_where
from linkledger.functions.times import week_start
from linkledger.operators.visitors import (
    CAMPAIGN_KEY,
    PERSON,
    key_by_participant_id,
    inner_join_participants,
    extract_participant_facts,
    aggregate_views_per_visitor,
    left_join_participants,
)

_HOURS_PER_WEEK = 7 * 24


def _campaign_views(views: DataFrame) -> DataFrame:
    return views.dropna(subset=["created", "campaign_id"]).withColumn(
        "day", F.to_date("created")
    )


def daily_views(views: DataFrame) -> DataFrame:
    """Count ``views`` per campaign and ``day``. Days without views are omitted."""
    return (
        _campaign_views(views)
        .groupBy(*CAMPAIGN_KEY, "day")
        .agg(F.count("*").alias("views"))
    )


def weekly_trend(views: DataFrame, participants: DataFrame) -> DataFrame:
    """Compute weekly metrics per campaign, including the change in views from the previous calendar week."""
    week = F.col("week_start")
    visitors = aggregate_views_per_visitor(
        _campaign_views(views),
        *CAMPAIGN_KEY,
        week_start(F.col("day")).alias("week_start"),
    )
    week_window = Window.partitionBy(*CAMPAIGN_KEY).orderBy(week)
    previous_views = F.when(
        F.lag(week).over(week_window) == F.date_sub(week, 7),
        F.lag("views").over(week_window),
    ).otherwise(0)
    return (
        left_join_participants(visitors, extract_participant_facts(participants))
        .groupBy(*CAMPAIGN_KEY, week)
        .agg(
            F.sum("views").alias("views"),
            F.count_if("is_lead").alias("leads"),
            F.count_if("is_paid").alias("paid_leads"),
            sum_money("paid_amount").alias("money"),
        )
        .withColumns(
            {
                "conversion_pct": F.col("leads") / F.col("views") * 100,
                "previous_views": previous_views,
            }
        )
        .withColumn(
            "views_change_pct",
            F.try_divide(F.col("views") - F.col("previous_views"), "previous_views")
            * 100,
        )
    )


def running_totals(views: DataFrame, participants: DataFrame) -> DataFrame:
    """Compute daily new leads and revenue per campaign, with running totals. Participants are new on their first day."""
    first_day = F.min("day").over(Window.partitionBy(*CAMPAIGN_KEY, "participant_id"))
    visitors = aggregate_views_per_visitor(
        _campaign_views(views), *CAMPAIGN_KEY, "day"
    ).withColumn("new", F.col("day") == first_day)
    cumulative_window = Window.partitionBy(*CAMPAIGN_KEY).orderBy("day")
    total_cols = {
        "total_views": "views",
        "total_leads": "new_leads",
        "total_money": "new_money",
    }
    return (
        left_join_participants(visitors, extract_participant_facts(participants))
        .groupBy(*CAMPAIGN_KEY, "day")
        .agg(
            F.sum("views").alias("views"),
            F.count_if(F.col("new") & F.col("is_lead")).alias("new_leads"),
            sum_money(F.when(F.col("new"), F.col("paid_amount"))).alias("new_money"),
        )
        .withColumns(
            {
                name: F.sum(daily_col).over(cumulative_window)
                for name, daily_col in total_cols.items()
            }
        )
    )


def rolling_reach(
    views: DataFrame, participants: DataFrame, days: int = 7
) -> DataFrame:
    """Count exact distinct visitors, leads and paying phones over the last ``days``, per campaign and day with views.

    Each occurrence of a participant or phone counts from its day until the next occurrence, or until it
    leaves the window. It is expanded into +1 and -1 deltas whose running sum is the distinct count, so the
    cost is independent of the window length.
    """
    paying_phone = F.when(participant.is_paid(), F.col("telephone")).alias("phone")
    visitors = (
        _campaign_views(views).select(*CAMPAIGN_KEY, "day", "participant_id").distinct()
    )
    is_participant_row = F.col("of_person")
    next_seen_day = F.lead("day").over(
        Window.partitionBy(*CAMPAIGN_KEY, "participant_id", "phone").orderBy("day")
    )
    occurrences = (
        inner_join_participants(
            visitors, extract_participant_facts(participants, paying_phone)
        )
        .withColumn("of_person", F.explode(F.lit([True, False])))
        .where(is_participant_row | F.col("phone").isNotNull())
        .select(
            *CAMPAIGN_KEY,
            "day",
            F.when(is_participant_row, F.col("participant_id")).alias("participant_id"),
            F.when(~is_participant_row, F.col("phone")).alias("phone"),
            is_participant_row.cast("long").alias("visitors"),
            (is_participant_row & F.col("is_lead")).cast("long").alias("leads"),
            (~is_participant_row).cast("long").alias("unique_leads"),
        )
        .distinct()
        .withColumn("seen_again", next_seen_day)
    )
    metric_cols = ("views", "visitors", "leads", "unique_leads")
    expiry_day = F.least("seen_again", F.date_add("day", days))
    cumulative_window = Window.partitionBy(*CAMPAIGN_KEY).orderBy("day")
    return (
        occurrences.unionByName(daily_views(views), allowMissingColumns=True)
        .withColumn("step", F.explode(F.lit([1, -1])))
        .groupBy(
            *CAMPAIGN_KEY,
            F.when(F.col("step") == 1, F.col("day")).otherwise(expiry_day).alias("day"),
        )
        .agg(
            F.max("step").alias("step"),
            *(
                sum_or_zero(F.col("step") * F.col(name)).alias(name)
                for name in metric_cols
            ),
        )
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in metric_cols}
        )
        .where(F.col("step") == 1)
        .drop("step")
    )


def weekly_retention(views: DataFrame, participants: DataFrame) -> DataFrame:
    """Compute weekly cohort retention, assigning each participant to the week of their first view."""
    active_weeks = (
        views.dropna(subset="created")
        .select(*PERSON, week_start(F.col("created")).alias("week"))
        .distinct()
    )
    weeks_later = (F.datediff("week", "cohort_week") / 7).cast("int")
    return (
        inner_join_participants(active_weeks, key_by_participant_id(participants))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy(*PERSON)))
        .groupBy("tenant", "cohort_week", weeks_later.alias("weeks_later"))
        .agg(F.count("*").alias("active"))
        .withColumn(
            "cohort_size",
            F.max("active").over(Window.partitionBy("tenant", "cohort_week")),
        )
        .withColumn("retention", F.col("active") / F.col("cohort_size"))
    )


def hourly_profile(views: DataFrame, participants: DataFrame) -> DataFrame:
    """Count total and payer views per tenant for each of the 168 hours of the week. Weekday 1 is Monday."""
    hour_of_week = (F.weekday("created") * 24 + F.hour("created")).alias("slot")
    visitors = aggregate_views_per_visitor(
        views.dropna(subset="created"), "tenant", hour_of_week
    )
    tenant_profiles = (
        left_join_participants(visitors, extract_participant_facts(participants))
        .groupBy("tenant", "slot")
        .agg(
            F.sum("views").alias("views"),
            sum_views_where(F.col("is_paid")).alias("paid_views"),
        )
        .groupBy("tenant")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("slot", F.struct("views", "paid_views")))
            ).alias("slots"),
            F.sum("views").alias("all_views"),
            F.max("views").alias("peak_views"),
        )
    )
    slot_counts = F.try_element_at("slots", F.col("slot"))
    slot_views = F.zeroifnull(slot_counts["views"])
    return tenant_profiles.withColumn(
        "slot", F.explode(F.sequence(F.lit(0), F.lit(_HOURS_PER_WEEK - 1)))
    ).select(
        "tenant",
        (F.col("slot") / 24 + 1).cast("int").alias("weekday"),
        (F.col("slot") % 24).alias("hour"),
        slot_views.alias("views"),
        F.zeroifnull(slot_counts["paid_views"]).alias("paid_views"),
        (slot_views / F.col("all_views")).alias("view_share"),
        (slot_views == F.col("peak_views")).alias("is_peak"),
    )


def _zero_padded_median(counts: Column, size: int) -> Column:
    """Return the median of the ``counts`` array after padding it with zeros to ``size`` elements."""
    padded = F.concat(
        F.array_repeat(F.lit(0).cast("long"), size - F.size(counts)),
        F.sort_array(counts),
    )
    return (padded[(size - 1) // 2] + padded[size // 2]) / 2


def traffic_anomalies(
    views: DataFrame,
    end_date: date,
    baseline_days: int = 14,
    factor: float = 3,
    min_views: int = 10,
) -> DataFrame:
    """Find days through ``end_date`` when a campaign's views deviate from the baseline by more than ``factor`` times.

    The baseline is the median of the preceding ``baseline_days``, including days without views. The larger of
    the view count and the baseline must be at least ``min_views``. Rows are generated only for days near
    actual traffic, so an outlier timestamp far in the past does not inflate the row count.
    """
    view_count = F.col("views")
    baseline = F.col("baseline")
    is_spike = (view_count >= min_views) & (view_count > factor * baseline)
    is_drop = (baseline >= min_views) & (baseline > factor * view_count)
    return (
        daily_views(views)
        .withColumn("first_day", F.min("day").over(Window.partitionBy(*CAMPAIGN_KEY)))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(baseline_days))))
        .withColumn("day", F.date_add("day", F.col("age")))
        .where(F.col("day").between(F.date_add("first_day", baseline_days), end_date))
        .groupBy(*CAMPAIGN_KEY, "day")
        .agg(
            sum_views_where(F.col("age") == 0).alias("views"),
            _zero_padded_median(
                F.collect_list(F.when(F.col("age") > 0, view_count)), baseline_days
            ).alias("baseline"),
        )
        .withColumn("kind", F.when(is_spike, "spike").when(is_drop, "drop"))
        .dropna(subset="kind")
    )
