"""Report windows: each filters views to a reporting period and labels them with their ``report_day``.

Views that already have a ``report_day`` column, such as those from a stored view table, are filtered on it
to enable partition pruning.
"""

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkledger.functions.times import (
    REPORT_DAY_END,
    start_of_day,
    report_day,
    timestamp_literal,
)
from linkledger.operators.joins import MAX_BROADCAST_ROWS, join_on

TRAILING_PERIOD = timedelta(days=1)

TENANT_DAY = ("tenant", "report_day")


def _filter_date_range(
    views: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    has_report_day = "report_day" in views.columns
    created = F.col("created")
    day = F.col("report_day")
    if start_date is not None:
        views = views.where(
            day >= str(start_date)
            if has_report_day
            else created >= start_of_day(start_date)
        )
    if end_date is not None:
        end_time = timestamp_literal(datetime.combine(end_date, REPORT_DAY_END))
        views = views.where(
            day <= str(end_date) if has_report_day else created < end_time
        )
    return views


def daily_windows(
    views: DataFrame, start_date: date | None = None, end_date: date | None = None
) -> DataFrame:
    """Return the views of each report day from ``start_date`` through ``end_date``; both bounds are optional."""
    views = _filter_date_range(views, start_date, end_date)
    if "report_day" not in views.columns:
        views = views.withColumn("report_day", report_day(F.col("created")))
    return views.where(F.col("report_day").isNotNull())


def day_window(views: DataFrame, day: date) -> DataFrame:
    """Return the views of one day, from 00:00:00 up to but excluding 23:59:59."""
    return _filter_date_range(views, day, day).withColumn("report_day", F.lit(day))


def trailing_window(views: DataFrame, run_time: datetime) -> DataFrame:
    """Return the views since 24 hours before ``run_time``, with ``report_day`` set to the run date.

    There is no upper bound: views timestamped after the run time are included, as are those in a day's last second.
    """
    start_time = run_time - TRAILING_PERIOD
    recent_views = views.where(F.col("created") >= timestamp_literal(start_time))
    if "report_day" in views.columns:
        recent_views = recent_views.where(
            (F.col("report_day") >= start_time.date()) | F.col("report_day").isNull()
        )
    return recent_views.withColumn("report_day", F.lit(run_time.date()))


def report_window(views: DataFrame, day: date | None, run_time: datetime) -> DataFrame:
    """Return the views of ``day``, or of the trailing window if ``day`` is None."""
    return trailing_window(views, run_time) if day is None else day_window(views, day)


def build_report_day_filter(days: Iterable[date]) -> Column:
    """Build a predicate matching ``days``. They are passed as strings because ``lit`` fails on years before 1000."""
    return F.col("report_day").isin([str(day) for day in days])


def get_tenant_days(views: DataFrame) -> DataFrame:
    """Return the distinct pairs of tenant and report day in ``views``."""
    return daily_windows(views).select(*TENANT_DAY).distinct()


def tenant_day_windows(views: DataFrame, tenant_days: DataFrame) -> DataFrame:
    """Filter views to ``tenant_days``, whose dates are collected eagerly to prune the scan."""
    tenants_per_day = dict(tenant_days.groupBy("report_day").count().collect())
    days = list(tenants_per_day)
    if sum(tenants_per_day.values()) <= MAX_BROADCAST_ROWS:
        tenant_days = F.broadcast(tenant_days)
    views_in_range = daily_windows(
        views, min(days, default=None), max(days, default=None)
    )
    return join_on(
        views_in_range.where(build_report_day_filter(days)),
        tenant_days,
        TENANT_DAY,
        "left_semi",
    )


def collect_distinct_days(df: DataFrame, column: str = "report_day") -> list[date]:
    """Collect a column's distinct non-null dates, ascending. The date range bounds the result, not the row count."""
    return sorted(
        day for (day,) in df.select(column).distinct().collect() if day is not None
    )


def collect_surrounding_days(
    df: DataFrame, timestamp_col: str, days_before: int, days_after: int
) -> list[str]:
    """Collect the dates in ``timestamp_col`` and nearby dates, as strings because Python dates end at year 9999."""
    days = F.array(
        *(
            F.date_add(F.to_date(timestamp_col), n).cast("string")
            for n in range(-days_before, days_after + 1)
        )
    )
    return collect_distinct_days(df.select(F.explode(days).alias("day")), "day")
