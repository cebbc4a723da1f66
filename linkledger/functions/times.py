"""Date and time helpers for timezone-naive timestamps. None of them depend on the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkledger.schemas import TIMESTAMP_NTZ

# Exclusive upper bound of a report day: the last second of a day is not included in any report.
REPORT_DAY_END = time(23, 59, 59)

_MIN_DATETIME = datetime(1, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(moment: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. Plain ``lit`` would interpret ``moment`` in the system time zone."""
    return F.lit(moment.isoformat(sep=" ")).cast(TIMESTAMP_NTZ)


def start_of_day(day: date) -> Column:
    """Return a timestamp literal for midnight at the start of ``day``."""
    return timestamp_literal(datetime.combine(day, time.min))


def in_last_second(moment: Column) -> Column:
    """Check whether the time of day is 23:59:59 or later."""
    return (
        (F.hour(moment) == REPORT_DAY_END.hour)
        & (F.minute(moment) == REPORT_DAY_END.minute)
        & (F.second(moment) == REPORT_DAY_END.second)
    )


def report_day(moment: Column) -> Column:
    """Return the report date for ``moment``, or null if it falls in the last second of the day."""
    return F.when(~in_last_second(moment), F.to_date(moment))


def week_start(moment: Column) -> Column:
    """Truncate ``moment`` to the Monday of its week."""
    return F.trunc(F.to_date(moment), "week")


def month_start(moment: Column) -> Column:
    """Truncate ``moment`` to the first day of its month."""
    return F.trunc(F.to_date(moment), "month")


def at_time(day: Column, hours: Column, minutes: Column | None = None) -> Column:
    """Return the timestamp ``hours`` and ``minutes`` after the start of ``day``."""
    return day.cast(TIMESTAMP_NTZ) + F.make_dt_interval(hours=hours, mins=minutes)


def hour_start(moment: Column) -> Column:
    """Truncate ``moment`` to the hour."""
    return at_time(F.to_date(moment), F.hour(moment))


def minute_start(moment: Column) -> Column:
    """Truncate ``moment`` to the minute."""
    return at_time(F.to_date(moment), F.hour(moment), F.minute(moment))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from ``start`` to ``end``, as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def time_bucket(moment: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket, ``bucket_seconds`` long, that contains ``moment``."""
    return F.floor(
        (moment - timestamp_literal(_MIN_DATETIME)).cast("long") / bucket_seconds
    )
