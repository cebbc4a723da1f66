"""Aggregate functions that return zero instead of null when there are no values to aggregate."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkledger.schemas import MONEY


def sum_or_zero(value: Column | str) -> Column:
    """Sum ``value``, defaulting to zero."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_money(amount: Column | str) -> Column:
    """Sum ``amount`` and cast the result to the maximum-precision decimal type."""
    return sum_or_zero(amount).cast(MONEY)


def sum_views_where(condition: Column) -> Column:
    """Sum the ``views`` column over the rows that match ``condition``."""
    return sum_or_zero(F.when(condition, F.col("views")))
