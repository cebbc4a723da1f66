"""Predicates and derived columns for participant records and their change log.

The predicates never return null, so they are safe to negate and count. Expressions used by every report
are cached, because each step in building an expression is a JVM call.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkledger.functions.json_text import extract_json_token, unquote_token

# String comparison in the tenant databases is case- and accent-insensitive, but spaces are significant.
DATABASE_COLLATION = "UNICODE_CI_AI"

# Values of the ``status`` column, and the ``custom_text4`` value that marks a recurring supporter.
PAID = "PAID"
PENDING = "PENDING"
FAILED_STATUSES = ("ERROR", "DECLINED")
SUBSCRIBED = "ACTIVE"

_LEADING_NUMBER_PATTERN = r"^ *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"


def _is_one_of(col_name: str, *values: str) -> Column:
    return F.collate(col_name, DATABASE_COLLATION).isin(*values).eqNullSafe(True)


@cache
def is_lead() -> Column:
    """Check whether the participant has a non-null telephone, name or email. Empty strings count."""
    return F.coalesce("telephone", "name", "email").isNotNull()


@cache
def is_paid() -> Column:
    """Check whether the payment succeeded. A payer is not necessarily a lead."""
    return _is_one_of("status", PAID)


def is_pending() -> Column:
    """Check whether the payment is pending."""
    return _is_one_of("status", PENDING)


@cache
def is_abandoned() -> Column:
    """Check whether the payment failed or was declined."""
    return _is_one_of("status", *FAILED_STATUSES)


@cache
def is_subscribed() -> Column:
    """Check whether the participant is flagged as a recurring supporter."""
    return _is_one_of("custom_text4", SUBSCRIBED)


@cache
def is_recurring() -> Column:
    """Check whether the participant is a recurring supporter with a telephone, regardless of payment status."""
    return F.col("telephone").isNotNull() & is_subscribed()


@cache
def has_sms() -> Column:
    """Check whether the participant has an SMS receipt or an SMS part count."""
    return F.col("report_download_email").isNotNull() | F.col("sms_parts").isNotNull()


@cache
def has_coupon() -> Column:
    """Check whether a gift card was sent. Only a ``coupon_send`` value of 1 counts."""
    return F.col("coupon_send").eqNullSafe(1)


@cache
def is_finished() -> Column:
    """Check whether the game has a score. Any non-empty string counts, including '0'."""
    return (F.col("points_scored") != "").eqNullSafe(True)


def is_delete() -> Column:
    """Check whether the change record is a delete."""
    return F.col("op").eqNullSafe("delete")


@cache
def paid_amount() -> Column:
    """Return the amount if it was paid, otherwise null."""
    return F.when(is_paid(), F.col("amount"))


def payment_state() -> Column:
    """Classify a participant version as 'deleted', 'paid', 'failed' or 'other'."""
    return (
        F.when(is_delete(), "deleted")
        .when(is_paid(), "paid")
        .when(is_abandoned(), "failed")
        .otherwise("other")
    )


def receipt_parts() -> Column:
    """Extract the SMS part count from the receipt: the numeric prefix of its top-level "parts" value, or 0."""
    numeric_prefix = F.regexp_extract(
        unquote_token(extract_json_token(F.col("report_download_email"), "parts")),
        _LEADING_NUMBER_PATTERN,
        1,
    )
    return F.coalesce(F.nullif(numeric_prefix, F.lit("")).cast("double"), F.lit(0.0))


@cache
def total_sms_parts() -> Column:
    """Return the receipt's SMS part count plus ``sms_parts``."""
    return receipt_parts() + F.coalesce("sms_parts", F.lit(0))


def normalized_phone() -> Column:
    """Strip non-digits from the telephone. Return null if it has no nonzero digit, as with placeholder numbers."""
    return F.when(
        F.col("telephone").rlike("[1-9]"), F.regexp_replace("telephone", "[^0-9]", "")
    )


def normalized_email() -> Column:
    """Trim the email and lowercase its ASCII letters. Return null if it has no '@'."""
    lowercased = F.translate(
        F.trim("email"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return F.when(F.col("email").contains("@"), lowercased)


def game_score() -> Column:
    """Parse the score as an integer of up to 18 digits. Return null for any other format."""
    score = F.trim("points_scored")
    return F.when(score.rlike(r"^-?[0-9]{1,18}\z"), score.try_cast("long"))
