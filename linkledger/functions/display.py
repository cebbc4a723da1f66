"""Format metrics as dashboard display strings, and parse those strings back into numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkledger.schemas import AMOUNT, SECONDS

# Default display values for metrics that have no input data.
NO_CONVERSION_RATE = "0%"
NO_ANSWERS_PERCENTAGE = "0.00%"
NO_AVERAGE_PAYMENT = "0"
NO_LINK_DURATION = "0s"
NO_TOTAL_DURATION = "00:00:00"

_SECONDS_PER_DAY = 86_400
_PLAIN_NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]{1,2})?"
_HMS_PATTERN = r"^[0-9]{2,}:[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,4})?\z"


def two_decimals(value: Column) -> Column:
    """Format a double to two decimal places, rounding its exact binary value half away from zero.

    Spark's built-in functions either round the double's shortest decimal representation, which turns 1.005
    (actually 1.00499...) into 1.01, or round half to even. Here the integer and fractional parts are each
    split into high and low halves, so that no step overflows or loses precision.
    """
    magnitude = F.abs(value)
    integer_part = F.floor(magnitude / 2**32).cast(
        "decimal(19,0)"
    ) * 2**32 + F.floor(magnitude % 2**32)
    scaled_fraction = magnitude % 1 * 2**30
    hundredths = F.shiftright(
        F.floor(scaled_fraction) * 100 + F.floor(scaled_fraction % 1 * 100) + 2**29, 30
    )
    rounded = integer_part + hundredths * F.expr("0.01")
    return F.concat(F.when(value < 0, "-").otherwise(""), rounded.cast("string"))


def _format_percentage(numerator: Column, views: Column, default: str) -> Column:
    return F.when(
        views > 0, F.concat(two_decimals(numerator / views * 100), F.lit("%"))
    ).otherwise(default)


def conversion_rate(leads: Column, views: Column) -> Column:
    """Format leads as a percentage of views, such as '12.50%'."""
    return _format_percentage(leads, views, NO_CONVERSION_RATE)


def answers_percentage(abandoned: Column, views: Column) -> Column:
    """Format the percentage of views whose participant's payment failed. Despite the name, it does not count answers."""
    return _format_percentage(abandoned, views, NO_ANSWERS_PERCENTAGE)


def format_average_payment(revenue: Column, paid_leads: Column) -> Column:
    """Format the average revenue per paid lead, such as '87.63'."""
    average = two_decimals(revenue.cast("double") / paid_leads)
    return F.when(paid_leads > 0, average).otherwise(NO_AVERAGE_PAYMENT)


def format_money(amount: Column) -> Column:
    """Format a monetary total with two decimal places and no thousands separator."""
    return amount.cast("string")


def format_games_finished(games: Column, is_total: Column) -> Column:
    """Format the count as a string. On link rows, nonzero counts get a leading zero, such as '03'."""
    return F.concat(
        F.when(~is_total & (games > 0), "0").otherwise(""), games.cast("string")
    )


def _format_hms(whole_seconds: Column) -> Column:
    hours = F.floor(whole_seconds / 3600)
    minutes = F.floor(whole_seconds / 60) % 60
    return F.format_string("%02d:%02d:%02d", hours, minutes, whole_seconds % 60)


def link_duration(seconds: Column) -> Column:
    """Format decimal seconds as HH:MM:SS, with unbounded hours and no trailing zeros in the fraction."""
    magnitude = F.abs(seconds)
    fraction = F.regexp_extract(magnitude.cast("string"), r"\.[0-9]*[1-9]", 0)
    formatted = F.concat(
        F.when(seconds < 0, "-").otherwise(""),
        _format_hms(F.floor(magnitude).cast("long")),
        fraction,
    )
    return F.when(seconds.isNull(), NO_LINK_DURATION).otherwise(formatted)


def total_duration(seconds: Column) -> Column:
    """Format seconds as HH:MM:SS, rounding down and wrapping at 24 hours."""
    wrapped = F.pmod(F.floor(seconds), F.lit(_SECONDS_PER_DAY)).cast("long")
    return F.when(seconds.isNull(), NO_TOTAL_DURATION).otherwise(_format_hms(wrapped))


def read_number(text: Column) -> Column:
    """Parse a string such as '250.50' as a decimal. Return null if it is malformed or overflows."""
    return F.when(text.rlike(rf"^{_PLAIN_NUMBER_PATTERN}\z"), text.try_cast(AMOUNT))


def read_percentage(text: Column) -> Column:
    """Parse a string such as '12.50%' as the decimal 12.50. Return null if it is malformed or overflows."""
    return F.when(
        text.rlike(rf"^{_PLAIN_NUMBER_PATTERN}%\z"),
        F.substring_index(text, "%", 1).try_cast(AMOUNT),
    )


def read_count(text: Column) -> Column:
    """Parse a string of digits such as '03' as a long. Return null if it is malformed or overflows."""
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("long"))


def read_duration(text: Column) -> Column:
    """Parse a string such as '00:01:30.5' as decimal seconds. Return null if it is malformed or overflows."""
    hours, minutes, seconds = (
        F.get(F.split(text, ":"), index).try_cast(SECONDS) for index in range(3)
    )
    return F.when(
        text.rlike(_HMS_PATTERN),
        (hours * 3600 + minutes * 60 + seconds).try_cast(SECONDS),
    )
