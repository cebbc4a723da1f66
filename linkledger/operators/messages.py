"""Decode the raw view feed and validate each message against the view schema."""

from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkledger.functions.json_text import (
    is_json_object,
    extract_json_token,
    unquote_token,
)
from linkledger.functions.times import seconds_between
from linkledger.schemas import LONG, PAGE_VIEWS, TIMESTAMP_NTZ, VIEW_MESSAGES

LATE_AFTER_SECONDS = 3600

_INTEGER_PATTERN = r"^-?[0-9]+\z"
_TIMESTAMP_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
)


def _parse_integer(token: Column) -> Column:
    return F.when(token.rlike(_INTEGER_PATTERN), token.try_cast(LONG))


def _parse_string(token: Column) -> Column:
    return F.when(token.startswith('"'), unquote_token(token))


_FIELD_PARSERS = {
    "campaign_id": _parse_integer,
    "view_r": _parse_string,
    "participant_id": _parse_integer,
    "created": _parse_string,
}


@cache
def _build_decoding_steps() -> list[dict[str, Column]]:
    """Build the successive ``withColumns`` mappings that derive the verdict and view columns from a payload."""
    payload = F.col("payload")
    created = F.col("created")
    has_valid_types = F.lit(True)
    for field in ("campaign_id", "view_r", "participant_id"):
        has_valid_types &= F.col(field).isNotNull() | F.col(f"_{field}").isin(
            "", "null"
        )
    # A parsed timestamp implies a JSON object, so nearly all payloads skip the object check.
    verdict = (
        F.when(created.isNull() & ~is_json_object(payload), "malformed")
        .when(~has_valid_types, "bad_type")
        .when(created.isNull(), "bad_time")
        .otherwise("ok")
    )
    view_columns = {field: F.col(field) for field in _FIELD_PARSERS}
    view_columns["late"] = (
        seconds_between(created, F.col("received_at")) > LATE_AFTER_SECONDS
    )
    return [
        {f"_{field}": extract_json_token(payload, field) for field in _FIELD_PARSERS},
        {field: parse(F.col(f"_{field}")) for field, parse in _FIELD_PARSERS.items()},
        {
            "created": F.when(
                created.rlike(_TIMESTAMP_PATTERN), created.try_cast(TIMESTAMP_NTZ)
            )
        },
        {"verdict": verdict},
        {
            name: F.when(F.col("verdict") == "ok", value)
            for name, value in view_columns.items()
        },
    ]


def decode_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate redelivered messages and add each message's ``verdict`` and decoded view columns.

    The verdict is the first match among 'malformed' (not a single JSON object), 'bad_type' (an id that is not a
    64-bit integer, or a link that is not a string), 'bad_time' and 'ok'. The view columns and ``late`` are
    null unless the verdict is 'ok'.
    """
    decoded = reduce(
        DataFrame.withColumns, _build_decoding_steps(), messages.distinct()
    )
    return decoded.select(*VIEW_MESSAGES.names, "verdict", *_FIELD_PARSERS, "late")


def get_accepted_views(decoded: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the page views from the valid messages, with any ``extra_cols`` of those messages."""
    return decoded.where(F.col("verdict") == "ok").select(
        *PAGE_VIEWS.names, *extra_cols
    )


def get_rejected_messages(decoded: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the invalid messages in raw form, with their verdicts and any ``extra_cols``."""
    return decoded.where(F.col("verdict") != "ok").select(
        *VIEW_MESSAGES.names, "verdict", *extra_cols
    )
