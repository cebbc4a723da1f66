"""Row-level enrichment underlying the metrics: flags per view and SMS part counts per participant."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.functions import participant
from linkledger.functions.json_text import is_json
from linkledger.functions.times import report_day
from linkledger.operators.skew import salted_join
from linkledger.operators.visitors import (
    LINK_KEY,
    PERSON,
    extract_participant_facts,
    with_link,
)

_FLAG_COLUMNS = (
    "matched",
    "is_lead",
    "is_paid",
    "is_recurring",
    "has_sms",
    "has_coupon",
    "is_abandoned",
    "is_finished",
)


def enrich_views(views: DataFrame, participants: DataFrame) -> DataFrame:
    """Enrich each view with its report day and participant flags. Flags are false if no participant matches."""
    return salted_join(
        with_link(views), extract_participant_facts(participants), PERSON, "left"
    ).select(
        *LINK_KEY,
        "participant_id",
        "created",
        report_day(F.col("created")).alias("report_day"),
        *(F.coalesce(flag, F.lit(False)).alias(flag) for flag in _FLAG_COLUMNS),
        "paid_amount",
        "time_spent",
    )


def with_sms_parts(participants: DataFrame) -> DataFrame:
    """Filter to participants with SMS data and add ``is_json``, ``json_parts`` and ``total_parts``."""
    return participants.where(participant.has_sms()).withColumns(
        {
            "is_json": is_json(F.col("report_download_email")),
            "json_parts": participant.receipt_parts(),
            "total_parts": participant.total_sms_parts(),
        }
    )
