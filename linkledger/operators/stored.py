"""Deduplicate, parse and reconcile report rows stored by earlier runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.functions import display
from linkledger.functions.links import is_total_label
from linkledger.operators.joins import semi_join, join_on
from linkledger.operators.metrics import CAMPAIGN_DAY, LINK_DAY, compute_link_metrics
from linkledger.operators.report import filter_storable_rows, drop_blank_links
from linkledger.operators.windows import daily_windows

# Maps each display column to its typed column name and parser.
DISPLAY_COLUMNS = {
    "money_received": ("money_received", display.read_number),
    "avarage_payment": ("avarage_payment", display.read_number),
    "conversion_rate": ("conversion_rate", display.read_percentage),
    "answers_percentage": ("answers_percentage", display.read_percentage),
    "games_finished": ("games_finished", display.read_count),
    "engagement_time": ("engagement_seconds", display.read_duration),
}

_RECONCILED_METRICS = ("views", "leads", "paid_leads")


def get_latest_runs(stored_reports: DataFrame) -> DataFrame:
    """Return the rows of each campaign day's latest run. Links found only in earlier runs are dropped too."""
    latest_runs = stored_reports.groupBy(*CAMPAIGN_DAY).agg(
        F.max("created").alias("created")
    )
    return join_on(stored_reports, latest_runs, [*CAMPAIGN_DAY, "created"], "left_semi")


def deduplicate_reports(stored_reports: DataFrame) -> DataFrame:
    """Return each campaign day's latest run with exact duplicate rows removed."""
    return get_latest_runs(stored_reports).distinct()


def typed_reports(stored_reports: DataFrame) -> DataFrame:
    """Parse the display strings of every stored row into numbers.

    ``bad_fields`` counts the values that are present but cannot be parsed. Rows with any such value keep all
    their raw strings in the ``original`` struct.
    """
    parsed = stored_reports.select(
        *LINK_DAY,
        "created",
        is_total_label(F.col("link")).alias("is_total"),
        *(
            parse(F.col(source_col)).alias(typed_col)
            for source_col, (typed_col, parse) in DISPLAY_COLUMNS.items()
        ),
        F.struct(*DISPLAY_COLUMNS).alias("original"),
    )
    bad_fields = F.lit(0)
    for source_col, (typed_col, _) in DISPLAY_COLUMNS.items():
        raw_value = F.col("original")[source_col]
        is_present = (
            raw_value != display.NO_LINK_DURATION
            if source_col == "engagement_time"
            else raw_value.isNotNull()
        )
        bad_fields += F.when(is_present & F.col(typed_col).isNull(), 1).otherwise(0)
    return parsed.withColumns(
        {
            "bad_fields": bad_fields,
            "original": F.when(bad_fields > 0, F.col("original")),
        }
    )


def reconcile(
    stored_reports: DataFrame, views: DataFrame, participants: DataFrame
) -> DataFrame:
    """Compare the link rows of every stored campaign day with recomputed metrics.

    ``verdict`` is 'missing' (not stored), 'orphan' (only stored), 'same' or 'stale'. If the latest run
    stored a link more than once, the maximum of each metric is used.
    """
    is_link = ~is_total_label(F.col("link"))
    stored_metrics = (
        get_latest_runs(stored_reports)
        .where(is_link)
        .groupBy(*LINK_DAY)
        .agg(
            F.struct(*(F.max(name).alias(name) for name in _RECONCILED_METRICS)).alias(
                "stored"
            )
        )
    )
    # When the stored campaign days are small enough to broadcast, Spark pushes this join down to the scan.
    link_metrics = semi_join(
        compute_link_metrics(daily_windows(views), participants),
        stored_reports,
        CAMPAIGN_DAY,
    )
    reportable_links = filter_storable_rows(
        drop_blank_links(link_metrics.withColumn("is_total", F.lit(False)))
    ).where(is_link)
    fresh_metrics = reportable_links.select(
        *LINK_DAY, F.struct(*_RECONCILED_METRICS).alias("fresh")
    )
    verdict = (
        F.when(F.col("stored").isNull(), "missing")
        .when(F.col("fresh").isNull(), "orphan")
        .when(F.col("stored") == F.col("fresh"), "same")
        .otherwise("stale")
    )
    return stored_metrics.join(fresh_metrics, list(LINK_DAY), "full").select(
        *LINK_DAY,
        *(
            F.col(side)[name].alias(f"{side}_{name}")
            for name in _RECONCILED_METRICS
            for side in ("stored", "fresh")
        ),
        verdict.alias("verdict"),
    )
