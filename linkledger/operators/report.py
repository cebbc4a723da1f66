"""Build the dashboard report: link rows and campaign totals, with ratios and formatted display values."""

from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkledger.functions import display
from linkledger.functions.links import has_own_row, total_label
from linkledger.functions.times import timestamp_literal
from linkledger.operators.metrics import compute_link_metrics
from linkledger.operators.ordered import with_position
from linkledger.operators.totals import add_campaign_totals
from linkledger.schemas import REPORT


def drop_blank_links(df: DataFrame) -> DataFrame:
    """Drop the link rows that are replaced by the campaign total."""
    return df.where(F.col("is_total") | has_own_row(F.col("link")))


def filter_storable_rows(df: DataFrame) -> DataFrame:
    """Drop rows without a campaign, and link rows without a date. Campaign 0 keeps only its total."""
    is_valid_link = (F.col("campaign_id") != 0) & F.col("first_seen").isNotNull()
    return df.where(
        F.col("campaign_id").isNotNull() & (F.col("is_total") | is_valid_link)
    )


def build_report_rows(link_metrics: DataFrame) -> DataFrame:
    """Build the typed report rows from ``link_metrics``, before display formatting."""
    with_campaign = link_metrics.where(F.col("campaign_id").isNotNull())
    return filter_storable_rows(drop_blank_links(add_campaign_totals(with_campaign)))


@cache
def _format_display_columns() -> dict[str, Column]:
    is_total = F.col("is_total")
    views = F.col("views")
    money = F.col("money_received")
    seconds = F.col("engagement_seconds")
    duration = F.when(is_total, display.total_duration(seconds)).otherwise(
        display.link_duration(seconds)
    )
    return {
        "link": F.when(is_total, total_label(F.col("link_count"))).otherwise(
            F.col("link")
        ),
        "conversion_rate": display.conversion_rate(F.col("leads"), views),
        "money_received": display.format_money(money),
        "avarage_payment": display.format_average_payment(money, F.col("paid_leads")),
        "engagement_time": duration,
        "answers_percentage": display.answers_percentage(
            F.col("abandoned_transactions"), views
        ),
        "games_finished": display.format_games_finished(
            F.col("games_finished"), is_total
        ),
    }


def render(report_rows: DataFrame, run_time: datetime) -> DataFrame:
    """Format typed report rows to match the report table schema, with ``created`` set to ``run_time``."""
    timestamps = {
        "date": F.coalesce("first_seen", timestamp_literal(run_time)),
        "created": timestamp_literal(run_time),
    }
    return report_rows.withColumns(_format_display_columns() | timestamps).selectExpr(
        *REPORT.names
    )


def dashboard_report(
    views: DataFrame, participants: DataFrame, run_time: datetime
) -> DataFrame:
    """Build the formatted report for every tenant and report day in the windowed ``views``."""
    return render(
        build_report_rows(compute_link_metrics(views, participants)), run_time
    )


def with_display_position(report: DataFrame) -> DataFrame:
    """Add ``position``, the row number per tenant, ordered by day, campaign and link, with each campaign's total last."""
    return with_position(
        report, ["tenant"], ["report_day", "campaign_id", "is_total", "link"]
    )
