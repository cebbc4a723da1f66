"""Roll link metrics up into campaign totals.

Totals aggregate links, not views, and follow the report's business rules: a person on two links counts twice,
engagement is the sum of the per-link means, and money excludes blank links and links with TOTAL in the name.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkledger.functions.aggregates import sum_money
from linkledger.functions.links import adds_to_total_money, has_own_row, is_named
from linkledger.operators.metrics import CAMPAIGN_DAY, LINK_DAY, METRIC_COLUMNS


@cache
def _total_aggregates() -> dict[str, Column]:
    link = F.col("named_link")
    return {
        "link_count": F.count_if(is_named(link)),
        **{name: F.sum(name) for name in METRIC_COLUMNS},
        "money_received": sum_money(
            F.when(adds_to_total_money(link), F.col("money_received"))
        ),
        "first_seen": F.min("first_seen"),
    }


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


@cache
def _link_or_total_aggregates() -> list[Column]:
    aggregates = _total_aggregates()
    money = F.when(F.col("is_total"), aggregates["money_received"]).otherwise(
        F.sum("money_received")
    )
    return _alias_columns(aggregates | {"money_received": money})


def compute_campaign_totals(link_metrics: DataFrame) -> DataFrame:
    """Return one row per campaign and report day, with ratios computed from the sums. Null campaigns are excluded."""
    totals = (
        link_metrics.where(F.col("campaign_id").isNotNull())
        .withColumnRenamed("link", "named_link")
        .groupBy(*CAMPAIGN_DAY)
        .agg(*_alias_columns(_total_aggregates()))
    )
    average_payment = F.try_divide(F.col("money_received").cast("double"), "paid_leads")
    return totals.withColumns(
        {
            "conversion_pct": F.try_divide("leads", "views") * 100,
            "answers_pct": F.try_divide("abandoned_transactions", "views") * 100,
            "average_payment": F.coalesce(average_payment, F.lit(0.0)),
        }
    )


def add_campaign_totals(link_metrics: DataFrame) -> DataFrame:
    """Return every link row, plus one total row per campaign with ``is_total`` set and a null link.

    Both row types come from a single aggregation over two copies of each link. A union of links and totals would
    scan and join the views twice, and grouping sets would shuffle even links already partitioned by campaign.
    """
    return (
        link_metrics.withColumn("named_link", F.col("link"))
        .withColumn("is_total", F.explode(F.array(F.lit(False), F.lit(True))))
        .withColumn("link", F.when(~F.col("is_total"), F.col("link")))
        .groupBy(*LINK_DAY, "is_total")
        .agg(*_link_or_total_aggregates())
        .select(*LINK_DAY, *_total_aggregates(), "is_total")
    )


def aggregate_blank_links(link_metrics: DataFrame) -> DataFrame:
    """Aggregate each campaign's null, empty and TOTAL links into the single row that the total replaces.

    Counts and money are summed. With the links ordered null, empty, TOTAL, ``first_seen`` comes from the first
    link and ``engagement_seconds`` is the last non-null value.
    """
    sort_key = F.coalesce(F.length("link"), F.lit(-1))
    engagement_sort_key = F.when(F.col("engagement_seconds").isNotNull(), sort_key)
    aggregates = {
        "folded_links": F.count("*"),
        **{name: F.sum(name) for name in METRIC_COLUMNS},
        "engagement_seconds": F.max_by("engagement_seconds", engagement_sort_key),
        "first_seen": F.min_by("first_seen", sort_key),
    }
    return (
        link_metrics.where(~has_own_row(F.col("link")))
        .groupBy(*CAMPAIGN_DAY)
        .agg(*_alias_columns(aggregates))
    )
