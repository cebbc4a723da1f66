"""The eleven metrics of a campaign link, computed in one pass over the views."""

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum, auto
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from linkledger.functions import participant
from linkledger.operators.changes import PARTICIPANT_KEY
from linkledger.operators.joins import join_on
from linkledger.operators.lookups import bloom_prefilter
from linkledger.operators.visitors import (
    get_referenced_participant_keys,
    extract_participant_facts,
    aggregate_views_per_visitor,
    with_link,
    left_join_participants,
)
from linkledger.schemas import (
    AMOUNT,
    DATE,
    DOUBLE,
    INT,
    LONG,
    MONEY,
    SECONDS,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)

CAMPAIGN_DAY = ("tenant", "report_day", "campaign_id")
LINK_DAY = (*CAMPAIGN_DAY, "link")

_FLAG_COLUMNS = (
    "is_lead",
    "is_paid",
    "is_recurring",
    "has_sms",
    "has_coupon",
    "is_abandoned",
    "is_finished",
)

# A link visitor enriched with the participant facts that the metrics need. Each column adds eight bytes to a
# shuffled row, so the flags are packed into a single bitmask.
ENRICHED_VISITORS_SCHEMA = build_schema(
    tenant=STRING,
    report_day=DATE,
    campaign_id=LONG,
    link=STRING,
    views=LONG,
    flags=INT,
    total_parts=DOUBLE,
    paid_amount=AMOUNT,
    telephone=STRING,
    seconds=INT,
    first_seen=TIMESTAMP_NTZ,
    participant_id=LONG,
)


class CountingGrain(Enum):
    """The grain at which qualifying participants are counted for a link."""

    VIEW = auto()
    PERSON = auto()
    TELEPHONE = auto()


@dataclass(frozen=True)
class Metric:
    """The definition of a link metric.

    ``condition`` is a SQL predicate on the participant facts and ``value`` names the fact to sum; by default
    the metric is a count. ``needs`` lists the participant columns that both depend on.
    """

    name: str
    per: CountingGrain
    condition: str
    needs: tuple[str, ...]
    value: str = "1"
    data_type: DataType = LONG
    default: int | None = 0

    def contribution(self) -> Column:
        """Return a link visitor's contribution to the metric, or null if the visitor does not qualify."""
        weight = "views" if self.per is CountingGrain.VIEW else "1"
        return F.expr(f"CASE WHEN {self.condition} THEN {self.value} * {weight} END")

    def or_default(self, value: Column) -> Column:
        """Replace a null ``value`` with the default and cast it to this metric's type."""
        return F.coalesce(value, F.lit(self.default)).cast(self.data_type)


# Listed in the order in which separate results are merged. Money, SMS parts, gift cards, games, failed
# payments and engagement count once per view, so a payment is counted twice if the payer views the link twice.
METRICS = (
    Metric("views", CountingGrain.VIEW, "true", ()),
    Metric("leads", CountingGrain.PERSON, "is_lead", ("telephone", "name", "email")),
    Metric("paid_leads", CountingGrain.PERSON, "is_paid", ("status",)),
    Metric(
        "unique_leads",
        CountingGrain.TELEPHONE,
        "is_paid AND telephone IS NOT NULL",
        ("status", "telephone"),
    ),
    Metric(
        "recuring_leads",
        CountingGrain.TELEPHONE,
        "is_recurring",
        ("custom_text4", "telephone"),
    ),
    Metric(
        "sms_parts",
        CountingGrain.VIEW,
        "has_sms",
        ("sms_parts", "report_download_email"),
        "total_parts",
        DOUBLE,
    ),
    Metric("giftcards_sent", CountingGrain.VIEW, "has_coupon", ("coupon_send",)),
    Metric(
        "money_received",
        CountingGrain.VIEW,
        "paid_amount IS NOT NULL",
        ("status", "amount"),
        "paid_amount",
        MONEY,
    ),
    Metric(
        "engagement_seconds",
        CountingGrain.VIEW,
        "seconds IS NOT NULL",
        ("time_spent",),
        "seconds",
        SECONDS,
        None,
    ),
    Metric("games_finished", CountingGrain.VIEW, "is_finished", ("points_scored",)),
    Metric("abandoned_transactions", CountingGrain.VIEW, "is_abandoned", ("status",)),
)

# The output order of the metric columns.
METRIC_COLUMNS = (
    "views",
    "leads",
    "paid_leads",
    "unique_leads",
    "recuring_leads",
    "sms_parts",
    "giftcards_sent",
    "money_received",
    "engagement_seconds",
    "abandoned_transactions",
    "games_finished",
)


def aggregate_link_visitors(views: DataFrame) -> DataFrame:
    """Aggregate the windowed ``views`` per link and participant, keeping only what the metrics need."""
    return aggregate_views_per_visitor(views, *LINK_DAY).drop("last_view")


def extract_metric_facts(
    participants: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Select the participant facts that the metrics need, plus any ``extra_cols``."""
    counts_by_telephone = participant.is_paid() | participant.is_subscribed()
    return extract_participant_facts(
        participants,
        F.col("created").alias("signed_up"),
        F.when(counts_by_telephone, F.col("telephone")).alias("telephone"),
        participant.total_sms_parts().alias("total_parts"),
        F.col("time_spent").alias("seconds"),
        *extra_cols,
    )


def prepare_metric_inputs(
    views: DataFrame, participants: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return link visitors and participant facts, prefiltered to avoid parsing and shuffling unreferenced participants."""
    return aggregate_link_visitors(views), extract_metric_facts(
        bloom_prefilter(
            participants, get_referenced_participant_keys(views), PARTICIPANT_KEY
        )
    )


@cache
def _telephone_aggregates() -> list[Column]:
    aggregates = [
        (F.max if m.per is CountingGrain.TELEPHONE else F.sum)(m.contribution()).alias(
            m.name
        )
        for m in METRICS
    ]
    return [
        *aggregates,
        F.sum(F.when(F.col("seconds").isNotNull(), F.col("views"))).alias(
            "timed_views"
        ),
    ]


@cache
def _link_aggregates() -> list[Column]:
    """Sum each metric but average engagement, rounded half up to four decimals. Truncating at five avoids double rounding."""
    aggregates = {name: F.sum(name) for name in METRIC_COLUMNS}
    total_seconds = aggregates["engagement_seconds"].cast("decimal(20,0)")
    scaled_mean = F.call_function("div", total_seconds * 100_000, F.sum("timed_views"))
    aggregates["engagement_seconds"] = (scaled_mean * F.expr("0.00001")).cast(SECONDS)
    return [aggregate.alias(name) for name, aggregate in aggregates.items()]


@cache
def _metrics_with_defaults() -> dict[str, Column]:
    return {m.name: m.or_default(F.col(m.name)) for m in METRICS}


def _first_seen() -> Column:
    return F.coalesce("signed_up", "first_view")


def _aggregate_by_link(
    joined: DataFrame, timestamps: Mapping[str, Column]
) -> DataFrame:
    min_timestamps = [
        F.min(timestamp).alias(name) for name, timestamp in timestamps.items()
    ]
    per_telephone = joined.groupBy(*LINK_DAY, "telephone").agg(
        *_telephone_aggregates(), *min_timestamps
    )
    return per_telephone.groupBy(*LINK_DAY).agg(
        *_link_aggregates(), *(F.min(name).alias(name) for name in timestamps)
    )


def compute_raw_link_metrics(
    visitors: DataFrame,
    facts: DataFrame,
    extra_timestamps: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute each link's ``first_seen`` and metrics. A metric is null if no view qualifies for it.

    ``extra_timestamps`` maps output column names to additional timestamps whose minimum is taken per link.

    Visitors are aggregated in two stages, per telephone and then per link. This gives all four distinct counts
    exactly, without the fivefold expansion of the input that ``count_distinct`` would shuffle.
    """
    return _aggregate_by_link(
        left_join_participants(visitors, facts),
        {"first_seen": _first_seen(), **(extra_timestamps or {})},
    )


def compute_metrics_from_visitors(visitors: DataFrame, facts: DataFrame) -> DataFrame:
    """Like :func:`compute_link_metrics`, given the output of :func:`aggregate_link_visitors` and :func:`extract_metric_facts`."""
    return compute_raw_link_metrics(visitors, facts).withColumns(
        _metrics_with_defaults()
    )


def enrich_visitors(visitors: DataFrame, facts: DataFrame) -> DataFrame:
    """Join visitors to participant facts as ``ENRICHED_VISITORS_SCHEMA``. ``visitors`` should be cheap to read twice."""
    is_anonymous = F.col("participant_id").isNull()
    identified = left_join_participants(visitors.where(~is_anonymous), facts)
    joined = identified.unionByName(
        visitors.where(is_anonymous), allowMissingColumns=True
    )
    flags = F.expr(
        " | ".join(
            f"if({name}, {1 << bit}, 0)" for bit, name in enumerate(_FLAG_COLUMNS)
        )
    )
    return joined.withColumns({"flags": flags, "first_seen": _first_seen()}).select(
        *ENRICHED_VISITORS_SCHEMA.names
    )


def aggregate_enriched_visitors(enriched_visitors: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`enrich_visitors` into the same link metrics as :func:`compute_metrics_from_visitors`."""
    flags = {
        name: F.expr(f"(flags & {1 << bit}) != 0")
        for bit, name in enumerate(_FLAG_COLUMNS)
    }
    return _aggregate_by_link(
        enriched_visitors.withColumns(flags), {"first_seen": F.col("first_seen")}
    ).withColumns(_metrics_with_defaults())


def compute_link_metrics(views: DataFrame, participants: DataFrame) -> DataFrame:
    """Return one row of typed metrics per tenant, report day, campaign and link in the windowed ``views``.

    Null campaigns and links form their own groups. ``first_seen`` is the earliest sign-up among the link's
    visitors, using the view time for visitors without one, so it may be long before the report day.
    """
    return compute_metrics_from_visitors(*prepare_metric_inputs(views, participants))


def compute_collated_link_metrics(
    views: DataFrame,
    participants: DataFrame,
    collation: str = participant.DATABASE_COLLATION,
) -> DataFrame:
    """Compute link metrics, grouping all spellings that are equal under ``collation`` as one link.

    ``link`` is the minimum spelling in each group, and ``spellings`` is the number of distinct spellings.
    """
    spellings = (
        with_link(views)
        .select(*CAMPAIGN_DAY, F.col("link").alias("spelling"))
        .distinct()
        .groupBy(*CAMPAIGN_DAY, F.collate("spelling", collation).alias("link"))
        .agg(
            F.min("spelling").alias("spelling"), F.count("spelling").alias("spellings")
        )
    )
    metrics = compute_link_metrics(
        views.withColumn("view_r", F.collate("view_r", collation)), participants
    )
    return join_on(metrics, spellings, LINK_DAY).select(
        *CAMPAIGN_DAY,
        F.col("spelling").alias("link"),
        "spellings",
        *METRIC_COLUMNS,
        "first_seen",
    )
