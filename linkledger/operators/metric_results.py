"""Unpivot link metrics to long format, one result set per metric, and merge them back into one row per link.

The long format suits consumers that process one metric at a time. The merge uses whichever result sets are
present, so a report can still be built when some metrics could not be computed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.operators.metrics import (
    LINK_DAY,
    METRIC_COLUMNS,
    METRICS,
    compute_raw_link_metrics,
    prepare_metric_inputs,
)
from linkledger.operators.ordered import with_position


def compute_metric_results(views: DataFrame, participants: DataFrame) -> DataFrame:
    """Return one row per link and metric that has a qualifying view.

    ``value`` is a variant that holds the metric in its own type. ``created_date`` is the earliest sign-up
    among the qualifying visitors; for ``views`` it is the link's first-seen time.
    """
    date_columns = {
        f"{metric.name}_date": F.when(F.expr(metric.condition), F.col("signed_up"))
        for metric in METRICS
        if metric.name != "views"
    }
    wide_df = compute_raw_link_metrics(
        *prepare_metric_inputs(views, participants), date_columns
    ).withColumnRenamed("first_seen", "views_date")
    metric_structs = [
        F.struct(
            F.lit(name).alias("metric"),
            F.col(name).cast("variant").alias("value"),
            F.col(f"{name}_date").alias("created_date"),
        )
        for name in METRIC_COLUMNS
    ]
    return wide_df.select(*LINK_DAY, F.inline(F.array(*metric_structs))).where(
        F.col("value").isNotNull()
    )


def with_result_position(results: DataFrame) -> DataFrame:
    """Add ``position``, the row number per tenant and metric, ordered by day, campaign and link, nulls first."""
    return with_position(
        results, ["tenant", "metric"], ["report_day", "campaign_id", "link"]
    )


def merge_metric_results(results: DataFrame) -> DataFrame:
    """Pivot the result sets to one row per link found in any of them, filling missing metrics with their defaults.

    ``first_seen`` is the date, even if null, of the first metric in merge order that has a row for the link, and
    ``date_from`` names that metric.
    """
    metric = F.col("metric")
    merge_order = F.lit([m.name for m in METRICS])
    merge_rank = F.array_position(merge_order, metric).cast("int")
    metric_aggregates = [
        m.or_default(
            F.max(F.when(metric == m.name, F.col("value")).cast(m.data_type))
        ).alias(m.name)
        for m in METRICS
    ]
    merged = results.groupBy(*LINK_DAY).agg(
        *metric_aggregates,
        F.min_by("created_date", merge_rank).alias("first_seen"),
        F.element_at(merge_order, F.min(merge_rank)).alias("date_from"),
    )
    return merged.select(*LINK_DAY, *METRIC_COLUMNS, "first_seen", "date_from")
