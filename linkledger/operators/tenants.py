"""Select the tenants to process, and determine which metrics each tenant's database schema supports."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkledger.functions.json_text import is_json_array, json_type, parse_json
from linkledger.functions.names import tenant_in
from linkledger.operators.joins import join_on
from linkledger.operators.metrics import METRICS, Metric
from linkledger.schemas import PAGE_VIEWS, PARTICIPANTS

# The LIKE pattern used to discover tenants when the list is empty. Each underscore matches any single character.
TENANT_PATTERN = "db_practice_%"

# Table names in each tenant's database.
VIEW_TABLE = "view"
PARTICIPANT_TABLE = "participant"
REPORT_TABLE = "dashboard_report"

VIEW_COLUMNS = tuple(name for name in PAGE_VIEWS.names if name != "tenant")
PARTICIPANT_COLUMNS = tuple(name for name in PARTICIPANTS.names if name != "tenant")

# No metric can be computed without these columns.
_REQUIRED_PARTICIPANT_COLUMNS = ("id", "created")


class InvalidTenantListError(ValueError):
    """Raised when a tenant list is not a JSON array of names."""


def parse_tenant_lists(tenant_lists: DataFrame) -> DataFrame:
    """Parse each list into its distinct ``names``, or null if its body is not a strict JSON array of strings."""
    entries = parse_json(F.col("body"), "array<variant>")
    is_valid = is_json_array(F.col("body")) & F.forall(
        entries, lambda entry: json_type(entry) == "STRING"
    )
    names = F.when(is_valid, F.array_distinct(entries.cast("array<string>")))
    return tenant_lists.select("list_name", names.alias("names"))


def matches_pattern(pattern: str = TENANT_PATTERN) -> Column:
    """Return whether the tenant name matches the case-sensitive LIKE ``pattern``."""
    return F.col("tenant").like(pattern)


def select_tenants(
    tenant_lists: DataFrame, tenants: DataFrame, pattern: str = TENANT_PATTERN
) -> DataFrame:
    """Return the tenants that each list selects, with ``chosen_by`` and, for known tenants, ``online``.

    A non-empty list selects exactly the named tenants ('list'). An empty list selects the tenants that match
    ``pattern`` ('pattern'). A malformed list is never treated as empty: it selects no tenants and yields a single
    row with a null tenant ('invalid').
    """
    names = F.col("names")
    chosen_by = (
        F.when(names.isNull(), "invalid")
        .when(F.size(names) == 0, "pattern")
        .otherwise("list")
    )
    parsed = parse_tenant_lists(tenant_lists).withColumn("chosen_by", chosen_by)
    listed = parsed.where(F.col("chosen_by") != "pattern").withColumn(
        "tenant", F.explode_outer(names)
    )
    matching_names = tenants.where(matches_pattern(pattern)).select(
        F.collect_list("tenant")
    )
    discovered = parsed.where(F.col("chosen_by") == "pattern").withColumn(
        "names", matching_names.scalar()
    )
    selected = listed.unionByName(discovered.withColumn("tenant", F.explode(names)))
    return selected.join(tenants, "tenant", "left").select(
        "list_name", "tenant", "chosen_by", "online"
    )


def validate_selection(selection: DataFrame) -> DataFrame:
    """Return ``selection`` unchanged, or raise :class:`InvalidTenantListError` if it comes from a malformed list."""
    invalid_row = selection.where(F.col("chosen_by") == "invalid").first()
    if invalid_row is not None:
        raise InvalidTenantListError(
            f"the tenant list {invalid_row.list_name} is not a JSON array of names"
        )
    return selection


def collect_tenant_names(tenants: DataFrame) -> list[str]:
    """Collect the tenant names to the driver, one per row. This is safe because they are small configuration data."""
    return [row.tenant for row in tenants.select("tenant").collect()]


def build_tenant_filter(tenants: DataFrame) -> Column:
    """Build a predicate for ``tenants`` that can be pushed down to the scan."""
    return tenant_in(collect_tenant_names(tenants))


def get_tenant_capabilities(catalogue: DataFrame) -> DataFrame:
    """Return ``readable``, ``writable`` and ``missing_columns`` for each tenant in the column ``catalogue``.

    ``missing_columns`` lists the participant columns that the tenant lacks. Names must match exactly.
    """

    def find_missing_columns(table: str, expected_cols: tuple[str, ...]) -> Column:
        is_expected = (F.col("table_name") == table) & F.col("column_name").isin(
            *expected_cols
        )
        return F.array_except(
            F.lit(list(expected_cols)),
            F.collect_set(F.when(is_expected, F.col("column_name"))),
        )

    missing_required = F.concat(
        find_missing_columns(VIEW_TABLE, VIEW_COLUMNS),
        find_missing_columns(PARTICIPANT_TABLE, _REQUIRED_PARTICIPANT_COLUMNS),
    )
    return catalogue.groupBy("tenant").agg(
        (F.size(missing_required) == 0).alias("readable"),
        F.bool_or(F.col("table_name") == REPORT_TABLE).alias("writable"),
        find_missing_columns(PARTICIPANT_TABLE, PARTICIPANT_COLUMNS).alias(
            "missing_columns"
        ),
    )


def with_skip_reason(selection: DataFrame, catalogue: DataFrame | None) -> DataFrame:
    """Add ``obstacle``, the first reason to skip each selected tenant, or null if there is none.

    The reasons are 'unknown', 'offline', 'unreadable' (a source table lacks a required column) and 'unwritable'
    (there is no report table). Without a ``catalogue``, only the first two are checked.
    """
    df = selection
    skip_reason = F.when(F.col("online").isNull(), "unknown").when(
        ~F.col("online"), "offline"
    )
    if catalogue is not None:
        df = selection.join(get_tenant_capabilities(catalogue), "tenant", "left")
        skip_reason = skip_reason.when(
            ~F.col("readable").eqNullSafe(True), "unreadable"
        )
        skip_reason = skip_reason.when(~F.col("writable"), "unwritable")
    return df.select(*selection.columns, skip_reason.alias("obstacle"))


@cache
def _missing_metric_columns(metric: Metric) -> Column:
    return F.array_intersect(F.lit(list(metric.needs)), "missing_columns")


def skipped_metrics(catalogue: DataFrame) -> DataFrame:
    """Return one row per readable tenant and metric that cannot be computed, with its ``missing_columns``."""
    missing_per_metric = [
        F.struct(
            F.lit(metric.name).alias("metric"),
            _missing_metric_columns(metric).alias("missing_columns"),
        )
        for metric in METRICS
        if metric.needs
    ]
    readable_tenants = get_tenant_capabilities(catalogue).where("readable")
    return readable_tenants.select(
        "tenant", F.inline(F.array(*missing_per_metric))
    ).where(F.size("missing_columns") > 0)


def with_metric_fallback(link_metrics: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Set each metric to its default for tenants that lack a column it needs, and drop unreadable tenants.

    Also adds ``skipped``, the names of the tenant's skipped metrics in ascending order.
    """
    optional_metrics = sorted(
        (metric for metric in METRICS if metric.needs), key=lambda metric: metric.name
    )
    skipped = F.array_compact(
        F.array(
            *(
                F.when(F.size(_missing_metric_columns(m)) > 0, m.name)
                for m in optional_metrics
            )
        )
    )
    readable_tenants = (
        get_tenant_capabilities(catalogue)
        .where("readable")
        .select("tenant", skipped.alias("skipped"))
    )
    # Broadcast the small side (one row per database). A shuffle join would put all of a tenant's links in one task.
    return join_on(link_metrics, F.broadcast(readable_tenants), ["tenant"]).withColumns(
        {
            m.name: m.or_default(
                F.when(~F.array_contains("skipped", m.name), F.col(m.name))
            )
            for m in optional_metrics
        }
    )
