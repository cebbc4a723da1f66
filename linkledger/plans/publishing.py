"""Write strategies for publishing results to tables. Each is a single atomic write."""

from collections.abc import Callable, Collection, Sequence
from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.functions.links import is_total_label
from linkledger.functions.names import tenant_in
from linkledger.operators.joins import anti_join
from linkledger.operators.lookups import split_by_bloom_filter
from linkledger.operators.report import dashboard_report
from linkledger.operators.windows import tenant_day_windows, trailing_window
from linkledger.session import checkpoint
from linkledger.sources.versioned import (
    WriterOffset,
    PartitionKey,
    TableVersion,
    VersionedTable,
    WriteConflictError,
)
from linkledger.sources.warehouse import Warehouse

_MAX_WRITE_ATTEMPTS = 5


def import_reports(table: VersionedTable, stored_reports: DataFrame) -> None:
    """Overwrite ``table`` with externally stored report rows. The source is not modified."""
    table.overwrite(
        stored_reports.withColumn("is_total", is_total_label(F.col("link")))
    )


def replace_day(
    table: VersionedTable,
    tenants: Collection[str],
    day: date,
    report: DataFrame,
    run_time: datetime,
) -> tuple[TableVersion, list[str]]:
    """Overwrite the ``day`` partition of each of ``tenants`` with ``report``, clearing it if the tenant has no rows.

    The write is idempotent and runs may overlap: if a later run has already published that day for a tenant,
    its rows are kept. Returns the new version and the tenants skipped for this reason.
    """
    run_timestamp = run_time.isoformat(timespec="microseconds")
    version = table.replace(
        [(tenant, str(day)) for tenant in tenants], report, run_time=run_timestamp
    )
    return version, [
        tenant
        for tenant in tenants
        if version.run_times[tenant, str(day)] != run_timestamp
    ]


def replace_whole_days(
    table: VersionedTable, days: Sequence[date], report: DataFrame
) -> None:
    """Overwrite all tenants' partitions for ``days`` with ``report``."""
    table.replace([part.unit for part in table.latest().parts_on(days)], report)


def _retry_on_conflict(
    table: VersionedTable, write: Callable[[TableVersion], TableVersion | None]
) -> TableVersion | None:
    """Call ``write`` with the latest version, retrying if a concurrent writer changes the same rows."""
    for _ in range(_MAX_WRITE_ATTEMPTS):
        with suppress(WriteConflictError):
            return write(table.latest())
    raise WriteConflictError(
        f"{table.path} changed during each of {_MAX_WRITE_ATTEMPTS} attempts to write it"
    )


def replace_keys(
    table: VersionedTable,
    stale_keys: DataFrame,
    key_cols: Sequence[str],
    df: DataFrame,
    writer_offset: WriterOffset | None = None,
) -> None:
    """Delete the stored rows that match ``stale_keys`` on ``key_cols``, and insert ``df``.

    ``stale_keys`` must also identify those rows' tenant-day partitions. Only these partitions are read and rewritten.
    """
    partitions = table.units_of(stale_keys)

    def write(version: TableVersion) -> TableVersion | None:
        parts = version.parts_of(partitions)
        retained = anti_join(table.read(parts), stale_keys, key_cols)
        return table.rewrite(
            version,
            parts,
            retained.unionByName(df.select(*retained.columns)),
            writer_offset,
        )

    _retry_on_conflict(table, write)


def replace_keys_by_bloom_filter(
    table: VersionedTable,
    partitions: Collection[PartitionKey],
    stale_keys: DataFrame,
    key_cols: Sequence[str],
    df: DataFrame,
    writer_offset: WriterOffset | None = None,
) -> None:
    """Like :func:`replace_keys`, but for large key sets: avoids shuffling the stored rows of ``partitions``.

    ``df`` should be partitioned by day. It must restate every row in ``partitions`` that
    :func:`split_by_bloom_filter` matches to ``stale_keys``, including false positives.
    """

    def write(version: TableVersion) -> TableVersion | None:
        parts = version.parts_of(partitions)
        retained = split_by_bloom_filter(table.read(parts), stale_keys, key_cols).rest
        return table.rewrite(
            version,
            parts,
            retained.unionByName(df),
            writer_offset,
            shuffle=table.is_fragmented(parts),
        )

    _retry_on_conflict(table, write)


def delete_and_append(
    table: VersionedTable, tenants: Collection[str], today: date, report: DataFrame
) -> TableVersion:
    """Delete the rows of ``tenants`` that were first seen ``today``, and append ``report``.

    The delete filters on ``date`` rather than the report day, so a rerun duplicates most rows. This is for
    dashboards that rely on seeing every run; otherwise prefer :func:`replace_day`. Only the tenant-day
    partitions whose date range includes ``today`` are read.
    """
    tenants = set(tenants)

    def write(version: TableVersion) -> TableVersion:
        dated_parts = [
            part
            for part in version.parts
            if part.tenant in tenants and part.earliest is not None
        ]
        parts = [
            part for part in dated_parts if part.earliest <= str(today) <= part.latest
        ]
        retained = table.read(parts).where(~F.to_date("date").eqNullSafe(F.lit(today)))
        return table.rewrite(version, parts, retained.unionByName(report))

    return _retry_on_conflict(table, write)


def restate_days(
    table: VersionedTable,
    tenant_days: DataFrame,
    views: DataFrame,
    participants: DataFrame,
    run_time: datetime,
) -> None:
    """Recompute ``tenant_days`` from all their views and overwrite their partitions; no other day is read."""
    tenant_days = checkpoint(tenant_days)
    if partitions := table.units_of(tenant_days):
        tenant_filter = tenant_in(tenant for tenant, _ in partitions)
        day_views = tenant_day_windows(views.where(tenant_filter), tenant_days)
        table.replace(
            partitions,
            dashboard_report(day_views, participants.where(tenant_filter), run_time),
        )


def publish_trailing_report(
    warehouse: Warehouse, views: DataFrame, participants: DataFrame, run_time: datetime
) -> DataFrame:
    """Overwrite the ``trailing_report`` table with the report for the last 24 hours, and return it."""
    report = dashboard_report(trailing_window(views, run_time), participants, run_time)
    return warehouse.publish("trailing_report", report)
