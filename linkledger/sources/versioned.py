"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place exposes partial reports to readers, loses the old data if the job fails, and can't empty
a partition. Instead, each write goes to a new folder and then commits a small, numbered manifest that maps each
logical partition (a tenant and a day, called a "unit" in the API) to the folders that hold its rows::

    TABLE/data/folder=<id>/...     immutable data files written by Spark
    TABLE/versions/<number>/...    the manifest
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass, field
from datetime import date
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkledger.functions.names import tenant_in
from linkledger.operators.joins import join_on
from linkledger.schemas import STRING, build_schema
from linkledger.session import create_local_df
from linkledger.sources.files import ImmutableRecordStore

# (tenant, day) as strings. An element is None if the table is not partitioned by it.
PartitionKey = tuple[str | None, str | None]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_LOCATION_SCHEMA = build_schema(tenant=STRING, _day=STRING, folder=STRING)
# Small pages let a lookup on the sort key skip nearly all of a file.
_PARQUET_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}
_COMPRESSION = "zstd"
_SMALL_FILE_ROWS = 2000


class WriteConflictError(RuntimeError):
    """Raised when the table has changed since the version that a write was based on."""


class WriterOffset(NamedTuple):
    """A writer's position, for idempotent writes. A write is skipped if its writer has committed this or a later one."""

    writer: str
    position: int


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, its partitioning (by tenant and by a ``day`` column), and the sort ``order`` within files.

    The manifest records the min and max date of the timestamp column ``dated_by``.
    """

    schema: StructType
    by_tenant: bool = False
    day: str | None = None
    order: Collection[str] = ()
    dated_by: str | None = None


class ManifestEntry(NamedTuple):
    """Metadata for one partition's rows in one folder. ``tenants`` counts the tenants in the folder's files for that day."""

    tenant: str | None
    day: str | None
    rows: int
    earliest: str | None
    latest: str | None
    folder: str
    tenants: int

    @property
    def unit(self) -> PartitionKey:
        return self.tenant, self.day


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of the table. Version 0 is the empty table before the first write."""

    number: int = 0
    parts: Collection[ManifestEntry] = ()
    marks: dict[str, int] = field(default_factory=dict)
    run_times: dict[PartitionKey, str] = field(default_factory=dict)

    def has_seen(self, offset: WriterOffset | None) -> bool:
        """Return whether the writer has already committed this offset or a later one."""
        return (
            offset is not None
            and offset.writer in self.marks
            and self.marks[offset.writer] >= offset.position
        )

    def parts_of(self, units: Iterable[PartitionKey]) -> list[ManifestEntry]:
        """Return the manifest entries for the partitions in ``units``."""
        partition_keys = set(units)
        return [entry for entry in self.parts if entry.unit in partition_keys]

    def parts_on(self, days: Iterable[date | str | None]) -> list[ManifestEntry]:
        """Return the manifest entries for ``days`` across all tenants."""
        day_keys = {day and str(day) for day in days}
        return [entry for entry in self.parts if entry.day in day_keys]


def _find_latest_version_number(version_store: ImmutableRecordStore) -> int:
    """Find the latest version by binary search. Version numbers are contiguous, so the history needn't be listed."""
    upper_bound = 1
    while version_store.exists(str(upper_bound)):
        upper_bound *= 2
    return (
        bisect_left(
            range(upper_bound),
            True,
            lo=upper_bound // 2 + 1,
            key=lambda n: not version_store.exists(str(n)),
        )
        - 1
    )


class VersionedTable:
    """A versioned table at ``path``. Each write returns the new version, or None if its ``offset`` was already committed.

    With ``shuffle=False``, each task sorts its own rows and writes one file per day. This suits bulk loads and
    data that is already partitioned by day.
    """

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout) -> None:
        self.spark = spark
        self.path = path
        self.layout = layout
        self.schema = layout.schema
        self._versions = ImmutableRecordStore(spark, f"{path}/versions")
        self.version = lru_cache(maxsize=2)(self._read_version)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> VersionedTable:
        """Open an existing table with the layout stored in its latest manifest."""
        version_store = ImmutableRecordStore(spark, f"{path}/versions")
        version_number = _find_latest_version_number(version_store)
        if version_number == 0:
            raise FileNotFoundError(f"There is no table at {path}")
        layout = json.loads(version_store.read(str(version_number)))["layout"]
        return cls(
            spark,
            path,
            TableLayout(**layout | {"schema": StructType.fromJson(layout["schema"])}),
        )

    def latest(self) -> TableVersion:
        """Return the latest version."""
        return self.version(_find_latest_version_number(self._versions))

    def units_of(self, df: DataFrame) -> set[PartitionKey]:
        """Collect the distinct partition keys in ``df``. The result is bounded by the number of tenants and days."""
        return set(map(tuple, df.select(self._unit_columns()).distinct().collect()))

    def read(self, entries: Collection[ManifestEntry] | None = None) -> DataFrame:
        """Read the given manifest ``entries``, by default the whole latest version. Later writes don't affect the result."""
        entries = self.latest().parts if entries is None else entries
        if not entries:
            return create_local_df(self.spark, [], self.schema)
        entry_count_by_path = Counter(map(self._path_of, entries))
        df = self._scan(*entry_count_by_path)
        if any(
            entry_count_by_path[self._path_of(entry)] < entry.tenants
            for entry in entries
        ):
            locations_df = F.broadcast(
                create_local_df(
                    self.spark,
                    [(*entry.unit, entry.folder) for entry in entries],
                    _PARTITION_LOCATION_SCHEMA,
                )
            )
            df = df.where(
                tenant_in(entry.tenant for entry in entries) | F.isnull("tenant")
            )
            df = join_on(
                df.select("*", self._unit_columns()[1]),
                locations_df,
                _PARTITION_LOCATION_SCHEMA.names,
                "left_semi",
            )
        return df.to(self.schema)

    def is_fragmented(self, entries: Collection[ManifestEntry]) -> bool:
        """Return whether ``entries`` are stored in small files, as happens after repeated rewrites without a shuffle."""
        return sum(entry.rows for entry in entries) < _SMALL_FILE_ROWS * len(
            self.read(entries).inputFiles()
        )

    def append(
        self, df: DataFrame, offset: WriterOffset | None = None, shuffle: bool = True
    ) -> TableVersion | None:
        """Append ``df`` to the table."""
        return self._write(
            df,
            lambda current, new_entries: (
                [*current.parts, *new_entries],
                current.run_times,
            ),
            offset,
            shuffle=shuffle,
        )

    def overwrite(
        self, df: DataFrame, based_on: TableVersion | None = None, shuffle: bool = True
    ) -> TableVersion:
        """Overwrite the whole table with ``df``."""
        return self._write(
            df,
            lambda current, new_entries: (new_entries, current.run_times),
            based_on=based_on,
            shuffle=shuffle,
        )

    def replace(
        self,
        units: Iterable[PartitionKey],
        df: DataFrame,
        offset: WriterOffset | None = None,
        run_time: str | None = None,
        shuffle: bool = True,
    ) -> TableVersion | None:
        """Overwrite the partitions present in ``df``, and clear any other partitions listed in ``units``.

        If an ISO ``run_time`` is given, partitions that a later run has already replaced are left unchanged.
        """
        units = set(units)

        def update_manifest(
            current: TableVersion, new_entries: list[ManifestEntry]
        ) -> tuple[list[ManifestEntry], dict]:
            replaced_keys, run_times = (
                units | {entry.unit for entry in new_entries},
                current.run_times,
            )
            if run_time is not None:
                replaced_keys = {
                    key
                    for key in replaced_keys
                    if run_times.get(key, run_time) <= run_time
                }
                run_times = run_times | dict.fromkeys(replaced_keys, run_time)
            return [
                entry for entry in current.parts if entry.unit not in replaced_keys
            ] + [
                entry for entry in new_entries if entry.unit in replaced_keys
            ], run_times

        return self._write(df, update_manifest, offset, shuffle=shuffle)

    def rewrite(
        self,
        base_version: TableVersion,
        entries: Collection[ManifestEntry],
        df: DataFrame | None,
        offset: WriterOffset | None = None,
        shuffle: bool = True,
    ) -> TableVersion | None:
        """Replace the given ``entries`` of ``base_version`` with ``df``, or delete them if ``df`` is None.

        Use this for read-modify-write operations. Raises :class:`WriteConflictError` if another
        writer has changed any of the affected partitions since ``base_version``.
        """
        removed_entries = set(entries)

        def update_manifest(
            current: TableVersion, new_entries: list[ManifestEntry]
        ) -> tuple[list[ManifestEntry], dict]:
            affected_keys = {entry.unit for entry in (*removed_entries, *new_entries)}
            if set(current.parts_of(affected_keys)) != set(
                base_version.parts_of(affected_keys)
            ):
                raise WriteConflictError(
                    f"These rows of {self.path} have changed since version {base_version.number}"
                )
            return [
                entry for entry in current.parts if entry not in removed_entries
            ] + new_entries, current.run_times

        return self._write(df, update_manifest, offset, shuffle=shuffle)

    def _unit_columns(self) -> list[Column]:
        tenant = F.col("tenant") if self.layout.by_tenant else F.lit(None)
        day = F.col(self.layout.day) if self.layout.day else F.lit(None)
        return [tenant.cast(STRING).alias("_tenant"), day.cast(STRING).alias("_day")]

    def _path_of(self, entry: ManifestEntry) -> str:
        folder = f"{self.path}/data/folder={entry.folder}"
        return (
            f"{folder}/{self.layout.day}={entry.day or _NULL_PARTITION}"
            if self.layout.day
            else folder
        )

    def _scan(self, *paths: str) -> DataFrame:
        reader = self.spark.read.schema(build_schema(*self.schema, folder=STRING))
        return reader.option("basePath", f"{self.path}/data").parquet(*paths)

    def _read_version(self, version_number: int) -> TableVersion:
        if version_number == 0:
            return TableVersion()
        manifest = json.loads(self._versions.read(str(version_number)))
        run_times = {tuple(key): run_time for key, run_time in manifest["run_times"]}
        return TableVersion(
            version_number,
            [ManifestEntry(*entry) for entry in manifest["parts"]],
            manifest["marks"],
            run_times,
        )

    def _store(self, df: DataFrame, shuffle: bool) -> list[ManifestEntry]:
        """Write ``df`` to a new data folder and return its manifest entries."""
        layout, folder_id = self.layout, uuid.uuid4().hex
        df = df.selectExpr(*self.schema.names).to(self.schema)
        partition_cols = [layout.day] if layout.day else []
        # Shuffling coalesces a small write into a few files, and spreads a skewed day or tenant across many tasks.
        if shuffle and partition_cols:
            df = df.hint("rebalance", *partition_cols).sortWithinPartitions(
                *partition_cols, *layout.order
            )
        elif shuffle and layout.order:
            df = df.orderBy(*layout.order)
        elif partition_cols or layout.order:
            df = df.sortWithinPartitions(*partition_cols, *layout.order)
        path = f"{self.path}/data/folder={folder_id}"
        df.write.options(**_PARQUET_PAGE_OPTIONS).partitionBy(*partition_cols).parquet(
            path, compression=_COMPRESSION
        )

        date_col = F.to_date(layout.dated_by) if layout.dated_by else F.lit(None)
        agg_exprs = (
            F.count("*"),
            F.min(date_col).cast(STRING),
            F.max(date_col).cast(STRING),
        )
        partition_stats = (
            self._scan(path).groupBy(self._unit_columns()).agg(*agg_exprs).collect()
        )
        tenant_count_by_day = Counter(row["_day"] for row in partition_stats)
        return [
            ManifestEntry(*row, folder_id, tenant_count_by_day[row["_day"]])
            for row in partition_stats
        ]

    def _write(
        self,
        df: DataFrame | None,
        update_manifest: Callable[
            [TableVersion, list[ManifestEntry]], tuple[list[ManifestEntry], dict]
        ],
        offset: WriterOffset | None = None,
        based_on: TableVersion | None = None,
        shuffle: bool = True,
    ) -> TableVersion | None:
        """Write ``df``, then commit a new version with the entries and run times that ``update_manifest`` returns."""
        if self.latest().has_seen(offset):
            return None
        new_entries = [] if df is None else self._store(df, shuffle)
        metadata = {
            "layout": vars(self.layout) | {"schema": self.schema.jsonValue()},
            "write": uuid.uuid4().hex,
        }
        # Optimistic concurrency: each retry means that another writer committed, so some writer always makes progress.
        while not (current := self.latest()).has_seen(offset):
            if based_on is not None and based_on.number != current.number:
                raise WriteConflictError(
                    f"{self.path} has changed since version {based_on.number}"
                )
            entries, run_times = update_manifest(current, new_entries)
            offsets = current.marks | dict([offset] if offset else [])
            manifest = metadata | {
                "parts": entries,
                "marks": offsets,
                "run_times": list(run_times.items()),
            }
            if self._versions.create(
                str(current.number + 1), json.dumps(manifest, separators=",:")
            ):
                return TableVersion(current.number + 1, entries, offsets, run_times)
        return None
