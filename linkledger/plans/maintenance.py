"""Warehouse table maintenance. These operations never change a table's contents or delete files."""

from collections import Counter
from datetime import timedelta

from linkledger.sources.files import list_names_older_than
from linkledger.sources.versioned import VersionedTable

SMALL_PART_ROWS = 1_000_000


def compact_small_files(table: VersionedTable, min_parts: int = 2) -> None:
    """Compact the small parts of each partition that has at least ``min_parts`` of them. Large parts are not read."""
    version = table.latest()
    small_parts = [part for part in version.parts if part.rows < SMALL_PART_ROWS]
    parts_per_partition = Counter(part.unit for part in small_parts)
    if parts_to_compact := [
        part for part in small_parts if parts_per_partition[part.unit] >= min_parts
    ]:
        table.rewrite(version, parts_to_compact, table.read(parts_to_compact))


def find_unreferenced_folders(
    table: VersionedTable,
    keep_versions: int = 100,
    min_age: timedelta = timedelta(days=1),
) -> list[str]:
    """List data folders no recent version references, skipping those under ``min_age`` as possible in-flight writes."""
    retained_versions = range(table.latest().number, 0, -1)[: max(keep_versions, 1)]
    referenced = {
        f"folder={part.folder}"
        for number in retained_versions
        for part in table.version(number).parts
    }
    candidates = list_names_older_than(table.spark, f"{table.path}/data", min_age)
    return [
        f"{table.path}/data/{name}"
        for name in sorted(candidates)
        if name not in referenced
    ]
