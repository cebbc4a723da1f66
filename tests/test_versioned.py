"""Check the write semantics and atomicity of versioned tables."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from linkledger.plans import maintenance
from linkledger.plans.maintenance import compact_small_files, find_unreferenced_folders
from linkledger.plans.publishing import replace_keys
from linkledger.schemas import DATE, LONG, STRING, build_schema
from linkledger.session import SPARK_ERRORS, create_local_df
from linkledger.sources.files import ImmutableRecordStore
from linkledger.sources.versioned import (
    TableLayout,
    WriterOffset,
    VersionedTable,
    WriteConflictError,
)
from tests.compare import assert_same_rows, collect_sorted_rows

SCHEMA = build_schema(owner=STRING, value=LONG)


@pytest.fixture
def table(warehouse):
    return warehouse.table("things", TableLayout(SCHEMA))


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(spark, values, SCHEMA)


@pytest.mark.parametrize(
    "days",
    [[None], [None, date(999, 1, 1), date(2025, 2, 1)]],
    ids=["by tenant", "and by day"],
)
def test_random_writes_match_in_memory_model(spark, warehouse, days):
    schema = build_schema(tenant=STRING, day=DATE, key=LONG, step=LONG)
    table = warehouse.table(
        "things", TableLayout(schema, by_tenant=True, day="day" if any(days) else None)
    )
    rng = random.Random(2)

    def generate_rows(count: int, step: int) -> list[tuple]:
        return [
            (*map(rng.choice, (["a", "b/ ", "", None], days, [1, None])), step)
            for _ in range(count)
        ]

    expected = generate_rows(20, -1)
    table.overwrite(create_local_df(spark, expected, schema))
    for step in range(14):
        new_rows, stale_rows = generate_rows(rng.randrange(3), step), generate_rows(
            2, step
        )
        new_df = create_local_df(spark, new_rows, schema)
        stale_df = create_local_df(spark, stale_rows, schema)
        if step % 3 == 0:
            table.append(new_df)
        elif step % 3 == 1:
            table.replace(table.units_of(stale_df), new_df)
            expected = [
                row
                for row in expected
                if row[:2] not in {other[:2] for other in stale_rows + new_rows}
            ]
        else:
            replace_keys(table, stale_df, ["tenant", "day", "key"], new_df)
            expected = [
                row
                for row in expected
                if row[:3] not in {other[:3] for other in stale_rows}
            ]
        expected += new_rows
        assert_same_rows(table.read(), expected)

    compact_small_files(table)
    assert len(table.latest().parts) == len({row[:2] for row in expected})
    assert_same_rows(warehouse.read("things"), expected)


def test_compaction_skips_large_files(table, rows, monkeypatch):
    monkeypatch.setattr(maintenance, "SMALL_PART_ROWS", 3)
    (large_part,) = table.overwrite(rows(*[("a", 1)] * 3)).parts
    for value in (2, 3):
        table.append(rows(("a", value)))
    compact_small_files(table)
    assert [(part == large_part, part.rows) for part in table.latest().parts] == [
        (True, 3),
        (False, 2),
    ]


def test_table_is_empty_before_first_write(spark, table):
    assert table.read().schema == SCHEMA and table.read().isEmpty()
    with pytest.raises(FileNotFoundError):
        VersionedTable.open(spark, table.path)


def test_overwrite_preserves_reader_snapshot_and_existing_files(table, rows):
    table.overwrite(rows(("a", 1)))
    snapshot_df = table.read()
    original_files = set(Path(table.path).rglob("*"))
    table.overwrite(rows(("b", 2)))
    assert (
        collect_sorted_rows(snapshot_df)
        == collect_sorted_rows(table.read(table.version(1).parts))
        == [("a", 1)]
    )
    assert collect_sorted_rows(table.read()) == [("b", 2)]
    assert original_files < set(Path(table.path).rglob("*"))


def test_unreferenced_folders_exclude_retained_versions_and_recent_writes(table, rows):
    table.overwrite(rows(("a", 1)))
    table.overwrite(rows(("b", 2)))
    table.append(rows(("c", 3)))
    assert find_unreferenced_folders(table, 2, timedelta(0)) == [
        f"{table.path}/data/folder={table.version(1).parts[0].folder}"
    ]
    assert (
        find_unreferenced_folders(table, 3, timedelta(0))
        == find_unreferenced_folders(table, 1, timedelta(hours=1))
        == []
    )


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table.overwrite(rows(("a", 1)))
    failing_col = F.when(F.col("id") < 90, F.col("id")).otherwise(
        F.raise_error("stopped")
    )
    with pytest.raises(SPARK_ERRORS):
        table.overwrite(
            spark.range(100, numPartitions=4).select(
                F.lit("a").alias("owner"), failing_col.alias("value")
            )
        )
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_writer_offset_skips_duplicate_and_stale_writes(table, rows):
    committed = [
        table.append(rows((writer, offset)), WriterOffset(writer, offset)) is not None
        for writer, offset in [("a", 0), ("a", 0), ("a", 2), ("a", 1), ("b", 1)]
    ]
    assert committed == [True, False, True, False, True]
    compact_small_files(table)
    assert not table.append(rows(("a", 2)), WriterOffset("a", 2))
    assert collect_sorted_rows(table.read()) == [("a", 0), ("a", 2), ("b", 1)]


def test_write_based_on_stale_version_raises_conflict(table, rows):
    table.append(rows(("a", 1)))
    base_version = table.latest()
    table.append(rows(("b", 2)))
    with pytest.raises(WriteConflictError):
        table.overwrite(table.read(base_version.parts), based_on=base_version)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]


def test_concurrent_appends_preserve_all_rows(warehouse, rows):
    with ThreadPoolExecutor(6) as pool:
        list(
            pool.map(
                lambda i: warehouse.table("things", TableLayout(SCHEMA)).append(
                    rows(("a", i))
                ),
                range(12),
            )
        )
    assert collect_sorted_rows(warehouse.read("things")) == [
        ("a", i) for i in range(12)
    ]


def test_exactly_one_concurrent_writer_creates_record(spark, tmp_path):
    store = ImmutableRecordStore(spark, str(tmp_path))
    for name in map(str, range(10)):
        with ThreadPoolExecutor(8) as pool:
            created = list(pool.map(store.create, [name] * 8, map(str, range(8))))
        assert created.count(True) == 1 and store.read(name) == str(created.index(True))
