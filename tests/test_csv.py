"""Tests for CSV dump loading and report export. The malformed records are synthetic."""

import csv
import random

import pytest
from pyspark.errors import AnalysisException

from linkledger.operators.report import dashboard_report
from linkledger.operators.windows import day_window
from linkledger.plans.loading import (
    export_report,
    load_tenant_dumps,
    read_stored_participants,
)
from linkledger.schemas import PAGE_VIEWS, PARTICIPANTS
from linkledger.sources.csv_files import (
    read_tenant_dumps,
    read_tenant_files,
    write_tenant_files,
)
from tests.builders import DAY, RUN_TIME, create_df, make_participant
from tests.compare import assert_same_rows, collect_sorted_rows

VIEW_HEADER = "campaign_id,view_r,participant_id,created"


def write_dump(
    folder, tenant: str, *lines: str, name: str = "dump.csv", line_end: str = "\n"
) -> None:
    path = folder / "view" / f"tenant={tenant}" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(line + line_end for line in lines), encoding="utf-8", newline=""
    )


def test_arbitrary_text_round_trips(spark, tmp_path):
    rng = random.Random(4)

    def random_text() -> str | None:
        length = rng.randrange(-1, 5)
        return (
            None
            if length < 0
            else "".join(rng.choices('""",,\\\n\r \t#\'aå\U0001f600\0\ufeff', k=length))
        )

    rows = [
        make_participant(
            participant_id,
            name=random_text(),
            email=random_text(),
            points_scored=random_text(),
        )
        for participant_id in range(5000)
    ]
    participants_df = create_df(spark, PARTICIPANTS, rows)
    write_tenant_files(participants_df, str(tmp_path / "people"))
    assert_same_rows(
        read_tenant_files(spark, str(tmp_path / "people"), PARTICIPANTS),
        participants_df,
    )
    loaded_df, unreadable_df, _ = read_tenant_dumps(
        spark, str(tmp_path / "people"), PARTICIPANTS
    )
    assert_same_rows(loaded_df, participants_df)
    assert unreadable_df.isEmpty()


def test_loading_dumps_is_lossless_and_idempotent(awkward, warehouse, tmp_path):
    write_tenant_files(awkward.views, str(tmp_path / "dumps" / "view"))
    write_tenant_files(awkward.participants, str(tmp_path / "dumps" / "participant"))
    for _ in range(2):
        load_tenant_dumps(warehouse, str(tmp_path / "dumps"))
        assert_same_rows(
            warehouse.views.read().select(*PAGE_VIEWS.names), awkward.views
        )
        assert_same_rows(
            read_stored_participants(warehouse).drop("last_change_id"),
            awkward.participants,
        )
    assert warehouse.read("unreadable_records").isEmpty()


def test_unreadable_records_are_quarantined_with_source_file(warehouse, tmp_path):
    write_dump(
        tmp_path,
        "a",
        VIEW_HEADER,
        "1,ok,,2025-02-01 10:00:00",
        "one,bad,,",
        "2,short",
        "3,late,,2025-02-30",
    )
    write_dump(
        tmp_path,
        "b",
        "participant_id,view_r,campaign_id,created",
        "7,swapped,1,",
        name="other.csv",
    )
    load_tenant_dumps(warehouse, str(tmp_path))
    assert collect_sorted_rows(warehouse.views.read(), "tenant", "view_r") == [
        ("a", "ok")
    ]
    quarantined_rows = collect_sorted_rows(warehouse.read("unreadable_records"))
    assert [
        (tenant, file.rsplit("/")[-1], problem, text.strip())
        for tenant, file, problem, text in quarantined_rows
    ] == [
        ("a", "dump.csv", "bad_record", "2,short"),
        ("a", "dump.csv", "bad_record", "3,late,,2025-02-30"),
        ("a", "dump.csv", "bad_record", "one,bad,,"),
        ("b", "other.csv", "bad_header", "7,swapped,1,"),
        ("b", "other.csv", "bad_header", "participant_id,view_r,campaign_id,created"),
    ]


def test_new_dump_overwrites_only_its_own_tenant(warehouse, tmp_path):
    for tenant in "abc":
        write_dump(
            tmp_path / "first", tenant, VIEW_HEADER, "1,old,,2025-02-01 10:00:00"
        )
    write_dump(
        tmp_path / "second",
        "a",
        VIEW_HEADER,
        "1,new,,2025-02-02 10:00:00.5",
        line_end="\r\n",
    )
    write_dump(tmp_path / "second", "b", VIEW_HEADER, line_end="\r\n")
    load_tenant_dumps(warehouse, str(tmp_path / "first"))
    load_tenant_dumps(warehouse, str(tmp_path / "second"), line_end="\r\n")
    assert collect_sorted_rows(warehouse.views.read(), "tenant", "view_r") == [
        ("a", "new"),
        ("c", "old"),
    ]


def test_dump_with_invalid_header_preserves_existing_rows(warehouse, tmp_path):
    write_dump(tmp_path / "first", "a", VIEW_HEADER, "1,old,,2025-02-01 10:00:00")
    write_dump(tmp_path / "second", "a", "something,else", "1,2")
    for folder in ("first", "second"):
        load_tenant_dumps(warehouse, str(tmp_path / folder))
    assert collect_sorted_rows(warehouse.views.read(), "tenant", "view_r") == [
        ("a", "old")
    ]


def test_one_invalid_file_rejects_entire_tenant_dump(warehouse, tmp_path):
    for tenant in "ab":
        write_dump(
            tmp_path / "first", tenant, VIEW_HEADER, "1,old,,2025-02-01 10:00:00"
        )
        write_dump(
            tmp_path / "second", tenant, VIEW_HEADER, "1,new,,2025-02-01 10:00:00"
        )
    write_dump(tmp_path / "second", "a", "something,else", name="rest.csv")
    assert [
        load_tenant_dumps(warehouse, str(tmp_path / folder))
        for folder in ("first", "second")
    ] == [[], ["a"]]
    assert collect_sorted_rows(warehouse.views.read(), "tenant", "view_r") == [
        ("a", "old"),
        ("b", "new"),
    ]
    assert collect_sorted_rows(warehouse.read("unreadable_records"), "problem") == [
        ("bad_header",),
        ("incomplete_dump",),
    ]


def test_export_writes_one_sorted_file_per_tenant_and_never_overwrites(
    awkward, tmp_path
):
    report_df = dashboard_report(
        day_window(awkward.views, DAY), awkward.participants, RUN_TIME
    )
    tenant_row_counts = collect_sorted_rows(
        export_report(report_df, str(tmp_path / "out")).groupBy("tenant").count(),
        "count",
    )
    file_row_counts = []
    for folder in (tmp_path / "out").glob("tenant=*"):
        (path,) = folder.glob("*.csv")
        with path.open(encoding="utf-8", newline="") as file:
            positions = [int(row["position"]) for row in csv.DictReader(file)]
        assert positions == list(range(1, len(positions) + 1))
        file_row_counts.append((len(positions),))
    assert sorted(file_row_counts) == tenant_row_counts
    with pytest.raises(AnalysisException):
        export_report(report_df, str(tmp_path / "out"))
