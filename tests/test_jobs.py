"""Tests for batch jobs: tenant selection, isolation, failure handling, idempotency and concurrent runs."""

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest

from linkledger.operators.report import dashboard_report
from linkledger.operators.tenants import (
    InvalidTenantListError,
    select_tenants,
    collect_tenant_names,
)
from linkledger.operators.windows import daily_windows, day_window
from linkledger.plans import daily, erasure, history, loading, publishing
from linkledger.plans.daily import DailyReportJob, WriteMode
from linkledger.queries import jobs, jobs_sql, steps
from linkledger.schemas import PAGE_VIEWS, PARTICIPANTS, REPORT, TENANTS, VIEW_MESSAGES
from linkledger.sources.dataset import Dataset, read_tenant_list
from linkledger.sources.versioned import VersionedTable, WriteConflictError
from tests.builders import (
    DAY,
    RUN_TIME,
    catalogue,
    create_df,
    make_message,
    make_participant,
    stored_row,
    view,
    write_dataset,
)
from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted_rows

LISTED_TENANTS = [
    "good",
    "quiet",
    "old",
    "offline",
    "unreadable",
    "unwritable",
    "unknown",
]


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> Dataset:
    """Build a dataset with a page view and a stored report row per listed tenant; "quiet" has no page views."""
    data_dir = write_dataset(
        tmp_path_factory.mktemp("tenants"),
        page_views=[
            view(participant_id=1, tenant=name)
            for name in LISTED_TENANTS
            if name != "quiet"
        ],
        participants=[
            make_participant(1, name, status="PAID", amount="5.00")
            for name in LISTED_TENANTS
        ],
        stored_reports=[
            *map(stored_row, LISTED_TENANTS),
            stored_row("good", "2025-02-08", "today", date="2025-02-09 08:00"),
        ],
        tenants=[
            dict(tenant=name, online=name != "offline")
            for name in LISTED_TENANTS
            if name != "unknown"
        ],
        tenant_columns=[
            *(row for name in ("good", "quiet", "offline") for row in catalogue(name)),
            *catalogue("old", without=("participant.amount",)),
            *catalogue("unreadable", without=("participant",)),
            *catalogue("unwritable", without=("dashboard_report",)),
        ],
        tenant_lists=[
            dict(list_name="active", body=json.dumps(LISTED_TENANTS)),
            dict(list_name="broken", body='["good",]'),
        ],
    )
    return Dataset(spark, data_dir)


@pytest.fixture
def job(data, warehouse) -> DailyReportJob:
    publishing.import_reports(warehouse.reports, data.stored_reports)
    return DailyReportJob(data, warehouse, DAY, RUN_TIME)


def get_links_by_tenant(warehouse) -> dict[str, list[str]]:
    rows = collect_sorted_rows(warehouse.reports.read(), "tenant", "link")
    return {
        name: [link for tenant, link in rows if tenant == name]
        for name in LISTED_TENANTS
    }


@pytest.mark.parametrize(
    ("body", "selected"),
    [
        ('[\n  "db_other",\n  "db_other"\n]\n', ["db_other"]),
        ("[\n\n]", ["dbXpracticeY1", "db_practice_a"]),
        ('["db_other",]', [None]),
        ("", [None]),
    ],
)
def test_select_tenants_uses_list_file_or_falls_back_to_pattern(
    spark, tmp_path, body, selected
):
    names = [
        "db_practice_a",
        "dbXpracticeY1",
        "db_practice",
        "DB_PRACTICE_B",
        "db_other",
    ]
    (tmp_path / "tenants.json").write_text(body)
    tenants_df = create_df(
        spark, TENANTS, [dict(tenant=name, online=True) for name in names]
    )
    selected_df = select_tenants(
        read_tenant_list(spark, str(tmp_path / "tenants.json")), tenants_df
    )
    assert collect_sorted_rows(selected_df, "tenant") == [(name,) for name in selected]


def test_daily_job_processes_healthy_tenants_and_is_idempotent(job, data, warehouse):
    assert collect_sorted_rows(job.run(data.tenant_list("active"))) == [
        ("good", "done", 1, 2, 3),
        ("offline", "offline", 0, 0, 1),
        ("old", "done", 1, 2, 2),
        ("quiet", "done", 1, 0, 0),
        ("unknown", "unknown", 0, 0, 1),
        ("unreadable", "unreadable", 0, 0, 1),
        ("unwritable", "unwritable", 0, 0, 1),
    ]
    first_run_df = warehouse.reports.read()
    assert collect_sorted_rows(
        first_run_df.where("link = 'a'"), "tenant", "money_received"
    ) == [("good", "5.00"), ("old", "0.00")]
    assert collect_sorted_rows(warehouse.read("skipped_metrics")) == [
        ("old", "money_received", ["amount"], DAY, RUN_TIME)
    ]

    job.run(data.tenant_list("active"))
    assert_same_rows(warehouse.reports.read(), first_run_df)
    assert warehouse.read("runs").count() == 2 * len(LISTED_TENANTS)


def test_delete_and_append_removes_only_todays_rows_and_appends_on_every_run(
    job, data, warehouse
):
    append_job = DailyReportJob(
        data, warehouse, DAY, RUN_TIME, WriteMode.DELETE_AND_APPEND
    )
    for _ in range(2):
        append_job.run(data.tenant_list("active"))
    links = get_links_by_tenant(warehouse)
    assert links["good"] == ["TOTAL (1 links)", "TOTAL (1 links)", "a", "a", "old"]
    assert links["quiet"] == links["offline"] == ["old"]


def test_malformed_tenant_list_processes_no_tenants(job, data, warehouse):
    assert collect_sorted_rows(job.run(data.tenant_list("broken"))) == [
        (None, "invalid_list", 0, 0, 0)
    ]
    assert_same_rows(warehouse.reports.read().drop("is_total"), data.stored_reports)


def test_corrupt_file_fails_only_the_affected_tenant(
    spark, data, job, warehouse, tmp_path
):
    data_dir = tmp_path / "by_tenant"
    for name in ("participants", "tenants", "tenant_columns", "tenant_lists"):
        data.table(name).write.parquet(str(data_dir / f"{name}.parquet"))
    data.views.write.partitionBy("tenant").parquet(str(data_dir / "page_views.parquet"))
    (data_dir / "page_views.parquet" / "tenant=old" / "damaged.parquet").write_text(
        "corrupted for the test"
    )

    status_df = DailyReportJob(
        Dataset(spark, str(data_dir)), warehouse, DAY, RUN_TIME
    ).run(data.tenant_list("active"))
    outcomes = dict(collect_sorted_rows(status_df, "tenant", "outcome"))
    assert (outcomes["good"], outcomes["old"], outcomes["quiet"]) == (
        "done",
        "failed",
        "done",
    )
    links = get_links_by_tenant(warehouse)
    assert links["old"] == ["old"] and "a" in links["good"]


def test_superseded_run_does_not_overwrite_newer_report(
    job, data, warehouse, monkeypatch
):
    newer_job = DailyReportJob(data, warehouse, DAY, RUN_TIME + timedelta(minutes=1))
    original_compute = daily.compute_in_isolation

    def compute_after_newer_run(*args):
        monkeypatch.undo()
        newer_job.run(data.tenant_list("active"))
        return original_compute(*args)

    monkeypatch.setattr(daily, "compute_in_isolation", compute_after_newer_run)
    status_df = job.run(data.tenant_list("active"))
    assert collect_sorted_rows(status_df.where("tenant = 'good'")) == [
        ("good", "overtaken", 0, 0, 3)
    ]
    assert (
        collect_sorted_rows(warehouse.reports.read().where("link = 'a'"), "created")
        == [(newer_job.run_time,)] * 2
    )


@pytest.mark.parametrize("mode", WriteMode)
def test_daily_job_skips_unrelated_report_partitions(spark, job, data, warehouse, mode):
    warehouse.reports.append(
        create_df(spark, REPORT, [stored_row("good", "2025-01-15")])
    )
    for path in Path(warehouse.reports.path).rglob("report_day=2025-01-15/*.parquet"):
        path.write_text("corrupted for the test")
    status_df = replace(job, mode=mode).run(data.tenant_list("active"))
    assert collect_sorted_rows(status_df.where("tenant = 'good'")) == [
        ("good", "done", 1, 2, 4)
    ]


def test_metric_fallback_can_be_disabled(job, data, warehouse):
    replace(job, metric_fallback=False).run(data.tenant_list("active"))
    assert (
        collect_sorted_rows(
            warehouse.reports.read().where("link = 'a'"), "money_received"
        )
        == [("5.00",)] * 2
    )


def test_delete_and_append_exhausts_retries_only_on_same_tenant_day_conflicts(
    spark, warehouse, monkeypatch
):
    original_rewrite = VersionedTable.rewrite

    def rewrite_after_concurrent_append(table, *args):
        table.append(create_df(spark, REPORT, [stored_row("busy")]))
        return original_rewrite(table, *args)

    monkeypatch.setattr(VersionedTable, "rewrite", rewrite_after_concurrent_append)
    publishing.delete_and_append(
        warehouse.reports, ["calm"], DAY, create_df(spark, REPORT, [stored_row("calm")])
    )
    assert collect_sorted_rows(warehouse.reports.read(), "tenant") == [
        ("busy",),
        ("calm",),
    ]
    with pytest.raises(WriteConflictError, match="attempts"):
        publishing.delete_and_append(
            warehouse.reports,
            ["busy"],
            DAY,
            create_df(spark, REPORT, [stored_row("busy")]),
        )


def test_tenant_allowlist_raises_on_malformed_list(spark, data):
    with pytest.raises(InvalidTenantListError):
        steps.tenant_allowlist(spark, data.folder, "broken")


def test_concurrent_runs_commit_atomically(awkward, warehouse):
    table = warehouse.reports
    tenants = collect_tenant_names(awkward.views.select("tenant").distinct())

    def publish_report(minute: int) -> None:
        views_df = day_window(awkward.views, DAY).where(f"hour(created) >= {minute}")
        report_df = dashboard_report(
            views_df, awkward.participants, RUN_TIME + timedelta(minutes=minute)
        )
        row_counts[RUN_TIME + timedelta(minutes=minute)] = report_df.count()
        publishing.replace_day(
            table, tenants, DAY, report_df, RUN_TIME + timedelta(minutes=minute)
        )

    row_counts = {}
    with ThreadPoolExecutor(3) as pool:
        list(pool.map(publish_report, range(4)))
    snapshots = [
        table.read(table.version(version).parts)
        for version in range(1, table.latest().number + 1)
    ]
    runs_by_version = [
        collect_sorted_rows(snapshot.groupBy("created").count())
        for snapshot in snapshots
    ]
    assert all(
        len(runs) == 1 and runs[0] in row_counts.items() for runs in runs_by_version
    )
    assert runs_by_version == sorted(runs_by_version) and runs_by_version[-1][0][
        0
    ] == max(row_counts)


def test_trailing_report_overwrites_previous_run_without_writing_daily_reports(
    awkward, warehouse
):
    for run_time in (RUN_TIME - timedelta(days=5), RUN_TIME):
        publishing.publish_trailing_report(
            warehouse, awkward.views, awkward.participants, run_time
        )
    assert_matches_sql(
        warehouse.read("trailing_report"), jobs_sql.TRAILING_REPORT, awkward.folder
    )
    assert warehouse.reports.read().isEmpty()


def test_interrupted_backfill_resumes_without_reprocessing_or_duplicating_days(
    awkward, warehouse, monkeypatch
):
    written_batches = []

    def fail_after_second_write(table, days, report_df):
        publishing.replace_whole_days(table, days, report_df)
        written_batches.append(days)
        if len(written_batches) == 2:
            raise InterruptedError

    def run_backfill(**bounds):
        return history.backfill(
            warehouse,
            awkward.views,
            awkward.participants,
            RUN_TIME,
            days_per_step=3,
            **bounds,
        )

    monkeypatch.setattr(history, "replace_whole_days", fail_after_second_write)
    assert run_backfill(first=date(2025, 1, 27), last=DAY) == [date(2025, 1, 31), DAY]
    with pytest.raises(InterruptedError):
        run_backfill()
    resumed_days = run_backfill()
    assert set(written_batches[1]) < set(resumed_days) and not set(
        written_batches[0]
    ) & set(resumed_days)
    assert run_backfill() == [
        RUN_TIME.date()
    ], "only the day that is still open is built again"
    expected_df = dashboard_report(
        daily_windows(awkward.views), awkward.participants, RUN_TIME
    )
    assert_same_rows(warehouse.reports.read(), expected_df)


def test_backfill_reads_sources_only_before_first_write(
    spark, warehouse, tmp_path, monkeypatch
):
    views = [
        view(participant_id=1, created=f"2025-01-0{day} 12:00") for day in (1, 2, 3)
    ]
    data = Dataset(
        spark,
        write_dataset(
            tmp_path / "data",
            page_views=views,
            participants=[make_participant(1, name="n")],
        ),
    )

    def corrupt_sources_and_write(*args):
        for name in ("page_views", "participants"):
            Path(data.path(name)).write_text("corrupted for the test")
        publishing.replace_whole_days(*args)

    monkeypatch.setattr(history, "replace_whole_days", corrupt_sources_and_write)
    history.backfill(
        warehouse, data.views, data.participants, RUN_TIME, days_per_step=1
    )
    assert (
        collect_sorted_rows(warehouse.reports.read(), "views", "leads") == [(1, 1)] * 6
    )


def test_refresh_includes_views_from_previous_refreshes(spark, warehouse):
    views_df = create_df(spark, PAGE_VIEWS, [view()])
    participants_df = create_df(spark, PARTICIPANTS, [])
    for message_ids in ([1], [2], [1, 3]):
        messages_df = create_df(
            spark,
            VIEW_MESSAGES,
            [
                make_message(message_id, json.dumps(view()))
                for message_id in message_ids
            ],
        )
        history.refresh_affected_days(
            warehouse, messages_df, views_df, participants_df, RUN_TIME
        )
    assert collect_sorted_rows(warehouse.reports.read(), "views") == [(4,), (4,)]


def test_refresh_is_idempotent(awkward, warehouse):
    publishing.import_reports(warehouse.reports, awkward.stored_reports)
    for _ in range(2):
        history.refresh_affected_days(
            warehouse, awkward.messages, awkward.views, awkward.participants, RUN_TIME
        )
    assert_matches_sql(
        warehouse.reports.read().drop("is_total"),
        jobs_sql.REPORTS_AFTER_REFRESH,
        awkward.folder,
    )
    quarantined = collect_sorted_rows(
        warehouse.quarantine.read(), "message_id", "payload"
    )
    assert quarantined and len(set(quarantined)) == len(quarantined)
    assert set(quarantined) < set(
        collect_sorted_rows(awkward.messages, "message_id", "payload")
    )
    assert not warehouse.read("restated_days").isEmpty()


def test_compaction_is_idempotent(awkward, warehouse):
    publishing.import_reports(warehouse.reports, awkward.stored_reports)
    for _ in range(2):
        history.compact_reports(warehouse)
    assert_matches_sql(
        warehouse.reports.read().drop("is_total"),
        jobs_sql.COMPACTED_REPORTS,
        awkward.folder,
    )


def test_migration_preserves_unparseable_rows(awkward, warehouse):
    typed_df = history.migrate_to_typed(warehouse, awkward.stored_reports)
    unparseable_df = warehouse.read("unreadable_reports")
    assert (
        unparseable_df.count()
        == typed_df.where("bad_fields > 0").count()
        < typed_df.count()
    )
    is_unparseable = "engagement_time = '2m 5s'"
    assert (
        unparseable_df.where(is_unparseable).count()
        == awkward.stored_reports.where(is_unparseable).count()
        > 0
    )


def test_merge_handles_out_of_order_and_duplicate_changes(awkward, warehouse):
    loading.seed_participants(warehouse, awkward.participants)
    for batch_filter in (
        "changed_at >= '2025-02-02'",
        "changed_at < '2025-02-02'",
        "change_id % 2 = 0",
    ):
        loading.merge_changes(warehouse, awkward.changes.where(batch_filter))
    assert_matches_sql(
        loading.read_stored_participants(warehouse),
        jobs_sql.MERGED_PARTICIPANTS,
        awkward.folder,
    )


def test_erasure_is_idempotent_and_preserves_remaining_participants(
    spark, awkward, tmp_path
):
    erased_once = Dataset(spark, str(tmp_path / "once"))
    erased_twice = Dataset(spark, str(tmp_path / "twice"))
    erasure.erase_participants(awkward, erased_once.folder)
    erasure.erase_participants(erased_once, erased_twice.folder)
    for name in ("participants", "participant_changes", "page_views"):
        assert_same_rows(erased_twice.table(name), erased_once.table(name))
    assert_matches_sql(
        jobs.participant_upsert(spark, erased_once.folder),
        jobs_sql.MERGED_PARTICIPANTS,
        awkward.folder,
    )
    with pytest.raises(erasure.IncompleteErasureError):
        erasure.verify_erasure(awkward, erasure.get_tombstones(awkward.changes))
