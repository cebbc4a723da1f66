"""End-to-end tests of the CLI commands, from argument parsing to output tables."""

import shutil

import pytest

from linkledger import cli
from linkledger.plans.loading import read_stored_participants
from linkledger.queries import jobs_sql, live_sql, report_sql, shared_sql
from linkledger.sources.csv_files import write_tenant_files
from tests.compare import assert_matches_sql, collect_sorted_rows

pytestmark = pytest.mark.slow

DAY_ARG = "--day=2025-02-01"
RUN_TIME_ARG = "--run-time=2025-02-10T00:00:00+01:00"


@pytest.fixture
def run(awkward, warehouse):
    """Return a function that runs a CLI command against the edge-case dataset and the test warehouse."""
    return lambda *args: cli.main(
        [*args, f"--data={awkward.folder}", f"--warehouse={warehouse.folder}"]
    )


@pytest.fixture
def feed(awkward, tmp_path):
    def create_source_dir(table: str) -> str:
        (tmp_path / table).mkdir()
        shutil.copy(awkward.path(table), tmp_path / table)
        return str(tmp_path / table)

    return create_source_dir


def test_daily_exit_code_indicates_whether_all_tenants_succeeded(
    run, awkward, warehouse, tmp_path, capsys
):
    assert run("import-reports") == 0
    assert run("daily", DAY_ARG, RUN_TIME_ARG, "--mode=delete-and-append") == 1
    assert "offline\tdbXpracticeY1" in capsys.readouterr().out
    assert_matches_sql(
        warehouse.read("reports").drop("is_total"),
        jobs_sql.REPORTS_AFTER_DAILY_JOB,
        awkward.folder,
    )

    (tmp_path / "tenants.json").write_text('["db_practice_a"]')
    assert run("daily", "--trailing", f"--tenant-list={tmp_path / 'tenants.json'}") == 0
    assert capsys.readouterr().out == "done\tdb_practice_a\n"


@pytest.mark.parametrize(
    ("arguments", "table", "expected"),
    [
        (["report", DAY_ARG], "reports", shared_sql.DAY_REPORT),
        (
            ["backfill", "--first=2025-02-01", "--last=2025-02-01"],
            "reports",
            shared_sql.DAY_REPORT,
        ),
        (["trailing"], "trailing_report", jobs_sql.TRAILING_REPORT),
    ],
    ids=["report", "backfill", "trailing"],
)
def test_report_commands(run, awkward, warehouse, arguments, table, expected):
    assert run(*arguments, RUN_TIME_ARG) == 0
    assert_matches_sql(warehouse.read(table), expected, awkward.folder)


def test_maintenance_commands(spark, run, awkward, warehouse, tmp_path):
    warehouse_arg = f"--warehouse={warehouse.folder}"
    run("import-reports")
    cli.main(["migrate-reports", warehouse_arg])
    cli.main(["compact-reports", warehouse_arg])
    cli.main(
        ["show", warehouse_arg, "--table=reports", f"--output={tmp_path / 'copy'}"]
    )
    assert_matches_sql(
        warehouse.read("typed_reports"), jobs_sql.TYPED_REPORTS, awkward.folder
    )
    exported_df = spark.read.parquet(str(tmp_path / "copy")).drop("is_total")
    assert_matches_sql(exported_df, jobs_sql.COMPACTED_REPORTS, awkward.folder)


def test_load_dumps_merge_changes_and_backfill_reports(
    run, awkward, warehouse, tmp_path
):
    write_tenant_files(awkward.views, str(tmp_path / "dumps" / "view"))
    write_tenant_files(awkward.participants, str(tmp_path / "dumps" / "participant"))
    cli.main(
        [
            "load-dumps",
            f"--dumps={tmp_path / 'dumps'}",
            f"--warehouse={warehouse.folder}",
        ]
    )
    run("merge-changes")
    cli.main(["compact", f"--warehouse={warehouse.folder}", "--table=participants"])
    assert_matches_sql(
        read_stored_participants(warehouse),
        jobs_sql.MERGED_PARTICIPANTS,
        awkward.folder,
    )
    run("backfill", "--loaded")
    assert_matches_sql(
        warehouse.read("reports").drop("created"),
        live_sql.REPORTS_AFTER_ALL_CHANGES,
        awkward.folder,
    )


def test_serve(run, feed, awkward, warehouse):
    options = [
        f"--messages={feed('view_messages')}",
        f"--changes={feed('participant_changes')}",
        "--drain",
    ]
    run("serve", *options, "--unchecked")
    assert_matches_sql(
        warehouse.read("reports").drop("created"),
        live_sql.REPORTS_AFTER_BOTH_FEEDS,
        awkward.folder,
    )


def test_serve_skips_tenants_with_unreadable_or_unwritable_tables(run, feed, warehouse):
    run(
        "serve",
        f"--messages={feed('view_messages')}",
        f"--changes={feed('participant_changes')}",
        "--drain",
    )
    outcomes = dict(
        collect_sorted_rows(warehouse.read("refreshes"), "tenant", "outcome")
    )
    assert (outcomes["DB_PRACTICE_A"], outcomes["007"]) == ("unreadable", "unwritable")
    assert {
        outcomes[tenant]
        for (tenant,) in collect_sorted_rows(warehouse.read("reports"), "tenant")
    } == {"done"}


def test_capture_changes_from_erased_snapshot_to_source_yields_only_inserts(
    run, awkward, warehouse, tmp_path
):
    cli.main(["erase", f"--data={awkward.folder}", f"--output={tmp_path / 'erased'}"])
    run("capture-changes", f"--previous={tmp_path / 'erased'}")
    assert set(collect_sorted_rows(warehouse.read("captured_changes"), "op")) == {
        ("insert",)
    }


def test_stream(run, feed, awkward, warehouse):
    run("stream", "--job=new_leads", f"--views={feed('page_views')}", "--drain")
    assert_matches_sql(
        warehouse.read("new_leads").drop("day"), live_sql.NEW_LEADS, awkward.folder
    )


def test_query(spark, awkward, tmp_path):
    for day_arg, folder in ((DAY_ARG, "busy"), ("--day=2020-01-01", "quiet")):
        cli.main(
            [
                "query",
                "--name=link_metrics",
                f"--data={awkward.folder}",
                day_arg,
                f"--output={tmp_path / folder}",
            ]
        )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "busy")),
        report_sql.LINK_METRICS,
        awkward.folder,
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "quiet"))) == []


@pytest.mark.parametrize(
    "arguments",
    [["daily"], ["daily", "--day=tomorrow"], ["stream", "--job=view_bursts"]],
)
def test_invalid_arguments_exit_with_usage_error(run, arguments):
    with pytest.raises(SystemExit) as exc_info:
        run(*arguments)
    assert exc_info.value.code == 2
