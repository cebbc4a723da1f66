"""Check that streaming jobs reach the same final state regardless of input order, batching, duplicates or restarts."""

import json
import time
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from linkledger.schemas import (
    PAGE_VIEWS,
    PARTICIPANTS,
    TENANT_COLUMNS,
    TENANT_LISTS,
    TENANTS,
)
from linkledger.sources.dataset import TABLE_SCHEMAS, Dataset
from linkledger.streaming.feeds import read_parquet_stream, replay_table
from linkledger.streaming.payments import PaymentFailureAlerts, StalledPayments
from linkledger.streaming.reports import RefreshOnParticipants, RefreshOnViews
from linkledger.streaming.traffic import MinuteTraffic, ViewBursts
from tests.builders import (
    create_arrow_table,
    catalogue,
    make_change,
    create_df,
    make_participant,
    view,
)
from tests.compare import collect_sorted_rows

pytestmark = pytest.mark.slow

TABLE_BY_STREAM = {
    "views": "page_views",
    "changes": "participant_changes",
    "messages": "view_messages",
}


class FileStreamSource:
    """A streaming source backed by a directory of Parquet files for one table."""

    def __init__(self, spark, base_dir: Path, name: str) -> None:
        self.folder = base_dir / name
        self.schema = TABLE_SCHEMAS[TABLE_BY_STREAM[name]]
        self.folder.mkdir()
        self.stream = read_parquet_stream(spark, str(self.folder), self.schema)

    def deliver(self, rows: pa.Table | list[dict]):
        table = (
            rows
            if isinstance(rows, pa.Table)
            else create_arrow_table(self.schema, rows)
        )
        pq.write_table(table, self.folder / f"{time.time_ns()}.parquet")
        return self.stream


def test_late_view_updates_only_its_tenant_day_partition(spark, warehouse, tmp_path):
    job = RefreshOnViews(
        warehouse, create_df(spark, PARTICIPANTS, [make_participant(1, name="n")])
    )
    source = FileStreamSource(spark, tmp_path, "views")
    old_timestamp = "2024-06-01 10:00:00"
    before_df = job.drain(
        source.deliver(
            [
                view(1, "a", 1, old_timestamp),
                view(1, "a", 1),
                view(created=old_timestamp, tenant="other"),
            ]
        )
    )
    after_df = job.drain(
        source.deliver([view(1, "a", 1, old_timestamp), view(1, "b", 1, old_timestamp)])
    )
    assert collect_sorted_rows(
        after_df.exceptAll(before_df), "link", "views", "leads"
    ) == [
        ("TOTAL (2 links)", 3, 2),
        ("a", 2, 1),
        ("b", 1, 1),
    ]
    assert after_df.count() == 7


def test_delete_reduces_metrics_and_is_not_reverted_by_older_change(
    spark, warehouse, tmp_path
):
    views_df = create_df(spark, PAGE_VIEWS, [view(1, "a", 1)])
    participants_df = create_df(spark, PARTICIPANTS, [make_participant(1)])
    job = RefreshOnParticipants(warehouse, views_df, participants_df)
    source = FileStreamSource(spark, tmp_path, "changes")
    cases = [
        (make_change(1, 1, "2025-02-03", status="PAID", amount="5.00"), "5.00"),
        (make_change(2, 1, "2025-02-05", op="delete"), "0.00"),
        (make_change(3, 1, "2025-02-04", status="PAID", amount="9.00"), "0.00"),
    ]
    for change, expected_amount in cases:
        assert (
            collect_sorted_rows(
                job.drain(source.deliver([change])), "views", "money_received"
            )
            == [(1, expected_amount)] * 2
        )


def test_late_views_extend_multi_day_burst_at_both_ends(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr("linkledger.streaming.job.BATCHES_BETWEEN_MERGES", 2)
    job = ViewBursts(warehouse)
    source = FileStreamSource(spark, tmp_path, "views")
    views = [
        view(participant_id=1, created=datetime(2025, 2, 1) + timedelta(seconds=30 * i))
        for i in range(15_000)
    ]
    for batch in (views[1:-4] + views[-3:], [views[-4]], [views[0], views[7000]]):
        bursts_df = job.drain(source.deliver(batch))
    assert collect_sorted_rows(bursts_df, "started", "ended", "views") == [
        (views[0]["created"], views[-1]["created"], 15_001)
    ]


def test_late_view_merges_adjacent_bursts(spark, warehouse, tmp_path):
    job = ViewBursts(warehouse)
    source = FileStreamSource(spark, tmp_path, "views")
    views = [
        view(participant_id=1, created=datetime(2025, 2, 1) + timedelta(seconds=30 * i))
        for i in range(21)
    ]
    assert collect_sorted_rows(
        job.drain(source.deliver(views[:10] + views[11:])), "views"
    ) == [(10,), (10,)]
    assert collect_sorted_rows(job.drain(source.deliver([views[10]])), "views") == [
        (21,)
    ]


def test_stalled_payment_is_reported_after_timeout_and_retracted_by_late_change(
    spark, warehouse, tmp_path
):
    source = FileStreamSource(spark, tmp_path, "changes")
    job_at_timeout, job_after_timeout = (
        StalledPayments(warehouse, datetime(2025, 2, 1, 11, 0, second))
        for second in (0, 1)
    )
    assert job_at_timeout.drain(
        source.deliver([make_change(1, 1, "2025-02-01 10:00", status="PENDING")])
    ).isEmpty()
    assert collect_sorted_rows(
        job_after_timeout.read(), "change_id", "resolved_at"
    ) == [(1, None)]
    assert job_after_timeout.drain(
        source.deliver([make_change(2, 1, "2025-02-01 10:05", status="PAID")])
    ).isEmpty()


def test_successful_retry_clears_alert(spark, warehouse, tmp_path):
    job = PaymentFailureAlerts(warehouse)
    source = FileStreamSource(spark, tmp_path, "changes")
    failures = [
        make_change(i, i, "2025-02-01 10:10", status="ERROR", amount="1.00")
        for i in range(3)
    ]
    retry = make_change(9, 0, "2025-02-01 10:20", status="PAID")
    metric_columns = ("attempts", "failures", "failed_money", "alert")
    assert collect_sorted_rows(
        job.drain(source.deliver(failures)), *metric_columns
    ) == [(3, 3, Decimal(3), True)]
    assert collect_sorted_rows(
        job.drain(source.deliver([retry, *failures])), *metric_columns
    ) == [(3, 2, Decimal(2), False)]


def test_running_job_publishes_without_drain(spark, warehouse, tmp_path):
    job = MinuteTraffic(warehouse, create_df(spark, PARTICIPANTS, []))
    query = job.start(
        FileStreamSource(spark, tmp_path, "views").deliver([view(), view()])
    )
    try:
        deadline = time.monotonic() + 90
        while (
            query.lastProgress is None
            and query.isActive
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        assert query.isActive and collect_sorted_rows(job.read(), "views") == [(2,)]
    finally:
        query.stop()


@pytest.mark.parametrize("files", [1, 6])
def test_replay_emits_all_rows_across_multiple_batches(spark, awkward, tmp_path, files):
    awkward.views.repartition(files).write.parquet(str(tmp_path / "page_views.parquet"))
    batch_sizes = []
    (
        replay_table(Dataset(spark, str(tmp_path)), "page_views")
        .writeStream.foreachBatch(
            lambda batch_df, _: batch_sizes.append(batch_df.count())
        )
        .option("checkpointLocation", str(tmp_path / "checkpoint"))
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    assert len(batch_sizes) == 3 and sum(batch_sizes) == awkward.views.count()
