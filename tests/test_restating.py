"""Tests that report restatement shuffles only the data a batch affects and gives the same rows on every code path."""

import json
from pathlib import Path

import pytest

from linkledger.operators.metrics import METRIC_COLUMNS
from linkledger.operators.tenants import with_metric_fallback
from linkledger.schemas import (
    PAGE_VIEWS,
    PARTICIPANT_CHANGES,
    PARTICIPANTS,
    TENANT_COLUMNS,
    VIEW_MESSAGES,
)
from linkledger.streaming.reports import RefreshOnViews
from tests.builders import catalogue, create_df, make_participant, view
from tests.compare import collect_sorted_rows

pytestmark = pytest.mark.slow

LARGE_ROW_COUNT = 20_000


@pytest.fixture
def crowd(spark):
    """Return a large DataFrame of leads, each with one view of the same link on the same day."""
    return spark.range(LARGE_ROW_COUNT, numPartitions=1).selectExpr(
        "'t' AS tenant",
        "id",
        "id AS participant_id",
        "1L AS campaign_id",
        "'a' AS view_r",
        "'n' AS name",
        "timestamp_ntz'2025-02-01 12:00:00' AS created",
    )


def test_restart_applies_updated_participants_to_earlier_views(spark, warehouse):
    for batch_id, status in enumerate(["PENDING", "PAID"]):
        job = RefreshOnViews(
            warehouse,
            create_df(spark, PARTICIPANTS, [make_participant(0, status=status)]),
        )
        job.process(
            create_df(spark, PAGE_VIEWS, [view(participant_id=batch_id)]), batch_id
        )
    assert collect_sorted_rows(job.read(), "views", "paid_leads") == [(2, 1)] * 2
