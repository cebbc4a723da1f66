"""Tests that estimates stay within their error bounds on data large enough to force the sketches to approximate."""

import math
import random
from datetime import datetime, timedelta

import pytest

from linkledger.queries import analytics
from linkledger.queries.shared_sql import ALL_JOINED, link_metrics_sql
from tests.builders import make_participant, view, write_dataset
from tests.compare import collect_sorted_rows, fetch_sql_rows


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    """Write a skewed dataset of 60,000 participants and return its path.

    It has a few heavy-hitter links, some near the frequency thresholds, and a long tail of single-use links.
    """
    rng = random.Random(8)
    links = ["big"] * 500 + [None] * 21 + [""] * 22 + ["light"] * 9 + ["once"] * 448
    views, participants = [], []
    for participant_id in range(60_000):
        link = links[participant_id % 1000]
        created = datetime(2025, 1, 20) + timedelta(days=rng.randrange(20))
        views.append(
            view(
                participant_id % 2,
                f"once{participant_id}" if link == "once" else link,
                participant_id,
                created,
            )
        )
        phone = str(participant_id // 3)
        seconds = int(rng.lognormvariate(6, 2))
        participants.append(
            make_participant(
                participant_id,
                telephone=phone,
                status="PAID",
                custom_text4="ACTIVE",
                time_spent=seconds,
            )
        )
    return write_dataset(
        tmp_path_factory.mktemp("crowded"), page_views=views, participants=participants
    )


@pytest.fixture(params=["awkward", "crowded"])
def data_dir(request, awkward, crowded) -> str:
    return awkward.folder if request.param == "awkward" else crowded


def assert_close_counts(
    estimated_rows: list[tuple], exact_rows: list[tuple], exact_columns: int
) -> None:
    """Assert that the first `exact_columns` columns match exactly and the remaining counts are within tolerance.

    The tolerance is 5% or 2, whichever is larger. An exact count of 0 must be estimated as 0.
    """
    exact_by_key = {row[:exact_columns]: row[exact_columns:] for row in exact_rows}
    assert len(estimated_rows) == len(exact_by_key)
    for row in estimated_rows:
        for estimate, exact in zip(
            row[exact_columns:], exact_by_key[row[:exact_columns]], strict=True
        ):
            assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0), row


def test_link_reach(spark, data_dir):
    lifetime_sql = link_metrics_sql("SELECT *, NULL AS report_day FROM page_views")
    columns = "tenant, campaign_id, link, views, leads, paid_leads, unique_leads, recuring_leads"
    exact_rows = fetch_sql_rows(data_dir, f"SELECT {columns} FROM ({lifetime_sql})")
    assert_close_counts(
        collect_sorted_rows(analytics.approx_link_reach(spark, data_dir)),
        exact_rows,
        exact_columns=4,
    )


def test_reach_by_period(spark, data_dir):
    period_starts = {
        "week": "date_trunc('week', created)",
        "month": "date_trunc('month', created)",
        "all": "NULL",
    }
    exact_sql = " UNION ALL ".join(
        f"""SELECT tenant, '{period}', {start}::DATE, count(*), count(DISTINCT id) FILTER (is_lead)
            FROM ({ALL_JOINED}) WHERE created IS NOT NULL GROUP BY ALL"""
        for period, start in period_starts.items()
    )
    estimated_rows = collect_sorted_rows(
        analytics.reach_summary_rollup(spark, data_dir)
    )
    assert_close_counts(
        estimated_rows, fetch_sql_rows(data_dir, exact_sql), exact_columns=4
    )


def test_engagement_quantiles(spark, data_dir):
    exact_sql = f"""
        SELECT tenant, campaign_id, list(time_spent ORDER BY time_spent)
        FROM (SELECT DISTINCT tenant, campaign_id, id, time_spent FROM ({ALL_JOINED}))
        WHERE campaign_id IS NOT NULL AND time_spent IS NOT NULL GROUP BY ALL
    """
    values_by_campaign = {
        (tenant, campaign_id): values
        for tenant, campaign_id, values in fetch_sql_rows(data_dir, exact_sql)
    }
    estimated_rows = collect_sorted_rows(
        analytics.approx_engagement_quantiles(spark, data_dir)
    )
    assert len(estimated_rows) == len(values_by_campaign)
    for tenant, campaign_id, count, *quantiles, max_value in estimated_rows:
        values = values_by_campaign[tenant, campaign_id]
        assert (count, max_value) == (len(values), values[-1]) and quantiles == sorted(
            quantiles
        )
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = math.floor((probability - 0.005) * count)
            max_rank = math.ceil((probability + 0.005) * count)
            assert value in values[max(min_rank - 1, 0) : max_rank]


def test_heavy_hitter_links(spark, data_dir):
    exact_sql = "SELECT tenant, view_r, count(*), sum(count(*)) OVER (PARTITION BY tenant) FROM page_views GROUP BY 1, 2"
    rows = collect_sorted_rows(analytics.approx_heavy_links(spark, data_dir))
    heavy_hitters = {(tenant, link): counts for tenant, link, *counts in rows}
    assert len(heavy_hitters) == len(rows)
    for tenant, link, views, total_views in fetch_sql_rows(data_dir, exact_sql):
        if (tenant, link) in heavy_hitters:
            estimate, tenant_views = heavy_hitters.pop((tenant, link))
            assert tenant_views == total_views and views >= 0.01 * total_views >= abs(
                estimate - views
            )
        else:
            assert views < 0.02 * total_views
    assert not heavy_hitters
