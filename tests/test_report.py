"""Tests for the dashboard report: a small hand-calculated example and invariants that hold for any day."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from linkledger.operators.metric_results import (
    merge_metric_results,
    compute_metric_results,
)
from linkledger.operators.metrics import (
    compute_collated_link_metrics,
    compute_link_metrics,
)
from linkledger.operators.report import (
    dashboard_report,
    with_display_position,
    render,
    build_report_rows,
)
from linkledger.operators.totals import aggregate_blank_links
from linkledger.operators.windows import daily_windows, day_window, trailing_window
from linkledger.schemas import DASHBOARD, PAGE_VIEWS, PARTICIPANTS
from linkledger.sources.warehouse import as_stored_views
from tests.builders import DAY, RUN_TIME, create_df, make_participant, view
from tests.compare import assert_same_rows, collect_sorted_rows

PARTICIPANT_ROWS = [
    (
        1,
        "2025-01-30 09:00",
        "t1",
        None,
        None,
        "PAID",
        "ACTIVE",
        '{"parts":2}',
        1,
        1,
        "100.00",
        60,
        "10",
    ),
    (
        2,
        "2025-02-01 10:00",
        "t1",
        "n2",
        None,
        "PAID",
        None,
        '{"parts":"3"}',
        None,
        0,
        "50.50",
        31,
        "0",
    ),
    (
        3,
        "2025-02-01 11:00",
        None,
        None,
        "e3",
        "DECLINED",
        "ACTIVE",
        "not json",
        2,
        None,
        "999.00",
        None,
        "",
    ),
    (
        4,
        "2025-02-01 12:00",
        None,
        None,
        None,
        "ERROR",
        None,
        None,
        None,
        None,
        None,
        120,
        None,
    ),
    (
        5,
        "2025-01-29 08:00",
        "t5",
        None,
        None,
        "PAID",
        None,
        '{"x":1}',
        None,
        1,
        "40.00",
        10,
        None,
    ),
    (
        6,
        "2025-02-01 14:00",
        None,
        None,
        None,
        "PAID",
        None,
        '{"parts":null}',
        4,
        None,
        "25.00",
        90000,
        "7",
    ),
]
VIEW_ROWS = [
    view(1, "a", 1, "2025-02-01 00:00:00"),
    view(1, "a", 1, "2025-02-01 09:00:00"),
    view(1, "a", 2, "2025-02-01 10:00:00"),
    view(1, "a", None, "2025-02-01 10:30:00"),
    view(1, "b", 1, "2025-02-01 10:45:00"),
    view(1, "b", 3, "2025-02-01 11:00:00"),
    view(1, "b", 4, "2025-02-01 12:00:00"),
    view(1, None, 5, "2025-02-01 13:00:00"),
    view(1, "", None, "2025-02-01 13:30:00"),
    view(2, "SUBTOTAL", 6, "2025-02-01 14:00:00"),
    view(2, "c", 99, "2025-02-01 23:59:58"),
    view(2, "c", 2, "2025-02-01 23:59:59"),
    view(2, "c", 2, "2025-01-31 23:59:59"),
    view(3, "TOTAL", 2, "2025-02-01 15:00:00"),
    view(0, "z", None, "2025-02-01 16:00:00"),
]
EXPECTED_REPORT = """
2025-02-01 16:00:00|0|TOTAL (1 links)|1|0|0|0|0|0.0|0.00%|0|0.00|0|00:00:00|0.00%|0
2025-01-30 09:00:00|1|a|4|2|2|1|1|9.0|50.00%|2|250.50|125.25|00:00:50.3333|0.00%|03
2025-01-30 09:00:00|1|b|3|2|1|1|1|5.0|66.67%|1|100.00|100.00|00:01:30|66.67%|01
2025-01-29 08:00:00|1|TOTAL (2 links)|9|5|4|3|2|14.0|55.56%|4|350.50|87.63|00:02:30|22.22%|4
2025-02-01 14:00:00|2|SUBTOTAL|1|0|1|0|0|4.0|0.00%|0|25.00|25.00|25:00:00|0.00%|01
2025-02-01 23:59:58|2|c|1|0|0|0|0|0.0|0.00%|0|0.00|0|0s|0.00%|0
2025-02-01 14:00:00|2|TOTAL (2 links)|2|0|1|0|0|4.0|0.00%|0|0.00|0.00|01:00:00|0.00%|1
2025-02-01 10:00:00|3|TOTAL (1 links)|1|1|1|1|0|3.0|100.00%|0|0.00|0.00|00:00:31|0.00%|1
"""


@pytest.fixture(scope="module")
def people(spark):
    return create_df(
        spark,
        PARTICIPANTS,
        [
            dict(zip(PARTICIPANTS.names, ("t", *row), strict=True))
            for row in PARTICIPANT_ROWS
        ],
    )


@pytest.fixture(scope="module")
def day_views(spark):
    return day_window(create_df(spark, PAGE_VIEWS, VIEW_ROWS), DAY)


def test_report_matches_expected_rows_in_display_order(day_views, people):
    report_df = with_display_position(dashboard_report(day_views, people, RUN_TIME))
    rows = collect_sorted_rows(report_df, "position", *DASHBOARD.names)
    assert [
        "|".join(map(str, row[1:-1])) for row in rows
    ] == EXPECTED_REPORT.strip().splitlines()
    assert [(row[0], row[-1]) for row in rows] == [
        (position, RUN_TIME) for position in range(1, 9)
    ]


def test_blank_link_aggregate_includes_money_received(day_views, people):
    blank_links_df = aggregate_blank_links(compute_link_metrics(day_views, people))
    assert collect_sorted_rows(
        blank_links_df, "campaign_id", "folded_links", "views", "money_received"
    ) == [
        (1, 2, 2, Decimal("40.00")),
        (3, 1, 1, Decimal("50.50")),
    ]


def test_report_builds_without_views_metric(day_views, people):
    merged_df = merge_metric_results(
        compute_metric_results(day_views, people).where("metric != 'views'")
    )
    report_df = render(build_report_rows(merged_df), RUN_TIME).where("campaign_id = 1")
    assert collect_sorted_rows(
        report_df, "link", "views", "leads", "conversion_rate", "answers_percentage"
    ) == [
        ("TOTAL (2 links)", 0, 5, "0%", "0.00%"),
        ("a", 0, 2, "0%", "0.00%"),
        ("b", 0, 2, "0%", "0.00%"),
    ]


def test_link_with_null_date_is_dropped_and_total_date_defaults_to_run_time(spark):
    views_df = day_window(create_df(spark, PAGE_VIEWS, [view(1, "a", 1)]), DAY)
    results_df = compute_metric_results(
        views_df, create_df(spark, PARTICIPANTS, [make_participant(1, name="n")])
    )
    report_df = render(
        build_report_rows(merge_metric_results(results_df.where("metric != 'views'"))),
        RUN_TIME,
    )
    assert collect_sorted_rows(report_df, "link", "date") == [
        ("TOTAL (1 links)", RUN_TIME)
    ]


def test_collation_deduplicates_leads_across_link_spellings(spark, people):
    views_df = create_df(
        spark,
        PAGE_VIEWS,
        [view(1, link, 1) for link in ("vår", "VAR", "va\u030ar", "var ")],
    )
    links_df = compute_collated_link_metrics(day_window(views_df, DAY), people)
    assert collect_sorted_rows(links_df, "link", "spellings", "views", "leads") == [
        ("VAR", 3, 3, 1),
        ("var ", 1, 1, 1),
    ]


def test_mean_engagement_avoids_double_rounding(spark):
    # 1 / 20001 is 0.0000499975, which would become 0.0001 if it were first rounded to six places.
    views_df = create_df(
        spark, PAGE_VIEWS, [view(participant_id=1)] * 20_000 + [view(participant_id=2)]
    )
    participants_df = create_df(
        spark,
        PARTICIPANTS,
        [make_participant(1, time_spent=0), make_participant(2, time_spent=1)],
    )
    assert collect_sorted_rows(
        compute_link_metrics(day_window(views_df, DAY), participants_df),
        "engagement_seconds",
    ) == [(Decimal(0),)]


@pytest.mark.parametrize(
    "stored", [False, True], ids=["source views", "views stored by day"]
)
def test_window_boundaries(spark, stored):
    timestamps = [
        "2025-01-31 23:59:59.999999",
        "2025-02-01",
        "2025-02-01 23:59:58.999999",
        "2025-02-01 23:59:59",
        None,
    ]
    views_df = create_df(
        spark,
        PAGE_VIEWS,
        [view(campaign_id, created=ts) for campaign_id, ts in enumerate(timestamps)],
    )
    views_df = as_stored_views(views_df) if stored else views_df
    assert collect_sorted_rows(day_window(views_df, DAY), "campaign_id") == [(1,), (2,)]
    assert collect_sorted_rows(
        daily_windows(views_df), "campaign_id", "report_day"
    ) == [(1, DAY), (2, DAY)]
    assert collect_sorted_rows(
        trailing_window(views_df, datetime(2025, 2, 2)), "campaign_id"
    ) == [(1,), (2,), (3,)]
    assert trailing_window(views_df, datetime(2025, 1, 20)).count() == 4


def test_report_metrics_satisfy_invariants(awkward):
    report_df = dashboard_report(
        daily_windows(awkward.views), awkward.participants, RUN_TIME
    )
    assert report_df.where(
        "unique_leads > paid_leads OR paid_leads > views OR leads > views"
    ).isEmpty()
    total_counts_df = report_df.groupBy("tenant", "report_day", "campaign_id").agg(
        F.count_if("is_total").alias("totals")
    )
    assert collect_sorted_rows(total_counts_df.select("totals").distinct()) == [(1,)]


def test_report_is_independent_of_other_tenants_row_order_and_partitioning(awkward):
    tenant_filter = F.col("tenant") == "db_practice_a"
    all_tenants_df = dashboard_report(
        day_window(awkward.views, DAY), awkward.participants, RUN_TIME
    )
    shuffled_df = awkward.views.where(tenant_filter).orderBy(F.rand(7)).repartition(5)
    single_tenant_df = dashboard_report(
        day_window(shuffled_df, DAY),
        awkward.participants.where(tenant_filter),
        RUN_TIME,
    )
    assert_same_rows(
        single_tenant_df,
        [
            row
            for row in collect_sorted_rows(all_tenants_df)
            if row[0] == "db_practice_a"
        ],
    )
