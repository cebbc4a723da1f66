"""Tests for models: holdout performance against simple baselines, label leakage and edge cases."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from linkledger.models.forecast import forecast_views
from linkledger.models.recommendations import recommend_campaigns
from linkledger.models.segments import SHARE_FEATURES
from linkledger.models.suspicion import behaviour_signals, suspicion_scores
from linkledger.plans import training
from linkledger.queries import models
from linkledger.queries.defaults import FORECAST_START, TRAINING_CUTOFF
from linkledger.queries.shared_sql import ALL_JOINED, PARTICIPANT_FACTS
from linkledger.schemas import PAGE_VIEWS, PARTICIPANTS
from linkledger.sources.dataset import Dataset
from tests.builders import create_df, make_participant, view
from tests.compare import assert_same_rows, collect_sorted_rows, fetch_sql_rows


@pytest.fixture(scope="module")
def sample(spark, samples) -> Dataset:
    return Dataset(spark, str(samples / "sf0.01"))


def test_propensity_model_ranks_payers_higher_and_logs_metrics(sample, warehouse):
    scores = training.run_payment_propensity(
        warehouse, sample.views, sample.participants, TRAINING_CUTOFF
    ).toPandas()
    paid_probs = scores.probability[scores.paid].to_numpy()
    unpaid_probs = scores.probability[~scores.paid].to_numpy()
    auc = (paid_probs[:, None] > unpaid_probs).mean()
    metrics = warehouse.read("payment_propensity_quality").first()
    assert auc >= 0.63 and metrics.area_under_roc == pytest.approx(auc, abs=0.01)
    assert metrics.log_loss == pytest.approx(
        -np.log([*paid_probs, *(1 - unpaid_probs)]).mean()
    )
    assert metrics.log_loss < metrics.baseline_log_loss
    assert PipelineModel.load(metrics.model_path).stages


def test_amount_model_beats_median_baseline(sample, warehouse):
    scores = training.run_payment_amounts(
        warehouse, sample.views, sample.participants, TRAINING_CUTOFF
    ).toPandas()
    median_sql = f"SELECT median(amount) FROM ({PARTICIPANT_FACTS}) WHERE is_paid AND amount > 0 AND created < '{TRAINING_CUTOFF}'"
    ((median,),) = fetch_sql_rows(sample.folder, median_sql)
    amounts = scores.amount.astype(float)
    log_error = np.abs(np.log(scores.predicted_amount / amounts)).mean()
    assert log_error <= 0.9 * np.abs(np.log(float(median) / amounts)).mean()
    assert warehouse.read("payment_amounts_quality").first().log_error == pytest.approx(
        log_error
    )


@pytest.mark.parametrize(
    ("run", "prediction", "answers"),
    [
        (
            training.run_payment_propensity,
            "probability",
            {
                "status": "nvl2(status, 'ERROR', NULL)",
                "amount": "1",
                "coupon_send": "1",
                "custom_text4": "'ACTIVE'",
            },
        ),
        (training.run_payment_amounts, "predicted_amount", {"amount": "sign(amount)"}),
    ],
    ids=["propensity", "amounts"],
)
def test_holdout_labels_do_not_leak_into_predictions(
    awkward, warehouse, run, prediction, answers
):
    def collect_predictions(participants_df) -> list[tuple]:
        return collect_sorted_rows(
            run(warehouse, awkward.views, participants_df, TRAINING_CUTOFF),
            "tenant",
            "id",
            prediction,
        )

    altered_labels = {
        name: F.expr(f"if(created >= '{TRAINING_CUTOFF}', {value}, {name})")
        for name, value in answers.items()
    }
    original = collect_predictions(awkward.participants)
    assert original and all(0 < value < np.inf for *_, value in original)
    assert_same_rows(
        collect_predictions(awkward.participants.withColumns(altered_labels)), original
    )


@pytest.mark.parametrize(
    "run", [training.run_payment_propensity, training.run_payment_amounts]
)
@pytest.mark.parametrize(
    "cutoff",
    [date(2000, 1, 1), date(2025, 2, 1)],
    ids=["no training rows", "one training row"],
)
def test_models_score_with_empty_or_single_row_training_set(
    spark, warehouse, run, cutoff
):
    participants = [
        make_participant(
            month, created=f"2025-0{month}-01", status="PAID", amount="5.00"
        )
        for month in (1, 3)
    ]
    scores = collect_sorted_rows(
        run(
            warehouse,
            create_df(spark, PAGE_VIEWS, []),
            create_df(spark, PARTICIPANTS, participants),
            cutoff,
        )
    )
    assert scores and all(0 < row[-1] < np.inf for row in scores)
    model_name, prior = (
        ("payment_propensity", 0.5)
        if run is training.run_payment_propensity
        else ("payment_amounts", 1)
    )
    ((training_rows,),) = collect_sorted_rows(
        warehouse.read(f"{model_name}_quality"), "training_rows"
    )
    assert training_rows == 2 - len(scores)
    assert training_rows or [row[-1] for row in scores] == [prior, prior]


def test_segments_have_low_inertia_and_centroids_are_stored(sample, warehouse):
    links = training.run_link_segments(
        warehouse, sample.views, sample.participants
    ).toPandas()
    points = links[list(SHARE_FEATURES)].to_numpy()
    centroids = np.array(
        [
            row[1:]
            for row in collect_sorted_rows(
                warehouse.read("segment_centres"), "segment", *SHARE_FEATURES
            )
        ]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert set(links.segment) == set(range(5))
    assert (squared_distances.argmin(axis=1) == links.segment).mean() >= 0.95
    assert (
        squared_distances[range(len(points)), links.segment].sum()
        <= 0.45 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_share_features_are_exact_with_fewer_links_than_segments(spark, awkward):
    share_exprs = ", ".join(
        f"count(*) FILTER ({flag}) / count(*)" for flag in SHARE_FEATURES.values()
    )
    expected_sql = f"SELECT tenant, campaign_id, link, count(*) AS n, {share_exprs} FROM ({ALL_JOINED}) GROUP BY ALL HAVING n >= 20"
    assert_same_rows(
        models.link_segments(spark, awkward.folder).drop("segment"),
        fetch_sql_rows(awkward.folder, expected_sql),
    )


def test_forecast_beats_four_week_mean_baseline(spark, sample):
    lookback_filter = (
        f"created >= DATE '{FORECAST_START}' - 28 AND created < '{FORECAST_START}'"
    )
    baseline_sql = f"SELECT tenant, campaign_id, count(*) FILTER ({lookback_filter}) / 28 FROM page_views GROUP BY ALL"
    baseline = {
        (tenant, campaign): value
        for tenant, campaign, value in fetch_sql_rows(sample.folder, baseline_sql)
    }
    rows = collect_sorted_rows(models.campaign_views_forecast(spark, sample.folder))
    assert sum(abs(row[3] - row[4]) for row in rows) < sum(
        abs(baseline[row[:2]] - row[4]) for row in rows
    )


def test_forecast_covers_every_campaign_and_ignores_future_views(awkward):
    forecast_df = forecast_views(awkward.views, FORECAST_START)
    actuals_sql = f"""
        SELECT c.tenant, c.campaign_id, DATE '{FORECAST_START}' + ahead::INTEGER AS day,
            count(*) FILTER (created::DATE = day)
        FROM (SELECT DISTINCT tenant, campaign_id FROM page_views WHERE created < '{FORECAST_START}') c
        JOIN page_views USING (tenant, campaign_id), range(7) days(ahead) GROUP BY 1, 2, 3
    """
    assert_same_rows(
        forecast_df.drop("forecast_views"), fetch_sql_rows(awkward.folder, actuals_sql)
    )
    assert all(
        0 <= value < np.inf
        for (value,) in collect_sorted_rows(forecast_df, "forecast_views")
    )
    history_only_df = forecast_views(
        awkward.views.where(f"created < '{FORECAST_START}'"), FORECAST_START
    )
    assert_same_rows(
        history_only_df.drop("actual_views"), forecast_df.drop("actual_views")
    )


def get_viewed_campaigns(data_dir: str, cutoff_operator: str) -> dict[tuple, set]:
    viewed_sql = f"""
        SELECT tenant, phone, list(campaign_id) FROM ({ALL_JOINED})
        WHERE phone IS NOT NULL AND campaign_id IS NOT NULL AND created {cutoff_operator} '{TRAINING_CUTOFF}' GROUP BY ALL
    """
    return {
        (tenant, phone): set(campaigns)
        for tenant, phone, campaigns in fetch_sql_rows(data_dir, viewed_sql)
    }


def rank_candidates_by_popularity(data_dir: str) -> dict[tuple, list]:
    histories = get_viewed_campaigns(data_dir, "<")
    popularity = defaultdict(Counter)
    for (tenant, _), history in histories.items():
        popularity[tenant].update(history)
    ranking = {
        tenant: sorted(sorted(counts), key=counts.get, reverse=True)
        for tenant, counts in popularity.items()
    }
    return {
        key: [campaign for campaign in ranking[key[0]] if campaign not in seen]
        for key, seen in histories.items()
    }


def test_recommends_up_to_three_unseen_campaigns_per_supporter(spark, awkward):
    recommendations_df = models.campaign_recommendations(spark, awkward.folder)
    rows = collect_sorted_rows(recommendations_df)
    candidates = rank_candidates_by_popularity(awkward.folder)
    assert {row[:2] for row in rows} <= candidates.keys()
    for supporter, eligible in candidates.items():
        supporter_rows = [row for row in rows if row[:2] == supporter]
        assert [row[2] for row in supporter_rows] == [1, 2, 3][: len(eligible)]
        assert len({row[3] for row in supporter_rows} & set(eligible)) == len(
            supporter_rows
        )
        assert [row[4] for row in supporter_rows] == sorted(
            (row[4] for row in supporter_rows), reverse=True
        )
    training_views_df = awkward.views.where(f"created < '{TRAINING_CUTOFF}'")
    assert_same_rows(
        recommend_campaigns(training_views_df, awkward.participants, TRAINING_CUTOFF),
        rows,
    )


def test_recommendation_hit_rate_matches_or_beats_popularity_baseline(spark, sample):
    holdout_campaigns = defaultdict(set, get_viewed_campaigns(sample.folder, ">="))
    rows = collect_sorted_rows(models.campaign_recommendations(spark, sample.folder))
    hits = {row[:2] for row in rows if row[3] in holdout_campaigns[row[:2]]}
    baseline = rank_candidates_by_popularity(sample.folder)
    baseline_hits = [
        key
        for key, ranked in baseline.items()
        if holdout_campaigns[key] & {*ranked[:3]}
    ]
    assert len(hits) >= len(baseline_hits) > 0


def test_reload_bot_and_coupon_abuse_get_highest_suspicion_scores(spark):
    normal_participants = [
        make_participant(n, telephone=f"1{n}", coupon_send=n % 2, status="PAID")
        for n in range(200)
    ]
    coupon_abusers = [
        make_participant(n, telephone="555", coupon_send=1) for n in range(300, 304)
    ]
    views = [
        view(participant_id=n, created=f"2025-02-01 1{hour}:00")
        for n in range(200)
        for hour in range(n % 3)
    ]
    views += [view(participant_id=7)] * 80
    participants_df = create_df(
        spark,
        PARTICIPANTS,
        [
            *normal_participants,
            *coupon_abusers,
            make_participant(400),
            make_participant(401),
        ],
    )
    scores_df = suspicion_scores(
        behaviour_signals(create_df(spark, PAGE_VIEWS, views), participants_df)
    )
    ranked = collect_sorted_rows(scores_df, "score", "participant_id", "main_signal")
    assert len(ranked) == 206 and (0.0, 400, None) in ranked
    top_signals = {participant_id: signal for _, participant_id, signal in ranked[-5:]}
    assert (
        top_signals.keys() == {7, 300, 301, 302, 303}
        and "views" in top_signals[7]
        and "phone" in top_signals[300]
    )


def test_every_edge_case_participant_gets_one_finite_score(spark, awkward):
    scores = collect_sorted_rows(
        models.suspicious_traffic_scores(spark, awkward.folder),
        "tenant",
        "participant_id",
        "score",
    )
    assert [row[:2] for row in scores] == collect_sorted_rows(
        awkward.participants, "tenant", "id"
    )
    assert all(0 <= row[2] < np.inf for row in scores)
