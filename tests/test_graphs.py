"""Tests of identity clustering and Markov attribution against brute-force reference implementations."""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import groupby, pairwise

import numpy as np
import pytest

from linkledger.analytics.journeys import markov_attribution
from linkledger.analytics.supporters import identity_clusters
from linkledger.operators import inversion
from linkledger.operators.chains import compute_expected_returns
from linkledger.operators.skew import LARGE_GROUP_SETTING
from linkledger.queries import analytics
from linkledger.queries.shared_sql import ALL_JOINED
from linkledger.schemas import DOUBLE, LONG, PARTICIPANTS, STRING, build_schema
from linkledger.session import checkpoint, create_local_df
from linkledger.sources.dataset import Dataset
from tests.builders import create_df, make_participant, view, write_dataset
from tests.compare import assert_same_rows, collect_sorted_rows, fetch_sql_rows


def brute_force_clusters(participants: list[tuple]) -> list[tuple]:
    adjacency = defaultdict(set)
    for tenant, participant_id, telephone, email in participants:
        normalized_phone = re.sub("[^0-9]", "", telephone or "")
        normalized_email = (email or "").strip(" ").encode().lower()
        for contact in [normalized_phone] * bool(normalized_phone.strip("0")) + [
            normalized_email
        ] * (b"@" in normalized_email):
            adjacency[tenant, participant_id].add((tenant, contact))
            adjacency[tenant, contact].add((tenant, participant_id))
    clusters = {}
    for tenant, participant_id, *_ in participants:
        visited, frontier = set(), {(tenant, participant_id)} - clusters.keys()
        while frontier:
            visited |= frontier
            frontier = {
                neighbor for node in frontier for neighbor in adjacency[node]
            } - visited
        members = [node_id for _, node_id in visited if isinstance(node_id, int)]
        clusters |= {
            (tenant, member): (min(members), len(members)) for member in members
        }
    return [(*key, *cluster) for key, cluster in clusters.items()]


def compute_conversion_probability(
    transition_counts: Counter, removed_state: object
) -> float:
    state_index = {
        state: i for i, state in enumerate({source for source, _ in transition_counts})
    }
    outgoing_counts = Counter()
    for (source, _), count in transition_counts.items():
        outgoing_counts[source] += count
    matrix = np.identity(len(state_index))
    direct_conversion_probs = np.zeros(len(state_index))
    for (source, target), count in transition_counts.items():
        if target == "paid":
            direct_conversion_probs[state_index[source]] = (
                count / outgoing_counts[source]
            )
        elif target not in ("lost", removed_state):
            matrix[state_index[source], state_index[target]] -= (
                count / outgoing_counts[source]
            )
    return np.linalg.solve(matrix, direct_conversion_probs)[state_index["start"]]


def brute_force_removal_effects(data_dir: str) -> list[tuple]:
    """Compute removal effects by re-solving each campaign's Markov chain with one state removed at a time."""
    journeys_by_campaign = defaultdict(lambda: defaultdict(list))
    touchpoints_sql = f"""
        SELECT tenant, campaign_id, id, is_paid, link FROM ({ALL_JOINED})
        WHERE id IS NOT NULL AND campaign_id IS NOT NULL AND created IS NOT NULL ORDER BY created, link NULLS FIRST
    """
    for tenant, campaign_id, participant_id, is_paid, link in fetch_sql_rows(
        data_dir, touchpoints_sql
    ):
        journeys_by_campaign[tenant, campaign_id][participant_id, is_paid].append(link)
    rows = []
    for campaign_key, journeys in journeys_by_campaign.items():
        journeys_per_link = Counter(
            link for links in journeys.values() for link in set(links)
        )
        transition_counts, journeys_per_state = Counter(), Counter()
        for (_, is_paid), links in journeys.items():
            path = [
                state
                for state, _ in groupby(
                    (link, False) if journeys_per_link[link] > 1 else (None, True)
                    for link in links
                )
            ]
            journeys_per_state.update(set(path))
            transition_counts.update(
                pairwise(["start", *path, "paid" if is_paid else "lost"])
            )
        if any(is_paid for _, is_paid in journeys):
            baseline = compute_conversion_probability(transition_counts, None)
            rows += [
                (
                    *campaign_key,
                    *state,
                    n,
                    1
                    - compute_conversion_probability(transition_counts, state)
                    / baseline,
                )
                for state, n in journeys_per_state.items()
            ]
    return rows


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request, awkward, samples) -> str:
    return awkward.folder if request.param == "awkward" else str(samples / "sf0.01")


def test_clusters_match_breadth_first_search(spark, data_dir):
    participants = fetch_sql_rows(
        data_dir, "SELECT tenant, id, telephone, email FROM participants"
    )
    assert_same_rows(
        analytics.contact_identity_clusters(spark, data_dir),
        brute_force_clusters(participants),
    )


def test_long_chain_and_widely_shared_phone_each_form_one_cluster(spark):
    chain_rows = [
        make_participant(n, telephone=f"1{n // 2}", email=f"{(n + 1) // 2}@x.test")
        for n in range(300)
    ]
    shared_phone_rows = [
        make_participant(n, telephone="999", email=f"{n}@y.test")
        for n in range(1000, 3000)
    ]
    clusters_df = identity_clusters(
        create_df(
            spark,
            PARTICIPANTS,
            [
                *chain_rows,
                *shared_phone_rows,
                make_participant(5, "other", telephone="999"),
            ],
        )
    )
    assert collect_sorted_rows(clusters_df.drop("id").distinct()) == [
        ("other", 5, 1),
        ("t", 0, 300),
        ("t", 1000, 2000),
    ]


def test_removal_effects_match_brute_force(spark, data_dir):
    assert_same_rows(
        analytics.markov_link_attribution(spark, data_dir),
        brute_force_removal_effects(data_dir),
    )


@pytest.fixture(scope="module")
def many_links(spark, tmp_path_factory) -> Dataset:
    """Build a campaign with three high-traffic links, a long tail, and a two-link cycle that never converts."""
    rng = random.Random(6)
    links = ["a", "b", None] * 25 + [f"tail{i}" for i in range(40)]
    journeys = [rng.choices(links, k=rng.randint(1, 4)) for _ in range(150)]
    journeys += [["a", "dead", "end", "dead"], ["end", "dead", "end"]]
    views = [
        view(
            1, link, participant_id, datetime(2025, 2, 1) + timedelta(minutes=position)
        )
        for participant_id, journey in enumerate(journeys)
        for position, link in enumerate(journey)
    ]
    participants = [
        make_participant(n, status="PAID" if n < 60 else None)
        for n in range(len(journeys))
    ]
    folder = tmp_path_factory.mktemp("links")
    return Dataset(
        spark,
        write_dataset(
            folder, page_views=[*views, view(2, "only", 0)], participants=participants
        ),
    )


@pytest.mark.parametrize("block_states", [math.inf, 10])
def test_removal_effects_match_brute_force_when_chain_exceeds_one_task(
    many_links, configure, block_states
):
    configure({LARGE_GROUP_SETTING: "2"})
    effects = collect_sorted_rows(
        markov_attribution(many_links.views, many_links.participants, block_states)
    )
    assert_same_rows(effects, brute_force_removal_effects(many_links.folder))
    assert [row[-1] for row in effects if row[2] in ("dead", "end")] == [0.0, 0.0]


def test_dense_multi_block_chains_take_one_pass_per_block(spark, monkeypatch):
    rng = np.random.default_rng(0)
    transitions = []
    expected = []
    checkpoint_calls = []
    for campaign_id, num_states in enumerate([60, 45, 21, 7]):
        weights = rng.random((num_states, num_states)) / num_states
        # No transitions from the second block back to the first.
        weights[20:40, :20] = 0
        fundamental_matrix = np.linalg.inv(np.identity(num_states) - weights)
        for source, target in np.argwhere(weights).tolist():
            transitions.append(
                ("t", campaign_id, source, target, weights[source, target])
            )
            expected.append((*transitions[-1], fundamental_matrix[target, source]))
    monkeypatch.setattr(
        inversion,
        "checkpoint",
        lambda tiles_df: checkpoint_calls.append(1) or checkpoint(tiles_df),
    )
    schema = build_schema(
        tenant=STRING, campaign_id=LONG, source=LONG, target=LONG, weight=DOUBLE
    )
    assert_same_rows(
        compute_expected_returns(
            create_local_df(spark, transitions, schema), block_states=20
        ),
        expected,
    )
    assert len(checkpoint_calls) == 3
