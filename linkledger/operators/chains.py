"""Compute expected visit counts in absorbing Markov chains, one chain per campaign.

A chain is a set of transitions ``(source, target, weight)`` whose weights form a matrix Q with row sums of at most
1. For each transition, :func:`compute_expected_returns` gives entry (target, source) of the inverse of I - Q: the
expected number of visits to the source on a walk from the target. A zero-weight transition just requests that entry.

Chains are inverted blockwise, which is cubic in the number of states, so large chains are reduced first. Low-degree
states are eliminated with joins, and their entries are then recovered exactly by back-substitution, using the
recurrences of Takahashi, Fagan and Chen (1973).
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkledger.operators.inversion import invert_blockwise, invert_single_block
from linkledger.operators.joins import semi_join, join_on, anti_join
from linkledger.operators.visitors import CAMPAIGN_KEY
from linkledger.session import materialize

# Number of states per block. One block's matrix takes 8 MB.
BLOCK_STATES = 1000

# Maximum degree of a state eligible for elimination, which bounds the bypass transitions that replace it.
_TAIL_STEPS = 16
# Elimination continues only while a pass removes at least this fraction of the states, which keeps passes few.
_MIN_ELIMINATED_FRACTION = 0.1

_TRANSITION_KEYS = (*CAMPAIGN_KEY, "source", "target")
_STATE_KEYS = (*CAMPAIGN_KEY, "state")


class _EliminationPass(NamedTuple):
    """One pass's input transitions (``steps``), eliminated states (``gone``) and bypass transitions (``detours``)."""

    steps: DataFrame
    gone: DataFrame
    detours: DataFrame


def compute_expected_returns(
    transitions: DataFrame, block_states: int = BLOCK_STATES
) -> DataFrame:
    """Add ``returns`` to each transition. Every state must have a self-loop, which may have weight 0."""
    passes = []
    while True:
        transitions = materialize(
            transitions.groupBy(*_TRANSITION_KEYS).agg(F.sum("weight").alias("weight"))
        )
        large_chains = (
            transitions.where(_is_self_loop())
            .groupBy(*CAMPAIGN_KEY)
            .count()
            .where(F.col("count") > block_states)
        )
        large_chain_state_count = large_chains.agg(F.sum("count")).first()[0]
        if not large_chain_state_count:
            solved = invert_single_block(transitions)
            break
        eliminated_states = _select_low_degree_states(
            semi_join(transitions, large_chains, CAMPAIGN_KEY)
        )
        if (
            eliminated_states.count()
            < _MIN_ELIMINATED_FRACTION * large_chain_state_count
        ):
            solved_large = invert_blockwise(
                semi_join(transitions, large_chains, CAMPAIGN_KEY), block_states
            )
            solved = solved_large.unionByName(
                invert_single_block(anti_join(transitions, large_chains, CAMPAIGN_KEY))
            )
            break
        passes.append(
            _EliminationPass(
                transitions,
                eliminated_states,
                _compute_bypass_transitions(transitions, eliminated_states),
            )
        )
        transitions = _eliminate_states(passes[-1])
    for elimination in reversed(passes):
        solved = _back_substitute(elimination, materialize(solved.drop("weight")))
    return solved


def _is_self_loop() -> Column:
    return F.col("source") == F.col("target")


def _select_low_degree_states(transitions: DataFrame) -> DataFrame:
    """Select an independent set of low-degree states, each with its ``stay``.

    A state is selected only if it ranks below all its neighbours by degree, so no two are adjacent. ``stay`` is
    the expected number of visits per arrival, accounting for the state's self-loop.
    """
    both_directions = F.array(
        F.struct(F.col("source").alias("state"), F.col("target").alias("neighbour")),
        F.struct(F.col("target").alias("state"), F.col("source").alias("neighbour")),
    )
    adjacency = transitions.select(*CAMPAIGN_KEY, F.inline(both_directions))
    rank = F.struct(F.count("*").alias("steps"), F.xxhash64("state"), "state")
    ranks = (
        adjacency.groupBy(*_STATE_KEYS)
        .agg(rank.alias("rank"))
        .where(F.col("rank.steps") <= _TAIL_STEPS)
    )
    min_neighbour_ranks = (
        join_on(adjacency, ranks, _STATE_KEYS)
        .groupBy(*CAMPAIGN_KEY, "neighbour")
        .agg(F.min("rank").alias("least"))
    )
    selected_states = min_neighbour_ranks.where(
        F.col("least.state") == F.col("neighbour")
    ).select(*CAMPAIGN_KEY, "least.state")
    visits_per_arrival = transitions.where(_is_self_loop()).select(
        *CAMPAIGN_KEY,
        F.col("source").alias("state"),
        (1 / (1 - F.col("weight"))).alias("stay")
    )
    return materialize(semi_join(visits_per_arrival, selected_states, _STATE_KEYS))


def _compute_bypass_transitions(
    transitions: DataFrame, eliminated_states: DataFrame
) -> DataFrame:
    """Return every two-hop path from a source through one of the ``eliminated_states`` to a target."""
    non_loops = transitions.where(~_is_self_loop())
    incoming = join_on(
        non_loops.withColumnsRenamed({"target": "state", "weight": "enter"}),
        eliminated_states,
        _STATE_KEYS,
    )
    return materialize(
        join_on(
            incoming,
            non_loops.withColumnsRenamed({"source": "state", "weight": "leave"}),
            _STATE_KEYS,
        )
    )


def _eliminate_states(elimination: _EliminationPass) -> DataFrame:
    """Return the reduced chain, with each path through an eliminated state replaced by a direct transition."""
    remaining = elimination.steps
    for endpoint in ("source", "target"):
        remaining = anti_join(
            remaining,
            elimination.gone.withColumnRenamed("state", endpoint),
            [*CAMPAIGN_KEY, endpoint],
        )
    return remaining.unionByName(
        elimination.detours.select(
            *_TRANSITION_KEYS, F.expr("enter * stay * leave AS weight")
        )
    )


def _back_substitute(elimination: _EliminationPass, solved: DataFrame) -> DataFrame:
    """Compute ``returns`` for a pass's input transitions from the solution of its reduced chain."""
    enter = F.col("enter")
    stay = F.col("stay")
    leave = F.col("leave")
    returns = F.col("returns")

    def build_term(source_col: str, target_col: str, value: Column) -> Column:
        return F.struct(
            F.col(source_col).alias("source"),
            F.col(target_col).alias("target"),
            value.alias("returns"),
        )

    terms = F.array(
        build_term("source", "state", stay * leave * returns),
        build_term("state", "target", returns * enter * stay),
        build_term("state", "state", stay * leave * returns * enter * stay),
    )
    recovered = (
        join_on(elimination.detours, solved, _TRANSITION_KEYS)
        .select(*CAMPAIGN_KEY, F.inline(terms))
        .unionByName(
            elimination.gone.select(
                *CAMPAIGN_KEY, F.inline(F.array(build_term("state", "state", stay)))
            )
        )
        .groupBy(*_TRANSITION_KEYS)
        .agg(F.sum("returns").alias("returns"))
    )
    return elimination.steps.join(
        solved.unionByName(recovered), list(_TRANSITION_KEYS), "left"
    ).fillna({"returns": 0.0})
