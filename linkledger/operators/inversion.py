"""Invert I - Q for Markov chains of any size, with at most four matrix blocks held per task.

Each campaign's chain is a set of transitions ``(source, target, weight)``. Every transition gets a ``returns``
column with entry (target, source) of the inverse. Inversion runs on the transpose, which needs no pivoting, so
entries for unreachable states stay exactly 0.

The UDFs are nested functions so that executors don't need this library installed.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.operators.joins import join_on
from linkledger.operators.ordered import with_position
from linkledger.operators.visitors import CAMPAIGN_KEY
from linkledger.schemas import DOUBLE, build_schema
from linkledger.session import checkpoint, materialize

_TILE_KEY = (*CAMPAIGN_KEY, "states", "source_block", "target_block")
_TILE_SCHEMA = "tenant string, campaign_id long, states long, source_block long, target_block long, entries binary"


def invert_single_block(transitions: DataFrame) -> DataFrame:
    """Invert chains that each fit into one block."""

    def invert(chain: pa.Table) -> pa.Table:
        states, source_idx = np.unique(chain["source"].to_numpy(), return_inverse=True)
        target_idx = np.searchsorted(states, chain["target"].to_numpy())
        transposed = np.identity(len(states))
        transposed[target_idx, source_idx] -= chain["weight"].to_numpy()
        return chain.append_column(
            "returns", pa.array(np.linalg.inv(transposed)[source_idx, target_idx])
        )

    return transitions.groupBy(*CAMPAIGN_KEY).applyInArrow(
        invert, build_schema(*transitions.schema, returns=DOUBLE)
    )


def _with_block_indices(transitions: DataFrame, block_states: int) -> DataFrame:
    """Add the chain's state count (``states``), and the block index and in-block offset of each source and target."""
    indexed_states = with_position(
        transitions.where("source = target").select(*CAMPAIGN_KEY, "source"),
        CAMPAIGN_KEY,
        ["source"],
    )
    state_index = F.col("position") - 1
    for endpoint in ("source", "target"):
        block = F.floor(state_index / block_states)
        offset = state_index % block_states
        endpoint_columns = (
            F.col("source").alias(endpoint),
            block.alias(f"{endpoint}_block"),
            offset.alias(f"{endpoint}_place"),
        )
        transitions = join_on(
            transitions,
            indexed_states.select(*CAMPAIGN_KEY, *endpoint_columns),
            [*CAMPAIGN_KEY, endpoint],
        )
    return join_on(
        transitions,
        indexed_states.groupBy(*CAMPAIGN_KEY).agg(F.count("*").alias("states")),
        CAMPAIGN_KEY,
    )


def invert_blockwise(transitions: DataFrame, block_states: int) -> DataFrame:
    """Invert chains by block Gauss-Jordan elimination, with one single-shuffle pass per ``block_states`` states."""

    def block_size(num_states: int, block: int) -> int:
        return min(block_states, num_states - block * block_states)

    def serialize_tile(key: dict, matrix: np.ndarray) -> pa.Table:
        return pa.Table.from_pylist([key | {"entries": matrix.tobytes()}])

    def deserialize_tile(tile: dict) -> np.ndarray:
        return np.frombuffer(tile["entries"]).reshape(
            block_size(tile["states"], tile["source_block"]), -1
        )

    def build_tile(tile_transitions: pa.Table) -> pa.Table:
        (key,) = tile_transitions.select(_TILE_KEY)[:1].to_pylist()
        row = key["source_block"]
        column = key["target_block"]
        matrix = np.eye(
            block_size(key["states"], row), block_size(key["states"], column)
        ) * (row == column)
        matrix[
            tile_transitions["source_place"].to_numpy(),
            tile_transitions["target_place"].to_numpy(),
        ] -= tile_transitions["weight"].to_numpy()
        return serialize_tile(key, matrix)

    def update_tile(input_tiles: pa.Table) -> pa.Table:
        tiles = input_tiles.to_pylist()
        row, column, pivot, num_states = (
            tiles[0][name] for name in ("row", "column", "pivot", "states")
        )
        matrices = {
            (tile["source_block"], tile["target_block"]): deserialize_tile(tile)
            for tile in tiles
        }

        def get_block(*indices: int) -> np.ndarray:
            return (
                matrices[indices]
                if indices in matrices
                else np.zeros([block_size(num_states, block) for block in indices])
            )

        matrix = np.linalg.inv(get_block(pivot, pivot).T).T
        if column != pivot:
            matrix = matrix @ get_block(pivot, column)
        if row != pivot:
            matrix = (get_block(row, column) if column != pivot else 0) - get_block(
                row, pivot
            ) @ matrix
        key = {name: tiles[0][name] for name in _TILE_KEY}
        return serialize_tile(
            key | {"source_block": row, "target_block": column}, matrix
        )

    def lookup_returns(tile_transitions: pa.Table, inverse_tile: pa.Table) -> pa.Table:
        returns = deserialize_tile(*inverse_tile.to_pylist())[
            tile_transitions["target_place"].to_numpy(),
            tile_transitions["source_place"].to_numpy(),
        ]
        return tile_transitions.select(input_columns).append_column(
            "returns", pa.array(returns)
        )

    input_columns = transitions.columns
    indexed_transitions = materialize(_with_block_indices(transitions, block_states))
    tiles = indexed_transitions.groupBy(*_TILE_KEY).applyInArrow(
        build_tile, _TILE_SCHEMA
    )
    all_block_indices = F.sequence(F.lit(0), F.ceil(F.col("states") / block_states) - 1)
    for pivot in range(
        math.ceil(
            (indexed_transitions.agg(F.max("states")).first()[0] or 0) / block_states
        )
    ):
        # Replicate each pivot-row tile to its whole column, and each pivot-column tile to its whole row.
        replicated_tiles = tiles.where(
            F.col("states") > pivot * block_states
        ).withColumn("pivot", F.lit(pivot))
        for destination_col, block_col in (
            ("row", "source_block"),
            ("column", "target_block"),
        ):
            destinations = F.when(
                F.col(block_col) == pivot, all_block_indices
            ).otherwise(F.array(block_col))
            replicated_tiles = replicated_tiles.withColumn(
                destination_col, F.explode(destinations)
            )
        updated_tiles = replicated_tiles.groupBy(
            *CAMPAIGN_KEY, "row", "column"
        ).applyInArrow(update_tile, _TILE_SCHEMA)
        tiles = checkpoint(
            updated_tiles.union(tiles.where(F.col("states") <= pivot * block_states))
            if pivot
            else updated_tiles
        )

    grouped_transitions = indexed_transitions.groupBy(
        *CAMPAIGN_KEY, "target_block", "source_block"
    )
    grouped_tiles = tiles.groupBy(*CAMPAIGN_KEY, "source_block", "target_block")
    return grouped_transitions.cogroup(grouped_tiles).applyInArrow(
        lookup_returns, build_schema(*transitions.schema, returns=DOUBLE)
    )
