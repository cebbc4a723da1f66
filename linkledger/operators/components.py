"""Compute connected components by randomised contraction.

Follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). In each pass, every
node merges into the node with the smallest hash among itself and its neighbours. Each pass removes a constant
fraction of the nodes, so passes get cheaper and their number is logarithmic, even for long chains.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.operators.joins import join_on
from linkledger.session import materialize

_NODE_KEY = ("tenant", "node")


def _compute_merge_targets(edges: DataFrame, seed: int | None) -> DataFrame:
    """Return the node that each node merges into. If ``seed`` is None, nodes are ranked by value instead of by hash."""
    both_directions = F.array(
        F.struct(F.col("a").alias("node"), F.col("b").alias("neighbour")),
        F.struct(F.col("b").alias("node"), F.col("a").alias("neighbour")),
    )
    if seed is None:
        merge_target = F.min(F.least("node", "neighbour"))
    else:
        node_rank, neighbour_rank = (
            F.struct(F.xxhash64(endpoint, F.lit(seed)), F.col(endpoint).alias("id"))
            for endpoint in ("node", "neighbour")
        )
        merge_target = F.min(F.least(node_rank, neighbour_rank))["id"]
    return (
        edges.select("tenant", F.inline(both_directions))
        .groupBy(*_NODE_KEY)
        .agg(merge_target.alias("component"))
    )


def _relabel_nodes(df: DataFrame, column: str, merge_targets: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its merge target, leaving unmatched nodes unchanged."""
    lookup = merge_targets.select(
        "tenant", F.col("node").alias(column), F.col("component").alias("_merged")
    )
    joined = join_on(df, lookup, ["tenant", column], "left")
    return joined.withColumn(column, F.coalesce("_merged", column)).drop("_merged")


def connected_components(edges: DataFrame, passes_by_value: int = 0) -> DataFrame:
    """Return one row ``(tenant, node, component)`` per node, given edges ``(tenant, a, b)``.

    A component is identified by one of its nodes and never spans tenants. The first ``passes_by_value`` passes rank
    nodes by value. This collapses a star centred on its smallest node in one pass, where hashing would only halve it.
    """
    edges = materialize(edges.select("tenant", "a", "b").distinct())
    passes = []
    while not passes or not edges.isEmpty():
        merge_targets = materialize(
            _compute_merge_targets(
                edges, seed=len(passes) if len(passes) >= passes_by_value else None
            )
        )
        passes.append(merge_targets)
        edges = materialize(
            _relabel_nodes(
                _relabel_nodes(edges, "a", merge_targets), "b", merge_targets
            )
            .where("a != b")
            .distinct()
        )

    # Compose the mappings in reverse, starting with the smallest, so that each one is joined only once.
    components = passes.pop()
    while passes:
        components = _relabel_nodes(passes.pop(), "component", components)
    return components
