"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each iteration
maps every node to the minimum of itself and its neighbours under a new hash order. The graph
shrinks by a constant factor in expectation, so even a long chain takes a logarithmic number of
iterations, and fully contracted components need no further processing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftlake.operators.joins import Lookup
from liftlake.sources.scratch import materialize, materialize_with_metrics


def build_star_edges(
    members: DataFrame,
    group_cols: Sequence[str],
    node_col: str,
    having: Column | None = None,
) -> DataFrame:
    """Build edges (``a``, ``b``) from each group's minimum node to its members, avoiding pairwise edges.

    ``having`` is an aggregate condition that a group must meet to be included. ``members`` is read twice.
    """
    group_filter = F.count("*") > 1 if having is None else having
    hubs = (
        members.groupBy(*group_cols)
        .agg(F.min(node_col).alias("a"), group_filter.alias("_counts"))
        .filter("_counts")
    )
    members_with_hub = Lookup.of(hubs.drop("_counts"), group_cols, null_safe=True).join(
        members
    )
    return members_with_hub.select("a", F.col(node_col).alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to every ``node`` connected to another by edges (``a``, ``b``).

    The label is one of the component's nodes and is deterministic across runs.
    """
    mappings: list[DataFrame] = []
    edges, edge_count = _simplify_edges(edges)
    while edge_count:
        mappings.append(materialize(_find_min_neighbours(edges, seed=len(mappings))))
        edges, edge_count = _simplify_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1])
        )
    # Compose the mappings in reverse order so that the small tables are joined first.
    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = _relabel_nodes(mapping, "component", labels)
    return labels


def _simplify_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop self-loops and duplicates, and return the edges and their count. Materializing truncates the lineage."""
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize_with_metrics(
        ordered.filter(F.col("a") != F.col("b")).distinct(), F.count("*")
    )


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the minimum of itself and its neighbours in seeded hash order.

    The first iteration (seed 0) uses the natural order, which contracts a star in one step.
    """
    ranked = [
        F.struct(
            (F.xxhash64(F.lit(seed), endpoint) if seed else F.lit(0)).alias("rank"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*ranked).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _relabel_nodes(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    """Relabel the nodes in ``node_col`` using ``mapping``, leaving unmapped nodes unchanged."""
    joined = df.join(
        mapping.toDF("_from", "_to"), F.col(node_col) == F.col("_from"), "left"
    )
    return joined.withColumn(node_col, F.coalesce("_to", node_col)).drop("_from", "_to")
