"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least

from casewright.operators.joins import salted_join
from casewright.sources.folders import ScratchDir


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step, salting both joins for high-degree nodes."""
    symmetric_edges = _symmetrize_edges(edges)

    def with_min_neighbour(adjacency: DataFrame) -> DataFrame:
        min_neighbours = adjacency.groupBy("node").agg(
            F.min(least("node", "neighbour")).alias("least")
        )
        return salted_join(
            adjacency,
            min_neighbours,
            "node",
            salt_by=["neighbour"],
            history=symmetric_edges,
        )

    # Large-star: connect each node's larger neighbours to the minimum node in its neighbourhood.
    large_star = with_min_neighbour(symmetric_edges).filter("neighbour > node")
    # Small-star: connect each node and its smaller neighbours to the minimum among them.
    small_star = with_min_neighbour(
        large_star.selectExpr("neighbour AS node", "least AS neighbour")
    )
    return small_star.selectExpr(
        "if(neighbour = least, node, neighbour) AS high", "least AS low"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    is_unconverged = expr("count(*) > 1 AND min(neighbour) < node").alias("unsettled")
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(is_unconverged)
        .filter("unsettled")
        .count()
        == 0
    )


def connected_components(input_edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Map each ``node`` of the edges (``a``, ``b``) to ``root``, the minimum node in its component.

    Root nodes have no output row. Edges with a null endpoint are ignored. Each iteration is
    checkpointed to ``scratch``, and the iteration count is logarithmic in the component size.
    """
    edges = input_edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = scratch.hold(edges.distinct())
    while not _is_star_forest(edges):
        edges = scratch.hold(_contract_edges(edges).distinct())
    return edges.selectExpr("high AS node", "low AS root")
