"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame

from dwellwatch.functions.sql import aggregate, over
from dwellwatch.sources.scratch import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node, root` for every non-root node, given undirected `one, other` edges between integer ids.

    A component's root is its smallest node. The edge count never grows, and even a long chain
    converges in a logarithmic number of iterations. Each iteration is checkpointed.
    """
    edges = checkpoint(
        edges.where("one != other").selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS root"
        )
    )
    previous_checksum = None
    checksum = _edge_checksum(edges)
    while checksum != previous_checksum:
        edges = checkpoint(_small_star(_large_star(edges)))
        previous_checksum = checksum
        checksum = _edge_checksum(edges)
    return edges


def _edge_checksum(edges: DataFrame) -> tuple:
    """Compute a convergence checksum. Steps only drop edges or lower their endpoints, so any change alters it."""
    return tuple(
        edges.selectExpr("count(*)", "sum(CAST(node AS DECIMAL(20)) + root)").first()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    # Materialise so that adaptive query execution can split the skewed join partition of a large star.
    min_neighbors = checkpoint(
        aggregate(edges, ["node"], "min(root) AS lowest")
    ).withColumnRenamed("node", "root")
    return edges.join(min_neighbors, "root", "left").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum, without grouping a star's edges by its root."""
    with_min_neighbor = edges.selectExpr("*", f"min(root) {over(['node'])} AS lowest")
    return with_min_neighbor.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()
