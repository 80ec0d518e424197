"""Connected components using alternating large-star/small-star steps (Kiveris et al., SoCC 2014).

Label propagation needs as many iterations as the graph's diameter. Here each iteration reconnects
edges to smaller node ids and roughly halves every path, without increasing the number of edges.
The edges are materialized after each iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from tillbook.operators.joins import join_dimension
from tillbook.operators.rows import union_by_name
from tillbook.sources.scratch import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of the edges (`a`, `b`) to its `component`'s minimum id; skip self-loops."""
    current_edges = materialize(
        edges.filter(col("a") != col("b")).select(
            greatest("a", "b").alias("node"), least("a", "b").alias("other")
        )
    )
    while not _is_star_forest(current_edges):
        current_edges, previous_edges = (
            materialize(_small_star(_large_star(current_edges))),
            current_edges,
        )
        release(previous_edges)
    members = current_edges.select("node", col("other").alias("component"))
    roots = members.select(col("component").alias("node"), "component").distinct()
    return union_by_name([members, roots])


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return union_by_name(
        [edges, edges.select(col("other").alias("node"), col("node").alias("other"))]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = _symmetrize_edges(edges)
    min_ids = neighbours.groupBy("node").agg(
        least(F.min("other"), "node").alias("smallest")
    )
    larger_neighbours = neighbours.filter(col("other") > col("node"))
    new_edges = join_dimension(larger_neighbours, min_ids, "node").select(
        "other", "smallest"
    )
    return new_edges.toDF("node", "other").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    node = col("node")
    other = col("other")
    smallest = col("smallest")
    min_ids = edges.groupBy(node).agg(F.min(other).alias("smallest"))
    source_node = when(other == smallest, node).otherwise(other)
    return (
        join_dimension(edges, min_ids, "node")
        .select(source_node, smallest)
        .toDF("node", "other")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    is_unconverged = (count("*") > 1) & (F.min("other") < col("node"))
    nodes = (
        _symmetrize_edges(edges).groupBy("node").agg(is_unconverged.alias("unsettled"))
    )
    return nodes.filter("unsettled").isEmpty()
