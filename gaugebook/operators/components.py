"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    when,
    zeroifnull,
)

from gaugebook.operators.skew import build_lookup_table, salted_left_join
from gaugebook.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of an undirected graph to ``root``, the smallest node in its component.

    ``edges`` has the columns ``a`` and ``b``. Roots get no row of their own. Each iteration roughly
    halves the longest path, so even very large components converge quickly. Joins are salted to spread
    the edges of high-degree nodes, such as the root of a large component, across several tasks.
    """
    oriented_edges = edges.filter(col("a") != col("b")).select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    links = materialize(oriented_edges.distinct(), "links")
    while True:
        n_unconverged, max_degree = _convergence_stats(links)
        if not n_unconverged:
            return links
        # The large-star step never increases a node's number of smaller neighbours, so max_degree bounds both joins.
        links = materialize(
            _small_star_step(_large_star_step(links, max_degree), max_degree), "links"
        )


def _min_neighbours(links: DataFrame) -> DataFrame:
    return build_lookup_table(links, ["node"], F.min("root").alias("least"))


def _large_star_step(links: DataFrame, max_degree: int) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _min_neighbours(links).withColumnRenamed("node", "root")
    return salted_left_join(links, min_neighbours, ["root"], max_degree).select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star_step(links: DataFrame, max_degree: int) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    relinked_node = when(col("root") == col("least"), col("node")).otherwise(
        col("root")
    )
    joined = salted_left_join(links, _min_neighbours(links), ["node"], max_degree)
    return joined.select(
        relinked_node.alias("node"), col("least").alias("root")
    ).distinct()


def _convergence_stats(links: DataFrame) -> tuple[int, int]:
    """Return the number of unconverged nodes (those with an edge to a root plus another edge) and the maximum degree."""
    return (
        links.unpivot([], ["node", "root"], "role", "member")
        .groupBy("member")
        .agg(count("*").alias("links"), bool_or(col("role") == "node").alias("points"))
        .agg(count_if(col("points") & (col("links") > 1)), zeroifnull(F.max("links")))
        .first()
    )
