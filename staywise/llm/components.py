"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    when,
)

from staywise.sources.scratch import materialize, materialize_with_metrics


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each ``node`` in the ``a, b`` edge list, with the smallest node of its component as ``root``.

    Self-loops are ignored. The number of iterations grows with the logarithm of a component's size, regardless of its
    diameter. Neighbours are aggregated rather than collected, and each iteration is materialized to shared storage.
    """
    edges = edge_list.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    ).filter("high > low")
    while True:
        edges = materialize(edges.distinct(), "links")
        endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
        neighbourhoods = endpoints.groupBy("node").agg(
            F.min("low").alias("root"), count("*").alias("degree")
        )
        # At convergence the graph is a star forest, so any node with a smaller neighbour has degree 1.
        is_unconverged = (col("root") < col("node")) & (col("degree") > 1)
        nodes, (n_unconverged,) = materialize_with_metrics(
            neighbourhoods, "nodes", count_if(is_unconverged)
        )
        if not n_unconverged:
            return nodes.select("node", "root")

        large_star = edges.join(nodes, col("low") == col("node")).select(
            "high", col("root").alias("low")
        )
        min_neighbours = large_star.groupBy("high").agg(F.min("low").alias("least"))
        new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
        edges = large_star.join(min_neighbours, "high").select(
            new_high.alias("high"), col("least").alias("low")
        )
