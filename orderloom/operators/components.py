"""Connected components of a graph of any size and diameter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import join_lookup
from orderloom.sources.scratch import iterate_until


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have two non-null columns. Follows Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014): large-star and small-star steps alternate until each component is
    a star around its smallest node. Each iteration roughly halves a chain, and the edge count
    never grows.
    """
    endpoint_cols = edges.columns
    links = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    links = links.filter(F.col("node") != F.col("root")).distinct()
    return iterate_until(
        links, lambda links: _small_star(_large_star(links)), until=_is_star_forest
    )


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    root_min_neighbours = _min_neighbours(links).withColumnRenamed("node", "root")
    return join_lookup(links, root_min_neighbours, ["root"]).select(
        "node", F.least("root", "smallest").alias("root")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its other smaller neighbours to its smallest neighbour."""
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        join_lookup(links, _min_neighbours(links), ["node"])
        .select(source_node.alias("node"), F.col("smallest").alias("root"))
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    endpoints = links.select(
        F.posexplode(F.array("root", "node")).alias("is_larger", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_larger").alias("smaller_neighbours"), F.count("*").alias("neighbours")
    )
    return degrees.filter("smaller_neighbours > 0 and neighbours > 1").isEmpty()
