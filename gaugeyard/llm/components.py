"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
)

from gaugeyard.operators.reuse import materialize
from gaugeyard.operators.skew import salted_join


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return (``id``, ``component``) for the nodes of a two-column edge list.

    Each component is labelled by its minimum node, which is omitted from the output. The number of
    iterations grows with the logarithm of the component size.
    """
    edges = materialize(_orient_edges(pairs))
    for step in cycle([_small_star, _large_star]):
        if _is_star_forest(edges):
            return edges.toDF("id", "component")
        edges = materialize(_orient_edges(step(edges)))


def _orient_edges(pairs: DataFrame) -> DataFrame:
    endpoint_columns = pairs.columns
    edges = pairs.select(
        greatest(*endpoint_columns).alias("high"), least(*endpoint_columns).alias("low")
    )
    return edges.where(col("high") > col("low")).distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = _find_min_neighbours(edges)
    return (
        salted_join(edges, min_neighbours, ["high"], "low")
        .select("low", "least")
        .union(min_neighbours)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).toDF("low", "least")
    joined = salted_join(edges, min_neighbours, ["low"], "high", "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("high", "low")).alias("end", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), count("*").alias("degree")
    )
    return nodes.where((col("end") == 0) & (col("degree") > 1)).count() == 0
