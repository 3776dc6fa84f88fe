"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Each step is an aggregation and a join that adaptive query execution can split, so the edges of a
high-degree node are never all processed in one task. The number of iterations is logarithmic in the
component size, and each iteration is materialized to shared storage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.operators.joins import lookup_join
from wardlens.session import materialize


def _find_parents(edges: DataFrame, key_col: str) -> DataFrame:
    """Return the minimum neighbour of each node that has a smaller one, keyed by ``key_col``."""
    return edges.groupBy("high").agg(F.min("low")).toDF(key_col, "parent")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its parent."""
    joined = lookup_join(edges, _find_parents(edges, "low"), ["low"], "left")
    return joined.select("high", F.coalesce("parent", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its parent."""
    joined = lookup_join(edges, _find_parents(edges, "high"), ["high"])
    child = F.when(F.col("low") == F.col("parent"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(child.alias("high"), F.col("parent").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return nodes.filter("is_high = 1 AND edges > 1").count() == 0


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``raw_edges`` has two node columns. Edge direction, duplicate edges and self-loops are ignored.
    """
    endpoints = [
        F.greatest(*raw_edges.columns).alias("high"),
        F.least(*raw_edges.columns).alias("low"),
    ]
    edges = materialize(raw_edges.select(endpoints).filter("high != low"))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")
