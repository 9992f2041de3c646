"""Connected components of a link table, computed by joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyspark.sources.storage import discard, write_and_read


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Replace every edge (v, u), u < v, of a vertex by an edge to that vertex's smallest neighbour.

    First every vertex hands its smallest neighbour to its larger neighbours,
    then every vertex links its smaller neighbours to the smallest of them.
    Both keep the components and make the trees flatter.
    """
    both = edges.select("v", "u").union(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
    least = both.groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("m"))
    large = (
        both.filter("u > v").join(least, "v")
        .select(F.col("u").alias("v"), F.col("m").alias("u")).filter("u < v").distinct()
    )
    lowest = large.groupBy("v").agg(F.min("u").alias("m"))
    return (
        large.join(lowest, "v")
        .select(F.inline(F.array(
            F.struct(F.col("u").alias("v"), F.col("m").alias("u")),
            F.struct(F.col("v").alias("v"), F.col("m").alias("u")),
        )))
        .filter("u < v").distinct()
    )


def _is_flat(edges: DataFrame) -> bool:
    """Whether every vertex has one edge down at most and none that leads on."""
    end = "struct({} AS vertex, {} AS down, {} AS up)"
    busiest = (
        edges.select(F.inline(F.expr(f"array({end.format('v', 1, 0)}, {end.format('u', 0, 1)})")))
        .groupBy("vertex").agg((F.sum("down") + F.max("up")).alias("n")).agg(F.max("n")).first()[0]
    )
    return busiest is None or busiest == 1


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)`` but each component's smallest.

    ``component`` is the smallest node reachable over the links.  A node that
    is missing from the result is its own component.  Each pass is written to
    the shared folder; passes grow with the logarithm of the longest chain.
    """
    edges = write_and_read(
        links.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u"))
        .filter("u < v").distinct(), "links")
    while not _is_flat(edges):
        flatter = write_and_read(_to_smallest(edges), "links")
        discard(edges)
        edges = flatter
    return edges.select(F.col("v").alias("node"), F.col("u").alias("component"))
