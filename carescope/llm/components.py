"""Connected components of a graph given as links, by repeated contraction.

In each round every node points to its smallest neighbour and the graph shrinks to the nodes pointed at.
The links left over fall quickly, and the pointers of all rounds, followed in turn, lead every node to its
component.  All of it are joins and pre-aggregated groupings, so a node with very many links is no hot group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import work_table


def components(links: DataFrame) -> DataFrame:
    """One row (node, root) for every node of ``links`` (a, b); nodes of a component share their root."""
    links = work_table(links.where("a <> b").select("a", "b").distinct(), "links")
    rounds: list[DataFrame] = []
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        points = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
        points = work_table(points.select("node", F.least("node", "b").alias("root")), "component-pointers")
        rounds.append(points)
        left, right = points.toDF("a", "ra"), points.toDF("b", "rb")
        shrunk = links.join(left, "a").join(right, "b").where("ra <> rb")
        shrunk = shrunk.select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct()
        links = work_table(shrunk, "links")
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = rounds[0]
    for points in rounds[1:]:
        step = points.toDF("root", "next")
        found = found.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return work_table(found, "components")
