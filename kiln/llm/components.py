"""Connected components of a graph of any size, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.session import materialize


#: Links that are worth a task of their own.
TASK_LINKS = 20_000


def few_tasks(rows: DataFrame, n: int) -> DataFrame:
    """A written table of ``n`` links, in as many partitions as they are worth.

    Most rounds deal with few links, and their shuffles would else leave files for
    every partition of the large tables they come from.
    """
    return rows.coalesce(n // TASK_LINKS + 1)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``); a component is named by its smallest node.

    Each step ties the neighbours of a node to the smallest of them, first the
    larger ones, then the smaller ones.  Paths shrink quickly and no task holds
    a component.  Edges with a null end and loops are left out.
    """
    links = materialize(_rising(edges).distinct())
    state = _state(links)
    while True:
        links = materialize(_small_star(_large_star(few_tasks(links, state[0]))))
        last, state = state, _state(links)
        if state == last:
            break
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def add_links(components: DataFrame | None, edges: DataFrame) -> DataFrame:
    """``components`` as they are with further ``edges``; only the components these join are searched again."""
    if components is None:
        return connected_components(edges)
    for end in "ab":
        named = components.select(F.col("node").alias(end), F.col("component").alias("_component"))
        edges = edges.join(named, end, "left").withColumn(end, F.coalesce("_component", end)).drop("_component")
    joined = materialize(connected_components(edges))
    renamed = components.join(joined.select(F.col("node").alias("component"), F.col("component").alias("_joined")),
                              "component", "left").select("node", F.coalesce("_joined", "component").alias("component"))
    return renamed.unionByName(joined.join(components, "node", "left_anti"))


def _rising(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    tied = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return tied.distinct()


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    tied = links.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return tied.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct()
