"""Connected components of large graphs by randomised contraction.

Every node takes the lowest-ranked node among itself and its neighbours as representative,
under a random ranking drawn afresh each round, and the links are rewritten to the
representatives. A round removes a constant share of the nodes whatever the graph's shape
(a chain as well as a star), so the rounds grow with the logarithm of the number of nodes.
All steps are joins and aggregations with partial combining; no pairs of a group are formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import stored


def link_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Return (node, component) for every node of the undirected links ``a`` - ``b``.

    component is the smallest node of the connected component. Links with a NULL end are
    ignored; a node linked only to itself is its own component.
    """
    one_way = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u IS NOT NULL AND v IS NOT NULL")
    edges = stored(one_way.union(one_way.select("v", "u")).distinct(), "links")
    nodes, steps = edges.select("u").distinct(), []
    edges = edges.where("u != v")
    while not edges.isEmpty():
        rank = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(len(steps))).alias("h"), F.col(c).alias("n"))
        chosen = stored(edges.groupBy("u").agg(F.min(rank("v")).alias("best"))
                        .select("u", F.least(F.col("best"), rank("u"))["n"].alias("r")), "representatives")
        steps.append(chosen)
        edges = stored(edges.join(chosen, "u").select("v", F.col("r").alias("ru"))
                       .join(chosen.withColumnRenamed("u", "v"), "v")
                       .select(F.col("ru").alias("u"), F.col("r").alias("v")).where("u != v").distinct(), "links")
    roots = None
    for chosen in reversed(steps):
        if roots is None:
            roots = chosen.select("u", F.col("r").alias("root"))
            continue
        deeper = roots.withColumnRenamed("u", "r")
        roots = stored(chosen.join(deeper, "r", "left").select("u", F.coalesce("root", "r").alias("root")), "roots")
    if roots is None:
        return nodes.select(F.col("u").alias("node"), F.col("u").alias("component"))
    roots = nodes.join(roots, "u", "left").select("u", F.coalesce("root", "u").alias("root"))
    smallest = roots.groupBy("root").agg(F.min("u").alias("component"))
    return roots.join(smallest, "root").select(F.col("u").alias("node"), "component")


def connected_components(edges: DataFrame, item: str, token: str) -> DataFrame:
    """Return (item, component) for items linked, transitively, by sharing a token.

    component is the smallest item of its component. Each token links its items to the
    smallest of them, so a token shared by a third of all items adds one link per item.
    """
    links = edges.select(F.col(item).alias("i"), F.col(token).alias("t"))
    first = links.groupBy("t").agg(F.min("i").alias("first"))
    return link_components(links.join(first, "t"), "i", "first").select(
        F.col("node").alias(item), "component")
