"""Cores of an undirected graph: how densely each node is linked in.

A node's core is the largest k for which it lies in a part of the graph whose
nodes all have k or more neighbours there. Peeling the graph node by node would
take a step for each; instead every node keeps an estimate, at first its number
of neighbours, and lowers it to the largest k that k of its neighbours reach
too (Montresor, De Pellegrini and Miorandi, 2013). Trees, where this would creep
along the branches, are told by their number of links and need no rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dupsift.operators.graph import connected_components
from dupsift.session import discard, reliable


def core_numbers(edges: DataFrame) -> DataFrame:
    """``(node, core)`` for every node id in ``edges (src, dst)``.

    Direction, repeats and self-loops do not matter; a node with nothing but
    self-loops has core 0. No node's neighbours are gathered in one row.
    """
    edges = reliable(edges.select("src", "dst"))
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    links = reliable(
        edges.where("src != dst").select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")).distinct()
    )
    labels = reliable(connected_components(links.toDF("src", "dst")))
    of_link = links.join(labels.withColumnRenamed("node", "u"), "u", "left").select("u", "v", F.coalesce("component", "u").alias("component"))
    # A component of n + 1 nodes has n labels; with as few links it is a tree.
    sizes = labels.groupBy("component").agg(F.count("node").alias("n"))
    dense = reliable(of_link.groupBy("component").agg(F.count("u").alias("m")).join(sizes, "component").where("m > n"))
    kept = of_link.join(dense.select("component"), "component", "left_semi")
    both = reliable(kept.select("u", "v").unionAll(kept.select("v", "u")))
    cores = reliable(both.groupBy("u").agg(F.count("v").alias("core")))
    total, before = cores.agg(F.sum("core")).first()[0], None
    reached = Window.partitionBy("u").orderBy(F.col("theirs").desc())
    while total != before:
        # One row for each node and estimate among its neighbours: few, even around a hub.
        seen = both.join(cores.select(F.col("u").alias("v"), F.col("core").alias("theirs")), "v").groupBy("u", "theirs").count()
        lower = seen.withColumn("k", F.least("theirs", F.sum("count").over(reached))).groupBy("u").agg(F.max("k").alias("core"))
        following = reliable(lower)
        discard(cores)
        cores, before = following, total
        total = cores.agg(F.sum("core")).first()[0]
    linked = links.select(F.explode(F.array("u", "v")).alias("node")).distinct().withColumn("_tree", F.lit(1))
    found = nodes.join(cores.withColumnRenamed("u", "node"), "node", "left").join(linked, "node", "left")
    return found.select("node", F.coalesce("core", "_tree", F.lit(0)).cast("bigint").alias("core"))
