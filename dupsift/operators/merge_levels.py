"""Clusters at every similarity threshold from one run.

A higher threshold only splits clusters, so a spanning forest of the strongest
links tells them all: without its links below some threshold, what still hangs
together is a cluster at that threshold. The forest is found in rounds. Each
group of documents picks its strongest link to another group, and the groups
that are linked this way become one, so their number at least halves.

``merge_levels`` reads the forest per document: when it first shares a cluster
with a smaller id as the threshold falls, and which id is then the smallest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dupsift.session import discard, reliable


def strongest_forest(links: DataFrame) -> DataFrame:
    """``(src, dst, jaccard)``: the links at which clusters merge, from links of the same columns.

    Of equally strong links, the one with the smaller ids counts. Of a repeated
    link the strongest does. Links of a document to itself and links with a null are left out.
    """
    # The order of links: the smallest is the strongest. a and b are the groups that it joins.
    link = F.struct((-F.col("jaccard")).alias("distance"), F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
    left = reliable(_between_groups(links.dropna(subset=["src", "dst", "jaccard"]).select(link.alias("link"), F.col("src").alias("a"), F.col("dst").alias("b"))))
    chosen = []
    while not left.isEmpty():
        ends = left.select(F.col("a").alias("group"), "link", "a", "b").unionAll(left.select(F.col("b").alias("group"), "link", "a", "b"))
        picked = reliable(ends.groupBy("group").agg(F.min(F.struct("link", "a", "b")).alias("_p")).select("group", "_p.*"))
        merged = _follow(picked.select("group", F.when(F.col("group") == F.col("a"), F.col("b")).otherwise(F.col("a")).alias("to")))
        renamed = left
        for end in ("a", "b"):
            names = merged.select(F.col("group").alias(end), F.col("to").alias("name"))
            renamed = renamed.join(names, end).withColumn(end, F.col("name")).drop("name")
        following = reliable(_between_groups(renamed))
        discard(left, merged)
        chosen.append(picked)
        left = following
    discard(left)
    if not chosen:
        return links.select("src", "dst", "jaccard").limit(0)
    forest = reliable(reduce(DataFrame.unionAll, chosen).select("link.src", "link.dst", (-F.col("link.distance")).alias("jaccard")).distinct())
    discard(*chosen)
    return forest


def merge_levels(links: DataFrame) -> DataFrame:
    """``(doc_id, merged_into, jaccard)`` from links ``(src, dst, jaccard)`` such as those of ``strongest_forest``.

    ``jaccard`` is the highest threshold at which the document shares a cluster
    with a smaller id, ``merged_into`` the smallest id of that cluster.

    Every link hangs a document on a smaller one. In each round a document keeps
    its strongest link and hands the others down to the document that it hangs
    on, and links move on to whatever their lower end hangs on at least as
    strongly. No threshold's clusters change by this, and it ends when each
    document has one link, to the smallest id of its cluster at that similarity.
    """
    ends = [F.greatest("src", "dst").alias("doc_id"), F.least("src", "dst").alias("to")]
    # The smallest distance is the strongest link.
    left = reliable(_strongest(links.where("src != dst").select(*ends, (-F.col("jaccard")).alias("distance"), F.lit(True).alias("moved"))))
    while not left.where("moved").isEmpty():
        best = reliable(left.groupBy("doc_id").agg(F.min(F.struct("distance", "to")).alias("_b")).select("doc_id", "_b.*"))
        handed = left.join(best.toDF("doc_id", "_distance", "_up"), "doc_id").select(
            F.when(F.col("to") == F.col("_up"), F.col("doc_id")).otherwise(F.greatest("to", "_up")).alias("doc_id"),
            F.least("to", "_up").alias("to"),
            "distance",
            (F.col("to") != F.col("_up")).alias("moved"),
        )
        further = F.coalesce(F.col("_distance") <= F.col("distance"), F.lit(False))
        passed = handed.join(best.toDF("to", "_distance", "_up"), "to", "left").select(
            "doc_id", F.when(further, F.col("_up")).otherwise(F.col("to")).alias("to"), "distance", (F.col("moved") | further).alias("moved")
        )
        following = reliable(_strongest(passed))
        discard(left, best)
        left = following
    return left.select("doc_id", F.col("to").alias("merged_into"), (-F.col("distance")).alias("jaccard"))


def _strongest(hung: DataFrame) -> DataFrame:
    """The strongest link of each document to each smaller one."""
    return hung.groupBy("doc_id", "to").agg(F.min("distance").alias("distance"), F.max("moved").alias("moved"))


def _between_groups(links: DataFrame) -> DataFrame:
    """The strongest link between each two groups."""
    across = links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "link")
    return across.groupBy("a", "b").agg(F.min("link").alias("link"))


def _follow(choices: DataFrame) -> DataFrame:
    """Where each group ends up by going from choice to choice, for one choice ``(group, to)`` of each.

    Every way ends at two groups that chose each other; the smaller of them names all.
    Each round doubles the steps taken.
    """

    def two_steps(choices: DataFrame) -> DataFrame:
        return choices.join(choices.select(F.col("group").alias("to"), F.col("to").alias("next")), "to")

    mutual = F.col("next") == F.col("group")
    ways = reliable(two_steps(choices).select("group", F.when(mutual, F.least("group", "to")).otherwise(F.col("to")).alias("to")))
    while True:
        further = reliable(two_steps(ways).select("group", F.col("next").alias("to"), (F.col("next") != F.col("to")).alias("moved")))
        discard(ways)
        ways = further
        if ways.where("moved").isEmpty():
            return ways
