"""Duplicates chosen by pivots instead of chains.

Connected components join two documents through any chain of similar ones, so
a cluster's ends can differ widely. Here every removed document is close to one
that stays: taken by ascending id, a document goes if a smaller one that stays
is close to it. This is done for all documents at once, in rounds: whoever has
no smaller neighbour left stays, and its neighbours go.

``remove_in_buckets`` finds the close documents itself, batch by batch, and so
without comparing all members of a large bucket with each other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dupsift.operators.similarity import array_jaccard, pairs_in_groups
from dupsift.session import discard, reliable

# Documents in the first batch. Every further batch is as large as all before it.
FIRST_BATCH = 2_000


def remove_by_pivots(links: DataFrame) -> DataFrame:
    """``(doc_id, kept_id, jaccard)`` for every removed document, from links ``(src < dst, jaccard)``.

    ``kept_id`` is the smallest staying document that is close to it. No two
    documents that stay are linked. Each round settles at least the smallest id
    of every group of linked documents that are still open.
    """
    links = reliable(links)
    left, removed = links.select("src", "dst"), []
    while not left.isEmpty():
        held_up = left.select(F.col("dst").alias("src"))
        gone = reliable(left.join(held_up, "src", "left_anti").select(F.col("dst").alias("doc_id")).distinct())
        following = reliable(
            left.join(gone.withColumnRenamed("doc_id", "src"), "src", "left_anti").join(
                gone.withColumnRenamed("doc_id", "dst"), "dst", "left_anti"
            )
        )
        discard(left)
        removed.append(gone)
        left = following
    if not removed:
        return links.select(F.col("dst").alias("doc_id"), F.col("src").alias("kept_id"), "jaccard")
    out = reliable(reduce(DataFrame.unionAll, removed))
    discard(*removed)
    near = links.join(out.withColumnRenamed("doc_id", "dst"), "dst", "left_semi")
    stays = near.join(out.withColumnRenamed("doc_id", "src"), "src", "left_anti")
    return _first_kept(stays)


def _first_kept(links: DataFrame) -> DataFrame:
    """``(doc_id, kept_id, jaccard)``: the smallest src of each dst."""
    first = links.groupBy("dst").agg(F.min(F.struct("src", "jaccard")).alias("_k"))
    return first.select(F.col("dst").alias("doc_id"), F.col("_k.src").alias("kept_id"), F.col("_k.jaccard").alias("jaccard"))


def remove_in_buckets(members: DataFrame, keys: list[str], arrays: DataFrame, threshold: float) -> DataFrame:
    """``remove_by_pivots`` for documents that are close if they share a bucket and reach ``threshold`` in similarity.

    ``members`` has a row ``(doc_id, *keys)`` for each document and bucket,
    ``arrays`` each document's shingle digests ``(doc_id, s)``; both are stored
    tables. Documents come in batches by ascending id. A batch first loses those
    close to a document that stays from an earlier batch, and only the rest are
    compared with each other. So a large bucket of similar documents costs its
    members times the few that stay, not every pair of members.
    """
    ids = members.select("doc_id").distinct()
    count, limits, part = ids.count(), [], FIRST_BATCH
    while part < count:
        limits.append(part / count)
        part *= 2
    limits = sorted({int(x) for x in ids.approxQuantile("doc_id", limits, 0.1 * limits[0])}) if limits else []
    staying, removed = [], []
    for low, high in zip([None, *limits], [*limits, None], strict=True):
        so_far = F.lit(True) if high is None else F.col("doc_id") <= high
        new = so_far if low is None else so_far & (F.col("doc_id") > low)
        batch = members.where(new)
        if staying:
            stay = reduce(DataFrame.unionAll, staying).withColumnRenamed("doc_id", "src")
            met = batch.withColumnRenamed("doc_id", "dst").join(stay, keys).select("src", "dst")
            near = array_jaccard(met, arrays.where(so_far), at_least=threshold)
            removed.append(reliable(_first_kept(near)))
            batch = reliable(batch.join(removed[-1], "doc_id", "left_anti"))
        sizes = reliable(batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("size")).where("size > 1"))
        met = pairs_in_groups(batch.join(sizes, keys), keys, "size").select(F.col("a.doc_id").alias("src"), F.col("b.doc_id").alias("dst"))
        removed.append(reliable(remove_by_pivots(array_jaccard(met, arrays.where(new), at_least=threshold))))
        staying.append(reliable(batch.join(removed[-1], "doc_id", "left_anti")))
    return reduce(DataFrame.unionAll, removed)
