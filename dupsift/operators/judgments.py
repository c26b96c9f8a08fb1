"""Human pair judgments: cleaning, scoring and threshold fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def unordered_pairs(df: DataFrame, a: str = "doc_a", b: str = "doc_b") -> DataFrame:
    """``df`` with ``doc_a`` the smaller and ``doc_b`` the larger id of each row."""
    return df.withColumns({"doc_a": F.least(a, b), "doc_b": F.greatest(a, b)})


def judged_pair_majority(judgments: DataFrame) -> DataFrame:
    """One majority label per unordered pair.

    Identical rows count once; null labels are ignored. label is 1 when
    positives > votes / 2, 0 when positives < votes / 2, null on a tie.
    """
    counted = judgments.distinct().where(F.col("label").isNotNull())
    pairs = unordered_pairs(counted)
    per_pair = pairs.groupBy("doc_a", "doc_b").agg(
        F.count(F.lit(1)).alias("votes"), F.sum(F.col("label").cast("bigint")).alias("positives")
    )
    twice = F.col("positives") * 2
    label = F.when(twice > F.col("votes"), 1).when(twice < F.col("votes"), 0).cast("int")
    return per_pair.select("doc_a", "doc_b", "votes", "positives", label.alias("label"))


def judged_pairs(judgments: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Majority-labelled pairs fit for scoring: a label, two different ids, both known."""
    majority = judged_pair_majority(judgments).where(F.col("label").isNotNull() & (F.col("doc_a") != F.col("doc_b")))
    known = doc_ids.select(F.col(doc_ids.columns[0]).alias("_id"))
    return majority.join(known.withColumnRenamed("_id", "doc_a"), "doc_a", "left_semi").join(
        known.withColumnRenamed("_id", "doc_b"), "doc_b", "left_semi"
    )


def distinct_known_pairs(judgments: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Distinct unordered pairs of two different ids that both exist, whatever the label."""
    pairs = unordered_pairs(judgments.select("doc_a", "doc_b")).where(F.col("doc_a") != F.col("doc_b")).distinct()
    known = doc_ids.select(F.col(doc_ids.columns[0]).alias("_id"))
    return pairs.join(known.withColumnRenamed("_id", "doc_a"), "doc_a", "left_semi").join(
        known.withColumnRenamed("_id", "doc_b"), "doc_b", "left_semi"
    )


def same_cluster(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """``pairs`` with ``predicted``: whether both documents lie in one cluster.

    ``labels`` has (node, component); a document without a label is its own cluster.
    """
    placed = pairs.join(labels.select(F.col("node").alias("doc_a"), F.col("component").alias("_ca")), "doc_a", "left")
    placed = placed.join(labels.select(F.col("node").alias("doc_b"), F.col("component").alias("_cb")), "doc_b", "left")
    together = F.coalesce("_ca", "doc_a") == F.coalesce("_cb", "doc_b")
    return placed.withColumn("predicted", together).drop("_ca", "_cb")


def confusion(scored: DataFrame, predicted: str = "predicted", label: str = "label") -> DataFrame:
    """One row: tp, fp, fn, tn, precision and recall (null on a zero denominator)."""
    p, y = F.col(predicted), F.col(label) == 1

    def count_if(cond):
        return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)).cast("bigint"), F.lit(0).cast("bigint"))

    counts = scored.agg(
        count_if(p & y).alias("tp"), count_if(p & ~y).alias("fp"), count_if(~p & y).alias("fn"), count_if(~p & ~y).alias("tn")
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select(
        "tp",
        "fp",
        "fn",
        "tn",
        F.when(tp + fp > 0, tp / (tp + fp)).alias("precision"),
        F.when(tp + fn > 0, tp / (tp + fn)).alias("recall"),
    )


def best_threshold(scored: DataFrame, score: str = "similarity", label: str = "label") -> DataFrame:
    """The score threshold t (among the distinct scores) that maximises F1 of
    ``score >= t``; ties to the smaller t. One row: threshold, f1, pairs.

    Pairs are first reduced to one row per distinct score (positives and
    negatives), so the cumulative window runs over the distinct scores only.
    """
    per_score = scored.groupBy(F.col(score).alias("t")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("bigint").alias("neg"),
    )
    at_or_above = Window.orderBy(F.col("t").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy(F.lit(1))
    cum = per_score.select(
        "t",
        F.sum("pos").over(at_or_above).alias("tp"),
        F.sum("neg").over(at_or_above).alias("fp"),
        F.sum("pos").over(everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("p"),
        F.sum(F.col("pos") + F.col("neg"))
        .over(everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("pairs"),
    )
    denom = 2 * F.col("tp") + F.col("fp") + (F.col("p") - F.col("tp"))
    f1 = F.when(denom > 0, 2 * F.col("tp") / denom).otherwise(F.lit(0.0))
    ranked = cum.select(F.col("t").cast("double").alias("threshold"), f1.cast("double").alias("f1"), "pairs")
    return ranked.orderBy(F.col("f1").desc(), F.col("threshold").asc()).limit(1)


def purity_by_size(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(size, pairs, non_duplicates, share, purity)`` of clusters that hold judged pairs.

    ``pairs`` has doc_a, doc_b and a 0/1 label; ``labels`` has (node, component)
    for all members but the smallest. ``share`` is a size's part of all pairs
    labelled 0, ``purity`` the part of its own pairs labelled 1.
    """
    sizes = labels.groupBy("component").agg((F.count(F.lit(1)) + 1).alias("size"))
    everyone = labels.unionAll(sizes.select("component", "component"))
    placed = pairs.join(everyone.toDF("doc_a", "_ca"), "doc_a").join(everyone.toDF("doc_b", "_cb"), "doc_b")
    together = placed.where(F.col("_ca") == F.col("_cb")).join(sizes.withColumnRenamed("component", "_ca"), "_ca")
    different = pairs.where(F.col("label") == 0).count()
    per_size = together.groupBy("size").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(F.col("label") == 0).alias("non_duplicates")
    )
    return per_size.select(
        "size",
        "pairs",
        "non_duplicates",
        F.try_divide("non_duplicates", F.lit(different)).alias("share"),
        (1 - F.col("non_duplicates") / F.col("pairs")).alias("purity"),
    )
