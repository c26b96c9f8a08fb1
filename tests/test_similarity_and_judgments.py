"""Exact and approximate similarity joins, estimates, judgments and the classifier."""

import itertools
from dupsift.operators import judgments as jd


def _sets(spark, rows):
    return spark.createDataFrame([(d, h) for d, hs in rows.items() for h in hs], "doc_id bigint, h bigint")


def _brute(rows, t):
    out = {}
    for a, b in itertools.combinations(sorted(rows), 2):
        j = len(rows[a] & rows[b]) / len(rows[a] | rows[b])
        if j >= t:
            out[(a, b)] = j
    return out


def _crowds():
    """Two templates with edited copies, exact copies, and documents that share little."""
    pages = set(range(40)), set(range(30, 80))
    rows = {100 * k + i: page - {min(page) + i} | {1000 + 100 * k + i} for k, page in enumerate(pages) for i in range(30)}
    rows |= {300 + i: set(pages[0]) for i in range(12)} | {400 + i: {0, 1, 35, 5000 + i} for i in range(10)}
    return rows | {500: {7, 8, 9}, 501: {7, 8, 9}, 502: {7, 8}}


def test_majority_labels_and_ties(spark):
    # Made-up judgments: a tie, a reversed pair, a double submit and a skipped row.
    rows = [
        (1, 10, 20, "x", 1), (1, 10, 20, "x", 1), (2, 20, 10, "y", 0), (3, 10, 20, "z", 1),
        (4, 30, 40, "x", 1), (5, 40, 30, "y", 0), (6, 50, 50, "x", None),
    ]
    df = spark.createDataFrame(rows, "judgment_id bigint, doc_a bigint, doc_b bigint, annotator string, label int")
    got = sorted(map(tuple, jd.judged_pair_majority(df).collect()))
    assert got == [(10, 20, 3, 2, 1), (30, 40, 2, 1, None)]


def test_best_threshold_prefers_smaller_on_ties(spark):
    scored = spark.createDataFrame(
        [(0.9, 1), (0.8, 1), (0.5, 0), (0.4, 1), (0.1, 0)], "similarity double, label int"
    )
    row = jd.best_threshold(scored).first()
    assert (row.threshold, round(row.f1, 6), row.pairs) == (0.4, round(6 / 7, 6), 5)


def test_confusion_counts(spark):
    scored = spark.createDataFrame([(True, 1), (True, 0), (False, 1), (False, 0), (False, 0)], "predicted boolean, label int")
    assert tuple(jd.confusion(scored).first()) == (1, 1, 1, 2, 0.5, 0.5)
