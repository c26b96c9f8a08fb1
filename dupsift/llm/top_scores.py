"""The highest scores of many groups: within a task first, then over all tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LOWEST, _LAST_ID = -(1 << 63) + 1, (1 << 63) - 1
# Tasks whose rows meet in one window first, so that no window sees those of all tasks.
_PARTS = 64


class TopScores:
    """The ``keep`` highest scores of each group so far; equal scores by ascending id."""

    def __init__(self, groups: int, keep: int) -> None:
        self.scores = np.full((groups, keep), _LOWEST)
        self.ids = np.full((groups, keep), _LAST_ID)

    def offer(self, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        """Take in a block of rows: ``scores`` and ``allowed`` have a row for each group and a column for each id."""
        last, last_id = self.scores[:, -1:], self.ids[:, -1:]
        group, row = np.nonzero(allowed & ((scores > last) | ((scores == last) & (ids < last_id))))
        if not len(group):
            return
        groups, keep = self.scores.shape
        group = np.r_[np.repeat(np.arange(groups), keep), group]
        score = np.r_[self.scores.ravel(), scores[group[groups * keep :], row]]
        named = np.r_[self.ids.ravel(), ids[row]]
        order = np.lexsort((named, -score, group))
        place = np.arange(len(order)) - np.searchsorted(group[order], group[order])
        best = order[place < keep]
        self.scores, self.ids = score[best].reshape(groups, keep), named[best].reshape(groups, keep)

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(group, score, id)`` of everything kept."""
        group, place = np.nonzero(self.scores > _LOWEST)
        return group, self.scores[group, place], self.ids[group, place]


def top_rows(rows: DataFrame, groups: list[str], keep: int, score: str, named: str) -> DataFrame:
    """The ``keep`` rows of each group with the highest ``score``, equal ones by ascending ``named``, with their ``rank``."""
    best_first = [F.col(score).desc(), F.col(named)]
    parts = rows.withColumn("_part", F.spark_partition_id() % _PARTS)
    some = parts.withColumn("rank", F.row_number().over(Window.partitionBy(*groups, "_part").orderBy(*best_first)))
    few = some.where(F.col("rank") <= keep).drop("_part", "rank")
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*best_first)))
    return ranked.where(F.col("rank") <= keep)
