"""Connected components with the alternating large-star / small-star method.

Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
Each star step is a grouped ``min`` (partial aggregation, so a hub node costs
one row per map task) joined back to the edges; no neighbourhood is ever
collected into one row. The grouped minimums are written before the join, so
both of its sides come straight from a shuffle and adaptive execution can
split a hub's edges over several tasks. Every round is written as a table to
the shared checkpoint folder and read back, so the plan never grows with the
round count and a lost executor costs at most one round; tables of finished
rounds are deleted.

Two loops are offered:

* ``alternating_rounds`` is the plain loop on the ids as given, with the
  change-based convergence test (a round converges when neither step added a
  directed edge). It reproduces round counts and the round-limited result.
* ``connected_components`` first relabels node ids with a keyed bijection
  (a 4-round Feistel network over 64 bits), runs the loop on the shuffled
  order, and maps labels back to the smallest original id per component.
  Monotone id orders (long paths of rising ids) are the worst case of the
  star method; under a random order it needs few rounds.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dupsift.session import discard, reliable

_LOW32 = (1 << 32) - 1
_FEISTEL_ROUNDS = 4


def _edges(df: DataFrame) -> DataFrame:
    return df.select(F.col("src").cast("bigint").alias("src"), F.col("dst").cast("bigint").alias("dst"))


def large_star(edges: DataFrame) -> DataFrame:
    """One large-star step.

    v is a neighbour of u when (u, v) or (v, u) is an edge; m(u) is the
    smallest of u and its neighbours. Emits (v, m(u)) for every neighbour
    v > u, distinct. Self-loops vanish; every row has src > dst.
    """
    return _large_star(edges)[0]


def _large_star(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The step's result and the stage table that it reads."""
    e = _edges(edges)
    both = e.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionAll(
        e.select(F.col("dst").alias("u"), F.col("src").alias("v"))
    )
    smallest = reliable(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
    attached = both.where(F.col("v") > F.col("u")).join(smallest, "u")
    return attached.select(F.col("v").alias("src"), F.col("m").alias("dst")).distinct(), smallest


def small_star(edges: DataFrame) -> DataFrame:
    """One small-star step.

    Each edge is oriented (larger end u, smaller end); S(u) is the set of
    smaller ends under u and m the smallest of u and S(u). Emits (x, m) for
    every x in {u} and S(u) with x != m, distinct; every row has src > dst.
    """
    return _small_star(edges)[0]


def _small_star(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The step's result and the stage table that it reads."""
    e = _edges(edges)
    oriented = e.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
    smallest = reliable(oriented.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
    attached = oriented.join(smallest, "u").select(F.col("v").alias("src"), F.col("m").alias("dst"))
    centres = smallest.select(F.col("u").alias("src"), F.col("m").alias("dst"))
    return attached.unionAll(centres).where(F.col("src") != F.col("dst")).distinct(), smallest


def _written(step: Callable[[DataFrame], tuple[DataFrame, DataFrame]], edges: DataFrame) -> DataFrame:
    rows, helper = step(edges)
    out = reliable(rows)
    discard(helper)
    return out


def edge_changes(after: DataFrame, before: DataFrame) -> DataFrame:
    """Directed edges of ``after`` absent from ``before`` (distinct rows)."""
    return _edges(after).join(_edges(before), ["src", "dst"], "left_anti").distinct()


@dataclass
class RoundResult:
    edges: DataFrame
    rounds: int
    converged: bool


def alternating_rounds(edges: DataFrame, max_rounds: int | None = 10) -> RoundResult:
    """Run large-star then small-star until a round changes nothing, or ``max_rounds``.

    Starts from ``edges`` exactly as given. ``rounds`` is the number of
    rounds run; when ``converged`` it is the first round that converged.
    With ``max_rounds=None`` the loop runs until it converges.
    """
    current = reliable(_edges(edges))
    for round_no in itertools.count(1):
        if max_rounds is not None and round_no > max_rounds:
            return RoundResult(current, max_rounds, max_rounds == 0)
        large = _written(_large_star, current)
        small = _written(_small_star, large)
        converged = edge_changes(large, current).isEmpty() and edge_changes(small, large).isEmpty()
        discard(current, large)
        current = small
        if converged:
            return RoundResult(current, round_no, True)


# Feistel round keys are the round numbers; the round function is Spark's murmur3 hash.
def _round_function(half: Column, round_no: int) -> Column:
    return F.hash(half, F.lit(round_no)).cast("bigint").bitwiseAND(F.lit(_LOW32))


def scramble_ids(node: Column) -> Column:
    """A bijection of 64-bit ids that spreads any order pseudo-randomly."""
    left = F.shiftrightunsigned(node, 32)
    right = node.bitwiseAND(F.lit(_LOW32))
    for k in range(_FEISTEL_ROUNDS):
        left, right = right, left.bitwiseXOR(_round_function(right, k))
    return F.shiftleft(left, 32).bitwiseOR(right)


def unscramble_ids(node: Column) -> Column:
    """Inverse of ``scramble_ids``."""
    left = F.shiftrightunsigned(node, 32)
    right = node.bitwiseAND(F.lit(_LOW32))
    for k in reversed(range(_FEISTEL_ROUNDS)):
        left, right = right.bitwiseXOR(_round_function(left, k)), left
    return F.shiftleft(left, 32).bitwiseOR(right)


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every src has one dst and no dst is itself a src (a forest of stars)."""
    multi_parent = edges.groupBy("src").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("src")
    chained = edges.select(F.col("dst").alias("src")).join(edges.select("src"), "src", "left_semi")
    return multi_parent.unionAll(chained).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that is not the smallest of its component.

    ``component`` is the smallest node id of the node's connected component.
    Direction, repeats and self-loops in ``edges`` do not matter. ``edges``
    is computed once; the loop runs until the labels are final.
    """
    e = _edges(edges).where(F.col("src") != F.col("dst"))
    current = reliable(
        e.select(
            scramble_ids(F.greatest("src", "dst")).alias("src"), scramble_ids(F.least("src", "dst")).alias("dst")
        ).distinct()
    )
    while not _is_star_forest(current):
        large = _written(_large_star, current)
        small = _written(_small_star, large)
        discard(current, large)
        current = small
    # current: (member, centre) in scrambled ids; map back and take the original minimum.
    members = current.select(unscramble_ids(F.col("src")).alias("node"), F.col("dst").alias("centre"))
    smallest = reliable(
        members.groupBy("centre").agg(F.min("node").alias("least_member"))
        .withColumn("centre_node", unscramble_ids(F.col("centre")))
        .withColumn("component", F.least("least_member", "centre_node"))
    )
    labels = members.join(smallest.select("centre", "component"), "centre").select("node", "component")
    centres = smallest.select(F.col("centre_node").alias("node"), "component")
    out = reliable(labels.unionAll(centres).where(F.col("node") != F.col("component")))
    discard(current, smallest)
    return out


def group_clusters(labels: DataFrame, node_col: str = "node", component_col: str = "component") -> DataFrame:
    """``(component, members)``: one row per component, members ascending, root excluded.

    This puts a whole cluster in one row; use the label table for joins.
    """
    return labels.groupBy(F.col(component_col).alias("component")).agg(
        F.sort_array(F.collect_list(node_col)).alias("members")
    )


def component_sizes(labels: DataFrame) -> DataFrame:
    """``(component, size)``: nodes per component, the root included."""
    return labels.groupBy("component").agg((F.count(F.lit(1)) + 1).alias("size"))
