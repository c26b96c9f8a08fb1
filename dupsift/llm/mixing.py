"""Mixing sources to target weights.

A source's share of all tokens, raised to an exponent below one and
normalised, is its weight in the mix: small sources gain, large ones yield.
The exponent is found by section search, so that the mix meets an entropy or
a limit on how often any source repeats. The largest source is read once and
every other one as many times as its weight asks, so no document is lost.

The mix is laid out as blocks of a fixed token budget. Every block holds each
source in proportion to its weight, in a pseudo-random order of its own.
Positions come from token counts per source and hash bucket; those are the
only rows that are ordered, so a source with most of the corpus needs no task
of its own.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dupsift.llm.expressions import without, word_array
from dupsift.session import reliable

BUCKETS = 256
_SECTIONS = 8
_SEARCH_STEPS = 7

ADDED = ("n_tokens", "weight", "epoch", "block", "place")


def _profile(shares: DataFrame, exponents: list[float]) -> list[tuple[float, float]]:
    """``(entropy in nats, repeats of the smallest source)`` of the mix under each exponent."""
    sums = []
    for i, a in enumerate(exponents):
        sums += [
            F.sum(F.pow("share", F.lit(a))).alias(f"z{i}"),
            F.sum(F.pow("share", F.lit(a)) * F.ln("share")).alias(f"l{i}"),
        ]
    row = shares.agg(F.min("share").alias("low"), F.max("share").alias("high"), *sums).first()
    return [
        (math.log(row[f"z{i}"]) - a * row[f"l{i}"] / row[f"z{i}"], (row["low"] / row["high"]) ** (a - 1))
        for i, a in enumerate(exponents)
    ]


def find_exponent(shares: DataFrame, target_entropy: float | None = None, max_repeats: float | None = None) -> float:
    """The exponent in [0, 1] closest to 1 that reaches ``target_entropy``, or the
    smallest that keeps every source within ``max_repeats`` passes.

    ``shares`` has one positive ``share`` per source. Both measures fall as the
    exponent rises. An entropy above that of equal weights gives 0, a limit
    below one pass gives 1.
    """
    if (target_entropy is None) == (max_repeats is None):
        raise ValueError("give either target_entropy or max_repeats")
    low, high = 0.0, 1.0
    for _ in range(_SEARCH_STEPS):
        grid = [low + (high - low) * i / _SECTIONS for i in range(_SECTIONS + 1)]
        profile = _profile(shares, grid)
        above = [e >= target_entropy if max_repeats is None else r > max_repeats for e, r in profile]
        first_below = above.index(False) if False in above else _SECTIONS
        low, high = grid[max(first_below - 1, 0)], grid[first_below]
    return low if max_repeats is None else high


def mix_sources(
    docs: DataFrame,
    target_entropy: float | None = None,
    max_repeats: float | None = None,
    block_tokens: int = 1_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """``docs``, each row once per pass of its source, with its place in the mix.

    Adds ``n_tokens`` (words), ``weight`` (the source's share of the mix),
    ``epoch`` (which pass, from 0), ``block`` and ``place``: read blocks in
    order, and a block's rows by ``place``. Input columns of these names are
    replaced. A null source is a source of its own; sources without any token
    and null or empty texts appear once. Repeated ids share their places.
    """
    key = F.shiftrightunsigned(F.xxhash64(F.col(f"`{id_col}`")), 11) / F.lit(float(1 << 53))
    rows = without(docs, *ADDED).withColumns(
        {
            "n_tokens": F.size(word_array(F.col(f"`{text_col}`"))).cast("bigint"),
            "_source": F.col(f"`{source_col}`"),
            "_bucket": F.floor(key * BUCKETS).cast("int"),
            "_within": key * BUCKETS - F.floor(key * BUCKETS),
        }
    )
    counts = reliable(rows.groupBy("_source", "_bucket").agg(F.sum("n_tokens").alias("_tokens")))
    totals = counts.groupBy("_source").agg(F.sum("_tokens").alias("_total"))
    everything = totals.agg(F.sum("_total").alias("all"), F.max("_total").alias("largest")).first()
    grand, largest = everything["all"] or 0, everything["largest"] or 0
    if grand:
        shares = totals.where("_total > 0").select((F.col("_total") / grand).alias("share"))
        exponent = find_exponent(shares, target_entropy, max_repeats)
    else:
        exponent = 1.0
    passes = F.when(F.col("_total") > 0, F.pow(F.col("_total") / max(largest, 1), F.lit(exponent - 1))).otherwise(1.0)
    planned = totals.withColumn("_passes", F.greatest(passes, F.lit(1.0)))
    budget = planned.agg(F.sum(F.col("_total") * F.col("_passes"))).first()[0] or 0.0
    blocks = max(1, math.ceil(budget / block_tokens))
    before = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    places = reliable(
        counts.withColumn("_before", F.coalesce(F.sum("_tokens").over(before), F.lit(0)))
        .alias("c")
        .join(planned.alias("p"), F.col("c._source").eqNullSafe(F.col("p._source")))
        .select(
            F.col("c._source").alias("_s"), F.col("_bucket").alias("_b"), "_before", "_tokens", "_total", "_passes",
            (F.col("_total") * F.col("_passes") / max(budget, 1.0)).alias("weight"),
        )
    )
    position = F.when(
        F.col("_total") > 0, (F.col("_before") + F.col("_within") * F.col("_tokens")) / F.col("_total")
    ).otherwise((F.col("_bucket") + F.col("_within")) / BUCKETS)
    copies = F.greatest(F.ceil(F.col("_passes") - F.col("_position")), F.lit(1)).cast("int")
    placed = (
        rows.join(places, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_bucket") == F.col("_b")))
        .withColumn("_position", position)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), copies - 1)))
    )
    progress = (F.col("epoch") + F.col("_position")) / F.col("_passes")
    return placed.select(
        *[F.col(f"`{c}`") for c in without(docs, *ADDED).columns],
        "n_tokens",
        "weight",
        "epoch",
        F.least(F.floor(progress * blocks), F.lit(blocks - 1)).cast("bigint").alias("block"),
        F.xxhash64(F.col(f"`{id_col}`"), "epoch", F.lit("place")).alias("place"),
    )
