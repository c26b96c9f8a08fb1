"""How much text groups of documents share, whatever documents they cut it into.

Every group gets two summaries of fixed size: a MinHash signature, which finds
the pairs worth a look, and a Theta sketch, from which their overlap is
estimated. Both merge over tasks, so no group's text is ever in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dupsift.config import JOB, MinHashSettings
from dupsift.functions.hashing import to_signed32
from dupsift.operators.lsh import band_key_rows, bucket_stats, key_columns
from dupsift.operators.similarity import pairs_in_groups
from dupsift.operators.text import shingle_hashes
from dupsift.session import reliable

# 120 bands of 2 slots: groups that share 0.2 of their text meet with a probability of 99%.
SLOTS, ROWS = 240, 2
# Slots that look at the same hash of a shingle, each for the value nearest to a point of its own.
POINTS = 16
# Sketches keep 4,096 values; the error of an estimate is 0.8% or less in two cases of three.
SKETCH_BITS = 12


def group_slots(hashes: DataFrame) -> DataFrame:
    """``(doc_id, s0, s1, ...)``: MinHash slots of groups from their ``(doc_id, hash)`` rows.

    Two groups agree in a slot with the probability of their overlap. A slot
    keeps the value nearest to a point, by exclusive or. Values that are near one
    point are far from the others, so a few hashes of each shingle serve all
    slots. Neighbouring slots look at different hashes.
    """
    mixes = SLOTS // POINTS
    mixed = hashes.select("doc_id", *[F.xxhash64(F.lit(k), "hash").alias(f"h{k}") for k in range(mixes)])
    nearest = [F.min(F.col(f"h{i % mixes}").bitwiseXOR(F.shiftleft(F.lit(i // mixes).cast("bigint"), 60))) for i in range(SLOTS)]
    return mixed.groupBy("doc_id").agg(*[to_signed32(m).alias(f"s{i}") for i, m in enumerate(nearest)])


def text_overlap(docs: DataFrame, group_col: str, at_least: float = 0.2, settings: MinHashSettings = JOB) -> DataFrame:
    """``(a, b, overlap)``: pairs of groups, a < b, that share ``at_least`` such a part of their distinct shingles.

    The part is of all shingles that either holds, and estimated. Repeated
    documents change nothing; groups without shingles appear nowhere.
    """
    hashes = shingle_hashes(docs.where(F.col(group_col).isNotNull()), settings, group_col)
    # A document's shingles merge before the shuffle; the same hash in several documents of a group counts once.
    distinct = reliable(hashes.select(F.col(group_col).alias("doc_id"), "hash").distinct())
    bands = reliable(band_key_rows(group_slots(distinct), SLOTS // ROWS, ROWS))
    keys = ["band_idx", *key_columns(ROWS)]
    sizes = reliable(bucket_stats(bands, ROWS).where("size > 1").select(*keys, "size"))
    met = pairs_in_groups(bands.join(sizes, keys), keys, "size")
    pairs = reliable(met.select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct())
    sketches = reliable(distinct.groupBy("doc_id").agg(F.theta_sketch_agg("hash", SKETCH_BITS).alias("s")))
    both = pairs.join(sketches.toDF("a", "_a"), "a").join(sketches.toDF("b", "_b"), "b")
    shared = F.theta_sketch_estimate(F.theta_intersection("_a", "_b"))
    union = F.theta_sketch_estimate(F.theta_union("_a", "_b", SKETCH_BITS))
    return both.select("a", "b", (shared / union).alias("overlap")).where(F.col("overlap") >= at_least)
