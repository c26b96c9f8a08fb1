"""SimHash near-duplicates: fingerprints and the documents they link.

A fingerprint takes the majority of each bit over the hashes of all word
shingles. Two fingerprints are linked when few bits differ. To find all such
pairs without comparing everything, a fingerprint is cut into segments, few
enough that some segment of a linked pair differs in at most one bit. Every
segment is indexed once per bit with that bit left out, so such a pair meets
in an equality join and is then verified on all 64 bits.

Equal fingerprints are merged first. Index entries with two members, nearly
all of them, are a pair as they stand. Crowded entries are never paired up:
their members are indexed again with every choice of ``max_bits`` bits left
out of the whole fingerprint. Members of such an entry are all linked, so one
edge each to the smallest keeps the components whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dupsift.operators.graph import connected_components
from dupsift.session import discard, reliable

BITS = 64
SEED = 42
# Above this many members an index entry gets the finer index instead of pairs.
PAIRED_MEMBERS = 128
# So many keys of index entries, of 17 bytes each, are sent to all executors at most.
BROADCAST_KEYS = 1 << 20
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of one text as a signed 64-bit number.

    A-Z are lower-cased and words split at ASCII white space. Texts with fewer
    words than a shingle hash as one sequence; without words the result is 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total, ones = len(words) - size + 1, np.zeros(BITS, np.int64)
    for at in range(0, total, _BLOCK):
        part = words[at : at + _BLOCK + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size)), strict=False))
        hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED))), np.uint8)
        ones += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fp)`` for every row; nulls in the text column count as empty texts."""
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["id", "fp"])

    return rows.mapInArrow(compute, f"id {rows.schema['id'].dataType.simpleString()}, fp bigint")


def _segment_entries(fp: Column, segments: int) -> Column:
    """One key per segment and bit left out: the bit's number and the segment without it."""
    width = BITS // segments
    keys = []
    for s in range(segments):
        segment = F.shiftrightunsigned(fp, s * width).bitwiseAND(F.lit((1 << width) - 1))
        for bit in range(width):
            keys.append(F.struct(F.lit(s * width + bit).cast("tinyint").alias("bit"), segment.bitwiseAND(F.lit(~(1 << bit))).alias("rest")))
    return F.array(*keys)


def _differing_bits(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Edges ``(src, dst)`` that connect distinct ``fp`` values at ``max_bits`` or fewer bits.

    Two values are connected through edges exactly when a chain of such close
    values leads from one to the other. ``distinct`` is read several times.
    """
    # With b bits over s segments some segment has at most b // s of them: s = b // 2 + 1 gives at most 1.
    segments = 1
    while max_bits // segments > 1:
        segments *= 2
    entries = distinct.select("fp", F.inline(_segment_entries(F.col("fp"), segments)))
    shared = reliable(
        entries.groupBy("bit", "rest")
        .agg(F.count(F.lit(1)).alias("members"), F.min("fp").alias("src"), F.max("fp").alias("dst"))
        .where("members > 1")
    )
    pairs = shared.where("members = 2").select("src", "dst")
    keys = reliable(shared.where("members > 2").select("bit", "rest", "members"))
    # Few keys have more than two members, so all entries need not move a second time to meet them.
    small_keys = F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys
    several = reliable(entries.join(small_keys, ["bit", "rest"]))
    few = several.where(F.col("members") <= PAIRED_MEMBERS)
    other = few.select("bit", "rest", F.col("fp").alias("dst"))
    # A pair equal in a whole segment meets at each of its bits; it counts at the first one only.
    once = F.expr(f"(shiftrightunsigned(src ^ dst, bit) & 1) = 1 OR bit % {BITS // segments} = 0")
    small = (
        few.withColumnRenamed("fp", "src")
        .join(other, ["bit", "rest"])
        .where((F.col("src") < F.col("dst")) & once & (_differing_bits("src", "dst") <= max_bits))
        .select("src", "dst")
    )
    close = pairs.where(_differing_bits("src", "dst") <= max_bits).unionAll(small).distinct()

    crowded = reliable(several.where(F.col("members") > PAIRED_MEMBERS).select("fp").distinct())
    masks = [_signed(((1 << BITS) - 1) ^ sum(1 << b for b in bits)) for bits in combinations(range(BITS), max_bits)]
    by_mask = crowded.select("fp", F.posexplode(F.array(*[F.lit(m) for m in masks])).alias("which", "mask"))
    fine = by_mask.select("fp", "which", F.col("fp").bitwiseAND(F.col("mask")).alias("rest"))
    hubs = fine.groupBy("which", "rest").agg(F.min("fp").alias("src"), F.count(F.lit(1)).alias("n")).where("n > 1")
    stars = fine.join(hubs, ["which", "rest"]).where("fp != src").select("src", F.col("fp").alias("dst"))
    edges = reliable(close.unionAll(stars.distinct()))
    discard(shared, keys, several, crowded)
    return edges


def simhash_components(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, fp, component)`` for every row of ``docs``.

    ``component`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits. Texts without words share the fingerprint 0
    and link like any other. Rows with a null id are returned and labelled,
    but a null never names a component unless all its ids are null.
    """
    marked = reliable(fingerprints(docs, shingle_words, id_col, text_col))
    distinct = reliable(marked.groupBy("fp").agg(F.min("id").alias("least")))
    edges = fingerprint_links(distinct.select("fp"), max_bits)
    groups = connected_components(edges)
    rooted = reliable(
        distinct.join(groups.withColumnRenamed("component", "root"), F.col("fp") == F.col("node"), "left").select(
            "fp", "least", F.coalesce("root", "fp").alias("root")
        )
    )
    least = reliable(rooted.groupBy("root").agg(F.min("least").alias("component")))
    named = reliable(rooted.join(least, "root").select("fp", "component"))
    discard(distinct, edges, groups, rooted, least)
    return marked.join(named, "fp").select("id", "fp", "component")


def keep_one_of_each(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id.

    Rows that share this id are told apart by a hash of all columns; of fully
    equal rows one stays. Null ids come first.
    """
    keyed = docs.withColumn("_key", F.struct(F.col(f"`{id_col}`").alias("id"), F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]).alias("hash")))
    groups = simhash_components(keyed, shingle_words, max_bits, "_key", text_col)
    first = reliable(groups.where("id = component").select(F.col("id").alias("_key")).distinct())
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")
