"""Benchmark decontamination with spaced seeds.

A spaced seed hashes the words of a window at fixed positions and ignores the
others, so a window still matches when ignored words were replaced. Seeds of
the benchmark meet seeds of the corpus in an equality join; around each hit
the words of both texts are compared in place, and the overlap counts when it
is long enough and enough of its words agree.

Corpus seeds are first tested against a filter of fixed size that holds all
benchmark seeds, so only likely hits are shuffled. The filter may pass a
stranger, which the join then drops; it never loses a hit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dupsift.llm.word_hashes import WordHasher, mixed, text_groups, word_bounds
from dupsift.session import discard, reliable

# Each mask compares the words marked 1. All span 12 words and compare 6 of them.
MASKS = ("110010100011", "101101000101", "110100110001", "111001001001")
SPAN = len(MASKS[0])
FILTER_BITS = 24
# Words kept on both sides of a run of hits, for the comparison.
CONTEXT = 48
MIN_OVERLAP = 13
MIN_AGREEMENT = 0.8


def seed_hashes(words: np.ndarray) -> np.ndarray:
    """One row of hashes per mask, one column per window of ``SPAN`` words."""
    n = max(len(words) - SPAN + 1, 0)
    out = np.zeros((len(MASKS), n), np.uint64)
    for row, mask in zip(out, MASKS, strict=True):
        for i in (i for i, c in enumerate(mask) if c == "1"):
            row *= np.uint64(0x9E3779B97F4A7C15)
            row += words[i : i + n]
    return mixed(out + np.arange(1, len(MASKS) + 1, dtype=np.uint64)[:, None])


def _slots(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    size = np.uint64((1 << FILTER_BITS) - 1)
    return (hashes & size).astype(np.int64), ((hashes >> np.uint64(32)) & size).astype(np.int64)


def _benchmark_words(benchmark: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(item, words)``: each benchmark text as word hashes."""
    rows = benchmark.select(F.col(f"`{id_col}`").alias("item"), F.col(f"`{text_col}`").alias("text"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(lower=True)
        for batch in batches:
            for first, last, data, offsets in text_groups(batch, 1):
                starts, words_at = word_bounds(data, offsets)
                lists = pa.ListArray.from_arrays(words_at.astype(np.int32), hasher(data, starts).view(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), lists], ["item", "words"])

    return rows.mapInArrow(read, f"item {rows.schema['item'].dataType.simpleString()}, words array<bigint>")


def _benchmark_seeds(items: DataFrame) -> DataFrame:
    """``(item, at, seed)`` for every window and mask of the benchmark."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, words in zip(batch.column(0), batch.column(1), strict=True):
                seeds = seed_hashes(np.array(words.values, np.int64).view(np.uint64))
                at = np.tile(np.arange(seeds.shape[1], dtype=np.int32), len(MASKS))
                ids = pa.repeat(item, seeds.size)
                yield pa.RecordBatch.from_arrays([ids, pa.array(at), pa.array(seeds.ravel().view(np.int64))], ["item", "at", "seed"])

    return items.mapInArrow(read, f"item {items.schema['item'].dataType.simpleString()}, at int, seed bigint")


def _filter(seeds: DataFrame) -> np.ndarray:
    """Which filter slots are taken. Its size is fixed, whatever the benchmark's."""
    size = F.lit((1 << FILTER_BITS) - 1)
    taken = seeds.select(
        F.explode(F.array(F.col("seed").bitwiseAND(size), F.shiftrightunsigned("seed", 32).bitwiseAND(size))).alias("slot")
    )
    # Slots become bits of 4,096 words of 4,096 bits each before they leave the executors.
    packed = taken.groupBy((F.col("slot") / 4096).cast("int").alias("word")).agg(
        F.collect_set((F.col("slot") % 4096).cast("short")).alias("bits")
    )
    table = np.zeros(1 << FILTER_BITS, bool)
    for row in packed.toLocalIterator():
        table[row["word"] * 4096 + np.array(row["bits"], np.int64)] = True
    return table


_REGION = "first int, words array<bigint>, hits array<struct<at: int, seed: bigint>>"


def _regions(docs: DataFrame, taken: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """Runs of likely hits with the words around them: ``(doc, first, words, hits)``."""
    rows = docs.select(F.col(f"`{id_col}`").alias("doc"), F.col(f"`{text_col}`").alias("text"))
    table = docs.sparkSession.sparkContext.broadcast(np.packbits(taken))
    hit_type = pa.list_(pa.struct([("at", pa.int32()), ("seed", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taken, hasher = np.unpackbits(table.value).view(bool), WordHasher(lower=True)
        for batch in batches:
            for first, _, data, offsets in text_groups(batch, 1):
                starts, words_at = word_bounds(data, offsets)
                words = hasher(data, starts)
                seeds = seed_hashes(words)
                one, two = _slots(seeds)
                mask, at = np.nonzero(taken[one] & taken[two])
                order = np.argsort(at, kind="stable")
                mask, at = mask[order], at[order]
                doc = np.searchsorted(words_at, at, "right") - 1
                inside = at + SPAN <= words_at[doc + 1]
                mask, at, doc = mask[inside], at[inside], doc[inside]
                if not len(at):
                    continue
                new = np.flatnonzero(np.r_[True, (np.diff(at) > CONTEXT) | (np.diff(doc) > 0)])
                ends = np.r_[new[1:], len(at)]
                columns: list[list] = [[], [], [], []]
                for a, b in zip(new, ends, strict=True):
                    low = max(at[a] - CONTEXT, words_at[doc[a]])
                    high = min(at[b - 1] + SPAN + CONTEXT, words_at[doc[a] + 1])
                    columns[0].append(first + doc[a])
                    columns[1].append(low - words_at[doc[a]])
                    columns[2].append(words[low:high].view(np.int64))
                    columns[3].append([{"at": int(i - low), "seed": int(s)} for i, s in zip(at[a:b], seeds[mask[a:b], at[a:b]].view(np.int64), strict=True)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(columns[0])), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.list_(pa.int64())), pa.array(columns[3], hit_type)],
                    ["doc", "first", "words", "hits"],
                )

    return rows.mapInArrow(scan, f"doc {rows.schema['doc'].dataType.simpleString()}, {_REGION}")


def longest_overlap(doc: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
    """``(start, end, agreeing words)`` of the longest overlap in which ``MIN_AGREEMENT`` of the words agree.

    Word i of ``doc`` lies over word i - ``shift`` of ``item``. Of equally long
    stretches, the one with the most agreeing words wins.
    """
    low, high = max(0, shift), min(len(doc), len(item) + shift)
    if low >= high:
        return low, low, 0
    agreeing = np.r_[0, np.cumsum(doc[low:high] == item[low - shift : high - shift])]
    # A stretch agrees enough when this sum is no lower at its end than at its start.
    sums = 100 * agreeing - round(100 * MIN_AGREEMENT) * np.arange(len(agreeing))
    starts = np.searchsorted(-np.minimum.accumulate(sums), -sums, "left")
    lengths = np.arange(len(sums)) - starts
    longest = np.flatnonzero(lengths == lengths.max())
    end = int(longest[(agreeing[longest] - agreeing[starts[longest]]).argmax()])
    start = int(starts[end])
    return low + start, low + end, int(agreeing[end] - agreeing[start])


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``(doc, item, start, end, agreeing)``: benchmark passages found in ``docs``.

    ``start`` and ``end`` count the document's words. A-Z are lower-cased and
    words split at ASCII white space. An overlap counts from ``MIN_OVERLAP``
    words on, with at least ``MIN_AGREEMENT`` of them equal; items shorter than that, null and
    empty texts give nothing. Repeated rows are reported once per id.
    """
    items = reliable(_benchmark_words(benchmark, item_col, item_text_col))
    seeds = reliable(_benchmark_seeds(items))
    regions = reliable(_regions(docs, _filter(seeds), id_col, text_col))
    hits = regions.select("doc", "first", F.inline("hits"))
    lined_up = reliable(
        hits.withColumnRenamed("at", "doc_at")
        .join(seeds, "seed")
        .select("doc", "first", "item", (F.col("doc_at") - F.col("at")).alias("shift"))
        .distinct()
    )
    texts = items.groupBy("item", "words").agg(F.lit(1)).select("item", F.col("words").alias("item_words"))
    same_doc = F.col("l.doc").eqNullSafe(F.col("r.doc")) & (F.col("l.first") == F.col("r.first"))
    both = (
        lined_up.alias("l")
        .join(regions.select("doc", "first", "words").alias("r"), same_doc)
        .select("l.*", "r.words")
        .alias("b")
        .join(texts.alias("t"), F.col("b.item").eqNullSafe(F.col("t.item")))
        .select("b.*", "t.item_words")
    )
    kinds = f"doc {both.schema['doc'].dataType.simpleString()}, item {both.schema['item'].dataType.simpleString()}"

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = {n: batch.column(i) for i, n in enumerate(batch.schema.names)}
            keep, found = [], []
            for i in range(batch.num_rows):
                doc, item = np.array(column["words"][i].values), np.array(column["item_words"][i].values)
                shift, first = column["shift"][i].as_py(), column["first"][i].as_py()
                start, end, agreeing = longest_overlap(doc, item, shift)
                if end - start >= MIN_OVERLAP:
                    keep.append(i)
                    found.append((first + start, first + end, agreeing))
            columns = [pa.array([f[k] for f in found], pa.int32()) for k in range(3)]
            rows = pa.array(keep, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [column["doc"].take(rows), column["item"].take(rows), *columns], ["doc", "item", "start", "end", "agreeing"]
            )

    overlaps = reliable(both.mapInArrow(verify, f"{kinds}, start int, end int, agreeing int").distinct())
    discard(items, seeds, regions, lined_up)
    return overlaps


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` less every document that holds a benchmark passage; null ids are kept or dropped together."""
    leaks = find_contamination(docs, benchmark, id_col, text_col).select(F.col("doc").alias("_doc")).distinct()
    return docs.join(leaks, F.col(f"`{id_col}`").eqNullSafe(F.col("_doc")), "left_anti")
