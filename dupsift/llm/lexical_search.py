"""Ranked word search: the best documents for each item of a query set.

No index of the documents is built. The terms of all items form one
Aho-Corasick automaton, each with a space on both sides as a guard, so that a
term is found as a whole word only. A pass over the documents runs their texts
through the automaton, which counts the terms of all items at once. Each term
leads to the items that hold it, and there its weight is added to their scores.

Large query sets are searched in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dupsift.llm.top_scores import TopScores, top_rows
from dupsift.session import discard, reliable

# Letters, digits and everything beyond ASCII belong to terms; A-Z count as a-z.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
BLOCK_BYTES = 4 << 20
# Scores held at a time: items times documents.
_CELLS = 1 << 20


def spaced(text: bytes) -> bytes:
    """A text with its terms lower-cased and all else turned into spaces, one at each end."""
    return b" " + text.translate(_PLAIN) + b" "


def _automaton(terms: list[bytes]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        # Bytes are passed as characters of the same number.
        found.add_word((b" " + term + b" ").decode("latin-1"), number)
    found.make_automaton()
    return found


def count_terms(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """``(doc, n, found, times)`` for every document with a term: all its terms, and which of ``terms`` it holds how often."""
    words = docs.sparkSession.sparkContext.broadcast(terms)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(words.value)
        for batch in batches:
            lengths, found, times = [], [], []
            for text in batch.column(1):
                plain = spaced(text.as_py() or b"")
                counts = Counter(map(itemgetter(1), automaton.iter(plain.decode("latin-1"))))
                lengths.append(len(plain.split()))
                found.append(list(counts.keys()))
                times.append(list(counts.values()))
            columns = [pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc", "n", "found", "times"])

    return docs.mapInArrow(scan, "doc bigint, n bigint, found array<int>, times array<bigint>").where("n > 0")


def _search(docs: DataFrame, items: list[tuple[int, set[bytes]]], keep: int) -> DataFrame:
    """``(item, doc, score)``: a short list of the best documents from each task."""
    terms = sorted(set().union(*(held for _, held in items)))
    counted = reliable(count_terms(docs, terms))
    n_docs, n_terms = counted.agg(F.count("doc"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(counted.select(F.explode("found").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(terms))], np.int64)
    # The items of term t are item_of[first[t]:first[t + 1]].
    number = {term: t for t, term in enumerate(terms)}
    pairs = sorted((number[term], i) for i, (_, held) in enumerate(items) for term in held)
    item_of = np.array([i for _, i in pairs], np.int64)
    first = np.searchsorted(np.array([t for t, _ in pairs]), np.arange(len(terms) + 1))
    names = np.array([name for name, _ in items], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((weights, item_of, first, names))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, item_of, first, names = shared.value
        best, step = TopScores(len(names), keep), max(1, _CELLS // len(names))
        for batch in (b.slice(at, step) for b in batches for at in range(0, b.num_rows, step)):
            doc, n, found, times = batch.columns
            length = np.array([50 + 50 * x * n_docs // n_terms for x in n.to_pylist()], np.int64)
            row = np.repeat(np.arange(batch.num_rows), found.value_lengths().to_numpy())
            term, tf = found.flatten().to_numpy(), times.flatten().to_numpy()
            gain = weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * length[row]))
            # Each count goes to every item that holds its term.
            spread = first[term + 1] - first[term]
            ends = np.cumsum(spread)
            at = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - spread - first[term], spread)
            scores = np.zeros((len(names), batch.num_rows), np.int64)
            np.add.at(scores, (item_of[at], np.repeat(row, spread)), np.repeat(gain, spread))
            best.offer(scores, doc.to_numpy(), scores > 0)
        item, score, doc = best.found()
        yield pa.RecordBatch.from_arrays([pa.array(names[item]), pa.array(doc), pa.array(score)], ["item", "doc", "score"])

    short = reliable(counted.mapInArrow(rank, "item bigint, doc bigint, score bigint"))
    discard(counted)
    return short


def search(
    docs: DataFrame,
    items: DataFrame,
    keep: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``(item, rank, doc, score)``: the ``keep`` best documents for each item, those with a score above 0.

    Terms are runs of letters, digits and characters beyond ASCII. Rare terms
    weigh more, repeats count less each time, and long documents need more of
    them. Equal scores come by ascending id. Texts without a term, nulls
    included, neither count nor appear. Ids are whole numbers; rows without one
    take no part. Repeated documents count and appear one by one; items that
    share an id are searched as one.
    """
    rows = docs.select(F.col(f"`{id_col}`").cast("bigint").alias("doc"), F.col(f"`{text_col}`").cast("binary")).where("doc IS NOT NULL")
    asked = items.select(F.col(f"`{item_col}`").cast("bigint").alias("item"), F.col(f"`{item_text_col}`").cast("binary").alias("text"))
    asked = asked.where("item IS NOT NULL AND text IS NOT NULL")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = []
    for block in range(blocks):
        terms: dict[int, set[bytes]] = {}
        for item, text in asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toLocalIterator():
            terms.setdefault(item, set()).update(spaced(bytes(text)).split())
        if any(terms.values()):
            found.append(_search(rows, [(i, t) for i, t in terms.items() if t], keep))
    if not found:
        return docs.sparkSession.createDataFrame([], "item bigint, rank int, doc bigint, score bigint")
    return top_rows(reduce(DataFrame.unionAll, found), ["item"], keep, "score", "doc").select("item", "rank", "doc", "score")
