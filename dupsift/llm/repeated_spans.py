"""Removal of long passages that occur more than once, by sorting suffixes.

A suffix is compared over its first ``LENGTH`` bytes, in two tokens of half
that length; a token is the fingerprint of its bytes. Suffixes are spread over
tasks by sampled splitters on their leading tokens, sorted inside each task
token by token, and compared with their neighbours. A group of equal suffixes
may go on in the next task, so the ends of all tasks are compared as well.

Sorting every suffix of a corpus would multiply its size, so it is done in
two passes. Each window of ``LENGTH`` bytes holds one anchor: the half-length
token inside it with the smallest fingerprint. Equal windows have equal
anchors at equal places. The first pass sorts only anchors, each with a
fingerprint of the whole stretch of text whose windows it stands for: anchors
that occur once rule out their windows, and equal stretches are repeats as a
whole. The second pass sorts the single suffixes of stretches that share an
anchor and still differ somewhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dupsift.llm.word_hashes import mixed, powers, text_groups
from dupsift.session import discard, reliable

LENGTH = 400
HALF = LENGTH // 2
_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))
_KEYS = "lead bigint, rest bigint"


class _Fingerprints:
    """Fingerprints of any stretch of a buffer from running sums."""

    def __init__(self) -> None:
        self._up = self._down = np.zeros(0, np.uint64)

    def read(self, data: np.ndarray) -> None:
        if len(data) + 1 > len(self._up):
            self._up, self._down = powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self._up[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray | slice, length: int) -> np.ndarray:
        """Fingerprint of ``length`` bytes from each start."""
        if isinstance(starts, slice):
            n = len(self._sums) - length
            return mixed((self._sums[length:] - self._sums[:n]) * self._down[:n]) if n > 0 else np.zeros(0, np.uint64)
        return mixed((self._sums[starts + length] - self._sums[starts]) * self._down[starts])


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, from running minima of blocks in both directions."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    onward = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], onward[width - 1 : width - 1 + n])


def anchored_stretches(prints: _Fingerprints, data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Per run of windows with one anchor: text number, first window, windows, and both keys."""
    empty = {k: np.zeros(0, np.int64) for k in ("text", "start", "windows", "lead", "rest")}
    if len(data) < LENGTH:
        return empty
    prints.read(data)
    tokens = prints.of(slice(None), HALF)
    # The place in the low half makes the leftmost of equal tokens the smallest.
    ranked = (tokens & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(tokens), dtype=np.uint64)
    anchors = (_sliding_minimum(ranked, LENGTH - HALF + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    edges = np.zeros(len(anchors) + 1, np.int8)
    fits = np.diff(offsets) >= LENGTH
    np.add.at(edges, offsets[:-1][fits], 1)
    np.add.at(edges, offsets[1:][fits] - LENGTH + 1, -1)
    windows = np.flatnonzero(np.cumsum(edges[:-1], dtype=np.int8))
    if not len(windows):
        return empty
    at = anchors[windows]
    first = np.flatnonzero(np.r_[True, (np.diff(at) != 0) | (np.diff(windows) != 1)])
    start, last, anchor = windows[first], windows[np.r_[first[1:], len(windows)] - 1], at[first]
    shape = ((last - start) * LENGTH + anchor - start).astype(np.uint64)
    # Both end windows overlap or touch, so together they cover the stretch.
    rest = mixed(mixed(prints.of(start, LENGTH) + shape) + prints.of(last, LENGTH))
    text = np.searchsorted(offsets, start, "right") - 1
    return {"text": text, "start": start - offsets[text], "windows": last - start + 1, "lead": tokens[anchor].view(np.int64), "rest": rest.view(np.int64)}


def multikey_order(tokens: list[np.ndarray]) -> np.ndarray:
    """The order of rows by their tokens: quicksort on the first, then each tied run on the next."""
    order = np.argsort(tokens[0])
    for depth in range(1, len(tokens)):
        tied = np.zeros(len(order) + 1, bool)
        tied[1:-1] = np.logical_and.reduce([t[order][1:] == t[order][:-1] for t in tokens[:depth]])
        rows = np.flatnonzero(tied[1:] | tied[:-1])
        run = np.cumsum(~tied[:-1])[rows]
        order[rows] = order[rows][np.lexsort((tokens[depth][order[rows]], run))]
    return order


def _neighbours(rows: DataFrame, payload: str) -> DataFrame:
    """Rows whose ``lead`` occurs again, with ``twin`` (``rest`` recurs with it), ``opens``
    (first of its equals in its task) and ``varied`` (its lead has other rests as well)."""
    spark = rows.sparkSession
    names = [f.split()[0] for f in f"{payload}, {_KEYS}".split(", ")]
    # Ties go by document and place, so even one suffix repeated everywhere spreads over tasks.
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.select(*names).repartitionByRange(buckets, "lead", "rest", "id", "start")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = pa.Table.from_batches(batches, schema=None) if (batches := list(batches)) else None
        if whole is None or not whole.num_rows:
            return
        lead, rest = (np.array(whole.column(k), np.int64) for k in ("lead", "rest"))
        order = multikey_order([lead, rest])
        lead, rest = lead[order], rest[order]
        same_lead = np.r_[False, lead[1:] == lead[:-1], False]
        same_both = same_lead & np.r_[False, rest[1:] == rest[:-1], False]
        run = np.cumsum(~same_lead[:-1]) - 1
        kinds = np.bincount(run, ~same_both[:-1])
        end = np.zeros(len(lead), bool)
        end[[0, -1]] = True
        outer = (run == 0) | (run == run[-1])
        keep = np.flatnonzero(same_lead[1:] | same_lead[:-1] | outer)
        flags = {
            "again": same_lead[1:] | same_lead[:-1], "twin": same_both[1:] | same_both[:-1],
            "opens": ~same_both[:-1], "varied": (kinds[run] > 1) | outer, "end": end,
        }
        table = whole.take(pa.array(order[keep]))
        for name, flag in flags.items():
            table = table.append_column(name, pa.array(flag[keep]))
        yield from table.to_batches()

    flags = "again boolean, twin boolean, opens boolean, varied boolean, end boolean"
    sorted_rows = reliable(ranged.mapInArrow(compare, f"{payload}, {_KEYS}, {flags}").withColumn("bucket", F.spark_partition_id()))
    # Two rows a task: which keys go on from one task into the next.
    ends = sorted_rows.where("end").select("lead", "rest", "bucket")
    leads = ends.groupBy("lead").agg(F.countDistinct("bucket").alias("n")).where("n > 1").select("lead", F.lit(True).alias("_lead_on"))
    both = ends.groupBy("lead", "rest").agg(F.countDistinct("bucket").alias("n")).where("n > 1").select("lead", "rest", F.lit(True).alias("_both_on"))
    return (
        sorted_rows.join(F.broadcast(leads), "lead", "left")
        .join(F.broadcast(both), ["lead", "rest"], "left")
        .where(F.col("again") | F.col("_lead_on"))
        .withColumn("twin", F.col("twin") | F.coalesce("_both_on", F.lit(False)))
        .drop("_lead_on", "_both_on", "again", "end", "bucket")
    )


def _from_texts(columns: Callable[[_Fingerprints, pa.RecordBatch, int, int, np.ndarray, np.ndarray], pa.RecordBatch], text_at: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints = _Fingerprints()
        for batch in batches:
            for first, last, data, offsets in text_groups(batch, text_at):
                yield columns(prints, batch, first, last, data, offsets)

    return read


def remove_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_bytes, n_removed, n_spans, kept)`` for every row.

    Texts are taken as UTF-8 bytes; null is empty. A byte is removed when it
    lies in a string of ``LENGTH`` bytes that also starts anywhere else, in
    this text or another, overlaps included. All strings are judged on the
    input, so every copy goes. ``kept`` is what is left, as bytes, since a cut can fall inside a
    character. Shorter texts stay whole. Repeated rows are copies of each other.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    # Ids can repeat, so a text is known by its id and its hash.
    rows = rows.select("id", F.xxhash64("text").alias("hash"), "text")
    kind = rows.schema["id"].dataType.simpleString()

    def stretches(prints, batch, first, last, data, offsets):
        found = anchored_stretches(prints, data, offsets)
        text = pa.array(found["text"] + first)
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(text), batch.column(1).take(text), *(pa.array(found[k].astype(t)) for k, t in (("start", np.int32), ("windows", np.int32), ("lead", np.int64), ("rest", np.int64)))],
            ["id", "hash", "start", "windows", "lead", "rest"],
        )

    payload = f"id {kind}, hash bigint, start int, windows int"
    anchors = reliable(rows.where(F.octet_length("text") >= LENGTH).mapInArrow(_from_texts(stretches, 2), f"{payload}, {_KEYS}"))
    shared = reliable(_neighbours(anchors, payload))
    discard(anchors)
    whole = shared.where("twin").select("id", "hash", "start", (F.col("start") + F.col("windows") - 1 + LENGTH).alias("end"))
    open_ones = (
        shared.where("varied AND (opens OR NOT twin)")
        .groupBy("id", "hash")
        .agg(F.sort_array(F.collect_set(F.struct("start", "windows"))).alias("stretches"))
    )

    def suffixes(prints, batch, first, last, data, offsets):
        prints.read(data)
        lists = batch.column(3).slice(first, last - first)
        text = np.repeat(np.arange(last - first), np.array(lists.value_lengths(), np.int64))
        inner = lists.flatten()
        begin, n = (np.array(inner.field(k), np.int64) for k in (0, 1))
        which = np.repeat(text, n)
        start = np.repeat(begin - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))
        at = start + offsets[:-1][which]
        take = pa.array(which + first)
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(take), batch.column(1).take(take), pa.array(start.astype(np.int32)), pa.array(prints.of(at, HALF).view(np.int64)), pa.array(prints.of(at + HALF, HALF).view(np.int64))],
            ["id", "hash", "start", "lead", "rest"],
        )

    same = lambda a, b: F.col(f"{a}.id").eqNullSafe(F.col(f"{b}.id")) & (F.col(f"{a}.hash") == F.col(f"{b}.hash"))
    with_text = rows.alias("r").join(open_ones.alias("o"), same("r", "o")).select("r.*", "o.stretches")
    payload = f"id {kind}, hash bigint, start int"
    single = reliable(with_text.mapInArrow(_from_texts(suffixes, 2), f"{payload}, {_KEYS}"))
    repeated = _neighbours(single, payload).where("twin").select("id", "hash", "start", (F.col("start") + LENGTH).alias("end"))
    spans = reliable(
        whole.unionAll(repeated).groupBy("id", "hash").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    )
    discard(single, shared)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[], [], [], []]
            for text, spans in zip(batch.column(1), batch.column(2), strict=True):
                data, kept, at, runs = text.as_py().encode("utf-8"), [], 0, 0
                if spans.is_valid:
                    start, end = (np.array(spans.values.field(k), np.int64) for k in (0, 1))
                    reach = np.maximum.accumulate(end)
                    first = np.flatnonzero(np.r_[True, start[1:] > reach[:-1]])
                    runs = len(first)
                    for a, b in zip(start[first].tolist(), reach[np.r_[first[1:], len(start)] - 1].tolist(), strict=True):
                        kept.append(data[at:a])
                        at = b
                kept.append(data[at:])
                left = b"".join(kept)
                for column, value in zip(columns, (len(data), len(data) - len(left), runs, left), strict=True):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True))],
                ["id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    joined = rows.alias("r").join(spans.alias("s"), same("r", "s"), "left").select("r.id", "r.text", "s.spans")
    return joined.mapInArrow(cut, f"id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
