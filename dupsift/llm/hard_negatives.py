"""Hard negatives: rows of another label that are nearly as close to an anchor as its own kind.

Closeness is the exact inner product of whole-number vectors. Candidates are
packed: their components are biased until none is negative, and those of
several candidates are put side by side into the fields of one wide integer.
One multiplication by an anchor's component then serves them all, and the
finished sums are taken apart into exact scores. Integers of up to 53 bits are
held in doubles, for which matrix products are fastest; vectors that need more
get integers without a limit.

Anchors are searched in blocks of bounded size, each against all rows: first
for the nearest of the same label, then for the negatives below those.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dupsift.llm.top_scores import TopScores, top_rows
from dupsift.session import reliable

EXACT_BITS = 53
# Bytes of anchor vectors sent to the tasks at a time.
BLOCK_BYTES = 4 << 20
# Candidates scored at a time.
_ROWS = 1024


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def _matrix(vectors: pa.Array, width: int, scale: int) -> np.ndarray:
    """Whole-number components, one row for each vector; missing ones at the end are 0."""
    lengths = vectors.value_lengths().to_numpy()
    row = np.repeat(np.arange(len(vectors)), lengths)
    column = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.zeros((len(vectors), width))
    inside = column < width
    out[row[inside], column[inside]] = np.floor(vectors.flatten().to_numpy().astype(np.float64)[inside] * scale)
    return out


def packed_scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products, a row for each anchor and a column for each candidate.

    Both hold whole numbers as doubles. Scores beyond 64 bits raise OverflowError.
    """
    n, width = candidates.shape
    most_a, most_c = int(np.abs(anchors).max(initial=0)), int(np.abs(candidates).max(initial=0))
    field = max(1, (width * 2 * most_a * 2 * most_c).bit_length())
    if field > EXACT_BITS:
        whole = np.frompyfunc(int, 1, 1)
        anchors, candidates = whole(anchors), whole(candidates)
    a, c = anchors + most_a, candidates + most_c
    fields = max(1, EXACT_BITS // field)
    packed = np.zeros((-(-n // fields), width), c.dtype)
    for f in range(fields):
        part = c[f::fields]
        packed[: len(part)] += part * (1 << (f * field))
    sums = a @ packed.T
    if field <= EXACT_BITS:
        a, c, sums = a.astype(np.int64), c.astype(np.int64), sums.astype(np.int64)
    scores = np.empty((len(a), n), sums.dtype)
    for f in range(fields):
        scores[:, f::fields] = (sums[:, : len(c[f::fields])] >> (f * field)) & ((1 << field) - 1)
    # Take off what the biases added.
    scores -= most_a * c.sum(axis=1) + most_c * a.sum(axis=1)[:, None] - width * most_a * most_c
    return scores.astype(np.int64)


def _best(rows: DataFrame, anchors: dict[str, np.ndarray], bands: np.ndarray | None, keep: int, scale: int) -> DataFrame:
    """``(anchor, place, id, score)``: a short list of each anchor's best rows from each task.

    Without ``bands``, the nearest other rows of its label, at place 0. Else the
    nearest rows of other labels whose score lies in ``bands[anchor, place]``.
    """
    shared = rows.sparkSession.sparkContext.broadcast((anchors, bands))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, bands = shared.value
        best = [TopScores(len(anchors["id"]), keep) for _ in range(1 if bands is None else bands.shape[1])]
        for batch in (b.slice(at, _ROWS) for b in batches for at in range(0, b.num_rows, _ROWS)):
            ids, labels = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            scores = packed_scores(anchors["vector"], _matrix(batch.column(2), anchors["vector"].shape[1], scale))
            alike = labels == anchors["label"][:, None]
            if bands is None:
                best[0].offer(scores, ids, alike & (ids != anchors["id"][:, None]))
            else:
                for place, top in enumerate(best):
                    low, high = bands[:, place, 0, None], bands[:, place, 1, None]
                    top.offer(scores, ids, ~alike & (scores >= low) & (scores <= high))
        for place, top in enumerate(best):
            anchor, score, found = top.found()
            columns = [pa.array(anchor, pa.int32()), pa.array(np.full(len(anchor), place), pa.int32()), pa.array(found), pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, ["anchor", "place", "id", "score"])

    short = rows.mapInArrow(scan, "anchor int, place int, id bigint, score bigint")
    return reliable(top_rows(short, ["anchor", "place"], keep, "score", "id"))


def mine_hard_negatives(
    rows: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    band: tuple[int, int] = (50, 95),
    scale: int = 256,
    id_col: str = "id",
    vector_col: str = "vector",
    label_col: str = "label",
) -> DataFrame:
    """``(anchor, positive, rank, negative, positive_score, negative_score)``.

    ``anchors`` are some of ``rows``. An anchor's positives are its nearest
    other rows of the same label; the negatives of each are the nearest rows of
    other labels whose score is within ``band`` per cent of the positive's.
    Equal scores come by ascending id. Scores are inner products of
    ``floor(scale * component)``; a short vector's missing components are 0.

    Rows with a null id, a null label or a vector that is not ``usable`` take no
    part. Rows that share an id each count as a candidate; none is a positive
    of its own id, and as an anchor the id is searched once.
    """
    names = {id_col: "id", label_col: "label", vector_col: "vector"}

    def prepared(df: DataFrame) -> DataFrame:
        chosen = df.select(*[F.col(f"`{c}`").alias(n) for c, n in names.items()]).where("id IS NOT NULL AND label IS NOT NULL")
        return chosen.where(usable(F.col("vector"))).withColumns({"id": F.col("id").cast("bigint"), "label": F.col("label").cast("bigint")})

    rows, anchors = prepared(rows), prepared(anchors)
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    blocks = anchors.count() * 8 * width // BLOCK_BYTES + 1
    found = []
    for block in range(blocks):
        picked = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).dropDuplicates(["id"]).toArrow()
        if not picked.num_rows:
            continue
        picked = picked.combine_chunks()
        vectors = picked["vector"].combine_chunks()
        asked = {"id": picked["id"].to_numpy(), "label": picked["label"].to_numpy(), "vector": _matrix(vectors, width, scale)}
        near = _best(rows, asked, None, positives, scale)
        # An empty band for positives that an anchor lacks.
        bands = np.tile(np.array([1, 0]), (len(asked["id"]), positives, 1))
        for r in near.toLocalIterator():
            bands[r["anchor"], r["rank"] - 1] = -(-band[0] * r["score"] // 100), band[1] * r["score"] // 100
        far = _best(rows, asked, bands, negatives, scale).withColumnsRenamed({"id": "negative", "score": "negative_score"})
        ids = rows.sparkSession.createDataFrame(list(enumerate(asked["id"].tolist())), "anchor int, anchor_id bigint")
        chosen = near.select("anchor", (F.col("rank") - 1).alias("place"), F.col("id").alias("positive"), F.col("score").alias("positive_score"))
        found.append(far.join(chosen, ["anchor", "place"]).join(ids, "anchor"))
    if not found:
        return rows.sparkSession.createDataFrame(
            [], "anchor bigint, positive bigint, rank int, negative bigint, positive_score bigint, negative_score bigint"
        )
    return reduce(DataFrame.unionAll, found).select(
        F.col("anchor_id").alias("anchor"), "positive", "rank", "negative", "positive_score", "negative_score"
    )
