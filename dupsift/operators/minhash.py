"""MinHash signatures and signature similarity.

A signature is computed by exploding each document into shingle hashes and
taking one ``min`` per slot in a grouped aggregation keyed by the document
id. Because a document's shingles come from a single input row, the partial
(map-side) aggregate already emits one row per document; only the small
signatures cross the shuffle, never the text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dupsift.config import JOB, NOTEBOOK, MinHashSettings
from dupsift.functions.hashing import (
    MAX_HASH,
    signed_mod_prime,
    to_signed32,
    unsigned_mod_prime,
    wrapping_mul_add,
)
from dupsift.operators.text import shingle_hashes

Coefficients = Sequence[tuple[int, int]]


_PRIME = (1 << 61) - 1


def seeded_coefficients(num_perm: int, seed: int = 0) -> list[tuple[int, int]]:
    """``(a, b)`` pairs drawn from a 48-bit linear congruential generator.

    The same seed always gives the same pairs: 1 <= a < 2^61 - 1 and
    0 <= b < 2^61 - 1, drawn in turn for each slot.
    """
    state = (seed ^ 25214903917) % (1 << 48)

    def bits() -> int:
        nonlocal state
        state = (25214903917 * state + 11) % (1 << 48)
        return state >> 17

    def below(limit: int) -> int:
        # Halve the range by coin tosses until one 31-bit draw can settle the rest.
        low = 0
        while limit >= (1 << 31) - 1:
            half = limit // 2
            if bits() < 1 << 30:
                low += limit - half
            limit = half
        draw = bits()
        while draw >= (1 << 31) - 2:
            draw = bits()
        return low + draw % limit

    return [(1 + below(_PRIME - 1), below(_PRIME)) for _ in range(num_perm)]


def read_coefficients(table: DataFrame, num_perm: int | None = None) -> list[tuple[int, int]]:
    """``(a, b)`` pairs ordered by ``slot`` from a ``(slot, a, b)`` table.

    Slot i of a signature uses the row with ``slot = i``; slots must run
    0 .. n-1 without gaps. With ``num_perm`` only the first slots are read.
    """
    wanted = table if num_perm is None else table.where(F.col("slot") < num_perm)
    rows = wanted.select("slot", "a", "b").orderBy("slot").collect()
    if [r["slot"] for r in rows] != list(range(len(rows))):
        raise ValueError("coefficient slots must be 0 .. n-1 without gaps or repeats")
    pairs = [(int(r["a"]), int(r["b"])) for r in rows]
    if num_perm is not None:
        if num_perm > len(pairs):
            raise ValueError(f"{num_perm} slots asked for, {len(pairs)} coefficients given")
        pairs = pairs[:num_perm]
    return pairs


def slot_value(h: Column, a: int, b: int, settings: MinHashSettings) -> Column:
    """Per-shingle value of one slot, before the minimum is taken."""
    x = wrapping_mul_add(h, a, b)
    if settings.arithmetic == "signed":
        return signed_mod_prime(x)
    return unsigned_mod_prime(x).bitwiseAND(F.lit(MAX_HASH))


def _finish_slot(minimum: Column, settings: MinHashSettings) -> Column:
    if settings.arithmetic == "signed":
        return F.coalesce(to_signed32(minimum), F.lit(settings.placeholder).cast("bigint"))
    return F.coalesce(minimum, F.lit(settings.placeholder).cast("bigint"))


def signature_slots(
    hashes: DataFrame,
    coefficients: Coefficients,
    settings: MinHashSettings = JOB,
    id_col: str = "doc_id",
) -> DataFrame:
    """``(id, n_shingles, s0, s1, ...)`` from ``(id, hash)`` rows, one slot per coefficient.

    Rows with a null hash stand for documents without shingles; their slots
    become the placeholder and ``n_shingles`` is 0.
    """
    h = F.col("hash")
    # Each slot expression sits inside its own min(): the aggregate's generated
    # code is split per function, which keeps every method small enough for the
    # JIT compiler (one fused projection of all slots would not be).
    mins = hashes.groupBy(id_col).agg(
        F.count("hash").alias("n_shingles"),
        *[F.min(slot_value(h, a, b, settings)).alias(f"_m{i}") for i, (a, b) in enumerate(coefficients)],
    )
    return mins.select(
        F.col(id_col),
        "n_shingles",
        *[_finish_slot(F.col(f"_m{i}"), settings).alias(f"s{i}") for i in range(len(coefficients))],
    )


def minhash_slots(
    docs: DataFrame,
    coefficients: Coefficients,
    settings: MinHashSettings = JOB,
    id_col: str = "doc_id",
    text_col: str = "text",
    hash_fn: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """One row per document with its signature as slot columns ``s0 .. s{n-1}``.

    ``hash_fn`` replaces the preset's shingle hash (a column expression with
    values in [-2^31, 2^32), which the wrapping arithmetic requires).
    """
    if len(coefficients) < settings.num_perm:
        raise ValueError(f"{settings.num_perm} slots need as many coefficients, got {len(coefficients)}")
    hashes = shingle_hashes(docs, settings, id_col, text_col, keep_short=True, hash_fn=hash_fn)
    return signature_slots(hashes, list(coefficients)[: settings.num_perm], settings, id_col)


def slots_to_array(slots: DataFrame, n: int, id_col: str = "doc_id") -> DataFrame:
    return slots.select(F.col(id_col), F.array(*[F.col(f"s{i}") for i in range(n)]).alias("signature"))


def minhash_signatures(
    docs: DataFrame,
    coefficients: Coefficients,
    settings: MinHashSettings = JOB,
    id_col: str = "doc_id",
    text_col: str = "text",
    hash_fn: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """``(id, signature ARRAY<BIGINT>)`` for every document, short ones included."""
    slots = minhash_slots(docs, coefficients, settings, id_col, text_col, hash_fn)
    return slots_to_array(slots, settings.num_perm, id_col)


def minhash_signed(docs: DataFrame, coefficients: Coefficients, **kw) -> DataFrame:
    """The job's signature: signed wrap, signed remainder, minimum, then low 32 bits."""
    return minhash_signatures(docs, coefficients, JOB, **kw)


def minhash_unsigned(docs: DataFrame, coefficients: Coefficients, **kw) -> DataFrame:
    """The notebook's signature: unsigned wrap, modulo, low 32 bits, then minimum."""
    return minhash_signatures(docs, coefficients, NOTEBOOK, **kw)


def equal_slot_share(left: Column, right: Column, n: int) -> Column:
    """Share of the first ``n`` slots where two signature arrays agree."""
    agree = [F.when(left.getItem(i) == right.getItem(i), 1).otherwise(0) for i in range(n)]
    total = agree[0]
    for term in agree[1:]:
        total = total + term
    return total.cast("double") / F.lit(float(n))


def signature_similarity(
    pairs: DataFrame,
    signatures: DataFrame,
    left: str = "doc_a",
    right: str = "doc_b",
    id_col: str = "doc_id",
    n: int | None = None,
) -> DataFrame:
    """Estimated Jaccard similarity of id pairs: the share of equal signature slots.

    Pairs whose ids have no signature are dropped (inner joins).
    """
    if n is None:
        n = JOB.num_perm
    sig_l = signatures.select(F.col(id_col).alias(left), F.col("signature").alias("_sl"))
    sig_r = signatures.select(F.col(id_col).alias(right), F.col("signature").alias("_sr"))
    joined = pairs.join(sig_l, left).join(sig_r, right)
    return joined.select(left, right, equal_slot_share(F.col("_sl"), F.col("_sr"), n).alias("similarity"))
