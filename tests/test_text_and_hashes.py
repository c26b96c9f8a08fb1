"""Tokens, shingles, SHA-1 prefixes and MinHash slots on hand-derived values."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dupsift.config import JOB, NOTEBOOK
from dupsift.functions.hashing import (
    MERSENNE_PRIME,
    sha1_hash_signed,
    sha1_hash_unsigned_le,
    signed_mod_prime,
    unsigned_mod_prime,
    wrapping_mul_add,
)
from dupsift.functions.text import alphabetic_tokens, word_tokens
from dupsift.operators.minhash import minhash_signatures
from dupsift.operators.text import shingles, short_documents

TOKEN_CASES = [
    ("", [""], []),
    ("!!!", [], []),
    ("!a b!", ["", "a", "b"], ["a", "b"]),
    ("a_b c", ["a", "b", "c"], ["a_b", "c"]),
    ("Привіт, світе 42", ["Привіт", "світе", "42"], ["Привіт", "світе", "42"]),
    ("м'ята", ["м", "ята"], ["м", "ята"]),
    ("мʼята", ["мʼята"], ["мʼята"]),
    ("м’ята", ["м", "ята"], ["м", "ята"]),
    ("x² ٣", ["x"], ["x²", "٣"]),
    (None, [], []),
]


def test_tokenizers(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TOKEN_CASES], "text string")
    got = df.select(alphabetic_tokens(F.col("text")).alias("a"), word_tokens(F.col("text")).alias("w")).collect()
    for (text, job, notebook), row in zip(TOKEN_CASES, got, strict=True):
        assert row.a == job, text
        assert row.w == notebook, text


def _docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def test_job_shingles_keep_leading_empty_token(spark):
    rows = shingles(_docs(spark, ["a b c d", "a b", "!a b", "red fox, red fox!"]), JOB).collect()
    got = sorted((r.doc_id, r.pos, r.shingle) for r in rows)
    assert got == [
        (0, 0, "a b c"), (0, 1, "b c d"), (2, 0, " a b"),
        (3, 0, "red fox red"), (3, 1, "fox red fox"),
    ]


def test_notebook_shingles_keep_repeats(spark):
    rows = shingles(_docs(spark, ["red fox, red fox!", "one"]), NOTEBOOK).collect()
    assert [r.shingle for r in sorted(rows, key=lambda r: r.pos)] == ["red fox", "fox red", "red fox"]


def test_partial_shingle_when_min_tokens_below_ngram(spark):
    rows = shingles(_docs(spark, ["a b"]), JOB.with_(min_tokens=2)).collect()
    assert [r.shingle for r in rows] == ["a b"]


def test_short_documents_count_leading_empty_token(spark):
    rows = short_documents(_docs(spark, ["", "hi", "!!!", "!a b", None, "one two three"])).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in rows) == [(0, 1), (1, 1), (2, 0), (4, 0)]


def test_sha1_prefixes(spark):
    row = spark.createDataFrame([("abc",)], "s string").select(
        sha1_hash_signed(F.col("s")).alias("job"), sha1_hash_unsigned_le(F.col("s")).alias("nb")
    ).first()
    assert (row.job, row.nb) == (-1449574858, 910072233)


def test_minhash_slots_for_lone_shingle(spark):
    coeffs = [(1, 0), (1 << 32, 5), (1 << 60, 7)]
    one = _docs(spark, ["abc"])
    signed = JOB.with_(ngram_size=1, min_tokens=1, num_perm=3, bands=1, rows=3)
    unsigned = NOTEBOOK.with_(ngram_size=1, min_tokens=1, num_perm=3, bands=1, rows=3)
    assert minhash_signatures(one, coeffs, signed).first().signature == [-1449574858, 3, 10]
    assert minhash_signatures(one, coeffs, unsigned).first().signature == [910072233, 6, 11]


def test_mask_and_minimum_order(spark):
    # Hashes 1 and 2 with a = 2^32 - 2: the job takes the minimum first, the notebook masks first.
    hashes = spark.createDataFrame([(0, 1), (0, 2)], "doc_id bigint, hash bigint")
    from dupsift.operators.minhash import signature_slots

    job = signature_slots(hashes, [((1 << 32) - 2, 0)], JOB.with_(num_perm=1, bands=1, rows=1)).first()
    nb = signature_slots(hashes, [((1 << 32) - 2, 0)], NOTEBOOK.with_(num_perm=1, bands=1, rows=1)).first()
    assert (job.s0, nb.s0) == (-2, 4294967292)


def test_placeholders(spark):
    docs = _docs(spark, ["hi", None])
    coeffs = [(3, 4)] * 32
    assert {tuple(r.signature) for r in minhash_signatures(docs, coeffs, JOB).collect()} == {(-1,) * 32}
    assert {tuple(r.signature) for r in minhash_signatures(docs, coeffs, NOTEBOOK).collect()} == {(4294967295,) * 32}


def _py_wrap(h, a, b):
    x = (h * a + b) & ((1 << 64) - 1)
    return x - (1 << 64) if x >= 1 << 63 else x


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(-(1 << 31), (1 << 32) - 1),
            st.integers(0, MERSENNE_PRIME - 1),
            st.integers(0, MERSENNE_PRIME - 1),
        ),
        min_size=1,
        max_size=40,
    )
)
def test_wrapping_arithmetic_matches_big_integers(spark, cases):
    rows = []
    for h, a, b in cases:
        df = spark.range(1).select(F.lit(h).cast("bigint").alias("h"))
        x = wrapping_mul_add(F.col("h"), a, b)
        rows.append((df.select(x.alias("x"), signed_mod_prime(x).alias("s"), unsigned_mod_prime(x).alias("u")), h, a, b))
    for df, h, a, b in rows:
        got = df.first()
        expected = _py_wrap(h, a, b)
        assert got.x == expected
        signed_rem = abs(expected) % MERSENNE_PRIME * (1 if expected >= 0 else -1)
        assert got.s == signed_rem
        assert got.u == (expected & ((1 << 64) - 1)) % MERSENNE_PRIME


def test_hash_matches_hashlib(spark):
    words = ["", "a b c", "Привіт світе", "emoji 😀 text", " leading"]
    got = spark.createDataFrame([(w,) for w in words], "s string").select(sha1_hash_signed(F.col("s")).alias("h"))
    for w, r in zip(words, got.collect(), strict=True):
        expected = int.from_bytes(hashlib.sha1(w.encode()).digest()[:4], "big", signed=True)
        assert r.h == expected


def test_settings_reject_overfull_bands():
    with pytest.raises(ValueError):
        JOB.with_(bands=12, rows=3)


def test_custom_hash_function_feeds_the_signature(spark):
    docs = _docs(spark, ["a b c d", "a b c d", "x y z"])
    coeffs = [(i + 1, i) for i in range(32)]
    # A made-up 32-bit shingle hash: the shingle's length.
    sigs = minhash_signatures(docs, coeffs, JOB, hash_fn=lambda s: F.length(s)).collect()
    by_id = {r.doc_id: r.signature for r in sigs}
    assert by_id[0] == by_id[1]
    assert by_id[2][0] == ((5 * 1 + 0) % ((1 << 61) - 1))


def test_preview_is_ordered_and_bounded(spark):
    from dupsift.operators.review import preview

    df = spark.createDataFrame([(i % 7, i) for i in range(50)], "k int, v int")
    rows = [tuple(r) for r in preview(df, ["k", "v"], 5).collect()]
    assert rows == [(0, 0), (0, 7), (0, 14), (0, 21), (0, 28)]
