"""Text operators: tokens, word shingles, shingle hashes and short documents.

All are narrow (per-row) transformations: they add no shuffle, keep the
partitioning of their input, and compile into whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dupsift.config import JOB, MinHashSettings
from dupsift.functions.hashing import sha1_hash_signed, sha1_hash_unsigned_le
from dupsift.functions.text import alphabetic_tokens, shingle_at, shingle_count, word_tokens


def tokens_column(text: Column, settings: MinHashSettings = JOB) -> Column:
    if settings.tokenizer == "alphabetic":
        return alphabetic_tokens(text)
    return word_tokens(text)


def hash_column(shingle: Column, settings: MinHashSettings = JOB) -> Column:
    if settings.arithmetic == "signed":
        return sha1_hash_signed(shingle)
    return sha1_hash_unsigned_le(shingle)


def tokenize_alphabetic(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``tokens``, runs of alphabetic chars and ASCII digits."""
    return docs.select(F.col(id_col), alphabetic_tokens(F.col(text_col)).alias("tokens"))


def tokenize_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``tokens``, runs of letters, numbers and underscores."""
    return docs.select(F.col(id_col), word_tokens(F.col(text_col)).alias("tokens"))


def _positions(n_tokens: Column, settings: MinHashSettings) -> Column:
    count = shingle_count(n_tokens, settings.ngram_size, settings.min_tokens)
    return F.when(count > 0, F.sequence(F.lit(0), count - 1))


def shingles(
    docs: DataFrame,
    settings: MinHashSettings = JOB,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_short: bool = False,
) -> DataFrame:
    """One row per shingle position: ``(id, pos, shingle)``.

    Shingles are ``ngram_size`` consecutive tokens joined by one space, stride
    one, repeats kept. Short documents give no rows, unless ``keep_short``,
    in which case they give one row with null ``pos`` and ``shingle`` (so a
    following aggregation still sees them).
    """
    tokens = tokens_column(F.col(text_col), settings)
    with_tokens = docs.select(F.col(id_col), tokens.alias("_tokens"))
    explode = F.explode_outer if keep_short else F.explode
    exploded = with_tokens.select(
        F.col(id_col),
        F.col("_tokens"),
        explode(_positions(F.size("_tokens"), settings)).alias("pos"),
    )
    return exploded.select(
        F.col(id_col),
        F.col("pos").cast("int").alias("pos"),
        F.when(F.col("pos").isNotNull(), shingle_at(F.col("_tokens"), F.col("pos"), settings.ngram_size)).alias(
            "shingle"
        ),
    )


def shingle_hashes(
    docs: DataFrame,
    settings: MinHashSettings = JOB,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_short: bool = False,
    hash_fn: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """One row per shingle position: ``(id, pos, hash)``.

    The hash is the preset's SHA-1 prefix, or ``hash_fn(shingle)`` when
    given: any column expression returning a value in [-2^31, 2^32).
    """
    rows = shingles(docs, settings, id_col, text_col, keep_short)
    hashed = hash_fn(F.col("shingle")) if hash_fn is not None else hash_column(F.col("shingle"), settings)
    return rows.select(F.col(id_col), "pos", hashed.cast("bigint").alias("hash"))


def token_counts(docs: DataFrame, settings: MinHashSettings = JOB, id_col: str = "doc_id", text_col: str = "text"):
    """``(id, n_tokens)`` for every document; null text counts 0 tokens."""
    return docs.select(F.col(id_col), F.size(tokens_column(F.col(text_col), settings)).cast("int").alias("n_tokens"))


def short_documents(
    docs: DataFrame, settings: MinHashSettings = JOB, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Documents with fewer than ``min_tokens`` tokens (or null text): ``(id, n_tokens)``.

    They all receive the placeholder signature and so share one bucket per band.
    """
    return token_counts(docs, settings, id_col, text_col).where(F.col("n_tokens") < settings.min_tokens)


def is_short(text: Column, settings: MinHashSettings = JOB) -> Column:
    """True when a text is too short to sign (null text included)."""
    return F.size(tokens_column(text, settings)) < settings.min_tokens
