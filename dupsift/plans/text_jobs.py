"""Table jobs for tokens, shingles, hashes and short documents.

Each job takes a Spark session and the folder that holds the input tables
(``corpus_docs.parquet``, ``hub_records.parquet``, ...) and returns a lazy
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dupsift.config import JOB, NOTEBOOK
from dupsift.operators import text
from dupsift.sources.tables import read_table


def _corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_docs")


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "hub_records")


def tokenize_alphabetic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job tokens of every corpus document."""
    return text.tokenize_alphabetic(_corpus(spark, tables_dir))


def tokenize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notebook tokens of every hub record."""
    return text.tokenize_words(_records(spark, tables_dir), id_col="id")


def shingles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word 3-grams of corpus documents with at least 3 tokens."""
    return text.shingles(_corpus(spark, tables_dir), JOB)


def shingles_notebook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word 2-grams of hub records."""
    return text.shingles(_records(spark, tables_dir), NOTEBOOK, id_col="id")


def shingle_hashes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed big-endian SHA-1 prefix of every job shingle."""
    return text.shingle_hashes(_corpus(spark, tables_dir), JOB)


def shingle_hashes_notebook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unsigned little-endian SHA-1 prefix of every notebook shingle."""
    return text.shingle_hashes(_records(spark, tables_dir), NOTEBOOK, id_col="id")


def short_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus documents with fewer than 3 job tokens, or null text."""
    return text.short_documents(_corpus(spark, tables_dir), JOB)


def short_documents_by_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language label as stored: documents, short documents and their share."""
    docs = _corpus(spark, tables_dir)
    flagged = docs.select("lang", text.is_short(F.col("text"), JOB).alias("_short"))
    per_lang = flagged.groupBy("lang").agg(
        F.count(F.lit(1)).alias("documents"), F.sum(F.col("_short").cast("bigint")).alias("short")
    )
    return per_lang.select("lang", "documents", "short", (F.col("short") / F.col("documents")).alias("share"))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with identical text: root, other members ascending, copies.

    Grouping is on a SHA-256 digest of the text, so long texts never move
    through the shuffle; min and count are combined map-side.
    """
    docs = _corpus(spark, tables_dir).where(F.col("text").isNotNull())
    keyed = docs.select("doc_id", F.sha2(F.col("text"), 256).alias("_digest"))
    groups = keyed.groupBy("_digest").agg(
        F.min("doc_id").alias("root"),
        F.count(F.lit(1)).alias("copies"),
        F.sort_array(F.collect_list("doc_id")).alias("_ids"),
    )
    return groups.where(F.col("copies") >= 2).select("root", F.slice("_ids", 2, F.col("copies")).alias("members"), "copies")
