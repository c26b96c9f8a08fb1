"""Corpus jobs: each takes ``(spark, tables_dir)`` and runs one operator over a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dupsift.llm.decontamination import find_contamination
from dupsift.llm.hard_negatives import mine_hard_negatives
from dupsift.llm.language_model import score_documents
from dupsift.llm.lexical_search import search
from dupsift.llm.mixing import mix_sources
from dupsift.llm.page_text import extract_main_text
from dupsift.llm.quality_rules import apply_quality_rules
from dupsift.llm.repeated_spans import remove_repeated_spans
from dupsift.llm.sharding import assign_shards, even_layout, number_slots
from dupsift.llm.simhash import simhash_components
from dupsift.llm.token_counts import count_tokens, fit_scores, read_pieces
from dupsift.llm.web_archives import read_archives, write_archives
from dupsift.session import new_work_dir
from dupsift.sources.tables import read_table

SHARDS = 40
MAX_REPEATS = 2.0


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line and document measures of every document, and whether it is kept."""
    judged = apply_quality_rules(read_table(spark, tables_dir, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "lost_chars",
    )


def repeated_span_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without its repeated 400-byte strings, as a digest."""
    left = remove_repeated_spans(read_table(spark, tables_dir, "documents"))
    return left.select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and subword tokens of every document, under piece scores fitted to all of them."""
    docs = read_table(spark, tables_dir, "documents")
    return count_tokens(docs, fit_scores(docs, read_pieces())).withColumnRenamed("id", "doc_id")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near-duplicates it belongs to."""
    found = simhash_components(read_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)
    return found.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages found in documents, with their place in the document."""
    leaks = find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return leaks.select(
        F.col("doc").alias("doc_id"), F.col("item").alias("item_id"), F.col("start").alias("start_word"),
        F.col("end").alias("end_word"), "agreeing",
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under word counts and under the attention model."""
    return score_documents(read_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def shard_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, and its shard if one more were added."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    placed = assign_shards(docs, even_layout(SHARDS)).drop("text")
    chunks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return number_slots(placed, ["doc_id", "text_crc32", "size"], chunks).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training order: which document comes in which block, as often as its source's weight asks."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"), max_repeats=MAX_REPEATS)
    return mixed.select("doc_id", "source", "n_tokens", "weight", "epoch", "block", "place")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    return extract_main_text(read_table(spark, tables_dir, "pages")).select("page_id", "url", "text", "n_chars")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that share most of each benchmark item's wording, best first."""
    found = search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), keep=50)
    return found.select(F.col("item").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score")


def hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training triplets from labelled vectors: an anchor, a near row of its label and near rows of others.

    A seventh of the labels is moved on by one, to see how mining copes with
    wrong labels. Every fiftieth vector is an anchor.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, tables_dir, "embeddings").withColumn("label", moved)
    found = mine_hard_negatives(rows, rows.where("vec_id % 50 = 0"), id_col="vec_id", vector_col="embedding")
    return found.withColumnsRenamed({"anchor": "anchor_id", "positive": "positive_id", "negative": "negative_id"}).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web page after a round through web archives, with the record that holds its payload."""
    folder = new_work_dir(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), folder)
    records = read_archives(spark, folder).where("record_type IS NOT NULL")
    return records.select(
        F.substring_index("record_id", ":", -1).try_cast("bigint").alias("page_id"),
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        F.substring_index("refers_to", ":", -1).try_cast("bigint").alias("refers_to"),
    )
