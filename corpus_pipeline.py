"""The corpus pipeline: from raw documents to sharded training data.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which
``run`` writes as Parquet in the session's shared folder and reads again for
the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dupsift.llm.decontamination import remove_contaminated
from dupsift.llm.expressions import without
from dupsift.llm.jobs import MAX_REPEATS, SHARDS
from dupsift.llm.mixing import mix_sources
from dupsift.llm.quality_rules import apply_quality_rules
from dupsift.llm.sharding import assign_shards, even_layout, number_slots
from dupsift.llm.simhash import keep_one_of_each
from dupsift.session import reliable
from dupsift.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that failed."""
    kept = apply_quality_rules(docs).where("kept")
    return kept.withColumn("text", F.col("clean_text")).withColumn(
        "n_chars", F.length("clean_text").cast("bigint")
    ).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each(docs, shingle_words=3, max_bits=2)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document as often as its source's weight in the mix asks, with the number of the pass as ``epoch``."""
    return mix_sources(docs, max_repeats=MAX_REPEATS).select(*without(docs, "epoch").columns, "epoch")


def sharding(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their shard and their slot in it; passes of one document lie apart."""
    placed = assign_shards(docs, even_layout(SHARDS)).withColumn("_draw", F.xxhash64("doc_id", "epoch"))
    chunks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = number_slots(placed, ["_draw", "doc_id", "epoch", "text_crc32", "size"], chunks)
    return numbered.select(*without(docs, "epoch", "shard", "slot").columns, "shard", "slot")


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mixing", source_mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = reliable(stage(spark, docs, tables_dir))
    return docs
