"""Table jobs that compare clusters: between settings, over time and across tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dupsift.config import JOB, NOTEBOOK, MinHashSettings
from dupsift.operators.graph import component_sizes, connected_components
from dupsift.operators.judgments import confusion, judged_pairs, same_cluster
from dupsift.operators.lsh import band_keys_from_settings, candidate_edges
from dupsift.operators.similarity import text_jaccard
from dupsift.plans.arrival_jobs import follow_arrivals
from dupsift.plans.dedup import find_near_duplicates, label_every_document, named_components, signature_table
from dupsift.session import discard, reliable
from dupsift.sources.tables import coefficients, read_table, read_texts

LAYOUTS = tuple((JOB.num_perm // rows, rows) for rows in range(2, 9))
SKIP_SHORT = JOB.with_(short_docs="skip")


def band_layout_comparison(
    spark: SparkSession, tables_dir: str, layouts: Iterable[tuple[int, int]] = LAYOUTS
) -> DataFrame:
    """Per band layout (bands, rows): how much it clusters, and how well that agrees with judgments.

    Signatures are computed once and banded anew for each layout. The result
    has one row per layout.
    """
    docs = read_texts(spark, tables_dir, "corpus_docs")
    slots = signature_table(docs, coefficients(spark, tables_dir), JOB)
    pairs = reliable(judged_pairs(read_table(spark, tables_dir, "pair_judgments"), docs.select("doc_id")))
    found = []
    for bands, rows in layouts:
        # Bands are cut from the stored signatures whenever they are read; writing them would take more than the signatures.
        band_rows = band_keys_from_settings(slots, JOB.with_(bands=bands, rows=rows))
        labels = connected_components(candidate_edges(band_rows, rows))
        sizes = component_sizes(labels).agg(F.count("size"), F.sum("size"), F.max("size")).first()
        agreement = confusion(same_cluster(pairs, labels)).first()
        found.append((bands, rows, sizes[0], sizes[1] or 0, sizes[2] or 0, agreement.precision, agreement.recall))
        discard(labels)
    return spark.createDataFrame(
        found, "bands int, rows int, clusters long, clustered long, largest long, precision double, recall double"
    )


def cluster_cohesion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cluster: exact similarity of its members to the document that deduplication keeps."""
    docs = read_texts(spark, tables_dir, "corpus_docs")
    labels = reliable(find_near_duplicates(docs, coefficients(spark, tables_dir), SKIP_SHORT).labels)
    scored = text_jaccard(labels, docs, "component", "node")
    per_cluster = scored.groupBy("component").agg(
        (F.count(F.lit(1)) + 1).alias("size"),
        F.avg("jaccard").alias("mean_jaccard"),
        F.min(F.struct("jaccard", "node")).alias("_weakest"),
    )
    return per_cluster.select(
        "component",
        "size",
        "mean_jaccard",
        F.col("_weakest.jaccard").alias("min_jaccard"),
        F.col("_weakest.node").alias("weakest"),
    )


def cluster_label_changes(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Documents that are new or change their cluster label once the feed is merged in."""
    return follow_arrivals(spark, tables_dir, work_dir).label_changes()


def new_records_for_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that are near copies neither of stored documents nor of records with smaller ids."""
    records = read_texts(spark, tables_dir, "hub_records", "id")
    # The prefixes keep the ids of both tables apart and sort stored documents first.
    stored = read_texts(spark, tables_dir, "corpus_docs").select(F.concat(F.lit("0:"), "doc_id").alias("id"), "text")
    offered = records.select(F.concat(F.lit("1:"), "id").alias("id"), "text")
    edges = find_near_duplicates(
        stored.unionAll(offered), coefficients(spark, tables_dir), SKIP_SHORT, id_col="id", with_components=False
    ).edges
    copies = named_components(edges).where(F.col("node").startswith("1:")).select(F.expr("substr(node, 3)").alias("id"))
    return records.join(copies, "id", "left_anti").select(records.columns)


def preset_cluster_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many records each cluster of the job's settings shares with each of the notebook's."""
    records = read_texts(spark, tables_dir, "hub_records", "id")

    def components(settings: MinHashSettings, name: str) -> DataFrame:
        edges = find_near_duplicates(
            records, coefficients(spark, tables_dir), settings, id_col="id", with_components=False
        ).edges
        return label_every_document(records, named_components(edges), "id").select("doc_id", F.col("component").alias(name))

    both = components(JOB, "job_component").join(components(NOTEBOOK, "notebook_component"), "doc_id")
    return both.groupBy("job_component", "notebook_component").agg(F.count(F.lit(1)).alias("records"))
