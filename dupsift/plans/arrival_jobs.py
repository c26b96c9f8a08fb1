"""Table jobs over the arrival feed ``doc_arrivals``.

Streaming jobs keep their output, stream checkpoint and state in ``work_dir``.
Run again with the same folder, a job goes on where it stopped; without one it
starts in a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dupsift.config import JOB
from dupsift.operators.lsh import band_keys_from_settings
from dupsift.plans.dedup import signature_table
from dupsift.session import new_work_dir, reliable
from dupsift.sources.tables import coefficients, read_table, read_texts
from dupsift.streaming import arrivals as feed
from dupsift.streaming.incremental import IncrementalClusters


def _feed_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/doc_arrivals.parquet"


def dedup_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed event once."""
    return feed.dedup_deliveries(read_table(spark, tables_dir, "doc_arrivals"))


def latest_document_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the corpus as a document table, upsert the feed into it, return it."""
    path = new_work_dir(spark, "documents")
    feed.store_documents(path, feed.document_table(read_table(spark, tables_dir, "corpus_docs")))
    merged = feed.merge_arrivals(spark, path, read_table(spark, tables_dir, "doc_arrivals"))
    return merged.select("doc_id", "host", "text", "updated_at", "source")


def stream_arrival_dedup(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the feed into a Parquet sink, each event once."""
    work = work_dir or new_work_dir(spark, "distinct-events")
    return feed.stream_distinct_events(spark, _feed_path(tables_dir), f"{work}/out", f"{work}/checkpoint")


def stream_exact_copy_flags(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the feed, flagging texts that repeat an earlier event's text."""
    work = work_dir or new_work_dir(spark, "copy-flags")
    return feed.stream_exact_copy_flags(spark, _feed_path(tables_dir), f"{work}/out", f"{work}/checkpoint")


def arrivals_per_hour(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the feed into per-hour event, document and late-event counts."""
    work = work_dir or new_work_dir(spark, "hourly")
    return feed.arrivals_per_hour(spark, _feed_path(tables_dir), f"{work}/out", f"{work}/checkpoint")


def stream_near_duplicate_arrivals(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the feed, matching each signable event to the stored corpus."""
    coeffs = coefficients(spark, tables_dir)
    slots = signature_table(read_texts(spark, tables_dir, "corpus_docs"), coeffs, JOB, materialise=False)
    index = reliable(feed.bucket_index(band_keys_from_settings(slots, JOB), JOB.rows))
    work = work_dir or new_work_dir(spark, "arrival-matches")
    return feed.stream_near_duplicate_arrivals(
        spark, _feed_path(tables_dir), index, coeffs, f"{work}/out", f"{work}/checkpoint"
    )


def follow_arrivals(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> IncrementalClusters:
    """Clusters of the stored corpus, brought up to date with the feed."""
    work = work_dir or new_work_dir(spark, "incremental")
    state = IncrementalClusters(spark, f"{work}/state", coefficients(spark, tables_dir))
    state.initialise(read_texts(spark, tables_dir, "corpus_docs"))
    state.follow_feed(_feed_path(tables_dir), f"{work}/checkpoint")
    return state


def incremental_near_duplicate_clusters(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Cluster the stored corpus once, then follow the feed incrementally."""
    return follow_arrivals(spark, tables_dir, work_dir).clusters()
