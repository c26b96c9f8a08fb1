"""Near-duplicate clusters kept current as the arrival feed updates the corpus.

State lives in a folder of numbered versions, ``v=<n>/``. A version holds what
its batch changed in three tables, and a completion marker written last:

* ``versions``: per document, its current version (time, source, event id)
  and a SHA-256 digest of its text;
* ``bands``:    packed job band rows of every document;
* ``labels``:   (doc_id, component), a null component for documents that are
  their cluster's smallest or in no cluster.

A document's rows in a version replace all its earlier ones. Now and then
``compact`` adds a full copy of the three tables, from which readers start.

Applying a batch of arrivals touches only what can change:

1. documents whose newest version has a different text (D) get new band
   rows, and their old rows are removed;
2. the affected bucket keys K are D's old and new band keys;
3. the affected documents A are D, every document in a bucket of K (before
   or after), and every member of the old clusters of those documents;
4. candidate edges and components are recomputed on A only.

Every bucket that holds a document of A lies within A (an unchanged bucket
linked its members before, so they share an old cluster), so the labels of
documents outside A cannot change. A streaming driver applies one feed
micro-batch per version; a replayed batch finds its version complete and
skips it, and a restart continues from the last complete version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dupsift.config import JOB
from dupsift.operators.graph import connected_components, group_clusters
from dupsift.operators.lsh import band_keys_from_settings, candidate_edges, key_columns
from dupsift.operators.minhash import Coefficients, minhash_slots
from dupsift.plans.dedup import label_every_document
from dupsift.session import reliable
from dupsift.streaming.arrivals import (
    arrival_versions,
    distinct_event_stream,
    document_table,
    latest_versions,
    read_feed_stream,
    version_order,
)

_KEYS = ["band_idx", *key_columns(JOB.rows)]
TABLES = ("versions", "bands", "labels")
# Readers merge at most this many versions with the last full copy.
COMPACT_AFTER = 16


def _exists(spark: SparkSession, path: str) -> bool:
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath)


class IncrementalClusters:
    """Versioned cluster state under ``state_dir`` for the job's settings."""

    def __init__(self, spark: SparkSession, state_dir: str, coefficients: Coefficients):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.coefficients = list(coefficients)

    # -- state folders

    def _path(self, version: int, table: str) -> str:
        return f"{self.state_dir}/v={version}/{table}".rstrip("/")

    def is_complete(self, version: int) -> bool:
        return _exists(self.spark, self._path(version, "done/_SUCCESS"))

    def latest_version(self) -> int | None:
        """The newest complete version, or None before initialisation."""
        hpath = self.spark._jvm.org.apache.hadoop.fs.Path(self.state_dir)
        fs = hpath.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not fs.exists(hpath):
            return None
        numbers = []
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if name.startswith("v=") and name[2:].isdigit():
                numbers.append(int(name[2:]))
        complete = [n for n in numbers if self.is_complete(n)]
        return max(complete) if complete else None

    def _write(self, folder: str, tables: dict[str, DataFrame]) -> None:
        for name, rows in tables.items():
            rows.write.mode("overwrite").parquet(f"{folder}/{name}")
        self.spark.range(1).write.mode("overwrite").parquet(f"{folder}/done")

    def _full_copy(self, version: int) -> int:
        """The newest version up to ``version`` that has a full copy."""
        return next(n for n in range(version, -1, -1) if _exists(self.spark, self._path(n, "full/done/_SUCCESS")))

    def _changes(self, version: int) -> list[int]:
        """Complete versions after the full copy that readers of ``version`` start from."""
        return [n for n in range(self._full_copy(version) + 1, version + 1) if self.is_complete(n)]

    def _read(self, version: int, table: str) -> DataFrame:
        full = self.spark.read.parquet(self._path(self._full_copy(version), f"full/{table}"))
        changes = self._changes(version)
        if not changes:
            return full
        log = self.spark.read.parquet(self._path(changes[0], table)).withColumn("_v", F.lit(changes[0]))
        for n in changes[1:]:
            log = log.unionByName(self.spark.read.parquet(self._path(n, table)).withColumn("_v", F.lit(n)))
        newest = log.groupBy("doc_id").agg(F.max("_v").alias("_v"))
        return full.join(newest, "doc_id", "left_anti").unionByName(log.join(newest, ["doc_id", "_v"]).select(full.columns))

    def compact(self, version: int) -> None:
        """Write a full copy of ``version``, so that readers need not merge the versions before."""
        if self._full_copy(version) < version:
            self._write(self._path(version, "full"), {name: self._read(version, name) for name in TABLES})

    # -- building blocks

    def _band_rows(self, docs: DataFrame) -> DataFrame:
        slots = minhash_slots(docs.select("doc_id", "text"), self.coefficients, JOB)
        return band_keys_from_settings(slots, JOB)

    @staticmethod
    def _version_meta(docs: DataFrame) -> DataFrame:
        return docs.select(
            "doc_id",
            "updated_at",
            "source",
            "event_id",
            F.sha2("text", 256).alias("digest"),
        )

    # -- public API

    def initialise(self, corpus: DataFrame) -> int:
        """Version 0 from the stored corpus (doc_id, host, text, fetched_at)."""
        if self.is_complete(0):
            return 0
        docs = document_table(corpus)
        # The bands are written once, to their place in the state, and read back from there.
        path = self._path(0, "full/bands")
        self._band_rows(docs).write.mode("overwrite").parquet(path)
        edges = candidate_edges(self.spark.read.parquet(path), JOB.rows)
        labels = connected_components(edges).withColumnRenamed("node", "doc_id")
        self._write(self._path(0, "full"), {"versions": self._version_meta(docs), "labels": labels})
        self._write(self._path(0, ""), {})
        return 0

    def apply(self, arrivals: DataFrame, base: int, target: int) -> int:
        """Apply a batch of feed rows to version ``base``, writing what changes as version ``target``."""
        if self.is_complete(target):
            return target
        old_versions = self._read(base, "versions")
        old_bands = self._read(base, "bands")
        label_of = self._labels(base)

        incoming = latest_versions(arrival_versions(arrivals))
        keyed_old = old_versions.select("doc_id", version_order().alias("_old"), F.col("digest").alias("_od"))
        newer = (
            incoming.join(keyed_old, "doc_id", "left")
            .where(F.col("_old").isNull() | (version_order() > F.col("_old")))
            .drop("_old")
        )
        newer = reliable(newer.withColumn("digest", F.sha2("text", 256)))
        changed = newer.where(F.col("_od").isNull() | (F.col("_od") != F.col("digest"))).select("doc_id", "text")

        changed_ids = changed.select(F.col("doc_id").alias("doc_id"))
        fresh_bands = reliable(self._band_rows(changed))
        bands = old_bands.join(changed_ids, "doc_id", "left_anti").unionByName(fresh_bands)

        touched_keys = (
            old_bands.join(changed_ids, "doc_id", "left_semi").select(*_KEYS).unionByName(fresh_bands.select(*_KEYS))
        ).distinct()
        touched_keys = reliable(touched_keys).toDF(*_KEYS)
        # New band rows belong to changed documents, so the old ones name all others in touched buckets.
        in_touched = (
            old_bands.join(touched_keys, _KEYS, "left_semi").select("doc_id").unionByName(changed_ids).distinct()
        )
        seeds = in_touched.join(label_of, "doc_id", "left").select(
            F.coalesce("component", "doc_id").alias("component")
        ).distinct()
        affected = reliable(
            in_touched.unionByName(seeds.select(F.col("component").alias("doc_id")))
            .unionByName(label_of.join(seeds, "component", "left_semi").select("doc_id"))
            .distinct()
        )

        local_bands = reliable(bands.join(affected.toDF("doc_id"), "doc_id", "left_semi"))
        local_edges = candidate_edges(local_bands, JOB.rows)
        local_labels = connected_components(local_edges).withColumnRenamed("node", "doc_id")
        labels = affected.join(local_labels, "doc_id", "left")
        self._write(
            self._path(target, ""), {"versions": self._version_meta(newer), "bands": fresh_bands, "labels": labels}
        )
        return target

    def clusters(self, version: int | None = None) -> DataFrame:
        """(component, members) of a complete version (the newest by default)."""
        if version is None:
            version = self.latest_version()
        return group_clusters(self._labels(version), "doc_id")

    def _labels(self, version: int) -> DataFrame:
        return self._read(version, "labels").where(F.col("component").isNotNull())

    def label_changes(self, since: int = 0) -> DataFrame:
        """(doc_id, old_component, new_component) of every document that is new since
        version ``since``, with a null old label, or has another label now."""

        def labels(version: int, name: str) -> DataFrame:
            labels = self._labels(version).withColumnRenamed("doc_id", "node")
            known = label_every_document(self._read(version, "versions"), labels)
            return known.select("doc_id", F.col("component").alias(name))

        both = labels(self.latest_version(), "new_component").join(labels(since, "old_component"), "doc_id", "left")
        changed = ~F.col("old_component").eqNullSafe(F.col("new_component"))
        return both.where(changed).select("doc_id", "old_component", "new_component")

    def follow_feed(self, source: str, checkpoint_dir: str, max_files: int | None = None) -> int:
        """Apply every new micro-batch of the feed at ``source``; returns the newest version.

        Batch b is applied to the newest complete version before it and
        written as version b + 1, so replays and restarts are idempotent.
        """
        feed = distinct_event_stream(read_feed_stream(self.spark, source, max_files))

        def apply_batch(batch: DataFrame, batch_id: int) -> None:
            target = batch_id + 1
            if self.is_complete(target):
                return
            base = max(v for v in range(target) if self.is_complete(v))
            self.apply(batch, base, target)
            if len(self._changes(target)) >= COMPACT_AFTER:
                self.compact(target)

        query = (
            feed.writeStream.foreachBatch(apply_batch)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return self.latest_version()
