"""The arrival feed: deduplicated deliveries, upserts and streaming jobs.

A feed event is ``(event_id, doc_id, host, text, event_time, arrival_time)``;
some events are delivered more than once as identical rows, and some arrive
long after their event time.

Streaming jobs read the feed with Structured Streaming, drop redeliveries
with the stateful ``dropDuplicates`` operator (state keyed by event_id, kept
in the checkpoint), and hand each micro-batch to ``foreachBatch``. Each batch
writes its output to its own folder ``batch=<id>`` with overwrite, so a batch
replayed after a failure replaces its earlier output instead of adding to it;
together with the offset log in the checkpoint, every event is written once.
Answers that late events can still change (first copy of a text, per-hour
distinct documents) are written as per-batch partials and merged on read.

For very large feeds, run the session with the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) so deduplication state
lives on local disk rather than in executor memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dupsift.config import JOB
from dupsift.operators.lsh import band_key_rows, key_columns
from dupsift.operators.minhash import Coefficients, minhash_slots
from dupsift.operators.text import is_short
from dupsift.session import discard, reliable

FEED_SCHEMA = (
    "event_id BIGINT, doc_id BIGINT, host STRING, text STRING, event_time TIMESTAMP, arrival_time TIMESTAMP"
)
FEED_COLUMNS = ["event_id", "doc_id", "host", "text", "event_time", "arrival_time"]


# ---------------------------------------------------------------- batch forms


def dedup_deliveries(arrivals: DataFrame) -> DataFrame:
    """One row per distinct event_id (copies of an event are identical rows)."""
    return arrivals.select(*FEED_COLUMNS).dropDuplicates(["event_id"])


def document_table(corpus: DataFrame) -> DataFrame:
    """The stored document table that arrivals are merged into.

    Columns: doc_id, host, text, updated_at, source ('corpus' or 'arrival'),
    and event_id (null for corpus rows), which orders versions of equal time.
    """
    return corpus.select(
        "doc_id",
        "host",
        "text",
        F.col("fetched_at").alias("updated_at"),
        F.lit("corpus").alias("source"),
        F.lit(None).cast("bigint").alias("event_id"),
    )


def version_key() -> Column:
    # Latest time wins; on equal time an arrival beats a corpus row, then the larger event_id.
    return F.struct(
        F.col("updated_at"),
        F.when(F.col("source") == "arrival", 1).otherwise(0).alias("_rank"),
        F.coalesce(F.col("event_id"), F.lit(-(1 << 63)).cast("bigint")).alias("_event"),
        F.col("host"),
        F.col("text"),
        F.col("source"),
        F.col("event_id"),
    )


def version_order() -> Column:
    """The order of versions without their content: time, arrival over corpus, event id."""
    return F.struct(
        F.col("updated_at"),
        F.when(F.col("source") == "arrival", 1).otherwise(0),
        F.coalesce(F.col("event_id"), F.lit(-(1 << 63)).cast("bigint")),
    )


def arrival_versions(arrivals: DataFrame) -> DataFrame:
    """Distinct events with non-null text as versions in document-table form."""
    events = dedup_deliveries(arrivals).where(F.col("text").isNotNull())
    return events.select(
        "doc_id",
        "host",
        "text",
        F.col("event_time").alias("updated_at"),
        F.lit("arrival").alias("source"),
        "event_id",
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Per doc_id, the latest version (a partial-aggregated max, no window)."""
    best = versions.groupBy("doc_id").agg(F.max(version_key()).alias("_v"))
    return best.select(
        "doc_id",
        F.col("_v.host").alias("host"),
        F.col("_v.text").alias("text"),
        F.col("_v.updated_at").alias("updated_at"),
        F.col("_v.source").alias("source"),
        F.col("_v.event_id").alias("event_id"),
    )


def _latest_state(spark: SparkSession, table_path: str) -> int:
    """The number of the newest finished state under ``table_path``, -1 without one."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{table_path}/state=*/_SUCCESS")
    finished = folder.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(folder)
    return max((int(f.getPath().getParent().getName().removeprefix("state=")) for f in finished), default=-1)


def store_documents(table_path: str, documents: DataFrame) -> None:
    """Write ``documents`` as the next state of the document table at ``table_path``.

    Readers see the state before until the new one is finished, so a write
    that fails midway leaves the table as it was; the next write replaces it.
    """
    following = _latest_state(documents.sparkSession, table_path) + 1
    documents.write.mode("overwrite").parquet(f"{table_path}/state={following}")


def stored_documents(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest finished state of the document table at ``table_path``."""
    return spark.read.parquet(f"{table_path}/state={_latest_state(spark, table_path)}")


def merge_arrivals(spark: SparkSession, table_path: str, arrivals: DataFrame) -> DataFrame:
    """Upsert the newest version of each document into the table at ``table_path``.

    The table has one row per doc_id. Late arrivals count by event time.
    Applying the same arrivals again changes nothing. Arrivals are reduced to
    one version per document and compared with the stored times only; texts
    that stay are copied without being sorted or grouped. Earlier states stay
    on disk until their owner removes them.
    """
    current = stored_documents(spark, table_path)
    incoming = latest_versions(arrival_versions(arrivals))
    stored = current.select("doc_id", version_order().alias("_stored"))
    newer = reliable(
        incoming.join(stored, "doc_id", "left")
        .where(F.col("_stored").isNull() | (version_order() > F.col("_stored")))
        .drop("_stored")
    )
    store_documents(table_path, current.join(newer.select("doc_id"), "doc_id", "left_anti").unionByName(newer))
    discard(newer)
    return stored_documents(spark, table_path)


# ------------------------------------------------------------ streaming forms


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def read_feed_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """The feed as a stream from a Parquet folder (or one Parquet file), in file order.

    A micro-batch takes all new files, or at most ``max_files``.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_file(spark, source):
        parent, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(source)


def distinct_event_stream(feed: DataFrame, redelivery_window: str | None = None) -> DataFrame:
    """Drop redelivered events from a feed stream.

    With no window, every event_id ever seen is remembered, so copies are
    caught however far apart they arrive. With a window (e.g. '2 days'),
    state is bounded: copies are caught when they arrive within that much
    arrival time of each other (the feed is in arrival order, so no event is
    dropped as late).
    """
    if redelivery_window is None:
        return feed.dropDuplicates(["event_id"])
    return feed.withWatermark("arrival_time", redelivery_window).dropDuplicatesWithinWatermark(["event_id"])


def run_batches(
    stream: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    per_batch: Callable[[DataFrame, int], DataFrame],
) -> None:
    """Run ``stream`` to the end of its input, writing ``per_batch(df, id)`` of
    each micro-batch to ``output_dir/batch=<id>`` (overwritten on replay).

    ``per_batch`` may use its batch several times; it is computed once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            per_batch(batch, batch_id).write.mode("overwrite").parquet(f"{output_dir}/batch={batch_id}")
        finally:
            batch.unpersist()

    query = (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_batches(spark: SparkSession, output_dir: str, schema: str) -> DataFrame:
    """All batch outputs written by ``run_batches`` (empty when none exist)."""
    try:
        return spark.read.schema(schema).parquet(output_dir).drop("batch")
    except Exception as exc:  # no batch folder yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def stream_distinct_events(
    spark: SparkSession,
    source: str,
    output_dir: str,
    checkpoint_dir: str,
    redelivery_window: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Pass each event of the feed on once, into a Parquet file sink.

    The file sink commits each batch through its metadata log, so a restart
    from ``checkpoint_dir`` neither repeats nor loses an event.
    """
    events = distinct_event_stream(read_feed_stream(spark, source, max_files), redelivery_window)
    query = (
        events.writeStream.format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(FEED_SCHEMA).parquet(output_dir)


_FLAG_PARTS = "event_id BIGINT, digest STRING, first_time TIMESTAMP, first_event BIGINT"


def stream_exact_copy_flags(
    spark: SparkSession, source: str, output_dir: str, checkpoint_dir: str, max_files: int | None = None
) -> DataFrame:
    """Flag events whose text exactly repeats an earlier one in event-time order.

    Each batch writes its events with a SHA-256 digest of their text and, per
    digest, the batch's earliest (event_time, event_id). On read, the
    earliest over all batches is each text's first event, so late events
    that turn out to be first are handled.
    """
    events = distinct_event_stream(read_feed_stream(spark, source, max_files))

    def per_batch(batch: DataFrame, _batch_id: int) -> DataFrame:
        keyed = batch.select("event_id", "event_time", F.sha2("text", 256).alias("digest"))
        firsts = keyed.where(F.col("digest").isNotNull()).groupBy("digest").agg(
            F.min(F.struct("event_time", "event_id")).alias("_f")
        )
        rows = keyed.select("event_id", "digest", F.lit(None).cast("timestamp").alias("first_time"),
                            F.lit(None).cast("bigint").alias("first_event"))
        return rows.unionByName(
            firsts.select(
                F.lit(None).cast("bigint").alias("event_id"),
                "digest",
                F.col("_f.event_time").alias("first_time"),
                F.col("_f.event_id").alias("first_event"),
            )
        )

    run_batches(events, output_dir, checkpoint_dir, per_batch)
    parts = read_batches(spark, output_dir, _FLAG_PARTS)
    firsts = (
        parts.where(F.col("event_id").isNull())
        .groupBy("digest")
        .agg(F.min(F.struct("first_time", "first_event")).alias("_f"))
        .select("digest", F.col("_f.first_event").alias("_first"))
    )
    flagged = parts.where(F.col("event_id").isNotNull()).select("event_id", "digest").join(firsts, "digest", "left")
    first = F.coalesce(F.col("_first"), F.col("event_id"))
    return flagged.select("event_id", first.alias("first_event"), (first != F.col("event_id")).alias("is_copy"))


_HOUR_PARTS = "window_start TIMESTAMP, doc_id BIGINT, events BIGINT, late_events BIGINT"


def arrivals_per_hour(
    spark: SparkSession,
    source: str,
    output_dir: str,
    checkpoint_dir: str,
    late_after: str = "1 hour",
    max_files: int | None = None,
) -> DataFrame:
    """Per event-time hour: distinct events, distinct documents, and late events
    (arriving more than ``late_after`` after their event time).

    Late events still count in the hour of their event time. Each batch
    writes per (hour, document) counts; the hour totals are merged on read.
    """
    events = distinct_event_stream(read_feed_stream(spark, source, max_files))
    late = F.col("arrival_time") > F.col("event_time") + F.expr(f"INTERVAL {late_after}")

    def per_batch(batch: DataFrame, _batch_id: int) -> DataFrame:
        hour = F.window("event_time", "1 hour").start.alias("window_start")
        return batch.groupBy(hour, "doc_id").agg(
            F.count(F.lit(1)).alias("events"), F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("late_events")
        )

    run_batches(events, output_dir, checkpoint_dir, per_batch)
    parts = read_batches(spark, output_dir, _HOUR_PARTS)
    return parts.groupBy("window_start").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.countDistinct("doc_id").alias("documents"),
        F.sum("late_events").cast("bigint").alias("late_events"),
    )


# ----------------------------------------------------- near-duplicate lookups


def bucket_index(band_rows: DataFrame, rows: int, id_col: str = "doc_id") -> DataFrame:
    """Per bucket, its two smallest document ids: (band_idx, key0.., min1, min2).

    Two are kept so that a lookup can skip the querying document itself.
    """
    keys = ["band_idx", *key_columns(rows)]
    first = reliable(band_rows.groupBy(*keys).agg(F.min(id_col).alias("min1")))
    second = (
        band_rows.join(first, keys)
        .where(F.col(id_col) != F.col("min1"))
        .groupBy(*keys)
        .agg(F.min(id_col).alias("min2"))
    )
    return first.join(second, keys, "left")


def match_events(events: DataFrame, index: DataFrame, coefficients: Coefficients) -> DataFrame:
    """Smallest indexed document sharing a job band with each event whose text has
    at least 3 tokens, other than the event's own doc_id: (event_id, doc_id,
    match), match null without one.

    The bands of the events are the small side of an inner join, so Spark can
    broadcast them and leave a large index where it is.
    """
    signable = events.where(~is_short(F.col("text"), JOB))
    ids = signable.select("event_id", "doc_id")
    slots = minhash_slots(signable.select("event_id", "text"), coefficients, JOB, id_col="event_id")
    bands = band_key_rows(slots, JOB.bands, JOB.rows, id_col="event_id")
    hits = bands.join(index, ["band_idx", *key_columns(JOB.rows)]).select("event_id", "min1", "min2")
    other = F.when(F.col("min1") != F.col("doc_id"), F.col("min1")).otherwise(F.col("min2"))
    found = hits.join(ids, "event_id").groupBy("event_id").agg(F.min(other).alias("match"))
    return ids.join(found, "event_id", "left")


_MATCH_SCHEMA = "event_id BIGINT, doc_id BIGINT, match BIGINT"


def stream_near_duplicate_arrivals(
    spark: SparkSession,
    source: str,
    index: DataFrame,
    coefficients: Coefficients,
    output_dir: str,
    checkpoint_dir: str,
    max_files: int | None = None,
) -> DataFrame:
    """Match each arriving document to the smallest stored document it shares a
    job band with. ``index`` comes from ``bucket_index`` over the stored corpus."""
    events = distinct_event_stream(read_feed_stream(spark, source, max_files))

    def per_batch(batch: DataFrame, _batch_id: int) -> DataFrame:
        return match_events(batch, index, coefficients)

    run_batches(events, output_dir, checkpoint_dir, per_batch)
    return read_batches(spark, output_dir, _MATCH_SCHEMA)
