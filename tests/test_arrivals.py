"""Arrival feed: restarts of the streaming jobs and incremental clustering."""

import glob
import os
import shutil
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from dupsift.config import JOB
from dupsift.operators.minhash import seeded_coefficients
from dupsift.plans.dedup import find_near_duplicates, label_every_document
from dupsift.sources.tables import coefficients, read_table
from dupsift.streaming import arrivals as feed
from dupsift.streaming import incremental
from dupsift.streaming.incremental import IncrementalClusters


def _split_feed(spark, folder, target, parts):
    """Write the feed as ``parts`` files in arrival order, copies split across files."""
    rows = read_table(spark, folder, "doc_arrivals").withColumn("_n", F.monotonically_increasing_id())
    ordered = rows.orderBy("arrival_time", "_n").drop("_n").collect()
    size = -(-len(ordered) // parts)
    paths = []
    for i in range(parts):
        chunk = ordered[i * size : (i + 1) * size]
        path = f"{target}/part-{i:03d}.parquet"
        spark.createDataFrame(chunk, feed.FEED_SCHEMA).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(spark, files, staging, upto):
    """Make the first ``upto`` feed files visible in the source folder, as plain files."""
    os.makedirs(staging, exist_ok=True)
    for path in files[:upto]:
        target = f"{staging}/{os.path.basename(path)}"
        if not os.path.exists(target):
            (part,) = glob.glob(f"{path}/part-*.parquet")
            shutil.copyfile(part, f"{staging}/.{os.path.basename(path)}.tmp")
            os.replace(f"{staging}/.{os.path.basename(path)}.tmp", target)


@pytest.fixture
def feed_files(spark, medium, scratch):
    return _split_feed(spark, medium, f"{scratch}/all", 4)


def test_distinct_events_survive_a_restart(spark, medium, scratch, feed_files):
    source = f"{scratch}/source"
    _stage(spark, feed_files, source, 2)
    feed.stream_distinct_events(spark, source, f"{scratch}/out", f"{scratch}/ck")
    _stage(spark, feed_files, source, 4)
    result = feed.stream_distinct_events(spark, source, f"{scratch}/out", f"{scratch}/ck")
    expected = feed.dedup_deliveries(read_table(spark, medium, "doc_arrivals"))
    assert result.count() == expected.count() == result.select("event_id").distinct().count()
    assert result.exceptAll(expected).count() == 0


def test_copy_flags_do_not_change_on_restart(spark, medium, scratch, feed_files):
    source = f"{scratch}/source"
    _stage(spark, feed_files, source, 1)
    feed.stream_exact_copy_flags(spark, source, f"{scratch}/out", f"{scratch}/ck")
    _stage(spark, feed_files, source, 4)
    resumed = feed.stream_exact_copy_flags(spark, source, f"{scratch}/out", f"{scratch}/ck")
    whole = feed.stream_exact_copy_flags(spark, f"{medium}/doc_arrivals.parquet", f"{scratch}/o2", f"{scratch}/c2")
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, whole.collect()))


def test_hourly_counts_across_batches(spark, medium, scratch, feed_files):
    source = f"{scratch}/source"
    _stage(spark, feed_files, source, 4)
    split = feed.arrivals_per_hour(spark, source, f"{scratch}/out", f"{scratch}/ck", max_files=1)
    whole = feed.arrivals_per_hour(spark, f"{medium}/doc_arrivals.parquet", f"{scratch}/o2", f"{scratch}/c2")
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, whole.collect()))


def test_merge_is_idempotent(spark, medium, scratch):
    path = f"{scratch}/docs"
    feed.store_documents(path, feed.document_table(read_table(spark, medium, "corpus_docs")))
    arrivals = read_table(spark, medium, "doc_arrivals")
    once = sorted(map(tuple, feed.merge_arrivals(spark, path, arrivals).collect()))
    twice = sorted(map(tuple, feed.merge_arrivals(spark, path, arrivals).collect()))
    assert once == twice


def test_an_unfinished_merge_leaves_the_old_table(spark, scratch):
    path = f"{scratch}/docs"
    rows = spark.sql("SELECT 1L doc_id, 'h' host, 'old' text, timestamp'2024-01-01' updated_at, 'corpus' source, NULL::bigint event_id")
    feed.store_documents(path, rows)
    os.makedirs(f"{path}/state=1")  # what a write leaves behind when it stops midway
    assert feed.stored_documents(spark, path).collect() == rows.collect()
    event = (7, 1, "h", "new", datetime(2024, 1, 1), datetime(2024, 1, 2))
    merged = feed.merge_arrivals(spark, path, spark.createDataFrame([event, event], feed.FEED_SCHEMA))
    assert [(r.doc_id, r.text, r.source, r.event_id) for r in merged.collect()] == [(1, "new", "arrival", 7)]


def test_matches_are_kept_on_restart(spark, medium, scratch, feed_files):
    source = f"{scratch}/source"
    coeffs = coefficients(spark, medium)
    run = find_near_duplicates(read_table(spark, medium, "corpus_docs"), coeffs, JOB, with_components=False)
    index = feed.bucket_index(run.band_rows, JOB.rows)
    _stage(spark, feed_files, source, 2)
    feed.stream_near_duplicate_arrivals(spark, source, index, coeffs, f"{scratch}/out", f"{scratch}/ck")
    _stage(spark, feed_files, source, 4)
    resumed = feed.stream_near_duplicate_arrivals(spark, source, index, coeffs, f"{scratch}/out", f"{scratch}/ck")
    events = feed.dedup_deliveries(read_table(spark, medium, "doc_arrivals"))
    whole = feed.match_events(events, index, coeffs)
    assert sorted(map(repr, resumed.collect())) == sorted(map(repr, whole.collect()))


def test_incremental_clusters_equal_a_full_run(spark, medium, scratch, feed_files):
    coeffs = coefficients(spark, medium)
    state = IncrementalClusters(spark, f"{scratch}/state", coeffs)
    state.initialise(read_table(spark, medium, "corpus_docs"))
    source = f"{scratch}/source"
    _stage(spark, feed_files, source, 2)
    state.follow_feed(source, f"{scratch}/ck")
    _stage(spark, feed_files, source, 4)
    latest = state.follow_feed(source, f"{scratch}/ck")
    assert latest >= 2
    got = sorted((r.component, r.members) for r in state.clusters().collect())

    table = f"{scratch}/docs"
    feed.store_documents(table, feed.document_table(read_table(spark, medium, "corpus_docs")))
    docs = feed.merge_arrivals(spark, table, read_table(spark, medium, "doc_arrivals"))
    full = find_near_duplicates(docs.select("doc_id", "text"), coeffs, JOB).clusters()
    assert got == sorted((r.component, r.members) for r in full.collect())

    before = find_near_duplicates(read_table(spark, medium, "corpus_docs"), coeffs, JOB).labels
    old = {r.doc_id: r.component for r in label_every_document(read_table(spark, medium, "corpus_docs"), before).collect()}
    new = {r.doc_id: r.doc_id for r in docs.select("doc_id").collect()}
    new |= {m: component for component, members in got for m in members}
    changes = {r.doc_id: (r.old_component, r.new_component) for r in state.label_changes().collect()}
    assert changes == {d: (old.get(d), c) for d, c in new.items() if old.get(d) != c}

    state.compact(latest)
    assert sorted((r.component, r.members) for r in state.clusters().collect()) == got


def test_one_changed_document_writes_only_its_clusters(spark, scratch):
    # Made-up pages: ten clusters of three equal pages each.
    page = "topic {0} first topic {0} second topic {0} third topic {0} fourth".format
    day = datetime(2026, 1, 1)
    corpus = spark.createDataFrame(
        [(i, "h", page(i // 3), day) for i in range(30)], "doc_id long, host string, text string, fetched_at timestamp"
    )
    state = IncrementalClusters(spark, f"{scratch}/state", seeded_coefficients(32))
    state.initialise(corpus)
    later = datetime(2026, 1, 2)
    batch = spark.createDataFrame([(1, 4, "h", page(7), later, later)], feed.FEED_SCHEMA)
    state.apply(batch, 0, 1)
    written = {t: spark.read.parquet(f"{scratch}/state/v=1/{t}") for t in ("versions", "bands", "labels")}
    assert [r.doc_id for r in written["versions"].collect()] == [4]
    assert written["bands"].count() == JOB.bands
    assert {r.doc_id: r.component for r in written["labels"].collect()} == {3: None, 5: 3, 4: None, 21: 4, 22: 4, 23: 4}
    clusters = {r.component: r.members for r in state.clusters().collect()}
    assert clusters == {3: [5], 4: [21, 22, 23]} | {3 * i: [3 * i + 1, 3 * i + 2] for i in range(10) if i not in (1, 7)}


def test_first_state_is_written_once_and_holds_no_texts(spark, scratch, monkeypatch):
    stages, write = [], incremental.reliable
    monkeypatch.setattr(incremental, "reliable", lambda rows: stages.append(rows.columns) or write(rows))
    day = datetime(2026, 1, 1)
    rows = [(i, "h", f"one page of text number {i // 2}", day) for i in range(8)]
    corpus = spark.createDataFrame(rows, "doc_id long, host string, text string, fetched_at timestamp")
    state = IncrementalClusters(spark, f"{scratch}/state", seeded_coefficients(32))
    state.initialise(corpus)
    assert stages == []
    assert spark.read.parquet(f"{scratch}/state/v=0/full/bands").count() == 8 * JOB.bands
    assert {r.doc_id for r in state.clusters().selectExpr("explode(members) AS doc_id").collect()} >= {1, 3, 5, 7}
