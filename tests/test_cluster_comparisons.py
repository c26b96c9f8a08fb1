"""Jobs that compare clusters, on small tables and against the jobs they build on."""

import shutil

from dupsift.plans import comparison_jobs


def _tables(spark, small, folder, corpus, records):
    shutil.copyfile(f"{small}/minhash_coefficients.parquet", f"{folder}/minhash_coefficients.parquet")
    spark.createDataFrame(corpus, "doc_id long, text string").write.parquet(f"{folder}/corpus_docs.parquet")
    spark.createDataFrame(records, "id string, text string, lang string").write.parquet(f"{folder}/hub_records.parquet")
    return folder


STORED = "the quick brown fox jumps over the lazy dog"
OFFERED = "seven wise owls watched a slow river at night"


def test_new_records_leave_out_copies(spark, small, scratch):
    records = [
        ("a", STORED, "en"), ("b", OFFERED, "en"), ("c", OFFERED, None), ("d", "hi", "en"), ("e", "hi", "en"), ("f", None, "en"),
    ]
    folder = _tables(spark, small, scratch, [(1, STORED), (2, "hi"), (3, None)], records)
    kept = comparison_jobs.new_records_for_corpus(spark, folder)
    assert sorted(tuple(r) for r in kept.collect()) == [("b", OFFERED, "en"), ("d", "hi", "en"), ("e", "hi", "en"), ("f", None, "en")]


def test_presets_treat_two_word_records_differently(spark, small, scratch):
    records = [("a", STORED, "en"), ("b", STORED, "en"), ("c", "one two", "en"), ("d", "three four", "en"), ("e", None, "en")]
    folder = _tables(spark, small, scratch, [(1, STORED)], records)
    found = sorted(tuple(r) for r in comparison_jobs.preset_cluster_overlap(spark, folder).collect())
    assert found == [("a", "a", 2), ("c", "c", 1), ("c", "d", 1), ("c", "e", 1)]


def test_cohesion_of_equal_texts_is_one(spark, small, scratch):
    folder = _tables(spark, small, scratch, [(1, STORED), (2, STORED), (3, STORED), (4, OFFERED), (5, "hi"), (6, "hi")], [("a", None, None)])
    assert [tuple(r) for r in comparison_jobs.cluster_cohesion(spark, folder).collect()] == [(1, 3, 1.0, 1.0, 2)]


def test_layouts_are_cut_from_signatures_without_writing_bands(spark, small, monkeypatch):
    written, write = [], comparison_jobs.reliable
    monkeypatch.setattr(comparison_jobs, "reliable", lambda rows: written.append(rows.columns) or write(rows))
    found = comparison_jobs.band_layout_comparison(spark, small, [(16, 2), (10, 3)]).collect()
    assert [(r.bands, r.rows) for r in found] == [(16, 2), (10, 3)]
    assert all(r.clustered >= 2 * r.clusters > 0 for r in found)
    assert not any("band_idx" in columns for columns in written)
