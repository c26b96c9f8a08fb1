"""Small cases worked out by hand for operators that are otherwise compared with SQL."""

from dupsift.config import JOB
from dupsift.operators.lsh import lsh_buckets
from dupsift.operators.minhash import seeded_coefficients, signature_similarity
from dupsift.operators.review import cluster_texts, edge_texts, lookup_documents
from dupsift.plans.signature_jobs import near_duplicate_pairs


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def docs(spark):
    return spark.createDataFrame([(1, "one"), (2, None), (3, ""), (4, "four")], "doc_id long, text string")


def test_lookup_skips_unknown_ids_and_repeats(spark):
    ids = spark.createDataFrame([(4,), (4,), (2,), (9,), (None,)], "wanted long")
    assert rows(lookup_documents(docs(spark), ids)) == [(2, None), (4, "four")]


def test_edge_texts_keep_null_texts(spark):
    edges = spark.createDataFrame([(1, 4), (2, 3)], "src long, dst long")
    assert rows(edge_texts(edges, docs(spark))) == [(1, 4, "one", "four"), (2, 3, None, "")]


def test_cluster_texts_show_root_and_members(spark):
    labels = spark.createDataFrame([(2, 1), (4, 1)], "node long, component long")
    assert rows(cluster_texts(labels, docs(spark))) == [(1, 1, True, "one"), (1, 2, False, None), (1, 4, False, "four")]


def test_similarity_is_the_share_of_equal_slots(spark):
    signatures = spark.createDataFrame([(1, [5, 6, 7, 8]), (2, [5, 0, 7, 0]), (3, [9, 9, 9, 9])], "doc_id long, signature array<long>")
    pairs = spark.createDataFrame([(1, 2), (1, 3), (1, 1), (1, 4)], "doc_a long, doc_b long")
    assert rows(signature_similarity(pairs, signatures, n=4)) == [(1, 1, 1.0), (1, 2, 0.5), (1, 3, 0.0)]


def test_buckets_have_smallest_id_and_size(spark):
    # Bands (1, -2, 3) and (1, -2, 4), packed two slots to a number.
    packed = (1 << 32) | ((1 << 32) - 2)
    bands = spark.createDataFrame(
        [(7, 0, packed, 3), (5, 0, packed, 3), (6, 0, packed, 4), (5, 1, packed, 3)], "doc_id long, band_idx int, key0 long, key1 long"
    )
    found = sorted((r.band_idx, r.band, r.min_id, r.size) for r in lsh_buckets(bands, JOB).collect())
    assert found == [(0, [1, -2, 3], 5, 2), (0, [1, -2, 4], 6, 1), (1, [1, -2, 3], 5, 1)]


def test_pairs_of_string_keyed_records(spark, scratch):
    # Made-up records: two equal ones, one that differs by case, two too short to sign, one apart.
    text = "the quick brown fox jumps over the lazy dog"
    records = [("b-2", text, "uk"), ("b-10", text + " !", None), ("c", text.upper(), "uk"), ("d", "word", "uk"), ("e", None, "uk"), ("f", "quite another text here", "en")]
    spark.createDataFrame(records, "id string, text string, lang string").write.parquet(f"{scratch}/hub_records.parquet")
    coefficients = [(i, a, b) for i, (a, b) in enumerate(seeded_coefficients(64))]
    spark.createDataFrame(coefficients, "slot int, a long, b long").write.parquet(f"{scratch}/minhash_coefficients.parquet")
    # Short records share the placeholder; as strings, b-10 comes before b-2.
    assert rows(near_duplicate_pairs(spark, scratch)) == [("b-10", "b-2"), ("d", "e")]
