import pytest

from dupsift.operators.judgments import purity_by_size
from dupsift.operators.minhash import seeded_coefficients
from dupsift.plans.dedup import named_components


def test_seeded_coefficients_are_fixed():
    pairs = seeded_coefficients(32)
    assert pairs[0] == (335249850734918719, 1982720828070286219)
    assert pairs == seeded_coefficients(64)[:32] != seeded_coefficients(32, seed=1)
    assert all(1 <= a < 2**61 - 1 and 0 <= b < 2**61 - 1 for a, b in pairs)


def test_string_ids_compare_as_text(spark):
    edges = spark.createDataFrame([("uk-9", "uk-10"), ("uk-9", "b"), ("x", "y"), ("z", "z")], "src string, dst string")
    assert sorted(map(tuple, named_components(edges).collect())) == [("uk-10", "b"), ("uk-9", "b"), ("y", "x")]


def test_purity_counts_pairs_inside_clusters(spark):
    labels = spark.createDataFrame([(2, 1), (3, 1), (11, 10)], "node long, component long")
    pairs = spark.createDataFrame([(1, 2, 1), (2, 3, 0), (10, 11, 1), (3, 10, 0), (50, 51, 0)], "doc_a long, doc_b long, label int")
    found = sorted(map(tuple, purity_by_size(pairs, labels).collect()))
    assert found == [(2, 1, 0, 0.0, 1.0), (3, 2, 1, pytest.approx(1 / 3), 0.5)]
