"""Banding, buckets, star edges and connected components."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dupsift.config import JOB, auto_band_layout
from dupsift.operators import graph, lsh
from dupsift.operators.lsh import band_key_rows, candidate_edges, lsh_bands, unpack_bands


def _edges(spark, rows):
    return spark.createDataFrame(rows, "src bigint, dst bigint")


def test_bands_of_a_counting_signature(spark):
    sig = spark.createDataFrame([(0, list(range(32)))], "doc_id bigint, signature array<bigint>")
    rows = sorted(lsh_bands(sig, 10, 3).collect(), key=lambda r: r.band_idx)
    assert len(rows) == 10
    assert rows[0].band == [0, 1, 2] and rows[-1].band == [27, 28, 29]


@pytest.mark.parametrize("rows,signed", [(3, True), (2, False), (4, True), (1, False)])
def test_packed_band_keys_round_trip(spark, rows, signed):
    values = [-(1 << 31), -1, 0, 7, (1 << 31) - 1] if signed else [0, 1, (1 << 32) - 1, 12345, 1 << 31]
    n = rows * 2
    cols = {f"s{i}": values[i % len(values)] for i in range(n)}
    slots = spark.createDataFrame([dict(doc_id=1, n_shingles=1, **cols)])
    packed = band_key_rows(slots, 2, rows)
    got = sorted(unpack_bands(packed, rows, signed).collect(), key=lambda r: r.band_idx)
    assert [r.band for r in got] == [[cols[f"s{i * rows + k}"] for k in range(rows)] for i in range(2)]


def test_auto_band_layout():
    assert auto_band_layout(32, 16) == (16, 2)
    assert auto_band_layout(32, 12) == (16, 2)
    assert auto_band_layout(32, 10) == (10, 3)
    with pytest.raises(ValueError):
        auto_band_layout(32, 33)


def _band_rows(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, band_idx int, key0 bigint, key1 bigint")


def test_star_edges_from_buckets(spark):
    rows = [(7, 0, 1, 1), (3, 0, 1, 1), (9, 0, 1, 1), (7, 1, 2, 2), (3, 1, 2, 2), (5, 2, 3, 3), (8, 3, 4, 4), (6, 4, 4, 4)]
    got = sorted(tuple(r) for r in candidate_edges(_band_rows(spark, rows), 3).collect())
    assert got == [(3, 7), (3, 9)]


def test_hot_buckets_give_one_edge_per_member(spark):
    rows = [(i, 0, 1, 1) for i in range(10, 40)] + [(1, 1, 5, 5), (2, 1, 5, 5)]
    got = sorted(tuple(r) for r in candidate_edges(_band_rows(spark, rows), 3).collect())
    assert got == [(1, 2)] + [(10, i) for i in range(11, 40)]


def test_large_and_small_star(spark):
    assert sorted(map(tuple, graph.large_star(_edges(spark, [(1, 2), (2, 3), (3, 4)])).collect())) == [
        (2, 1), (3, 1), (4, 2)
    ]
    assert sorted(map(tuple, graph.small_star(_edges(spark, [(5, 1), (5, 3), (5, 4)])).collect())) == [
        (3, 1), (4, 1), (5, 1)
    ]
    changes = graph.edge_changes(_edges(spark, [(2, 1), (4, 1)]), _edges(spark, [(2, 1), (1, 4)]))
    assert [tuple(r) for r in changes.collect()] == [(4, 1)]


def test_components_and_groups(spark):
    labels = graph.connected_components(_edges(spark, [(1, 2), (2, 3), (3, 4), (10, 11), (7, 7)]))
    assert sorted(map(tuple, labels.collect())) == [(2, 1), (3, 1), (4, 1), (11, 10)]
    groups = sorted((r.component, r.members) for r in graph.group_clusters(labels).collect())
    assert groups == [(1, [2, 3, 4]), (10, [11])]
    assert graph.connected_components(_edges(spark, [])).count() == 0


def test_round_limit_on_a_rising_path(spark):
    path = _edges(spark, [(i, i + 1) for i in range(1025)])
    limited = graph.alternating_rounds(path, 10)
    assert not limited.converged
    labels = dict(map(tuple, limited.edges.collect()))
    assert labels[1025] == 1 and all(labels[n] == 0 for n in range(1, 1025))
    full = dict(map(tuple, graph.connected_components(path).collect()))
    assert set(full.values()) == {0} and len(full) == 1025


def test_scrambled_ids_are_a_bijection(spark):
    ids = [0, 1, -1, 2**40, -(2**63), 2**63 - 1, 123456789]
    df = spark.createDataFrame([(i,) for i in ids], "x bigint")
    back = df.select(graph.unscramble_ids(graph.scramble_ids(F.col("x"))).alias("y")).collect()
    assert [r.y for r in back] == ids


def _union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {x for a, b in edges if a != b for x in (a, b)}
    return sorted((x, find(x)) for x in nodes if find(x) != x)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), max_size=60), st.integers(1, 4))
def test_components_match_union_find(spark, edges, parts):
    df = _edges(spark, edges).repartition(parts)
    assert sorted(map(tuple, graph.connected_components(df).collect())) == _union_find(edges)
    loop = graph.alternating_rounds(df, 100)
    assert loop.converged
    assert sorted(map(tuple, loop.edges.collect())) == _union_find(edges)


def test_components_on_the_link_graph(spark, medium):
    links = spark.read.parquet(f"{medium}/link_edges.parquet")
    expected = _union_find([tuple(r) for r in links.collect()])
    assert sorted(map(tuple, graph.connected_components(links).collect())) == expected


def test_random_trees_converge(spark):
    rng = random.Random(7)
    nodes = list(range(500))
    rng.shuffle(nodes)
    edges = [(nodes[i], nodes[rng.randrange(i)]) for i in range(1, len(nodes))]
    labels = graph.connected_components(_edges(spark, edges)).collect()
    assert {r.component for r in labels} == {0} and len(labels) == 499


def test_edges_of_hot_and_other_buckets(spark, monkeypatch):
    rows = [(i, 0, 1, 1) for i in range(10, 60)] + [(i, 1, i // 3, 7) for i in range(10, 60)] + [(5, 2, 1, 1)]
    buckets = {}
    for doc_id, *key in rows:
        buckets.setdefault(tuple(key), []).append(doc_id)
    expected = sorted({(min(ids), i) for ids in buckets.values() for i in ids if i != min(ids)})
    plain = candidate_edges(_band_rows(spark, rows), 3)
    assert sorted(map(tuple, plain.collect())) == expected
    # One shuffle of the band rows finds every bucket's smallest member.
    plan = plain._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window") == 1 and "Join" not in plan
    monkeypatch.setattr(lsh, "LOOK_EVERY", 1)
    monkeypatch.setattr(lsh, "HOT_MEMBERS", 20)
    assert sorted(map(tuple, candidate_edges(_band_rows(spark, rows), 3).collect())) == expected
