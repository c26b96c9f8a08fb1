"""The plain alternating loop against a direct Python simulation of it."""

from dupsift.operators import graph
from dupsift.plans import graph_jobs


def _large_star(edges):
    nbrs = {}
    for u, v in edges:
        nbrs.setdefault(u, set()).add(v)
        nbrs.setdefault(v, set()).add(u)
    out = set()
    for u, vs in nbrs.items():
        m = min(vs | {u})
        out |= {(v, m) for v in vs if v > u}
    return out


def _small_star(edges):
    below = {}
    for a, b in edges:
        u, v = max(a, b), min(a, b)
        below.setdefault(u, set()).add(v)
    out = set()
    for u, vs in below.items():
        m = min(vs | {u})
        out |= {(x, m) for x in vs | {u} if x != m}
    return out


def _simulate(edges, limit):
    current = set(edges)
    for round_no in range(1, limit + 1):
        large = _large_star(current)
        small = _small_star(large)
        converged = not (large - current) and not (small - large)
        current = small
        if converged:
            return current, round_no, True
    return current, limit, False


def test_round_limited_loop_matches_simulation(spark, small):
    links = spark.read.parquet(f"{small}/link_edges.parquet")
    edges = [tuple(r) for r in links.collect()]
    expected, _, _ = _simulate(edges, 10)
    got = {tuple(r) for r in graph_jobs.connected_components_round_limited(spark, small).collect()}
    assert got == expected


def test_round_count_matches_simulation(spark, small):
    links = spark.read.parquet(f"{small}/link_edges.parquet")
    _, rounds, converged = _simulate([tuple(r) for r in links.collect()], 1000)
    assert converged
    row = graph_jobs.component_round_count(spark, small).first()
    assert (row.rounds, row.converged_within_10) == (rounds, rounds <= 10)


def test_loop_on_made_up_edges_with_repeats_and_loops(spark):
    edges = [(5, 3), (3, 5), (3, 3), (9, 1), (1, 9), (9, 4), (7, 8), (8, 7), (8, 6), (2, 2)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    for limit in (1, 2, 3, 10):
        expected, rounds, converged = _simulate(edges, limit)
        result = graph.alternating_rounds(df, limit)
        assert {tuple(r) for r in result.edges.collect()} == expected
        assert (result.rounds, result.converged) == (rounds, converged)
