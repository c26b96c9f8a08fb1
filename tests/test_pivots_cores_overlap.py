"""Pivot removal, core numbers and text overlap, against plain Python versions."""

import random
from collections import defaultdict
from dupsift.operators.cores import core_numbers
from dupsift.operators.lsh import band_keys_from_settings
from dupsift.operators.overlap import SLOTS, group_slots
from dupsift.operators.pivots import remove_by_pivots
from dupsift.sources.tables import coefficients


def removed_one_by_one(ids, near):
    """``{removed: (kept, jaccard)}``, document by document in ascending order."""
    stays = []
    for i in sorted(ids):
        if not any(j in near[i] for j in stays):
            stays.append(i)
    return {i: next((j, near[i][j]) for j in stays if j in near[i]) for i in set(ids) - set(stays)}


def test_pivots_equal_the_sequential_rule(spark):
    pick = random.Random(1)
    near = defaultdict(dict)
    for _ in range(150):
        a, b = pick.sample(range(100), 2)
        near[a][b] = near[b][a] = pick.random()
    for i in range(200, 230):  # a chain, of which every second one stays
        near[i][i + 1] = near[i + 1][i] = 0.5
    links = [(a, b, j) for a in near for b, j in near[a].items() if a < b]
    found = remove_by_pivots(spark.createDataFrame(links, "src long, dst long, jaccard double"))
    assert {r.doc_id: (r.kept_id, r.jaccard) for r in found.collect()} == removed_one_by_one(list(near), near)
    assert remove_by_pivots(spark.createDataFrame([], "src long, dst long, jaccard double")).count() == 0


def peeled(neighbours):
    """Core numbers by taking away the least linked node again and again."""
    left, cores, k = {n: set(v) for n, v in neighbours.items()}, {}, 0
    while left:
        node = min(left, key=lambda n: len(left[n]))
        k = max(k, len(left[node]))
        cores[node] = k
        for other in left.pop(node):
            left[other].discard(node)
    return cores


def test_cores_equal_peeling(spark):
    pick = random.Random(2)
    edges = [(pick.randrange(60), pick.randrange(60)) for _ in range(150)]
    edges += [(100 + i, 100 + j) for i in range(7) for j in range(i)]  # all linked
    edges += [(200 + i, 200 + (i + 1) % 9) for i in range(9)]  # a ring
    edges += [(300, 301 + i) for i in range(40)] + [(301 + i, 302 + i) for i in range(0, 4, 2)]  # a hub
    edges += [(400 + i, 401 + i) for i in range(50)] + [(500, 500), (500, 500), (401, 400), (1, 0)]
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a] |= {b} - {a}
        neighbours[b] |= {a} - {b}
    found = core_numbers(spark.createDataFrame(edges, "src long, dst long"))
    assert {r.node: r.core for r in found.collect()} == peeled(neighbours)
    assert core_numbers(spark.createDataFrame([(1, 2), (3, 3)], "src long, dst long")).where("core = 1").count() == 2
    assert core_numbers(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_groups_agree_in_as_many_slots_as_they_overlap(spark):
    shares = []
    for size in (10, 1000):
        groups = []
        for k in range(40):
            start = 10 * size * k
            # Two groups that share a third of what either holds.
            groups += [(2 * k, h) for h in range(start, start + size)]
            groups += [(2 * k + 1, h) for h in range(start + size // 2, start + size + size // 2)]
        slots = {r.doc_id: r[1:] for r in group_slots(spark.createDataFrame(groups, "doc_id long, hash long")).collect()}
        same = [sum(a == b for a, b in zip(slots[2 * k], slots[2 * k + 1], strict=True)) / SLOTS for k in range(40)]
        shares.append(sum(same) / len(same))
    assert all(abs(share - 1 / 3) < 0.05 for share in shares)
