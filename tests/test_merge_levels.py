import random

import pytest

from dupsift.operators.merge_levels import merge_levels, strongest_forest

SCHEMA = "src long, dst long, jaccard double"


def clusters(links, threshold):
    """The sets of linked documents, by joining them link by link."""
    cluster = {}
    for a, b, j in links:
        if j is not None and j >= threshold and a != b:
            joined = cluster.get(a, {a}) | cluster.get(b, {b})
            cluster |= dict.fromkeys(joined, joined)
    return {frozenset(c) for c in cluster.values()}


def test_forest_has_the_clusters_of_every_threshold(spark):
    pick = random.Random(3)
    # Few distinct similarities, so that most links tie; made up for the test.
    links = [(*pick.sample(range(120), 2), pick.randrange(5, 11) / 10) for _ in range(260)]
    links += [(200 + i, 201 + i, 0.7) for i in range(40)] + [(300, i, 0.6) for i in range(301, 340)]
    links += [links[0], (links[1][1], links[1][0], 0.95), (5, 5, 1.0), (400, 401, None)]
    forest = [tuple(r) for r in strongest_forest(spark.createDataFrame(links, SCHEMA)).collect()]
    for step in range(5, 11):
        found = clusters(forest, step / 10)
        assert found == clusters(links, step / 10)
        # A forest has no link too many.
        assert sum(j >= step / 10 for _, _, j in forest) == sum(len(c) - 1 for c in found)


def test_forest_of_no_links_is_empty(spark):
    for links in ([], [(1, 1, 0.9)]):
        forest = strongest_forest(spark.createDataFrame(links, SCHEMA))
        assert forest.columns == ["src", "dst", "jaccard"] and forest.isEmpty()


def joined_at(links):
    """``{id: (smallest id of its cluster, threshold)}`` for the highest threshold at which that is not the id itself."""
    found = {}
    for level in sorted({j for _, _, j in links if j}, reverse=True):
        for cluster in clusters(links, level):
            for i in cluster - {min(cluster)}:
                found.setdefault(i, (min(cluster), level))
    return found


def test_levels_name_the_smallest_id_of_the_cluster(spark):
    pick = random.Random(4)
    # Made up for the test: random links with ties, and chains of rising and falling similarity.
    links = [(*pick.sample(range(100), 2), pick.randrange(1, 11) / 10) for _ in range(160)]
    links += [(200 + i, 201 + i, (i + 1) / 40) for i in range(39)] + [(300 + i, 301 + i, 1 - i / 40) for i in range(39)]
    links += [(400 + i, 402 + i, 0.9) for i in range(40)] + [(440, 441, 0.3)]
    frame = spark.createDataFrame(links, SCHEMA)
    for start in (frame, strongest_forest(frame)):
        assert {r.doc_id: (r.merged_into, r.jaccard) for r in merge_levels(start).collect()} == joined_at(links)
