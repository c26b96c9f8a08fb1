"""End-to-end clustering, the line reader and the cluster report."""

import os

import pytest

from dupsift.config import JOB
from dupsift.plans.dedup import find_near_duplicates

COEFFS = [((i * 2654435761 + 17) % ((1 << 61) - 1) or 1, (i * 40503 + 11) % ((1 << 61) - 1)) for i in range(32)]

FOX = [
    (0, "the quick brown fox jumps"),
    (1, "the quick, brown fox -- jumps!"),
    (2, "THE QUICK BROWN FOX JUMPS"),
    (3, "hi"),
    (4, "good night"),
    (5, "nothing in common with others"),
]


def _clusters(run):
    return sorted((r.component, r.members) for r in run.clusters().collect())


def test_job_preset_end_to_end(spark):
    docs = spark.createDataFrame(FOX, "doc_id bigint, text string")
    assert _clusters(find_near_duplicates(docs, COEFFS, JOB)) == [(0, [1]), (3, [4])]
    skip = JOB.with_(short_docs="skip")
    assert _clusters(find_near_duplicates(docs, COEFFS, skip)) == [(0, [1])]


def _write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)
