"""Physical plans stay in the JVM and do not form Cartesian products."""

import pytest

from dupsift.plans import signature_jobs, text_jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [text_jobs.shingle_hashes_job, signature_jobs.minhash_signed, signature_jobs.candidate_edges,
     ],
)
def test_no_python_udf_or_cartesian_product(spark, small, job):
    plan = _plan(job(spark, small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_signature_scan_prunes_columns(spark, small):
    plan = _plan(signature_jobs.minhash_signed(spark, small))
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
