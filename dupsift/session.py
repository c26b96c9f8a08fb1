"""Session helpers: reliable materialisation and the shared work folder.

Iterative and multi-use intermediate results are written as Parquet tables
into the shared folder named by the session (``spark.checkpoint.dir`` or
``SparkContext.setCheckpointDir``) and read back, which cuts their lineage:
a lost executor never forces a recomputation from the raw corpus. Jobs that
write tables create fresh sub-folders of that same shared folder.
"""

from __future__ import annotations

import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Folders that ``reliable`` wrote in this process, by the DataFrame that reads them.
_stage_paths: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        # Single-machine session: a private folder on this machine is shared by all tasks.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="dupsift-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "no checkpoint folder: set spark.checkpoint.dir (a folder every executor can reach)"
        " or call SparkContext.setCheckpointDir before running iterative jobs"
    )


def reliable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder and
    return a DataFrame that reads it back, cutting the lineage.

    Unlike an eager ``checkpoint()``, which computes its input once to count
    it and again to write it, the table is computed exactly once; Parquet
    also stores it compressed and columnar.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "stage")
    df.write.parquet(path)
    stage = spark.read.parquet(path)
    _stage_paths[stage] = path
    return stage


def discard(*stages: DataFrame) -> None:
    """Delete the tables behind DataFrames that ``reliable`` returned.

    Call it once nothing lazy reads them any more. DataFrames that
    ``reliable`` did not return are left alone.
    """
    for stage in stages:
        path = _stage_paths.pop(stage, None)
        if path is not None:
            spark = stage.sparkSession
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder path under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return base.rstrip("/") + f"/dupsift-{label}-{uuid.uuid4().hex[:12]}"
