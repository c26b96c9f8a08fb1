"""Reading the stored input tables (one Parquet dataset per table name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dupsift.operators.minhash import read_coefficients


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``{tables_dir}/{name}.parquet`` as a DataFrame; filters and projections
    applied later are pushed into the Parquet scan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


TEXT_PARTITIONS = "spark.dupsift.textPartitions"


def read_texts(spark: SparkSession, tables_dir: str, name: str, key: str = "doc_id") -> DataFrame:
    """``read_table`` for texts that a job cuts up.

    Large tables come in enough splits for all cores. A small one often comes
    as a single split; with ``spark.dupsift.textPartitions`` set, its rows are
    dealt by ``key`` to that many partitions.
    """
    table = read_table(spark, tables_dir, name)
    partitions = spark.conf.get(TEXT_PARTITIONS, None)
    return table.repartition(int(partitions), key) if partitions else table


def coefficients(spark: SparkSession, tables_dir: str, num_perm: int = 32) -> list[tuple[int, int]]:
    """The first ``num_perm`` ``(a, b)`` MinHash coefficient pairs, by slot."""
    return read_coefficients(read_table(spark, tables_dir, "minhash_coefficients"), num_perm)
