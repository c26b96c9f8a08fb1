"""Table jobs for signatures, bands, buckets and candidate pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dupsift.config import JOB, NOTEBOOK
from dupsift.operators import lsh
from dupsift.operators.minhash import minhash_signatures, slots_to_array
from dupsift.operators.review import edge_texts as edge_texts_op
from dupsift.operators.graph import group_clusters
from dupsift.plans.dedup import named_components, find_near_duplicates, signature_table
from dupsift.session import reliable
from dupsift.sources.lines import corpus_slice
from dupsift.sources.tables import coefficients, read_texts


def _corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_texts(spark, tables_dir, "corpus_docs")


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_texts(spark, tables_dir, "hub_records", "id")


def minhash_signed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job's 32-slot signature of every corpus document."""
    docs = _corpus(spark, tables_dir)
    return minhash_signatures(docs, coefficients(spark, tables_dir, JOB.num_perm), JOB)


def minhash_unsigned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The notebook's 32-slot signature of every hub record."""
    docs = _records(spark, tables_dir)
    return minhash_signatures(docs, coefficients(spark, tables_dir, NOTEBOOK.num_perm), NOTEBOOK, id_col="id")


def lsh_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10 bands of 3 slots per corpus document."""
    slots = signature_table(_corpus(spark, tables_dir), coefficients(spark, tables_dir), JOB, materialise=False)
    return lsh.lsh_bands(slots_to_array(slots, JOB.num_perm), JOB.bands, JOB.rows)


def lsh_bands_auto(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notebook banding of hub records when only 16 bands are asked for."""
    slots = signature_table(
        _records(spark, tables_dir), coefficients(spark, tables_dir), NOTEBOOK, id_col="id", materialise=False
    )
    return lsh.lsh_bands_auto(slots_to_array(slots, NOTEBOOK.num_perm, "id"), 16, NOTEBOOK.num_perm, id_col="id")


def _job_band_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    slots = signature_table(_corpus(spark, tables_dir), coefficients(spark, tables_dir), JOB, materialise=False)
    return reliable(lsh.band_keys_from_settings(slots, JOB))


def lsh_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bucket of the job's banding with its smallest id and size."""
    return lsh.lsh_buckets(_job_band_rows(spark, tables_dir), JOB)


def candidate_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Star edges from every bucket: (bucket min, other member), distinct."""
    return find_near_duplicates(
        _corpus(spark, tables_dir), coefficients(spark, tables_dir), JOB, with_components=False
    ).edges


def bucket_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per band: how many buckets there are of each size."""
    stats = lsh.bucket_stats(_job_band_rows(spark, tables_dir), JOB.rows)
    return stats.groupBy(F.col("band_idx").cast("int").alias("band_idx"), "size").agg(
        F.count(F.lit(1)).alias("buckets")
    )


def largest_buckets(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` largest buckets (ties: smaller band, then smaller min id), ranked."""
    stats = lsh.bucket_stats(_job_band_rows(spark, tables_dir), JOB.rows)
    order = [F.col("size").desc(), F.col("band_idx").asc(), F.col("min_id").asc()]
    best = stats.orderBy(*order).limit(top)
    # The ranking window runs over at most ``top`` rows.
    return best.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        F.col("band_idx").cast("int"),
        "min_id",
        "size",
    )


def _edges_and_docs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    docs = _corpus(spark, tables_dir)
    run = find_near_duplicates(docs, coefficients(spark, tables_dir), JOB, with_components=False)
    return run.edges, docs


def edge_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both texts of every candidate edge."""
    edges, docs = _edges_and_docs(spark, tables_dir)
    return edge_texts_op(edges, docs)


def preview_candidate_edges(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The first ``top`` candidate edges in (src, dst) order with both texts, ranked."""
    edges, docs = _edges_and_docs(spark, tables_dir)
    first = edges.orderBy("src", "dst").limit(top)
    ranked = first.select(F.row_number().over(Window.orderBy("src", "dst")).alias("rank"), "src", "dst")
    with_texts = edge_texts_op(ranked, docs, keep=["rank"])
    return with_texts.select("rank", "src", "dst", "src_text", "dst_text")


def cross_host_duplicate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate edges whose two documents come from different hosts."""
    edges, docs = _edges_and_docs(spark, tables_dir)
    hosts = docs.select("doc_id", "host")
    joined = edges.join(hosts.withColumnsRenamed({"doc_id": "src", "host": "src_host"}), "src").join(
        hosts.withColumnsRenamed({"doc_id": "dst", "host": "dst_host"}), "dst"
    )
    return joined.where(~F.col("src_host").eqNullSafe(F.col("dst_host"))).select("src", "dst", "src_host", "dst_host")


def _notebook_pairs(records: DataFrame, spark: SparkSession, tables_dir: str) -> DataFrame:
    run = find_near_duplicates(
        records, coefficients(spark, tables_dir), NOTEBOOK, id_col="id", with_components=False
    )
    return run.edges


def near_duplicate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notebook flow over all hub records: candidate pairs of string ids."""
    return _notebook_pairs(_records(spark, tables_dir), spark, tables_dir)


def near_duplicate_clusters_notebook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notebook flow over all hub records, end to end: clusters of string ids."""
    return group_clusters(named_components(near_duplicate_pairs(spark, tables_dir)))


def notebook_slice_pairs(spark: SparkSession, tables_dir: str, lang: str = "uk", n: int = 1000) -> DataFrame:
    """Notebook flow over the first ``n`` records of language ``lang`` (by id)."""
    records = corpus_slice(_records(spark, tables_dir), lang, n, id_col="id")
    return _notebook_pairs(records, spark, tables_dir)
