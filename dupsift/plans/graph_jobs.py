"""Table jobs over a link graph ``(src, dst)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dupsift.operators import graph
from dupsift.operators.cores import core_numbers
from dupsift.session import new_work_dir
from dupsift.sources.report import write_cluster_report as write_report
from dupsift.sources.tables import read_table

# The job's round limit for the component loop.
JOB_ROUND_LIMIT = 10


def _links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "link_edges").select("src", "dst")


def large_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One large-star step over the link graph as given."""
    return graph.large_star(_links(spark, tables_dir))


def small_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One small-star step over the link graph as given."""
    return graph.small_star(_links(spark, tables_dir))


def edge_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed edges a large-star step adds to the link graph."""
    links = _links(spark, tables_dir)
    return graph.edge_changes(graph.large_star(links), links)


def connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fully converged component labels of the link graph."""
    return graph.connected_components(_links(spark, tables_dir))


def connected_components_round_limited(
    spark: SparkSession, tables_dir: str, max_rounds: int = JOB_ROUND_LIMIT
) -> DataFrame:
    """The edge set the plain alternating loop holds after at most ``max_rounds``."""
    return graph.alternating_rounds(_links(spark, tables_dir), max_rounds).edges


def component_round_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounds the plain alternating loop needs to converge on the link graph."""
    result = graph.alternating_rounds(_links(spark, tables_dir), max_rounds=None)
    return spark.createDataFrame(
        [(result.rounds, result.rounds <= JOB_ROUND_LIMIT)], "rounds int, converged_within_10 boolean"
    )


def group_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per component: root and its other nodes, ascending."""
    return graph.group_clusters(graph.connected_components(_links(spark, tables_dir)))


def graph_component_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every component with at least two nodes."""
    return graph.component_sizes(graph.connected_components(_links(spark, tables_dir)))


def write_cluster_report(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the components of the link graph as a text report and read it back."""
    clusters = graph.group_clusters(graph.connected_components(_links(spark, tables_dir)))
    path = output_path or new_work_dir(spark, "report")
    write_report(clusters, path)
    return spark.read.text(path).select(F.col("value").alias("line"))


def link_graph_cores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How densely each node is linked in: high cores hold a giant component together, chains and leaves have core 1."""
    return core_numbers(_links(spark, tables_dir))
