"""Review operators: fetch documents and show pairs and clusters with their texts.

All are joins over whole tables rather than per-id lookups on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_documents(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents whose id is in ``ids`` (a one-column table); missing ids are skipped
    and each document appears once however often it is named."""
    wanted = ids.select(F.col(ids.columns[0]).alias(id_col))
    return docs.select(id_col, text_col).join(wanted, id_col, "left_semi")


def edge_texts(
    edges: DataFrame, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Every edge with ``src_text`` and ``dst_text``; null texts stay null."""
    texts = docs.select(F.col(id_col), F.col(text_col))
    src = texts.withColumnsRenamed({id_col: "src", text_col: "src_text"})
    dst = texts.withColumnsRenamed({id_col: "dst", text_col: "dst_text"})
    return edges.join(src, "src").join(dst, "dst").select(*(keep or []), "src", "dst", "src_text", "dst_text")


def cluster_members(labels: DataFrame) -> DataFrame:
    """(component, doc_id, is_root): one row per clustered document, roots included."""
    members = labels.select("component", F.col("node").alias("doc_id"), F.lit(False).alias("is_root"))
    roots = labels.select("component").distinct().select(
        "component", F.col("component").alias("doc_id"), F.lit(True).alias("is_root")
    )
    return members.unionByName(roots)


def cluster_texts(labels: DataFrame, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each cluster's root and members with their texts."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return cluster_members(labels).join(texts, "doc_id").select("component", "doc_id", "is_root", "text")


def preview(df: DataFrame, order_cols: list[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows of any stage in ``order_cols`` order, so a look by
    eye is repeatable. A top-n: each task keeps its own n before one merge."""
    return df.orderBy(*order_cols).limit(n)
