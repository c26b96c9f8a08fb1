"""End-to-end near-duplicate detection over a document table.

documents -> signatures -> band rows -> candidate edges -> components.

The three intermediate tables that are read more than once (signatures,
band rows and edges) are written to the shared checkpoint folder, so each is
computed exactly once and survives executor loss.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dupsift.config import JOB, MinHashSettings
from dupsift.operators.graph import connected_components, group_clusters
from dupsift.operators.lsh import band_keys_from_settings, candidate_edges
from dupsift.operators.minhash import Coefficients, minhash_slots, slots_to_array
from dupsift.session import reliable
from dupsift.sources.lines import assign_dense_ids


@dataclass
class NearDuplicates:
    """Intermediate and final tables of one detection run.

    slots:     (id, n_shingles, s0 .. s{n-1}); materialised on request.
    band_rows: (id, band_idx, key0 ..), packed band keys, materialised.
    edges:     (src, dst) candidate star edges, materialised.
    labels:    (node, component) for every linked document except the
               smallest of its cluster.
    """

    settings: MinHashSettings
    slots: DataFrame
    band_rows: DataFrame
    edges: DataFrame
    labels: DataFrame

    def signatures(self, id_col: str = "doc_id") -> DataFrame:
        return slots_to_array(self.slots, self.settings.num_perm, id_col)

    def clusters(self) -> DataFrame:
        """(component, members): one row per cluster, members ascending."""
        return group_clusters(self.labels)


def signature_table(
    docs: DataFrame,
    coefficients: Coefficients,
    settings: MinHashSettings = JOB,
    id_col: str = "doc_id",
    text_col: str = "text",
    materialise: bool = True,
) -> DataFrame:
    """Slot columns for every document, written once when ``materialise``."""
    slots = minhash_slots(docs.select(id_col, text_col), coefficients, settings, id_col, text_col)
    return reliable(slots) if materialise else slots


def find_near_duplicates(
    docs: DataFrame,
    coefficients: Coefficients,
    settings: MinHashSettings = JOB,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_components: bool = True,
    keep_signatures: bool = False,
) -> NearDuplicates:
    """Run signatures, banding, star edges and (optionally) connected components.

    Signatures feed only the band rows, so they are not written unless
    ``keep_signatures`` asks for them to be read again later; the band rows,
    read twice, always are.
    """
    slots = signature_table(docs, coefficients, settings, id_col, text_col, materialise=keep_signatures)
    band_rows = reliable(band_keys_from_settings(slots, settings, id_col))
    edges = reliable(candidate_edges(band_rows, settings.rows, id_col))
    labels = connected_components(edges) if with_components else None
    return NearDuplicates(settings, slots, band_rows, edges, labels)


def named_components(edges: DataFrame) -> DataFrame:
    """``connected_components`` for ids of any sortable type.

    The ids are numbered in their own order, so the smallest number of a
    component stands for its smallest id.
    """
    pairs = reliable(edges.select("src", "dst"))
    ids = pairs.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    numbers = reliable(assign_dense_ids(ids, ["id"], "number"))
    numbered = pairs.join(numbers.toDF("src", "_src"), "src").join(numbers.toDF("dst", "_dst"), "dst")
    labels = connected_components(numbered.select(F.col("_src").alias("src"), F.col("_dst").alias("dst")))
    named = labels.join(numbers.toDF("_node", "node"), "node").select("_node", "component")
    return named.join(numbers.toDF("_component", "component"), "component").select(
        F.col("_node").alias("node"), F.col("_component").alias("component")
    )


def label_every_document(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(doc_id, component, is_duplicate) for every document; unlinked documents
    and cluster roots are labelled with their own id."""
    joined = docs.select(id_col).join(
        labels.select(F.col("node").alias(id_col), "component"), id_col, "left"
    )
    component = F.coalesce(F.col("component"), F.col(id_col))
    return joined.select(
        F.col(id_col).alias("doc_id"), component.alias("component"), (component != F.col(id_col)).alias("is_duplicate")
    )
