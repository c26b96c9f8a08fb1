"""Shard assignment by a weighted hash tree.

Shards are leaves of a tree of regions and racks. A row descends it: at each
level every child draws an exponential variate from a hash of the row's key
and the child's name, divided by the child's weight, and the smallest draw
wins, so children receive rows in proportion to their weights. A node's
weight is the sum of its leaves. Changing a leaf's weight changes draws only
along its own path: rows move between a changed subtree and the rest, never
between two unchanged subtrees.

New capacity is added as a region of its own (``grow``): its draws are new
and all others stay as they are, so rows move only into the new shard.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dupsift.llm.expressions import bind, without
from dupsift.session import reliable

ROW_OVERHEAD_BYTES = 16
RACKS_PER_REGION = 2
SHARDS_PER_RACK = 4


@dataclass(frozen=True)
class Shard:
    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_layout(shards: int) -> list[Shard]:
    """Shards 0 .. n-1 of equal weight, four to a rack and two racks to a region."""
    per_region = RACKS_PER_REGION * SHARDS_PER_RACK
    return [Shard(i, f"region-{i // per_region}", f"rack-{i // SHARDS_PER_RACK}") for i in range(shards)]


def grow(layout: list[Shard], weight: float = 1.0) -> list[Shard]:
    """``layout`` and one more shard, numbered next, in a region of its own."""
    number = max((s.number for s in layout), default=-1) + 1
    return [*layout, Shard(number, f"added-region-{number}", f"added-rack-{number}", weight)]


_RACKS = "array<struct<name:string,weight:double,inside:array<struct<name:string,weight:double,number:int>>>>"
_TREE = f"array<struct<name:string,weight:double,inside:{_RACKS}>>"


def _pick(key: Column, children: Column) -> Column:
    """The child with the smallest draw; the first of equal ones."""

    def draw(child: Column, place: Column) -> Column:
        # 53 hash bits give a uniform number in (0, 1]; -ln(u) / w is an exponential draw of rate w.
        uniform = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + 1) / F.lit(float(1 << 53))
        return F.struct((-F.ln(uniform) / child["weight"]).alias("draw"), place.alias("place"))

    return bind(children, lambda c: F.get(c, F.array_min(F.transform(c, draw))["place"]))


def shard_of(key: Column, layout: list[Shard]) -> Column:
    """The shard number a key belongs to under ``layout``; shards of weight zero get nothing.

    Only the children of the chosen region and rack are drawn for, so the work
    for a row grows with the tree's width, not with its leaves.
    """
    tree: dict[str, dict[str, list[Shard]]] = {}
    for s in layout:
        if s.weight > 0:
            tree.setdefault(s.region, {}).setdefault(s.rack, []).append(s)
    if not tree:
        raise ValueError("the layout has no shard with a positive weight")

    def node(name: str, inside: list[dict]) -> dict:
        return {"name": name, "weight": sum(child["weight"] for child in inside), "inside": inside}

    regions = [
        node(region, [
            node(f"{region}/{rack}", [{"name": f"{region}/{rack}/{s.number}", "weight": s.weight, "number": s.number} for s in shards])
            for rack, shards in racks.items()
        ])
        for region, racks in tree.items()
    ]
    whole = F.from_json(F.lit(json.dumps(regions)), _TREE)
    return _pick(key, _pick(key, _pick(key, whole)["inside"])["inside"])["number"]


def assign_shards(
    docs: DataFrame, layout: list[Shard], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with ``size``, ``text_crc32``, ``shard`` and ``grown_shard``.

    ``size`` is the text's UTF-8 bytes plus 16; a null text counts as empty.
    ``grown_shard`` is the shard under ``grow(layout)``. Only the id decides,
    so repeated ids share a shard and all null ids lie in one. Input columns
    of these names are replaced.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    key = F.col(f"`{id_col}`")
    return without(docs, "size", "text_crc32", "shard", "grown_shard").select(
        "*",
        (F.octet_length(text) + ROW_OVERHEAD_BYTES).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        shard_of(key, layout).cast("int").alias("shard"),
        shard_of(key, grow(layout)).cast("int").alias("grown_shard"),
    )


def number_slots(rows: DataFrame, order: list[str], chunks: int) -> DataFrame:
    """Add ``slot``: 0, 1, 2 … within each shard, by hashed chunk, then ``order``.

    A shard is numbered in ``chunks`` parts, each a task's share of its own;
    a table of one count per shard and chunk gives every part its offset.
    Rows that ``order`` cannot tell apart take their slots in any order.
    """
    chunked = without(rows, "slot").withColumn(
        "_chunk", F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in order]), F.lit(chunks)).cast("int")
    )
    counts = chunked.groupBy("shard", "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("shard").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = reliable(
        counts.select("shard", "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    )
    within = Window.partitionBy("shard", "_chunk").orderBy(*[F.col(f"`{c}`") for c in order])
    # At most shards x chunks offsets, a number fixed by the arguments.
    return (
        chunked.withColumn("_row", F.row_number().over(within))
        .join(F.broadcast(offsets), ["shard", "_chunk"])
        .withColumn("slot", (F.col("_offset") + F.col("_row") - 1).cast("bigint"))
        .drop("_chunk", "_row", "_offset")
    )
