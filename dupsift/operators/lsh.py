"""LSH banding, bucketing and candidate edges.

Band rows are kept in a compact form for the shuffle: the ``rows`` 32-bit
slots of a band are packed two per BIGINT (``key0``, ``key1``, ...), which is
injective for both signed and unsigned slots. Grouping and joining on a few
fixed-width longs is cheaper than on arrays; the public operators unpack the
keys back into ``band ARRAY<BIGINT>``.

Skew: all short documents share one band value per band, and boilerplate
pages pile into a few huge buckets. Bucket statistics come from a partial
(map-side) aggregation, so a hot bucket costs one row per map task in the
shuffle. Candidate edges treat hot buckets apart: their members stay where they
are, and only the rows of all other buckets are shuffled, once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dupsift.config import MinHashSettings, auto_band_layout
from dupsift.functions.hashing import to_signed32
from dupsift.session import reliable

_LOW32 = (1 << 32) - 1


def key_columns(rows: int) -> list[str]:
    return [f"key{j}" for j in range((rows + 1) // 2)]


def _pack(slots: list[Column]) -> list[Column]:
    keys = []
    for j in range(0, len(slots), 2):
        if j + 1 < len(slots):
            keys.append(F.shiftleft(slots[j], 32).bitwiseOR(slots[j + 1].bitwiseAND(F.lit(_LOW32))))
        else:
            keys.append(slots[j])
    return keys


def _unpack(rows: int, signed: bool) -> Column:
    parts: list[Column] = []
    for j, name in enumerate(key_columns(rows)):
        key = F.col(name)
        if 2 * j + 1 < rows:
            high = F.shiftright(key, 32) if signed else F.shiftrightunsigned(key, 32)
            low = to_signed32(key) if signed else key.bitwiseAND(F.lit(_LOW32))
            parts += [high, low]
        else:
            parts.append(key)
    return F.array(*parts)


def band_key_rows(
    slots: DataFrame, bands: int, rows: int, id_col: str = "doc_id", skip_short: bool = False
) -> DataFrame:
    """``(id, band_idx, key0, ...)``: one row per document and band, from slot columns.

    Band i covers slots ``i*rows .. (i+1)*rows - 1``. With ``skip_short``,
    documents without shingles (``n_shingles = 0``) are left out.
    """
    if skip_short:
        slots = slots.where(F.col("n_shingles") > 0)
    structs = []
    for i in range(bands):
        band_slots = [F.col(f"s{i * rows + k}") for k in range(rows)]
        fields = [F.lit(i).alias("band_idx")] + [
            c.alias(n) for c, n in zip(_pack(band_slots), key_columns(rows), strict=True)
        ]
        structs.append(F.struct(*fields))
    return slots.select(F.col(id_col), F.inline(F.array(*structs)))


def unpack_bands(band_rows: DataFrame, rows: int, signed: bool, id_col: str = "doc_id") -> DataFrame:
    """``(id, band_idx, band ARRAY<BIGINT>)`` from packed band rows."""
    return band_rows.select(F.col(id_col), F.col("band_idx").cast("int"), _unpack(rows, signed).alias("band"))


def lsh_bands(signatures: DataFrame, bands: int, rows: int, id_col: str = "doc_id") -> DataFrame:
    """Split ``signature`` arrays into ``bands`` bands of ``rows`` slots.

    One row per document and band: ``(id, band_idx, band)``; slots past
    ``bands * rows`` are unused.
    """
    structs = [
        F.struct(F.lit(i).alias("band_idx"), F.slice("signature", i * rows + 1, rows).alias("band"))
        for i in range(bands)
    ]
    return signatures.select(F.col(id_col), F.inline(F.array(*structs)))


def lsh_bands_auto(signatures: DataFrame, bands: int, num_perm: int, id_col: str = "doc_id") -> DataFrame:
    """Banding when only the band count is given: rows = num_perm // bands.

    Every full band of that many slots is emitted, so the band count can
    exceed the one asked for (32 slots, 12 bands asked: 16 bands of 2).
    """
    n_bands, rows = auto_band_layout(num_perm, bands)
    return lsh_bands(signatures, n_bands, rows, id_col)


def bucket_stats(band_rows: DataFrame, rows: int, id_col: str = "doc_id") -> DataFrame:
    """``(band_idx, key0.., min_id, size)``: one row per bucket, singletons included."""
    keys = ["band_idx", *key_columns(rows)]
    return band_rows.groupBy(*keys).agg(F.min(id_col).alias("min_id"), F.count(F.lit(1)).alias("size"))


def lsh_buckets(band_rows: DataFrame, settings: MinHashSettings, id_col: str = "doc_id") -> DataFrame:
    """``(band_idx, band, min_id, size)`` for every bucket of packed band rows."""
    stats = bucket_stats(band_rows, settings.rows, id_col)
    return stats.select(
        F.col("band_idx").cast("int"),
        _unpack(settings.rows, settings.arithmetic == "signed").alias("band"),
        "min_id",
        "size",
    )


# One in so many documents is looked at to find hot buckets; those with as many of them as HOT_MEMBERS are hot.
LOOK_EVERY = 256
HOT_MEMBERS = 32


def _hot_buckets(band_rows: DataFrame, keys: list[str], id_col: str) -> DataFrame:
    """``(keys)`` of buckets with very many members: a small table, since each stands for thousands of rows."""
    looked_at = band_rows.where(F.pmod(F.xxhash64(id_col), F.lit(LOOK_EVERY)) == 0)
    return reliable(looked_at.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= HOT_MEMBERS).select(*keys))


def candidate_edges(band_rows: DataFrame, rows: int, id_col: str = "doc_id") -> DataFrame:
    """Star edges of every bucket: ``(src = bucket min, dst = other member)``, distinct.

    A bucket of k documents yields k - 1 edges; two non-minimum members get
    no edge from it. The smallest member is found in one shuffle of the band
    rows; those of hot buckets get it by a broadcast instead, so that no task
    has to take a hot bucket whole. ``band_rows`` is read several times, so pass
    a materialised table (see ``dupsift.session.reliable``) or a projection of one.
    """
    keys = ["band_idx", *key_columns(rows)]
    members = band_rows.select(F.col(id_col).alias("dst"), *keys)
    hot = _hot_buckets(band_rows, keys, id_col)
    first = F.min("dst").over(Window.partitionBy(*keys).orderBy("dst"))
    if hot.isEmpty():
        edges = members.select(first.alias("src"), "dst")
    else:
        smallest = reliable(members.join(F.broadcast(hot), keys).groupBy(*keys).agg(F.min("dst").alias("src")))
        others = members.join(F.broadcast(smallest), keys, "left_anti").select(first.alias("src"), "dst")
        edges = others.unionAll(members.join(F.broadcast(smallest), keys).select("src", "dst"))
    return edges.where(F.col("src") != F.col("dst")).distinct()


def band_keys_from_settings(
    slots: DataFrame, settings: MinHashSettings, id_col: str = "doc_id"
) -> DataFrame:
    """Packed band rows for a preset, honouring its ``short_docs`` mode."""
    return band_key_rows(slots, settings.bands, settings.rows, id_col, skip_short=settings.short_docs == "skip")
