"""Web archives (WARC): a writer that stores equal payloads once, and a reader that survives damage.

Every record is a gzip member of its own, as the format asks. Spark's text
writer puts the members into files: its line separator is an empty member,
which unpacks to nothing. So a lost executor's files are written anew like any
other output, and any store that Spark writes to will do.

The reader takes an archive as a stream of pieces, in one task for each file,
and holds no more than a record at a time. Where a check fails (the member's
checksum, the record's length, end mark or digests), it goes on to the next
place at which a member or a version line begins and tries again. What it had
to pass over comes back as a gap with its place in the file.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dupsift.session import reliable

GZIP_START = b"\x1f\x8b\x08"
VERSION_START = b"WARC/1."
END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Shorter payloads are stored every time: a revisit record would take as much room.
MIN_SHARED_BYTES = 100
MAX_HEADER = 1 << 16
_STEP = 1 << 16

FOUND = (
    "archive string, offset bigint, length bigint, record_type string, record_id string, refers_to string,"
    " target_uri string, payload_digest string, payload_bytes bigint, payload binary"
)


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def _fields(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return "\r\n".join(lines).encode("utf-8", "replace") + END


def page_record(key: str, url: str | None, payload: bytes, first: str | None, date: str) -> bytes:
    """One page as a record: a response with its payload, or a revisit of the record ``first``."""
    digest = f"sha256:{hashlib.sha256(payload).hexdigest()}"
    block = _fields("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    if first is None:
        block += payload
    head = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<{key}>",
        "WARC-Date": date,
        # White space and control characters would break the header.
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Profile": first and REVISIT_PROFILE,
        "WARC-Refers-To": first and f"<{first}>",
        "WARC-Payload-Digest": digest,
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _fields("WARC/1.1", head) + block + END


def revisits(pages: DataFrame) -> DataFrame:
    """``(id, digest, first)``: rows of ``(id, html)`` whose payload a smaller id has too, with the smallest such id."""
    prints = reliable(pages.select("id", F.sha2("html", 256).alias("digest"), F.octet_length("html").alias("n")))
    shared = reliable(
        prints.where(F.col("n") >= MIN_SHARED_BYTES)
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.max("id").alias("last"))
        .where("first < last")
        .drop("last")
    )
    return reliable(prints.join(shared, "digest").where("id > first").select("id", "digest", "first").distinct())


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write every row of ``pages`` as a record of ``folder/*.warc.gz``; fails if the folder exists.

    Records are named ``urn:page:<id>``. Of rows with equal payloads of at least
    ``MIN_SHARED_BYTES`` bytes, the one with the smallest id holds the payload
    and the others refer to it. A null html is an empty payload, a null url is
    left out. Rows with a null id always hold their payload, and so do rows that
    repeat the smallest id. Each task writes one file.
    """
    spark = pages.sparkSession
    rows = pages.select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{url_col}`").alias("url"), F.coalesce(F.col(f"`{html_col}`"), F.lit("")).alias("html")
    )
    again = revisits(rows).withColumnsRenamed({"id": "_id", "digest": "_digest"})
    same = (F.col("id") == F.col("_id")) & (F.sha2("html", 256) == F.col("_digest"))
    planned = rows.join(again, same, "left").select(
        F.concat(F.lit("urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).alias("key"),
        "url",
        F.col("html").cast("binary").alias("html"),
        F.concat(F.lit("urn:page:"), F.col("first").cast("string")).alias("first"),
    )
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, urls, payloads, firsts = batch.columns
            records = [
                _member(page_record(keys[i].as_py(), urls[i].as_py(), payloads[i].as_py(), firsts[i].as_py(), date))
                for i in range(batch.num_rows)
            ]
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    members = planned.mapInArrow(pack, "record binary").select(F.col("record").cast("string"))
    members.write.option("encoding", "ISO-8859-1").option("lineSep", _member(b"").decode("latin-1")).text(folder)
    # Spark names the files .txt; archives are known by their ending.
    path = spark._jvm.org.apache.hadoop.fs.Path
    store = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    for file in store.listStatus(path(folder)):
        name = file.getPath().getName()
        if name.startswith("part-"):
            store.rename(file.getPath(), path(folder, name.removesuffix(".txt") + ".warc.gz"))


class Source:
    """The bytes of an archive from place ``at`` on, read piece by piece."""

    def __init__(self, pieces: Iterator[bytes], size: int) -> None:
        self._pieces, self.size, self.at, self.data = pieces, size, 0, bytearray()

    def more(self) -> bool:
        piece = next(self._pieces, None)
        self.data += piece or b""
        return piece is not None

    def drop(self, n: int) -> None:
        del self.data[:n]
        self.at += n

    def skip_to(self, start: bytes) -> None:
        """Go on by at least one byte, to the next ``start`` or the end."""
        self.drop(1)
        while (found := self.data.find(start)) < 0:
            self.drop(max(0, len(self.data) - len(start) + 1))
            if not self.more():
                found = len(self.data)
                break
        self.drop(found)


class Record(NamedTuple):
    fields: dict[str, str]
    payload: bytes | None
    payload_bytes: int | None


def _read_fields(head: bytes) -> list[tuple[str, str]]:
    """Names and values of the header lines after the first; a line without a colon has no name."""
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")[1:]
    pairs = (line.partition(":") if ":" in line else ("", "", line) for line in lines)
    return [(name.strip().lower(), value.strip()) for name, _, value in pairs]


def _agrees(digest: str | None, data: bytes) -> bool:
    """Whether ``digest`` (``name:value`` in base 16 or 32) is that of ``data``; unknown kinds are not checked."""
    name, _, value = (digest or "").lower().partition(":")
    if name not in ("md5", "sha1", "sha256", "sha512"):
        return True
    real = hashlib.new(name, data).digest()
    return value in (real.hex(), base64.b32encode(real).decode().lower(), base64.b32encode(real).decode().lower().rstrip("="))


def take_member(source: Source) -> tuple[int, bytes] | None:
    """Length and content of the gzip member at the source's start, or None if it fails its checks."""
    unpacker, fed, parts = zlib.decompressobj(31), 0, []
    while not unpacker.eof:
        if fed == len(source.data) and not source.more():
            return None
        step = bytes(source.data[fed : fed + _STEP])
        try:
            parts.append(unpacker.decompress(step))
        except zlib.error:
            return None
        fed += len(step)
    return fed - len(unpacker.unused_data), b"".join(parts)


def take_record(source: Source) -> tuple[int, Record] | None:
    """Length and content of the record at the source's start, or None if it fails its checks."""
    while (end := source.data.find(END)) < 0:
        if len(source.data) > MAX_HEADER or not source.more():
            return None
    told = _read_fields(bytes(source.data[:end]))
    fields = dict(told)
    length = fields.get("content-length", "")
    if not re.match(rb"WARC/1\.[0-9]\r\n", source.data) or not re.fullmatch("[0-9]{1,18}", length) or "warc-type" not in fields:
        return None
    # Where a header breaks off, the next one runs into it: a line without a name, or names that come twice.
    if "" in fields or len(fields) < sum(name != "warc-concurrent-to" for name, _ in told):
        return None
    begin = end + len(END)
    close = begin + int(length)
    # A damaged length often points beyond the file; then there is no need to read on.
    if source.at + close + len(END) > source.size:
        return None
    while len(source.data) < close + len(END):
        if not source.more():
            return None
    block = bytes(source.data[begin:close])
    if source.data[close : close + len(END)] != END or not _agrees(fields.get("warc-block-digest"), block):
        return None
    payload, size = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(END)
        size = len(payload)
        if fields["warc-type"] == "revisit":
            whole = dict(_read_fields(head)).get("content-length", "")
            payload, size = None, int(whole) if re.fullmatch("[0-9]{1,18}", whole) else None
    if fields["warc-type"] != "revisit" and not _agrees(fields.get("warc-payload-digest"), payload):
        return None
    return close + len(END), Record(fields, payload, size)


def salvage[T](source: Source, start: bytes, take: Callable[[Source], tuple[int, T] | None]) -> Iterator[tuple[int, int, T | None]]:
    """``(offset, length, content)`` of everything that ``take`` accepts, and of the gaps between, whose content is None."""
    gap = None
    while source.data or source.more():
        taken = take(source)
        if taken is None:
            gap = source.at if gap is None else gap
            source.skip_to(start)
            continue
        if gap is not None:
            yield gap, source.at - gap, None
            gap = None
        yield source.at, *taken
        source.drop(taken[0])
    if gap is not None:
        yield gap, source.at - gap, None


def read_archive(pieces: Iterator[bytes], size: int, packed: bool) -> Iterator[tuple[int, int, Record | None]]:
    """Records and gaps of one archive; those inside a gzip member have the member's place."""
    source = Source(pieces, size)
    if not packed:
        yield from salvage(source, VERSION_START, take_record)
        return
    for offset, length, content in salvage(source, GZIP_START, take_member):
        if content is None:
            yield offset, length, None
        elif content:
            for _, _, record in salvage(Source(iter([content]), len(content)), VERSION_START, take_record):
                yield offset, length, record


def _joined(pieces: Iterator[bytes], start: bytes, size: int) -> Iterator[bytes]:
    """The pieces with the separators that the text reader left out; one at the very end makes no piece."""
    read = 0
    for i, piece in enumerate(pieces):
        part = start + piece if i else piece
        read += len(part)
        yield part
    if size - read == len(start):
        yield start


def _pieces(spark: SparkSession, folder: str, ending: str, start: bytes) -> DataFrame:
    """``(archive, size, piece)``: files as they are stored, cut at every ``start``, in order and one task for each."""
    reader = spark.read.option("encoding", "ISO-8859-1").option("lineSep", start.decode("latin-1"))
    reader = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", f"*{ending}")
    # This codec hands on the bytes as they are. Spark's own Hadoop client knows its setting by a longer name.
    reader = reader.option("io.compression.codecs", "org.apache.hadoop.io.compress.PassthroughCodec")
    for prefix in ("", "org.apache.hadoop.shaded."):
        reader = reader.option(f"{prefix}io.compress.passthrough.extension", ending)
    return reader.text(folder).select("_metadata.file_path", "_metadata.file_size", F.col("value").cast("binary"))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of ``folder/**/*.warc.gz`` and ``*.warc``, and the gaps where nothing could be read.

    One row for each record and each gap, with its archive and place in it. A
    gap's ``record_type`` is null and so is all that follows. ``payload_digest``
    is as the record gives it. A revisit has no payload; its ``payload_bytes``
    are those of the page it stands for. An empty folder gives no rows.
    """
    found = None
    for ending, start in ((".warc.gz", GZIP_START), (".warc", VERSION_START)):

        def read(batches: Iterator[pa.RecordBatch], start: bytes = start) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
            for (archive, size), pieces in groupby(rows, lambda r: (r[0].as_py(), r[1].as_py())):
                stream = _joined((p[2].as_py() for p in pieces), start, size)
                yield from _batches(archive, read_archive(stream, size, start == GZIP_START))

        part = _pieces(spark, folder, ending, start).mapInArrow(read, FOUND)
        found = part if found is None else found.unionAll(part)
    return found


def _batches(archive: str, found: Iterator[tuple[int, int, Record | None]], most: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    names = [f.split()[0] for f in FOUND.split(",")]
    kinds = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 5, pa.int64(), pa.binary()]
    rows, held = [], 0

    def batch() -> pa.RecordBatch:
        columns = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    for offset, length, record in found:
        row = [None] * 7
        if record is not None:
            f = record.fields
            row = [f["warc-type"], *((f.get(k) or "").strip("<>") or None for k in ("warc-record-id", "warc-refers-to", "warc-target-uri"))]
            row += [f.get("warc-payload-digest"), record.payload_bytes, record.payload]
            held += len(record.payload or b"")
        rows.append((archive, offset, length, *row))
        if held > most or len(rows) == 10_000:
            yield batch()
            rows, held = [], 0
    if rows:
        yield batch()
