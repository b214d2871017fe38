"""WARC archives of web pages, with oversized payloads as chunk rows.

A payload is cut into pieces of bounded size before it leaves the table. Each
chunk is one row, known by its record and chunk number, and becomes one WARC
record: a ``response`` and, for the rest of a long payload, ``continuation``
segments. Every chunk carries the SHA-1 of the payload up to its end, so the
last one has the digest of the whole, and no Python worker holds a whole payload. Spark's text source writes and splits the
files, with the WARC version line as the separator of records.

Of pages with equal payloads of at least ``min_bytes``, the one with the
smallest id is stored; the others become ``revisit`` records that refer to it.
A missing payload is an empty one and a missing URL an empty one. A record's
name holds the page id and the payload's digest, so rows that repeat a page id
keep their own payloads. Other columns are not archived. An empty table gives
an empty archive.
"""

from __future__ import annotations

import hashlib
from base64 import b32encode
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapekit.functions.joins import broadcast_if_small, materialize
from tapekit.llm.textbatch import map_texts
from tapekit.session import new_work_dir
from tapekit.sources.dataset import read_table

CHUNK_BYTES = 1 << 20
_VERSION = "WARC/1.1\r\n"
_END = "\r\n\r\n"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNKS = "record string, page_id long, kind string, refers_to long, chunk int, last boolean, payload_bytes long, payload_digest string, data binary"


def _name(digest: bytes) -> str:
    return b32encode(digest).decode()


def cut_payload(payload: bytes, chunk_bytes: int) -> Iterator[bytes]:
    """Chunks of at most ``chunk_bytes``, whole characters each, none with a record separator inside."""
    at, separator = 0, _VERSION.encode()
    while True:
        end = min(at + chunk_bytes, len(payload))
        while end < len(payload) and end > at + 1 and payload[end] & 0xC0 == 0x80:
            end -= 1
        found = payload.find(separator, at, end + len(separator) - 1)
        if found >= 0:
            end = min(end, found + 1)
        yield payload[at:end]
        at = end
        if at >= len(payload):
            return


def _record_name(page_id: int | None, digest: str) -> str:
    return f"urn:page:{'' if page_id is None else page_id}:{digest}"


def _records(chunk_bytes: int, date: str) -> Callable:
    """Text of every record after its version line, up to the blank lines that end it.

    The pieces of a payload come one after the other; its digest and its chunk
    number are carried from piece to piece.
    """
    def record(fields: dict, block: bytes) -> str:
        lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
        return f"{_VERSION}{lines}WARC-Date: {date}\r\nContent-Length: {len(block)}\r\n\r\n{block.decode()}"

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
        so_far, number, at = hashlib.sha1(), 0, 0
        for batch in batches:
            for page_id, url, digest, size, refers_to, first, piece in zip(*(c for c in batch.columns)):
                page_id, size, digest = page_id.as_py(), size.as_py(), _name(bytes.fromhex(digest.as_py()))
                name, target = _record_name(page_id, digest), quote(url.as_py() or "", safe=":/?#[]@!$&'()*+,;=%~")
                if refers_to.is_valid:
                    yield record({"WARC-Type": "revisit", "WARC-Record-ID": f"<{name}>", "WARC-Target-URI": target,
                                  "WARC-Profile": _PROFILE, "WARC-Refers-To": f"<{_record_name(refers_to.as_py(), digest)}>",
                                  "X-Payload-Length": size, "WARC-Payload-Digest": f"sha1:{digest}"}, b"")
                    continue
                if first.as_py():
                    so_far, number, at = hashlib.sha1(), 0, 0
                for chunk in cut_payload(piece.as_py().encode(), chunk_bytes):
                    so_far.update(chunk)
                    number, at = number + 1, at + len(chunk)
                    kind = {"WARC-Type": "response", "WARC-Record-ID": f"<{name}>", "WARC-Target-URI": target,
                            "Content-Type": "application/http; msgtype=response"} if number == 1 else {
                                "WARC-Type": "continuation", "WARC-Record-ID": f"<{name}:{number}>",
                                "WARC-Segment-Origin-ID": f"<{name}>"}
                    yield record({**kind, "WARC-Segment-Number": None if number == 1 and at == size else number,
                                  "WARC-Segment-Total-Length": len(_HTTP) + at if at == size and number > 1 else None,
                                  "X-Payload-Digest-So-Far": f"sha1:{_name(so_far.digest())}"},
                                 (_HTTP if number == 1 else b"") + chunk)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for text in texts(batches):
            waiting.append(text)
            size += len(text)
            if size > 4 << 20:
                yield pa.RecordBatch.from_pydict({"value": pa.array(waiting, pa.string())})
                waiting, size = [], 0
        if waiting:
            yield pa.RecordBatch.from_pydict({"value": pa.array(waiting, pa.string())})
    return run


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES,
                   date: str = "2026-01-01T00:00:00Z") -> None:
    """Write ``page_id, url, html`` as WARC files into the new folder ``path``."""
    spark = pages.sparkSession
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.sha1(F.encode(html, "UTF-8")).alias("digest"),
                         F.octet_length(html).cast("long").alias("size"))
    known = materialize(spark, pages.select("page_id", "digest", "size").where(F.col("size") >= min_bytes), "payloads")
    first = known.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    again = known.join(first, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to")
    again, _ = broadcast_if_small(materialize(spark, again.distinct(), "revisits"))
    # A revisit needs no payload; others are cut into pieces here.
    pieces = F.when(F.col("refers_to").isNotNull(), 1).otherwise(F.greatest(F.lit(1), F.ceil(F.length("html") / F.lit(chunk_bytes))))
    rows = pages.join(again, ["page_id", "digest"], "left").withColumn("piece", F.explode(F.sequence(F.lit(0), pieces.cast("int") - 1)))
    text = F.when(F.col("refers_to").isNull(), F.substring("html", F.col("piece") * chunk_bytes + 1, F.lit(chunk_bytes)))
    rows = rows.select("page_id", "url", "digest", "size", "refers_to", (F.col("piece") == 0).alias("first"), text.alias("text"))
    map_texts(rows, _records(chunk_bytes, date), "value string").write.option("lineSep", _END).text(path)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def number(name: str | None) -> int | None:
        digits = (name or "").removeprefix("<urn:page:").rstrip(">").partition(":")[0]
        return int(digits) if digits else None

    for batch in batches:
        rows = []
        for text in batch.column(0).cast(pa.binary()):
            head, _, rest = text.as_py().partition(b"\r\n\r\n")
            if not head:
                continue
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n"))
            size, kind = int(fields["Content-Length"]), fields["WARC-Type"]
            if len(rest) < size:
                raise ValueError(f"record {fields['WARC-Record-ID']} is cut off or contains a record separator")
            data = rest[:size].partition(_HTTP)[2] if kind == "response" else rest[:size]
            digest = fields.get("WARC-Payload-Digest", fields.get("X-Payload-Digest-So-Far")).removeprefix("sha1:")
            last = "WARC-Segment-Total-Length" in fields or "WARC-Segment-Number" not in fields
            record = fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"])
            rows.append((record, number(record), kind,
                         number(fields.get("WARC-Refers-To")), int(fields.get("WARC-Segment-Number", 1)), last,
                         int(fields.get("X-Payload-Length", len(data))), digest, data))
        if rows:
            types = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.bool_(), pa.int64(), pa.string(), pa.binary()]
            names = [c.split()[0] for c in _CHUNKS.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The chunk table of the archives that :func:`write_archives` wrote.

    ``record, page_id, kind, refers_to, chunk, last, payload_bytes, payload_digest,
    data``: bytes of this chunk (of a revisit: of the payload it stands for)
    and the digest of the payload up to its end.
    """
    return map_texts(spark.read.option("lineSep", _VERSION).text(path), _parse, _CHUNKS)


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Payloads from their chunks in order: the digest is carried from one chunk to the next."""
    at, so_far, size = None, hashlib.sha1(), 0
    for batch in batches:
        rows = []
        for record, page_id, kind, refers_to, chunk, last, length, digest, data in zip(*(c.to_pylist() for c in batch.columns)):
            if kind != "revisit":
                # Rows that repeat both id and payload have the same chunks, side by side.
                if at != (record, chunk):
                    if chunk == 1:
                        so_far, size = hashlib.sha1(), 0
                    elif at != (record, chunk - 1):
                        raise ValueError(f"chunk {chunk - 1} of {record} is missing")
                    so_far.update(data)
                    size += length
                    at = record, chunk
                if _name(so_far.digest()) != digest:
                    raise ValueError(f"chunk {chunk} of {record} does not match its digest")
                length = size
            if last:
                rows.append((page_id, length, digest, "revisit" if kind == "revisit" else "response", refers_to))
        if rows:
            types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])


def payload_index(chunks: DataFrame) -> DataFrame:
    """One row per archived page, every digest recomputed from the stored bytes.

    Only the chunks of oversized payloads are brought together, in order; a
    task holds one chunk at a time.
    """
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    whole = (F.col("chunk") == 1) & F.col("last")
    long = chunks.where(~whole).repartition("record").sortWithinPartitions("record", "chunk")
    return map_texts(chunks.where(whole), _verified, schema).union(map_texts(long, _verified, schema))


def warc_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back and return what they hold."""
    path = new_work_dir(spark, "warc")
    write_archives(read_table(spark, root, "pages"), path)
    return payload_index(read_archives(spark, path))
