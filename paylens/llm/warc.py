"""WARC archives: written from pages, and read back as a stream.

Every record is a gzip member of its own, so a reader can start at any record.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.session import checkpoint_root, ship_package
from paylens.sources.files import filesystem

_CHUNK = 1 << 20
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str, least_revisit: int = 1000, archive_bytes: int = 256 << 20) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html); returns (path, records).

    Of rows with equal payloads of at least ``least_revisit`` bytes, the one with the
    largest page_id is stored in full and the others refer to it. A NULL html is an empty
    payload. Rows with a NULL page_id can refer but are not referred to; rows that repeat
    the largest page_id are all stored in full. A NULL url is left out of the record.
    Columns other than these three are not stored.

    Tasks write under names of their own, and only the files of tasks that succeeded are
    in the result, so a lost executor leaves no half archive in it.
    """
    ship_package(pages.sparkSession)
    checkpoint_root(pages.sparkSession)
    body = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), body.alias("payload"))
    # Short payloads refer to nothing. Names of their own spread them over the join's tasks.
    digest = F.when(F.length("payload") >= least_revisit, F.sha1("payload")).otherwise(F.concat_ws(" ", F.lit("page"), "page_id"))
    rows = rows.withColumn("digest", digest)
    stored = (
        rows.where(F.length("payload") >= least_revisit).groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored"))
    rows = rows.join(stored, "digest", "left").select("page_id", "url", "payload", refers.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = filesystem(folder)
        fs.create_dir(root, recursive=True)
        out, path, records = None, "", 0
        for batch in batches:
            for row in zip(*(batch[name] for name in ("page_id", "url", "payload", "refers_to")), strict=True):
                if out is None:
                    path, records = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                    out = fs.open_output_stream(path, compression=None)
                out.write(record(*(value.as_py() for value in row), date))
                records += 1
                if out.tell() >= archive_bytes:
                    out.close()
                    yield _manifest(folder, path, records)
                    out = None
        if out is not None:
            out.close()
            yield _manifest(folder, path, records)

    return rows.mapInArrow(write, "path string, records long").checkpoint()


def _manifest(folder: str, path: str, records: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"path": [f"{folder}/{path.rsplit('/', 1)[1]}"], "records": [records]})


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed record; a revisit keeps the payload's length and digest only."""
    revisit = refers_to is not None
    block = _HTTP if revisit else _HTTP + payload
    digest = lambda data: "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe=":/?#[]@!$&'()*+,;=%-._~"),
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Payload-Digest": digest(payload),
        "WARC-Payload-Length": len(payload),
        "WARC-Block-Digest": digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(5, zlib.DEFLATED, 31)
    return packer.compress(head.encode()) + packer.compress(block) + packer.compress(b"\r\n\r\n") + packer.flush()


def _members(stream: BinaryIO) -> Iterator[Iterator[bytes]]:
    """The gzip members of a stream, each as decompressed chunks to be read to its end."""
    left = stream.read(_CHUNK)

    def chunks() -> Iterator[bytes]:
        nonlocal left
        unpack = zlib.decompressobj(31)
        while not unpack.eof:
            if not left:
                raise ValueError("the archive ends inside a record")
            data = unpack.decompress(left, _CHUNK)
            left = unpack.unused_data if unpack.eof else unpack.unconsumed_tail or stream.read(_CHUNK)
            if data:
                yield data

    while left:
        yield chunks()
        left = left or stream.read(_CHUNK)


def read_records(stream: BinaryIO, with_payload: bool = False) -> Iterator[dict]:
    """The records of an archive, checked for length and digests as they are read.

    Reads records of every type from any WARC file with one gzip member per record. Digests
    are optional; those of a kind that ``hashlib`` knows are verified. Where the block is an
    HTTP message, the payload is what follows its header, otherwise the whole block.

    Holds one chunk at a time, or one payload if asked for. Raises ValueError for a
    damaged record.
    """
    for member in _members(stream):
        data = b""
        while b"\r\n\r\n" not in data:
            data += next(member, b"") or _damaged("no end of the header")
        head, data = data.split(b"\r\n\r\n", 1)
        fields = _fields(head.decode("utf-8", "replace"))
        revisit = fields.get("warc-type") == "revisit"
        block, payload = _Digest(fields.get("warc-block-digest")), _Digest(fields.get("warc-payload-digest"))
        rest, kept = int(fields.get("content-length") or _damaged("no Content-Length")), []
        inside = not fields.get("content-type", "").replace(" ", "").startswith("application/http")
        before = b""  # the HTTP header, until its end is found
        while rest:
            data = data or next(member, b"") or _damaged("the record is shorter than its Content-Length")
            part, data = data[:rest], data[rest:]
            rest -= len(part)
            block.update(part)
            if not inside:
                before += part
                if b"\r\n\r\n" not in before:
                    continue
                part, inside = before.split(b"\r\n\r\n", 1)[1], True
            payload.update(part)
            if with_payload:
                kept.append(part)
        if data + b"".join(member) != b"\r\n\r\n":
            _damaged("the record is longer than its Content-Length")
        if not block.holds():
            _damaged("the block digest differs")
        length = fields.get("warc-payload-length")
        if not revisit and not (payload.holds() and int(length or payload.length) == payload.length):
            _damaged("the payload digest differs")
        yield {
            "page_id": _page(fields.get("warc-record-id")),
            "payload_bytes": (int(length) if length else None) if revisit else payload.length,
            "payload_digest": payload.stated_sha1 if revisit else payload.sha1.hexdigest(),
            "record_type": fields.get("warc-type"),
            "refers_to": _page(fields.get("warc-refers-to")),
            "url": fields.get("warc-target-uri"),
            "record_id": fields.get("warc-record-id"),
            "refers_to_record": fields.get("warc-refers-to"),
            "payload": b"".join(kept) if with_payload and not revisit else None,
        }


def _fields(head: str) -> dict[str, str]:
    """A record's named fields; names in lower case, continued lines joined."""
    version, *lines = head.split("\r\n")
    if not version.startswith("WARC/"):
        _damaged("no WARC header")
    fields, name = {}, ""
    for line in lines:
        if line[:1] in (" ", "\t"):
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


class _Digest:
    """Length and SHA-1 of data that pass by, and whether they have the digest ``stated``."""

    def __init__(self, stated: str | None) -> None:
        self.length, self.sha1 = 0, hashlib.sha1()
        kind, _, self.stated = (stated or "").partition(":")
        kind = kind.lower().replace("-", "")
        self.other = hashlib.new(kind) if kind in hashlib.algorithms_guaranteed and not kind.startswith("shake") else None
        self.stated_sha1 = self._hexadecimal() if kind == "sha1" else None

    def update(self, data: bytes) -> None:
        self.length += len(data)
        self.sha1.update(data)
        if self.other:
            self.other.update(data)

    def holds(self) -> bool:
        return self.other is None or self._hexadecimal() == self.other.hexdigest()

    def _hexadecimal(self) -> str:
        """Digests are stated in hexadecimal or in base 32."""
        if len(self.stated) == 2 * self.other.digest_size:
            return self.stated.lower()
        try:
            return base64.b32decode(self.stated.upper() + "=" * (-len(self.stated) % 8)).hex()
        except ValueError:
            return self.stated


def _page(name: str | None) -> int | None:
    """The page_id that a record of ours is named after."""
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if re.fullmatch(r"-?\d+", number) else None


def _damaged(what: str) -> bytes:
    raise ValueError(what)


def read_archives(spark: SparkSession, archives: DataFrame, with_payload: bool = False) -> DataFrame:
    """The records of all ``archives`` (path), one task reading an archive at a time.

    ``page_id`` and ``refers_to`` are NULL in archives of other origin; their records are told
    apart by ``record_id`` and ``refers_to_record``.
    """
    ship_package(spark)
    schema = (
        "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, record_id string, "
        "refers_to_record string, payload binary"
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                fs, name = filesystem(path)
                with fs.open_input_stream(name, compression=None) as stream:
                    held, size = [], 0
                    for found in read_records(stream, with_payload):
                        held.append(found)
                        size += len(found["payload"] or b"") + 200
                        if size > 8 * _CHUNK:
                            yield pa.RecordBatch.from_pylist(held, _ARROW)
                            held, size = [], 0
                    if held:
                        yield pa.RecordBatch.from_pylist(held, _ARROW)

    return archives.select("path").repartition(spark.sparkContext.defaultParallelism).mapInArrow(read, schema)


_ARROW = pa.schema(
    [
        ("page_id", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("url", pa.string()),
        ("record_id", pa.string()),
        ("refers_to_record", pa.string()),
        ("payload", pa.binary()),
    ]
)
