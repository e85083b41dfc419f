"""Web archives (WARC): write them, make every record of a compressed archive readable on its own, and read them.

Some writers compress a whole archive as one gzip stream, so a record can only be
reached by inflating everything before it. The normaliser inflates such a stream
once, piece by piece, writes each record as a gzip member of its own, and puts an
index beside the archive with the offset, length, type and id of every record.
Readers then fetch single records.

Each task writes files under names of its own and reports them in its rows, so
what a lost or repeated task leaves behind is never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import time
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.tables import pieces, stored
from paddock.zones import new_run_root

#: Payloads below this size are stored again rather than referred to.
REVISIT_BYTES = 100
#: Compressed size from which on a task begins another archive.
ARCHIVE_BYTES = 1 << 30
CHUNK = 1 << 20
#: What the WARC standard calls a revisit whose payload equals that of an earlier record.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: What is read of each record.
_FIELDS = [
    *((name, "string", pa.string()) for name in ("record_id", "record_type", "url", "date", "refers_to")),
    ("payload", "binary", pa.binary()), ("payload_digest", "string", pa.string()), ("payload_bytes", "long", pa.int64()),
]
_FOLDED = re.compile(r"\r\n[ \t]+")
_CONTROL = re.compile(r"[\x00-\x1f\x7f]")
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def _open(path: str, write: bool = False) -> BinaryIO:
    """A stream on a file of any store that pyarrow knows by its address; a bare path is a local or mounted file."""
    store, name = fs.FileSystem.from_uri(path)
    if not write:
        return store.open_input_file(name)
    store.create_dir(name.rpartition("/")[0], recursive=True)
    return store.open_output_stream(name, compression=None)


def record(headers: dict[str, object], block: bytes) -> bytes:
    """One WARC record. Header values are written as they are, in UTF-8; only control characters, which could end a header, are percent-encoded."""
    lines = [f"{k}: {_CONTROL.sub(lambda c: quote(c[0]), str(v))}" for k, v in headers.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def _write(folder: str):
    """Write pages as archives that are one gzip stream each: ``archive``, ``records``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, count, date = None, 0, time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())
        for b in pieces(batches, "payload"):
            for row in b.to_pylist():
                if out is None:
                    path, packer, count = f"{folder}/{uuid.uuid4().hex}.warc.gz", zlib.compressobj(1, wbits=31), 0
                    out = _open(path, True)
                payload, original = (row["payload"] or "").encode("utf-8", "surrogatepass"), row["refers_to"]
                headers = {
                    "WARC-Type": "response" if original is None else "revisit", "WARC-Date": date, "WARC-Profile": None if original is None else SAME_PAYLOAD, "WARC-Record-ID": f"<urn:page:{row['id']}>", "WARC-Target-URI": row["url"],
                    "WARC-Payload-Digest": f"sha256:{row['digest']}",
                    "WARC-Refers-To": None if original is None else f"<urn:page:{original}>", "Content-Type": "application/http; msgtype=response",
                }
                out.write(packer.compress(record(headers, _HTTP % len(payload) + (payload if original is None else b""))))
                count += 1
            if out and out.tell() > ARCHIVE_BYTES:
                yield _closed(out, packer, path, count)
                out = None
        if out:
            yield _closed(out, packer, path, count)

    return run


def _closed(out: BinaryIO, packer, path: str, count: int) -> pa.RecordBatch:
    out.write(packer.flush())
    out.close()
    return pa.RecordBatch.from_pydict({"archive": [path], "records": pa.array([count], pa.int64())})


def inflate(stream: BinaryIO) -> Iterator[bytes]:
    """The content of a gzip file, one member or many, a piece at a time."""
    unpacker = zlib.decompressobj(wbits=31)
    data = stream.read(CHUNK)
    while data:
        yield unpacker.decompress(data, CHUNK)
        data = unpacker.unconsumed_tail
        if unpacker.eof:
            data = unpacker.unused_data.lstrip(b"\0")
            unpacker = zlib.decompressobj(wbits=31)
        data = data or stream.read(CHUNK)


def split_records(content: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and whole bytes of each record in a stream; a record cut off at the end is an error."""
    held = bytearray()
    more = iter(content)

    def fill(enough) -> bool:
        while not enough():
            piece = next(more, None)
            if piece is None:
                return False
            held.extend(piece)
        return True

    while True:
        while held[:1] in (b"\r", b"\n"):
            del held[:1]
        if not held:
            if not fill(lambda: held):
                return
            continue
        if not fill(lambda: b"\r\n\r\n" in held):
            raise EOFError("an archive ends within the headers of a record")
        head = held.index(b"\r\n\r\n") + 4
        headers = parse_headers(bytes(held[:head]))
        end = head + int(headers["content-length"])
        if not fill(lambda end=end: len(held) >= end):
            raise EOFError("an archive ends within a record")
        yield headers, bytes(held[:end]) + b"\r\n\r\n"
        del held[:end]


def parse_headers(head: bytes) -> dict[str, str]:
    """The named values below the first line, by lower-case name; a line that begins with a blank continues the one before."""
    lines = _FOLDED.sub(" ", head.decode("utf-8", "surrogateescape")).split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines if line)}


def normalise_archive(source: str, target: str) -> int:
    """Rewrite one archive with a gzip member for each record, and its index at ``target`` + ``.idx``; returns the records written."""
    at = count = 0
    with _open(source) as stream, _open(target, True) as out, _open(f"{target}.idx", True) as index:
        for headers, whole in split_records(inflate(stream)):
            member = gzip.compress(whole, 6, mtime=0)
            entry = {"offset": at, "length": len(member), "type": headers.get("warc-type"), "id": headers.get("warc-record-id")}
            index.write(json.dumps(entry).encode() + b"\n")
            out.write(member)
            at, count = at + len(member), count + 1
    return count


def normalise(archives: DataFrame) -> DataFrame:
    """Normalise every archive named in column ``archive``, one task for each: ``archive`` (the new one), ``records``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for source in b.column("archive").to_pylist():
                target = f"{source.removesuffix('.warc.gz')}-{uuid.uuid4().hex[:8]}-records.warc.gz"
                yield pa.RecordBatch.from_pydict({"archive": [target], "records": pa.array([normalise_archive(source, target)], pa.int64())})

    return archives.select("archive").mapInArrow(run, "archive string, records long")


def read_record(stream: BinaryIO, offset: int, length: int) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Headers, HTTP headers and payload of the record at an offset that the index gives. Without an HTTP message the whole block is the payload."""
    stream.seek(offset)
    whole = gzip.decompress(stream.read(length))
    head = whole.index(b"\r\n\r\n") + 4
    headers = parse_headers(whole[:head])
    block = whole[head : head + int(headers["content-length"])]
    if not block.startswith(b"HTTP/"):
        return headers, {}, block
    http, _, payload = block.partition(b"\r\n\r\n")
    return headers, parse_headers(http), payload


def digest_matches(named: str, payload: bytes) -> bool:
    """Whether a payload has the digest that its record names, in hexadecimal or base 32; digests of unknown kinds count as right."""
    kind, _, value = named.partition(":")
    kind = kind.lower().replace("-", "")
    if kind not in ("md5", "sha1", "sha256", "sha512"):
        return True
    found = hashlib.new(kind, payload)
    return value.lower() == found.hexdigest() or value.upper().rstrip("=") == base64.b32encode(found.digest()).decode().rstrip("=")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of normalised archives, whoever wrote them, found through their indexes.

    Returns ``record_id``, ``record_type``, ``url``, ``date``, ``refers_to`` (the
    record that a revisit names), ``payload`` as bytes (of a revisit: none),
    ``payload_digest`` as the record names it, and ``payload_bytes``, the length of
    the whole payload: of a revisit, what its HTTP headers say. A record without a
    header has null there. A payload that differs from its digest is an error,
    unless the message was stored in chunks or compressed, as writers digest those
    in different ways.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for path in b.column("archive").to_pylist():
                rows, size = [], 0
                with _open(path) as stream, _open(f"{path}.idx") as index:
                    for line in io.BufferedReader(index):
                        entry = json.loads(line)
                        headers, http, payload = read_record(stream, entry["offset"], entry["length"])
                        kind, named = headers.get("warc-type"), headers.get("warc-payload-digest")
                        plain = not {"transfer-encoding", "content-encoding"} & http.keys()
                        if kind == "response" and named and plain and not digest_matches(named, payload):
                            raise ValueError(f"payload of {headers.get('warc-record-id')} in {path} doesn't match its digest")
                        length = http.get("content-length", "") if kind == "revisit" else str(len(payload))
                        rows.append((
                            headers.get("warc-record-id"), kind, headers.get("warc-target-uri"), headers.get("warc-date"), headers.get("warc-refers-to"),
                            None if kind == "revisit" else payload, named, int(length) if length.isdecimal() else None,
                        ))
                        size += len(payload) + 500
                        if size > CHUNK:
                            yield _batch(rows)
                            rows, size = [], 0
                yield _batch(rows)

    return archives.select("archive").mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind, _ in _FIELDS))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(_FIELDS)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, _, t) in zip(columns, _FIELDS, strict=True)], [name for name, _, _ in _FIELDS])


def archive_pages(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write a record for each page below ``folder`` and return the archives, each one gzip stream: ``archive``, ``records``.

    Of pages with equal payloads of 100 bytes or more, the one with the smallest id
    is stored (all rows with that id, should it repeat); the others become revisit
    records that refer to it. A null page has an empty payload. A page without an
    id is always stored.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    large = rows.where(F.octet_length("payload") >= REVISIT_BYTES)
    first = stored(large.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"), "payloads")
    known = rows.join(first, "digest", "left").withColumn("refers_to", F.when(F.col("first") < F.col("id"), F.col("first")))
    return stored(known.select("id", "url", "payload", "digest", "refers_to").mapInArrow(_write(folder), "archive string, records long"), "archives")


def _page(name: str) -> Column:
    return F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def archive_and_read(pages: DataFrame) -> DataFrame:
    """Write pages to archives in the shared work folder, normalise those, and read every record back.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` (SHA-256) of the
    full payload, ``record_type`` and ``refers_to``, the page whose record a
    revisit refers to.
    """
    archives = archive_pages(pages, new_run_root(pages.sparkSession, "warc"))
    each = archives.repartition(max(1, archives.count()), "archive")
    return read_archives(stored(normalise(each), "normalised")).select(
        _page("record_id").alias("page_id"), "payload_bytes", F.substring_index("payload_digest", ":", -1).alias("payload_digest"), "record_type", _page("refers_to").alias("refers_to")
    )
