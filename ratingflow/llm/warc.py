"""Web archives: writing pages as WARC files, and reading WARC files, damaged
ones included."""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from base64 import b32decode, b32encode
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.llm.common import keep_batches_small, stage
from ratingflow.operators.joins import broadcast_if_small
from ratingflow.session import new_run_folder

GZIP_MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
_CHUNK = 1 << 20
_START = re.compile(re.escape(GZIP_MAGIC) + b"|" + re.escape(VERSION))
_HTTP_OK = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


# Writing

def mark_revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Adds ``payload_bytes``, ``payload_digest`` (hex SHA-1) and ``refers_to``.

    Of pages with equal payloads of at least ``min_bytes``, the one with the largest
    ``page_id`` is stored in full; ``refers_to`` is its id in the others and null
    everywhere else. A null payload counts as empty. Rows that share the largest
    id are all stored in full, and so are pages without an id.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.withColumns({"payload_bytes": F.octet_length(payload).cast("long"), "payload_digest": F.sha1(payload)})
    latest = (
        pages.where(F.col("payload_bytes") >= min_bytes)
        .groupBy("payload_digest").agg(F.max("page_id").alias("__latest"), F.count("*").alias("__n"))
        .where(F.col("__n") > 1).drop("__n")
    )
    marked = pages.join(broadcast_if_small(stage(latest, "payloads")), "payload_digest", "left")
    return marked.withColumn(
        "refers_to", F.when(F.col("page_id") < F.col("__latest"), F.col("__latest"))).drop("__latest")


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items()), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def page_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One response record, or a revisit record that names the earlier page."""
    name = "" if page_id is None else page_id
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{name}>",
        "WARC-Target-URI": re.sub(r"\s", "%20", url or ""),
        "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": "application/http;msgtype=response",
        "X-Payload-Length": len(payload),
    }
    if refers_to is None:
        return _record(headers, _HTTP_OK + payload)
    headers |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    return _record(headers, _HTTP_OK)


def write_archives(pages: DataFrame, folder: str, max_file_bytes: int = 256 * 1024 * 1024) -> DataFrame:
    """Write marked pages (see :func:`mark_revisits`) to ``folder`` as ``.warc.gz``
    files, one gzip member per record, and return the table of their paths.

    Tasks write files under names of their own, so those that a lost executor left
    behind are never in the returned table, which is itself on shared storage.
    """
    keep_batches_small(pages.sparkSession)
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        out, paths, written = None, [], 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                refers_to = None if pd.isna(row.refers_to) else int(row.refers_to)
                page_id = None if pd.isna(row.page_id) else int(row.page_id)
                member = zlib.compressobj(3, zlib.DEFLATED, 31)
                data = member.compress(page_record(page_id, row.url, row.payload or b"", row.payload_digest, refers_to)) + member.flush()
                if out is None or written + len(data) > max_file_bytes:
                    if out is not None:
                        out.close()
                    name, written = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                    paths.append(f"{folder.rstrip('/')}/{name}")
                out.write(data)
                written += len(data)
        if out is not None:
            out.close()
        if paths:
            yield pd.DataFrame({"path": paths})

    rows = pages.select(
        F.col("page_id").cast("string").alias("page_id"), "url", "payload_digest",
        F.col("html").cast("binary").alias("payload"), F.col("refers_to").cast("string").alias("refers_to"))
    return stage(rows.mapInPandas(write, "path string"), "archive-paths")


# Reading

@dataclass
class Record:
    """A record and where it lies in its file; a gap has the type ``gap``, its
    length, and no headers."""

    offset: int
    length: int
    type: str
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes = b""


def read_records(file: BinaryIO, size: int) -> Iterator[Record]:
    """The records of an open WARC file of ``size`` bytes, plain or with one gzip
    member per record.

    A record that is cut short or fails a check (gzip's own, the version line, the
    length, the payload's SHA-1) is not returned. Reading goes on at the next member
    or version line from which a record can be read, and the bytes between come out
    as a gap.
    """
    at, gap = 0, None
    while at < size:
        record = _read_record(file, at, size)
        if record is None:
            gap = at if gap is None else gap
            at = _next_start(file, at + 1, size)
            continue
        if gap is not None:
            yield Record(gap, at - gap, "gap")
            gap = None
        yield record
        at += record.length
    if gap is not None:
        yield Record(gap, size - gap, "gap")


def _next_start(file: BinaryIO, at: int, size: int) -> int:
    """The next offset where a member or version line may begin, or the end."""
    while at < size:
        file.seek(at)
        chunk = file.read(_CHUNK)
        if found := _START.search(chunk):
            return at + found.start()
        if len(chunk) < len(VERSION):
            break
        at += len(chunk) - len(VERSION) + 1
    return size


def _read_record(file: BinaryIO, at: int, size: int) -> Record | None:
    file.seek(at)
    chunk = file.read(_CHUNK)
    if chunk.startswith(GZIP_MAGIC):
        member, parts = zlib.decompressobj(31), []
        length = 0
        try:
            while chunk:
                parts.append(member.decompress(chunk))
                if not b"".join(parts[:2])[:len(VERSION)].startswith(VERSION[:len(parts[0])]):
                    return None
                length += len(chunk) - len(member.unused_data)
                if member.eof:
                    break
                chunk = file.read(_CHUNK)
        except zlib.error:
            return None
        if not member.eof:
            return None
        data = b"".join(parts)
        record = _parse(data, at)
        if record is None or record.length != len(data):
            return None
        record.length = length
        return record
    if not chunk.startswith(VERSION):
        return None
    while (end := chunk.find(b"\r\n\r\n")) < 0 and len(chunk) < 16 * _CHUNK and (more := file.read(_CHUNK)):
        chunk += more
    size_field = re.search(rb"\r\ncontent-length:[ \t]*(\d{1,15})[ \t]*\r\n", chunk[:end + 2], re.IGNORECASE)
    if end < 0 or not size_field or at + (whole := end + 8 + int(size_field[1])) > size:
        return None
    if whole > len(chunk):
        chunk += file.read(whole - len(chunk))
    return _parse(chunk[:whole], at)


def _parse(data: bytes, at: int) -> Record | None:
    """The record that ``data`` begins with, if all its checks hold."""
    head, found, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    if not found or not version.startswith(VERSION):
        return None
    headers = {}
    for line in lines:
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if not colon:
            return None
        headers[name.strip().lower()] = value.strip()
    length = headers.get("content-length", "")
    if not re.fullmatch(r"[0-9]{1,15}", length):
        return None
    block = rest[:int(length)]
    if len(block) < int(length) or rest[int(length):int(length) + 4] != b"\r\n\r\n":
        return None
    kind, payload = headers.get("warc-type", ""), block
    if "application/http" in headers.get("content-type", ""):
        payload = block.partition(b"\r\n\r\n")[2]
    digest = _hex_digest(headers)
    if kind == "response" and digest and hashlib.sha1(payload).hexdigest() != digest:
        return None
    return Record(at, len(head) + 8 + int(length), kind, headers, payload)


def _hex_digest(headers: dict[str, str]) -> str | None:
    """The payload's SHA-1, written in base 32 or in hex, as hex."""
    value = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    if re.fullmatch("[A-Za-z2-7]{32}", value):
        return b32decode(value.upper()).hex()
    return value.lower() if re.fullmatch("[0-9A-Fa-f]{40}", value) else None


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Records of the files that ``archives`` lists in ``path``, one row each.

    Columns: ``path``, ``offset``, ``length``, ``type`` (the record's type, or
    ``gap`` for bytes that no record could be read from), ``headers`` (lower-case
    names), ``payload_digest`` (the SHA-1 that the headers name, in lower-case hex)
    and ``payload`` (null without ``with_payload``). Files are read as streams, side
    by side; one record at a time is in memory.
    """
    columns = ["path", "offset", "length", "type", "headers", "payload_digest", "payload"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                store, inner = fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with store.open_input_file(inner) as file:
                    for r in read_records(file, file.size()):
                        rows.append((path, r.offset, r.length, r.type, r.headers, _hex_digest(r.headers), r.payload if with_payload else None))
                        held += len(r.payload) if with_payload else 200
                        if held > 8 * _CHUNK:
                            yield pd.DataFrame(rows, columns=columns)
                            rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=columns)

    files = max(1, archives.count())
    return archives.select("path").repartition(min(files, 10_000)).mapInPandas(
        read, "path string, offset long, length long, type string, headers map<string,string>, payload_digest string, payload binary")


def archive_pages(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to new archives on shared
    storage and return the table of their paths."""
    folder = new_run_folder(pages.sparkSession, "archives")
    return write_archives(mark_revisits(pages, min_bytes), folder)


def archive_paths(spark: SparkSession, pattern: str) -> DataFrame:
    """Paths of existing archives that match ``pattern``, for :func:`read_archives`."""
    return spark.read.format("binaryFile").load(pattern).select("path")
