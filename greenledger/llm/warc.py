"""Web archives: writing pages as WARC files, normalising them, and reading single records back.

Archives are first written as one gzip stream per file, as many crawlers leave them. The normaliser inflates
such a stream once and rewrites every record as a gzip member of its own, with an index beside the file
that gives each record's place, so any record can then be read alone.

Files lie in a folder that all executors reach, through whatever file system its address names. Every task
attempt writes to new names, and only names that finished tasks report are used, so lost executors do no harm.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenledger.session import store

#: Equal payloads of at least this many bytes are stored once.
MIN_SHARED_BYTES = 1000
#: Archives are closed when they hold this much, before compression.
ARCHIVE_BYTES = 64 << 20

_READ = 1 << 20
_LEVEL = 4


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write `pages` (page_id, url, html) as WARC files in `folder` and return their paths, as `path`.

    Each row becomes one record with the html in UTF-8 as payload; null counts as empty. Of rows with equal
    payloads of at least 1000 bytes, that with the largest page_id is a response and the others are revisits
    that refer to it. Rows without page_id, or sharing one, get records of their own. Other columns are ignored.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    shared = store(rows.where(F.octet_length("html") >= MIN_SHARED_BYTES).groupBy("digest")
                   .agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"), "shared-payloads")
    rows = rows.join(shared, "digest", "left").select("page_id", "url", "html", "digest", F.when(
        ~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")).alias("refers_to"))
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return store(rows.mapInArrow(lambda b: _write(b, folder, now), "path string"), "archives")


def normalize_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives (`path`) with one gzip member per record, and an index `<file>.idx` with a line
    "offset length record-id" for each; returns the new paths, as `path`."""

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                yield pa.RecordBatch.from_pydict({"path": [_normalize(path, folder)]})

    return store(_one_task_each(archives).mapInArrow(rewrite, "path string"), "normalized")


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of normalised archives (`path`), each read by its place in the index.

    Returns page_id, url, payload_bytes, payload_digest (hexadecimal SHA-1), record_type, refers_to and html,
    which is null for a revisit; size and digest are always those of the full payload.
    """
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, html string"
    return _one_task_each(archives).mapInArrow(_read_records, schema)


def _one_task_each(archives: DataFrame) -> DataFrame:
    return archives.repartition(max(1, archives.count()))


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, now: str) -> bytes:
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_urn(page_id)}", f"WARC-Date: {now}",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {re.sub(r'[\x00-\x1f\x7f]', lambda m: quote(m[0]), url)}")
    if revisit:
        head += [f"WARC-Refers-To: {_urn(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(urn: str | None) -> int | None:
    number = (urn or "")[len("<urn:page:") : -1]
    return int(number) if number else None


def _write(batches: Iterator[pa.RecordBatch], folder: str, now: str) -> Iterator[pa.RecordBatch]:
    out, path, size = None, "", 0
    for batch in batches:
        for row in range(len(batch)):
            if out is None:
                path, size = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
                system, place = _open(path)
                system.create_dir(place.rpartition("/")[0], recursive=True)
                out, packer = system.open_output_stream(place, compression=None), zlib.compressobj(_LEVEL, wbits=31)
            page_id, url, html, digest, refers_to = (batch[c][row].as_py() for c in ("page_id", "url", "html", "digest", "refers_to"))
            record = _record(page_id, url, html.encode(), digest, refers_to, now)
            out.write(packer.compress(record))
            size += len(record)
            if size >= ARCHIVE_BYTES:
                out.write(packer.flush())
                out.close()
                out = None
                yield pa.RecordBatch.from_pydict({"path": [path]})
    if out is not None:
        out.write(packer.flush())
        out.close()
        yield pa.RecordBatch.from_pydict({"path": [path]})


def _records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and whole bytes of each record of an inflated archive."""
    held = bytearray()
    for chunk in chunks:
        held += chunk
        at = 0
        while (end := held.find(b"\r\n\r\n", at)) >= 0:
            headers = _headers(held[at:end])
            stop = end + 8 + int(headers["content-length"])
            if stop > len(held):
                break
            yield headers, bytes(held[at:stop])
            at = stop
        del held[:at]
    if held:
        raise ValueError("the archive ends within a record")


def _headers(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in lines}


def _inflated(path: str) -> Iterator[bytes]:
    system, place = _open(path)
    with system.open_input_stream(place, compression=None) as source:
        packed = zlib.decompressobj(wbits=31)
        while chunk := source.read(_READ):
            while chunk:
                yield packed.decompress(chunk)
                chunk = packed.unused_data
                if packed.eof:
                    packed = zlib.decompressobj(wbits=31)


def _normalize(path: str, folder: str) -> str:
    new = f"{folder}/{uuid.uuid4().hex}.warc.gz"
    system, place = _open(new)
    system.create_dir(place.rpartition("/")[0], recursive=True)
    offset = 0
    with system.open_output_stream(place, compression=None) as out, system.open_output_stream(f"{place}.idx", compression=None) as index:
        for headers, record in _records(_inflated(path)):
            packer = zlib.compressobj(_LEVEL, wbits=31)
            member = packer.compress(record) + packer.flush()
            out.write(member)
            index.write(f"{offset} {len(member)} {headers['warc-record-id']}\n".encode())
            offset += len(member)
    return new


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch["path"].to_pylist():
            system, place = _open(path)
            with system.open_input_stream(f"{place}.idx", compression=None) as index:
                lines = index.read().decode().splitlines()
            with system.open_input_file(place) as archive:
                for at in range(0, len(lines), 256):
                    rows = []
                    for line in lines[at : at + 256]:
                        offset, length, _ = line.split(" ", 2)
                        archive.seek(int(offset))
                        rows.append(_parsed(zlib.decompress(archive.read(int(length)), wbits=31)))
                    yield pa.RecordBatch.from_pylist(rows, schema=_RECORD)


_RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("record_type", pa.string()), ("refers_to", pa.int64()), ("html", pa.string())])


def _parsed(record: bytes) -> dict:
    head, _, block = record.partition(b"\r\n\r\n")
    http, _, payload = block.partition(b"\r\n\r\n")
    headers, payload = _headers(head), payload[:-4]
    stated = base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:")).hex()
    revisit = headers["warc-type"] == "revisit"
    if not revisit and hashlib.sha1(payload).hexdigest() != stated:
        raise ValueError(f"record {headers['warc-record-id']} is damaged")
    return {"page_id": _page(headers["warc-record-id"]), "url": headers.get("warc-target-uri"),
            "payload_bytes": int(_headers(http)["content-length"]), "payload_digest": stated, "record_type": headers["warc-type"],
            "refers_to": _page(headers.get("warc-refers-to")), "html": None if revisit else payload.decode()}
