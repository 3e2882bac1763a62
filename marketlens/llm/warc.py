"""WARC archives of web pages: write them, normalise them and read them back.

Crawlers often compress a whole archive as one gzip stream, which can only be
read from its start.  The normaliser inflates such a stream once, writes every
record as a gzip member of its own and lists the members' offsets in a sidecar
index, so that any record can be read by itself.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.shared import join_spread, settled
from marketlens.session import run_dir

READ_BYTES = 1 << 20
# An archive is closed once this many bytes of records went into it.
ARCHIVE_BYTES = 1 << 30
GZIP = 31
END = b"\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def location(path: str) -> str:
    """``path`` as Arrow's file systems know it: Spark's names for S3 and mounted folders differ."""
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        return f"file://{path}"
    if scheme == "dbfs":
        return f"file:///dbfs/{rest.lstrip('/')}"
    if scheme == "file":
        return f"file:///{rest.lstrip('/')}"
    return {"s3a": "s3", "s3n": "s3"}.get(scheme, scheme) + colon + rest


def _open(path: str) -> tuple[FileSystem, str]:
    """The file system that holds ``path`` and the path within it; local unless the path names another."""
    return FileSystem.from_uri(location(path))


def _head(first: str, fields: dict[str, object]) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in fields.items() if v is not None)]).encode() + END


def page_record(number: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record with the payload, or a revisit record that names the response with an equal one.

    Both keep the HTTP header, which states the payload's full length.
    """
    revisit = refers_to is not None
    http = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if revisit else http + payload
    return _head("WARC/1.1", {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'none' if number is None else number}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]|") if url else "urn:page:unknown",
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block)}) + block + END


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}


def _records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records out of an inflated archive; a cut-off last record is an error."""
    held = bytearray()
    need = 0
    for chunk in chunks:
        held += chunk
        while len(held) >= need:
            if not need:
                end = held.find(END)
                if end < 0:
                    break
                need = end + 2 * len(END) + int(_fields(bytes(held[:end]))["content-length"])
                continue
            yield bytes(held[:need])
            del held[:need]
            need = 0
    if held.strip():
        raise ValueError(f"the archive ends within a record, {len(held)} bytes after its start")


def _inflated(source: pa.NativeFile) -> Iterator[bytes]:
    """The content of a gzip file of one or more members, piece by piece; a member without its end is an error."""
    stream, begun = zlib.decompressobj(GZIP), False
    while data := source.read(READ_BYTES):
        while data:
            begun = True
            yield stream.decompress(data, READ_BYTES)
            data = stream.unconsumed_tail
            if stream.eof:
                data, stream, begun = stream.unused_data, zlib.decompressobj(GZIP), False
    if begun:
        raise ValueError("the archive was cut off: its last gzip member has no end")


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z",
                   id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   min_revisit_bytes: int = 0) -> DataFrame:
    """Write the pages as WARC files, each one gzip stream; returns their ``path`` and ``records``.

    Of pages with equal payloads of ``min_revisit_bytes`` or more, the one with
    the largest id is stored and the others refer to it.  Equal ids are one
    page seen twice, and both are stored; pages without an id are stored only
    if no page with an id has their payload.  A null payload is empty.
    """
    named = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                         F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    named = named.withColumn("digest", F.sha1("html"))
    shared = (named.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest")
              .agg(F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    linked = join_spread(named, shared, "digest", "left").select(
        "id", "url", "html", F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _open(folder)
        fs.create_dir(root, recursive=True)
        out = None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    name, size, records = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out, pack = fs.open_output_stream(f"{root}/{name}", compression=None), zlib.compressobj(6, wbits=GZIP)
                number, url, html, refers_to = row
                record = page_record(number, url, html.encode("utf-8", "surrogatepass"), refers_to, date)
                out.write(pack.compress(record))
                size, records = size + len(record), records + 1
                if size >= ARCHIVE_BYTES:
                    out.write(pack.flush())
                    out.close()
                    out = None
                    yield pa.record_batch({"path": [f"{folder}/{name}"], "records": [records]})
        if out is not None:
            out.write(pack.flush())
            out.close()
            yield pa.record_batch({"path": [f"{folder}/{name}"], "records": [records]})

    # A repeated task writes files of its own; only those of the task that counts are listed.
    return settled(linked.mapInArrow(write, "path string, records long"), "archives")


def _one_per_task(archives: DataFrame) -> DataFrame:
    """The archives' paths, each in a partition of its own: the rows are tiny, the work behind them is not."""
    paths = archives.select("path")
    return paths.repartition(max(1, paths.count()))


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive of ``path`` with one gzip member per record and a sidecar index beside it.

    The index, ``<archive>.idx``, has a JSON line per record: its offset and
    length in the archive, and its id.  Returns the new ``path`` and ``records``.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, root = _open(folder)
        target.create_dir(root, recursive=True)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                fs, place = _open(path)
                name, at, records = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                with (fs.open_input_stream(place, compression=None) as source,
                      target.open_output_stream(f"{root}/{name}", compression=None) as out,
                      target.open_output_stream(f"{root}/{name}.idx", compression=None) as index):
                    for record in _records(_inflated(source)):
                        member = zlib.compress(record, 6, wbits=GZIP)
                        out.write(member)
                        index.write(json.dumps({"offset": at, "length": len(member), "id": _fields(
                            record[:record.find(END)])["warc-record-id"]}).encode() + b"\n")
                        at, records = at + len(member), records + 1
                yield pa.record_batch({"path": [f"{folder}/{name}"], "records": [records]})

    return settled(_one_per_task(archives).mapInArrow(rewrite, "path string, records long"), "normal-archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of normalised archives, read member by member at the offsets in the index.

    Returns ``id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest``,
    ``payload_bytes`` and ``payload`` (null for a revisit).  The digest and
    length of a stored payload are computed from it, not taken from its header.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                fs, place = _open(path)
                with fs.open_input_stream(f"{place}.idx", compression=None) as index, fs.open_input_file(place) as source:
                    rows, held = [], 0
                    for line in index.read().splitlines():
                        entry = json.loads(line)
                        source.seek(entry["offset"])
                        rows.append(_parse(zlib.decompress(source.read(entry["length"]), wbits=GZIP)))
                        held += len(rows[-1]["payload"] or b"")
                        if held >= 1 << 24:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_digest", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload", pa.binary())])
    return _one_per_task(archives).mapInArrow(
        read, "id long, url string, record_type string, refers_to long, payload_digest string, "
              "payload_bytes long, payload binary")


def _number(urn: str | None) -> int | None:
    text = (urn or "none>")[:-1].rpartition(":")[2]
    return None if text == "none" else int(text)


def _parse(record: bytes) -> dict[str, object]:
    head, _, rest = record.partition(END)
    fields = _fields(head)
    http, _, payload = rest[:-len(END)].partition(END)
    stored = fields["warc-type"] == "response"
    return {"id": _number(fields["warc-record-id"]), "url": fields["warc-target-uri"],
            "record_type": fields["warc-type"], "refers_to": _number(fields.get("warc-refers-to")),
            "payload_digest": payload_digest(payload) if stored
            else fields["warc-payload-digest"].removeprefix("sha1:"),
            "payload_bytes": len(payload) if stored else int(_fields(http)["content-length"]),
            "payload": payload if stored else None}


def archive_round_trip(pages: DataFrame, purpose: str = "page-archives") -> DataFrame:
    """Write pages to archives in the shared folder, normalise these and read every record back."""
    folder = run_dir(pages.sparkSession, purpose)
    written = write_archives(pages, f"{folder}/crawled")
    return read_archives(normalise_archives(written, f"{folder}/records"))
