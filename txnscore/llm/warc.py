"""Web pages in WARC archives, with an index first and reads of byte ranges after.

Every task writes archives of its own, one gzip member per record, and returns an
index row per record: the archive, the offset and length of the member, the
page's id and address and the digest of its payload. The stored index says which records
exist. An archive that a lost task left behind has no index rows and is never
read. Readers select index rows, sort them by place and fetch neighbouring
records with one read.

Pages with equal payloads are stored once: the one with the largest id as a
response, the others as revisits that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscore.sources.workspace import ensure_checkpoint_dir

#: Size at which a task goes on in a new archive.
ARCHIVE_BYTES = 1 << 30
#: Neighbouring records are fetched together up to this size, and over gaps of unselected records up to that one.
READ_BYTES, GAP_BYTES = 8 << 20, 64 << 10
#: Archived bytes that one reading task takes on.
TASK_BYTES = 64 << 20
#: A payload that more than this many pages share, and more than this share of all pages, is looked up by broadcast.
COMMON_PAGES, COMMON_SHARE = 1000, 1e-5
#: Identifies pages within archives; the page's id follows.
RECORD_ID = "urn:x-page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "url string, payload_digest string, archive string, offset long, length long"
NAMES = [field.split()[0] for field in INDEX.split(", ")]
TYPES = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]


def _sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """(page_id, sha1, refers_to) of the pages whose payload another page with a larger id has too.

    Payloads below min_bytes do not count. A few payloads can make up a large part of
    all pages, so those are joined by broadcast: fewer than 1 / COMMON_SHARE rows.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    html = F.coalesce("html", F.lit(""))
    ids = pages.where(F.octet_length(html) >= min_bytes).select("page_id", F.sha1(html).alias("sha1")).checkpoint()
    common = max(COMMON_PAGES, int(ids.count() * COMMON_SHARE))
    groups = ids.groupBy("sha1").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").checkpoint()
    large = F.broadcast(groups.where(F.col("n") > common).drop("n"))
    small = groups.where(F.col("n") <= common).drop("n")
    found = ids.join(large, "sha1").unionByName(ids.join(large, "sha1", "left_anti").join(small, "sha1"))
    return found.where("page_id != refers_to").distinct()


def _record(page_id, url: str | None, html: str, refers_to, written_at: str) -> tuple[bytes, str]:
    """The bytes of a record and the digest of its payload."""
    payload = html.encode()
    digest = _sha1(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{RECORD_ID}{quote(str(page_id), safe='')}>", f"WARC-Date: {written_at}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(0x21, 0x7F))))}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{RECORD_ID}{quote(str(refers_to), safe='')}>", f"WARC-Profile: {PROFILE}"]
    lines += ["Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{digest}", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n", digest


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Archives every row of pages (page_id, url, html) below folder and returns the stored index.

    folder is a new one that all executors reach. Null html is an empty payload, a
    null url leaves the address out of the record. Rows with equal ids and payloads are
    records of the same type each; a row without an id is always a response.
    """
    spark = pages.sparkSession
    id_type = pages.schema["page_id"].dataType.simpleString()
    copies = revisits(pages, min_bytes)
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("sha1")).join(copies, ["page_id", "sha1"], "left")
    written_at = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    root = folder.rstrip("/") + "/archives"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ExitStack() as files:
            out, name, at = None, "", 0
            for batch in batches:
                index = []
                for page_id, url, text, refers_to in zip(*(batch.column(i) for i in range(4)), strict=True):
                    if out is None or at >= ARCHIVE_BYTES:
                        files.close()
                        name, at = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                        store, path = _store(name)
                        store.create_dir(path.rsplit("/", 1)[0])
                        out = files.enter_context(store.open_output_stream(path, compression=None))
                    record, digest = _record(page_id.as_py(), url.as_py(), text.as_py(), refers_to.as_py(), written_at)
                    member = gzip.compress(record, 6)
                    out.write(member)
                    index.append((url.as_py(), digest, name, at, len(member)))
                    at += len(member)
                if index:
                    yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*index, strict=True), TYPES)], ["page_id", *NAMES])

    index = rows.select("page_id", "url", "html", "refers_to").mapInArrow(run, f"page_id {id_type}, {INDEX}")
    index.write.parquet(f"{folder.rstrip('/')}/index")
    return spark.read.parquet(f"{folder.rstrip('/')}/index")


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri) if ":" in uri.split("/", 1)[0] else (fs.LocalFileSystem(), uri)


def _reads(places: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """Runs of sorted (archive, offset, length) that one read each fetches, as (first, end)."""
    first = 0
    for at in range(1, len(places) + 1):
        if at < len(places):
            (archive, offset, length), (next_archive, next_offset, next_length) = places[at - 1], places[at]
            near = next_archive == archive and next_offset - offset - length <= GAP_BYTES
            if near and next_offset + next_length - places[first][1] <= READ_BYTES:
                continue
        yield first, at
        first = at


def parse_record(member: bytes) -> tuple[str, int, str, str | None, bytes | None]:
    """(type, payload bytes, payload digest, id referred to, payload) of a record; revisits have no payload of their own.

    Raises ValueError where a payload does not have the digest that its record names.
    """
    head, _, block = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rsplit(b"Content-Length: ", 1)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "revisit":
        return "revisit", size, digest, unquote(fields["WARC-Refers-To"][len(RECORD_ID) + 1 : -1]), None
    if len(payload) != size or _sha1(payload) != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return "response", size, digest, None, payload


def read_records(index: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the given index rows: page_id, url, payload_bytes, payload_digest, record_type, refers_to and html.

    index is any selection from what write_archives returned, so only its records
    are fetched. html is null for revisits, whose payload is that of the page they refer to; without
    payloads the column is left out. No rows give none.
    """
    id_type = index.schema["page_id"].dataType.simpleString()
    total = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(total // TASK_BYTES + 1, min(index.sparkSession.sparkContext.defaultParallelism, total // READ_BYTES + 1))
    placed = index.select("page_id", *NAMES).repartition(tasks, "archive", F.floor(F.col("offset") / READ_BYTES)).sortWithinPartitions("archive", "offset")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = list(zip(*(batch.column(name).to_pylist() for name in ("archive", "offset", "length")), strict=True))
            for first, end in _reads(places):
                archive, start, _ = places[first]
                store, path = _store(archive)
                with store.open_input_file(path) as source:
                    source.seek(start)
                    data = source.read(places[end - 1][1] + places[end - 1][2] - start)
                found = [parse_record(data[offset - start : offset - start + length]) for _, offset, length in places[first:end]]
                kinds, sizes, digests, refers_to, texts = zip(*found, strict=True)
                columns = [batch.column(0)[first:end], batch.column(1)[first:end], pa.array(sizes, pa.int64()), pa.array(digests), pa.array(kinds), pa.array(refers_to, pa.string())]
                names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
                if payloads:
                    columns.append(pa.array(texts, pa.binary()).cast(pa.string()))
                    names.append("html")
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"page_id {id_type}, url string, payload_bytes long, payload_digest string, record_type string, refers_to string" + (", html string" if payloads else "")
    return placed.mapInArrow(run, schema).withColumn("refers_to", F.col("refers_to").cast(id_type))


def archive_report(pages: DataFrame, folder: str) -> DataFrame:
    """Archives the pages below folder and reads every record back, without texts."""
    return read_records(write_archives(pages, folder), payloads=False).drop("url")
