"""Write web pages to WARC archives with an index, and read chosen records back by byte range.

The index is written first: archive, offset, length, address and digest of
every record. A reader picks rows of the index, and the records that lie close
together in an archive are fetched by one read. Each record is compressed on
its own, so any of them can be read alone. Records with the same payload are
stored once; the others refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hierloom.llm.tables import stored
from hierloom.session import fresh_location

ARCHIVE_BYTES = 256 << 20  # a new archive begins beyond this size
READ_BYTES = 8 << 20  # most that is fetched by one read, unless a single record is longer
TASK_BYTES = 16 << 20  # fetched by each task
GAP_BYTES = 64 << 10  # unwanted bytes that are read along rather than starting another read
RECORD_ID = "urn:page:"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, url string, payload_digest string, record_type string, refers_to long, archive string, offset long, length long"
READ = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload string"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32: five bytes at a time, as eight digits of five bits."""
    digits = F.concat(*(F.lpad(F.conv(F.substring(F.sha1(payload), 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def with_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``payload_digest`` and ``refers_to``: of equal payloads of at least ``min_bytes``, the page with the largest id."""
    marked = pages.withColumn("payload_digest", base32_sha1(F.col("html")))
    repeated = marked.where(F.octet_length("html") >= min_bytes).groupBy("payload_digest").agg(
        F.max("page_id").alias("largest"), F.count("*").alias("n")).where("n > 1")
    revisits = marked.select("page_id", "payload_digest").join(repeated, "payload_digest").where("page_id < largest").select(
        F.col("page_id").alias("revisit_id"), "largest").distinct()
    return marked.join(revisits, marked["page_id"] == revisits["revisit_id"], "left").select(
        "page_id", "url", "html", "payload_digest", F.col("largest").alias("refers_to"))


def record(page_id: int, url: str, html: str, digest: str, refers_to: int | None, date: str) -> bytes:
    """One compressed WARC record; a revisit has the HTTP header of its page and no payload."""
    payload = html.encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    address = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{RECORD_ID}{page_id}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {address}", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{RECORD_ID}{refers_to}>", f"WARC-Profile: {IDENTICAL}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def parse(data: bytes) -> tuple:
    """Page id, payload length, digest, type, page referred to and payload of a compressed record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(fields[name].strip("<>").removeprefix(RECORD_ID)) if name in fields else None
    if fields["WARC-Type"] == "revisit":
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        return page("WARC-Record-ID"), size, fields["WARC-Payload-Digest"].removeprefix("sha1:"), "revisit", page("WARC-Refers-To"), None
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return page("WARC-Record-ID"), len(payload), digest, "response", None, payload.decode()


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` of every page to archives in ``folder``; returns the stored index.

    Null pages and addresses are written as empty ones; rows without an id are
    left out. ``folder`` is an address that all executors reach. An archive
    has a name of its own in each attempt of a task, and only finished
    attempts are in the index, so a lost executor leaves no broken entry.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base)
        out, name, offset = None, "", 0
        for batch in batches:
            rows = []
            for page_id, url, html, digest, refers_to in batch.itertuples(index=False, name=None):
                if out is None or offset > ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                refers_to = None if pd.isna(refers_to) else int(refers_to)
                data = record(page_id, url, html, digest, refers_to, date)
                out.write(data)
                rows.append((page_id, url, digest, "response" if refers_to is None else "revisit", refers_to,
                             f"{folder}/{name}", offset, len(data)))
                offset += len(data)
            yield pd.DataFrame(rows, columns=[field.split()[0] for field in INDEX.split(", ")]).astype({"refers_to": "Int64"})
        if out:
            out.close()

    plain = pages.where("page_id is not null").select(
        "page_id", *(F.coalesce(c, F.lit("")).alias(c) for c in ("url", "html")))
    return stored(with_revisits(plain, min_revisit_bytes).mapInPandas(write, INDEX), "warc-index")


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that ``index`` lists, close ones by one read.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` of the full
    payload (recomputed where it is stored), ``record_type``, ``refers_to``
    and ``payload``, which is null for revisits.
    """
    def fetch(wanted: list[tuple[str, int, int]]) -> pd.DataFrame:
        store, path = fs.FileSystem.from_uri(wanted[0][0])
        start, end = wanted[0][1], max(offset + length for _, offset, length in wanted)
        with store.open_input_file(path) as file:
            data = file.read_at(end - start, start)
        rows = [parse(data[offset - start:offset - start + length]) for _, offset, length in wanted]
        return pd.DataFrame(rows, columns=[field.split()[0] for field in READ.split(", ")]).astype({"refers_to": "Int64"})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted: list[tuple[str, int, int]] = []
        for batch in batches:
            for archive, offset, length in batch.itertuples(index=False, name=None):
                if wanted and (archive != wanted[0][0] or offset - sum(wanted[-1][1:]) > GAP_BYTES
                               or offset + length - wanted[0][1] > READ_BYTES):
                    yield fetch(wanted)
                    wanted = []
                wanted.append((archive, offset, length))
        if wanted:
            yield fetch(wanted)

    places = index.select("archive", "offset", "length")
    tasks = 1 + (places.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES  # by what is fetched, not by the index's size
    return places.repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset").mapInPandas(read, READ)


def archive_and_read(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Write all pages to archives in the shared checkpoint folder and read every record back."""
    folder = fresh_location(pages.sparkSession, "warc")
    folder = folder if ":" in folder.split("/")[0] else f"file://{folder}"
    return read_records(write_archives(pages, folder, min_revisit_bytes))
