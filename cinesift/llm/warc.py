"""WARC archives with an index that is written first and drives every read.

Pages are written as WARC 1.1 records, each its own gzip member, one archive per task. Of
pages with equal payloads one is stored as a response and the others as revisits without a
payload. Writing yields the index: file, offset, length, URL and digest of each record.
Reading starts from index rows: sorted by file and offset, neighbouring ranges are joined
into one read, so a few records of a large archive cost a few short reads.

Tasks write archives through PyArrow's file systems (local or mounted folders, HDFS, S3,
Google Cloud Storage). A task that is run again writes a new file; the index names only the
files of the attempts that succeeded.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesift.sources.storage import shared_dir, staged
from cinesift.sources.tables import read_table

INDEX_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, "
    "payload_bytes long, file string, offset long, length long"
)
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, "
    "payload_bytes long, payload binary"
)
#: Ranges closer than this are read together, up to the size of one read.
GAP_BYTES = 64 << 10
READ_BYTES = 8 << 20
#: Compressed bytes that a task reads, about.
TASK_BYTES = 32 << 20
#: The target of records whose page has no URL.
NO_URL = "about:blank"


def open_folder(uri: str):
    """The PyArrow file system of ``uri`` and the folder's path in it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as WARC digests are written."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(
    page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, other_url: str | None, date: str
) -> bytes:
    """One WARC record as a gzip member; a revisit (``refers_to`` given) has no payload.

    A response holds the payload behind a minimal HTTP header. Page ids and the payload's
    length are extension fields, which other readers skip.
    """
    head = {
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Payload-Length": len(payload),
    }
    if page_id is not None:
        head["Page-ID"] = page_id
    if refers_to is None:
        head |= {"WARC-Type": "response", "Content-Type": "application/http;msgtype=response"}
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
        block = http.encode() + payload
    else:
        head |= {
            "WARC-Type": "revisit",
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To-Target-URI": target_uri(other_url),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": refers_to,
        }
        block = b""
    head["Content-Length"] = len(block)
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 4)


def target_uri(url: str | None) -> str:
    """``url`` on one line; a page without one is ``about:blank``."""
    return re.sub(r"[\r\n]+", " ", url or "") or NO_URL


def parse_record(data: bytes) -> tuple:
    """A record's fields in the order of ``RECORD_SCHEMA``; raises if a payload is damaged."""
    head, _, block = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    if fields["WARC-Type"] == "response":
        payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
        if payload_digest(payload) != digest:
            raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    url = fields["WARC-Target-URI"]
    return (
        whole(fields.get("Page-ID")),
        None if url == NO_URL else url,
        fields["WARC-Type"],
        whole(fields.get("Refers-To-Page-ID")),
        digest,
        int(fields["Payload-Length"]),
        payload,
    )


def whole(digits: str | None) -> int | None:
    """The number that ``digits`` give, if any."""
    return None if digits is None else int(digits)


def as_frame(rows: list[tuple], schema: str) -> pd.DataFrame:
    """Rows of ``schema`` whose ids can be missing and keep all their digits."""
    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")], dtype=object)
    return frame.astype({"page_id": "Int64", "refers_to": "Int64"})


def write_warc(pages: DataFrame, folder: str, revisit_from_bytes: int = 0) -> DataFrame:
    """Writes a record per row of ``pages`` under ``folder`` and returns the index.

    Needs ``page_id``, ``url`` and ``html``; a missing ``html`` is an empty payload, other
    columns are ignored. Of payloads that are equal and have at least ``revisit_from_bytes``
    bytes, the one with the largest ``page_id`` is the response; rows that repeat that id are
    responses too, and so are pages without an id. All records carry the time of this call as
    their date. The index is a table in the shared folder.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    # Only payloads that occur more than once need to be looked up: one row for each.
    repeated = staged(
        pages.where(F.octet_length("html") >= revisit_from_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("response_id"), F.max_by("url", "page_id").alias("other_url"), F.count(F.lit(1)).alias("pages"))
        .where("pages > 1")
        .drop("pages"),
        "warc-repeated-payloads",
    )
    refers_to = F.when(F.col("response_id") != F.col("page_id"), F.col("response_id"))
    # Ids travel as text: pandas would turn a column with nulls into floating-point numbers.
    rows = pages.join(repeated, "digest", "left").select(
        F.col("page_id").cast("string"), "url", "html", refers_to.cast("string").alias("refers_to"), "other_url"
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, offset = None, 0
        name = f"{uuid.uuid4().hex}.warc.gz"
        try:
            for batch in batches:
                if out is None:
                    files, root = open_folder(folder)
                    files.create_dir(root, recursive=True)
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                index = []
                for page_id, url, text, other, other_url in batch.itertuples(index=False):
                    payload, page_id, other = text.encode(), whole(page_id), whole(other)
                    digest = payload_digest(payload)
                    data = record_bytes(page_id, url, payload, digest, other, other_url, date)
                    out.write(data)
                    kind = "response" if other is None else "revisit"
                    index.append((page_id, url, kind, other, digest, len(payload), name, offset, len(data)))
                    offset += len(data)
                yield as_frame(index, INDEX_SCHEMA)
        finally:
            if out is not None:
                out.close()

    return staged(rows.mapInPandas(write, INDEX_SCHEMA), "warc-index")


def read_warc(index: DataFrame, folder: str, gap_bytes: int = GAP_BYTES, read_bytes: int = READ_BYTES) -> DataFrame:
    """The records that ``index`` rows point to, read from the archives under ``folder``.

    ``payload`` is null for revisits; the record in ``refers_to`` holds it. The number of tasks
    follows the bytes to read: archives are cut into pieces of ``read_bytes``, spread over
    tasks of about ``TASK_BYTES``.
    """
    total = index.agg(F.sum("length")).first()[0] or 0

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = open_folder(folder)
        for batch in batches:
            for name, own in batch.groupby("file", sort=False):
                with files.open_input_file(f"{root}/{name}") as archive:
                    for ranges in joined_ranges(own["offset"].tolist(), own["length"].tolist(), gap_bytes, read_bytes):
                        start = ranges[0][0]
                        archive.seek(start)
                        data = archive.read(ranges[-1][0] + ranges[-1][1] - start)
                        yield as_frame([parse_record(data[a - start : a - start + n]) for a, n in ranges], RECORD_SCHEMA)

    ranges = index.select("file", "offset", "length")
    piece = F.floor(F.col("offset") / read_bytes)
    tasks = ranges.repartition(max(1, math.ceil(total / TASK_BYTES)), "file", piece)
    return tasks.sortWithinPartitions("file", "offset").mapInPandas(read, RECORD_SCHEMA)


def joined_ranges(
    offsets: list[int], lengths: list[int], gap_bytes: int, read_bytes: int
) -> Iterator[list[tuple[int, int]]]:
    """Sorted byte ranges, grouped so that each group is worth a single read."""
    group: list[tuple[int, int]] = []
    for offset, length in zip(offsets, lengths):
        if group and (
            offset - sum(group[-1]) > gap_bytes or offset + length - group[0][0] > read_bytes
        ):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def warc_round_trip_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all ``pages`` of ``data_dir`` in the shared folder and reads every record back."""
    folder = shared_dir(spark, "warc")
    index = write_warc(read_table(spark, data_dir, "pages"), folder)
    return read_warc(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
