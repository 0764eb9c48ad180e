"""Write pages to WARC archives and read their records into a DataFrame, one stream per task."""

import gzip
import hashlib
import io
import itertools
import string
import uuid
from collections.abc import Iterator, Mapping
from datetime import datetime, timezone
from functools import partial
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    sha2,
    struct,
)

from riskloom.llm.common import tasks
from riskloom.llm.common.rows import text_or_empty
from riskloom.llm.common.shared_files import create_file, open_file
from riskloom.llm.common.tasks import Columns
from riskloom.llm.warc import records
from riskloom.operators.joins import Lookup, attach
from riskloom.runtime.files import Location

PAGE_ID_FIELD = "page-id"
# Smaller payloads are not deduplicated, since a revisit record would save no space.
MIN_REVISIT_BYTES = 100
# Roll over to a new archive after the capture that reaches this size.
ARCHIVE_BYTES = 256 * 1024 * 1024

_COMPRESSION_LEVEL = 4
_RECORD_SCHEMA = """
    archive string, record_id string, record_type string, target_uri string, date string,
    concurrent_to array<string>, refers_to string, http_head string, fields map<string, string>,
    payload binary, payload_bytes long, payload_sha256 string
"""


def write_archives(
    pages: DataFrame,
    folder: Location,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one capture per (``page_id``, ``url``, ``html``) row and return the ``archive`` paths.

    A capture consists of a request, a response or revisit, and a metadata record with the page ID.
    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest ID gets the response, and the others get revisit records that refer to it. Null IDs
    sort last, null HTML becomes an empty payload, and a null URL becomes ``about:blank``. Record
    IDs are derived from the row, so duplicate rows and files left by failed tasks produce the same
    records, which are deduplicated when captures are assembled.
    """
    payload = text_or_empty("html").cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        coalesce("url", lit("about:blank")).alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    first_page = F.min(struct(isnull("page_id").alias("unnamed"), "page_id", "url"))
    originals = (
        hashed_pages.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(first_page.alias("original"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    capture_time = (captured_at or datetime.now()).astimezone(timezone.utc)
    write_partition = partial(
        _write, folder.uri(), capture_time.strftime("%Y-%m-%dT%H:%M:%SZ"), archive_bytes
    )
    pages_with_originals = attach(hashed_pages, Lookup.compute(originals, ["digest"]))
    return tasks.materialize(
        tasks.map_partitions(pages_with_originals, write_partition, "archive string")
    )


def list_archives(folder: Location) -> DataFrame:
    """Recursively list the ``archive`` paths of plain and gzipped WARC files in a folder."""
    files = folder.spark.read.load(
        folder.path,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return files.select(col("path").alias("archive"))


def read_records(archives: DataFrame) -> DataFrame:
    """Read each ``archive`` into one row per record, with the computed payload size and digest.

    Each archive is streamed by its own task. A corrupt archive fails the job.
    """
    paths = archives.select("archive").dropna()
    return tasks.map_partitions(
        paths.repartition(max(paths.count(), 1)), _read, _RECORD_SCHEMA
    )


def _write(
    folder: str, date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    pages = (
        page
        for batch in tasks.slice_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    for first_page in pages:
        archive_id = uuid.uuid4()
        warcinfo_block = records.format_fields(
            {"software": "riskloom", "format": "WARC File Format 1.1"}
        )
        warcinfo_headers = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": f"<{archive_id.urn}>",
            "WARC-Date": date,
            "Content-Type": records.FIELDS_TYPE,
        }
        with create_file(archive := f"{folder}/{archive_id}.warc.gz") as stream:
            stream.write(_compress_record(warcinfo_headers, warcinfo_block))
            for page in itertools.chain([first_page], pages):
                stream.write(_serialise_capture(page, date))
                if stream.tell() >= archive_bytes:
                    break
        yield {"archive": [archive]}


def _serialise_capture(page: Mapping[str, Any], date: str) -> bytes:
    digest = page["digest"]
    uri = _percent_encode_url(page["url"])
    payload = page["payload"]
    response_id = _record_id("response", page, digest)
    original_id = _record_id("response", page["original"] or page, digest)

    def build_record(
        record_type: str, headers: Mapping[str, object], block: bytes
    ) -> bytes:
        common_headers = {
            "WARC-Type": record_type,
            "WARC-Date": date,
            "WARC-Target-URI": uri,
        }
        return _compress_record({**common_headers, **headers}, block)

    def build_concurrent_record(
        record_type: str, content_type: str, block: bytes
    ) -> bytes:
        id_headers = {
            "WARC-Record-ID": _record_id(record_type, page, digest),
            "WARC-Concurrent-To": response_id,
        }
        return build_record(
            record_type, {**id_headers, "Content-Type": content_type}, block
        )

    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_head = b"HTTP/1.1 200 OK\r\n" + records.format_fields(http_fields) + b"\r\n"
    headers = {
        "WARC-Record-ID": response_id,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": f"{records.HTTP_TYPE}; msgtype=response",
    }
    if response_id == original_id:
        response = build_record("response", headers, http_head + payload)
    else:
        revisit_headers = {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": original_id,
            "WARC-Refers-To-Target-URI": _percent_encode_url(page["original"]["url"]),
            "WARC-Refers-To-Date": date,
        }
        response = build_record("revisit", {**headers, **revisit_headers}, http_head)
    request_block = f"GET {uri} HTTP/1.0\r\n\r\n".encode()
    metadata_block = records.format_fields({PAGE_ID_FIELD: page["page_id"]})
    request = build_concurrent_record(
        "request", f"{records.HTTP_TYPE}; msgtype=request", request_block
    )
    return (
        request
        + response
        + build_concurrent_record("metadata", records.FIELDS_TYPE, metadata_block)
    )


def _record_id(record_type: str, page: Mapping[str, Any], digest: str) -> str:
    name = f"{record_type} {page['page_id']} {digest} {page['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _percent_encode_url(url: str) -> str:
    return quote(url, safe=string.punctuation)


def _compress_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Compress a record as a separate gzip member so that readers can seek to it."""
    return gzip.compress(
        records.format_record(headers, block), _COMPRESSION_LEVEL, mtime=0
    )


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for archive in (path for batch in batches for path in batch["archive"].to_pylist()):
        with open_file(archive) as stream:
            record_iter = records.parse_records(io.BufferedReader(stream, 1 << 20))
            try:
                while rows := [
                    _record_to_row(archive, record)
                    for record in _next_record_batch(record_iter)
                ]:
                    yield {name: [row[name] for row in rows] for name in rows[0]}
            except (OSError, ValueError) as error:
                raise ValueError(f"{archive} is damaged: {error}") from error


def _next_record_batch(
    record_iter: Iterator[records.Record],
) -> Iterator[records.Record]:
    remaining_bytes = tasks.SLICE_BYTES
    for record in itertools.islice(record_iter, 10_000):
        yield record
        if (remaining_bytes := remaining_bytes - len(record.block)) <= 0:
            return


def _record_to_row(archive: str, record: records.Record) -> dict[str, Any]:
    http_head, payload = record.http_head_and_payload()
    return {
        "archive": archive,
        "record_id": record.header("warc-record-id"),
        "record_type": record.header("warc-type"),
        "target_uri": record.header("warc-target-uri"),
        "date": record.header("warc-date"),
        "concurrent_to": record.headers.get("warc-concurrent-to", []),
        "refers_to": record.header("warc-refers-to"),
        "http_head": http_head,
        "fields": record.fields(),
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_sha256": hashlib.sha256(payload).hexdigest(),
    }
