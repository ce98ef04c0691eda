"""Write web pages to WARC archives with payload deduplication, and read archives that may be corrupt."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote
from uuid import UUID

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.shards import (
    commit_shards,
    create_shard,
    repartition_by_file,
    open_shard,
)
from tallyhouse.llm.staging import broadcast_if_small, materialize
from tallyhouse.llm.tasks import SLICE_BYTES, Batches, split_batches, map_batches
from tallyhouse.llm.warc_records import (
    MAX_RECORD_BYTES,
    CorruptRange,
    WarcRecord,
    encode_record,
    recover_records,
    format_sha1_digest,
)
from tallyhouse.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)

ARCHIVE_BYTES = 1 << 28

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="

# Maps the reader's output columns to their source WARC headers.
_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "captured_at": "warc-date",
    "url": "warc-target-uri",
    "page_id": "x-page-id",
    "refers_to_record": "warc-refers-to",
}


def write_warc(
    pages: DataFrame,
    output: str | None = None,
    *,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
    compression: int | None = 6,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per ``page_id, url, html`` row and return the manifest: ``file, records, bytes, path``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes a
    response record and the others become revisit records that refer to it. Each record is a separate gzip member, so
    corruption in one does not affect the rest.

    Null html becomes an empty payload, and html is never truncated. A null or empty url becomes ``about:blank``, and
    characters that are invalid in a header are percent-encoded. Null ids sort lowest. Ties on id go to the larger url,
    and exact duplicates of the selected row are all written as responses with the same record id. Other columns are
    ignored, and empty input writes no archives.
    """
    folder = resolve_output_folder(pages.sparkSession, output)
    url = F.coalesce(
        F.nullif(F.col("url").cast("string"), F.lit("")), F.lit("about:blank")
    ).cast("binary")
    payload = text_or_empty("html").cast("binary")
    payloads_df = pages.select(
        F.col("page_id").cast("long"), url.alias("url"), payload.alias("text")
    )
    payloads_df = payloads_df.withColumn("digest", F.unhex(F.sha2("text", 256)))
    digest_groups = payloads_df.filter(F.length("text") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals_df = digest_groups.agg(
        F.count("*").alias("copies"),
        F.max(F.struct("page_id", "url")).alias("original"),
    )
    originals_df = broadcast_if_small(
        materialize(originals_df.filter(F.col("copies") > 1).drop("copies"))
    )
    records_df = payloads_df.join(originals_df, "digest", "left").select(
        "page_id", "url", "text", "original"
    )
    writer_options = {
        "captured_at": captured_at,
        "compression": compression,
        "archive_bytes": archive_bytes,
    }
    manifest_df = map_batches(
        records_df,
        _write,
        "file string, records long, bytes long",
        folder=folder.uri(),
        **writer_options,
    )
    return commit_shards(manifest_df, folder)


def read_warc(
    archives: DataFrame, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read the files listed in ``path``, returning one row per valid record and per quarantined byte range.

    All rows have ``path, start, end``. Corrupt ranges have ``damage`` and are also logged. Records have ``payload,
    payload_digest, record_type, record_id, captured_at, url, page_id, refers_to_record``. Files may be uncompressed,
    compressed per record or a mix of both, and each is streamed by one task. A gzip member whose decompressed size
    exceeds ``max_record_bytes`` is quarantined. Null paths and empty files produce no rows.
    """
    files_df = repartition_by_file(
        archives.select("path").filter(F.col("path").isNotNull())
    )
    schema = "path string, start long, end long, damage string, payload binary, payload_digest string, "
    schema += ", ".join(f"{column} string" for column in _HEADER_COLUMNS)
    warc_df = map_batches(files_df, _read, schema, max_record_bytes=max_record_bytes)
    return warc_df.withColumn("page_id", F.col("page_id").try_cast("long"))


def select_quarantined_gaps(warc_df: DataFrame) -> DataFrame:
    """Return ``path, start, end, damage`` for the corrupt byte ranges in the output of ``read_warc``."""
    return warc_df.filter(F.col("damage").isNotNull()).select(
        "path", "start", "end", "damage"
    )


def build_page_index(warc_df: DataFrame) -> DataFrame:
    """Return ``page_id, payload_bytes, payload_digest, record_type, refers_to, url`` for each page from ``read_warc``.

    A revisit gets its size, digest and ``refers_to`` page id from the referenced response, or nulls if it is missing.
    """
    is_response = F.col("record_type") == "response"
    with_size_df = warc_df.withColumn("payload_bytes", F.length("payload").cast("long"))
    payload_cols = ["payload_bytes", "payload_digest"]
    page_cols = ["page_id", "record_type", "url"]
    records_df = materialize(
        with_size_df.select(*page_cols, *payload_cols, "record_id", "refers_to_record")
    )
    responses_df = records_df.filter(is_response)
    targets_df = responses_df.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", *payload_cols
    )
    revisits_df = records_df.filter(F.col("record_type") == "revisit").drop(
        *payload_cols
    )
    resolved_df = revisits_df.join(
        materialize(targets_df.distinct()), "refers_to_record", "left"
    )
    pages_df = resolved_df.unionByName(responses_df, allowMissingColumns=True)
    return pages_df.select("page_id", *payload_cols, "record_type", "refers_to", "url")


def _write(
    batches: Batches,
    folder: str,
    captured_at: str,
    compression: int | None,
    archive_bytes: int,
) -> Iterator:
    pages = chain.from_iterable(
        zip(*batch.to_pydict().values()) for batch in split_batches(batches)
    )
    records = (
        encode_record(*_build_page_record(*page, captured_at), compression)
        for page in pages
    )
    for first_record in records:
        filename, stream = create_shard(
            folder, ".warc" if compression is None else ".warc.gz"
        )
        with stream:
            record_count, bytes_written = 0, stream.write(
                encode_record(
                    *_build_warcinfo_record(filename, captured_at), compression
                )
            )
            for record in chain([first_record], records):
                record_count, bytes_written = (
                    record_count + 1,
                    bytes_written + stream.write(record),
                )
                if bytes_written >= archive_bytes:
                    break
        yield [filename], [record_count], [bytes_written]


def _build_warcinfo_record(filename: str, captured_at: str) -> tuple[dict, bytes]:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(filename),
        "WARC-Date": captured_at,
    }
    headers |= {"WARC-Filename": filename, "Content-Type": "application/warc-fields"}
    return headers, b"software: tallyhouse\r\nformat: WARC File Format 1.1\r\n"


def _build_page_record(
    page_id: int | None,
    url: bytes,
    html: bytes,
    original: dict | None,
    captured_at: str,
) -> tuple[dict, bytes]:
    digest = format_sha1_digest(html)
    http_header = _HTTP_HEADER_TEMPLATE.format(len(html)).encode()
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(page_id, url, digest),
        "WARC-Date": captured_at,
        "WARC-Target-URI": quote(url, _URL_SAFE_CHARACTERS),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        headers["X-Page-ID"] = page_id
    if original in (None, {"page_id": page_id, "url": url}):
        return headers, http_header + html
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original["page_id"], original["url"], digest),
        "WARC-Refers-To-Target-URI": quote(original["url"], _URL_SAFE_CHARACTERS),
        "WARC-Refers-To-Date": captured_at,
    }
    return headers | revisit_headers, http_header


def _make_record_id(*key_parts: object) -> str:
    """Build a deterministic record id, so a revisit can reference a response written by another task."""
    return f"<{UUID(bytes=hashlib.sha1(repr(key_parts).encode()).digest()[:16], version=5).urn}>"


def _read(batches: Batches, max_record_bytes: int) -> Iterator[tuple]:
    rows, buffered_bytes = [], 0
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with open_shard(path) as file:
            for entry in recover_records(file, max_record_bytes):
                rows.append(
                    (path, entry.start, entry.end, *_extract_record_fields(entry, path))
                )
                buffered_bytes += (
                    entry.end - entry.start + len(getattr(entry, "block", b""))
                )
                if buffered_bytes >= 4 * SLICE_BYTES:
                    yield tuple(map(list, zip(*rows)))
                    rows, buffered_bytes = [], 0
    if rows:
        yield tuple(map(list, zip(*rows)))


def _extract_record_fields(entry: WarcRecord | CorruptRange, path: str) -> tuple:
    if isinstance(entry, CorruptRange):
        log.warning(
            "quarantined bytes %d to %d of %s: %s",
            entry.start,
            entry.end,
            path,
            entry.reason,
        )
        return entry.reason, *[None] * (2 + len(_HEADER_COLUMNS))
    payload = entry.payload()
    return (
        None,
        payload,
        format_sha1_digest(payload).removeprefix("sha1:"),
        *map(entry.headers.get, _HEADER_COLUMNS.values()),
    )
