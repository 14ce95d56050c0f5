"""Write pages as WARC records in WACZ-style ZIP packages, deduplicating identical payloads."""

import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm import shared_files, warc_records, words
from martwright.llm.steps import store_compacted
from martwright.operators.skew import skew_join
from martwright.session import materialize
from martwright.sources import files

PACKAGE_BYTES = 256 << 20
PAGE_ID_HEADER = "WARC-Page-ID"

_ARCHIVE_NAME = "data.warc.gz"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
# The standard WARC profile URI for identical-payload revisit records.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_LEVEL = 3


def write_packages(
    df: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    package_bytes: int = PACKAGE_BYTES,
) -> DataFrame:
    """Write one record per page in `df` to new packages in `folder`, and return each package's `path` and `n_records`.

    The payload is `html` encoded as UTF-8, with null treated as empty. Among identical payloads of at least
    `min_revisit_bytes`, the page with the highest `page_id` is written as a response and the rest as revisits of it.
    Duplicate rows are all written and share a record id. A page without an id is always a response, and a missing
    URL defaults to `about:blank`. Other columns are ignored, and empty input writes no packages.

    Read packages using the returned paths: after an executor loss, `folder` also contains output from failed tasks.
    """
    folder, captured_at_utc = files.qualify_path(
        df.sparkSession, folder
    ), captured_at.astimezone(UTC)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_df = df.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("text"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    by_hash = hashed_df.where(
        F.col("page_id").isNotNull() & (F.length("text") >= min_revisit_bytes)
    ).groupBy("content")
    payload_counts_df = by_hash.agg(
        F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias("pages")
    )
    duplicates_df = materialize(
        payload_counts_df.where(F.col("pages") > 1).drop("pages")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_iter = (
            page
            for batch in words.split_batches_by_text_size(batches)
            for page in batch.to_pylist()
        )
        for first_page in page_iter:
            path, n_records = _write_package(
                folder, chain([first_page], page_iter), captured_at_utc, package_bytes
            )
            yield pa.record_batch({"path": [path], "n_records": [n_records]})

    joined_df = skew_join(hashed_df, duplicates_df, ["content"]).drop("content")
    return store_compacted(
        joined_df.mapInArrow(write_partition, "path string, n_records long")
    )


def _write_package(
    folder: str, pages: Iterator[dict], captured_at: datetime, package_bytes: int
) -> tuple[str, int]:
    """Write pages until the archive reaches `package_bytes`. It is stored without ZIP compression for range reads."""
    path, stream = shared_files.create(folder, ".wacz")
    warc_date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    cdx_timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    index = []
    page_rows = [{"format": "json-pages-1.0", "id": "pages"}]
    size = 0
    checksum = hashlib.sha256()
    with stream, zipfile.ZipFile(stream, "w") as package:
        with package.open(f"archive/{_ARCHIVE_NAME}", "w", force_zip64=True) as archive:
            for page in pages:
                url, record, index_fields = _build_record(page, warc_date)
                archive.write(record)
                checksum.update(record)
                location = {
                    "filename": _ARCHIVE_NAME,
                    "offset": size,
                    "length": len(record),
                }
                index.append(
                    warc_records.format_index_line(
                        url, cdx_timestamp, index_fields | location
                    )
                )
                page_rows.append({"url": url, "ts": warc_date})
                size += len(record)
                if size >= package_bytes:
                    break
        resources = [
            _build_resource_entry(
                f"archive/{_ARCHIVE_NAME}", checksum.hexdigest(), size
            )
        ]
        metadata = {
            "indexes/index.cdxj": sorted(index),
            "pages/pages.jsonl": (json.dumps(r) + "\n" for r in page_rows),
        }
        for name, lines in metadata.items():
            content = "".join(lines).encode()
            package.writestr(name, content, zipfile.ZIP_DEFLATED)
            resources.append(
                _build_resource_entry(
                    name, hashlib.sha256(content).hexdigest(), len(content)
                )
            )
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(manifest))
    return path, len(index)


def _build_resource_entry(path: str, sha256: str, size: int) -> dict:
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "hash": f"sha256:{sha256}",
        "bytes": size,
    }


def _build_record(page: dict, warc_date: str) -> tuple[str, bytes, dict]:
    """Return a page's URL, compressed WARC record and index fields."""
    digest = f"sha1:{warc_records.digest(page['text'])}"
    original = page["original"]
    is_revisit = original is not None and page["page_id"] not in (
        None,
        original["page_id"],
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _derive_record_id(page, digest, warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _get_target_uri(page),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers[PAGE_ID_HEADER] = page["page_id"]
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _derive_record_id(original, digest, warc_date),
            "WARC-Refers-To-Target-URI": _get_target_uri(original),
            "WARC-Refers-To-Date": warc_date,
        }
    block = _HTTP_HEADER_TEMPLATE.format(len(page["text"])).encode() + (
        b"" if is_revisit else page["text"]
    )
    index_fields = {
        "mime": "warc/revisit" if is_revisit else "text/html",
        "status": 200,
        "digest": digest,
    }
    return (
        headers["WARC-Target-URI"],
        warc_records.write_record(headers, block, _GZIP_LEVEL),
        index_fields,
    )


def _get_target_uri(page: dict) -> str:
    return warc_records.escape_url(page["url"] or "about:blank")


def _derive_record_id(page: dict, digest: str, warc_date: str) -> str:
    """Derive a deterministic record id, so a revisit can reference a record written by another task."""
    name = " ".join([str(page["page_id"]), _get_target_uri(page), digest, warc_date])
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"
