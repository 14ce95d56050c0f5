"""Read web archives from WACZ-style ZIP packages without extracting them.

`locate_records` reads only each package's directories and indexes, and returns one row per record with its location
in the package. After any filtering, `read_records` fetches the remaining records using range reads. Looking up a few
URLs therefore reads only a few kilobytes, and a large package is split across tasks in proportion to its size.
"""

import posixpath
import struct
import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.llm import http_bodies, shared_files, warc_records, zip_directory
from martwright.llm.steps import use_small_batches
from martwright.llm.zip_directory import Member
from martwright.operators.skew import skew_join
from martwright.session import get_shuffle_partitions

# Input split size. A task reads the records that start within its byte range of a package.
SPLIT_BYTES = 4 << 20

# Records separated by at most this many bytes are coalesced into a single range read.
_MAX_GAP_BYTES = 64 << 10
_BATCH_ROWS = 4096

_LOCATION_SCHEMA = (
    "path string, member string, url string, offset long, length long, error string"
)
_RECORD_SCHEMA = (
    "path string, member string, offset long, record_type string, record_id string, url string, refers_to string, "
    "headers map<string, string>, http_status int, content_type string, content_encoding string, payload binary, "
    "payload_digest string, error string"
)
_CORRUPTION_ERRORS = (ValueError, KeyError, struct.error, zlib.error)


def list_packages(spark: SparkSession, pattern: str) -> DataFrame:
    """List the `path` of each file in a directory or matching a glob, without reading file contents."""
    return spark.read.format("binaryFile").load(pattern).select("path")


def locate_records(packages_df: DataFrame) -> DataFrame:
    """Return the `member`, `url`, package `offset` and `length` of each record in the files listed in `path`.

    Archives without a valid index are scanned instead, and their records have a null `url`. A corrupt package, index
    or archive produces one `error` row without failing the job, but a file that cannot be opened does fail it.
    Null and duplicate paths are skipped.
    """
    row_type = _to_arrow_struct(_LOCATION_SCHEMA)

    def locate_in_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for path in batch["path"].to_pylist()
            for row in _read_locations(path)
        )
        while chunk := list(islice(rows, _BATCH_ROWS)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    paths_df = (
        packages_df.select("path")
        .dropna()
        .repartition(get_shuffle_partitions(packages_df.sparkSession), "path")
    )
    return paths_df.distinct().mapInArrow(locate_in_partition, _LOCATION_SCHEMA)


def read_records(locations_df: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read the records at the given locations, with their `headers`, `payload` and a recomputed `payload_digest`.

    A corrupt record produces a row with only its location and an `error`. Errors in `locations_df` are propagated.
    """
    row_type = _to_arrow_struct(_RECORD_SCHEMA)

    def read_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _fetch_records(batch.sort_by("offset")):
                yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    split_id = F.expr(f"offset div {int(split_bytes)}").alias("split")
    splits_df = locations_df.select(
        "path", split_id, "member", "offset", "length", "error"
    )
    partitioned_df = splits_df.repartition(
        get_shuffle_partitions(locations_df.sparkSession), "path", "split"
    )
    return partitioned_df.groupBy("path", "split").applyInArrow(
        read_split, _RECORD_SCHEMA
    )


def resolve_revisits(records_df: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with the given columns of the record each revisit refers to, or null if not found."""
    originals_df = records_df.where(F.col("record_type") != "revisit").dropDuplicates(
        ["record_id"]
    )
    lookup_df = originals_df.select(
        F.col("record_id").alias("refers_to"), F.struct(*columns).alias("original")
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    resolved_df = skew_join(records_df.where(is_revisit), lookup_df, ["refers_to"])
    return records_df.where(~is_revisit).unionByName(
        resolved_df, allowMissingColumns=True
    )


def extract_html_pages(records_df: DataFrame) -> DataFrame:
    """Return the `record_id`, `url` and `html` of each HTTP 200 HTML response, decoded using its declared encodings.

    `html` is null if the body cannot be decompressed. Duplicate records are kept, and revisits are excluded.
    """

    @F.arrow_udf("string")
    def decode(
        payloads: pa.Array, content_types: pa.Array, encodings: pa.Array
    ) -> pa.Array:
        bodies = zip(
            payloads.to_pylist(), content_types.to_pylist(), encodings.to_pylist()
        )
        return pa.array(
            [http_bodies.decode_body(*body) for body in bodies], pa.string()
        )

    use_small_batches(records_df.sparkSession)
    is_html = F.col("content_type").rlike(r"(?i)^(text/html|application/xhtml\+xml)")
    pages_df = records_df.where(
        (F.col("record_type") == "response") & (F.col("http_status") == 200) & is_html
    )
    return pages_df.select(
        "record_id",
        "url",
        decode("payload", "content_type", "content_encoding").alias("html"),
    )


def _to_arrow_struct(schema: str) -> pa.DataType:
    return pa.struct(to_arrow_schema(StructType.fromDDL(schema)))


def _read_locations(path: str) -> Iterator[dict]:
    with shared_files.open_random_access(path) as file:
        for row in _capture_corruption_error(_iter_package_locations(file), None):
            yield {"path": path, **row}


def _capture_corruption_error(
    locations: Iterator[dict], member: str | None
) -> Iterator[dict]:
    try:
        yield from locations
    except _CORRUPTION_ERRORS as error:
        yield {"member": member, "error": repr(error)}


def _iter_package_locations(file: pa.NativeFile) -> Iterator[dict]:
    members = zip_directory.list_members(file)
    archives = [
        member for member in members if member.name.endswith((".warc", ".warc.gz"))
    ]
    archives_by_name = {
        name: member
        for member in archives
        for name in (posixpath.basename(member.name), member.name)
    }
    indexed_archives = set()

    def iter_indexed_locations(index: Member) -> Iterator[dict]:
        """Validate the whole index before yielding locations, so a corrupt index is never partially used."""
        indexed_archives.update(
            {
                archives_by_name[entry.filename]
                for entry in _read_index_entries(file, index)
            }
        )
        for entry in _read_index_entries(file, index):
            if (
                archive := archives_by_name[entry.filename]
            ).method == zip_directory.STORED:
                yield {
                    "url": entry.url,
                    **_build_location(archive, entry.offset, entry.length),
                }

    for index in (
        member
        for member in members
        if member.name.endswith((".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz"))
    ):
        yield from _capture_corruption_error(iter_indexed_locations(index), index.name)
    for archive in archives:
        if archive.method != zip_directory.STORED:
            yield {
                "member": archive.name,
                "error": "An archive must be stored as it is to be read in parts.",
            }
        elif archive not in indexed_archives:
            yield from _capture_corruption_error(
                _scan_record_locations(file, archive), archive.name
            )


def _read_index_entries(
    file: pa.NativeFile, index: Member
) -> Iterator[warc_records.IndexEntry]:
    chunks = zip_directory.content(file, index)
    if index.name.endswith(".gz"):
        chunks = (chunk for chunk, _ in warc_records.decompress_members(chunks))
    return warc_records.parse_index_entries(chunks)


def _scan_record_locations(file: pa.NativeFile, archive: Member) -> Iterator[dict]:
    chunks = zip_directory.content(file, archive)
    start = 0
    if archive.name.endswith(".gz"):
        ends = (
            end for _, end in warc_records.decompress_members(chunks) if end is not None
        )
    else:
        ends = warc_records.find_uncompressed_record_ends(chunks)
    for end in ends:
        yield _build_location(archive, start, end - start)
        start = end
    if start < archive.size:
        yield _build_location(archive, start, archive.size - start)


def _build_location(archive: Member, offset: int, length: int) -> dict:
    if not 0 <= offset < offset + length <= archive.size:
        return {"member": archive.name, "error": "The record lies outside its archive."}
    return {"member": archive.name, "offset": archive.offset + offset, "length": length}


def _fetch_records(locations: pa.RecordBatch) -> Iterator[list[dict]]:
    """Yield one list of records per range read. `locations` must belong to one package and be sorted by offset."""
    if locations["offset"].null_count:
        yield locations.select(["path", "member", "error"]).to_pylist()
        return
    starts = locations["offset"].to_numpy()
    ends = starts + locations["length"].to_numpy()
    rows = locations.select(["path", "member", "offset"]).to_pylist()
    with shared_files.open_random_access(rows[0]["path"]) as file:
        for indices in np.split(
            np.arange(len(rows)),
            np.flatnonzero(starts[1:] - ends[:-1] > _MAX_GAP_BYTES) + 1,
        ):
            range_start = starts[indices[0]]
            data = file.read_at(ends[indices].max() - range_start, range_start)
            yield [
                rows[i]
                | _parse_record_row(
                    data[starts[i] - range_start : ends[i] - range_start]
                )
                for i in indices
            ]


def _parse_record_row(data: bytes) -> dict:
    try:
        headers, http_status, http_headers, payload = warc_records.read_record(data)
    except _CORRUPTION_ERRORS as error:
        return {"error": repr(error)}
    return {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "url": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to"),
        "headers": headers,
        "http_status": http_status,
        "content_type": http_headers.get("content-type"),
        "content_encoding": http_headers.get("content-encoding"),
        "payload": payload,
        "payload_digest": warc_records.digest(payload),
    }
