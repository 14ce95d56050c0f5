"""Web archive tests. All pages and archives are synthetic, and some are intentionally corrupted."""

import base64
import gzip
import hashlib
import json
import zipfile
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from martwright.llm import (
    archive_reader,
    archive_writer,
    queries,
    shared_files,
    zip_directory,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, SCHEMAS, generate_text, write_tables
from tests.support import to_multiset, frame

CAPTURED_AT = datetime(2025, 5, 1, tzinfo=UTC)


def record(number, http_head="", body=None):
    block = f"HTTP/1.1 200 OK\r\n{http_head}\r\n".encode() + (
        body or f"body {number}".encode()
    )
    warc_header = f"WARC/1.0\r\nWARC-Type: response\r\nwarc-target-uri:\r\n http://a.example/{number}\r\n"
    warc_header += (
        f"Content-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def build_index(filename, records):
    offsets = [sum(map(len, records[:i])) for i in range(len(records))]
    entries = [
        {"filename": filename, "offset": str(offset), "length": len(record_bytes)}
        for offset, record_bytes in zip(offsets, records)
    ]
    return "\n".join(
        ["!meta 0 {}", *(f"example,a)/ 2025 {json.dumps(entry)}" for entry in entries)]
    ).encode()


def read_all_records(spark, folder):
    locations_df = archive_reader.locate_records(
        archive_reader.list_packages(spark, str(folder))
    )
    return archive_reader.read_records(locations_df, split_bytes=500)


def test_archived_pages_round_trips_payloads_and_revisit_records(
    spark, tmp_path, nothing_is_small
):
    htmls = [
        *EDGE_CASE_TEXTS,
        "WARC/1.1\r\n\r\n0\r\n\r\n",
        generate_text(1, 1_000_000),
        *["copy"] * 300,
    ]
    urls = [None, "", "http://a.example/a b\r\nWARC-Type: forged", "http://é.example/"]
    folder = write_tables(
        tmp_path, pages=[(n, urls[n % 4], html) for n, html in enumerate(htmls)]
    )
    payloads = [(html or "").encode() for html in htmls]
    last_id_by_payload = {payload: page_id for page_id, payload in enumerate(payloads)}
    assert to_multiset(queries.archived_pages(spark, folder)) == to_multiset(
        (n, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        + (
            ("response", None)
            if last_id_by_payload[payload] == n
            else ("revisit", last_id_by_payload[payload])
        )
        for n, payload in enumerate(payloads)
    )


def test_packages_are_valid_zip_files_and_support_url_lookup(spark, tmp_path):
    rows = [(n, f"http://a.example/{n}", generate_text(n, 50)) for n in range(20)]
    rows += [rows[0], (None, None, rows[1][2]), (30, None, "tiny"), (31, None, "tiny")]
    pages_df = (
        frame(spark, SCHEMAS["pages"], rows).withColumn("content", F.lit(1)).coalesce(1)
    )
    packages_df = archive_writer.write_packages(
        pages_df, str(tmp_path / "new folder"), CAPTURED_AT, 5, package_bytes=3000
    )
    assert packages_df.count() > 2
    for path in (tmp_path / "new folder").iterdir():
        with zipfile.ZipFile(path) as package:
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
                )
    assert to_multiset(
        read_all_records(spark, tmp_path / "new folder").select("record_type")
    ) == to_multiset([("response",)] * len(rows))
    location_df = archive_reader.locate_records(packages_df.union(packages_df)).where(
        "url = 'http://a.example/7'"
    )
    assert [
        row.payload for row in archive_reader.read_records(location_df).collect()
    ] == [rows[7][2].encode()]


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_third_party_packages_with_and_without_indexes(
    spark, tmp_path, monkeypatch, zip64
):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    chunked_record = record(
        11, "Transfer-Encoding: chunked\r\n", b"3\r\nbod\r\n4;x\r\ny 11\r\n0\r\n\r\n"
    )
    raw_records = [*map(record, range(11)), chunked_record]
    gzipped_records = list(map(gzip.compress, raw_records))
    with zipfile.ZipFile(tmp_path / "a.wacz", "w") as package:
        package.comment = b"PK\x05\x06 looks like an end record, but is only a comment"
        package.writestr("archive/é.warc.gz", b"".join(gzipped_records[:3]))
        package.writestr(
            "indexes/a.cdx.gz",
            gzip.compress(build_index("é.warc.gz", gzipped_records[:3])),
        )
        package.writestr("archive/b.warc", b"".join(raw_records[3:6]))
        package.writestr(
            "indexes/b.cdxj",
            build_index("b.warc", raw_records[3:6]),
            zipfile.ZIP_DEFLATED,
        )
        package.writestr("c.warc.gz", b"".join(gzipped_records[6:9]))
        package.writestr("d.warc", b"".join(raw_records[9:]))
    assert (b"PK\x06\x06" in (tmp_path / "a.wacz").read_bytes()) == zip64
    records_df = read_all_records(spark, tmp_path).select(
        "url", "http_status", F.col("payload").cast("string"), "error"
    )
    assert to_multiset(records_df) == to_multiset(
        (f"http://a.example/{n}", 200, f"body {n}", None) for n in range(12)
    )


def test_reads_zip_member_beyond_4_gib_offset(tmp_path):
    with (tmp_path / "sparse.zip").open("wb") as sparse_file:
        sparse_file.seek(2**32)
        with zipfile.ZipFile(sparse_file, "w") as package:
            package.writestr("far.warc", record(1))
    with shared_files.open_random_access(str(tmp_path / "sparse.zip")) as file:
        (member,) = zip_directory.list_members(file)
        assert member.offset > 2**32 and b"".join(
            zip_directory.content(file, member)
        ) == record(1)


def test_reports_corruption_and_still_reads_valid_records(spark, tmp_path):
    gzipped_records = [gzip.compress(record(number)) for number in range(3)]
    gzipped_records[1] = gzipped_records[1][:20] + bytes(len(gzipped_records[1]) - 20)
    with zipfile.ZipFile(tmp_path / "a.wacz", "w") as package:
        package.writestr("a.warc.gz", b"".join(gzipped_records))
        package.writestr(
            "index.cdxj",
            build_index("a.warc.gz", [*gzipped_records, b"beyond the end"]),
        )
        package.writestr("squeezed.warc", record(9), zipfile.ZIP_DEFLATED)
    (tmp_path / "cut.wacz").write_bytes((tmp_path / "a.wacz").read_bytes()[:-5])
    records_df = read_all_records(spark, tmp_path).select("url", F.isnull("error"))
    assert to_multiset(records_df) == to_multiset(
        [
            ("http://a.example/0", True),
            ("http://a.example/2", True),
            *[(None, False)] * 4,
        ]
    )


def test_parses_cdx_index_using_header_field_order(spark, tmp_path):
    first, second = record(0), record(1)
    lines = [
        " CDX N g a S V",
        f"k a.warc u0 {len(first)} 0",
        f"k a.warc u1 {len(second)} {len(first)}",
    ]
    with zipfile.ZipFile(tmp_path / "a.wacz", "w") as package:
        package.writestr("a.warc", first + second)
        package.writestr("index.cdx", "\r\n".join(lines))
    location_df = archive_reader.locate_records(
        archive_reader.list_packages(spark, str(tmp_path))
    ).where("url = 'u1'")
    assert [
        row.payload for row in archive_reader.read_records(location_df).collect()
    ] == [b"body 1"]


def test_corrupt_index_or_archive_does_not_drop_other_records(spark, tmp_path):
    raw_records = list(map(record, range(3)))
    null_offset_entry = json.dumps({"filename": "a.warc", "offset": None, "length": 1})
    invalid_entries = [
        b"k 2025 {",
        b"k 2025 7",
        f"k 2025 {null_offset_entry}".encode(),
        build_index("absent.warc", raw_records),
    ]
    for number, invalid_entry in enumerate(invalid_entries):
        with zipfile.ZipFile(tmp_path / f"{number}.wacz", "w") as package:
            package.writestr("broken.warc.gz", b"no gzip member")
            package.writestr("a.warc", b"".join(raw_records))
            package.writestr(
                "index.cdxj",
                build_index("a.warc", raw_records[:2]) + b"\n" + invalid_entry,
            )
    expected_errors = [("broken.warc.gz", None, False), ("index.cdxj", None, False)]
    expected_per_package = [
        *expected_errors,
        *(("a.warc", f"http://a.example/{n}", True) for n in range(3)),
    ]
    assert to_multiset(
        read_all_records(spark, tmp_path).select("member", "url", F.isnull("error"))
    ) == to_multiset(expected_per_package * len(invalid_entries))


def test_extracts_pages_from_html_responses_only(spark, tmp_path):
    gzip_html_headers = (
        "Content-Type: TEXT/html; charset=latin1\r\nContent-Encoding: gzip\r\n"
    )
    records = [
        record(0, gzip_html_headers, gzip.compress(b"<p>Caf\xe9")),
        record(1, gzip_html_headers, b"not packed"),
    ]
    with zipfile.ZipFile(tmp_path / "a.wacz", "w") as package:
        package.writestr(
            "a.warc",
            b"".join([*records, record(2, "Content-Type: image/png\r\n"), record(3)]),
        )
    pages_df = archive_reader.extract_html_pages(
        read_all_records(spark, tmp_path)
    ).select("url", "html")
    assert to_multiset(pages_df) == to_multiset(
        [("http://a.example/0", "<p>Caf\xe9"), ("http://a.example/1", None)]
    )
    assert pages_df.dropna().count() == 1
