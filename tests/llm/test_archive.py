"""Round-trip tests for WARC files and the content-addressed archive."""

import base64
import gzip
import hashlib
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starloom.llm import jobs, statements
from starloom.llm.archive import Archive
from starloom.llm.warc import (
    header_field,
    page_records,
    read_warc_files,
    serialize_record,
    write_warc_files,
)
from tests.llm.prose import make_prose, run_duckdb_query, read_arrow_table
from tests.support import assert_same_rows, collect_rows

PAGE_COLUMNS = "page_id long, url string, html string"
# Synthetic HTML and URL that mimic WARC record delimiters and headers.
TRICKY_HTML = "é\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 3\r\n\r\n\x00"
TRICKY_URL = "http://example.com/a b\r\nWARC-Page-ID: 99"


def make_external_record(warc_type: str, block: bytes, *headers: str) -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-type:  {warc_type}",
        *headers,
        f"content-length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


IMAGE = b"HTTP/1.1 200 OK\r\nX-Name: \xff\r\n\r\n" + bytes(range(256))
IMAGE_DIGEST = base64.b32encode(hashlib.sha1(bytes(range(256))).digest()).decode()
HTTP = "Content-Type: application/http"
DECLARED = "WARC-Payload-Digest: sha1:"
EXTERNAL_RECORDS = [
    make_external_record("warcinfo", b"software: invented\r\n"),
    make_external_record(
        "response", IMAGE, "WARC-Record-ID: <urn:a>", HTTP, DECLARED + "A" * 32
    ),
    make_external_record("response", IMAGE, "WARC-Record-ID: <urn:b>", HTTP),
    make_external_record(
        "revisit", b"", "WARC-Refers-To: <urn:b>", DECLARED + IMAGE_DIGEST
    ),
    make_external_record("revisit", b"", "WARC-Refers-To: <urn:elsewhere>"),
]


@pytest.fixture
def foreign_archive(spark, tmp_path):
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl" / "one.warc").write_bytes(b"".join(EXTERNAL_RECORDS))
    archive = Archive(spark, str(tmp_path / "archive"))
    archive.store(read_warc_files(spark, str(tmp_path / "crawl")))
    return archive


def test_archived_pages_match_reference_sql(spark, sample):
    expected = run_duckdb_query(
        statements.ARCHIVED_PAGES, pages=read_arrow_table(sample, "pages")
    )
    assert_same_rows(jobs.archived_pages(spark, sample), expected)


def test_deduplicates_payloads_and_round_trips_edge_cases(spark, spread_out, tmp_path):
    rows = [(n, f"http://example.com/{n}", "<p>copy</p>") for n in range(100, 200)]
    rows += [(1, None, None), (2, "u", ""), (3, TRICKY_URL, TRICKY_HTML)]
    rows += [(4, "u", make_prose(50_000, 1)), (5, "u", "twice"), (5, "u", "twice")]
    pages = spark.createDataFrame(rows, PAGE_COLUMNS).withColumn(
        "address", F.lit("own")
    )
    pages.write.parquet(str(tmp_path / "pages.parquet"))

    report = jobs.archived_pages(spark, str(tmp_path), str(tmp_path / "out"))
    assert_same_rows(
        report, run_duckdb_query(statements.ARCHIVED_PAGES, pages=pages.toArrow())
    )
    payloads = pq.read_table(tmp_path / "out/archive/payloads")["payload"].to_pylist()
    assert sorted(payloads) == sorted({(html or "").encode() for _, _, html in rows})

    gzip_members = []
    for file in (tmp_path / "out/warc").glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            gzip_members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    restored = (
        Archive(spark, str(tmp_path / "out/archive"))
        .records()
        .select(serialize_record())
    )
    assert sorted(bytes(row[0]) for row in restored.collect()) == sorted(gzip_members)


def test_small_payloads_and_pages_without_id_are_responses(spark):
    rows = [
        (1, "u", "ab"),
        (2, "u", "ab"),
        (3, "u", "abc"),
        (4, "u", "abc"),
        (None, "u", "abc"),
    ]
    records = page_records(
        spark.createDataFrame(rows, PAGE_COLUMNS), min_revisit_bytes=3
    )
    warc_types = dict(
        records.select(
            header_field("WARC-Page-ID"), header_field("WARC-Type")
        ).collect()
    )
    assert warc_types == dict.fromkeys(["1", "2", "4", None], "response") | {
        "3": "revisit"
    }


def test_empty_input_produces_empty_archive(spark, tmp_path):
    spark.createDataFrame([], PAGE_COLUMNS).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert jobs.archived_pages(spark, str(tmp_path)).count() == 0


def test_record_over_16_mib_round_trips(spark, tmp_path):
    large_page = spark.range(1).selectExpr(
        "id page_id", "'u' url", "repeat(id, 17000000) html"
    )
    write_warc_files(page_records(large_page), str(tmp_path / "warc"))
    records = read_warc_files(spark, str(tmp_path / "warc"))
    assert records.select(F.octet_length("payload")).collect() == [(17_000_000,)]


def test_external_records_round_trip_byte_for_byte(foreign_archive):
    restored = (
        foreign_archive.records()
        .orderBy("position")
        .select(serialize_record())
        .collect()
    )
    assert [bytes(row[0]) for row in restored] == EXTERNAL_RECORDS

    captures = collect_rows(foreign_archive.captures().orderBy("position"))
    assert [row["payload_digest"] for row in captures[1:]] == [
        *[IMAGE_DIGEST] * 3,
        None,
    ]
    assert [row["digest_agrees"] for row in captures] == [None, False, None, True, None]


def test_raises_on_corrupt_or_missing_payloads(spark, foreign_archive, tmp_path):
    payloads = spark.read.parquet(f"{foreign_archive.path}/payloads")
    # Deliberately corrupt or drop payloads.
    faults = {
        "damaged": payloads.withColumn("payload", F.lit(b"x")),
        "missing": payloads.limit(1),
    }
    for fault, faulty_payloads in faults.items():
        faulty_payloads.write.parquet(str(tmp_path / fault / "payloads"))
        (tmp_path / fault / "headers").symlink_to(f"{foreign_archive.path}/headers")
        with pytest.raises(Exception, match=f"is {fault}"):
            Archive(spark, str(tmp_path / fault)).records().collect()


def test_truncated_file_error_includes_file_name(spark, tmp_path):
    # Deliberately truncate the record.
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(EXTERNAL_RECORDS[1][:-20]))
    with pytest.raises(Exception, match="cut.warc.gz is not a sound WARC file"):
        read_warc_files(spark, str(tmp_path)).collect()
