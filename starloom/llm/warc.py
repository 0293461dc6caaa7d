"""Build, read and write WARC 1.1 records (ISO 28500).

A record is represented by two binary DataFrame columns. `header` holds the exact bytes of the WARC
header and the HTTP header, if present; `payload` holds the rest of the record's content block.
"""

import gzip
import io
import re
import string
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.corpus import text_or_empty
from starloom.llm.groups import join_groups
from starloom.session import materialize
from starloom.sources.filesystem import Folder

RECORD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)
# Approximate size of each batch of parsed records that a task emits.
BATCH_BYTES = 8 << 20


def page_records(
    pages: DataFrame, captured_at: datetime = UNKNOWN_TIME, min_revisit_bytes: int = 0
) -> DataFrame:
    """Build one record per page (`page_id`, `url`, `html`), with the UTF-8 HTML as its payload.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id becomes a `response`, and the others become `revisit` records that reference it and omit the
    payload. Page ids are stored in the `WARC-Page-ID` and `WARC-Refers-To-Page-ID` fields.

    A null `html` is treated as empty and a null `url` as `about:blank`. Whitespace in URLs is
    percent-encoded so it can't corrupt the header. A page with a null id is always a response.
    Duplicate rows yield duplicate records. Other columns are ignored.
    """
    bodies = pages.select(
        "page_id",
        _target_uri().alias("uri"),
        text_or_empty("html").cast("binary").alias("body"),
    ).withColumn("address", F.sha2("body", 256))
    records = bodies.withColumn("record_id", _record_id("page_id", "uri", "address"))

    candidates = records.filter(F.octet_length("body") >= min_revisit_bytes)
    digest_groups = candidates.groupBy("address").agg(
        F.max(F.struct("page_id", "uri", "record_id")).alias("original"),
        F.count("*").alias("size"),
    )
    duplicate_groups = materialize(
        digest_groups.filter(F.col("size") > 1), "repeated-pages"
    )
    joined = join_groups(
        records, duplicate_groups, "address", "page_id", how="left"
    ).withColumns(
        {
            "original": F.when(
                F.col("page_id") < F.col("original.page_id"), F.col("original")
            ),
            "sha1": F.sha1("body"),
        }
    )
    payload = F.when(F.isnull("original"), F.col("body")).otherwise(F.lit(b""))
    date = F.lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    return joined.select(
        _header(date).cast("binary").alias("header"), payload.alias("payload")
    )


def write_warc_files(records: DataFrame, path: str) -> None:
    """Write records to a new directory of `.warc.gz` files, with one gzip member per record.

    Uses Spark's text writer, whose commit protocol discards output from failed tasks on any file
    system. The writer appends a line separator to each row, so each member's trailing zero byte is
    stripped and then written back as the separator.
    """

    @F.arrow_udf("binary")
    def compress(serialized_records: pa.Array) -> pa.Array:
        return pa.array(
            (_gzip(record.as_py())[:-1] for record in serialized_records), pa.binary()
        )

    members = records.select(compress(serialize_record()).cast("string"))
    members.write.mode("errorifexists").text(path, compression="none", lineSep="\0")
    folder = Folder(records.sparkSession, path)
    for name in folder.matching("part-*.txt"):
        folder.rename(name, f"{name.removesuffix('.txt')}.warc.gz")


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory's `.warc` and `.warc.gz` files, adding each record's `file` and `position`.

    Each task holds one batch of compressed files in memory and decompresses them record by record.
    A corrupt or truncated file fails the job with an error that names the file.
    """

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                yield from _read_file_records(file, content.as_buffer())

    files = spark.read.load(
        path, format="binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    )
    schema = "file string, position long, header binary, payload binary"
    return files.select("path", "content").mapInArrow(parse_partition, schema)


def serialize_record() -> Column:
    """Serialize a record as it appears in an uncompressed WARC file."""
    return F.concat("header", "payload", F.lit(RECORD_END))


def header_field(name: str) -> Column:
    """Return the value of a WARC header field, or null if it is missing."""
    warc_header = F.substring_index(F.col("header").cast("string"), "\r\n\r\n", 1)
    value = F.regexp_extract(
        warc_header, rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1
    )
    return F.nullif(F.rtrim(value), F.lit(""))


def base32(sha1: Column | str) -> Column:
    """Convert a hex SHA-1 digest to the uppercase base32 that WARC uses, 40 bits at a time."""
    groups = (
        F.lpad(F.conv(F.substring(sha1, pos, 10), 16, 32), 8, "0")
        for pos in (1, 11, 21, 31)
    )
    digits = string.digits + string.ascii_uppercase[:22]
    return F.translate(F.concat(*groups), digits, string.ascii_uppercase + "234567")


def _target_uri() -> Column:
    uri = F.coalesce(F.col("url").cast("string"), F.lit("about:blank"))
    for char in string.whitespace:
        uri = F.replace(uri, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return uri


def _record_id(*key_cols: str) -> Column:
    """Build a deterministic, name-based UUID so that task retries write the same ids."""
    pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    replacement = "<urn:uuid:$1-$2-3$3-8$4-$5>"
    return F.regexp_replace(F.md5(F.concat_ws(" ", *key_cols)), pattern, replacement)


def _header(date: Column) -> Column:
    is_revisit = F.isnotnull("original")
    body_size = F.octet_length("body")
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": body_size,
    }
    http_header = _header_lines("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("uri"),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32("sha1")),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": F.col("original.uri"),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "WARC-Refers-To-Page-ID": F.col("original.page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(body_size),
    }
    return F.concat(_header_lines("WARC/1.1", warc_fields), http_header)


def _header_lines(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header, including its terminating blank line. Null fields are omitted."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def _gzip(record: bytes) -> bytes:
    """Compress a record, ensuring that the output ends in a zero byte.

    A gzip member ends with the most significant byte of its uncompressed size. For records of
    16 MiB or more, an empty member is appended to supply the zero.
    """
    member = gzip.compress(record, compresslevel=6, mtime=0)
    return member if member[-1] == 0 else member + gzip.compress(b"", mtime=0)


def _read_file_records(file: str, content: pa.Buffer) -> Iterator[pa.RecordBatch]:
    source = pa.BufferReader(content)
    stream = io.BufferedReader(
        gzip.GzipFile(fileobj=source) if file.endswith(".gz") else source
    )
    batch, num_bytes = [], 0
    try:
        for position, (header, payload) in enumerate(_parse_records(stream)):
            batch.append(
                {
                    "file": file,
                    "position": position,
                    "header": header,
                    "payload": payload,
                }
            )
            num_bytes += len(header) + len(payload)
            if num_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(batch)
                batch, num_bytes = [], 0
    except (ValueError, EOFError, gzip.BadGzipFile) as error:
        raise ValueError(f"{file} is not a sound WARC file: {error}") from error
    if batch:
        yield pa.RecordBatch.from_pylist(batch)


def _parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield each record's header and payload. Content-Length framing allows arbitrary payloads."""
    while version := stream.readline():
        lines = [version]
        while lines[-1] not in (b"\r\n", b""):
            lines.append(stream.readline())
        header = b"".join(lines)
        length_match = re.search(rb"(?i)\ncontent-length:[ \t]*(\d+)", header)
        if not version.startswith(b"WARC/") or not length_match:
            raise ValueError("a record lacks its version or its length")
        block = stream.read(int(length_match[1]))
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError("a record doesn't end where its length says")
        if re.search(rb"(?i)\ncontent-type:[ \t]*application/http", header):
            http_header, blank_line, block = block.partition(b"\r\n\r\n")
            header += http_header + blank_line
        yield header, block
