"""A content-addressed archive of WARC records.

An archive is a folder with two Parquet tables. `payloads` stores deduplicated payloads, keyed by
their SHA-256 as `address`. `headers` stores each record's exact header bytes, its position in its
file and its payload address. Joining the two reconstructs the records byte for byte.
"""

from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.groups import join_groups
from starloom.llm.warc import base32, header_field
from starloom.operators.joins import find_hot_keys, salted_lookup
from starloom.session import materialize


@dataclass(frozen=True)
class Archive:
    """A content-addressed archive stored in the folder `path`."""

    spark: SparkSession
    path: str

    def store(self, records: DataFrame) -> None:
        """Write `records`, as returned by `read_warc_files`, to a new archive.

        Payloads are deduplicated by digest only. The headers are written last, so their presence
        marks the archive as complete. Empty input produces an empty archive.
        """
        index = materialize(_build_index(records), "record-index")
        duplicates = materialize(_find_duplicate_payloads(index), "surplus-copies")
        deduplicated = records.filter(F.octet_length("payload") > 0).join(
            duplicates, duplicates.columns, "anti"
        )
        empty_payload = self.spark.range(1, numPartitions=1).select(
            F.lit(sha256().hexdigest()), F.lit(b"")
        )
        self._write(
            deduplicated.select(_content_address().alias("address"), "payload").union(
                empty_payload
            ),
            "payloads",
        )
        self._write(_resolve_revisits(index), "headers")

    def records(self) -> DataFrame:
        """Return the records exactly as stored: `file`, `position`, `header` and `payload`."""
        return self._with_payloads("address").select(
            "file", "position", "header", "payload"
        )

    def captures(self) -> DataFrame:
        """Return the records with each revisit resolved to the payload of its original.

        Adds `payload_bytes` and `payload_digest` (base32 SHA-1), computed from the stored bytes,
        and `digest_agrees` if the header declares a SHA-1. All of them are null for a revisit whose
        original isn't in the archive.
        """
        declared_digest = F.upper(header_field("WARC-Payload-Digest"))
        digest_matches = F.substr(declared_digest, F.lit(6)).isin(
            base32("sha1"), F.upper("sha1")
        )
        return self._with_payloads("full_address").select(
            "file",
            "position",
            "header",
            "payload",
            "payload_bytes",
            base32("sha1").alias("payload_digest"),
            F.when(declared_digest.startswith("SHA1:"), digest_matches).alias(
                "digest_agrees"
            ),
        )

    def _write(self, df: DataFrame, table: str) -> None:
        df.write.parquet(
            f"{self.path}/{table}", mode="errorifexists", compression="zstd"
        )

    def _with_payloads(self, address_col: str) -> DataFrame:
        """Join headers to payloads, failing the job on a missing payload or a digest mismatch."""
        stored = self.spark.read.parquet(f"{self.path}/payloads")
        verified = stored.filter(
            _require(_content_address() == F.col("address"), "address", "is damaged")
        )
        payloads = verified.select(
            F.col("address").alias(address_col),
            "payload",
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("sha1"),
        )
        headers = self.spark.read.parquet(f"{self.path}/headers")
        joined = salted_lookup(headers, payloads, address_col, spread_by="position")
        is_valid_reference = F.isnull(address_col) | F.isnotnull("payload_bytes")
        return joined.filter(_require(is_valid_reference, address_col, "is missing"))


def _content_address() -> Column:
    return F.sha2("payload", 256)


def _require(condition: Column, address_col: str, reason: str) -> Column:
    message = F.format_string(f"The payload with SHA-256 %s {reason}.", address_col)
    return F.when(condition, True).otherwise(F.raise_error(message))


def _build_index(records: DataFrame) -> DataFrame:
    """Replace payloads with digests, and add the ID of the record holding the original payload."""
    is_revisit = F.equal_null(header_field("WARC-Type"), F.lit("revisit"))
    record_id = header_field("WARC-Record-ID")
    refers_to_id = header_field("WARC-Refers-To")
    return records.select(
        "file",
        "position",
        "header",
        _content_address().alias("address"),
        F.xxhash64("payload").alias("checksum"),
        (F.octet_length("payload") > 0).alias("has_payload"),
        is_revisit.alias("revisits"),
        F.when(is_revisit, refers_to_id).otherwise(record_id).alias("original_id"),
    )


def _find_duplicate_payloads(index: DataFrame) -> DataFrame:
    """Locate every copy of a payload after the first, verifying duplicates with a second hash."""
    non_empty = index.filter("has_payload")
    location = F.struct("file", "position")
    payload_stats = non_empty.groupBy("address").agg(
        F.min(location).alias("first"),
        F.count("*").alias("size"),
        (F.min("checksum") == F.max("checksum")).alias("agree"),
    )
    has_duplicates = (F.col("size") > 1) & _require(
        F.col("agree"), "address", "has unequal copies"
    )
    duplicate_groups = materialize(
        payload_stats.filter(has_duplicates), "repeated-payloads"
    )
    duplicates = join_groups(non_empty, duplicate_groups, "address", "position").filter(
        location != F.col("first")
    )
    return duplicates.select("file", "position")


def _resolve_revisits(index: DataFrame) -> DataFrame:
    """Add `full_address`: the original's payload address for a revisit, else the record's own."""
    originals = index.filter(~F.col("revisits")).groupBy("original_id")
    addresses = originals.agg(F.min("address").alias("original_address"))
    hot_keys = find_hot_keys(index, "original_id")
    joined = salted_lookup(
        index, addresses, "original_id", hot=hot_keys, spread_by="position"
    )
    full_address = F.when(F.col("revisits"), F.col("original_address")).otherwise(
        F.col("address")
    )
    return joined.select(
        "file", "position", "header", "address", full_address.alias("full_address")
    )
