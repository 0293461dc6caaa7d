"""SimHash fingerprinting and near-duplicate search within a Hamming radius.

See Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling", WWW 2007.
"""

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from starloom.llm.corpus import text_or_empty, unpack_row_struct, pack_row_struct
from starloom.llm.groups import partition_buckets, join_groups, assign_to_tiles
from starloom.llm.words import (
    sizes_to_bounds,
    find_words,
    shingles,
    slice_batch,
    count_distinct_values,
)
from starloom.operators.joins import union_all
from starloom.session import materialize

BITS = 64
# Over 90% of near-duplicates (five-word shingle Jaccard >= 0.8) are within this Hamming distance.
# For two unrelated texts, the probability is 3e-10.
RADIUS = 8
# Block table buckets are split into parts of about this many fingerprints for comparison.
PART_ROWS = 4_096
# Number of fingerprints compared against their tile at once, which bounds temporary arrays.
PROBE_BATCH_SIZE = 128
# Keys are sized so that random collisions put at most about this many rows in a bucket. The limit
# doubles with each bit of radius, because longer keys require more tables at a larger radius.
CHANCE_BUCKET_ROWS = 16
# Number of texts per batch when accumulating bit votes, at 2 kB per text.
TEXT_BATCH_SIZE = 2_048


def simhash(text: Column | str, shingle_words: int = 2) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text, as a long.

    Terms are shingles of `shingle_words` words. Each distinct term's hash votes for or against each
    bit with weight 1 + ln(occurrences). The result depends only on the text, so identical texts
    have identical fingerprints in any corpus. Returns 0 if the text is null or has no words.
    """

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        batches = (
            texts.slice(i, TEXT_BATCH_SIZE)
            for i in range(0, len(texts), TEXT_BATCH_SIZE)
        )
        hashes = [
            _compute_fingerprints(batch[part], shingle_words)
            for batch in batches
            for part in slice_batch(batch)
        ]
        return pa.array(np.concatenate(hashes))

    return fingerprint(text_or_empty(text))


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits that differ between two fingerprints."""
    return F.bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints, about 0.5 for unrelated texts."""
    return 1 - hamming_distance(left, right) / BITS


def find_near_fingerprints(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Find all neighbours within `radius` bits of each `fingerprint` in a materialized table.

    Fingerprints must be unique and non-null. Returns `fingerprint` and `near`, an array of other
    rows from the table. A fingerprint may have zero or more such arrays, which are disjoint. Each
    pair is emitted by the first block table in which it shares a bucket, and oversized buckets are
    compared in tiles, so the search is exact.
    """
    masks = block_masks(radius, distinct.count())
    keys = F.array(*(F.col("fingerprint").bitwiseAND(mask) for mask in masks))
    entries = distinct.select(
        F.struct("*").alias("row"), F.posexplode(keys).alias("table", "key")
    )
    bucketed = entries.select(
        "row", "row.fingerprint", F.struct("table", "key").alias("bucket")
    )
    tiled = assign_to_tiles(
        partition_buckets(bucketed, "bucket", "fingerprint", F.lit(1 / PART_ROWS))
    )
    tiles = tiled.groupBy("bucket", "tile").agg(
        F.collect_list(F.struct("fingerprint", "part", "partner", "row")).alias("seats")
    )
    fields = [
        distinct.schema["fingerprint"],
        StructField("near", ArrayType(distinct.schema)),
    ]

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table_idx, tile in zip(batch["table"].to_pylist(), batch["seats"]):
                yield from _compare_tile(tile.values, masks[:table_idx], radius)

    return tiles.select("bucket.table", "seats").mapInArrow(
        compare_batches, StructType(fields)
    )


def count_near_documents(fingerprinted: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Add `n_near`, the number of other rows with a `fingerprint` within `radius` bits.

    Also adds `first_near_id`, the smallest `doc_id` among the row and its neighbours. Expects a
    materialized table. Each distinct fingerprint is searched once, and duplicate rows count as
    neighbours. Both columns are null for a null fingerprint and overwrite any of the same name.
    """
    grouped = fingerprinted.filter(F.isnotnull("fingerprint")).groupBy("fingerprint")
    distinct = materialize(
        grouped.agg(F.count("*").alias("size"), F.min("doc_id").alias("first_id")),
        "fingerprints",
    )
    near_count = F.aggregate(
        "near.size", F.lit(0).cast("long"), lambda acc, size: acc + size
    )
    near_stats = find_near_fingerprints(distinct, radius).select(
        "fingerprint",
        near_count.alias("others"),
        F.array_min("near.first_id").alias("first_id"),
    )
    totals = (
        union_all([distinct, near_stats])
        .groupBy("fingerprint")
        .agg(
            F.sum("size").alias("size"),
            (F.sum(F.coalesce("size", "others")) - 1).alias("n_near"),
            F.min("first_id").alias("first_id"),
        )
    )
    documents = pack_row_struct(fingerprinted).select(
        "row", "row.fingerprint", "row.doc_id"
    )
    neighbours = materialize(totals, "neighbours")
    joined = join_groups(documents, neighbours, "fingerprint", "doc_id", how="left")
    return unpack_row_struct(
        joined, n_near=F.col("n_near"), first_near_id=F.col("first_id")
    )


def block_masks(radius: int, num_fingerprints: int) -> list[int]:
    """Return the key bits of each permuted table as signed 64-bit masks.

    The bits are split into blocks. Fingerprints within the radius differ in at most `radius`
    blocks, so there is one table per combination of all but `radius` blocks. More blocks mean more
    tables but longer keys, so this uses the fewest blocks that keep the buckets small.
    """
    if not 0 <= radius <= BITS // 8:
        raise ValueError(f"The radius must be from 0 to {BITS // 8}.")
    num_blocks, max_bucket_rows = radius + 1, CHANCE_BUCKET_ROWS * 2**radius
    while num_fingerprints > max_bucket_rows * 2 ** (
        BITS * (num_blocks - radius) / num_blocks
    ):
        num_blocks += 1
    bounds = [BITS * block // num_blocks for block in range(num_blocks + 1)]
    block_bits = [(1 << high) - (1 << low) for low, high in pairwise(bounds)]
    masks = [
        sum(key_blocks) for key_blocks in combinations(block_bits, num_blocks - radius)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _compare_tile(
    entries: pa.StructArray, earlier_masks: list[int], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield each entry's neighbours within a tile, skipping pairs emitted by an earlier table."""
    fingerprints = entries.field("fingerprint")
    rows = entries.field("row")
    values = fingerprints.to_numpy()
    parts = entries.field("part").to_numpy()
    partners = entries.field("partner").to_numpy()
    for offset in range(0, len(values), PROBE_BATCH_SIZE):
        diff_bits = (values[offset : offset + PROBE_BATCH_SIZE, None] ^ values).ravel()
        matches = np.flatnonzero(np.bitwise_count(diff_bits.view(np.uint64)) <= radius)
        for mask in earlier_masks:
            matches = matches[diff_bits[matches] & mask != 0]
        probes = offset + matches // len(values)
        candidates = matches % len(values)
        is_valid_pair = (probes != candidates) & (parts[candidates] == partners[probes])
        if is_valid_pair.any():
            matched_probes, counts = np.unique(
                probes[is_valid_pair], return_counts=True
            )
            bounds = pa.array(sizes_to_bounds(counts), pa.int32())
            near = pa.ListArray.from_arrays(
                bounds, rows.take(candidates[is_valid_pair])
            )
            yield pa.record_batch(
                {"fingerprint": fingerprints.take(matched_probes), "near": near}
            )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    terms, occurrences = count_distinct_values(
        shingles(find_words(texts).hashes, shingle_words)
    )
    # Integer-valued weights sum exactly, so summation order can't flip a bit.
    weights = np.rint(64 * (1 + np.log(occurrences)))
    signs = 2.0 * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) - 1
    bin_offsets = 256 * terms.owners()
    votes = [
        np.bincount(bin_offsets + byte, weights, 256 * len(texts)).reshape(-1, 256)
        @ signs
        for byte in terms.values.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(np.hstack(votes) > 0, axis=1).view(np.int64).ravel()
