"""Detect documents that contain benchmark items, to keep evaluation data out of training data."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from starloom.llm.containment import ContainmentIndex, PassageIndex
from starloom.llm.corpus import (
    content_hash,
    text_or_empty,
    unpack_row_struct,
    pack_row_struct,
)
from starloom.llm.words import find_words, shingle_sets, shingles, slice_batch
from starloom.operators.joins import union_all
from starloom.session import materialize, materialize_with_metrics

# Approximate text size of a benchmark block. Each is indexed and sent to the executors separately.
BLOCK_BYTES = 8 << 20
# A passage of this many words identifies an item, even if the rest of the item is missing.
PASSAGE_WORDS = 13


def contained_items(
    benchmark: DataFrame,
    text: Column | str = "text",
    threshold: float = 0.5,
    shingle_words: int = 5,
    miss_chance: float = 1e-6,
    block_bytes: int = BLOCK_BYTES,
    passage_words: int | None = None,
) -> Iterator[Column]:
    """Return an array column of the items in `text` for each `benchmark` block (`item_id`, `text`).

    An item is contained if the full text has at least a `threshold` fraction of its word shingles,
    ignoring case and punctuation. MinHash generates candidates, with a false negative rate of about
    `miss_chance` at the threshold, and each candidate is then verified exactly. Each entry has
    `item_id`, `item_shingles` and `shared_shingles`. Blocks are collected and indexed lazily, so
    materialize each result before advancing the iterator.

    With `passage_words`, an item also matches if the text has that fraction of any passage of that
    many consecutive words. Matching half of a 13-word passage takes nine consecutive words. The
    entry still counts the shingles of the whole item. Blocks are smaller, to fit the passages too.

    Items and texts that are null or have no words match nothing. An item shorter than a shingle
    matches only a text of exactly those words. Duplicate items count once.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    if passage_words is not None and passage_words < shingle_words:
        raise ValueError("A passage must have at least as many words as a shingle.")
    passage_shingles = passage_words - shingle_words + 1 if passage_words else 0
    distinct_items = benchmark.select(
        "item_id", text_or_empty().alias("text")
    ).distinct()
    items, metrics = materialize_with_metrics(
        distinct_items, "items", bytes=F.sum(F.octet_length("text") + 16)
    )
    num_blocks = math.ceil(
        (metrics["bytes"] or 1) * (1 + passage_shingles) / block_bytes
    )
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    search_args = (threshold, shingle_words, passage_shingles, miss_chance)
    return (
        _search_benchmark_block(items.where(block_id == block), text, *search_args)
        for block in range(num_blocks)
    )


def find_leaks(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return one row per document and contained item, with a `containment` score from 0 to 1.

    `options` are passed to `contained_items`. Each row of `documents` is searched independently, so
    null ids and duplicate rows carry through to the output. Other columns are ignored.
    The documents are scanned once per benchmark block and never shuffled. Each block's leaks are
    materialized before the next is indexed, so memory use doesn't grow with the benchmark.
    """
    match_columns = contained_items(benchmark, **options)
    leaks_by_block = (
        documents.select("doc_id", F.inline(matches)) for matches in match_columns
    )
    leaks = union_all(
        materialize(block_leaks, "leaks") for block_leaks in leaks_by_block
    )
    return leaks.withColumn(
        "containment", F.col("shared_shingles") / F.col("item_shingles")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop rows that contain a benchmark item, keeping all columns. An empty benchmark drops none.

    Only a row's text determines whether it is dropped, not its id. The first benchmark block is
    applied as a filter. Each remaining block gets its own scan, so a task never holds more than one
    index, and materializes only the keys of contaminated rows for an anti join.
    """
    packed = pack_row_struct(documents)
    match_columns = contained_items(benchmark, "row.text", **options)
    join_key = F.struct(
        "row.doc_id", content_hash(text_or_empty("row.text")).alias("content")
    )
    clean = packed.where(F.size(next(match_columns)) == 0)
    keys_by_block = (
        packed.where(F.size(matches) > 0).select(join_key.alias("leak"))
        for matches in match_columns
    )
    if contaminated_keys := [
        materialize(block_keys, "leaking-rows") for block_keys in keys_by_block
    ]:
        clean = clean.join(
            union_all(contaminated_keys), join_key == F.col("leak"), "anti"
        )
    return unpack_row_struct(clean)


def _search_benchmark_block(
    block: DataFrame,
    text: Column | str,
    threshold: float,
    shingle_words: int,
    passage_shingles: int,
    miss_chance: float,
) -> Column:
    items = block.toArrow().sort_by("item_id")
    item_ids = items["item_id"].to_pylist()
    item_texts = items["text"].combine_chunks()
    if passage_shingles:
        shingle_sequences = shingles(find_words(item_texts).hashes, shingle_words)
        index = PassageIndex(
            shingle_sequences, passage_shingles, threshold, miss_chance
        )
    else:
        index = ContainmentIndex(
            shingle_sets(item_texts, shingle_words), threshold, miss_chance
        )
    count_fields = {"item_shingles": pa.int64(), "shared_shingles": pa.int64()}
    arrow_type = pa.list_(pa.struct({"item_id": items["item_id"].type, **count_fields}))

    @F.arrow_udf(from_arrow_type(arrow_type))
    def search_index(texts: pa.Array) -> pa.Array:
        results = (
            index.search(shingle_sets(texts[chunk], shingle_words))
            for chunk in slice_batch(texts)
        )
        entries = [
            [
                (item_ids[item], index.sizes[item], shared_count)
                for item, shared_count in sorted(matches)
            ]
            for chunk_result in results
            for matches in chunk_result
        ]
        return pa.array(entries, arrow_type)

    return search_index(text_or_empty(text))
