"""Self-join documents on the Jaccard similarity of their word shingles.

1. Exact duplicates are collapsed into one text with a copy count.
2. Texts that match in a band of their MinHash signatures share a bucket. Buckets with the same
   minimum id form a cell, so a text is shuffled once per cell instead of once per band.
3. Each cell is compared in bounded-size tiles. A pair belongs to the cell of its first matching
   band. It is pruned as soon as its MinHash values make a link unlikely, and verified otherwise.
4. Pairs are never materialized as rows. A tile emits each text's link count and one edge of a
   spanning forest, and the classes are the connected components of those edges.
5. In hot cells, pairs that can't affect the result are pruned without being compared.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.cells import (
    MEMBER_COLUMNS,
    TEXT_KEY,
    compare_cells,
    find_connected_components,
    partition_cells,
)
from starloom.llm.corpus import (
    content_hash,
    text_or_empty,
    unpack_row_struct,
    pack_row_struct,
)
from starloom.llm.crowds import count_links, find_isolated_documents, span_classes
from starloom.llm.groups import join_groups
from starloom.llm.minhash import JaccardSearch
from starloom.llm.words import sizes_to_bounds, shingle_sets, slice_batch
from starloom.session import materialize

# In a cell with more parts than this, pruning pairs is cheaper than comparing them.
HOT_CELL_PARTS = 4

_HotCellLinker = Callable[[DataFrame, DataFrame, JaccardSearch], DataFrame]


def jaccard_classes(
    documents: DataFrame, search: JaccardSearch = JaccardSearch()
) -> DataFrame:
    """Return one row per `doc_id`, with its `class_id` and its link count, `n_links`.

    Two documents are linked if their texts are identical, or if the Jaccard similarity of their
    full-text shingle sets reaches the threshold. A class is a connected component of these links,
    identified by its smallest `doc_id`.

    Null text is treated as empty, and a text without words links only to its exact duplicates. A
    text shorter than a shingle has one shingle. Rows with a null id are dropped. Rows with the same
    id are treated as one document, using one of their texts. Other columns are ignored.
    """
    return _cluster_documents(documents, search, count_links).select(
        "doc_id", "class_id", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame, search: JaccardSearch = JaccardSearch()
) -> DataFrame:
    """Deduplicate to one row per `jaccard_classes` class, keeping the smallest id and all columns.

    Link counts aren't needed, so near-duplicates in a hot cell are compared with a sample of the
    cell instead of pairwise. Rows with a null id belong to no class and are dropped.
    """
    classes = _cluster_documents(documents, search, span_classes)
    representatives = classes.filter(F.col("doc_id") == F.col("class_id")).select(
        "doc_id", "content"
    )
    packed = pack_row_struct(documents).select(
        "row", "row.doc_id", content_hash(text_or_empty("row.text")).alias("content")
    )
    canonical_row = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias(
        "row"
    )
    deduplicated = packed.groupBy("doc_id", "content").agg(canonical_row)
    return unpack_row_struct(
        deduplicated.join(representatives, ["doc_id", "content"], "semi")
    )


def _cluster_documents(
    documents: DataFrame, search: JaccardSearch, link_hot_cells: _HotCellLinker
) -> DataFrame:
    texts = documents.filter(F.isnotnull("doc_id")).select(
        "doc_id", text_or_empty().alias("text")
    )
    texts = texts.withColumn("content", content_hash(F.col("text")))
    sketched = texts.withColumns(
        {"bytes": F.octet_length("text"), "keys": _band_keys(search)}
    )
    sketches = materialize(sketched.drop("text"), "sketches")

    canonical_text = F.min(F.struct("content", "bytes")).alias("text")
    members = sketches.groupBy("doc_id").agg(canonical_text).select("doc_id", "text.*")
    copy_counts = members.groupBy("content").agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        F.max("bytes").alias("bytes"),
    )
    distinct_texts = materialize(copy_counts, "texts")

    forest = _build_spanning_forest(
        _cell_members(sketches, distinct_texts), texts, search, link_hot_cells
    )
    link_counts = forest.groupBy("doc_id").agg(F.sum("links").alias("links"))
    components = link_counts.join(find_connected_components(forest), "doc_id")
    text_classes = distinct_texts.join(components, "doc_id", "left").select(
        "content",
        F.col("copies").alias("size"),
        F.coalesce("class_id", "doc_id").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
    linked_texts = materialize(
        text_classes.filter(F.col("n_links") > 0), "linked-texts"
    )
    return join_groups(
        members, linked_texts, "content", "doc_id", how="left"
    ).withColumns(
        {
            "class_id": F.coalesce("class_id", "doc_id"),
            "n_links": F.coalesce("n_links", F.lit(0)),
        }
    )


def _band_keys(search: JaccardSearch) -> Column:
    """Return the LSH band keys of each `text`'s signature. A text without words has none."""

    def process_chunk(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, search.shingle_words)
        keys = search.band_keys(search.signatures(sets))
        has_words = sets.sizes() > 0
        bounds = sizes_to_bounds(has_words * keys.shape[1])
        return pa.ListArray.from_arrays(bounds, keys[has_words].ravel())

    @F.arrow_udf("array<long>")
    def compute_band_keys(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [process_chunk(texts[chunk]) for chunk in slice_batch(texts)]
        )

    return compute_band_keys("text")


def _cell_members(sketches: DataFrame, distinct_texts: DataFrame) -> DataFrame:
    """Return each `cell`'s distinct texts, with a bitmask of the `bands` that map them to it."""
    version = F.hash("content").alias("version")
    versioned = sketches.select("doc_id", version, "keys")
    band_entries = versioned.select(
        "doc_id", "version", F.posexplode("keys").alias("band", "bucket")
    )
    buckets = band_entries.groupBy("bucket").agg(
        F.min("doc_id").alias("cell"), F.count("*").alias("size")
    )
    shared_buckets = materialize(buckets.filter(F.col("size") > 1), "shared-buckets")
    grouped = join_groups(band_entries, shared_buckets, "bucket", "doc_id").groupBy(
        "cell", "doc_id", "version"
    )
    cells = grouped.agg(F.bit_or(F.expr("shiftleft(1L, band)")).alias("bands"))
    return materialize(
        cells.join(distinct_texts.select("*", version), ["doc_id", "version"]), "cells"
    )


def _build_spanning_forest(
    members: DataFrame,
    texts: DataFrame,
    search: JaccardSearch,
    link_hot_cells: _HotCellLinker,
) -> DataFrame:
    """Compare regular cells in full. Pass hot cells, minus isolated texts, to `link_hot_cells`."""
    partitioned = partition_cells(members)
    is_hot = F.col("parts") > HOT_CELL_PARTS
    forest = compare_cells(
        partitioned.filter(~is_hot), texts.dropDuplicates(TEXT_KEY), search
    )
    hot_members = materialize(
        partitioned.filter(is_hot).select(MEMBER_COLUMNS), "crowds"
    )
    if hot_members.isEmpty():
        return forest
    hot_texts = materialize(
        texts.join(hot_members, TEXT_KEY, "semi").dropDuplicates(TEXT_KEY),
        "crowd-texts",
    )
    candidates = materialize(
        hot_members.join(find_isolated_documents(hot_texts, search), "doc_id", "anti"),
        "linkable",
    )
    return forest.union(link_hot_cells(candidates, hot_texts, search))
