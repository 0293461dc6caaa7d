"""Handle hot cells, where an all-pairs comparison would dominate the cost of the join.

Hot cells have two causes. In both cases, most pairs can be pruned without changing the result.

- Pages generated from the same template share bands without being similar. A single shingle
  frequency count identifies those that can't reach the threshold with any other page.
- Near-duplicates are similar. When only class membership matters, comparing against a sample
  connects most of them, and only the rest must be compared with every member.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.cells import (
    MEMBER_COLUMNS,
    compare_cells,
    find_connected_components,
    partition_cells,
)
from starloom.llm.groups import join_groups
from starloom.llm.minhash import JaccardSearch
from starloom.llm.words import shingle_sets, slice_batch
from starloom.session import materialize


def find_isolated_documents(texts: DataFrame, search: JaccardSearch) -> DataFrame:
    """Return the `doc_id` of each text with too many unshared shingles to match another in `texts`.

    A text's similarity to any other is at most the fraction of its shingles that occur elsewhere.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_batch(batch["text"]):
                sets = shingle_sets(batch["text"][chunk], search.shingle_words)
                row_indices = sets.owners()
                columns = {
                    "size": sets.sizes()[row_indices],
                    "shingle": sets.values.view(np.int64),
                }
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][chunk].take(row_indices), **columns}
                )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    doc_shingles = texts.select("doc_id", "text").mapInArrow(
        explode_shingles, f"doc_id {id_type}, size long, shingle long"
    )
    shingle_counts = doc_shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.min("doc_id").alias("doc_id"),
        F.min("size").alias("size"),
    )
    unshared_counts = (
        shingle_counts.filter(F.col("holders") == 1).groupBy("doc_id", "size").count()
    )
    max_similarity = (F.col("size") - F.col("count")) / F.col("size")
    return unshared_counts.filter(max_similarity < search.threshold).select("doc_id")


def count_links(
    members: DataFrame, texts: DataFrame, search: JaccardSearch
) -> DataFrame:
    """Return a spanning forest with full link counts for the materialized `members`."""
    return compare_cells(partition_cells(members), texts, search)


def span_classes(
    members: DataFrame, texts: DataFrame, search: JaccardSearch
) -> DataFrame:
    """Return a spanning forest with the same classes as `count_links`, but a subset of its links.

    Each cell's first part is compared with all its members. Pairs within the cell's largest class
    are then skipped, since linking them would not change any class.
    """
    probe_forest = compare_cells(
        partition_cells(members).withColumn("leading_parts", F.lit(1)), texts, search
    )
    flagged = _flag_minority_members(members, find_connected_components(probe_forest))
    return probe_forest.union(
        compare_cells(partition_cells(flagged, F.col("is_stray")), texts, search)
    )


def _flag_minority_members(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Add `is_stray`, which is true for members outside the largest class in their cell."""
    joined = members.join(classes, "doc_id", "left")
    labelled = materialize(
        joined.withColumn("class_id", F.coalesce("class_id", "doc_id")), "probed"
    )
    largest_classes = (
        labelled.groupBy("cell", "class_id")
        .count()
        .groupBy("cell")
        .agg(
            F.max(F.struct("count", "class_id")).alias("largest"),
            F.sum("count").alias("size"),
        )
    )
    is_minority = (F.col("class_id") != F.col("largest.class_id")).alias("is_stray")
    flagged = join_groups(labelled, largest_classes, "cell", "doc_id").select(
        *MEMBER_COLUMNS, is_minority
    )
    return materialize(flagged, "strays")
