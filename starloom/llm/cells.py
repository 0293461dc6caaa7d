"""Compare the candidate texts of a Jaccard similarity join per cell, in tiles of bounded size.

Each member of a `cell` is a distinct text with a `doc_id`, a `content` key, a size in `bytes`, a
count of `copies`, and a bitmask of the LSH `bands` that assigned it to the cell.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.groups import partition_buckets, join_groups, assign_to_tiles
from starloom.llm.minhash import JaccardSearch, exact_jaccard, prune_candidate_pairs
from starloom.llm.words import shingle_sets
from starloom.operators.components import connected_components
from starloom.session import materialize

MEMBER_COLUMNS = ["cell", "doc_id", "content", "bytes", "copies", "bands"]
TEXT_KEY = ["doc_id", "content"]

# Approximate row and byte limits for each partition of a cell. A tile pairs two partitions.
PART_ROWS = 500
PART_BYTES = 2 << 20
PAIR_BATCH_SIZE = 32_768


def partition_cells(members: DataFrame, is_probe: Column | bool = True) -> DataFrame:
    """Split each cell into partitions. Two members are compared if `is_probe` is true for either."""
    weight = F.greatest(F.lit(1 / PART_ROWS), F.col("bytes") / PART_BYTES)
    return partition_buckets(members, "cell", "doc_id", weight, is_probe)


def compare_cells(
    partitioned: DataFrame, texts: DataFrame, search: JaccardSearch
) -> DataFrame:
    """Materialize a spanning forest of the similarity graph over the `partitioned` members.

    `texts` must contain each text once. The result has one row per tile and matched text, with the
    number of documents it matches in that tile (`links`) and the `root` of its tree.
    """
    schedule = search.pruning_schedule()

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        pairs = _linked_pairs(tile, search, schedule)
        link_counts = np.zeros(len(tile), np.int64)
        np.add.at(link_counts, pairs, tile["copies"].to_numpy()[pairs[:, ::-1]])
        roots = tile["doc_id"].take(_find_component_roots(len(tile), pairs))
        return pa.table(
            {"doc_id": tile["doc_id"], "root": roots, "links": link_counts}
        ).filter(link_counts > 0)

    id_type = texts.schema["doc_id"].dataType.simpleString()
    tile_assignments = assign_to_tiles(partitioned.join(texts, TEXT_KEY))
    tiles = tile_assignments.select(
        "cell", "tile", "doc_id", "text", "copies", "bands", "part", "partner"
    )
    forest = tiles.groupBy("cell", "tile").applyInArrow(
        compare_tile, f"doc_id {id_type}, root {id_type}, links long"
    )
    return materialize(forest, "forest")


def find_connected_components(forest: DataFrame) -> DataFrame:
    """Label each `doc_id` with the smallest ID in its connected component, as `class_id`."""
    edges = forest.select(F.col("doc_id").alias("a"), F.col("root").alias("b"))
    nodes = materialize(connected_components(edges), "components")
    components = nodes.groupBy("component").agg(
        F.min("node").alias("class_id"), F.count("*").alias("size")
    )
    labelled = join_groups(nodes, components, "component", "node")
    return labelled.select(F.col("node").alias("doc_id"), "class_id")


def _linked_pairs(
    tile: pa.Table, search: JaccardSearch, schedule: list[int]
) -> np.ndarray:
    """Return the row pairs assigned to this tile whose Jaccard similarity meets the threshold."""
    shingles = shingle_sets(tile["text"].combine_chunks(), search.shingle_words)
    signatures = search.signatures(shingles)
    band_keys = search.band_keys(signatures)
    bands, part, partner = (
        tile[name].to_numpy() for name in ("bands", "part", "partner")
    )
    is_candidate = (bands[:, None] & bands != 0) & (partner[:, None] == part)
    candidates = np.argwhere(np.triu(is_candidate, 1))

    filtered_batches = []
    for pairs in np.split(
        candidates, range(PAIR_BATCH_SIZE, len(candidates), PAIR_BATCH_SIZE)
    ):
        first_band = (band_keys[pairs[:, 0]] == band_keys[pairs[:, 1]]).argmax(axis=1)
        belongs_to_cell = bands[pairs[:, 0]] >> first_band & 1 == 1
        filtered_batches.append(
            prune_candidate_pairs(signatures, pairs[belongs_to_cell], schedule)
        )
    pairs = np.concatenate(filtered_batches)
    return pairs[exact_jaccard(shingles, pairs) >= search.threshold]


def _find_component_roots(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Find the smallest node in each node's component, using tree hooking and pointer jumping."""
    roots = np.arange(num_nodes)
    while len(edges):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    return roots
