"""Sequence packing: combine document pieces into training sequences with little padding."""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.corpus import unpack_row_struct, pack_row_struct
from starloom.llm.groups import uniform, with_rank
from starloom.llm.packing_plan import PackingPattern, plan_packing
from starloom.llm.tokens import ID_TYPE
from starloom.session import materialize

_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "times",
    "first_sequence",
    "first_offset",
)


def pack_pieces(pieces: DataFrame, window: int, depth: int = 3) -> DataFrame:
    """Assign each piece (`doc_id`, `start`, `length`) a `sequence_id` and an `offset` within it.

    Non-negative least squares on the length histogram determines how often to use each combination
    of up to `depth` lengths that fills a `window`, and the remainder is packed greedily. Each piece
    is then joined to a slot by its rank among pieces of the same length. The plan is broadcast,
    and has only a few slots per length regardless of corpus size.

    Sequence ids and offsets are zero-based and contiguous. Every row is assigned, including
    duplicates and null ids, and empty input gives empty output. Raises ValueError if a length is
    null or outside 1 to `window`. Input columns are preserved unless a new column overwrites them.
    """
    materialized = materialize(pieces, "pieces")
    length = F.when(F.col("length").between(1, window), F.col("length")).otherwise(0)
    counts = materialized.groupBy(length.alias("length")).count().toArrow()
    histogram = np.zeros(window + 1, np.int64)
    histogram[counts["length"].to_numpy()] = counts["count"].to_numpy()
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {window}.")
    slots = materialized.sparkSession.createDataFrame(
        _build_slot_table(plan_packing(histogram, depth))
    )

    keyed = pack_row_struct(materialized).withColumns(
        {"length": F.col("row.length"), "draw": uniform("row.doc_id", "row.start")}
    )
    ranked = with_rank(keyed, ["length"], "draw", [F.xxhash64("row")])
    rank = F.col("rank")
    slot_rank = F.col("rank") - F.col("first_rank")
    join_cond = [
        F.col("length") == F.col("slot_length"),
        slot_rank >= 0,
        rank < F.col("end_rank"),
    ]
    return unpack_row_struct(
        ranked.join(F.broadcast(slots), join_cond),
        sequence_id=F.col("first_sequence") + F.expr("(rank - first_rank) div times"),
        offset=F.col("first_offset") + slot_rank % F.col("times") * F.col("length"),
    )


def assemble_sequences(packed: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Concatenate the token `ids` of packed pieces into one row per `sequence_id`.

    `ids` is padded to `window` unless the token count is a power of two. `pieces` lists each
    piece's `offset`, `length`, `doc_id` and `start`, for masking cross-document attention.
    """
    piece = F.struct("offset", "length", "doc_id", "start", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("pieces"),
        F.sum("length").alias("tokens"),
    )
    token_ids = F.aggregate(
        F.col("pieces.ids"), F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = F.when(F.bit_count("tokens") == 1, F.col("tokens")).otherwise(
        window
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "tokens",
        F.rpad(
            token_ids, (padded_length * ID_TYPE.itemsize).cast("int"), padding
        ).alias("ids"),
        F.transform("pieces", lambda x: x.dropFields("ids")).alias("pieces"),
    )


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Build one row per pattern run, mapping its range of piece ranks to sequences and offsets."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for runs, repeats in patterns:
        offset = 0
        for length, count in runs:
            first_rank, next_rank[length] = (
                next_rank[length],
                next_rank[length] + count * repeats,
            )
            slots.append(
                (length, first_rank, next_rank[length], count, sequence_id, offset)
            )
            offset += length * count
        sequence_id += repeats
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns)))
