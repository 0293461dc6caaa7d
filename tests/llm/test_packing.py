"""Tests that sequence packing places every token exactly once with little padding."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starloom.llm import jobs, tokens
from starloom.llm.packing import assemble_sequences, pack_pieces
from starloom.llm.packing_plan import (
    integer_partitions,
    least_squares_patterns,
    plan_packing,
    solve_repeats,
)
from starloom.llm.tokens import ID_TYPE, Encoder, tokenize_into_pieces
from tests.llm.prose import make_documents, make_edge_case_rows, read_arrow_table
from tests.support import collect_rows

FRAGMENTS = [
    "a",
    "It's",
    "'ll",
    "É",
    "é",
    "́",
    "Σ",
    "12",
    "…",
    "!",
    "😀",
    "<|endoftext|>",
]
SPACES = [" ", "\n", "\t", "\r", "\x0b", "\x0c", "\x1c", "\x85", " ", "\x00"]


def tokenizer_file(name: str = jobs.TOKENIZER_NAME) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def sequence_sizes(pieces: list[dict], max_length: int) -> list[int]:
    """Return the token count of each sequence, asserting that there are no gaps or overflows."""
    sizes = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sizes[piece["sequence_id"]]
        sizes[piece["sequence_id"]] += piece["length"]
    assert (
        sorted(sizes) == list(range(len(sizes))) and max(sizes.values()) <= max_length
    )
    return list(sizes.values())


@pytest.mark.parametrize("name", [jobs.TOKENIZER_NAME, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 60)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = Encoder(Path(tokenizer_file(name)).read_text(encoding="utf-8"))

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(st.lists(st.sampled_from(FRAGMENTS + SPACES)).map("".join), min_size=1)
    )
    def assert_token_ids_match(texts):
        encoded = encoder.encode(pa.array(texts)).to_pylist()
        actual = [np.frombuffer(ids, ID_TYPE).tolist() for ids in encoded]
        assert actual == [reference_token_ids(tokenizer, text) for text in texts]

    assert_token_ids_match()


def test_repeats_satisfy_least_squares_optimality_conditions():
    histogram = np.append(0, np.random.default_rng(0).integers(0, 1_000, 40))
    combinations = np.array(list(integer_partitions(40, 3, 40)))
    repeats = solve_repeats(combinations, histogram)
    matrix = np.array([np.bincount(sizes, minlength=41) for sizes in combinations])
    negative_gradient = matrix @ (np.arange(41) * (histogram - repeats @ matrix))
    assert (
        len(combinations) == 154
        and repeats.min() >= 0
        and negative_gradient.max() < 0.01
    )
    assert np.abs(negative_gradient[repeats > 0]).max() < 0.01


@settings(deadline=None, database=None)
@given(st.sampled_from([1, 7, 64, 1_025]), st.data())
def test_plan_covers_length_histogram_exactly(max_length, data):
    counts = data.draw(
        st.dictionaries(st.integers(1, max_length), st.integers(1, 10**12))
    )
    histogram = np.array([counts.get(length, 0) for length in range(max_length + 1)])
    planned_counts = Counter()
    for pattern in plan_packing(histogram):
        assert 0 < pattern.filled() <= max_length
        for length, count in pattern.runs:
            planned_counts[length] += count * pattern.repeats
    assert planned_counts == counts


def test_least_squares_packs_most_of_a_trillion_pieces_with_little_padding():
    lengths = np.arange(1, 4_097)
    density = np.exp(-((np.log(lengths) - 7) ** 2) / 2) / lengths
    histogram = np.append(0, 10**12 * density / density.sum()).astype(np.int64)
    total_tokens = histogram[1:] @ lengths
    plan = plan_packing(histogram)
    solved_patterns = least_squares_patterns(histogram.copy(), 3)
    assert (
        sum(pattern.filled() * pattern.repeats for pattern in solved_patterns)
        / total_tokens
        > 0.8
    )
    assert total_tokens / sum(4_096 * pattern.repeats for pattern in plan) > 0.995
    assert len(plan) < 3 * 4_096


def test_edge_case_documents_round_trip_through_packing(spark):
    pieces_df = tokenize_into_pieces(
        make_documents(spark, make_edge_case_rows(), clashing=True),
        tokenizer_file(),
        1_000,
        2,
    )
    packed_df = pack_pieces(
        pieces_df.withColumns({"rank": F.lit("own"), "offset": F.lit("old")}), 1_000
    )
    sequence_sizes(collect_rows(packed_df), 1_000)
    assert packed_df.select("rank").distinct().collect() == [("own",)]

    actual = Counter()
    for sequence in collect_rows(assemble_sequences(packed_df, 1_000, pad_id=7)):
        ids, token_count = (
            np.frombuffer(sequence["ids"], ID_TYPE).tolist(),
            sequence["tokens"],
        )
        assert ids[token_count:] == [7] * (
            0 if token_count.bit_count() == 1 else 1_000 - token_count
        )
        for offset, length, doc_id, start in (
            piece.values() for piece in sequence["pieces"]
        ):
            actual[doc_id, start, tuple(ids[offset : offset + length])] += 1
    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenized_docs = [
        (doc_id, reference_token_ids(tokenizer, text) + [2])
        for doc_id, text in make_edge_case_rows()
    ]
    assert actual == Counter(
        (doc_id, start, tuple(ids[start : start + 1_000]))
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 1_000)
    )


def test_packs_skewed_length_distribution(spark, spread_out):
    length_expr = "if(id < 1500, 9, id % 64 + 1) AS length"
    pieces_df = spark.range(3_000).selectExpr("id AS doc_id", "0 AS start", length_expr)
    sizes = sequence_sizes(collect_rows(pack_pieces(pieces_df, 64)), 64)
    assert (
        sum(sizes) == pieces_df.agg(F.sum("length")).first()[0]
        and np.mean(sizes) > 0.98 * 64
    )


def test_handles_empty_corpus_and_rejects_invalid_lengths(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(make_documents(spark, []), tokenizer_file(), 64, 2), 64
        ).count()
        == 0
    )
    invalid_df = spark.createDataFrame(
        [(1, 0, 65), (2, 0, None)], "doc_id long, start long, length long"
    )
    with pytest.raises(ValueError, match="2 pieces have no length"):
        pack_pieces(invalid_df, 64)


def test_job_packs_all_sample_tokens_with_little_padding(spark, sample):
    pieces = collect_rows(jobs.packed_pieces(spark, sample))
    assert np.mean(sequence_sizes(pieces, 4_096)) > 0.99 * 4_096
    pieces_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        pieces_by_doc[piece["doc_id"]].append(piece)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for document in read_arrow_table(sample, "documents").to_pylist():
        ids = np.array(reference_token_ids(tokenizer, document["text"]) + [2], ID_TYPE)
        offset = 0
        for piece in pieces_by_doc[document["doc_id"]]:
            checksum = zlib.crc32(ids[offset : offset + piece["length"]])
            assert (piece["start"], piece["ids_crc32"]) == (offset, checksum)
            assert piece["doc_tokens"] == len(ids)
            offset += piece["length"]
        assert offset == len(ids)
