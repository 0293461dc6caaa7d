"""Test that the vectorized tokenizer and shingling match a pure-Python reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.words import find_words, shingle_sets, slice_batch
from tests.llm.prose import plain_shingles

TEXT_FRAGMENTS = [
    "a",
    "B",
    "é",
    "Ж",
    "7",
    " ",
    "\n",
    "—",
    ".",
    "_",
    "😀",
    "abcdefgh",
    "abcdefghi",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_set_intersections_match_reference(texts, width):
    shingles = shingle_sets(pa.array(["cut off", *texts], pa.string())[1:], width)
    for i, left_text in enumerate(texts):
        for j, right_text in enumerate(texts):
            expected = plain_shingles(left_text, width) & plain_shingles(
                right_text, width
            )
            assert len(np.intersect1d(shingles.run(i), shingles.run(j))) == len(
                expected
            )
        assert shingles.sizes()[i] == len(plain_shingles(left_text, width))


def test_unspaced_scripts_are_tokenized_per_character():
    words = find_words(pa.array(["你好abc世界，の"]))
    tokens = [
        words.utf8.values[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert tokens == ["你", "好", "abc", "世", "界", "の"]


def test_batch_slices_cover_every_text_once():
    texts = pa.array(["", "x" * 50, "", "y", "z" * 9, "w"])
    assert [
        text for batch_slice in slice_batch(texts, 10) for text in texts[batch_slice]
    ] == list(texts)
    assert list(slice_batch(pa.array([], pa.string()))) == []
