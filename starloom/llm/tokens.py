"""Tokenize documents and split the token ids into pieces that fit a training sequence.

Ids are serialized as binary values of little-endian unsigned 32-bit integers.
"""

from collections.abc import Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from starloom.llm.corpus import text_or_empty
from starloom.llm.words import sizes_to_bounds, concat_ranges, slice_batch

ID_TYPE = np.dtype("<u4")
SLICE_BYTES = 6 << 20
# Maximum number of words in each worker's token id cache, at about 40 bytes per entry.
REMEMBERED_WORDS = 2_000_000

_PROBE_TEXT = " It's 42  Éé words,\n\tand\r\n(more)... 'll ΟΔΟΣ x "


class Encoder:
    """Encodes text to exactly the same ids as a `tokenizers` model, without special tokens.

    If the model drops whitespace and never merges across it, a text's ids are the concatenation of
    its words' ids. Each distinct word is then encoded only once, which is several times faster.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        probe = pa.array([_PROBE_TEXT])
        self._splits_at_spaces = self._word_by_word(probe).equals(self._whole(probe))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text."""
        return (
            self._word_by_word(texts) if self._splits_at_spaces else self._whole(texts)
        )

    def _whole(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(text.as_py(), add_special_tokens=False)
            for text in texts
        )
        return pa.array(
            (np.array(enc.ids, ID_TYPE).tobytes() for enc in encodings), pa.binary()
        )

    def _word_by_word(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts.cast("string"))
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")

    def _recall(self, unique_words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words in the cache, encoding any misses."""
        matches = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(matches >= 0)
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[matches[hits]] = hits
        misses = unique_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        encoded = map(
            self._encode_words, batched(misses.to_numpy(zero_copy_only=False), 512)
        )
        ids = pa.concat_arrays(chain([self._ids], encoded))
        self._words = pa.concat_arrays([self._words, misses])[:REMEMBERED_WORDS]
        self._ids = ids[:REMEMBERED_WORDS]
        return ids.take(cache_indices)

    def _encode_words(self, words: tuple[str, ...]) -> pa.Array:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        sizes = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))
        return _split_ids_to_binary(np.array(encoding.ids, ID_TYPE), sizes)


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_file: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize each `text` in full, append `eos_id`, and split after every `max_length` ids.

    Returns one row per piece with `doc_id`, `start` (token offset in the document), `length`,
    `doc_tokens` and `ids`. A null or empty text yields only `eos_id`. Rows are encoded
    independently, so null ids are preserved and duplicate rows yield duplicate pieces. Other
    columns are ignored.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )
    eos_bytes = np.array(eos_id, ID_TYPE).tobytes()

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so the encoder's word cache is reused too.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"]
            )
        for batch in batches:
            for row_slice in slice_batch(batch["text"], SLICE_BYTES):
                ids = broadcast_state.value["encoder"].encode(batch["text"][row_slice])
                ids_with_eos = pc.binary_join_element_wise(ids, eos_bytes, b"")
                yield _build_piece_batch(
                    batch["doc_id"][row_slice], ids_with_eos, max_length
                )

    texts = documents.select("doc_id", text_or_empty().alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        encode_partition,
        f"doc_id {id_type}, start long, length long, doc_tokens long, ids binary",
    )


def _build_piece_batch(
    doc_ids: pa.Array, ids: pa.Array, max_length: int
) -> pa.RecordBatch:
    sizes = pc.binary_length(ids).to_numpy().astype(np.int64) // ID_TYPE.itemsize
    piece_counts = -(-sizes // max_length)
    doc_indices = np.repeat(np.arange(len(sizes)), piece_counts)
    starts = max_length * concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(sizes[doc_indices] - starts, max_length)
    columns = {"start": starts, "length": lengths, "doc_tokens": sizes[doc_indices]}
    pieces = _split_ids_to_binary(
        np.frombuffer(ids.buffers()[2], ID_TYPE, count=sizes.sum()), lengths
    )
    return pa.record_batch(
        {"doc_id": doc_ids.take(doc_indices), **columns, "ids": pieces}
    )


def _split_ids_to_binary(ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split `ids` into consecutive chunks of the given sizes, as a zero-copy binary array."""
    offsets = (sizes_to_bounds(sizes) * ID_TYPE.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)
