"""Synthetic text, edge-case rows, and reference implementations for testing the operators."""

import random
import re
from itertools import product

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wé ña".split()
VOCABULARY = [
    "".join(parts) for size in (1, 2, 3) for parts in product(SYLLABLES, repeat=size)
]
COMMON_WORDS = VOCABULARY[:40]

# Column names that the operators also use for intermediate results.
CLASHING_COLUMNS = (
    "row size rank count key version position lines dropped content label score signals scan "
    "draw fraction stratum part bucket cell keys group_size _block _salt _hot n_lines item_id"
).split()


def make_words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return [rng.choice(rng.choice([COMMON_WORDS, VOCABULARY])) for _ in range(count)]


def make_prose(word_count: int, seed: object) -> str:
    """Generate text with ten words per sentence and three sentences per line."""
    words = make_words(word_count, seed)
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, word_count, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def replace_words(text: str, edit_count: int, seed: object) -> str:
    """Return `text` after `edit_count` random word replacements."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(edit_count):
        words[rng.randrange(len(words))] = rng.choice(VOCABULARY)
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long texts, and duplicate texts, rows and IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t\n"),
        (4, "?!"),
        (5, make_prose(40_000, "long")),
        (6, make_prose(60, "repeated")),
        (6, make_prose(60, "repeated")),
        (7, make_prose(60, "repeated")),
        (8, make_prose(60, "first text")),
        (8, make_prose(60, "second text")),
        (None, make_prose(60, "no id")),
        (None, None),
        (-(2**62), "你好，世界 😀 Ünïcödé\x00 İẞ"),
    ]


def make_documents(spark: SparkSession, rows, clashing: bool = False) -> DataFrame:
    """Create a documents DataFrame from (ID, text) pairs or an ID-to-text dict."""
    rows = list(rows.items() if isinstance(rows, dict) else rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "source": pa.array(
            [None if (n or 0) % 2 else "web" for n, _ in rows], pa.string()
        ),
        "n_chars": pa.array(
            [text and len(text) or None for _, text in rows], pa.int64()
        ),
    }
    extra_columns = {
        name: pa.array(["own"] * len(rows), pa.string()) for name in CLASHING_COLUMNS
    }
    return spark.createDataFrame(
        pa.table(columns | (extra_columns if clashing else {}))
    )


def plain_shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    starts = range(max(len(tokens) - width, 0) + 1) if tokens else ()
    return {tuple(tokens[i : i + width]) for i in starts}


def run_duckdb_query(query: str, **tables: pa.Table) -> list[dict]:
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(query).to_arrow_table().to_pylist()


def read_arrow_table(source: str, name: str) -> pa.Table:
    return pq.read_table(f"{source}/{name}.parquet")
