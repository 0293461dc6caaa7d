"""Removal of boilerplate: lines that recur across documents. Built-in functions only."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.corpus import (
    content_hash,
    text_or_empty,
    unpack_row_struct,
    pack_row_struct,
)
from starloom.llm.groups import join_groups
from starloom.session import materialize


def drop_repeated_lines(
    documents: DataFrame,
    min_documents: int = 2,
    min_length: int = 10,
    keep_first: bool = True,
) -> DataFrame:
    """Take the lines that recur across documents out of each `text`.

    A line's key is the line without ASCII white space at its ends, and with A to Z in lower case.
    A key of `min_length` or more characters that `min_documents` or more documents hold loses all
    its lines, except, with `keep_first`, in the smallest `doc_id` that holds it. The other lines
    stay as they are, in their order. Only hashes and positions of lines are shuffled, and each
    text once.

    Returns every row, with `n_lines` (before) and `n_dropped`, which replace any columns of those
    names. A null or empty text is one empty line and stays as it is; a text that loses every line
    becomes empty. Rows with the same `doc_id` count as one document, and a row without an id is
    neither counted nor changed.
    """
    lines = materialize(_hash_lines(documents, min_length), "lines")
    counted = lines.groupBy("key").agg(
        F.count_distinct("doc_id").alias("documents"),
        F.count("*").alias("size"),
        F.min("doc_id").alias("first_id"),
    )
    repeated = materialize(
        counted.filter(F.col("documents") >= min_documents), "repeated-lines"
    )
    unwanted = join_groups(lines, repeated, "key", "doc_id")
    if keep_first:
        unwanted = unwanted.filter(F.col("doc_id") != F.col("first_id"))
    drops = unwanted.groupBy("doc_id", "version").agg(
        F.collect_set("position").alias("dropped")
    )
    return _reassemble_documents(documents, drops)


def _hash_lines(documents: DataFrame, min_length: int) -> DataFrame:
    """The `position` and `key` of each line that is long enough.

    The `version` tells apart rows that have the same id but different texts.
    """
    texts = documents.filter(F.isnotnull("doc_id")).select(
        "doc_id", F.xxhash64("text").alias("version"), text_or_empty().alias("text")
    )
    lines = texts.select(
        "doc_id",
        "version",
        F.posexplode(F.split("text", "\n")).alias("position", "line"),
    )
    trimmed = F.btrim("line", F.lit(string.whitespace))
    keyed = lines.filter(F.length(trimmed) >= min_length).withColumn(
        "line", _ascii_lower(trimmed)
    )
    return keyed.select(
        "doc_id", "version", "position", content_hash(F.col("line")).alias("key")
    )


def _ascii_lower(line: Column) -> Column:
    """`lower` is much the faster, but would change the letters beyond ASCII too."""
    translated = F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(line) == F.octet_length(line), F.lower(line)).otherwise(
        translated
    )


def _reassemble_documents(documents: DataFrame, drops: DataFrame) -> DataFrame:
    text, lines = F.col("row.text"), F.col("lines")
    same = (F.col("row.doc_id") == F.col("doc_id")) & (
        F.xxhash64(text) == F.col("version")
    )
    joined = pack_row_struct(documents).join(drops, same, "left")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "dropped")
    rebuilt = F.array_join(F.transform(kept, lambda position: lines[position]), "\n")
    return unpack_row_struct(
        joined.withColumn("lines", F.split(text_or_empty(text), "\n")),
        text=F.when(F.isnull("dropped"), text).otherwise(rebuilt),
        n_lines=F.size(lines).cast("long"),
        n_dropped=F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long"),
    )
