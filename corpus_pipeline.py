"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the source directory containing
the `labels` and `benchmark` tables. All stages except the last preserve the input schema.

Every stage treats null text as empty, never truncates long text, and returns no rows for empty
input. Duplicate rows and rows with a null id are dropped by the end of near-duplicate removal.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.corpus import read_table, unpack_row_struct, pack_row_struct
from starloom.llm.decontamination import PASSAGE_WORDS, drop_contaminated
from starloom.llm.jaccard_join import drop_near_duplicates
from starloom.llm.jobs import SEQUENCE_TOKENS, document_pieces, trusted_documents
from starloom.llm.line_dedup import drop_repeated_lines
from starloom.llm.packing import pack_pieces
from starloom.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    compute_corpus_signals,
)
from starloom.session import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier. Keep all rows if no documents are trusted."""
    model = fit_quality_model(
        compute_corpus_signals(docs), trusted_documents(spark, sf_dir)
    )
    return drop_low_quality(docs, model)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines seen in an earlier document and recompute `n_chars`. No rows are dropped."""
    row_without_text = F.col("row").withField("text", F.lit("")).alias("row")
    cleaned = drop_repeated_lines(
        pack_row_struct(docs).select("row.doc_id", "row.text", row_without_text)
    )
    length_update = (
        {"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return unpack_row_struct(cleaned, text=F.col("text"), **length_update)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of exact and near duplicates. Empty texts form a single cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item or a passage from one.

    Passages are matched because line dedup may have left only the first and last lines of an item.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark, passage_words=PASSAGE_WORDS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids` and position in a packed sequence."""
    return pack_pieces(document_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    from starloom.cli import main

    main({"run": run})
