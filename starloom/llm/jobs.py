"""Operator jobs over a directory with `documents`, `pages`, `labels` and `benchmark` tables.

Each job runs its operator on the full table with production settings and returns a manifest in
which texts, token ids and spans are reduced to digests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.archive import Archive
from starloom.llm.corpus import is_held_out, read_table, text_or_empty, training_labels
from starloom.llm.credentials import RULES, find_credentials
from starloom.llm.decontamination import find_leaks
from starloom.llm.jaccard_join import jaccard_classes
from starloom.llm.line_dedup import drop_repeated_lines
from starloom.llm.packing import pack_pieces
from starloom.llm.quality import (
    MIN_QUALITY_SCORE,
    fit_quality_model,
    compute_corpus_signals,
    quality_score,
)
from starloom.llm.sharding import interleave_into_shards
from starloom.llm.simhash import count_near_documents, simhash
from starloom.llm.tokens import tokenize_into_pieces
from starloom.llm.toxicity import fit_toxicity_model, score_toxicity
from starloom.llm.warc import (
    header_field,
    page_records,
    read_warc_files,
    write_warc_files,
)
from starloom.operators.joins import union_all
from starloom.session import materialize, new_shared_path
from starloom.sources.filesystem import Folder

SHARDS = 8
TOXICITY_THRESHOLD = 0.5
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 2
TOKENIZER_NAME = "word_bpe_49k.json"


def archived_pages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the pages as WARC files, load them into an archive, and return its capture manifest.

    Output goes to the `warc` and `archive` subdirectories of the new directory `target`, which
    defaults to a temporary directory that is removed when the application exits.
    """
    output_dir = target or new_shared_path(spark, "crawl")
    write_warc_files(
        page_records(read_table(spark, source, "pages")), f"{output_dir}/warc"
    )
    if not target:
        Folder(spark, output_dir).remove_at_exit()
    archive = Archive(spark, f"{output_dir}/archive")
    archive.store(read_warc_files(spark, f"{output_dir}/warc"))
    return archive.captures().select(
        header_field("WARC-Page-ID").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        header_field("WARC-Type").alias("record_type"),
        header_field("WARC-Refers-To-Page-ID").cast("long").alias("refers_to"),
    )


def training_shards(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document a shard and slot, giving shards equal row counts and source mixes.

    `grown_shard` is null, since adding a shard would redistribute all rows.
    """
    utf8 = text_or_empty().cast("binary")
    manifest = read_table(spark, source, "documents").select(
        "doc_id",
        "source",
        (F.octet_length(utf8).cast("long") + 1).alias("size"),
        F.crc32(utf8).alias("text_crc32"),
    )
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    sharded = interleave_into_shards(manifest, SHARDS)
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard, "source"
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document with a quality model trained without the held-out labels."""
    signals = compute_corpus_signals(read_table(spark, source, "documents"))
    model = fit_quality_model(signals, trusted_documents(spark, source))
    return _build_predictions(signals, quality_score(model), MIN_QUALITY_SCORE)


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's count of dropped boilerplate lines and a digest of the remaining text."""
    deduplicated = drop_repeated_lines(
        read_table(spark, source, "documents").select("doc_id", "text")
    )
    digest = F.sha2(text_or_empty(), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document with a toxicity model trained without the held-out labels."""
    documents = read_table(spark, source, "documents").select("doc_id", "text")
    labels = training_labels(read_table(spark, source, "labels"), "toxic")
    scored = score_toxicity(documents, fit_toxicity_model(documents, labels))
    passage_count = F.size("toxic_passages").cast("long").alias("n_passages")
    return _build_predictions(
        scored, F.col("toxicity"), TOXICITY_THRESHOLD, passage_count
    )


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per document and benchmark item that it contains."""
    documents = read_table(spark, source, "documents")
    return find_leaks(documents, read_table(spark, source, "benchmark"))


def packed_pieces(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    pieces = document_pieces(read_table(spark, source, "documents"), tokenizer_dir)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens"),
        SEQUENCE_TOKENS,
    )


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the count of others within Hamming distance 8."""
    documents = read_table(spark, source, "documents")
    fingerprinted = documents.select("doc_id", simhash("text").alias("fingerprint"))
    return count_near_documents(materialize(fingerprinted, "fingerprinted"))


def near_duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's class of exact and near-duplicates, and its link count."""
    return jaccard_classes(read_table(spark, source, "documents"))


def leaked_secrets(spark: SparkSession, source: str) -> DataFrame:
    """Return counts and a digest of each document's strong spans, plus all its spans as a string.

    A strong span covers its rule's full match, so an assignment's span includes the name.
    """
    documents = read_table(spark, source, "documents")
    rule_order = F.array_position(F.lit([rule.kind for rule in RULES]), F.col("kind"))
    span = F.struct(
        "start", rule_order, F.concat_ws(":", "kind", "start", "end").alias("label")
    )
    strong_kinds = [rule.kind for rule in RULES if rule.is_strong]

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_list(spans))["label"], ",")

    start = F.when(F.col("is_strong"), F.col("match_start")).otherwise(F.col("start"))
    parts = find_credentials(documents).withColumn("start", start)
    findings = union_all([documents.select("doc_id"), parts])
    return findings.groupBy("doc_id").agg(
        *(
            F.count_if(F.col("kind") == kind).alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        F.sha2(serialize_spans(F.when(F.col("is_strong"), span)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.when(F.isnotnull("kind"), span)).alias("spans"),
    )


def trusted_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return the ids of documents labelled as high quality, excluding held-out documents."""
    labels = training_labels(read_table(spark, source, "labels"), "quality")
    return labels.filter(F.col("label") == 1).select("doc_id")


def document_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into pieces with the tokenizer in `tokenizer_dir` (default `$TOKENIZER_DIR`)."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    return tokenize_into_pieces(
        documents, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )


def _build_predictions(
    df: DataFrame, score: Column, threshold: float, *extra_cols: Column
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    scored = df.withColumn("score", score)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, *extra_cols
    )
