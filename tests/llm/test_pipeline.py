"""Tests that each corpus pipeline stage removes exactly the content it targets."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starloom.session import materialize
from tests.llm.prose import make_documents, make_edge_case_rows, make_prose, make_words
from tests.support import index_by

FOOTER = "Share this page with friends."
BENCHMARK_ITEM = " ".join(make_words(25, "test item"))
CLEAN_DOCS = {n: f"{make_prose(90 + n, n)}\n{FOOTER}" for n in range(100, 300)}
# Deliberately corrupted test documents.
JUNK_DOCS = {n: "!!! ".join(make_words(100, n)).upper() for n in range(300, 350)}
INJECTED_DOCS = {
    400: CLEAN_DOCS[100].replace("\n", " "),
    401: f"{make_prose(200, 401)} {BENCHMARK_ITEM}",
}


@pytest.fixture
def source(tmp_path):
    labels = pa.table({"doc_id": list(CLEAN_DOCS)[::2], "quality": [1] * 100})
    pq.write_table(labels, tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_removes_expected_content(spark, source):
    corpus_df = make_documents(spark, CLEAN_DOCS | JUNK_DOCS | INJECTED_DOCS)
    schema, outputs = corpus_df.schema, {}
    for name, stage in corpus_pipeline.STAGES:
        assert corpus_df.schema == schema
        corpus_df = materialize(stage(spark, corpus_df, source), name)
        outputs[name] = index_by("doc_id", corpus_df)

    assert (
        outputs["quality"].keys()
        == outputs["line_dedup"].keys()
        == {*CLEAN_DOCS, *INJECTED_DOCS}
    )
    assert [
        n for n, row in outputs["line_dedup"].items() if f"\n{FOOTER}" in row["text"]
    ] == [100]
    assert all(
        row["n_chars"] == len(row["text"]) for row in outputs["line_dedup"].values()
    )
    assert outputs["near_duplicates"].keys() == {*CLEAN_DOCS, 401}
    assert (
        outputs["decontamination"].keys()
        == outputs["packing"].keys()
        == CLEAN_DOCS.keys()
    )


def test_detects_partial_benchmark_leak_after_line_dedup(spark, source):
    # Synthetic three-line benchmark item.
    first, middle, last = (
        " ".join(make_words(size, f"line {size}")) for size in (14, 40, 4)
    )
    item = f"{first}\n{middle}\n{last}"
    pq.write_table(
        pa.table({"item_id": [1], "text": [item]}), f"{source}/benchmark.parquet"
    )
    texts = {n: f"{make_prose(50, n)} {item} {make_prose(50, -n)}" for n in (1, 2)} | {
        3: make_prose(100, 3)
    }

    deduplicated_df = corpus_pipeline.remove_boilerplate(
        spark, make_documents(spark, texts), source
    )
    remaining_text = index_by("doc_id", deduplicated_df)[2]["text"]
    assert first in remaining_text and middle not in remaining_text
    assert index_by(
        "doc_id", corpus_pipeline.remove_benchmark_leaks(spark, deduplicated_df, source)
    ).keys() == {3}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, source, name, stage):
    corpus_df = make_documents(spark, make_edge_case_rows(), clashing=True)
    result = stage(spark, corpus_df, source).toArrow()
    assert {1, 5, 6, 8} <= set(result["doc_id"].to_pylist())
    if name != "packing":
        assert result.column_names == corpus_df.columns
        assert set(result["n_lines"].to_pylist() + result["row"].to_pylist()) == {"own"}


def test_empty_corpus_produces_no_pieces(spark, source):
    pq.write_table(make_documents(spark, []).toArrow(), f"{source}/documents.parquet")
    assert corpus_pipeline.run(spark, source).count() == 0
