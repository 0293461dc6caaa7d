"""Tests that repeated lines are kept only in the first document and other content is unchanged."""

from collections import Counter

import pyarrow.parquet as pq

from starloom.llm import jobs, statements
from starloom.llm.line_dedup import drop_repeated_lines
from tests.llm.prose import (
    make_documents,
    make_edge_case_rows,
    make_prose,
    run_duckdb_query,
    read_arrow_table,
)
from tests.support import assert_same_rows, index_by, collect_rows

TEXTS = {
    1: "Subscribe to us\nshort\nSubscribe to us\nÉté à la plage\nonly in here\nonly in here",
    2: "own first line\n \tSUBSCRIBE TO US\r\nshort\nété à la plage\n\nÉTé à LA PLAGE\n",
    3: "subscribe to us",
    4: " subscribe to us\nninechars\nten chars.",
    5: "ninechars\nten chars.",
}


def test_dedup_keys_normalize_only_ascii_case_and_whitespace(spark):
    deduplicated = index_by("doc_id", drop_repeated_lines(make_documents(spark, TEXTS)))
    assert {
        n: (row["text"], row["n_lines"], row["n_dropped"])
        for n, row in deduplicated.items()
    } == {
        1: (TEXTS[1], 6, 0),
        2: ("own first line\nshort\nété à la plage\n\n", 7, 2),
        3: ("", 1, 1),
        4: (TEXTS[4], 3, 0),
        5: ("ninechars", 2, 1),
    }


def test_min_documents_threshold_with_keep_first_disabled(spark):
    deduplicated_df = drop_repeated_lines(
        make_documents(spark, TEXTS), min_documents=3, keep_first=False
    )
    assert dict(deduplicated_df.select("doc_id", "n_dropped").collect()) == {
        1: 2,
        2: 1,
        3: 1,
        4: 0,
        5: 0,
    }


def test_returns_all_edge_case_rows(spark):
    shared_text = make_prose(60, "repeated")
    rows = [*make_edge_case_rows(), (None, shared_text), (9, shared_text), (9, "a\nb")]
    deduplicated = collect_rows(
        drop_repeated_lines(make_documents(spark, rows, clashing=True))
    )
    expected = [
        (n, "" if n in (7, 9) and text == shared_text else text) for n, text in rows
    ]
    assert Counter((row["doc_id"], row["text"]) for row in deduplicated) == Counter(
        expected
    )
    assert {(row["lines"], row["dropped"], row["version"]) for row in deduplicated} == {
        ("own",) * 3
    }
    assert {row["n_lines"] for row in deduplicated if row["doc_id"] in (1, 2)} == {1}
    assert drop_repeated_lines(make_documents(spark, [])).count() == 0


def test_job_matches_reference_sql_when_all_documents_share_a_line(
    spark, spread_out, tmp_path
):
    corpus_df = make_documents(
        spark, {n: f"{make_prose(40, n % 150)}\nAll rights kept." for n in range(200)}
    )
    pq.write_table(corpus_df.toArrow(), tmp_path / "documents.parquet")
    expected = run_duckdb_query(
        statements.DEDUPLICATED_LINES, documents=corpus_df.toArrow()
    )
    assert_same_rows(jobs.deduplicated_lines(spark, str(tmp_path)), expected)


def test_job_matches_reference_sql_on_sample(spark, sample):
    expected = run_duckdb_query(
        statements.DEDUPLICATED_LINES, documents=read_arrow_table(sample, "documents")
    )
    assert_same_rows(jobs.deduplicated_lines(spark, sample), expected)
