"""Tests for credential detection: strong matches are always reported, weak ones only if linked."""

import hashlib
import re

import pyarrow.parquet as pq

from starloom.llm import jobs
from starloom.llm.credentials import find_credentials
from tests.llm.prose import (
    make_documents,
    make_edge_case_rows,
    make_prose,
    read_arrow_table,
)
from tests.support import index_by, collect_rows

# All credentials in this file are fake test data.
ACCESS_KEY_ID = "AKIA" + "MADEUP0123456789"
BASE64_SECRET = "Made/Up+Key" + "Zx9" * 10
HEX_SECRET = "0123456789abcdef" * 2

CASES = {
    f"é😀 {ACCESS_KEY_ID} and {BASE64_SECRET}": [
        ("access", ACCESS_KEY_ID),
        ("base64", BASE64_SECRET),
    ],
    f"alone {BASE64_SECRET}": [],
    f"{ACCESS_KEY_ID}{' ' * 300}{BASE64_SECRET}": [
        ("access", ACCESS_KEY_ID),
        ("base64", BASE64_SECRET),
    ],
    f"{ACCESS_KEY_ID}{' ' * 301}{BASE64_SECRET}": [("access", ACCESS_KEY_ID)],
    f"{ACCESS_KEY_ID}\n \n{BASE64_SECRET}": [("access", ACCESS_KEY_ID)],
    "[one]\nuser = ann\n[two]\npwd = s3cr": [],
    "[one]\nuser = ann\npwd = s3cr": [("user", "ann"), ("weak_assign", "s3cr")],
    "user=ann at https://example.com/docs": [],
    "password: abc": [],
    "db://ann:s3cr@db.example.com:5432/x": [
        ("url_user", "ann"),
        ("url_password", "s3cr"),
        ("url_host", "db.example.com:5432"),
    ],
    f'HOST: example.org, "Token" = "{HEX_SECRET}"': [
        ("host", "example.org"),
        ("assign", HEX_SECRET),
        ("hex", HEX_SECRET),
    ],
    f"token=token: abcdefghij ſecret=abcdefghij AKIA123 {HEX_SECRET[1:]}": [],
    f"{make_prose(30_000, 1)} apikey=12345678": [("assign", "12345678")],
}


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ia)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 8),
        ("access", "(AKIA[A-Z0-9]+)", 16),
        ("hex", "([0-9a-f]+)", 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_weak_matches_require_nearby_match_in_same_scope(spark):
    texts = dict(enumerate(CASES))
    actual = {text: [] for text in CASES}
    for match in collect_rows(
        find_credentials(make_documents(spark, texts)).orderBy("start", "kind")
    ):
        text = texts[match["doc_id"]]
        actual[text].append((match["kind"], text[match["start"] : match["end"]]))
        assert match["is_strong"] or match["linked_to"]
    assert actual == CASES


def test_credential_dump_links_only_adjacent_matches(spark):
    dump = "".join(f"user=u{n:04} pwd=p{n:04}\n" for n in range(3_000))
    matches = collect_rows(find_credentials(make_documents(spark, {1: dump}), reach=5))
    assert len(matches) == 6_000 and {len(match["linked_to"]) for match in matches} == {
        1
    }


def test_matches_are_not_linked_across_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (9, "user=ann"), (9, "         pwd=s3cr")]
    rows += [(None, HEX_SECRET), (10, HEX_SECRET), (10, HEX_SECRET)]
    matches_df = find_credentials(make_documents(spark, rows, clashing=True)).orderBy(
        "doc_id"
    )
    assert matches_df.select("doc_id", "kind").collect() == [(None, "hex"), (10, "hex")]
    assert find_credentials(make_documents(spark, [])).count() == 0


def test_job_assignment_spans_start_at_keyword(spark, tmp_path):
    texts = {1: f'é😀 Token = "{HEX_SECRET}"', 2: "user=ann db_password: abcdefgh"}
    pq.write_table(
        make_documents(spark, texts).toArrow(), tmp_path / "documents.parquet"
    )
    report = index_by("doc_id", jobs.leaked_secrets(spark, str(tmp_path)))
    assert report[1]["spans"] == "assign:3:44,hex:12:44"
    assert report[2]["spans"] == "user:5:8,assign:12:30"
    assert report[2]["base_sha256"] == hashlib.sha256(b"assign:12:30").hexdigest()


def test_job_matches_reference_regex_scan(spark, sample, tmp_path):
    texts = dict(
        enumerate(
            [None, *CASES, *read_arrow_table(sample, "documents")["text"].to_pylist()]
        )
    )
    pq.write_table(
        make_documents(spark, texts).toArrow(), tmp_path / "documents.parquet"
    )
    report = index_by("doc_id", jobs.leaked_secrets(spark, str(tmp_path)))
    assert (
        report.keys() == texts.keys()
        and report[1]["spans"] == "access:3:23,base64:28:69"
    )
    for doc_id, row in report.items():
        spans = reference_spans(texts[doc_id] or "")
        labels = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(labels).encode()).hexdigest()
        )
        assert [label for label in row["spans"].split(",") if label in labels] == labels
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
