"""Detect leaked credentials by linking their parts: an identifier, a secret and an endpoint.

Strong parts indicate a leak on their own. Weak parts, such as user names, addresses and short
passwords, are common, so they are reported only near a complementary part in the same scope.
"""

import bisect
import re
from collections.abc import Iterator, Sequence
from typing import Literal, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from starloom.llm.corpus import text_or_empty
from starloom.operators.joins import union_all
from starloom.session import materialize


class CredentialRule(NamedTuple):
    """A detection rule. Its single capture group is the span, of at least `min_length` characters.

    The pattern must behave the same in Python and RE2, so lookarounds are not allowed.
    """

    kind: str
    role: Literal["identifier", "secret", "endpoint"]
    is_strong: bool
    pattern: str
    min_length: int = 1


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_MORE_SECRET_NAMES = "pwd|passphrase|(?:secret|private|access|account)_?key"
_USER_NAMES = "user(?:_?name|_?id)?|login|client_?id|key_?id|account_?(?:id|name)"
_HOST_NAMES = "host(?:name)?|server|endpoint"
_HOST = r"[\w.-]*\w(?::\d+)?"

RULES = (
    CredentialRule(
        "assign",
        "secret",
        True,
        rf"(?i:{_SECRET_NAMES}){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        8,
    ),
    CredentialRule("access", "identifier", True, r"(AKIA[A-Z0-9]{12,})"),
    CredentialRule("hex", "secret", True, r"([0-9a-f]{32,})"),
    CredentialRule(
        "weak_assign",
        "secret",
        False,
        rf"""(?i:{_SECRET_NAMES}|{_MORE_SECRET_NAMES}){_ASSIGNMENT}([^\s"',;]{{3,}})""",
    ),
    CredentialRule(
        "base64",
        "secret",
        False,
        r"""(?:^|[\s"'=:,])([A-Za-z0-9+][A-Za-z0-9+/]{39,}={0,2})""",
    ),
    CredentialRule("url_password", "secret", False, r"://[^\s:/@]*:([^\s/@]+)@"),
    CredentialRule("url_user", "identifier", False, r"://([^\s:/@]+):[^\s/@]+@"),
    CredentialRule(
        "user", "identifier", False, rf"(?i:{_USER_NAMES}){_ASSIGNMENT}([\w@.+-]*\w)"
    ),
    CredentialRule("url_host", "endpoint", False, rf"://(?:[^\s/@]*@)?({_HOST})"),
    CredentialRule(
        "host",
        "endpoint",
        False,
        rf"(?i:{_HOST_NAMES}){_ASSIGNMENT}(?:\w+://)?({_HOST})",
    ),
)

# A scope ends at a blank line or a config file section header.
SCOPE_BREAK = r"\n[ \t\r]*(?:\n|\[[^\[\]\n]+\])"

_PART_SCHEMA = (
    "struct<start long, end long, kind string, role string, is_strong boolean, scope long,"
    " match_start long>"
)


def find_credentials(
    documents: DataFrame, reach: int = 300, rules: Sequence[CredentialRule] = RULES
) -> DataFrame:
    """Find credential parts in each document's full `text`.

    Each row has `doc_id`, `start`, `end`, `kind`, `role` and `is_strong`. Spans are end-exclusive
    code point offsets. Each rule yields its leftmost non-overlapping matches. A secret is linked to
    every non-overlapping identifier and endpoint within `reach` characters in the same scope, and
    `linked_to` lists a part's links. Strong parts are always reported, and weak parts only if
    linked. Secret values are not returned. `match_start` is the start of the rule's full match:
    for an assignment, the start of the name.

    A null text has no parts. Parts from different texts are never linked, even if their ids are
    equal or null. Duplicate rows are reported once. Other columns are ignored.
    """
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    keyed = texts.select(
        F.struct("doc_id", F.xxhash64("text")).alias("document"), "text"
    )
    candidates = keyed.select(
        "document", F.explode(_candidate_parts(rules)).alias("part")
    )
    parts = materialize(candidates.distinct(), "credential-parts")

    links = _join_nearby_parts(parts, reach)
    directed_links = [
        links.select("document", F.col(src).alias("part"), F.col(dst).alias("partner"))
        for src, dst in (("secret", "complement"), ("complement", "secret"))
    ]
    grouped = union_all([*directed_links, parts.where("part.is_strong")]).groupBy(
        "document", "part"
    )
    partner = F.col("partner").dropFields("role", "is_strong", "scope", "match_start")
    linked = grouped.agg(F.sort_array(F.collect_set(partner)).alias("linked_to"))
    return linked.select("document.doc_id", "part.*", "linked_to").drop("scope")


def _candidate_parts(rules: Sequence[CredentialRule]) -> Column:
    """Extract all parts from `text`. A single-pass prefilter skips texts with nothing reportable."""
    prefilter_pattern = "|".join(
        rule.pattern for rule in rules if rule.is_strong or rule.role == "secret"
    )
    arrow_type = pa.list_(to_arrow_type(StructType.fromDDL(_PART_SCHEMA)))

    @F.arrow_udf(f"array<{_PART_SCHEMA}>")
    def extract_candidates(texts: pa.Array) -> pa.Array:
        match_mask = pc.match_substring_regex(texts, prefilter_pattern).to_pylist()
        matches = (
            list(_match_rules(text.as_py(), rules)) if has_match else []
            for text, has_match in zip(texts, match_mask)
        )
        return pa.array(matches, arrow_type)

    return extract_candidates("text")


def _match_rules(text: str, rules: Sequence[CredentialRule]) -> Iterator[tuple]:
    """Yield the matches of all rules. Weak rules skip spans already matched by an earlier rule."""
    scope_breaks = [match.start() for match in re.finditer(SCOPE_BREAK, text)]
    seen_spans = set()
    for rule in rules:
        for match in re.finditer(rule.pattern, text, re.ASCII):
            start, end = span = match.span(1)
            if end - start >= rule.min_length and (
                rule.is_strong or span not in seen_spans
            ):
                seen_spans.add(span)
                scope = bisect.bisect(scope_breaks, start)
                yield *span, rule.kind, rule.role, rule.is_strong, scope, match.start()


def _join_nearby_parts(parts: DataFrame, reach: int) -> DataFrame:
    """Join each `secret` to every `complement` within `reach` characters.

    This is a binned range join on text offsets, so each part is compared only with nearby parts,
    regardless of how many the document has.
    """

    def explode_to_bins(df: DataFrame, alias: str, margin: int) -> DataFrame:
        start = F.col("part.start") - margin
        end = F.col("part.end") + margin
        bins = F.explode(
            F.sequence(F.floor(start / (reach + 1)), F.floor(end / (reach + 1)))
        )
        return df.select(
            "document", "part.scope", F.col("part").alias(alias), bins.alias("cell")
        )

    is_secret = F.col("part.role") == "secret"
    secrets = explode_to_bins(parts.where(is_secret), "secret", reach)
    complements = explode_to_bins(parts.where(~is_secret), "complement", 0)
    gap = F.greatest("secret.start", "complement.start") - F.least(
        "secret.end", "complement.end"
    )
    return secrets.join(complements, ["document", "scope", "cell"]).where(
        gap.between(0, reach)
    )
