"""Tests that tile assignment generates only the expected pairs, each exactly once."""

from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from starloom.llm.groups import partition_buckets, assign_to_tiles
from tests.support import collect_rows


def test_members_are_paired_once_if_either_is_a_leader(spark):
    buckets = {
        "some": range(40),
        "all": range(40, 60),
        "none": range(60, 70),
        "single": [70],
    }
    leaders = {*range(0, 40, 4), *range(40, 60), 70}
    rows = [(name, member) for name, members in buckets.items() for member in members]
    members_df = spark.createDataFrame(rows, "bucket string, member long")
    is_leader = F.col("member").isin(leaders)
    assignments = collect_rows(
        assign_to_tiles(
            partition_buckets(members_df, "bucket", "member", F.lit(0.25), is_leader)
        )
    )

    pair_counts = Counter(
        frozenset((a["member"], b["member"]))
        for a, b in combinations(assignments, 2)
        if (a["bucket"], a["tile"], a["partner"]) == (b["bucket"], b["tile"], b["part"])
    )
    pairs = (
        frozenset(pair) for group in buckets.values() for pair in combinations(group, 2)
    )
    assert pair_counts == Counter(pair for pair in pairs if pair & leaders)
