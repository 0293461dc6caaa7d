"""Test the generic operators against brute-force reference implementations."""

import itertools
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from starloom.operators.components import connected_components
from starloom.operators.joins import lookup, semi_join, anti_join
from starloom.operators.nearest import find_nearest_sites
from starloom.operators.ordered import add_running_totals, build_scd2_versions
from starloom.operators.pairs import generate_tiled_pairs
from starloom.operators.quantiles import compute_medians

pytestmark = pytest.mark.usefixtures("spread_out")


def generate_skewed_keys(rng: random.Random, count: int) -> list[str]:
    return [rng.choice(["m"] * 20 + list("abcdefuvwxyz")) for _ in range(count)]


def test_running_totals_carry_across_partition_boundaries(spark):
    rng = random.Random(1)
    keys = [*generate_skewed_keys(rng, 500), *[None] * 150]
    rows = [
        (key, seq, rng.randrange(-9, 99), rng.choice(["x", None]))
        for seq, key in enumerate(keys)
    ]
    expected, state_by_key = set(), {}
    for key, seq, amount, note in rows:
        position, total, last_note = state_by_key.get(key, (0, 0, None))
        expected.add((key, seq, amount, note, position + 1, total + amount, last_note))
        state_by_key[key] = position + 1, total + amount, note
    df = spark.createDataFrame(
        rows[::-1], "key string, at long, amount long, note string"
    )
    actual = add_running_totals(
        df, ["key"], ["at"], {"total": "amount"}, {"last_note": "note"}
    ).collect()
    assert len(actual) == len(rows) and set(actual) == expected


@pytest.mark.parametrize("odds_of_change", [0, 0.01, 0.6])
def test_scd2_versions_merge_across_partition_boundaries(spark, odds_of_change):
    rng, status, rows = random.Random(2), None, []
    for i, key in enumerate(generate_skewed_keys(rng, 600)):
        status = (
            rng.choice(["a", "b", None]) if rng.random() < odds_of_change else status
        )
        rows.append((key, i // 5, i, status))
    expected = set()
    for key, key_rows in itertools.groupby(sorted(rows), lambda row: row[0]):
        runs = [list(run) for _, run in itertools.groupby(key_rows, lambda row: row[3])]
        ends = [*(run[0][1] for run in runs[1:]), None]
        for i, (run, end) in enumerate(zip(runs, ends), 1):
            expected.add((key, i, run[0][3], run[0][1], end, len(run)))
    df = spark.createDataFrame(rows, "key string, at long, id long, status string")
    actual = build_scd2_versions(df, "key", "at", "id", ["status"]).collect()
    assert len(actual) == len(expected) and set(actual) == expected


def test_medians_are_exact(spark):
    rng = random.Random(3)
    rows = [
        (key, rng.choice([0.5, rng.random()]))
        for key in [*generate_skewed_keys(rng, 400), "single"]
    ]
    expected = {
        key: statistics.median(v for k, v in rows if k == key) for key, _ in rows
    }
    df = spark.createDataFrame(rows, "key string, value double")
    assert dict(compute_medians(df, ["key"], "value").collect()) == expected


def test_connected_components_handles_chain_star_and_self_loops(spark):
    chain = random.Random(4).sample(range(300), 300)
    edges = [
        *itertools.pairwise(chain),
        *((1000, n) for n in range(1001, 1100)),
        (7, 7),
        (-1, -1),
    ]
    result = connected_components(spark.createDataFrame(edges * 2, "a long, b long"))
    components = (
        result.groupBy("component").agg(F.sort_array(F.collect_list("node"))).collect()
    )
    assert sorted(nodes for _, nodes in components) == [
        list(range(300)),
        list(range(1000, 1100)),
    ]


def test_tiling_generates_each_pair_once(spark):
    sizes = {"alone": 1, "small": 3, "large": 40}
    rows = [(group, member) for group, size in sizes.items() for member in range(size)]
    pairs = generate_tiled_pairs(
        spark.createDataFrame(rows, "team string, id long"), "team", ["id"], tile=7
    )
    expected = [
        pair
        for size in sizes.values()
        for pair in itertools.combinations(range(size), 2)
    ]
    assert sorted(pairs.select("a.id", "b.id").collect()) == sorted(expected)


def test_nearest_site_handles_poles_antimeridian_and_dense_cluster(spark):
    rng = random.Random(5)

    def generate_coords(count: int) -> list[tuple[float, float]]:
        cluster = [(rng.gauss(-23, 0.01), rng.gauss(-46, 0.01)) for _ in range(count)]
        return cluster + [
            (rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(count)
        ]

    def to_unit_vector(coords: tuple[float, float]) -> tuple[float, float, float]:
        lat, lng = map(math.radians, coords)
        return (
            math.cos(lat) * math.cos(lng),
            math.cos(lat) * math.sin(lng),
            math.sin(lat),
        )

    sites = [
        *generate_coords(100),
        (0.0, 179.99),
        (89.99, 0.0),
        (5.0, 11.0),
        (5.0, 9.0),
        (5.0, 9.0),
    ]
    points = [
        *generate_coords(60),
        (0.0, -179.99),
        (89.99, 180.0),
        (5.0, 10.0),
        sites[3],
    ]
    dfs = (
        spark.createDataFrame(
            [(n, *coords) for n, coords in enumerate(rows)], [id_col, "lat", "lng"]
        )
        for id_col, rows in (("point", points), ("site", sites))
    )
    actual = {row.point: row for row in find_nearest_sites(*dfs).collect()}
    for point_id, point in enumerate(points):
        chords = [
            round(math.dist(to_unit_vector(point), to_unit_vector(site)), 13)
            for site in sites
        ]
        assert actual[point_id].site == chords.index(min(chords))
        expected_km = 2 * 6371 * math.asin(min(chords) / 2)
        assert actual[point_id].distance_km == pytest.approx(expected_km, abs=1e-6)


def test_null_keys_match_in_semi_and_anti_joins_but_not_lookups(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "key string, id long")
    lookup_df = spark.createDataFrame(
        [("a", "x"), (None, "y")], "key string, note string"
    )
    notes = {row.id: row.note for row in lookup(df, lookup_df, "key").collect()}
    assert notes == {1: "x", 2: None, 3: None}
    assert {row.id for row in semi_join(df, lookup_df, ["key"]).collect()} == {1, 3}
    assert {row.id for row in anti_join(df, lookup_df, ["key"]).collect()} == {2}
