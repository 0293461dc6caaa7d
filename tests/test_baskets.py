"""Test product pairs and PageRank against a fully materialized co-purchase graph."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.baskets import centrality
from starloom.baskets.affinity import products_bought_together
from starloom.baskets.centrality import product_copurchase_rank
from tests.support import assert_matches_sql, index_by, read_source, write_source


def write_basket_source(folder, baskets) -> str:
    items = (
        {"order_id": f"o{i}", "order_item_id": 1, "product_id": f"p{product}"}
        for i, basket in enumerate(baskets)
        for product in basket
    )
    return write_source(folder, raw_order_items=items)


@pytest.fixture
def shapes(tmp_path):
    """Write large overlapping baskets, a star, a long chain, a heavy edge and an isolated node."""
    rng = random.Random(1)
    large_baskets = [
        range(300),
        range(300),
        range(150, 450),
        *(rng.sample(range(450), 90) for _ in "abc"),
    ]
    star = [(1000, leaf) for leaf in range(1001, 1200)]
    chain = itertools.pairwise(range(2000, 2100))
    return write_basket_source(
        tmp_path, [*large_baskets, *star, *chain, *[(2000, 3000)] * 500, (4000, 4000)]
    )


@pytest.mark.parametrize("fixture", ["sample", "odd_source", "shapes"])
def test_pagerank_matches_exact_solution_within_tolerance(
    spark, request, monkeypatch, fixture
):
    monkeypatch.setattr(centrality, "LANE_BASKETS", 40)
    source = request.getfixturevalue(fixture)
    baskets = defaultdict(set)
    for item in read_source(source)["raw_order_items"]:
        baskets[item["order_id"]] |= {item["product_id"]} - {None}
    edges = Counter(
        pair
        for basket in baskets.values()
        for pair in itertools.permutations(basket, 2)
    )
    index = {product: i for i, product in enumerate({src for src, _ in edges})}
    weights = np.zeros((len(index), len(index)))
    for (src, dst), order_count in edges.items():
        weights[index[src], index[dst]] = order_count
    coefficients = np.eye(len(index)) - 0.85 * weights / weights.sum(axis=0)
    expected_scores = np.linalg.solve(coefficients, np.full(len(index), 0.15))

    actual = index_by("product_id", product_copurchase_rank(spark, source))
    assert actual.keys() == index.keys()
    for product, i in index.items():
        assert actual[product]["neighbour_count"] == np.count_nonzero(weights[i])
        assert actual[product]["score"] == pytest.approx(expected_scores[i], rel=0.001)


def test_pairs_in_overlapping_large_baskets(spark, shapes):
    assert_matches_sql(
        products_bought_together(spark, shapes), "products_bought_together", shapes
    )


def test_single_huge_basket_avoids_pair_explosion(spark, tmp_path):
    source = write_basket_source(tmp_path, [range(100_000), (1, 2), (3, 100_000)])
    assert products_bought_together(spark, source).collect() == [
        ("p1", "p2", 2, 2, 2, 1.5)
    ]
    degree_counts_df = (
        product_copurchase_rank(spark, source).groupBy("neighbour_count").count()
    )
    assert dict(degree_counts_df.collect()) == {1: 1, 99_999: 99_999, 100_000: 1}


def test_identical_huge_baskets_are_ranked_without_pair_explosion(spark, tmp_path):
    size = 100_000
    source = write_basket_source(
        tmp_path, [range(size), range(size), *[(0, size)] * 50]
    )
    # One equation per product class: those only in the huge baskets, the one with an external
    # edge, and its external neighbour.
    weights = np.array([[2 * (size - 2), 2, 0], [2 * (size - 1), 0, 50], [0, 50, 0]])
    weighted_degrees = np.array([2 * (size - 1), 2 * (size - 1) + 50, 50])
    expected_scores = np.linalg.solve(
        np.eye(3) - 0.85 * weights / weighted_degrees, np.full(3, 0.15)
    )

    by_degree = product_copurchase_rank(spark, source).groupBy("neighbour_count")
    degree_stats = by_degree.agg(F.count("*"), F.min("score"), F.max("score")).collect()
    actual = {degree: stats for degree, *stats in degree_stats}
    for degree, product_count, score in zip(
        (size - 1, size, 1), (size - 1, 1, 1), expected_scores
    ):
        assert actual[degree] == [product_count, *[pytest.approx(score, rel=0.001)] * 2]
