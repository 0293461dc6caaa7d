"""Test that delivery hub clustering converges and is no worse than a top-demand baseline."""

import numpy as np
import pytest

from starloom.geography.distances import delivery_hub_sites
from tests.support import (
    query_with_shared_sql,
    assert_same_rows,
    collect_rows,
    write_source,
)

DEMAND_SQL = """SELECT zip AS zip_code_prefix, lat, lng, count(*) AS order_count
    FROM all_orders JOIN zip_means ON zip = customer_zip_code_prefix
    WHERE lat + lng IS NOT NULL GROUP BY ALL"""


@pytest.fixture
def three_places(tmp_path):
    """Write a source with twelve ZIP code prefixes that share three centroids."""
    zip_prefixes = [f"{i:02}" for i in range(12)]
    return write_source(
        tmp_path,
        raw_orders=[{"order_id": code, "customer_id": code} for code in zip_prefixes],
        raw_customers=[
            {"customer_id": code, "customer_zip_code_prefix": code}
            for code in zip_prefixes
        ],
        raw_geolocation=[
            {
                "geolocation_zip_code_prefix": code,
                "geolocation_lat": n % 3,
                "geolocation_lng": 1,
            }
            for n, code in enumerate(zip_prefixes)
        ],
    )


@pytest.mark.parametrize("fixture", ["sample", "odd_source", "three_places"])
def test_hub_clustering_converges_and_is_deterministic(spark, request, fixture):
    source = request.getfixturevalue(fixture)
    result_df = delivery_hub_sites(spark, source)
    assert_same_rows(
        result_df.drop("hub_no", "hub_lat", "hub_lng"),
        query_with_shared_sql(source, DEMAND_SQL),
    )
    rows = sorted(
        collect_rows(result_df),
        key=lambda row: (-row["order_count"], row["zip_code_prefix"]),
    )
    points = np.array([(row["lat"], row["lng"]) for row in rows])
    weights, labels = (
        np.array([row[name] for row in rows]) for name in ("order_count", "hub_no")
    )
    hubs = np.array(
        sorted({(row["hub_no"], row["hub_lat"], row["hub_lng"]) for row in rows})
    )
    assert list(hubs[:, 0]) == list(
        range(1, min(8, len(np.unique(points, axis=0))) + 1)
    )

    def compute_distances(centroids: np.ndarray) -> np.ndarray:
        return np.linalg.norm(points[:, None] - centroids, axis=2)

    assigned_distances = compute_distances(hubs[:, 1:])[
        np.arange(len(rows)), labels - 1
    ]
    assert (
        assigned_distances <= compute_distances(hubs[:, 1:]).min(axis=1) + 0.01
    ).all()
    for hub_no, *position in hubs:
        centroid = np.average(
            points[labels == hub_no], axis=0, weights=weights[labels == hub_no]
        )
        assert np.linalg.norm(centroid - position) <= 0.01
    assert (
        weights @ assigned_distances**2
        <= weights @ compute_distances(points[:8]).min(axis=1) ** 2
    )

    request.getfixturevalue("spread_out")
    assert_same_rows(delivery_hub_sites(spark, source), rows)
