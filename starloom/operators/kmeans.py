"""Weighted 2D k-means whose result is independent of how the input is partitioned.

Spark ML's implementation initializes randomly per partition and ignores weights in that step.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Point = tuple[float, float]

# Convergence threshold: the maximum distance between a centroid and the mean of its points.
TOLERANCE = 0.005

# Initial centroids are computed from points aggregated to a GRID_SIZE x GRID_SIZE grid.
GRID_SIZE = 64
SEEDING_TRIALS = 16
SEEDING_STEPS = 25


@dataclass(frozen=True)
class LloydIteration:
    """One iteration's centroids, weighted sum of squared distances, and updated centroids."""

    centres: list[Point]
    cost: float
    improved: list[Point]
    settled: bool


def assign_clusters(points: DataFrame, centroids: list[Point]) -> DataFrame:
    """Add the nearest centroid's index (`centre`) and squared distance (`gap`) to each point."""
    candidates = []
    for index, (lat, lng) in enumerate(centroids):
        d_lat = F.col("lat") - lat
        d_lng = F.col("lng") - lng
        squared_distance = d_lat * d_lat + d_lng * d_lng
        candidates.append(
            F.struct(squared_distance.alias("gap"), F.lit(index).alias("centre"))
        )
    nearest = points.withColumn("nearest", F.array_min(F.array(*candidates)))
    return nearest.select(*points.columns, "nearest.*")


def weighted_kmeans(points: DataFrame, initial_centroids: list[Point]) -> list[Point]:
    """Fit centroids to `points` (`lat`, `lng`, `weight`), never exceeding the initial cost.

    `initial_centroids` must be distinct point locations, and determines the number of clusters.
    """
    seeds = [initial_centroids, *_seeds_from_grid(points, len(initial_centroids))]
    iteration = min(
        (_run_lloyd_iteration(points, centroids) for centroids in seeds),
        key=lambda x: x.cost,
    )
    while not iteration.settled:
        iteration = _run_lloyd_iteration(points, iteration.improved)
    return sorted(iteration.centres)


def _weighted_centroid() -> list[Column]:
    """Return weighted means of `lat` and `lng`, rounded to be independent of row order."""
    return [
        F.round(F.sum(F.col("weight") * F.col(axis)) / F.sum("weight"), 9).alias(axis)
        for axis in ("lat", "lng")
    ]


def _run_lloyd_iteration(points: DataFrame, centroids: list[Point]) -> LloydIteration:
    """Run one iteration of Lloyd's algorithm on all points, collecting one row per cluster."""
    cost = F.sum(F.col("weight") * F.col("gap")).alias("cost")
    farthest = F.max(F.struct("gap", "lat", "lng")).alias("farthest")
    stats = (
        assign_clusters(points, centroids)
        .groupBy("centre")
        .agg(*_weighted_centroid(), cost, farthest)
    )
    clusters = sorted(stats.collect())
    updated = [(cluster.lat, cluster.lng) for cluster in clusters]
    converged = (
        len(updated) == len(centroids)
        and max(map(math.dist, centroids, updated)) <= TOLERANCE
    )
    # Reseed empty clusters at the point farthest from its centroid, which can only lower the cost.
    farthest_point = max(cluster.farthest for cluster in clusters)
    updated += [(farthest_point.lat, farthest_point.lng)] * (
        len(centroids) - len(updated)
    )
    return LloydIteration(
        centroids, sum(cluster.cost for cluster in clusters), updated, converged
    )


def _seeds_from_grid(points: DataFrame, k: int) -> list[list[Point]]:
    """Return the best of several k-means++ runs on a coarse grid, or [] if it has too few cells."""
    span = F.greatest(F.max("lat") - F.min("lat"), F.max("lng") - F.min("lng"))
    cell_size = (points.select(span).first()[0] or 1.0) / (GRID_SIZE - 1)
    grid = points.groupBy(
        F.floor(F.col("lat") / cell_size), F.floor(F.col("lng") / cell_size)
    )
    cells = np.array(
        sorted(grid.agg(*_weighted_centroid(), F.sum("weight")).collect()), dtype=float
    )
    coords, weights = cells[:, 2:4], cells[:, 4]
    if len(np.unique(coords, axis=0)) <= k:
        return []
    trials = (
        _cluster_cells(coords, weights, k, seed) for seed in range(SEEDING_TRIALS)
    )
    return [min(trials)[1]]


def _cluster_cells(
    coords: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> tuple[float, list[Point]]:
    """Run k-means++ on the grid cells and return the cost and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((coords[:, None] - centroids) ** 2).sum(axis=2)

    rng = np.random.default_rng(seed)
    centroids, sampling_weights = np.empty((0, 2)), weights
    while len(centroids) < k:
        centroids = np.vstack(
            [centroids, rng.choice(coords, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
    for _ in range(SEEDING_STEPS):
        labels = squared_distances(centroids).argmin(axis=1)
        for index in np.unique(labels):
            mask = labels == index
            centroids[index] = np.average(coords[mask], axis=0, weights=weights[mask])
    return float(weights @ squared_distances(centroids).min(axis=1)), list(
        map(tuple, centroids.tolist())
    )
