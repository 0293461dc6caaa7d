"""Exact nearest-neighbour search on a sphere, without cross joining points and sites."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.geo import great_circle_km, unit_vector
from starloom.operators.joins import lookup
from starloom.session import materialize

AXES = ("x", "y", "z")

# Each level splits a cell into four per axis. At maximum depth, a cell is under a metre wide.
SPLITS_PER_AXIS = 4
MAX_DEPTH = 12

# The search stops at the first level where no cell holds more sites than this.
CELL_CAPACITY = 32

# About a centimetre on the unit sphere, so that floating-point error never prunes a tie.
DISTANCE_TOLERANCE = 1e-9


def find_nearest_sites(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the nearest `site` and its `distance_km` for each `point`, based on `lat` and `lng`.

    Ties resolve to the smallest `site`. Sites are indexed in a hierarchical 3D grid. At each level,
    cells farther from a point than a known site are pruned, so even a remote point is only compared
    with the sites in a few leaf cells.
    """
    sites = materialize(
        sites.groupBy("lat", "lng")
        .agg(F.min("site").alias("site"))
        .select("*", _position("at")),
        "sites",
    )
    depth = _compute_depth(sites)
    candidates = points.select(
        "point", "lat", "lng", _position("origin"), _octants().alias("cell")
    )
    for level in range(1, depth + 1):
        candidates = _refine_candidates(candidates, _build_cell_bounds(sites, level))

    leaves = sites.select(
        _cell(depth).alias("cell"),
        "site",
        F.col("lat").alias("site_lat"),
        F.col("lng").alias("site_lng"),
    )
    # Distances that are equal to the nearest micrometre count as a tie.
    distance = F.round(great_circle_km("lat", "lng", "site_lat", "site_lng"), 9)
    nearest = F.min(F.struct(distance.alias("distance_km"), "site"))
    candidate_pairs = lookup(candidates, leaves, "cell", how="inner")
    return (
        candidate_pairs.groupBy("point")
        .agg(nearest.alias("best"))
        .select("point", "best.*")
    )


def _position(name: str) -> Column:
    return F.struct(
        *(v.alias(axis) for axis, v in unit_vector("lat", "lng").items())
    ).alias(name)


def _cell(level: int | Column) -> Column:
    """Return a site's cell index at `level`. Level 0 has eight octants, indexed -1 or 0 per axis."""
    cells_per_unit = F.pow(F.lit(SPLITS_PER_AXIS), F.lit(level))
    unit_cube_coords = (F.col("at")[axis] * (1 - DISTANCE_TOLERANCE) for axis in AXES)
    return F.array(
        *(F.floor(coordinate * cells_per_unit) for coordinate in unit_cube_coords)
    )


def _octants() -> Column:
    indices = (-1, 0)
    octants = [[x, y, z] for x in indices for y in indices for z in indices]
    return F.explode(F.lit(octants).cast("array<array<bigint>>"))


def _compute_depth(sites: DataFrame) -> int:
    levels = sites.withColumn(
        "level", F.explode(F.sequence(F.lit(0), F.lit(MAX_DEPTH - 1)))
    )
    site_counts = levels.groupBy("level", _cell(F.col("level"))).count()
    over_capacity = site_counts.filter(F.col("count") > CELL_CAPACITY)
    return over_capacity.select(F.coalesce(F.max("level") + 1, F.lit(0))).first()[0]


def _build_cell_bounds(sites: DataFrame, level: int) -> DataFrame:
    """Return each non-empty cell at `level` with its parent `cell` and its sites' bounding box."""

    def corner(agg_fn) -> Column:
        return F.struct(*(agg_fn(F.col("at")[axis]).alias(axis) for axis in AXES))

    return sites.groupBy(
        _cell(level - 1).alias("cell"), _cell(level).alias("child")
    ).agg(
        corner(F.min).alias("low"),
        corner(F.max).alias("high"),
        F.min("at").alias("witness"),
    )


def _refine_candidates(candidates: DataFrame, cells: DataFrame) -> DataFrame:
    origin, low, high, sample_site = map(F.col, ("origin", "low", "high", "witness"))
    box_offsets = [
        F.greatest(low[a] - origin[a], origin[a] - high[a], F.lit(0.0)) for a in AXES
    ]
    site_offsets = [sample_site[a] - origin[a] for a in AXES]
    bounds = lookup(candidates, cells, "cell", how="inner").select(
        "point",
        "lat",
        "lng",
        "origin",
        F.col("child").alias("cell"),
        _vector_norm(box_offsets).alias("at_least"),
        F.min(_vector_norm(site_offsets))
        .over(Window.partitionBy("point"))
        .alias("sure"),
    )
    return bounds.filter(F.col("at_least") <= F.col("sure") + DISTANCE_TOLERANCE).drop(
        "at_least", "sure"
    )


def _vector_norm(vector: list[Column]) -> Column:
    return F.sqrt(sum(component * component for component in vector))
