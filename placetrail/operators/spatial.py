"""Radius joins on the sphere without comparing every pair.

One side is keyed by the cube that holds each point; the other side is exploded to
the (at most eight) cubes that its ±radius box touches. An equi-join on the cube
followed by the exact great-circle test then finds exactly the pairs within range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetrail.functions.geo import EARTH_RADIUS_M, PLACE_RADIUS_M, distance_m, home_cell, nearby_cells

CELL = ["cx", "cy", "cz"]


def with_home_cell(df: DataFrame, lat: str, lng: str, search_m: float = PLACE_RADIUS_M) -> DataFrame:
    cell = home_cell(F.col(lat), F.col(lng), search_m)
    return df.select("*", *[cell.getField(c).alias(c) for c in CELL])


def with_nearby_cells(df: DataFrame, lat: str, lng: str, search_m: float = PLACE_RADIUS_M) -> DataFrame:
    cells = df.select("*", F.explode(nearby_cells(F.col(lat), F.col(lng), search_m)).alias("_cell"))
    return cells.select(*df.columns, *[F.col("_cell").getField(c).alias(c) for c in CELL])


def within(
    probes: DataFrame,
    targets: DataFrame,
    probe_point: tuple[str, str],
    target_point: tuple[str, str],
    search_m: float = PLACE_RADIUS_M,
    radius_m: float = EARTH_RADIUS_M,
    distance_col: str | None = None,
) -> DataFrame:
    """Every (probe, target) pair at most ``search_m`` metres apart, inclusive.

    Column names of the two sides must not clash, apart from the point columns,
    which are used as given.
    """
    p = with_nearby_cells(probes, *probe_point, search_m=search_m)
    t = with_home_cell(targets, *target_point, search_m=search_m)
    joined = p.join(t, CELL).drop(*CELL)
    d = distance_m(F.col(probe_point[0]), F.col(probe_point[1]), F.col(target_point[0]), F.col(target_point[1]), radius_m)
    out = joined.where(d <= search_m)
    if distance_col:
        out = out.withColumn(distance_col, d)
    return out


def radius_pairs(points: DataFrame, id_col: str, lat: str, lng: str, search_m: float = PLACE_RADIUS_M,
                 radius_m: float = EARTH_RADIUS_M) -> DataFrame:
    """All unordered pairs (a < b) of distinct points within range, with the distance in metres."""
    a = points.select(F.col(id_col).alias("id_a"), F.col(lat).alias("lat_a"), F.col(lng).alias("lng_a"))
    b = points.select(F.col(id_col).alias("id_b"), F.col(lat).alias("lat_b"), F.col(lng).alias("lng_b"))
    pairs = within(a, b, ("lat_a", "lng_a"), ("lat_b", "lng_b"), search_m, radius_m, distance_col="metres")
    return pairs.where(F.col("id_a") < F.col("id_b")).select("id_a", "id_b", "metres")


def nearest_within(
    probes: DataFrame,
    targets: DataFrame,
    probe_key: str,
    probe_point: tuple[str, str],
    target_point: tuple[str, str],
    tie_break: str,
    keep: list[str],
    search_m: float = PLACE_RADIUS_M,
) -> DataFrame:
    """For each probe, the nearest target in range (ties by ``tie_break``); one row per probe
    that has any target in range, holding ``keep`` columns of the winner."""
    pairs = within(probes.select(probe_key, *probe_point), targets, probe_point, target_point, search_m,
                   distance_col="_d")
    best = F.min(F.struct(F.col("_d"), F.col(tie_break), *[F.col(c) for c in keep if c != tie_break]))
    return pairs.groupBy(probe_key).agg(best.alias("_w")).select(
        probe_key, *[F.col("_w").getField(c).alias(c) for c in [tie_break] + [k for k in keep if k != tie_break]]
    )
