"""Points, great-circle distance and the grid keys used by radius joins.

A point is a pair of DOUBLE columns ``lat`` and ``lng`` in degrees. Distances are
metres on a sphere. The grid cuts 3-D space into cubes whose side is twice the
search radius, so a point's ±radius box touches at most two cubes per axis; a
chord is never longer than its arc, so no in-range pair is missed, and poles and
the antimeridian need no special case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres and the place-matching radius (100 m, inclusive).
EARTH_RADIUS_M = 6_371_009.0
PLACE_RADIUS_M = 100.0

# A decimal number as it may appear in a "lat,lng" text.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def valid_point(lat: Column, lng: Column) -> Column:
    """True when both parts are finite and within the lat/lng ranges."""
    return (
        lat.isNotNull()
        & lng.isNotNull()
        & ~F.isnan(lat)
        & ~F.isnan(lng)
        & (F.abs(lat) <= 90.0)
        & (F.abs(lng) <= 180.0)
    )


def parse_latlng(text: Column) -> Column:
    """'lat,lng' text to STRUCT<ok, lat, lng>; lat and lng are null unless ok.

    The text must hold exactly two comma-separated decimals (spaces around them are
    allowed), each finite, with |lat| <= 90 and |lng| <= 180.
    """
    parts = F.split(text, ",", -1)
    a = F.trim(F.get(parts, 0))
    b = F.trim(F.get(parts, 1))
    lat = F.when(a.rlike(_DECIMAL), a.try_cast("double"))
    lng = F.when(b.rlike(_DECIMAL), b.try_cast("double"))
    ok = text.isNotNull() & (F.size(parts) == 2) & valid_point(lat, lng)
    ok = F.coalesce(ok, F.lit(False))
    return F.struct(
        ok.alias("ok"),
        F.when(ok, lat).alias("lat"),
        F.when(ok, lng).alias("lng"),
    )


def distance_m(lat1: Column, lng1: Column, lat2: Column, lng2: Column, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres by the haversine formula."""
    dlat = F.radians(lat2 - lat1)
    dlng = F.radians(lng2 - lng1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2.0 * radius_m) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def _xyz(lat: Column, lng: Column, radius_m: float) -> tuple[Column, Column, Column]:
    la, lo = F.radians(lat), F.radians(lng)
    return (
        F.lit(radius_m) * F.cos(la) * F.cos(lo),
        F.lit(radius_m) * F.cos(la) * F.sin(lo),
        F.lit(radius_m) * F.sin(la),
    )


def home_cell(lat: Column, lng: Column, search_m: float = PLACE_RADIUS_M, radius_m: float = EARTH_RADIUS_M) -> Column:
    """The cube that holds a point: STRUCT<cx, cy, cz> of BIGINT."""
    side = 2.0 * search_m
    x, y, z = _xyz(lat, lng, radius_m)
    return F.struct(
        F.floor(x / side).alias("cx"), F.floor(y / side).alias("cy"), F.floor(z / side).alias("cz")
    )


def nearby_cells(lat: Column, lng: Column, search_m: float = PLACE_RADIUS_M, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Every cube that the ±search box around a point touches (at most eight)."""
    side = 2.0 * search_m
    x, y, z = _xyz(lat, lng, radius_m)

    def span(v: Column) -> Column:
        return F.array_distinct(F.array(F.floor((v - search_m) / side), F.floor((v + search_m) / side)))

    return F.flatten(
        F.transform(
            span(x),
            lambda cx: F.flatten(
                F.transform(
                    span(y),
                    lambda cy: F.transform(span(z), lambda cz: F.struct(cx.alias("cx"), cy.alias("cy"), cz.alias("cz"))),
                )
            ),
        )
    )
