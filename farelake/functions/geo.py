"""Coordinate parsing and geodesic distances. Points are structs of `lat` and `lon` in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    atan,
    atan2,
    coalesce,
    concat,
    cos,
    format_string,
    get,
    hypot,
    lit,
    printf,
    radians,
    rint,
    sequence,
    sin,
    struct,
    tan,
    transform,
    try_divide,
    when,
)

from farelake.functions.binding import ColumnOrName, as_column, let
from farelake.functions.numbers import DECIMAL_NUMBER
from farelake.functions.text import regexp_extract_or_null

# WGS-84 ellipsoid parameters.
EQUATORIAL_RADIUS_KM = 6378.137
FLATTENING = 1 / 298.257223563
POLAR_RADIUS_KM = EQUATORIAL_RADIUS_KM * (1 - FLATTENING)
POLE_TO_POLE_KM = 20003.931459

MAX_ITERATIONS = 200
CONVERGENCE_TOLERANCE_RAD = 1e-12
POINT_PATTERN = rf"^\s*({DECIMAL_NUMBER})\s*,\s*({DECIMAL_NUMBER})\s*\z"


def make_point(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Build a point struct. Return null if either coordinate is null or out of range."""
    lat, lon = as_column(lat), as_column(lon)
    return when(
        (F.abs(lat) <= 90) & (F.abs(lon) <= 180),
        struct(lat.alias("lat"), lon.alias("lon")),
    )


def parse_point(text: ColumnOrName) -> Column:
    """Parse a 'lat, lon' string into a point. Return null for invalid input."""
    return make_point(
        *(
            regexp_extract_or_null(text, POINT_PATTERN, group).try_cast("double")
            for group in (1, 2)
        )
    )


def format_point(point: ColumnOrName) -> Column:
    """Format a point as 'lat, lon', using the shortest round-trip representation of each coordinate."""
    point = as_column(point)
    return concat(
        _format_coordinate(point["lat"]), lit(", "), _format_coordinate(point["lon"])
    )


def _format_coordinate(degrees: Column) -> Column:
    candidates = transform(
        sequence(lit(1), lit(17)),
        lambda digits: printf(format_string("%%.%dg", digits), degrees),
    )
    lossless = F.filter(candidates, lambda text: text.try_cast("double") == degrees)
    return when(degrees == rint(degrees), degrees.cast("string")).otherwise(
        get(lossless, 0)
    )


def geodesic_km(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the WGS-84 geodesic distance in kilometres, rounded to two decimals, or null if either point is null.

    Uses the inverse method of Vincenty (1975). It does not converge for nearly antipodal points, all over
    19,900 km apart; these fall back to a spherical approximation, accurate to 0.2%. The iteration is expensive,
    so apply it to distinct pairs of points and join the result back.
    """
    start, end = as_column(start), as_column(end)
    ends = struct(
        _reduced_latitude(start["lat"]).alias("first"),
        _reduced_latitude(end["lat"]).alias("second"),
        radians(end["lon"] - start["lon"]).alias("apart"),
    )
    return when(
        start.isNotNull() & end.isNotNull(), F.round(let(ends, _vincenty_distance), 2)
    )


def _reduced_latitude(degrees: Column) -> Column:
    return atan((1 - FLATTENING) * tan(radians(degrees)))


def _vincenty_distance(ends: Column) -> Column:
    def refine_arc(arc: Column, _: Column) -> Column:
        longitude = ends["apart"] + _longitude_correction(arc)
        next_arc = let(
            longitude,
            lambda value: _auxiliary_arc(ends, value, F.abs(value - arc["longitude"])),
        )
        return when(arc["moved"] < CONVERGENCE_TOLERANCE_RAD, arc).otherwise(next_arc)

    initial_arc = _auxiliary_arc(ends, ends["apart"], lit(math.inf))
    return aggregate(
        sequence(lit(1), lit(MAX_ITERATIONS)),
        initial_arc,
        refine_arc,
        lambda arc: when(
            arc["moved"] < CONVERGENCE_TOLERANCE_RAD, _arc_length_km(arc)
        ).otherwise(initial_arc["angle"] * (POLE_TO_POLE_KM / math.pi)),
    )


def _auxiliary_arc(ends: Column, longitude: Column, residual: Column) -> Column:
    """Compute the great-circle arc between the endpoints on the auxiliary sphere, `longitude` radians apart.

    In the result, `heading` is the sine of the azimuth at the equator, `tilt` is that azimuth's squared cosine,
    and `middle` is the cosine of twice the angle from the equator to the arc's midpoint.
    """
    sin1 = sin(ends["first"])
    cos1 = cos(ends["first"])
    sin2 = sin(ends["second"])
    cos2 = cos(ends["second"])
    cos2_sin_lon = cos2 * sin(longitude)
    cos2_cos_lon = cos2 * cos(longitude)
    sin_sigma = hypot(cos2_sin_lon, cos1 * sin2 - sin1 * cos2_cos_lon)
    cos_sigma = sin1 * sin2 + cos1 * cos2_cos_lon
    sin_alpha = coalesce(try_divide(cos1 * cos2_sin_lon, sin_sigma), lit(0.0))
    cos_sq_alpha = 1 - sin_alpha**2
    cos_2sigma_m = coalesce(
        cos_sigma - try_divide(2 * sin1 * sin2, cos_sq_alpha), lit(0.0)
    )
    return struct(
        longitude.alias("longitude"),
        residual.alias("moved"),
        atan2(sin_sigma, cos_sigma).alias("angle"),
        sin_alpha.alias("heading"),
        cos_sq_alpha.alias("tilt"),
        cos_2sigma_m.alias("middle"),
    )


def _longitude_correction(arc: Column) -> Column:
    """Return the arc's longitude span on the auxiliary sphere minus its span on the ellipsoid."""
    sigma = arc["angle"]
    cos_sq_alpha = arc["tilt"]
    cos_2sigma_m = arc["middle"]
    c = FLATTENING / 16 * cos_sq_alpha * (4 + FLATTENING * (4 - 3 * cos_sq_alpha))
    periodic_term = (
        c * sin(sigma) * (cos_2sigma_m + c * cos(sigma) * (2 * cos_2sigma_m**2 - 1))
    )
    return (1 - c) * FLATTENING * arc["heading"] * (sigma + periodic_term)


def _arc_length_km(arc: Column) -> Column:
    sigma, cos_2sigma_m = arc["angle"], arc["middle"]
    u2 = arc["tilt"] * ((EQUATORIAL_RADIUS_KM / POLAR_RADIUS_KM) ** 2 - 1)
    a = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    b = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    third_order = (
        b / 6 * cos_2sigma_m * (4 * sin(sigma) ** 2 - 3) * (4 * cos_2sigma_m**2 - 3)
    )
    delta_sigma = (
        b
        * sin(sigma)
        * (
            cos_2sigma_m
            + b / 4 * (cos(sigma) * (2 * cos_2sigma_m**2 - 1) - third_order)
        )
    )
    return POLAR_RADIUS_KM * a * (sigma - delta_sigma)
