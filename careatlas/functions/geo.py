"""Geospatial expressions for map projection, bounding-box checks and distances."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan,
    atan2,
    cos,
    degrees,
    hypot,
    lit,
    nanvl,
    radians,
    rint,
    sin,
    sqrt,
    when,
)

from careatlas.functions.columns import ColumnOrName, as_column, reusable

EARTH_RADIUS_KM = 6371.0

# Bounding box of mainland France and Corsica, in degrees (inclusive).
MAINLAND_LATITUDES = (41.0, 52.0)
MAINLAND_LONGITUDES = (-5.0, 10.0)


@dataclass(frozen=True)
class ConicProjection:
    """A Lambert conformal conic projection with two northern standard parallels, in degrees and metres.

    The formulas follow Snyder, *Map Projections: A Working Manual* (USGS, 1987), chapter 15. Latitude uses
    Krüger's series in the third flattening, which is accurate to double precision and needs no iteration.
    """

    semi_major_axis: float
    eccentricity: float
    standard_parallels: tuple[float, float]
    origin_latitude: float
    origin_longitude: float
    false_easting: float
    false_northing: float

    def _parallel_radius(self, latitude: float) -> float:
        phi = math.radians(latitude)
        return (
            self.semi_major_axis
            * math.cos(phi)
            / math.sqrt(1 - (self.eccentricity * math.sin(phi)) ** 2)
        )

    def _isometric_latitude(self, latitude: float) -> float:
        sin_phi = math.sin(math.radians(latitude))
        return math.atanh(sin_phi) - self.eccentricity * math.atanh(
            self.eccentricity * sin_phi
        )

    @property
    def cone_constant(self) -> float:
        """Degrees of projected angle per degree of longitude."""
        south, north = self.standard_parallels
        log_radius_ratio = math.log(
            self._parallel_radius(south) / self._parallel_radius(north)
        )
        return log_radius_ratio / (
            self._isometric_latitude(north) - self._isometric_latitude(south)
        )

    def distance_from_pole(self, latitude: float) -> float:
        """Return the radius, in metres, of the projected parallel at ``latitude``."""
        parallel = self.standard_parallels[0]
        isometric_delta = self._isometric_latitude(parallel) - self._isometric_latitude(
            latitude
        )
        return (
            self._parallel_radius(parallel)
            / self.cone_constant
            * math.exp(self.cone_constant * isometric_delta)
        )

    @property
    def latitude_series(self) -> tuple[float, ...]:
        """Coefficients of sin 2χ, sin 4χ, ... for converting conformal latitude χ to geodetic latitude."""
        axis_ratio = math.sqrt(1 - self.eccentricity**2)
        n = (1 - axis_ratio) / (1 + axis_ratio)
        return (
            2 * n - 2 / 3 * n**2 - 2 * n**3 + 116 / 45 * n**4 + 26 / 45 * n**5,
            7 / 3 * n**2 - 8 / 5 * n**3 - 227 / 45 * n**4 + 2704 / 315 * n**5,
            56 / 15 * n**3 - 136 / 35 * n**4 - 1262 / 105 * n**5,
            4279 / 630 * n**4 - 332 / 35 * n**5,
            4174 / 315 * n**5,
        )


# The published parameters of EPSG:2154, on the GRS80 ellipsoid.
LAMBERT_93 = ConicProjection(
    semi_major_axis=6378137.0,
    eccentricity=0.0818191910428158,
    standard_parallels=(44.0, 49.0),
    origin_latitude=46.5,
    origin_longitude=3.0,
    false_easting=700000.0,
    false_northing=6600000.0,
)


@reusable
def to_degrees(
    x: ColumnOrName, y: ColumnOrName, projection: ConicProjection = LAMBERT_93
) -> tuple[Column, Column]:
    """Convert a projected point to ``(longitude, latitude)``. Zero means unknown in the extracts and yields nulls."""
    x, y = as_column(x), as_column(y)
    pole_northing = projection.false_northing + projection.distance_from_pole(
        projection.origin_latitude
    )
    east_offset = x - projection.false_easting
    south_offset = pole_northing - y

    raw_longitude = (
        projection.origin_longitude
        + degrees(atan2(east_offset, south_offset)) / projection.cone_constant
    )
    longitude = raw_longitude - 360 * rint(raw_longitude / 360)

    radius_ratio = hypot(east_offset, south_offset) / projection.distance_from_pole(0)
    conformal_lat = math.pi / 2 - 2 * atan(
        F.pow(radius_ratio, 1 / projection.cone_constant)
    )
    terms = [
        coeff * sin(2 * k * conformal_lat)
        for k, coeff in enumerate(projection.latitude_series, 1)
    ]
    latitude = degrees(sum(terms, conformal_lat))

    is_known = (x != 0) & (y != 0)
    return when(is_known, longitude), when(is_known, latitude)


def has_coordinates(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    return as_column(latitude).isNotNull() & as_column(longitude).isNotNull()


def is_in_mainland(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    latitude = as_column(latitude)
    longitude = as_column(longitude)
    return latitude.between(*MAINLAND_LATITUDES) & longitude.between(
        *MAINLAND_LONGITUDES
    )


@reusable
def distance_km(
    latitude: ColumnOrName,
    longitude: ColumnOrName,
    to_latitude: ColumnOrName,
    to_longitude: ColumnOrName,
) -> Column:
    """Return the great-circle distance between two points, or null if any coordinate is null."""
    phi = radians(latitude)
    to_phi = radians(to_latitude)
    delta_lam = radians(to_longitude) - radians(longitude)
    haversine = (
        sin((to_phi - phi) / 2) ** 2 + cos(phi) * cos(to_phi) * sin(delta_lam / 2) ** 2
    )
    # For antipodal points, floating-point error can push the haversine slightly above 1.
    half_angle = nanvl(asin(sqrt(F.abs(haversine))), lit(math.pi / 2))
    return 2 * EARTH_RADIUS_KM * half_angle


@reusable
def position_km(
    latitude: ColumnOrName, longitude: ColumnOrName
) -> tuple[Column, Column, Column]:
    """Return Earth-centred Cartesian coordinates, which are continuous at the antimeridian and the poles."""
    phi = radians(latitude)
    lam = radians(longitude)
    parallel_radius = EARTH_RADIUS_KM * cos(phi)
    return (
        parallel_radius * cos(lam),
        parallel_radius * sin(lam),
        EARTH_RADIUS_KM * sin(phi),
    )
