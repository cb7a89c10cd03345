"""Convert State Plane coordinates to degrees (Snyder, "Map Projections: A Working Manual", 1987)."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each iteration adds more than two digits of precision to the latitude.
_LATITUDE_ITERATIONS = 7


@dataclass(frozen=True)
class LambertProjection:
    """A Lambert conformal conic projection of the northern hemisphere, in degrees and metres.

    Defaults to the city's zone on the GRS 80 ellipsoid, with coordinates in US survey feet.
    """

    parallels: tuple[float, float] = (40 + 40 / 60, 41 + 2 / 60)
    origin_latitude: float = 40 + 10 / 60
    origin_longitude: float = -74.0
    origin_easting: float = 300_000.0
    origin_northing: float = 0.0
    semi_major_axis: float = 6_378_137.0
    flattening: float = 1 / 298.257222101
    metres_per_unit: float = 1200 / 3937

    def to_degrees(self, easting: Column, northing: Column) -> tuple[Column, Column]:
        """Convert projected coordinates to latitude and longitude. Latitude is null at the pole."""
        south, north = self.parallels
        cone_constant = math.log(self._radius(south) / self._radius(north)) / (
            self._isometric(north) - self._isometric(south)
        )
        rho_equator = (
            self._radius(south)
            / cone_constant
            * math.exp(cone_constant * self._isometric(south))
        )
        rho_origin = rho_equator * math.exp(
            -cone_constant * self._isometric(self.origin_latitude)
        )

        # Coordinates relative to the apex of the cone.
        dx = easting * self.metres_per_unit - self.origin_easting
        dy = rho_origin - (northing * self.metres_per_unit - self.origin_northing)
        isometric_lat = -F.ln(F.hypot(dx, dy) / rho_equator) / cone_constant
        sin_lat = F.lit(0.0)
        for _ in range(_LATITUDE_ITERATIONS):
            sin_lat = F.tanh(
                isometric_lat
                + self._eccentricity * F.atanh(self._eccentricity * sin_lat)
            )
        return (
            F.degrees(F.asin(sin_lat)),
            self.origin_longitude + F.degrees(F.atan2(dx, dy)) / cone_constant,
        )

    @property
    def _eccentricity(self) -> float:
        return math.sqrt(self.flattening * (2 - self.flattening))

    def _radius(self, latitude: float) -> float:
        """Return the radius of the parallel at the given latitude."""
        lat_radians = math.radians(latitude)
        return (
            self.semi_major_axis
            * math.cos(lat_radians)
            / math.sqrt(1 - (self._eccentricity * math.sin(lat_radians)) ** 2)
        )

    def _isometric(self, latitude: float) -> float:
        sin_lat = math.sin(math.radians(latitude))
        return math.atanh(sin_lat) - self._eccentricity * math.atanh(
            self._eccentricity * sin_lat
        )
