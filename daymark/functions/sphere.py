"""Great-circle distances on a spherical Earth. Coordinates are in degrees and distances in kilometres."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    cos,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_KM = 6371.0


def _cos_latitude(latitude: Column) -> Column:
    """Compute the cosine of the latitude, returning exactly 0 at the poles so longitude has no effect there."""
    return sin(radians(90 - F.abs(latitude)))


def _haversine(degrees: Column) -> Column:
    return F.pow(sin(radians(degrees) / 2), 2)


def longitude_gap(longitude: Column, bbox: Column) -> Column:
    """Return the smallest longitude difference to the bounding box in degrees, wrapping at the antimeridian."""
    direct_gap = greatest(
        bbox["min_lng"] - longitude, longitude - bbox["max_lng"], lit(0.0)
    )
    wrapped_gap = 360 - greatest(
        bbox["max_lng"] - longitude, longitude - bbox["min_lng"]
    )
    return least(direct_gap, wrapped_gap)


def distance_to_box(latitude: Column, lng_gap: Column, bbox: Column) -> Column:
    """Compute the minimum distance from a point to a bounding box, given its latitude and ``longitude_gap``.

    The closest point lies on the box's nearest meridian, either at the foot of the perpendicular or at a corner.
    """
    projected_lat = F.degrees(
        atan2(sin(radians(latitude)), _cos_latitude(latitude) * cos(radians(lng_gap)))
    )
    clamped_lat = least(
        greatest(
            when(lng_gap == 0, latitude).otherwise(projected_lat), bbox["min_lat"]
        ),
        bbox["max_lat"],
    )
    lng_term = _cos_latitude(latitude) * _haversine(lng_gap)
    candidate_lats = (clamped_lat, bbox["min_lat"], bbox["max_lat"])
    min_haversine = least(
        *(
            _haversine(lat - latitude) + _cos_latitude(lat) * lng_term
            for lat in candidate_lats
        ),
        lit(1.0)
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(min_haversine))
