"""Coordinates from the text of a point, such as ``SRID=4326;POINT(-73.98 40.75)``.

Coordinates stay exact decimals until an area is found, so a point on the edge of a
grid cell never slips into the neighbouring one.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"(-?[0-9]{1,3}(?:\.[0-9]{1,15})?)"
# The whole text must be a point; \z, unlike $, does not allow for a final line break.
POINT_TEXT = rf"(?i)\A(?:SRID=[0-9]+;)?POINT *\({_NUMBER} +{_NUMBER}\)\z"
# Three digits before the point and fifteen after it.
_COORDINATE = "decimal(18,15)"
EARTH_RADIUS_KM = 6371.0


def point_coordinates(text: Column | str) -> tuple[Column, Column]:
    """x and y of a point as exact decimals; both null for any other text."""
    column = F.col(text) if isinstance(text, str) else text
    x, y = (F.nullif(F.regexp_extract(column, POINT_TEXT, group), F.lit("")).cast(_COORDINATE) for group in (1, 2))
    return x, y


def grid_number(coordinate: Column, cells_per_degree: int) -> Column:
    """The number of the grid cell that a coordinate lies in: rounded down, also below zero."""
    return F.floor(coordinate * F.lit(cells_per_degree)).cast("int")


def great_circle_km(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """The distance of two points on a sphere; x is the longitude and y the latitude, in degrees.

    Swapping the points gives exactly the same number.
    """
    along, across = (F.sin(F.radians(b.cast("double") - a.cast("double")) / 2) for a, b in ((y1, y2), (x1, x2)))
    narrowing = F.cos(F.radians(y1.cast("double"))) * F.cos(F.radians(y2.cast("double")))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(along * along + narrowing * across * across, F.lit(1.0))))
