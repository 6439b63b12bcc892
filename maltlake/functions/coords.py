"""Coordinate parsing and great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

EARTH_RADIUS_KM = 6371.0

# A decimal numeral: optional sign, digits, optional point and digits, optional exponent.
DECIMAL_NUMERAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_numeral(c: str | Column) -> Column:
    return _col(c).rlike(DECIMAL_NUMERAL)


def parse_coordinate(c: str | Column, to: T.DataType = T.FloatType(), fill: float | None = 0.0) -> Column:
    """NULL becomes ``fill``; a decimal numeral is cast to ``to``; any other text is NULL.

    The fill comes before the cast, so unparseable text ('', 'n/a', '12,5') ends
    as NULL rather than the fill value.
    """
    x = _col(c)
    parsed = F.when(is_decimal_numeral(x), x.try_cast(to))
    if fill is None:
        return parsed
    return F.when(x.isNull(), F.lit(fill).cast(to)).otherwise(parsed)


def usable_position(lat: str | Column = "LATITUDE", lon: str | Column = "LONGITUDE") -> Column:
    """Both present, not the 0.0/0.0 placeholder, and inside the valid ranges."""
    la, lo = _col(lat), _col(lon)
    return (
        la.isNotNull()
        & lo.isNotNull()
        & ~((la == 0.0) & (lo == 0.0))
        & la.between(-90.0, 90.0)
        & lo.between(-180.0, 180.0)
    )


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km between two positions given in degrees."""
    p1, p2 = F.radians(lat1.cast("double")), F.radians(lat2.cast("double"))
    dp = p2 - p1
    dl = F.radians(lon2.cast("double")) - F.radians(lon1.cast("double"))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
