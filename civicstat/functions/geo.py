"""Point geometry and bounding boxes on plain longitude/latitude columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINT_TYPE = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.ArrayType(T.DoubleType())),
    ]
)


@dataclass(frozen=True)
class Box:
    """An inclusive latitude/longitude box in degrees (EPSG:4326)."""

    south: float
    north: float
    west: float
    east: float


# The city's extent, used as the default box.
CITY_BOX = Box(south=40.49, north=40.92, west=-74.26, east=-73.69)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def point(lon: Column | str, lat: Column | str) -> Column:
    """GeoJSON-style point ``{type: 'Point', coordinates: [lon, lat]}``; NULL if either is NULL."""
    lon, lat = _col(lon), _col(lat)
    value = F.struct(
        F.lit("Point").alias("type"),
        F.array(lon.cast("double"), lat.cast("double")).alias("coordinates"),
    )
    return F.when(lon.isNotNull() & lat.isNotNull(), value).cast(POINT_TYPE)


def within_box(lat: Column | str, lon: Column | str, box: Box = CITY_BOX) -> Column:
    """Inclusive bounding-box test; NULL coordinates are not inside."""
    lat, lon = _col(lat), _col(lon)
    return F.coalesce(
        lat.between(box.south, box.north) & lon.between(box.west, box.east), F.lit(False)
    )
