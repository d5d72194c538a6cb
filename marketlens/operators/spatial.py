"""Distance joins on latitude and longitude, as grid-bucketed equi-joins.

Every point is put in one grid cell; a probing point expands to the few cells that can hold
a point within the radius. The equi-join on cells then replaces a cross join, and the exact
haversine filter runs only on those candidates. Cells are ``radius`` tall; their width in
longitude is fixed, and the probe widens its span by 1 / cos(latitude) (the exact largest
longitude difference on a sphere), wrapping at +-180 degrees.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.geo import EARTH_RADIUS_KM, haversine_km

_KM_PER_DEGREE = EARTH_RADIUS_KM * math.pi / 180.0


def _cells(radius_km: float) -> tuple[float, int, float]:
    dlat = radius_km / _KM_PER_DEGREE
    nlon = max(1, int(360.0 / dlat))
    return dlat, nlon, 360.0 / nlon


def cell_of(lat: Column, lon: Column, radius_km: float) -> tuple[Column, Column]:
    dlat, nlon, dlon = _cells(radius_km)
    return (F.floor(lat / dlat).cast("long"),
            F.pmod(F.floor((lon + 180.0) / dlon).cast("long"), F.lit(nlon)))


def probe_cells(lat: Column, lon: Column, radius_km: float) -> Column:
    """Array of (lat_cell, lon_cell) structs that may hold points within ``radius_km``."""
    dlat, nlon, dlon = _cells(radius_km)
    angle = radius_km / EARTH_RADIUS_KM
    lat_cell, lon_cell = cell_of(lat, lon, radius_km)
    top = F.least(F.lit(89.999999), F.abs(lat) + F.lit(dlat))
    ratio = F.lit(math.sin(angle)) / F.cos(F.radians(top))
    span = F.when(ratio >= 1, F.lit(180.0)).otherwise(F.degrees(F.asin(ratio)))
    k = F.least(F.ceil(span / dlon).cast("long") + 1, F.lit(nlon // 2 + 1))
    lon_offsets = F.sequence(-k, k)
    lat_offsets = F.array(F.lit(-1), F.lit(0), F.lit(1)).cast("array<long>")
    cells = F.flatten(F.transform(lat_offsets, lambda dy: F.transform(
        lon_offsets, lambda dx: F.struct((lat_cell + dy).alias("lat_cell"),
                                         F.pmod(lon_cell + dx, F.lit(nlon)).alias("lon_cell")))))
    return F.array_distinct(cells)


def pairs_within(probe: DataFrame, build: DataFrame, radius_km: float) -> DataFrame:
    """(id, other, km) for every probe point and different build point within the radius.

    Both sides have columns (id, lat, lon); extra build columns are carried along.
    """
    b_lat, b_lon = cell_of(F.col("lat"), F.col("lon"), radius_km)
    b = build.select(*[F.col(c).alias(f"o_{c}") for c in build.columns],
                     b_lat.alias("lat_cell"), b_lon.alias("lon_cell"))
    p = probe.select("*", F.explode(probe_cells(F.col("lat"), F.col("lon"), radius_km))
                     .alias("cell")).select("*", "cell.lat_cell", "cell.lon_cell").drop("cell")
    j = p.join(b, ["lat_cell", "lon_cell"]).where(F.col("id") != F.col("o_id"))
    km = haversine_km(F.col("lat"), F.col("lon"), F.col("o_lat"), F.col("o_lon"))
    return j.withColumn("km", km).where(F.col("km") <= radius_km).drop("lat_cell", "lon_cell")
