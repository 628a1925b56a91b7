"""Coordinate shifts between WGS-84, GCJ-02 and BD-09, as column expressions.

Inputs and outputs are degrees. The shift is defined only inside a bounding
box around China (bounds included); the converters leave points outside it
unchanged. Every formula is built from Spark's ``sin``, ``cos``, ``sqrt``,
``atan2`` and ``abs``, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ellipsoid semi-major axis (metres) and eccentricity squared used by GCJ-02.
GCJ_A = 6378245.0
GCJ_EE = 0.00669342162296594323
# Constant of the BD-09 shift: pi * 3000 / 180.
BD_K = math.pi * 3000.0 / 180.0

# Bounding box of the shift: longitude 72.004..137.8347, latitude 0.8293..55.8271.
MIN_LON, MAX_LON = 72.004, 137.8347
MIN_LAT, MAX_LAT = 0.8293, 55.8271

PI = math.pi


def out_of_region(lat: Column, lon: Column) -> Column:
    """True outside the box, false inside (bounds are inside), null if either is null."""
    inside = lon.between(MIN_LON, MAX_LON) & lat.between(MIN_LAT, MAX_LAT)
    return F.when(lat.isNull() | lon.isNull(), F.lit(None).cast("boolean")).otherwise(~inside)


def _ripple(u: Column) -> Column:
    return 20.0 * F.sin(6.0 * PI * u) + 20.0 * F.sin(2.0 * PI * u)


def _north(u: Column, v: Column) -> Column:
    waves = _ripple(u) + 20.0 * F.sin(PI * v) + 40.0 * F.sin(PI * v / 3.0) + 160.0 * F.sin(PI * v / 12.0) + 320.0 * F.sin(PI * v / 30.0)
    return -100.0 + 2.0 * u + 3.0 * v + 0.2 * v * v + 0.1 * u * v + 0.2 * F.sqrt(F.abs(u)) + waves * 2.0 / 3.0


def _east(u: Column, v: Column) -> Column:
    waves = _ripple(u) + 20.0 * F.sin(PI * u) + 40.0 * F.sin(PI * u / 3.0) + 150.0 * F.sin(PI * u / 12.0) + 300.0 * F.sin(PI * u / 30.0)
    return 300.0 + u + 2.0 * v + 0.1 * u * u + 0.1 * u * v + 0.1 * F.sqrt(F.abs(u)) + waves * 2.0 / 3.0


def wgs84_to_gcj02(lat: Column, lon: Column) -> tuple[Column, Column]:
    """GCJ-02 (lat, lon) of a WGS-84 point, applied regardless of the box."""
    u = lon - 105.0
    v = lat - 35.0
    phi = lat * PI / 180.0
    m = 1.0 - GCJ_EE * F.sin(phi) * F.sin(phi)
    gcj_lat = lat + _north(u, v) * 180.0 * m * F.sqrt(m) / (GCJ_A * (1.0 - GCJ_EE) * PI)
    gcj_lon = lon + _east(u, v) * 180.0 * F.sqrt(m) / (GCJ_A * F.cos(phi) * PI)
    return gcj_lat, gcj_lon


def gcj02_to_bd09(lat: Column, lon: Column) -> tuple[Column, Column]:
    """BD-09 (lat, lon) of a GCJ-02 point."""
    z = F.sqrt(lon * lon + lat * lat) + 0.00002 * F.sin(BD_K * lat)
    theta = F.atan2(lat, lon) + 0.000003 * F.cos(BD_K * lon)
    return z * F.sin(theta) + 0.006, z * F.cos(theta) + 0.0065


def wgs84_to_bd09(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """BD-09 (lat, lon) inside the box, the input unchanged outside, and the out-of-box flag."""
    gcj_lat, gcj_lon = wgs84_to_gcj02(lat, lon)
    bd_lat, bd_lon = gcj02_to_bd09(gcj_lat, gcj_lon)
    outside = out_of_region(lat, lon)
    return (
        F.when(outside, lat).otherwise(bd_lat),
        F.when(outside, lon).otherwise(bd_lon),
        outside,
    )
