"""Lambert azimuthal equal-area geometry of an event grid, as Column expressions.

A catalog row carries its projection as text (``+lat_0=... +lon_0=... +a=...``),
corner coordinates and the grid's size in metres and pixels. Pixel ``(0, 0)`` is
the projected lower-left corner itself and row 0 is the southern edge.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def proj_number(proj: str | Column, key: str) -> Column:
    """The number after ``+key=`` in a projection string, decimals kept; NULL if absent."""
    text = F.regexp_extract(_c(proj), rf"\+{key}=([-+0-9.eE]+)", 1)
    return F.when(text != "", text).try_cast("double")


def laea_forward(lon: str | Column, lat: str | Column, lon0: str | Column, lat0: str | Column,
                 radius: str | Column) -> tuple[Column, Column]:
    """Projected metres ``(X, Y)`` of a longitude/latitude in degrees."""
    lam, phi = F.radians(_c(lon)), F.radians(_c(lat))
    lam0, phi0 = F.radians(_c(lon0)), F.radians(_c(lat0))
    d = lam - lam0
    k = _c(radius) * F.sqrt(2.0 / (1.0 + F.sin(phi0) * F.sin(phi) + F.cos(phi0) * F.cos(phi) * F.cos(d)))
    x = k * F.cos(phi) * F.sin(d)
    y = k * (F.cos(phi0) * F.sin(phi) - F.sin(phi0) * F.cos(phi) * F.cos(d))
    return x, y


def laea_inverse(x_m: str | Column, y_m: str | Column, lon0: str | Column, lat0: str | Column,
                 radius: str | Column) -> tuple[Column, Column]:
    """Longitude and latitude in degrees of projected metres; the centre at ``rho = 0``."""
    u, v = _c(x_m) / _c(radius), _c(y_m) / _c(radius)
    phi0 = F.radians(_c(lat0))
    rho = F.hypot(u, v)
    c = 2.0 * F.asin(rho / 2.0)
    lat = F.asin(F.cos(c) * F.sin(phi0) + v * F.sin(c) * F.cos(phi0) / rho)
    lon_off = F.atan2(u * F.sin(c), rho * F.cos(phi0) * F.cos(c) - v * F.sin(phi0) * F.sin(c))
    at_centre = rho == 0
    lat_deg = F.when(at_centre, _c(lat0).cast("double")).otherwise(F.degrees(lat))
    lon_deg = F.when(at_centre, _c(lon0).cast("double")).otherwise(_c(lon0) + F.degrees(lon_off))
    return lon_deg, lat_deg


def projection_columns(proj: str = "proj") -> list[Column]:
    """``lat_0``, ``lon_0`` and ``radius`` parsed from the projection text."""
    return [
        proj_number(proj, "lat_0").alias("lat_0"),
        proj_number(proj, "lon_0").alias("lon_0"),
        proj_number(proj, "a").alias("radius"),
    ]


def grid_columns() -> list[Column]:
    """Pixel size and projected origin; needs ``lat_0``, ``lon_0``, ``radius`` and the catalog columns."""
    x0, y0 = laea_forward("llcrnrlon", "llcrnrlat", "lon_0", "lat_0", "radius")
    return [
        (F.col("width_m") / F.col("size_x")).alias("pixel_w"),
        (F.col("height_m") / F.col("size_y")).alias("pixel_h"),
        x0.alias("x0"),
        y0.alias("y0"),
    ]


#: Side of the cells, in degrees, that places are sorted into for joins on nearness.
CELL = 5
ROUND = 360 // CELL


def place_cell(lon: str | Column, lat: str | Column) -> Column:
    """Number of the cell that holds a point; any turn of the globe counts."""
    lam, phi = F.radians(_c(lon)), F.radians(_c(lat))
    north = F.degrees(F.asin(F.sin(phi)))
    east = F.degrees(F.atan2(F.cos(phi) * F.sin(lam), F.cos(phi) * F.cos(lam)))
    return F.floor((north + 90) / CELL) * ROUND + F.pmod(F.floor((east + 180) / CELL), F.lit(ROUND))


def grid_cells(lon_0: float, lat_0: float, radius: float, x0: float, y0: float, width: float, height: float) -> list[int]:
    """Cells that together hold every point of a grid; none if part of its geometry is unknown.

    They cover the circle around the grid. The projection shortens a way by no more than it
    does at the grid's far end.
    """
    x, y, reach = (x0 + width / 2) / radius, (y0 + height / 2) / radius, math.hypot(width, height) / 2 / radius
    rho = math.hypot(x, y)
    if not rho + reach < 2:  # as far as the other side of the globe, or unknown
        return [] if math.isnan(rho + reach) else list(range(ROUND * (180 // CELL + 1)))
    angle = reach / math.sqrt(1 - ((rho + reach) / 2) ** 2) + 1e-6
    c, phi0 = 2 * math.asin(rho / 2), math.radians(lat_0)
    up, across = (y / rho, x / rho) if rho else (0.0, 0.0)
    phi = math.asin(max(-1.0, min(1.0, math.cos(c) * math.sin(phi0) + up * math.sin(c) * math.cos(phi0))))
    lon = lon_0 + math.degrees(math.atan2(across * math.sin(c), math.cos(phi0) * math.cos(c) - up * math.sin(phi0) * math.sin(c)))
    side = 180.0 if abs(phi) + angle >= math.pi / 2 else math.degrees(math.asin(min(1.0, math.sin(angle) / math.cos(phi))))
    rows = range(math.floor((max(-90.0, math.degrees(phi - angle)) + 90) / CELL), math.floor((min(90.0, math.degrees(phi + angle)) + 90) / CELL) + 1)
    columns = {k % ROUND for k in range(math.floor((lon - side + 180) / CELL), math.floor((lon + side + 180) / CELL) + 1)}
    return [row * ROUND + column for row in rows for column in sorted(columns)]


@F.pandas_udf(T.ArrayType(T.LongType()))
def grid_cells_udf(lon_0: pd.Series, lat_0: pd.Series, radius: pd.Series, x0: pd.Series, y0: pd.Series, width: pd.Series, height: pd.Series) -> pd.Series:
    return pd.Series([grid_cells(*grid) for grid in zip(lon_0, lat_0, radius, x0, y0, width, height, strict=True)], dtype=object)
