"""Points, polygons, projection and the point-in-polygon join, as column expressions.

Geometries are plain structs:

* point: ``struct<x: double, y: double, srid: int>``
* polygon: ``struct<rings: array<array<struct<x: double, y: double>>>, srid: int>``, rings
  read by the even-odd rule, so holes and separate parts need no special casing.

Projection between longitude/latitude (SRID 4326) and UTM zone 12 north (SRID 26912)
uses the Krüger series to sixth order in the third flattening (Karney, "Transverse
Mercator with an accuracy of a few nanometers", J. Geodesy 85, 2011) on the GRS80
ellipsoid, which is accurate to well under a millimetre within the zone. Datum shifts
between NAD83 and WGS84 are ignored. Everything is a native expression; ring work uses
higher-order functions over arrays.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# GRS80 ellipsoid and the UTM zone 12 north parameters.
GRS80_A = 6378137.0
GRS80_F = 1 / 298.257222101
UTM12N_CENTRAL_MERIDIAN = -111.0
UTM_SCALE = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_FALSE_NORTHING = 0.0
SRID_LONLAT = 4326
SRID_UTM12N = 26912

_N = GRS80_F / (2 - GRS80_F)
_E = 2 * math.sqrt(_N) / (1 + _N)
_RECTIFYING_RADIUS = GRS80_A / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64 + _N**6 / 256)
# Krüger series coefficients alpha_1..alpha_6 (Karney 2011, eq. 35).
_ALPHA = (
    _N / 2 - 2 * _N**2 / 3 + 5 * _N**3 / 16 + 41 * _N**4 / 180 - 127 * _N**5 / 288 + 7891 * _N**6 / 37800,
    13 * _N**2 / 48 - 3 * _N**3 / 5 + 557 * _N**4 / 1440 + 281 * _N**5 / 630 - 1983433 * _N**6 / 1935360,
    61 * _N**3 / 240 - 103 * _N**4 / 140 + 15061 * _N**5 / 26880 + 167603 * _N**6 / 181440,
    49561 * _N**4 / 161280 - 179 * _N**5 / 168 + 6601661 * _N**6 / 7257600,
    34729 * _N**5 / 80640 - 3418889 * _N**6 / 1995840,
    212378941 * _N**6 / 319334400,
)
# The inverse series beta_1..beta_6 (eq. 36), and the series from conformal to geodetic latitude.
_BETA = (
    _N / 2 - 2 * _N**2 / 3 + 37 * _N**3 / 96 - _N**4 / 360 - 81 * _N**5 / 512 + 96199 * _N**6 / 604800,
    _N**2 / 48 + _N**3 / 15 - 437 * _N**4 / 1440 + 46 * _N**5 / 105 - 1118711 * _N**6 / 3870720,
    17 * _N**3 / 480 - 37 * _N**4 / 840 - 209 * _N**5 / 4480 + 5569 * _N**6 / 90720,
    4397 * _N**4 / 161280 - 11 * _N**5 / 504 - 830251 * _N**6 / 7257600,
    4583 * _N**5 / 161280 - 108847 * _N**6 / 3991680,
    20648693 * _N**6 / 638668800,
)
_LATITUDE = (
    2 * _N - 2 * _N**2 / 3 - 2 * _N**3 + 116 * _N**4 / 45,
    7 * _N**2 / 3 - 8 * _N**3 / 5 - 227 * _N**4 / 45,
    56 * _N**3 / 15 - 136 * _N**4 / 35,
    4279 * _N**4 / 630,
)

POINT_TYPE = "struct<x:double,y:double,srid:int>"
POLYGON_TYPE = "struct<rings:array<array<struct<x:double,y:double>>>,srid:int>"


def point(x: Column, y: Column, srid: int) -> Column:
    """A point struct."""
    return F.struct(x.cast("double").alias("x"), y.cast("double").alias("y"), F.lit(srid).alias("srid"))


def fixed_point(x: float, y: float, srid: int) -> Column:
    """The same point on every row (used as a placeholder geometry on tables without one)."""
    return point(F.lit(x), F.lit(y), srid)


def _conformal(lon: Column, lat: Column) -> tuple[Column, Column]:
    """Conformal latitude terms (xi', eta') of the transverse Mercator projection."""
    phi = F.radians(lat)
    dlam = F.radians(lon - F.lit(UTM12N_CENTRAL_MERIDIAN))
    sin_phi = F.sin(phi)
    t = F.sinh(F.atanh(sin_phi) - F.lit(_E) * F.atanh(F.lit(_E) * sin_phi))
    xi = F.atan2(t, F.cos(dlam))
    eta = F.atanh(F.sin(dlam) / F.sqrt(F.lit(1.0) + t * t))
    return xi, eta


def _series(xi: Column, eta: Column) -> tuple[Column, Column]:
    x = eta
    y = xi
    for j, a in enumerate(_ALPHA, start=1):
        x = x + F.lit(a) * F.cos(F.lit(2.0 * j) * xi) * F.sinh(F.lit(2.0 * j) * eta)
        y = y + F.lit(a) * F.sin(F.lit(2.0 * j) * xi) * F.cosh(F.lit(2.0 * j) * eta)
    k = UTM_SCALE * _RECTIFYING_RADIUS
    return F.lit(UTM_FALSE_EASTING) + F.lit(k) * x, F.lit(UTM_FALSE_NORTHING) + F.lit(k) * y


def lonlat_to_utm12n(lon: Column, lat: Column) -> tuple[Column, Column]:
    """(easting, northing) in metres; null outside longitude -180..180 or latitude -90..90."""
    valid = lon.between(-180, 180) & lat.between(-90, 90)
    xi, eta = _conformal(lon, lat)
    x, y = _series(xi, eta)
    return F.when(valid, x), F.when(valid, y)


def project_points(df: DataFrame, lon: str, lat: str, x: str = "x", y: str = "y") -> DataFrame:
    """Add projected ``x``, ``y`` (UTM 12N metres) and ``srid`` to a longitude/latitude table.

    The conformal terms are materialized in a first projection so each is computed once
    per row rather than once per series term.
    """
    xi, eta = _conformal(F.col(lon), F.col(lat))
    valid = F.col(lon).between(-180, 180) & F.col(lat).between(-90, 90)
    staged = df.withColumns({"_xi": F.when(valid, xi), "_eta": F.when(valid, eta)})
    px, py = _series(F.col("_xi"), F.col("_eta"))
    return staged.withColumns({x: px, y: py, "srid": F.lit(SRID_UTM12N)}).drop("_xi", "_eta")


def _map_vertices(shape: Column, srid: int, *steps) -> Column:
    """``shape`` with each vertex struct taken through ``steps``; ring and vertex order are kept."""

    def moved(ring: Column) -> Column:
        for step in steps:
            ring = F.transform(ring, step)
        return ring

    return F.struct(F.transform(shape["rings"], moved).alias("rings"), F.lit(srid).alias("srid"))


def _to_conformal(p: Column) -> Column:
    xi, eta = _conformal(p["x"], p["y"])
    return F.struct(xi.alias("xi"), eta.alias("eta"))


def _to_planar(q: Column) -> Column:
    x, y = _series(q["xi"], q["eta"])
    return F.struct(x.alias("x"), y.alias("y"))


def _from_planar(p: Column) -> Column:
    """Metres to the conformal terms, by the inverse series."""
    k = UTM_SCALE * _RECTIFYING_RADIUS
    xi, eta = (p["y"] - F.lit(UTM_FALSE_NORTHING)) / F.lit(k), (p["x"] - F.lit(UTM_FALSE_EASTING)) / F.lit(k)
    north, east = xi, eta
    for j, b in enumerate(_BETA, start=1):
        north = north - F.lit(b) * F.sin(F.lit(2.0 * j) * xi) * F.cosh(F.lit(2.0 * j) * eta)
        east = east - F.lit(b) * F.cos(F.lit(2.0 * j) * xi) * F.sinh(F.lit(2.0 * j) * eta)
    return F.struct(north.alias("xi"), east.alias("eta"))


def _to_sphere(q: Column) -> Column:
    """The conformal terms to longitude and conformal latitude, in radians."""
    lon = F.atan2(F.sinh(q["eta"]), F.cos(q["xi"]))
    return F.struct(lon.alias("lon"), F.asin(F.sin(q["xi"]) / F.cosh(q["eta"])).alias("chi"))


def _to_lonlat(q: Column) -> Column:
    lat = q["chi"]
    for j, d in enumerate(_LATITUDE, start=1):
        lat = lat + F.lit(d) * F.sin(F.lit(2.0 * j) * q["chi"])
    return F.struct((F.degrees(q["lon"]) + F.lit(UTM12N_CENTRAL_MERIDIAN)).alias("x"), F.degrees(lat).alias("y"))


def project_polygon(shape: Column) -> Column:
    """A longitude/latitude polygon struct with every vertex projected to UTM 12N."""
    return _map_vertices(shape, SRID_UTM12N, _to_conformal, _to_planar)


def unproject_polygon(shape: Column) -> Column:
    """A UTM 12N polygon struct with every vertex as longitude and latitude (error below 1e-9 degrees)."""
    return _map_vertices(shape, SRID_LONLAT, _from_planar, _to_sphere, _to_lonlat)


def reproject_polygon(shape: Column, srid: int) -> Column:
    """``shape`` in the reference system ``srid`` (4326 or 26912), whichever of the two it is stored in.

    The stored SRID decides, shape by shape; one that is already in ``srid`` is returned as it is. Any other
    SRID, or none, fails the query by name. A null shape stays null.
    """
    convert = {SRID_LONLAT: (SRID_UTM12N, unproject_polygon), SRID_UTM12N: (SRID_LONLAT, project_polygon)}
    if srid not in convert:
        raise ValueError(f"cannot reproject shapes to SRID {srid}")
    other, moved = convert[srid]
    stored = F.coalesce(shape["srid"].cast("string"), F.lit("null"))
    unknown = F.raise_error(F.concat(F.lit("cannot reproject a shape stored with SRID "), stored)).cast(POLYGON_TYPE)
    return F.when(shape.isNull(), F.lit(None)).when(shape["srid"] == srid, shape).when(shape["srid"] == other, moved(shape)).otherwise(unknown)


def polygon_edges(rings: Column) -> Column:
    """All edges of all rings as ``struct<x1, y1, x2, y2>``; each ring is closed implicitly."""
    nonempty = F.filter(rings, lambda r: F.size(r) > 0)

    def ring_edges(r: Column) -> Column:
        n = F.size(r)
        return F.transform(
            F.sequence(F.lit(0), n - 1),
            lambda i: F.struct(
                r[i]["x"].alias("x1"),
                r[i]["y"].alias("y1"),
                r[F.pmod(i + 1, n)]["x"].alias("x2"),
                r[F.pmod(i + 1, n)]["y"].alias("y2"),
            ),
        )

    return F.flatten(F.transform(nonempty, ring_edges))


def _on_segment(px: Column, py: Column, e: Column, eps: float) -> Column:
    dx, dy = e["x2"] - e["x1"], e["y2"] - e["y1"]
    rx, ry = px - e["x1"], py - e["y1"]
    len2 = dx * dx + dy * dy
    cross = dx * ry - dy * rx
    dot = rx * dx + ry * dy
    tol = F.lit(eps) * F.sqrt(len2)
    return F.when(len2 == 0, rx * rx + ry * ry <= F.lit(eps * eps)).otherwise(
        (cross * cross <= F.lit(eps * eps) * len2) & (dot >= -tol) & (dot <= len2 + tol)
    )


# Edges that a grid cell should hold at most, and how often the grid and a dense cell of it are cut along each side.
CELL_EDGES = 32
MAX_SIDE, MAX_HALVINGS = 1024, 5
# Edges of a layer whose grid is small enough to be sent to every worker (about 40 bytes each, and each in few cells).
SMALL_LAYER = 100_000
# Cells begin at this fraction of their size, so their borders don't run along edges or through vertices at round numbers.
_SHIFT = 0.3819660112501051


def _crossed_right_of(x: Column, y: Column, e: Column) -> Column:
    """Whether the edge crosses the level ``y`` to the right of ``x``."""
    return ((e["y1"] > y) != (e["y2"] > y)) & (x < (e["x2"] - e["x1"]) * (y - e["y1"]) / (e["y2"] - e["y1"]) + e["x1"])


def _odd(edges: Column, crossed) -> Column:
    """Whether an odd number of ``edges`` is crossed."""
    return F.aggregate(edges, F.lit(False), lambda odd, e: odd != F.coalesce(crossed(e), F.lit(False)))


def _inside(x: Column, y: Column, right: Column, bottom: Column, corner_inside: Column, edges: Column) -> Column:
    """Even-odd rule for a point in a grid cell, given whether the cell's lower right corner is inside.

    The way from the point right to the cell's border and down to the corner crosses only edges of the cell.
    """

    def crossed(e: Column) -> Column:
        across = _crossed_right_of(x, y, e) & ~_crossed_right_of(right, y, e)
        level = (e["y2"] - e["y1"]) * (right - e["x1"]) / (e["x2"] - e["x1"]) + e["y1"]
        down = ((e["x1"] > right) != (e["x2"] > right)) & (level > bottom) & (level <= y)
        return across != down

    return corner_inside != _odd(edges, crossed)


def _meeting(edges: Column, right: Column, bottom: Column, size: Column, eps: float) -> Column:
    """The edges that come within ``eps`` of the cell."""
    half = size / 2 + F.lit(eps)
    cx, cy = right - size / 2, bottom + size / 2

    def meets(e: Column) -> Column:
        dx, dy = e["x2"] - e["x1"], e["y2"] - e["y1"]
        box = (F.abs(e["x1"] + e["x2"] - 2 * cx) <= F.abs(dx) + 2 * half) & (F.abs(e["y1"] + e["y2"] - 2 * cy) <= F.abs(dy) + 2 * half)
        return box & (F.abs(dx * (cy - e["y1"]) - dy * (cx - e["x1"])) <= half * (F.abs(dx) + F.abs(dy)))

    return F.filter(edges, meets)


def _cells(low: Column, high: Column, size: float) -> Column:
    return F.explode(F.sequence(F.floor(low / size - _SHIFT), F.floor(high / size - _SHIFT)))


def polygon_grid(polygons: DataFrame, shape_col: str, size: float, eps: float, cell_edges: int = CELL_EDGES) -> tuple[DataFrame, DataFrame]:
    """A grid index of a polygon layer: how fine each cell is cut, and what each part of a cell holds.

    The first table has a row for each cell (``_ix, _iy``) that a polygon touches, with the number of times it
    is halved (``_cut``), by the number of edges in it. The second has a row for each polygon in each part (``_sx, _sy``), with
    only the edges that meet the part, and whether its lower right corner is inside.
    """
    edges = polygons.withColumn("_edges", polygon_edges(F.col(shape_col)["rings"])).drop(shape_col)
    ends = {f"_{f}{a}": F.expr(f"array_{f}(transform(_edges, e -> {g}(e.{a}1, e.{a}2)))") for a in "xy" for f, g in (("min", "least"), ("max", "greatest"))}
    bottom, right = (F.col("_iy") + _SHIFT) * size, (F.col("_ix") + 1 + _SHIFT) * size
    # First by rows, so that each cell looks at the edges of its row only.
    rows = edges.withColumns(ends).withColumn("_iy", _cells(F.col("_miny") - eps, F.col("_maxy") + eps, size))
    rows = rows.withColumn("_edges", F.filter("_edges", lambda e: (F.least(e["y1"], e["y2"]) <= bottom + size + eps) & (F.greatest(e["y1"], e["y2"]) >= bottom - eps)))
    cells = rows.withColumn("_ix", _cells(F.col("_minx") - eps, F.col("_maxx") + eps, size)).drop(*ends)
    cells = cells.withColumn("_corner", _odd(F.col("_edges"), lambda e: _crossed_right_of(right, bottom, e)))
    cells = cells.withColumn("_edges", _meeting(F.col("_edges"), right, bottom, F.lit(size), eps)).where("_corner or size(_edges) > 0")
    halvings = F.ceil(F.log2(F.sum(F.size("_edges")) / cell_edges) / 2)
    cuts = cells.groupBy("_ix", "_iy").agg(F.greatest(F.lit(0), F.least(F.lit(MAX_HALVINGS), F.coalesce(halvings, F.lit(0)))).cast("int").alias("_cut"))

    n = F.pow(F.lit(2), F.col("_cut")).cast("int")
    part = F.lit(size) / n
    sub_right, sub_bottom = right - size + (F.col("_sx") + 1) * part, bottom + F.col("_sy") * part
    parts = cells.join(cuts, ["_ix", "_iy"]).withColumn("_sx", F.explode(F.sequence(F.lit(0), n - 1))).withColumn("_sy", F.explode(F.sequence(F.lit(0), n - 1)))
    parts = parts.withColumn("_corner", _inside(sub_right, sub_bottom, right, bottom, F.col("_corner"), F.col("_edges")))
    parts = parts.withColumns({"_edges": _meeting(F.col("_edges"), sub_right, sub_bottom, part, eps), "_right": sub_right, "_bottom": sub_bottom})
    return cuts, parts.where("_corner or size(_edges) > 0").drop("_cut")


def points_in_polygons(
    points: DataFrame, polygons: DataFrame, x: str, y: str, shape_col: str = "SHAPE", eps: float = 1e-3, cell_edges: int = CELL_EDGES
) -> DataFrame:
    """Left join of points to every polygon that strictly contains them by the even-odd rule.

    One row per (point, containing polygon); a point in none, within ``eps`` of an edge of all that surround it, or with a null
    coordinate, appears once with null polygon columns. Points and polygons must share a planar
    coordinate system.

    Each point looks up its grid cell, then the part of the cell it lies in, and is tested against the edges there. Neither a
    layer with a huge polygon nor one with a dense spot makes a cell long to test, and both joins are on equal keys, so Spark can
    split a cell that holds many points.
    """
    box = polygons.select(F.explode(polygon_edges(F.col(shape_col)["rings"])).alias("e")).agg(
        F.count("*").alias("n"), *[F.expr(f"{f}({g}(e.{a}1, e.{a}2))").alias(f"{f}_{a}") for a in "xy" for f, g in (("min", "least"), ("max", "greatest"))]
    ).first()
    extent = max(box["max_x"] - box["min_x"], box["max_y"] - box["min_y"]) if box["n"] else 0.0
    side = min(MAX_SIDE, math.ceil(math.sqrt(box["n"] / cell_edges))) or 1
    size = extent / side or 1.0
    cuts, parts = polygon_grid(polygons, shape_col, size, eps, cell_edges)
    if box["n"] <= SMALL_LAYER:
        cuts, parts = F.broadcast(cuts), F.broadcast(parts)

    px, py = F.col(x), F.col(y)
    placed = points.withColumns({"_px": px / size - _SHIFT, "_py": py / size - _SHIFT}).withColumns({"_pix": F.floor("_px"), "_piy": F.floor("_py")})
    placed = placed.join(cuts, (F.col("_pix") == F.col("_ix")) & (F.col("_piy") == F.col("_iy")), "left").drop("_ix", "_iy")
    n = F.pow(F.lit(2), F.col("_cut"))
    placed = placed.withColumns({"_psx": F.floor((F.col("_px") - F.col("_pix")) * n), "_psy": F.floor((F.col("_py") - F.col("_piy")) * n)})
    same = [F.col(f"_p{c}") == F.col(f"_{c}") for c in ("ix", "iy", "sx", "sy")]
    on_edge = F.exists("_edges", lambda e: _on_segment(px, py, e, eps))
    inside = _inside(px, py, F.col("_right"), F.col("_bottom"), F.col("_corner"), F.col("_edges")) & ~on_edge
    joined = placed.join(parts, same[0] & same[1] & same[2] & same[3] & inside, "left")
    return joined.select(*points.columns, *[c for c in polygons.columns if c != shape_col])
