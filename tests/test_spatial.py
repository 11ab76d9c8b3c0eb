"""Projection and point-in-polygon checks against independent computations."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tonnage.functions import title_case
from tonnage.operators import spatial as S

N = S._N
E2 = S.GRS80_F * (2 - S.GRS80_F)
A_RECT = S._RECTIFYING_RADIUS
# Inverse Krüger coefficients beta_1..beta_6 (Karney 2011), used only to check round trips.
BETA = (
    N / 2 - 2 * N**2 / 3 + 37 * N**3 / 96 - N**4 / 360 - 81 * N**5 / 512 + 96199 * N**6 / 604800,
    N**2 / 48 + N**3 / 15 - 437 * N**4 / 1440 + 46 * N**5 / 105 - 1118711 * N**6 / 3870720,
    17 * N**3 / 480 - 37 * N**4 / 840 - 209 * N**5 / 4480 + 5569 * N**6 / 90720,
    4397 * N**4 / 161280 - 11 * N**5 / 504 - 830251 * N**6 / 7257600,
    4583 * N**5 / 161280 - 108847 * N**6 / 3991680,
    20648693 * N**6 / 638668800,
)


def inverse(x: float, y: float) -> tuple[float, float]:
    """UTM 12N metres back to (longitude, latitude) degrees."""
    xi = (y - S.UTM_FALSE_NORTHING) / (S.UTM_SCALE * A_RECT)
    eta = (x - S.UTM_FALSE_EASTING) / (S.UTM_SCALE * A_RECT)
    xp, ep = xi, eta
    for j, b in enumerate(BETA, start=1):
        xp -= b * math.sin(2 * j * xi) * math.cosh(2 * j * eta)
        ep -= b * math.cos(2 * j * xi) * math.sinh(2 * j * eta)
    tau_p = math.sin(xp) / math.hypot(math.sinh(ep), math.cos(xp))
    lam = math.atan2(math.sinh(ep), math.cos(xp))
    e = math.sqrt(E2)
    tau = tau_p
    for _ in range(10):
        sigma = math.sinh(e * math.atanh(e * tau / math.sqrt(1 + tau * tau)))
        tp = tau * math.sqrt(1 + sigma * sigma) - sigma * math.sqrt(1 + tau * tau)
        d = (tau_p - tp) * (1 + (1 - E2) * tau * tau) / ((1 - E2) * math.sqrt(1 + tp * tp) * math.sqrt(1 + tau * tau))
        tau += d
        if abs(d) < 1e-15:
            break
    return math.degrees(lam) + S.UTM12N_CENTRAL_MERIDIAN, math.degrees(math.atan(tau))


def meridian_arc(lat_deg: float) -> float:
    """Meridian distance from the equator by numerical integration."""
    phi = np.linspace(0.0, math.radians(lat_deg), 200001)
    m = S.GRS80_A * (1 - E2) / (1 - E2 * np.sin(phi) ** 2) ** 1.5
    return float(np.trapezoid(m, phi))


def _project(spark, points):
    df = spark.createDataFrame(points, "lon double, lat double")
    return S.project_points(df, "lon", "lat").collect()


def test_central_meridian_matches_meridian_arc(spark):
    rows = _project(spark, [(-111.0, 40.0), (-111.0, 37.0)])
    for r, lat in zip(rows, (40.0, 37.0)):
        assert r["x"] == pytest.approx(500000.0, abs=1e-6)
        assert r["y"] == pytest.approx(S.UTM_SCALE * meridian_arc(lat), abs=0.005)


def test_round_trip_within_the_zone_and_beyond(spark):
    rng = random.Random(7)
    pts = [(-111 + rng.uniform(-6, 6), rng.uniform(30, 48)) for _ in range(200)]
    pts += [(-111 + rng.uniform(-20, 20), rng.uniform(-60, 70)) for _ in range(50)]
    for (lon, lat), r in zip(pts, _project(spark, pts)):
        back_lon, back_lat = inverse(r["x"], r["y"])
        # 1e-8 degrees is about a millimetre.
        assert back_lon == pytest.approx(lon, abs=1e-8) and back_lat == pytest.approx(lat, abs=1e-8)


def test_out_of_range_coordinates_give_null(spark):
    rows = _project(spark, [(-111.0, 95.0), (190.0, 40.0), (None, 40.0)])
    assert all(r["x"] is None and r["y"] is None for r in rows)
    assert all(r["srid"] == S.SRID_UTM12N for r in rows)


def test_polygon_projection_keeps_ring_and_vertex_order(spark):
    ring = [(-112.0, 38.0), (-110.0, 38.0), (-110.0, 39.0), (-112.0, 38.0)]
    shape = {"rings": [[{"x": x, "y": y} for x, y in ring]], "srid": 4326}
    df = spark.createDataFrame([(1, shape)], f"id int, SHAPE {S.POLYGON_TYPE}")
    projected = df.select(S.project_polygon(F.col("SHAPE")).alias("p")).collect()[0]["p"]
    points = _project(spark, ring)
    assert projected["srid"] == S.SRID_UTM12N
    got = [c for v in projected["rings"][0] for c in (v["x"], v["y"])]
    assert got == pytest.approx([c for p in points for c in (p["x"], p["y"])], abs=1e-6)


def _v(x, y):
    return {"x": float(x), "y": float(y)}


def _square(x0, y0, x1, y1):
    return [_v(x0, y0), _v(x1, y0), _v(x1, y1), _v(x0, y1), _v(x0, y0)]


def _even_odd(px, py, rings):
    inside = False
    for ring in rings:
        pts = [(v["x"], v["y"]) for v in ring]
        for (x1, y1), (x2, y2) in zip(pts, pts[1:] + pts[:1]):
            if (y1 > py) != (y2 > py) and px < (x2 - x1) * (py - y1) / (y2 - y1) + x1:
                inside = not inside
    return inside


POLYGONS = [
    ("Holed", {"rings": [_square(0, 0, 10, 10), _square(3, 3, 6, 6)], "srid": 0}),
    ("Two Parts", {"rings": [_square(20, 0, 25, 5), _square(30, 0, 35, 5)], "srid": 0}),
    ("Concave", {"rings": [[_v(40, 0), _v(50, 0), _v(50, 10), _v(45, 2), _v(40, 10), _v(40, 0)]], "srid": 0}),
    ("Overlap", {"rings": [_square(8, 8, 12, 12)], "srid": 0}),
]


def _star(cx, cy, radius, n, seed):
    """A jagged ring around a centre."""
    r = random.Random(seed)
    turns = [(i / n * 2 * math.pi, radius * r.uniform(0.5, 1)) for i in range(n)]
    points = [_v(cx + d * math.cos(t), cy + d * math.sin(t)) for t, d in turns]
    return [*points, points[0]]


# One polygon around everything, and a spot where many small ones crowd.
CROWDED = [("Huge", {"rings": [_star(25, 5, 400, 500, 1), _square(0, 0, 1, 1)], "srid": 0})]
CROWDED += [(f"Lot {i}", {"rings": [_star(7 + i % 9 / 9, 7 + i // 9 / 9, 0.08, 40, i)], "srid": 0}) for i in range(81)]


@pytest.mark.parametrize("layer", [POLYGONS, POLYGONS + CROWDED], ids=["plain", "crowded"])
@pytest.mark.parametrize("cell_edges", [1, 32])
def test_points_in_polygons_match_brute_force(spark, layer, cell_edges):
    rng = random.Random(3)
    pts = [(i, rng.uniform(-2, 52), rng.uniform(-2, 14)) for i in range(400)] + [(i, rng.uniform(6.9, 8.1), rng.uniform(6.9, 8.1)) for i in range(400, 800)]
    pts += [(i, rng.uniform(-400, 450), rng.uniform(-400, 450)) for i in range(800, 900)]
    edge = {(1000, "Holed"), (1001, "Holed"), (1002, "Holed")}
    pts += [(1000, 5.0, 0.0), (1001, 3.0, 4.0), (1002, 10.0, 5.0), (1003, None, 1.0), (1004, 4.5, 4.5), (1005, 9.0, 6.0), (1006, 45.0, 1.0)]
    points = spark.createDataFrame(pts, "pid int, x double, y double")
    polys = spark.createDataFrame(layer, f"name string, SHAPE {S.POLYGON_TYPE}")
    got = S.points_in_polygons(points, polys, "x", "y", eps=1e-9, cell_edges=cell_edges).collect()
    expected = []
    for pid, x, y in pts:
        hits = [] if x is None else [n for n, s in layer if _even_odd(x, y, s["rings"]) and (pid, n) not in edge]
        expected += [(pid, n) for n in hits] or [(pid, "")]
    assert sorted((r["pid"], r["name"] or "") for r in got) == sorted(expected)


def test_grid_cells_hold_their_own_edges(spark):
    polys = spark.createDataFrame(CROWDED, f"name string, SHAPE {S.POLYGON_TYPE}")
    cuts, parts = S.polygon_grid(polys, "SHAPE", 100.0, 1e-9)
    assert cuts.agg(F.max("_cut")).first()[0] > 0
    assert parts.where("name = 'Huge'").agg(F.max(F.size("_edges"))).first()[0] < 100


def test_no_polygons(spark):
    points = spark.createDataFrame([(1, 0.5, 0.5)], "pid int, x double, y double")
    polys = spark.createDataFrame([("Empty", {"rings": [], "srid": 0})], f"name string, SHAPE {S.POLYGON_TYPE}")
    assert [tuple(r) for r in S.points_in_polygons(points, polys, "x", "y").collect()] == [(1, 0.5, 0.5, None)]


def test_reprojection_goes_by_the_stored_srid(spark):
    rng = random.Random(4)
    ring = [(rng.uniform(-117, -105), rng.uniform(30, 48)) for _ in range(50)]
    shape = {"rings": [[_v(*p) for p in ring], [_v(*ring[3])], []], "srid": S.SRID_LONLAT}
    df = spark.createDataFrame([(1, shape), (2, None)], f"id int, SHAPE {S.POLYGON_TYPE}").withColumn("utm", S.reproject_polygon(F.col("SHAPE"), S.SRID_UTM12N))
    moved = df.select("SHAPE", "utm", *[S.reproject_polygon(F.col(c), s).alias(f"{c}_{s}") for c in ("SHAPE", "utm") for s in (S.SRID_LONLAT, S.SRID_UTM12N)])
    row, none = moved.orderBy(F.col("SHAPE").isNull()).collect()
    assert row["SHAPE_4326"] == row["SHAPE"] and row["utm_26912"] == row["utm"] == row["SHAPE_26912"] and row["utm"]["srid"] == S.SRID_UTM12N
    assert row["utm_4326"]["srid"] == S.SRID_LONLAT and [len(r) for r in row["utm_4326"]["rings"]] == [50, 1, 0]
    for (lon, lat), there, back in zip(ring, row["utm"]["rings"][0], row["utm_4326"]["rings"][0]):
        assert (back["x"], back["y"]) == pytest.approx((lon, lat), abs=1e-9)
        assert inverse(there["x"], there["y"]) == pytest.approx((lon, lat), abs=1e-8)
    assert all(none[c] is None for c in moved.columns)


@pytest.mark.parametrize("srid", [3857, None])
def test_unknown_srid_fails_by_name(spark, srid):
    df = spark.createDataFrame([(1, {"rings": [_square(0, 0, 1, 1)], "srid": srid})], f"id int, SHAPE {S.POLYGON_TYPE}")
    with pytest.raises(Exception, match=f"SRID {srid or 'null'}"):
        df.select(S.reproject_polygon(F.col("SHAPE"), S.SRID_UTM12N)).collect()
    with pytest.raises(ValueError, match="SRID 3857"):
        S.reproject_polygon(F.col("SHAPE"), 3857)


def test_title_case_splits_at_every_non_letter(spark):
    df = spark.createDataFrame([("BASIN RIDGE",), ("O'NEIL-X",), ("élan vital",)], "n string")
    assert [r[0] for r in df.select(title_case("n")).collect()] == ["Basin Ridge", "O'Neil-X", "Élan Vital"]


def test_boundary_check_rejects_open_rings_and_repeated_names(spark):
    from tonnage.sources.boundaries import check_boundaries, county_boundaries

    good = {"rings": [_square(0, 0, 1, 1)], "srid": 4326}
    open_ring = {"rings": [_square(0, 0, 1, 1)[:-1]], "srid": 4326}
    lookup = spark.createDataFrame([(1, "A", good), (2, "A", open_ring)], f"objectid long, NAME string, SHAPE {S.POLYGON_TYPE}")
    display = spark.createDataFrame([(1, "A County", good)], f"objectid long, name string, SHAPE {S.POLYGON_TYPE}")
    stats = county_boundaries(lookup, display)
    rows = {(r["layer"], r["objectid"]): r for r in stats.collect()}
    assert rows[("lookup", 1)]["closed"] and not rows[("lookup", 2)]["closed"]
    assert rows[("lookup", 1)]["n_vertices"] == 5 and rows[("display", 1)]["n_rings"] == 1
    with pytest.raises(ValueError, match="repeated name lookup:A"):
        check_boundaries(stats)
