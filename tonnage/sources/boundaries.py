"""Reading and checking the county boundary layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _shape_stats(df: DataFrame, layer: str, name_col: str) -> DataFrame:
    rings = F.col("SHAPE")["rings"]
    sizes = F.transform(rings, F.size)
    closed = F.forall(
        rings,
        lambda r: (F.size(r) >= 4)
        & (F.element_at(r, 1)["x"] == F.element_at(r, -1)["x"])
        & (F.element_at(r, 1)["y"] == F.element_at(r, -1)["y"]),
    )
    return df.select(
        F.lit(layer).alias("layer"),
        "objectid",
        F.col(name_col).alias("name"),
        F.col("SHAPE")["srid"].alias("srid"),
        F.size(rings).alias("n_rings"),
        F.aggregate(sizes, F.lit(0), lambda a, b: a + b).alias("n_vertices"),
        F.coalesce(closed, F.lit(False)).alias("closed"),
    )


def county_boundaries(lookup: DataFrame, display: DataFrame) -> DataFrame:
    """One row per shape of both layers with ring and vertex counts and closure."""
    return _shape_stats(lookup, "lookup", "NAME").unionByName(_shape_stats(display, "display", "name"))


def check_boundaries(stats: DataFrame) -> None:
    """Raise ``ValueError`` when a name repeats within a layer or a shape is not closed."""
    repeated = stats.groupBy("layer", "name").count().where(F.col("count") > 1).select("layer", "name")
    open_shapes = stats.where(~F.col("closed")).select("layer", "name")
    problems = [f"repeated name {r['layer']}:{r['name']}" for r in repeated.collect()]
    problems += [f"shape not closed {r['layer']}:{r['name']}" for r in open_shapes.collect()]
    if problems:
        raise ValueError("boundary layers are not well formed: " + "; ".join(problems))


def shapes_from_geojson(spark: SparkSession, path: str, srid: int) -> DataFrame:
    """``objectid``, ``name`` and ``SHAPE`` of each feature in GeoJSON text with one feature per line.

    Polygons and multi-polygons both become one list of rings, part after part. ``srid`` is the reference system
    that the file is in. A feature without a geometry has a null shape; other kinds of geometry are refused.
    """
    schema = "properties struct<objectid: bigint, name: string>, geometry struct<type: string, coordinates: string>"
    features = spark.read.json(path, schema=schema, mode="FAILFAST")
    # How deeply coordinates are nested depends on the type, so they are read as text first.
    kind, coordinates = F.col("geometry.type"), F.col("geometry.coordinates")
    rings = "array<array<array<double>>>"
    strict = {"mode": "FAILFAST"}
    parts = (
        F.when(kind == "Polygon", F.from_json(coordinates, rings, strict))
        .when(kind == "MultiPolygon", F.flatten(F.from_json(coordinates, f"array<{rings}>", strict)))
        .when(kind.isNotNull(), F.raise_error(F.concat(F.lit("not a polygon: "), kind)))
    )
    points = F.transform(parts, lambda ring: F.transform(ring, lambda p: F.struct(F.get(p, 0).alias("x"), F.get(p, 1).alias("y"))))
    shape = F.when(parts.isNotNull(), F.struct(points.alias("rings"), F.lit(srid).alias("srid")))
    return features.select("properties.objectid", "properties.name", shape.alias("SHAPE"))
