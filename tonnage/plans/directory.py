"""Directory sites: filtering, placing in counties, report overlay and the facility layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import title_case, utc_midnight
from ..operators.overlay import MATCHES, conflicts, overlay_non_null
from ..operators.spatial import (
    SRID_LONLAT,
    SRID_UTM12N,
    point,
    points_in_polygons,
    project_points,
    reproject_polygon,
)

OPEN_STATUSES = ("Open", "OPEN")
CONTACT_COLUMNS = ("website", "phone_no_", "accept_material_dropped_off_by_", "facility_name")
TONNAGE_COLUMNS = ("tons_of_material_diverted_from_", "tons_recycled_at_recycle_fac")
MRF_TYPE = ("Recycling Facility - MRF", "Recycling Facility")


def _usable(c: str) -> F.Column:
    return F.col(c).isNotNull() & (F.col(c) != 0)


def located_sites(sites: DataFrame) -> DataFrame:
    """Sites with non-null, non-zero coordinates. Swapped or out-of-state ones are not checked."""
    return sites.where(_usable("latitude") & _usable("longitude"))


def open_located_sites(sites: DataFrame) -> DataFrame:
    """Located sites whose status is exactly 'Open' or 'OPEN'."""
    return located_sites(sites).where(F.col("status").isin(*OPEN_STATUSES))


def site_points_utm(open_sites: DataFrame) -> DataFrame:
    """Each open located site's point projected to UTM 12N (null outside valid ranges)."""
    base = open_sites.select("row_id", "longitude", "latitude")
    return project_points(base, "longitude", "latitude")


def county_shapes_utm(lookup: DataFrame) -> DataFrame:
    """The county lookup layer in UTM 12N, from whichever reference system each shape is stored in."""
    return reproject_layer(lookup.select("objectid", "NAME", "SHAPE"), SRID_UTM12N)


def reproject_layer(layer: DataFrame, srid: int) -> DataFrame:
    """A boundary layer with its shapes in the reference system ``srid``; fails on shapes in an unknown one."""
    return layer.withColumn("SHAPE", reproject_polygon(F.col("SHAPE"), srid))


def placed_sites(open_sites: DataFrame, shapes_utm: DataFrame) -> DataFrame:
    """Open located sites with ``county_name``: one row per county strictly containing the
    site, or one row with a null county.

    The site rows themselves go through the point-in-polygon join (projected coordinates
    are dropped afterwards), so no second join back to the sites is needed. County names
    are title-cased on the small county table before the join.
    """
    counties = shapes_utm.select(title_case("NAME").alias("county_name"), "SHAPE")
    projected = project_points(open_sites, "longitude", "latitude", "_x", "_y").drop("srid")
    placed = points_in_polygons(projected, counties, "_x", "_y", "SHAPE")
    return placed.drop("_x", "_y")


def site_county(points_utm: DataFrame, shapes_utm: DataFrame) -> DataFrame:
    """One row per (site, county strictly containing it); one null-county row otherwise."""
    counties = shapes_utm.select(title_case("NAME").alias("county_name"), "SHAPE")
    placed = points_in_polygons(points_utm.select("row_id", "x", "y"), counties, "x", "y", "SHAPE")
    return placed.select("row_id", "county_name")


def directory_rejects(sites: DataFrame, placed: DataFrame) -> DataFrame:
    """Directory lines left out of the facility layer or not placed, with sorted reasons.

    ``placed`` is :func:`placed_sites` of the open located sites. A site left out by the
    open-and-located filter gets its filter reasons; an open located site can only be
    rejected for lacking a county, which shows as its single null-county row. The two
    parts are disjoint, so the result is a union of two filters with no join.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    checks = [
        ("no_coordinates", lat.isNull() | lon.isNull()),
        ("not_open", ~F.coalesce(F.col("status").isin(*OPEN_STATUSES), F.lit(False))),
        ("zero_coordinates", F.coalesce(lat == 0, F.lit(False)) | F.coalesce(lon == 0, F.lit(False))),
    ]
    reasons = F.array_sort(F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks]), lambda x: x.isNotNull()))
    cols = ["row_id", "sheet", "id_", "status", "latitude", "longitude"]
    left_out = sites.select(*cols, reasons.alias("reasons")).where(F.size("reasons") > 0)
    unplaced = placed.where(F.col("county_name").isNull()).select(*cols, F.array(F.lit("no_county")).alias("reasons"))
    return left_out.unionByName(unplaced)


def facility_layer_rejects(sites: DataFrame, placed: DataFrame, summary: DataFrame, year: int) -> DataFrame:
    """Directory lines that the published layer leaves out or shows incomplete, with every reason.

    ``placed`` is :func:`placed_sites` of the open located sites. Those are published, perhaps without a
    county, without tonnage in ``year``, or with the sheet's contact details because several ``summary`` rows match.
    """
    columns = ["row_id", "sheet", "id_", "facility_name", "status", "latitude", "longitude"]
    usable = F.coalesce(_usable("latitude") & _usable("longitude"), F.lit(False))
    is_open = F.coalesce(F.col("status").isin(*OPEN_STATUSES), F.lit(False))
    left_out = sites.where(~(usable & is_open)).select(*columns, F.lit(False).alias("published"), F.lit(None).cast("string").alias("county_name"))
    # A site in overlapping counties has a row for each.
    shown = placed.dropDuplicates(["row_id"]).select(*columns, F.lit(True).alias("published"), "county_name")
    tonnage = F.coalesce(*[F.col(c) for c in TONNAGE_COLUMNS])
    reports = summary.where((F.col("data_year") == year) & F.col("id_").isNotNull()).groupBy("id_").agg(F.count("*").alias("summary_rows"), F.count(tonnage).alias("with_tonnage"))
    rows = left_out.unionByName(shown).join(reports, "id_", "left").na.fill(0, ["summary_rows", "with_tonnage"])
    checks = {
        "no_coordinates": ~usable,
        "no_county": F.col("published") & F.col("county_name").isNull(),
        "no_tonnage": F.col("published") & (F.col("sheet") == "Facilities") & (F.col("with_tonnage") == 0),
        "not_open": ~is_open,
        "overlay_conflict": F.col("published") & (F.col("summary_rows") > 1),
    }
    reasons = F.array_compact(F.array(*[F.when(check, name) for name, check in checks.items()]))
    return rows.select(*columns, "published", reasons.alias("reasons"), "summary_rows").where(F.size("reasons") > 0)


def overlaid_sites(sited: DataFrame, summary: DataFrame, year: int) -> DataFrame:
    """Sites with the year's report tonnage and report contact details, and in ``n_updates`` the
    number of summary rows that each one matches."""
    return overlay_non_null(sited, summary.where(F.col("data_year") == year), "id_", CONTACT_COLUMNS, TONNAGE_COLUMNS)


def overlay_conflicts(overlaid: DataFrame) -> DataFrame:
    """Short ids with several summary rows, whose sites keep their sheet contact details."""
    return conflicts(overlaid, "id_")


def directory_tonnage_overlay(sited: DataFrame, summary: DataFrame, year: int) -> tuple[DataFrame, DataFrame]:
    """:func:`overlaid_sites` without the match count, and the conflicts."""
    overlaid = overlaid_sites(sited, summary, year)
    return overlaid.drop(MATCHES), overlay_conflicts(overlaid)


def facility_layer(overlaid: DataFrame, layer_fields: list[str], run_date) -> DataFrame:
    """The published facility layer.

    Columns: those of ``overlaid`` that the layer has, in layer order; then
    ``type_filter`` (MRF folded into 'Recycling Facility'), ``last_updated`` (the run date
    at midnight UTC) and ``SHAPE`` (the site point in SRID 4326).
    """
    derived = {"type_filter", "last_updated", "SHAPE"}
    present = [f for f in layer_fields if f in overlaid.columns and f not in derived]
    ftype = F.col("facility_type")
    return overlaid.select(
        *present,
        F.when(ftype == MRF_TYPE[0], F.lit(MRF_TYPE[1])).otherwise(ftype).alias("type_filter"),
        utc_midnight(run_date).alias("last_updated"),
        point(F.col("longitude"), F.col("latitude"), SRID_LONLAT).alias("SHAPE"),
    )


def directory_report_mismatch(sites: DataFrame, summary: DataFrame, year: int) -> DataFrame:
    """Ids on one side only: directory ids without a summary row in ``year`` (site_only)
    and summary ids of that year without a directory line (report_only), with counts."""
    site_n = sites.where(F.col("id_").isNotNull()).groupBy("id_").agg(F.count(F.lit(1)).alias("_sites"))
    report_n = (
        summary.where((F.col("data_year") == year) & F.col("id_").isNotNull())
        .groupBy("id_")
        .agg(F.count(F.lit(1)).alias("_reports"))
    )
    both = site_n.join(report_n, on="id_", how="full")
    return both.where(F.col("_sites").isNull() | F.col("_reports").isNull()).select(
        "id_",
        F.when(F.col("_reports").isNull(), F.lit("site_only")).otherwise(F.lit("report_only")).alias("side"),
        F.coalesce(F.col("_sites"), F.col("_reports")).alias("n"),
    )
