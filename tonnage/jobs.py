"""Entry points: one function per job, each taking ``(spark, source_dir)``.

``source_dir`` is a folder holding one Parquet table per input name
(``facility_reports``, ``sheet_rows``, ``sheet_headers``, ``county_lookup``,
``county_display``, ``layer_fields``). Run parameters come from the session
(``spark.tonnage.runDate``, ``spark.tonnage.publicationYear``); see :mod:`tonnage.session`.

Each job reads only the report measures it needs, so the Parquet scan is pruned to
those columns, and the accepted-revision filter is pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from . import fields as FD
from .plans import counties as C
from .plans.activity import approx_active_facilities as active_facilities
from .plans import directory as D
from .plans import facilities as FA
from .plans import materials as M
from .plans import monitoring as MO
from .plans import reports as R
from .plans import validation as V
from .plans.runs import publish_alone, refresh, run_validation, write_quarantine
from .session import (
    OUTPUT_DIR_CONF,
    PUBLISH_DIR_CONF,
    QUARANTINE_DIR_CONF,
    new_run_dir,
    publication_year,
    run_date,
    table_path,
    work_dir,
)
from .sources.boundaries import check_boundaries
from .sources.boundaries import county_boundaries as boundary_stats
from .sources.directory import directory_sites as read_directory_sites
from .sources.reports import accepted_revisions, field_check, read_reports, with_measure_map


def _reports(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_reports(spark, table_path(source_dir, "facility_reports"))


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


CONTACT_TEXTS = [FD.NAME, FD.PHONE, FD.WEBSITE, FD.DROP_OFF]


def _latest(
    spark: SparkSession, source_dir: str, measures: list[str] | None, texts: list[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    raw = _reports(spark, source_dir)
    return raw, R.latest_revisions(raw, measures, texts)


# Reports -------------------------------------------------------------------------------


def report_field_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every field the jobs need and whether the export has it; fails naming all missing."""
    return field_check(spark, _reports(spark, source_dir).schema)


def share_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The export's county share columns, then the out-of-state share, with labels."""
    return R.share_columns(spark, _reports(spark, source_dir))


def material_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published label of each material column of the recycled and composted sets."""
    return M.material_labels(spark, _reports(spark, source_dir))


def scan_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted annual report revisions with the facility id lifted out and all measures."""
    return R.scan_reports(_reports(spark, source_dir))


def _quarantine_root(spark: SparkSession) -> str:
    return spark.conf.get(QUARANTINE_DIR_CONF, None) or f"{work_dir(spark)}/quarantine"


def report_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revisions the summaries leave out or cannot read, with every reason, written to
    their own quarantine table."""
    rejected = R.report_rejects(_reports(spark, source_dir))
    return write_quarantine(spark, rejected, _quarantine_root(spark), "report_rejects")


def dedupe_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest accepted revision per facility and year text."""
    return R.dedupe_latest(_reports(spark, source_dir))


def duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facilities with several accepted revisions for a year, and those years."""
    return R.duplicate_report(accepted_revisions(_reports(spark, source_dir), [], []))


def latest_per_facility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each facility's most recent latest revision: its current name and contact details."""
    _, latest = _latest(spark, source_dir, [], CONTACT_TEXTS)
    return R.latest_per_facility(latest)


def short_id_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Short facility ids that several facility ids map to."""
    return R.short_id_collisions(accepted_revisions(_reports(spark, source_dir), [], []))


def drop_null_year_facilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest revisions of facilities that have no latest revision without a year."""
    raw = _reports(spark, source_dir)
    measures = FD.measure_columns(raw.schema)
    kept = R.drop_null_year_facilities(R.latest_revisions(raw, measures))
    return with_measure_map(kept, measures)


def require_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the comparison year and the year before among dated latest revisions."""
    _, latest = _latest(spark, source_dir, [], [])
    return R.require_periods(latest, V.comparison_year(run_date(spark)))


def facility_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods of unchanged name and classification per facility."""
    return MO.facility_history(_reports(spark, source_dir))


def measure_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures that are negative or far above the facility's other years."""
    raw = _reports(spark, source_dir)
    measures = FD.measure_columns(raw.schema)
    return MO.measure_outliers(R.latest_revisions(raw, measures, [FD.NAME]), measures)


def overdue_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facilities that reported the year before the comparison year but not yet that year."""
    raw, latest = _latest(spark, source_dir, list(dict.fromkeys([*FD.DIVERSION_COLUMNS, FD.LANDFILLED])), [FD.NAME, FD.PHONE, FD.WEBSITE])
    return MO.overdue_reports(raw, latest, _sites(spark, source_dir), V.comparison_year(run_date(spark)))


def filing_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """How complete each report year was at its validation dates."""
    raw = _reports(spark, source_dir)
    return MO.filing_progress(raw, raw.schema)


# Counties and state --------------------------------------------------------------------


def _county_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _reports(spark, source_dir)
    latest = R.latest_revisions(raw, C.county_measures(raw.schema), [])
    return C.county_summary(latest, raw.schema)


def county_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tons per year text and share column, allocated by the reports' percentage shares."""
    raw = _reports(spark, source_dir)
    latest = R.latest_revisions(raw, C.county_measures(raw.schema), [])
    return C.county_allocation(latest, raw.schema)


def county_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """County, out-of-state and Statewide tons, diverted total and recycling rate per year."""
    return _county_summary(spark, source_dir)


def statewide_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """In-state totals per year with diverted total and rate recomputed from the sums."""
    return C.statewide_metrics(_county_summary(spark, source_dir))


def recovery_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly uncontaminated share of material received for recycling."""
    _, latest = _latest(spark, source_dir, C.recovery_measures(), [])
    return C.recovery_rate(latest)


def statewide_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the statewide table: totals, recycling and recovery rates, placeholder point."""
    raw = _reports(spark, source_dir)
    measures = list(dict.fromkeys(C.county_measures(raw.schema) + C.recovery_measures()))
    latest = R.latest_revisions(raw, measures, [])
    summary = C.statewide_summary(C.statewide_metrics(C.county_summary(latest, raw.schema)), C.recovery_rate(latest))
    return publish_alone(spark, _publish_root(spark), "statewide", summary)


def county_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the county summary with each county's display shape."""
    layer = C.county_layer(_county_summary(spark, source_dir), _table(spark, source_dir, "county_display"))
    return publish_alone(spark, _publish_root(spark), "counties", layer)


def county_share_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum of county and out-of-state shares per dated latest revision, and its gap to 100."""
    raw = _reports(spark, source_dir)
    _, latest = _latest(spark, source_dir, FD.share_columns(raw.schema), [])
    return C.county_share_totals(latest, raw.schema)


def approx_active_facilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct facilities reporting a positive share per county and year."""
    raw = _reports(spark, source_dir)
    _, latest = _latest(spark, source_dir, FD.share_columns(raw.schema), [])
    return active_facilities(latest, raw.schema)


def release_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each county's figures at their release and now."""
    raw = _reports(spark, source_dir)
    return MO.release_restatements(raw, raw.schema)


def county_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each facility's part in its counties' and the statewide change since the year before."""
    schema, year, latest = _compared(spark, source_dir, C.county_measures, [FD.NAME])
    return MO.county_change_drivers(latest, schema, year)


def county_waste_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tons per year from the county they come from to the county that handles them."""
    raw = _reports(spark, source_dir)
    shapes = D.county_shapes_utm(_table(spark, source_dir, "county_lookup"))
    placed = D.placed_sites(D.located_sites(_sites(spark, source_dir)), shapes)
    return MO.county_waste_flows(R.latest_revisions(raw, C.county_measures(raw.schema), []), raw.schema, placed)


# Facilities ----------------------------------------------------------------------------


def facility_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipal tons and recycling rate per facility report and year."""
    _, latest = _latest(spark, source_dir, FA.facility_metric_measures(), [FD.NAME])
    return FA.facility_metrics(latest)


def facility_tons_diverted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tons diverted from landfills and tons recycled per year and facility."""
    _, latest = _latest(spark, source_dir, list(FD.DIVERSION_COLUMNS), [FD.NAME])
    return FA.facility_tons_diverted(latest)


def facility_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published facility summary with current names and contact details."""
    _, latest = _latest(spark, source_dir, list(FD.DIVERSION_COLUMNS), CONTACT_TEXTS)
    return FA.facility_summary(latest)


# Materials -----------------------------------------------------------------------------


def _published_materials(spark: SparkSession, name: str, materials: DataFrame) -> DataFrame:
    written = publish_alone(spark, _publish_root(spark), name, M.publishable(materials))
    return written.select("year_", "material", "amount", written["percent_"].alias("percent"))


def materials_recycled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the weighted recycled material tons and fractions per year."""
    _, latest = _latest(spark, source_dir, M.material_measures("recycled"), [FD.CLASSIFICATION])
    return _published_materials(spark, "materials_recycled", M.materials_recycled(latest))


def materials_composted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the weighted composted material tons and fractions per year."""
    _, latest = _latest(spark, source_dir, M.material_measures("composted"), [FD.CLASSIFICATION])
    return _published_materials(spark, "materials_composted", M.materials_composted(latest))


def material_amounts_by_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weighted material tons and fractions per year, classification and set."""
    _, latest = _latest(spark, source_dir, M.material_measures(), [FD.CLASSIFICATION])
    return M.material_amounts_by_class(latest)


# Validation ----------------------------------------------------------------------------


def _compared(spark: SparkSession, source_dir: str, measures, texts: list[str]) -> tuple[StructType, int, DataFrame]:
    """The export's schema, the comparison year and the latest revisions with what a comparison reads.

    Fails when the year or the one before has no reports; keeping the latest revisions never removes a
    year, so the accepted rows show that.
    """
    raw = _reports(spark, source_dir)
    year = V.comparison_year(run_date(spark))
    R.check_periods(R.require_periods(accepted_revisions(raw, [], []), year))
    return raw.schema, year, R.latest_revisions(raw, list(dict.fromkeys(measures(raw.schema))), texts)


def _compared_facilities(spark: SparkSession, source_dir: str, shares: bool = True) -> tuple[StructType, int, DataFrame]:
    def measures(schema: StructType) -> list[str]:
        return [*FA.facility_metric_measures(), *(FD.county_share_columns(schema) if shares else [])]

    schema, year, latest = _compared(spark, source_dir, measures, [FD.NAME, FD.CLASSIFICATION])
    return schema, year, V.facility_comparison_rows(R.drop_null_year_facilities(latest), schema, year, shares)


def facility_metric_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facility metric comparison between the comparison year and the year before."""
    _, year, rows = _compared_facilities(spark, source_dir, shares=False)
    return V.facility_metric_yoy(rows, year)


def facility_share_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facility county-share comparison, one row per facility entity and county."""
    schema, year, rows = _compared_facilities(spark, source_dir)
    return V.facility_share_yoy(rows, schema, year)


def facility_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide facility comparison: metrics and every county share, four columns each."""
    schema, year, rows = _compared_facilities(spark, source_dir)
    return V.facility_yoy(rows, schema, year)


def county_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    """County, out-of-state and Statewide comparison."""
    schema, year, latest = _compared(spark, source_dir, C.county_measures, [])
    return V.county_yoy(C.county_summary(latest, schema), year)


def state_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    """In-state statewide comparison as one row."""
    schema, year, latest = _compared(spark, source_dir, C.county_measures, [])
    return V.state_yoy(C.statewide_metrics(C.county_summary(latest, schema)), year)


def _validation(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    out_dir = spark.conf.get(OUTPUT_DIR_CONF, None) or new_run_dir(spark, "validation")
    return run_validation(spark, _reports(spark, source_dir), run_date(spark), out_dir)


def validation_changes_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """All comparisons of a validation run in one long table; also writes the wide CSV."""
    return _validation(spark, source_dir)["long"]


def validation_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The validation run: wide comparison report, written as a dated CSV with header."""
    return _validation(spark, source_dir)["wide"]


# Publishing ----------------------------------------------------------------------------


def _publish_root(spark: SparkSession) -> str:
    return spark.conf.get(PUBLISH_DIR_CONF, None) or f"{work_dir(spark)}/published"


def refresh_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly refresh: rebuild and publish the five tables from one snapshot; audit rows."""
    return refresh(spark, source_dir, _publish_root(spark), run_date(spark), publication_year(spark))


# Directory and spatial -----------------------------------------------------------------


def _sites(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_directory_sites(
        spark, _table(spark, source_dir, "sheet_rows"), _table(spark, source_dir, "sheet_headers")
    )


def directory_sites(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both directory sheets as one typed site table."""
    return _sites(spark, source_dir)


def open_located_sites(spark: SparkSession, source_dir: str) -> DataFrame:
    """Directory sites that are open and have usable coordinates."""
    return D.open_located_sites(_sites(spark, source_dir))


def site_points_utm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open located sites projected to UTM zone 12 north."""
    return D.site_points_utm(D.open_located_sites(_sites(spark, source_dir)))


def county_shapes_utm(spark: SparkSession, source_dir: str) -> DataFrame:
    """County lookup polygons projected to UTM zone 12 north."""
    return D.county_shapes_utm(_table(spark, source_dir, "county_lookup"))


def county_boundaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both boundary layers' shapes with ring and vertex counts; fails when malformed."""
    stats = boundary_stats(_table(spark, source_dir, "county_lookup"), _table(spark, source_dir, "county_display"))
    check_boundaries(stats)
    return stats


def _placed(spark: SparkSession, source_dir: str, open_sites: DataFrame) -> DataFrame:
    return D.placed_sites(open_sites, D.county_shapes_utm(_table(spark, source_dir, "county_lookup")))


def site_county(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each open located site with the county containing it (null when none)."""
    points = D.site_points_utm(D.open_located_sites(_sites(spark, source_dir)))
    return D.site_county(points, D.county_shapes_utm(_table(spark, source_dir, "county_lookup")))


def directory_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Directory lines the facility layer leaves out or cannot place, with reasons,
    written to their own quarantine table."""
    sites = _sites(spark, source_dir)
    rejected = D.directory_rejects(sites, _placed(spark, source_dir, D.open_located_sites(sites)))
    return write_quarantine(spark, rejected, _quarantine_root(spark), "directory_rejects")


def facility_layer_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Directory lines that the facility layer drops or shows incomplete, with reasons,
    written to their own quarantine table."""
    sites = _sites(spark, source_dir)
    _, latest = _latest(spark, source_dir, list(FD.DIVERSION_COLUMNS), CONTACT_TEXTS)
    placed = _placed(spark, source_dir, D.open_located_sites(sites))
    rejected = D.facility_layer_rejects(sites, placed, FA.facility_summary(latest), publication_year(spark))
    return write_quarantine(spark, rejected, _quarantine_root(spark), "facility_layer_rejects")


def _overlay(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    sited = _placed(spark, source_dir, D.open_located_sites(_sites(spark, source_dir)))
    _, latest = _latest(spark, source_dir, list(FD.DIVERSION_COLUMNS), CONTACT_TEXTS)
    return D.directory_tonnage_overlay(sited, FA.facility_summary(latest), publication_year(spark))


def directory_tonnage_overlay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open located sites with this year's report tonnage and report contact details."""
    return _overlay(spark, source_dir)[0]


def overlay_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Short ids matched by several summary rows, left with their sheet contact details."""
    return _overlay(spark, source_dir)[1]


def _layer_fields(spark: SparkSession, source_dir: str) -> list[str]:
    rows = _table(spark, source_dir, "layer_fields").orderBy("position").collect()
    return [r["field_name"] for r in rows]


def facility_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the facility layer."""
    overlaid, _ = _overlay(spark, source_dir)
    layer = D.facility_layer(overlaid, _layer_fields(spark, source_dir), run_date(spark))
    return publish_alone(spark, _publish_root(spark), "facilities", layer)


def directory_report_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Directory ids without this year's report, and reported ids without a site."""
    _, latest = _latest(spark, source_dir, list(FD.DIVERSION_COLUMNS), CONTACT_TEXTS)
    return D.directory_report_mismatch(_sites(spark, source_dir), FA.facility_summary(latest), publication_year(spark))

