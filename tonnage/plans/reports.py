"""Report-level jobs: accepted revisions, latest revisions, rejects and id checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import fields as FD
from ..functions import parse_year, short_facility_id
from ..operators.latest import keep_latest, recency_rank
from ..sources.reports import accepted_revisions, reject_reasons, with_measure_map

REVISION_KEY = ("facility_id", FD.YEAR)


def scan_reports(raw: DataFrame) -> DataFrame:
    """Accepted revisions with all measures folded into a ``measures`` map."""
    measures = FD.measure_columns(raw.schema)
    return with_measure_map(accepted_revisions(raw, measures), measures)


def latest_revisions(
    raw: DataFrame, measures: Sequence[str] | None = None, texts: Sequence[str] | None = None
) -> DataFrame:
    """The most recently modified accepted revision per (facility_id, year text), wide.

    Keys compare exactly, null equal to null. A null (missing or unreadable) time ranks
    above every time; among equal times the greatest ``Id`` wins, and rows equal in ``Id``
    are copies of one revision, so the result does not depend on row order.
    Only ``measures`` and ``texts`` are carried (all by default), which keeps the scan
    narrow: the kept row is built inside the aggregate, where unused fields cannot be
    pruned afterwards.
    """
    accepted = accepted_revisions(raw, measures, texts)
    return keep_latest(accepted, REVISION_KEY, recency_rank("modified", tiebreak=[FD.ID]))


def dedupe_latest(raw: DataFrame) -> DataFrame:
    """:func:`latest_revisions` with every measure, folded into a ``measures`` map."""
    measures = FD.measure_columns(raw.schema)
    return with_measure_map(latest_revisions(raw, measures), measures)


def drop_null_year_facilities(latest: DataFrame) -> DataFrame:
    """Remove every row of a facility that has a row without a year (null id is one facility)."""
    bad = latest.where(F.col(FD.YEAR).isNull()).select(F.col("facility_id").alias("_bad_id")).distinct()
    return latest.join(bad, latest["facility_id"].eqNullSafe(bad["_bad_id"]), "left_anti")


def duplicate_report(accepted: DataFrame) -> DataFrame:
    """Facilities with more than one accepted revision for a year, and those years.

    ``years`` lists the distinct duplicated year texts in ascending order, joined by ', '.
    Rows with a null facility id or year are ignored.
    """
    pairs = (
        accepted.where(F.col("facility_id").isNotNull() & F.col(FD.YEAR).isNotNull())
        .groupBy("facility_id", FD.YEAR)
        .count()
        .where(F.col("count") > 1)
    )
    return pairs.groupBy("facility_id").agg(
        F.array_join(F.array_sort(F.collect_set(FD.YEAR)), ", ").alias("years")
    )


def latest_per_facility(latest: DataFrame) -> DataFrame:
    """Each facility's most recently modified latest revision across all years.

    Rows without facility id or time are ignored; rows without a year take part. The
    chosen row gives the facility's current name and contact details.
    """
    rows = latest.where(F.col("facility_id").isNotNull() & F.col("modified").isNotNull()).select(
        "facility_id", "modified", FD.ID, FD.YEAR, FD.NAME, FD.PHONE, FD.WEBSITE, FD.DROP_OFF
    )
    picked = keep_latest(rows, ["facility_id"], recency_rank("modified", tiebreak=[FD.ID, FD.YEAR]))
    return picked.select(
        "facility_id",
        short_facility_id("facility_id").alias("id_"),
        "modified",
        F.col(FD.NAME).alias("facility_name"),
        F.col(FD.PHONE).alias("phone_no_"),
        F.col(FD.WEBSITE).alias("website"),
        F.col(FD.DROP_OFF).alias("accept_material_dropped_off_by_"),
    )


def short_id_collisions(accepted: DataFrame) -> DataFrame:
    """Short ids reached by two or more distinct facility ids, with those ids sorted."""
    ids = accepted.where(F.col("facility_id").isNotNull()).select(
        short_facility_id("facility_id").alias("short_id"), "facility_id"
    )
    grouped = ids.groupBy("short_id").agg(F.array_sort(F.collect_set("facility_id")).alias("facility_ids"))
    return grouped.select("short_id", "facility_ids", F.size("facility_ids").alias("n_ids")).where(F.col("n_ids") >= 2)


def report_rejects(raw: DataFrame) -> DataFrame:
    """Every revision that the summaries leave out or cannot read, with all reasons."""
    return reject_reasons(raw)


def share_columns(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """The export's share columns: county percentages in table order, then out of state."""
    rows = [
        (c, i, FD.share_label(c), FD.share_metric_name(c)) for i, c in enumerate(FD.share_columns(raw.schema), start=1)
    ]
    return spark.createDataFrame(rows, "column_name string, position int, label string, metric_name string")


def require_periods(latest: DataFrame, current_year: int) -> DataFrame:
    """Counts of dated latest revisions in the comparison year and the year before."""
    y = parse_year(FD.YEAR)
    prev = current_year - 1
    counts = latest.where(F.col(FD.YEAR).isNotNull()).agg(
        F.count(F.when(y == current_year, 1)).alias("n_current"), F.count(F.when(y == prev, 1)).alias("n_previous")
    )
    return counts.select(
        F.lit(current_year).alias("current_year"),
        F.lit(prev).alias("previous_year"),
        "n_current",
        "n_previous",
        (F.col("n_current") > 0).alias("has_current"),
        (F.col("n_previous") > 0).alias("has_previous"),
    )


def check_periods(periods: DataFrame) -> None:
    """Raise ``ValueError`` naming the missing year(s) of a :func:`require_periods` row."""
    row = periods.first()
    missing = [str(row[y]) for y, ok in (("current_year", "has_current"), ("previous_year", "has_previous")) if not row[ok]]
    if missing:
        raise ValueError(f"no report rows for year {' and '.join(missing)}; year-over-year comparison cannot run")
