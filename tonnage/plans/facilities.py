"""Facility-level metrics, tons diverted and the published facility summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import fields as FD
from ..functions import parse_year, safe_ratio, short_facility_id, sum0


def facility_metric_measures() -> list[str]:
    return [FD.MSW_PERCENT, FD.RECYCLED, FD.COMPOSTED, FD.DIGESTED, FD.LANDFILLED]


def facility_metrics(latest: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Per dated latest revision: municipal tons recycled, composted, digested, landfilled
    and the recycling rate. Nulls propagate (nothing is read as 0); 0/0 is null.

    ``extra`` columns of ``latest`` are carried after the metrics.
    """
    m = F.col(FD.MSW_PERCENT) / 100
    rec, comp, dig = m * F.col(FD.RECYCLED), m * F.col(FD.COMPOSTED), m * F.col(FD.DIGESTED)
    land = F.col(FD.LANDFILLED)
    diverted = rec + comp + dig
    rate = safe_ratio(diverted, diverted + land) * 100
    return latest.where(F.col(FD.YEAR).isNotNull()).select(
        parse_year(FD.YEAR).alias("data_year"),
        F.col("facility_id").alias("id"),
        F.col(FD.NAME).alias("name"),
        rec.alias("msw_recycled"),
        comp.alias("msw_composted"),
        dig.alias("msw_digested"),
        land.alias("msw_landfilled"),
        rate.alias("msw_recycling_rate"),
        *extra,
    )


def diverted_tons() -> Column:
    """The nine diversion measures of a row added up, null as 0."""
    total = F.lit(0.0)
    for c in FD.DIVERSION_COLUMNS:
        total = total + F.coalesce(F.col(c), F.lit(0.0))
    return total


def facility_tons_diverted(latest: DataFrame) -> DataFrame:
    """Tons each facility diverted from landfills per (year text, name, facility id).

    Sums the nine diversion measures (null as 0) and, separately, the combined recycled
    tons; an exact 0 becomes null. No municipal-waste weight applies.
    """
    keyed = latest.where(F.col(FD.YEAR).isNotNull() & F.col(FD.NAME).isNotNull() & F.col("facility_id").isNotNull())
    sums = keyed.groupBy(FD.YEAR, FD.NAME, "facility_id").agg(
        sum0(diverted_tons()).alias("_diverted"), sum0(F.coalesce(F.col(FD.RECYCLED), F.lit(0.0))).alias("_recycled")
    )
    return sums.select(
        parse_year(FD.YEAR).alias("data_year"),
        F.col(FD.NAME).alias("facility_name"),
        "facility_id",
        short_facility_id("facility_id").alias("id_"),
        F.nullif(F.col("_diverted"), F.lit(0.0)).alias("tons_of_material_diverted_from_"),
        F.nullif(F.col("_recycled"), F.lit(0.0)).alias("tons_recycled_at_recycle_fac"),
    )


def facility_summary(latest: DataFrame) -> DataFrame:
    """Tons per year and facility with the facility's current name and contact details.

    Current details come from the facility's most recently modified row, and are matched by short id: a short id
    shared by several facility ids yields one row per match, one without a dated revision keeps nulls. The name of
    every year is replaced by the latest name.

    Both sides come from one pass over the latest revisions: those of a facility, at most one per year text, are
    gathered in an array.
    """
    dated = F.col(FD.YEAR).isNotNull() & F.col(FD.NAME).isNotNull()
    recycled = F.coalesce(F.col(FD.RECYCLED), F.lit(0.0))
    tons = F.struct(
        parse_year(FD.YEAR).alias("data_year"),
        F.nullif(diverted_tons(), F.lit(0.0)).alias("tons_of_material_diverted_from_"),
        F.nullif(recycled, F.lit(0.0)).alias("tons_recycled_at_recycle_fac"),
    )
    contact = F.struct(
        F.col(FD.DROP_OFF).alias("accept_material_dropped_off_by_"), F.col(FD.PHONE).alias("phone_no_"), F.col(FD.WEBSITE).alias("website"), F.col(FD.NAME).alias("facility_name")
    )
    newest = F.when(F.col("modified").isNotNull(), F.struct("modified", FD.ID, FD.YEAR))
    facilities = latest.where(F.col("facility_id").isNotNull()).groupBy("facility_id").agg(
        F.collect_list(F.when(dated, tons)).alias("tons"), F.max_by(contact, newest).alias("contact")
    )
    by_short_id = facilities.groupBy(short_facility_id("facility_id").alias("id_")).agg(
        F.flatten(F.collect_list("tons")).alias("tons"), F.collect_list("contact").alias("contacts")
    )
    rows = by_short_id.select("id_", "contacts", F.explode("tons").alias("tons")).select("id_", "tons", F.explode_outer("contacts").alias("contact"))
    return rows.select("tons.data_year", "id_", "tons.tons_of_material_diverted_from_", "tons.tons_recycled_at_recycle_fac", "contact.*")
