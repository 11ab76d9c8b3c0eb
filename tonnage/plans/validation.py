"""Year-over-year validation: facility, county and state comparisons.

Every comparison is a conditional aggregate per entity over the two years (see
:mod:`tonnage.operators.compare`). The wide facility report has four columns per metric
and per county share, built in one ``select``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import fields as FD
from ..operators.compare import compare_periods, to_long
from ..operators.latest import keep_latest, recency_rank
from .counties import STATEWIDE, TONS, with_totals
from .facilities import facility_metrics

FACILITY_METRICS = ("msw_recycled", "msw_composted", "msw_digested", "msw_landfilled", "msw_recycling_rate", "percent_msw")
COUNTY_METRICS = tuple(f"county_wide_msw_{t}" for t in (*TONS, "diverted_total", "recycling_rate"))
STATE_METRICS = tuple(f"statewide_msw_{t}" for t in (*TONS, "diverted_total", "recycling_rate"))
ENTITY = ("id", "name", "classification")
STATEWIDE_REPORT_LABEL = "Statewide including out-of-state materials"


def comparison_year(run_date) -> int:
    """The comparison year of a run: the calendar year before the run date."""
    return run_date.year - 1


def facility_comparison_rows(kept_latest: DataFrame, schema: StructType, current_year: int, with_shares: bool = True) -> DataFrame:
    """Facility metrics, municipal percent and (``with_shares``) county shares for the two compared years.

    ``kept_latest`` are latest revisions of facilities without a null-year row. Where a
    facility id has several rows in one year (year texts that read alike), the most
    recently modified one counts, a null time first.
    """
    shares = FD.county_share_columns(schema) if with_shares else []
    rows = facility_metrics(
        kept_latest,
        extra=(
            F.col(FD.MSW_PERCENT).alias("percent_msw"),
            F.col(FD.CLASSIFICATION).alias("classification"),
            "modified",
            F.col(FD.ID).alias("_revision_id"),
            *[F.col(s).alias(FD.share_metric_name(s)) for s in shares],
        ),
    ).where(F.col("data_year").isin(current_year, current_year - 1))
    picked = keep_latest(rows, ["id", "data_year"], recency_rank("modified", tiebreak=["_revision_id"]))
    return picked.drop("modified", "_revision_id")


def facility_metric_yoy(rows: DataFrame, current_year: int) -> DataFrame:
    """Metric comparison per facility entity (id, name, classification)."""
    return compare_periods(rows, ENTITY, "data_year", current_year, current_year - 1, FACILITY_METRICS)


def facility_share_yoy(rows: DataFrame, schema: StructType, current_year: int) -> DataFrame:
    """County share comparison, one row per facility entity and county share."""
    metrics = [FD.share_metric_name(s) for s in FD.county_share_columns(schema)]
    wide = compare_periods(rows, ENTITY, "data_year", current_year, current_year - 1, metrics)
    long = to_long(wide, list(ENTITY), metrics, current_year, current_year - 1)
    return long.select(*ENTITY, F.col("metric").alias("county"), "pct_change", "current", "previous", "diff")


def facility_yoy(rows: DataFrame, schema: StructType, current_year: int) -> DataFrame:
    """The wide facility comparison: metrics, then every county share, four columns each."""
    metrics = [*FACILITY_METRICS, *[FD.share_metric_name(s) for s in FD.county_share_columns(schema)]]
    return compare_periods(rows, ENTITY, "data_year", current_year, current_year - 1, metrics)


def county_yoy(summary: DataFrame, current_year: int) -> DataFrame:
    """County, out-of-state and Statewide comparison. Rows of one name and year (from
    year texts that read alike) are combined first: tons summed, totals recomputed."""
    tons = [f"county_wide_msw_{t}" for t in TONS]
    pooled = (
        summary.where(F.col("data_year").isin(current_year, current_year - 1))
        .groupBy("name", "data_year")
        .agg(*[F.sum(t).alias(t) for t in tons])
    )
    pooled = with_totals(pooled, "county_wide_msw", 0.0)
    return compare_periods(pooled, ["name"], "data_year", current_year, current_year - 1, COUNTY_METRICS)


def state_yoy(metrics: DataFrame, current_year: int) -> DataFrame:
    """One 'Statewide' row comparing the in-state totals and rate."""
    named = metrics.withColumn("name", F.lit(STATEWIDE))
    return compare_periods(named, ["name"], "data_year", current_year, current_year - 1, STATE_METRICS)


def _strip_prefix(name: str) -> str:
    for prefix in ("county_wide_", "statewide_"):
        if name.startswith(prefix):
            return name[len(prefix) :]
    return name


def validation_report(facility_wide: DataFrame, county_wide: DataFrame, state_wide: DataFrame) -> DataFrame:
    """Facility, county and state comparisons in one wide table with a fixed column order.

    ``level``, ``id``, ``name``, ``classification``, then the four recycling-rate columns,
    then every other comparison column. County and state columns lose their
    ``county_wide_`` / ``statewide_`` prefix, and the county level's Statewide row reads
    'Statewide including out-of-state materials'.
    """
    def renamed(df: DataFrame) -> DataFrame:
        return df.select(*[F.col(c).alias(_strip_prefix(c)) for c in df.columns])

    fac = renamed(facility_wide).withColumn("level", F.lit("facility"))
    cty = renamed(county_wide).withColumns(
        {
            "level": F.lit("county"),
            "name": F.when(F.col("name") == STATEWIDE, F.lit(STATEWIDE_REPORT_LABEL)).otherwise(F.col("name")),
        }
    )
    st = renamed(state_wide).withColumn("level", F.lit("state"))
    stacked = fac.unionByName(cty, allowMissingColumns=True).unionByName(st, allowMissingColumns=True)
    keys = ["level", "id", "name", "classification"]
    rate = [c for c in stacked.columns if c.startswith("msw_recycling_rate_")]
    rest = [c for c in stacked.columns if c not in keys and c not in rate]
    return stacked.select(*keys, *rate, *rest)


def validation_changes_long(
    facility_rows: DataFrame, schema: StructType, summary: DataFrame, metrics: DataFrame, current_year: int
) -> DataFrame:
    """Every comparison of one validation run, one row per entity and metric."""
    prev = current_year - 1
    shares = [FD.share_metric_name(s) for s in FD.county_share_columns(schema)]
    fac_wide = facility_yoy(facility_rows, schema, current_year)
    fac = to_long(fac_wide, [F.lit("facility").alias("level"), *ENTITY], [*FACILITY_METRICS, *shares], current_year, prev)
    cty_wide = county_yoy(summary, current_year)
    cty_name = F.when(F.col("name") == STATEWIDE, F.lit(STATEWIDE_REPORT_LABEL)).otherwise(F.col("name"))
    cty = to_long(
        cty_wide,
        [F.lit("county").alias("level"), F.lit(None).cast("string").alias("id"), cty_name.alias("name"), F.lit(None).cast("string").alias("classification")],
        COUNTY_METRICS,
        current_year,
        prev,
        [_strip_prefix(m) for m in COUNTY_METRICS],
    )
    st_wide = state_yoy(metrics, current_year)
    st = to_long(
        st_wide,
        [F.lit("state").alias("level"), F.lit(None).cast("string").alias("id"), "name", F.lit(None).cast("string").alias("classification")],
        STATE_METRICS,
        current_year,
        prev,
        [_strip_prefix(m) for m in STATE_METRICS],
    )
    cols = ["level", "id", "name", "classification", "metric", "pct_change", "current", "previous", "diff"]
    return fac.select(*cols).unionByName(cty.select(*cols)).unionByName(st.select(*cols))


def csv_ready(report: DataFrame, sort_keys: Sequence[str] = ("level", "id", "name", "classification")) -> DataFrame:
    """The wide report ordered for export."""
    return report.orderBy(*[F.col(k).asc_nulls_first() for k in sort_keys])
