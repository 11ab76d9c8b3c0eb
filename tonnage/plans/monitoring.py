"""Watching reports over time: who is overdue, what was typed wrong, and what corrections changed.

Latest revisions have one row per facility and year text, so a facility's years fit in one small array; only
the raw revisions of a facility have no bound, and those are reduced in parts first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import fields as FD
from ..functions import parse_year, safe_ratio, short_facility_id
from ..functions.sqltext import ident, text
from ..operators.allocate import SHARE_COLUMN
from ..operators.compare import change_expressions
from ..operators.latest import recency_rank
from ..sources.reports import accepted_revisions
from . import counties as C
from .facilities import diverted_tons
from .reports import REVISION_KEY

# A value this many times the facility's usual one is taken for a slip. Low enough to catch a factor of 1000 in a weak year.
OUTLIER_FACTOR = 100
# Day and month of the year after the report year on which its figures go live.
RELEASE_DAY = "05-20"
# Days of the year after the report year on which the reports are validated.
CHECK_DAYS = ("04-01", "05-01", "06-01")


def _runs(rows: DataFrame, part: list[str]) -> DataFrame:
    """Joins neighbouring rows of a part, in order of ``start``, while ``values`` stay the same."""
    order = Window.partitionBy(*part).orderBy("start")
    new = (~F.col("values").eqNullSafe(F.lag("values").over(order))).cast("int")
    numbered = rows.withColumn("new", new).withColumn("run", F.sum("new").over(order))
    return numbered.groupBy(*part, "run").agg(F.first("values").alias("values"), F.min("start").alias("start"), F.sum("revisions").alias("revisions"))


def facility_history(raw: DataFrame) -> DataFrame:
    """Periods in which a facility's name and classification stayed the same, from its accepted revisions.

    Values compare exactly, null equal to null; one that returns later starts a new period. Repeated export
    rows count once. Revisions are joined to runs within each month first, so a facility with very many of them is
    not ordered by one task.
    """
    revisions = accepted_revisions(raw, [], [FD.NAME, FD.CLASSIFICATION]).where("facility_id IS NOT NULL AND modified IS NOT NULL")
    rows = revisions.dropDuplicates(["facility_id", FD.ID]).select(
        "facility_id",
        F.date_trunc("month", "modified").alias("month"),
        F.struct(FD.NAME, FD.CLASSIFICATION).alias("values"),
        F.struct("modified", FD.ID).alias("start"),
        F.lit(1).cast("long").alias("revisions"),
    )
    periods = _runs(_runs(rows, ["facility_id", "month"]).drop("month", "run"), ["facility_id"])
    return periods.select(
        "facility_id",
        F.col("run").cast("int").alias("period"),
        F.col("values")[FD.NAME].alias("facility_name"),
        F.col("values")[FD.CLASSIFICATION].alias("classification"),
        F.col("start.modified").alias("valid_from"),
        F.lead("start.modified").over(Window.partitionBy("facility_id").orderBy("run")).alias("valid_to"),
        "revisions",
    )


def measure_outliers(latest: DataFrame, measures: list[str], factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Measures of latest revisions that are negative or at least ``factor`` times the facility's usual value.

    ``typical`` is the median of the positive finite values of the same measure in the facility's other rows. It is read
    from one sorted array for every row: leaving out a value shifts those above it by one place.
    """
    known = latest.where(F.col("facility_id").isNotNull() & F.col(FD.YEAR).isNotNull())
    values = F.expr(f"array({', '.join(ident(m) for m in measures)})")
    years = known.groupBy("facility_id").agg(F.collect_list(F.struct(FD.YEAR, FD.ID, F.col(FD.NAME).alias("facility_name"), values.alias("values"))).alias("rows"))
    names = F.expr(f"array({', '.join(text(m) for m in measures)})")
    each = years.select("facility_id", "rows", F.posexplode(names).alias("i", "measure"))
    good = "array_sort(filter(transform(rows, r -> r.values[i]), v -> v > 0 AND v < double('inf')))"
    each = each.withColumn("usual", F.expr(good)).select("facility_id", "measure", "usual", "i", F.explode("rows").alias("row"))
    each = each.select("facility_id", "measure", "usual", "row", F.expr("row.values[i]").alias("value"))
    # Places of the middle two among the others, moved past the row's own value.
    own = F.coalesce(F.array_position("usual", F.col("value")), F.lit(0))
    n = F.size("usual") - (F.col("own") > 0).cast("int")
    middle = [F.floor((n + 1) / 2), F.floor(n / 2) + 1]
    low, high = (F.get("usual", (at + ((F.col("own") > 0) & (at >= F.col("own"))).cast("int") - 1).cast("int")) for at in middle)
    each = each.where("value IS NOT NULL").withColumn("own", own).withColumn("typical", F.when(n > 0, (low + high) / 2))
    reason = F.when(F.col("value") < 0, "negative").when(F.col("value") >= factor * F.col("typical"), "high")
    found = each.withColumn("reason", reason).where("reason IS NOT NULL")
    return found.select("facility_id", f"row.{FD.YEAR}", "measure", f"row.{FD.ID}", "row.facility_name", "reason", "value", "typical", safe_ratio("value", "typical").alias("times"))


def release_restatements(raw: DataFrame, schema: StructType) -> DataFrame:
    """How far corrections have moved each county's figures since they went live.

    A year's released figures rest on the revisions known on ``RELEASE_DAY`` of the next year (those without a time included), so a
    revision that was corrected later counts again there. Both states come from one pass over the revisions.
    """
    accepted = accepted_revisions(raw, C.county_measures(schema), []).withColumn("year", parse_year(FD.YEAR)).where("year BETWEEN 1 AND 9998")
    live = F.to_timestamp(F.concat(F.lpad((F.col("year") + 1).cast("string"), 4, "0"), F.lit(f"-{RELEASE_DAY} 00:00:00Z")))
    rank = recency_rank("modified", tiebreak=[FD.ID])
    row = F.struct(*C.county_measures(schema))
    known = F.col("modified").isNull() | (F.col("modified") < live)
    both = accepted.groupBy(*REVISION_KEY).agg(F.max_by(row, rank).alias("now"), F.max_by(row, F.when(known, rank)).alias("then"))
    states = F.explode(F.array(F.struct(F.lit("current").alias("state"), F.col("now").alias("row")), F.struct(F.lit("released").alias("state"), F.col("then").alias("row"))))
    rows = both.select(FD.YEAR, states.alias("s")).where("s.row IS NOT NULL").select(FD.YEAR, "s.state", "s.row.*")

    tons = [f"county_wide_msw_{t}" for t in C.TONS]
    summary = C.county_summary_keyed(rows, schema, by=("state",)).groupBy("name", "data_year", "state").agg(*[F.sum(t).alias(t) for t in tons])
    summary = C.with_totals(summary, "county_wide_msw", 0.0)
    metrics = [*tons, "county_wide_msw_diverted_total", "county_wide_msw_recycling_rate"]
    long = summary.unpivot(["name", "data_year", "state"], metrics, "metric", "value")
    states = [F.max(F.when(F.col("state") == s, F.col("value"))).alias(s) for s in ("released", "current")]
    pct, diff = change_expressions("current", "released")
    metric = F.replace(F.col("metric"), F.lit("county_wide_"), F.lit(""))
    wide = long.groupBy("data_year", "name", metric.alias("metric")).agg(*states)
    return wide.select("*", F.expr(diff).alias("diff"), F.expr(pct).alias("pct_change"))


def overdue_reports(raw: DataFrame, latest: DataFrame, sites: DataFrame, year: int) -> DataFrame:
    """Facilities with an accepted report for the year before ``year`` but none for ``year``.

    With each: current contacts, the states of its unaccepted annual reports for ``year``, the states of its
    directory sites, and the tons of its last report.
    """
    data_year, before = parse_year(FD.YEAR), F.col("data_year") == year - 1
    newest = F.when(F.col("modified").isNotNull(), F.struct("modified", FD.ID, FD.YEAR))
    tons = F.when(before & F.col(FD.NAME).isNotNull(), F.nullif(diverted_tons(), F.lit(0.0)))
    found = latest.where("facility_id IS NOT NULL").withColumn("data_year", data_year).groupBy("facility_id").agg(
        F.max(before).alias("reported"),
        F.max(F.col("data_year") == year).alias("done"),
        F.max_by(F.struct(FD.NAME, FD.PHONE, FD.WEBSITE), newest).alias("contact"),
        F.sum(tons).alias("tons_diverted"),
        F.sum(F.when(before, F.col(FD.LANDFILLED))).alias("tons_landfilled"),
    )
    overdue = found.where("reported AND NOT coalesce(done, false)").withColumn("id_", short_facility_id("facility_id"))
    annual = (F.col(FD.RECORD_TYPE_FIELD) == FD.ACCEPTED_RECORD_TYPE) & (data_year == year)
    pending = raw.where(annual).groupBy(F.col(FD.FACILITY_ID_FIELD).alias("facility_id")).agg(F.array_sort(F.collect_set("Status__c")).alias("pending"))
    statuses = sites.where("id_ IS NOT NULL").groupBy("id_").agg(F.array_sort(F.collect_set("status")).alias("site_statuses"))
    none = F.array().cast("array<string>")
    return overdue.join(pending, "facility_id", "left").join(statuses, "id_", "left").select(
        "facility_id",
        "id_",
        F.col("contact")[FD.NAME].alias("facility_name"),
        F.col("contact")[FD.PHONE].alias("phone_no_"),
        F.col("contact")[FD.WEBSITE].alias("website"),
        F.coalesce("pending", none).alias("pending"),
        F.coalesce("site_statuses", none).alias("site_statuses"),
        "tons_diverted",
        "tons_landfilled",
    )


def filing_progress(raw: DataFrame, schema: StructType) -> DataFrame:
    """How complete each report year was on its ``CHECK_DAYS``: facilities that had reported, those awaited because they had
    reported for the year before only, and the in-state tons known by then.

    Only revisions known on the day take part (those without a time included), so one that was corrected later counts
    again there. Each (facility, year) shrinks to the time it first reported, and each report to its newest revision on
    each day, before anything is counted.
    """
    accepted = accepted_revisions(raw, C.county_measures(schema), []).withColumn("data_year", parse_year(FD.YEAR)).where("data_year BETWEEN 1 AND 9998")
    texts = [F.concat(F.lpad((F.col("data_year") + 1).cast("string"), 4, "0"), F.lit(f"-{d}")) for d in CHECK_DAYS]
    days = [F.to_date(t) for t in texts]
    known = [F.col("modified").isNull() | (F.col("modified") < F.to_timestamp(F.concat(t, F.lit(" 00:00:00Z")))) for t in texts]
    on_days = F.explode(F.array(*[F.struct(d.alias("check_date"), k.alias("known")) for d, k in zip(days, known)]))

    first = F.when(F.max(F.col("modified").isNull()), F.lit(None)).otherwise(F.min("modified"))
    reported = accepted.groupBy("facility_id", "data_year").agg(first.alias("modified"))
    # A report also tells that one is awaited for the year after it.
    both = F.explode(F.array(F.struct("data_year", F.lit(True).alias("own")), F.struct((F.col("data_year") + 1).alias("data_year"), F.lit(False).alias("own"))))
    each = reported.select("facility_id", "modified", both.alias("b")).select("facility_id", "modified", "b.*").where("data_year <= 9998")
    each = each.select("facility_id", "data_year", "own", on_days.alias("d")).groupBy("facility_id", "data_year", "d.check_date").agg(
        F.max("own").alias("occurs"), F.max(F.expr("own AND d.known")).alias("done"), F.max(F.expr("NOT own AND d.known")).alias("before")
    )
    counts = each.groupBy("data_year", "check_date").agg(
        F.max("occurs").alias("occurs"),
        F.count_if(F.expr("facility_id IS NOT NULL AND done")).alias("facilities"),
        F.count_if(F.expr("facility_id IS NOT NULL AND before AND NOT done")).alias("awaited"),
    )

    rank = recency_rank("modified", tiebreak=[FD.ID])
    row = F.struct(*C.county_measures(schema))
    newest = accepted.groupBy(*REVISION_KEY, "data_year").agg(*[F.max_by(row, F.when(k, rank)).alias(f"day{i}") for i, k in enumerate(known)])
    states = F.explode(F.array(*[F.struct(d.alias("check_date"), F.col(f"day{i}").alias("row")) for i, d in enumerate(days)]))
    rows = newest.select(FD.YEAR, states.alias("s")).where("s.row IS NOT NULL").select(FD.YEAR, "s.check_date", "s.row.*")
    sums, _ = C.allocation_sums(rows, schema, by=("check_date",))
    recycled, composted, digested, landfilled = (F.sum(F.when(F.col(SHARE_COLUMN) != FD.OUT_OF_STATE, F.col(f"county_wide_msw_{t}"))) for t in C.TONS)
    tons = sums.groupBy(parse_year(FD.YEAR).alias("data_year"), "check_date").agg(
        F.coalesce(recycled + composted + digested, F.lit(0.0)).alias("tons_diverted"), F.coalesce(landfilled, F.lit(0.0)).alias("tons_landfilled")
    )
    return counts.where("occurs").drop("occurs").join(tons, ["data_year", "check_date"], "left")


def county_change_drivers(latest: DataFrame, schema: StructType, year: int) -> DataFrame:
    """Each facility's part in the change of a county's, out of state's or the statewide tons from the year before to ``year``.

    ``pct_points`` relates it to all tons of the year before, so a name's facilities add up to its change in percent.
    The facility's current name comes from the same pass as its reports of the two years.
    """
    values = [*C.AMOUNT_VALUES, *FD.share_columns(schema)]
    dated = latest.withColumn("data_year", parse_year(FD.YEAR))
    newest = F.when(F.col("facility_id").isNotNull() & F.col("modified").isNotNull(), F.struct("modified", FD.ID, FD.YEAR))
    compared = F.when(F.col("data_year").isin(year - 1, year), F.struct(FD.YEAR, "data_year", *values))
    reports = dated.groupBy("facility_id").agg(F.max_by(FD.NAME, newest).alias("facility_name"), F.collect_list(compared).alias("rows"))
    rows = reports.select("facility_id", "facility_name", F.explode("rows").alias("r")).select("facility_id", "facility_name", "r.*")

    keep = ["facility_id", "facility_name", FD.YEAR, "data_year"]
    metrics = [f"msw_{t}" for t in C.TONS]
    by_name = C.contributions(rows, schema, keep)
    overall = by_name.groupBy(*keep).agg(*[F.sum(m).alias(m) for m in metrics]).withColumn("name", F.lit(C.STATEWIDE))
    long = by_name.unionByName(overall).unpivot([*keep, "name"], metrics, "metric", "tons").where("tons <> 0")
    current, previous = (F.coalesce(F.sum(F.when(F.col("data_year") == y, F.col("tons"))), F.lit(0.0)) for y in (year, year - 1))
    each = long.groupBy("name", "metric", "facility_id", "facility_name").agg(current.alias("current"), previous.alias("previous"))
    each = each.withColumn("diff", F.col("current") - F.col("previous"))
    # One row per name and metric: as many as the export has share columns, four times.
    totals = each.groupBy("name", "metric").agg(F.sum("previous").alias("total"))
    points = safe_ratio("diff", "total") * 100
    return each.join(F.broadcast(totals), ["name", "metric"]).select(
        "name", "metric", "facility_id", "facility_name", "current", "previous", "diff", points.alias("pct_points")
    )


def county_waste_flows(latest: DataFrame, schema: StructType, placed: DataFrame) -> DataFrame:
    """Tons per year from the county they come from to the county of the facility that reports them.

    ``placed`` holds directory lines (``id_``) with their ``county_name``. A facility whose lines lie in several counties, or in
    none, has no known county.
    """
    one = F.when(F.min("county_name") == F.max("county_name"), F.concat(F.min("county_name"), F.lit(" County")))
    where = placed.where("id_ IS NOT NULL").groupBy("id_").agg(one.alias("to_name"))
    dated = latest.where(F.col(FD.YEAR).isNotNull()).withColumns({"data_year": parse_year(FD.YEAR), "id_": short_facility_id("facility_id")})
    metrics = [f"msw_{t}" for t in C.TONS]
    flows = C.contributions(dated.join(where, "id_", "left"), schema, ["data_year", "to_name"])
    return flows.groupBy("data_year", F.col("name").alias("from_name"), "to_name").agg(*[F.sum(m).alias(m) for m in metrics])
