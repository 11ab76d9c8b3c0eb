"""County and statewide tonnage: allocation, summary, statewide metrics and recovery rate.

All of these start from the latest revisions and group by the raw year text, so two
texts that read as the same year stay apart until a job pools them by ``data_year``.
Grouping by year text has very few groups; the partial aggregate reduces every input
partition to a few rows per year before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import fields as FD
from ..functions import finite_or_null, parse_year, safe_ratio, sum0
from ..functions.sqltext import ident, text
from ..functions.sqltext import sum0 as sql_sum0
from ..operators.allocate import share_rows, share_sums
from ..operators.spatial import SRID_LONLAT, fixed_point

TONS = ("recycled", "composted", "digested", "landfilled")
STATEWIDE = "Statewide"
OUT_OF_STATE_LABEL = "Out of State"
# Placeholder point given to published tables that have no geometry of their own.
PLACEHOLDER_POINT = (12495000.0, 5188000.0)
# Internal column carrying the raw year text of a summary row, for replacing one group.
YEAR_TEXT_COLUMN = "_year_text"
# What a row's allocated tons are made of, besides its shares.
AMOUNT_VALUES = [FD.MSW_PERCENT, FD.RECYCLED, FD.COMPOSTED, FD.DIGESTED, FD.LANDFILLED]


def county_measures(schema: StructType) -> list[str]:
    """Measures the county jobs read: percents, shares and the four tonnages."""
    return [FD.MSW_PERCENT, *FD.share_columns(schema), FD.RECYCLED, FD.COMPOSTED, FD.DIGESTED, FD.LANDFILLED]


def _amounts(prefix: str) -> dict[str, Callable[[str], str]]:
    """SQL of each tonnage allocated to a share, from that of the share's fraction."""
    m = f"({ident(FD.MSW_PERCENT)} / 100)"
    return {
        f"{prefix}_recycled": lambda s: f"{s} * {m} * {ident(FD.RECYCLED)}",
        f"{prefix}_composted": lambda s: f"{s} * {m} * {ident(FD.COMPOSTED)}",
        f"{prefix}_digested": lambda s: f"{s} * {m} * {ident(FD.DIGESTED)}",
        f"{prefix}_landfilled": lambda s: f"{s} * {ident(FD.LANDFILLED)}",
    }


def allocation_sums(
    latest: DataFrame, schema: StructType, by: tuple[str, ...] = (), total: Callable[[str], str] = sql_sum0
) -> tuple[DataFrame, dict[str, str]]:
    """The four tonnages per year text, ``by`` and share column, and the label of each share column."""
    shares = FD.share_columns(schema)
    dated = latest.where(F.col(FD.YEAR).isNotNull())
    amounts = _amounts("county_wide_msw")
    return share_sums(dated, [FD.YEAR, *by], shares, amounts, AMOUNT_VALUES, total), {s: FD.share_label(s) for s in shares}


def contributions(rows: DataFrame, schema: StructType, keep: list[str]) -> DataFrame:
    """What each row adds to the four tonnages of each ``name`` (a share column's label), next to its ``keep`` columns.

    Amounts with a null factor are 0, and names to which a row adds nothing are left out.
    """
    labels = {s: FD.share_label(s) for s in FD.share_columns(schema)}
    amounts = {name: f"coalesce({amount('(share / 100)')}, 0D)" for name, amount in _amounts("msw").items()}
    long = rows.unpivot([*keep, *AMOUNT_VALUES], list(labels), "column", "share").where("share <> 0")
    name = F.expr(f"CASE column {' '.join(f'WHEN {text(c)} THEN {text(label)}' for c, label in labels.items())} END")
    out = long.select(*keep, name.alias("name"), *[F.expr(e).alias(n) for n, e in amounts.items()])
    return out.where(" OR ".join(f"{n} <> 0" for n in amounts))


def _tons_columns(prefix: str) -> list[str]:
    return [f"{prefix}_{t}" for t in TONS]


def county_allocation(latest: DataFrame, schema: StructType) -> DataFrame:
    """Per year text and share column: shares of municipal tons recycled, composted,
    digested, and of landfilled tons (landfilled is not scaled by the municipal percent)."""
    sums, labels = allocation_sums(latest, schema)
    tons = _tons_columns("county_wide_msw")
    rows = share_rows(sums, [FD.YEAR], labels, tons)
    return rows.select("name", parse_year(FD.YEAR).alias("data_year"), *tons)


def with_totals(df: DataFrame, prefix: str, zero_over_zero: float | None) -> DataFrame:
    """Add ``<prefix>_diverted_total`` and ``<prefix>_recycling_rate`` from the four tons."""
    rec, comp, dig, land = (F.col(c) for c in _tons_columns(prefix))
    diverted = rec + comp + dig
    rate = safe_ratio(diverted, diverted + land, zero_over_zero) * 100
    return df.withColumns({f"{prefix}_diverted_total": diverted, f"{prefix}_recycling_rate": rate})


def summary_of(sums: DataFrame, schema: StructType, by: tuple[str, ...] = ()) -> DataFrame:
    """The county summary from :func:`allocation_sums`, with the raw year text of each row in ``_year_text``."""
    tons = _tons_columns("county_wide_msw")
    labels = {s: FD.share_label(s) for s in FD.share_columns(schema)}
    rows = share_rows(sums, [FD.YEAR, *by], labels, tons, total_label=STATEWIDE)
    out = rows.select("name", parse_year(FD.YEAR).alias("data_year"), *tons, F.col(FD.YEAR).alias(YEAR_TEXT_COLUMN), *by)
    return with_totals(out, "county_wide_msw", 0.0)


def county_summary_keyed(latest: DataFrame, schema: StructType, by: tuple[str, ...] = ()) -> DataFrame:
    """:func:`county_summary` with the raw year text of each row in ``_year_text``, apart for each value of ``by``."""
    return summary_of(allocation_sums(latest, schema, by)[0], schema, by)


def county_summary(latest: DataFrame, schema: StructType) -> DataFrame:
    """County allocation plus a 'Statewide' row per year text (out of state included),
    with diverted total and recycling rate on every row (0/0 reads as 0)."""
    return county_summary_keyed(latest, schema).drop(YEAR_TEXT_COLUMN)


def statewide_metrics(summary: DataFrame) -> DataFrame:
    """In-state sums per data_year (out of state and the Statewide row excluded), with the
    diverted total and rate recomputed from the sums (0/0 is null)."""
    in_state = summary.where(~F.col("name").isin(OUT_OF_STATE_LABEL, STATEWIDE))
    sums = in_state.groupBy("data_year").agg(
        *[sum0(f"county_wide_msw_{t}").alias(f"statewide_msw_{t}") for t in TONS]
    )
    return with_totals(sums, "statewide_msw", None)


def recovery_measures() -> list[str]:
    return [FD.RECYCLED, FD.OUT_OF_STATE, FD.MSW_PERCENT, FD.CONTAMINATION]


def recovery_rate(latest: DataFrame) -> DataFrame:
    """Per year text: in-state municipal tons recycled over the tons received before
    contamination, as a percent.

    r = recycled * (100 - out of state)/100 * municipal/100; received = r over the
    uncontaminated fraction. A null contamination keeps the row in the numerator only.
    An infinite or undefined rate is null.
    """
    r = F.col(FD.RECYCLED) * (100 - F.col(FD.OUT_OF_STATE)) / 100 * F.col(FD.MSW_PERCENT) / 100
    received = safe_ratio(r, (100 - F.col(FD.CONTAMINATION)) / 100)
    sums = (
        latest.where(F.col(FD.YEAR).isNotNull())
        .groupBy(FD.YEAR)
        .agg(sum0(r).alias("_r"), sum0(received).alias("_received"))
    )
    rate = finite_or_null(safe_ratio(F.col("_r"), F.col("_received")) * 100)
    return sums.select(parse_year(FD.YEAR).alias("data_year"), rate.alias("annual_recycling_uncontaminated_rate"))


def statewide_summary(metrics: DataFrame, recovery: DataFrame) -> DataFrame:
    """Statewide metrics and recovery rate side by side per data_year, with a placeholder point."""
    joined = metrics.join(recovery, on="data_year", how="full")
    cols = ["data_year", *[f"statewide_msw_{t}" for t in (*TONS, "diverted_total", "recycling_rate")]]
    return joined.select(
        *cols,
        "annual_recycling_uncontaminated_rate",
        fixed_point(*PLACEHOLDER_POINT, SRID_LONLAT).alias("SHAPE"),
    )


def county_layer(summary: DataFrame, display: DataFrame) -> DataFrame:
    """County summary with each county's display shape (null where a name has none).

    The display layer holds one shape per county; it is broadcast once measured small.
    """
    shapes = display.select("name", "SHAPE")
    return summary.join(shapes, on="name", how="left").select(*summary.columns, "SHAPE")


def county_share_totals(latest: DataFrame, schema: StructType) -> DataFrame:
    """Per dated latest revision: the sum of its county shares and out-of-state share.

    Allocation uses shares as reported, so a report whose shares do not add up to 100
    over- or under-allocates its tons; ``share_total`` (nulls read as 0), ``n_shares`` (the
    non-null shares) and ``off_by`` (``share_total`` - 100) show where.
    """
    shares = FD.share_columns(schema)
    total = " + ".join(f"coalesce({ident(s)}, 0D)" for s in shares)
    count = " + ".join(f"CASE WHEN {ident(s)} IS NULL THEN 0 ELSE 1 END" for s in shares)
    return latest.where(F.col(FD.YEAR).isNotNull()).select(
        "facility_id",
        FD.YEAR,
        parse_year(FD.YEAR).alias("data_year"),
        F.expr(total).alias("share_total"),
        F.expr(count).alias("n_shares"),
        (F.expr(total) - 100).alias("off_by"),
    )
