"""Material tonnage weighted to in-state municipal waste, per year and material.

Each material set (recycled, composted) is summed in one wide conditional aggregate per
year text, so the classification filter sits inside the sums: a year with no qualifying
row still yields every material, with amount 0. The per-material fraction of the set
total is taken on the same wide row, before it is stacked into one row per material.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import fields as FD
from ..functions import material_label, parse_year
from ..functions.sqltext import ident, safe_ratio, sum0, text
from ..operators.spatial import SRID_LONLAT, fixed_point
from ..operators.stack import stack_rows
from .counties import PLACEHOLDER_POINT


def material_measures(*sets: str) -> list[str]:
    """Measures that the material tables read, for both sets or the named ones."""
    cols = [FD.OUT_OF_STATE, FD.MSW_PERCENT]
    for total, parts in (FD.MATERIAL_SETS[s] for s in sets or FD.MATERIAL_SETS):
        cols += [total, *parts]
    return list(dict.fromkeys(cols))


def _weight() -> str:
    """(100 - out of state)/100 * municipal/100, each null read as 0 (SQL text)."""
    oos = f"coalesce({ident(FD.OUT_OF_STATE)}, 0D)"
    msw = f"coalesce({ident(FD.MSW_PERCENT)}, 0D)"
    return f"(100 - {oos}) / 100 * {msw} / 100"


def _set_columns(set_name: str) -> list[str]:
    total, parts = FD.MATERIAL_SETS[set_name]
    return [total, *parts]


def _set_rows(set_name: str, prefix: str) -> list[dict[str, str]]:
    """One stacked row per set column: its name, amount and fraction of the set total."""
    return [
        {
            "set": text(set_name),
            "column_name": text(c),
            "amount": f"{prefix}{i}",
            "percent": safe_ratio(f"{prefix}{i}", f"{prefix}0"),
        }
        for i, c in enumerate(_set_columns(set_name))
    ]


def _weighted_sums(set_name: str, qualifies: str | None, prefix: str) -> list[Column]:
    w = _weight()
    out = []
    for i, c in enumerate(_set_columns(set_name)):
        v = f"{w} * coalesce({ident(c)}, 0D)"
        if qualifies is not None:
            v = f"CASE WHEN {qualifies} THEN {v} END"
        out.append(F.expr(f"{sum0(v)} AS {prefix}{i}"))
    return out


def _classes(classes: Sequence[str]) -> str:
    return f"{ident(FD.CLASSIFICATION)} IN ({', '.join(text(c) for c in classes)})"


def materials(latest: DataFrame, set_name: str, classes: Sequence[str]) -> DataFrame:
    """Weighted tons of each material of a set per year text, over the given classifications.

    One row per year text and set column (total included); ``percent`` is the fraction of
    the set total (1.0 on the total row, null for 0/0).
    """
    wide = (
        latest.where(F.col(FD.YEAR).isNotNull())
        .groupBy(FD.YEAR)
        .agg(*_weighted_sums(set_name, _classes(classes), "_m"))
    )
    rows = stack_rows(wide, [FD.YEAR], _set_rows(set_name, "_m"))
    return rows.select(
        parse_year(FD.YEAR).alias("year_"), material_label("column_name").alias("material"), "amount", "percent"
    )


def materials_recycled(latest: DataFrame) -> DataFrame:
    """Recycled materials at recycling facilities; the set total is the combined recycled tons."""
    return materials(latest, "recycled", FD.RECYCLING_CLASSES)


def materials_composted(latest: DataFrame) -> DataFrame:
    """Composted materials at compost facilities; the set total is the material received."""
    return materials(latest, "composted", FD.COMPOST_CLASSES)


def material_amounts_by_class(latest: DataFrame) -> DataFrame:
    """Weighted tons and fractions for every classification present, both sets, per year text."""
    wide = (
        latest.where(F.col(FD.YEAR).isNotNull() & F.col(FD.CLASSIFICATION).isNotNull())
        .groupBy(FD.YEAR, FD.CLASSIFICATION)
        .agg(*_weighted_sums("recycled", None, "_r"), *_weighted_sums("composted", None, "_c"))
    )
    rows = stack_rows(wide, [FD.YEAR, FD.CLASSIFICATION], _set_rows("recycled", "_r") + _set_rows("composted", "_c"))
    return rows.select(
        parse_year(FD.YEAR).alias("year_"),
        F.col(FD.CLASSIFICATION).alias("classification"),
        "set",
        material_label("column_name").alias("material"),
        "amount",
        "percent",
    )


def material_labels(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """Published label of every material column of both sets (those present in the export)."""
    present = set(raw.columns)
    rows = []
    for set_name, (total, parts) in FD.MATERIAL_SETS.items():
        rows += [(c, set_name, c == total) for c in (total, *parts) if c in present]
    names = spark.createDataFrame(rows, "column_name string, set string, is_total boolean")
    return names.select("column_name", "set", material_label("column_name").alias("label"), "is_total")


def publishable(materials_df: DataFrame) -> DataFrame:
    """Material table as published: ``percent`` named ``percent_`` and a placeholder point."""
    return materials_df.select(
        "year_", "material", "amount", F.col("percent").alias("percent_"), fixed_point(*PLACEHOLDER_POINT, SRID_LONLAT).alias("SHAPE")
    )
