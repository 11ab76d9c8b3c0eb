"""Overlay: attach values from an update table and let its non-null values win."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# How many update rows a row matched (null for none).
MATCHES = "n_updates"


def overlay_non_null(
    base: DataFrame, updates: DataFrame, key: str, overwrite: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    """Left-join ``updates`` to ``base`` on ``key`` and overwrite columns with non-null values.

    Every base row is kept, once per matching update row. ``carry`` columns are taken from
    the update (null without a match). Each ``overwrite`` column takes the update's value
    when it is non-null (an empty string does overwrite), else keeps the base value. A key
    with several update rows is ambiguous: it is not overwritten at all. The last column,
    ``n_updates``, shows these conflicts.
    """
    renamed = {c: f"_new_{c}" for c in overwrite}
    upd = updates.select(
        F.col(key), *[F.col(c).alias(renamed[c]) for c in overwrite], *[F.col(c) for c in carry]
    ).withColumn(MATCHES, F.count(F.lit(1)).over(Window.partitionBy(key)))
    joined = base.join(upd, on=key, how="left")
    single = F.col(MATCHES) == 1
    out = [
        (F.when(single & F.col(renamed[c]).isNotNull(), F.col(renamed[c])).otherwise(F.col(c)).alias(c) if c in renamed else F.col(c))
        for c in base.columns
    ]
    return joined.select(*out, *[F.col(c) for c in carry], MATCHES)


def conflicts(overlaid: DataFrame, key: str) -> DataFrame:
    """The keys of an overlay that several update rows match."""
    return overlaid.where(F.col(MATCHES) > 1).select(key).distinct()
