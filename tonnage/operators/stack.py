"""Turn a few wide aggregate rows into long rows without a second aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.sqltext import stack


def stack_rows(df: DataFrame, keep: Sequence[str | Column], rows: Sequence[dict[str, str]]) -> DataFrame:
    """Emit, for each input row, one output row per entry of ``rows``.

    Each entry maps output column names to SQL expressions over the input row; all
    entries must have the same names in the same order. ``keep`` columns are repeated on
    every output row. This is a generator over one row (``inline`` of an array of
    structs), so it adds no shuffle and keeps the input partitioning.
    """
    return df.select(*keep, F.expr(stack(list(rows))))
