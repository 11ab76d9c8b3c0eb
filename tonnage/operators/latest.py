"""Keep-latest: one row per key, the one with the greatest rank.

Implemented as a grouped ``max_by`` rather than a ``row_number`` window. The aggregate
runs partially on the map side, so a key that holds a large share of all rows is
reduced to one candidate per input partition before the shuffle; a window would send
every row of that key to a single task and sort them there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.sqltext import ident

_WINNER = "_latest_row"


def recency_rank(time_col: str, tiebreak: Sequence[str] = (), null_time_wins: bool = True) -> Column:
    """Rank struct for :func:`keep_latest`: later time wins; ties go to the greatest tiebreak.

    With ``null_time_wins`` a null time ranks above every time; otherwise it ranks below.
    """
    t = F.col(time_col)
    flag = t.isNull() if null_time_wins else t.isNotNull()
    return F.struct(flag.alias("_flag"), t.alias("_time"), *[F.col(c).alias(f"_tie{i}") for i, c in enumerate(tiebreak)])


def keep_latest(df: DataFrame, keys: Sequence[str], rank: Column) -> DataFrame:
    """One row per distinct ``keys`` (null equal to null): the row with the greatest ``rank``.

    The whole winning row is kept and the input column order preserved. Which of several
    rows with an equal rank wins is decided by the values in ``rank`` alone; rows equal in
    every rank field should be copies.
    """
    payload = [c for c in df.columns if c not in keys]
    row = F.expr(f"struct({', '.join(ident(c) for c in payload)})")
    picked = df.groupBy(*keys).agg(F.max_by(row, rank).alias(_WINNER))
    return picked.selectExpr(*[ident(c) if c in keys else f"{_WINNER}.{ident(c)}" for c in df.columns])
