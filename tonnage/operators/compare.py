"""Period comparison: current against previous value of each metric per entity.

Built as one conditional aggregate per entity, which equals a null-safe full outer
self-join of the two periods but needs a single shuffle on the entity key (partially
combined on the map side). A ``lag`` window would be wrong here: it bridges gaps between
periods and loses entities present only in the previous one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.sqltext import ident, nan_to_null, safe_ratio, text
from .stack import stack_rows


def change_expressions(current: str, previous: str) -> tuple[str, str]:
    """SQL of (pct_change, diff): diff = current - previous; pct_change = diff / previous * 100.

    Null when either value is null; 0/0 is null; a non-zero diff over 0 is plus or minus
    infinity. An undefined difference (infinity minus infinity) is null.
    """
    diff = nan_to_null(f"({current}) - ({previous})")
    pct = nan_to_null(f"{safe_ratio(diff, previous)} * 100")
    return pct, diff


def compare_periods(
    df: DataFrame,
    entity: Sequence[str],
    period_col: str,
    current: int,
    previous: int,
    metrics: Sequence[str],
) -> DataFrame:
    """One row per entity present in either period, wide.

    For each metric ``m``: ``m_pct_change``, ``m_<current>``, ``m_<previous>``, ``m_diff``.
    Each (entity, period) must have at most one row; entity keys compare null-safe.
    """
    p = ident(period_col)
    aggs = []
    for i, m in enumerate(metrics):
        aggs.append(F.expr(f"max(CASE WHEN {p} = {int(current)} THEN {ident(m)} END) AS _cur{i}"))
        aggs.append(F.expr(f"max(CASE WHEN {p} = {int(previous)} THEN {ident(m)} END) AS _prev{i}"))
    grouped = df.where(F.col(period_col).isin(current, previous)).groupBy(*entity).agg(*aggs)
    out = [ident(e) for e in entity]
    for i, m in enumerate(metrics):
        pct, diff = change_expressions(f"_cur{i}", f"_prev{i}")
        out += [
            f"{pct} AS {ident(m + '_pct_change')}",
            f"_cur{i} AS {ident(f'{m}_{current}')}",
            f"_prev{i} AS {ident(f'{m}_{previous}')}",
            f"{diff} AS {ident(m + '_diff')}",
        ]
    return grouped.selectExpr(*out)


def to_long(
    wide: DataFrame,
    keep: Sequence[str | Column],
    metrics: Sequence[str],
    current: int,
    previous: int,
    metric_names: Sequence[str] | None = None,
) -> DataFrame:
    """Stack :func:`compare_periods` output to one row per entity and metric.

    Columns: ``keep``, ``metric``, ``pct_change``, ``current``, ``previous``, ``diff``.
    """
    names = metric_names or metrics
    rows = [
        {
            "metric": text(n),
            "pct_change": ident(f"{m}_pct_change"),
            "current": ident(f"{m}_{current}"),
            "previous": ident(f"{m}_{previous}"),
            "diff": ident(f"{m}_diff"),
        }
        for m, n in zip(metrics, names)
    ]
    return stack_rows(wide, keep, rows)
