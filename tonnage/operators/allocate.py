"""Percentage allocation: spread per-row amounts over share columns and sum per group.

The share columns are unpivoted (Spark's ``Expand``, which keeps null shares) next to
the few value columns the amounts need, and summed per (group, share column) with one
buffer per amount. Both steps run inside whole-stage code generation; a single wide
aggregate with one buffer per share and amount would exceed Spark's field limit for
generated code and run interpreted. The partial aggregate combines each group on the map
side, so the shuffle carries one row per group and share column per input partition.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.sqltext import ident, sum0, text

Amount = Callable[[str], str]
SHARE_COLUMN = "_share_column"
SHARE_VALUE = "_share_value"


def share_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    shares: Sequence[str],
    amounts: Mapping[str, Amount],
    value_cols: Sequence[str],
    total: Callable[[str], str] = sum0,
) -> DataFrame:
    """Per group and share column: for each amount, the sum of ``amount(share / 100)``.

    ``amounts`` maps an output name to a function from the SQL text of the row's share
    fraction to the SQL text of its amount, over ``value_cols``; a product with a null
    factor adds nothing and an empty sum is 0; ``total`` may sum in another way. Shares are used as reported, never
    rescaled. Every (group, share column) pair present in the input gets a row, even when
    all its shares are null.
    """
    keep = [*group_cols, *value_cols]
    long = df.select(*keep, *shares).unpivot(keep, list(shares), SHARE_COLUMN, SHARE_VALUE)
    aggs = [F.expr(f"{total(fn(f'({SHARE_VALUE} / 100)'))} AS {ident(name)}") for name, fn in amounts.items()]
    return long.groupBy(*group_cols, SHARE_COLUMN).agg(*aggs)


def share_rows(
    sums: DataFrame,
    group_cols: Sequence[str],
    labels: Mapping[str, str],
    amount_names: Sequence[str],
    total_label: str | None = None,
) -> DataFrame:
    """:func:`share_sums` output with a ``name`` label per share column.

    With ``total_label``, a further row per group carries the sum of its share rows; it is
    summed from the small per-share result, not from the input.
    """
    cases = " ".join(f"WHEN {text(col)} THEN {text(label)}" for col, label in labels.items())
    rows = sums.select(*group_cols, F.expr(f"CASE {SHARE_COLUMN} {cases} END").alias("name"), *amount_names)
    if total_label is None:
        return rows
    totals = sums.groupBy(*group_cols).agg(*[F.sum(n).alias(n) for n in amount_names])
    return rows.unionByName(totals.select(*group_cols, F.lit(total_label).alias("name"), *amount_names))
