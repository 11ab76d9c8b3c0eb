"""The same null and ratio policies as :mod:`.columns`, as Spark SQL text.

Jobs that generate many similar expressions (one per share column, metric or material)
build them as SQL text and hand each to Spark in a single call, instead of assembling
every expression node from Python. The plans are identical; only driver-side planning
time differs, which matters for wide reports with a hundred or more generated columns.
"""

from __future__ import annotations

NULL_DOUBLE = "CAST(NULL AS DOUBLE)"
POS_INF = "CAST('Infinity' AS DOUBLE)"
NEG_INF = "CAST('-Infinity' AS DOUBLE)"


def ident(name: str) -> str:
    """A quoted column name."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """A string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sum0(expr: str) -> str:
    """Sum that skips nulls and gives 0.0 for an empty or all-null group."""
    return f"coalesce(sum({expr}), 0D)"


def nan_to_null(expr: str) -> str:
    return f"nanvl({expr}, {NULL_DOUBLE})"


def safe_ratio(n: str, d: str, zero_over_zero: float | None = None) -> str:
    """n / d without raising: null operand -> null, x/0 -> +-infinity, 0/0 -> ``zero_over_zero``."""
    zero = NULL_DOUBLE if zero_over_zero is None else f"CAST({float(zero_over_zero)!r} AS DOUBLE)"
    return (
        f"(CASE WHEN ({n}) IS NULL OR ({d}) IS NULL THEN {NULL_DOUBLE} "
        f"WHEN ({d}) != 0 THEN ({n}) / ({d}) "
        f"WHEN ({n}) > 0 THEN {POS_INF} WHEN ({n}) < 0 THEN {NEG_INF} ELSE {zero} END)"
    )


def finite_or_null(expr: str) -> str:
    return f"(CASE WHEN isnan({expr}) OR abs({expr}) = {POS_INF} THEN {NULL_DOUBLE} ELSE {expr} END)"


def stack(rows: list[dict[str, str]]) -> str:
    """``inline`` over an array of named structs: one output row per entry of ``rows``."""
    structs = []
    for r in rows:
        fields = ", ".join(f"{text(k)}, {v}" for k, v in r.items())
        structs.append(f"named_struct({fields})")
    return f"inline(array({', '.join(structs)}))"
