"""Column expressions shared by the jobs.

All are native Spark expressions, so they run inside whole-stage code generation
and never leave the JVM. Spark runs in ANSI mode: a bare ``/`` by zero raises and a
bad cast raises, so divisions go through :func:`safe_ratio` and casts through
``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")

# A year text reads as a number when, trimmed, it is an optional sign and digits.
_YEAR_DIGITS = r"^[+-]?[0-9]+$"
# Accepted revision time forms: ISO with 'T', optional fraction and '+0000', or a plain
# 'YYYY-MM-DD HH:MM:SS'.
_TIME_FORMS = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(\+0000)?$"
    r"|^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove surrounding white space (tabs and line breaks included)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; other values, infinities included, pass."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def sum0(c: str | Column) -> Column:
    """Sum that skips nulls and gives 0.0 for an empty or all-null group."""
    return F.coalesce(F.sum(col(c)), F.lit(0.0))


def safe_ratio(n: str | Column, d: str | Column, zero_over_zero: float | None = None) -> Column:
    """n / d that never raises.

    A null operand gives null; x/0 gives plus or minus infinity by the sign of x; 0/0
    gives ``zero_over_zero`` (null by default).
    """
    n, d = col(n), col(d)
    return (
        F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
        .when(d != 0, n / d)
        .when(n > 0, F.lit(INF))
        .when(n < 0, F.lit(-INF))
        .otherwise(F.lit(zero_over_zero).cast("double"))
    )


def finite_or_null(c: str | Column) -> Column:
    """Infinite and NaN values become null."""
    c = col(c)
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(INF)), F.lit(None).cast("double")).otherwise(c)


def parse_year(c: str | Column) -> Column:
    """Year text to int: trimmed optional sign and digits read as a number, else -1."""
    t = strip(c)
    return F.when(col(c).isNull(), F.lit(None).cast("int")).otherwise(
        F.when(t.rlike(_YEAR_DIGITS), F.coalesce(t.try_cast("int"), F.lit(-1))).otherwise(F.lit(-1))
    )


def is_bad_year(c: str | Column) -> Column:
    """True for a non-null year text that is not an optional sign and digits."""
    return col(c).isNotNull() & ~strip(c).rlike(_YEAR_DIGITS)


def parse_revision_time(c: str | Column) -> Column:
    """Revision time text to a UTC timestamp; any other form, and null, give null.

    The text is read with an explicit UTC offset, so the result does not depend on the
    session time zone.
    """
    c = col(c)
    iso = F.regexp_replace(F.regexp_replace(c, r"\+0000$", ""), "T", " ")
    return F.when(c.rlike(_TIME_FORMS), F.concat(iso, F.lit("Z")).try_cast("timestamp"))


def is_bad_time(c: str | Column) -> Column:
    """True for a non-null revision time that :func:`parse_revision_time` cannot read."""
    return col(c).isNotNull() & parse_revision_time(c).isNull()


def short_facility_id(c: str | Column) -> Column:
    """Facility id without its first three characters, then without leading '0's.

    'SW00123' gives '123'; 'SW10042' gives '42'. The mapping is lossy by design.
    """
    return F.regexp_replace(F.substring(col(c), 4, 1 << 30), r"^0+", "")


def title_case(c: str | Column) -> Column:
    """Each word's first letter upper case and the rest lower case.

    Words split at every non-letter ('BASIN RIDGE' -> 'Basin Ridge', "O'NEIL-X" ->
    "O'Neil-X"), unlike ``initcap``, which splits at spaces only.
    """
    chars = F.split(F.lower(col(c)), "")
    return F.array_join(
        F.transform(
            chars,
            lambda ch, i: F.when(
                (i == 0) | ~F.get(chars, i - 1).rlike(r"^\p{L}$"), F.upper(ch)
            ).otherwise(ch),
        ),
        "",
    )


def to_double(c: str | Column) -> Column:
    """Sheet text to double: ',' removed, surrounding space stripped; unreadable or NaN -> null."""
    return nan_to_null(strip(F.regexp_replace(col(c), ",", "")).try_cast("double"))


def utc_midnight(day) -> Column:
    """Timestamp literal for midnight UTC of ``day`` (a ``datetime.date``)."""
    return F.lit(f"{day.isoformat()} 00:00:00Z").cast("timestamp")
