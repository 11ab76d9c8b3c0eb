"""Column expressions: null and ratio policies, year and time parsing, ids and labels."""

from .columns import (
    finite_or_null,
    nan_to_null,
    parse_revision_time,
    parse_year,
    safe_ratio,
    short_facility_id,
    strip,
    sum0,
    title_case,
    to_double,
    utc_midnight,
)
from .labels import material_label

__all__ = [
    "finite_or_null",
    "material_label",
    "nan_to_null",
    "parse_revision_time",
    "parse_year",
    "safe_ratio",
    "short_facility_id",
    "strip",
    "sum0",
    "title_case",
    "to_double",
    "utc_midnight",
]
