"""Reading the facility report export.

The export is one wide row per submitted revision. Reading keeps it wide: each job
names the measures it needs, so the Parquet scan reads only those columns, and the
accepted-revision filter is pushed into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import fields as FD
from ..functions import parse_revision_time
from ..functions import sqltext as sql
from ..functions.columns import is_bad_time, is_bad_year


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """The raw export, as stored (Parquet)."""
    return spark.read.parquet(path)


def _has_field(schema: StructType, dotted: str) -> bool:
    head, _, rest = dotted.partition(".")
    for f in schema.fields:
        if f.name == head:
            if not rest:
                return True
            return isinstance(f.dataType, StructType) and _has_field(f.dataType, rest)
    return False


def field_presence(schema: StructType) -> list[tuple[str, bool]]:
    """Each required field (nested ones written parent.child) and whether it exists."""
    return [(name, _has_field(schema, name)) for name in FD.REQUIRED_FIELDS]


def require_fields(schema: StructType) -> None:
    """Raise one ``ValueError`` naming every required field the export lacks."""
    missing = [name for name, ok in field_presence(schema) if not ok]
    if missing:
        raise ValueError(f"report export lacks required fields: {', '.join(missing)}")


def field_check(spark: SparkSession, schema: StructType, fail: bool = True) -> DataFrame:
    """One row per required field with ``present``; fails first when any is absent."""
    if fail:
        require_fields(schema)
    return spark.createDataFrame(field_presence(schema), "field string, present boolean")


def is_accepted() -> F.Column:
    """Accepted revisions: status exactly 'Submitted' and record type exactly 'Annual Report'."""
    return (F.col("Status__c") == FD.ACCEPTED_STATUS) & (F.col(FD.RECORD_TYPE_FIELD) == FD.ACCEPTED_RECORD_TYPE)


OPTIONAL_TEXTS = (FD.NAME, FD.CLASSIFICATION, FD.DROP_OFF, FD.PHONE, FD.WEBSITE)


def accepted_revisions(
    raw: DataFrame, measures: Sequence[str] | None = None, texts: Sequence[str] | None = None
) -> DataFrame:
    """Accepted revisions, wide: ``Id``, ``facility_id``, year text, text fields,
    ``modified`` and measures.

    ``measures`` names the double columns to carry and ``texts`` the optional text fields
    (name, classification, drop-off flag, phone, website); both default to all. Carrying
    only what a job needs keeps the Parquet scan narrow. NaN is read as null. Repeated
    export rows stay repeated.
    """
    require_fields(raw.schema)
    if measures is None:
        measures = FD.measure_columns(raw.schema)
    wanted = set(OPTIONAL_TEXTS if texts is None else texts)
    text_cols = [F.col(c) for c in (FD.NAME, FD.YEAR, FD.CLASSIFICATION, FD.DROP_OFF, FD.PHONE, FD.WEBSITE) if c == FD.YEAR or c in wanted]
    return raw.where(is_accepted()).select(
        F.col(FD.ID),
        F.col(FD.FACILITY_ID_FIELD).alias("facility_id"),
        *text_cols,
        parse_revision_time(FD.MODIFIED_TEXT).alias("modified"),
        *[F.expr(f"{sql.nan_to_null(sql.ident(m))} AS {sql.ident(m)}") for m in measures],
    )


def with_measure_map(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Fold the wide measure columns into one ``measures`` map column (name -> value)."""
    pairs = ", ".join(f"{sql.text(m)}, CAST({sql.ident(m)} AS DOUBLE)" for m in measures)
    keep = [c for c in df.columns if c not in set(measures)]
    return df.select(*keep, F.expr(f"map({pairs}) AS measures"))


def reject_reasons(raw: DataFrame) -> DataFrame:
    """Every input row with at least one reason it is left out or unreadable.

    Reasons, sorted: bad_time, bad_year, no_facility_id, no_year, not_annual, not_submitted.
    """
    status = F.col("Status__c")
    rtype = F.col(FD.RECORD_TYPE_FIELD)
    checks = [
        ("not_submitted", status.isNull() | (status != FD.ACCEPTED_STATUS)),
        ("not_annual", rtype.isNull() | (rtype != FD.ACCEPTED_RECORD_TYPE)),
        ("no_facility_id", F.col(FD.FACILITY_ID_FIELD).isNull()),
        ("no_year", F.col(FD.YEAR).isNull()),
        ("bad_year", is_bad_year(FD.YEAR)),
        ("bad_time", is_bad_time(FD.MODIFIED_TEXT)),
    ]
    reasons = F.array_sort(F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks]), lambda x: x.isNotNull()))
    return (
        raw.select(F.col(FD.ID), F.col("Status__c"), F.col(FD.YEAR), F.col(FD.MODIFIED_TEXT), reasons.alias("reasons"))
        .where(F.size("reasons") > 0)
    )
