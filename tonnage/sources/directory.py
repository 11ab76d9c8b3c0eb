"""Reading the site directory: two sheets of text cells plus their header rows.

Header names come from the header table, never from the data lines. They are normalized
with Spark expressions and only the resulting (sheet, position, column name) mapping is
brought to the driver: it is bounded by the sheets' width, not by their length. Each
output column is then one ``CASE sheet`` over cell positions, so turning lines into
typed rows is a single map-only projection.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import to_double

# Renames applied after sanitizing (every non-alphanumeric character to '_', lower case).
HEADER_RENAMES = {
    "longitude_": "longitude",
    "accept_material_dropped_off_by_the_public": "accept_material_dropped_off_by_",
    "gallons_of_used_oil_collected_for_recycling_last_year": "gallons_of_used_oil_collected_f",
}
# The used-oil sheet calls the class column 'Type'.
UOCC_SHEET = "UOCCs"
# The sheet's own tons-diverted column is dropped: reports are the source of tonnage.
DROPPED_PREFIX = "tons_of_material_diverted_from_"
NUMERIC_COLUMNS = ("latitude", "longitude", "gallons_of_used_oil_collected_f")


# Columns of the typed site table after its sheet.
SITE_COLUMNS = (
    "id_",
    "facility_name",
    "status",
    "class",
    "facility_type",
    "address",
    "city",
    "latitude",
    "longitude",
    "phone_no_",
    "website",
    "accept_material_dropped_off_by_",
    "gallons_of_used_oil_collected_f",
    "notes",
)
# Cells read of each line of a CSV file. Files with wider lines are refused.
CSV_WIDTH = 200


def column_name(sheet: Column, header: Column) -> Column:
    """The normalized column name of a header, null for blank and dropped ones."""
    h = F.regexp_replace(header, r"\s*[\r\n]+\s*", " ")
    h = F.when((sheet == UOCC_SHEET) & (h == "Type"), F.lit("Class")).otherwise(h)
    name = F.lower(F.regexp_replace(h, "[^0-9A-Za-z]", "_"))
    for old, new in HEADER_RENAMES.items():
        name = F.when(name == old, F.lit(new)).otherwise(name)
    blank = F.regexp_replace(header, r"\s", "") == ""
    return F.when(~blank & ~name.startswith(DROPPED_PREFIX), name)


def normalized_headers(headers: DataFrame) -> DataFrame:
    """(sheet, position, column) with normalized names; blank and dropped headers removed."""
    named = headers.select("sheet", "position", column_name(F.col("sheet"), F.col("header")).alias("column"))
    return named.where("column IS NOT NULL")


def header_mapping(headers: DataFrame) -> list[tuple[str, int, str]]:
    """The normalized header mapping on the driver (bounded by the sheets' width)."""
    rows = normalized_headers(headers).collect()
    return [(r["sheet"], int(r["position"]), r["column"]) for r in rows]


def directory_sites_from(lines: DataFrame, mapping: list[tuple[str, int, str]]) -> DataFrame:
    """One typed row per sheet line; cell i belongs to header position i of its sheet.

    Columns are ordered by their smallest header position across sheets, so sheets stack
    by name and a column a sheet lacks is null. Missing trailing cells are null.
    """
    by_column: dict[str, dict[str, int]] = {}
    for sheet, pos, column in mapping:
        by_column.setdefault(column, {})[sheet] = pos
    order = sorted(by_column, key=lambda c: (min(by_column[c].values()), c))
    cols = []
    for column in order:
        expr = None
        for sheet, pos in sorted(by_column[column].items()):
            cell = F.get(F.col("cells"), pos)
            expr = F.when(F.col("sheet") == sheet, cell) if expr is None else expr.when(F.col("sheet") == sheet, cell)
        expr = to_double(expr) if column in NUMERIC_COLUMNS else expr
        cols.append(expr.alias(column))
    return lines.select("row_id", "sheet", *cols)


def directory_sites(spark: SparkSession, lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Both sheets as one typed site table with normalized column names."""
    return directory_sites_from(lines, header_mapping(headers))


def _csv_lines(spark: SparkSession, path: str, header: bool) -> DataFrame:
    """``file`` and ``cells`` of every line; ``header`` leaves out the first line of each file."""
    schema = ", ".join(f"c{i} string" for i in range(CSV_WIDTH + 1))
    lines = spark.read.csv(path, schema=schema, header=header, multiLine=True, escape='"', lineSep="\n", maxCharsPerColumn=-1)
    too_wide = F.raise_error(F.lit(f"a line has more than {CSV_WIDTH} cells"))
    cells = F.when(F.col(f"c{CSV_WIDTH}").isNull(), F.array(*[f"c{i}" for i in range(CSV_WIDTH)])).otherwise(too_wide)
    return lines.select(F.col("_metadata.file_path").alias("file"), cells.alias("cells"))


def sites_from_csv(spark: SparkSession, sheets: Mapping[str, str]) -> DataFrame:
    """The typed site table from CSV exports: ``sheets`` maps each sheet's name to its file or folder of files.

    Every file starts with a line of headers and may have its columns in an order of its own; cells are found by
    the header above them, the first one where a name repeats. Quoted cells may hold line breaks. Empty cells are null.
    """

    def sheet_lines(sheet: str, path: str) -> DataFrame:
        numbered = _csv_lines(spark, path, header=False).withColumn("n", F.monotonically_increasing_id())
        headers = numbered.groupBy("file").agg(F.min_by("cells", "n").alias("headers"))
        names = F.transform("headers", lambda h: F.coalesce(column_name(F.lit(sheet), h), F.lit("")))
        lines = _csv_lines(spark, path, header=True).join(headers.select("file", names.alias("names")), "file")
        return lines.select(F.lit(sheet).alias("sheet"), "names", "cells")

    def site_column(name: str) -> Column:
        place = F.array_position("names", F.lit(name)).cast("int")
        cell = F.when(place > 0, F.nullif(F.get("cells", place - 1), F.lit("")))
        return (to_double(cell) if name in NUMERIC_COLUMNS else cell).alias(name)

    lines = reduce(DataFrame.unionByName, [sheet_lines(s, p) for s, p in sheets.items()])
    return lines.select("sheet", *map(site_column, SITE_COLUMNS))
