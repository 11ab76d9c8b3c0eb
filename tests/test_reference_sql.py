"""Each job against its DuckDB statement of the same result, over the sample tables.

The SQL files beside the plans state what a job returns in a second engine; the rows must
agree as multisets (doubles to a relative 1e-9, since summation order differs).
"""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

from tonnage import jobs

from .compare import assert_same_rows

SQL_DIR = Path(jobs.__file__).parent / "plans" / "sql"
SQL_FILES = sorted(SQL_DIR.glob("*.sql"))
TABLES = ("facility_reports", "sheet_rows", "sheet_headers", "county_lookup", "county_display", "layer_fields")


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[f.stem for f in SQL_FILES])
def test_job_matches_sql(spark, data_root, sample, sql_file):
    folder = f"{data_root}/{sample}"
    if not Path(folder).exists():
        folder = f"{Path(data_root).parent}/{sample}"
    if not Path(folder).exists():
        pytest.skip(f"no {sample} sample")
    df = getattr(jobs, sql_file.stem)(spark, folder)
    con = _duck(folder)
    result = con.execute(sql_file.read_text())
    names = [d[0] for d in result.description]
    assert names == df.columns, f"{sql_file.stem}: columns {df.columns} vs {names}"
    assert_same_rows(df.collect(), result.fetchall(), label=sql_file.stem)
