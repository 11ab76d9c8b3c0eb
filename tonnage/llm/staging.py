"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tonnage.session import new_run_dir


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a fresh Parquet table in the shared work folder and read it back.

    The result depends on that table only: later steps neither recompute ``df`` nor see it
    change, and a lost executor costs them a re-read.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
