"""Publishing tables so that readers never see a partly written one.

Every table version is written once into a fresh folder and never modified. A version
becomes visible only through a commit record: a one-row JSON dataset written to a folder of
its own under ``_commits``. Spark moves a dataset's single part file into place at job
commit, so a record is either absent or complete. The record holds its number, and readers
take the highest. A stopped write leaves at most a folder without a record, which readers
and later commits ignore. One writer at a time commits to a root; of two records with one number
every reader takes the same one.

Only Spark's reader and writer are used, so the same code runs on any file system Spark
can write to. Nothing is deleted: old versions stay until an operator prunes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"


def new_attempt_id() -> str:
    return uuid.uuid4().hex


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> int:
    """Write ``df`` to a new folder ``path`` (which must not exist), in subfolders by ``partition_by``, and return its row count.

    The count is observed during the write itself, so the data is computed once.
    """
    obs = Observation("rows_written")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    observed.write.mode("errorifexists").partitionBy(*partition_by).format(fmt).save(path)
    return int(obs.get["rows"])


def read_texts(spark: SparkSession, path: str) -> DataFrame | None:
    """Text records under ``path`` (with any ``key=value`` folder columns), or None when
    nothing has been written there yet."""
    try:
        return spark.read.text(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def write_record(spark: SparkSession, path: str, record: dict) -> None:
    """Write one JSON record as its own single-file dataset at ``path`` (must not exist)."""
    one = spark.createDataFrame([(json.dumps(record),)], "value string")
    one.coalesce(1).write.mode("errorifexists").text(path)


def _commit_texts(spark: SparkSession, root: str) -> DataFrame | None:
    return read_texts(spark, f"{root}/{COMMITS}")


def current(spark: SparkSession, root: str) -> dict | None:
    """The latest commit record under ``root``, or None when nothing is committed."""
    texts = _commit_texts(spark, root)
    if texts is None:
        return None
    number = F.get_json_object("value", "$.commit").cast("long")
    row = texts.where(number.isNotNull()).orderBy(number.desc(), "value").first()
    return json.loads(row["value"]) if row else None


def commit(spark: SparkSession, root: str, record: dict, last: dict | None = None) -> int:
    """Add a commit record with the next number and return that number. ``last`` is the current record, if known."""
    last = last or current(spark, root)
    number = (last["commit"] + 1) if last else 1
    write_record(spark, f"{root}/{COMMITS}/attempt={new_attempt_id()}", dict(record, commit=number))
    return number


def read_committed(spark: SparkSession, root: str, table: str, fmt: str = "parquet") -> DataFrame:
    """The committed version of ``table`` under ``root``."""
    record = current(spark, root)
    if record is None or table not in record.get("tables", {}):
        raise FileNotFoundError(f"no committed version of {table} under {root}")
    return spark.read.format(fmt).load(record["tables"][table])


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Order-independent fingerprint of the files behind ``paths`` (path, size, time).

    Only file metadata is read; the binary file source skips file contents when the
    ``content`` column is not selected. One aggregate row reaches the driver.
    """
    files = spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime")
    row = files.agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64("path", "length", F.col("modificationTime").cast("long"))).alias("h"),
    ).first()
    return f"{int(row['n'])}-{(int(row['h'] or 0)) & 0xFFFFFFFFFFFFFFFF:016x}"
