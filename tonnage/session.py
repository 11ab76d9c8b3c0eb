"""Session settings, run parameters and the shared work folder."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Run date used when none is configured; its year minus one is the comparison year.
DEFAULT_RUN_DATE = dt.date(2026, 4, 1)
# Year whose tonnage the published facility layer shows, when none is configured.
DEFAULT_PUBLICATION_YEAR = 2025

RUN_DATE_CONF = "spark.tonnage.runDate"
PUBLICATION_YEAR_CONF = "spark.tonnage.publicationYear"
CHECKPOINT_CONF = "spark.checkpoint.dir"
# Shared folder for written intermediate tables where no checkpoint folder is set.
WORK_CONF = "spark.tonnage.workDir"
# Where refreshes publish and where validation reports are written, when set.
PUBLISH_DIR_CONF = "spark.tonnage.publishDir"
OUTPUT_DIR_CONF = "spark.tonnage.outputDir"
# Where rejected report revisions and directory lines are written, when set.
QUARANTINE_DIR_CONF = "spark.tonnage.quarantineDir"

# The full-width report stages generate methods too large for the JVM's JIT; above
# this size Spark runs them operator by operator instead, which is faster here.
METHOD_LIMIT_CONF, METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit", "8000"


def build_session(app: str = "tonnage", master: str | None = None, shuffle_partitions: int | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC time zone, adaptive execution with
    skew-join splitting, a generated-code size limit the JIT can compile, and no web UI.
    ``conf`` adds settings or replaces these."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config(METHOD_LIMIT_CONF, METHOD_LIMIT)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        b = b.config(key, value)
    return b.getOrCreate()


@contextmanager
def small_methods(*sessions: SparkSession) -> Iterator[None]:
    """Set the size limit for generated code of :func:`build_session` for a while, in sessions built in another way, too."""
    before = [(s, s.conf.get(METHOD_LIMIT_CONF)) for s in sessions]
    try:
        for s in sessions:
            s.conf.set(METHOD_LIMIT_CONF, METHOD_LIMIT)
        yield
    finally:
        for s, value in reversed(before):
            s.conf.set(METHOD_LIMIT_CONF, value)


def run_date(spark: SparkSession) -> dt.date:
    """The run date: ``spark.tonnage.runDate`` (ISO date) when set, else the default."""
    value = spark.conf.get(RUN_DATE_CONF, None)
    return dt.date.fromisoformat(value) if value else DEFAULT_RUN_DATE


def publication_year(spark: SparkSession) -> int:
    value = spark.conf.get(PUBLICATION_YEAR_CONF, None)
    return int(value) if value else DEFAULT_PUBLICATION_YEAR


def table_path(source_dir: str, name: str) -> str:
    """Location of an input table in a source folder holding one Parquet table per name."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables and commit records.

    This is the cluster's ``spark.checkpoint.dir``, or ``spark.tonnage.workDir`` where that is
    unset. Only in local mode, when both are unset, a fresh local folder is made and kept in
    ``spark.tonnage.workDir`` for the session.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None) or spark.conf.get(WORK_CONF, None)
    if value:
        return value.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
    value = tempfile.mkdtemp(prefix="tonnage-work-")
    spark.conf.set(WORK_CONF, value)
    return value


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the work folder for one run's outputs."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_dir(spark)}/{purpose}/{stamp}-{os.getpid()}-{os.urandom(4).hex()}"
