"""Whole runs: the weekly refresh of the five published tables and the validation run.

A refresh works from one snapshot of its inputs. The latest report revisions (with
their revision counts), the directory sites and the county summary are each computed
once and written as tables in a staging folder named after the snapshot; every published
table is built from those written tables, which also cuts the lineage, so a lost
executor recomputes from the staged files rather than from the raw export.

Restarting: every staged and published table is recorded as done once its write has
committed. A rerun on the same inputs (same snapshot) reuses what a stopped run
finished and writes the rest into fresh folders; the five tables become visible together
through one commit record, and the audit rows are appended only after that.
"""

from __future__ import annotations

import datetime as dt
import json
import threading
import zlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import __version__
from .. import fields as FD
from ..session import table_path
from ..sources import publish as P
from ..sources.directory import directory_sites
from ..sources.reports import accepted_revisions
from ..operators.latest import recency_rank
from . import counties as C
from . import directory as D
from . import facilities as FA
from . import materials as M
from . import reports as R
from . import validation as V

PUBLISHED = ("facilities", "counties", "materials_recycled", "materials_composted", "statewide")
INPUTS = ("facility_reports", "sheet_rows", "sheet_headers", "county_lookup", "county_display", "layer_fields")
AUDIT_SCHEMA = (
    "run_id string, snapshot string, table_name string, rows_loaded bigint, duplicate_facilities bigint, "
    "started_at timestamp, finished_at timestamp"
)


def latest_with_counts(raw: DataFrame) -> DataFrame:
    """Latest revisions (all measures, wide) with ``n_revisions``, the number of accepted
    rows of the same (facility_id, year text), copies included. One pass over the export."""
    accepted = accepted_revisions(raw).withColumn("n_revisions", F.lit(1).cast("long"))
    key = list(R.REVISION_KEY)
    payload = [c for c in accepted.columns if c not in key and c != "n_revisions"]
    rank = recency_rank("modified", tiebreak=[FD.ID])
    picked = accepted.groupBy(*key).agg(
        F.max_by(F.struct(*payload), rank).alias("_row"), F.count(F.lit(1)).alias("n_revisions")
    )
    return picked.select(*key, *[F.col(f"_row.{c}").alias(c) for c in payload], "n_revisions").select(
        *[c for c in accepted.columns]
    )


def duplicates_from_counts(latest: DataFrame) -> DataFrame:
    """The duplicate report from :func:`latest_with_counts` output."""
    dup = latest.where(F.col("facility_id").isNotNull() & F.col(FD.YEAR).isNotNull() & (F.col("n_revisions") > 1))
    return dup.groupBy("facility_id").agg(F.array_join(F.array_sort(F.collect_set(FD.YEAR)), ", ").alias("years"))


def source_hash() -> str:
    """Hash of the library's source, so that changed code doesn't reuse tables that older code staged."""
    found = 0
    for path in sorted(Path(__file__).parents[1].rglob("*.py")):
        found = zlib.crc32(path.read_bytes(), found)
    return f"{found:08x}"


class _Stage:
    """Staged tables of one snapshot: reuse finished ones, write the rest once."""

    def __init__(self, spark: SparkSession, root: str, snapshot: str):
        self.spark = spark
        self.dir = f"{root}/_staging/snapshot={snapshot}"
        self.attempt = P.new_attempt_id()
        self.lock = threading.Lock()
        done = P.read_texts(spark, f"{self.dir}/_done")
        self.done: dict[str, dict] = {}
        if done is not None:
            for r in done.where(F.col("value").isNotNull()).collect():
                rec = json.loads(r["value"])
                self.done[rec["table"]] = rec

    def table(self, name: str, build: Callable[[], DataFrame]) -> tuple[str, int]:
        with self.lock:
            if name in self.done:
                rec = self.done[name]
                return rec["path"], int(rec["rows"])
        path = f"{self.dir}/{name}/attempt={self.attempt}"
        rows = P.write_table(build(), path)
        record = {"table": name, "path": path, "rows": rows}
        P.write_record(self.spark, f"{self.dir}/_done/table={name}/attempt={self.attempt}", record)
        with self.lock:
            self.done[name] = record
        return path, rows

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.done[name]["path"])


def write_quarantine(spark: SparkSession, rejected: DataFrame, root: str, name: str) -> DataFrame:
    """Write rejected rows as a new committed version of table ``name`` under ``root`` and
    return the table as written."""
    table_root = f"{root}/{name}"
    path = f"{table_root}/versions/attempt={P.new_attempt_id()}"
    rows = P.write_table(rejected, path)
    P.commit(spark, table_root, {"tables": {name: path}, "rows": rows})
    return spark.read.parquet(path)


def publish_alone(spark: SparkSession, publish_root: str, name: str, table: DataFrame) -> DataFrame:
    """Replace the published table ``name``, all or nothing, and return it as written.

    The other published tables stay as they are. The commit record holds the number of rows loaded.
    """
    path = f"{publish_root}/versions/{name}/attempt={P.new_attempt_id()}"
    rows = P.write_table(table, path)
    last = P.current(spark, publish_root)
    P.commit(spark, publish_root, {"tables": {**(last["tables"] if last else {}), name: path}, "rows": {name: rows}})
    return spark.read.schema(table.schema).parquet(path)


def refresh(
    spark: SparkSession,
    source_dir: str,
    publish_root: str,
    run_date: dt.date,
    year: int,
) -> DataFrame:
    """Rebuild and publish the five tables from one snapshot; return this run's audit rows.

    A run that stopped before its commit is finished by the next one on the same inputs, which
    reuses the tables it completed. After a commit every table is built anew.
    """
    started = dt.datetime.now(dt.timezone.utc)
    paths = [table_path(source_dir, n) for n in INPUTS]
    snapshot = P.input_fingerprint(spark, paths) + f"-{run_date.isoformat()}-{year}-v{__version__}"
    last = P.current(spark, publish_root)
    stage = _Stage(spark, publish_root, f"{snapshot}-{source_hash()}-after-{last['commit'] if last else 0}")
    read = {n: spark.read.parquet(table_path(source_dir, n)) for n in INPUTS}
    schema = read["facility_reports"].schema

    stage.table("latest", lambda: latest_with_counts(read["facility_reports"]))
    stage.table("sites", lambda: directory_sites(spark, read["sheet_rows"], read["sheet_headers"]))
    stage.table("county_summary", lambda: C.county_summary(stage.read("latest"), schema))
    dup_path, n_dup = stage.table("duplicate_report", lambda: duplicates_from_counts(stage.read("latest")))

    def overlay() -> DataFrame:
        sites = D.open_located_sites(stage.read("sites"))
        placed = D.placed_sites(sites, D.county_shapes_utm(read["county_lookup"]))
        return D.overlaid_sites(placed, FA.facility_summary(stage.read("latest")), year)

    def facilities() -> DataFrame:
        stage.table("overlay", overlay)
        fields = [r["field_name"] for r in read["layer_fields"].orderBy("position").collect()]
        return D.facility_layer(stage.read("overlay"), fields, run_date)

    def statewide() -> DataFrame:
        return C.statewide_summary(C.statewide_metrics(stage.read("county_summary")), C.recovery_rate(stage.read("latest")))

    builders = {
        "facilities": facilities,
        "counties": lambda: C.county_layer(stage.read("county_summary"), read["county_display"]),
        "materials_recycled": lambda: M.publishable(M.materials_recycled(stage.read("latest"))),
        "materials_composted": lambda: M.publishable(M.materials_composted(stage.read("latest"))),
        "statewide": statewide,
    }
    # The five tables are independent: their jobs run concurrently and share the cluster.
    with ThreadPoolExecutor(max_workers=len(builders)) as pool:
        futures = {name: pool.submit(stage.table, f"published_{name}", build) for name, build in builders.items()}
        written = {name: f.result() for name, f in futures.items()}

    tables = {name: path for name, (path, _) in written.items()}
    tables["duplicate_report"] = dup_path
    tables["overlay_conflicts"], _ = stage.table("overlay_conflicts", lambda: D.overlay_conflicts(stage.read("overlay")))
    P.commit(spark, publish_root, {"snapshot": snapshot, "run_id": stage.attempt, "tables": tables})
    finished = dt.datetime.now(dt.timezone.utc)
    audit = spark.createDataFrame(
        [(stage.attempt, snapshot, name, rows, n_dup, started, finished) for name, (_, rows) in written.items()],
        AUDIT_SCHEMA,
    )
    audit.coalesce(1).write.mode("append").parquet(f"{publish_root}/audit")
    return audit.select("table_name", "rows_loaded", "duplicate_facilities", "started_at", "finished_at")


# Texts are written as they are, edge spaces included, with quotes doubled.
CSV_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}


def run_validation(
    spark: SparkSession, raw: DataFrame, run_date: dt.date, out_dir: str, single_file: bool = False
) -> dict[str, DataFrame]:
    """The validation run: facility, county and state comparisons of last year.

    Fails before anything is written when the comparison year or the year before has no rows.
    Every run has a new folder under ``out_dir``. Writes the wide
    report (rate columns first) as ``validation_<run date>.csv`` with a header under
    ``out_dir``: a folder of sorted part files, each with the header (one file only with
    ``single_file``, which routes the whole report through one task). Returns
    ``{"wide": ..., "long": ..., "path": ...}``. The latest revisions, the facility
    comparison rows and the county summary are written once to ``out_dir`` and every
    comparison reads them from there.
    """
    year = V.comparison_year(run_date)
    # Keeping the latest revisions never removes a year, so the accepted rows show which there are.
    R.check_periods(R.require_periods(accepted_revisions(raw, []), year))
    out_dir = f"{out_dir}/run={P.new_attempt_id()}"
    measures = list(dict.fromkeys(C.county_measures(raw.schema) + FA.facility_metric_measures()))
    staged = f"{out_dir}/latest_revisions"
    P.write_table(R.latest_revisions(raw, measures, [FD.NAME, FD.CLASSIFICATION]), staged)
    latest = spark.read.parquet(staged)
    P.write_table(V.facility_comparison_rows(R.drop_null_year_facilities(latest), raw.schema, year), f"{out_dir}/facility_rows")
    rows = spark.read.parquet(f"{out_dir}/facility_rows")
    P.write_table(C.county_summary(latest, raw.schema), f"{out_dir}/county_summary")
    summary = spark.read.parquet(f"{out_dir}/county_summary")
    metrics = C.statewide_metrics(summary)
    wide = V.validation_report(V.facility_yoy(rows, raw.schema, year), V.county_yoy(summary, year), V.state_yoy(metrics, year))
    path = f"{out_dir}/validation_{run_date.isoformat()}.csv"
    report = V.csv_ready(wide)
    (report.coalesce(1) if single_file else report).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    long = V.validation_changes_long(rows, raw.schema, summary, metrics, year)
    return {"wide": spark.read.options(**CSV_OPTIONS, multiLine=True).schema(wide.schema).csv(path), "long": long, "path": path}
