"""Upserting batches of report revisions into a stored latest-revision table.

The table is a list of runs, written once each. A run holds at most one row per (facility_id, year text), and
reading the table reduces all runs with the same keep-latest rule as
:func:`tonnage.plans.reports.latest_revisions`. A merge writes the batch as a new run. If the runs before it aren't
several times as large, it takes their rows in as well, so a small batch writes about its own size, there are only a few runs,
and each row is rewritten only a few times however large the table grows.

A run is split by report year. Corrections concern recent years, so readers of some years skip the rest.

A merge takes effect through one commit record, which names the runs and the batches merged so far. Readers
follow the latest record, so the table is never seen partly merged, and a batch that is merged again is skipped. Merging
it twice would change nothing anyway: keep-latest gives the same table for any order of batches, up to ties.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import fields as FD
from ..functions import parse_year
from ..operators.latest import keep_latest, recency_rank
from ..session import small_methods
from ..sources import publish as P
from ..sources.reports import accepted_revisions
from .reports import REVISION_KEY

YEAR_PART = "year_part"
# In the rows given to ``derive``: whether a row counts from this merge on, or no longer counts.
COUNTS = "_counts"
# A run is rewritten with a later one unless it has more than this many times its rows.
GROWTH = 4
# A series of batches leaves its runs as they are until the table has this many.
SERIES_RUNS = 16


def year_part() -> Column:
    """Report year a row is stored under (malformed and missing year texts under -1)."""
    return F.coalesce(parse_year(FD.YEAR), F.lit(-1))


def latest_of(rows: DataFrame) -> DataFrame:
    """One row per revision key: the latest."""
    return keep_latest(rows, [*REVISION_KEY], recency_rank("modified", tiebreak=[FD.ID]))


def _runs(spark: SparkSession, runs: list[dict], years: set[int] | None = None) -> DataFrame | None:
    """The rows of some runs, of all or some report years."""
    if not runs:
        return None
    paths = [run["path"] for run in runs]
    rows = spark.read.option("basePath", paths[0].rpartition("/")[0]).parquet(*paths)
    return (rows if years is None else rows.where(F.col(YEAR_PART).isin(*years))).drop(YEAR_PART, "attempt")


def read_latest_table(spark: SparkSession, table_root: str, years: set[int] | None = None) -> DataFrame | None:
    """The stored latest-revision table (wide), or None before the first merge.

    With ``years``, only the rows of those report years are read.
    """
    record = P.current(spark, table_root)
    rows = _runs(spark, record["runs"], years) if record else None
    # A run holds each key once.
    return rows if rows is None or len(record["runs"]) == 1 else latest_of(rows)


def is_merged(record: dict, batch_id: str) -> bool:
    """Whether a commit record names the batch. Batches ``name#number`` come in order, so the last number is enough."""
    name, _, number = batch_id.rpartition("#")
    return int(number) <= record["last"].get(name, -1) if name and number.isdigit() else batch_id in record["batches"]


def _with_batch(record: dict, batch_id: str) -> dict:
    name, _, number = batch_id.rpartition("#")
    if name and number.isdigit():
        return {**record, "last": {**record["last"], name: int(number)}}
    return {**record, "batches": [*record["batches"], batch_id]}


def _write_run(spark: SparkSession, table_root: str, rows: DataFrame) -> dict:
    path = f"{table_root}/runs/attempt={P.new_attempt_id()}"
    split = rows.withColumn(YEAR_PART, year_part()).hint("rebalance", F.col(YEAR_PART))
    return {"path": path, "rows": P.write_table(split, path, partition_by=[YEAR_PART])}


def merge_batch(
    spark: SparkSession,
    table_root: str,
    batch: DataFrame,
    batch_id: str,
    derive: Callable[[dict, DataFrame], dict] | None = None,
    measures: Sequence[str] = (),
    read_once: bool = False,
    most_runs: int = 0,
) -> bool:
    """Merge the accepted revisions of ``batch`` (raw export rows) into the table.

    Returns False when the batch was already merged. ``derive(record, changes)`` may add fields to the commit
    record, from the last record and the rows of :func:`_changes` with their ``measures``. They take effect
    together with the merge. With ``read_once``, or if there is something to derive, the batch is written as a run
    before anything else and read from there. That pays where each pass over it reads all its columns, as over a
    stream's micro-batch. Earlier runs are taken in only if there are ``most_runs`` of them or more.
    """
    record = P.current(spark, table_root) or {"runs": [], "last": {}, "batches": [], "commit": 0}
    if is_merged(record, batch_id):
        return False
    runs, added, own = list(record["runs"]), {}, None
    with small_methods(spark, batch.sparkSession):
        incoming = accepted_revisions(batch)
        if derive or read_once:
            own = _write_run(spark, table_root, latest_of(incoming))
            size = own["rows"]
            incoming = _runs(spark, [own]) if size else incoming
        else:
            size = accepted_revisions(batch, [], []).count()
        if size and derive:
            # At most one row for each report year reaches the driver.
            years = {r[YEAR_PART] for r in incoming.select(year_part().alias(YEAR_PART)).distinct().collect()}
            added = derive(record, _changes(_runs(spark, runs, years), incoming, measures))
        if size:
            taken = []
            while len(record["runs"]) >= most_runs and runs and runs[-1]["rows"] <= GROWTH * size:
                taken.append(runs.pop())
                size += taken[-1]["rows"]
            if taken or own is None:
                stored = _runs(spark, taken)
                own = _write_run(spark, table_root, latest_of(incoming if stored is None else stored.unionByName(incoming)))
            runs.append(own)
    P.commit(spark, table_root, _with_batch({**record, **added, "runs": runs}, batch_id), last=record)
    return True


def _changes(stored: DataFrame | None, incoming: DataFrame, measures: Sequence[str]) -> DataFrame:
    """The latest rows of the incoming keys after the merge (``_counts`` true) and before it (``_counts`` false)."""
    columns = [FD.ID, *REVISION_KEY, "modified", *measures]
    if stored is None:
        return incoming.select(*columns, F.lit(True).alias(COUNTS))
    rows = stored.select(*columns, F.lit(False).alias("_new")).unionByName(incoming.select(*columns, F.lit(True).alias("_new")))
    rank, payload = recency_rank("modified", tiebreak=[FD.ID]), [c for c in columns if c not in REVISION_KEY]
    row = F.struct(*payload)
    found = rows.groupBy(*REVISION_KEY).agg(
        F.max_by(row, rank).alias("after"), F.max_by(row, F.when(~F.col("_new"), rank)).alias("before"), F.max("_new").alias("_new")
    )
    both = F.array(F.struct(F.lit(True).alias(COUNTS), F.col("after").alias("row")), F.struct(F.lit(False).alias(COUNTS), F.col("before").alias("row")))
    long = found.where("_new").select(*REVISION_KEY, F.inline(both)).where("row IS NOT NULL")
    return long.select(*REVISION_KEY, "row.*", COUNTS)


def merge_batches(spark: SparkSession, table_root: str, batches: list[tuple[str, DataFrame]]) -> DataFrame:
    """Merge ``(batch_id, rows)`` pairs in turn, skipping those already merged, and return
    the resulting table. Rerunning after a stop resumes from the commit log.

    Most runs are written only once, as the next batch of the series would have them rewritten again."""
    for batch_id, rows in batches:
        merge_batch(spark, table_root, rows, batch_id, most_runs=SERIES_RUNS)
    table = read_latest_table(spark, table_root)
    if table is None:
        raise ValueError("no batch has been merged")
    return table
