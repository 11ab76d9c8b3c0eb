"""Structured Streaming: keep the latest revisions and the county summary current.

Report revisions arrive as files in a landing folder. Each micro-batch is merged into the
latest-revision table of :mod:`tonnage.plans.merge` from ``foreachBatch``. The stream's checkpoint records which
files each batch read; the table's commit record names the last batch merged, so a
batch replayed after a restart is skipped and none is lost or counted twice. No
watermark is used: a revision may arrive years late and must still win if it is newer,
so no arrival is ever dropped.

The county summary is kept as sums per year text and share column, a few hundred rows. A batch subtracts what its keys
counted before the merge and adds what they count after it. The sums are decimals, so what is
subtracted leaves no rest, and they are committed in the same record as the merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import fields as FD
from ..operators.allocate import SHARE_COLUMN
from ..plans import counties as C
from ..plans.merge import COUNTS, merge_batch, read_latest_table
from ..sources import publish as P

_EXACT = "decimal(38,12)"


def _stream(spark: SparkSession, landing_dir: str, schema: StructType, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> None:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    query.awaitTermination()


def latest_revision_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    table_root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> DataFrame | None:
    """Merge arriving revisions into the latest-revision table at ``table_root``.

    With ``available_now`` the query processes what has arrived and stops; otherwise it
    runs until stopped. Returns the table as it stands when the query ends.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, table_root, batch, f"{checkpoint}#{batch_id}", read_once=True)

    _run(_stream(spark, landing_dir, schema, files_per_batch), upsert, checkpoint, available_now)
    return read_latest_table(spark, table_root)


def county_summary_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    table_root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Keep the latest-revision table at ``table_root`` and its county summary current as revisions arrive.

    Returns the committed summary.
    """
    tons = [f"county_wide_msw_{t}" for t in C.TONS]

    def exact_sum(amount: str) -> str:
        return f"coalesce(sum(CAST({amount} AS {_EXACT})), CAST(0 AS {_EXACT}))"

    def update_sums(record: dict, changes: DataFrame) -> dict:
        found = C.allocation_sums(changes, schema, (COUNTS,), total=exact_sum)[0]
        sums = found.select(FD.YEAR, SHARE_COLUMN, *[F.when(F.col(COUNTS), F.col(t)).otherwise(-F.col(t)).alias(t) for t in tons])
        if "county_sums" in record:
            sums = sums.unionByName(spark.read.parquet(record["county_sums"]))
        sums = sums.groupBy(FD.YEAR, SHARE_COLUMN).agg(*[F.sum(t).cast(_EXACT).alias(t) for t in tons])
        path = f"{table_root}/county_sums/attempt={P.new_attempt_id()}"
        P.write_table(sums, path)
        return {"county_sums": path}

    def update(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, table_root, batch, f"{checkpoint}#{batch_id}", update_sums, C.county_measures(schema))

    _run(_stream(spark, landing_dir, schema, files_per_batch), update, checkpoint, available_now)
    record = P.current(spark, table_root)
    if record is None or "county_sums" not in record:
        raise ValueError("no revisions have arrived")
    sums = spark.read.parquet(record["county_sums"])
    return C.summary_of(sums.withColumns({t: F.col(t).cast("double") for t in tons}), schema).drop(C.YEAR_TEXT_COLUMN)
