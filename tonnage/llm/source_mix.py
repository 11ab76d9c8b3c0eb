"""Mixing sources to target weights by hash thresholds.

Every source gets a budget of words. Its documents are taken whole, as many full passes as fit,
and one further pass over the documents whose id hashes below the source's threshold.
The threshold comes from histograms: words are summed per source and hash bucket, the bucket in
which the budget runs out is found, and only that bucket is split again, until the few
documents in it can be summed one by one. Documents are never sorted as a whole, and adding
documents or budget only moves the threshold, so a larger mix contains the smaller one.

Null texts have no words. Documents without words are never taken. A null source is a source
of its own, after all others. Rows that repeat an id are taken or left together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import staged

# Weights of the sources in code point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
# Words in the mix, as a multiple of the words in all sources.
TOTAL = 1.5
# Most passes over one source.
MOST_PASSES = 2.0
# Bits of the hash that one histogram resolves; with LEVELS histograms a source of ten billion
# documents has about 600 in its last boundary bucket.
BUCKET_BITS = 12
LEVELS = 2
# A source's documents meet its threshold in so many separate groups.
SALTS = 64


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and U+0009 to U+000D."""
    return F.coalesce(F.regexp_count(text, F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long")


def _place(key: Column) -> Column:
    """A document's place in its source, from 0 to 2^62."""
    return F.shiftrightunsigned(F.xxhash64(key.cast("string"), F.lit("mix")), 2)


def _bucket(level: int) -> Column:
    return F.shiftright(F.col("place"), 62 - BUCKET_BITS * (level + 1)).bitwiseAND(2**BUCKET_BITS - 1)


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total: float = TOTAL, most_passes: float = MOST_PASSES
) -> DataFrame:
    """``source, source_size, target`` from ``source, size``.

    Sources in code point order (null last) share ``total`` times all words by the repeating
    ``weights``. No target passes ``most_passes`` times its source; what a source cannot take
    is shared again among the others by weight.
    """
    # Rank the sources without gathering them: sort in ranges, then add the sizes of the ranges before.
    ordered = staged(
        sizes.groupBy("source")
        .agg(F.sum("size").cast("long").alias("source_size"))
        .orderBy(F.col("source").asc_nulls_last())
        .withColumn("at", F.monotonically_increasing_id()),
        "source-mix",
    ).withColumn("range", F.shiftright("at", 33))
    before = ordered.groupBy("range").agg(F.count("*").alias("n")).withColumn(
        "before", F.sum("n").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    )
    rank = F.coalesce("before", F.lit(0)) + F.col("at").bitwiseAND(2**33 - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(rank, F.lit(len(weights))) + 1).cast("int"))
    sources = staged(
        ordered.join(before.select("range", "before"), "range").select("source", "source_size", weight.alias("weight")), "source-mix"
    )
    # Words per unit of weight: raised until no further source reaches its limit.
    limit = F.col("source_size") * F.lit(float(most_passes))
    budget = total * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        capped = limit <= F.col("weight") * F.lit(level)
        row = sources.agg(
            F.count_if(capped).alias("full"),
            F.coalesce(F.sum(F.when(capped, limit)), F.lit(0.0)).alias("taken"),
            F.coalesce(F.sum(F.when(~capped, F.col("weight"))), F.lit(0.0)).alias("weights"),
        ).first()
        if row["full"] == full or not row["weights"]:
            level = level if row["weights"] else float("inf")
            break
        full, level = row["full"], max(0.0, budget - row["taken"]) / row["weights"]
    target = F.least(limit, F.col("weight") * F.lit(level))
    return sources.select("source", "source_size", F.when(F.col("source_size") > 0, target).otherwise(0.0).alias("target"))


def source_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``source, source_size, target, passes, last_place``: full passes over the source and the
    hash place up to which documents are taken once more."""
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("passes", passes.cast("int")).withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
    left, rows = plan.select(F.col("source").alias("s"), "rest"), sizes.where("size > 0")
    running = Window.partitionBy("s").orderBy("bucket")
    for level in range(LEVELS):
        sums = rows.groupBy("source", _bucket(level).alias("bucket")).agg(F.sum("size").alias("size"))
        sums = sums.join(left, F.col("source").eqNullSafe(F.col("s"))).withColumn("up_to", F.sum("size").over(running))
        edge = sums.where((F.col("up_to") >= F.col("rest")) & (F.col("up_to") - F.col("size") < F.col("rest")))
        edge = staged(edge.select("s", "bucket", (F.col("rest") - F.col("up_to") + F.col("size")).alias("rest")), "source-mix")
        rows = staged(_with_source(rows, edge, "s").where(_bucket(level) == F.col("bucket")).select("source", "size", "place"), "source-mix")
        left = edge.drop("bucket")
    places = rows.groupBy("source", "place").agg(F.sum("size").alias("size"))
    places = places.join(left, F.col("source").eqNullSafe(F.col("s"))).withColumn("up_to", F.sum("size").over(Window.partitionBy("s").orderBy("place")))
    # The document on the edge is taken if that comes closer to the budget than leaving it.
    within = F.col("up_to") - F.col("size") / 2 <= F.col("rest")
    start = F.shiftleft(F.shiftright("place", 62 - BUCKET_BITS * LEVELS), 62 - BUCKET_BITS * LEVELS)
    last = places.groupBy("s").agg(F.coalesce(F.max(F.when(within, F.col("place"))), F.min(start) - 1).alias("last_place"))
    out = plan.join(last, F.col("source").eqNullSafe(F.col("s")), "left")
    return staged(out.select("source", "source_size", "target", "passes", F.coalesce("last_place", F.lit(-1)).alias("last_place")), "source-mix")


def _with_source(rows: DataFrame, table: DataFrame, name: str) -> DataFrame:
    """Inner join of rows (``source``, ``place``) with a table of one row per source, in
    ``SALTS`` groups a source, so that a large source spreads over tasks."""
    salted = table.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    on = F.col("source").eqNullSafe(F.col(name)) & (F.col("place").bitwiseAND(SALTS - 1) == F.col("salt"))
    return rows.join(salted, on).drop(name, "salt")


def _sizes(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    return docs.select(
        F.col(id_col).alias("key"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), _place(F.col(id_col)).alias("place")
    )


def _times() -> Column:
    more = (F.col("place") <= F.col("last_place")).cast("int")
    return F.when(F.col("size") > 0, F.col("passes") + more).otherwise(0)


def mix_counts(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    total: float = TOTAL,
    most_passes: float = MOST_PASSES,
) -> DataFrame:
    """One row per document: id, source, ``size`` in words, its source's ``source_size`` and
    ``target``, and ``times``, how often the mix takes the document."""
    sizes = staged(_sizes(docs, id_col, text_col, source_col), "source-mix")
    table = source_thresholds(sizes, source_targets(sizes, weights, total, most_passes))
    return _with_source(sizes, table.withColumnRenamed("source", "s"), "s").select(
        F.col("key").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target", _times().alias("times")
    )


def mixed_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    total: float = TOTAL,
    most_passes: float = MOST_PASSES,
) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as the mix takes it, columns unchanged."""
    sizes = staged(_sizes(docs, id_col, text_col, source_col), "source-mix")
    table = source_thresholds(sizes, source_targets(sizes, weights, total, most_passes)).withColumnRenamed("source", "s")
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"),
        _place(F.col(id_col)).alias("place"),
    )
    taken = _with_source(rows, table, "s").withColumn("times", _times()).where("times > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")
