"""Approximate nearest neighbours by shifted space-filling curves.

Every vector is projected onto a few random directions, several times over, and each projection
is shifted and put in order along a Hilbert curve. Near vectors tend to be near in some of the
orders. Each order is cut into ranges of about equal size; a query is compared with all
vectors of its own range and of those next to it. The best of all orders are merged.

Ranges are a share of the table, so recall doesn't fall as the table grows, and a query's cost
grows with it. How wide the ranges must be depends on the vectors: where neighbours are hardly nearer
than others (evenly spread vectors of many dimensions), most of the table has to be compared.

Vectors that are null, all zero, or hold null, NaN or infinite values take no part, nor do those
of another length than most. Rows that repeat an id are separate candidates with one id; the
id is listed once, with its best score. A query never finds its own id. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import staged

ORDERS = 8
DIRECTIONS = 3
KEY_BITS = 16  # for each direction
RANGES = 20
REACH = 2  # ranges on either side
# Vectors and queries compared in one group.
GROUP_VECTORS, GROUP_QUERIES = 2048, 4096


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions along the Hilbert curve of integer points (one a row, ``bits`` bits a coordinate).

    Undoes the curve's reflections and exchanges of axes from the highest bit down, then reads
    the Gray code across the axes.
    """
    x = [cells[:, i].astype("i8") for i in range(cells.shape[1])]
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        for i in range(len(x)):
            high, low = (x[i] & bit) > 0, (x[0] ^ x[i]) & (bit - 1)
            x[i] = np.where(high, x[i], x[i] ^ low)
            x[0] = np.where(high, x[0] ^ (bit - 1), x[0] ^ low) if i else np.where(high, x[0] ^ (bit - 1), x[0])
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        flip = np.where(x[-1] & bit, flip ^ (bit - 1), flip)
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis ^ flip) >> b & 1
    return key


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _usable(vector: Column) -> Column:
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def _with_keys(vectors: DataFrame, seed: int) -> DataFrame:
    """``id, is_query, vector`` with ``keys``, the place in each order."""

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if b.num_rows):
            data = _matrix(batch.column(2))
            unit = data / np.linalg.norm(data, axis=1, keepdims=True) * np.sqrt(data.shape[1])
            random, out = np.random.default_rng(seed), []
            for _ in range(ORDERS):
                axes = np.linalg.qr(random.normal(size=(data.shape[1], min(DIRECTIONS, data.shape[1]))))[0]
                # Coordinates have about unit variance; eight deviations and the shift fit in.
                places = (unit @ axes + random.uniform(-0.5, 0.5, axes.shape[1]) + 4.5) / 9
                out.append(hilbert_keys(np.clip(places * 2**KEY_BITS, 0, 2**KEY_BITS - 1).astype("i8"), KEY_BITS))
            flat = pa.array(np.stack(out, 1).ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, ORDERS, dtype="i4"), flat)], [*batch.schema.names, "keys"])

    return vectors.mapInArrow(keys, "id long, is_query boolean, vector array<double>, keys array<long>")


def _best(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The ``k`` best of ``vectors`` for each query: largest inner product, then smallest id."""
    q_ids, ids = (t.column("id").to_numpy() for t in (queries, vectors))
    # An id may have several rows; enough of them are looked at to find k ids.
    most = k * int(np.unique(ids, return_counts=True)[1].max(initial=1))
    q, v = _matrix(queries.column("vector")), _matrix(vectors.column("vector"))
    found: list[tuple[int, np.ndarray, np.ndarray]] = []
    for start in range(0, len(q), 512):
        scores = q[start : start + 512] @ v.T
        scores[q_ids[start : start + 512, None] == ids[None, :]] = -np.inf
        edge = np.partition(scores, -most, axis=1)[:, -most] if len(v) > most else np.full(len(scores), -np.inf)
        for i, row in enumerate(scores):
            # Sums in a fixed order, so that a pair has the same score wherever it is compared.
            near = np.flatnonzero((row >= edge[i] - 1e-9 * max(1.0, abs(edge[i]))) & (row > -np.inf)) if np.isfinite(edge[i]) else np.flatnonzero(row > -np.inf)
            exact = (v[near] * q[start + i]).sum(axis=1)
            order = np.lexsort((ids[near], -exact))
            if most > k:
                order = order[np.sort(np.unique(ids[near][order], return_index=True)[1])]
            order = order[:k]
            found.append((int(q_ids[start + i]), ids[near][order], exact[order]))
    lengths = [len(x[1]) for x in found]
    if not sum(lengths):
        return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    return pa.table({"query_id": np.repeat([x[0] for x in found], lengths), "id": np.concatenate([x[1] for x in found]), "score": np.concatenate([x[2] for x in found])})


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", seed: int = 1
) -> DataFrame:
    """The ``k`` vectors found with the largest inner product for each row that ``is_query`` selects:
    ``query_id``, ``rank`` (from 1, ties by smaller id), the neighbour's id and ``score``. An id with several rows
    counts once, by its nearest."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("is_query"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.where(_usable(F.col("vector")) & F.col("id").isNotNull())
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    keyed = staged(_with_keys(rows.where(F.size("vector") == (length["n"] if length else 0)), seed), "nearest")
    n_ranges = max(1, min(RANGES, (length["count"] if length else 0) // (10 * k)))

    placed = keyed.select("id", "is_query", "vector", F.posexplode("keys").alias("order", "key"))
    cuts = [i / n_ranges for i in range(1, n_ranges)] or [1.0]
    edges = placed.groupBy("order").agg(F.array_distinct(F.percentile_approx("key", cuts, 10_000)).alias("edges"))  # ORDERS rows
    at = F.size(F.filter("edges", lambda e: e < F.col("key"))) if n_ranges > 1 else F.lit(0)
    placed = placed.join(F.broadcast(edges), "order").withColumn("range", at).drop("edges", "key")

    # ORDERS * RANGES rows: in how many parts each range's vectors and the queries that reach it are compared.
    sizes = placed.groupBy("order", "range").agg(F.count("*").alias("n"), F.count_if("is_query").alias("n_queries"))
    reach = Window.partitionBy("order").orderBy("range").rangeBetween(-REACH, REACH)
    parts = staged(
        sizes.select(
            "order",
            "range",
            F.ceil(F.col("n") / GROUP_VECTORS).cast("int").alias("parts"),
            F.greatest(F.lit(1), F.ceil(F.sum("n_queries").over(reach) / GROUP_QUERIES)).cast("int").alias("query_parts"),
        ),
        "nearest",
    )
    group = ["order", "range", "part", "query_part"]
    mixed = F.xxhash64("id")
    candidates = placed.join(F.broadcast(parts), ["order", "range"]).select(
        "order", "range", F.pmod(mixed, "parts").cast("int").alias("part"), F.explode(F.sequence(F.lit(0), F.col("query_parts") - 1)).alias("query_part"), "id", "vector"
    )
    queries = placed.where("is_query").withColumn("range", F.explode(F.sequence(F.col("range") - REACH, F.col("range") + REACH)))
    queries = queries.join(F.broadcast(parts), ["order", "range"]).select(
        "order", "range", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.pmod(mixed, "query_parts").cast("int").alias("query_part"), "id", "vector"
    )
    queries = queries.toDF(*queries.columns)  # columns of its own, apart from those of the candidates
    found = (
        queries.groupBy(*group).cogroup(candidates.groupBy(*group)).applyInArrow(lambda q, v: _best(q, v, k), "query_id long, id long, score double")
    )
    # Several orders find the same pairs.
    pairs = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    best = pairs.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select("query_id", "rank", F.col("id").alias(id_col), "score")
