"""Exact duplicate removal with a separate path for very frequent texts.

Texts are equal when they agree after deleting spaces, tabs, line feeds, vertical tabs, form
feeds and carriage returns. One row of each group of equal texts stays: the one with the most
characters in its original text, then the smallest id.

A Misra-Gries summary of the digests (Spark's ``freqItems``) names every digest that holds
more than ``support`` of all rows, and at most ``1 / support`` digests. The staying row of each of them
comes from a map-side combined aggregate over all rows and is broadcast, so their copies are
settled without a shuffle. All other digests are small groups and take an ordinary shuffle.

Null texts count as empty, so they are equal to each other and to blank texts. Rows that
repeat an id each get a verdict. Rows without an id sort after those with one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import staged

BLANKS = " \t\n\x0b\x0c\r"
# Share of all rows above which a digest takes the broadcast path; bounds the broadcast
# table at 1 / SUPPORT rows.
SUPPORT = 0.001


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of the text without its blanks."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), BLANKS, "").cast("binary"), 256)


def _rank(length: str, key: str) -> Column:
    """Smallest for the row that stays: longest text first, then smallest non-null id."""
    return F.struct((-F.col(length)).alias("l"), F.col(key).isNull().alias("n"), F.col(key).alias("k"))


def frequent_digests(digests: DataFrame, support: float = SUPPORT) -> DataFrame:
    """The digests held by more than ``support`` of the rows, each with its group size and the
    rank of the row that stays. At most ``1 / support`` rows."""
    candidates = digests.stat.freqItems(["digest"], support).select(F.explode("digest_freqItems").alias("digest"))
    found = digests.join(F.broadcast(candidates), "digest", "left_semi")
    return found.groupBy("digest").agg(F.min(_rank("n_chars", "key")).alias("best"), F.count("*").alias("n_copies"))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", support: float = SUPPORT) -> DataFrame:
    """One row per document: its id, ``keep_id`` (the row of its group that stays),
    ``group_size``, ``kept`` and ``text_sha256`` (digest of the text without blanks)."""
    digests = staged(
        docs.select(
            F.col(id_col).alias("key"),
            text_digest(F.col(text_col)).alias("digest"),
            F.char_length(F.coalesce(F.col(text_col), F.lit(""))).alias("n_chars"),
        ),
        "exact-copies",
    )
    frequent = staged(frequent_digests(digests, support), "exact-copies")
    hot = digests.join(F.broadcast(frequent), "digest")
    group = Window.partitionBy("digest")
    rest = (
        digests.join(F.broadcast(frequent.select("digest")), "digest", "left_anti")
        .withColumn("best", F.min(_rank("n_chars", "key")).over(group))
        .withColumn("n_copies", F.count("*").over(group))
    )
    return hot.unionByName(rest).select(
        F.col("key").alias(id_col),
        F.col("best.k").alias("keep_id"),
        F.col("n_copies").alias("group_size"),
        F.col("key").eqNullSafe(F.col("best.k")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", support: float = SUPPORT) -> DataFrame:
    """``docs`` with one row of each group of equal texts, columns unchanged.

    Copies of frequent texts go where they are read; what is left meets by digest. Rows that
    repeat the staying row's id and text are copies too, and one of them stays.
    """
    columns = docs.columns
    row = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"),
        F.col(id_col).alias("key"),
        text_digest(F.col(text_col)).alias("digest"),
        F.char_length(F.coalesce(F.col(text_col), F.lit(""))).alias("n_chars"),
    )
    digests = staged(row.drop("row"), "exact-copies")
    frequent = staged(frequent_digests(digests, support), "exact-copies")
    left = row.join(F.broadcast(frequent.select("digest", "best")), "digest", "left").where(
        F.col("best").isNull() | (F.col("best") == _rank("n_chars", "key"))
    )
    order = Window.partitionBy("digest").orderBy(F.desc("n_chars"), F.col("key").asc_nulls_last())
    return left.withColumn("place", F.row_number().over(order)).where("place = 1").select("row.*")
