"""The corpus operators applied to the tables of a source folder.

Every function takes ``(spark, source_dir)`` and returns a DataFrame over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonnage.session import table_path

from .alignment import aligned_tokens, with_link_counts
from .exact_copies import exact_groups
from .languages import fit_languages, with_language
from .licences import licence_statements
from .near_copies import near_copy_classes
from .nearest import nearest_neighbours
from .packing import packed_pieces
from .quality import THRESHOLD, fit_quality, quality_scores
from .repeated_passages import without_repeats
from .source_mix import mix_counts
from .token_files import read_token_files, write_token_files
from .web_archives import read_archives, write_archives


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of equal texts and the document of each that stays."""
    return exact_groups(_table(spark, source_dir, "documents"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    counts = mix_counts(_table(spark, source_dir, "documents"))
    return counts.select("doc_id", "size", "source", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def licence_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence statements found in the documents."""
    return licence_statements(_table(spark, source_dir, "documents"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, one row per piece."""
    pieces = packed_pieces(_table(spark, source_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as token ids in addressable files, each document as read back from them."""
    files = write_token_files(_table(spark, source_dir, "documents"), tokenizer_path("word_bpe_49k.json"), end_id=2)
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def web_archive_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """All pages written to web archives, each record as read back from them."""
    records = read_archives(write_archives(_table(spark, source_dir, "pages")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_neighbours(_table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def learnable_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality labels without the quarter that is held out to measure the classifier."""
    return _table(spark, source_dir, "labels").where(~_held_out())


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def text_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality score of every document, from a model fitted on the labels that aren't held out."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    scored = quality_scores(docs, fit_quality(docs, learnable_labels(spark, source_dir)))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its class of near duplicates."""
    return near_copy_classes(_table(spark, source_dir, "documents"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What stays of every document without strings of 200 bytes that occur more than once."""
    found = without_repeats(_table(spark, source_dir, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def text_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, from a model of the three quarters that aren't held out."""
    docs = _table(spark, source_dir, "documents")
    model = fit_languages(docs.where(~_held_out()))
    return with_language(docs.select("doc_id", "text"), model).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def aligned_tokenizers(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    aligned = aligned_tokens(_table(spark, source_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
