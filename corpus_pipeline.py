"""From raw documents to packed training sequences.

``run(spark, source_dir)`` takes the ``documents`` table through the stages in order. Each stage
gets what the one before it kept, read back from a written table, so a stopped executor
never sends the work back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tonnage.llm.exact_copies import drop_exact_copies
from tonnage.llm.near_copies import drop_near_copies
from tonnage.llm.packing import packed_pieces
from tonnage.llm.quality import fit_quality, keep_good
from tonnage.llm.queries import learnable_labels, tokenizer_path
from tonnage.llm.source_mix import mixed_documents
from tonnage.llm.staging import staged
from tonnage.session import table_path


def good_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leaves out documents that the quality classifier rejects."""
    return keep_good(docs, fit_quality(docs, learnable_labels(spark, source_dir)))


def distinct_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return drop_exact_copies(docs)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each class of near duplicates."""
    return drop_near_copies(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Takes documents, some of them twice, until every source has its share of the words."""
    return mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenizes the documents and packs them into sequences of 1024 tokens."""
    return packed_pieces(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality", good_texts),
    ("exact copies", distinct_texts),
    ("near copies", dissimilar_texts),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over ``documents``: one row per piece of a document in a packed sequence."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, source_dir), f"pipeline-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, source_dir)
