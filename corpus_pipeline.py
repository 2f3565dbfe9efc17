"""A training corpus from raw documents, stage by stage.

Each stage takes (spark, docs, tables_dir) and works on all documents that the stage before it
kept. All but the last return documents with the columns they came with; the last returns the
places of their tokens in packed training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm.exact_duplicates import drop_exact_duplicates
from ledgerlake.llm.near_duplicates import drop_near_duplicates
from ledgerlake.llm.packing import pack_documents
from ledgerlake.llm.personal_data import learn_trees, redact
from ledgerlake.llm.quality import drop_low_quality
from ledgerlake.llm.queries import word_vocabulary
from ledgerlake.llm.tables import materialize, read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return drop_low_quality(docs, read_table(spark, tables_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares most of its five-word shingles."""
    return drop_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return redact(docs, learn_trees(docs))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places of all documents' tokens in sequences of 2048 tokens."""
    return pack_documents(docs, word_vocabulary())


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table documents; each result is written before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs
