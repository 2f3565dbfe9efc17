"""The corpus operators with production settings over a folder of tables.

Each function takes (spark, tables_dir) and reads whole tables. Vocabularies come from the folder
that the environment variable TOKENIZER_DIR names on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import exact_duplicates as exact
from ledgerlake.llm import near_duplicates as near
from ledgerlake.llm import packing, quality, word_bpe
from ledgerlake.llm import personal_data as personal
from ledgerlake.llm import secret_scan as scan
from ledgerlake.llm import token_counts as unigram
from ledgerlake.llm.site_lines import drop_site_lines
from ledgerlake.llm.tables import read_table


def word_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    return word_bpe.round_trip_digests(read_table(spark, tables_dir, "documents"), word_vocabulary())


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their four-word shingles."""
    return near.near_duplicates(read_table(spark, tables_dir, "documents"), size=4, percent=80)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with the same text up to the case of A-Z; the largest doc_id stays."""
    return exact.exact_duplicates(read_table(spark, tables_dir, "documents"), keep="max")


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _number(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the strict spans, all spans."""
    docs = read_table(spark, tables_dir, "documents")
    found = personal.personal_data(docs, personal.learn_trees(docs))
    strict = F.filter("spans", lambda s: s.strict)
    return found.select(
        "doc_id", *(_number(strict, kind) for kind in personal.KINDS),
        F.sha2(_written(strict), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of known forms, a digest of their spans, all spans."""
    known = F.filter("spans", lambda s: s.kind != scan.KINDS[scan.RANDOM])
    return scan.find_secrets(read_table(spark, tables_dir, "documents")).select(
        "doc_id", *(_number(known, kind) for kind in scan.KINDS[:scan.RANDOM]),
        F.sha2(_written(known), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    return quality.score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in as few training sequences of 2048 tokens as best-fit packing finds."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), word_vocabulary(), 2048)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under the pieces and scores of a unigram vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return unigram.count_tokens(read_table(spark, tables_dir, "documents"), path)


def site_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text of every web page without the lines that its site repeats."""
    return drop_site_lines(read_table(spark, tables_dir, "pages"))
