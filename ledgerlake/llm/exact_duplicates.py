"""Exact duplicates by merging sorted runs of digests along a tree.

Each input partition gives a run of digests with the number of copies and the identifier to keep.
Runs are merged in groups of `fan_in`, and the merged runs again, until one level covers all
partitions. Copies meet early and shrink to one row per run, so a text that makes up a third of
the corpus never gathers in one task. Digests stay spread over all partitions at every level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.llm.tables import materialize, text_slices

#: A text is known by its SHA-256 and confirmed by its length and a second, unrelated hash.
KEY = ["text_sha256", "n_bytes", "check"]


def _with_digests(rows: DataFrame) -> DataFrame:
    """The rows with digests of each whole text, with A-Z as a-z, in place of the column text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in text_slices(batches):
            texts = [t.lower() for t in b.column("text").cast(pa.large_binary()).to_pylist()]  # bytes: only A-Z
            others = [n for n in b.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays(
                [*map(b.column, others),
                 pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary()),
                 pa.array(list(map(len, texts)), pa.int64()),
                 pa.array([xxhash.xxh3_64_intdigest(t) - 2**63 for t in texts], pa.int64())],
                names=[*others, *KEY])
    schema = StructType([f for f in rows.schema if f.name != "text"])
    return rows.mapInArrow(run, schema.add(KEY[0], "binary").add(KEY[1], "long").add(KEY[2], "long"))


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id, run (the input partition) and digests of each whole text with A-Z as a-z."""
    return _with_digests(docs.select(F.col("doc_id").cast("long"), "text", F.spark_partition_id().alias("run")))


def merge_runs(digests: DataFrame, fan_in: int = 16, keep: str = "max") -> DataFrame:
    """One row per distinct text: its key, keep_id and group_size.

    keep: "max" or "min", the identifier that survives at every level."""
    choose = {"max": F.max, "min": F.min}[keep]
    runs = digests.select("run", *KEY, F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    last = digests.agg(F.max("run")).first()[0] or 0
    while True:
        last //= fan_in
        level = [F.floor(F.col("run") / fan_in).cast("int").alias("run")] if last else []
        runs = runs.groupBy(*level, *KEY).agg(choose("keep_id").alias("keep_id"),
                                              F.sum("group_size").alias("group_size"))
        if not last:
            return runs


def exact_duplicates(docs: DataFrame, keep: str = "max") -> DataFrame:
    """Which document of each group of equal texts stays.

    Texts are equal when identical after lower-casing A-Z; null counts as empty, and empty texts
    equal each other. Returns a row per input row: doc_id, keep_id, group_size, kept, text_sha256.
    A repeated doc_id with equal text counts as a copy in group_size and gives repeated rows. Other
    columns of `docs` are ignored. A null doc_id is kept only where its whole group has none."""
    digests = materialize(text_digests(docs))
    return (digests.join(merge_runs(digests, keep=keep), KEY)
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("text_sha256")).alias("text_sha256")))


def drop_exact_duplicates(docs: DataFrame, keep: str = "max") -> DataFrame:
    """One row of each distinct text, with all its columns as they are.

    The row with the largest (or smallest) doc_id stays, any one of them if several have it. A row
    without doc_id stays only where no row of its text has one. Equal or missing doc_ids of
    different texts do not matter."""
    def known(doc_id: Column) -> list[Column]:  # joins match no nulls
        return [F.coalesce(doc_id, F.lit(0)).alias("id"), doc_id.isNull().alias("no_id")]
    chosen = merge_runs(materialize(text_digests(docs)), keep=keep).select(*KEY, *known(F.col("keep_id")))
    rows = _with_digests(docs.select(F.struct(*docs.columns).alias("row"), "text", *known(F.col("doc_id").cast("long"))))
    key = [*KEY, "id", "no_id"]
    return rows.join(chosen, key, "left_semi").dropDuplicates(key).select("row.*")
