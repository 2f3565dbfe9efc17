"""Reading input tables and keeping intermediate results in the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors share, from spark.checkpoint.dir."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write a result once and read it back, so that a lost executor costs no recomputation."""
    path = f"{shared_folder(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about `size` bytes of text; texts stay whole.

    Null texts become empty ones."""
    for batch in batches:
        at = batch.schema.get_field_index(column)
        texts = pc.fill_null(batch.column(at), "").cast(pa.large_string())
        batch = pa.RecordBatch.from_arrays(
            [texts if i == at else c for i, c in enumerate(batch.columns)], names=batch.schema.names)
        start = total = 0
        for i, n in enumerate(pc.binary_length(texts).to_pylist()):
            if total and total + n > size:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += n
        if start < len(batch):
            yield batch.slice(start)
        del batch, texts
        pa.default_memory_pool().release_unused()  # workers live on into other stages
