"""Reading landing feeds.

A landing feed is read by column name with every value kept as text, so nothing is
guessed or lost (leading zeros, spaces, case). Each line gets a ``_line`` identity at
the scan, before any shuffle: it is unique, follows the file order, and breaks ties
between different lines that landed at the same instant.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.specs import BY_LANDING, TableSpec

LINE_ID = "_line"


def feed_path(tables_dir: str, landing: str, fmt: str = "parquet") -> str:
    return os.path.join(tables_dir, f"{landing}.{fmt}")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_feed(spark: SparkSession, path: str, spec: TableSpec, fmt: str = "parquet",
              line_breaks: bool = False) -> DataFrame:
    """Read one landing feed by column name; every declared column comes back as text.

    In a CSV feed without ``landed_at`` the order of lines decides which is last, over all files by
    name; see ``in_file_order``. Other formats without it get a null one, and must be one file.
    ``line_breaks`` allows them inside quoted CSV fields; such files are not split.

    Columns are bound by header name, never by position, and extra columns are
    ignored. A missing path raises ``FileNotFoundError``.
    """
    if not _exists(spark, path):
        raise FileNotFoundError(f"landing feed {spec.landing} not found at {path}")
    if fmt == "csv":
        # Only an empty field is null; whitespace is data and must survive.
        df = (spark.read.option("header", True).option("inferSchema", False)
              .option("escape", '"').option("multiLine", line_breaks)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .csv(path))
    else:
        df = spark.read.format(fmt).load(path)
    cols = [F.col(c).cast("string").alias(c) for c in spec.names]
    if spec.time_col and fmt == "csv" and "landed_at" not in df.columns:
        df = in_file_order(df, path)
    if spec.time_col:
        landed = F.col("landed_at") if "landed_at" in df.columns else F.lit(None)
        cols.append(landed.cast("timestamp_ntz").alias("landed_at"))
    return df.select(*cols)


def in_file_order(df: DataFrame, path: str) -> DataFrame:
    """Give each line of text files a ``landed_at`` that follows its place: files by name, then blocks.

    Spark deals blocks to tasks by size, so the order of tasks says nothing. A block's lines get the
    number of bytes before it, counted in microseconds from 1970. Within a block the line identity
    follows the file. Only the list of files, with their sizes, goes through the driver.
    """
    spark = df.sparkSession
    files = (spark.read.format("binaryFile").load(path)  # the content is not read
             .select("_metadata.file_path", "_metadata.file_size").collect())
    before, places = 0, []
    for name, size in sorted(map(tuple, files)):
        places.append((name, before))
        before += size
    places = spark.createDataFrame(places, "_file string, _before bigint")
    place = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=(F.col("_before") + F.col("_start")).cast("decimal(18,0)") / 1000000)
    # An inner broadcast join keeps the lines of each task as they are, in order.
    return (df.withColumn("_file", F.col("_metadata.file_path"))
            .withColumn("_start", F.col("_metadata.file_block_start"))
            .join(F.broadcast(places), "_file")
            .withColumn("landed_at", place).drop("_file", "_before", "_start"))


def with_line_id(df: DataFrame) -> DataFrame:
    """Attach a unique line identity in scan order. Call directly on a file scan."""
    return df.withColumn(LINE_ID, F.monotonically_increasing_id())


class Feeds(Mapping):
    """Landing feeds by table name, each opened when it is first asked for."""

    def __init__(self, open_feed: Callable[[TableSpec], DataFrame]) -> None:
        self._open = open_feed
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, landing: str) -> DataFrame:
        if landing not in self._opened:
            self._opened[landing] = self._open(BY_LANDING[landing])
        return self._opened[landing]

    def __contains__(self, landing: object) -> bool:
        return landing in BY_LANDING

    def __iter__(self) -> Iterator[str]:
        return iter(BY_LANDING)

    def __len__(self) -> int:
        return len(BY_LANDING)


def read_feeds(spark: SparkSession, tables_dir: str, fmt: str = "parquet", landed_before: str | None = None,
               line_breaks: bool = False) -> Feeds:
    """The five landing feeds of a folder. A missing one is an error only if it is used.

    ``landed_before`` keeps only lines that landed before that instant; the filter sits
    below the line identity so it reaches the scan (row groups outside it are skipped).
    """
    def open_feed(spec: TableSpec) -> DataFrame:
        df = read_feed(spark, feed_path(tables_dir, spec.landing, fmt), spec, fmt, line_breaks)
        if landed_before is not None and spec.time_col:
            df = df.where(F.col("landed_at") < F.lit(landed_before).cast("timestamp_ntz"))
        return with_line_id(df) if spec.time_col else df
    return Feeds(open_feed)


def number_lines(df: DataFrame, order_cols=("landed_at",), out_col: str = "line_no") -> DataFrame:
    """Number rows 1, 2, 3 ... in ascending ``order_cols`` without a single-task window.

    A range-partitioned sort spreads the rows; each row takes an id whose high bits
    name its partition. The sorted rows are checkpointed so both passes below see the
    same ids; then per-partition row counts (one row per partition) give each
    partition's offset, and a broadcast join of those offsets numbers every row.
    """
    ids = (df.orderBy(*order_cols)
           .withColumn("_mid", F.monotonically_increasing_id())
           .checkpoint(eager=True))
    part = F.shiftright(F.col("_mid"), 33)
    sizes = ids.groupBy(part.alias("_part")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    # One row per partition: this window and broadcast stay tiny at any data size.
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    numbered = (ids.withColumn("_part", part)
                .join(F.broadcast(offsets.select("_part", "_offset", "_first")), "_part")
                .withColumn(out_col, F.col("_offset") + F.col("_mid") - F.col("_first") + 1))
    return numbered.drop("_part", "_offset", "_first", "_mid")


def scan_feed_in_order(spark: SparkSession, path: str, landing: str = "deposit_feed",
                       fmt: str = "parquet") -> DataFrame:
    """A landing feed with ``line_no`` numbering its lines in landing order."""
    spec = BY_LANDING[landing]
    # The scan identity breaks landed_at ties, so a long run of exact copies (which share
    # landed_at) still splits over several sort partitions.
    df = with_line_id(read_feed(spark, path, spec, fmt))
    numbered = number_lines(df, ("landed_at", LINE_ID), "line_no")
    return numbered.select("line_no", *spec.names, "landed_at")
