"""The partitioned lake: raw, trusted and curated layers as Parquet folders.

Day-partitioned tables are rewritten one partition at a time. New rows are first
written in full to a staging folder by a normal Spark job; only after that job has
committed is each affected partition swapped in by directory rename. A table that is
also an input of the job is therefore read completely before any of its files move,
and a day whose new content is empty is deleted, which a dynamic partition overwrite
alone would leave in place. Before the first rename the whole swap is recorded in the
lake; if the process stops halfway, the next read or write finishes it, so no stored row
is lost. Renames of a folder are atomic on HDFS-like stores; on an object store each
partition swap is a copy. One process at a time may write to a lake or read it meanwhile.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW, QUARANTINE, TRUSTED, CURATED, REJECTED = "raw", "quarantine", "trusted", "curated", "rejected"
#: Tables taken over from an earlier system, as they came.
HISTORY = "history"
ALL_DAYS = "all"
#: Stored lines are mostly distinct ids and times, which zstd writes in clearly fewer bytes than Spark's default.
COMPRESSION = "zstd"


def _day_text(d) -> str:
    if isinstance(d, (dt.date, dt.datetime)):
        return d.strftime("%Y-%m-%d")
    return str(d)


class Lake:
    """A lake rooted at one folder (local, HDFS or any Hadoop file system)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        sc = spark.sparkContext
        # Looked up once: resolving a Java class by name costs more than moving a folder.
        self._path = sc._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(sc._jsc.hadoopConfiguration())
        # Parquet pages carry their own checksums. On a local disk a checksum file beside each
        # data file would double the many small files of day partitions.
        self._fs.setWriteChecksum(False)
        # Hooks called after each committed table write and each folder move of a swap
        # (used to test restarts).
        self.after_write = []
        self.after_move = []

    # -- file system -------------------------------------------------------
    def exists(self, p: str) -> bool:
        return self._fs.exists(self._path(p))

    def _delete(self, p: str) -> None:
        if self.exists(p):
            self._fs.delete(self._path(p), True)

    def _rename(self, src: str, dst: str) -> None:
        source, target = self._path(src), self._path(dst)
        if not self._fs.exists(target.getParent()):
            self._fs.mkdirs(target.getParent())
        if not self._fs.rename(source, target):
            raise OSError(f"could not move {src} to {dst}")

    def _list_dirs(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self._path(p)) if s.isDirectory()]

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def _scratch(self) -> str:
        # Staging lives inside the lake (same file system, so renames stay cheap).
        return f"{self.root}/_staging/{uuid.uuid4().hex}"

    def _committed(self, layer: str, table: str) -> None:
        for hook in self.after_write:
            hook(layer, table)

    # -- small records -------------------------------------------------------
    def _write_lines(self, folder: str, lines: list[str]) -> str:
        """Write a new small text file that appears complete or not at all."""
        path = f"{self.root}/{folder}/{uuid.uuid4().hex}"
        out = self._fs.create(self._path(path + ".tmp"))
        out.write(bytearray("\n".join(lines).encode()))
        out.close()
        self._rename(path + ".tmp", path)
        return path

    def _read_lines(self, path: str) -> list[str]:
        stream = self._fs.open(self._path(path))
        text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return text.split("\n")

    def _records(self, folder: str) -> list[str]:
        path = f"{self.root}/{folder}"
        if not self.exists(path):
            return []
        names = [s.getPath().getName() for s in self._fs.listStatus(self._path(path))]
        return [f"{path}/{n}" for n in names if "." not in n]

    # -- swaps -------------------------------------------------------------
    def _swap(self, staging: str, moves: list[tuple[str, str]]) -> None:
        """Put staged folders in place of live ones; an empty staged name removes the live folder."""
        record = self._write_lines("_swaps", [staging, *("\t".join(m) for m in moves)])
        self._finish(record)  # once recorded, the swap will be finished

    def _finish(self, record: str) -> None:
        staging, *moves = self._read_lines(record)
        trash = self._scratch()
        for i, (staged, live) in enumerate(m.split("\t") for m in moves):
            if staged and not self.exists(staged):
                continue  # moved before a stop
            if self.exists(live):
                self._rename(live, f"{trash}/{i}")
                self._moved(live)
            if staged:
                self._rename(staged, live)
                self._moved(live)
        self._delete(record)
        self._delete(trash)
        self._delete(staging)

    def _moved(self, path: str) -> None:
        for hook in self.after_move:
            hook(path)

    def finish_swaps(self) -> None:
        """Finish swaps that a stopped process left behind."""
        for record in self._records("_swaps"):
            self._finish(record)

    # -- days to clean -------------------------------------------------------
    def mark_days(self, feed: str, days: Iterable[str] | None) -> None:
        """Note, before raw days of a feed change, that they must be cleaned again (None: all)."""
        lines = [ALL_DAYS] if days is None else sorted(days)
        if lines:
            self._write_lines(f"_to_clean/{feed}", lines)

    def marked_days(self, feed: str) -> set[str] | None:
        """Raw days that changed since they were last cleaned; None stands for all."""
        marked = {d for record in self._records(f"_to_clean/{feed}") for d in self._read_lines(record)}
        return None if ALL_DAYS in marked else marked

    def unmark_days(self, feed: str, cleaned: Iterable[str] | None) -> None:
        """Forget the notes whose days have all been cleaned (None: all days have)."""
        cleaned = None if cleaned is None else set(cleaned)
        for record in self._records(f"_to_clean/{feed}"):
            if cleaned is None or cleaned.issuperset(self._read_lines(record)):
                self._delete(record)

    # -- notes ---------------------------------------------------------------
    def note(self, name: str) -> list[str]:
        """Lines of the newest note of that name; none if there is no such note."""
        records = self._records(f"_notes/{name}")
        newest = max(records, key=lambda r: self._fs.getFileStatus(self._path(r)).getModificationTime(), default=None)
        return self._read_lines(newest) if newest else []

    def set_note(self, name: str, lines: list[str]) -> None:
        """Keep a few lines of text with the lake, in place of an earlier note of that name."""
        earlier = self._records(f"_notes/{name}")
        self._write_lines(f"_notes/{name}", lines)
        for record in earlier:
            self._delete(record)

    # -- writes ------------------------------------------------------------
    def replace_days(self, df: DataFrame, layer: str, table: str, day_col: str,
                     days: Iterable | None = None, complete: bool = False,
                     nulls_to: tuple[str, str] | None = None, by_day: bool = False) -> list[str]:
        """Make each day in ``days`` hold exactly ``df``'s rows for that day.

        ``days`` defaults to the days present in ``df``; with ``complete`` the table
        becomes exactly ``df`` (stored days absent from ``df`` are deleted). A listed
        day without rows in ``df`` is deleted. Days not listed keep their files
        untouched. With ``by_day`` each day's rows are in few tasks already, and are
        written without a shuffle. Returns the replaced days.
        """
        self.finish_swaps()
        target = self.path(layer, table)
        staging = self._scratch()
        if days is not None:
            wanted = sorted({_day_text(d) for d in days})
            df = df.where(F.col(day_col).isin(wanted)) if wanted else df.limit(0)
        # Rebalancing on the day keeps each day in few files, and adaptive execution
        # splits a day holding a large share of the rows over several writers using
        # the shuffle's own statistics (no extra sampling pass over the input).
        # A day is often far below the usual least partition size, and merged days would all
        # be written by one task.
        merging = "spark.sql.adaptive.coalescePartitions"
        settings = {f"{merging}.minPartitionSize": "16k"}
        if by_day:
            # Merged tasks would be a few more than there are cores, and the last ones would run alone.
            settings[f"{merging}.enabled"] = "false"
        usual = {name: self.spark.conf.get(name) for name in settings}
        for name, value in settings.items():
            self.spark.conf.set(name, value)
        try:
            ((df if by_day else df.hint("rebalance", day_col)).write.mode("errorifexists")
             .partitionBy(day_col).parquet(staging, compression=COMPRESSION))
        finally:
            for name, value in usual.items():
                self.spark.conf.set(name, value)
        if nulls_to is not None:
            # Spark writes rows with a null partition value under this folder name.
            null_dir = f"{staging}/{day_col}=__HIVE_DEFAULT_PARTITION__"
            side = self.path(*nulls_to)
            if not self.exists(null_dir):
                self._fs.mkdirs(self._path(null_dir))
            self._swap(self._scratch(), [(null_dir, side)])
            self._committed(*nulls_to)
        staged = {n.split("=", 1)[1] for n in self._list_dirs(staging) if n.startswith(f"{day_col}=")}
        if days is None:
            existing = set(self.days(layer, table, day_col)) if complete else set()
            wanted = sorted(staged | existing)
        present = set(self._list_dirs(target)) if self.exists(target) else None
        if present is None:
            # A new table: staged days outside the selection are dropped, then one rename.
            for name in self._list_dirs(staging):
                if name.startswith(f"{day_col}=") and name.split("=", 1)[1] not in wanted:
                    self._delete(f"{staging}/{name}")
            self._rename(staging, target)
            self._committed(layer, table)
            return wanted
        self._swap(staging, [(f"{staging}/{day_col}={d}" if d in staged else "", f"{target}/{day_col}={d}")
                             for d in wanted if d in staged or f"{day_col}={d}" in present])
        self._committed(layer, table)
        return wanted

    def replace_table(self, df: DataFrame, layer: str, table: str) -> None:
        """Replace an unpartitioned table as a whole, after the new copy is complete."""
        self.finish_swaps()
        target = self.path(layer, table)
        staging = self._scratch()
        df.write.mode("errorifexists").parquet(staging, compression=COMPRESSION)
        self._swap(staging, [(staging, target)])
        self._committed(layer, table)

    def append(self, df: DataFrame, layer: str, table: str, partition_by: str | None = None) -> None:
        w = df.write.mode("append")
        if partition_by:
            w = w.partitionBy(partition_by)
        w.parquet(self.path(layer, table), compression=COMPRESSION)
        self._committed(layer, table)

    @contextmanager
    def kept_aside(self, df: DataFrame) -> Iterator[DataFrame]:
        """Rows written once for several uses, whatever then happens to the tables they came from.

        Their size is known, so that joins with few of them need no shuffle. The file goes at the end."""
        path = self._scratch()
        df.write.parquet(path, compression=COMPRESSION)
        try:
            yield self.spark.read.schema(df.schema).parquet(path)
        finally:
            self._delete(path)

    # -- reads -------------------------------------------------------------
    def read(self, layer: str, table: str, schema: T.StructType, day_col: str | None = None,
             start=None, end=None) -> DataFrame:
        """Read a table with its declared types; an absent table gives zero rows.

        With ``day_col`` and a range, only the partitions in range are listed and read.
        """
        self.finish_swaps()
        target = self.path(layer, table)
        if not self.exists(target):
            # The limit tells the optimizer that there are no rows, so joins and unions with them cost nothing.
            return self.spark.createDataFrame([], schema).limit(0)
        df = self.spark.read.schema(schema).parquet(target)
        if day_col is not None and start is not None:
            df = df.where(F.col(day_col) >= F.lit(_day_text(start)).cast("date"))
        if day_col is not None and end is not None:
            df = df.where(F.col(day_col) <= F.lit(_day_text(end)).cast("date"))
        return df.select(*schema.fieldNames())

    def days(self, layer: str, table: str, day_col: str) -> list[str]:
        """Days that have a partition folder, read from the folder listing."""
        self.finish_swaps()
        return sorted(n.split("=", 1)[1] for n in self._list_dirs(self.path(layer, table))
                      if n.startswith(f"{day_col}="))
