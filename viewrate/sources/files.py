"""Text folders in and out: raw text with line numbers, text sinks and versioned commits.

Lookup files and settings are small text files; on a cluster they live in a shared folder.  Writes that must replace a set of files all at once go to a new
version folder; a version becomes visible only after Spark has committed it (``_SUCCESS``), and
readers take the newest committed version, so a failed or half-written update is never read and
nothing is deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SUCCESS_MARKER = "_SUCCESS"
VERSION_PREFIX = "v-"


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, line_no, line`` for every line of every text file under ``path``.

    Each file is read whole (``wholetext``), so line numbers follow file order; this suits side
    files such as lookups and settings, not multi-gigabyte logs.  Partition columns of a
    partitioned folder are kept.
    """
    raw = spark.read.text(path, wholetext=True).withColumn("file_name", F.input_file_name())
    body = F.regexp_replace(F.col("value"), r"\n\z", "")
    extra = [c for c in raw.columns if c not in ("value", "file_name")]
    return (raw.select("file_name", *extra, F.posexplode(F.split(body, "\n")).alias("pos", "line"))
            .select("file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line", *extra))


def read_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw log text files as the log table: ``file_name, line_no, line, arrived_at``.

    A file's lines arrive with it, so ``arrived_at`` is the file's modification time.  Files of any
    size are read in blocks; a line's number is its place in its block plus the lines of the file's
    blocks before.
    """
    lines = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
             .select(F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
                     F.col("_metadata.file_modification_time").alias("arrived_at"),
                     F.monotonically_increasing_id().alias("place"), F.col("value").alias("line")))
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("file_name", "block").agg(F.min("place").alias("first"), F.count("*").alias("n"))
              .select("file_name", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) + 1 - F.col("first")).alias("shift")))
    return lines.join(blocks, ["file_name", "block"]).select(
        "file_name", (F.col("place") + F.col("shift")).alias("line_no"), "line", "arrived_at")


def write_text(df: DataFrame, column: str, path: str, partition_by: list[str] | None = None) -> str:
    """Write one string column as text lines (optionally one folder per partition value)."""
    writer = df.select(*(partition_by or []), F.col(column).alias("value")).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)
    return path


def write_sorted_text(df: DataFrame, column: str, order_cols: list[str], path: str) -> str:
    """Write text lines globally sorted by ``order_cols``: range-partitioned, so part files
    concatenated in name order are in order.  End ``order_cols`` with a unique key so that
    heavily tied values still split across ranges."""
    (df.orderBy(*order_cols).select(F.col(column).alias("value"))
     .write.mode("errorifexists").text(path))
    return path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def new_version_path(root: str) -> str:
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{stamp}-{time.time_ns() % 10**9:09d}-{uuid.uuid4().hex[:6]}"


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest committed version folder under ``root`` (None when there is none)."""
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return None
    names = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS_MARKER)
            if fs.exists(marker):
                names.append(name)
    return f"{root.rstrip('/')}/{max(names)}" if names else None


def mark_committed(spark: SparkSession, version_path: str) -> None:
    """Publish a version folder once every write into it has finished."""
    fs, hpath = _fs(spark, f"{version_path.rstrip('/')}/{SUCCESS_MARKER}")
    fs.create(hpath, False).close()
