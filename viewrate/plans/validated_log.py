"""The validated log: every distinct line parsed once, in a table that all jobs over the same log read.

The table lies under the work folder and is named after the log's files, their sizes and times, so a
changed log is validated anew.  It is bucketed by line key: copies are gone, and joins and groupings by
line find their rows already together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrate.operators import parse as P
from viewrate.session import work_root
from viewrate.sources import files

#: Columns of the table; ``reason`` is null for valid lines, ``line`` holds the text of rejected ones.
COLUMNS = [*P.VALID_COLUMNS, "arrived_at", "reason", "line"]
#: Bytes of log files per bucket, and the fewest and most buckets.  One task sorts a bucket, whose parsed
#: rows take about twenty times the space of the compressed log.
BUCKET_BYTES, MIN_BUCKETS, MAX_BUCKETS = 16 << 20, 8, 20_000


def bucket_count(log_bytes: int) -> int:
    """Buckets for a log of so many bytes: more log makes more buckets, not larger ones."""
    return min(MAX_BUCKETS, max(MIN_BUCKETS, -(-log_bytes // BUCKET_BYTES)))


def _identity(log: DataFrame) -> tuple[str, int]:
    """A name for the log's files as they are now, and a bucket count that suits their size."""
    facts = ["file_path", "file_size", "file_modification_time"]
    found = log.select(*(f"_metadata.{c}" for c in facts)).distinct().agg(
        F.hex(F.bit_xor(F.xxhash64(*facts))).alias("name"), F.count("*").alias("files"), F.sum("file_size").alias("bytes")).first()
    buckets = bucket_count(found["bytes"] or 0)
    return f"{found['name'] or 'empty'}_{found['files']}_{buckets}".lower(), buckets


def validated_log(log: DataFrame) -> DataFrame:
    """``COLUMNS`` of every distinct line of a log read from files, from its table or into a new one."""
    spark = log.sparkSession
    name, buckets = _identity(log)
    root = f"{work_root(spark)}/viewrate/validated_log/{name}"
    path = files.latest_version(spark, root)
    if path is None:
        path = files.new_version_path(root)
        table = _table_name(path)
        rows = P.parse_lines(P.with_parse_parallelism(log)).withColumns(
            {"reason": F.col("reject_reason"), "line": F.when(F.col("reject_reason").isNotNull(), F.col("line"))}).select(COLUMNS)
        # One shuffle serves both: copies of a line meet, and each task writes one bucket
        rows = rows.repartition(buckets, *P.LINE_KEY).dropDuplicates(P.LINE_KEY)
        rows.write.bucketBy(buckets, *P.LINE_KEY).option("path", path).saveAsTable(table)
        return spark.table(table)
    table = _table_name(path)
    if not spark.catalog.tableExists(table):  # written by an earlier session
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY ({', '.join(P.LINE_KEY)}) INTO {buckets} BUCKETS LOCATION '{location}'")
    return spark.table(table)


def _table_name(path: str) -> str:
    name, version = path.rsplit("/", 2)[1:]
    return f"validated_log_{name}_{version}".replace("-", "_").lower()
