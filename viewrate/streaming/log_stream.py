"""Structured Streaming over the arriving impression log.

Log lines land as Parquet files (``file_name, line_no, line, arrived_at``) in a folder; the
stream reads them with the log's explicit schema.  A line counts once, however often and in
whatever order its files are delivered: the checkpoint remembers, across restarts, which ranges of each
file's line numbers have come.  There is no watermark, because sources lag each other by any time and
a watermark would drop what arrives behind it.  A file that came whole is one range for every
``FILE_PART`` lines, so the state grows with the files, not with their lines.

Ingested lines and hourly counts go through Spark's own file sink, which commits each micro-batch exactly once and
keeps the list of its files.  Scoring treats a micro-batch as an ordinary table, so that lookups and models
of any size serve it as in batch jobs; should a restart repeat a batch, its rows are told by their line key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from viewrate.functions import keys as K
from viewrate.operators import linear as LM
from viewrate.operators import parse as P
from viewrate.operators.encode import encode
from viewrate.plans.context import Workload
from viewrate.sources.tables import IMPRESSION_LOG_SCHEMA

HOURLY, COUNTS = ["hour_start", "slot_id"], ["impressions", "views"]
HOURLY_SCHEMA = "hour_start timestamp, slot_id string, impressions bigint, views bigint"
REJECTED_COLUMNS = [*P.LINE_KEY, "reason", "line", "arrived_at"]
#: Lines of a file whose ranges one state entry holds, so that large files are shared by many tasks.
FILE_PART = 1_000_000


def log_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The log folder (or file pattern) as a stream of rows with the declared schema."""
    reader = spark.readStream.schema(IMPRESSION_LOG_SCHEMA)
    if source.rstrip("/").endswith(".parquet") and "/" in source:
        # A single Parquet file streams as a one-name glob over its folder.
        parent, name = source.rstrip("/").rsplit("/", 1)
        source = f"{parent}/{{{name}}}"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def distinct_arrivals(stream: DataFrame) -> DataFrame:
    """Each (file_name, line_no) once; no line is late enough to be lost."""
    parts = stream.withColumn("part", F.floor(F.col("line_no") / FILE_PART))
    return parts.groupBy("file_name", "part").applyInPandasWithState(_unseen, stream.schema, "begins array<bigint>, ends array<bigint>",
                                        "append", GroupStateTimeout.NoTimeout)


def _unseen(_: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The lines of one part of a file that no earlier batch or row brought."""
    begins, ends = (np.array(x, np.int64) for x in (state.get if state.exists else ((), ())))
    for lines in arrivals:
        lines = lines.drop_duplicates("line_no")
        number = lines["line_no"].to_numpy(np.int64)
        held = np.searchsorted(begins, number, "right")  # ranges that begin at or before the line
        new = number > np.append(np.int64(-1 << 62), ends)[held]
        begins, ends = with_lines(begins, ends, number[new])
        yield lines[new].drop(columns="part")
    state.update((begins.tolist(), ends.tolist()))


def with_lines(begins: np.ndarray, ends: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Disjoint ranges, ends included, with more line numbers; ranges that touch become one."""
    first, last = np.concatenate([begins, lines]), np.concatenate([ends, lines])
    order = np.argsort(first)
    first, last = first[order], last[order]
    opens = np.ones(len(first), bool)
    opens[1:] = first[1:] > last[:-1] + 1
    return first[opens], last[np.append(opens[1:], True)] if len(first) else last


def _start(writer: DataStreamWriter, out: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", f"{out}/_checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def start_ingest(spark: SparkSession, source: str, out: str, available_now: bool = True,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Validate arriving lines; read them with ``ingested``.  Rerunning with the same ``out`` resumes from
    the saved progress."""
    rejected = F.col("reason").isNotNull()
    lines = P.parse_lines(distinct_arrivals(log_stream(spark, source, max_files_per_trigger))).withColumnRenamed("reject_reason", "reason")
    lines = lines.withColumns({"outcome": F.when(rejected, "quarantine").otherwise("valid"), "line": F.when(rejected, F.col("line"))})
    return _start(lines.writeStream.partitionBy("outcome").format("parquet").option("path", f"{out}/lines"), out, available_now)


def ingested(spark: SparkSession, out: str, outcome: str = "valid") -> DataFrame:
    """Valid impressions that ``start_ingest`` has written, or (``"quarantine"``) rejected lines with their reason."""
    columns = [*P.VALID_COLUMNS, "arrived_at"] if outcome == "valid" else REJECTED_COLUMNS
    return spark.read.parquet(f"{out}/lines").where(F.col("outcome") == outcome).select(columns)


def start_scoring(w: Workload, source: str, out: str, profile: str, model_name: str,
                  available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Score arriving valid lines with a saved model (lookups and model fixed for the run); read the results
    with ``scored``."""
    model = LM.LinearModel.from_table(LM.load_linear_models(w.table("model_files")), model_name)
    layout, settings = w.layout(profile), w.profile(profile)
    model.check_width(layout.dimension)

    def write(batch: DataFrame, _: int) -> None:
        parsed = P.parse_lines(batch).withColumnRenamed("reject_reason", "reason").persist(StorageLevel.MEMORY_AND_DISK)
        samples = encode(parsed.where("reason IS NULL"), settings, layout, w.lookups, keep=[*P.LINE_KEY, "arrived_at", "slot_id", "client_type", "label"])
        scores = LM.score(samples, model).select(*P.LINE_KEY, "arrived_at", "slot_id", "client_type", "score", "label")
        scores.write.mode("append").parquet(f"{out}/scores")
        parsed.where("reason IS NOT NULL").select(REJECTED_COLUMNS).write.mode("append").parquet(f"{out}/quarantine")
        parsed.unpersist()

    arrivals = distinct_arrivals(log_stream(w.spark, source, max_files_per_trigger))
    return _start(arrivals.writeStream.foreachBatch(write), out, available_now)


def scored(spark: SparkSession, out: str, outcome: str = "scores") -> DataFrame:
    """Scores that ``start_scoring`` has written, or (``"quarantine"``) rejected lines; each line once."""
    return spark.read.parquet(f"{out}/{outcome}").dropDuplicates(P.LINE_KEY)


def _added(rows: pa.Table) -> pa.Table:
    sums = rows.group_by(HOURLY).aggregate([(c, "sum") for c in COUNTS])
    return sums.select([*HOURLY, *(f"{c}_sum" for c in COUNTS)]).rename_columns([*HOURLY, *COUNTS])


def _task_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts of one task's lines, so that a micro-batch writes few rows and keeps no state for them."""
    parts = [_added(pa.Table.from_batches([batch])) for batch in batches]
    if parts:
        yield from _added(pa.concat_tables(parts)).combine_chunks().to_batches()


def start_hourly_counts(spark: SparkSession, source: str, out: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Count views per event hour and slot; a late line adds to its own event hour whatever its delay.
    Read the table with ``hourly_counts``."""
    valid = P.parse_lines(distinct_arrivals(log_stream(spark, source, max_files_per_trigger))).where("reject_reason IS NULL")
    lines = valid.select(K.hour_start(F.col("ts_ms")).alias("hour_start"), "slot_id", F.lit(1).cast("long").alias("impressions"),
                         (F.col("label") == 1.0).cast("long").alias("views"))
    return _start(lines.mapInArrow(_task_counts, HOURLY_SCHEMA).writeStream.format("parquet").option("path", f"{out}/counts"), out, available_now)


def hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    """The current hourly table: the counts of all micro-batches added up."""
    counts = spark.read.schema(HOURLY_SCHEMA).parquet(f"{out}/counts").groupBy(*HOURLY).agg(*[F.sum(c).alias(c) for c in COUNTS])
    return counts.withColumn("vtr", F.col("views") / F.col("impressions"))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
