"""Streaming jobs over a folder of input tables: the impression log table is the stream source
(its arrival order is ``arrived_at``); each job runs until all available lines are processed
and returns its sink as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewrate.plans import ingest, scoring_jobs
from viewrate.plans.context import Workload
from viewrate.sources.tables import table_path
from viewrate.streaming import log_stream as LS


# Reference SQL (DuckDB): the final tables equal the batch rules over every distinct line.
STREAM_INGEST_IMPRESSIONS_SQL = "WITH " + ingest.LINE_RULES_SQL + """
SELECT * REPLACE (CAST(arrived_at AS TIMESTAMP) AS arrived_at) FROM valid"""

STREAM_SCORE_IMPRESSIONS_SQL = scoring_jobs.SLICE_ENCODING_SQL + """
SELECT enc.file_name, enc.line_no, CAST(valid.arrived_at AS TIMESTAMP) AS arrived_at,
       enc.slot_id, enc.client_type,
       1 / (1 + exp(-(intercept + weights[i_hour] + weights[i_channel] + weights[i_length] + weights[i_rate]))) AS score,
       enc.label
FROM enc JOIN valid USING (file_name, line_no), w WHERE w.model = 'slice_sgd_2026w44'"""

STREAM_HOURLY_SLOT_VTR_SQL = "WITH " + ingest.LINE_RULES_SQL + """
SELECT CAST(make_timestamp((ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000) * 1000) AS TIMESTAMP) AS hour_start,
       slot_id, count(*) AS impressions, count(*) FILTER (WHERE label = 1.0) AS views,
       count(*) FILTER (WHERE label = 1.0) / count(*) AS vtr
FROM valid GROUP BY ALL"""


def stream_ingest_impressions(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Validated, deduplicated impressions appended exactly once, with their arrival time."""
    w = Workload(spark, tables_dir)
    out = out or w.run_dir("stream_ingest_impressions")
    LS.run_to_end(LS.start_ingest(spark, table_path(tables_dir, "impression_log"), out))
    return LS.ingested(spark, out)


def stream_score_impressions(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Arriving valid impressions scored with the ``slice`` profile and its saved model."""
    w = Workload(spark, tables_dir)
    out = out or w.run_dir("stream_score_impressions")
    LS.run_to_end(LS.start_scoring(w, table_path(tables_dir, "impression_log"), out, "slice",
                                   "slice_sgd_2026w44"))
    w.release()
    return LS.scored(spark, out)


def stream_hourly_slot_vtr(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Hourly impressions, views and view-through rate per slot, maintained as lines arrive."""
    w = Workload(spark, tables_dir)
    out = out or w.run_dir("stream_hourly_slot_vtr")
    LS.run_to_end(LS.start_hourly_counts(spark, table_path(tables_dir, "impression_log"), out))
    return LS.hourly_counts(spark, out)
