"""Readers for the workload's input tables, each with an explicit schema (no inference).

Every table except ``tree_dumps`` holds lines of delivered text files, one row per line, keyed
by ``(file_name, line_no)``: the impression log, earlier scoring runs' output, per-feature lookup
files, settings profiles and saved linear models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TEXT_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

IMPRESSION_LOG_SCHEMA = T.StructType(TEXT_LINES_SCHEMA.fields + [
    T.StructField("arrived_at", T.TimestampType()),
])

TREE_DUMPS_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("dump_text", T.StringType()),
])

TREE_POINTS_SCHEMA = T.StructType(TEXT_LINES_SCHEMA.fields[:2] + [
    T.StructField("features", T.ArrayType(T.DoubleType())),
])

SCHEMAS = {
    "impression_log": IMPRESSION_LOG_SCHEMA,
    "prediction_files": TEXT_LINES_SCHEMA,
    "lookup_files": TEXT_LINES_SCHEMA,
    "settings_files": TEXT_LINES_SCHEMA,
    "model_files": TEXT_LINES_SCHEMA,
    "tree_dumps": TREE_DUMPS_SCHEMA,
    "tree_points": TREE_POINTS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table from ``<tables_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
