"""Reading corpus tables and cutting lineage where every executor can reach the files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrate.session import work_root
from viewrate.sources.tables import table_path


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a corpus folder, all columns."""
    return spark.read.parquet(table_path(tables_dir, name))


def kept(frame: DataFrame) -> DataFrame:
    """The frame written to the shared checkpoint folder: computed once, safe if executors are lost."""
    work_root(frame.sparkSession)
    return frame.checkpoint()


def with_class(rows: DataFrame, classes: DataFrame, keys: list[str]) -> DataFrame:
    """Left join of rows to ``classes``, one row per key, whose column ``n`` says how many rows hold the key.

    Keys that hold a thousandth of all rows or more are at most a thousand, so they are broadcast; no
    other key can burden a task of the shuffled join.  Both frames are read more than once.
    """
    total = classes.agg(F.sum("n")).first()[0] or 0
    large = classes.where(F.col("n") * 1000 >= total)
    rest = rows.join(F.broadcast(large.select(keys)), keys, "left_anti").join(classes.where(F.col("n") * 1000 < total), keys, "left")
    return rows.join(F.broadcast(large), keys).unionByName(rest)
