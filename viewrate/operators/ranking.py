"""Running totals and ranks over an ordered column, without a single-task window.

A plain ``Window.partitionBy(run).orderBy(score)`` puts a whole run (possibly a third of all
rows) into one task.  Here the rows are range-partitioned on ``(partition, order)`` into
``num_ranges`` contiguous ranges; running sums are taken within each (partition, range), and
per-range totals -- at most ``num_ranges`` rows per partition value -- are accumulated into
offsets that are joined back.  The range assignment is checkpointed, so every branch sees the
same ranges and a lost executor cannot reshuffle them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewrate.session import work_root

RANGE_COL = "_range"


def _num_ranges(df: DataFrame, num_ranges: int | None) -> int:
    if num_ranges:
        return num_ranges
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def running_totals(df: DataFrame, partition_cols: list[str], order_col: str,
                   sums: dict[str, Column], inclusive: bool = False,
                   num_ranges: int | None = None) -> DataFrame:
    """Add, for each name in ``sums``, the sum of its value over rows of the same partition whose
    ``order_col`` is smaller (``inclusive`` adds the row itself).

    Rows must be distinct in ``partition_cols + [order_col]`` (aggregate ties first).
    """
    work_root(df.sparkSession)
    values = {f"_v{i}": expr for i, expr in enumerate(sums.values())}
    ranged = (df.withColumns(values)
              .repartitionByRange(_num_ranges(df, num_ranges), *[F.col(c) for c in partition_cols],
                                  F.col(order_col))
              .withColumn(RANGE_COL, F.spark_partition_id())
              .checkpoint(eager=True))
    frame_end = Window.currentRow if inclusive else -1
    within_w = (Window.partitionBy(*partition_cols, RANGE_COL).orderBy(order_col)
                .rowsBetween(Window.unboundedPreceding, frame_end))
    within = ranged.withColumns({f"_w{i}": F.coalesce(F.sum(v).over(within_w), F.lit(0))
                                 for i, v in enumerate(values)})
    totals = ranged.groupBy(*partition_cols, RANGE_COL).agg(
        *[F.sum(v).alias(v) for v in values])
    offset_w = (Window.partitionBy(*partition_cols).orderBy(RANGE_COL)
                .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*partition_cols, RANGE_COL,
                            *[F.coalesce(F.sum(v).over(offset_w), F.lit(0)).alias(f"_o{i}")
                              for i, v in enumerate(values)])
    joined = within.join(offsets, [*partition_cols, RANGE_COL])
    out = joined.withColumns({name: F.col(f"_w{i}") + F.col(f"_o{i}")
                              for i, name in enumerate(sums)})
    temp = [RANGE_COL, *values, *[f"_w{i}" for i in range(len(values))],
            *[f"_o{i}" for i in range(len(values))]]
    return out.drop(*temp)


def dense_rank_by(df: DataFrame, partition_cols: list[str], order_col: str, out_col: str,
                  num_ranges: int | None = None) -> DataFrame:
    """Number rows 1..n within each partition in ascending ``order_col`` (values distinct)."""
    return running_totals(df, partition_cols, order_col, {out_col: F.lit(1).cast("long")},
                          inclusive=True, num_ranges=num_ranges)
