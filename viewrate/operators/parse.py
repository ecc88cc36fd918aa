"""Parse and validate impression log lines.

A line is 24 or more tab-separated fields (label, then the 23 impression fields of
``IMPRESSION_FIELDS``).  Lines are checked in a fixed order and rejected by the first failing
test, so bad input is quarantined with a reason instead of failing the job:

1. ``bad_label``       field 1 is not a decimal number (an empty line fails here)
2. ``too_few_fields``  fewer than 24 fields once trailing empty fields are dropped
3. ``bad_length``      field 6 (creative length) is not a decimal number
4. ``bad_timestamp``   field 7 (epoch ms) is not an optional sign followed by digits only

Delivered copies of a line share ``(file_name, line_no)``; every reader counts such a line once.
Parsing happens before deduplication so that the deduplicating shuffle only carries the typed
columns a query actually uses (Catalyst prunes the others).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrate.functions.text import field, is_decimal, is_integer, split_fields

LINE_KEY = ["file_name", "line_no"]
MIN_FIELDS = 24

# The string fields of a log line in log order, after the label (field 1); creative_length
# (field 6) and ts_ms (field 7) are numeric and handled apart.
IMPRESSION_FIELDS = [
    ("slot_id", 2), ("client_type", 3), ("device_type", 4), ("creative_id", 5),
    ("creative_length", 6), ("ts_ms", 7), ("channel", 8), ("sub_channel", 9), ("city_id", 10),
    ("os_type", 11), ("advertiser_id", 12), ("ad_category", 13), ("ad_sub_industry", 14),
    ("ad_industry", 15), ("cookie", 16), ("cast_id", 17), ("video_id", 18), ("keywords", 19),
    ("user_platform", 20), ("user_ad_industries", 21), ("user_channels", 22), ("user_sex", 23),
    ("user_age", 24),
]
NUMERIC_TYPES = {"creative_length": "float", "ts_ms": "bigint"}

IMPRESSION_COLUMNS = ["label"] + [name for name, _ in IMPRESSION_FIELDS]
VALID_COLUMNS = LINE_KEY + IMPRESSION_COLUMNS
REJECT_REASONS = ["bad_label", "too_few_fields", "bad_length", "bad_timestamp"]


def _reason(fields: Column, ts_value: Column) -> Column:
    label, length, ts_text = field(fields, 1), field(fields, 6), field(fields, 7)
    return (F.when(~is_decimal(label), F.lit("bad_label"))
            .when(F.size(fields) < MIN_FIELDS, F.lit("too_few_fields"))
            .when(~is_decimal(length), F.lit("bad_length"))
            .when(~is_integer(ts_text) | ts_value.isNull(), F.lit("bad_timestamp")))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Typed columns plus ``reject_reason`` (NULL for a valid line) for every input row.

    Input: ``file_name``, ``line_no``, ``line`` and any other columns, which are kept.
    Strings are kept exactly (untrimmed, '' for missing); numbers of rejected lines are NULL.
    The line is split once into a helper column that every field reads.
    """
    split = lines.withColumn("_fields", split_fields(F.coalesce(F.col("line"), F.lit(""))))
    fields = F.col("_fields")
    ts_value = field(fields, 7).try_cast("bigint")
    reason = _reason(fields, ts_value)
    typed = {"label": F.when(reason.isNull(), field(fields, 1).try_cast("double"))}
    for name, pos in IMPRESSION_FIELDS:
        raw = field(fields, pos)
        typed[name] = (F.when(reason.isNull(), raw.try_cast(NUMERIC_TYPES[name])) if name in NUMERIC_TYPES
                       else F.coalesce(raw, F.lit("")))
    return split.withColumns({"reject_reason": reason, **typed}).drop("_fields")


def parsed_distinct(log: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` (plus ``reject_reason``) of every distinct line.

    Deduplication runs on the parsed rows so its shuffle carries only the columns a caller
    keeps; filtering on the reason happens after it, so the parse is evaluated once per row.
    """
    keep = list(dict.fromkeys([*LINE_KEY, *columns, "reject_reason"]))
    return parse_lines(log).select(*keep).dropDuplicates(LINE_KEY)


def valid_impressions(log: DataFrame, extra_columns: list[str] | None = None) -> DataFrame:
    """One row per distinct valid line: ``file_name, line_no, label, slot_id .. user_age``.

    ``extra_columns`` (such as ``arrived_at``) are carried along.
    """
    keep = VALID_COLUMNS + list(extra_columns or [])
    return (parsed_distinct(log, keep)
            .where(F.col("reject_reason").isNull())
            .select(*keep))


def rejected_lines(log: DataFrame) -> DataFrame:
    """One row per distinct rejected line: ``file_name, line_no, reason, line``."""
    return (parsed_distinct(log, ["line"])
            .where(F.col("reject_reason").isNotNull())
            .select(*LINE_KEY, F.col("reject_reason").alias("reason"), "line"))


def with_parse_parallelism(log: DataFrame) -> DataFrame:
    """Spread the log over at least the cluster's default parallelism before parsing.

    Parsing is CPU-bound; a log delivered as a few large files (or row groups) would otherwise
    parse in a handful of tasks.  A log already split into enough partitions is left alone.
    """
    target = log.sparkSession.sparkContext.defaultParallelism
    if log.rdd.getNumPartitions() < target:
        return log.repartition(target)
    return log
