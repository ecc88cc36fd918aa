"""Column builders for the lookup keys of the feature groups.

All of them are plain Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
# Key of an unknown creative length (-1): Java's Integer.MAX_VALUE as text.
UNKNOWN_LENGTH_KEY = "2147483647"


def hour_of_day(ts_ms: Column) -> Column:
    """UTC hour of day, 0..23, of epoch milliseconds (also before 1970)."""
    return (F.pmod(ts_ms, F.lit(MS_PER_DAY)) / MS_PER_HOUR).cast("int")


def hour_start(ts_ms: Column) -> Column:
    """Epoch milliseconds truncated to the hour, as a timestamp."""
    return F.timestamp_millis(ts_ms - F.pmod(ts_ms, F.lit(MS_PER_HOUR)))


def utc_day(ts_ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session time zone."""
    days = ((ts_ms - F.pmod(ts_ms, F.lit(MS_PER_DAY))) / MS_PER_DAY).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def cross(*parts: Column) -> Column:
    """Crossed key: the parts joined by ``_`` without escaping."""
    pieces: list[Column] = []
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit("_"))
        pieces.append(part)
    return F.concat(*pieces)


def tags(csv: Column) -> Column:
    """Distinct comma tokens, untrimmed; trailing empty tokens dropped, none for ''."""
    stripped = F.regexp_replace(csv, ",+$", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.array_distinct(F.split(stripped, ",")))


def taxonomy(category: Column, industry: Column, sub_industry: Column) -> Column:
    """The ad's distinct taxonomy values (one shared key space), empty values included."""
    return F.array_distinct(F.array(category, industry, sub_industry))


def crossed_taxonomy(prefix: Column, category: Column, industry: Column,
                     sub_industry: Column) -> Column:
    """``prefix_t`` for each distinct non-empty taxonomy value t; nothing when prefix is ''."""
    values = F.filter(taxonomy(category, industry, sub_industry), lambda t: t != "")
    crossed = F.transform(values, lambda t: F.concat(prefix, F.lit("_"), t))
    return F.when(prefix == "", F.array().cast("array<string>")).otherwise(crossed)


def hits(haystack: Column, *needles: Column) -> Column:
    """How many needles occur as substrings of ``haystack`` (repeats counted); 0 when it is ''."""
    total = None
    for needle in needles:
        term = F.contains(haystack, needle).cast("int")
        total = term if total is None else total + term
    return F.when(haystack == "", F.lit(0)).otherwise(total)


def length_key(length: Column, step: int) -> Column:
    """Creative-length bucket key: unknown (-1), pause ad (truncates to 0), else t div step + 1."""
    truncated = length.try_cast("int")
    return (F.when(length == -1, F.lit(UNKNOWN_LENGTH_KEY))
            .when(truncated == 0, F.lit("0"))
            .otherwise((F.try_divide(truncated, F.lit(step)).cast("int") + 1).cast("string")))


def rate_slot(rate: Column, width: float, buckets: int) -> Column:
    """1-based bucket of a historical rate: min(trunc(rate / width), buckets - 1) + 1.

    A missing rate (unseen key) shares slot 1 with the lowest rates.  The cap is applied on
    the double before the integer cast, so huge rates cannot overflow.
    """
    bucket = F.least(F.floor(rate / F.lit(width)), F.lit(buckets - 1)).cast("int") + 1
    # ``least`` skips NULL, so the miss must be decided before it.
    return F.when(rate.isNull(), F.lit(1)).otherwise(bucket)
