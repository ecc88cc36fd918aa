"""Resolve settings profiles (Java properties files) into feature switches and encoding numbers.

Properties rules: blank lines and lines whose first non-blank character is ``#`` or ``!`` are
skipped; the key ends at the first ``=``, ``:`` or white space; the value is the rest with the
separator and surrounding white space removed; a later line for a key wins; unknown keys are
ignored.  A switch is on when its value is an integer above 0; a missing switch is off.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrate.functions.text import INTEGER_PATTERN
from viewrate.operators.groups import GROUPS

# Numeric settings: property name, output column, default.
LENGTH_STEP_KEY, RATE_WIDTH_KEY, RATE_BUCKETS_KEY = "ideaLengthDis", "VTRDiscreteDis", "VTRDiscreteLen"
DEFAULT_LENGTH_STEP, DEFAULT_RATE_WIDTH, DEFAULT_RATE_BUCKETS = "15", "0.05", "20"

SETTINGS_COLUMNS = ["profile", "group_id", "switch", "enabled", "length_step", "rate_width",
                    "rate_buckets"]


@dataclass(frozen=True)
class ProfileSettings:
    """One profile's settings on the driver: which groups are on, and the three numbers."""
    profile: str
    enabled: tuple[str, ...]
    length_step: int
    rate_width: float
    rate_buckets: int


def group_table(spark: SparkSession) -> DataFrame:
    """The group declarations as a small table: group_id, order, switch, kind, lookup_file."""
    rows = [(g.group_id, i, g.switch_property, g.kind, g.lookup_file) for i, g in enumerate(GROUPS)]
    schema = "group_id string, group_order int, switch string, kind string, lookup_file string"
    return spark.createDataFrame(rows, schema)


def properties(settings_lines: DataFrame) -> DataFrame:
    """``profile, key, value`` with the last line per (profile, key) winning."""
    body = F.regexp_replace(F.col("line"), r"^[\s]+", "")
    parsed = (settings_lines
              .withColumn("profile", F.regexp_extract("file_name", r"([^/]+)/[^/]+$", 1))
              .withColumn("body", body)
              .where((F.col("body") != "") & ~F.col("body").startswith("#")
                     & ~F.col("body").startswith("!"))
              .withColumn("key", F.regexp_extract("body", r"^([^=:\s]+)", 1))
              .withColumn("value", F.regexp_replace(
                  F.regexp_replace(F.col("body"), r"^[^=:\s]+\s*[=:]?", ""), r"^\s+|\s+$", "")))
    return (parsed.groupBy("profile", "key")
            .agg(F.max_by("value", "line_no").alias("value")))


def load_settings(settings_lines: DataFrame) -> DataFrame:
    """One row per profile and group F01..F39 with ``SETTINGS_COLUMNS``.

    Each profile's properties become one map, and the 39 declared groups are read from it in
    place: two small aggregations and no join.
    """
    per_profile = properties(settings_lines).groupBy("profile").agg(
        F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("props"))

    def prop(key: str):
        return F.col("props")[F.lit(key)]

    declared = F.array(*[F.struct(F.lit(g.group_id).alias("group_id"), F.lit(i).alias("group_order"),
                                  F.lit(g.switch_property).alias("switch"))
                         for i, g in enumerate(GROUPS)])
    rows = per_profile.select(
        "profile", "props",
        F.coalesce(prop(LENGTH_STEP_KEY).try_cast("int"), F.lit(int(DEFAULT_LENGTH_STEP))).alias("length_step"),
        # Settings store the bucket width as a 32-bit float; widening that float keeps the
        # bucket edges existing lookups were built with (0.05 becomes 0.05000000074505806).
        F.coalesce(prop(RATE_WIDTH_KEY), F.lit(DEFAULT_RATE_WIDTH)).try_cast("float").cast("double").alias("rate_width"),
        F.coalesce(prop(RATE_BUCKETS_KEY).try_cast("int"), F.lit(int(DEFAULT_RATE_BUCKETS))).alias("rate_buckets"),
        F.inline(declared))
    value = F.col("props")[F.col("switch")]
    enabled = F.coalesce(value.rlike(INTEGER_PATTERN) & (value.try_cast("decimal(38,0)") > 0), F.lit(False))
    return rows.select("profile", "group_id", "switch", enabled.alias("enabled"), "length_step",
                       "rate_width", "rate_buckets", "group_order")


def collect_profile(settings: DataFrame, profile: str) -> ProfileSettings:
    """Bring one profile's 39 setting rows to the driver to build an encoding plan."""
    rows = (settings.where(F.col("profile") == profile)
            .orderBy("group_order").collect())
    if not rows:
        raise ValueError(f"settings profile {profile!r} not found")
    return ProfileSettings(
        profile=profile,
        enabled=tuple(r["group_id"] for r in rows if r["enabled"]),
        length_step=int(rows[0]["length_step"]),
        rate_width=float(rows[0]["rate_width"]),
        rate_buckets=int(rows[0]["rate_buckets"]),
    )


def default_profile(enabled: tuple[str, ...] = ()) -> ProfileSettings:
    """Settings with every number at its default, for encoding one group on its own."""
    width = float(np.float32(DEFAULT_RATE_WIDTH))
    return ProfileSettings("default", tuple(enabled), int(DEFAULT_LENGTH_STEP), width,
                           int(DEFAULT_RATE_BUCKETS))
