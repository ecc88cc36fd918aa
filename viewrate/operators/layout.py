"""Global feature index layout and the catalog that names every index.

Per profile, enabled groups take consecutive index ranges in group order starting at 1.
Widths: the hour group 24; a rate group ``rate_buckets`` when that exceeds 1, else 1; every
other group V+1 (its vocabulary's key count plus the unseen slot).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewrate.operators import groups as G
from viewrate.operators.settings import group_table

HOUR_SLOTS = 24
UNSEEN_KEY = "none"


@dataclass(frozen=True)
class GroupRange:
    group_id: str
    first_index: int
    width: int


@dataclass(frozen=True)
class Layout:
    """A profile's index layout on the driver (at most 39 ranges)."""
    profile: str
    ranges: tuple[GroupRange, ...]
    dimension: int


def feature_layout(settings: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``profile, group_id, first_index, width, dimension`` for every enabled group."""
    spark = settings.sparkSession
    sizes = vocabulary.groupBy("file").agg(F.count("*").alias("vocab_size"))
    groups = group_table(spark).select("group_id", "kind", "lookup_file")
    enabled = settings.where("enabled").join(F.broadcast(groups), "group_id")
    width = (F.when(F.col("kind") == G.HOUR, F.lit(HOUR_SLOTS))
             .when(F.col("kind") == G.RATE,
                   F.when(F.col("rate_buckets") > 1, F.col("rate_buckets")).otherwise(F.lit(1)))
             .otherwise(F.coalesce(F.col("vocab_size"), F.lit(0)) + 1)).cast("int")
    with_width = (enabled.join(sizes, enabled["lookup_file"] == sizes["file"], "left")
                  .select("profile", "group_id", "group_order", width.alias("width")))
    before = Window.partitionBy("profile").orderBy("group_order").rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy("profile")
    return with_width.select(
        "profile", "group_id",
        (F.coalesce(F.sum("width").over(before), F.lit(0)) + 1).cast("int").alias("first_index"),
        "width",
        F.sum("width").over(whole).cast("int").alias("dimension"))


def collect_layout(layout: DataFrame, profile: str) -> Layout:
    """Bring one profile's layout (at most 39 rows) to the driver."""
    rows = layout.where(F.col("profile") == profile).orderBy("first_index").collect()
    ranges = tuple(GroupRange(r["group_id"], int(r["first_index"]), int(r["width"])) for r in rows)
    dimension = int(rows[0]["dimension"]) if rows else 0
    return Layout(profile, ranges, dimension)


def feature_catalog(layout: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``profile, feature_index, group_id, key`` for every global index of every profile."""
    spark = layout.sparkSession
    groups = group_table(spark).select("group_id", "kind", "lookup_file")
    ranges = layout.join(F.broadcast(groups), "group_id")
    is_hour, is_rate = F.col("kind") == G.HOUR, F.col("kind") == G.RATE
    named = ranges.join(vocabulary.withColumnRenamed("file", "lookup_file"), "lookup_file").where(~is_rate).select(
        "profile", "group_id", "first_index", F.col("local_index").alias("j"), "key")
    # Slots without a vocabulary line: hours, rate buckets and each group's unseen slot.
    plain = ranges.select("profile", "group_id", "kind", "first_index", F.explode(
        F.when(is_hour | is_rate, F.sequence(F.lit(1), F.col("width"))).otherwise(F.array("width"))).alias("j"))
    key = (F.when(is_hour, (F.col("j") - 1).cast("string")).when(is_rate, F.col("j").cast("string"))
           .otherwise(F.lit(UNSEEN_KEY)))
    slots = named.unionByName(plain.select("profile", "group_id", "first_index", "j", key.alias("key")))
    return slots.select("profile", (F.col("first_index") + F.col("j") - 1).cast("int").alias("feature_index"),
                        "group_id", "key")
