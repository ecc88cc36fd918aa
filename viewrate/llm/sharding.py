"""Assigns documents to shards by descending a weighted tree of regions, racks and shards.

At each level a document draws a number for every child from a hash of its id and the child's name,
stretched by the child's weight, and follows the highest draw.  A child therefore receives rows in
proportion to its weight, and a changed weight moves rows only into (or out of) the subtree that
changed: no other pair of siblings exchanges a row.  A shard that opens a region of its own takes
rows from everywhere, and only into itself.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewrate.llm.tables import kept, read_corpus

#: Shards of the production layout, shards in a rack, racks in a region.
SHARDS, PER_RACK, RACKS = 40, 5, 2
#: Rows numbered by one task when slots are dealt, about.
SLOT_RUN = 100_000


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree; weights of racks and regions are the sums of their shards'."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_tree(shards: int = SHARDS, per_rack: int = PER_RACK, racks: int = RACKS) -> list[Shard]:
    return [Shard(i, f"region-{i // (per_rack * racks)}", f"rack-{i // per_rack}") for i in range(shards)]


def grown(tree: list[Shard]) -> list[Shard]:
    """The tree with one more shard of average weight, which opens a region of its own."""
    number = max((s.number for s in tree), default=-1) + 1
    weight = sum(s.weight for s in tree) / len(tree) if tree else 1.0
    return [*tree, Shard(number, f"region-of-{number}", f"rack-of-{number}", weight)]


def reweighted(tree: list[Shard], weights: dict[int, float]) -> list[Shard]:
    return [replace(s, weight=weights.get(s.number, s.weight)) for s in tree]


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The number of the shard that ``key`` descends to; shards of weight 0 receive nothing."""
    below: dict[str, dict[str, float]] = {}  # children and weights of each node, by path
    for s in tree:
        if s.weight > 0:
            path = ["", s.region, f"{s.region}/{s.rack}", str(s.number)]
            for parent, child in pairwise(path):
                siblings = below.setdefault(parent, {})
                siblings[child] = siblings.get(child, 0.0) + s.weight
    if not below:
        raise ValueError("no shard has a weight above 0")
    children = F.create_map(*[
        x for parent, found in below.items()
        for x in (F.lit(parent), F.array(*[F.struct(F.lit(c).alias("node"), F.lit(w).alias("weight")) for c, w in found.items()]))])

    def draw(child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, child["node"]), 11).cast("double") + 0.5) / float(1 << 53)
        return F.struct((F.log(uniform) / child["weight"]).alias("draw"), child["node"].alias("node"))

    node = F.lit("")
    for _ in range(3):
        node = F.array_max(F.transform(F.element_at(children, node), draw))["node"]
    return node.cast("int")


def shard_documents(documents: DataFrame, tree: list[Shard]) -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot, grown_shard`` of every document.

    ``size`` is the text's UTF-8 bytes plus 16 and a null text is empty.  ``slot`` numbers a shard's
    rows from 0 without a gap.  ``grown_shard`` is the shard under one more shard.  Rows with a null
    id share one shard; repeated rows keep a slot each.
    """
    text = F.coalesce("text", F.lit(""))
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    rows = documents.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), shard_of(key, tree).alias("shard"), shard_of(key, grown(tree)).alias("grown_shard"))
    return numbered(rows, "shard", "slot")


def numbered(rows: DataFrame, group: str, name: str) -> DataFrame:
    """Number the rows of each group from 0, each group by many tasks.

    Rows are written with a number of their own and dealt to runs within their group by its hash, so equal
    rows part too; a run's rows are numbered by one task from where the runs before it end.
    """
    written = kept(rows.withColumn("row", F.monotonically_increasing_id()))
    runs = max(1, -(-written.count() // SLOT_RUN))
    dealt = written.withColumn("run", F.pmod(F.xxhash64("row"), F.lit(runs)))
    sizes = dealt.groupBy(group, "run").agg(F.count("*").alias("n"))
    before = Window.partitionBy(group).orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begins"))
    within = F.row_number().over(Window.partitionBy(group, "run").orderBy("row")) - 1
    return dealt.withColumn("within", within).join(starts, [group, "run"]).select(*rows.columns, (F.col("begins") + F.col("within")).alias(name))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table dealt to 40 shards in 4 regions of 2 racks."""
    return shard_documents(read_corpus(spark, tables_dir, "documents"), even_tree()).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
