"""Tree ensembles too large to compile into expressions, applied by joins with their node table.

The functions mirror those of ``viewrate.operators.trees`` but take the node table.  Every row starts at
the root of every tree, and one join per level moves it to the next node, so nothing but the number
of levels reaches the driver.  Node tables of up to ``BROADCAST_NODES`` nodes are broadcast, and then a row goes down
all levels of its trees within one task; larger ones are shuffled by node.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewrate.operators.trees import (LEAF_STRIDE, ZERO_RIGHT_THRESHOLD, TreeDumpError, point_value,
                                      sample_value)
from viewrate.session import work_root

#: Nodes of about 50 bytes each that are sent to every executor.
BROADCAST_NODES = 4_000_000


def _linked(nodes: DataFrame, result: str) -> DataFrame:
    """Nodes by ``place``, one number per node of all trees, with the places of their children."""
    tree = nodes.select("model", "tree").distinct().withColumn("number", F.row_number().over(Window.orderBy("model", "tree")))
    place = F.shiftleft(F.col("number").cast("long"), 32)
    children = [F.when(~F.col("is_leaf"), place + F.col(c)).alias(c) for c in ("yes", "no", "missing")]
    linked = nodes.join(F.broadcast(tree), ["model", "tree"]).select(
        (place + F.col("node_id")).alias("place"), "model", "tree", (F.col("node_id") == 0).alias("is_root"),
        "feature_index", "threshold", *children, F.col(result).cast("double").alias("result"))
    return linked.checkpoint()


def _depth(nodes: DataFrame) -> int:
    """Splits on the longest way from a root to a leaf."""
    children = nodes.select("place", F.explode(F.array("yes", "no", "missing")).alias("child")).where("child IS NOT NULL").distinct()
    level, depth, most = nodes.where("is_root").select("place"), 0, nodes.count()
    while not (level := level.join(children, "place").select(F.col("child").alias("place")).distinct().checkpoint()).isEmpty():
        depth += 1
        if depth > most:
            raise TreeDumpError("a split is among its own descendants")
    return depth


def _reached(rows: DataFrame, nodes: DataFrame, value: Callable[[Column], Column], result: str,
             honor_missing: bool, broadcast_nodes: int) -> DataFrame:
    """``_row, model, tree, result``: where each row ends in each tree; null if a NaN ends the walk."""
    linked = _linked(nodes, result)
    depth, small = _depth(linked), linked.count() <= broadcast_nodes
    splits = linked.where("yes IS NOT NULL").select("place", "feature_index", "threshold", "yes", "no", "missing")
    leaves = linked.select("place", "result")
    if small:
        splits, leaves = F.broadcast(splits), F.broadcast(leaves)
    roots = linked.where("is_root").agg(F.collect_list(F.struct("place", "model", "tree")).alias("roots"))
    at = rows.join(F.broadcast(roots), F.lit(True)).select(*rows.columns, F.inline("roots"))
    for _ in range(depth):
        x, threshold = F.col("_value"), F.col("threshold")
        to = F.when(x < threshold, F.col("yes")).otherwise(F.col("no"))
        if result == "leaf_value":
            to = F.when(x < 0, F.col("missing" if honor_missing else "no")).otherwise(to)
        else:
            to = F.when((x == 0) & (threshold == ZERO_RIGHT_THRESHOLD), F.col("no")).otherwise(to)
        moved = F.when(F.col("feature_index").isNull(), F.col("place")).when(~F.isnan(x), to)
        at = at.join(splits, "place", "left").withColumn("_value", value(F.col("feature_index"))).select(
            *rows.columns, moved.alias("place"), "model", "tree")
    return at.join(leaves, "place", "left").select("_row", "model", "tree", "result")


def _numbered(rows: DataFrame) -> DataFrame:
    """The rows, written once, so that each keeps its number."""
    work_root(rows.sparkSession)
    return rows.withColumn("_row", F.monotonically_increasing_id()).checkpoint()


def _with_results(rows: DataFrame, drop: str, reached: DataFrame, name: str, result: Column) -> DataFrame:
    found = reached.groupBy("_row", "model").agg(result.alias(name))
    return rows.join(found, "_row").select(*[c for c in rows.columns if c not in (drop, "_row", "_values")], "model", name)


def _score() -> Column:
    return 1.0 / (1.0 + F.exp(-F.sum(F.coalesce("result", F.lit(0.0)))))


def score_samples(samples: DataFrame, nodes: DataFrame, dimension: int, honor_missing: bool = False,
                  broadcast_nodes: int = BROADCAST_NODES) -> DataFrame:
    """Encoded samples scored by every ensemble of the node table."""
    rows = _numbered(samples.withColumn("_values", F.map_from_entries("entries")))
    value = sample_value(dimension, F.col("_values"))
    reached = _reached(rows.select("_row", "_values"), nodes, value, "leaf_value", honor_missing, broadcast_nodes)
    return _with_results(rows, "entries", reached, "score", _score())


def score_points(points: DataFrame, nodes: DataFrame, broadcast_nodes: int = BROADCAST_NODES) -> DataFrame:
    """Dense points scored by every ensemble of the node table."""
    rows = _numbered(points)
    reached = _reached(rows.select("_row", "features"), nodes, point_value, "leaf_value", True, broadcast_nodes)
    return _with_results(rows, "features", reached, "score", _score())


def leaf_indices(samples: DataFrame, nodes: DataFrame, dimension: int, stride: int = LEAF_STRIDE,
                 broadcast_nodes: int = BROADCAST_NODES) -> DataFrame:
    """The node that each sample reaches in trees 1, 2, ... of every ensemble, as sparse feature indices."""
    rows = _numbered(samples.withColumn("_values", F.map_from_entries("entries")))
    value = sample_value(dimension, F.col("_values"))
    reached = _reached(rows.select("_row", "_values"), nodes, value, "node_id", False, broadcast_nodes)
    index = 1 + stride * (F.col("tree") - 1) + F.coalesce("result", F.lit(0.0)).cast("int")
    return _with_results(rows, "entries", reached, "indices", F.array_sort(F.collect_list(F.when(F.col("tree") > 0, index))))
