"""Imported boosted-tree ensembles (text dumps): node table, used features, scoring, leaf codes.

A dump is ``booster[n]:`` blocks of node lines -- ``id:[fK<t] yes=a,no=b,missing=c,...`` for a
split on global feature index K, ``id:leaf=v,...`` for a leaf.  Blocks without a leaf are
skipped; kept blocks are trees 0, 1, ... in file order.  Children are linked by id.

The node table of a dump is usually small, a few thousand nodes.  It goes to the executors as arrays, and
a batch of rows walks down a tree together, one level at a time; so scoring needs no join, and trees are
not compiled into expressions, which soon outgrow what the JVM optimises.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewrate.functions.text import jvm_double_text

HEADER = r"^\s*booster\[(\d+)\]:\s*$"
SPLIT = r"^\s*(\d+):\[f(\d+)<([^\]]+)\]\s*yes=(\d+),no=(\d+),missing=(\d+)"
LEAF = r"^\s*(\d+):leaf=([^,\s]+)"
LEAF_STRIDE = 31
# Threshold at which a zero feature value goes right in leaf encoding.
ZERO_RIGHT_THRESHOLD = 2.00001

NODE_COLUMNS = ["model", "tree", "node_id", "is_leaf", "feature_index", "threshold", "yes", "no",
                "missing", "leaf_value"]


class TreeDumpError(ValueError):
    """A dump whose splits name child ids that its tree does not have."""


def tree_node_table(dumps: DataFrame) -> DataFrame:
    """One row per node: ``NODE_COLUMNS``.  ``dumps`` has ``file_name`` and ``dump_text``."""
    lines = dumps.select(F.col("file_name").alias("model"),
                         F.posexplode(F.split(F.col("dump_text"), "\n")).alias("pos", "line"))
    header = F.regexp_extract("line", HEADER, 1) != ""
    in_file = Window.partitionBy("model").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    blocks = lines.withColumn("block", F.sum(header.cast("int")).over(in_file))
    nodes = blocks.where(~header & (F.trim("line") != "") & (F.col("block") > 0)).select(
        "model", "block", "pos",
        F.regexp_extract("line", LEAF, 2).alias("leaf_text"),
        F.regexp_extract("line", SPLIT, 1).alias("split_id"),
        F.regexp_extract("line", LEAF, 1).alias("leaf_id"),
        F.regexp_extract("line", SPLIT, 2).alias("feature_text"),
        F.regexp_extract("line", SPLIT, 3).alias("threshold_text"),
        F.regexp_extract("line", SPLIT, 4).alias("yes_text"),
        F.regexp_extract("line", SPLIT, 5).alias("no_text"),
        F.regexp_extract("line", SPLIT, 6).alias("missing_text"))
    nodes = nodes.where((F.col("leaf_id") != "") | (F.col("split_id") != ""))
    kept = (nodes.groupBy("model", "block").agg(F.count_if(F.col("leaf_id") != "").alias("leaves"))
            .where(F.col("leaves") > 0))
    numbered = kept.select("model", "block", (F.row_number().over(
        Window.partitionBy("model").orderBy("block")) - 1).cast("int").alias("tree"))
    is_leaf = F.col("leaf_id") != ""
    return nodes.join(numbered, ["model", "block"]).select(
        "model", "tree",
        F.when(is_leaf, F.col("leaf_id")).otherwise(F.col("split_id")).cast("int").alias("node_id"),
        is_leaf.alias("is_leaf"),
        F.when(~is_leaf, F.col("feature_text").cast("int")).alias("feature_index"),
        F.when(~is_leaf, F.col("threshold_text").try_cast("double")).alias("threshold"),
        F.when(~is_leaf, F.col("yes_text").cast("int")).alias("yes"),
        F.when(~is_leaf, F.col("no_text").cast("int")).alias("no"),
        F.when(~is_leaf, F.col("missing_text").cast("int")).alias("missing"),
        F.when(is_leaf, F.col("leaf_text").try_cast("double")).alias("leaf_value"))


def dangling_children(nodes: DataFrame) -> DataFrame:
    """Splits naming a child id (yes, no or missing) absent from their tree."""
    ids = nodes.select("model", "tree", F.col("node_id").alias("child"))
    refs = (nodes.where(~F.col("is_leaf"))
            .select("model", "tree", "node_id", F.explode(F.array("yes", "no", "missing")).alias("child")))
    return refs.join(ids, ["model", "tree", "child"], "left_anti")


def validate_nodes(nodes: DataFrame) -> None:
    """Fail on splits naming child ids absent from their tree (one distributed anti-join)."""
    bad = dangling_children(nodes).select("model").distinct().collect()
    if bad:
        raise TreeDumpError("splits name missing child ids in: " + ", ".join(r["model"] for r in bad))


def used_features(nodes: DataFrame) -> DataFrame:
    """``model, feature_index`` of every feature some split uses."""
    return nodes.where(~F.col("is_leaf")).select("model", "feature_index").distinct()


@dataclass(frozen=True)
class Node:
    node_id: int
    is_leaf: bool
    feature_index: int | None
    threshold: float | None
    yes: int | None
    no: int | None
    leaf_value: float | None
    missing: int | None = None


@dataclass
class Ensemble:
    """One dump's trees on the driver, keyed by tree number."""
    model: str
    trees: dict[int, dict[int, Node]]

    @property
    def features(self) -> list[int]:
        return sorted({n.feature_index for t in self.trees.values() for n in t.values() if not n.is_leaf})


# Larger ensembles than this are joined level by level (``viewrate.operators.tree_levels``): a task holds the
# value of every used feature for a batch of rows.
MAX_COMPILED_NODES = 20_000


def collect_ensembles(nodes: DataFrame) -> list[Ensemble]:
    """Bring node tables of at most ``MAX_COMPILED_NODES`` nodes to the driver (a dump of
    100 depth-4 trees has about 3,100)."""
    by_model: dict[str, dict[int, dict[int, Node]]] = {}
    for r in nodes.collect():
        tree = by_model.setdefault(r["model"], {}).setdefault(int(r["tree"]), {})
        tree[int(r["node_id"])] = Node(int(r["node_id"]), bool(r["is_leaf"]), r["feature_index"],
                                       r["threshold"], r["yes"], r["no"], r["leaf_value"],
                                       r["missing"])
    return [Ensemble(m, trees) for m, trees in sorted(by_model.items())]


def sample_value(dimension: int, as_map: Column) -> Callable[[Column], Column]:
    """Dense reads of a sparse row, given the map of its entries: the value at index k, else 0, and NaN
    beyond the dimension."""
    return lambda k: F.when(k > dimension, F.lit(float("nan"))).otherwise(F.coalesce(as_map[k], F.lit(0.0)))


def point_value(k: Column) -> Column:
    """Value k of a dense point's ``features``: NaN beyond its end, -1 (missing) for null."""
    return (F.when(F.coalesce(F.size("features"), F.lit(0)) < k, F.lit(float("nan")))
            .otherwise(F.coalesce(F.get("features", k - 1), F.lit(-1.0))))


@dataclass(frozen=True)
class _Walk:
    """A tree as arrays with one place per node.  Leaves lead to themselves; place 0 is for walks that a NaN ends."""
    root: int
    depth: int
    column: np.ndarray
    threshold: np.ndarray
    yes: np.ndarray
    no: np.ndarray
    missing: np.ndarray
    zero_right: np.ndarray
    result: np.ndarray

    def results(self, x: np.ndarray) -> np.ndarray:
        """Where each row of ``x`` ends."""
        rows, at = np.arange(len(x)), np.full(len(x), self.root)
        for _ in range(self.depth):
            value, yes, no = x[rows, self.column[at]], self.yes[at], self.no[at]
            to = np.where(value < self.threshold[at], yes, no)
            to = np.where((value == 0) & self.zero_right[at], no, to)
            if self.missing.size:
                to = np.where(value < 0, self.missing[at], to)
            at = np.where(np.isnan(value) & (yes != at), 0, to)
        return self.result[at]


def _depth(tree: dict[int, Node]) -> int:
    """Splits on the longest way from the root to a leaf."""
    level, depth = {0}, 0
    while level := {c for n in map(tree.get, level) if not n.is_leaf for c in (n.yes, n.no, n.missing)}:
        depth += 1
        if depth > len(tree):
            raise TreeDumpError("a split is among its own descendants")
    return depth


def _walk(tree: dict[int, Node], columns: dict[int, int], result: str, honor_missing: bool = False) -> _Walk:
    """The way to each row's ``leaf_value``, or to the ``node_id`` under the routing of leaf encoding."""
    place = {i: p for p, i in enumerate(tree, 1)}
    nodes = list(tree.values())

    def each(value: Callable[[Node], float | None], leaf: Callable[[Node], float | None], kind: type) -> np.ndarray:
        return np.array([0, *((leaf if n.is_leaf else value)(n) or 0 for n in nodes)], dtype=kind)

    def child(name: str) -> np.ndarray:
        return each(lambda n: place[getattr(n, name)], lambda n: place[n.node_id], int)

    scores = result == "leaf_value"
    return _Walk(place[0], _depth(tree), each(lambda n: columns[n.feature_index], lambda n: 0, int),
                 each(lambda n: n.threshold, lambda n: 0, float), child("yes"), child("no"),
                 child("missing" if honor_missing else "no") if scores else np.array([], dtype=int),
                 each(lambda n: not scores and n.threshold == ZERO_RIGHT_THRESHOLD, lambda n: False, bool),
                 each(lambda n: 0, lambda n: getattr(n, result), float if scores else int))


def _used(ensembles: list[Ensemble]) -> list[int]:
    return sorted({k for e in ensembles for k in e.features})


def _placed(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row of every value in an array of lists, and its position there from 1."""
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    return rows, np.arange(1, len(rows) + 1) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _matrix(n: int, rows: np.ndarray, index: np.ndarray, values: np.ndarray, used: list[int], otherwise: float) -> np.ndarray:
    """A row per row, and from column 1 on a column per used feature; ``otherwise`` where a row has no value."""
    columns = np.zeros(max([0, *used]) + 2, dtype=int)
    columns[used] = np.arange(1, len(used) + 1)
    x = np.full((n, len(used) + 1), otherwise)
    x[rows, columns[np.minimum(index, len(columns) - 1)]] = values
    x[:, 0] = 0.0
    return x


def _sample_matrix(entries: pa.Array, used: list[int], dimension: int) -> np.ndarray:
    """Values of sparse rows: 0 for those they lack, and NaN beyond the dimension."""
    flat = entries.flatten()
    x = _matrix(len(entries), _placed(entries)[0], flat.field("index").to_numpy(zero_copy_only=False),
                flat.field("value").fill_null(0.0).to_numpy(zero_copy_only=False), used, 0.0)
    x[:, 1:][:, np.array(used, dtype=int) > dimension] = np.nan
    return x


def _point_matrix(features: pa.Array, used: list[int]) -> np.ndarray:
    """Values of dense points: -1 (missing) for null, and NaN beyond a point's end."""
    values = features.flatten().fill_null(-1.0).to_numpy(zero_copy_only=False)
    return _matrix(len(features), *_placed(features), values, used, np.nan)


def _lists(columns: list[np.ndarray], n: int, kind: pa.DataType) -> pa.Array:
    """An array of ``n`` lists that hold one value of each column."""
    flat = np.column_stack(columns).ravel() if columns else np.array([])
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * len(columns), pa.int32()), pa.array(flat, kind))


def _per_ensemble(rows: DataFrame, values: str, ends: Callable[[pa.Array], pa.Array], kind: str,
                  results: list[Column], schema: str) -> DataFrame:
    """The rows' other columns with one row per ensemble's result, in a single pass over the rows.

    ``ends`` makes the column ``_ends`` of the column ``values``, and ``results`` read it."""
    rest = [c for c in rows.columns if c != values]
    array = F.array(*results) if results else F.array().cast(f"array<{schema}>")
    return rows.select(*rest, F.arrow_udf(ends, f"array<{kind}>")(values).alias("_ends")).select(*rest, F.inline(array))


def _scores(rows: DataFrame, values: str, matrix: Callable[[pa.Array, list[int]], np.ndarray], ensembles: list[Ensemble],
            honor_missing: bool) -> DataFrame:
    used = _used(ensembles)
    columns = {k: c for c, k in enumerate(used, 1)}
    walks = [[_walk(e.trees[t], columns, "leaf_value", honor_missing) for t in sorted(e.trees)] for e in ensembles]

    def sums(lists: pa.Array) -> pa.Array:
        x = matrix(lists, used)
        return _lists([sum((w.results(x) for w in trees), np.zeros(len(x))) for trees in walks], len(x), pa.float64())

    scores = [F.struct(F.lit(e.model).alias("model"), (1.0 / (1.0 + F.exp(-F.get("_ends", F.lit(i))))).alias("score"))
              for i, e in enumerate(ensembles)]
    return _per_ensemble(rows, values, sums, "double", scores, "struct<model:string,score:double>")


def score_samples(samples: DataFrame, ensembles: list[Ensemble], dimension: int,
                  honor_missing: bool = False) -> DataFrame:
    """Encoded samples scored by every ensemble: the other columns, ``model`` and ``score`` =
    sigmoid(sum of leaf values).  A NaN feature (or one beyond the dimension) zeroes the tree, a
    negative value counts as missing and goes to ``no`` (or, with ``honor_missing``, to the split's
    own missing child), otherwise ``x < t`` goes to ``yes``."""
    return _scores(samples, "entries", lambda lists, used: _sample_matrix(lists, used, dimension), ensembles, honor_missing)


def score_points(points: DataFrame, ensembles: list[Ensemble]) -> DataFrame:
    """Dense points (``features``, value K at position K) scored by every ensemble in one pass:
    the points' other columns, ``model`` and ``score``.

    A null or negative value is missing and follows the split's own missing branch.  A tree whose
    walk needs a NaN, or a value beyond the point's end, contributes nothing."""
    return _scores(points, "features", _point_matrix, ensembles, True)


def leaf_indices(samples: DataFrame, ensembles: list[Ensemble], dimension: int,
                 stride: int = LEAF_STRIDE) -> DataFrame:
    """The samples' other columns, ``model`` and ``indices``: for trees 1, 2, ... the reached node as
    1 + stride*(i-1) + node id."""
    used = _used(ensembles)
    columns = {k: c for c, k in enumerate(used, 1)}
    walks, codes = [], []
    for e in ensembles:
        trees = [(1 + stride * (t - 1), _walk(e.trees[t], columns, "node_id")) for t in sorted(e.trees) if t]
        codes.append(F.struct(F.lit(e.model).alias("model"), F.slice("_ends", len(walks) + 1, len(trees)).alias("indices")))
        walks += trees

    def indices(lists: pa.Array) -> pa.Array:
        x = _sample_matrix(lists, used, dimension)
        return _lists([first + w.results(x) for first, w in walks], len(x), pa.int32())

    return _per_ensemble(samples, "entries", indices, "int", codes, "struct<model:string,indices:array<int>>")


def leaf_dimension(nodes: DataFrame, model: str, stride: int = LEAF_STRIDE) -> int:
    return stride * nodes.where((F.col("model") == model) & (F.col("tree") > 0)).select("tree").distinct().count()


def leaf_text(label: Column, indices: Column) -> Column:
    # Joined as a whole: a function per index is interpreted, and takes longer than the trees
    items = F.concat(F.lit(" "), F.array_join(indices.cast("array<string>"), ":1.0 "), F.lit(":1.0"))
    return F.concat(jvm_double_text(label), F.when(F.size(indices) > 0, items).otherwise(""))
