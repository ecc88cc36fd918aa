"""Imported tree dumps: a hand-worked two-tree ensemble and the table-level checks."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from viewrate.operators import tree_levels
from viewrate.operators import trees as TS
from viewrate.plans import tree_jobs
from viewrate.plans.context import Workload

# A dump written for these tests: a single leaf, then a small tree whose answers are worked out by hand.
TREE = """booster[4]:
0:[f7<0.5] yes=1,no=2,missing=1,gain=12.5,cover=80
\t1:[f3<2.00001] yes=3,no=4,missing=3,gain=6,cover=50
\t\t3:leaf=0.4,cover=20
\t\t4:leaf=-0.6,cover=30
\t2:[f12<1.5] yes=5,no=6,missing=5,gain=3.25,cover=30
\t\t5:leaf=1.1,cover=10
\t\t6:leaf=-0.2,cover=20
"""
DEMO = "booster[0]:\n0:leaf=0.25,cover=80\n" + TREE + "booster[99]:\n"
USED = [3, 7, 12]


def _sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-x))


def _ensemble(spark, text):
    nodes = TS.tree_node_table(spark.createDataFrame([("demo.dump", text)], "file_name string, dump_text string"))
    TS.validate_nodes(nodes)
    return nodes, TS.collect_ensembles(nodes)[0]


def _dense(value: float) -> list[tuple[int, float]]:
    return [(k, value) for k in range(1, 13) if value != 0]


# Sum of leaves, and 1 + the node that leaf encoding reaches (it sends a zero right at 2.00001).
CASES = [
    ("zeros go left", _dense(0.0), 12, 0.25 + 0.4, 5),
    ("ones", _dense(1.0), 12, 0.25 + 1.1, 6),
    ("threes", _dense(3.0), 12, 0.25 - 0.2, 7),
    ("negative values go right in scores", _dense(-1.0), 12, 0.25 - 0.2, 4),
    ("one feature set", [(3, 2.5)], 12, 0.25 - 0.6, 5),
    ("a point that ends before the root's feature", [(k, 0.5) for k in range(1, 6)], 5, 0.25, 1),
]


def test_node_table_and_used_features(spark):
    nodes, ens = _ensemble(spark, DEMO)
    assert nodes.count() == 8
    assert sorted(ens.trees) == [0, 1]
    assert sorted(r["feature_index"] for r in TS.used_features(nodes).collect()) == USED


@pytest.mark.parametrize("name,entries,dimension,total,leaf_index", CASES)
def test_hand_worked_routing(spark, name, entries, dimension, total, leaf_index):
    _, ens = _ensemble(spark, DEMO)
    df = spark.createDataFrame([(1.0, entries)], "label double, entries array<struct<index:int,value:double>>")
    scored = TS.score_samples(df, [ens], dimension).first()["score"]
    assert scored == pytest.approx(_sigmoid(total), abs=1e-9)
    assert TS.leaf_indices(df, [ens], dimension).first()["indices"] == [leaf_index]


def test_stride_with_a_copied_tree(spark):
    _, ens = _ensemble(spark, DEMO + TREE)
    df = spark.createDataFrame([(0.0, [])], "label double, entries array<struct<index:int,value:double>>")
    assert TS.leaf_indices(df, [ens], 12).first()["indices"] == [5, 36]


def test_plans_do_not_grow_with_the_trees(spark):
    """Trees written into expressions soon outgrow what the JVM compiles."""
    df = spark.createDataFrame([(0.0, [])], "label double, entries array<struct<index:int,value:double>>")
    coded = {n: TS.leaf_indices(df, [_ensemble(spark, DEMO + TREE * n)[1]], 12) for n in (1, 60)}
    assert coded[60].first()["indices"] == [5 + 31 * i for i in range(61)]
    sizes = {n: len(frame._jdf.queryExecution().optimizedPlan().toString()) for n, frame in coded.items()}
    assert sizes[60] < sizes[1] + 100


def test_leaf_text_of_any_length(spark):
    rows = spark.createDataFrame([(1.0, [5, 36]), (0.0, [7]), (1.0, [])], "label double, indices array<int>")
    assert [r[0] for r in rows.select(TS.leaf_text(F.col("label"), F.col("indices"))).collect()] == ["1.0 5:1.0 36:1.0", "0.0 7:1.0", "1.0"]


def test_missing_child_fails(spark):
    broken = "booster[0]:\n0:[f1<0.5] yes=1,no=7,missing=7\n\t1:leaf=0.1\n"
    nodes = TS.tree_node_table(spark.createDataFrame([("bad.dump", broken)], "file_name string, dump_text string"))
    with pytest.raises(TS.TreeDumpError):
        TS.validate_nodes(nodes)


def test_large_ensembles_give_the_same(spark):
    """Joined level by level, with the nodes broadcast or shuffled, trees agree with the compiled ones on every routing case."""
    dumps = spark.createDataFrame([("a.dump", DEMO + TREE), ("b.dump", TREE), ("c.dump", "booster[0]:\n0:leaf=0.5\n")], "file_name string, dump_text string")
    nodes = TS.tree_node_table(dumps).persist()
    compiled = TS.collect_ensembles(nodes)
    rows = [(i, entries) for i, (_, entries, *_) in enumerate(CASES)] + [(9, [(3, math.nan)]), (10, [(7, math.nan)]), (10, [(7, math.nan)])]
    samples = spark.createDataFrame(rows, "line_no int, entries array<struct<index:int,value:double>>")
    points = samples.select("line_no", F.sequence(F.lit(1), F.lit(12)).alias("k"), F.map_from_entries("entries").alias("m")).select(
        "line_no", F.transform("k", lambda k: F.when(k == 5, F.lit(None)).otherwise(F.coalesce(F.col("m")[k], F.lit(0.0)))).alias("features"))

    def plain(frame) -> list:
        return sorted((r[0], r[1], r[2] if isinstance(r[2], list) else round(r[2], 12)) for r in frame.collect())

    for size in (0, 1000):
        for dimension in (5, 12):
            assert plain(tree_levels.leaf_indices(samples, nodes, dimension, broadcast_nodes=size)) == plain(TS.leaf_indices(samples, compiled, dimension))
            for honor in (False, True):
                walked = tree_levels.score_samples(samples, nodes, dimension, honor, broadcast_nodes=size)
                assert plain(walked) == plain(TS.score_samples(samples, compiled, dimension, honor))
        assert plain(tree_levels.score_points(points, nodes, broadcast_nodes=size)) == plain(TS.score_points(points, compiled))


def test_jobs_take_dumps_beyond_the_compiled_size(spark, tiny_dir, monkeypatch):
    want = tree_jobs.tree_leaf_encode(spark, tiny_dir).select("model", "file_name", "line_no", "text")
    monkeypatch.setattr(TS, "MAX_COMPILED_NODES", 0)
    got = tree_jobs.tree_leaf_encode(spark, tiny_dir).select(*want.columns)
    assert want.count() > 0 and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_jobs_cover_every_dump_and_line(spark, small_dir):
    scores = tree_jobs.score_tree_dump(spark, small_dir)
    dumps = tree_jobs.tree_node_table(spark, small_dir).select("model").distinct().count()
    lines = Workload(spark, small_dir).valid().count()
    assert scores.count() == dumps * lines
    assert scores.where((F.col("score") <= 0) | (F.col("score") >= 1)).count() == 0
    codes = tree_jobs.tree_leaf_encode(spark, small_dir)
    assert codes.where(F.col("indices") != F.array_sort("indices")).count() == 0


def test_honor_missing_follows_the_dump(spark):
    _, ens = _ensemble(spark, DEMO)
    df = spark.createDataFrame([(1.0, _dense(-1.0))], "label double, entries array<struct<index:int,value:double>>")
    assert TS.score_samples(df, [ens], 12, honor_missing=True).first()["score"] == pytest.approx(_sigmoid(0.25 + 0.4), abs=1e-9)


def test_points_follow_missing_branches(spark):
    _, ens = _ensemble(spark, DEMO)
    values = [[0.0] * 12, [-1.0] * 12, [None] * 12, [1.0] * 11 + [-1.0], [0.0] * 6, [0.0, 0.0, math.nan] + [0.0] * 9, None]
    points = spark.createDataFrame(list(enumerate(values)), "line_no int, features array<double>")
    got = {r.line_no: r.score for r in TS.score_points(points, [ens]).collect()}
    totals = [0.65, 0.65, 0.65, 1.35, 0.25, 0.25, 0.25]
    assert got == pytest.approx({i: _sigmoid(t) for i, t in enumerate(totals)})


def test_tree_that_leads_back_into_itself_fails(spark):
    text = "booster[0]:\n0:[f1<0.5] yes=1,no=2,missing=1\n\t1:[f2<0.5] yes=0,no=2,missing=2\n\t2:leaf=0.1\n"
    nodes = TS.tree_node_table(spark.createDataFrame([("loop.dump", text)], "file_name string, dump_text string"))
    points = spark.createDataFrame([([0.0, 0.0],)], "features array<double>")
    with pytest.raises(TS.TreeDumpError):
        tree_levels.score_points(points, nodes)
