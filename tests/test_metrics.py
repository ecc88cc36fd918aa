"""Metrics: hand-worked values, brute-force checks of the distributed running totals, and the
reference SQL over earlier scoring runs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from viewrate.operators import metrics as M
from viewrate.operators.ranking import dense_rank_by, running_totals
from viewrate.plans import metric_jobs

# Made-up scored rows.
TINY = [(0.1, 0.0), (0.4, 0.0), (0.4, 1.0), (0.8, 1.0)]


@pytest.fixture(scope="module")
def tiny(spark):
    return spark.createDataFrame([("r", s, y) for s, y in TINY], "run string, score double, label double")


def test_hand_worked_report(tiny):
    r = M.report(tiny, ["run"]).first()
    assert r["auc"] == pytest.approx(0.875)
    assert r["mae"] == pytest.approx(0.325)
    assert r["avg_vtr"] == pytest.approx(0.425) and r["avg_label"] == pytest.approx(0.5)


def test_hand_worked_log_loss(tiny):
    margins = tiny.withColumn("margin", F.log(F.col("score") / (1 - F.col("score"))))
    assert M.log_loss_sum(margins, ["run"]).first()["loss_sum"] == pytest.approx(1.755620, abs=1e-6)


def test_hand_worked_confusion(tiny):
    rows = {r["threshold"]: r for r in M.threshold_confusion(tiny, ["run"], [0.1, 0.4]).collect()}
    assert (rows[0.4]["tp"], rows[0.4]["fp"], rows[0.4]["tn"], rows[0.4]["fn"]) == (2, 1, 1, 0)
    assert (rows[0.1]["tp"], rows[0.1]["fp"], rows[0.1]["tn"], rows[0.1]["fn"]) == (2, 2, 0, 0)
    assert rows[0.1]["npv"] is None


def test_one_class_auc_is_null(spark):
    df = spark.createDataFrame([("r", 0.3, 1.0), ("r", 0.5, 1.0)], "run string, score double, label double")
    assert M.auc(df, ["run"]).first()["auc"] is None


def _brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1.0]
    neg = [s for s, y in pairs if y != 1.0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("ranges", [1, 3, 7])
def test_auc_matches_brute_force_over_ranges(spark, ranges):
    rng = random.Random(ranges)
    # Made-up scores with many ties and two groups of different sizes.
    rows = [(g, round(rng.random(), 2), float(rng.random() < 0.4)) for g in ("a", "b") for _ in range(300 if g == "a" else 40)]
    df = spark.createDataFrame(rows, "run string, score double, label double")
    counts = M.score_counts(df, ["run"])
    below = running_totals(counts, ["run"], "score", {"neg_below": F.col("neg")}, num_ranges=ranges)
    got = {r["run"]: r["auc"] for r in below.groupBy("run").agg(
        (F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg")))
         / (F.sum("pos") * F.sum("neg"))).alias("auc")).collect()}
    for g in ("a", "b"):
        assert got[g] == pytest.approx(_brute_auc([(s, y) for rg, s, y in rows if rg == g]))


def test_dense_rank_matches_sorted_order(spark):
    keys = ["b", "a", "", "ä", "B", "a_b", "ab"]
    df = spark.createDataFrame([("f", k) for k in keys], "file string, key string")
    ranked = {r["key"]: r["rank"] for r in dense_rank_by(df, ["file"], "key", "rank", num_ranges=3).collect()}
    expected = sorted(keys, key=lambda s: s.encode("utf-8"))
    assert [ranked[k] for k in expected] == list(range(1, len(keys) + 1))


def test_jobs_match_reference_sql(spark, small_dir):
    con = duck(small_dir)
    for name in ["metrics_report", "threshold_confusion", "classification_error", "threshold_curves",
                 "pr_curve", "auc_by_slot", "calibration_by_decile", "sort_by_score"]:
        sql = getattr(metric_jobs, name.upper() + "_SQL")
        assert_same_rows(getattr(metric_jobs, name)(spark, small_dir), con, sql)


def test_binned_auc_close_to_exact(spark, small_dir):
    con = duck(small_dir)
    exact = dict(con.execute("WITH " + metric_jobs.PREDICTIONS_SQL + " SELECT run, auc FROM a").fetchall())
    for r in metric_jobs.approx_auc_binned(spark, small_dir).collect():
        assert abs(r["auc"] - exact[r["run"]]) <= 0.005


def test_score_quantiles_within_rank_bound(spark, small_dir):
    scored = metric_jobs.scored_runs(spark, small_dir)
    by_run = {}
    for r in scored.select("run", "score").collect():
        by_run.setdefault(r["run"], []).append(r["score"])
    for r in metric_jobs.score_quantiles(spark, small_dir).collect():
        scores = sorted(by_run[r["run"]])
        n = len(scores)
        assert r["score"] in scores
        lo = scores.index(r["score"]) + 1
        hi = n - scores[::-1].index(r["score"])
        target = r["q"] * n
        assert min(abs(rank - target) for rank in (lo, hi, min(max(target, lo), hi))) <= 0.001 * n + 1 + 1e-9
        assert not math.isnan(r["score"])


def test_area_of_billions_of_lines(spark, monkeypatch):
    counts = spark.createDataFrame([("r", 0.2, 1_000_000_000, 3_000_000_000), ("r", 0.8, 3_000_000_000, 1_000_000_000)],
                                   "run string, score double, pos long, neg long")
    monkeypatch.setattr(M, "score_counts", lambda scored, groups: scored)
    # 3 of 4 positives lie above 3 of 4 negatives; equal scores count half.
    assert M.auc(counts, ["run"]).first()["auc"] == pytest.approx(0.75 * 0.75 + 0.5 * (0.25 * 0.75 + 0.75 * 0.25))
