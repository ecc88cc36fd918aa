"""Widest encoding, lookup coverage and training comparisons against plain Python on the smallest tables."""

from __future__ import annotations

import math

import pytest

from viewrate.operators.parse import LINE_KEY
from viewrate.plans import scoring_jobs, training_jobs
from viewrate.plans.context import Workload


def test_scores_of_all_groups_are_weighted_sums(spark, tiny_dir):
    weights = {r["feature_index"]: r["weight"] for r in scoring_jobs.load_linear_model(spark, tiny_dir).where("model = 'all_sgd_2026w44'").collect()}
    samples = Workload(spark, tiny_dir).encoded("all", keep=LINE_KEY).samples.collect()
    got = {(r["file_name"], r["line_no"]): r["score"] for r in scoring_jobs.predict_all_groups(spark, tiny_dir).collect()}
    assert len(got) == len(samples) > 0
    for r in samples:
        margin = weights.get(0, 0.0) + sum(weights[e["index"]] * e["value"] for e in r["entries"])
        assert got[r["file_name"], r["line_no"]] == pytest.approx(1 / (1 + math.exp(-margin)), abs=1e-9)


def test_profiles_are_compared_on_the_same_lines(spark, tiny_dir):
    rows = {r["profile"]: r for r in training_jobs.compare_feature_profiles(spark, tiny_dir).collect()}
    w = Workload(spark, tiny_dir)
    assert set(rows) == {"all", "prefs", "rates_raw", "slice"}  # the default profile switches no group on
    assert {p: r["enabled_groups"] for p, r in rows.items()} == {"all": 39, "prefs": 10, "rates_raw": 10, "slice": 4}
    assert all(r["dimension"] == w.layout(p).dimension for p, r in rows.items())
    assert len({(r["train_lines"], r["test_lines"]) for r in rows.values()}) == 1
    alone = training_jobs.train_vtr_sgd(spark, tiny_dir).first()
    assert rows["slice"]["auc"] == pytest.approx(alone["auc"], abs=0.02) and rows["slice"]["test_lines"] == alone["test_lines"]


def test_rates_and_weights_come_from_the_weeks_before(spark, tiny_dir, tmp_path):
    row = training_jobs.train_vtr_sgd_history_rates(spark, tiny_dir, str(tmp_path / "out")).first()
    lines = Workload(spark, tiny_dir).valid().select("creative_id", "label", "ts_ms").collect()
    before = [r for r in lines if r["ts_ms"] < training_jobs.HISTORY_CUTOFF_MS]
    assert (row["train_lines"], row["test_lines"]) == (len(before), len(lines) - len(before)) and row["test_lines"] > 0
    labels: dict[str, list[float]] = {}
    for r in before:
        labels.setdefault(r["creative_id"], []).append(r["label"])
    rates = {r["key"]: r["rate"] for r in spark.read.parquet(str(tmp_path / "out" / "rates")).collect()}
    assert rates == pytest.approx({k: sum(v) / len(v) for k, v in labels.items()})
