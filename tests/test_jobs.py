"""Laws of the remaining jobs, checked against brute force on the smallest tables."""

from __future__ import annotations

import math
import tempfile
from functools import reduce

import pytest
from pyspark.sql import functions as F
from helpers import impressions
from viewrate.operators import lookups as L
from viewrate.operators.encode import encode_groups
from viewrate.operators.groups import GROUPS_BY_ID, MULTIHOT, ONEHOT
from viewrate.operators.parse import LINE_KEY
from viewrate.plans import ingest, scoring_jobs, training_jobs, tree_jobs
from viewrate.plans.context import Workload
from viewrate.sources import files


def test_weight_ranks_and_names(spark, tiny_dir):
    named = scoring_jobs.model_weights_named(spark, tiny_dir).collect()
    by_model: dict[str, list] = {}
    for r in named:
        by_model.setdefault(r["model"], []).append(r)
    w = Workload(spark, tiny_dir)
    for model, rows in by_model.items():
        magnitudes = [abs(r["weight"]) for r in rows]
        for r in rows:
            assert r["rank"] == 1 + sum(m > abs(r["weight"]) for m in magnitudes)
        dimension = w.layout(model.split("_", 1)[0]).dimension
        for r in rows:
            assert (r["group_id"] is None) == (r["feature_index"] > dimension)


def test_custom_group_follows_the_builtin_ranges(spark, tiny_dir):
    rows = scoring_jobs.custom_feature(spark, tiny_dir).collect()
    slice_dim = Workload(spark, tiny_dir).layout("slice").dimension
    for r in rows:
        indices = [e["index"] for e in r["entries"]]
        assert indices == sorted(indices) and max(indices) <= r["dimension"]
        assert sum(i > slice_dim for i in indices) == 1
        assert r["text"].split(" ")[0] == str(r["label"])


def test_naive_bayes_parameters_are_distributions(spark, tiny_dir):
    table = training_jobs.train_naive_bayes(spark, tiny_dir).collect()
    priors = [math.exp(r["log_prob"]) for r in table if r["feature_index"] == 0]
    assert sum(priors) <= 1.0 + 1e-12
    for label in {r["label"] for r in table}:
        total = sum(math.exp(r["log_prob"]) for r in table if r["label"] == label and r["feature_index"] > 0)
        assert total == pytest.approx(1.0, abs=1e-9)


def test_regularisation_grid_chooses_one(spark, tiny_dir):
    rows = training_jobs.select_regularisation(spark, tiny_dir, grid=[0.0, 0.01]).collect()
    assert len(rows) == 2 and sum(r["chosen"] for r in rows) == 1
    best = max(r["auc"] for r in rows)
    assert next(r for r in rows if r["chosen"])["auc"] == best


def test_estimators_side_by_side(spark, tiny_dir):
    rows = {r["estimator"]: r for r in training_jobs.compare_estimators(spark, tiny_dir).collect()}
    assert set(rows) == {"sgd", "lbfgs", "gbt", "naive_bayes"}
    assert rows["lbfgs"]["test_lines"] == rows["gbt"]["test_lines"] == rows["naive_bayes"]["test_lines"]


def test_stacked_leaves_split_every_line(spark, tiny_dir):
    row = tree_jobs.train_on_tree_leaves(spark, tiny_dir).first()
    assert row["train_lines"] + row["test_lines"] == Workload(spark, tiny_dir).valid().count()


def test_release_uncaches_the_shared_frames_and_results_stay_readable(spark, tiny_dir):
    w = Workload(spark, tiny_dir)
    vocabulary, rates, layouts = w.lookups.vocabulary, w.lookups.rates, w.layouts
    dimension = w.layout("slice").dimension
    assert vocabulary.storageLevel.useMemory and layouts.storageLevel.useMemory
    w.release()
    for frame in (vocabulary, rates, layouts):
        assert not frame.storageLevel.useMemory and not frame.storageLevel.useDisk
    assert w.layout("slice").dimension == dimension
    w.release()
    scored = scoring_jobs.predict_vtr(spark, tiny_dir)
    assert scored.count() == ingest.parse_impressions(spark, tiny_dir).count()


def test_trained_model_predicts_from_its_path(spark, tiny_dir):
    out = tempfile.mkdtemp(prefix="trained-") + "/run"
    training_jobs.train_vtr_lbfgs(spark, tiny_dir, profile="prefs", out=out)
    scores = scoring_jobs.predict_vtr(spark, tiny_dir, "prefs", "prefs_lbfgs", out + "/models", out + "-scores")
    # A model fitted on few lines is sure enough of some for the score to round to 0 or 1.
    assert scores.where("score BETWEEN 0 AND 1").count() == scores.count() > 0
    assert scores.select("score").distinct().count() > 1


def test_widened_model_scores_known_lines_as_before(spark, tiny_dir):
    w = Workload(spark, tiny_dir)
    settings = w.profile("all")
    groups = [g for g in settings.enabled if GROUPS_BY_ID[g].kind in (ONEHOT, MULTIHOT)]
    unseen = reduce(lambda a, b: a | b, [F.col(f"miss_{g}") for g in groups])
    lines = encode_groups(w.valid(), groups, settings, w.lookups, keep=[]).select(*LINE_KEY, unseen.alias("unseen"))
    old = scoring_jobs.predict_all_groups(spark, tiny_dir).select(*LINE_KEY, F.col("score").alias("old"))
    both = scoring_jobs.score_with_extended_vocabulary(spark, tiny_dir).join(old, LINE_KEY).join(lines, LINE_KEY).collect()
    assert len(both) == w.valid().count()
    assert all(r["score"] == pytest.approx(r["old"], abs=1e-12) for r in both if not r["unseen"])
    assert any(abs(r["score"] - r["old"]) > 1e-6 for r in both)


def test_backtest_replays_the_same_lines_through_every_model(spark, tiny_dir):
    by_day: dict = {}
    for r in scoring_jobs.backtest_saved_models(spark, tiny_dir).collect():
        by_day.setdefault(r["day"], []).append(r)
    models = scoring_jobs.load_linear_model(spark, tiny_dir).select("model").distinct().count()
    for rows in by_day.values():
        assert len(rows) == models and len({(r["lines"], round(r["avg_label"], 12)) for r in rows}) == 1
    assert sum(rows[0]["lines"] for rows in by_day.values()) == Workload(spark, tiny_dir).valid().count()


def test_merged_rates_take_the_window_mean(spark):
    window = impressions(spark, [dict(creative_id="new", label=1.0), dict(creative_id="old", label=1.0),
                                 dict(creative_id="old", label=0.0)])
    given = spark.createDataFrame([("cpv_ideaIdVTR.conf", "old", 0.1), ("cpv_ideaIdVTR.conf", "idle", 0.2)],
                                  "file string, key string, rate double")
    merged = L.merge_rate_updates(given, window, 15).where("file = 'cpv_ideaIdVTR.conf'").collect()
    assert {r["key"]: (r["rate"], r["source"]) for r in merged} == {
        "new": (1.0, "added"), "old": (0.5, "updated"), "idle": (0.2, "kept")}


def test_log_lines_are_numbered_across_blocks(spark):
    folder = tempfile.mkdtemp(prefix="logs-")
    texts = {name: [f"{name} {i}" + "x" * (i % 90) for i in range(size)] for name, size in (("a", 4000), ("b", 3), ("c", 1500))}
    for name, lines in texts.items():
        with open(f"{folder}/{name}.log", "w") as f:
            f.write("\n".join(lines) + "\n")
    block = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = files.read_log_text(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    assert len(rows) == sum(map(len, texts.values()))
    assert all(texts[r["file_name"][-5]][r["line_no"] - 1] == r["line"] for r in rows)
