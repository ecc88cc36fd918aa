"""Linear models, trainers and vectors: exact checks against closed forms and brute force."""

from __future__ import annotations

import math

import numpy as np
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from viewrate.sources import files
from viewrate.operators import linear as LM
from viewrate.plans import scoring_jobs, training_jobs
from viewrate.plans.context import Workload


def test_load_model_matches_reference_sql(spark, small_dir):
    con = duck(small_dir)
    assert_same_rows(scoring_jobs.load_linear_model(spark, small_dir), con, scoring_jobs.LOAD_LINEAR_MODEL_SQL)


@pytest.mark.parametrize("name", ["predict_vtr", "log_loss_sum"])
def test_slice_scoring_matches_reference_sql(spark, small_dir, name):
    con = duck(small_dir)
    sql = getattr(scoring_jobs, name.upper() + "_SQL")
    assert_same_rows(getattr(scoring_jobs, name)(spark, small_dir), con, sql)


def test_model_width_must_match_layout(spark, small_dir):
    w = Workload(spark, small_dir)
    with pytest.raises(LM.ModelWidthError):
        scoring_jobs.ScoringBundle.load(w, "all", "slice_sgd_2026w44")


def test_literal_and_join_scoring_agree(spark, small_dir, monkeypatch):
    w = Workload(spark, small_dir)
    samples = w.encoded("slice").samples
    model = LM.LinearModel.from_table(LM.load_linear_models(w.table("model_files")), "slice_sgd_2026w44")
    literal = LM.score(samples, model).select("file_name", "line_no", "score")
    monkeypatch.setattr(LM, "LITERAL_MAX_WEIGHTS", 0)
    monkeypatch.setattr(LM, "VECTOR_MAX_WEIGHTS", 0)
    joined = LM.score(samples, model).select("file_name", "line_no", F.col("score").alias("other"))
    both = literal.join(joined, ["file_name", "line_no"])
    assert both.count() == samples.count()
    assert both.where(F.abs(F.col("score") - F.col("other")) > 1e-12).count() == 0


def test_wide_models_score_without_a_shuffle(spark, monkeypatch):
    model = LM.LinearModel.from_arrays(spark, [0.5, -1.0, 2.0], 0.25)
    rows = [(1, [(1, 1.0), (3, 0.5)]), (2, []), (3, None), (4, [(2, 1.0), (9, 1.0)]), (5, [(3, -1.0)])]
    samples = spark.createDataFrame(rows, "line_no int, entries array<struct<index:int,value:double>>").repartition(2).checkpoint()
    monkeypatch.setattr(LM, "LITERAL_MAX_WEIGHTS", 0)
    got = LM.with_margin(samples, model)
    assert {r["line_no"]: r["margin"] for r in got.collect()} == {1: 1.75, 2: 0.25, 3: 0.25, 4: -0.75, 5: -1.75}
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan


def _dense(samples, dimension):
    rows = samples.select("label", "entries").collect()
    x = np.zeros((len(rows), dimension))
    y = np.array([r["label"] for r in rows])
    for i, r in enumerate(rows):
        for e in r["entries"]:
            x[i, e["index"] - 1] = e["value"]
    return x, y


def test_sgd_training_learns(spark, small_dir):
    row = training_jobs.train_vtr_sgd(spark, small_dir).first()
    valid = Workload(spark, small_dir).valid().count()
    assert row["train_lines"] + row["test_lines"] == valid
    assert abs(row["test_lines"] / valid - 0.2) <= 0.01
    assert row["auc"] >= 0.57


def test_lbfgs_confusion_laws(spark, small_dir):
    rows = sorted(training_jobs.train_vtr_lbfgs(spark, small_dir).collect(), key=lambda r: r["threshold"])
    totals = {r["tp"] + r["fp"] + r["tn"] + r["fn"] for r in rows}
    assert len(totals) == 1 and len({r["tp"] + r["fn"] for r in rows}) == 1
    predicted = [r["tp"] + r["fp"] for r in rows]
    assert predicted == sorted(predicted, reverse=True)


def test_log_loss_sum_matches_numpy(spark, tiny_dir):
    w = Workload(spark, tiny_dir)
    got = scoring_jobs.log_loss_sum(spark, tiny_dir).first()
    encoded = w.encoded("slice")
    model = LM.LinearModel.from_table(LM.load_linear_models(w.table("model_files")), "slice_sgd_2026w43")
    x, y = _dense(encoded.samples, encoded.dimension)
    m = x @ np.array(model.weight_list())
    loss = np.maximum(m, 0) + np.log1p(np.exp(-np.abs(m))) - y * m
    assert got["lines"] == len(y)
    assert got["loss_sum"] == pytest.approx(loss.sum(), rel=1e-9)


def test_saved_model_loads_under_its_name(spark):
    folder = tempfile.mkdtemp(prefix="models-")
    LM.model_text_lines(LM.LinearModel.from_arrays(spark, [0.5, -1.25], 0.75)).write.text(folder + "/models/new_model/model.txt")
    loaded = LM.load_linear_models(files.read_text_lines(spark, folder + "/models/new_model/model.txt"))
    assert sorted(map(tuple, loaded.collect())) == [("new_model", 0, 0.75), ("new_model", 1, 0.5), ("new_model", 2, -1.25)]


def _made_up_samples(spark, dimension: int):
    """Samples whose label leans on features 1 and 2; feature ``dimension`` is always 1."""
    draw = np.random.default_rng(3)
    rows = []
    for i in range(400):
        a, b, c = draw.integers(0, 2), 3.0 * draw.integers(0, 2), 0.2 * draw.random()
        entries = [(k, float(v)) for k, v in ((1, a), (2, b), (3, c), (dimension, 1.0)) if v]
        rows.append((i, float(draw.random() < 1 / (1 + np.exp(1 - 2 * a - 0.3 * b))), entries))
    return spark.createDataFrame(rows, "line_no int, label double, entries array<struct<index:int,value:double>>")
