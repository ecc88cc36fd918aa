"""Calibrating scores, refreshing a model and choosing creatives with it."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import text_lines
from viewrate.operators.parse import LINE_KEY
from viewrate.plans import metric_jobs


def _closest_rising(points: list[tuple[int, float]]) -> list[float]:
    """Least-squares rising fit by its max-min formula, for ``(lines, mean label)`` in order of score."""
    def mean(a: int, b: int) -> float:
        part = points[a:b + 1]
        return sum(n * y for n, y in part) / sum(n for n, _ in part)
    last = len(points) - 1
    return [max(min(mean(a, b) for b in range(i, last + 1)) for a in range(i + 1)) for i in range(last + 1)]


def test_calibration_is_the_closest_rising_fit(spark):
    rng = random.Random(4)
    lines = {"pred/a/b/out-0": [], "pred/a/out-0": [], "pred/a/out-1": [], "pred/one/out-0": ["s\tc\t0.5\t1.0"]}
    for _ in range(300):
        score = rng.choice([rng.randrange(60) / 60, 1e-4, 0.25])
        lines[rng.choice(["pred/a/b/out-0", "pred/a/out-0", "pred/a/out-1"])].append(f"s\tc\t{score}\t{float(rng.random() < score)}")
    lines["pred/a/out-1"].append("s\tc\t1.0E-4\t1.0")
    folder = tempfile.mkdtemp(prefix="runs-")
    text_lines(spark, lines).write.parquet(os.path.join(folder, "prediction_files.parquet"))
    out = folder + "/out"
    by_run: dict[str, list] = {}
    for r in metric_jobs.calibrate_scores(spark, folder, out).orderBy("score").collect():
        by_run.setdefault(r["run"], []).append(r)
    assert set(by_run) == {"a", "a/b", "one"} and sum(r["lines"] for rows in by_run.values() for r in rows) == 302
    for run, rows in by_run.items():
        assert len({r["score"] for r in rows}) == len(rows)
        want = _closest_rising([(r["lines"], r["avg_label"]) for r in rows])
        assert [r["calibrated"] for r in rows] == pytest.approx(want)
        again = metric_jobs.calibrated_scores(spark.createDataFrame([(r["score"],) for r in rows], "score double"), out, run)
        assert [r["calibrated"] for r in again.orderBy("score").collect()] == pytest.approx(want)


def test_no_runs_to_calibrate(spark):
    folder = tempfile.mkdtemp(prefix="runs-")
    text_lines(spark, {"pred/a/out": [""]}).limit(0).write.parquet(folder + "/prediction_files.parquet")
    assert metric_jobs.calibrate_scores(spark, folder).collect() == []
