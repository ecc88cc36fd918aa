"""Streaming jobs: resume from saved progress, redeliveries after a restart, exactly-once sinks."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck

from viewrate.operators import linear as LM
from viewrate.operators import parse as P
from viewrate.plans.context import Workload
from viewrate.streaming import jobs
from viewrate.streaming import log_stream as LS


def _stage(log, folder: str, days: list[str], first: int = 0) -> None:
    """Write the log rows that arrived on each of ``days`` as one file in ``folder``."""
    for i, day in enumerate(days, start=first):
        part = log.where(F.to_date("arrived_at") == F.lit(day))
        part.coalesce(1).write.parquet(f"{folder}/arrivals-{i:03d}")


def _days(log) -> list[str]:
    return [str(r["d"]) for r in log.select(F.to_date("arrived_at").alias("d")).distinct().orderBy("d").collect()]


def test_ingest_resumes_and_ignores_redeliveries(spark, tiny_dir):
    log = Workload(spark, tiny_dir).log()
    days = _days(log)
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="ingest-")
    half = len(days) // 2
    _stage(log, landing, days[:half])
    LS.run_to_end(LS.start_ingest(spark, landing + "/*", out, max_files_per_trigger=1))
    first = LS.ingested(spark, out).count()
    # The rest arrives, together with a redelivered copy of an early day's lines.
    _stage(log, landing, days[half:], first=half)
    log.where(F.to_date("arrived_at") == F.lit(days[0])).coalesce(1).write.parquet(landing + "/redelivered")
    LS.run_to_end(LS.start_ingest(spark, landing + "/*", out, max_files_per_trigger=1))
    expected = P.valid_impressions(log, ["arrived_at"])
    got = LS.ingested(spark, out)
    assert first <= got.count()
    assert got.count() == expected.count()
    assert got.exceptAll(expected.select(*got.columns)).count() == 0
    quarantined = LS.ingested(spark, out, "quarantine")
    assert quarantined.count() == P.rejected_lines(log).count()


def test_hourly_counts_add_up(spark, tiny_dir):
    log = Workload(spark, tiny_dir).log()
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="hourly-")
    _stage(log, landing, _days(log))
    for _ in range(2):  # the second run finds nothing new
        LS.run_to_end(LS.start_hourly_counts(spark, landing + "/*", out, max_files_per_trigger=5))
    hourly = LS.hourly_counts(spark, out)
    valid = P.valid_impressions(log)
    assert hourly.agg(F.sum("impressions")).first()[0] == valid.count()
    assert hourly.agg(F.sum("views")).first()[0] == valid.where("label = 1.0").count()
    assert hourly.groupBy("hour_start", "slot_id").count().where("count > 1").count() == 0


@pytest.mark.parametrize("name", ["stream_ingest_impressions", "stream_score_impressions",
                                  "stream_hourly_slot_vtr"])
def test_stream_results_match_reference_sql(spark, small_dir, name):
    con = duck(small_dir)
    assert_same_rows(getattr(jobs, name)(spark, small_dir), con, getattr(jobs, name.upper() + "_SQL"))


def test_files_in_reverse_order_lose_no_line(spark, tiny_dir):
    log = Workload(spark, tiny_dir).log()
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="ingest-")
    days = _days(log)
    for part in (days[len(days) // 2:], days[:len(days) // 2]):  # the newer half first, then a restart
        log.where(F.to_date("arrived_at").cast("string").isin(part)).coalesce(1).write.parquet(f"{landing}/{part[0]}")
        LS.run_to_end(LS.start_ingest(spark, landing + "/*", out, max_files_per_trigger=1))
    assert LS.ingested(spark, out).count() == P.valid_impressions(log).count()
    assert LS.ingested(spark, out, "quarantine").count() == P.rejected_lines(log).count()


def test_scoring_takes_a_model_of_any_width(spark, tiny_dir, monkeypatch):
    want = jobs.stream_score_impressions(spark, tiny_dir).select("file_name", "line_no", F.round("score", 9)).collect()
    monkeypatch.setattr(LM, "VECTOR_MAX_WEIGHTS", 1)
    monkeypatch.setattr(LM, "LITERAL_MAX_WEIGHTS", 1)  # weights are joined, as those of a very wide model
    got = jobs.stream_score_impressions(spark, tiny_dir).select("file_name", "line_no", F.round("score", 9)).collect()
    assert len(want) > 0 and sorted(got) == sorted(want)


def test_a_repeated_batch_scores_no_line_twice(spark, tiny_dir, tmp_path):
    w = Workload(spark, tiny_dir)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "scores")
    _stage(w.log(), landing, _days(w.log()))
    LS.run_to_end(LS.start_scoring(w, landing + "/*", out, "slice", "slice_sgd_2026w44", max_files_per_trigger=20))
    want = P.valid_impressions(w.log()).count()
    assert LS.scored(spark, out).count() == want
    last = max((tmp_path / "scores" / "_checkpoint" / "commits").glob("[0-9]*"), key=lambda path: int(path.name))
    for mark in (last, last.with_name(f".{last.name}.crc")):
        mark.unlink()  # as if the job had died after writing its last batch
    LS.run_to_end(LS.start_scoring(w, landing + "/*", out, "slice", "slice_sgd_2026w44", max_files_per_trigger=20))
    assert spark.read.parquet(f"{out}/scores").count() > want == LS.scored(spark, out).count()
    assert LS.scored(spark, out, "quarantine").count() == P.rejected_lines(w.log()).count()


def test_state_grows_with_files_not_lines(spark, tiny_dir, monkeypatch):
    log = Workload(spark, tiny_dir).log()
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="ingest-")
    _stage(log.unionAll(log), landing, _days(log))  # every line twice
    query = LS.start_ingest(spark, landing + "/*", out, max_files_per_trigger=9)
    LS.run_to_end(query)
    entries = max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress)
    assert entries == log.select("file_name").distinct().count() < log.count() / 2
    assert LS.ingested(spark, out).count() == P.valid_impressions(log).count()


def test_line_ranges_grow_together():
    begins = ends = np.zeros(0, np.int64)
    draw = np.random.default_rng(2)
    lines = draw.permutation(60)
    for part in np.split(lines[:50], 10):
        begins, ends = LS.with_lines(begins, ends, part)
    held = [i for a, b in zip(begins, ends, strict=True) for i in range(a, b + 1)]
    assert held == sorted(lines[:50]) and (begins[1:] > ends[:-1] + 1).all()
    begins, ends = LS.with_lines(begins, ends, lines[50:])
    assert (begins.tolist(), ends.tolist()) == ([0], [59])
