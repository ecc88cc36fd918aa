"""Jobs that look back in the log, against plain loops over the same lines."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from helpers import impressions
from viewrate.operators import crosses
from viewrate.operators.crosses import cross_quality, log_fields

START = 1790812800000


def _area(scored: list[tuple[float, float]]) -> float | None:
    up, down = [s for s, label in scored if label == 1.0], [s for s, label in scored if label != 1.0]
    if not up or not down:
        return None
    return sum((a > b) + 0.5 * (a == b) for a in up for b in down) / (len(up) * len(down))


def test_crosses_are_rated_on_later_lines(spark):
    rng = random.Random(9)
    rows = [dict(slot_id=rng.choice(["s1", "s2", ""]), creative_id=rng.choice(["a", "b", "c_d"]), cookie=str(rng.randrange(60)), user_sex=rng.choice("fm"),
                 ts_ms=START + i * 7_000_000, label=float(rng.random() < 0.4)) for i in range(160)]
    cutoff = rows[100]["ts_ms"]
    lines = impressions(spark, rows)
    got = {(r["field_a"], r["field_b"]): r for r in cross_quality(lines, F.col("ts_ms") < cutoff, log_fields(15)).collect()}
    names = list(log_fields(15))
    assert list(got) and set(got) == {(a, "") for a in names} | set(combinations(names, 2)) and len(got) == 210
    texts = [r.asDict() for r in lines.select("label", "ts_ms", *[e.alias(f"_{n}") for n, e in log_fields(15).items()]).collect()]
    for (a, b), row in got.items():
        known = defaultdict(list)
        keys = ["_".join(t[f"_{f}"] for f in (a, b) if f) for t in texts]
        for key, t in zip(keys, texts):
            if t["ts_ms"] < cutoff:
                known[key].append(t["label"])
        test = [(key, t["label"]) for key, t in zip(keys, texts) if t["ts_ms"] >= cutoff]
        assert row["keys"] == len(known)
        assert row["known_share"] == pytest.approx(sum(k in known for k, _ in test) / len(test))
        assert row["auc"] == pytest.approx(_area([(sum(known[k]) / len(known[k]) if k in known else 0.0, label) for k, label in test]))


def test_crosses_without_later_lines(spark):
    rows = cross_quality(impressions(spark, [{}, {}]), F.lit(True), log_fields(15)).collect()
    assert len(rows) == 210 and all(r["keys"] == 1 and r["known_share"] is None and r["auc"] is None for r in rows)
    rows = cross_quality(impressions(spark, [{}]).limit(0), F.lit(True), log_fields(15)).collect()
    assert len(rows) == 210 and all(r["keys"] == 0 and r["auc"] is None for r in rows)


def test_crosses_join_texts_that_hold_underscores(spark):
    """``a_b`` with ``c`` and ``a`` with ``b_c`` are one key, as their joined texts are equal."""
    rows = [dict(slot_id="a_b", client_type="c", label=1.0), dict(slot_id="a", client_type="b_c", label=0.0),
            dict(slot_id="a_b", client_type="c", ts_ms=START + 1), dict(slot_id="", client_type="a_b_c", ts_ms=START + 1)]
    fields = {c: F.col(c) for c in ("slot_id", "client_type")}
    got = {r["field_b"]: r for r in cross_quality(impressions(spark, rows), F.col("ts_ms") <= START, fields).collect() if r["field_a"] == "slot_id"}
    assert (got[""]["keys"], got["client_type"]["keys"], got["client_type"]["known_share"]) == (2, 1, 0.5)


def test_crosses_leave_tasks_added_up(spark, monkeypatch):
    """Lines are added up before they are shuffled: one row per cross and range of keys, not one per line and cross."""
    monkeypatch.setattr(crosses, "KEYS_AT_ONCE", 300)
    lines = impressions(spark, [dict(cookie=str(i), label=float(i % 2), ts_ms=START + i) for i in range(1000)]).coalesce(1)
    blocks = crosses.counted_blocks(lines, F.col("ts_ms") < START + 500, {c: F.col(c) for c in ("cookie", "user_sex")})
    assert Counter(r["cross"] for r in blocks.select("cross").collect()) == {0: 4, 1: 1, 2: 4}
