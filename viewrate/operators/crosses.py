"""How well the past view-through of log fields, alone and in pairs, predicts later view-through."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrate.functions import keys as K
from viewrate.operators.metrics import area_of_counts, is_positive
from viewrate.session import work_root

#: Lines that a task adds up together, and keys of a cross that one task adds up at most.
LINES_AT_ONCE, KEYS_AT_ONCE = 1 << 18, 1 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BLOCK_COLUMNS = ["cross", "range", "keys", "labels", "counts"]
_BLOCK_TYPES = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]


def log_fields(length_step: int) -> dict[str, Column]:
    """The fields of an impression that a feature group can be built on, as text."""
    plain_before = ["slot_id", "client_type", "device_type", "creative_id"]
    plain_after = ["channel", "sub_channel", "city_id", "os_type", "advertiser_id", "ad_category", "ad_sub_industry",
                   "ad_industry", "cookie", "cast_id", "video_id", "user_platform", "user_sex", "user_age"]
    return {**{c: F.col(c) for c in plain_before}, "length": K.length_key(F.col("creative_length"), length_step),
            "hour": K.hour_of_day(F.col("ts_ms")).cast("string"), **{c: F.col(c) for c in plain_after}}


def _added_up(keys: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ``keys`` in ascending order with the sums of their ``labels`` and of each row of ``counts``."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    # Row by row, which is several times faster than along an axis
    sums = [np.add.reduceat(row[order], first, dtype=row.dtype) for row in (labels, *counts)]
    return keys[first], sums[0], np.array(sums[1:])


def _text_hashes(parts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each text from the hashes of its parts between underscores, and a factor: the hash of ``a_b`` is
    that of ``a`` times the factor of ``b``, plus the hash of ``b``."""
    values, starts = parts.values.to_numpy().view(np.uint64), parts.offsets.to_numpy()
    starts, sizes = starts[:-1], np.diff(starts)
    hashes, factors = values[starts], np.full(len(sizes), _FACTOR)
    for k in range(1, sizes.max(initial=0)):
        more = np.flatnonzero(sizes > k)
        hashes[more] = hashes[more] * _FACTOR + values[starts[more] + k]
        factors[more] *= _FACTOR
    return hashes, factors


def _counted_crosses(crosses: list[tuple[int, int | None]], ranges: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds up a task's lines by cross and key; a row holds the keys of one cross in one of the ``ranges`` of hashes."""
    edges = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)

    def count(lines: pa.Table) -> Iterator[pa.RecordBatch]:
        history, positive = (lines[c].to_numpy() for c in ("history", "positive"))
        labels = np.where(history, lines["label"].to_numpy(), 0.0)
        counts = np.array([history, ~history & positive, ~history & ~positive], np.int32)
        fields = [_text_hashes(lines[c].combine_chunks()) for c in lines.column_names[3:]]
        for cross, (a, b) in enumerate(crosses):
            hashes = fields[a][0] if b is None else fields[a][0] * fields[b][1] + fields[b][0]
            keys, known_labels, sums = _added_up(hashes, labels, counts)
            bounds = [0, *np.searchsorted(keys, edges), len(keys)]
            rows = [(cross, at, keys[i:j].tobytes(), known_labels[i:j].tobytes(), sums[:, i:j].tobytes())
                    for at, (i, j) in enumerate(pairwise(bounds)) if i < j]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _BLOCK_TYPES)], _BLOCK_COLUMNS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= LINES_AT_ONCE:
                yield from count(pa.Table.from_batches(held))
                held, size = [], 0
        if size:
            yield from count(pa.Table.from_batches(held))

    return run


def _scored_keys(blocks: pa.Table) -> pa.Table:
    """All keys of a cross in one range of hashes, added up by their score."""
    keys, labels = (np.frombuffer(b"".join(blocks[c].to_pylist()), t) for c, t in (("keys", np.uint64), ("labels", np.float64)))
    counts = np.concatenate([np.frombuffer(b, np.int32).reshape(3, -1) for b in blocks["counts"].to_pylist()], axis=1)
    _, labels, (known, pos, neg) = _added_up(keys, labels, counts.astype(np.int64))
    scores, _, sums = _added_up(np.where(known > 0, labels / np.maximum(known, 1), 0.0), labels,
                                np.array([pos, neg, known > 0, np.where(known > 0, pos + neg, 0)]))
    return pa.table([pa.array(np.full(len(scores), blocks["cross"][0].as_py()), pa.int32()), scores, *sums],
                    ["cross", "score", "pos", "neg", "keys", "known_lines"])


def _crosses(fields: dict[str, Column]) -> list[tuple[str, str]]:
    return [(a, "") for a in fields] + list(combinations(fields, 2))


def counted_blocks(impressions: DataFrame, is_history: Column, fields: dict[str, Column]) -> DataFrame:
    """The lines of each task added up by cross and key: ``cross, range`` and the keys with their sums, as arrays."""
    places = {name: i for i, name in enumerate(fields)}
    parts = [F.transform(F.split(F.coalesce(value, F.lit("")), "_"), lambda part: F.xxhash64(part)).alias(f"_{name}")
             for name, value in fields.items()]
    lines = impressions.select("label", is_history.alias("history"), is_positive(F.col("label")).alias("positive"), *parts)
    ranges = -(-impressions.count() // KEYS_AT_ONCE) or 1
    return lines.mapInArrow(_counted_crosses([(places[a], places.get(b)) for a, b in _crosses(fields)], ranges),
                            "cross int, range int, keys binary, labels binary, counts binary")


def cross_quality(impressions: DataFrame, is_history: Column, fields: dict[str, Column]) -> DataFrame:
    """``field_a, field_b, keys, known_share, auc`` for every field (``field_b`` empty) and every pair.

    A test line (not ``is_history``) is scored by the mean label of the history lines with its key, or
    0.0.  ``keys`` counts the keys of history, ``known_share`` is the share of test lines that have one.
    Without test lines both figures over them are null.

    All lines are added up by cross and key, history and test side by side, so neither is joined with the other.
    Every line has a key in each cross, so keys are 64-bit hashes that tasks sort and add up as arrays before the
    shuffle; two of a hundred million keys of a cross share a hash about once in 4,000 such crosses."""
    work_root(impressions.sparkSession)
    by_score = (counted_blocks(impressions, is_history, fields).groupBy("cross", "range").applyInArrow(
        _scored_keys, "cross int, score double, pos long, neg long, keys long, known_lines long")
        .groupBy("cross", "score").agg(*[F.sum(c).alias(c) for c in ("pos", "neg", "keys", "known_lines")]).checkpoint())
    shares = by_score.groupBy("cross").agg(
        F.sum("keys").alias("keys"), F.try_divide(F.sum("known_lines"), F.sum(F.col("pos") + F.col("neg"))).alias("known_share"))
    areas = area_of_counts(by_score.select("cross", "score", "pos", "neg"), ["cross"]).select("cross", "auc")
    names = impressions.sparkSession.createDataFrame([(i, *pair) for i, pair in enumerate(_crosses(fields))], "cross int, field_a string, field_b string")
    return names.join(shares, "cross", "left").join(areas, "cross", "left").select(
        "field_a", "field_b", F.coalesce("keys", F.lit(0)).cast("long").alias("keys"), "known_share", "auc")
