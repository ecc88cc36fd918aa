"""Resampling, the filter audit and SimHash against plain Python.  All texts here are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256
from itertools import permutations
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from viewrate.llm import filter_audit, resampling, simhash
from viewrate.llm.blocks import Forest

DRAW = random.Random(11)
NAMES = ["".join(DRAW.choices("abcdefghijklmnop", k=DRAW.randint(2, 9))) for _ in range(500)]


def _text(n: int) -> str:
    return " ".join(DRAW.choices(NAMES, k=n))


LONG = _text(400)
TEXTS = [None, "", " \n ", "One", "three short words", LONG, LONG, LONG + " end", LONG.replace(" ", "\n", 30), LONG.upper(), "same word " * 150, "É crit naïve\x1c 漢字 x-y 9", _text(250) + " #",
         *(_text(DRAW.randint(15, 260)) for _ in range(40))]
ROWS = [(i * 7 % 1009, t, "en", ("web", "", None, "books")[i % 4]) for i, t in enumerate(TEXTS)] + [(None, LONG, "en", "web"), (None, "One", None, None)]
SCHEMA = "doc_id long, text string, lang string, source string"
CLASHING = ["n", "n_words", "n_features", "weight", "score", "above", "part", "print", "fails", "bits", "firsts", "good", "wanted", "own", "component", "rank"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).withColumns({c: F.lit("x") for c in CLASHING}).repartition(3)


def _plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("longest", [1, 3])
def test_drawn_documents_equal_a_plain_ranking(spark, docs, longest):
    target = [_text(30), None, NAMES[0], "naïve 9"]

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
        return words, [crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    held, wanted = Counter(), Counter()
    for _, text, *_ in ROWS:
        held.update(features(text)[1])
    for text in target:
        wanted.update(features(text)[1])
    sums = held.total() + 10_000, wanted.total() + 10_000
    want, able = [], []
    for doc_id, text, *_ in ROWS:
        words, found = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * sums[0] / ((held[b] + 1) * sums[1]))) for b in found) // max(1, len(found))
        score = None
        if doc_id is not None:
            h = int(sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
            able += [(-score, doc_id)] * (len(words) >= 20)
        want.append((doc_id, len(found), weight, score))
    rank = {doc_id: i + 1 for i, (_, doc_id) in enumerate(sorted(able)[: len(able) // 4])}
    assert len(rank) > 8
    got = resampling.resampled(docs, spark.createDataFrame([(t,) for t in target], "text string"), longest, percent=25).collect()
    assert Counter(map(tuple, got)) == Counter((*row, rank.get(row[0])) for row in want)


def test_runs_go_on_across_pieces_of_a_text(monkeypatch):
    text = _text(200)
    whole = Counter((n, h) for n, hashes in resampling.feature_hashes(text, 4) for h in hashes)
    lists = resampling.word_lists
    monkeypatch.setattr(resampling, "word_lists", lambda data: lists(data, 3))
    assert Counter((n, h) for n, hashes in resampling.feature_hashes(text, 4) for h in hashes) == whole


def test_nothing_to_draw_from(spark, docs):
    target = docs.where("doc_id > 900")
    assert resampling.resampled(docs.where("false"), target).count() == 0
    assert resampling.resampled(docs, docs.where("false")).count() == len(ROWS)


def _fails(doc_id, text, first) -> str:
    words, text = _plain_words(text), text or ""
    return "".join(name for name, failed in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)), "E": doc_id is not None and first[text] < doc_id}.items() if failed)


def test_every_order_of_the_filters(spark, docs):
    labels = [(i * 7 % 1009, q, t) for i, (q, t) in enumerate([(1, 0), (0, 1), (None, None), (1, 1)] * 10)] + [(None, 1, 1), (35, 1, 1)]
    good, toxic = ({row[0] for row in labels if row[0] is not None and row[at] == 1} for at in (1, 2))
    first: dict = {}
    for doc_id, text, *_ in ROWS:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    want, shapley = {}, Counter()
    for part in {r[3] or "" for r in ROWS}:
        rows = [(r[0], _fails(r[0], r[1], first)) for r in ROWS if (r[3] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                failing = sum(name in f for _, f in rows)
                want[part, order, step] = (len(left), len(gone), failing - len(gone), sum(f == name for _, f in rows), sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone))
                shapley[part, name] += len(gone)
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = {tuple(r[:3]): tuple(r[3:]) for r in filter_audit.filter_interactions(docs, table).collect()}
    assert got == {(part, order, step): (*row, shapley[part, order[step - 1]]) for (part, order, step), row in want.items()}
    assert filter_audit.filter_interactions(docs.where("false"), table).count() == 0


def _fingerprint(text: str | None) -> int:
    words = _plain_words(_lower(text))
    runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_equals_all_pairs(docs):
    prints = [_fingerprint(r[1]) for r in ROWS]
    some = [i for i, r in enumerate(ROWS) if r[0] is not None]
    root = {i: ROWS[i][0] for i in some}
    for _ in some:
        for i in some:
            for j in some:
                if (prints[i] ^ prints[j]).bit_count() <= 4:
                    root[i] = min(root[i], root[j])
    got = simhash.near_fingerprints(docs).collect()
    assert Counter(map(tuple, got)) == Counter((r[0], f"{prints[i]:016x}", root.get(i)) for i, r in enumerate(ROWS))
    assert simhash.near_fingerprints(docs.where("false")).count() == 0


def test_long_texts_are_added_up_in_parts(monkeypatch):
    monkeypatch.setattr(simhash, "LANE_ROWS", 64)
    assert simhash.fingerprints_of(TEXTS).tolist() == [_fingerprint(t) for t in TEXTS]


def test_fingerprints_within_four_bits_share_a_cell_and_connect():
    base = np.array([DRAW.getrandbits(64) for _ in range(300)], np.uint64)
    near = base.copy()
    for _ in range(4):
        near ^= np.uint64(1) << np.array([DRAW.randrange(64) for _ in base], np.uint64)
    assert (simhash.cells(base) == simhash.cells(near)).any(axis=1).all()
    # A crowded cell: groups that hang together by up to four bits a step
    crowd = np.unique(np.concatenate([base[:20] ^ np.uint64(sum(1 << b for b in DRAW.sample(range(64), DRAW.randint(0, 5)))) for _ in range(40)]))
    forest, plain = Forest(len(crowd)), Forest(len(crowd))
    simhash._search(crowd, 0, forest, 4)
    for i, j in zip(*np.nonzero(np.bitwise_count(crowd[:, None] ^ crowd) <= 4), strict=True):
        plain.join(int(i), int(j))
    assert [forest.root(i) for i in range(len(crowd))] == [plain.root(i) for i in range(len(crowd))]
