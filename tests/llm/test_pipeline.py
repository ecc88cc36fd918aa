"""The corpus pipeline over small tables with known copies, leaks and odd rows.  All texts are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DRAW = random.Random(8)
NAMES = ["".join(DRAW.choices("abcdefghijklmnop", k=DRAW.randint(3, 10))) for _ in range(900)]
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use inside; a corpus may have columns of its own called so.
CLASHING = ["n_words", "kept", "component_id", "stratum", "rule", "_id", "_starts", "part", "seed", "word", "length", "island", "piece", "marks", "n", "settled"]


def _text(n: int) -> str:
    return " ".join(DRAW.choices(NAMES, k=n))


ITEM, SHARED, COPIED = _text(40), _text(60), _text(200)
ROWS = [
    (1, _text(80), "en", "a", 0), (2, COPIED, "en", "a", 0), (3, COPIED + " more", "de", None, 0), (4, COPIED, None, "b", None),
    (5, f"{_text(50)} {SHARED}", "en", "a", 0), (6, f"{SHARED} {_text(50)}", "en", "a", 0), (7, f"{_text(30)} {ITEM} {_text(30)}", "en", "a", 0),
    (8, "too short", "en", "a", 0), (9, None, None, None, None), (10, "", "en", "a", 0), (11, "same words again " * 30, "en", "a", 0),
    (12, _text(5000), "en", "a", 0), (13, _text(70), "en", "a", 0), (None, _text(60), "en", "a", 0),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [*ROWS, ROWS[0], ROWS[0]]  # document 1 was delivered three times
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (8, 0, None), (None, None, None), (99, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (None, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _through(spark, docs, tables, folder) -> dict:
    results = {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = results[name] = spark.read.parquet(f"{folder}/{number}")
    return results


def _ids(frame) -> list:
    return sorted((r.doc_id for r in frame.select("doc_id").collect()), key=lambda i: (i is None, i))


def test_each_stage_takes_what_it_should(spark, tables, tmp_path):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    extra = docs.withColumns({c: F.lit(7) for c in CLASHING})
    got = _through(spark, extra, tables, tmp_path)
    assert _ids(got["quality rules"]) == [1, 1, 1, 2, 3, 4, 5, 6, 7, 12, 13, None]
    assert _ids(got["near-duplicates"]) == [1, 2, 5, 6, 7, 12, 13, None]
    texts = {r.doc_id: r for r in got["repeated passages"].collect()}
    assert texts[6].text == ROWS[5][1][len(SHARED) + 1 :] and texts[6].n_chars == len(texts[6].text)
    assert all(texts[i].text == ROWS[i - 1][1] for i in (1, 2, 5, 7, 12, 13))
    assert _ids(got["benchmark decontamination"]) == [1, 2, 5, 6, 12, 13, None]
    assert all(set(got[name].columns) == set(extra.columns) for name, _ in corpus_pipeline.STAGES[:-1])
    packed = got["packing"]
    assert set(_ids(packed)) == {1, 2, 5, 6, 12, 13, None}
    assert corpus_pipeline.run(spark, tables).agg(F.sum("length")).first()[0] == packed.agg(F.sum("length")).first()[0]


def test_copies_of_four_fifths_are_found(spark, tables):
    words = _text(104).split()  # 100 runs of five words
    at_limit = " ".join([*words, *_text(25).split()])  # 100 of 125 shared
    below = _text(104).split()
    other = " ".join([*below, *_text(26).split()])  # 100 of 126 shared
    rows = [(1, " ".join(words)), (2, at_limit), (3, " ".join(below)), (4, other)]
    left = corpus_pipeline.one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), tables)
    assert _ids(left) == [1, 3, 4]


def test_rows_without_an_id_are_judged(spark, tables, tmp_path):
    whole, begins = _text(70), _text(50)
    texts = ["too short", COPIED, f"{begins} {SHARED}", f"{_text(30)} {ITEM} {_text(30)}", whole, whole]
    docs = spark.createDataFrame([ROWS[1], ROWS[4], *[(None, t, "en", "a", 0) for t in texts]], DOCUMENTS).repartition(3)
    got = _through(spark, docs, tables, tmp_path)
    assert _ids(got["quality rules"]) == [2, 5, *[None] * 5]
    assert _ids(got["near-duplicates"]) == [2, 5, *[None] * 3]
    left = got["benchmark decontamination"]
    assert {(r.doc_id, r.text) for r in left.collect()} == {(2, COPIED), (5, ROWS[4][1]), (None, begins), (None, whole)}


def test_no_documents(spark, tables, tmp_path):
    none = spark.read.parquet(f"{tables}/documents.parquet").where("false")
    assert all(frame.count() == 0 for frame in _through(spark, none, tables, tmp_path).values())
