"""What each filter of a chain removes, in every order the filters could run in.

Each document is judged once by all filters.  A task then keeps, for one range of documents at a time, the
sorted list of failing ids per part and filter.  Galloping through these lists gives the size of
every union of filters, and sizes of ranges simply add up: from the 32 unions of five filters follow all
120 orders, so no order is ever run.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from hashlib import blake2b
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrate.llm.tables import read_corpus
from viewrate.llm.words import slices, word_lists

#: A: few words, B: repetitive, C: many capitals, D: markup characters, E: the text of an earlier document.
FILTERS = "ABCDE"
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITALS_PERCENT, MARKUP = 200, 50, 2, b"#$%&*|"

_BLANKS = bytes(32 if 9 <= b <= 13 else b for b in range(256))
_CAPITALS, _FOLLOWING = bytes(range(65, 91)), bytes(range(128, 192))


def failed_rules(text: bytes) -> int:
    """Filters A to D that a text fails, as bits."""
    n_words, distinct = 0, set()
    for words in word_lists(text.translate(_BLANKS)):
        n_words += len(words)
        distinct.update(words)
    capitals, points = (len(text) - len(text.translate(None, chars)) for chars in (_CAPITALS, _FOLLOWING))
    fails = (n_words < MIN_WORDS, 100 * len(distinct) < MIN_DISTINCT_PERCENT * n_words,
             100 * capitals > MAX_CAPITALS_PERCENT * (len(text) - points), len(text.translate(None, MARKUP)) < len(text))
    return sum(failed << i for i, failed in enumerate(fails))


def judged(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, fails, good, toxic`` of every document; bit i of ``fails`` stands for filter i."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                texts = [(t.as_py() or "").encode() for t in piece["text"]]
                yield pa.RecordBatch.from_arrays([
                    piece["doc_id"], piece["part"], pa.array([failed_rules(t) for t in texts], pa.int32()),
                    pa.array([blake2b(t, digest_size=16).digest() for t in texts])], ["doc_id", "part", "fails", "print"])

    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("part"), "text")
    rows = rows.mapInArrow(judge, "doc_id long, part string, fails int, print binary")
    # Joined by id, not by text: a text that a third of all documents share meets only in partial minima.
    firsts = rows.where("doc_id IS NOT NULL").groupBy("print").agg(F.min("doc_id").alias("doc_id")).groupBy("doc_id").agg(F.collect_set("print").alias("firsts"))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(*(F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(a) for c, a in (("quality", "good"), ("toxic", "toxic"))))
    copy = F.col("doc_id").isNotNull() & ~F.coalesce(F.array_contains("firsts", F.col("print")), F.lit(False))
    return rows.join(firsts, "doc_id", "left").join(marks, "doc_id", "left").select(
        "part", F.col("fails").bitwiseOR(F.when(copy, 16).otherwise(0)).alias("fails"), *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")))


def _absent(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Ids of one sorted list that another lacks, by galloping search."""
    if not len(others):
        return ids
    return ids[others[np.minimum(np.searchsorted(others, ids), len(others) - 1)] != ids]


def _unions(lists: list[np.ndarray], parts: int) -> np.ndarray:
    """Size of the union of every subset of sorted id lists, per part; bit i of the subset is list i."""
    unions = [np.zeros(0, np.int64)]
    for failing in lists:
        for held in unions[:]:
            new = _absent(failing, held)
            unions.append(np.insert(held, np.searchsorted(held, new), new))
    return np.stack([np.bincount(u >> 32, minlength=parts) for u in unions], axis=1)


def union_sizes(rows: DataFrame, filters: int = len(FILTERS)) -> DataFrame:
    """``part, n, all, good, toxic``: documents, and for every subset of filters how many fail any of them."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch["part"].dictionary_encode()
            at = parts.indices.to_numpy().astype(np.int64)
            ids, fails = at << 32 | np.arange(len(at)), batch["fails"].to_numpy()
            order = np.argsort(ids)
            ids, fails = ids[order], fails[order]
            lists = [ids[fails >> i & 1 > 0] for i in range(filters)]
            sizes = [_unions(lists, len(parts.dictionary))]
            for label in ("good", "toxic"):
                others = ids[~batch[label].to_numpy(zero_copy_only=False)[order]]
                sizes.append(_unions([_absent(failing, others) for failing in lists], len(parts.dictionary)))
            yield pa.RecordBatch.from_arrays([parts.dictionary, pa.array(np.bincount(at)), *(pa.array(list(s)) for s in sizes)], ["part", "n", "all", "good", "toxic"])

    found = rows.mapInArrow(merge, "part string, n long, all array<long>, good array<long>, toxic array<long>")
    return found.groupBy("part").agg(F.sum("n").alias("n"), *(F.array(*(F.sum(F.col(c)[s]) for s in range(1 << filters))).alias(c) for c in ("all", "good", "toxic")))


def _orders(names: str) -> Column:
    """Every order of the filters, one entry per step: filters before it and the step's own, as bits."""
    steps = [{"filter_order": "".join(order), "step": i + 1, "before": sum(1 << names.index(f) for f in order[:i]), "own": 1 << names.index(f)}
             for order in permutations(names) for i, f in enumerate(order)]
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, before: int, own: int>>")


def interactions(sizes: DataFrame, names: str = FILTERS) -> DataFrame:
    """Counts per part, order and step from the sizes of unions.

    ``removed`` fail here first, ``redundant`` fail but were gone already, ``unique_fails`` fail nothing else,
    ``good_lost`` and ``toxic_lost`` are the labelled ones removed here, ``shapley`` adds up what the step's
    filter removes over all orders.
    """
    whole, count = (1 << len(names)) - 1, len(names)
    own, before, after = F.col("own"), F.col("before"), F.col("before").bitwiseOR(F.col("own"))
    removed = F.col("all")[after] - F.col("all")[before]
    # A filter comes right after a given set of others in |set|! (count - 1 - |set|)! orders.
    times = F.array(*(F.lit(factorial(s.bit_count()) * factorial(max(0, count - 1 - s.bit_count()))) for s in range(whole + 1)))
    gains = F.transform("all", lambda size, s: F.when(s.cast("int").bitwiseAND(own) == 0, times[s] * (F.col("all")[s.cast("int").bitwiseOR(own)] - size)).otherwise(0))
    return sizes.select("part", "n", "all", "good", "toxic", F.inline(_orders(names))).select(
        "part", "filter_order", "step", (F.col("n") - F.col("all")[after]).alias("kept"), removed.alias("removed"), (F.col("all")[own] - removed).alias("redundant"),
        (F.col("all")[whole] - F.col("all")[F.lit(whole) - own]).alias("unique_fails"),
        *((F.col(c)[after] - F.col(c)[before]).alias(f"{c}_lost") for c in ("good", "toxic")),
        F.aggregate(gains, F.lit(0).cast("long"), lambda a, b: a + b).alias("shapley"))


def filter_interactions(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What filters A to E remove in each of their 120 orders, per source.

    A null text is empty and a null source is the part ``''``.  Every row counts as a document, repeated ones too;
    a row without an id is no copy and has no copies.  A document is good or toxic if any of its labels
    says so.  No documents give no rows.  Other columns are ignored.
    """
    return interactions(union_sizes(judged(documents, labels)))


def document_filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interactions of the filters over the documents table."""
    return filter_interactions(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "labels"))
