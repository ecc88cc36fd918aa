"""Draws the documents of a corpus that look most like a target collection.

Every run of 1 to ``longest`` words is a feature, hashed to a bucket.  A bucket gains weight where the
target holds it more often than the corpus does, a document weighs the mean of its features' gains, and
Gumbel noise derived from its id turns ranking by score into drawing by importance.

Words come from bytes: a table of 256 entries lower-cases letters and blanks separators, and the hash of
a run extends the hash of the run one word shorter.  Only bucket counts leave the tasks that read texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewrate.llm.tables import kept, read_corpus
from viewrate.llm.words import slices, word_lists

#: Words per feature at most, hash buckets, share of documents drawn, words a drawn document has at least.
LONGEST, BUCKETS, PERCENT, LEAST_WORDS, SEED = 1, 10_000, 10, 20, 2024

#: A-Z become a-z; digits, a-z and all bytes of other scripts stay; the rest separates words.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def feature_hashes(text: str | None, longest: int = LONGEST) -> Iterator[tuple[int, list[int]]]:
    """``(length of runs, their CRC-32)`` for every run of words, a piece of the text at a time."""
    before: list[bytes] = []
    for words in word_lists((text or "").encode().translate(_LETTERS)):
        words = before + words
        hashes = [*map(crc32, words)]
        yield 1, hashes[len(before) :]
        if longest > 1:
            spaced = [b" " + w for w in words]
            for n in range(1, longest):
                hashes = [*map(crc32, spaced[n:], hashes)]
                yield n + 1, hashes[max(0, len(before) - n) :]
            before = words[1 - longest :]


def bucket_counts(documents: DataFrame, target: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """How often the documents and the target hold each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for part in slices(batch):
                for text, wanted in zip(part["text"], part["wanted"].to_pylist(), strict=True):
                    for _, hashes in feature_hashes(text.as_py(), longest):
                        totals[wanted].update([h % buckets for h in hashes])
        for wanted, total in enumerate(totals):
            yield pa.RecordBatch.from_arrays([
                pa.array([wanted] * len(total), pa.int32()), pa.array(list(total), pa.int32()), pa.array(list(total.values()), pa.int64())], ["wanted", "bucket", "n"])

    both = documents.select("text", F.lit(0).alias("wanted")).unionByName(target.select("text", F.lit(1).alias("wanted")))
    found = np.zeros((2, buckets), np.int64)
    for row in both.mapInArrow(count, "wanted int, bucket int, n long").groupBy("wanted", "bucket").agg(F.sum("n").alias("n")).collect():
        found[row.wanted, row.bucket] = row.n
    return found[0], found[1]


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed shares in the target and the corpus, floored."""
    held, wanted = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([floor(1000 * log((t + 1.0) * held / ((s + 1.0) * wanted))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def weights(documents: DataFrame, gains: np.ndarray, longest: int = LONGEST) -> DataFrame:
    """``doc_id, n_words, n_features, weight``; the weight is the floored mean gain, 0 without features."""
    shared = documents.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = shared.value
        for batch in batches:
            for part in slices(batch):
                rows = np.zeros((3, len(part)), np.int64)
                for i, text in enumerate(part["text"]):
                    for length, hashes in feature_hashes(text.as_py(), longest):
                        rows[:, i] += len(hashes) * (length == 1), len(hashes), gain[np.array(hashes, np.int64) % len(gain)].sum()
                rows[2] //= np.maximum(rows[1], 1)
                yield pa.RecordBatch.from_arrays([part["doc_id"], *map(pa.array, rows)], ["doc_id", "n_words", "n_features", "weight"])

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def resampled(documents: DataFrame, target: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS,
              percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document; ``rank`` is null where it isn't drawn.

    Of the documents with ``least_words`` words or more, ``percent`` % with the highest scores are drawn, the
    smaller id first where scores are equal.  A null or empty text has no features and weight 0.  Rows without
    an id have no score and aren't drawn; rows that repeat an id are documents of their own.  An empty
    target makes rare words heavy; an empty corpus gives no rows.  Other columns are ignored.
    """
    gains = bucket_gains(*bucket_counts(documents, target, longest, buckets))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    scored = kept(weights(documents, gains, longest).withColumn("score", F.col("weight") + noise))

    able = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    # Scores are whole numbers within a few ten thousand, so this table stays small whatever the corpus holds.
    levels = scored.where(able).groupBy("score").agg(F.count("*").alias("n"))
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select("score", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("above"), F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("drawn"))
    placed = scored.join(F.broadcast(levels.where("above < drawn")), "score", "left").withColumn("above", F.when(able, F.col("above")))
    place = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id", "n_features", "weight"))
    ranked = placed.where("above IS NOT NULL").withColumn("rank", place).withColumn("rank", F.when(F.col("rank") <= F.col("drawn"), F.col("rank")))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return ranked.select(columns).unionByName(placed.where("above IS NULL").withColumn("rank", F.lit(None).cast("long")).select(columns))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents table, drawn by likeness to the benchmark's texts."""
    return resampled(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark"))
