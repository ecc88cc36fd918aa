"""Removes word passages that the corpus holds earlier, by compacting a de Bruijn graph of its words.

Every run of ``WINDOW`` words is an edge of the graph, and neighbouring edges that share their
smallest ``ANCHOR``-word hash form one path.  Equal edges have equal anchors wherever they stand, so
paths meet in the partition of their anchor, about one row for eight edges, and no edge is sent
alone.  There,

* a path whose anchor occurs once is unique and drops out, which most of a corpus does;
* the edges of the other paths are compared, and the least source coordinate (document, word)
  of each is its original; edges that stand elsewhere are repeats;
* the repeats of a path compact into one row again, and a document's rows join its text, where
  they cover the words to remove.

Edges that repeat within the text a task holds at once are settled there: they go straight to their
document, so a passage shared by a third of all documents reaches its partition once per few megabytes.
Word runs that are frequent in a sample of the corpus become anchors only where a window holds no other, so
a phrase that stands in many contexts doesn't gather them.  The sample changes who meets where, never what is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewrate.llm.tables import read_corpus
from viewrate.llm.words import GRAM, grams, mix, same_text, slices, split_words

WINDOW, ANCHOR = 20, 6
#: Frequent runs are learnt from one document in so many; at most so many hash slots of them are marked, if met so often.
SAMPLED, FREQUENT, OFTEN = 16, 10_000, 32
SLOTS = 1 << 20
#: Edges in a path at most (they are bits of a long), bytes that tell edges of one anchor apart.
PATH, PRINT = 32, 6


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each run of ``width`` values."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def frequent_slots(documents: DataFrame) -> np.ndarray:
    """Which slots of run hashes are frequent, as one flag a slot (a megabyte)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for part in slices(batch):
                runs = grams(split_words(part["text"]).hashes, ANCHOR)
                total += np.bincount((runs & np.uint64(SLOTS - 1)).astype(np.int64), minlength=SLOTS)
        most = np.argsort(-total, kind="stable")[:FREQUENT]
        most = most[total[most] > 0]
        yield pa.RecordBatch.from_arrays([pa.array(most), pa.array(total[most])], ["slot", "n"])

    sample = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0).select("text")
    found = sample.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).where(F.col("n") >= OFTEN)
    flags = np.zeros(SLOTS, bool)
    flags[[r.slot for r in found.orderBy(F.desc("n"), "slot").limit(FREQUENT).collect()]] = True
    return flags


def _paths(doc_ids: np.ndarray, texts: pa.Array, window: int, frequent: np.ndarray) -> tuple[np.ndarray, ...] | None:
    """Anchor, document, first word, edge count and edge fingerprints (none: repeats) of all paths."""
    words = split_words(texts)
    edges = grams(words.hashes, window)
    at = np.flatnonzero(same_text(words.first, window))
    if not len(at):
        return None
    runs = grams(words.hashes, ANCHOR)
    runs = runs >> np.uint64(1) | frequent[runs & np.uint64(SLOTS - 1)].astype(np.uint64) << np.uint64(63)  # frequent ones are the last choice
    anchors = _least(runs, window - ANCHOR + 1)[at]
    edges = edges[at]
    text = np.searchsorted(words.first, at, "right") - 1
    doc, start = doc_ids[text], at - words.first[text]
    _, first, same = np.unique(edges, return_index=True, return_inverse=True)  # texts come by id, so the first is the least
    original = first[same]
    sent = original == np.arange(len(edges))
    repeat = ~sent & ((doc[original] != doc) | (start[original] != start))
    use = sent | repeat
    at, text, anchors, edges, doc, start, repeat = (x[use] for x in (at, text, anchors, edges, doc, start, repeat))
    opens = np.ones(len(at), bool)
    opens[1:] = (np.diff(at) != 1) | (np.diff(text) != 0) | (repeat[1:] != repeat[:-1]) | ((anchors[1:] != anchors[:-1]) & ~repeat[1:])
    begin = np.flatnonzero(opens)
    within = np.arange(len(at)) - np.repeat(begin, np.diff([*begin, len(at)]))
    begin = np.flatnonzero(within % PATH == 0)
    size = np.diff([*begin, len(at)])
    known = repeat[begin]
    prints = np.ascontiguousarray(edges[~repeat].view(np.uint8).reshape(-1, 8)[:, :PRINT])
    # Known repeats have nobody to meet, so they are spread evenly
    anchor = np.where(known, mix(doc[begin].astype(np.uint64) * GRAM + start[begin].astype(np.uint64)), anchors[begin]).view(np.int64)
    return anchor, doc[begin], start[begin].astype(np.int32), size.astype(np.int32), known, prints


def word_paths(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """``anchor, doc_id, start, edges, prints``; prints are null where all edges are known repeats."""
    shared = documents.sparkSession.sparkContext.broadcast(frequent_slots(documents))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                part = part.sort_by("doc_id")
                found = _paths(part["doc_id"].to_numpy(), part["text"], window, shared.value)
                if found:
                    anchor, doc, start, size, known, prints = found
                    ends = np.concatenate([[0], np.cumsum(np.where(known, 0, size * PRINT))]).astype(np.int32)
                    valid = pa.py_buffer(np.packbits(~known, bitorder="little"))
                    data = pa.Array.from_buffers(pa.binary(), len(size), [valid, pa.py_buffer(ends), pa.py_buffer(prints)])
                    yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(doc), pa.array(start), pa.array(size), data], ["anchor", "doc_id", "start", "edges", "prints"])

    rows = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(cut, "anchor long, doc_id long, start int, edges int, prints binary")


def repeated_edges(paths: DataFrame) -> DataFrame:
    """``doc_id, start, repeats``: bit i of ``repeats`` marks the edge at word ``start + i`` as a repeat."""
    met = paths.withColumn("met", F.count("*").over(Window.partitionBy("anchor"))).where("met > 1 OR prints IS NULL")
    every = F.when(F.col("prints").isNull(), F.array(F.lit(-1))).otherwise(F.sequence(F.lit(0), F.col("edges") - 1))
    edge = met.select("anchor", "doc_id", "start", "edges", F.explode(every).alias("i"), "prints").withColumn("print", F.expr(f"substring(prints, i * {PRINT} + 1, {PRINT})")).drop("prints")
    here = F.struct("doc_id", (F.col("start") + F.col("i")).alias("word"))
    origin = F.min(here).over(Window.partitionBy("anchor", "print"))
    later = edge.withColumn("later", here != origin).where("later OR i < 0")
    bit = F.expr("CASE WHEN i < 0 THEN shiftleft(1L, edges) - 1 ELSE shiftleft(1L, i) END")
    return later.groupBy("anchor", "doc_id", "start").agg(F.bit_or(bit).alias("repeats")).drop("anchor")


def without_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents with repeated passages cut from ``text``, plus ``n_words`` and ``n_removed``.

    A word goes if any window of ``window`` words over it also starts earlier: in a document of a
    smaller id, or further up in its own.  White space around what stays is left as it was.  Null texts
    stay null.  Rows without an id are left whole and are no source; rows that repeat an id and its
    text are one document.  Columns named ``n_words`` or ``n_removed`` are replaced.
    """
    documents = documents.drop("n_words", "n_removed")
    names = documents.columns
    longest = max(map(len, names))
    starts, repeats = "_starts".ljust(longest + 1, "_"), "_repeats".ljust(longest + 1, "_")  # longer than any column's name
    found = repeated_edges(word_paths(documents, window)).groupBy("doc_id").agg(
        F.collect_list("start").alias(starts), F.collect_list("repeats").alias(repeats))
    joined = documents.join(found, "doc_id", "left")
    bits = np.arange(PATH)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(part["text"])
                change = np.zeros(len(words.hashes) + window + PATH + 1, np.int32)
                rows = np.asarray(part[starts].value_lengths().fill_null(0), np.int64)
                start = np.repeat(words.first[:-1], rows) + part[starts].flatten().to_numpy()
                edge, at = np.nonzero((part[repeats].flatten().to_numpy()[:, None] >> bits) & 1)
                np.add.at(change, start[edge] + at, 1)
                np.add.at(change, start[edge] + at + window, -1)
                gone = np.cumsum(change)[: len(words.hashes)] > 0
                removed = np.add.reduceat(np.append(gone, False), words.first[:-1], dtype=np.int64) * (words.counts() > 0)
                texts = part["text"].to_pylist()
                for i in np.flatnonzero(removed):
                    texts[i] = _kept_text(words, gone, words.first[i], words.first[i + 1])
                columns = [pa.array(texts, pa.string()) if c == "text" else part[c] for c in names]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(words.counts()), pa.array(removed)], [*names, "n_words", "n_removed"])

    kinds = ", ".join(f"`{c}` {kind}" for c, kind in documents.dtypes)
    return joined.mapInArrow(cut, f"{kinds}, n_words long, n_removed long")


def _kept_text(words, gone: np.ndarray, a: int, b: int) -> str:
    """Text of words ``a:b`` without those that are gone; a run of kept words keeps its own spacing."""
    edge = np.flatnonzero(np.diff(np.concatenate([[True], gone[a:b], [True]]))) + a
    return " ".join(words.data[words.start[i] : words.end[j - 1]].tobytes().decode() for i, j in zip(edge[::2], edge[1::2], strict=True))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts and the digest of what is left of every document once repeats are gone."""
    left = without_repeats(read_corpus(spark, tables_dir, "documents").select("doc_id", "text"))
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), "")
    return left.select(F.col("doc_id").cast("long"), "n_words", "n_removed", F.sha2(F.array_join(words, " "), 256).alias("kept_sha256"))
