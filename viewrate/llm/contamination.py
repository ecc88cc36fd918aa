"""Finds benchmark passages in documents, also where a few of their words were replaced.

A spaced seed hashes some words of an eight-word stretch and ignores the others.  The masks are
chosen so that any ``SPAN`` words with up to ``CHANGED`` replaced ones hold a seed that misses all of
them, and so does any shorter item with one replaced word.  Items under eight words are one seed.  Seeds of the benchmark and of the documents meet in a join; a fixed-size bitmap of the
benchmark's seeds goes to every task first, so hardly any other seed of the corpus is ever sent.
Each hit aligns a document with a benchmark item, and the words around it are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrate.llm.tables import kept, read_corpus
from viewrate.llm.words import GRAM, mix, same_text, slices, split_words

#: Words of an overlap that count as a leak, and how many of them may differ.
SPAN, CHANGED = 13, 2
#: Positions that each mask reads, and the least and greatest length of the items it looks for.
ANY = 1 << 62
MASKS = (
    ((0, 1, 2, 3, 6, 7), 8, ANY), ((0, 1, 3, 5, 6, 7), 8, ANY), ((2, 4, 5, 6, 7), 8, 9), ((0, 1, 2, 3, 4, 5), 8, 9),
    *((tuple(range(n)), n, n) for n in range(1, 8)),
)
#: Bits of the broadcast bitmap (8 MB).  More seeds only let more rows through to the join.
BITMAP = 1 << 26


def _seeds(texts: pa.Array, masks: list[int] | None) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per mask: its number, seed hashes, the text each lies in, and its first word there.

    Without ``masks`` the texts are items, and each is cut by the masks for its length.
    """
    words = split_words(texts)
    counts = words.counts()
    for number, (mask, least, most) in enumerate(MASKS):
        if masks is not None and number not in masks:
            continue
        at = np.flatnonzero(same_text(words.first, mask[-1] + 1))
        text = np.searchsorted(words.first, at, "right") - 1
        if masks is None:
            fits = (counts[text] >= least) & (counts[text] <= most)
            at, text = at[fits], text[fits]
        seed = np.full(len(at), number + 1, np.uint64)
        for offset in mask:
            seed = seed * GRAM + words.hashes[at + offset]
        yield number, mix(seed), text, at - words.first[text]


def _seed_table(rows: DataFrame, key: str, masks: list[int] | None = None, bitmap=None) -> DataFrame:
    """``seed, key, word, mask`` of a table's texts; with a bitmap only seeds that it may hold."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                for number, seed, text, word in _seeds(part["text"], masks):
                    if bitmap is not None:
                        bit = seed % np.uint64(BITMAP)
                        use = np.flatnonzero((bitmap.value[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1))
                        seed, text, word = seed[use], text[use], word[use]
                    if MASKS[number][1] == MASKS[number][2] and len(seed):  # a whole item: its first place in a text tells all
                        use = np.unique(np.stack([text.astype(np.uint64), seed]), axis=1, return_index=True)[1]
                        seed, text, word = seed[use], text[use], word[use]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(seed.view(np.int64)), part[key].take(pa.array(text)), pa.array(word), pa.array(np.full(len(seed), number, np.int32)),
                    ], ["seed", key, "word", "mask"])

    return rows.select(F.col(key).cast("long"), "text").mapInArrow(cut, f"seed long, {key} long, word long, mask int")


def _bitmap(seeds: DataFrame) -> np.ndarray:
    bit = F.pmod(F.conv(F.hex("seed"), 16, 10).cast("decimal(20,0)"), F.lit(BITMAP)).cast("long")
    cells = seeds.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("cell")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 AS int))")).alias("bits")).toArrow()
    bitmap = np.zeros(BITMAP // 64, np.uint64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return bitmap


def leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, word, words, agreeing``: the longest leak of each item in each document.

    ``word`` is where it begins in the document (from 0), ``words`` its length and ``agreeing`` how many of
    them are the item's own, in any case.  An item of 8 to 12 words leaks if all but one of its words
    are there, a shorter one only word for word.  Null and
    empty texts and rows without an id match nothing, repeated rows are found once.
    """
    documents = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.lower("text").alias("text"))
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), F.lower("text").alias("item")).distinct()
    wanted = kept(_seed_table(items.withColumnRenamed("item", "text"), "item_id"))
    bitmap = documents.sparkSession.sparkContext.broadcast(_bitmap(wanted))
    masks = [r.mask for r in wanted.select("mask").distinct().collect()]
    met = _seed_table(documents, "doc_id", masks, bitmap)
    aligned = met.join(wanted.withColumnRenamed("word", "item_word"), ["seed", "mask"]).select("doc_id", "item_id", (F.col("word") - F.col("item_word")).alias("shift")).distinct()
    hits = kept(aligned.join(items, "item_id").groupBy("doc_id", "item_id", "item").agg(F.collect_list("shift").alias("shifts")))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for part in slices(batch):
                text, item = split_words(part["text"]), split_words(part["item"])
                for i, shifts in enumerate(part["shifts"].to_pylist()):
                    words, wanted_words = (w.hashes[w.first[i] : w.first[i + 1]] for w in (text, item))
                    best = max(_overlap(words, wanted_words, shift) for shift in shifts)
                    if best[0]:
                        found.append((part["doc_id"][i].as_py(), part["item_id"][i].as_py(), -best[2], best[0], best[1]))
            columns = zip(*found, strict=True) if found else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "word", "words", "agreeing"])

    texts = documents.join(hits, "doc_id").mapInArrow(verify, "doc_id long, item_id long, word long, words long, agreeing long")
    return texts.distinct()


def _overlap(words: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Length, agreeing words and negated start of the longest leak with ``item`` laid at ``shift``."""
    a, b = max(0, -shift), min(len(item), len(words) - shift)
    same = words[a + shift : b + shift] == item[a:b]
    span = min(SPAN, len(item))
    if len(same) < span:
        return 0, 0, 0
    agreeing = np.convolve(same, np.ones(span, int), "valid")
    good = np.zeros(len(same) + 2, bool)
    for at in np.flatnonzero(agreeing >= span - CHANGED * span // SPAN):
        good[at + 1 : at + 1 + span] = True
    edge = np.flatnonzero(np.diff(good))
    return max(((int(j - i), int(same[i:j].sum()), -int(i + a + shift)) for i, j in zip(edge[::2], edge[1::2], strict=True)), default=(0, 0, 0))


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents hold."""
    return leaks(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark"))
