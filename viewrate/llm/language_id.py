"""Language identification with multinomial naive Bayes over hashed character n-grams.

Fitting counts n-grams inside Spark tasks and adds the counts up per language and hash bucket.
The log-probability matrix (languages x buckets) is small and bounded, so it is broadcast, and each
task scores whole texts in numpy: every n-gram of a text picks its matrix row, and the rows of a
text are summed in one sweep over the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrate.llm.tables import read_corpus
from viewrate.llm.words import slices

#: n-gram lengths, hash buckets (a power of two), and the count added to each bucket.
LENGTHS, BUCKETS, SMOOTHING = (1, 2, 3), 1 << 15, 0.5
#: Labelled documents to learn from, per language, about.
LEARN_PER_LANGUAGE = 4_000
#: Characters of one text that are handled at once.
PIECE = 1 << 20
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """``matrix[bucket]`` holds the log probability of an n-gram bucket under each language."""

    languages: list[str]
    prior: np.ndarray
    matrix: np.ndarray


def ngram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of lower-cased texts, in text order, and where each text begins.

    Texts are set apart by a NUL, which opens the n-grams at a text's start as a space opens a word's.
    """
    joined = "".join(f"\0{t.lower()}" for t in texts)
    codes = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    begins = np.flatnonzero(codes == 0) if len(texts) == joined.count("\0") else np.cumsum([0, *(len(t.lower()) + 1 for t in texts[:-1])])
    found = np.empty((len(codes), len(LENGTHS)), np.uint32)
    rolled = np.zeros(len(codes), np.uint32)
    shift = np.uint32(32 - BUCKETS.bit_length() + 1)
    for at, n in enumerate(LENGTHS):  # the hash of n characters extends the one of n - 1 to the left
        earlier = np.zeros(len(codes), np.uint32)
        earlier[n - 1 :] = codes[: len(codes) - n + 1]
        for opening in range(n - 1):  # not into the text before
            earlier[np.minimum(begins + opening, len(codes) - 1)] = 0
        rolled = (rolled ^ earlier) * np.uint32(0x9E3779B1)
        rolled ^= rolled >> np.uint32(15)
        found[:, at] = (rolled * np.uint32(0x85EBCA6B)) >> shift
    return found, begins


def ngram_pieces(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``ngram_buckets`` of the texts, or of one long text a piece at a time."""
    if len(texts) > 1 or len(texts[0]) <= PIECE:
        yield ngram_buckets(texts)
        return
    text, before = texts[0].lower(), max(LENGTHS) - 1
    for at in range(0, len(text), PIECE):
        buckets, begins = ngram_buckets([text[max(0, at - before) : at + PIECE]])
        yield (buckets[1 + min(at, before) :] if at else buckets), begins  # what precedes the piece was counted with it


def sampled(wanted: int, held: dict[str, int]) -> Column:
    """Whether a document is among about ``wanted`` of its language, of which there are ``held``."""
    most = (1 << 63) - 1
    share = F.create_map(*[F.lit(x) for lang, n in held.items() for x in (lang, min(most, most * wanted // n))])
    return F.xxhash64("doc_id").bitwiseAND(F.lit(most)) <= share[F.col("lang")]


def fit(documents: DataFrame, per_language: int = LEARN_PER_LANGUAGE) -> LanguageModel:
    """Learn from the whole texts of about ``per_language`` labelled documents of each language.

    Rows without text or language teach nothing.  The documents are chosen by a hash of their id, so
    a rerun learns the same model.
    """
    labelled = documents.where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((BUCKETS, 0), np.float32))
    chosen = labelled.where(sampled(per_language, sizes)).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch):
                for buckets, begins in ngram_pieces(part["text"].to_pylist()):
                    for lang, own in zip(part["lang"].to_pylist(), np.split(buckets, begins[1:]), strict=True):
                        totals[lang] = totals.get(lang, 0) + np.bincount(own.ravel(), minlength=BUCKETS)
        for lang, total in totals.items():
            met = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(met)), pa.array(met.astype(np.int32)), pa.array(total[met])], ["lang", "bucket", "n"])

    counted = chosen.repartition(8).mapInArrow(count, "lang string, bucket int, n long")
    counts = np.zeros((BUCKETS, len(languages)))
    table = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    place = {lang: i for i, lang in enumerate(languages)}
    counts[table["bucket"].to_numpy(), [place[x] for x in table["lang"].to_pylist()]] = table["n"].to_numpy()
    smooth = counts + SMOOTHING
    prior = np.log(np.array([sizes[x] for x in languages], float) / sum(sizes.values()))
    return LanguageModel(languages, prior, np.log(smooth / smooth.sum(axis=0)).astype(np.float32))


def has_letter(text: str) -> bool:
    return text.upper() != text.lower() or any(map(str.isalpha, text))


def predict(documents: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns with ``lang_pred`` and its posterior probability ``score``.

    A text that is null or has no letter gets ``und`` with score 0, as every text does if nothing was
    learnt.  Repeated rows are predicted each.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for part in slices(batch):
                texts = [t or "" for t in part["text"].to_pylist()]
                best, sure = np.zeros(len(texts), int), np.zeros(len(texts))
                if known.languages:
                    total = np.tile(known.prior, (len(texts), 1))
                    for buckets, begins in ngram_pieces(texts):
                        summed = known.matrix[buckets[:, 0]]
                        for at in range(1, len(LENGTHS)):
                            summed += known.matrix[buckets[:, at]]
                        total += np.add.reduceat(summed, begins, axis=0, dtype=np.float64)
                    best = total.argmax(axis=1)
                    sure = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
                told = [bool(known.languages) and has_letter(t) for t in texts]
                named = [known.languages[b] if ok else UNKNOWN for b, ok in zip(best, told, strict=True)]
                yield pa.RecordBatch.from_arrays([*(part[c] for c in keep), pa.array(named), pa.array(np.where(told, sure, 0.0))], [*keep, "lang_pred", "score"])

    rows = documents.select(*keep, "text")
    kinds = ", ".join(f"`{c}` {kind}" for c, kind in rows.dtypes if c != "text")
    return rows.mapInArrow(score, f"{kinds}, lang_pred string, score double")


def held_out() -> Column:
    """A fixed quarter of all documents, by checksum of the id, that models never learn from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, from a model that saw no held-out document."""
    documents = read_corpus(spark, tables_dir, "documents").withColumn("held_out", held_out())
    model = fit(documents.where("NOT held_out"))
    return predict(documents.withColumn("doc_id", F.col("doc_id").cast("long")), model, ("doc_id", "held_out"))
