"""Token counts of documents without moving a single pre-token between machines.

Lengths (in tokens) of the most frequent pre-tokens go to every worker once, as one compact table.
A worker adds up looked-up lengths, encodes the pre-tokens that the table lacks and remembers them
in a cache of its own.  The table and the cache only save work: every count is exact.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrate.llm.tables import read_corpus
from viewrate.llm.tokens import PieceEncoder

#: Pre-tokens in the broadcast table (about 0.5 MB), learnt from so many documents of at most so many bytes.
FREQUENT, LEARN_ROWS, LEARN_BYTES = 50_000, 1_000, 65_536


def frequent_lengths(documents: DataFrame, content: str) -> tuple[bytes, bytes]:
    """The most frequent pre-tokens, joined by NUL, and their token counts, one byte each."""
    short = documents.where(F.octet_length("text") <= LEARN_BYTES).select("text").limit(LEARN_ROWS)
    encoder, seen = PieceEncoder(content, len), Counter()
    for row in short.toLocalIterator():
        if encoder.search:
            seen.update(encoder.search(row.text))
    pieces = [p for p, _ in seen.most_common(FREQUENT) if "\0" not in p and p not in encoder.special]
    lengths = [encoder.pieces[p] for p in pieces]
    small = [(p, n) for p, n in zip(pieces, lengths, strict=True) if n < 256]
    return "\0".join(p for p, _ in small).encode(), bytes(n for _, n in small)


@lru_cache(maxsize=2)
def _counter(content: str, pieces: bytes, lengths: bytes) -> PieceEncoder:
    return PieceEncoder(content, len, dict(zip(pieces.decode().split("\0"), lengths, strict=False)) if lengths else {})


def count_tokens(documents: DataFrame, tokenizer_json: str, limit: int = 512) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every document's whole text.

    A null or empty text has no bytes and no tokens.  Repeated rows are counted each; other columns
    are ignored.  ``tokenizer_json`` is a tokenizer file's path on the machine that starts the job.
    """
    with open(tokenizer_json, encoding="utf-8") as file:
        content = file.read()
    shared = documents.sparkSession.sparkContext.broadcast((content, *frequent_lengths(documents, content)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _counter(*shared.value)
        for batch in batches:
            tokens = [sum(encode(t)) if t else 0 for t in (x.as_py() for x in batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(tokens, pa.int64()), pa.array(np.array(tokens, np.int64) > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of the documents table under the 50k byte-level vocabulary in ``TOKENIZER_DIR``."""
    return count_tokens(read_corpus(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
