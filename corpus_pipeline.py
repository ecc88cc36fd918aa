"""Prepares a corpus for language-model training: filter, deduplicate, decontaminate, pack.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that the one before it kept.
Stages return the columns of the documents table; the last returns the packed pieces.  Run them with
``run``, which writes each stage's result and reads it back, so a lost executor repeats one stage
at most.
"""

from __future__ import annotations

import json
import os
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrate.llm.contamination import leaks
from viewrate.llm.near_duplicates import near_duplicates
from viewrate.llm.packing import pack_documents
from viewrate.llm.quality_rules import certified_cutoffs, judged, measured
from viewrate.llm.substrings import without_repeats
from viewrate.llm.tables import kept, read_corpus
from viewrate.session import new_run_dir

#: Documents that share so many per cent of their five-word runs are copies; at exactly that similarity
#: 3 pairs in 100,000 agree in fewer coordinates and are missed.
SIMILAR, MATCHES = 80, 16


def _with_ids(docs: DataFrame, *others: DataFrame) -> tuple[DataFrame, list[Column]]:
    """The documents, rows without an id under one of their own, and the columns as they came.

    Own ids follow the greatest one that any of the tables holds, so of two copies the one that came with an id is first.
    """
    missing = docs.where("doc_id IS NULL")
    if missing.isEmpty():
        return docs, [F.col(c) for c in docs.columns]
    greatest = [table.agg(F.max(F.col("doc_id").cast("long"))).first()[0] for table in (docs, *others)]
    top = max((i for i in greatest if i is not None), default=0)
    # Written once, so that a row keeps its number; the numbers of each partition follow those of the one before
    own = kept(missing.withColumn("doc_id", F.monotonically_increasing_id()))
    partition = F.shiftright("doc_id", 33).cast("int")
    sizes = dict(own.groupBy(partition).count().collect())
    firsts = [*accumulate((sizes.get(i, 0) for i in range(max(sizes))), initial=top + 1)]
    number = F.from_json(F.lit(json.dumps(firsts)), "array<long>")[partition] + F.col("doc_id").bitwiseAND(F.lit((1 << 33) - 1))
    rows = docs.where("doc_id IS NOT NULL").withColumn("doc_id", F.col("doc_id").cast("long")).unionByName(own.withColumn("doc_id", number))
    came = F.when(F.col("doc_id") <= top, F.col("doc_id")).cast(docs.schema["doc_id"].dataType).alias("doc_id")
    return rows, [came if c == "doc_id" else F.col(c) for c in docs.columns]


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    labels = read_corpus(spark, tables_dir, "labels")
    docs, columns = _with_ids(docs, labels)
    rows = measured(docs)
    failed = judged(rows, certified_cutoffs(rows, labels)).where("NOT kept")
    return docs.join(failed.select("doc_id").distinct(), "doc_id", "left_anti").select(columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates; of rows that repeat an id and its text, one."""
    docs, columns = _with_ids(docs)
    found = kept(near_duplicates(docs, SIMILAR, MATCHES).groupBy("doc_id").agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n")))
    left = docs.join(found.where("NOT kept").select("doc_id"), "doc_id", "left_anti")
    again = found.where("kept AND n > 1").select("doc_id")
    if not again.isEmpty():
        once = left.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
        left = left.join(again, "doc_id", "left_anti").unionByName(once)
    return left.select(columns)


def new_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; a document left without words goes."""
    docs, columns = _with_ids(docs)
    left = without_repeats(docs).where("n_words > n_removed OR n_removed = 0")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(columns)


def decontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    docs, columns = _with_ids(docs)
    found = leaks(docs, read_corpus(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token pieces in full sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", one_of_each),
    ("repeated passages", new_passages),
    ("benchmark decontamination", decontaminated),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the documents table through all stages."""
    docs, out = read_corpus(spark, tables_dir, "documents"), new_run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{out}/stage-{number}")
        docs = spark.read.parquet(f"{out}/stage-{number}")
    return docs
