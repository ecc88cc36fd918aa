"""Quality rules whose thresholds come with a guarantee on the good documents they reject.

Every rule compares a measure of the text (symbols a word, share of shouted words, repetition) with
a cutoff.  Labelled documents act as a holdout.  In each stratum (language) and for each rule,
cutoffs are tested from the most lenient to the strictest: the exact binomial probability of
seeing so few rejected good documents, if the true share were above the allowed one, must
stay below the error level divided by all strata and rules tested.  The first cutoff that fails
ends the sequence, so the order costs no further correction.  Of the cutoffs that passed, the one
with the best balance of bad against good documents rejected is used, or none if that gains
nothing.  Everything is DataFrame expressions, the binomial tail included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewrate.llm.tables import kept, read_corpus

#: Good documents of a stratum that all rules together may reject, and the chance that any stratum exceeds it.
ALLOWED, ERROR = 0.05, 0.05
#: Cutoffs of each rule from lenient to strict; a document above the cutoff is rejected.
RULES = {
    "symbols": [8.0, 4.0, 2.0, 1.5, 1.0, 0.7, 0.5, 0.3, 0.2, 0.1],
    "shouted": [0.95, 0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2],
    "repeated": [0.9, 0.7, 0.5, 0.4, 0.3, 0.2, 0.15, 0.1],
}
#: Words that must make up a text, the share (in percent) of repeated words it may have, words in a window.
LEAST_WORDS, MOST_REPEATED, WINDOW = 10, 20, 5

SPACE, WORD = r"[\x20\x09-\x0D]+", r"[^\x20\x09-\x0D]"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measured(documents: DataFrame, stratum: str = "lang") -> DataFrame:
    """``doc_id``, the stratum and the counts that the rules need, of every document (null text: no words).

    The counts are written to the checkpoint folder, so that texts are read once and no later filter
    is pushed into the expressions that count.
    """
    documents = documents.select(F.col("doc_id").cast("long"), stratum, "text")
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    frame = documents.withColumns({"_words": F.array_remove(F.split(text, SPACE), ""), "_lines": lines})
    frame = frame.withColumns({"_hashes": F.transform("_words", lambda w: F.xxhash64(w)), "_joined": F.array_join("_words", "")})
    frame = frame.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length("_joined").cast("long"),
        "n_symbols": F.length(F.regexp_replace("_joined", r"[^#*$%&|<>]+", "")).cast("long"),
        "n_shouted": F.size(F.filter("_words", lambda w: (F.upper(w) == w) & (F.lower(w) != w))).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_grams": F.when(F.size("_words") > WINDOW, F.transform(
            F.sequence(F.lit(0), F.size("_words") - WINDOW), lambda i: F.xxhash64(*[F.get("_hashes", i + k) for k in range(WINDOW)]))),
    }).drop("_words", "_lines", "_hashes", "_joined")
    return kept(_repeated_words(frame.drop("text")))


def _repeated_words(frame: DataFrame) -> DataFrame:
    """``n_repeat_words``: words in any window that the text holds twice or more."""
    some = F.size("_grams") > F.size(F.array_distinct("_grams"))
    frame = frame.withColumn("_sorted", F.when(some, F.sort_array(F.transform("_grams", lambda g, i: F.struct(g.alias("g"), i.alias("i")))))).drop("_grams")
    twice = F.filter(F.transform("_sorted", lambda x, j: F.when(
        x["g"].eqNullSafe(F.get("_sorted", j - 1)["g"]) | x["g"].eqNullSafe(F.get("_sorted", j + 1)["g"]), x["i"])), lambda i: i.isNotNull())
    frame = frame.withColumn("_starts", F.sort_array(twice)).drop("_sorted")
    covered = F.transform("_starts", lambda at, j: F.least(F.lit(WINDOW), F.coalesce(F.get("_starts", j + 1) - at, F.lit(WINDOW))))
    return frame.withColumn("n_repeat_words", F.coalesce(F.aggregate(covered, F.lit(0), lambda total, n: total + n), F.lit(0)).cast("long")).drop("_starts")


def base_failed() -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def rule_values() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {"symbols": F.col("n_symbols") / words, "shouted": F.col("n_shouted") / words, "repeated": F.col("n_repeat_words") / words}


def binomial_tail(seen: Column, n: Column, share: float) -> Column:
    """P(X <= seen) for X ~ Binomial(n, share), exact where ``seen`` lies below the mean, else 1.

    The largest term is computed in logarithms and the smaller ones as shrinking multiples of it.
    """
    log_top = F.aggregate(
        F.when(seen > 0, F.sequence(F.lit(1).cast("long"), seen)).otherwise(F.array().cast("array<bigint>")),
        seen * F.log(F.lit(share)) + (n - seen) * F.log(F.lit(1 - share)), lambda total, j: total + F.log((n - j + 1) / j))
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))
    odds = (1 - share) / share

    def add(so_far: Column, j: Column) -> Column:
        term = so_far["term"] * (seen - j) * F.lit(odds) / (n - seen + j + 1)
        return F.struct(term.alias("term"), (so_far["total"] + term).alias("total"))

    below = F.when(seen > 0, F.sequence(F.lit(0).cast("long"), seen - 1)).otherwise(F.array().cast("array<bigint>"))
    tail = F.exp(log_top) * F.aggregate(below, start, add, lambda s: s["total"])
    return F.when(seen >= n * F.lit(share), F.lit(1.0)).otherwise(tail)


def certified_cutoffs(rows: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """``stratum, rule, cutoff``: the cutoffs in force, from measured rows and ``doc_id, quality`` labels.

    Only labelled rows that pass the base rules count.  A stratum with too few good documents to
    certify a rule gets no cutoff for it, and so loses nothing to it.
    """
    marks = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    # The first cutoff that a row exceeds, per rule (past the end: none); counts per such step are all that moves on
    first = F.array(*[F.struct(F.lit(r).alias("rule"), sum((v <= c).cast("int") for c in RULES[r]).alias("step")) for r, v in rule_values().items()])
    held = rows.where(~base_failed()).select("doc_id", F.coalesce(stratum, F.lit("")).alias("stratum"), first.alias("first")).join(marks, "doc_id")
    counts = kept(held.select("stratum", "quality", F.inline("first")).groupBy("stratum", "rule", "step").agg(
        F.sum("quality").alias("lost"), F.sum(1 - F.col("quality")).alias("caught")))
    strata = counts.where(F.col("rule") == next(iter(RULES))).groupBy("stratum").agg(F.sum("lost").alias("good"))
    strata = strata.withColumn("level", F.lit(ERROR / len(RULES)) / F.count("*").over(Window.partitionBy(F.lit(1))))
    grid = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(i).alias("step"), F.lit(c).alias("cutoff")) for r, cuts in RULES.items() for i, c in enumerate(cuts)])
    order = Window.partitionBy("stratum", "rule").orderBy("step")
    best = Window.partitionBy("stratum", "rule").orderBy(F.desc(F.col("caught") - F.col("lost")), "step")
    tests = strata.select("*", F.inline(grid)).join(counts, ["stratum", "rule", "step"], "left").withColumns({n: F.coalesce(F.sum(n).over(order), F.lit(0)) for n in ("lost", "caught")})
    passed = tests.withColumn("passed", binomial_tail(F.col("lost"), F.col("good"), ALLOWED / len(RULES)) <= F.col("level"))
    return (
        passed.withColumn("held", F.min(F.col("passed").cast("int")).over(order) == 1).where("held AND caught > lost")
        .withColumn("rank", F.row_number().over(best)).where("rank = 1").select("stratum", "rule", "cutoff"))


def judged(rows: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Measured rows with ``base_failed`` and ``kept``."""
    wide = cutoffs.groupBy("stratum").agg(*[F.max(F.when(F.col("rule") == r, F.col("cutoff"))).alias(f"_{r}") for r in RULES])
    over = F.lit(False)
    for r, value in rule_values().items():
        over = over | F.coalesce(value > F.col(f"_{r}"), F.lit(False))
    same = F.coalesce(F.col(stratum), F.lit("")) == F.col("stratum")
    joined = rows.join(F.broadcast(wide), same, "left").withColumn("base_failed", base_failed())
    return joined.withColumn("kept", ~F.col("base_failed") & ~over).drop("stratum", *[f"_{r}" for r in RULES])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts and verdict of every document, under cutoffs certified per language.

    Null and empty texts have no words and fail the base rules; repeated rows are judged each.
    """
    rows = measured(read_corpus(spark, tables_dir, "documents"))
    cutoffs = certified_cutoffs(rows, read_corpus(spark, tables_dir, "labels"))
    return judged(rows, cutoffs).select("doc_id", *MEASURES, "base_failed", "kept", "n_shouted", "lang")
