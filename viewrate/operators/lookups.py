"""Lookup tables: vocabularies (key -> local index) and historical rates (key -> rate).

Lookup files are ``key<TAB>value`` text.  Loader rules: lines are read in line order, split on
tab with trailing empty fields dropped; only lines with exactly two fields count; both fields are
trimmed; the first kept line for a key wins.  Vocabulary indices must run exactly 1..V per file.
Rate lines whose value is not a number, is NaN or is negative are dropped (and reported) before
duplicates are resolved.

The tables are long-form (``file, key, ...``) DataFrames, so one cached frame serves every
feature group, and fitting or updating them is an ordinary distributed aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrate.functions import keys as K
from viewrate.functions.text import file_base_name, java_trim, split_fields
from viewrate.operators import groups as G
from viewrate.operators.ranking import dense_rank_by

#: Bytes a looked-up row takes beside its text, for judging whether a table can be broadcast.
ROW_BYTES = 48


class LookupValidationError(ValueError):
    """A vocabulary file whose local indices are not exactly 1..V."""


def _two_field_lines(lookup_lines: DataFrame) -> DataFrame:
    fields = split_fields(F.coalesce(F.col("line"), F.lit("")))
    return (lookup_lines
            .withColumn("_fields", fields)
            .where(F.size("_fields") == 2)
            .select(file_base_name(F.col("file_name")).alias("file"), "line_no",
                    java_trim(F.get("_fields", 0)).alias("key"),
                    java_trim(F.get("_fields", 1)).alias("value_text")))


def is_rate_file(file_col: Column) -> Column:
    return file_col.endswith(G.RATE_FILE_SUFFIX)


def read_vocabulary(lookup_lines: DataFrame) -> DataFrame:
    """``file, key, local_index`` for every vocabulary file (first line per key wins)."""
    lines = _two_field_lines(lookup_lines).where(~is_rate_file(F.col("file")))
    return (lines.groupBy("file", "key")
            .agg(F.min_by(F.col("value_text").try_cast("int"), F.col("line_no")).alias("local_index")))


def _vocabulary_stats(vocabulary: DataFrame) -> DataFrame:
    return vocabulary.groupBy("file").agg(
        F.count("*").alias("keys"),
        F.count("local_index").alias("indexed"),
        F.countDistinct("local_index").alias("distinct_indices"),
        F.min("local_index").alias("min_index"),
        F.max("local_index").alias("max_index"),
        F.sum(F.octet_length("file") + F.octet_length("key") + ROW_BYTES).alias("bytes"))


def _check(stats: list) -> dict[str, int]:
    bad = [r for r in stats if not (r["indexed"] == r["keys"] == r["distinct_indices"]
                                    and r["min_index"] == 1 and r["max_index"] == r["keys"])]
    if bad:
        names = ", ".join(f"{r['file']} (keys={r['keys']}, indices {r['min_index']}..{r['max_index']})"
                          for r in bad)
        raise LookupValidationError(f"vocabulary indices are not exactly 1..V in: {names}")
    return {r["file"]: int(r["keys"]) for r in stats}


def validate_vocabulary(vocabulary: DataFrame) -> dict[str, int]:
    """Fail when any vocabulary file breaks the 1..V rule; else return the key count per file.
    One aggregate: at most one row per file reaches the driver."""
    return _check(_vocabulary_stats(vocabulary).collect())


def checked_sizes(vocabulary: DataFrame, rates: DataFrame,
                  validate: bool = True) -> tuple[dict[str, int], dict[str, int]]:
    """Keys per vocabulary file and bytes per lookup file, in one job (one row per file reaches the
    driver); vocabularies breaking the 1..V rule fail the load when ``validate``."""
    stats = _vocabulary_stats(vocabulary.unionByName(rates, allowMissingColumns=True)).collect()
    vocab_rows = [r for r in stats if not r["file"].endswith(G.RATE_FILE_SUFFIX)]
    vocab_sizes = _check(vocab_rows) if validate else {r["file"]: int(r["keys"]) for r in vocab_rows}
    return vocab_sizes, {r["file"]: int(r["bytes"]) for r in stats}


def _rate_lines(lookup_lines: DataFrame) -> DataFrame:
    rate = F.col("value_text").try_cast("double")
    usable = rate.isNotNull() & ~F.isnan(rate) & (rate >= 0)
    return (_two_field_lines(lookup_lines).where(is_rate_file(F.col("file")))
            .withColumn("rate", rate).withColumn("usable", usable))


def read_rate_table(lookup_lines: DataFrame) -> DataFrame:
    """``file, key, rate`` for every rate file; unusable rates are dropped before first-wins."""
    return (_rate_lines(lookup_lines).where("usable")
            .groupBy("file", "key")
            .agg(F.min_by("rate", "line_no").alias("rate")))


def rejected_rate_lines(lookup_lines: DataFrame) -> DataFrame:
    """Rate lines dropped at load: ``file, line_no, key, value_text, reason``."""
    reason = (F.when(F.col("rate").isNull(), "not_a_number")
              .when(F.isnan("rate"), "nan").otherwise("negative"))
    return (_rate_lines(lookup_lines).where(~F.col("usable"))
            .select("file", "line_no", "key", "value_text", reason.alias("reason"))
            .dropDuplicates(["file", "line_no"]))


# ---------------------------------------------------------------------------------------------
# Keys a group looks up for each impression, in long form: (file, key) per line, distinct per
# line.  Used to fit, extend and update lookup files from the log.

def _hour_columns(impressions: DataFrame, length_step: int) -> DataFrame:
    return impressions.withColumns({
        "hour_text": K.hour_of_day(F.col("ts_ms")).cast("string"),
        "length_key": K.length_key(F.col("creative_length"), length_step),
    })


def lookup_keys(impressions: DataFrame, files: list[str], length_step: int,
                keep: list[str] | None = None) -> DataFrame:
    """``file, key`` (plus ``keep`` columns) for every key a line looks up in each of ``files``.

    A file's keys come from the first group that reads it (the channel vocabulary takes channel
    values only).  A line contributes each of its keys once per file.
    """
    with_keys = _hour_columns(impressions, length_step)
    parts = []
    for file in files:
        g = G.first_reader(file)
        keys = g.key() if g.kind == G.MULTIHOT else F.array(g.key())
        parts.append(F.struct(F.lit(file).alias("file"), keys.alias("keys")))
    return (with_keys.select(*(keep or []), F.inline(F.array(*parts)))
            .select(*(keep or []), "file", F.explode(F.array_distinct("keys")).alias("key"))
            .where("key IS NOT NULL"))


def fit_lookup_tables(history: DataFrame, length_step: int) -> DataFrame:
    """Fit every lookup file from history lines: ``file, key, local_index, rate, impressions``.

    Vocabulary files number their keys 1..V in ascending code-point order; rate files hold the
    mean label per key.  Numbering uses a distributed range-bucketed rank, not a single-task
    window, so a file with billions of keys still spreads over the cluster.
    """
    files = G.VOCABULARY_FILES + G.RATE_FILES
    counted = (lookup_keys(history, files, length_step, keep=["label"])
               .groupBy("file", "key")
               .agg(F.count("*").alias("impressions"), F.avg("label").alias("rate")))
    is_rate = is_rate_file(F.col("file"))
    numbered = dense_rank_by(counted, ["file"], "key", "local_index")
    return numbered.select(
        "file", "key",
        F.when(is_rate, F.lit(None).cast("int")).otherwise(F.col("local_index").cast("int")).alias("local_index"),
        F.when(is_rate, F.col("rate")).otherwise(F.lit(None).cast("double")).alias("rate"),
        "impressions")


def fit_rates(history: DataFrame, files: list[str], length_step: int) -> DataFrame:
    """``file, key, rate`` of the named rate files: the mean label of the lines with that key."""
    return (lookup_keys(history, files, length_step, keep=["label"])
            .groupBy("file", "key").agg(F.avg("label").alias("rate")))


def is_text_key(key: Column) -> Column:
    """Whether a lookup file can hold ``key``: files are read by line and trimmed on loading."""
    return (key == java_trim(key)) & ~key.rlike("[\\t\\r\\n]")


def extend_vocabulary(vocabulary: DataFrame, impressions: DataFrame, length_step: int) -> DataFrame:
    """Existing keys keep their index; new keys seen in the log get V+1, V+2, ... in code-point
    order.  Output: ``file, key, local_index, is_new``."""
    seen = lookup_keys(impressions, G.VOCABULARY_FILES, length_step).distinct()
    new = seen.join(vocabulary.select("file", "key"), ["file", "key"], "left_anti")
    sizes = vocabulary.groupBy("file").agg(F.max("local_index").alias("size"))
    ranked = dense_rank_by(new, ["file"], "key", "new_rank")
    added = (ranked.join(sizes, "file", "left")
             .select("file", "key", (F.coalesce("size", F.lit(0)) + F.col("new_rank")).cast("int").alias("local_index"),
                     F.lit(True).alias("is_new")))
    kept = vocabulary.select("file", "key", "local_index", F.lit(False).alias("is_new"))
    return kept.unionByName(added)


def merge_rate_updates(old_rates: DataFrame, window: DataFrame, length_step: int) -> DataFrame:
    """Upsert rate files with the window's mean label per key: ``file, key, rate, source``."""
    fresh = fit_rates(window, G.RATE_FILES, length_step).withColumnRenamed("rate", "new_rate")
    merged = old_rates.join(fresh, ["file", "key"], "full_outer")
    source = (F.when(F.col("rate").isNotNull() & F.col("new_rate").isNotNull(), "updated")
              .when(F.col("new_rate").isNull(), "kept").otherwise("added"))
    return merged.select("file", "key", F.coalesce("new_rate", "rate").alias("rate"), source.alias("source"))
