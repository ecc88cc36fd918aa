"""Ranking, calibration and threshold metrics over scored rows (``score``, ``label``).

Label 1.0 is positive; any other label is negative.  Everything is an aggregation: ROC area and
the threshold curves first collapse rows to one per distinct score, then take running sums with
the range-bucketed helper of ``viewrate.operators.ranking`` -- no single-task window even when a
run holds a third of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrate.functions.text import split_fields
from viewrate.operators.ranking import running_totals

# Fixed low thresholds of the confusion sweep: 0.001 to 0.061 by 0.005, then 0.1.
SWEEP_THRESHOLDS = [0.001, 0.006, 0.011, 0.016, 0.021, 0.026, 0.031, 0.036, 0.041, 0.046, 0.051,
                    0.056, 0.061, 0.1]
QUANTILE_LEVELS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def is_positive(label: Column) -> Column:
    return F.coalesce(label == 1.0, F.lit(False))


def prediction_lines(pred_lines: DataFrame) -> DataFrame:
    """Parse ``slot⇥client⇥score⇥label`` prediction lines:
    ``run, file_name, line_no, slot_id, client_type, score, label, line``.
    The run is the folder of the file (between ``pred/`` and the last ``/``)."""
    fields = split_fields(F.col("line"))
    return pred_lines.select(
        F.regexp_extract("file_name", r"^(?:.*/)?pred/(.*)/[^/]*$", 1).alias("run"),
        "file_name", "line_no",
        F.get(fields, 0).alias("slot_id"), F.get(fields, 1).alias("client_type"),
        F.get(fields, 2).try_cast("double").alias("score"),
        F.get(fields, 3).try_cast("double").alias("label"), "line")


def score_counts(scored: DataFrame, group_cols: list[str]) -> DataFrame:
    """One row per group and distinct score: positives, negatives."""
    return (scored.groupBy(*group_cols, "score")
            .agg(F.count_if(is_positive(F.col("label"))).alias("pos"),
                 F.count_if(~is_positive(F.col("label"))).alias("neg")))


def auc(scored: DataFrame, group_cols: list[str]) -> DataFrame:
    """Exact ROC area per group, ties counting half; NULL when a class is missing.
    Columns: ``group_cols, lines, positives, negatives, auc``."""
    return area_of_counts(score_counts(scored, group_cols), group_cols)


def area_of_counts(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """``auc`` from the positives and negatives (``pos``, ``neg``) of every distinct score."""
    below = running_totals(counts, group_cols, "score", {"neg_below": F.col("neg")})
    totals = below.groupBy(*group_cols).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
        F.sum(F.col("pos").cast("double") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("wins"))
    # As doubles: the product of two counts leaves the range of a long at a few billion lines.
    pairs = F.col("positives").cast("double") * F.col("negatives")
    return totals.select(*group_cols, (F.col("positives") + F.col("negatives")).alias("lines"),
                         "positives", "negatives",
                         F.when(pairs > 0, F.col("wins") / pairs).alias("auc"))


def calibration(scored: DataFrame, group_cols: list[str]) -> DataFrame:
    """``lines, mae, avg_vtr, avg_label`` per group."""
    return scored.groupBy(*group_cols).agg(
        F.count("*").alias("lines"),
        F.avg(F.abs(F.col("score") - F.col("label"))).alias("mae"),
        F.avg("score").alias("avg_vtr"), F.avg("label").alias("avg_label"))


def report(scored: DataFrame, group_cols: list[str]) -> DataFrame:
    """``group_cols, lines, auc, mae, avg_vtr, avg_label``."""
    a = auc(scored, group_cols).select(*group_cols, "auc")
    return calibration(scored, group_cols).join(a, group_cols, "left").select(
        *group_cols, "lines", "auc", "mae", "avg_vtr", "avg_label")


def report_lines(report_df: DataFrame, group_cols: list[str]) -> DataFrame:
    """The report as ``name:value`` text lines (auc, mae, avg_vtr, avg_label) per group."""
    names = ["auc", "mae", "avg_vtr", "avg_label"]
    long = report_df.unpivot(group_cols, names, "name", "value")
    return long.select(*group_cols, "name",
                       F.concat(F.col("name"), F.lit(":"),
                                F.coalesce(F.col("value").cast("string"), F.lit("NaN"))).alias("line"))


def threshold_confusion(scored: DataFrame, group_cols: list[str],
                        thresholds: list[float] = SWEEP_THRESHOLDS) -> DataFrame:
    """Confusion counts at each threshold (``score >= t`` predicts positive), in one pass.
    Columns: ``group_cols, threshold, tp, fp, tn, fn, precision, npv``."""
    pos, neg = is_positive(F.col("label")), ~is_positive(F.col("label"))
    aggs = [F.count_if(pos).alias("P"), F.count_if(neg).alias("N")]
    for j, t in enumerate(thresholds):
        hit = F.col("score") >= F.lit(t)
        aggs += [F.count_if(hit & pos).alias(f"tp{j}"), F.count_if(hit & neg).alias(f"fp{j}")]
    wide = scored.groupBy(*group_cols).agg(*aggs)
    per = F.array(*[F.struct(F.lit(t).alias("threshold"), F.col(f"tp{j}").alias("tp"),
                             F.col(f"fp{j}").alias("fp")) for j, t in enumerate(thresholds)])
    long = wide.select(*group_cols, "P", "N", F.inline(per))
    tn, fn = F.col("N") - F.col("fp"), F.col("P") - F.col("tp")
    return long.select(
        *group_cols, "threshold", "tp", "fp", tn.alias("tn"), fn.alias("fn"),
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).cast("double").alias("precision"),
        F.try_divide(tn, tn + fn).cast("double").alias("npv"))


def threshold_curves(scored: DataFrame, group_cols: list[str]) -> DataFrame:
    """Precision, recall and F1 taking each distinct score as the threshold, plus ``point_no``
    (the score's position in descending order).
    Columns: ``group_cols, threshold, tp, fp, precision, recall, f1, point_no``."""
    counts = score_counts(scored, group_cols)
    below = running_totals(counts, group_cols, "score",
                           {"pos_below": F.col("pos"), "neg_below": F.col("neg"),
                            "scores_below": F.lit(1).cast("long")})
    totals = counts.groupBy(*group_cols).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"),
                                             F.count("*").alias("n_scores"))
    joined = below.join(totals, group_cols)
    tp = F.col("P") - F.col("pos_below")
    fp = F.col("N") - F.col("neg_below")
    p = F.col("P")
    return joined.select(
        *group_cols, F.col("score").alias("threshold"), tp.alias("tp"), fp.alias("fp"),
        F.try_divide(tp, tp + fp).cast("double").alias("precision"),
        F.when(p > 0, tp / p).alias("recall"),
        F.when(p > 0, 2 * tp / (tp + fp + p)).alias("f1"),
        (F.col("n_scores") - F.col("scores_below")).cast("int").alias("point_no"))


def classification_error(scored: DataFrame, group_cols: list[str], cut: float = 0.5) -> DataFrame:
    """Hard predictions (``score >= cut`` is 1.0): total, errors, error rate, TP and FP."""
    hard = F.when(F.col("score") >= cut, F.lit(1.0)).otherwise(F.lit(0.0))
    return (scored.withColumn("hard", hard).groupBy(*group_cols)
            .agg(F.count("*").alias("total"),
                 F.count_if(F.col("hard") != F.col("label")).alias("errors"),
                 F.count_if((F.col("hard") == 1.0) & is_positive(F.col("label"))).alias("tp"),
                 F.count_if((F.col("hard") == 1.0) & ~is_positive(F.col("label"))).alias("fp"))
            .select(*group_cols, "total", "errors", (F.col("errors") / F.col("total")).alias("error_rate"),
                    "tp", "fp"))


def calibration_by_decile(scored: DataFrame, group_cols: list[str]) -> DataFrame:
    bucket = F.least(F.floor(F.col("score") * 10), F.lit(9)).cast("int")
    return (scored.groupBy(*group_cols, bucket.alias("bucket"))
            .agg(F.count("*").alias("lines"), F.avg("score").alias("avg_score"),
                 F.avg("label").alias("avg_label")))


def score_quantiles(scored: DataFrame, group_cols: list[str],
                    levels: list[float] = QUANTILE_LEVELS, accuracy: int = 10_000) -> DataFrame:
    """Approximate score percentiles (rank error at most lines / accuracy); values are scores."""
    q = scored.groupBy(*group_cols).agg(
        F.percentile_approx("score", levels, accuracy).alias("scores"))
    return q.select(*group_cols, F.inline(F.arrays_zip(
        F.array(*[F.lit(x) for x in levels]).alias("q"), F.col("scores").alias("score"))))


def log_loss_sum(margins: DataFrame, group_cols: list[str]) -> DataFrame:
    """Sum (not mean) of logistic loss on margin ``m``: max(m,0) + ln(1+e^-|m|) - label*m."""
    m = F.col("margin")
    loss = F.greatest(m, F.lit(0.0)) + F.log1p(F.exp(-F.abs(m))) - F.col("label") * m
    return margins.groupBy(*group_cols).agg(F.count("*").alias("lines"), F.sum(loss).alias("loss_sum"))
