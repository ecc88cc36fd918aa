"""Evaluation jobs over earlier scoring runs' output (``prediction_files``), one run per folder."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewrate.operators import metrics as M
from viewrate.operators.ranking import running_totals
from viewrate.plans.context import Workload
from viewrate.sources import files

RUN = ["run"]
#: Scores that ``sort_by_score`` may broadcast.
COMMON_SCORES = 1000

# DuckDB statement of the prediction-line rules and exact ROC area, shared by the SQL below.
PREDICTIONS_SQL = r"""
p AS (SELECT regexp_extract(file_name, '^(?:.*/)?pred/(.*)/[^/]*$', 1) AS run, file_name, line_no,
             string_split(regexp_replace(line, '\t+\z', ''), chr(9)) AS f FROM prediction_files),
q AS (SELECT run, file_name, line_no, f[1] AS slot_id, f[2] AS client_type,
             TRY_CAST(f[3] AS DOUBLE) AS score, TRY_CAST(f[4] AS DOUBLE) AS label FROM p),
g AS (SELECT run, score, count(*) FILTER (WHERE coalesce(label = 1.0, false)) AS pos,
             count(*) FILTER (WHERE NOT coalesce(label = 1.0, false)) AS neg
      FROM q GROUP BY run, score),
c AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY run ORDER BY score
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below,
             coalesce(sum(pos) OVER (PARTITION BY run ORDER BY score
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pos_below,
             sum(pos) OVER (PARTITION BY run) AS P, sum(neg) OVER (PARTITION BY run) AS N
      FROM g),
a AS (SELECT run, CASE WHEN sum(pos) * sum(neg) > 0
                       THEN sum(pos * (neg_below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
      FROM c GROUP BY run)"""

METRICS_REPORT_SQL = "WITH " + PREDICTIONS_SQL + """
SELECT run, count(*) AS lines, any_value(a.auc) AS auc, avg(abs(score - label)) AS mae,
       avg(score) AS avg_vtr, avg(label) AS avg_label
FROM q JOIN a USING (run) GROUP BY run"""

THRESHOLD_CONFUSION_SQL = "WITH " + PREDICTIONS_SQL + """,
t AS (SELECT unnest([0.001, 0.006, 0.011, 0.016, 0.021, 0.026, 0.031, 0.036, 0.041, 0.046, 0.051,
                     0.056, 0.061, 0.1]::DOUBLE[]) AS threshold),
k AS (SELECT run, threshold,
             count(*) FILTER (WHERE score >= threshold AND label = 1.0) AS tp,
             count(*) FILTER (WHERE score >= threshold AND NOT label = 1.0) AS fp,
             count(*) FILTER (WHERE NOT score >= threshold AND NOT label = 1.0) AS tn,
             count(*) FILTER (WHERE NOT score >= threshold AND label = 1.0) AS fn
      FROM q, t GROUP BY run, threshold)
SELECT run, threshold, tp, fp, tn, fn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tn + fn > 0 THEN tn / (tn + fn) END AS npv
FROM k"""

CLASSIFICATION_ERROR_SQL = "WITH " + PREDICTIONS_SQL + """,
h AS (SELECT run, label, CASE WHEN score >= 0.5 THEN 1.0 ELSE 0.0 END AS hard FROM q)
SELECT run, count(*) AS total, count(*) FILTER (WHERE hard <> label) AS errors,
       count(*) FILTER (WHERE hard <> label) / count(*) AS error_rate,
       count(*) FILTER (WHERE hard = 1.0 AND label = 1.0) AS tp,
       count(*) FILTER (WHERE hard = 1.0 AND label <> 1.0) AS fp
FROM h GROUP BY run"""

THRESHOLD_CURVES_SQL = "WITH " + PREDICTIONS_SQL + """
SELECT run, score AS threshold, (P - pos_below) / ((P - pos_below) + (N - neg_below)) AS precision,
       CASE WHEN P > 0 THEN (P - pos_below) / P END AS recall,
       CASE WHEN P > 0 THEN 2 * (P - pos_below) / ((P - pos_below) + (N - neg_below) + P) END AS f1
FROM c"""

PR_CURVE_SQL = "WITH " + PREDICTIONS_SQL + """
SELECT run, CAST(0 AS INT) AS point_no, 0.0 AS recall, 1.0 AS precision FROM q GROUP BY run
UNION ALL
SELECT run, CAST(row_number() OVER (PARTITION BY run ORDER BY score DESC) AS INT) AS point_no,
       CASE WHEN P > 0 THEN (P - pos_below) / P END AS recall,
       (P - pos_below) / ((P - pos_below) + (N - neg_below)) AS precision
FROM c"""

AUC_BY_SLOT_SQL = "WITH " + PREDICTIONS_SQL.replace("GROUP BY run, score", "GROUP BY run, slot_id, score").replace(
    "g AS (SELECT run, score,", "g AS (SELECT run, slot_id, score,").replace(
    "PARTITION BY run ORDER BY", "PARTITION BY run, slot_id ORDER BY").replace(
    "PARTITION BY run)", "PARTITION BY run, slot_id)").replace(
    "a AS (SELECT run, CASE", "a AS (SELECT run, slot_id, sum(pos) + sum(neg) AS lines, sum(pos) AS positives, CASE").replace(
    "FROM c GROUP BY run)", "FROM c GROUP BY run, slot_id)") + """
SELECT run, slot_id, lines, positives, auc FROM a"""

CALIBRATION_BY_DECILE_SQL = "WITH " + PREDICTIONS_SQL + """
SELECT run, CAST(least(floor(score * 10), 9) AS INT) AS bucket, count(*) AS lines,
       avg(score) AS avg_score, avg(label) AS avg_label
FROM q GROUP BY ALL"""

SORT_BY_SCORE_SQL = "WITH " + PREDICTIONS_SQL + """
SELECT run, file_name, line_no, score, rank() OVER (PARTITION BY run ORDER BY score) AS rank FROM q"""


def scored_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every earlier scoring run, parsed."""
    return M.prediction_lines(Workload(spark, tables_dir).table("prediction_files"))


def metrics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC area, mean absolute error, mean score and mean label per run; also written as
    ``name:value`` report lines, one folder per run."""
    w = Workload(spark, tables_dir)
    out = w.run_dir("metrics_report")
    M.report(scored_runs(spark, tables_dir), RUN).write.parquet(out + "/table")
    table = spark.read.parquet(out + "/table")
    files.write_text(M.report_lines(table, RUN).coalesce(1), "line", out + "/report", partition_by=RUN)
    return table


def threshold_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts, precision and negative predictive value at the fixed low thresholds."""
    return M.threshold_confusion(scored_runs(spark, tables_dir), RUN)


def classification_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error rate, true and false positives of hard predictions (score >= 0.5) per run."""
    return M.classification_error(scored_runs(spark, tables_dir), RUN)


def threshold_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 at every distinct score of each run."""
    return M.threshold_curves(scored_runs(spark, tables_dir), RUN).select(
        "run", "threshold", "precision", "recall", "f1")


def pr_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's precision-recall curve from (recall 0, precision 1), by descending score."""
    curves = M.threshold_curves(scored_runs(spark, tables_dir), RUN)
    points = curves.select("run", "point_no", "recall", "precision")
    starts = curves.select("run").distinct().select(
        "run", F.lit(0).alias("point_no"), F.lit(0.0).alias("recall"), F.lit(1.0).alias("precision"))
    return starts.unionByName(points)


def auc_by_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC area per run and ad slot."""
    return M.auc(scored_runs(spark, tables_dir), ["run", "slot_id"]).select(
        "run", "slot_id", "lines", "positives", "auc")


def calibration_by_decile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score against observed view-through per score decile of each run."""
    return M.calibration_by_decile(scored_runs(spark, tables_dir), RUN)


def approx_auc_binned(spark: SparkSession, tables_dir: str, bins: int = 1000) -> DataFrame:
    """ROC area per run from at most ``bins`` score bins of about equally many lines; scores of one
    bin count as ties.  All runs are binned in one pass."""
    scored = scored_runs(spark, tables_dir).where(F.col("score").isNotNull())
    counts = M.score_counts(scored, RUN)
    below = running_totals(counts, RUN, "score", {"lines_below": F.col("pos") + F.col("neg")})
    lines = counts.groupBy(*RUN).agg(F.sum(F.col("pos") + F.col("neg")).alias("lines"))
    binned = (below.join(F.broadcast(lines), RUN)
              .groupBy(*RUN, F.floor(F.col("lines_below") * F.lit(float(bins)) / F.col("lines")).alias("bin"))
              .agg(F.sum("pos").cast("double").alias("pos"), F.sum("neg").cast("double").alias("neg")))
    lower = Window.partitionBy(*RUN).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    wins = F.col("pos") * (F.coalesce(F.sum("neg").over(lower), F.lit(0.0)) + F.col("neg") / 2)
    areas = binned.withColumn("wins", wins).groupBy(*RUN).agg(
        F.sum("wins").alias("wins"), (F.sum("pos") * F.sum("neg")).alias("pairs"))
    return areas.select(*RUN, F.when(F.col("pairs") > 0, F.col("wins") / F.col("pairs")).alias("auc"))


def score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate score percentiles of each run, for drift monitoring."""
    return M.score_quantiles(scored_runs(spark, tables_dir), RUN)


def sort_by_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's lines ranked by ascending score (ties share a rank); the lines are also
    written per run, globally sorted by score."""
    w = Workload(spark, tables_dir)
    lines = scored_runs(spark, tables_dir)
    counts = lines.groupBy("run", "score").agg(F.count("*").alias("n"))
    ranks = running_totals(counts, RUN, "score", {"lines_below": F.col("n")}).select(
        "run", "score", "n", (F.col("lines_below") + 1).cast("long").alias("rank"))
    # A run of hard predictions has two scores.  Scores that hold a thousandth of all lines are at most
    # a thousand, so they are broadcast and their lines never meet in one partition.
    total = counts.agg(F.sum("n")).first()[0] or 0
    common = F.broadcast(ranks.where(F.col("n") * COMMON_SCORES >= total))
    ranked = lines.join(common, ["run", "score"]).unionByName(
        lines.join(common, ["run", "score"], "left_anti").join(ranks, ["run", "score"]))
    out = w.run_dir("sort_by_score")
    # The line key breaks ties, so a run whose lines share a few scores still spreads over ranges.
    order = ["run", "score", "file_name", "line_no"]
    (lines.repartitionByRange(*order).sortWithinPartitions(*order)
     .select("run", F.col("line").alias("value")).write.partitionBy("run").text(out + "/sorted"))
    return ranked.select("run", "file_name", "line_no", "score", "rank")


def calibrate_scores(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Calibrated view-through probabilities: ``run, score, lines, avg_label, calibrated`` for every distinct
    score of each run.

    ``calibrated`` never falls as the score rises and is as close to the labels (least squares) as that
    allows.  Each run's fit is saved under ``out/models`` for ``calibrated_scores``.  Lines without a numeric score or label
    are left out.

    Lines are added up by score before fitting.  The fit pools neighbouring scores in every partition, and
    only pools whose mean labels rise reach the driver: for n lines with labels 0 and 1 at most about
    n^(2/3) a partition, as rising fractions need ever larger pools."""
    out = out or Workload(spark, tables_dir).run_dir("calibrate_scores")
    usable = scored_runs(spark, tables_dir).where("score IS NOT NULL AND label IS NOT NULL AND NOT isnan(score)")
    (usable.groupBy("run", "score").agg(F.count("*").alias("lines"), F.avg("label").alias("avg_label"))
     .repartitionByRange("run", "score").write.parquet(out + "/scores"))
    scores = spark.read.parquet(out + "/scores")
    empty = scores.limit(0).withColumn("calibrated", F.lit(0.0))
    empty.write.parquet(out + "/table")
    for run in sorted(r["run"] for r in scores.select("run").distinct().collect()):
        own = scores.where(F.col("run") == run).withColumn("weight", F.col("lines").cast("double"))
        model = IsotonicRegression(featuresCol="score", labelCol="avg_label", weightCol="weight", predictionCol="calibrated").fit(own)
        model.write().save(calibration_path(out, run))
        model.transform(own).drop("weight").write.mode("append").parquet(out + "/table")
    return spark.read.parquet(out + "/table")


def calibration_path(out: str, run: str) -> str:
    """Where ``calibrate_scores`` saves the fit of ``run``; any text can name a run."""
    return f"{out}/models/run={quote(run, safe='')}"


def calibrated_scores(scored: DataFrame, out: str, run: str) -> DataFrame:
    """Add ``calibrated`` to newly scored lines (``score``) by the saved fit of ``run``.  Between two known
    scores it is interpolated; beyond the last ones it stays level."""
    return IsotonicRegressionModel.load(calibration_path(out, run)).transform(scored)
