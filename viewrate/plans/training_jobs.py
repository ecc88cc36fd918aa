"""Training jobs: encode once, split repeatably, fit, score held-out lines, evaluate, save."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrate.operators import linear as LM
from viewrate.operators import lookups as L
from viewrate.operators import metrics as M
from viewrate.operators import parse as P
from viewrate.operators import trainers as TR
from viewrate.operators.encode import EncodedTable, sample_text
from viewrate.operators.parse import LINE_KEY
from viewrate.operators.split import split_flags
from viewrate.plans.context import Workload
from viewrate.plans.lookup_jobs import HISTORY_CUTOFF_MS
from viewrate.plans.scoring_jobs import SAMPLE_KEEP, save_linear_model, score_and_write, widened_model
from viewrate.sources import files

SEED = 11
SGD_SHARE, LBFGS_SHARE = 0.8, 0.7
HELD_OUT = "held_out"
LEARNING_ROUNDS, ROUND_ITERATIONS = 6, 200
REG_GRID = [0.0]
CREATIVE_RATES = "cpv_ideaIdVTR.conf"


def _whole(df: DataFrame) -> DataFrame:
    """Tag rows as one evaluation set, for the per-group metric operators."""
    return df.withColumn("set", F.lit(HELD_OUT))


def encode_to_table(w: Workload, profile: str, out: str) -> EncodedTable:
    """Encode every valid impression once and write it; later steps read the written table,
    so the lookups are joined a single time and lineage stays short."""
    encoded = w.encoded(profile, keep=SAMPLE_KEEP)
    encoded.samples.withColumn("is_train_08", split_flags(SGD_SHARE, SEED)).withColumn(
        "is_train_07", split_flags(LBFGS_SHARE, SEED)).write.parquet(out + "/encoded")
    table = w.spark.read.parquet(out + "/encoded")
    # Training reads only the written table, so the lookups need not stay cached meanwhile.
    w.release_lookups()
    return EncodedTable(table, encoded.layout, encoded.settings, encoded.custom)


def write_training_text(encoded: EncodedTable, out: str, train: Column) -> str:
    """All encoded samples as sparse text under ``out/samples``, training lines (``train``) in a
    folder of their own, which is returned."""
    rows = encoded.samples.withColumn("text", sample_text(F.col("label"), F.col("entries")))
    part = F.when(train, "train").otherwise("held_out")
    files.write_text(rows.withColumn("part", part), "text", out + "/samples", partition_by=["part"])
    return out + "/samples/part=train"


def _evaluate(scored: DataFrame) -> DataFrame:
    return M.report(_whole(scored), ["set"])


def sgd_full_batch_steps(spark: SparkSession, tables_dir: str, steps: int = 3) -> DataFrame:
    """Weights after exactly ``steps`` full-batch gradient steps over all valid lines."""
    w = Workload(spark, tables_dir)
    encoded = w.encoded("slice")
    weights = TR.sgd_full_batch(encoded.samples, encoded.dimension, steps=steps).weight_array()
    return weights.select(F.posexplode("weights").alias("at", "weight")).select((F.col("at") + 1).alias("feature_index"), "weight")


def fit_and_evaluate(w: Workload, encoded: EncodedTable, train: Column, out: str) -> DataFrame:
    """Fit SGD logistic regression on the ``train`` lines, score and evaluate all others.  Writes the
    samples, the held-out predictions sorted by score, the model with its layout and a report."""
    table = encoded.samples
    model = TR.train_sgd(w.spark, write_training_text(encoded, out, train), encoded.dimension)
    save_linear_model(w, model, encoded.settings.profile, f"{out}/models/{encoded.settings.profile}_sgd")
    LM.score(table.where(~train), model).drop("entries", "margin").write.parquet(out + "/scored")
    scored = w.spark.read.parquet(out + "/scored")
    line = F.concat_ws("\t", "slot_id", "client_type", F.col("score").cast("string"),
                       F.col("label").cast("string"))
    files.write_sorted_text(scored.withColumn("line", line), "line", ["score", *LINE_KEY],
                            out + "/predictions")
    counts = table.agg(F.count_if(train).alias("train_lines"), F.count_if(~train).alias("test_lines"))
    report = counts.join(_evaluate(scored), F.lit(True), "left").select(
        "train_lines", "test_lines", "auc", "mae", "avg_vtr", "avg_label")
    report.write.parquet(out + "/report")
    result = w.spark.read.parquet(out + "/report")
    files.write_text(M.report_lines(result, ["train_lines"]).coalesce(1), "line", out + "/metrics")
    return result


def train_vtr_sgd(spark: SparkSession, tables_dir: str, profile: str = "slice",
                  out: str | None = None) -> DataFrame:
    """Parse, encode, split 80/20, fit SGD logistic regression, score and evaluate held-out
    lines; writes samples, sorted held-out predictions, the model with its layout and a report."""
    w = Workload(spark, tables_dir)
    out = out or w.run_dir("train_vtr_sgd")
    return fit_and_evaluate(w, encode_to_table(w, profile, out), F.col("is_train_08"), out)


def compare_feature_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same training per settings profile that switches any group on: groups, dimension and
    held-out quality side by side, to choose which groups are worth their cost."""
    w = Workload(spark, tables_dir)
    profiles = [r["profile"] for r in w.layouts.select("profile").distinct().orderBy("profile").collect()]
    results = []
    for profile in profiles:
        out = w.run_dir("compare_feature_profiles")
        encoded = encode_to_table(w, profile, out)
        results.append(fit_and_evaluate(w, encoded, F.col("is_train_08"), out).select(
            F.lit(profile).alias("profile"), F.lit(len(encoded.layout.ranges)).alias("enabled_groups"),
            F.lit(encoded.dimension).alias("dimension"), "train_lines", "test_lines", "auc", "mae"))
    return reduce(DataFrame.unionByName, results)


def train_vtr_sgd_history_rates(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Train on the weeks before the cutoff with creative rates fitted on those same weeks, and
    evaluate on the lines after it: no label of the evaluated week reaches a rate or a weight."""
    w = Workload(spark, tables_dir)
    out = out or w.run_dir("train_vtr_sgd_history_rates")
    is_history = F.col("ts_ms") < HISTORY_CUTOFF_MS
    L.fit_rates(w.valid().where(is_history), [CREATIVE_RATES], w.profile("slice").length_step).write.parquet(out + "/rates")
    w = w.with_lookups(rates=spark.read.parquet(out + "/rates"))
    w.encoded("slice", keep=[*SAMPLE_KEEP, "ts_ms"]).samples.write.parquet(out + "/encoded")
    encoded = EncodedTable(spark.read.parquet(out + "/encoded"), w.layout("slice"), w.profile("slice"))
    return fit_and_evaluate(w, encoded, is_history, out)


def retrain_and_predict(spark: SparkSession, tables_dir: str, train_logs: str, new_logs: str,
                        profile: str = "all", out: str | None = None) -> DataFrame:
    """Train on the text logs under ``train_logs``, save the model, load it from its path and score
    the logs under ``new_logs``.  ``tables_dir`` gives lookups and settings."""
    w = Workload(spark, tables_dir)
    out = out or w.run_dir("retrain_and_predict")
    history = P.valid_impressions(files.read_log_text(spark, train_logs))
    w.encoded(profile, history, keep=SAMPLE_KEEP).samples.write.parquet(out + "/encoded")
    encoded = EncodedTable(spark.read.parquet(out + "/encoded"), w.layout(profile), w.profile(profile))
    model = TR.train_sgd(spark, write_training_text(encoded, out, F.lit(True)), encoded.dimension)
    save_linear_model(w, model, profile, f"{out}/models/{profile}_sgd")
    return score_and_write(w, profile, f"{profile}_sgd", "retrain_and_predict", out + "/models", out + "/new",
                           P.valid_impressions(files.read_log_text(spark, new_logs)))


def refresh_saved_model(spark: SparkSession, tables_dir: str, model_name: str = "all_sgd_2026w44",
                        out: str | None = None) -> DataFrame:
    """Continue a saved model on the lines before the cutoff and compare both versions on the lines after it.

    The vocabularies take up the new keys of the training lines, and the model is widened to match (row
    ``given``).  Training goes on from its weights; the intercept stays (row ``refreshed``).  Both models are
    saved under ``out/models``, the second as ``<profile>_refreshed``, for ``predict_vtr`` with the vocabularies of
    ``out/vocabulary``."""
    w = Workload(spark, tables_dir)
    out = out or w.run_dir("refresh_saved_model")
    given = widened_model(w, model_name, out, before_ms=HISTORY_CUTOFF_MS)
    w, profile = given.workload, given.profile
    w.encoded(profile, keep=[*SAMPLE_KEEP, "ts_ms"]).samples.write.parquet(out + "/encoded")
    encoded = EncodedTable(spark.read.parquet(out + "/encoded"), w.layout(profile), w.profile(profile))
    is_training = F.col("ts_ms") < HISTORY_CUTOFF_MS
    trained = TR.train_sgd(spark, write_training_text(encoded, out, is_training), encoded.dimension,
                           iterations=ROUND_ITERATIONS, initial=given.model, convergence_tol=0.0)
    refreshed = LM.LinearModel(trained.weights, given.model.intercept, trained.size)
    save_linear_model(w, refreshed, profile, f"{out}/models/{profile}_refreshed")
    models = {"given": given.model, "refreshed": refreshed}
    test = encoded.samples.where(~is_training)
    for name, model in models.items():
        LM.score(test, model).select(F.lit(name).alias("model"), "score", "label").write.mode("append").parquet(out + "/scored")
    scored = spark.read.parquet(out + "/scored")
    # Sums of the same weights in another order differ in the last digits; such scores are ties.
    areas = M.auc(scored.withColumn("score", F.round("score", 10)), ["model"]).select("model", "auc")
    # Both models have a row, also without any line to test.
    rows = spark.createDataFrame([(name, encoded.dimension) for name in models], "model string, dimension int")
    report = rows.join(M.calibration(scored, ["model"]), "model", "left").join(areas, "model", "left").select(
        "model", "dimension", F.coalesce("lines", F.lit(0)).cast("long").alias("test_lines"), "auc", "mae", "avg_vtr", "avg_label")
    report.write.parquet(out + "/report")
    result = spark.read.parquet(out + "/report")
    files.write_text(M.report_lines(result, ["model"]).coalesce(1), "line", out + "/metrics", partition_by=["model"])
    w.release()
    return result


def sgd_learning_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out ROC area and summed loss after each of six warm-started 200-iteration rounds."""
    w = Workload(spark, tables_dir)
    out = w.run_dir("sgd_learning_curve")
    encoded = encode_to_table(w, "slice", out)
    test = encoded.samples.where(~F.col("is_train_08"))
    text = write_training_text(encoded, out, F.col("is_train_08"))
    model = None
    rows = []
    for r in range(1, LEARNING_ROUNDS + 1):
        model = TR.train_sgd(spark, text, encoded.dimension, iterations=ROUND_ITERATIONS,
                             initial=model, convergence_tol=0.0)
        scored = LM.score(test, model)
        a = M.auc(_whole(scored), ["set"]).first()
        loss = M.log_loss_sum(_whole(scored), ["set"]).first()
        rows.append((r, ROUND_ITERATIONS * r, a["auc"], float(loss["loss_sum"])))
    return spark.createDataFrame(rows, "round int, iterations int, auc double, loss_sum double")


def train_vtr_lbfgs(spark: SparkSession, tables_dir: str, profile: str = "slice",
                    out: str | None = None) -> DataFrame:
    """Fit L-BFGS logistic regression on a 70/30 split; confusion counts on held-out lines at
    the fixed low thresholds.  Saves the model with its layout."""
    w = Workload(spark, tables_dir)
    out = out or w.run_dir("train_vtr_lbfgs")
    encoded = encode_to_table(w, profile, out)
    train = encoded.samples.where("is_train_07")
    test = encoded.samples.where(~F.col("is_train_07"))
    model = TR.train_lbfgs(train, encoded.dimension)
    save_linear_model(w, model, profile, f"{out}/models/{profile}_lbfgs")
    scored = LM.score(test, model)
    return M.threshold_confusion(_whole(scored), ["set"]).drop("set")


def select_regularisation(spark: SparkSession, tables_dir: str,
                          grid: list[float] | None = None) -> DataFrame:
    """Fit L-BFGS once per regularisation value; the best held-out ROC area is chosen (the
    first in grid order on ties)."""
    grid = list(grid or REG_GRID)
    w = Workload(spark, tables_dir)
    out = w.run_dir("select_regularisation")
    encoded = encode_to_table(w, "slice", out)
    train = encoded.samples.where("is_train_07")
    test = encoded.samples.where(~F.col("is_train_07"))
    results = []
    for reg in grid:
        model = TR.train_lbfgs(train, encoded.dimension, reg=reg)
        a = M.auc(_whole(LM.score(test, model)), ["set"]).first()["auc"]
        results.append((float(reg), a))
    best = None
    for i, (_, a) in enumerate(results):
        if a is not None and (best is None or a > results[best][1]):
            best = i
    rows = [(reg, a, i == best) for i, (reg, a) in enumerate(results)]
    return spark.createDataFrame(rows, "reg double, auc double, chosen boolean")


def train_vtr_gbt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted trees on a 70/30 split; hard-prediction errors on held-out lines."""
    w = Workload(spark, tables_dir)
    out = w.run_dir("train_vtr_gbt")
    encoded = encode_to_table(w, "slice", out)
    train = encoded.samples.where("is_train_07")
    test = encoded.samples.where(~F.col("is_train_07"))
    fitted = TR.train_gbt(train, encoded.dimension)
    fitted.model.write().save(out + "/gbt_model")
    scored = fitted.predict(test)
    return M.classification_error(_whole(scored), ["set"]).drop("set")


def train_naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multinomial naive Bayes parameters (add-one smoothing) over all valid lines."""
    w = Workload(spark, tables_dir)
    encoded = w.encoded("slice")
    return TR.naive_bayes_table(encoded.samples, encoded.dimension)


def compare_estimators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SGD, L-BFGS, boosted trees and naive Bayes fitted on one encoded table; held-out ROC
    area and mean absolute error side by side."""
    w = Workload(spark, tables_dir)
    out = w.run_dir("compare_estimators")
    encoded = encode_to_table(w, "slice", out)
    t = encoded.samples
    d = encoded.dimension
    test08 = t.where(~F.col("is_train_08"))
    train07, test07 = t.where("is_train_07"), t.where(~F.col("is_train_07"))
    sgd = LM.score(test08, TR.train_sgd(spark, write_training_text(encoded, out, F.col("is_train_08")), d))
    scored = {
        "sgd": sgd,
        "lbfgs": LM.score(test07, TR.train_lbfgs(train07, d)),
        "gbt": TR.train_gbt(train07, d).predict(test07),
        "naive_bayes": TR.train_naive_bayes(train07, d).predict(test07),
    }
    rows = []
    for name, s in scored.items():
        r = M.report(s.withColumn("set", F.lit(name)), ["set"]).first()
        rows.append((name, int(r["lines"]), r["auc"], r["mae"]))
    return spark.createDataFrame(rows, "estimator string, test_lines bigint, auc double, mae double")
