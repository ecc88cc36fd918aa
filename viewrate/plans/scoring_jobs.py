"""Jobs that encode impressions into samples and score them with saved logistic models."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrate.functions import keys as K
from viewrate.operators import linear as LM
from viewrate.operators import metrics as M
from viewrate.operators.encode import CustomGroup, EncodedTable, sample_text
from viewrate.operators.layout import feature_catalog
from viewrate.operators.parse import LINE_KEY
from viewrate.operators.ranking import running_totals
from viewrate.operators.vectors import vector_to_entries
from viewrate.plans import ingest, lookup_jobs
from viewrate.plans.context import Workload
from viewrate.sources import files

LOAD_LINEAR_MODEL_SQL = r"""
SELECT regexp_extract(file_name, 'models/(.*)/model\.txt$', 1) AS model, feature_index, weight
FROM (
  SELECT file_name, CAST(0 AS INT) AS feature_index,
         CAST(trim(substr(first_line, strpos(first_line, ':') + 1)) AS DOUBLE) AS weight
  FROM (SELECT file_name, arg_min(line, line_no) AS first_line FROM model_files
        WHERE starts_with(line, 'intercept') GROUP BY file_name)
  UNION ALL
  SELECT file_name, CAST(i AS INT) AS feature_index, CAST(w[i] AS DOUBLE) AS weight
  FROM (SELECT file_name, string_split(trim(substr(first_line, strpos(first_line, ':') + 1)), ',') AS w
        FROM (SELECT file_name, arg_min(line, line_no) AS first_line FROM model_files
              WHERE starts_with(line, 'weights') OR starts_with(line, 'weigths') GROUP BY file_name)),
       range(1, len(w) + 1) AS r(i)
)"""

SAMPLE_KEEP = [*LINE_KEY, "slot_id", "client_type", "label"]

# Reference SQL (DuckDB) of the slice profile (hour, channel, creative length, creative rate in
# 20 buckets) and of the saved models, for checking scores and the summed loss.
SLICE_ENCODING_SQL = "WITH " + ingest.LINE_RULES_SQL + ",\n" + lookup_jobs.LOOKUP_RULES_SQL + r""",
sizes AS (SELECT file, count(*) AS v FROM vocab GROUP BY file),
vch AS (SELECT v FROM sizes WHERE file = 'cpv_channel.conf'),
vlen AS (SELECT v FROM sizes WHERE file = 'cpv_ideaLength.conf'),
enc AS (
  SELECT valid.file_name, valid.line_no, valid.slot_id, valid.client_type, valid.label,
    CAST(((ts_ms % 86400000 + 86400000) % 86400000) // 3600000 AS INT) + 1 AS i_hour,
    24 + coalesce(ch.local_index, (SELECT v FROM vch) + 1) AS i_channel,
    24 + (SELECT v FROM vch) + 1 + coalesce(ln.local_index, (SELECT v FROM vlen) + 1) AS i_length,
    CAST(24 + (SELECT v FROM vch) + 1 + (SELECT v FROM vlen) + 1
       + CASE WHEN r.rate IS NULL THEN 1
              ELSE least(floor(r.rate / CAST(CAST(0.05 AS FLOAT) AS DOUBLE)), 19) + 1 END AS INT) AS i_rate
  FROM valid
  LEFT JOIN vocab ch ON ch.file = 'cpv_channel.conf' AND ch.key = valid.channel
  LEFT JOIN vocab ln ON ln.file = 'cpv_ideaLength.conf' AND ln.key = (
    CASE WHEN creative_length = -1 THEN '2147483647' WHEN trunc(creative_length) = 0 THEN '0'
         ELSE CAST(CAST(trunc(trunc(creative_length) / 15) AS BIGINT) + 1 AS VARCHAR) END)
  LEFT JOIN rates r ON r.file = 'cpv_ideaIdVTR.conf' AND r.key = valid.creative_id
),
model AS (
  SELECT regexp_extract(file_name, 'models/(.*)/model\.txt$', 1) AS model,
         arg_min(CASE WHEN starts_with(line, 'weights') OR starts_with(line, 'weigths') THEN line END,
                 CASE WHEN starts_with(line, 'weights') OR starts_with(line, 'weigths') THEN line_no END) AS wline,
         arg_min(CASE WHEN starts_with(line, 'intercept') THEN line END,
                 CASE WHEN starts_with(line, 'intercept') THEN line_no END) AS bline
  FROM model_files GROUP BY 1
),
w AS (SELECT model, list_transform(string_split(trim(substr(wline, strpos(wline, ':') + 1)), ','),
                                   lambda x: CAST(x AS DOUBLE)) AS weights,
             CAST(trim(substr(bline, strpos(bline, ':') + 1)) AS DOUBLE) AS intercept FROM model)"""

PREDICT_VTR_SQL = SLICE_ENCODING_SQL + """
SELECT file_name, line_no, slot_id, client_type,
       1 / (1 + exp(-(intercept + weights[i_hour] + weights[i_channel] + weights[i_length] + weights[i_rate]))) AS score,
       label
FROM enc, w WHERE w.model = 'slice_sgd_2026w44'"""

LOG_LOSS_SUM_SQL = SLICE_ENCODING_SQL + """,
m AS (SELECT label, weights[i_hour] + weights[i_channel] + weights[i_length] + weights[i_rate] AS margin
      FROM enc, w WHERE w.model = 'slice_sgd_2026w43')
SELECT 'slice_sgd_2026w43' AS model, count(*) AS lines,
       sum(greatest(margin, 0) + ln(1 + exp(-abs(margin))) - label * margin) AS loss_sum
FROM m"""


# Raw-rate encoding of the ten rate groups (profile rates_raw: one feature each, indices 1..10 in
# group order): the rate when the key is found, else an explicit 0.0.
_RAW_RATE_KEYS = [
    ("cpv_ideaIdVTR.conf", "creative_id"),
    ("cpv_adxPId_clientTypeVTR.conf", "slot_id || '_' || client_type"),
    ("cpv_cityIdVTR.conf", "city_id"),
    ("cpv_videoIdVTR.conf", "video_id"),
    ("cpv_videoId_ideaIdVTR.conf", "video_id || '_' || creative_id"),
    ("cpv_subChannelVTR.conf", "sub_channel"),
    ("cpv_subChannel_adSubIndustryVTR.conf", "sub_channel || '_' || ad_sub_industry"),
    ("cpv_channel_adIndustryVTR.conf", "channel || '_' || ad_industry"),
    ("cpv_adxPId_subChannelVTR.conf", "slot_id || '_' || sub_channel"),
    ("cpv_adxPId_channelVTR.conf", "slot_id || '_' || channel"),
]
_RAW_RATE_ENTRIES = ", ".join(f"{{'index': {i + 1}, 'value': coalesce(r{i}.rate, 0.0)}}"
                              for i in range(len(_RAW_RATE_KEYS)))
_RAW_RATE_JOINS = "\n".join(f"LEFT JOIN rates r{i} ON r{i}.file = '{file}' AND r{i}.key = ({key})"
                             for i, (file, key) in enumerate(_RAW_RATE_KEYS))
ENCODE_RAW_RATES_SQL = ("WITH " + ingest.LINE_RULES_SQL + ",\n" + lookup_jobs.LOOKUP_RULES_SQL
                        + f"\nSELECT file_name, line_no, label, [{_RAW_RATE_ENTRIES}] AS entries"
                        + f"\nFROM valid\n{_RAW_RATE_JOINS}")


def model_profile(model: str) -> str:
    """Saved models are named ``<profile>_<trainer>_<period>``; the profile fixes their layout."""
    return model.split("_", 1)[0]


@dataclass
class ScoringBundle:
    """Everything a scoring run needs, loaded and checked together: settings profile, lookups
    (through the workload), layout and the saved model whose width must match it."""
    workload: Workload
    profile: str
    model_name: str
    model: LM.LinearModel

    @classmethod
    def load(cls, w: Workload, profile: str, model_name: str, models_dir: str | None = None) -> "ScoringBundle":
        """The model from the model table, or from ``models_dir`` where a trainer saved it."""
        lines = w.table("model_files") if models_dir is None else files.read_text_lines(
            w.spark, f"{models_dir}/{model_name}/model.txt")
        models = LM.load_linear_models(lines)
        model = LM.LinearModel.from_table(models, model_name)
        model.check_width(w.layout(profile).dimension)
        return cls(w, profile, model_name, model)


def save_linear_model(w: Workload, model: LM.LinearModel, profile: str, path: str) -> str:
    """Write the model text (weights, threshold, intercept lines) together with its layout and settings."""
    LM.model_text_lines(model).write.text(path + "/model.txt")
    for name, table in (("layout", w.layouts), ("settings", w.settings)):
        table.where(F.col("profile") == profile).write.parquet(f"{path}/{name}")
    return path


def load_linear_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved model as ``model, feature_index, weight`` (index 0 is the intercept)."""
    return LM.load_linear_models(Workload(spark, tables_dir).table("model_files"))


def _write_samples(table: DataFrame, path: str) -> str:
    return files.write_text(table.withColumn("text", sample_text(F.col("label"), F.col("entries"))),
                            "text", path)


def score_and_write(w: Workload, profile: str, model_name: str, job: str,
                    models_dir: str | None = None, out: str | None = None,
                    impressions: DataFrame | None = None) -> DataFrame:
    """Encode every valid impression (or ``impressions``) with ``profile``, score it with ``model_name`` and write
    the samples, the predictions sorted by ascending score and the metrics report."""
    bundle = ScoringBundle.load(w, profile, model_name, models_dir)
    encoded = w.encoded(profile, impressions, keep=SAMPLE_KEEP)
    out = out or w.run_dir(job)
    LM.score(encoded.samples, bundle.model).drop("margin").write.parquet(out + "/scored")
    scored = w.spark.read.parquet(out + "/scored")
    _write_samples(scored, out + "/samples")
    line = F.concat_ws("\t", "slot_id", "client_type", F.col("score").cast("string"),
                       F.col("label").cast("string"))
    files.write_sorted_text(scored.withColumn("line", line), "line", ["score", *LINE_KEY],
                            out + "/predictions")
    with_set = scored.withColumn("model", F.lit(model_name))
    report = M.report(with_set, ["model"])
    files.write_text(M.report_lines(report, ["model"]).coalesce(1), "line", out + "/metrics")
    w.release()
    return scored.select(*LINE_KEY, "slot_id", "client_type", "score", "label")


def predict_vtr(spark: SparkSession, tables_dir: str, profile: str = "slice",
                model_name: str = "slice_sgd_2026w44", models_dir: str | None = None,
                out: str | None = None, vocabulary_root: str | None = None) -> DataFrame:
    """Score every valid impression with a saved model of ``profile``, by default the table's
    latest ``slice`` model; ``models_dir`` is the ``models`` folder that a training job wrote, and
    ``vocabulary_root`` the folder of the vocabularies that it extended, if it did."""
    w = lookup_jobs.with_updates(Workload(spark, tables_dir), vocabulary_root)
    return score_and_write(w, profile, model_name, "predict_vtr", models_dir, out)


def predict_all_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every valid impression with all 39 groups and the matching saved model."""
    return score_and_write(Workload(spark, tables_dir), "all", "all_sgd_2026w44", "predict_all_groups")


def log_loss_sum(spark: SparkSession, tables_dir: str, model_name: str = "slice_sgd_2026w43") -> DataFrame:
    """Summed logistic loss of a saved model's margin (no intercept) over all valid lines."""
    w = Workload(spark, tables_dir)
    bundle = ScoringBundle.load(w, model_profile(model_name), model_name)
    samples = w.encoded(bundle.profile).samples
    margins = LM.with_margin(samples, bundle.model, use_intercept=False).withColumn("model", F.lit(model_name))
    return M.log_loss_sum(margins, ["model"])


def encode_samples(spark: SparkSession, tables_dir: str, profile: str = "all",
                   custom: tuple[CustomGroup, ...] = ()) -> DataFrame:
    """Encode every valid impression with a profile's groups and write the sparse sample text."""
    w = Workload(spark, tables_dir)
    return write_sample_table(w, w.encoded(profile, custom=custom), w.run_dir("encode_samples"))


def write_sample_table(w: Workload, encoded: EncodedTable, out: str) -> DataFrame:
    """Write encoded samples as a table and as sparse text under ``out``; the table is returned."""
    encoded.samples.withColumn("text", sample_text(F.col("label"), F.col("entries"))).write.parquet(out + "/table")
    table = w.spark.read.parquet(out + "/table")
    files.write_text(table, "text", out + "/samples")
    w.release()
    return table


def reload_samples(spark: SparkSession, tables_dir: str, profile: str = "all") -> DataFrame:
    """Write a profile's samples as sparse text, then read them back with Spark's LIBSVM reader
    at the layout's fixed width: ``label, entries, size``."""
    w = Workload(spark, tables_dir)
    encoded = w.encoded(profile)
    out = w.run_dir("reload_samples")
    _write_samples(encoded.samples, out + "/samples")
    return read_samples(spark, out + "/samples", encoded.dimension)


def read_samples(spark: SparkSession, path: str, dimension: int) -> DataFrame:
    """Sparse sample text as ``label, entries, size`` with the width fixed to ``dimension``."""
    vectors = spark.read.format("libsvm").option("numFeatures", dimension).load(path)
    entries, size = vector_to_entries(F.col("features"))
    return vectors.select("label", entries.alias("entries"), size.alias("size"))


def encode_raw_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten historical-rate groups as raw rate values (profile ``rates_raw``)."""
    return Workload(spark, tables_dir).encoded("rates_raw").samples


def platform_group(buckets: int = 16) -> CustomGroup:
    """An example user-defined group: the user platform hashed into ``buckets`` slots."""
    slot = F.pmod(F.xxhash64(F.col("user_platform")), F.lit(buckets)).cast("int") + 1
    return CustomGroup("platform_hash", buckets,
                       lambda: F.array(F.struct(slot.alias("slot"), F.lit(1.0).alias("value"))))


def custom_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``slice`` encoding plus a user-defined group appended after the built-in ranges."""
    w = Workload(spark, tables_dir)
    encoded: EncodedTable = w.encoded("slice", custom=(platform_group(),))
    return encoded.samples.select(*LINE_KEY, "label", "entries",
                                  F.lit(encoded.dimension).alias("dimension"),
                                  sample_text(F.col("label"), F.col("entries")).alias("text"))


def model_weights_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every weight of every saved model named by group and key, ranked by absolute size."""
    w = Workload(spark, tables_dir)
    models = LM.load_linear_models(w.table("model_files")).where(F.col("feature_index") > 0)
    models = models.withColumn("profile", F.regexp_extract("model", r"^([^_]+)_", 1))
    catalog = feature_catalog(w.layouts, w.lookups.vocabulary)
    named = models.join(catalog, ["profile", "feature_index"], "left")
    magnitudes = (named.groupBy("model", F.abs("weight").alias("magnitude"))
                  .agg(F.count("*").alias("n")))
    at_most = running_totals(magnitudes, ["model"], "magnitude", {"n_le": F.col("n")}, inclusive=True)
    totals = magnitudes.groupBy("model").agg(F.sum("n").alias("total"))
    ranks = at_most.join(totals, "model").select(
        "model", "magnitude", (F.col("total") - F.col("n_le") + 1).cast("int").alias("rank"))
    return (named.withColumn("magnitude", F.abs("weight"))
            .join(ranks, ["model", "magnitude"], "left")
            .select("model", "feature_index", "group_id", "key", "weight", "rank"))


def widened_weights(weights: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """``feature_index, weight`` of a model moved from the ``old`` to the ``new`` layout of its profile.

    A group's weights keep their place within it; the weight of its unseen slot, the last, moves to
    the new last slot.  Slots of new keys get no row and weigh nothing."""
    ranges = old.join(new.select("group_id", F.col("first_index").alias("new_first"), F.col("width").alias("new_width")), "group_id")
    slot = F.col("feature_index") - F.col("first_index")
    moved = F.when((slot == F.col("width") - 1), F.col("new_width") - 1).otherwise(slot)
    return (weights.join(F.broadcast(ranges), (slot >= 0) & (slot < F.col("width")))
            .select((F.col("new_first") + moved).cast("int").alias("feature_index"), "weight"))


def widened_model(w: Workload, model_name: str, out: str, before_ms: int | None = None) -> ScoringBundle:
    """A saved model widened to vocabularies that also hold the log's keys (of lines before ``before_ms``, if
    given).  It is saved with its layout under ``out/models``, the vocabularies under ``out/vocabulary``, and loaded from there."""
    profile = model_profile(model_name)
    old = ScoringBundle.load(w, profile, model_name).model
    extended = w.with_lookups(vocabulary=lookup_jobs.extend_vocabulary(w.spark, w.tables_dir, out + "/vocabulary", before_ms))
    here = F.col("profile") == profile
    widened = widened_weights(old.weights, w.layouts.where(here), extended.layouts.where(here))
    save_linear_model(extended, LM.LinearModel(widened, old.intercept, extended.layout(profile).dimension), profile, f"{out}/models/{model_name}")
    return ScoringBundle.load(extended, profile, model_name, out + "/models")


def score_with_extended_vocabulary(spark: SparkSession, tables_dir: str, model_name: str = "all_sgd_2026w44",
                                   out: str | None = None) -> DataFrame:
    """Extend the vocabularies by the log's new keys, widen a saved model to match, and score the
    log.  Lines without new keys score as before.  The widened model is saved with its layout."""
    w = Workload(spark, tables_dir)
    out = out or w.run_dir("score_with_extended_vocabulary")
    widened = widened_model(w, model_name, out)
    extended = widened.workload
    LM.score(extended.encoded(widened.profile, keep=SAMPLE_KEEP).samples, widened.model).drop("entries", "margin").write.parquet(out + "/scored")
    return spark.read.parquet(out + "/scored").select(*LINE_KEY, "slot_id", "client_type", "score", "label")


def backtest_saved_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every saved model per event day of the log, to choose the one to serve and to see
    it decay.  Each profile is encoded once for all of its models."""
    w = Workload(spark, tables_dir)
    out = w.run_dir("backtest_saved_models")
    models = LM.load_linear_models(w.table("model_files"))
    names = sorted(r["model"] for r in models.select("model").distinct().collect())
    valid = w.valid().withColumn("day", K.utc_day(F.col("ts_ms")))
    for profile in sorted({model_profile(m) for m in names}):
        scored = w.encoded(profile, valid, keep=[*LINE_KEY, "day", "label"]).samples
        own = [m for m in names if model_profile(m) == profile]
        for m in own:
            model = LM.LinearModel.from_table(models, m)
            model.check_width(w.layout(profile).dimension)
            scored = LM.score(scored, model).withColumn(m, F.col("score")).drop("margin", "score")
        scored.unpivot(["day", "label"], own, "model", "score").write.mode("append").parquet(out + "/scored")
    scores = spark.read.parquet(out + "/scored")
    # Sums of the same weights in another order differ in the last digits; such scores are ties.
    ranked = M.auc(scores.withColumn("score", F.round("score", 10)), ["model", "day"]).select("model", "day", "auc")
    return M.calibration(scores, ["model", "day"]).join(ranked, ["model", "day"]).select(
        "model", "day", "lines", "auc", "mae", "avg_vtr", "avg_label")
