"""Linear (logistic) models: load saved model text, score encoded samples, save models.

A saved model is three lines: ``weights: w1,w2,...`` (older files spell it ``weigths``),
``threshold: None`` and ``intercept: b``.  Weight i belongs to global feature index i.  Scores are
``sigmoid(b + sum(weight[index] * value))``.

Scoring keeps the weights inside the expression (an array literal indexed by feature) when the
model has at most ``LITERAL_MAX_WEIGHTS`` weights.  Wider models of up to ``VECTOR_MAX_WEIGHTS`` are
sent to the executors once, as one vector of eight bytes a weight.  Either way scoring is a plain projection
with no join or shuffle.  Still wider ones are scored by exploding entries, joining the weight table
and summing per line.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrate.operators.parse import LINE_KEY

LITERAL_MAX_WEIGHTS = 10_000
VECTOR_MAX_WEIGHTS = 32_000_000
WEIGHT_PREFIXES = ("weights", "weigths")


class ModelWidthError(ValueError):
    """A model whose weight count does not match the encoding's dimension."""


def load_linear_models(model_lines: DataFrame) -> DataFrame:
    """``model, feature_index, weight``: index 0 is the intercept, 1..n the weights.

    Per model file, the first line starting with a weight prefix and the first line starting
    with ``intercept`` are used; text after the first ``:`` is trimmed and split on ``,``.
    """
    named = model_lines.withColumn(
        "model", F.regexp_extract("file_name", r"(?:^|/)models/(.*)/model\.txt(?:/part-[^/]*)?$", 1))
    is_weights = F.col("line").startswith(WEIGHT_PREFIXES[0]) | F.col("line").startswith(WEIGHT_PREFIXES[1])
    kind = F.when(is_weights, "weights").when(F.col("line").startswith("intercept"), "intercept")
    firsts = (named.withColumn("kind", kind).where(F.col("kind").isNotNull())
              .groupBy("model", "kind").agg(F.min_by("line", "line_no").alias("line")))
    body = F.trim(F.expr("substr(line, instr(line, ':') + 1)"))
    values = firsts.select("model", "kind", F.posexplode(F.split(body, ",")).alias("pos", "text"))
    return values.select(
        "model",
        F.when(F.col("kind") == "intercept", F.lit(0)).otherwise(F.col("pos") + 1).cast("int").alias("feature_index"),
        F.col("text").try_cast("double").alias("weight"))


@dataclass
class LinearModel:
    """A model's weight table (``feature_index, weight``, index >= 1), intercept and width."""
    weights: DataFrame
    intercept: float
    size: int

    @classmethod
    def from_table(cls, models: DataFrame, model: str) -> "LinearModel":
        rows = models.where(F.col("model") == model)
        stats = rows.agg(F.count_if(F.col("feature_index") > 0).alias("n"),
                         F.max(F.when(F.col("feature_index") == 0, F.col("weight"))).alias("b")).first()
        if stats is None or (stats["n"] == 0 and stats["b"] is None):
            raise ValueError(f"model {model!r} not found")
        weights = rows.where(F.col("feature_index") > 0).select("feature_index", "weight")
        return cls(weights, float(stats["b"] or 0.0), int(stats["n"]))

    @classmethod
    def from_arrays(cls, spark: SparkSession, weights: list[float], intercept: float) -> "LinearModel":
        table = spark.createDataFrame([(i + 1, float(w)) for i, w in enumerate(weights)],
                                      "feature_index int, weight double")
        return cls(table, float(intercept), len(weights))

    def check_width(self, dimension: int) -> None:
        if self.size != dimension:
            raise ModelWidthError(f"model has {self.size} weights but the layout has {dimension} features")

    def weight_array(self) -> DataFrame:
        """One row with all ``weights`` in index order, 0 for those that the table lacks."""
        every = self.weights.sparkSession.range(1, self.size + 1).select(F.col("id").cast("int").alias("feature_index"))
        weight = F.struct("feature_index", F.coalesce("weight", F.lit(0.0)).alias("weight"))
        listed = every.join(self.weights, "feature_index", "left").agg(F.array_sort(F.collect_list(weight)).alias("listed"))
        return listed.select(F.transform("listed", lambda w: w["weight"]).alias("weights"))

    def weight_list(self) -> list[float]:
        """The weights in index order on the driver; only for models of checked size."""
        if self.size > LITERAL_MAX_WEIGHTS:
            raise ValueError("model too wide to hold in an expression")
        dense = [0.0] * self.size
        for r in self.weights.collect():
            dense[int(r["feature_index"]) - 1] = float(r["weight"] or 0.0)
        return dense

    def weight_vector(self) -> np.ndarray:
        """The weights in index order after a leading 0, on the driver; 0 for those that the table lacks."""
        table = self.weights.select("feature_index", F.coalesce("weight", F.lit(0.0)).alias("weight")).toArrow()
        dense = np.zeros(self.size + 1)
        dense[table["feature_index"].to_numpy()] = table["weight"].to_numpy()
        return dense


def weights_literal(weights: list[float]) -> Column:
    """The weights as one array constant: a JSON text that Catalyst folds into a literal once,
    instead of an expression node per weight."""
    return F.from_json(F.lit(json.dumps([float(w) for w in weights])), "array<double>")


def margin_expr(entries: Column, weights: list[float], intercept: float = 0.0) -> Column:
    """``intercept + sum(weight[index] * value)`` with the weights as an array literal."""
    w = weights_literal(weights)
    return F.aggregate(entries, F.lit(float(intercept)),
                       lambda acc, e: acc + F.coalesce(F.get(w, e["index"] - 1), F.lit(0.0)) * e["value"])


def sent_margin(entries: Column, weights: Broadcast, intercept: float = 0.0) -> Column:
    """``intercept + sum(weight[index] * value)`` with the weights as a vector that every executor holds."""
    def margins(lists: pa.Array) -> pa.Array:
        dense, flat = weights.value, lists.flatten()
        index = flat.field("index").to_numpy(zero_copy_only=False)
        known = np.where((index > 0) & (index < len(dense)), index, 0)
        sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        terms = dense[known] * flat.field("value").to_numpy(zero_copy_only=False)
        return pa.array(intercept + np.bincount(np.repeat(np.arange(len(sizes)), sizes), terms, len(sizes)))

    return F.arrow_udf(margins, "double")(entries)


def sigmoid(margin: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-margin))


def with_margin(samples: DataFrame, model: LinearModel, use_intercept: bool = True,
                key: list[str] | None = None) -> DataFrame:
    """Add ``margin`` to encoded samples (``entries`` plus a unique ``key``)."""
    b = model.intercept if use_intercept else 0.0
    if model.size <= LITERAL_MAX_WEIGHTS:
        return samples.withColumn("margin", margin_expr(F.col("entries"), model.weight_list(), b))
    if model.size <= VECTOR_MAX_WEIGHTS:
        weights = samples.sparkSession.sparkContext.broadcast(model.weight_vector())
        return samples.withColumn("margin", sent_margin(F.col("entries"), weights, float(b)))
    key = key or LINE_KEY
    terms = (samples.select(*key, F.explode("entries").alias("e"))
             .join(model.weights, F.col("e.index") == F.col("feature_index"), "left")
             .groupBy(*key).agg(F.sum(F.coalesce(F.col("weight"), F.lit(0.0)) * F.col("e.value")).alias("_dot")))
    return (samples.join(terms, key, "left")
            .withColumn("margin", F.lit(b) + F.coalesce(F.col("_dot"), F.lit(0.0))).drop("_dot"))


def score(samples: DataFrame, model: LinearModel, key: list[str] | None = None) -> DataFrame:
    """Add ``margin`` and ``score`` = sigmoid(margin) to encoded samples."""
    return with_margin(samples, model, key=key).withColumn("score", sigmoid(F.col("margin")))


def model_text_lines(model: LinearModel) -> DataFrame:
    """The three model lines as a one-column frame (``value``), ready for ``write.text``."""
    weights = F.concat(F.lit("weights: "), F.array_join(F.col("weights").cast("array<string>"), ","))
    lines = F.array(weights, F.lit("threshold: None"), F.lit(f"intercept: {float(model.intercept)!r}"))
    return model.weight_array().select(F.explode(lines).alias("value")).coalesce(1)
