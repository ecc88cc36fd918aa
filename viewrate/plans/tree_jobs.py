"""Jobs over imported boosted-tree dumps: node tables, used features, scoring, leaf codes and
the stacked trees-then-linear model."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrate.operators import linear as LM
from viewrate.operators import metrics as M
from viewrate.operators import trainers as TR
from viewrate.operators import tree_levels
from viewrate.operators import trees as TS
from viewrate.operators.parse import LINE_KEY
from viewrate.operators.split import split_flags
from viewrate.plans.context import Workload

SCORING_PROFILE = "slice"
STACKED_DUMP = "dumps/gbdt_02.dump"
STACKED_SHARE, SEED = 0.7, 11


def _nodes(w: Workload) -> DataFrame:
    nodes = TS.tree_node_table(w.table("tree_dumps")).persist(StorageLevel.MEMORY_AND_DISK)
    TS.validate_nodes(nodes)
    return nodes


def _forest(nodes: DataFrame) -> tuple:
    """The module that applies ensembles of this size, and the trees in the form that it takes."""
    return (TS, TS.collect_ensembles(nodes)) if nodes.count() <= TS.MAX_COMPILED_NODES else (tree_levels, nodes)


def tree_node_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per node of every dump; fails on splits naming missing children."""
    return _nodes(Workload(spark, tables_dir)).select(*TS.NODE_COLUMNS)


def tree_used_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct feature indices used by any split of each dump."""
    return TS.used_features(_nodes(Workload(spark, tables_dir)))


def _encoded_slice(w: Workload) -> tuple[DataFrame, int]:
    encoded = w.encoded(SCORING_PROFILE, keep=[*LINE_KEY, "label"])
    return encoded.samples, encoded.dimension


def score_tree_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid impression scored by every dump: ``model, file_name, line_no, score``."""
    w = Workload(spark, tables_dir)
    samples, dimension = _encoded_slice(w)
    module, trees = _forest(_nodes(w))
    return module.score_samples(samples, trees, dimension).select("model", *LINE_KEY, "score")


def honor_missing_tree_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every exported feature point scored by every dump, missing values down each split's missing
    branch: ``model, file_name, line_no, score``."""
    w = Workload(spark, tables_dir)
    module, trees = _forest(_nodes(w))
    return module.score_points(w.table("tree_points"), trees).select("model", *LINE_KEY, "score")


def leaf_codes(w: Workload, models: list[str] | None = None) -> DataFrame:
    """Leaf indices and text of every valid impression for each dump (or the named ones)."""
    nodes = _nodes(w)
    module, trees = _forest(nodes if models is None else nodes.where(F.col("model").isin(models)))
    samples, dimension = _encoded_slice(w)
    coded = module.leaf_indices(samples, trees, dimension).withColumn("indices", F.sort_array("indices"))
    return coded.select("model", *LINE_KEY, "label", "indices",
                        TS.leaf_text(F.col("label"), F.col("indices")).alias("text"))


def tree_leaf_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leaves each valid impression reaches, as sparse features for a linear model."""
    return leaf_codes(Workload(spark, tables_dir))


def train_on_tree_leaves(spark: SparkSession, tables_dir: str, dump: str = STACKED_DUMP) -> DataFrame:
    """Logistic regression (L-BFGS) on one dump's leaf codes, 70/30 split; held-out ROC area."""
    w = Workload(spark, tables_dir)
    out = w.run_dir("train_on_tree_leaves")
    leaf_codes(w, [dump]).write.parquet(out + "/encoded")
    dimension = TS.leaf_dimension(_nodes(w), dump)
    samples = spark.read.parquet(out + "/encoded").withColumn("entries", F.transform(
        "indices", lambda i: F.struct(i.alias("index"), F.lit(1.0).alias("value"))))
    flag = split_flags(STACKED_SHARE, SEED)
    train, test = samples.where(flag), samples.where(~flag)
    a = M.auc(LM.score(test, TR.train_lbfgs(train, dimension)).withColumn("model", F.lit(dump)), ["model"])
    return a.select("model", F.lit(train.count()).alias("train_lines"),
                    F.col("lines").alias("test_lines"), "auc")
