"""Jobs over the raw impression log: validation and quarantine, stage counts, the train/test
split and daily traffic reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from viewrate.functions import keys as K
from viewrate.operators import parse as P
from viewrate.operators.split import split_flags
from viewrate.plans.context import Workload

# DuckDB statement of the valid-line rules, shared by the reference SQL of the log jobs.
LINE_RULES_SQL = r"""
lines AS (
  SELECT file_name, line_no, any_value(line) AS line, any_value(arrived_at) AS arrived_at
  FROM impression_log GROUP BY file_name, line_no
),
split AS (
  SELECT *, string_split(regexp_replace(line, '\t+\z', ''), chr(9)) AS f FROM lines
),
checked AS (
  SELECT *, CASE
    WHEN NOT coalesce(regexp_full_match(f[1], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'), false) THEN 'bad_label'
    WHEN len(f) < 24 THEN 'too_few_fields'
    WHEN NOT coalesce(regexp_full_match(f[6], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'), false) THEN 'bad_length'
    WHEN NOT coalesce(regexp_full_match(f[7], '[+-]?[0-9]+'), false) THEN 'bad_timestamp'
  END AS reason
  FROM split
),
valid AS (
  SELECT file_name, line_no, CAST(f[1] AS DOUBLE) AS label, f[2] AS slot_id, f[3] AS client_type,
    f[4] AS device_type, f[5] AS creative_id, CAST(f[6] AS FLOAT) AS creative_length,
    CAST(f[7] AS BIGINT) AS ts_ms, f[8] AS channel, f[9] AS sub_channel, f[10] AS city_id,
    f[11] AS os_type, f[12] AS advertiser_id, f[13] AS ad_category, f[14] AS ad_sub_industry,
    f[15] AS ad_industry, f[16] AS cookie, f[17] AS cast_id, f[18] AS video_id,
    f[19] AS keywords, f[20] AS user_platform, f[21] AS user_ad_industries,
    f[22] AS user_channels, f[23] AS user_sex, f[24] AS user_age, arrived_at
  FROM checked WHERE reason IS NULL
)"""

PARSE_IMPRESSIONS_SQL = "WITH " + LINE_RULES_SQL + """
SELECT * EXCLUDE (arrived_at) FROM valid"""

REJECT_REASONS_SQL = "WITH " + LINE_RULES_SQL + """
SELECT file_name, line_no, reason, line FROM checked WHERE reason IS NOT NULL"""

SLOT_CLIENT_VTR_REPORT_SQL = "WITH " + LINE_RULES_SQL + """
SELECT CAST(to_timestamp(ts_ms // 1000) AT TIME ZONE 'UTC' AS DATE) AS day, slot_id, client_type,
       count(*) AS impressions, count(*) FILTER (WHERE label = 1.0) AS views,
       count(*) FILTER (WHERE label = 1.0) / count(*) AS vtr
FROM valid GROUP BY ALL"""

LATE_ARRIVAL_REPORT_SQL = "WITH " + LINE_RULES_SQL + """,
d AS (SELECT CAST(to_timestamp(ts_ms // 1000) AT TIME ZONE 'UTC' AS DATE) AS day,
             epoch_us(arrived_at) - ts_ms * 1000 AS delay_us FROM valid)
SELECT day, count(*) AS lines, count(*) FILTER (WHERE delay_us > 3600000000) AS late_lines,
       count(*) FILTER (WHERE delay_us > 3600000000) / count(*) AS late_share,
       CAST(trunc(max(delay_us) / 1000000) AS BIGINT) AS max_delay_s
FROM d GROUP BY day"""

TOP_CREATIVES_SQL = "WITH " + LINE_RULES_SQL + """,
c AS (SELECT creative_id, count(*) AS impressions, count(*) FILTER (WHERE label = 1.0) AS views
      FROM valid GROUP BY creative_id)
SELECT CAST(row_number() OVER (ORDER BY impressions DESC, creative_id) AS INT) AS rank,
       creative_id, impressions, views, views / impressions AS vtr
FROM c ORDER BY impressions DESC, creative_id LIMIT 20"""


def parse_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed valid impressions, one row per distinct valid line, from the validated table."""
    return Workload(spark, tables_dir).valid()


def reject_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined lines with the first rule they fail, from the validated table."""
    return Workload(spark, tables_dir).validated.where("reason IS NOT NULL").select(*P.LINE_KEY, "reason", "line")


def stage_row_counts(spark: SparkSession, tables_dir: str, profile: str = "slice") -> DataFrame:
    """Rows into and out of each stage (read, validate, encode, label), observed in one pass."""
    w = Workload(spark, tables_dir)
    obs = {name: Observation(name) for name in ("read", "distinct", "valid", "encoded", "labelled")}
    rows = F.count(F.lit(1)).alias("rows")
    log = w.log().observe(obs["read"], rows)
    parsed = P.parse_lines(log).dropDuplicates(P.LINE_KEY).observe(obs["distinct"], rows)
    valid = (parsed.where(F.col("reject_reason").isNull()).select(*P.VALID_COLUMNS)
             .observe(obs["valid"], rows))
    encoded = w.encoded(profile, impressions=valid).samples.observe(obs["encoded"], rows)
    encoded.where(F.col("label").isNotNull()).observe(obs["labelled"], rows).write.format("noop").mode("overwrite").save()
    n = {name: int(o.get["rows"]) for name, o in obs.items()}
    data = [("read", n["read"], n["distinct"]), ("validate", n["distinct"], n["valid"]),
            ("encode", n["valid"], n["encoded"]), ("label", n["encoded"], n["labelled"])]
    return spark.createDataFrame(data, "stage string, rows_in bigint, rows_out bigint")


def train_test_split(spark: SparkSession, tables_dir: str, train_share: float = 0.8,
                     seed: int = 11) -> DataFrame:
    """``file_name, line_no, is_train`` for every distinct valid line."""
    valid = Workload(spark, tables_dir).valid()
    return valid.select(*P.LINE_KEY, split_flags(train_share, seed).alias("is_train"))


def slot_client_vtr_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily impressions, views and view-through rate per ad slot and client type."""
    valid = Workload(spark, tables_dir).valid()
    return (valid.groupBy(K.utc_day(F.col("ts_ms")).alias("day"), "slot_id", "client_type")
            .agg(F.count("*").alias("impressions"), F.count_if(F.col("label") == 1.0).alias("views"))
            .withColumn("vtr", F.col("views") / F.col("impressions")))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day: lines, lines arriving over an hour late, their share, the largest delay."""
    valid = Workload(spark, tables_dir).valid(extra_columns=["arrived_at"])
    delay_us = F.unix_micros("arrived_at") - F.col("ts_ms") * 1000
    return (valid.groupBy(K.utc_day(F.col("ts_ms")).alias("day"))
            .agg(F.count("*").alias("lines"),
                 F.count_if(delay_us > 3_600_000_000).alias("late_lines"),
                 F.max(delay_us).alias("max_delay_us"))
            .select("day", "lines", "late_lines", (F.col("late_lines") / F.col("lines")).alias("late_share"),
                    F.expr("max_delay_us div 1000000").alias("max_delay_s")))


def approx_key_cardinality(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct keys feeding the largest lookups, in one pass."""
    valid = Workload(spark, tables_dir).valid()
    keys = {"slot_id": F.col("slot_id"), "creative_id": F.col("creative_id"),
            "video_id": F.col("video_id"), "cookie": F.col("cookie"), "city_id": F.col("city_id"),
            "video_creative": K.cross(F.col("video_id"), F.col("creative_id"))}
    counts = valid.agg(*[F.approx_count_distinct(c, rsd).alias(n) for n, c in keys.items()])
    return counts.unpivot([], list(keys), "key_name", "distinct_keys")


def top_creatives(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` creatives with the most valid impressions, with views and view-through rate."""
    valid = Workload(spark, tables_dir).valid()
    per_creative = (valid.groupBy("creative_id")
                    .agg(F.count("*").alias("impressions"), F.count_if(F.col("label") == 1.0).alias("views")))
    top = per_creative.orderBy(F.desc("impressions"), "creative_id").limit(k)
    order = Window.orderBy(F.desc("impressions"), "creative_id")
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "creative_id",
                      "impressions", "views", (F.col("views") / F.col("impressions")).alias("vtr"))
