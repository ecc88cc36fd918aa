"""Jobs that encode one feature group standing alone, as slots counted from 1 within it.

Each job reads a folder of input tables and returns ``file_name, line_no`` and the group's slot
(or sorted slot array for multi-hot groups) for every distinct valid impression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrate.functions import keys as K
from viewrate.operators import groups as G
from viewrate.operators.encode import LookupSet, encode_groups
from viewrate.operators.parse import LINE_KEY
from viewrate.operators.settings import default_profile
from viewrate.plans import ingest, lookup_jobs
from viewrate.plans.context import Workload
from viewrate.sources.tables import TEXT_LINES_SCHEMA


def group_slots(spark: SparkSession, tables_dir: str, group_ref: str) -> DataFrame:
    """``file_name, line_no, slot`` (``slots`` for multi-hot) of one group under default settings."""
    g = G.group(group_ref)
    w = Workload(spark, tables_dir)
    settings = default_profile((g.group_id,))
    # The hour of day needs no lookup file, so none is read for it.
    lookups = w.lookups if g.kind != G.HOUR else LookupSet.from_lines(spark.createDataFrame([], TEXT_LINES_SCHEMA))
    encoded = encode_groups(w.valid(), [g.group_id], settings, lookups, keep=[])
    out = "slots" if g.kind == G.MULTIHOT else "slot"
    return encoded.select(*LINE_KEY, F.col(f"slot_{g.group_id}").alias(out))


def feat_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC hour of day as a 24-slot one-hot group (slot = hour + 1)."""
    return group_slots(spark, tables_dir, "F01")


def feat_hour_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour of day crossed with channel, one-hot with an unseen slot."""
    return group_slots(spark, tables_dir, "F02")


def feat_creative_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creative-length bucket (15 s steps; pause ads and unknown lengths apart)."""
    return group_slots(spark, tables_dir, "F09")


def feat_taxonomy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ad's category, industry and sub-industry, multi-hot over one taxonomy vocabulary."""
    return group_slots(spark, tables_dir, "F10")


def _with_hits(spark: SparkSession, tables_dir: str, group_id: str, hits) -> DataFrame:
    w = Workload(spark, tables_dir)
    encoded = encode_groups(w.valid(), [group_id], default_profile((group_id,)), w.lookups, keep=[],
                            extra_columns={"hits": hits})
    return encoded.select(*LINE_KEY, "hits", F.col(f"slot_{group_id}").alias("slot"))


def feat_ad_pref_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the ad's taxonomy values occur (as substrings) in the user's ad preferences."""
    hits = K.hits(F.col("user_ad_industries"), F.col("ad_category"), F.col("ad_industry"),
                  F.col("ad_sub_industry"))
    return _with_hits(spark, tables_dir, "F11", hits)


def feat_ad_prefs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user's ad-industry preference tags, multi-hot."""
    return group_slots(spark, tables_dir, "F12")


def feat_channel_pref_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of channel and sub-channel occur (as substrings) in the user's channel list."""
    hits = K.hits(F.col("user_channels"), F.col("channel"), F.col("sub_channel"))
    return _with_hits(spark, tables_dir, "F13", hits)


def feat_channel_prefs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user's channel tags, multi-hot against the channel vocabulary."""
    return group_slots(spark, tables_dir, "F14")


def feat_sex_taxonomy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sex crossed with each non-empty taxonomy value, multi-hot."""
    return group_slots(spark, tables_dir, "F16")


def feat_age_taxonomy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age band crossed with each non-empty taxonomy value, multi-hot."""
    return group_slots(spark, tables_dir, "F18")


def feat_creative_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The creative's historical view-through rate, bucketed into 20 slots."""
    return group_slots(spark, tables_dir, "F21")


def feat_slot_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad slot crossed with client type, one-hot (one slot carries a tenth of the traffic)."""
    return group_slots(spark, tables_dir, "F22")


def feat_video_creative_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Video crossed with creative by historical rate, bucketed; the largest lookup."""
    return group_slots(spark, tables_dir, "F29")



# The remaining groups, each standing alone in the same way.

def feat_hour_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour of day crossed with client type, one-hot."""
    return group_slots(spark, tables_dir, "F03")


def feat_hour_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour of day crossed with device type, one-hot."""
    return group_slots(spark, tables_dir, "F04")


def feat_hour_os(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour of day crossed with operating system, one-hot."""
    return group_slots(spark, tables_dir, "F05")


def feat_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel, one-hot."""
    return group_slots(spark, tables_dir, "F06")


def feat_os(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operating system, one-hot."""
    return group_slots(spark, tables_dir, "F07")


def feat_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device type, one-hot."""
    return group_slots(spark, tables_dir, "F08")


def feat_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User sex, one-hot."""
    return group_slots(spark, tables_dir, "F15")


def feat_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User age band as text, one-hot (no numeric binning)."""
    return group_slots(spark, tables_dir, "F17")


def feat_sex_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sex crossed with age band, one-hot."""
    return group_slots(spark, tables_dir, "F19")


def feat_creative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creative, one-hot."""
    return group_slots(spark, tables_dir, "F20")


def feat_slot_client_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Historical rate of slot crossed with client type, bucketed."""
    return group_slots(spark, tables_dir, "F23")


def feat_city_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Historical rate of the city, bucketed."""
    return group_slots(spark, tables_dir, "F24")


def feat_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City, one-hot."""
    return group_slots(spark, tables_dir, "F25")


def feat_video(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Video, one-hot."""
    return group_slots(spark, tables_dir, "F26")


def feat_video_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Historical rate of the video, bucketed."""
    return group_slots(spark, tables_dir, "F27")


def feat_video_creative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Video crossed with creative, one-hot; the largest vocabulary."""
    return group_slots(spark, tables_dir, "F28")


def feat_sub_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sub-channel, one-hot."""
    return group_slots(spark, tables_dir, "F30")


def feat_sub_channel_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Historical rate of the sub-channel, bucketed."""
    return group_slots(spark, tables_dir, "F31")


def feat_sub_channel_sub_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sub-channel crossed with ad sub-industry, one-hot."""
    return group_slots(spark, tables_dir, "F32")


def feat_sub_channel_sub_industry_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Historical rate of sub-channel crossed with ad sub-industry, bucketed."""
    return group_slots(spark, tables_dir, "F33")


def feat_channel_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel crossed with ad industry, one-hot."""
    return group_slots(spark, tables_dir, "F34")


def feat_channel_industry_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Historical rate of channel crossed with ad industry, bucketed."""
    return group_slots(spark, tables_dir, "F35")


def feat_slot_sub_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slot crossed with sub-channel, one-hot."""
    return group_slots(spark, tables_dir, "F36")


def feat_slot_sub_channel_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Historical rate of slot crossed with sub-channel, bucketed."""
    return group_slots(spark, tables_dir, "F37")


def feat_slot_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slot crossed with channel, one-hot."""
    return group_slots(spark, tables_dir, "F38")


def feat_slot_channel_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Historical rate of slot crossed with channel, bucketed."""
    return group_slots(spark, tables_dir, "F39")

# Reference SQL (DuckDB) of the single-group jobs, over the valid-line and lookup-loader rules.
_PRELUDE = "WITH " + ingest.LINE_RULES_SQL + ",\n" + lookup_jobs.LOOKUP_RULES_SQL + """,
sizes AS (SELECT file, count(*) AS v FROM vocab GROUP BY file),
h AS (SELECT *, CAST(((ts_ms % 86400000 + 86400000) % 86400000) // 3600000 AS INT) AS hour FROM valid)"""


def _onehot_sql(file: str, key: str) -> str:
    return _PRELUDE + f"""
SELECT h.file_name, h.line_no, CAST(coalesce(vocab.local_index, (SELECT v FROM sizes WHERE file = '{file}') + 1) AS INT) AS slot
FROM h LEFT JOIN vocab ON vocab.file = '{file}' AND vocab.key = ({key})"""


def _hits_sql(file: str, hits: str) -> str:
    return _PRELUDE + f""",
hk AS (SELECT file_name, line_no, CAST({hits} AS INT) AS hits FROM h)
SELECT hk.file_name, hk.line_no, hk.hits,
       CAST(coalesce(vocab.local_index, (SELECT v FROM sizes WHERE file = '{file}') + 1) AS INT) AS slot
FROM hk LEFT JOIN vocab ON vocab.file = '{file}' AND vocab.key = CAST(hk.hits AS VARCHAR)"""


def _multihot_sql(file: str, keys: str) -> str:
    return _PRELUDE + f""",
t AS (SELECT file_name, line_no, unnest({keys}) AS key FROM h),
m AS (SELECT t.file_name, t.line_no, list_sort(list_distinct(list(vocab.local_index))) AS found
      FROM t JOIN vocab ON vocab.file = '{file}' AND vocab.key = t.key GROUP BY t.file_name, t.line_no)
SELECT h.file_name, h.line_no,
       CASE WHEN m.found IS NULL THEN [CAST((SELECT v FROM sizes WHERE file = '{file}') + 1 AS INT)]
            ELSE m.found END AS slots
FROM h LEFT JOIN m ON m.file_name = h.file_name AND m.line_no = h.line_no"""


def _rate_sql(file: str, key: str) -> str:
    return _PRELUDE + f"""
SELECT h.file_name, h.line_no,
       CAST(CASE WHEN rates.rate IS NULL THEN 1
                 ELSE least(floor(rates.rate / CAST(CAST(0.05 AS FLOAT) AS DOUBLE)), 19) + 1 END AS INT) AS slot
FROM h LEFT JOIN rates ON rates.file = '{file}' AND rates.key = ({key})"""


def _tags_sql(column: str) -> str:
    return (f"CASE WHEN regexp_replace({column}, ',+$', '') = '' THEN []::VARCHAR[] "
            f"ELSE list_distinct(string_split(regexp_replace({column}, ',+$', ''), ',')) END")


def _crossed_sql(prefix: str) -> str:
    return (f"CASE WHEN {prefix} = '' THEN []::VARCHAR[] ELSE list_transform(list_filter("
            f"list_distinct([ad_category, ad_industry, ad_sub_industry]), lambda x: x <> ''), "
            f"lambda x: {prefix} || '_' || x) END")


_LENGTH_KEY_SQL = ("CASE WHEN creative_length = -1 THEN '2147483647' "
                   "WHEN trunc(creative_length) = 0 THEN '0' "
                   "ELSE CAST(CAST(trunc(trunc(creative_length) / 15) AS BIGINT) + 1 AS VARCHAR) END")

FEAT_HOUR_SQL = _PRELUDE + "\nSELECT file_name, line_no, hour + 1 AS slot FROM h"
FEAT_HOUR_CHANNEL_SQL = _onehot_sql("cpv_timeStamp_channel.conf", "CAST(h.hour AS VARCHAR) || '_' || h.channel")
FEAT_CREATIVE_LENGTH_SQL = _onehot_sql("cpv_ideaLength.conf", _LENGTH_KEY_SQL)
FEAT_TAXONOMY_SQL = _multihot_sql("cpv_ideaIndustryAndSub.conf",
                                  "list_distinct([ad_category, ad_industry, ad_sub_industry])")
FEAT_AD_PREF_MATCH_SQL = _hits_sql(
    "cpv_prefAdIndustryMatched.conf",
    "CASE WHEN user_ad_industries = '' THEN 0 ELSE CAST(contains(user_ad_industries, ad_category) AS INT)"
    " + CAST(contains(user_ad_industries, ad_industry) AS INT)"
    " + CAST(contains(user_ad_industries, ad_sub_industry) AS INT) END")
FEAT_AD_PREFS_SQL = _multihot_sql("cpv_userAdIndustrys.conf", _tags_sql("user_ad_industries"))
FEAT_CHANNEL_PREF_MATCH_SQL = _hits_sql(
    "cpv_prefChannelMatched.conf",
    "CASE WHEN user_channels = '' THEN 0 ELSE CAST(contains(user_channels, channel) AS INT)"
    " + CAST(contains(user_channels, sub_channel) AS INT) END")
FEAT_CHANNEL_PREFS_SQL = _multihot_sql("cpv_channel.conf", _tags_sql("user_channels"))
FEAT_SEX_TAXONOMY_SQL = _multihot_sql("cpv_sexIdeaIndustryAndSub.conf", _crossed_sql("user_sex"))
FEAT_AGE_TAXONOMY_SQL = _multihot_sql("cpv_ageIdeaIndustryAndSub.conf", _crossed_sql("user_age"))
FEAT_CREATIVE_RATE_SQL = _rate_sql("cpv_ideaIdVTR.conf", "h.creative_id")
FEAT_SLOT_CLIENT_SQL = _onehot_sql("cpv_adxPId_clientType.conf", "h.slot_id || '_' || h.client_type")
FEAT_VIDEO_CREATIVE_RATE_SQL = _rate_sql("cpv_videoId_ideaIdVTR.conf", "h.video_id || '_' || h.creative_id")

FEATURE_SQL = {
    "feat_hour": FEAT_HOUR_SQL, "feat_hour_channel": FEAT_HOUR_CHANNEL_SQL,
    "feat_creative_length": FEAT_CREATIVE_LENGTH_SQL, "feat_taxonomy": FEAT_TAXONOMY_SQL,
    "feat_ad_pref_match": FEAT_AD_PREF_MATCH_SQL, "feat_ad_prefs": FEAT_AD_PREFS_SQL,
    "feat_channel_pref_match": FEAT_CHANNEL_PREF_MATCH_SQL, "feat_channel_prefs": FEAT_CHANNEL_PREFS_SQL,
    "feat_sex_taxonomy": FEAT_SEX_TAXONOMY_SQL, "feat_age_taxonomy": FEAT_AGE_TAXONOMY_SQL,
    "feat_creative_rate": FEAT_CREATIVE_RATE_SQL, "feat_slot_client": FEAT_SLOT_CLIENT_SQL,
    "feat_video_creative_rate": FEAT_VIDEO_CREATIVE_RATE_SQL,
}


_EXTRA_ONEHOT_KEYS = {
    "feat_hour_client": ("cpv_timeStamp_clientType.conf", "CAST(h.hour AS VARCHAR) || '_' || h.client_type"),
    "feat_hour_device": ("cpv_timeStamp_deviceType.conf", "CAST(h.hour AS VARCHAR) || '_' || h.device_type"),
    "feat_hour_os": ("cpv_timeStamp_osType.conf", "CAST(h.hour AS VARCHAR) || '_' || h.os_type"),
    "feat_channel": ("cpv_channel.conf", "h.channel"),
    "feat_os": ("cpv_osType.conf", "h.os_type"),
    "feat_device": ("cpv_deviceType.conf", "h.device_type"),
    "feat_sex": ("cpv_userSex.conf", "h.user_sex"),
    "feat_age": ("cpv_userAge.conf", "h.user_age"),
    "feat_sex_age": ("cpv_userSex_userAge.conf", "h.user_sex || '_' || h.user_age"),
    "feat_creative": ("cpv_ideaId.conf", "h.creative_id"),
    "feat_city": ("cpv_cityId.conf", "h.city_id"),
    "feat_video": ("cpv_videoId.conf", "h.video_id"),
    "feat_video_creative": ("cpv_videoId_ideaId.conf", "h.video_id || '_' || h.creative_id"),
    "feat_sub_channel": ("cpv_subChannel.conf", "h.sub_channel"),
    "feat_sub_channel_sub_industry": ("cpv_subChannel_adSubIndustry.conf", "h.sub_channel || '_' || h.ad_sub_industry"),
    "feat_channel_industry": ("cpv_channel_adIndustry.conf", "h.channel || '_' || h.ad_industry"),
    "feat_slot_sub_channel": ("cpv_adxPId_subChannel.conf", "h.slot_id || '_' || h.sub_channel"),
    "feat_slot_channel": ("cpv_adxPId_channel.conf", "h.slot_id || '_' || h.channel"),
}
_EXTRA_RATE_KEYS = {
    "feat_slot_client_rate": ("cpv_adxPId_clientTypeVTR.conf", "h.slot_id || '_' || h.client_type"),
    "feat_city_rate": ("cpv_cityIdVTR.conf", "h.city_id"),
    "feat_video_rate": ("cpv_videoIdVTR.conf", "h.video_id"),
    "feat_sub_channel_rate": ("cpv_subChannelVTR.conf", "h.sub_channel"),
    "feat_sub_channel_sub_industry_rate": ("cpv_subChannel_adSubIndustryVTR.conf", "h.sub_channel || '_' || h.ad_sub_industry"),
    "feat_channel_industry_rate": ("cpv_channel_adIndustryVTR.conf", "h.channel || '_' || h.ad_industry"),
    "feat_slot_sub_channel_rate": ("cpv_adxPId_subChannelVTR.conf", "h.slot_id || '_' || h.sub_channel"),
    "feat_slot_channel_rate": ("cpv_adxPId_channelVTR.conf", "h.slot_id || '_' || h.channel"),
}
FEATURE_SQL.update({name: _onehot_sql(*spec) for name, spec in _EXTRA_ONEHOT_KEYS.items()})
FEATURE_SQL.update({name: _rate_sql(*spec) for name, spec in _EXTRA_RATE_KEYS.items()})
