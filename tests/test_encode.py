"""Settings, lookups, layout and encoding: a hand-worked layout and the table-level rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, duck
from helpers import impressions, text_lines
from viewrate.operators import lookups as L
from viewrate.operators.encode import EncodeOptions, LookupSet, encode, sample_text
from viewrate.operators.layout import collect_layout, feature_catalog, feature_layout
from viewrate.operators.settings import collect_profile, load_settings
from viewrate.plans import features, scoring_jobs
from viewrate.plans.context import Workload

# Made-up lookup files and settings for a six-group layout of dimension 59.
LOOKUP_FILES = {
    "featureHandlerConf/cpv_channel.conf": ["c1\t1", "c2 \t 2", "c1\t9", "junk", "a\t1\tx"],
    "featureHandlerConf/cpv_ideaLength.conf": ["0\t1", "1\t2", "2\t3"],
    "featureHandlerConf/cpv_ideaIndustryAndSub.conf": ["t1\t1", "t2\t2", "t3\t3"],
    "featureHandlerConf/cpv_prefChannelMatched.conf": ["0\t1", "1\t2", "2\t3"],
    "featureHandlerConf/cpv_ideaIdVTR.conf": ["i1\t0.5", "i2\t1.0", "i3\t-0.2", "i4\tNaN", "total\t1234"],
}
SETTINGS = {
    "profiles/six/LR4DspVTR.properties": [
        "# six groups", "", "timestampHandlerSwitch=1", "channelHandlerSwitch = 1",
        "ideaLengthHandlerSwitch:1", "ideaIndustryAndSubHandlerSwitch=2",
        "prefChannelMatchedHandlerSwitch=1", "ideaVTRHandlerSwitch=1", "sexHandlerSwitch=-1",
        "ageHandlerSwitch=0", "ideaLengthDis=15", "VTRDiscreteDis=0.05", "VTRDiscreteLen=20",
        "unknownKey=1"],
}
# Made-up impressions: label, ts_ms, channel, sub_channel, length, taxonomy, user_channels, creative.
ROWS = [
    dict(label=1.0, ts_ms=1481155200000, channel="c1", sub_channel="s1", creative_length=15.0,
         ad_category="t1", ad_industry="t1", ad_sub_industry="t2", user_channels="c1,s1", creative_id="i1"),
    dict(label=0.0, ts_ms=1481238000000, channel="c9", sub_channel="s9", creative_length=0.9,
         ad_category="x", ad_industry="y", ad_sub_industry="z", user_channels="", creative_id="i9"),
    dict(label=1.0, ts_ms=1481198400000, channel="c2", sub_channel="s2", creative_length=-1.0,
         ad_category="t3", ad_industry="x", ad_sub_industry="y", user_channels="c20", creative_id="i2"),
]
EXPECTED_TEXT = [
    "1.0 1:1.0 25:1.0 30:1.0 32:1.0 33:1.0 38:1.0 49:1.0",
    "0.0 24:1.0 27:1.0 28:1.0 35:1.0 36:1.0 40:1.0",
    "1.0 13:1.0 26:1.0 31:1.0 34:1.0 37:1.0 59:1.0",
]


@pytest.fixture(scope="module")
def six(spark):
    lookups = LookupSet.from_lines(text_lines(spark, LOOKUP_FILES))
    settings_df = load_settings(text_lines(spark, SETTINGS))
    layouts = feature_layout(settings_df, lookups.vocabulary)
    return lookups, collect_profile(settings_df, "six"), collect_layout(layouts, "six"), layouts


def test_loader_rules(six):
    lookups, *_ = six
    vocab = {(r["file"], r["key"]): r["local_index"] for r in lookups.vocabulary.collect()}
    assert vocab[("cpv_channel.conf", "c1")] == 1 and vocab[("cpv_channel.conf", "c2")] == 2
    assert lookups.vocab_size("cpv_channel.conf") == 2
    rates = {r["key"]: r["rate"] for r in lookups.rates.collect()}
    assert rates == {"i1": 0.5, "i2": 1.0, "total": 1234.0}


def test_rejected_rate_lines_are_reported(spark):
    rejected = L.rejected_rate_lines(text_lines(spark, LOOKUP_FILES)).collect()
    assert sorted(r["reason"] for r in rejected) == ["nan", "negative"]


def test_vocabulary_gap_fails_the_load(spark):
    bad = text_lines(spark, {"featureHandlerConf/cpv_osType.conf": ["ios\t1", "android\t3"]})
    with pytest.raises(L.LookupValidationError):
        LookupSet.from_lines(bad)


def test_settings_and_layout(six):
    _, settings, layout, _ = six
    assert settings.enabled == ("F01", "F06", "F09", "F10", "F13", "F21")
    assert settings.rate_width == pytest.approx(0.05000000074505806, abs=1e-18)
    assert [(r.group_id, r.first_index, r.width) for r in layout.ranges] == [
        ("F01", 1, 24), ("F06", 25, 3), ("F09", 28, 4), ("F10", 32, 4), ("F13", 36, 4), ("F21", 40, 20)]
    assert layout.dimension == 59


@pytest.mark.parametrize("opts", [EncodeOptions(), EncodeOptions(broadcast_max_bytes=0, map_max_keys=0)])
def test_hand_worked_samples(spark, six, opts):
    lookups, settings, layout, _ = six
    samples = encode(impressions(spark, ROWS), settings, layout, lookups, opts=opts)
    texts = [r["t"] for r in samples.orderBy("line_no")
             .select(sample_text(F.col("label"), F.col("entries")).alias("t")).collect()]
    assert texts == EXPECTED_TEXT


def test_catalog_names_every_index(spark, six):
    lookups, _, layout, layouts = six
    catalog = {r["feature_index"]: (r["group_id"], r["key"])
               for r in feature_catalog(layouts, lookups.vocabulary).where("profile = 'six'").collect()}
    assert len(catalog) == layout.dimension
    assert catalog[1] == ("F01", "0") and catalog[24] == ("F01", "23")
    assert catalog[25] == ("F06", "c1") and catalog[27] == ("F06", "none")
    assert catalog[40] == ("F21", "1") and catalog[59] == ("F21", "20")


def test_encoding_properties_on_tables(spark, small_dir):
    w = Workload(spark, small_dir)
    encoded = w.encoded("all")
    d = encoded.dimension
    bad = encoded.samples.where(
        (F.size("entries") == 0)
        | ~F.forall("entries", lambda e: (e["index"] >= 1) & (e["index"] <= d))
        | (F.size(F.array_distinct(F.transform("entries", lambda e: e["index"]))) != F.size("entries"))
        | (F.col("entries") != F.array_sort("entries")))
    assert bad.count() == 0
    assert encoded.samples.count() == w.valid().count()


def test_encoding_paths_agree(spark, small_dir):
    w = Workload(spark, small_dir)
    fast = w.encoded("all").samples
    slow = w.encoded("all", opts=EncodeOptions(broadcast_max_bytes=0, map_max_keys=0)).samples
    diff = fast.join(slow.withColumnRenamed("entries", "other"), ["file_name", "line_no", "label"])
    assert diff.where(F.col("entries") != F.col("other")).count() == 0
    assert diff.count() == fast.count()


def test_large_lookups_share_one_join(spark, tiny_dir):
    encoded = Workload(spark, tiny_dir).encoded("all", opts=EncodeOptions(broadcast_max_bytes=0)).samples
    joins = [line for line in encoded._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join " in line]
    assert 0 < len(joins) <= 4


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_single_groups_match_reference_sql(spark, scale):
    tables = data_dir(scale)
    con = duck(tables)
    for name, sql in features.FEATURE_SQL.items():
        assert_same_rows(getattr(features, name)(spark, tables), con, sql)


def test_raw_rates_match_reference_sql(spark, small_dir):
    con = duck(small_dir)
    assert_same_rows(scoring_jobs.encode_raw_rates(spark, small_dir), con, scoring_jobs.ENCODE_RAW_RATES_SQL)


def test_reload_round_trip(spark, small_dir):
    written = scoring_jobs.encode_samples(spark, small_dir).select("label", "entries")
    reloaded = scoring_jobs.reload_samples(spark, small_dir)
    dim = Workload(spark, small_dir).layout("all").dimension
    assert reloaded.where(F.col("size") != dim).count() == 0
    assert written.exceptAll(reloaded.select("label", "entries")).count() == 0
    assert reloaded.select("label", "entries").exceptAll(written).count() == 0
