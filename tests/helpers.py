"""Builders of small made-up inputs for the tests."""

from __future__ import annotations

from viewrate.operators.parse import VALID_COLUMNS
from viewrate.sources.tables import TEXT_LINES_SCHEMA

DEFAULT_IMPRESSION = {
    "file_name": "vtr/dt=2026-10-01/src000-00000.log", "line_no": 1, "label": 0.0,
    "slot_id": "ps000001", "client_type": "app", "device_type": "phone", "creative_id": "cr00000001",
    "creative_length": 15.0, "ts_ms": 1790812800000, "channel": "c1", "sub_channel": "s1",
    "city_id": "1001", "os_type": "ios", "advertiser_id": "adv00001", "ad_category": "t1",
    "ad_sub_industry": "t2", "ad_industry": "t3", "cookie": "0000000000000001", "cast_id": "cast1",
    "video_id": "v000000001", "keywords": "", "user_platform": "pf1", "user_ad_industries": "",
    "user_channels": "", "user_sex": "f", "user_age": "25-34",
}

IMPRESSION_DDL = ", ".join(
    f"{c} {'double' if c == 'label' else 'bigint' if c in ('line_no', 'ts_ms') else 'float' if c == 'creative_length' else 'string'}"
    for c in VALID_COLUMNS)


def impressions(spark, rows: list[dict]):
    """Typed impressions from partial dicts; missing fields take the defaults above."""
    full = []
    for i, r in enumerate(rows):
        row = {**DEFAULT_IMPRESSION, "line_no": i + 1, **r}
        full.append(tuple(row[c] for c in VALID_COLUMNS))
    return spark.createDataFrame(full, IMPRESSION_DDL)


def text_lines(spark, files: dict[str, list[str]]):
    """A text-lines table (file_name, line_no, line) from file name -> lines."""
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, TEXT_LINES_SCHEMA)


def log_line(fields: list[str]) -> str:
    return "\t".join(fields)


def valid_fields() -> list[str]:
    """The 24 fields of one valid made-up log line."""
    d = DEFAULT_IMPRESSION
    return ["1.0", d["slot_id"], d["client_type"], d["device_type"], d["creative_id"], "15",
            str(d["ts_ms"]), d["channel"], d["sub_channel"], d["city_id"], d["os_type"],
            d["advertiser_id"], d["ad_category"], d["ad_sub_industry"], d["ad_industry"], d["cookie"],
            d["cast_id"], d["video_id"], "kw", d["user_platform"], "t1,t2", "c1,s1", "f", "25-34"]
