"""Log parsing and validation: hand-made edge cases and the DuckDB statement of the rules."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, duck, rows_of_spark
from helpers import log_line, valid_fields
from viewrate.operators import parse as P
from viewrate.plans import ingest
from viewrate.plans.context import Workload
from viewrate.plans.validated_log import bucket_count
from viewrate.sources.tables import IMPRESSION_LOG_SCHEMA


def _log(spark, lines: list[str]):
    arrived = dt.datetime(2026, 10, 2)
    rows = [("f.log", i + 1, line, arrived) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, IMPRESSION_LOG_SCHEMA)


def _with(pos: int, value: str) -> str:
    fields = valid_fields()
    fields[pos - 1] = value
    return log_line(fields)


# Made-up log lines: each changes one field of a valid line; expected first failing rule.
CASES = [
    (log_line(valid_fields()), None),
    (log_line(valid_fields() + ["req-123"]), None),
    (_with(23, ""), None),
    (log_line(valid_fields()[:23] + [""]), "too_few_fields"),
    (log_line(valid_fields()[:23] + ["", "req-9"]), None),
    (log_line(valid_fields()[:23]), "too_few_fields"),
    (_with(6, "abc"), "bad_length"),
    (_with(6, ""), "bad_length"),
    (_with(6, "15s"), "bad_length"),
    (_with(6, "-1"), None),
    (_with(7, "12.0"), "bad_timestamp"),
    (_with(7, " 12 "), "bad_timestamp"),
    (_with(1, "x"), "bad_label"),
    (_with(1, "1.0.0"), "bad_label"),
    ("", "bad_label"),
    ("b\t0", "bad_label"),
    ("a\t1.0", "bad_label"),
    (_with(1, "1"), None),
]


def test_reject_reasons_follow_rule_order(spark):
    parsed = P.parse_lines(_log(spark, [line for line, _ in CASES])).orderBy("line_no").collect()
    assert [r["reject_reason"] for r in parsed] == [reason for _, reason in CASES]


def test_valid_line_keeps_strings_exactly(spark):
    fields = valid_fields()
    fields[8] = " s1 "        # spaces are kept
    fields[18] = "体育 allum"  # Unicode is kept
    fields[5] = "-1"
    row = P.valid_impressions(_log(spark, [log_line(fields)])).first()
    assert row["sub_channel"] == " s1 "
    assert row["keywords"] == "体育 allum"
    assert row["creative_length"] == -1.0
    assert row["label"] == 1.0 and row["ts_ms"] == int(fields[6])


def test_copies_count_once(spark):
    line = log_line(valid_fields())
    log = _log(spark, [line]).unionByName(_log(spark, [line]))
    assert P.valid_impressions(log).count() == 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_matches_reference_sql(spark, scale):
    tables = data_dir(scale)
    con = duck(tables)
    assert_same_rows(ingest.parse_impressions(spark, tables), con, ingest.PARSE_IMPRESSIONS_SQL)
    assert_same_rows(ingest.reject_reasons(spark, tables), con, ingest.REJECT_REASONS_SQL)


def test_valid_plus_rejected_is_distinct_lines(spark, small_dir):
    log = Workload(spark, small_dir).log()
    distinct = log.select("file_name", "line_no").distinct().count()
    assert P.valid_impressions(log).count() + P.rejected_lines(log).count() == distinct


def test_stage_counts_chain(spark, small_dir):
    rows = {r["stage"]: r for r in ingest.stage_row_counts(spark, small_dir).collect()}
    order = ["read", "validate", "encode", "label"]
    for a, b in zip(order, order[1:]):
        assert rows[a]["rows_out"] == rows[b]["rows_in"]
    log = Workload(spark, small_dir).log()
    assert rows["read"]["rows_in"] == log.count()


def test_daily_reports_match_reference_sql(spark, small_dir):
    con = duck(small_dir)
    assert_same_rows(ingest.slot_client_vtr_report(spark, small_dir), con, ingest.SLOT_CLIENT_VTR_REPORT_SQL)
    assert_same_rows(ingest.late_arrival_report(spark, small_dir), con, ingest.LATE_ARRIVAL_REPORT_SQL)
    assert_same_rows(ingest.top_creatives(spark, small_dir), con, ingest.TOP_CREATIVES_SQL)


def test_split_is_repeatable_and_near_share(spark, small_dir):
    first = ingest.train_test_split(spark, small_dir)
    again = ingest.train_test_split(spark, small_dir).repartition(3)
    joined = first.join(again.withColumnRenamed("is_train", "again"), ["file_name", "line_no"])
    assert joined.where(F.col("is_train") != F.col("again")).count() == 0
    share = first.agg(F.avg(F.col("is_train").cast("double"))).first()[0]
    assert abs(share - 0.8) <= 0.01


def test_key_cardinality_within_five_percent(spark, small_dir):
    got = {r["key_name"]: r["distinct_keys"] for r in ingest.approx_key_cardinality(spark, small_dir).collect()}
    con = duck(small_dir)
    exact = con.execute("WITH " + ingest.LINE_RULES_SQL + """
        SELECT count(DISTINCT slot_id), count(DISTINCT creative_id), count(DISTINCT video_id),
               count(DISTINCT cookie), count(DISTINCT city_id),
               count(DISTINCT video_id || '_' || creative_id) FROM valid""").fetchone()
    names = ["slot_id", "creative_id", "video_id", "cookie", "city_id", "video_creative"]
    for name, want in zip(names, exact):
        assert abs(got[name] - want) <= 0.05 * want


def test_raw_text_log_reads_like_the_table(spark, tiny_dir):
    from viewrate.sources.files import read_log_text
    log = Workload(spark, tiny_dir).table("impression_log")
    folder = tempfile.mkdtemp(prefix="raw-log-")
    # Two text files written from the table's lines, in line order.
    lines = log.dropDuplicates(["file_name", "line_no"]).orderBy("file_name", "line_no")
    for i, name in enumerate([r["file_name"] for r in lines.select("file_name").distinct().limit(2).collect()]):
        rows = [r["line"] for r in lines.where(F.col("file_name") == name).collect()]
        with open(f"{folder}/part-{i}.log", "w", encoding="utf-8") as out:
            out.write("\n".join(rows) + "\n")
    raw = read_log_text(spark, folder)
    assert raw.count() == sum(1 for _ in open(f"{folder}/part-0.log", encoding="utf-8")) + \
        sum(1 for _ in open(f"{folder}/part-1.log", encoding="utf-8"))
    parsed = P.valid_impressions(raw)
    assert parsed.count() > 0
    assert raw.where(F.col("arrived_at").isNull()).count() == 0


def test_more_log_makes_more_buckets_not_larger_ones():
    assert bucket_count(0) == bucket_count(50 << 20) == 8
    for gigabytes in (1, 6, 60):
        assert (gigabytes << 30) / bucket_count(gigabytes << 30) <= 16 << 20


def test_a_second_job_reads_the_validated_table(spark, tiny_dir, tmp_path, monkeypatch):
    log, folder = Workload(spark, tiny_dir).table("impression_log"), str(tmp_path)
    log.unionAll(log.limit(50)).write.parquet(folder + "/impression_log.parquet")
    want = P.valid_impressions(log, ["arrived_at"])
    first = Workload(spark, folder).valid(["arrived_at"])
    assert rows_of_spark(first) == rows_of_spark(want)
    with monkeypatch.context() as patch:
        patch.setattr(P, "parse_lines", None)  # nothing may be parsed again
        second = Workload(spark, folder).valid()
        assert second.count() == want.count()
        assert "Exchange" not in second.groupBy(*P.LINE_KEY).count()._jdf.queryExecution().executedPlan().toString()
        for table in spark.catalog.listTables():  # a later session finds the files, but not the table
            if table.name.startswith("validated_log"):
                spark.sql(f"DROP TABLE {table.name}")
        again = Workload(spark, folder).valid()
        assert rows_of_spark(again) == rows_of_spark(want.drop("arrived_at"))
        assert "Exchange" not in again.groupBy(*P.LINE_KEY).count()._jdf.queryExecution().executedPlan().toString()
    # More lines arrive: the log is another one now
    more = log.withColumn("file_name", F.concat(F.lit("new/"), "file_name"))
    more.write.mode("append").parquet(folder + "/impression_log.parquet")
    assert Workload(spark, folder).valid().where("file_name LIKE 'new/%'").count() == want.count()
