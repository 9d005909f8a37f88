"""Reruns replace their date, and text checks hold on rows made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import columns as C
from ledgerline.plans import events_batch, risk_jobs
from ledgerline.sinks.files import fixed_width_line
from ledgerline.sources.files import read_table, scan_dated

DAY = dt.date(2025, 2, 14)


def test_rerun_of_a_day_leaves_no_old_type(spark, medium, tmp_path):
    raw = read_table(spark, medium, "raw_events")
    out = str(tmp_path / "batch")
    assert events_batch.run_daily_batch(spark, raw, DAY, out).count() > 0
    again = raw.where("event_type = 'click'")
    expected = again.where(F.col("event_date") == F.lit(DAY)).select("event_id").distinct().count()
    assert expected > 0
    assert events_batch.run_daily_batch(spark, again, DAY, out).count() == expected


def test_rerun_of_a_backfill_leaves_no_old_type(spark, medium, tmp_path):
    raw, calendar = read_table(spark, medium, "raw_events"), read_table(spark, medium, "holiday_calendar")
    span, out = (dt.date(2025, 1, 1), dt.date(2025, 1, 4)), str(tmp_path / "batch")
    assert events_batch.run_backfill(spark, raw, calendar, *span, out).select("event_type").distinct().count() > 1
    again = events_batch.run_backfill(spark, raw.where("event_type = 'click'"), calendar, *span, out)
    assert [r[0] for r in again.select("event_type").distinct().collect()] == ["click"]


def test_risk_backfill_equals_its_days_and_reruns_replace(spark, medium, tmp_path):
    days = [DAY + dt.timedelta(days=i) for i in range(3)]
    base = str(tmp_path / "range")
    whole = risk_jobs.run_risk_backfill(spark, medium, days[0], days[-1], base).drop("processedAt")
    single = [risk_jobs.run_risk_daily(spark, medium, day, str(tmp_path / str(day)))["loaded"] for day in days]
    single = single[0].unionByName(single[1]).unionByName(single[2]).select(*risk_jobs.DAILY_COLUMNS).drop("processedAt")
    before = whole.count()
    assert before == single.count() > 0 and whole.exceptAll(single).isEmpty()
    risk_jobs.run_risk_backfill(spark, medium, days[1], days[1], base)
    assert spark.read.parquet(f"{base}/risk_table").count() == before
    # Made up for this test: a day whose triggers are gone from the source.
    changed = tmp_path / "changed"
    for name in ("cardholders", "payments", "merchants"):
        read_table(spark, medium, name).write.parquet(f"{changed}/{name}.parquet")
    (read_table(spark, medium, "risk_triggers").where(F.to_date("risk_trigger_date") != F.lit(days[1]))
     .write.parquet(f"{changed}/risk_triggers.parquet"))
    left = risk_jobs.run_risk_backfill(spark, str(changed), days[0], days[-1], base)
    assert {r[0] for r in left.select("processDate").distinct().collect()} == {days[0], days[2]}


def test_trigger_date_reaches_the_scan(spark, medium, tmp_path, capfd):
    feed = scan_dated(read_table(spark, medium, "risk_feed"), DAY, "feed_date")
    feed = feed.observe("rows", F.count(F.lit(1)).alias("rows"))
    risk_jobs.risk_trigger_rows(feed, DAY, dt.datetime(2025, 2, 15)).explain()
    assert "EqualTo(feed_date,2025-02-14)" in capfd.readouterr().out


def test_risk_load_sends_only_its_own_day_and_reruns_replace(spark, medium, tmp_path):
    written = []
    delivery = risk_jobs.Delivery(str(tmp_path / "table"), str(tmp_path / "audit"), str(tmp_path / "status"),
                                  "http://risk-api.invalid/", {"dry_run": True}, lambda df: written.append(df.count()))
    counts = [risk_jobs.job_risk_triggers(spark, medium, day, delivery).count()
              for day in (DAY, DAY + dt.timedelta(days=1), DAY)]
    assert counts[0] == counts[2] > 0 and written == counts
    assert spark.read.parquet(str(tmp_path / "table")).count() == counts[0] + counts[1]
    assert spark.read.option("header", True).csv(str(tmp_path / "audit")).count() == counts[2]


def test_text_after_a_value_is_no_json(spark):
    rows = [('{"a":1}', True), ('{"a":1}] x', False), ('{"a":1}} x', False), ('{"a":1}, {"b":2}', False),
            ('{"event_id":"a"}] {}', False), (' [1, 2] ', True), ('{"a":1,"a":2}', True), ("", False), (None, False)]
    df = spark.createDataFrame(rows, "text string, valid boolean")
    assert df.where(C.json_is_valid("text") != F.col("valid")).collect() == []


def test_values_too_long_for_their_field_fail(spark):
    df = spark.createDataFrame([("abcdef",)], "name string")
    assert df.select(fixed_width_line([("name", 8)])).first()[0] == "abcdef  "
    with pytest.raises(Exception, match="longer than 4"):
        df.select(fixed_width_line([("name", 4)])).collect()


def test_messages_keep_microseconds(spark):
    df = spark.sql("SELECT 'a' AS event_id, TIMESTAMP '2025-01-01 10:00:00.409287' AS at")
    assert ".409287" in bytes(events_batch.encode_messages(df).first().value).decode()
