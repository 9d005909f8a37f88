"""Batch jobs compared with plain-SQL statements of the same results."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import events_batch, payments, quality, risk_jobs, staged_elt
from oracle import assert_same, duck_rows, spark_rows

NOW = dt.datetime(2025, 2, 15, 1, 2, 3, tzinfo=dt.timezone.utc)
SETS = ["medium", "odd"]


@pytest.fixture(params=SETS)
def root(request):
    return request.getfixturevalue(request.param)


def test_daily_batch_one_row_per_id(spark, root):
    out = events_batch.job_daily_batch_query(spark, root, now=NOW)
    _, expected = duck_rows(events_batch.DAILY_BATCH_KEYS_SQL, root)
    ids = [r[0] for r in spark_rows(out.select("event_id"))]
    assert len(ids) == len(set(ids))
    assert sorted(map(str, ids)) == sorted(str(r[0]) for r in expected)
    consts = out.select("batch_date", "processed_at", "pipeline_version").distinct().collect()
    assert len(consts) == 1 and consts[0][0] == dt.date(2025, 2, 14) and consts[0][2] == "1.0.0"
    assert out.where("event_date <> DATE'2025-02-14'").count() == 0


def test_daily_batch_rerun_replaces(spark, medium, tmp_path):
    path = str(tmp_path / "batch")
    first = events_batch.job_daily_batch_query(spark, medium, output=path, now=NOW).count()
    events_batch.job_daily_batch_query(spark, medium, dt.date(2025, 2, 13), output=path, now=NOW)
    again = events_batch.job_daily_batch_query(spark, medium, output=path, now=NOW)
    assert again.count() == first
    assert spark.read.parquet(path).count() > first


def test_empty_event_types_stay_empty(spark, medium, tmp_path):
    raw = spark.read.parquet(f"{medium}/raw_events.parquet").withColumn("event_type", F.lit(""))
    day = events_batch.run_daily_batch(spark, raw, dt.date(2025, 2, 14), str(tmp_path / "batch"), NOW)
    assert [tuple(row) for row in day.select("event_type").distinct().collect()] == [("",)]


def test_cleanse_matches_sql(spark, root):
    out = events_batch.job_cleanse_query(spark, root, now=NOW).drop("processed_at")
    assert_same(out, events_batch.CLEANSE_ROWS_SQL, root)


def test_backfill_keys_match_sql(spark, root):
    out = events_batch.job_backfill_batch_query(spark, root, now=NOW)
    assert_same(out.select("event_id", "batch_date"), events_batch.BACKFILL_KEYS_SQL, root)


def test_staged_load_matches_sql_and_rerun_adds_nothing(spark, root, tmp_path):
    raw = spark.read.parquet(f"{root}/raw_events.parquet")
    store, day = str(tmp_path / "store"), dt.date(2025, 2, 14)
    staged_elt.create_staged_store(spark, store)
    first = staged_elt.staged_load(raw, store, day, NOW)
    assert_same(first.target.drop("loaded_at"), staged_elt.STAGED_TARGET_ROWS_SQL, root)
    tables = ("staging", "transformed", "target", "quarantine")
    before = {name: getattr(first, name).count() for name in tables}
    rows = sorted(spark_rows(first.target.drop("loaded_at")), key=str)
    later = NOW + dt.timedelta(hours=1)
    second = staged_elt.staged_load(raw, store, day, later)
    assert {name: getattr(second, name).count() for name in tables} == before
    assert sorted(spark_rows(second.target.drop("loaded_at")), key=str) == rows
    assert {r[0] for r in second.target.select("loaded_at").distinct().collect()} == {later.replace(tzinfo=None)}
    steps = sorted(r[0] for r in second.audit.select("step").collect())
    assert steps == ["extract", "extract", "load", "load"]
    assert second.staging.where("is_processed").count() == second.staging.count()


def test_risk_trigger_load_matches_sql(spark, root):
    out = risk_jobs.job_risk_triggers_query(spark, root, now=NOW).drop("processedAt")
    assert_same(out, risk_jobs.RISK_TRIGGER_ROWS_SQL, root)


def test_risk_daily_matches_sql(spark, root):
    out = risk_jobs.job_risk_daily_query(spark, root, now=NOW).drop("processedAt")
    assert_same(out, risk_jobs.RISK_DAILY_ROWS_SQL, root)


def test_risk_changes_match_sql(spark, root):
    out = risk_jobs.risk_change_audit_query(spark, root, now=NOW).drop("changed_at")
    assert_same(out, risk_jobs.RISK_CHANGES_SQL, root)


def test_cast_numeric_matches_sql(spark, root):
    assert_same(risk_jobs.cast_numeric_query(spark, root), risk_jobs.CAST_NUMERIC_SQL, root)


@pytest.mark.parametrize("fn,sql", [
    (payments.lookup_join_query, payments.LOOKUP_JOIN_SQL),
    (payments.drop_null_rows_query, payments.DROP_NULL_ROWS_SQL),
    (payments.count_by_group_query, payments.COUNT_BY_GROUP_SQL),
    (quality.quality_metrics_query, quality.QUALITY_METRICS_SQL),
    (quality.quality_log_query, quality.QUALITY_LOG_SQL),
    (quality.null_profile_query, quality.NULL_PROFILE_SQL),
    (risk_jobs.distinct_rows_query, risk_jobs.DISTINCT_ROWS_SQL),
    (risk_jobs.archive_old_rows_query, risk_jobs.ARCHIVE_OLD_ROWS_SQL),
    (events_batch.scan_lookback_query, events_batch.SCAN_LOOKBACK_SQL),
    (events_batch.exclude_holidays_query, events_batch.EXCLUDE_HOLIDAYS_SQL),
])
def test_table_queries_match_sql(spark, root, fn, sql):
    assert_same(fn(spark, root), sql, root)


def test_quality_metrics_empty_day_gives_zeros(spark, medium):
    out = quality.quality_metrics_query(spark, medium, dt.date(2030, 1, 1))
    assert sorted(spark_rows(out)) == [("Duplicate Records", 0, "OK"), ("Null Risk Scores", 0, "OK"),
                                       ("Total Records", 0, "OK")]


def test_archive_rerun_adds_nothing(spark, medium, tmp_path):
    path = str(tmp_path / "archive")
    spark.read.parquet(f"{medium}/risk_history.parquet").limit(0).write.parquet(path)
    first = risk_jobs.archive_old_rows_query(spark, medium, output=path).count()
    again = risk_jobs.archive_old_rows_query(spark, medium, output=path).count()
    assert first == again > 0


def test_staged_load_rewrites_only_touched_dates(spark, tmp_path):
    # Made-up events: the last day updates an event of the first day's date 1 and leaves date 2 alone.  The day between
    # has no events and purges all staged ones.
    def event(id_, day, seen, kind="click", payload="{}"):
        return id_, kind, "web", dt.datetime(2025, 2, seen, 12), payload, dt.date(2025, 2, day), False, None

    raw = spark.createDataFrame(
        [event("a", 2, 1), event("b", 2, 2), event("x", 2, 2, payload="{"), event("a", 12, 12, "login"), event("c", 12, 12)],
        "event_id string, event_type string, source_system string, event_timestamp timestamp, raw_payload string, "
        "event_date date, is_processed boolean, created_at string")
    store = tmp_path / "store"
    staged_elt.create_staged_store(spark, str(store))
    staged_elt.staged_load(raw, str(store), dt.date(2025, 2, 2), NOW)

    def files(name, day):
        return {path.name for path in (store / name / f"stored_for=2025-02-{day}").glob("*.parquet")}

    kept, rewritten = files("target", "02"), files("target", "01")
    assert staged_elt.staged_load(raw, str(store), dt.date(2025, 2, 11), NOW).staging.isEmpty()
    state = staged_elt.staged_load(raw, str(store), dt.date(2025, 2, 12), NOW)
    assert kept and files("target", "02") == kept
    assert rewritten and not files("target", "01") & rewritten
    rows = state.target.select("event_id", "event_type", F.dayofmonth("event_date"), F.dayofmonth("batch_date")).collect()
    assert sorted(map(tuple, rows)) == [("a", "login", 1, 12), ("b", "click", 2, 2), ("c", "click", 12, 12)]
    assert [row.event_id for row in state.quarantine.collect()] == ["x"]
    assert sorted(row.event_id for row in state.staging.collect()) == ["a", "c"]
    counts = state.audit.select("step", F.dayofmonth("batch_date"), "record_count").collect()
    assert sorted(map(tuple, counts)) == [("extract", 2, 3), ("extract", 11, 0), ("extract", 12, 2),
                                          ("load", 2, 2), ("load", 11, 0), ("load", 12, 2)]
