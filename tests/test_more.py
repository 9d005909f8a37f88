"""Step runner, record validation, topic checks, masked and configured streams."""

import datetime as dt
import hashlib
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerline.plans import exports
from ledgerline.streaming import jobs as S
from ledgerline.streaming.decode import DEAD_LETTER_COLUMNS
from oracle import assert_same, spark_rows
from test_streams import python_decode, reference_events, stage


def test_topic_fields_against_python(spark, odd):
    from ledgerline.plans.messages import validate_topic_fields_query
    from ledgerline.streaming.decode import TOPIC_FIELDS

    got = {(r[0], r[1], r[2]): (r[3], r[4]) for r in validate_topic_fields_query(spark, odd).collect()}
    rows = pq.read_table(f"{odd}/event_messages.parquet").to_pylist()
    assert len(got) == len(rows)
    for r in rows:
        obj = None
        if r["value"]:
            try:
                obj = json.loads(r["value"].decode("utf-8"))
            except (UnicodeDecodeError, ValueError):
                obj = None
        key = (r["topic"], r["partition"], r["offset"])
        if not isinstance(obj, dict):
            assert got[key] == (False, None), key
            continue
        missing = sorted(set(TOPIC_FIELDS.get(r["topic"], [])) - set(obj))
        assert got[key] == (not missing, missing), key


def test_cassandra_rows_are_keyed(spark, odd):
    rows = exports.sink_cassandra_query(spark, odd)
    assert rows.columns == [c.lower() for c in rows.columns]
    assert rows.groupBy("file_name", "line_no").count().where("count > 1").count() == 0


def _mask(key, value):
    if value is None:
        return None
    if key == "email":
        return hashlib.sha256(value.encode()).hexdigest()
    if key in ("session_id", "device_id"):
        return hashlib.md5(value.encode()).hexdigest()
    if key == "phone":
        return "***-***-****"
    if key == "ssn":
        return "***-**-****"
    return value


def test_masked_stream_masks_payload_keys(spark, odd, tmp_path):
    src = stage(spark, odd, str(tmp_path / "in"))
    out = str(tmp_path / "masked")
    S.start_parquet_sink(S.masked_event_stream(S.message_file_stream(spark, src, 1)), out,
                         S.StreamSettings(str(tmp_path / "ckpt"), available_now=True)).awaitTermination()
    got = {r[0]: r[1] for r in S.read_first_copies(spark, out, ["event_id", "payload"]).collect()}
    best, _ = reference_events(odd)
    assert set(got) == set(best)
    for eid, (_, _, obj) in best.items():
        payload = obj.get("payload")
        if isinstance(payload, dict) and all(isinstance(v, (str, type(None))) for v in payload.values()):
            assert got[eid] == {k: _mask(k, v) for k, v in payload.items()}, eid


@pytest.mark.parametrize("table_set", ["medium", "odd"])
def test_single_operator_queries(spark, request, table_set):
    from ledgerline.plans import table_queries as TQ

    root = request.getfixturevalue(table_set)
    assert_same(TQ.lookup_active_reference_query(spark, root), TQ.LOOKUP_ACTIVE_REFERENCE_SQL, root)
    assert_same(TQ.flag_pii_query(spark, root), TQ.FLAG_PII_SQL, root)
    keys = TQ.dedup_by_key_query(spark, root).select("customer_lpid", "transaction_date")
    assert keys.count() == keys.distinct().count() == \
        spark.read.parquet(f"{root}/risk_feed.parquet").select("customer_lpid", "transaction_date").distinct().count()


@pytest.mark.parametrize("table_set", ["medium", "odd"])
def test_one_day_merge_and_upsert_equal_replays(spark, request, table_set):
    from ledgerline.plans import table_queries as TQ
    from test_cardholders import _rows, replay_dimension, replay_upsert

    root = request.getfixturevalue(table_set)
    day = TQ.DAY
    master = _rows(f"{root}/cardholders.parquet")
    snaps = [s for s in _rows(f"{root}/cardholder_snapshots.parquet") if s["snapshot_date"] == day]
    assert sorted(spark_rows(TQ.scd2_merge_query(spark, root)), key=str) == replay_dimension(master, snaps)
    assert sorted(spark_rows(TQ.upsert_query(spark, root)), key=str) == replay_upsert(master, snaps, day)


def _window_reference(odd, size_min, slide_min, dedup, allowed=None):
    msgs = sorted(pq.read_table(f"{odd}/event_messages.parquet").to_pylist(),
                  key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
    seen, full, on_time, newest = set(), {}, {}, None
    for r in msgs:
        if r["topic"] != "raw.events":
            continue
        obj = python_decode(r["value"])
        if obj is None or (dedup and obj["event_id"] in seen):
            continue
        seen.add(obj["event_id"])
        ms = obj.get("timestamp_ms")
        if not str(ms).isdigit() or (allowed is not None and obj.get("event_type") not in allowed):
            continue
        ts = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(ms))
        late = newest is not None and ts < newest - dt.timedelta(minutes=10)
        newest = ts if newest is None else max(newest, ts)
        step = slide_min * 60
        base = int(ts.replace(tzinfo=dt.timezone.utc).timestamp() // step) * step
        for start in range(base - (size_min * 60 // step) * step, base + 1, step):
            s = dt.datetime.fromtimestamp(start, dt.timezone.utc).replace(tzinfo=None)
            if s <= ts < s + dt.timedelta(minutes=size_min):
                key = (s, obj.get("event_type"))
                full[key] = full.get(key, 0) + 1
                if not late:
                    on_time[key] = on_time.get(key, 0) + 1
    return full, on_time


def _check_counts(got, full, on_time):
    assert set(got) <= set(full)
    for key, n in on_time.items():
        assert got.get(key, 0) >= n, key
    for key, n in got.items():
        assert 1 <= n <= full[key]


def test_sliding_counts(spark, odd, tmp_path):
    src = stage(spark, odd, str(tmp_path / "in"))
    out = str(tmp_path / "counts")
    S.start_count_stream(S.sliding_count_stream(S.message_file_stream(spark, src, 1)), out,
                         S.StreamSettings(str(tmp_path / "ckpt"), available_now=True)).awaitTermination()
    got = {(r[0], r[2]): r[3] for r in S.read_counts(spark, out).collect()}
    full, on_time = _window_reference(odd, 10, 5, dedup=False)
    _check_counts(got, full, on_time)
    assert all((r[1] - r[0]) == dt.timedelta(minutes=10) for r in S.read_counts(spark, out).collect())


def test_configured_stream(spark, odd, tmp_path):
    src = stage(spark, odd, str(tmp_path / "in"))
    rows, dead, out = str(tmp_path / "rows"), str(tmp_path / "dead"), str(tmp_path / "counts")
    q1 = S.start_configured_row_stream(S.message_file_stream(spark, src, 1), rows, dead, S.StreamSettings(str(tmp_path / "c1"), available_now=True))
    q2 = S.start_configured_count_stream(S.message_file_stream(spark, src, 1), out,
                                         S.StreamSettings(str(tmp_path / "c2"), available_now=True))
    q1.awaitTermination()
    q2.awaitTermination()
    got = {(r[0], r[2]): r[3] for r in S.read_added_counts(spark, out).collect()}
    full, on_time = _window_reference(odd, 5, 2, dedup=True, allowed=S.ALLOWED_TYPES)
    _check_counts(got, full, on_time)
    stored = spark.read.parquet(rows)
    assert stored.where(~F.col("event_type").isin(S.ALLOWED_TYPES)).count() == 0
    assert "event_date" in stored.columns
    best, _ = reference_events(odd)
    complete = {i for i, (_, _, obj) in best.items()
                if obj.get("event_type") in S.ALLOWED_TYPES and str(obj.get("timestamp_ms", "")).isdigit()}
    assert {r[0] for r in S.read_first_copies(spark, rows, ["event_id"]).collect()} >= complete  # late ones too
    letters = spark.read.parquet(dead).select(*DEAD_LETTER_COLUMNS)
    assert letters.count() > 0 and letters.where("error IS NULL").count() == 0


def test_the_earliest_copy_of_an_event_is_counted(spark, tmp_path):
    # Messages made up for the test: copies of one event differ in type or time, within a batch and across batches.
    noon = int(dt.datetime(2025, 2, 14, 12, tzinfo=dt.timezone.utc).timestamp())

    def message(event, kind, minute, arrival):
        value = json.dumps({"event_id": event, "event_type": kind, "source_system": "web", "payload": {}, "metadata": {},
                            "timestamp_ms": str((noon + 60 * minute) * 1000)})
        return (None, value.encode(), "raw.events", arrival % 3, arrival, dt.datetime.fromtimestamp(noon + arrival, dt.timezone.utc), 0)

    batches = [[message("a", "click", 9, 5), message("a", "login", 1, 2), message("b", None, 1, 3), message("a", "logout", 1, 4)],
               [message("b", "login", 1, 20), message("a", "purchase", 2, 21), message("c", "login", 1, 22)]]
    for order in (1, -1):
        source, out = str(tmp_path / f"in{order}"), str(tmp_path / f"out{order}")
        for rows in batches:
            spark.createDataFrame(rows[::order], S.MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
            settings = S.StreamSettings(str(tmp_path / f"checkpoint{order}"), available_now=True)
            S.start_configured_count_stream(S.message_file_stream(spark, source), out, settings).awaitTermination()
        found = {(row.window_start.minute, row.event_type): row.event_count for row in S.read_added_counts(spark, out).collect()}
        assert found == {(58, "login"): 2, (0, "login"): 2}  # a at 12:01 and c at 12:01, as b first came without a type


def test_risk_deliveries(spark, medium, tmp_path):
    import datetime as _d

    from ledgerline.plans import risk_jobs
    from ledgerline.sinks.files import read_csv_exact

    base = str(tmp_path / "daily")
    result = risk_jobs.run_risk_daily(spark, medium, _d.date(2025, 2, 14), base)
    loaded = result["loaded"].count()
    gate = result["gate"][0]
    assert gate["total_records"] == loaded and gate["status"] in ("PASSED", "FAILED")
    assert (gate["status"] == "PASSED") == (gate["null_scores"] == 0)
    assert spark.read.parquet(f"{base}/checks/orphans").first()["status"] in ("OK", "ERROR")
    assert spark.read.parquet(f"{base}/reports/top_high_risk_customers").count() <= 10
    assert read_csv_exact(spark, f"{base}/audit_extract").count() == loaded

    delivery = risk_jobs.Delivery(table_path=str(tmp_path / "table"), audit_path=str(tmp_path / "audit"),
                                  status_path=str(tmp_path / "status"), rest_url="http://risk-api.invalid",
                                  rest_options={"dry_run": True})
    rows = risk_jobs.job_risk_triggers(spark, medium, _d.date(2025, 2, 14), delivery).count()
    assert spark.read.parquet(str(tmp_path / "status")).count() == rows
    audit = read_csv_exact(spark, str(tmp_path / "audit"))
    assert audit.columns == ["customerLpid", "riskScore", "riskIndicator", "processedAt"] and audit.count() == rows
