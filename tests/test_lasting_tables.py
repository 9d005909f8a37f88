"""Tables that are kept over many loads, joins by time, published messages and the personal-data search."""

import datetime as dt
import os
import random
import re
from collections import Counter
from decimal import Decimal

import pytest
from oracle import assert_same, duck_rows
from pyspark.sql import functions as F

from ledgerline.plans import (cardholders, incremental_events, payments, personal_data, risk_jobs, risk_reports,
                              risk_store)
from ledgerline.streaming import jobs, publish
from ledgerline.streaming.decode import validate_topic_fields


def day(n, month=2):
    return dt.date(2025, month, n)


def at(n, hour=0, minute=0):
    return dt.datetime(2025, 2, n, hour, minute)


# ------------------------------------------------------------- as of payment

def test_payments_get_the_version_of_their_day(spark, medium):
    master, snapshots, paid = (spark.read.parquet(f"{medium}/{name}.parquet")
                               for name in ("cardholders", "cardholder_snapshots", "payments"))
    dimension = cardholders.cardholder_dimension(master, snapshots)
    found = {row.transaction_id: row for row in payments.payments_with_cardholder(paid, dimension).collect()}
    versions = {}
    for row in dimension.collect():
        versions.setdefault(row.customer_id, []).append(row)
    for row in paid.select("transaction_id", "customer_id", F.to_date("transaction_date").alias("day")).collect():
        want = [v for v in versions.get(row.customer_id, []) if v.effective_date <= row.day < v.expiry_date]
        got = found.pop(row.transaction_id)
        assert len(want) <= 1
        assert got[-4:] == ((want[0].tier, want[0].home_region, want[0].is_active, want[0].effective_date) if want else (None,) * 4)
    assert not found


def test_a_later_snapshot_changes_no_earlier_payment(spark):
    # Made-up cardholder with one change; the second snapshot comes later than the payments.
    master = spark.createDataFrame([(1, "C1", "GOLD", "WEST", "a@b.example", "x", True, at(1))],
                                   "customer_id long, customer_lpid string, tier string, home_region string, email string, "
                                   "address string, is_active boolean, updated_at timestamp")
    schema = ("customer_id long, snapshot_date date, customer_lpid string, tier string, home_region string, email string, "
              "address string, is_active boolean, extracted_at timestamp")
    changes = [(1, day(10), "C1", None, "WEST", "a@b.example", "x", True, at(10)),
               (1, day(20), "C1", "BRONZE", "WEST", "a@b.example", "x", False, at(20))]
    paid = spark.createDataFrame(
        [(i, key, when, Decimal(i), "USD") for i, (key, when) in enumerate(
            [(1, at(1)), (1, at(9, 23, 59)), (1, at(10)), (2, at(5)), (1, dt.datetime(2025, 1, 31)), (1, at(10))])],
        "transaction_id long, customer_id long, transaction_date timestamp, transaction_amount decimal(15,2), currency string")
    results = []
    for known in (changes[:1], changes):
        dimension = cardholders.cardholder_dimension(master, spark.createDataFrame(known, schema))
        results.append(sorted(tuple(row) for row in payments.payments_with_cardholder(paid, dimension)
                              .select("transaction_id", "tier", "version_from").collect()))
    assert results[0] == results[1] == [(0, "GOLD", day(1)), (1, "GOLD", day(1)), (2, None, day(10)), (3, None, None),
                                        (4, None, None), (5, None, day(10))]


def test_dimension_as_of_equals_the_rebuild_up_to_that_day(spark, medium):
    master, snapshots = (spark.read.parquet(f"{medium}/{name}.parquet") for name in ("cardholders", "cardholder_snapshots"))
    full = cardholders.cardholder_dimension(master, snapshots).persist()
    dates = sorted(row[0] for row in snapshots.select("snapshot_date").distinct().collect())
    last_update = master.agg(F.max(F.to_date("updated_at"))).first()[0]
    checked = [d for d in dates if d >= last_update] or dates[-1:]
    for end in {checked[0], checked[len(checked) // 2], checked[-1]}:
        then = cardholders.cardholder_dimension(master, snapshots.where(F.col("snapshot_date") <= F.lit(end)))
        now = cardholders.dimension_as_of(full, end).select(*then.columns)
        assert Counter(map(tuple, now.collect())) == Counter(map(tuple, then.collect()))
    assert full.unpersist() is not None


# ---------------------------------------------------------- latest risk rows

def files_of(path):
    return {os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns
            for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def test_latest_rows_do_not_depend_on_the_order_of_loads(spark, small, tmp_path):
    history = spark.read.parquet(f"{small}/risk_history.parquet")
    dates = [row[0] for row in history.select("processDate").distinct().orderBy("processDate").collect()]
    groups = [dates[i::4] for i in range(4)]
    random.Random(1).shuffle(groups)
    path = str(tmp_path / "table")
    risk_store.create_latest_table(history.limit(0), path)
    for group in [*groups, groups[0]]:  # the last load comes twice
        table = risk_store.apply_load(history.where(F.col("processDate").isin(group)), path)
    assert_same(table, risk_store.DEDUP_LATEST_ROWS_SQL, small)


def test_a_load_leaves_other_dates_files_as_they_are(spark, tmp_path):
    schema = "id long, customerLpid string, riskScore decimal(10,2), transactionDate date, processedAt timestamp, processDate date"
    rows = [(1, "a", Decimal(5), day(1), at(1), day(1)), (2, "b", Decimal(6), day(2), at(2), day(2)),
            (3, None, Decimal(7), None, at(2), day(2))]
    path = str(tmp_path / "table")
    risk_store.create_latest_table(spark.createDataFrame(rows, schema), path)
    before = files_of(path)
    load = [(9, "b", None, day(2), at(3), day(3)), (8, "b", Decimal(1), day(2), at(3), day(3)), (4, None, None, None, at(1), day(3))]
    table = risk_store.apply_load(spark.createDataFrame(load, schema), path)
    assert sorted((row.id, row.riskScore) for row in table.collect()) == [(1, Decimal(5)), (3, Decimal(7)), (9, None)]
    kept = {name: time for name, time in files_of(path).items() if name in before}
    assert kept and kept == {name: time for name, time in before.items() if "2025-02-01" in name}


def test_reconciliation_on_hand_made_rows(spark):
    feed = [(day(1), "a", "50", "2025-02-01"), (day(2), "a", "60", "2025-02-01"), (day(1), "b", "70", "2025-02-01"),
            (day(1), None, "10", "2025-02-01"), (day(1), "", "10", "2025-02-01"), (day(1), "c", "N/A", "2025-02-03")]
    feed = spark.createDataFrame([(d, c, "t", s, "2025-02-01 00:00:00", "low", "1", t, "x", "") for d, c, s, t in feed],
                                 "feed_date date, customer_lpid string, cust_card_tokens string, risk_score string, "
                                 "risk_trigger_date string, risk_indicator string, transaction_amount string, "
                                 "transaction_date string, merchant_category string, created_at string")
    stored = spark.createDataFrame([("a", day(1), Decimal(60), "LOW"), ("b", day(1), Decimal(70), "HIGH"),
                                    (None, day(1), Decimal(10), "LOW"), ("d", day(1), None, None)],
                                   "customerLpid string, transactionDate date, riskScore decimal(10,2), riskIndicator string")
    found = {(row.customerLpid, row.transactionDate.day): (row.status, row.feed_date and row.feed_date.day)
             for row in risk_store.reconcile_risk_rows(feed, stored).collect()}
    assert found == {("a", 1): ("MATCH", 2), ("b", 1): ("DIFFERENT", 1), (None, 1): ("MATCH", 1), ("", 1): ("MISSING", 1),
                     ("c", 3): ("MISSING", 1), ("d", 1): ("EXTRA", None)}


def test_qualifying_triggers_on_hand_made_rows(spark):
    holders = spark.createDataFrame([(1, "C1", "t1", True), (2, "C2", "t2", False), (3, "C3", None, True)],
                                    "customer_id long, customer_lpid string, card_token string, is_active boolean")
    paid = spark.createDataFrame([(10, 7, Decimal(5), at(13, 23), "COMPLETED"), (11, 8, None, at(14), "pending"),
                                  (12, 7, Decimal(1), at(14), "FAILED"), (13, 7, Decimal(1), at(14), None)],
                                 "transaction_id long, merchant_id long, transaction_amount decimal(15,2), "
                                 "transaction_date timestamp, transaction_status string")
    shops = spark.createDataFrame([(7, "DINING")], "merchant_id long, merchant_category string")
    fired = [(1, 10, 75, at(14, 1)), (3, 11, 30, at(14, 2)), (2, 10, 90, at(14, 1)), (1, 12, 90, at(14, 1)),
             (1, 13, 90, at(14, 1)), (1, 10, 10, at(14, 1)), (1, 10, 80, at(15)), (1, 10, 75, at(14, 3)), (1, 99, 90, at(14, 1))]
    triggers = spark.createDataFrame([(c, t, Decimal(s), w) for c, t, s, w in fired],
                                     "customer_id long, transaction_id long, risk_score decimal(10,2), risk_trigger_date timestamp")
    found = risk_jobs.risk_trigger_extract(holders, triggers, paid, shops, day(14)).collect()
    assert [(row.customerLpid, int(row.riskScore), row.riskIndicator, row.transactionDate, row.merchantCategory, row.riskTriggerDate.hour)
            for row in found] == [("C1", 75, "HIGH", day(13), "DINING", 3), ("C1", 75, "HIGH", day(13), "DINING", 1),
                                  ("C3", 30, "LOW", day(14), None, 2)]


def test_latest_summaries_read_their_dates_only(spark, small):
    found = risk_reports.latest_daily_summaries_query(spark, small)
    assert_same(found, risk_reports.LATEST_DAILY_SUMMARIES_SQL, small, ordered=True)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "In(processDate" in plan.replace("PushedFilters: [", "").replace(" ", "") or "processDate IN" in plan


# -------------------------------------------------------- incremental events

def raw_rows():
    """Made-up events; the names say what each is for."""
    good, bad = '{"email": "x"}', '{"cut'
    rows = [("once", "click", good, 1, False), ("again", "click", good, 1, False), ("again", "login", good, 2, False),
            ("mended", "click", bad, 1, False), ("mended", "click", good, 3, False), ("done", "click", good, 1, True),
            ("done", "click", good, 2, False), ("untyped", None, good, 1, False), ("", "click", None, 2, False),
            (None, "click", good, 2, False), ("late", "click", good, 12, False)]
    return [(event, kind, "web", at(d, 5), payload, day(d), done, None) for event, kind, payload, d, done in rows]


RAW = ("event_id string, event_type string, source_system string, event_timestamp timestamp, raw_payload string, "
       "event_date date, is_processed boolean, created_at string")


def test_many_days_in_one_run_equal_a_run_for_each_day(spark, tmp_path):
    raw = spark.createDataFrame(raw_rows(), RAW)
    whole, daily = str(tmp_path / "whole"), str(tmp_path / "daily")
    for path in (whole, daily):
        incremental_events.create_event_store(spark, path)
    incremental_events.load_event_days(raw, whole, day(1), day(12), at(20))
    for n in (1, 2, 3, 12):
        incremental_events.load_event_days(raw, daily, day(n), day(n), at(20, n))

    def target(path):
        return sorted(tuple(row) for row in incremental_events.read_event_table(spark, path, "target").drop("loaded_at").collect())

    assert target(whole) == target(daily)
    assert [(row[0], row[-1].day) for row in target(whole)] == [("", 2), ("again", 1), ("done", 2), ("late", 12), ("mended", 3), ("once", 1)]
    for path in (whole, daily):
        before = target(path)
        incremental_events.load_event_days(raw, path, day(1), day(12), at(21))
        assert target(path) == before
        read = {name: incremental_events.read_event_table(spark, path, name) for name in ("staging", "quarantine", "audit")}
        assert [(row.event_id, row.batch_date) for row in read["quarantine"].collect()] == [("mended", day(1))]
        # Processed rows stay for seven days.
        assert [(row.event_id, row.is_processed) for row in read["staging"].collect()] == [("late", True)]
        counts = Counter()
        for row in read["audit"].collect():
            counts[row.step, row.batch_date.day] += row.record_count
        assert {key: n for key, n in counts.items() if n} == {
            (step, d): n for step in ("extract", "load") for d, n in ((1, 2), (2, 2), (3, 1), (12, 1))}


def test_a_run_that_broke_off_is_finished_by_the_next(spark, tmp_path, monkeypatch):
    raw, path = spark.createDataFrame(raw_rows(), RAW), str(tmp_path / "store")
    incremental_events.create_event_store(spark, path)
    with monkeypatch.context() as patch:
        patch.setattr(incremental_events, "flag_pii", lambda column: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            incremental_events.load_event_days(raw, path, day(1), day(12))
    assert incremental_events.read_event_table(spark, path, "target").count() == 0
    assert incremental_events.load_event_days(raw, path, day(1), day(12)).count() == 6


def test_incremental_events_equal_sql(spark, small):
    found = incremental_events.incremental_events_query(spark, small)
    assert_same(found, incremental_events.INCREMENTAL_EVENT_KEYS_SQL, small, columns=["event_id", "batch_date"])


# ---------------------------------------------------------------- publishing

@pytest.mark.parametrize("slices", [1, 4, 30])
def test_events_are_published_once_however_the_stream_is_cut(spark, odd, tmp_path, slices):
    messages = spark.read.parquet(f"{odd}/event_messages.parquet").orderBy("timestamp", "partition", "offset").toPandas()
    size = -(-len(messages) // slices)
    for n in range(slices):
        part = messages.iloc[n * size:(n + 1) * size]
        if len(part):
            spark.createDataFrame(part, jobs.MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    out, rejected, events, dead = (str(tmp_path / name) for name in ("out", "rejected", "events", "dead"))
    source = jobs.message_file_stream(spark, str(tmp_path / "in"), 1)
    for start in (lambda s: publish.start_publish_stream(source, out, rejected, s),
                  lambda s: jobs.start_event_stream(source, events, dead, s)):
        start(jobs.StreamSettings(str(tmp_path / f"checkpoint{id(start)}"), available_now=True)).awaitTermination()
    given = {row.event_id: row for row in jobs.read_first_copies(spark, events).collect()}
    published = publish.read_published(spark, out).collect()
    refused = spark.read.parquet(rejected).collect()
    assert Counter([row.event_id for row in published] + [row.event_id for row in refused]) == Counter(given.keys())
    assert published and all(row.error for row in refused)
    for row in published:
        event = given[row.event_id]
        assert (row.event_type, row.source_system, row.payload, row.timestamp_ms, row.status, row.message_key) == (
            event.event_type, event.source_system, event.payload, int(event.timestamp_ms), "SUCCESS", row.event_id or None)
    checked = publish.read_messages(spark, out).withColumns({"partition": F.lit(0), "offset": F.lit(0)})
    assert {row.is_valid for row in validate_topic_fields(checked).collect()} == {True}


# ------------------------------------------------------------- personal data

def test_personal_data_counts_equal_a_plain_scan(spark, odd, caplog):
    found = {tuple(row[:3]): (row.matching_rows, row.in_policy) for row in personal_data.pii_scan_query(spark, odd).collect()}
    want = Counter()
    for table in personal_data.TABLES:
        names, rows = duck_rows(f"SELECT * FROM {table}", odd)
        for row in rows:
            for name, value in zip(names, row):
                text = value.decode("utf-8", "replace") if isinstance(value, bytes) else value
                for kind, pattern in personal_data.PATTERNS.items() if isinstance(text, str) else ():
                    want[table, name, kind] += bool(re.search(pattern, text))
    assert {place: n for place, (n, _) in found.items()} == {place: n for place, n in want.items() if n}
    outside = {place for place, (_, covered) in found.items() if not covered}
    assert outside and len(caplog.records) >= len(outside) and "@" not in caplog.text


def test_personal_data_patterns_on_hand_made_texts(spark):
    # Made-up values; the numbers belong to nobody.
    texts = {"email": ["mail a@b.co!", "A%@x-y.de9"], "ssn": ["(123-45-6789)"], "phone": ["555-123-4567.", "(555) 123-4567"],
             "credit_card": ["1234567812345678", "no 1234 5678 1234 5678 "],
             None: ["a@.co", "@b.co", "a@b.c", "1123-45-6789", "123-45-6789-", "x555-123-4567", "12345678123456781", "1234  5678 1234 5678"]}
    for kind, values in texts.items():
        for value in values:
            rows = spark.createDataFrame([(value, value.encode(), 1), (None, None, 2)], "a string, b binary, c int")
            found = {tuple(row) for row in personal_data.count_personal_data(rows).collect()}
            assert found == ({("a", kind, 1), ("b", kind, 1)} if kind else set()), value
