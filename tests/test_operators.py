"""Operators and column functions on small hand-made rows, including odd ones."""

import contextlib
import datetime as dt
import io
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import columns as C
from ledgerline.operators import aggregates, dedup, history, maintenance, transforms as T
from ledgerline.plans import quality
from ledgerline.streaming.decode import validate_topic_fields
from oracle import spark_rows

D = dt.date(2025, 2, 14)


def rows(df):
    return sorted(spark_rows(df), key=str)


def test_risk_band_edges(spark):
    df = spark.createDataFrame([(Decimal(v),) if v is not None else (None,)
                                for v in ["10", "24.99", "25", "50", "74.99", "75", "100", None]], "s decimal(10,2)")
    assert [r[0] for r in df.select(C.risk_band("s")).collect()] == \
        ["UNKNOWN", "UNKNOWN", "LOW", "MEDIUM", "MEDIUM", "HIGH", "HIGH", "UNKNOWN"]


def test_event_category_is_exact(spark):
    df = spark.createDataFrame([(t,) for t in ["login", "Login", "refund", "search", "x", None]], "t string")
    assert [r[0] for r in df.select(C.event_category("t")).collect()] == \
        ["auth", "other", "commerce", "engagement", "other", "other"]


def test_flag_pii_cases(spark):
    # made-up payloads for the test
    cases = ['{"email": null}', '{"a": {"email": 1}}', '{"Email": "x"}', None, '["email"]', '{"ssn": "1"}', '{"x":']
    df = spark.createDataFrame([(c,) for c in cases], "p string")
    assert [r[0] for r in df.select(C.flag_pii("p")).collect()] == [True, False, False, False, False, True, False]


def test_timestamps_and_dates(spark):
    df = spark.createDataFrame([(s,) for s in ["2025-02-14 10:11:12", "2025-02-14T10:11:12.5Z", "1736332390",
                                               "2025-02-14", "garbage", None]], "s string")
    got = [r[0] for r in df.select(C.parse_utc_timestamp("s")).collect()]
    assert got == [dt.datetime(2025, 2, 14, 10, 11, 12), dt.datetime(2025, 2, 14, 10, 11, 12, 500000),
                   None, None, None, None]
    dates = spark.createDataFrame([(s,) for s in ["2025-02-14", "14/02/2025", "2025-02-30", "20250214"]], "s string")
    assert [r[0] for r in dates.select(C.parse_iso_date("s")).collect()] == [D, None, None, None]
    ms = spark.createDataFrame([("1736332390319",), ("12.5",), (None,)], "s string")
    assert [r[0] for r in ms.select(C.epoch_millis_to_timestamp("s")).collect()] == \
        [dt.datetime(2025, 1, 8, 10, 33, 10, 319000), None, None]


def test_decimal_text(spark):
    df = spark.createDataFrame([(s,) for s in [" 7.5 ", "N/A", "1,5", "1e3", "12.345", "-0.5", "9999999999999.99",
                                               "99999999999999.99"]], "s string")
    got = [r[0] for r in df.select(C.decimal_from_text("s", 15, 2)).collect()]
    assert got == [Decimal("7.50"), None, None, None, Decimal("12.35"), Decimal("-0.50"),
                   Decimal("9999999999999.99"), None]


def test_filters(spark):
    df = spark.createDataFrame([(None, 1), ("", 2), (" ", 3), ("0", 4)], "u string, n int")
    assert [r[1] for r in T.filter_not_blank(df, "u").collect()] == [3, 4]
    nan = spark.createDataFrame([(float("nan"), 1), (None, 2)], "x double, n int")
    assert [r[1] for r in T.drop_null_rows(nan).collect()] == [1]
    assert T.require_columns(df, []).count() == 4
    assert T.filter_expr(df, None).count() == 4 and T.filter_expr(df, "n > 2").count() == 2


def test_fill_nulls_and_renames(spark):
    df = spark.createDataFrame([(None, None)], "riskScore decimal(10,2), risk_indicator string")
    out = T.normalize_columns(df)
    assert out.columns == ["riskScore", "riskIndicator"]
    filled = T.fill_nulls(out, T.RISK_FILL_DEFAULTS)
    assert filled.dtypes[0][1] == "decimal(10,2)"
    assert filled.first()[:] == (Decimal("0.00"), "UNKNOWN")
    both = spark.createDataFrame([(1.0, 2.0)], "balance double, transaction_amount double")
    assert T.normalize_columns(both).columns == ["balance", "transactionAmount"]


def test_cast_numeric_integer_and_overflow(spark):
    df = spark.createDataFrame([("1.5", "x"), ("12", "1e400")], "a string, b string")
    out = T.cast_numeric(df, {"a": "int", "b": "double", "absent": "int"}).collect()
    assert out[0][0] == 1 and out[1][0] == 12 and out[0][1] is None


def test_dedup_ordered_both_plans_agree(spark):
    data = [("k", 3, "b"), ("k", 3, "a"), ("k", None, "z"), ("j", 1, None), ("j", 1, "q"), (None, 5, "n"),
            (None, 7, "m")]
    df = spark.createDataFrame(data, "k string, n int, s string")
    same = dedup.dedup_ordered(df, ["k"], [dedup.desc("n"), dedup.desc("s")])
    assert rows(same) == rows(spark.createDataFrame([("k", 3, "b"), ("j", 1, "q"), (None, 7, "m")], df.schema))
    mixed = dedup.dedup_ordered(df, ["k"], [dedup.desc("n"), dedup.asc("s")])
    assert rows(mixed) == rows(spark.createDataFrame([("k", 3, "a"), ("j", 1, "q"), (None, 7, "m")], df.schema))
    flipped = dedup.dedup_ordered(df, ["k"], [dedup.asc("n"), dedup.desc("s")])
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        flipped.explain()
    assert "Window" not in plan.getvalue() and "Aggregate" in plan.getvalue()
    assert rows(flipped) == rows(spark.createDataFrame([("k", 3, "b"), ("j", 1, "q"), (None, 5, "n")], df.schema))


def _dim(spark, data):
    return spark.createDataFrame(data, "id int, a string, effective_date date, expiry_date date, is_current boolean")


def test_scd2_merge_cases(spark):
    end = history.OPEN_END
    old = dt.date(2024, 1, 1)
    current = _dim(spark, [(1, "x", old, end, True), (2, "y", old, end, True), (3, "z", old, end, True),
                           (1, "w", dt.date(2023, 1, 1), old, False)])
    incoming = spark.createDataFrame([(1, "x2"), (2, "y"), (4, None)], "id int, a string")
    out = history.scd2_merge(current, incoming, "id", ["a"], D)
    assert rows(out) == rows(_dim(spark, [
        (1, "w", dt.date(2023, 1, 1), old, False), (1, "x", old, D, False), (1, "x2", D, end, True),
        (2, "y", old, end, True), (3, "z", old, end, True), (4, None, D, end, True)]))
    every = history.scd2_merge(current, incoming, "id", ["a"], D, detect_changes=False)
    assert every.where("id = 2").count() == 2


def test_upsert_cases(spark):
    target = spark.createDataFrame([(1, "a", "keep", 10), (2, "b", "keep", 20)], "id int, u string, k string, n int")
    source = spark.createDataFrame([(1, None, 99), (3, "c", 30)], "id int, u string, n int")
    out = history.upsert(target, source, ["id"], ["u"])
    assert rows(out) == rows(spark.createDataFrame([(1, None, "keep", 10), (2, "b", "keep", 20), (3, "c", None, 30)],
                                                   target.schema))
    empty = spark.createDataFrame([], target.schema)
    assert history.upsert(empty, source, ["id"], ["u"]).count() == 2


def test_retention_and_deletes(spark):
    df = spark.createDataFrame([(dt.date(2025, 2, 7), True), (dt.date(2025, 2, 6), True), (dt.date(2025, 2, 6), False),
                                (None, True)], "d date, p boolean")
    kept = maintenance.retention_purge(df, "d", D, 7, guard=F.col("p"))
    assert rows(kept) == rows(spark.createDataFrame([(dt.date(2025, 2, 7), True), (dt.date(2025, 2, 6), False),
                                                     (None, True)], df.schema))
    ev = spark.createDataFrame([(None, "t", D), ("b", None, dt.date(2025, 2, 13)), ("c", "t", D)],
                               "event_id string, event_type string, event_date date")
    assert [r[0] for r in maintenance.delete_invalid(ev, D, ["event_id", "event_type"]).collect()] == ["b", "c"]
    marked = maintenance.mark_processed(spark.createDataFrame([(False, None)], "is_processed boolean, processed_at "
                                                              "timestamp"), F.lit(True), dt.datetime(2025, 1, 1))
    assert marked.first()[0] is True


def test_quality_duplicates_count_groups(spark):
    hist = spark.createDataFrame([("c", D, D, None)] * 3 + [("d", D, D, Decimal("1"))],
                                 "customerLpid string, transactionDate date, processDate date, "
                                 "riskScore decimal(10,2)")
    got = dict((r[0], r[1]) for r in quality.quality_metrics(hist, D).collect())
    assert got == {"Total Records": 4, "Duplicate Records": 1, "Null Risk Scores": 3}


def test_null_profile_counts(spark):
    df = spark.createDataFrame([("", float("nan"), None), (None, None, 1)], "a string, b double, c int")
    assert spark_rows(aggregates.null_profile(df)) == [("a", 1), ("b", 1), ("c", 1)]


def test_topic_fields(spark):
    # made-up broker messages for the test
    msgs = [("raw.events", '{"event_id":"1","event_type":"t","source_system":"s","timestamp_ms":"1","payload":{},'
                           '"metadata":null}'),
            ("raw.events", '{"event_id":"1","event_type":"t","source_system":"s","timestamp_ms":"1","payload":{}}'),
            ("audit.events", '{"x":1}'),
            ("raw.events", 'not json')]
    df = spark.createDataFrame([(t, 0, i, bytearray(v.encode())) for i, (t, v) in enumerate(msgs)],
                               "topic string, partition int, offset bigint, value binary")
    got = {r[2]: (r[3], r[4]) for r in validate_topic_fields(df).collect()}
    assert got == {0: (True, []), 1: (False, ["metadata"]), 2: (True, []), 3: (False, None)}


def test_upsert_needs_its_columns_and_versions_without_flag_stay(spark):
    target = spark.createDataFrame([(1, "a")], "id int, name string")
    with pytest.raises(ValueError, match="name"):
        history.upsert(target, target.select("id"), ["id"], ["name"])
    versions = spark.createDataFrame([(1, "a", None, None, None)],
                                     "id int, name string, effective_date date, expiry_date date, is_current boolean")
    merged = history.scd2_merge(versions, target.where("id > 1"), "id", ["name"], dt.date(2025, 1, 1))
    assert merged.count() == 1
