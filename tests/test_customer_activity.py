"""Payment velocity, user sessions and the run monitor."""

import datetime as dt
import random
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import payment_velocity, run_monitor, user_sessions
from oracle import assert_same


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_velocity_and_monitor_match_sql(spark, tables, request):
    root = request.getfixturevalue(tables)
    assert_same(payment_velocity.payment_velocity_query(spark, root), payment_velocity.PAYMENT_VELOCITY_SQL, root)
    monitor = run_monitor.run_monitor_query(spark, root)
    assert_same(monitor, run_monitor.RUN_MONITOR_SQL, root)


def test_velocity_spans_include_both_ends(spark):
    # Made-up payments of one customer.
    noon, tick = dt.datetime(2025, 2, 3, 12), dt.timedelta(microseconds=1)
    hour, day = dt.timedelta(hours=1), dt.timedelta(days=1)
    rows = [(1, noon - 9 * day, 7, "EUR", "5"), (2, noon - day - tick, 8, "EUR", "1"), (3, noon - day, 8, "EUR", "10"),
            (4, noon - hour, None, "USD", "20"), (5, noon - tick, 9, "EUR", None), (6, noon, 7, "EUR", "-3"),
            (7, noon, 6, "EUR", "4")]
    payments = spark.createDataFrame(
        [(id_, 1, at, merchant, currency, amount and Decimal(amount)) for id_, at, merchant, currency, amount in rows],
        "transaction_id long, customer_id long, transaction_date timestamp, merchant_id long, currency string, "
        "transaction_amount decimal(15,2)")
    found = {row.transaction_id: tuple(row)[3:] for row in payment_velocity.payment_velocity(payments).collect()}
    assert found[1] == (0, 0, 0, None, True)
    assert found[2] == (0, 0, 0, noon - 9 * day, True)  # nothing on the day before
    assert found[4] == (0, 2, 0, noon - day, None)
    assert found[6] == (2, 3, 10, noon - tick, False)
    assert found[7] == (2, 3, 10, noon - tick, True)


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_velocity_of_busy_customers_matches_sql(spark, tables, request):
    root = request.getfixturevalue(tables)
    payments = spark.read.parquet(f"{root}/payments.parquet")
    for busy in (0, 20):  # all customers, and some of them
        assert_same(payment_velocity.payment_velocity(payments, busy), payment_velocity.PAYMENT_VELOCITY_SQL, root)


@pytest.mark.parametrize("busy", [0, 3, 10])
def test_velocity_of_odd_payments(spark, busy):
    # Made-up payments: some without customer, time, merchant, currency or amount, and one that comes twice.
    noon, hour = dt.datetime(2025, 2, 3, 12), dt.timedelta(hours=1)
    rows = [(1, 1, noon, 7, "EUR", 5), (1, 1, noon, 7, "EUR", 5), (2, 1, noon + hour, None, None, None),
            (3, 1, noon + 2 * hour, 7, None, 3), (4, 1, noon + 3 * hour, 8, None, 1), (5, None, noon, 7, "EUR", 5),
            (6, 1, None, 9, "EUR", 5), (None, 1, noon + 90 * hour, 9, "EUR", 2)]
    payments = spark.createDataFrame(
        [(*row[:5], row[5] and Decimal(row[5])) for row in rows],
        "transaction_id long, customer_id long, transaction_date timestamp, merchant_id long, currency string, "
        "transaction_amount decimal(15,2)")
    found = payment_velocity.payment_velocity(payments, busy).orderBy("transaction_date").collect()
    assert [tuple(row) for row in found] == [
        (1, 1, noon, 0, 0, 0, None, True), (1, 1, noon, 0, 0, 0, None, True),
        (2, 1, noon + hour, 2, 2, 0, noon, None), (3, 1, noon + 2 * hour, 1, 3, 0, noon + hour, False),
        (4, 1, noon + 3 * hour, 1, 4, 3, noon + 2 * hour, True), (None, 1, noon + 90 * hour, 0, 0, 0, noon + 3 * hour, True)]
    assert payment_velocity.payment_velocity(payments.limit(0), busy).count() == 0


def test_velocity_moves_each_payment_once(spark, medium, capsys):
    payment_velocity.payment_velocity_query(spark, medium).explain()
    whole = capsys.readouterr().out.split("LeftAnti")[0]  # the customers that are not busy
    assert whole.count("Exchange hashpartitioning") == 1
    assert "explode" in whole[:whole.index("Exchange hashpartitioning")]  # that is, after the move


def test_velocity_takes_no_longer_for_crowded_hours(spark, capsys):
    # Made-up payments: one customer pays every second around midnight.
    start = dt.datetime(2025, 2, 3, 21)
    payments = spark.range(20_000).select(
        F.col("id").alias("transaction_id"), F.lit(1).cast("long").alias("customer_id"), F.lit(7).alias("merchant_id"),
        F.lit("EUR").alias("currency"), F.lit(2).cast("decimal(15,2)").alias("transaction_amount"),
        F.timestamp_seconds(F.unix_timestamp(F.lit(start)) + F.col("id")).alias("transaction_date"))
    found = payment_velocity.payment_velocity(payments)
    for row in found.where("transaction_id % 1999 = 0").collect():
        assert row.prior_count_1h == min(row.transaction_id, 3600)
        assert row.prior_count_24h == row.transaction_id and row.prior_amount_24h == 2 * row.transaction_id
    # A frame with a moving start is summed up anew for each row.
    found.explain()
    frames = re.findall(r"specifiedwindowframe\(RangeFrame, ([^,]+),", capsys.readouterr().out)
    assert frames and not [start for start in frames if start[1:].rstrip("L").isdigit()]


def test_sessions_against_a_walk_through_each_user(spark):
    # Made-up events, some exactly the gap apart, many around midnight.
    chance, gap = random.Random(2), dt.timedelta(minutes=30)
    start = dt.datetime(2025, 2, 3, 22)
    events = [(chance.choice(["u1", "u2", "", None]), start + chance.randrange(60) * dt.timedelta(minutes=10),
               chance.choice(["purchase", "Purchase", "click", None])) for _ in range(90)]
    events += [("u3", start, "click"), ("u3", start + gap, "click"), ("u4", None, "click"),
               ("u5", start + dt.timedelta(hours=2) - gap / 2, "a"), ("u5", start + dt.timedelta(hours=2, minutes=14), "b")]
    expected, last = [], None
    for user, at, kind in sorted((e for e in events if e[0] and e[1]), key=lambda e: e[:2]):
        if last is None or last[0] != user or at - last[2] >= gap:
            last = [user, at, at, 0, set(), 0]
            expected.append(last)
        last[2], last[3], last[5] = at, last[3] + 1, last[5] + (kind == "purchase")
        last[4] |= {kind} - {None}
    frame = spark.createDataFrame([({"user_id": user}, at, kind) for user, at, kind in events],
                                  "payload map<string,string>, event_ts timestamp, event_type string").repartition(5)
    found = sorted(map(tuple, user_sessions.user_sessions(frame).collect()), key=lambda row: row[:2])
    assert found == [(user, first, end, count, sorted(types), bought) for user, first, end, count, types, bought in expected]
    assert len([row for row in found if row[0] == "u3"]) == 2 and len([row for row in found if row[0] == "u5"]) == 1
