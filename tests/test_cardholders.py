"""Cardholder history and upserts against a day-by-day Python replay of the rules."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from ledgerline.plans import cardholders as ch
from oracle import canon, spark_rows

TRACKED = ch.TRACKED
OPEN = dt.date(9999, 12, 31)


def _rows(path):
    return pq.read_table(path).to_pylist()


def _daily_winners(snapshots):
    """Per (customer, date): latest extracted_at, ties to the greater tier (nulls last)."""
    best = {}
    for r in snapshots:
        k = (r["customer_id"], r["snapshot_date"])
        key = (r["extracted_at"], r["tier"] is not None, r["tier"] or "")
        if k not in best or key > best[k][0]:
            best[k] = (key, r)
    by_date = {}
    for (cid, day), (_, r) in best.items():
        by_date.setdefault(day, []).append(r)
    return by_date


def replay_dimension(master, snapshots):
    versions = {}
    for r in master:
        versions[r["customer_id"]] = [dict({a: r[a] for a in TRACKED}, effective_date=r["updated_at"].astimezone(
            dt.timezone.utc).date(), expiry_date=OPEN, is_current=True)]
    for day in sorted(_daily_winners(snapshots)):
        for r in _daily_winners(snapshots)[day]:
            hist = versions.setdefault(r["customer_id"], [])
            cur = next((v for v in hist if v["is_current"]), None)
            attrs = {a: r[a] for a in TRACKED}
            if cur is not None and all(cur[a] == attrs[a] for a in TRACKED):
                continue
            if cur is not None:
                cur["expiry_date"], cur["is_current"] = day, False
            hist.append(dict(attrs, effective_date=day, expiry_date=OPEN, is_current=True))
    out = []
    for cid, hist in versions.items():
        for v in hist:
            out.append(tuple(canon(x) for x in [cid] + [v[a] for a in TRACKED] +
                             [v["effective_date"], v["expiry_date"], v["is_current"]]))
    return sorted(out, key=str)


def replay_upsert(master, snapshots, up_to):
    state = {r["customer_id"]: {c: r[c] for c in ch.MASTER_COLUMNS} for r in master}
    winners = _daily_winners([s for s in snapshots if s["snapshot_date"] <= up_to])
    for day in sorted(winners):
        for r in winners[day]:
            row = state.get(r["customer_id"])
            if row is None:
                row = {c: None for c in ch.MASTER_COLUMNS}
                row["customer_id"], row["customer_lpid"] = r["customer_id"], r["customer_lpid"]
                state[r["customer_id"]] = row
            for c in ch.UPSERT_COLUMNS:
                row[c] = r[c]
    return sorted((tuple(canon(v[c]) for c in ch.MASTER_COLUMNS) for v in state.values()), key=str)


@pytest.mark.parametrize("table_set", ["medium", "odd"])
def test_dimension_matches_day_by_day_replay(spark, request, table_set):
    root = request.getfixturevalue(table_set)
    expected = replay_dimension(_rows(f"{root}/cardholders.parquet"), _rows(f"{root}/cardholder_snapshots.parquet"))
    out = ch.job_cardholder_scd2_query(spark, root)
    assert out.columns == ch.DIMENSION_COLUMNS
    assert sorted(spark_rows(out), key=str) == expected
    current = out.where("is_current").groupBy("customer_id").count().where("count <> 1").count()
    assert current == 0


def test_incremental_merge_equals_replay(spark, odd):
    master = spark.read.parquet(f"{odd}/cardholders.parquet")
    snaps = spark.read.parquet(f"{odd}/cardholder_snapshots.parquet")
    dim = ch.initial_dimension(master).select(*ch.DIMENSION_COLUMNS)
    days = sorted(r[0] for r in snaps.select("snapshot_date").distinct().collect())[:6]
    for day in days:
        dim = spark.createDataFrame(ch.apply_snapshot(dim, snaps, day).collect(), dim.schema)
    replayed = ch.cardholder_dimension(master, snaps.where(snaps.snapshot_date <= days[-1]))
    assert sorted(spark_rows(dim), key=str) == sorted(spark_rows(replayed), key=str)
    again = ch.apply_snapshot(dim, snaps, days[-1])
    assert sorted(spark_rows(again), key=str) == sorted(spark_rows(dim), key=str)


@pytest.mark.parametrize("table_set", ["medium", "odd"])
def test_upsert_matches_day_by_day_replay(spark, request, table_set):
    root = request.getfixturevalue(table_set)
    up_to = dt.date(2025, 3, 31)
    expected = replay_upsert(_rows(f"{root}/cardholders.parquet"), _rows(f"{root}/cardholder_snapshots.parquet"),
                             up_to)
    out = ch.cardholder_upsert_query(spark, root)
    assert out.columns == ch.MASTER_COLUMNS
    assert sorted(spark_rows(out), key=str) == expected


def test_upsert_is_idempotent(spark, odd):
    master = spark.read.parquet(f"{odd}/cardholders.parquet")
    snaps = spark.read.parquet(f"{odd}/cardholder_snapshots.parquet")
    once = ch.upsert_from_snapshots(master, snaps, dt.date(2025, 3, 31))
    twice = ch.upsert_from_snapshots(once, snaps, dt.date(2025, 3, 31))
    assert sorted(spark_rows(once), key=str) == sorted(spark_rows(twice), key=str)
