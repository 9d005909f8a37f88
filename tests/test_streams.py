"""Streaming jobs against a plain-Python decode of the same stored messages."""

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from ledgerline.streaming import jobs as S
from ledgerline.streaming.decode import DECODED_COLUMNS


def stage(spark, root, folder, slices=3, upto=None):
    """Write the stored messages as files in broker-time order, one folder per time slice."""
    msgs = spark.read.parquet(f"{root}/event_messages.parquet")
    b = msgs.agg(F.unix_micros(F.min("timestamp")), F.unix_micros(F.max("timestamp"))).first()
    width = (b[1] - b[0]) // slices + 1
    sliced = msgs.withColumn("s", ((F.unix_micros("timestamp") - b[0]) / width).cast("int"))
    for i in range(slices if upto is None else upto):
        if os.path.exists(f"{folder}/slice{i}"):
            continue
        (sliced.where(F.col("s") == i).drop("s").coalesce(1).sortWithinPartitions("timestamp", "partition", "offset")
         .write.parquet(f"{folder}/slice{i}"))
    return f"{folder}/*"


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def python_decode(value):
    """The decodability rule, written with the standard library."""
    if value is None or len(value) == 0:
        return None
    try:
        text = value.decode("utf-8")
        obj = json.loads(text, object_pairs_hook=_no_dupes)
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict) or not isinstance(obj.get("event_id"), str):
        return None
    return obj


def reference_events(root):
    rows = pq.read_table(f"{root}/event_messages.parquet").to_pylist()
    best = {}
    for r in rows:
        if r["topic"] != "raw.events":
            continue
        obj = python_decode(r["value"])
        if obj is None:
            continue
        k = (r["timestamp"], r["partition"], r["offset"])
        if obj["event_id"] not in best or k < best[obj["event_id"]][0]:
            best[obj["event_id"]] = (k, r, obj)
    return best, rows


@pytest.fixture(scope="module")
def event_run(spark, odd, tmp_path_factory):
    base = tmp_path_factory.mktemp("event_stream")
    src = stage(spark, odd, str(base / "in"))
    q = S.start_event_stream(S.message_file_stream(spark, src, 1), str(base / "out"), str(base / "dead"),
                             S.StreamSettings(str(base / "ckpt"), available_now=True))
    q.awaitTermination()
    return base, S.read_first_copies(spark, str(base / "out")), S.read_dead_letters(spark, str(base / "dead"))


def test_event_stream_keeps_earliest_copy_per_id(event_run, odd):
    _, out, _ = event_run
    best, _ = reference_events(odd)
    got = {r["event_id"]: r for r in out.collect()}
    assert set(got) == set(best)
    for eid, (_, msg, obj) in best.items():
        row = got[eid]
        assert row["kafka_ts"] == msg["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        assert row["kafka_key"] == (msg["key"].decode("utf-8") if msg["key"] is not None else None)
        assert row["event_type"] == obj.get("event_type")
        ms = obj.get("timestamp_ms")
        assert row["timestamp_ms"] == (None if ms is None else str(ms))
        if isinstance(ms, str) and ms.isdigit() or isinstance(ms, int):
            assert row["event_ts"] == dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(ms))
        payload = obj.get("payload")
        if isinstance(payload, dict):
            assert {k: v for k, v in row["payload"].items() if isinstance(payload[k], str)} == \
                {k: v for k, v in payload.items() if isinstance(v, str)}


def test_dead_letters_complete_the_topic(event_run, odd):
    _, out, dead = event_run
    _, rows = reference_events(odd)
    raw = [r for r in rows if r["topic"] == "raw.events"]
    bad = {(r["topic"], r["partition"], r["offset"]) for r in raw if python_decode(r["value"]) is None}
    got = {(r[0], r[1], r[2]) for r in dead.collect()}
    assert got == bad
    assert dead.where("error IS NULL").count() == 0
    empty = {(r["topic"], r["partition"], r["offset"]) for r in raw if not r["value"]}
    nulls = {(r[0], r[1], r[2]) for r in dead.where("original_value IS NULL").collect()}
    assert nulls == empty


def test_restart_resumes_without_loss_or_repeats(spark, odd, tmp_path, event_run):
    _, whole, _ = event_run
    folder = str(tmp_path / "in")
    settings = S.StreamSettings(str(tmp_path / "ckpt"), available_now=True)
    out, dead = str(tmp_path / "out"), str(tmp_path / "dead")
    stage(spark, odd, folder, upto=1)
    S.start_event_stream(S.message_file_stream(spark, f"{folder}/*", 1), out, dead, settings).awaitTermination()
    stage(spark, odd, folder)
    S.start_event_stream(S.message_file_stream(spark, f"{folder}/*", 1), out, dead, settings).awaitTermination()
    resumed = S.read_first_copies(spark, out)
    assert resumed.count() == whole.count()
    flat = [F.array_sort(F.map_entries("payload")).alias("payload") if c == "payload" else c
            for c in DECODED_COLUMNS]
    assert resumed.select(flat).exceptAll(whole.select(flat)).count() == 0


@pytest.mark.parametrize("batches", [1, 4])
def test_late_redelivery_and_dead_letters_do_not_depend_on_batches(spark, tmp_path, batches):
    # Messages made up for this test: a copy after 14 days, one of another partition, and a broken value.
    start = dt.datetime(2025, 1, 1)
    values = [(b'{"event_id": "a", "event_type": "first"}', 0, 0, 1), (b'{"event_id": "a", "event_type": "second"}', 0, 1, 0),
              (b'{"event_id": "a", "event_type": "third"}', 14, 0, 2), (b'{"event_id": ', 1, 0, 3)]
    rows = [(None, value, "raw.events", part, at, start + dt.timedelta(days=days), 0) for value, days, part, at in values]
    order = [2, 1, 3, 0]  # not the order of broker times
    for i in range(batches):
        part = [rows[j] for j in order[i * 4 // batches:(i + 1) * 4 // batches]]
        spark.createDataFrame(part, S.MESSAGE_SCHEMA).coalesce(1).write.parquet(str(tmp_path / f"in/{i}"))
    out, dead = str(tmp_path / "out"), str(tmp_path / "dead")
    S.start_event_stream(S.message_file_stream(spark, str(tmp_path / "in/*"), 1), out, dead,
                         S.StreamSettings(str(tmp_path / "ckpt"), available_now=True)).awaitTermination()
    assert [tuple(r) for r in S.read_first_copies(spark, out, ["event_id", "event_type"]).collect()] == [("a", "first")]
    assert [r["original_offset"] for r in S.read_dead_letters(spark, dead).collect()] == [3]


def test_tumbling_counts_bounded_by_all_events(spark, odd, tmp_path):
    src = stage(spark, odd, str(tmp_path / "in"))
    out = str(tmp_path / "counts")
    S.start_count_stream(S.tumbling_count_stream(S.message_file_stream(spark, src, 1)), out,
                         S.StreamSettings(str(tmp_path / "ckpt"), available_now=True)).awaitTermination()
    got = {(r[0], r[2]): r[3] for r in S.read_counts(spark, out).collect()}
    rows = sorted(pq.read_table(f"{odd}/event_messages.parquet").to_pylist(),
                  key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
    full, on_time, newest = {}, {}, None
    for r in rows:
        if r["topic"] != "raw.events":
            continue
        obj = python_decode(r["value"])
        if obj is None or not str(obj.get("timestamp_ms", "")).isdigit():
            continue
        ts = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(obj["timestamp_ms"]))
        start = ts - dt.timedelta(minutes=ts.minute % 5, seconds=ts.second, microseconds=ts.microsecond)
        key = (start, obj.get("event_type"))
        full[key] = full.get(key, 0) + 1
        late = newest is not None and ts < newest - dt.timedelta(minutes=10)
        if not late:
            on_time[key] = on_time.get(key, 0) + 1
        newest = ts if newest is None else max(newest, ts)
    assert set(got) <= set(full)
    for key, n in on_time.items():
        assert got.get(key, 0) >= n, key
    for key, n in got.items():
        assert n <= full[key]
