"""Readers and writers: round trips through files, fan-out checks, REST sending."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import events_batch, exports
from ledgerline.sinks import rest
from ledgerline.sinks.files import (Target, read_csv_exact, restore_partition_text, target_row_check, write_csv, write_json,
                                    write_partitioned, write_targets)
from ledgerline.sources import files as src
from ledgerline.sources.jdbc import scan_jdbc_query, scan_with_fallback
from oracle import spark_rows


def bag(df):
    return sorted(spark_rows(df), key=str)


def test_json_lines_keep_nulls_and_replace(spark, odd):
    lines = exports.sink_json_query(spark, odd)
    feed = spark.read.parquet(f"{odd}/risk_feed.parquet")
    assert lines.count() == feed.count()
    first = json.loads(lines.first()[0])
    assert list(first) == feed.columns
    parsed = [json.loads(r[0]) for r in lines.collect()]
    expected = [{k: (v.isoformat() if isinstance(v, dt.date) else v) for k, v in r.asDict().items()}
                for r in feed.collect()]
    def key(d):
        return json.dumps(d, sort_keys=True)

    assert sorted(map(key, parsed)) == sorted(map(key, expected))


def test_csv_round_trip_exact(spark, tmp_path):
    # made-up text values with commas, quotes, spaces, empty and null
    rows = [("a,b", ' "q" ', ""), (None, "  lead", "tail  "), ("line\nbreak", "x", None)]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    from ledgerline.sinks.files import read_csv_exact, write_csv

    write_csv(df, str(tmp_path / "csv"))
    back = read_csv_exact(spark, str(tmp_path / "csv"), df.schema)
    assert bag(back) == bag(df)


def test_csv_query_matches_input(spark, odd):
    back = exports.sink_csv_query(spark, odd)
    feed = spark.read.parquet(f"{odd}/risk_feed.parquet")
    assert back.columns == feed.columns
    assert bag(back) == bag(feed)


def test_fixed_width_lines(spark, odd):
    lines = [r[0] for r in exports.sink_fixed_width_query(spark, odd).collect()]
    assert lines and all(len(x) == 70 for x in lines)


def test_dynamic_overwrite_replaces_only_present_dates(spark, tmp_path):
    path = str(tmp_path / "t")
    a = spark.createDataFrame([(1, dt.date(2025, 1, 1)), (2, dt.date(2025, 1, 2))], "v int, d date")
    write_partitioned(a, path, mode="overwrite", partition_by=["d"], dynamic_overwrite=True)
    b = spark.createDataFrame([(3, dt.date(2025, 1, 2))], "v int, d date")
    write_partitioned(b, path, mode="overwrite", partition_by=["d"], dynamic_overwrite=True)
    assert bag(spark.read.parquet(path)) == [(1, dt.date(2025, 1, 1)), (3, dt.date(2025, 1, 2))]
    with pytest.raises(ValueError):
        write_partitioned(b, path, mode="merge")


def test_empty_text_survives_a_partitioned_write(spark, tmp_path):
    rows = [(1, "", "a"), (2, None, "b"), (3, "x/y z", "")]
    df = spark.createDataFrame(rows, "v int, kind string, other string")
    path = str(tmp_path / "t")
    write_partitioned(df, path, mode="overwrite", partition_by=["kind"])
    assert bag(restore_partition_text(spark.read.parquet(path)).select(*df.columns)) == bag(df)


def test_many_small_folders_are_written_by_several_tasks(spark, tmp_path):
    df = spark.range(40_000).selectExpr("id", "sha2(CAST(id AS string), 256) AS text", "id % 50 AS kind")
    path = str(tmp_path / "t")
    write_partitioned(df, path, mode="overwrite", partition_by=["kind"])
    files = {row[0].rsplit("/", 1)[1].split("-")[1] for row in spark.read.parquet(path).select("_metadata.file_path").distinct().collect()}
    assert len(files) > 3  # the number after "part-" is the task's
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.minPartitionSize", None) in (None, "1MB", "1048576b")


def test_json_and_csv_writes_replace_earlier_output(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, None)], "v int, text string")
    for write, read in ((write_json, spark.read.schema(df.schema).json),
                        (write_csv, lambda path: read_csv_exact(spark, path, df.schema))):
        path = str(tmp_path / write.__name__)
        write(df.limit(1), path)
        write(df, path)
        assert bag(read(path)) == bag(df)


def test_readers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("﻿id,name\n1,\n2,x y\n", encoding="utf-8")
    (tmp_path / "p.txt").write_text("id|name\n1|a\n", encoding="utf-8")
    d = tmp_path / "jl"
    d.mkdir()
    (d / "one.jsonl").write_text('{"a": 1}\n\n{"a": 2}\n', encoding="utf-8")
    (d / "skip.json").write_text('{"a": 3}\n', encoding="utf-8")
    strings = src.scan_csv_strings(spark, str(tmp_path / "a.csv"))
    assert strings.columns == ["id", "name"] and bag(strings) == [("1", None), ("2", "x y")]
    inferred = src.scan_csv_inferred(spark, str(tmp_path / "a.csv"))
    assert dict(inferred.dtypes)["id"] == "int"
    assert bag(src.scan_delimited(spark, str(tmp_path / "p.txt"))) == [("1", "a")]
    assert bag(src.scan_jsonl_dir(spark, str(d))) == [(1,), (2,)]
    assert src.format_for_path("x/y.parquet") == "parquet" and src.format_for_path("z.jsonl") == "json"
    lines = src.read_jsonl_lines(spark, str(d))
    assert sorted(spark_rows(lines)) == [("one.jsonl", 1, '{"a": 1}'), ("one.jsonl", 2, ""),
                                         ("one.jsonl", 3, '{"a": 2}')]
    (d / "bad.jsonl").write_text('{"a": \n', encoding="utf-8")
    with pytest.raises(Exception):
        src.scan_jsonl(spark, str(d / "bad.jsonl")).collect()
    with pytest.raises(ValueError):
        src.scan_format(spark, "avro2", str(d))


def test_line_numbers_of_files_read_in_blocks(spark, tmp_path):
    expected = []
    for name, rows in (("a.jsonl", 500), ("sub/b.jsonl", 3), ("empty.jsonl", 0)):
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        lines = [f"line {i} " + "x" * (i % 40) for i in range(1, rows + 1)]
        path.write_text("\n".join(lines), encoding="utf-8")
        expected += [(name, i, line) for i, line in enumerate(lines, 1)]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        found = src.read_jsonl_lines(spark, str(tmp_path))
        assert sorted(spark_rows(found)) == sorted(expected)
        assert src.text_lines(spark.read, str(tmp_path)).select("file_name", "block").distinct().count() > 5
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_fallback_on_failed_database(spark, odd):
    def database():
        return scan_jdbc_query(spark, "jdbc:none://nowhere", "SELECT 1;")

    df = scan_with_fallback(database, lambda: spark.read.parquet(f"{odd}/risk_feed.parquet"))
    assert df.count() == spark.read.parquet(f"{odd}/risk_feed.parquet").count()


def test_scan_lookback_window(spark, medium):
    raw = spark.read.parquet(f"{medium}/raw_events.parquet")
    three = src.scan_lookback(raw, dt.date(2025, 2, 14), 3, "event_date")
    days = {r[0] for r in three.select("event_date").distinct().collect()}
    assert days <= {dt.date(2025, 2, 12), dt.date(2025, 2, 13), dt.date(2025, 2, 14)} and len(days) == 3


def test_fan_out_counts_and_dry_run(spark, odd, tmp_path):
    df = spark.read.parquet(f"{odd}/merchants.parquet")
    targets = [Target("parquet", str(tmp_path / "p")), Target("json", str(tmp_path / "j")),
               Target("csv", str(tmp_path / "c"))]
    dry = write_targets(df, targets, dry_run=True)
    assert [r[1] for r in dry] == [3000, 3000, 3000] and not (tmp_path / "p").exists()
    done = write_targets(df, targets)
    assert [(r[1], r[2]) for r in done] == [(3000, True)] * 3
    check = target_row_check(spark, targets, min_rows=5000).collect()
    assert [r["passed"] for r in check] == [False, False, False]


def test_encode_messages_round_trip(spark, odd):
    msgs = events_batch.encode_messages_query(spark, odd)
    raw = spark.read.parquet(f"{odd}/raw_events.parquet").where("event_date = DATE'2025-02-14'")
    assert msgs.count() == raw.count()
    decoded = [json.loads(bytes(r[1]).decode("utf-8")) for r in msgs.collect()]
    assert all(list(d) == events_batch.RAW_EVENT_COLUMNS for d in decoded)
    keys = [r[0] for r in msgs.collect()]
    for k, d in zip(keys, decoded):
        assert (bytes(k).decode() if k is not None else None) == (d["event_id"] or None)
    assert sorted(str(d["raw_payload"]) for d in decoded) == sorted(str(r[0]) for r in raw.select("raw_payload")
                                                                      .collect())


def test_rest_sends_each_row_once_with_retries(spark, tmp_path):
    # made-up rows for the test
    df = spark.createDataFrame([(i, f"c{i}") for i in range(20)], "id int, c string")
    keys = [r[0] for r in df.select(F.sha2(F.to_json(F.struct("id", "c"), {"ignoreNullFields": "false"}), 256))
            .collect()]
    flaky = set(keys[:3])
    log_path = str(tmp_path / "calls.log")

    def transport(url, method, headers, body, timeout, seen={}):
        """An in-process stand-in for an HTTP endpoint; it opens no port."""
        key = headers["Idempotency-Key"]
        with open(log_path, "a", encoding="utf-8") as fh:
            fh.write(key + "\n")
        seen[key] = seen.get(key, 0) + 1
        return 503 if key in flaky and seen[key] == 1 else 201

    out = rest.send_and_record(df, str(tmp_path / "s"), url="http://endpoint.invalid", transport=transport,
                               backoff=0.0, rate_per_second=10000, parallelism=2)
    got = out.collect()
    assert len(got) == 20 and all(r["success"] for r in got)
    assert sum(r["attempts"] for r in got) == 23
    calls = open(log_path, encoding="utf-8").read().split()
    assert len(calls) == 23 and set(calls) == set(keys)
    assert out.count() == 20 and len(open(log_path, encoding="utf-8").read().split()) == 23


def test_rest_dry_run_sends_nothing(spark, odd):
    out = exports.sink_rest_query(spark, odd)
    assert out.where("attempts <> 0 OR success").count() == 0
    assert out.count() == spark.read.parquet(f"{odd}/risk_history.parquet").count()


def test_rows_without_a_full_key_are_kept_aside(spark):
    from ledgerline.sinks import cassandra

    rows = spark.createDataFrame([(1, "a"), (None, "b"), (3, None)], "Id int, Name string")
    assert [r.id for r in cassandra.prepare_rows(rows, ["Id"]).collect()] == [1, 3]
    assert [r.name for r in cassandra.rejected_rows(rows, ["Id"]).collect()] == ["b"]


def test_file_names_come_back_as_they_are(spark, tmp_path):
    names = ["a b.jsonl", "50%.jsonl", "x+y.jsonl", "caf\u00e9 (1).jsonl"]
    (tmp_path / "in box").mkdir()
    for name in names:
        (tmp_path / "in box" / name).write_text("{}\n", encoding="utf-8")
    found = src.read_jsonl_lines(spark, str(tmp_path / "in box")).collect()
    assert sorted(row.file_name for row in found) == sorted(names)
