"""Incremental event load: days of raw events into one lasting target table, each event once.

The store keeps four tables between runs: ``target`` (one folder per batch date), ``staging``, ``quarantine`` and
``audit``.  A run takes any range of days in one pass.  Per day it offers the events that the staged load would give for
that day alone; of an event offered on several days the first day counts, and events that the target holds are skipped.
So the result is the same as that of a run for every day, and repeating a run adds nothing.

Staging is small, as it keeps processed rows for a week only, and is written anew under a rising number.  Rows are staged
before they are loaded and marked after, so the next run finishes one that broke off.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import event_category, flag_pii, json_is_valid, utc_date
from ledgerline.operators.dedup import asc, dedup_ordered
from ledgerline.operators.maintenance import mark_processed, retention_purge
from ledgerline.plans.staged_elt import (AUDIT_SCHEMA, LATEST_FIRST, PIPELINE_NAME, QUARANTINE_SCHEMA, REQUIRED,
                                         STAGING_RETENTION_DAYS, STAGING_SCHEMA, TARGET_SCHEMA)
from ledgerline.session import as_date, run_instant, work_folder
from ledgerline.sinks.files import write_partitioned
from ledgerline.sources.files import read_table

SCHEMAS = {"target": TARGET_SCHEMA, "staging": f"{STAGING_SCHEMA}, number int", "quarantine": QUARANTINE_SCHEMA,
           "audit": AUDIT_SCHEMA}
RAW_COLUMNS = ["event_id", "event_type", "source_system", "event_timestamp", "raw_payload", "event_date", "is_processed"]


def create_event_store(spark: SparkSession, path: str) -> None:
    """Empty tables at a new place."""
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{path}/{name}")


def read_event_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One table of the store; of staging the latest state."""
    table = spark.read.schema(SCHEMAS[name]).parquet(f"{path}/{name}")
    if name != "staging":
        return table.select(*[part.split()[0] for part in SCHEMAS[name].split(", ")])  # partition columns are read last
    latest = table.agg(F.max("number")).first()[0]
    return table.where(F.col("number") == F.lit(latest).cast("int"))


def _write_staging(rows: DataFrame, path: str, number: int) -> DataFrame:
    spark = rows.sparkSession
    rows.drop("number").write.mode("overwrite").parquet(f"{path}/staging/number={number}")
    return spark.read.schema(SCHEMAS["staging"]).parquet(f"{path}/staging").where(F.col("number") == number)


def offered_events(raw: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """Per day and event the latest complete, unprocessed row, with ``is_json`` for its payload (true for none)."""
    complete = F.lit(True)
    for name in REQUIRED:
        complete = complete & F.col(name).isNotNull()
    days = raw.where(F.col("event_date").between(F.lit(first), F.lit(last)) & (F.col("is_processed") == F.lit(False)) & complete)
    return (dedup_ordered(days.select(*RAW_COLUMNS), ["event_id", "event_date"], LATEST_FIRST)
            .withColumn("is_json", F.col("raw_payload").isNull() | json_is_valid("raw_payload")))


def load_event_days(raw: DataFrame, path: str, first: _dt.date, last: _dt.date, now: _dt.datetime | None = None) -> DataFrame:
    """Load the days from ``first`` to ``last`` into the store at ``path``, and return its target table."""
    spark, first, last, instant = raw.sparkSession, as_date(first), as_date(last), run_instant(now)
    stamp = F.lit(instant).cast("timestamp")
    staged, known = read_event_table(spark, path, "staging"), read_event_table(spark, path, "target").select("event_id")
    number = staged.agg(F.max("number")).first()[0] or 0
    offered = offered_events(raw, first, last).persist()
    try:
        rejected = offered.where("NOT is_json").drop("is_json").withColumns({
            "extracted_at": stamp, "processed_at": F.lit(None).cast("timestamp"), "batch_date": F.col("event_date"),
            "reason": F.lit("payload is not JSON")})
        write_partitioned(rejected, f"{path}/quarantine", mode="overwrite", partition_by=["batch_date"], dynamic_overwrite=True)

        waiting = staged.where("NOT is_processed")
        fresh = (dedup_ordered(offered.where("is_json").drop("is_json"), ["event_id"], [asc("event_date")])
                 .join(known, "event_id", "left_anti").join(waiting.select("event_id"), "event_id", "left_anti")
                 .withColumns({"extracted_at": stamp, "processed_at": F.lit(None).cast("timestamp")}))
        staged = _write_staging(staged.drop("number").unionByName(fresh), path, number + 1)
    finally:
        offered.unpersist()

    rows = staged.where("NOT is_processed").join(known, "event_id", "left_anti").select(
        "event_id", "event_type", event_category("event_type").alias("event_category"), "source_system", "event_timestamp",
        utc_date("event_timestamp").alias("event_date"), F.col("raw_payload").alias("payload_json"),
        flag_pii("raw_payload").alias("is_pii"), F.col("event_date").alias("batch_date"), stamp.alias("loaded_at"))
    write_partitioned(rows, f"{path}/target", mode="append", partition_by=["batch_date"])

    target = read_event_table(spark, path, "target")
    _append_audit(staged.where(F.col("extracted_at") == stamp), target.where(F.col("loaded_at") == stamp), path, first, last, stamp)
    processed = mark_processed(staged.drop("number"), ~F.col("is_processed"), instant)
    _write_staging(retention_purge(processed, "event_date", last, STAGING_RETENTION_DAYS, guard=F.col("is_processed")),
                   path, number + 2)
    return target


def _append_audit(extracted: DataFrame, loaded: DataFrame, path: str, first: _dt.date, last: _dt.date, stamp) -> None:
    """Two rows per day, with the events that this run staged and loaded; days without any count 0."""
    spark = extracted.sparkSession
    days = (spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("batch_date"))
            .select("batch_date", F.explode(F.array(F.lit("extract"), F.lit("load"))).alias("step")))
    counts = (extracted.select(F.lit("extract").alias("step"), F.col("event_date").alias("batch_date"))
              .unionByName(loaded.select(F.lit("load").alias("step"), "batch_date")).groupBy("step", "batch_date").count())
    (days.join(counts, ["step", "batch_date"], "left")
     .select(F.lit(PIPELINE_NAME).alias("pipeline_name"), "step", "batch_date",
             F.coalesce("count", F.lit(0)).cast("bigint").alias("record_count"), stamp.alias("executed_at"))
     .coalesce(1).write.mode("append").parquet(f"{path}/audit"))


def incremental_events_query(spark: SparkSession, root: str, first: _dt.date | None = None, last: _dt.date | None = None,
                             store: str | None = None, now: _dt.datetime | None = None) -> DataFrame:
    """Load a range of days (all by default) into a new store, or one that exists at ``store``."""
    raw = read_table(spark, root, "raw_events")
    low, high = raw.agg(F.min("event_date"), F.max("event_date")).first()
    if store is None:
        store = work_folder(spark, "event_store")
        create_event_store(spark, store)
    if low is None:
        return read_event_table(spark, store, "target")
    return load_event_days(raw, store, first or low, last or high, now)


# The target's rows in plain SQL, without the run instant.
INCREMENTAL_EVENT_KEYS_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id, event_date
                                 ORDER BY event_timestamp DESC, raw_payload DESC NULLS LAST) AS place
    FROM raw_events
    WHERE is_processed = false AND event_id IS NOT NULL AND event_type IS NOT NULL AND event_timestamp IS NOT NULL)
  WHERE place = 1 AND (raw_payload IS NULL OR COALESCE(try(json_valid(raw_payload)), false)))
SELECT event_id, MIN(event_date) AS batch_date FROM latest GROUP BY event_id
"""
