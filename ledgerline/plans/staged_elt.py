"""Staged event load: raw -> staging -> transformed -> target, with audit and purge.

The job is a function from the old state of its tables to their new state
(``StagedState``).  ``staged_load`` applies it to the tables stored at a
path.  Of the transformed and target tables, which grow for ever, it reads
and rewrites only the event dates that the load touches; all other files
stay as they are.  Staging holds about a week and is written anew into one
of two folders in turn.  It is written last, so a run that breaks off can
be repeated.  Every step is keyed by ``event_id`` and safe to rerun: a
second run of the same date adds no rows and changes only times.

Steps for a logical date D:

1. stage raw rows of D that are not processed and whose id is not staged yet;
2. delete D's staged rows lacking id, type or event time;
3. keep the latest row per id (event time, then greater payload, nulls last);
4. quarantine rows whose payload is not JSON; categorise and flag the rest;
5. upsert the transformed table (category, payload, PII flag, time);
6. mark D's staged rows processed;
7. upsert the target table (also type and batch date);
8. append audit rows for the extract and load steps;
9. purge processed staged rows dated more than 7 days before D.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import event_category, flag_pii, json_is_valid, utc_date
from ledgerline.operators.dedup import desc, dedup_ordered
from ledgerline.operators.history import upsert
from ledgerline.operators.maintenance import delete_invalid, mark_processed, retention_purge, step_audit_row
from ledgerline.session import as_date, run_instant, work_folder
from ledgerline.sinks.files import write_partitioned
from ledgerline.sources.files import read_table

PIPELINE_NAME = "staged_event_load"
STAGING_SCHEMA = ("event_id string, event_type string, source_system string, event_timestamp timestamp, "
                  "raw_payload string, event_date date, is_processed boolean, extracted_at timestamp, "
                  "processed_at timestamp")
TRANSFORMED_SCHEMA = ("event_id string, event_type string, event_category string, source_system string, "
                      "event_timestamp timestamp, event_date date, payload_json string, is_pii boolean, "
                      "batch_date date, transformed_at timestamp")
TARGET_SCHEMA = ("event_id string, event_type string, event_category string, source_system string, "
                 "event_timestamp timestamp, event_date date, payload_json string, is_pii boolean, "
                 "batch_date date, loaded_at timestamp")
AUDIT_SCHEMA = "pipeline_name string, step string, batch_date date, record_count bigint, executed_at timestamp"
QUARANTINE_SCHEMA = STAGING_SCHEMA + ", batch_date date, reason string"

# Columns each upsert updates for an existing id; the others keep their first values.
TRANSFORMED_UPDATES = ["event_category", "payload_json", "is_pii", "transformed_at"]
TARGET_UPDATES = ["event_type", "event_category", "payload_json", "is_pii", "batch_date", "loaded_at"]
REQUIRED = ["event_id", "event_type", "event_timestamp"]
LATEST_FIRST = [desc("event_timestamp"), desc("raw_payload", nulls_last=True)]
STAGING_RETENTION_DAYS = 7
FOLDER = "stored_for"  # a copy of the date that folders are named by; the files keep the column itself

TABLES = {
    "staging": STAGING_SCHEMA,
    "transformed": TRANSFORMED_SCHEMA,
    "target": TARGET_SCHEMA,
    "audit": AUDIT_SCHEMA,
    "quarantine": QUARANTINE_SCHEMA,
}


@dataclasses.dataclass
class StagedState:
    """The job's tables at one point in time."""

    staging: DataFrame
    transformed: DataFrame
    target: DataFrame
    audit: DataFrame
    quarantine: DataFrame
    held: list = dataclasses.field(default_factory=list)

    def release(self) -> None:
        """Drop the cached intermediate results once the state is saved."""
        for df in self.held:
            df.unpersist()
        self.held.clear()


def create_staged_store(spark: SparkSession, path: str) -> None:
    """Empty tables at a new place."""
    for name in TABLES:
        spark.createDataFrame([], _stored_schema(name)).write.parquet(f"{path}/{name}")


def _stored_schema(name: str) -> str:
    extra = {"transformed": f"{FOLDER} date", "target": f"{FOLDER} date", "quarantine": f"{FOLDER} date",
             "staging": "generation bigint, slot int"}
    return f"{TABLES[name]}, {extra[name]}" if name in extra else TABLES[name]


def load_state(spark: SparkSession, path: str) -> StagedState:
    """The tables stored at ``path``; of staging the latest generation."""
    return _stored_state(spark, path)[0]


def _stored_state(spark: SparkSession, path: str, dates: list[_dt.date] | None = None) -> tuple[StagedState, int]:
    """The stored tables and the number of the staging generation; with ``dates``, only their folders of the large ones."""
    tables = {name: spark.read.schema(_stored_schema(name)).parquet(f"{path}/{name}") for name in TABLES}
    generation = tables["staging"].agg(F.max("generation")).first()[0] or 0
    # Only the folder of this generation is read, as the next one replaces the other folder.
    tables["staging"] = tables["staging"].where(
        (F.col("slot") == F.lit(generation % 2)) & (F.col("generation") == F.lit(generation)) & F.col("event_id").isNotNull())
    if dates is not None:
        for name in ("transformed", "target"):
            tables[name] = tables[name].where(F.col(FOLDER).isin(dates))
    columns = {name: [part.split()[0] for part in schema.split(", ")] for name, schema in TABLES.items()}
    return StagedState(**{name: table.select(*columns[name]) for name, table in tables.items()}), generation


def touched_dates(raw: DataFrame, state: StagedState, day: _dt.date) -> list[_dt.date]:
    """Event dates of the day's rows, and those under which the stored tables already hold their ids."""
    columns = ["event_id", utc_date("event_timestamp").alias("event_date")]
    complete = F.col("event_id").isNotNull() & F.col("event_timestamp").isNotNull() & (F.col("event_date") == F.lit(day))
    arriving = (raw.where(complete & (F.col("is_processed") == F.lit(False))).select(*columns)
                .unionByName(state.staging.where(complete).select(*columns)))
    held = state.transformed.select("event_id", "event_date").unionByName(state.target.select("event_id", "event_date"))
    dates = (arriving.select("event_date")
             .unionByName(held.join(arriving.select("event_id"), "event_id", "left_semi").select("event_date")).distinct())
    return [row[0] for row in dates.collect()]  # one value per date


def run_staged_load(raw: DataFrame, state: StagedState, logical_date: _dt.date,
                    now: _dt.datetime | None = None) -> StagedState:
    """Apply one date's load to a state and return the new state (lazy until saved)."""
    day = as_date(logical_date)
    instant = run_instant(now)
    d = F.lit(day).cast("date")
    ts = F.lit(instant).cast("timestamp")

    # 1. extract: new ids of the day's unprocessed raw rows.
    todays = raw.where((F.col("event_date") == d) & (F.col("is_processed") == F.lit(False)))
    staged_ids = state.staging.select(F.col("event_id").alias("__id")).distinct()
    fresh = (todays.join(staged_ids, F.col("event_id").eqNullSafe(F.col("__id")), "left_anti")
             .select(*[c for c in ["event_id", "event_type", "source_system", "event_timestamp",
                                   "raw_payload", "event_date", "is_processed"]])
             .withColumns({"extracted_at": ts, "processed_at": F.lit(None).cast("timestamp")}))
    staging = state.staging.unionByName(fresh)
    audit_extract = step_audit_row(staging, PIPELINE_NAME, "extract", day, instant)

    # 2-3. cleanse and keep the latest row per id, for the day only.
    staging = delete_invalid(staging, day, REQUIRED)
    others = staging.where(~F.coalesce(F.col("event_date") == d, F.lit(False)))
    current = dedup_ordered(staging.where(F.col("event_date") == d), ["event_id"], LATEST_FIRST)
    current = current.persist(StorageLevel.MEMORY_AND_DISK)

    # 4. quarantine payloads that are not JSON; categorise and flag the rest.
    bad_payload = F.col("raw_payload").isNotNull() & ~json_is_valid(F.col("raw_payload"))
    rejected = current.where(bad_payload).withColumns({"batch_date": d, "reason": F.lit("payload is not JSON")})
    quarantine = state.quarantine.unionByName(
        rejected.join(state.quarantine.select("event_id", "batch_date"), ["event_id", "batch_date"], "left_anti"))
    good = current.where(~bad_payload)
    transformed_rows = good.select(
        "event_id", "event_type", event_category("event_type").alias("event_category"), "source_system",
        "event_timestamp", utc_date("event_timestamp").alias("event_date"),
        F.col("raw_payload").alias("payload_json"), flag_pii("raw_payload").alias("is_pii"),
        d.alias("batch_date"), ts.alias("transformed_at"))

    # 5. upsert transformed.
    transformed = upsert(state.transformed, transformed_rows, ["event_id"], TRANSFORMED_UPDATES)

    # 6. mark the day's staged rows processed.
    staging = others.unionByName(mark_processed(current, F.lit(True), instant))

    # 7. upsert the target from this batch's transformed rows.
    batch_rows = transformed_rows.withColumnRenamed("transformed_at", "loaded_at")
    target = upsert(state.target, batch_rows, ["event_id"], TARGET_UPDATES)

    # 8. audit rows.
    audit_load = step_audit_row(target, PIPELINE_NAME, "load", day, instant, date_col="batch_date")
    audit = state.audit.unionByName(audit_extract).unionByName(audit_load)

    # 9. purge processed staging rows older than the retention window.
    staging = retention_purge(staging, "event_date", day, STAGING_RETENTION_DAYS,
                              guard=F.coalesce(F.col("is_processed"), F.lit(False)))
    return StagedState(staging=staging, transformed=transformed, target=target, audit=audit,
                       quarantine=quarantine, held=[current])


def staged_load(raw: DataFrame, path: str, logical_date: _dt.date, now: _dt.datetime | None = None) -> StagedState:
    """Load one date into the tables stored at ``path`` (see ``create_staged_store``), and return them."""
    spark, day = raw.sparkSession, as_date(logical_date)
    whole = load_state(spark, path)
    old, generation = _stored_state(spark, path, touched_dates(raw, whole, day))
    old.quarantine = old.quarantine.where(F.col("batch_date") == F.lit(day))
    old.audit = old.audit.limit(0)  # the new rows are appended
    new = run_staged_load(raw, old, day, now)
    try:
        # The two audit rows count the old files too, so they are computed before these are replaced.
        audit = spark.createDataFrame(new.audit.collect(), AUDIT_SCHEMA)
        for name, date_column in (("transformed", "event_date"), ("target", "event_date"), ("quarantine", "batch_date")):
            write_partitioned(getattr(new, name).withColumn(FOLDER, F.col(date_column)), f"{path}/{name}", mode="overwrite",
                              partition_by=[FOLDER], dynamic_overwrite=True)
        audit.coalesce(1).write.mode("append").parquet(f"{path}/audit")
        # A row without an id records the generation even if nothing is staged; real rows always have one.
        mark = spark.createDataFrame([(None,) * len(new.staging.columns)], STAGING_SCHEMA)
        (new.staging.unionByName(mark).withColumn("generation", F.lit(generation + 1).cast("bigint"))
         .write.mode("overwrite").parquet(f"{path}/staging/slot={(generation + 1) % 2}"))
    finally:
        new.release()
    return load_state(spark, path)


def job_staged_elt_query(spark: SparkSession, root: str, logical_date: _dt.date = _dt.date(2025, 2, 14),
                         now: _dt.datetime | None = None) -> DataFrame:
    """Load one date into new, empty tables; the result is the target table."""
    store = work_folder(spark, "staged_elt")
    create_staged_store(spark, store)
    return staged_load(read_table(spark, root, "raw_events"), store, logical_date, now).target


# The target rows of one load from empty tables, in plain SQL, without the run instant.
STAGED_TARGET_ROWS_SQL = """
WITH s AS (
  SELECT * FROM raw_events
  WHERE event_date = DATE '2025-02-14' AND is_processed = false
    AND event_id IS NOT NULL AND event_type IS NOT NULL AND event_timestamp IS NOT NULL),
d AS (
  SELECT *, row_number() OVER (PARTITION BY event_id
                               ORDER BY event_timestamp DESC, raw_payload DESC NULLS LAST) AS rn
  FROM s)
SELECT event_id, event_type,
       CASE WHEN event_type IN ('login', 'logout', 'register') THEN 'auth'
            WHEN event_type IN ('purchase', 'refund', 'cart_add') THEN 'commerce'
            WHEN event_type IN ('page_view', 'click', 'search') THEN 'engagement'
            ELSE 'other' END AS event_category,
       source_system, event_timestamp, CAST(timezone('UTC', event_timestamp) AS DATE) AS event_date,
       raw_payload AS payload_json,
       COALESCE(list_has_any(try(json_keys(raw_payload)), ['email', 'phone', 'ssn']), false) AS is_pii,
       DATE '2025-02-14' AS batch_date
FROM d
WHERE rn = 1 AND (raw_payload IS NULL OR COALESCE(try(json_valid(raw_payload)), false))
"""
