"""Daily batch jobs over raw application events.

* ``daily_batch``: one logical date, timestamps cast, audit columns, one
  row per event id, written partitioned so a rerun replaces its own date.
* ``cleanse_batch``: one date, the first row per event id under an explicit
  order, defaults for missing labels, audit columns.
* ``backfill_batch``: the daily batch over a date range minus the bank
  holidays of one calendar, computed in one pass rather than a loop of days.

Row counts are gathered with ``DataFrame.observe`` while the write runs, so
logging them costs no extra job.
"""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.dedup import asc, dedup_by_key, dedup_ordered
from ledgerline.operators.joins import exclude_holidays
from ledgerline.operators.transforms import add_audit_columns, cast_timestamps, drop_columns, fill_nulls
from ledgerline.session import as_date, run_instant, work_folder
from ledgerline.sinks.files import JSON_EXACT, restore_partition_text, write_partitioned
from ledgerline.sources.files import read_table, scan_dated, scan_lookback

log = logging.getLogger(__name__)

DEFAULT_DAY = _dt.date(2025, 2, 14)
RAW_EVENT_COLUMNS = ["event_id", "event_type", "source_system", "event_timestamp", "raw_payload",
                     "event_date", "is_processed", "created_at"]
BATCH_COLUMNS = RAW_EVENT_COLUMNS + ["batch_date", "processed_at", "pipeline_version"]
BATCH_PARTITIONS = ["event_date", "event_type"]


def daily_batch(raw: DataFrame, logical_date: _dt.date, processed_at: _dt.datetime) -> DataFrame:
    """One date's events with ``created_at`` as a UTC timestamp, audit columns, one row per id.

    Which of several rows of one id survives is not specified.
    """
    day = scan_dated(raw, logical_date, "event_date")
    out = cast_timestamps(day, ["created_at"])
    out = add_audit_columns(out, logical_date, processed_at)
    return dedup_by_key(out, ["event_id"]).select(*BATCH_COLUMNS)


def write_batch(df: DataFrame, path: str) -> None:
    """Write partitioned by event date and type; only the partitions present are replaced."""
    write_partitioned(df, path, mode="overwrite", partition_by=BATCH_PARTITIONS, dynamic_overwrite=True)


def write_day(df: DataFrame, path: str, day: _dt.date) -> None:
    """Write one date's events by type, replacing all that ``path`` holds of that date, also types now gone."""
    write_partitioned(df.drop("event_date"), f"{path}/event_date={day}", mode="overwrite", partition_by=["event_type"],
                      options={"partitionOverwriteMode": "static"})


def read_batch(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read the partitioned batch output back in its column order and types."""
    df = spark.read.schema(schema).parquet(path) if schema else spark.read.parquet(path)
    return restore_partition_text(df).select(*BATCH_COLUMNS)


_BATCH_SCHEMA = ("event_id string, source_system string, event_timestamp timestamp, raw_payload string, "
                 "is_processed boolean, created_at timestamp, batch_date date, processed_at timestamp, "
                 "pipeline_version string, event_type__text string, event_date date, event_type string")


def run_daily_batch(spark: SparkSession, raw: DataFrame, logical_date: _dt.date, output: str,
                    now: _dt.datetime | None = None) -> DataFrame:
    """Run the daily batch for one date into ``output`` and return that date's stored rows."""
    day = as_date(logical_date)
    write_day(daily_batch(raw, day, run_instant(now)), output, day)
    stored = read_batch(spark, output, _BATCH_SCHEMA).where(F.col("event_date") == F.lit(day))
    log.info("daily batch %s: wrote %s rows", day, stored.count())
    return stored


def job_daily_batch_query(spark: SparkSession, root: str, logical_date: _dt.date = DEFAULT_DAY,
                          output: str | None = None, now: _dt.datetime | None = None) -> DataFrame:
    return run_daily_batch(spark, read_table(spark, root, "raw_events"), logical_date,
                           output or work_folder(spark, "daily_batch"), now)


# ------------------------------------------------------------------ cleanse

CLEANSE_DEFAULTS = {"event_type": "unknown", "source_system": "unknown"}
CLEANSE_ORDER = [asc("event_timestamp"), asc("created_at"), asc("raw_payload")]


def cleanse_batch(raw: DataFrame, logical_date: _dt.date, processed_at: _dt.datetime) -> DataFrame:
    """One date's events: first row per id (earliest event time, then created_at text, then payload;
    nulls last), corrupt-record column dropped, missing type and source set to ``unknown``."""
    day = scan_dated(raw, logical_date, "event_date")
    first = dedup_ordered(day, ["event_id"], CLEANSE_ORDER)
    out = drop_columns(first, ["_corrupt_record"])
    out = fill_nulls(out, CLEANSE_DEFAULTS)
    return add_audit_columns(out, logical_date, processed_at).select(*BATCH_COLUMNS)


def job_cleanse_query(spark: SparkSession, root: str, logical_date: _dt.date = DEFAULT_DAY,
                      output: str | None = None, now: _dt.datetime | None = None) -> DataFrame:
    target = output or work_folder(spark, "cleanse")
    cleanse_batch(read_table(spark, root, "raw_events"), as_date(logical_date), run_instant(now)) \
        .write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# ----------------------------------------------------------------- backfill

def backfill_batch(raw: DataFrame, calendar: DataFrame, first: _dt.date, last: _dt.date,
                   processed_at: _dt.datetime, calendar_key: str = "IN") -> DataFrame:
    """The daily batch of every non-holiday date in ``[first, last]``, in one pass.

    Each date's rows are exactly what the daily batch gives for it
    (``batch_date`` is the event date); one row per ``(event_id, batch_date)``.
    """
    first, last = as_date(first), as_date(last)
    span = raw.where(F.col("event_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    working = exclude_holidays(span, calendar, "event_date", calendar_key)
    out = cast_timestamps(working, ["created_at"]).withColumns({
        "batch_date": F.col("event_date"),
        "processed_at": F.lit(processed_at).cast("timestamp"),
        "pipeline_version": F.lit("1.0.0"),
    })
    return dedup_by_key(out, ["event_id", "batch_date"]).select(*BATCH_COLUMNS)


def run_backfill(spark: SparkSession, raw: DataFrame, calendar: DataFrame, first: _dt.date, last: _dt.date,
                 output: str, now: _dt.datetime | None = None, calendar_key: str = "IN") -> DataFrame:
    """Run the backfill into ``output``, replacing every date of the range, and return all stored rows.

    One write replaces the partitions that have rows.  Dates that still hold rows of an earlier run, of a type or
    day that is now gone, are then written anew as a whole.
    """
    instant = run_instant(now)
    batch = backfill_batch(raw, calendar, first, last, instant, calendar_key)
    write_batch(batch, output)
    stored = read_batch(spark, output, _BATCH_SCHEMA)
    old = (stored.where(F.col("event_date").between(F.lit(as_date(first)), F.lit(as_date(last)))
                        & (F.col("processed_at") != F.lit(instant))).select("event_date").distinct().collect())
    for row in old:
        write_day(batch.where(F.col("event_date") == F.lit(row.event_date)), output, row.event_date)
    return read_batch(spark, output, _BATCH_SCHEMA) if old else stored


def job_backfill_batch_query(spark: SparkSession, root: str, first: _dt.date = _dt.date(2025, 1, 1),
                             last: _dt.date = _dt.date(2025, 1, 31), calendar_key: str = "IN",
                             output: str | None = None, now: _dt.datetime | None = None) -> DataFrame:
    return run_backfill(spark, read_table(spark, root, "raw_events"), read_table(spark, root, "holiday_calendar"),
                        first, last, output or work_folder(spark, "backfill"), now, calendar_key)


# --------------------------------------------------------- plain date scans

def scan_lookback_query(spark: SparkSession, root: str, logical_date: _dt.date = DEFAULT_DAY,
                        days: int = 1) -> DataFrame:
    return scan_lookback(read_table(spark, root, "raw_events"), as_date(logical_date), days, "event_date")


SCAN_LOOKBACK_SQL = """
SELECT * FROM raw_events WHERE event_date BETWEEN DATE '2025-02-14' AND DATE '2025-02-14'
"""


def exclude_holidays_query(spark: SparkSession, root: str, calendar_key: str = "IN") -> DataFrame:
    return exclude_holidays(read_table(spark, root, "raw_events"), read_table(spark, root, "holiday_calendar"),
                            "event_date", calendar_key)


EXCLUDE_HOLIDAYS_SQL = """
SELECT r.* FROM raw_events r
WHERE r.event_date IS NULL
   OR r.event_date NOT IN (SELECT holiday_date FROM holiday_calendar WHERE calendar_key = 'IN')
"""


# ------------------------------------------------------------ publishing

def encode_messages(df: DataFrame, key_col: str = "event_id", columns: Sequence[str] | None = None) -> DataFrame:
    """Rows as broker messages: UTF-8 key (null when empty) and the row as a UTF-8 JSON value.

    Null fields are written as JSON null; dates and timestamps as ISO text.
    """
    cols = list(columns or df.columns)
    key = F.col(key_col).cast("string")
    value = F.to_json(F.struct(*[F.col(c) for c in cols]), JSON_EXACT)
    return df.select(F.when(key.isNull() | (key == ""), F.lit(None)).otherwise(F.encode(key, "UTF-8"))
                     .cast("binary").alias("key"),
                     F.encode(value, "UTF-8").alias("value"))


def publish_messages(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write encoded messages to a broker topic (needs the Kafka connector on the classpath)."""
    (messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).save())


def encode_messages_query(spark: SparkSession, root: str, logical_date: _dt.date = DEFAULT_DAY) -> DataFrame:
    raw = scan_dated(read_table(spark, root, "raw_events"), as_date(logical_date), "event_date")
    return encode_messages(raw.select(*RAW_EVENT_COLUMNS))


# ------------------------------------------------------- statements of intent
# The same results in plain SQL, without the run instant.

DAILY_BATCH_KEYS_SQL = """
SELECT DISTINCT event_id FROM raw_events WHERE event_date = DATE '2025-02-14'
"""

CLEANSE_ROWS_SQL = """
SELECT event_id, COALESCE(event_type, 'unknown') AS event_type,
       COALESCE(source_system, 'unknown') AS source_system, event_timestamp, raw_payload, event_date,
       is_processed, created_at, DATE '2025-02-14' AS batch_date, '1.0.0' AS pipeline_version
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY event_timestamp ASC NULLS LAST,
                                   created_at ASC NULLS LAST, raw_payload ASC NULLS LAST) AS rn
      FROM raw_events WHERE event_date = DATE '2025-02-14')
WHERE rn = 1
"""

BACKFILL_KEYS_SQL = """
SELECT DISTINCT event_id, event_date AS batch_date
FROM raw_events
WHERE event_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'
  AND event_date NOT IN (SELECT holiday_date FROM holiday_calendar WHERE calendar_key = 'IN')
"""
