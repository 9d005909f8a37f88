"""Customer risk jobs: the daily trigger-file load, the scheduled risk run,
change auditing and archiving.

The trigger file arrives as text (``risk_feed``); the scheduled run builds
the same rows from the customer, trigger, payment and merchant tables.
Both end in the same survivor rule, null defaults and audit columns, and
both deliver to several targets from one persisted result.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import risk_band, utc_date
from ledgerline.operators.dedup import desc, dedup_ordered
from ledgerline.operators.maintenance import archive_candidates, new_rows
from ledgerline.operators.transforms import (RISK_FILL_DEFAULTS, add_risk_audit_columns, cast_numeric,
                                             conform_risk_schema, fill_nulls, normalize_columns)
from ledgerline.plans.quality import (duplicate_key_check, duplicate_keys_by_day, orphan_check, orphan_rows_by_day,
                                      quality_gate, quality_gate_by_day)
from ledgerline.plans.risk_reports import top_high_risk_customers
from ledgerline.session import as_date, run_instant, work_folder
from ledgerline.sinks.files import write_audit_extract, write_partitioned
from ledgerline.sinks.rest import send_and_record
from ledgerline.sources.files import read_table, scan_dated
from ledgerline.sources.jdbc import scan_with_fallback

log = logging.getLogger(__name__)

DEFAULT_DAY = _dt.date(2025, 2, 14)
RISK_KEY = ["customerLpid", "transactionDate"]
# Survivor per key: latest trigger time, then higher score, then greater indicator; nulls last.
SURVIVOR_ORDER = [desc("riskTriggerDate"), desc("riskScore"), desc("riskIndicator")]
FEED_COLUMNS = ["customerLpid", "custcardTokens", "riskScore", "riskTriggerDate", "riskIndicator",
                "transactionAmount", "transactionDate", "merchantCategory", "createdAt", "processedAt",
                "processDate", "pipelineVersion", "dataQuality"]
DAILY_COLUMNS = [c for c in FEED_COLUMNS if c != "createdAt"]
DAILY_LIMIT = 1_000_000  # triggers that one scheduled run loads, the highest scores first


def finish_risk_rows(df: DataFrame, process_date: _dt.date, processed_at: _dt.datetime) -> DataFrame:
    """Audit columns, one row per (customer, transaction date), then null defaults."""
    out = add_risk_audit_columns(df, process_date, processed_at)
    out = dedup_ordered(out, RISK_KEY, SURVIVOR_ORDER)
    return fill_nulls(out, RISK_FILL_DEFAULTS)


# -------------------------------------------------------------- trigger file

def conform_trigger_file(feed: DataFrame) -> DataFrame:
    """Rename the file's columns to the risk table's names and cast them."""
    return conform_risk_schema(normalize_columns(feed))


def risk_trigger_rows(feed: DataFrame, process_date: _dt.date, processed_at: _dt.datetime) -> DataFrame:
    """One day's trigger file as risk table rows."""
    day = scan_dated(feed, process_date, "feed_date")
    return finish_risk_rows(conform_trigger_file(day), process_date, processed_at).select(*FEED_COLUMNS)


@dataclasses.dataclass
class Delivery:
    """Where a risk load goes: a table, an optional REST endpoint and the audit extract."""

    table_path: str
    audit_path: str
    status_path: str | None = None
    rest_url: str | None = None
    rest_options: dict = dataclasses.field(default_factory=dict)
    table_writer: Callable[[DataFrame], None] | None = None


def replace_process_date(rows: DataFrame, table_path: str, process_date: _dt.date) -> DataFrame:
    """Store one process date's rows in the risk table, replacing that date, and return them as stored."""
    (rows.drop("processDate").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .parquet(f"{table_path}/processDate={process_date}"))
    return (rows.sparkSession.read.schema(rows.schema).parquet(table_path)
            .where(F.col("processDate") == F.lit(process_date)).select(*rows.columns))


def deliver(rows: DataFrame, delivery: Delivery, process_date: _dt.date) -> dict:
    """Store one process date's rows, send each to the endpoint, write the audit extract.

    The rows are stored first and every later target reads the stored rows, so the plan runs once and only
    this date is sent.  With a ``table_writer`` the table is the writer's: the rows are kept in ``table_path``
    for the later targets, and handed to the writer from there.
    """
    stored = replace_process_date(rows, delivery.table_path, process_date)
    if delivery.table_writer is not None:
        delivery.table_writer(stored)
    report = {"table": delivery.table_path, "rows": stored}
    if delivery.status_path is not None:
        report["statuses"] = send_and_record(stored, delivery.status_path, url=delivery.rest_url or "",
                                             **delivery.rest_options)
    write_audit_extract(stored, delivery.audit_path)
    return report


def job_risk_triggers(spark: SparkSession, fallback_root: str, process_date: _dt.date,
                      delivery: Delivery, primary: Callable[[], DataFrame] | None = None,
                      now: _dt.datetime | None = None) -> DataFrame:
    """Load one day's trigger file: database source first, the file as fallback."""
    feed = scan_with_fallback(primary, lambda: read_table(spark, fallback_root, "risk_feed"))
    read_obs = Observation("trigger_file_rows")
    # The date goes first, as a counter keeps later filters from the scan.
    feed = scan_dated(feed, as_date(process_date), "feed_date").observe(read_obs, F.count(F.lit(1)).alias("rows"))
    rows = risk_trigger_rows(feed, as_date(process_date), run_instant(now))
    load_obs = Observation("risk_rows")
    report = deliver(rows.observe(load_obs, F.count(F.lit(1)).alias("rows")), delivery, as_date(process_date))
    log.info("risk trigger load %s: %s file rows, %s rows loaded", process_date,
             read_obs.get.get("rows"), load_obs.get.get("rows"))
    return report["rows"]


def job_risk_triggers_query(spark: SparkSession, root: str, process_date: _dt.date = DEFAULT_DAY,
                            now: _dt.datetime | None = None) -> DataFrame:
    """The trigger load with no database configured (file fallback) and REST in dry-run mode."""
    base = work_folder(spark, "risk_triggers")
    delivery = Delivery(table_path=f"{base}/risk_table", audit_path=f"{base}/audit_extract",
                        status_path=f"{base}/rest_status", rest_url="http://risk-api.invalid/v1/triggers",
                        rest_options={"dry_run": True})
    return job_risk_triggers(spark, root, process_date, delivery, primary=None, now=now)


def cast_numeric_query(spark: SparkSession, root: str) -> DataFrame:
    """The trigger file with score and amount cast to decimals (bad text gives null)."""
    return cast_numeric(read_table(spark, root, "risk_feed"),
                        {"risk_score": "decimal(10,2)", "transaction_amount": "decimal(15,2)"})


def distinct_rows_query(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "risk_feed").distinct()


DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM risk_feed"


# ------------------------------------------------------- scheduled risk run

def qualifying_triggers(cardholders: DataFrame, triggers: DataFrame, payments: DataFrame, merchants: DataFrame,
                        first: _dt.date, last: _dt.date, min_score: float = 10,
                        excluded_status=("CANCELLED", "FAILED")) -> DataFrame:
    """Qualifying triggers of the days from ``first`` to ``last``, with customer, payment and merchant fields, banded.

    Filters are applied to each table before its join so they reach the
    scans; the trigger days are a range on the timestamp so Parquet row
    groups outside it are skipped.
    """
    start = _dt.datetime(first.year, first.month, first.day, tzinfo=_dt.timezone.utc)
    end = _dt.datetime(last.year, last.month, last.day, tzinfo=_dt.timezone.utc) + _dt.timedelta(days=1)
    t = (triggers.where((F.col("risk_trigger_date") >= F.lit(start)) & (F.col("risk_trigger_date") < F.lit(end))
                        & (F.col("risk_score") > F.lit(min_score)))
         .select("customer_id", "transaction_id", "risk_score", "risk_trigger_date"))
    c = cardholders.where(F.col("is_active") == F.lit(True)).select("customer_id", "customer_lpid", "card_token")
    p = (payments.where(F.col("transaction_status").isNotNull()
                        & ~F.col("transaction_status").isin(list(excluded_status)))
         .select("transaction_id", "merchant_id", "transaction_amount", "transaction_date"))
    m = merchants.select("merchant_id", "merchant_category")
    joined = t.join(c, "customer_id", "inner").join(p, "transaction_id", "inner").join(m, "merchant_id", "left")
    return joined.select(
        F.col("customer_lpid").alias("customerLpid"),
        F.col("card_token").alias("custcardTokens"),
        F.col("risk_score").alias("riskScore"),
        F.col("risk_trigger_date").alias("riskTriggerDate"),
        risk_band("risk_score").alias("riskIndicator"),
        F.col("transaction_amount").alias("transactionAmount"),
        utc_date("transaction_date").alias("transactionDate"),
        F.col("merchant_category").alias("merchantCategory"))


def risk_trigger_extract(cardholders: DataFrame, triggers: DataFrame, payments: DataFrame,
                         merchants: DataFrame, day: _dt.date, min_score: float = 10,
                         excluded_status=("CANCELLED", "FAILED"), limit: int | None = None) -> DataFrame:
    """The day's qualifying triggers, ranked by score, trigger time (both descending) and customer.

    They are cut at ``limit`` rows if there is one.
    """
    rows = qualifying_triggers(cardholders, triggers, payments, merchants, day, day, min_score, excluded_status)
    ranked = rows.orderBy(F.col("riskScore").desc_nulls_last(), F.col("riskTriggerDate").desc_nulls_last(),
                          F.col("customerLpid").asc_nulls_last())
    return ranked if limit is None else ranked.limit(limit)


def risk_daily_rows(cardholders, triggers, payments, merchants, day: _dt.date,
                    processed_at: _dt.datetime) -> DataFrame:
    extract = risk_trigger_extract(cardholders, triggers, payments, merchants, day, limit=DAILY_LIMIT)
    return finish_risk_rows(extract, day, processed_at).select(*DAILY_COLUMNS)


def run_risk_daily(spark: SparkSession, root: str, day: _dt.date, base: str,
                   now: _dt.datetime | None = None) -> dict:
    """Extract, band, load, then quality gate, integrity checks, audit extract and the top-10 report."""
    day = as_date(day)
    rows = risk_daily_rows(read_table(spark, root, "cardholders"), read_table(spark, root, "risk_triggers"),
                           read_table(spark, root, "payments"), read_table(spark, root, "merchants"),
                           day, run_instant(now))
    table = f"{base}/risk_table"
    loaded = replace_process_date(rows, table, day)
    checks = {
        "quality_gate": quality_gate(loaded, day),
        "orphans": orphan_check(loaded),
        "duplicates": duplicate_key_check(loaded, day),
    }
    for name, frame in checks.items():
        frame.write.mode("overwrite").parquet(f"{base}/checks/{name}")
    gate = spark.read.parquet(f"{base}/checks/quality_gate").collect()
    log.info("quality gate for %s: %s", day, [r.asDict() for r in gate])
    write_audit_extract(loaded.where(F.col("processDate") == F.lit(day)), f"{base}/audit_extract")
    top = top_high_risk_customers(loaded, day)
    top.write.mode("overwrite").parquet(f"{base}/reports/top_high_risk_customers")
    return {"loaded": loaded.where(F.col("processDate") == F.lit(day)), "gate": gate}


def job_risk_daily_query(spark: SparkSession, root: str, day: _dt.date = DEFAULT_DAY,
                         now: _dt.datetime | None = None) -> DataFrame:
    return run_risk_daily(spark, root, day, work_folder(spark, "risk_daily"), now)["loaded"]


def risk_backfill_rows(cardholders: DataFrame, triggers: DataFrame, payments: DataFrame, merchants: DataFrame,
                       first: _dt.date, last: _dt.date, processed_at: _dt.datetime) -> DataFrame:
    """The daily run's rows for each trigger day of a range, in one pass and without its row limit.

    Each day stands alone: a customer and transaction date that triggered on two days has a row under each.
    """
    rows = qualifying_triggers(cardholders, triggers, payments, merchants, first, last)
    rows = (add_risk_audit_columns(rows, first, processed_at)
            .withColumn("processDate", utc_date("riskTriggerDate")))
    rows = dedup_ordered(rows, [*RISK_KEY, "processDate"], SURVIVOR_ORDER)
    return fill_nulls(rows, RISK_FILL_DEFAULTS).select(*DAILY_COLUMNS)


def run_risk_backfill(spark: SparkSession, root: str, first: _dt.date, last: _dt.date, base: str,
                      now: _dt.datetime | None = None) -> DataFrame:
    """Load a range of days into the risk table, replacing each, then check every day and write the audit extract."""
    first, last, instant = as_date(first), as_date(last), run_instant(now)
    rows = risk_backfill_rows(*(read_table(spark, root, name) for name in
                                ("cardholders", "risk_triggers", "payments", "merchants")), first, last, instant)
    table = f"{base}/risk_table"
    write_partitioned(rows, table, mode="overwrite", partition_by=["processDate"], dynamic_overwrite=True)

    def stored() -> DataFrame:
        return (spark.read.schema(rows.schema).parquet(table)
                .where(F.col("processDate").between(F.lit(first), F.lit(last))).select(*DAILY_COLUMNS))

    # Days that no longer have any trigger still hold the rows of an earlier run.
    for old in stored().where(F.col("processedAt") != F.lit(instant)).select("processDate").distinct().collect():
        replace_process_date(spark.createDataFrame([], rows.schema), table, old.processDate)
    loaded = stored()
    quality_gate_by_day(loaded).write.mode("overwrite").parquet(f"{base}/checks/quality_gate")
    for name, check in (("orphans", orphan_rows_by_day(loaded)), ("duplicates", duplicate_keys_by_day(loaded))):
        check.write.mode("overwrite").parquet(f"{base}/checks/{name}")
    write_audit_extract(loaded, f"{base}/audit_extract")
    return loaded


def job_risk_backfill_query(spark: SparkSession, root: str, first: _dt.date = _dt.date(2025, 1, 1),
                            last: _dt.date = _dt.date(2025, 3, 31), now: _dt.datetime | None = None) -> DataFrame:
    return run_risk_backfill(spark, root, first, last, work_folder(spark, "risk_backfill"), now)


# -------------------------------------------------------- change auditing

def latest_stored_rows(history: DataFrame) -> DataFrame:
    """Per (customer, transaction date) the stored row with the latest processedAt, ties to the higher id."""
    return dedup_ordered(history, RISK_KEY, [desc("processedAt"), desc("id")])


def risk_changes(old: DataFrame, new: DataFrame, changed_at: _dt.datetime) -> DataFrame:
    """Keys present in both where score or indicator differ (null equals only null)."""
    o = old.select(*RISK_KEY, F.col("riskScore").alias("old_risk_score"),
                   F.col("riskIndicator").alias("old_risk_indicator"))
    n = new.select(*RISK_KEY, F.col("riskScore").alias("new_risk_score"),
                   F.col("riskIndicator").alias("new_risk_indicator"))
    j = o.join(n, RISK_KEY, "inner")
    differs = ~(F.col("old_risk_score").eqNullSafe(F.col("new_risk_score"))
                & F.col("old_risk_indicator").eqNullSafe(F.col("new_risk_indicator")))
    return j.where(differs).select(*RISK_KEY, "old_risk_score", "new_risk_score", "old_risk_indicator",
                                   "new_risk_indicator", F.lit(changed_at).cast("timestamp").alias("changed_at"))


def risk_change_audit_query(spark: SparkSession, root: str, process_date: _dt.date = DEFAULT_DAY,
                            now: _dt.datetime | None = None, output: str | None = None) -> DataFrame:
    """Changes a day's trigger file makes to stored rows, appended to the change audit table."""
    instant = run_instant(now)
    new = risk_trigger_rows(read_table(spark, root, "risk_feed"), as_date(process_date), instant)
    history = read_table(spark, root, "risk_history").join(new.select(*RISK_KEY).distinct(), RISK_KEY, "left_semi")
    old = latest_stored_rows(history)
    target = output or work_folder(spark, "risk_change_audit")
    risk_changes(old, new, instant).write.mode("append").parquet(target)
    return spark.read.parquet(target)


# ---------------------------------------------------------------- archive

def archive_old_rows(history: DataFrame, archive: DataFrame, as_of: _dt.date, days: int = 90) -> DataFrame:
    """Rows processed more than ``days`` before ``as_of`` that the archive lacks (matched by id)."""
    return new_rows(archive, archive_candidates(history, "processDate", as_date(as_of), days), ["id"])


def archive_old_rows_query(spark: SparkSession, root: str, as_of: _dt.date = _dt.date(2025, 4, 15),
                           output: str | None = None) -> DataFrame:
    """Append old rows to an archive (empty at first) and return the archive."""
    history = read_table(spark, root, "risk_history")
    target = output or work_folder(spark, "risk_archive")
    archive = spark.createDataFrame([], history.schema) if output is None else spark.read.parquet(target)
    archive_old_rows(history, archive, as_of).write.mode("append").parquet(target)
    return spark.read.parquet(target)


ARCHIVE_OLD_ROWS_SQL = "SELECT * FROM risk_history WHERE processDate < DATE '2025-01-15'"


# ------------------------------------------------------- statements of intent
# The same results in plain SQL, without the run instant.

_PLAIN_NUMBER = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'"

CAST_NUMERIC_SQL = f"""
SELECT feed_date, customer_lpid, cust_card_tokens,
       CASE WHEN regexp_full_match(trim(risk_score), {_PLAIN_NUMBER})
            THEN TRY_CAST(trim(risk_score) AS DECIMAL(10,2)) END AS risk_score,
       risk_trigger_date, risk_indicator,
       CASE WHEN regexp_full_match(trim(transaction_amount), {_PLAIN_NUMBER})
            THEN TRY_CAST(trim(transaction_amount) AS DECIMAL(15,2)) END AS transaction_amount,
       transaction_date, merchant_category, created_at
FROM risk_feed
"""

_CONFORMED_FEED = f"""
  SELECT customer_lpid AS customerLpid, cust_card_tokens AS custcardTokens,
         CASE WHEN regexp_full_match(trim(risk_score), {_PLAIN_NUMBER})
              THEN TRY_CAST(trim(risk_score) AS DECIMAL(10,2)) END AS riskScore,
         CASE WHEN regexp_full_match(risk_trigger_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                THEN TRY_CAST(risk_trigger_date AS TIMESTAMP)
              WHEN regexp_full_match(risk_trigger_date,
                                     '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,9}})?Z')
                THEN TRY_CAST(replace(replace(risk_trigger_date, 'T', ' '), 'Z', '') AS TIMESTAMP) END
           AS riskTriggerDate,
         upper(risk_indicator) AS riskIndicator,
         CASE WHEN regexp_full_match(trim(transaction_amount), {_PLAIN_NUMBER})
              THEN TRY_CAST(trim(transaction_amount) AS DECIMAL(15,2)) END AS transactionAmount,
         CASE WHEN regexp_full_match(transaction_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN TRY_CAST(transaction_date AS DATE) END AS transactionDate,
         merchant_category AS merchantCategory, created_at AS createdAt
  FROM risk_feed WHERE feed_date = DATE '2025-02-14'
"""

_SURVIVORS = """
  SELECT *, row_number() OVER (PARTITION BY customerLpid, transactionDate
                               ORDER BY riskTriggerDate DESC NULLS LAST, riskScore DESC NULLS LAST,
                                        riskIndicator DESC NULLS LAST) AS rn
  FROM conformed
"""

RISK_TRIGGER_ROWS_SQL = f"""
WITH conformed AS ({_CONFORMED_FEED}),
ranked AS ({_SURVIVORS})
SELECT customerLpid, custcardTokens, COALESCE(riskScore, 0)::DECIMAL(10,2) AS riskScore, riskTriggerDate,
       COALESCE(riskIndicator, 'UNKNOWN') AS riskIndicator,
       COALESCE(transactionAmount, 0)::DECIMAL(15,2) AS transactionAmount, transactionDate,
       COALESCE(merchantCategory, 'OTHER') AS merchantCategory, createdAt,
       DATE '2025-02-14' AS processDate, '1.0' AS pipelineVersion, 'VALIDATED' AS dataQuality
FROM ranked WHERE rn = 1
"""

RISK_DAILY_ROWS_SQL = """
WITH conformed AS (
  SELECT c.customer_lpid AS customerLpid, c.card_token AS custcardTokens, t.risk_score AS riskScore,
         t.risk_trigger_date AS riskTriggerDate,
         CASE WHEN t.risk_score >= 75 THEN 'HIGH' WHEN t.risk_score >= 50 THEN 'MEDIUM'
              WHEN t.risk_score >= 25 THEN 'LOW' ELSE 'UNKNOWN' END AS riskIndicator,
         p.transaction_amount AS transactionAmount,
         CAST(timezone('UTC', p.transaction_date) AS DATE) AS transactionDate,
         m.merchant_category AS merchantCategory
  FROM risk_triggers t
  JOIN cardholders c ON t.customer_id = c.customer_id
  JOIN payments p ON t.transaction_id = p.transaction_id
  LEFT JOIN merchants m ON p.merchant_id = m.merchant_id
  WHERE t.risk_trigger_date >= TIMESTAMPTZ '2025-02-14 00:00:00+00'
    AND t.risk_trigger_date < TIMESTAMPTZ '2025-02-15 00:00:00+00'
    AND t.risk_score > 10 AND c.is_active
    AND p.transaction_status IS NOT NULL AND p.transaction_status NOT IN ('CANCELLED', 'FAILED')),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customerLpid, transactionDate
                               ORDER BY riskTriggerDate DESC NULLS LAST, riskScore DESC NULLS LAST,
                                        riskIndicator DESC NULLS LAST) AS rn
  FROM conformed)
SELECT customerLpid, custcardTokens, COALESCE(riskScore, 0)::DECIMAL(10,2) AS riskScore, riskTriggerDate,
       COALESCE(riskIndicator, 'UNKNOWN') AS riskIndicator,
       COALESCE(transactionAmount, 0)::DECIMAL(15,2) AS transactionAmount, transactionDate,
       COALESCE(merchantCategory, 'OTHER') AS merchantCategory,
       DATE '2025-02-14' AS processDate, '1.0' AS pipelineVersion, 'VALIDATED' AS dataQuality
FROM ranked WHERE rn = 1
"""

RISK_CHANGES_SQL = f"""
WITH conformed AS ({_CONFORMED_FEED}),
ranked AS ({_SURVIVORS}),
new AS (
  SELECT customerLpid, transactionDate, COALESCE(riskScore, 0)::DECIMAL(10,2) AS riskScore,
         COALESCE(riskIndicator, 'UNKNOWN') AS riskIndicator
  FROM ranked WHERE rn = 1),
old AS (
  SELECT customerLpid, transactionDate, riskScore, riskIndicator FROM (
    SELECT *, row_number() OVER (PARTITION BY customerLpid, transactionDate
                                 ORDER BY processedAt DESC NULLS LAST, id DESC) AS rn
    FROM risk_history) WHERE rn = 1)
SELECT o.customerLpid, o.transactionDate, o.riskScore AS old_risk_score, n.riskScore AS new_risk_score,
       o.riskIndicator AS old_risk_indicator, n.riskIndicator AS new_risk_indicator
FROM old o JOIN new n ON o.customerLpid = n.customerLpid AND o.transactionDate = n.transactionDate
WHERE o.riskScore IS DISTINCT FROM n.riskScore OR o.riskIndicator IS DISTINCT FROM n.riskIndicator
"""
