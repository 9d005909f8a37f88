"""Single operators applied to the stored tables, one query each.

The jobs combine these operators; here each one runs on its own over a
whole table, with the parameters a daily run would use (logical date
2025-02-14).  They double as usage examples of the operator functions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import epoch_millis_to_timestamp, flag_pii, json_is_valid, utc_date
from ledgerline.functions.masking import masked_sample
from ledgerline.operators import aggregates, dedup, history, joins, maintenance, transforms as T
from ledgerline.plans.activity import event_records
from ledgerline.plans.cardholders import (MASTER_COLUMNS, TRACKED, UPSERT_COLUMNS, daily_arrivals,
                                          initial_dimension)
from ledgerline.session import run_instant, work_folder
from ledgerline.sinks.files import (AUDIT_COLUMNS, Target, read_csv_exact, target_row_check, write_audit_extract,
                                    write_partitioned, write_parquet, write_targets)
from ledgerline.sources import files as src
from ledgerline.sources.jdbc import scan_jdbc_query, scan_with_fallback
from ledgerline.streaming.decode import dead_letters, decode_check, decoded_events

DAY = _dt.date(2025, 2, 14)
ALLOWED_TYPES = ["login", "logout", "purchase", "page_view", "click"]


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return src.read_table(spark, root, name)


# ---------------------------------------------------------------- sources

def scan_dated_query(spark: SparkSession, root: str, day: _dt.date = DAY) -> DataFrame:
    """Raw events of one logical date."""
    return src.scan_dated(_t(spark, root, "raw_events"), day, "event_date")


SCAN_DATED_SQL = "SELECT * FROM raw_events WHERE event_date = DATE '2025-02-14'"


def scan_format_query(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The payments table read through the format-by-name reader."""
    return src.scan_format(spark, fmt, f"{root}/payments.parquet")


SCAN_FORMAT_SQL = "SELECT * FROM payments"


def scan_by_extension_query(spark: SparkSession, root: str) -> DataFrame:
    """The risk file read with the reader its file suffix implies."""
    return src.scan_by_extension(spark, f"{root}/risk_feed.parquet")


SCAN_BY_EXTENSION_SQL = "SELECT * FROM risk_feed"


def scan_with_fallback_query(spark: SparkSession, root: str, url: str = "jdbc:unreachable://risk-db.invalid/risk",
                             query: str = "SELECT * FROM risk_feed;") -> DataFrame:
    """The risk file from the database, falling back to the stored file when the database fails."""
    return scan_with_fallback(lambda: scan_jdbc_query(spark, url, query), lambda: _t(spark, root, "risk_feed"))


SCAN_WITH_FALLBACK_SQL = "SELECT * FROM risk_feed"


# ------------------------------------------------------------------ sinks

def sink_parquet_query(spark: SparkSession, root: str) -> DataFrame:
    """Payments written as unpartitioned Parquet (replacing), read back."""
    path = work_folder(spark, "payments_copy")
    write_parquet(_t(spark, root, "payments"), path)
    return spark.read.parquet(path)


SINK_PARQUET_SQL = "SELECT * FROM payments"


def sink_partitioned_query(spark: SparkSession, root: str) -> DataFrame:
    """Raw events written partitioned by event date with dynamic overwrite, read back in column order."""
    raw = _t(spark, root, "raw_events")
    path = work_folder(spark, "raw_events_by_date")
    write_partitioned(raw, path, "parquet", "overwrite", ["event_date"], dynamic_overwrite=True)
    return spark.read.schema(raw.schema).parquet(path).select(*raw.columns)


SINK_PARTITIONED_SQL = "SELECT * FROM raw_events"


def sink_audit_extract_query(spark: SparkSession, root: str) -> DataFrame:
    """The risk audit extract (customer, score, indicator, processing time) as CSV, read back."""
    history_rows = _t(spark, root, "risk_history")
    path = work_folder(spark, "audit_extract")
    write_audit_extract(history_rows, path)
    return read_csv_exact(spark, path, history_rows.select(*AUDIT_COLUMNS).schema)


SINK_AUDIT_EXTRACT_SQL = "SELECT customerLpid, riskScore, riskIndicator, processedAt FROM risk_history"


def sink_fanout_query(spark: SparkSession, root: str) -> DataFrame:
    """Merchants written once to Parquet, JSON and CSV targets; rows held by each target."""
    base = work_folder(spark, "merchant_targets")
    formats = ["parquet", "json", "csv"]
    targets = [Target(fmt, f"{base}/{fmt}", mode="overwrite") for fmt in formats]
    write_targets(_t(spark, root, "merchants"), targets)
    checked = target_row_check(spark, targets)
    return checked.select(F.regexp_extract("target", r"^([a-z]+):", 1).alias("format"), "rows", "passed")


SINK_FANOUT_SQL = """
SELECT 'parquet' AS format, COUNT(*)::BIGINT AS rows, COUNT(*) >= 1 AS passed FROM merchants
UNION ALL SELECT 'json', COUNT(*)::BIGINT, COUNT(*) >= 1 FROM merchants
UNION ALL SELECT 'csv', COUNT(*)::BIGINT, COUNT(*) >= 1 FROM merchants
"""


def target_row_check_query(spark: SparkSession, root: str, min_rows: int = 1) -> DataFrame:
    """Row counts of stored tables as targets, each checked against a minimum."""
    targets = [Target("parquet", f"{root}/{name}.parquet") for name in ("payments", "merchants", "job_runs")]
    out = target_row_check(spark, targets, min_rows)
    return out.select(F.regexp_extract("target", r"/([a-z_]+)\.parquet$", 1).alias("table"), "rows", "passed")


TARGET_ROW_CHECK_SQL = """
SELECT 'payments' AS "table", COUNT(*)::BIGINT AS rows, COUNT(*) >= 1 AS passed FROM payments
UNION ALL SELECT 'merchants', COUNT(*)::BIGINT, COUNT(*) >= 1 FROM merchants
UNION ALL SELECT 'job_runs', COUNT(*)::BIGINT, COUNT(*) >= 1 FROM job_runs
"""


# ------------------------------------------------- projections and filters

PAYMENT_RULES = ["transaction_id", "customer_id", "upper(transaction_status) AS status",
                 "transaction_amount * 100 AS amount_cents", "coalesce(channel, 'unknown') AS channel"]


def select_exprs_query(spark: SparkSession, root: str) -> DataFrame:
    """Payments projected through a list of SQL rules."""
    return T.select_exprs(_t(spark, root, "payments"), PAYMENT_RULES)


SELECT_EXPRS_SQL = """
SELECT transaction_id, customer_id, upper(transaction_status) AS status,
       transaction_amount * 100 AS amount_cents, coalesce(channel, 'unknown') AS channel
FROM payments
"""


def filter_expr_query(spark: SparkSession, root: str, condition: str = "transaction_amount < 0") -> DataFrame:
    """Payments matching a SQL predicate (refunds by default)."""
    return T.filter_expr(_t(spark, root, "payments"), condition)


FILTER_EXPR_SQL = "SELECT * FROM payments WHERE transaction_amount < 0"


def filter_not_blank_query(spark: SparkSession, root: str) -> DataFrame:
    """Raw events whose id is neither null nor empty."""
    return T.filter_not_blank(_t(spark, root, "raw_events"), "event_id")


FILTER_NOT_BLANK_SQL = "SELECT * FROM raw_events WHERE event_id IS NOT NULL AND event_id <> ''"


def require_columns_query(spark: SparkSession, root: str) -> DataFrame:
    """Raw events with an id, a type and an event time."""
    return T.require_columns(_t(spark, root, "raw_events"), ["event_id", "event_type", "event_timestamp"])


REQUIRE_COLUMNS_SQL = """
SELECT * FROM raw_events WHERE event_id IS NOT NULL AND event_type IS NOT NULL AND event_timestamp IS NOT NULL
"""


def filter_allowed_values_query(spark: SparkSession, root: str) -> DataFrame:
    """Raw events of the allowed types (exact match)."""
    return T.filter_allowed_values(_t(spark, root, "raw_events"), ALLOWED_TYPES, "event_type")


FILTER_ALLOWED_VALUES_SQL = """
SELECT * FROM raw_events WHERE event_type IN ('login', 'logout', 'purchase', 'page_view', 'click')
"""


def fill_nulls_query(spark: SparkSession, root: str) -> DataFrame:
    """Stored risk rows with the risk defaults for missing score, amount, indicator and category."""
    return T.fill_nulls(_t(spark, root, "risk_history"), T.RISK_FILL_DEFAULTS)


FILL_NULLS_SQL = """
SELECT id, customerLpid, custcardTokens, COALESCE(riskScore, 0)::DECIMAL(10,2) AS riskScore, riskTriggerDate,
       COALESCE(riskIndicator, 'UNKNOWN') AS riskIndicator,
       COALESCE(transactionAmount, 0)::DECIMAL(15,2) AS transactionAmount, transactionDate,
       COALESCE(merchantCategory, 'OTHER') AS merchantCategory, createdAt, processedAt, processDate,
       pipelineVersion, dataQuality
FROM risk_history
"""


def drop_columns_query(spark: SparkSession, root: str) -> DataFrame:
    """Stored risk rows without the pipeline bookkeeping columns (absent names are ignored)."""
    return T.drop_columns(_t(spark, root, "risk_history"), ["pipelineVersion", "dataQuality", "noSuchColumn"])


DROP_COLUMNS_SQL = """
SELECT id, customerLpid, custcardTokens, riskScore, riskTriggerDate, riskIndicator, transactionAmount,
       transactionDate, merchantCategory, createdAt, processedAt, processDate
FROM risk_history
"""


def normalize_columns_query(spark: SparkSession, root: str) -> DataFrame:
    """The risk file with its snake_case names mapped to the risk table's names."""
    return T.normalize_columns(_t(spark, root, "risk_feed"))


NORMALIZE_COLUMNS_SQL = """
SELECT feed_date, customer_lpid AS customerLpid, cust_card_tokens AS custcardTokens, risk_score AS riskScore,
       risk_trigger_date AS riskTriggerDate, risk_indicator AS riskIndicator,
       transaction_amount AS transactionAmount, transaction_date AS transactionDate,
       merchant_category AS merchantCategory, created_at AS createdAt
FROM risk_feed
"""


def cast_timestamps_query(spark: SparkSession, root: str) -> DataFrame:
    """Raw events with ``created_at`` text as a UTC timestamp (epoch digits and other text give null)."""
    return T.cast_timestamps(_t(spark, root, "raw_events"), ["created_at"])


CAST_TIMESTAMPS_SQL = r"""
SELECT event_id, event_type, source_system, event_timestamp, raw_payload, event_date, is_processed,
       CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_CAST(created_at AS TIMESTAMP)
            WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z')
              THEN TRY_CAST(replace(replace(created_at, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS created_at
FROM raw_events
"""


def conform_risk_schema_query(spark: SparkSession, root: str) -> DataFrame:
    """The whole risk file renamed and cast to the risk table's types."""
    return T.conform_risk_schema(T.normalize_columns(_t(spark, root, "risk_feed")))


CONFORM_RISK_SCHEMA_SQL = r"""
SELECT feed_date, customer_lpid AS customerLpid, cust_card_tokens AS custcardTokens,
       CASE WHEN regexp_full_match(trim(risk_score), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(trim(risk_score) AS DECIMAL(10,2)) END AS riskScore,
       CASE WHEN regexp_full_match(risk_trigger_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_CAST(risk_trigger_date AS TIMESTAMP)
            WHEN regexp_full_match(risk_trigger_date,
                                   '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z')
              THEN TRY_CAST(replace(replace(risk_trigger_date, 'T', ' '), 'Z', '') AS TIMESTAMP) END
         AS riskTriggerDate,
       upper(risk_indicator) AS riskIndicator,
       CASE WHEN regexp_full_match(trim(transaction_amount), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(trim(transaction_amount) AS DECIMAL(15,2)) END AS transactionAmount,
       CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(transaction_date AS DATE) END AS transactionDate,
       merchant_category AS merchantCategory, created_at AS createdAt
FROM risk_feed
"""


def add_audit_columns_query(spark: SparkSession, root: str, day: _dt.date = DAY) -> DataFrame:
    """One date's raw events with batch date, processing instant and pipeline version."""
    raw = src.scan_dated(_t(spark, root, "raw_events"), day, "event_date")
    return T.add_audit_columns(raw, day, run_instant())


def add_timestamp_query(spark: SparkSession, root: str) -> DataFrame:
    """User-event records stamped with one processing instant."""
    return T.add_timestamp(event_records(_t(spark, root, "activity_lines")), run_instant())


def repartition_query(spark: SparkSession, root: str, num_partitions: int = 4) -> DataFrame:
    """Payments spread over a fixed number of partitions."""
    return T.repartition(_t(spark, root, "payments"), num_partitions)


REPARTITION_SQL = "SELECT * FROM payments"


def cache_named_query(spark: SparkSession, root: str) -> DataFrame:
    """Merchants cached under a name and joined back by that name (the cache is released after use)."""
    named: dict[str, DataFrame] = {}
    cached = T.cache_named(_t(spark, root, "merchants"), "merchants", named)
    out = joins.join_named(_t(spark, root, "payments").select("transaction_id", "merchant_id"), named, "merchants",
                           "merchant_id", "inner")
    path = work_folder(spark, "cached_join")
    out.write.parquet(path)
    cached.unpersist()
    return spark.read.parquet(path)


CACHE_NAMED_SQL = """
SELECT p.merchant_id, p.transaction_id, m.merchant_name, m.merchant_category, m.country
FROM payments p JOIN merchants m ON p.merchant_id = m.merchant_id
"""


RISK_COLUMNS = ["customerLpid", "custcardTokens", "riskScore", "riskIndicator", "transactionAmount", "transactionDate",
                "merchantCategory"]


def union_all_query(spark: SparkSession, root: str) -> DataFrame:
    """The stored risk rows and those of the risk file, combined by column name, repeats kept."""
    stored = _t(spark, root, "risk_history").select(*RISK_COLUMNS)
    return T.union_all([stored, conform_risk_schema_query(spark, root).select(*reversed(RISK_COLUMNS))])


UNION_ALL_SQL = f"""
SELECT {", ".join(RISK_COLUMNS)} FROM risk_history
UNION ALL
SELECT {", ".join(RISK_COLUMNS)} FROM ({CONFORM_RISK_SCHEMA_SQL})
"""


# ------------------------------------------------------------------ joins

def lookup_active_reference_query(spark: SparkSession, root: str) -> DataFrame:
    """User-event records with tier and region from active cardholders (by business id)."""
    records = event_records(_t(spark, root, "activity_lines"))
    ref = _t(spark, root, "cardholders").select("customer_lpid", "tier", "home_region", "is_active")
    return joins.lookup_active_reference(records, ref, "user_id", "customer_lpid",
                                         ["file_name", "line_no", "user_id", "event_type", "tier", "home_region"],
                                         "left", "is_active")


LOOKUP_ACTIVE_REFERENCE_SQL = r"""
WITH l AS (SELECT file_name, line_no,
                  CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS t
           FROM activity_lines),
o AS (SELECT * FROM l
      WHERE NOT regexp_full_match(t, '\s*') AND COALESCE(try(json_valid(t)), false)
        AND try(json_type(t)) = 'OBJECT'),
r AS (
  SELECT file_name, line_no,
         CASE WHEN try(json_type(t, '$.user_id')) = 'VARCHAR' THEN json_extract_string(t, '$.user_id') END AS user_id,
         CASE WHEN try(json_type(t, '$.event_type')) = 'VARCHAR' THEN json_extract_string(t, '$.event_type') END
           AS event_type
  FROM o)
SELECT r.file_name, r.line_no, r.user_id, r.event_type, c.tier, c.home_region
FROM r LEFT JOIN (SELECT customer_lpid, tier, home_region FROM cardholders WHERE is_active) c
  ON r.user_id = c.customer_lpid
"""


def join_named_query(spark: SparkSession, root: str) -> DataFrame:
    """Fraud-rule hits joined to their payments through a registered name."""
    named = {"payments": _t(spark, root, "payments").select("transaction_id", "transaction_amount",
                                                             "transaction_status")}
    hits = _t(spark, root, "risk_triggers").select("trigger_id", "transaction_id", "risk_score")
    return joins.join_named(hits, named, "payments", "transaction_id", "inner")


JOIN_NAMED_SQL = """
SELECT t.transaction_id, t.trigger_id, t.risk_score, p.transaction_amount, p.transaction_status
FROM risk_triggers t JOIN payments p ON t.transaction_id = p.transaction_id
"""


def incremental_extract_query(spark: SparkSession, root: str, day: _dt.date = DAY) -> DataFrame:
    """The day's unprocessed raw events that a run at noon had not staged yet."""
    raw = _t(spark, root, "raw_events")
    noon = _dt.datetime.combine(day, _dt.time(12), _dt.timezone.utc)
    staged = raw.where(F.col("event_timestamp") < F.lit(noon))
    return joins.incremental_extract(raw, staged, day)


INCREMENTAL_EXTRACT_SQL = """
SELECT * FROM raw_events r WHERE event_date = DATE '2025-02-14' AND is_processed = false
  AND NOT EXISTS (SELECT 1 FROM raw_events s WHERE s.event_id = r.event_id AND s.event_date = DATE '2025-02-14'
                  AND s.event_timestamp < TIMESTAMPTZ '2025-02-14 12:00:00+00')
"""


# ------------------------------------------------------------ aggregation

def aggregate_query(spark: SparkSession, root: str) -> DataFrame:
    """Payments per channel and currency: rows, total amount, last payment time."""
    return aggregates.aggregate(_t(spark, root, "payments"), ["channel", "currency"],
                                ["count(*) AS payments", "sum(transaction_amount) AS total_amount",
                                 "max(transaction_date) AS last_payment"])


AGGREGATE_SQL = """
SELECT channel, currency, COUNT(*)::BIGINT AS payments, SUM(transaction_amount) AS total_amount,
       MAX(transaction_date) AS last_payment
FROM payments GROUP BY channel, currency
"""


def step_audit_log_query(spark: SparkSession, root: str, day: _dt.date = DAY) -> DataFrame:
    """Audit rows counting one date's raw events after the extract and load steps."""
    raw = _t(spark, root, "raw_events")
    now = run_instant()
    return maintenance.step_audit_row(raw, "raw_event_load", "extract", day, now).unionByName(
        maintenance.step_audit_row(raw.where(F.col("is_processed")), "raw_event_load", "load", day, now))


def step_metrics_query(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of three steps of a load, gathered while the load runs (no extra jobs)."""
    steps = []
    raw = _t(spark, root, "raw_events")
    obs_read = Observation("read")
    read = raw.observe(obs_read, F.count(F.lit(1)).alias("rows"))
    obs_valid = Observation("valid")
    valid = T.require_columns(read, ["event_id", "event_type"]).observe(obs_valid, F.count(F.lit(1)).alias("rows"))
    obs_dedup = Observation("dedup")
    deduped = dedup.dedup_by_key(valid, ["event_id"]).observe(obs_dedup, F.count(F.lit(1)).alias("rows"))
    deduped.write.format("noop").mode("overwrite").save()
    for name, kind, obs in (("read", "SOURCE", obs_read), ("valid", "FILTER", obs_valid),
                            ("dedup", "DEDUP", obs_dedup)):
        steps.append((name, kind, int(obs.get["rows"])))
    return spark.createDataFrame(steps, "step string, step_type string, record_count bigint")


STEP_METRICS_SQL = """
SELECT 'read' AS step, 'SOURCE' AS step_type, COUNT(*)::BIGINT AS record_count FROM raw_events
UNION ALL SELECT 'valid', 'FILTER', COUNT(*)::BIGINT FROM raw_events
  WHERE event_id IS NOT NULL AND event_type IS NOT NULL
UNION ALL SELECT 'dedup', 'DEDUP', COUNT(DISTINCT event_id)::BIGINT FROM raw_events
  WHERE event_id IS NOT NULL AND event_type IS NOT NULL
"""


# ------------------------------------------------- dedup and maintenance

def dedup_by_key_query(spark: SparkSession, root: str) -> DataFrame:
    """One risk-file row per (customer, transaction date); which one is not specified."""
    return dedup.dedup_by_key(_t(spark, root, "risk_feed"), ["customer_lpid", "transaction_date"])


def dedup_ordered_query(spark: SparkSession, root: str) -> DataFrame:
    """The latest fraud-rule hit per payment (latest time, then highest trigger id)."""
    return dedup.dedup_ordered(_t(spark, root, "risk_triggers"), ["transaction_id"],
                               [dedup.desc("risk_trigger_date"), dedup.desc("trigger_id")])


DEDUP_ORDERED_SQL = """
SELECT trigger_id, customer_id, transaction_id, risk_score, risk_trigger_date FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id
                               ORDER BY risk_trigger_date DESC NULLS LAST, trigger_id DESC) AS rn
  FROM risk_triggers) WHERE rn = 1
"""


def scd2_merge_query(spark: SparkSession, root: str, day: _dt.date = DAY) -> DataFrame:
    """The cardholder dimension after applying one day's snapshot to the master's versions."""
    master = _t(spark, root, "cardholders")
    dim = initial_dimension(master)
    arrivals = daily_arrivals(_t(spark, root, "cardholder_snapshots").where(F.col("snapshot_date") == F.lit(day)))
    return history.scd2_merge(dim, arrivals.select("customer_id", *TRACKED), "customer_id", TRACKED, day)


def insert_if_absent_query(spark: SparkSession, root: str) -> DataFrame:
    """Payments before February plus every later payment whose id is new."""
    payments = _t(spark, root, "payments")
    early = payments.where(F.col("transaction_date") < F.lit(_dt.datetime(2025, 2, 1, tzinfo=_dt.timezone.utc)))
    return maintenance.insert_if_absent(early, payments, ["transaction_id"])


INSERT_IF_ABSENT_SQL = "SELECT * FROM payments"


def upsert_query(spark: SparkSession, root: str, day: _dt.date = DAY) -> DataFrame:
    """The customer master after one day's snapshot: tracked columns updated, new customers inserted."""
    master = _t(spark, root, "cardholders").select(*MASTER_COLUMNS)
    arrivals = daily_arrivals(_t(spark, root, "cardholder_snapshots").where(F.col("snapshot_date") == F.lit(day)))
    source = arrivals.select("customer_id", "customer_lpid", *UPSERT_COLUMNS)
    return history.upsert(master, source, ["customer_id"], UPSERT_COLUMNS)


def delete_invalid_query(spark: SparkSession, root: str, day: _dt.date = DAY) -> DataFrame:
    """Raw events with the day's rows lacking id, type or event time removed."""
    return maintenance.delete_invalid(_t(spark, root, "raw_events"), day,
                                      ["event_id", "event_type", "event_timestamp"])


DELETE_INVALID_SQL = """
SELECT * FROM raw_events
WHERE NOT COALESCE(event_date = DATE '2025-02-14'
                   AND (event_id IS NULL OR event_type IS NULL OR event_timestamp IS NULL), false)
"""


def mark_processed_query(spark: SparkSession, root: str, day: _dt.date = DAY) -> DataFrame:
    """Raw events with the day's rows marked processed at one instant."""
    raw = _t(spark, root, "raw_events").withColumn("processed_at", F.lit(None).cast("timestamp"))
    return maintenance.mark_processed(raw, F.col("event_date") == F.lit(day), run_instant())


def retention_purge_query(spark: SparkSession, root: str, day: _dt.date = DAY, days: int = 7) -> DataFrame:
    """Raw events without the processed rows dated more than a week before the logical date."""
    return maintenance.retention_purge(_t(spark, root, "raw_events"), "event_date", day, days,
                                       guard=F.coalesce(F.col("is_processed"), F.lit(False)))


RETENTION_PURGE_SQL = """
SELECT * FROM raw_events WHERE NOT COALESCE(event_date < DATE '2025-02-07' AND is_processed, false)
"""


# ------------------------------------------------------- column functions

def parse_payload_query(spark: SparkSession, root: str) -> DataFrame:
    """Each raw event's payload checked as one JSON value (to quarantine the rest)."""
    raw = _t(spark, root, "raw_events")
    return raw.select("event_id", "event_date",
                      F.when(F.col("raw_payload").isNotNull(), json_is_valid("raw_payload")).alias("payload_is_json"))


PARSE_PAYLOAD_SQL = """
SELECT event_id, event_date,
       CASE WHEN raw_payload IS NOT NULL THEN COALESCE(try(json_valid(raw_payload)), false) END AS payload_is_json
FROM raw_events
"""


def flag_pii_query(spark: SparkSession, root: str) -> DataFrame:
    """Each raw event flagged when its payload has a top-level email, phone or ssn key."""
    raw = _t(spark, root, "raw_events")
    return raw.select("event_id", flag_pii("raw_payload").alias("is_pii"))


FLAG_PII_SQL = """
SELECT event_id, COALESCE(list_has_any(try(json_keys(raw_payload)), ['email', 'phone', 'ssn']), false) AS is_pii
FROM raw_events
"""


def epoch_millis_to_timestamp_query(spark: SparkSession, root: str) -> DataFrame:
    """Decodable raw-topic messages with their millisecond text and event time."""
    events = decoded_events(decode_check(_t(spark, root, "event_messages").where(F.col("topic") == "raw.events")))
    return events.select("topic", "partition", "offset", "timestamp_ms",
                         epoch_millis_to_timestamp("timestamp_ms").alias("event_ts"))


def derive_dates_query(spark: SparkSession, root: str) -> DataFrame:
    """Each payment's UTC date and the day before it."""
    p = _t(spark, root, "payments")
    day = utc_date("transaction_date")
    return p.select("transaction_id", day.alias("payment_date"), F.date_sub(day, 1).alias("previous_date"))


DERIVE_DATES_SQL = """
SELECT transaction_id, CAST(timezone('UTC', transaction_date) AS DATE) AS payment_date,
       CAST(timezone('UTC', transaction_date) AS DATE) - 1 AS previous_date
FROM payments
"""


def masked_sample_query(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """Two cardholder rows for a log, email and phone replaced by short digests, lowest ids first."""
    ch = _t(spark, root, "cardholders").select("customer_id", "customer_lpid", "email", "phone", "tier")
    return masked_sample(ch, ["email", "phone"], n, order_by=["customer_id"])


MASKED_SAMPLE_SQL = """
SELECT customer_id, customer_lpid,
       CASE WHEN email IS NULL OR email IN ('', '0', '0.0') THEN email ELSE left(sha256(email), 16) END AS email,
       CASE WHEN phone IS NULL OR phone IN ('', '0', '0.0') THEN phone ELSE left(sha256(phone), 16) END AS phone,
       tier
FROM cardholders ORDER BY customer_id LIMIT 2
"""


# --------------------------------------------------- messages in batch

def stream_decode_events_query(spark: SparkSession, root: str) -> DataFrame:
    """Every decodable raw-topic message as an event row (redeliveries included)."""
    return decoded_events(decode_check(_t(spark, root, "event_messages").where(F.col("topic") == "raw.events")))


def dead_letter_split_query(spark: SparkSession, root: str) -> DataFrame:
    """Every undecodable stored message of any topic with its origin and error."""
    return dead_letters(decode_check(_t(spark, root, "event_messages")))
