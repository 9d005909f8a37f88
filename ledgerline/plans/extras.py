"""Further queries of the risk and event domain: score bands, the ranked
daily trigger extract, event categories and the post-load checks run on the
stored risk table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from ledgerline.functions.columns import event_category, flag_pii, json_is_valid, risk_band
from ledgerline.plans.quality import duplicate_key_check, orphan_check, quality_gate
from ledgerline.plans.risk_jobs import risk_trigger_extract
from ledgerline.session import as_date
from ledgerline.sources.files import read_table

DEFAULT_DAY = _dt.date(2025, 2, 14)


def risk_band_query(spark: SparkSession, root: str) -> DataFrame:
    """Each fraud-rule hit with its score band."""
    t = read_table(spark, root, "risk_triggers")
    return t.select("trigger_id", "risk_score", risk_band("risk_score").alias("risk_indicator"))


RISK_BAND_SQL = """
SELECT trigger_id, risk_score,
       CASE WHEN risk_score >= 75 THEN 'HIGH' WHEN risk_score >= 50 THEN 'MEDIUM'
            WHEN risk_score >= 25 THEN 'LOW' ELSE 'UNKNOWN' END AS risk_indicator
FROM risk_triggers
"""


def top_risk_triggers_query(spark: SparkSession, root: str, day: _dt.date = DEFAULT_DAY) -> DataFrame:
    """The day's qualifying triggers, banded and ranked (before the per-key survivor rule)."""
    return risk_trigger_extract(read_table(spark, root, "cardholders"), read_table(spark, root, "risk_triggers"),
                                read_table(spark, root, "payments"), read_table(spark, root, "merchants"),
                                as_date(day))


def event_category_query(spark: SparkSession, root: str) -> DataFrame:
    """Raw events with their category and whether a valid payload names personal data at top level."""
    raw = read_table(spark, root, "raw_events")
    return raw.select("event_id", "event_type", event_category("event_type").alias("event_category"),
                      (json_is_valid("raw_payload") & flag_pii("raw_payload")).alias("is_pii"))


EVENT_CATEGORY_SQL = """
SELECT event_id, event_type,
       CASE WHEN event_type IN ('login', 'logout', 'register') THEN 'auth'
            WHEN event_type IN ('purchase', 'refund', 'cart_add') THEN 'commerce'
            WHEN event_type IN ('page_view', 'click', 'search') THEN 'engagement'
            ELSE 'other' END AS event_category,
       COALESCE(try(json_valid(raw_payload))
                AND list_has_any(try(json_keys(raw_payload)), ['email', 'phone', 'ssn']), false) AS is_pii
FROM raw_events
"""


def quality_gate_query(spark: SparkSession, root: str, day: _dt.date = DEFAULT_DAY) -> DataFrame:
    return quality_gate(read_table(spark, root, "risk_history"), day)


QUALITY_GATE_SQL = """
SELECT DATE '2025-02-14' AS processDate, COUNT(*)::BIGINT AS total_records,
       COUNT(DISTINCT customerLpid)::BIGINT AS unique_customers,
       COUNT(*) FILTER (WHERE riskScore IS NULL)::BIGINT AS null_scores,
       COUNT(*) FILTER (WHERE riskIndicator = 'HIGH')::BIGINT AS high_risk_count,
       CASE WHEN COUNT(*) FILTER (WHERE riskScore IS NULL) = 0 THEN 'PASSED' ELSE 'FAILED' END AS status
FROM risk_history WHERE processDate = DATE '2025-02-14'
"""


def orphan_check_query(spark: SparkSession, root: str) -> DataFrame:
    return orphan_check(read_table(spark, root, "risk_history"))


ORPHAN_CHECK_SQL = """
SELECT COUNT(*) FILTER (WHERE customerLpid IS NULL OR transactionDate IS NULL)::BIGINT AS orphan_rows,
       CASE WHEN COUNT(*) FILTER (WHERE customerLpid IS NULL OR transactionDate IS NULL) > 0
            THEN 'ERROR' ELSE 'OK' END AS status
FROM risk_history
"""


def duplicate_key_check_query(spark: SparkSession, root: str, day: _dt.date = DEFAULT_DAY) -> DataFrame:
    return duplicate_key_check(read_table(spark, root, "risk_history"), day)


DUPLICATE_KEY_CHECK_SQL = """
SELECT customerLpid, transactionDate, COUNT(*)::BIGINT AS row_count, 'WARNING' AS status
FROM risk_history WHERE processDate = DATE '2025-02-14'
GROUP BY customerLpid, transactionDate HAVING COUNT(*) > 1
"""
