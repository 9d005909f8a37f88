"""Data-quality checks and logs over the risk table, plus table-agnostic profiles.

Every check returns status rows; the caller decides whether a status
should stop a job.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.aggregates import null_profile
from ledgerline.session import as_date, work_folder
from ledgerline.sources.files import read_table

RISK_KEY = ["customerLpid", "transactionDate"]
DEFAULT_DAY = _dt.date(2025, 2, 14)


def quality_metrics(history: DataFrame, process_date: _dt.date = DEFAULT_DAY) -> DataFrame:
    """Three figures for one process date: Total Records, Duplicate Records, Null Risk Scores.

    Duplicate Records counts key groups with more than one row (not surplus
    rows).  A date without rows gives three zeros.  One scan: a grouped
    count per key, then one global aggregate unpivoted to rows.
    """
    day = history.where(F.col("processDate") == F.lit(as_date(process_date)).cast("date"))
    groups = day.groupBy(*RISK_KEY).agg(F.count(F.lit(1)).alias("n"),
                                         F.count_if(F.col("riskScore").isNull()).alias("nulls"))
    totals = groups.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("Total Records"),
                        F.count_if(F.col("n") > 1).cast("bigint").alias("Duplicate Records"),
                        F.coalesce(F.sum("nulls"), F.lit(0)).cast("bigint").alias("Null Risk Scores"))
    return (totals.unpivot([], ["Total Records", "Duplicate Records", "Null Risk Scores"],
                           "quality_metric", "metric_value")
            .withColumn("metric_status", F.lit("OK")))


def quality_metrics_query(spark: SparkSession, root: str, process_date: _dt.date = DEFAULT_DAY) -> DataFrame:
    return quality_metrics(read_table(spark, root, "risk_history"), process_date)


QUALITY_METRICS_SQL = """
WITH g AS (
  SELECT customerLpid, transactionDate, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE riskScore IS NULL) AS nulls
  FROM risk_history WHERE processDate = DATE '2025-02-14'
  GROUP BY customerLpid, transactionDate)
SELECT 'Total Records' AS quality_metric, COALESCE(SUM(n), 0)::BIGINT AS metric_value, 'OK' AS metric_status FROM g
UNION ALL
SELECT 'Duplicate Records', COUNT(*) FILTER (WHERE n > 1)::BIGINT, 'OK' FROM g
UNION ALL
SELECT 'Null Risk Scores', COALESCE(SUM(nulls), 0)::BIGINT, 'OK' FROM g
"""


def quality_log(history: DataFrame) -> DataFrame:
    """Per process date: total, valid, invalid, duplicate and null counts and a quality score.

    Valid rows have a score and an amount; duplicates are rows beyond the
    first of each (customer, transaction date) group; the score is
    100 x valid / total rounded half up to two places, computed in integers.
    """
    per_key = (history.groupBy("processDate", *RISK_KEY)
               .agg(F.count(F.lit(1)).alias("n"),
                    F.count_if(F.col("riskScore").isNotNull() & F.col("transactionAmount").isNotNull())
                    .alias("valid"),
                    F.count_if(F.col("riskScore").isNull()).alias("nulls")))
    per_day = per_key.groupBy("processDate").agg(
        F.sum("n").cast("bigint").alias("total_records"),
        F.sum("valid").cast("bigint").alias("valid_records"),
        F.sum(F.col("n") - 1).cast("bigint").alias("duplicate_records"),
        F.sum("nulls").cast("bigint").alias("null_records"))
    hundredths = F.expr("(valid_records * 20000 + total_records) div (2 * total_records)")
    return per_day.select(
        "processDate", "total_records", "valid_records",
        (F.col("total_records") - F.col("valid_records")).alias("invalid_records"),
        "duplicate_records", "null_records",
        (hundredths.cast("decimal(7,0)") / F.lit(100)).cast("decimal(5,2)").alias("quality_score"))


def append_quality_log(history: DataFrame, path: str) -> DataFrame:
    """Append the per-date log to the stored quality log and return the rows appended."""
    log_rows = quality_log(history)
    log_rows.write.mode("append").parquet(path)
    return log_rows


def quality_log_query(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    target = output or work_folder(spark, "quality_log")
    quality_log(read_table(spark, root, "risk_history")).write.mode("append").parquet(target)
    return spark.read.parquet(target)


QUALITY_LOG_SQL = """
WITH k AS (
  SELECT processDate, customerLpid, transactionDate, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE riskScore IS NOT NULL AND transactionAmount IS NOT NULL) AS valid,
         COUNT(*) FILTER (WHERE riskScore IS NULL) AS nulls
  FROM risk_history GROUP BY processDate, customerLpid, transactionDate),
d AS (
  SELECT processDate, SUM(n)::BIGINT AS total_records, SUM(valid)::BIGINT AS valid_records,
         SUM(n - 1)::BIGINT AS duplicate_records, SUM(nulls)::BIGINT AS null_records
  FROM k GROUP BY processDate)
SELECT processDate, total_records, valid_records, (total_records - valid_records)::BIGINT AS invalid_records,
       duplicate_records, null_records,
       (((valid_records * 20000 + total_records) // (2 * total_records))::DECIMAL(7,0) / 100)::DECIMAL(5,2)
         AS quality_score
FROM d
"""


def null_profile_query(spark: SparkSession, root: str, table: str = "raw_events") -> DataFrame:
    return null_profile(read_table(spark, root, table))


NULL_PROFILE_SQL = """
SELECT column_name, null_count FROM (
  SELECT 'event_id' AS column_name, COUNT(*) FILTER (WHERE event_id IS NULL)::BIGINT AS null_count FROM raw_events
  UNION ALL SELECT 'event_type', COUNT(*) FILTER (WHERE event_type IS NULL) FROM raw_events
  UNION ALL SELECT 'source_system', COUNT(*) FILTER (WHERE source_system IS NULL) FROM raw_events
  UNION ALL SELECT 'event_timestamp', COUNT(*) FILTER (WHERE event_timestamp IS NULL) FROM raw_events
  UNION ALL SELECT 'raw_payload', COUNT(*) FILTER (WHERE raw_payload IS NULL) FROM raw_events
  UNION ALL SELECT 'event_date', COUNT(*) FILTER (WHERE event_date IS NULL) FROM raw_events
  UNION ALL SELECT 'is_processed', COUNT(*) FILTER (WHERE is_processed IS NULL) FROM raw_events
  UNION ALL SELECT 'created_at', COUNT(*) FILTER (WHERE created_at IS NULL) FROM raw_events)
"""


# ------------------------------------------------------ post-load checks

def quality_gate(loaded: DataFrame, process_date: _dt.date) -> DataFrame:
    """One row for a date: rows, distinct customers, null scores, HIGH count and a verdict.

    The verdict is PASSED only when no score is null.
    """
    day = loaded.where(F.col("processDate") == F.lit(as_date(process_date)).cast("date"))
    return _gate(day.groupBy()).select(F.lit(as_date(process_date)).cast("date").alias("processDate"), "*")


def quality_gate_by_day(loaded: DataFrame) -> DataFrame:
    """The quality gate of every process date that has rows."""
    return _gate(loaded.groupBy("processDate"))


def _gate(groups: GroupedData) -> DataFrame:
    figures = groups.agg(F.count(F.lit(1)).alias("total_records"),
                         F.count_distinct("customerLpid").alias("unique_customers"),
                         F.count_if(F.col("riskScore").isNull()).alias("null_scores"),
                         F.count_if(F.col("riskIndicator") == "HIGH").alias("high_risk_count"))
    return figures.withColumn("status", F.when(F.col("null_scores") == 0, F.lit("PASSED")).otherwise(F.lit("FAILED")))


def orphan_check(loaded: DataFrame) -> DataFrame:
    """Rows with a null customer or transaction date; any is an ERROR."""
    n = loaded.agg(F.count_if(F.col("customerLpid").isNull() | F.col("transactionDate").isNull())
                   .alias("orphan_rows"))
    return n.withColumn("status", F.when(F.col("orphan_rows") > 0, F.lit("ERROR")).otherwise(F.lit("OK")))


def duplicate_key_check(loaded: DataFrame, process_date: _dt.date | None = None) -> DataFrame:
    """Key groups with more than one row (on a date, when given); each is a WARNING."""
    rows = loaded
    if process_date is not None:
        rows = rows.where(F.col("processDate") == F.lit(as_date(process_date)).cast("date"))
    return (rows.groupBy(*RISK_KEY).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1).withColumn("status", F.lit("WARNING")))


def orphan_rows_by_day(loaded: DataFrame) -> DataFrame:
    """For every process date its rows with a null customer or transaction date; any is an ERROR."""
    lacking = F.col("customerLpid").isNull() | F.col("transactionDate").isNull()
    return (loaded.groupBy("processDate").agg(F.count_if(lacking).alias("orphan_rows"))
            .withColumn("status", F.when(F.col("orphan_rows") > 0, F.lit("ERROR")).otherwise(F.lit("OK"))))


def duplicate_keys_by_day(loaded: DataFrame) -> DataFrame:
    """Key groups with more than one row on a process date; each is a WARNING."""
    return (loaded.groupBy("processDate", *RISK_KEY).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1).withColumn("status", F.lit("WARNING")))


def step_metrics(df: DataFrame, step: str, step_type: str):
    """Attach a row counter to a step; read ``observation.get`` after the next action.

    Returns ``(observed_frame, observation)``; counting rides on the job that
    runs anyway, so no extra pass is made.
    """
    from pyspark.sql import Observation

    obs = Observation(f"{step}:{step_type}")
    return df.observe(obs, F.count(F.lit(1)).alias("record_count")), obs
