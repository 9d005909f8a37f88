"""Reports over the stored customer risk table and the job run log.

Each report is a DataFrame function over the table plus a query function
``(spark, root, ...)`` that reads ``<root>/<table>.parquet``.  Means of
decimal scores are the decimal sum divided by the count, as a double, so
they do not depend on an intermediate decimal scale.

The ``*_SQL`` constants state the same results in plain SQL over tables
registered under their own names; the test suite runs them on DuckDB and
compares.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import as_date, work_folder
from ledgerline.sources.files import read_table

DEFAULT_AS_OF = _dt.date(2025, 3, 31)
DEFAULT_DAY = _dt.date(2025, 2, 14)

# Column order of the stored risk table as reports print it.
RISK_REPORT_COLUMNS = [
    "customerLpid", "custcardTokens", "riskScore", "riskTriggerDate", "riskIndicator",
    "transactionAmount", "transactionDate", "merchantCategory", "id", "createdAt",
    "processedAt", "processDate", "pipelineVersion", "dataQuality",
]


def _mean(c: str) -> Column:
    return F.sum(F.col(c)).cast("double") / F.count(F.col(c))


def _day_start(day: _dt.date) -> Column:
    """00:00 UTC of a date as a timestamp literal."""
    return F.lit(_dt.datetime(day.year, day.month, day.day, tzinfo=_dt.timezone.utc)).cast("timestamp")


# ---------------------------------------------------------------- high risk

def high_risk_customers(history: DataFrame, as_of: _dt.date = DEFAULT_AS_OF, days: int = 30,
                        min_score: float = 50, min_count: int = 1) -> DataFrame:
    """Customers with more than ``min_count`` triggers scoring above ``min_score`` in the window.

    The window starts at 00:00 UTC ``days`` before ``as_of``; every stored
    row counts, reloads included.  Sorted by mean score, then customer.
    """
    since = as_date(as_of) - _dt.timedelta(days=days)
    rows = history.where((F.col("riskScore") > F.lit(min_score)) & (F.col("riskTriggerDate") >= _day_start(since)))
    return (rows.groupBy("customerLpid")
            .agg(F.count(F.lit(1)).alias("risk_count"),
                 _mean("riskScore").alias("avg_risk_score"),
                 F.max("riskTriggerDate").alias("last_risk_trigger"),
                 F.sort_array(F.collect_set("riskIndicator")).alias("risk_indicators"))
            .where(F.col("risk_count") > min_count)
            .orderBy(F.col("avg_risk_score").desc(), F.col("customerLpid").asc()))


def top_high_risk_customers(history: DataFrame, as_of: _dt.date = DEFAULT_AS_OF, n: int = 10) -> DataFrame:
    """The first ``n`` rows of the high-risk list (a top-k, planned as TakeOrderedAndProject)."""
    return high_risk_customers(history, as_of).limit(n)


def high_risk_customers_query(spark: SparkSession, root: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    return high_risk_customers(read_table(spark, root, "risk_history"), as_of)


def top_high_risk_customers_query(spark: SparkSession, root: str, as_of: _dt.date = DEFAULT_AS_OF,
                                  n: int = 10) -> DataFrame:
    return top_high_risk_customers(read_table(spark, root, "risk_history"), as_of, n)


HIGH_RISK_CUSTOMERS_SQL = """
SELECT customerLpid,
       COUNT(*)::BIGINT AS risk_count,
       SUM(riskScore)::DOUBLE / COUNT(riskScore) AS avg_risk_score,
       MAX(riskTriggerDate) AS last_risk_trigger,
       list_sort(list_distinct(list(riskIndicator))) AS risk_indicators
FROM risk_history
WHERE riskScore > 50 AND riskTriggerDate >= TIMESTAMPTZ '2025-03-01 00:00:00+00'
GROUP BY customerLpid
HAVING COUNT(*) > 1
ORDER BY avg_risk_score DESC, customerLpid
"""

TOP_HIGH_RISK_CUSTOMERS_SQL = HIGH_RISK_CUSTOMERS_SQL.rstrip() + "\nLIMIT 10\n"


# ------------------------------------------------------------ daily summary

def daily_risk_summary(history: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Per process date: rows, distinct customers, score mean/max/min, HIGH and MEDIUM counts.

    With ``approximate`` the distinct customer count is a HyperLogLog++
    estimate (relative standard deviation ``rsd``), a fixed-size sketch per
    date instead of a set of every customer id.
    """
    customers = (F.approx_count_distinct("customerLpid", rsd) if approximate
                 else F.count_distinct("customerLpid"))
    return (history.groupBy("processDate")
            .agg(F.count(F.lit(1)).alias("total_records"),
                 customers.cast("bigint").alias("unique_customers"),
                 _mean("riskScore").alias("avg_risk_score"),
                 F.max("riskScore").alias("max_risk_score"),
                 F.min("riskScore").alias("min_risk_score"),
                 F.count_if(F.col("riskIndicator") == "HIGH").alias("high_risk_count"),
                 F.count_if(F.col("riskIndicator") == "MEDIUM").alias("medium_risk_count"))
            .orderBy(F.col("processDate").desc()))


def daily_risk_summary_query(spark: SparkSession, root: str) -> DataFrame:
    return daily_risk_summary(read_table(spark, root, "risk_history"))


def latest_daily_summaries(history: DataFrame, n: int = 5) -> DataFrame:
    """The summaries of the ``n`` latest process dates, latest first.

    A first query over the date column picks the dates, so the second reads the rows of these dates only.
    """
    latest = history.select("processDate").dropna().distinct().orderBy(F.desc("processDate")).limit(n)
    return daily_risk_summary(history.where(F.col("processDate").isin([row[0] for row in latest.collect()])))


def latest_daily_summaries_query(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return latest_daily_summaries(read_table(spark, root, "risk_history"), n)


def daily_risk_summary_approx_query(spark: SparkSession, root: str) -> DataFrame:
    return daily_risk_summary(read_table(spark, root, "risk_history"), approximate=True)


DAILY_RISK_SUMMARY_SQL = """
SELECT processDate,
       COUNT(*)::BIGINT AS total_records,
       COUNT(DISTINCT customerLpid)::BIGINT AS unique_customers,
       SUM(riskScore)::DOUBLE / COUNT(riskScore) AS avg_risk_score,
       MAX(riskScore) AS max_risk_score,
       MIN(riskScore) AS min_risk_score,
       COUNT(*) FILTER (WHERE riskIndicator = 'HIGH')::BIGINT AS high_risk_count,
       COUNT(*) FILTER (WHERE riskIndicator = 'MEDIUM')::BIGINT AS medium_risk_count
FROM risk_history
GROUP BY processDate
ORDER BY processDate DESC
"""


LATEST_DAILY_SUMMARIES_SQL = DAILY_RISK_SUMMARY_SQL.rstrip() + "\nLIMIT 5\n"


# ---------------------------------------------------------- customer profile

def customer_risk_profile(history: DataFrame, as_of: _dt.date = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Per customer over process dates from ``as_of`` minus ``days``: activity, score and amount figures."""
    since = F.date_sub(F.lit(as_date(as_of)).cast("date"), days)
    rows = history.where(F.col("processDate") >= since)
    return (rows.groupBy("customerLpid")
            .agg(F.count(F.lit(1)).alias("total_transactions"),
                 F.count_distinct("transactionDate").cast("bigint").alias("transaction_days"),
                 _mean("riskScore").alias("avg_risk_score"),
                 F.max("riskScore").alias("max_risk_score"),
                 F.min("riskScore").alias("min_risk_score"),
                 F.sum("transactionAmount").cast("decimal(25,2)").alias("total_amount"),
                 _mean("transactionAmount").alias("avg_amount"),
                 F.count_distinct("merchantCategory").cast("bigint").alias("merchant_categories"),
                 F.max("transactionDate").alias("last_transaction_date"),
                 F.max("processedAt").alias("last_processed_at")))


def refresh_customer_risk_profile(history: DataFrame, path: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Overwrite the stored profile table at ``path`` and return it as stored."""
    customer_risk_profile(history, as_of).write.mode("overwrite").parquet(path)
    return history.sparkSession.read.parquet(path)


def customer_risk_profile_query(spark: SparkSession, root: str, as_of: _dt.date = DEFAULT_AS_OF,
                                output: str | None = None) -> DataFrame:
    target = output or work_folder(spark, "customer_risk_profile")
    return refresh_customer_risk_profile(read_table(spark, root, "risk_history"), target, as_of)


CUSTOMER_RISK_PROFILE_SQL = """
SELECT customerLpid,
       COUNT(*)::BIGINT AS total_transactions,
       COUNT(DISTINCT transactionDate)::BIGINT AS transaction_days,
       SUM(riskScore)::DOUBLE / COUNT(riskScore) AS avg_risk_score,
       MAX(riskScore) AS max_risk_score,
       MIN(riskScore) AS min_risk_score,
       SUM(transactionAmount)::DECIMAL(25,2) AS total_amount,
       SUM(transactionAmount)::DOUBLE / COUNT(transactionAmount) AS avg_amount,
       COUNT(DISTINCT merchantCategory)::BIGINT AS merchant_categories,
       MAX(transactionDate) AS last_transaction_date,
       MAX(processedAt) AS last_processed_at
FROM risk_history
WHERE processDate >= DATE '2025-03-01'
GROUP BY customerLpid
"""


# ------------------------------------------------------ transaction summary

def daily_transaction_summary(history: DataFrame) -> DataFrame:
    """Per transaction date: trigger count, mean and total amount; newest first."""
    return (history.groupBy("transactionDate")
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 _mean("transactionAmount").alias("avg_amount"),
                 F.sum("transactionAmount").cast("decimal(25,2)").alias("total_amount"))
            .orderBy(F.col("transactionDate").desc()))


def daily_transaction_summary_query(spark: SparkSession, root: str) -> DataFrame:
    return daily_transaction_summary(read_table(spark, root, "risk_history"))


DAILY_TRANSACTION_SUMMARY_SQL = """
SELECT transactionDate,
       COUNT(*)::BIGINT AS transaction_count,
       SUM(transactionAmount)::DOUBLE / COUNT(transactionAmount) AS avg_amount,
       SUM(transactionAmount)::DECIMAL(25,2) AS total_amount
FROM risk_history
GROUP BY transactionDate
ORDER BY transactionDate DESC
"""


# ------------------------------------------------------------- distribution

def risk_distribution(history: DataFrame) -> DataFrame:
    """Per indicator (exact text): row count and mean score."""
    return (history.groupBy("riskIndicator")
            .agg(F.count(F.lit(1)).alias("count"), _mean("riskScore").alias("avg_score")))


def risk_distribution_query(spark: SparkSession, root: str) -> DataFrame:
    return risk_distribution(read_table(spark, root, "risk_history"))


RISK_DISTRIBUTION_SQL = """
SELECT riskIndicator,
       COUNT(*)::BIGINT AS count,
       SUM(riskScore)::DOUBLE / COUNT(riskScore) AS avg_score
FROM risk_history
GROUP BY riskIndicator
"""


# ------------------------------------------------------------ plain listings

def scores_above(history: DataFrame, threshold: float = 75) -> DataFrame:
    """Rows scoring above the threshold, highest first (reloads kept)."""
    return (history.where(F.col("riskScore") > F.lit(threshold))
            # The key comes last, so that rows with one score can be sorted by several tasks.
            .orderBy(F.col("riskScore").desc(), "customerLpid", "transactionDate")
            .select("customerLpid", "riskScore", "riskIndicator"))


def scores_above_query(spark: SparkSession, root: str, threshold: float = 75) -> DataFrame:
    return scores_above(read_table(spark, root, "risk_history"), threshold)


SCORES_ABOVE_SQL = """
SELECT customerLpid, riskScore, riskIndicator
FROM risk_history
WHERE riskScore > 75
ORDER BY riskScore DESC
"""


def latest_rows(history: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recently processed rows, ties by id (a top-k report)."""
    return (history.select(*RISK_REPORT_COLUMNS)
            .orderBy(F.col("processedAt").desc_nulls_last(), F.col("id").asc())
            .limit(n))


def latest_rows_query(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return latest_rows(read_table(spark, root, "risk_history"), n)


LATEST_ROWS_SQL = """
SELECT customerLpid, custcardTokens, riskScore, riskTriggerDate, riskIndicator,
       transactionAmount, transactionDate, merchantCategory, id, createdAt,
       processedAt, processDate, pipelineVersion, dataQuality
FROM risk_history
ORDER BY processedAt DESC, id
LIMIT 10
"""


def run_history(runs: DataFrame, execution_date: _dt.date = DEFAULT_DAY) -> DataFrame:
    """One day's job runs, latest start first, ties by execution id."""
    return (runs.where(F.col("executionDate") == F.lit(as_date(execution_date)).cast("date"))
            .orderBy(F.col("executionStartTime").desc_nulls_last(), F.col("execution_id").asc()))


def run_history_query(spark: SparkSession, root: str, execution_date: _dt.date = DEFAULT_DAY) -> DataFrame:
    return run_history(read_table(spark, root, "job_runs"), execution_date)


RUN_HISTORY_SQL = """
SELECT *
FROM job_runs
WHERE executionDate = DATE '2025-02-14'
ORDER BY executionStartTime DESC, execution_id
"""
