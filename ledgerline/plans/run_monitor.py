"""Whether every job's load arrived complete and in time on every day, so that missing days can be backfilled."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import as_date
from ledgerline.sources.files import read_table

FIRST_DAY, LAST_DAY = _dt.date(2025, 1, 1), _dt.date(2025, 3, 31)
TIME_ALLOWED = _dt.timedelta(minutes=120)


def monitor_runs(runs: DataFrame, holidays: DataFrame, first: _dt.date, last: _dt.date, calendar: str = "IN",
                 allowed: _dt.timedelta = TIME_ALLOWED) -> DataFrame:
    """One row for each job and day from ``first`` to ``last``, also for days without a run.

    The state is COMPLETE if some successful run loaded every row it processed, else PARTIAL after any success, RUNNING,
    FAILED after any run, HOLIDAY, or MISSING.  A day is in time if a run succeeded within ``allowed`` of the first start.
    """
    first, last = F.lit(as_date(first)), F.lit(as_date(last))
    succeeded = F.col("status") == "SUCCESS"
    daily = (runs.where(F.col("executionDate").between(first, last))
             .groupBy("appName", F.col("executionDate").alias("run_date"))
             .agg(F.count(F.lit(1)).alias("runs"),
                  F.count_if(succeeded & (F.col("recordsLoaded") == F.col("recordsProcessed"))).alias("complete"),
                  F.count_if(succeeded).alias("succeeded"), F.count_if(F.col("status") == "RUNNING").alias("running"),
                  F.min("executionStartTime").alias("started"),
                  F.min(F.when(succeeded, F.col("executionEndTime"))).alias("ended")))
    closed = (holidays.where(F.col("calendar_key") == calendar)
              .select(F.col("holiday_date").alias("run_date"), F.lit(True).alias("closed")).distinct())
    days = runs.select("appName").distinct().withColumn("run_date", F.explode(F.sequence(first, last)))
    state = (F.when(F.col("complete") > 0, "COMPLETE").when(F.col("succeeded") > 0, "PARTIAL")
             .when(F.col("running") > 0, "RUNNING").when(F.col("runs") > 0, "FAILED")
             .when(F.col("closed"), "HOLIDAY").otherwise("MISSING"))
    in_time = F.when(F.col("runs") > 0, F.coalesce(F.col("ended") <= F.col("started") + F.lit(allowed), F.lit(False)))
    return (days.join(daily, ["appName", "run_date"], "left").join(closed, "run_date", "left")
            .select("appName", "run_date", F.coalesce("runs", F.lit(0)).alias("runs"), state.alias("state"),
                    in_time.alias("in_time")))


def run_monitor_query(spark: SparkSession, root: str, first: _dt.date = FIRST_DAY, last: _dt.date = LAST_DAY,
                      calendar: str = "IN") -> DataFrame:
    return monitor_runs(read_table(spark, root, "job_runs"), read_table(spark, root, "holiday_calendar"), first, last, calendar)


RUN_MONITOR_SQL = """
WITH days AS (
  SELECT appName, CAST(day AS DATE) AS run_date
  FROM (SELECT DISTINCT appName FROM job_runs) a, range(DATE '2025-01-01', DATE '2025-04-01', INTERVAL 1 DAY) r(day)),
starts AS (
  SELECT *, MIN(executionStartTime) OVER (PARTITION BY appName, executionDate) AS started FROM job_runs)
SELECT d.appName, d.run_date, COUNT(s.appName) AS runs,
       CASE WHEN bool_or(s.status = 'SUCCESS' AND s.recordsLoaded = s.recordsProcessed) THEN 'COMPLETE'
            WHEN bool_or(s.status = 'SUCCESS') THEN 'PARTIAL'
            WHEN bool_or(s.status = 'RUNNING') THEN 'RUNNING'
            WHEN COUNT(s.appName) > 0 THEN 'FAILED'
            WHEN d.run_date IN (SELECT holiday_date FROM holiday_calendar WHERE calendar_key = 'IN') THEN 'HOLIDAY'
            ELSE 'MISSING' END AS state,
       CASE WHEN COUNT(s.appName) > 0 THEN
         COALESCE(bool_or(s.status = 'SUCCESS' AND s.executionEndTime <= s.started + INTERVAL 120 MINUTE), false) END AS in_time
FROM days d LEFT JOIN starts s ON s.appName = d.appName AND s.executionDate = d.run_date
GROUP BY d.appName, d.run_date
"""
