"""Table maintenance as functions from old state to new state.

Each statement of a keyed SQL table (insert-if-absent, delete, update,
retention purge, archive copy) becomes a DataFrame function; the job writes
the result to a new location.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def insert_if_absent(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Append source rows whose key is new to the whole target (one row per new key)."""
    keys = list(keys)
    fresh = source.dropDuplicates(keys).join(target.select(*keys).distinct(), on=keys, how="left_anti")
    return target.unionByName(fresh.select(*target.columns))


def new_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Only the rows ``insert_if_absent`` would append, for appending to a stored table."""
    keys = list(keys)
    return source.dropDuplicates(keys).join(target.select(*keys).distinct(), on=keys, how="left_anti")


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where the predicate is true; a null predicate keeps the row."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def delete_invalid(df: DataFrame, logical_date: _dt.date, required: Sequence[str],
                   date_col: str = "event_date") -> DataFrame:
    """Delete the day's rows lacking any required value; other days are untouched."""
    lacking = F.lit(False)
    for c in required:
        lacking = lacking | F.col(c).isNull()
    return delete_where(df, (F.col(date_col) == F.lit(logical_date).cast("date")) & lacking)


def mark_processed(df: DataFrame, predicate: Column, instant: _dt.datetime,
                   flag_col: str = "is_processed", time_col: str = "processed_at") -> DataFrame:
    """Set the processed flag and time on rows matching the predicate."""
    hit = F.coalesce(predicate, F.lit(False))
    return df.withColumns({
        flag_col: F.when(hit, F.lit(True)).otherwise(F.col(flag_col)),
        time_col: F.when(hit, F.lit(instant).cast("timestamp")).otherwise(F.col(time_col)),
    })


def retention_purge(df: DataFrame, date_col: str, as_of: _dt.date, days: int,
                    guard: Column | None = None) -> DataFrame:
    """Delete rows dated more than ``days`` before ``as_of`` (and matching the guard, if any).

    A row exactly ``days`` old is kept.
    """
    old = F.col(date_col) < F.date_sub(F.lit(as_of).cast("date"), days)
    return delete_where(df, old if guard is None else old & guard)


def archive_candidates(df: DataFrame, date_col: str, as_of: _dt.date, days: int = 90) -> DataFrame:
    """Rows processed more than ``days`` before ``as_of``."""
    return df.where(F.col(date_col) < F.date_sub(F.lit(as_of).cast("date"), days))


def step_audit_row(df: DataFrame, pipeline_name: str, step: str, batch_date: _dt.date,
                   executed_at: _dt.datetime, date_col: str = "event_date") -> DataFrame:
    """One audit row counting the batch date's rows in a table after a step."""
    return (df.where(F.col(date_col) == F.lit(batch_date).cast("date"))
            .agg(F.count(F.lit(1)).alias("record_count"))
            .select(F.lit(pipeline_name).alias("pipeline_name"), F.lit(step).alias("step"),
                    F.lit(batch_date).cast("date").alias("batch_date"),
                    F.col("record_count").cast("bigint").alias("record_count"),
                    F.lit(executed_at).cast("timestamp").alias("executed_at")))
