"""Visits of users: events that follow each other closely, whatever order they arrive in."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import utc_date
from ledgerline.streaming.runs import event_stream_run

GAP = _dt.timedelta(minutes=30)


def user_sessions(events: DataFrame, gap: _dt.timedelta = GAP) -> DataFrame:
    """One row per visit.  An event belongs to the visit of the user's event before it if it comes less than ``gap`` later.

    Events without a time or a user are left out.  Visits are first found within each day, so that one very active user
    is spread over many tasks; these few rows are then joined across midnight.
    """
    micros = gap // _dt.timedelta(microseconds=1)
    rows = events.select(F.col("payload")["user_id"].alias("user_id"), "event_ts", "event_type").where(
        "event_ts IS NOT NULL AND user_id <> ''")
    # Spark's session windows also join events that are exactly the gap apart, hence one microsecond less.
    parts = (rows.groupBy("user_id", utc_date("event_ts").alias("day"),
                          F.session_window("event_ts", f"{micros - 1} microseconds").alias("visit"))
             .agg(F.min("event_ts").alias("first"), F.max("event_ts").alias("last"), F.count(F.lit(1)).alias("events"),
                  F.collect_set("event_type").alias("types"),
                  F.count_if(F.col("event_type") == "purchase").alias("purchases")))
    in_order = Window.partitionBy("user_id").orderBy("first")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    numbered = (parts.withColumn("opens", F.coalesce(pause >= micros, F.lit(True)).cast("int"))
                .withColumn("number", F.sum("opens").over(in_order)))
    return (numbered.groupBy("user_id", "number")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"),
                 F.sum("events").alias("event_count"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("types")))).alias("event_types"),
                 F.sum("purchases").alias("purchase_count"))
            .drop("number"))


def user_sessions_query(spark: SparkSession, root: str) -> DataFrame:
    """Visits in the decoded event stream, each event counted once."""
    return user_sessions(event_stream_run(spark, root))
