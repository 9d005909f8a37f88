"""Export jobs: the risk file as JSON Lines and CSV, the fixed-width audit file,
REST delivery of stored risk rows and wide-column inserts of user events.

Each query writes to a new folder under the checkpoint root and returns
what the target holds, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.activity import ingest_records
from ledgerline.session import run_instant, work_folder
from ledgerline.sinks import cassandra
from ledgerline.sinks.files import AUDIT_FIXED_WIDTH, read_csv_exact, write_csv, write_fixed_width, write_json
from ledgerline.sinks.rest import send_and_record
from ledgerline.sources.files import read_table


def sink_json_query(spark: SparkSession, root: str) -> DataFrame:
    """Write the risk file as JSON Lines, replacing earlier output; return the lines."""
    feed = read_table(spark, root, "risk_feed")
    path = work_folder(spark, "risk_feed_json")
    write_json(feed, path)
    return spark.read.text(path).select(F.col("value").alias("line"))


def sink_csv_query(spark: SparkSession, root: str) -> DataFrame:
    """Write the risk file as CSV with a header, replacing earlier output; return it read back."""
    feed = read_table(spark, root, "risk_feed")
    path = work_folder(spark, "risk_feed_csv")
    write_csv(feed, path)
    return read_csv_exact(spark, path, feed.schema)


def sink_fixed_width_query(spark: SparkSession, root: str) -> DataFrame:
    """The risk audit extract (customer, score, indicator, processing time) as fixed-width lines."""
    history = read_table(spark, root, "risk_history")
    path = work_folder(spark, "audit_fixed_width")
    write_fixed_width(history, path, AUDIT_FIXED_WIDTH)
    return spark.read.text(path).select(F.col("value").alias("line"))


def sink_rest_query(spark: SparkSession, root: str, url: str = "http://risk-api.invalid/v1/risk",
                    dry_run: bool = True) -> DataFrame:
    """One JSON request per stored risk row with a status per row.

    Without an endpoint to reach, the default is a dry run: bodies and
    idempotency keys are built and recorded, nothing is sent.
    """
    history = read_table(spark, root, "risk_history")
    return send_and_record(history, work_folder(spark, "rest_status"), url=url, dry_run=dry_run)


def sink_cassandra_query(spark: SparkSession, root: str, keyspace: str | None = None,
                         table: str = "user_events") -> DataFrame:
    """User events shaped for a wide-column table keyed by (file_name, line_no).

    The rows are inserted when a keyspace is given (the connector must be
    on the classpath); the prepared rows are returned either way.
    """
    records = ingest_records(read_table(spark, root, "activity_lines"), run_instant())
    rows = cassandra.prepare_rows(records, ["file_name", "line_no"])
    if keyspace:
        cassandra.insert_rows(rows, keyspace, table, ["file_name", "line_no"])
    return rows
