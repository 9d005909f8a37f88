"""Database readers over JDBC, and the read-with-fallback step.

Reads are split into parallel range queries on a partition column; without
bounds Spark would read the whole table through one connection.  The date
filter is pushed into the database as a WHERE clause.
"""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def scan_jdbc_dated(spark: SparkSession, url: str, table: str, date_col: str, logical_date: _dt.date,
                    partition_col: str, lower_bound, upper_bound, num_partitions: int = 4,
                    properties: Mapping[str, str] | None = None, fetch_size: int = 10000) -> DataFrame:
    """One logical date of a table, read as ``num_partitions`` range queries on ``partition_col``.

    The bounds only decide the stride: rows outside them (and null partition
    values) still land in the first or last range, so nothing is lost or
    read twice.
    """
    opts = {"url": url, "dbtable": table, "partitionColumn": partition_col,
            "lowerBound": str(lower_bound), "upperBound": str(upper_bound),
            "numPartitions": str(num_partitions), "fetchsize": str(fetch_size), **dict(properties or {})}
    df = spark.read.format("jdbc").options(**opts).load()
    return df.where(F.col(date_col) == F.lit(logical_date).cast("date"))


def scan_jdbc_query(spark: SparkSession, url: str, query: str, fetch_size: int = 10000,
                    properties: Mapping[str, str] | None = None) -> DataFrame:
    """The result of a SQL query run by the database; a trailing semicolon is removed."""
    text = query.strip().rstrip(";").strip()
    opts = {"url": url, "query": text, "fetchsize": str(fetch_size), **dict(properties or {})}
    return spark.read.format("jdbc").options(**opts).load()


def scan_with_fallback(primary: Callable[[], DataFrame] | None,
                       fallback: Callable[[], DataFrame]) -> DataFrame:
    """Read the primary source; if it is absent or fails to load, read the fallback.

    The primary's schema is resolved eagerly (that is when a database
    connection fails), so the decision is made before any data moves.
    """
    if primary is not None:
        try:
            df = primary()
            df.schema  # resolves the relation, which opens the connection
            return df
        except Exception as exc:  # any load failure falls back
            log.warning("primary source failed (%s); reading the fallback", exc)
    return fallback()
