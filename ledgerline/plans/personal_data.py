"""A search for personal data in all text of the banking tables, held against the masking policy."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.masking import DEFAULT_POLICY
from ledgerline.sources.files import read_table

log = logging.getLogger(__name__)

TABLES = ["cardholders", "cardholder_snapshots", "merchants", "payments", "risk_feed", "risk_history", "raw_events",
          "event_messages", "activity_lines", "holiday_calendar", "job_runs"]

# Numbers count only where no letter, digit, hyphen or underscore touches them.
_ALONE = "(?<![A-Za-z0-9_-])(?:{})(?![A-Za-z0-9_-])"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]@[A-Za-z0-9.-]+\.[A-Za-z]{2}",
    "ssn": _ALONE.format("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
    "phone": _ALONE.format(r"[0-9]{3}-[0-9]{3}-[0-9]{4}|\([0-9]{3}\) [0-9]{3}-[0-9]{4}"),
    "credit_card": _ALONE.format("[0-9]{16}|[0-9]{4}(?: [0-9]{4}){3}"),
}
FOUND_SCHEMA = "table_name string, column_name string, pii_kind string, matching_rows bigint, in_policy boolean"


def count_personal_data(df: DataFrame, patterns: Mapping[str, str] = PATTERNS) -> DataFrame:
    """Per text column and pattern the number of rows that match, in one pass; binary columns are read as UTF-8."""
    texts = [name for name, kind in df.dtypes if kind in ("string", "binary")]
    counts = [F.struct(F.lit(name).alias("column_name"), F.lit(kind).alias("pii_kind"),
                       F.count_if(F.col(f"`{name}`").cast("string").rlike(pattern)).alias("matching_rows"))
              for name in texts for kind, pattern in patterns.items()]
    if not counts:
        return df.sparkSession.createDataFrame([], "column_name string, pii_kind string, matching_rows bigint")
    return df.agg(F.array(*counts).alias("counts")).select(F.inline("counts")).where("matching_rows > 0")


def scan_personal_data(tables: Mapping[str, DataFrame], policy: Mapping = DEFAULT_POLICY) -> DataFrame:
    """Finds in all tables, and whether the policy names the column.

    Finds outside the policy are logged as warnings, by place and number only.  There is at most one row for each
    column and pattern, so they pass through the caller's process.
    """
    rows = []
    for table, df in tables.items():
        for column, kind, count in count_personal_data(df).collect():
            rows.append((table, column, kind, count, column in policy))
            if column not in policy:
                log.warning("%s.%s: %d rows hold data of kind %s, which no masking rule covers", table, column, count, kind)
    return next(iter(tables.values())).sparkSession.createDataFrame(rows, FOUND_SCHEMA)


def pii_scan_query(spark: SparkSession, root: str) -> DataFrame:
    return scan_personal_data({name: read_table(spark, root, name) for name in TABLES})
