"""Wide-column store writer.

Uses the Spark Cassandra connector's data source, which must be on the
classpath.  ``prepare_rows`` shapes a result for a CQL table (lower-case
column names, a required primary key, no nulls in it), and is what
``insert_rows`` writes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"


def prepare_rows(df: DataFrame, primary_key: Sequence[str]) -> DataFrame:
    """The rows that a CQL table takes, with lower-case column names; ``rejected_rows`` gives the others."""
    return _lower_case(df).dropna(subset=[k.lower() for k in primary_key])


def rejected_rows(df: DataFrame, primary_key: Sequence[str]) -> DataFrame:
    """The rows that a CQL table rejects, as their primary key has a null.  Store them to lose none."""
    return _lower_case(df).where(" OR ".join(f"`{k.lower()}` IS NULL" for k in primary_key))


def _lower_case(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f"`{c}`").alias(c.lower()) for c in df.columns])


def insert_rows(df: DataFrame, keyspace: str, table: str, primary_key: Sequence[str],
                options: Mapping[str, str] | None = None, mode: str = "append") -> None:
    """Insert every row with a full primary key into ``keyspace.table`` (an upsert by primary key in CQL)."""
    (prepare_rows(df, primary_key).write.format(CASSANDRA_FORMAT).mode(mode)
     .options(keyspace=keyspace, table=table, **dict(options or {})).save())
