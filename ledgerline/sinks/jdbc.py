"""Database writer over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

SAVE_MODES = ("append", "overwrite", "ignore", "error", "errorifexists")


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 10000,
               num_partitions: int | None = None, properties: Mapping[str, str] | None = None) -> None:
    """Write a table in append, overwrite, ignore or error mode, in batched inserts.

    ``num_partitions`` caps the number of concurrent connections.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"unsupported save mode: {mode}")
    opts = {"url": url, "dbtable": table, "batchsize": str(batch_size), **dict(properties or {})}
    if num_partitions:
        opts["numPartitions"] = str(num_partitions)
    df.write.format("jdbc").mode(mode).options(**opts).save()
