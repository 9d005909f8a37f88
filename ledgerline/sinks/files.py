"""File writers and the write-to-several-targets step.

``write_targets`` persists a result once and writes it to each target in
order, so a fan-out of n targets computes the plan once, not n times.
"""

from __future__ import annotations

import contextlib
import dataclasses
import logging
from collections.abc import Iterator, Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

FILE_FORMATS = ("parquet", "json", "csv", "orc", "text", "delta")

# CSV options that keep text exact in both directions: white space is not
# trimmed and quotes inside values are doubled.  Spark writes null as an
# empty field and the empty string as a quoted "", and reads them back apart.
CSV_EXACT = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
}


# JSON text keeps timestamps to the microsecond and writes nulls.
JSON_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
JSON_EXACT = {"ignoreNullFields": "false", **JSON_TIMES}


def write_partitioned(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "append",
                      partition_by: Sequence[str] = (), dynamic_overwrite: bool = False,
                      options: Mapping[str, str] | None = None) -> None:
    """Write any file format with a save mode and partition columns.

    ``dynamic_overwrite`` replaces only the partitions present in ``df``
    (a rerun of one day replaces that day and leaves the others).
    ``mode="merge"`` is not a file save mode; use ``operators.history.upsert``.

    Folder names turn empty text to null, so the files hold a copy of each text column that folders are named by;
    ``restore_partition_text`` puts it back after reading.
    """
    if mode == "merge":
        raise ValueError("merge is an upsert: use operators.history.upsert and write the new state")
    copies = {f"{name}{TEXT_COPY}": F.col(name) for name, kind in df.dtypes if name in partition_by and kind == "string"}
    out = cluster_for_write(df.withColumns(copies), list(partition_by)) if partition_by else df
    writer = out.write.format(fmt).mode(mode).options(**dict(options or {}))
    if dynamic_overwrite:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with small_write_tasks(df.sparkSession) if partition_by else contextlib.nullcontext():
        writer.save(path)


TEXT_COPY = "__text"


def restore_partition_text(df: DataFrame) -> DataFrame:
    """Text columns that folders are named by, as they were before ``write_partitioned``, empty text included."""
    names = [name.removesuffix(TEXT_COPY) for name in df.columns if name.endswith(TEXT_COPY)]
    return df.withColumns({name: F.coalesce(name, f"{name}{TEXT_COPY}") for name in names}).drop(
        *[f"{name}{TEXT_COPY}" for name in names])


@contextlib.contextmanager
def small_write_tasks(spark: SparkSession) -> Iterator[None]:
    """Let several tasks share a small write, as making its many folders takes longer than writing the rows.

    Adaptive execution otherwise merges all partitions under 1 MB.  Large writes are not affected.
    """
    setting = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "64k")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def cluster_for_write(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Cluster rows by the output partition columns before a partitioned write.

    Each task then writes few output partitions, so there are few files.
    Adaptive execution merges small partitions and splits large ones, so one
    very frequent value is written by several tasks.
    """
    return df.hint("rebalance", *partition_cols)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Unpartitioned Parquet."""
    df.write.mode(mode).parquet(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """JSON Lines with every column present; nulls are written as JSON null."""
    df.write.mode(mode).options(**JSON_EXACT).json(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", delimiter: str = ",") -> None:
    """CSV with a header; values keep their spaces and null stays apart from the empty string."""
    df.write.mode(mode).options(**CSV_EXACT).option("sep", delimiter).csv(path)


def read_csv_exact(spark: SparkSession, path: str, schema: StructType | str | None = None,
                   delimiter: str = ",") -> DataFrame:
    """Read back what ``write_csv`` wrote, text unchanged.

    An empty field is null and a quoted ``""`` is the empty string: the
    reader tags quoted empty values with a control character, which is
    then turned back into the empty string.
    """
    reader = (spark.read.options(**CSV_EXACT).option("sep", delimiter).option("multiLine", "true")
              .option("emptyValue", _EMPTY_TAG))
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    return df.withColumns({c: F.when(F.col(c) == _EMPTY_TAG, F.lit("")).otherwise(F.col(c))
                           for c, t in df.dtypes if t == "string"})


_EMPTY_TAG = "\x01"


def fixed_width_line(columns: Sequence[tuple[str, int]]):
    """One text column: each value as text, null as blanks, padded to its width.

    A value that is longer than its field raises an error, as cutting it would store a wrong one.
    """
    def field(name: str, width: int):
        value = F.coalesce(F.col(name).cast("string"), F.lit(""))
        too_long = F.raise_error(F.concat(F.lit(f"{name} is longer than {width} characters: "), value)).cast("string")
        return F.when(F.length(value) <= width, F.rpad(value, width, " ")).otherwise(too_long)

    parts = [field(name, width) for name, width in columns]
    return F.concat(*parts).alias("value")


def write_fixed_width(df: DataFrame, path: str, columns: Sequence[tuple[str, int]],
                      mode: str = "overwrite") -> None:
    """Fixed-width text: one line per row, fields at fixed offsets."""
    df.select(fixed_width_line(columns)).write.mode(mode).text(path)


# Fields and widths of the fixed-width risk audit file.
AUDIT_FIXED_WIDTH = [
    ("customerLpid", 20),
    ("riskScore", 10),
    ("riskIndicator", 10),
    ("processedAt", 30),
]
AUDIT_COLUMNS = ["customerLpid", "riskScore", "riskIndicator", "processedAt"]


def write_audit_extract(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Customer, score, indicator and processing time as CSV, replacing earlier output.

    ``single_file`` coalesces to one part; use it only for small extracts.
    """
    out = df.select(*AUDIT_COLUMNS)
    if single_file:
        out = out.coalesce(1)
    write_csv(out, path)


@dataclasses.dataclass(frozen=True)
class Target:
    """One output of a job: a format, a location and a save mode."""

    fmt: str
    path: str | None = None
    mode: str = "append"
    options: Mapping[str, str] = dataclasses.field(default_factory=dict)
    partition_by: Sequence[str] = ()

    @property
    def name(self) -> str:
        return f"{self.fmt}:{self.path or self.options.get('dbtable') or self.options.get('table')}"

    def write(self, df: DataFrame) -> None:
        if self.fmt == "jdbc":
            df.write.format("jdbc").mode(self.mode).options(**self.options).save()
        elif self.fmt == "cassandra":
            df.write.format("org.apache.spark.sql.cassandra").mode(self.mode).options(**self.options).save()
        elif self.fmt == "json":
            write_partitioned(df, self.path, "json", self.mode, self.partition_by,
                              options={**JSON_EXACT, **self.options})
        elif self.fmt == "csv":
            write_partitioned(df, self.path, "csv", self.mode, self.partition_by,
                              options={**CSV_EXACT, **self.options})
        else:
            write_partitioned(df, self.path, self.fmt, self.mode, self.partition_by, options=self.options)

    def read(self, spark: SparkSession) -> DataFrame:
        if self.fmt in ("jdbc", "cassandra"):
            fmt = "jdbc" if self.fmt == "jdbc" else "org.apache.spark.sql.cassandra"
            return spark.read.format(fmt).options(**self.options).load()
        if self.fmt == "csv":
            return read_csv_exact(spark, self.path)
        return spark.read.format(self.fmt).load(self.path)


def target_row_check(spark: SparkSession, targets: Sequence[Target], min_rows: int = 1) -> DataFrame:
    """Row count of each target as ``(target, rows, passed)``; passed means at least ``min_rows``."""
    checks = [t.read(spark).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
              .select(F.lit(t.name).alias("target"), "rows") for t in targets]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.withColumn("passed", F.col("rows") >= F.lit(min_rows))


def write_targets(df: DataFrame, targets: Sequence[Target], dry_run: bool = False,
                  min_rows: int = 1) -> list[tuple[str, int, bool]]:
    """Write one result to several targets in order and report ``(target, rows, passed)``.

    The result is persisted once (memory, spilling to disk) and released at
    the end.  A dry run only counts rows.
    """
    staged = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = staged.count()
        log.info("result holds %d rows for %d targets", rows, len(targets))
        if dry_run:
            return [(t.name, rows, rows >= min_rows) for t in targets]
        for t in targets:
            t.write(staged)
            log.info("wrote %s", t.name)
    finally:
        staged.unpersist()
    spark = df.sparkSession
    checked = target_row_check(spark, targets, min_rows).collect()
    return [(r["target"], r["rows"], r["passed"]) for r in checked]
