"""File readers: named tables, dated slices and layouts, CSV, JSON Lines.

Date filters are plain ``where`` clauses on the date column, so Spark
prunes partitions of a date-partitioned layout and pushes the comparison
into the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

FORMATS = ("parquet", "delta", "csv", "json", "orc", "text")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def scan_format(spark: SparkSession, fmt: str, path: str | None = None,
                options: Mapping[str, str] | None = None, schema: StructType | str | None = None) -> DataFrame:
    """Read parquet, delta, csv, json, orc or text by name; jdbc takes its table from options.

    CSV defaults to a header row.  Any other format name is an error.
    """
    fmt = fmt.lower()
    opts = dict(options or {})
    if fmt == "csv":
        opts.setdefault("header", "true")
    if fmt not in FORMATS and fmt != "jdbc":
        raise ValueError(f"unsupported source format: {fmt}")
    reader = spark.read.format(fmt).options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load() if fmt == "jdbc" or path is None else reader.load(path)


def scan_dated(df: DataFrame, logical_date: _dt.date, date_col: str = "date") -> DataFrame:
    """Rows whose date column equals the logical date; all rows when the column is absent."""
    if date_col not in df.columns:
        log.warning("date column %s absent; reading every row", date_col)
        return df
    return df.where(F.col(date_col) == F.lit(logical_date).cast("date"))


def scan_lookback(df: DataFrame, logical_date: _dt.date, days: int = 1, date_col: str = "date") -> DataFrame:
    """Rows dated in the ``days`` dates ending at the logical date (inclusive)."""
    if days < 1:
        raise ValueError("lookback needs at least one day")
    end = F.lit(logical_date).cast("date")
    return df.where(F.col(date_col).between(F.date_sub(end, days - 1), end))


def scan_dated_prefix(spark: SparkSession, root: str, logical_date: _dt.date,
                      date_col: str | None = None, folder: str = "{date}") -> DataFrame:
    """Parquet stored under ``<root>/<YYYY-MM-DD>/``; any Hadoop URI works as root.

    ``folder`` names the dated folder (``"{date}"``, or ``"dt={date}"`` for a
    Hive-style layout).  Only that folder is listed and read.  With
    ``date_col`` the folder's date is added back as a DATE column when the
    files lack it.
    """
    day = logical_date.isoformat() if isinstance(logical_date, _dt.date) else str(logical_date)
    df = spark.read.parquet(f"{root.rstrip('/')}/{folder.format(date=day)}")
    if date_col and date_col not in df.columns:
        df = df.withColumn(date_col, F.lit(day).cast("date"))
    return df


def scan_csv_inferred(spark: SparkSession, path: str, delimiter: str = ",") -> DataFrame:
    """CSV with a header and inferred types (an extra pass over the files)."""
    return spark.read.csv(path, header=True, inferSchema=True, sep=delimiter)


def scan_csv_strings(spark: SparkSession, path: str, delimiter: str = ",",
                     schema: StructType | str | None = None) -> DataFrame:
    """CSV with a header, every value text; a byte-order mark is ignored, empty fields are null."""
    reader = spark.read.option("header", "true").option("sep", delimiter).option("inferSchema", "false")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def scan_delimited(spark: SparkSession, path: str, delimiter: str = "|") -> DataFrame:
    """Delimited text with a header, pipe by default, every value text."""
    return scan_csv_strings(spark, path, delimiter)


def scan_jsonl(spark: SparkSession, path: str, mode: str = "FAILFAST",
               schema: StructType | str | None = None, glob: str | None = None,
               recursive: bool = False) -> DataFrame:
    """One JSON object per line; blank lines are skipped.

    ``mode`` is FAILFAST (a bad line fails the read), PERMISSIVE (bad lines
    kept in ``_corrupt_record``) or DROPMALFORMED.  ``recursive`` also reads
    the files of sub-folders.
    """
    reader = spark.read.option("mode", mode)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_jsonl_dir(spark: SparkSession, directory: str, mode: str = "FAILFAST",
                   schema: StructType | str | None = None) -> DataFrame:
    """Every ``*.jsonl`` file directly inside one folder (not recursive)."""
    return scan_jsonl(spark, directory, mode=mode, schema=schema, glob="*.jsonl")


def _regex_escape(text: str) -> str:
    special = set(r"\.^$|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in text)


def text_lines(reader, directory: str, glob: str = "*.jsonl") -> DataFrame:
    """Lines of the text files under a folder, with their file and the start of the file block they were read from.

    ``reader`` is ``spark.read`` or ``spark.readStream``.  ``file_name`` is the path relative to ``directory``.
    """
    plain = directory.rstrip("/").replace("file://", "").replace("file:", "") + "/"
    # The path comes as a URL, in which a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    path = F.regexp_replace(path, r"^file:(//)?", "")
    return (reader.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", glob).load(directory)
            .select(F.regexp_replace(path, "^" + _regex_escape(plain), "").alias("file_name"),
                    F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line")))


def number_lines(lines: DataFrame) -> DataFrame:
    """Rows of ``text_lines`` as ``(file_name, line_no, line)``, numbered from 1 in each file.

    Large files are read in blocks by many tasks.  A line's number is its place in its block plus the lines of the
    file's earlier blocks, so no task needs a whole file.  A trailing carriage return is dropped from each line.
    """
    placed = lines.withColumn("place", F.monotonically_increasing_id())
    blocks = placed.groupBy("file_name", "block").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    earlier = (Window.partitionBy("file_name").orderBy("block")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    starts = blocks.select("file_name", "block", (F.sum("rows").over(earlier) - F.col("rows") - F.col("first") + 1)
                           .alias("shift"))
    return (placed.join(starts, ["file_name", "block"])
            .select("file_name", (F.col("place") + F.col("shift")).cast("int").alias("line_no"),
                    F.regexp_replace("line", "\r$", "").alias("line")))


def read_jsonl_lines(spark: SparkSession, directory: str, glob: str = "*.jsonl") -> DataFrame:
    """JSON Lines files under a folder (recursively) as numbered text lines.

    Parse the lines with ``plans.activity`` to type, validate or quarantine them.
    """
    return number_lines(text_lines(spark.read, directory, glob))


def format_for_path(path: str) -> str:
    """Choose a reader by suffix: ``.parquet``, ``.json``/``.jsonl``, otherwise CSV."""
    lower = path.lower().rstrip("/")
    if lower.endswith(".parquet"):
        return "parquet"
    if lower.endswith(".json") or lower.endswith(".jsonl"):
        return "json"
    return "csv"


def scan_by_extension(spark: SparkSession, path: str, options: Mapping[str, str] | None = None) -> DataFrame:
    """Read a file or folder with the reader its suffix implies."""
    fmt = format_for_path(path)
    opts = dict(options or {})
    if fmt == "csv":
        opts.setdefault("inferSchema", "true")
    return scan_format(spark, fmt, path, opts)
