"""The stored risk table kept at one row per customer and transaction date, and its comparison with the trigger files.

The table lies in one folder per transaction date.  A load reads and replaces only the folders of the dates it holds
rows for; all other files stay as they are.  As the latest row of a key wins whatever the order of loads, loads may come
in any order, or twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.dedup import dedup_ordered, desc
from ledgerline.operators.transforms import RISK_FILL_DEFAULTS, fill_nulls
from ledgerline.plans.risk_jobs import RISK_KEY, SURVIVOR_ORDER, conform_trigger_file
from ledgerline.session import work_folder
from ledgerline.sinks.files import write_partitioned
from ledgerline.sources.files import read_table

LATEST_FIRST = [desc("processedAt"), desc("id")]
FOLDER = "stored_for"  # a copy of the transaction date; the files keep the column itself


def latest_risk_rows(rows: DataFrame) -> DataFrame:
    """The latest row of each customer and transaction date, with all its columns as they are."""
    return dedup_ordered(rows, RISK_KEY, LATEST_FIRST)


def create_latest_table(rows: DataFrame, path: str) -> None:
    """Start the maintained table from any number of stored rows."""
    _replace_folders(latest_risk_rows(rows), path)


def apply_load(load: DataFrame, path: str) -> DataFrame:
    """Bring a further load into the table at ``path``, and return the table.

    Only the dates of the load come back to the caller's process.  The new folders take the place of the old ones when
    the write is complete, so a load that breaks off can simply be applied again.
    """
    spark = load.sparkSession
    dates = [row[0] for row in load.select("transactionDate").distinct().collect()]
    touched = F.col(FOLDER).isin([day for day in dates if day is not None])
    if None in dates:
        touched = touched | F.col(FOLDER).isNull()
    stored = spark.read.schema(f"{_ddl(load)}, {FOLDER} date").parquet(path).where(touched).select(*load.columns)
    _replace_folders(latest_risk_rows(stored.unionByName(load)), path)
    return read_latest_table(spark, path, load)


def read_latest_table(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The maintained table, with the columns of ``like``."""
    return spark.read.schema(f"{_ddl(like)}, {FOLDER} date").parquet(path).select(*like.columns)


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)


def _replace_folders(rows: DataFrame, path: str) -> None:
    write_partitioned(rows.withColumn(FOLDER, F.col("transactionDate")), path, mode="overwrite", partition_by=[FOLDER],
                      dynamic_overwrite=True)


def dedup_latest_rows_query(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Build the maintained table from all process dates but the last, then apply the last one as a further load."""
    history = read_table(spark, root, "risk_history")
    path = output or work_folder(spark, "latest_risk_rows")
    last = history.agg(F.max("processDate")).first()[0]
    is_last = F.col("processDate") == F.lit(last).cast("date")
    create_latest_table(history.where(~F.coalesce(is_last, F.lit(False))), path)
    return apply_load(history.where(is_last), path)


DEDUP_LATEST_ROWS_SQL = """
SELECT * EXCLUDE (place) FROM (
  SELECT *, row_number() OVER (PARTITION BY customerLpid, transactionDate ORDER BY processedAt DESC, id DESC) AS place
  FROM risk_history)
WHERE place = 1
"""


# ------------------------------------------------------------ reconciliation

def latest_file_rows(feed: DataFrame) -> DataFrame:
    """For each customer and transaction date the row that the trigger load keeps from the latest file that has one."""
    rows = conform_trigger_file(feed).select("feed_date", *RISK_KEY, "riskScore", "riskIndicator", "riskTriggerDate",
                                             "transactionAmount", "merchantCategory")
    return fill_nulls(dedup_ordered(rows, RISK_KEY, [desc("feed_date"), *SURVIVOR_ORDER]), RISK_FILL_DEFAULTS)


def reconcile_risk_rows(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Every key of the trigger files or the stored table once: MATCH, DIFFERENT, MISSING from the table, or EXTRA there.

    A null customer or date equals another null and nothing else.  Both sides go through one aggregation by key, so
    null keys need no special join and a very active customer is spread by date.
    """
    source = latest_file_rows(feed).select(
        *RISK_KEY, F.struct("feed_date", "riskScore", "riskIndicator").alias("source"))
    held = stored.select(*RISK_KEY, F.struct("riskScore", "riskIndicator").alias("stored"))
    both = (source.unionByName(held, allowMissingColumns=True).groupBy(*RISK_KEY)
            .agg(F.first("source", ignorenulls=True).alias("source"), F.first("stored", ignorenulls=True).alias("stored")))
    same = (F.col("source.riskScore").eqNullSafe(F.col("stored.riskScore"))
            & F.col("source.riskIndicator").eqNullSafe(F.col("stored.riskIndicator")))
    status = (F.when(F.col("stored").isNull(), "MISSING").when(F.col("source").isNull(), "EXTRA")
              .when(same, "MATCH").otherwise("DIFFERENT"))
    return both.select(*RISK_KEY, status.alias("status"), F.col("source.feed_date").alias("feed_date"),
                       F.col("source.riskScore").alias("source_score"), F.col("stored.riskScore").alias("stored_score"),
                       F.col("source.riskIndicator").alias("source_indicator"),
                       F.col("stored.riskIndicator").alias("stored_indicator"))


def risk_reconciliation_query(spark: SparkSession, root: str) -> DataFrame:
    """All trigger files against the latest stored rows."""
    return reconcile_risk_rows(read_table(spark, root, "risk_feed"), latest_risk_rows(read_table(spark, root, "risk_history")))
