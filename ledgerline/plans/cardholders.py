"""The cardholder master: versioned history, upserts from daily snapshots, masking.

Daily snapshots may list a customer twice; within a snapshot date the row
with the latest ``extracted_at`` wins (ties to the greater tier text, nulls
last).
"""

from __future__ import annotations

import datetime as _dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import masking as M
from ledgerline.functions.columns import utc_date
from ledgerline.operators.dedup import asc, desc, dedup_ordered
from ledgerline.operators.history import OPEN_END, scd2_merge, scd2_replay, upsert
from ledgerline.session import as_date, work_folder
from ledgerline.sources.files import read_table

TRACKED = ["customer_lpid", "tier", "home_region", "email", "address", "is_active"]
UPSERT_COLUMNS = ["tier", "home_region", "email", "address", "is_active"]
SNAPSHOT_ORDER = [desc("extracted_at"), desc("tier", nulls_last=True)]
DIMENSION_COLUMNS = ["customer_id"] + TRACKED + ["effective_date", "expiry_date", "is_current"]
MASTER_COLUMNS = ["customer_id", "customer_lpid", "card_token", "is_active", "tier", "home_region",
                  "email", "address", "updated_at"]


def daily_arrivals(snapshots: DataFrame, up_to: _dt.date | None = None) -> DataFrame:
    """One snapshot row per (customer, snapshot date)."""
    rows = snapshots if up_to is None else snapshots.where(F.col("snapshot_date") <= F.lit(as_date(up_to)))
    return dedup_ordered(rows, ["customer_id", "snapshot_date"], SNAPSHOT_ORDER)


def initial_dimension(master: DataFrame) -> DataFrame:
    """One current version per master row, effective from the UTC date of its last update."""
    return master.select(
        "customer_id", *TRACKED,
        utc_date("updated_at").alias("effective_date"),
        F.lit(OPEN_END).alias("expiry_date"),
        F.lit(True).alias("is_current"))


def cardholder_dimension(master: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every version after applying all snapshot dates in order, built in one window pass."""
    arrivals = daily_arrivals(snapshots)
    return scd2_replay(master, arrivals, "customer_id", TRACKED, "snapshot_date",
                       utc_date("updated_at")).select(*DIMENSION_COLUMNS)


def apply_snapshot(dimension: DataFrame, snapshots: DataFrame, snapshot_date: _dt.date) -> DataFrame:
    """The daily step: apply one snapshot date to the current dimension state."""
    day = as_date(snapshot_date)
    arrivals = daily_arrivals(snapshots.where(F.col("snapshot_date") == F.lit(day)))
    return scd2_merge(dimension, arrivals, "customer_id", TRACKED, day).select(*DIMENSION_COLUMNS)


def job_cardholder_scd2_query(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Rebuild the dimension from the master and every snapshot; write it under the last date."""
    master = read_table(spark, root, "cardholders")
    snapshots = read_table(spark, root, "cardholder_snapshots")
    dim = cardholder_dimension(master, snapshots)
    base = output or work_folder(spark, "cardholder_dimension")
    last = snapshots.agg(F.max("snapshot_date")).first()[0]
    path = f"{base}/as_of={last.isoformat() if last else 'initial'}"
    dim.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def dimension_as_of(dimension: DataFrame, day: _dt.date) -> DataFrame:
    """The dimension as it stood at the end of a day, from its versions.

    Versions that began later are left out, and one that ended later is current again.
    """
    end = F.lit(as_date(day)).cast("date")
    open_then = F.col("expiry_date") > end
    return (dimension.where(F.col("effective_date") <= end)
            .withColumns({"is_current": open_then | F.col("is_current"),
                          "expiry_date": F.when(open_then, F.lit(OPEN_END)).otherwise(F.col("expiry_date"))}))


def job_cardholder_as_of_query(spark: SparkSession, root: str, day: _dt.date = _dt.date(2025, 2, 14),
                               dimension_path: str | None = None) -> DataFrame:
    """The dimension at the end of ``day``, from the stored versions (built first if no path is given)."""
    stored = job_cardholder_scd2_query(spark, root) if dimension_path is None else spark.read.parquet(dimension_path)
    return dimension_as_of(stored, day).select(*DIMENSION_COLUMNS)


# ------------------------------------------------------------------ upsert

def upsert_from_snapshots(master: DataFrame, snapshots: DataFrame, up_to: _dt.date) -> DataFrame:
    """The master after applying every snapshot date up to ``up_to`` in order.

    Existing customers take the latest arrival's tracked columns (an
    incoming null overwrites); new customers are inserted with their first
    arrival's business id.  Equal to applying the dates one by one, in one
    aggregation and one join.
    """
    arrivals = daily_arrivals(snapshots, up_to)
    latest = dedup_ordered(arrivals, ["customer_id"], [desc("snapshot_date")])
    first_id = (dedup_ordered(arrivals, ["customer_id"], [asc("snapshot_date")])
                .select("customer_id", F.col("customer_lpid").alias("__first_lpid")))
    source = (latest.join(first_id, "customer_id", "inner")
              .select("customer_id", F.col("__first_lpid").alias("customer_lpid"), *UPSERT_COLUMNS))
    return upsert(master.select(*MASTER_COLUMNS), source, ["customer_id"], UPSERT_COLUMNS)


def cardholder_upsert_query(spark: SparkSession, root: str, up_to: _dt.date = _dt.date(2025, 3, 31),
                            output: str | None = None) -> DataFrame:
    master = read_table(spark, root, "cardholders")
    state = upsert_from_snapshots(master, read_table(spark, root, "cardholder_snapshots"), up_to)
    path = output or work_folder(spark, "cardholder_master")
    state.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ----------------------------------------------------------------- masking

def mask_table_query(spark: SparkSession, root: str, environment: str = "production") -> DataFrame:
    return M.mask_table(read_table(spark, root, "cardholders"), M.DEFAULT_POLICY, environment)


def _masked(spark: SparkSession, root: str, columns: dict) -> DataFrame:
    df = read_table(spark, root, "cardholders")
    return df.select("customer_id", *[rule(c).alias(c) for c, rule in columns.items()])


def mask_hash_query(spark: SparkSession, root: str) -> DataFrame:
    return _masked(spark, root, {"email": lambda c: M.mask_hash(c, "sha256"),
                                 "session_id": lambda c: M.mask_hash(c, "md5"),
                                 "device_id": lambda c: M.mask_hash(c, "md5")})


def mask_redact_query(spark: SparkSession, root: str) -> DataFrame:
    return _masked(spark, root, {"phone": lambda c: M.mask_redact(c, "***-***-****"),
                                 "ssn": lambda c: M.mask_redact(c, "***-**-****"),
                                 "address": lambda c: M.mask_redact(c, "[ADDRESS REDACTED]")})


def mask_tokenize_query(spark: SparkSession, root: str) -> DataFrame:
    return _masked(spark, root, {"credit_card": lambda c: M.mask_tokenize(c, "CC_", 4)})


def mask_truncate_query(spark: SparkSession, root: str) -> DataFrame:
    return _masked(spark, root, {"first_name": lambda c: M.mask_truncate(c, 1),
                                 "last_name": lambda c: M.mask_truncate(c, 1),
                                 "zip_code": lambda c: M.mask_truncate(c, 3)})


def mask_ip_query(spark: SparkSession, root: str) -> DataFrame:
    return _masked(spark, root, {"ip_address": lambda c: M.mask_ip(c, 3)})


def mask_generalize_query(spark: SparkSession, root: str) -> DataFrame:
    return _masked(spark, root, {"date_of_birth": lambda c: M.mask_generalize(c, "year")})


def mask_email_domain_query(spark: SparkSession, root: str) -> DataFrame:
    return _masked(spark, root, {"email": M.mask_email_domain})


def mask_encrypt_query(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """Encrypted email and card number (AES-GCM, base64); ``mask_decrypt`` recovers them with the same key.

    Pass a key of 16, 24 or 32 characters.  Without one, a random key is used and forgotten, so nobody can
    recover the values.
    """
    key = key or secrets.token_hex(16)
    return _masked(spark, root, {"email": lambda c: M.mask_encrypt(c, key),
                                 "credit_card": lambda c: M.mask_encrypt(c, key)})


MASK_HASH_SQL = """
SELECT customer_id, sha256(email) AS email, md5(session_id) AS session_id, md5(device_id) AS device_id
FROM cardholders
"""

MASK_REDACT_SQL = """
SELECT customer_id,
       CASE WHEN phone IS NOT NULL THEN '***-***-****' END AS phone,
       CASE WHEN ssn IS NOT NULL THEN '***-**-****' END AS ssn,
       CASE WHEN address IS NOT NULL THEN '[ADDRESS REDACTED]' END AS address
FROM cardholders
"""

MASK_TRUNCATE_SQL = """
SELECT customer_id,
       CASE WHEN length(first_name) > 1 THEN left(first_name, 1) || repeat('*', length(first_name) - 1)
            ELSE first_name END AS first_name,
       CASE WHEN length(last_name) > 1 THEN left(last_name, 1) || repeat('*', length(last_name) - 1)
            ELSE last_name END AS last_name,
       CASE WHEN length(zip_code) > 3 THEN left(zip_code, 3) || repeat('*', length(zip_code) - 3)
            ELSE zip_code END AS zip_code
FROM cardholders
"""

MASK_TOKENIZE_SQL = """
SELECT customer_id,
       CASE WHEN length(credit_card) > 4
            THEN 'CC_' || repeat('X', length(credit_card) - 4) || right(credit_card, 4)
            ELSE 'CC_' || left(sha1(credit_card), 12) END AS credit_card
FROM cardholders
"""

MASK_IP_SQL = """
SELECT customer_id,
       CASE WHEN regexp_full_match(ip_address, '[0-9]+\\.[0-9]+\\.[0-9]+\\.[0-9]+')
            THEN regexp_replace(ip_address, '\\.[0-9]+$', '.xxx')
            ELSE repeat('*', length(ip_address)) END AS ip_address
FROM cardholders
"""

MASK_GENERALIZE_SQL = """
SELECT customer_id,
       CASE WHEN length(date_of_birth) >= 4 THEN left(date_of_birth, 4) ELSE date_of_birth END AS date_of_birth
FROM cardholders
"""

MASK_EMAIL_DOMAIN_SQL = """
SELECT customer_id,
       CASE WHEN strpos(email, '@') > 0
            THEN sha256(left(email, length(email) - length(split_part(email, '@', -1)) - 1))
                 || '@' || split_part(email, '@', -1)
            ELSE sha256(email) END AS email
FROM cardholders
"""
