"""Queries over card payments: merchant enrichment, the cardholder as of payment, null filtering, group counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerline.functions.columns import utc_date
from ledgerline.operators.aggregates import count_by_group
from ledgerline.operators.joins import as_of_join, lookup_join
from ledgerline.operators.transforms import drop_null_rows
from ledgerline.plans.cardholders import cardholder_dimension
from ledgerline.sources.files import read_table


def enrich_with_merchants(payments: DataFrame, merchants: DataFrame) -> DataFrame:
    """Every payment with its merchant's name, category and country (null when unknown).

    The merchant table has a fixed size, so Spark's size check lets it be
    broadcast and the payments are not shuffled; a skewed merchant id
    costs nothing extra.
    """
    m = merchants.select("merchant_id", "merchant_name", "merchant_category", "country")
    joined = lookup_join(payments, m, "merchant_id", "left")
    return joined.select(*payments.columns, "merchant_name", "merchant_category", "country")


def lookup_join_query(spark: SparkSession, root: str) -> DataFrame:
    return enrich_with_merchants(read_table(spark, root, "payments"), read_table(spark, root, "merchants"))


LOOKUP_JOIN_SQL = """
SELECT p.transaction_id, p.customer_id, p.card_token, p.merchant_id, p.transaction_amount, p.currency,
       p.transaction_date, p.transaction_status, p.channel, p.description,
       m.merchant_name, m.merchant_category, m.country
FROM payments p LEFT JOIN merchants m ON p.merchant_id = m.merchant_id
"""


def payments_with_cardholder(payments: DataFrame, dimension: DataFrame) -> DataFrame:
    """Every payment with the cardholder's tier, region and active flag as they stood on its UTC day.

    They are null where the dimension has no version for the day.  Later changes of a cardholder change no earlier payment.
    """
    columns = {"tier": "tier", "home_region": "home_region", "is_active": "is_active", "effective_date": "version_from"}
    rows = payments.select("transaction_id", "customer_id", "transaction_date", "transaction_amount", "currency")
    return as_of_join(rows, dimension, "customer_id", utc_date("transaction_date"), columns)


def payment_point_in_time_query(spark: SparkSession, root: str) -> DataFrame:
    dimension = cardholder_dimension(read_table(spark, root, "cardholders"), read_table(spark, root, "cardholder_snapshots"))
    return payments_with_cardholder(read_table(spark, root, "payments"), dimension)


def drop_null_rows_query(spark: SparkSession, root: str,
                         columns: Sequence[str] = ("merchant_id", "transaction_amount")) -> DataFrame:
    return drop_null_rows(read_table(spark, root, "payments"), list(columns))


DROP_NULL_ROWS_SQL = """
SELECT * FROM payments WHERE merchant_id IS NOT NULL AND transaction_amount IS NOT NULL
"""


def count_by_group_query(spark: SparkSession, root: str,
                         columns: Sequence[str] = ("transaction_status", "channel")) -> DataFrame:
    return count_by_group(read_table(spark, root, "payments"), list(columns))


COUNT_BY_GROUP_SQL = """
SELECT transaction_status, channel, COUNT(*)::BIGINT AS record_count
FROM payments GROUP BY transaction_status, channel
"""
