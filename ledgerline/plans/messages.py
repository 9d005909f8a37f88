"""Batch checks over stored broker messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.files import read_table
from ledgerline.streaming.decode import dead_letters, decode_check, validate_topic_fields


def validate_topic_fields_query(spark: SparkSession, root: str) -> DataFrame:
    """Every stored message checked against its topic's registered field list."""
    return validate_topic_fields(read_table(spark, root, "event_messages"))


def dead_letters_batch(messages: DataFrame) -> DataFrame:
    """Dead letters of a stored batch of messages (all topics)."""
    return dead_letters(decode_check(messages))
