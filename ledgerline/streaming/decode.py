"""Decoding broker messages and routing undecodable ones to dead letters.

Messages carry Kafka's columns (``key, value, topic, partition, offset,
timestamp``).  A message is decodable when its value is valid UTF-8 holding
exactly one JSON object, with no repeated key and nothing after it, whose
``event_id`` is a JSON string.  The checks are native expressions, so they
run the same in a batch over stored messages and in a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import epoch_millis_to_timestamp, json_is_object, json_object_is_valid
from ledgerline.operators.transforms import select_where

# Fields of a raw event message value.
EVENT_SCHEMA = ("event_id variant, event_type string, source_system string, timestamp_ms string, "
                "payload map<string,string>, metadata map<string,string>")

DECODED_COLUMNS = ["kafka_key", "kafka_ts", "event_id", "event_type", "source_system", "timestamp_ms",
                   "payload", "event_ts"]
DEAD_LETTER_COLUMNS = ["original_topic", "original_partition", "original_offset", "original_value",
                       "error", "timestamp_ms"]

# Registered field lists per topic; every field must be a top-level key.
TOPIC_FIELDS = {
    "raw.events": ["event_id", "event_type", "source_system", "timestamp_ms", "payload", "metadata"],
    "processed.events": ["event_id", "event_type", "source_system", "timestamp_ms", "processed_at_ms",
                         "status", "payload"],
    "dead.letter.events": ["original_topic", "original_partition", "original_offset", "original_value",
                           "error", "timestamp_ms"],
}


def _text(value: Column) -> Column:
    return value.cast("string")


def decode_check(messages: DataFrame) -> DataFrame:
    """Add ``__text``, ``__data`` (parsed value), ``__event_ts`` and ``__error`` (null when decodable)."""
    # Each check is its own column and later steps refer to it, so the
    # optimizer evaluates every parse once per message.
    with_text = messages.withColumn("__text", _text(F.col("value")))
    flags = with_text.withColumns({"__utf8": F.coalesce(F.is_valid_utf8(F.col("__text")), F.lit(False)),
                                   "__object": json_object_is_valid(F.col("__text"))})
    parsed = flags.withColumn("__data", F.when(F.col("__utf8") & F.col("__object"),
                                               F.from_json(F.col("__text"), EVENT_SCHEMA)))
    id_type = F.schema_of_variant(F.col("__data.event_id"))
    error = (F.when(F.col("value").isNull() | (F.length(F.col("value")) == 0), F.lit("empty or null value"))
             .when(~F.col("__utf8"), F.lit("value is not valid UTF-8"))
             .when(~F.col("__object"),
                   F.lit("value is not a single JSON object (malformed, repeated key or trailing text)"))
             .when(F.coalesce(id_type, F.lit("VOID")) != F.lit("STRING"), F.lit("event_id missing or not a string")))
    return parsed.withColumns({"__event_ts": epoch_millis_to_timestamp(F.col("__data.timestamp_ms")),
                               "__error": error})


def decoded_events(checked: DataFrame) -> DataFrame:
    """Decodable messages as event rows: key text, broker time, fields, payload map, event time.

    The rows are selected with ``select_where`` so each message is parsed once.
    """
    d = F.col("__data")
    cols = [
        F.col("key").cast("string").alias("kafka_key"),
        F.col("timestamp").alias("kafka_ts", metadata={}),
        F.variant_get(d.getField("event_id"), "$", "string").alias("event_id"),
        d.getField("event_type").alias("event_type"),
        d.getField("source_system").alias("source_system"),
        d.getField("timestamp_ms").alias("timestamp_ms"),
        d.getField("payload").alias("payload"),
        F.col("__event_ts").alias("event_ts", metadata={}),
        F.col("topic"), F.col("partition"), F.col("offset"),
    ]
    return select_where(checked, F.col("__error").isNull(), cols)


def dead_letters(checked: DataFrame, dead_lettered_at: Column | None = None) -> DataFrame:
    """Undecodable messages with their origin, the value as text (bad bytes replaced) and the error."""
    when = dead_lettered_at if dead_lettered_at is not None else F.current_timestamp()
    value = F.when(F.col("value").isNull() | (F.length(F.col("value")) == 0), F.lit(None).cast("string")) \
        .otherwise(F.make_valid_utf8(F.col("__text")))
    return select_where(checked, F.col("__error").isNotNull(), [
        F.col("topic").alias("original_topic"),
        F.col("partition").alias("original_partition"),
        F.col("offset").alias("original_offset"),
        value.alias("original_value"),
        F.col("__error").alias("error"),
        F.unix_millis(when).alias("timestamp_ms")])


def validate_topic_fields(messages: DataFrame, registry: dict[str, list[str]] = TOPIC_FIELDS) -> DataFrame:
    """Check each message's top-level keys against its topic's field list.

    Unknown topics pass with no missing fields.  A value that is not a UTF-8
    JSON object is invalid with ``missing_fields`` null.  The registry is a
    literal of a few rows, so it is broadcast.
    """
    spark = messages.sparkSession
    reg = F.broadcast(spark.createDataFrame(list(registry.items()), "__topic string, __fields array<string>"))
    text = _text(F.col("value"))
    is_object = F.is_valid_utf8(text) & json_is_object(text)
    keys = F.json_object_keys(text)
    j = messages.join(reg, F.col("topic") == F.col("__topic"), "left")
    missing = F.array_sort(F.array_except(F.coalesce(F.col("__fields"), F.array().cast("array<string>")),
                                          F.coalesce(keys, F.array().cast("array<string>"))))
    ok = F.coalesce(is_object, F.lit(False))
    return j.select(
        "topic", "partition", "offset",
        (ok & (F.size(missing) == 0)).alias("is_valid"),
        F.when(ok, missing).alias("missing_fields"))
