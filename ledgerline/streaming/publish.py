"""Publishing the event stream to a topic: every event once, as a message that meets the topic's registered fields.

Ids that were published or rejected are remembered for good, in one file set per micro-batch.  Of copies within one batch
the earliest counts.  As the topic delivers copies in order, the result does not depend on how the stream is cut, and a
batch that is replayed after a failure replaces its own output.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators.dedup import asc, dedup_ordered
from ledgerline.plans.events_batch import encode_messages
from ledgerline.session import work_folder
from ledgerline.streaming.decode import decoded_events
from ledgerline.streaming.jobs import POSITION, RAW_TOPIC, StreamSettings, checked_topic
from ledgerline.streaming.runs import await_all, message_stream, run_settings

PROCESSED_TOPIC = "processed.events"
FIELDS = ["event_id", "event_type", "source_system", "payload", "timestamp_ms", "processed_at_ms", "status"]
VALUE_SCHEMA = ("event_id string, event_type string, source_system string, payload map<string, string>, "
                "timestamp_ms bigint, processed_at_ms bigint, status string")
REJECTED_COLUMNS = ["event_id", "event_type", "source_system", "timestamp_ms", "payload", "error"]


def missing_parts(events: DataFrame) -> DataFrame:
    """Events with ``error``: what keeps them from being published, or null."""
    number = F.when(F.col("timestamp_ms").rlike(r"^[0-9]+\z"), F.expr("try_cast(timestamp_ms AS bigint)"))
    error = F.when(number.isNull(), "timestamp_ms is not a whole number")
    for name in ("payload", "source_system", "event_type"):
        error = F.when(F.col(name).isNull(), f"{name} is missing").otherwise(error)
    return events.withColumn("error", error)


def as_messages(events: DataFrame, topic: str) -> DataFrame:
    """Complete events as messages for the topic."""
    rows = events.withColumns({"timestamp_ms": F.col("timestamp_ms").cast("bigint"),
                               "processed_at_ms": F.unix_millis(F.current_timestamp()), "status": F.lit("SUCCESS")})
    return encode_messages(rows, "event_id", FIELDS).withColumn("topic", F.lit(topic))


def start_publish_stream(messages: DataFrame, output: str, rejected_output: str, settings: StreamSettings,
                         topic: str = PROCESSED_TOPIC, source_topic: str = RAW_TOPIC,
                         broker: Mapping[str, str] | None = None) -> StreamingQuery:
    """Publish decodable events once each; those that miss a field go to ``rejected_output`` with an error.

    Messages are kept under ``output``.  With ``broker`` (options of the Kafka sink) they are sent from there too; a
    replayed batch is then sent again, as that sink gives no transactions.
    """
    spark = messages.sparkSession
    handled = f"{output}/handled"
    spark.createDataFrame([], "event_id string").write.mode("overwrite").parquet(f"{handled}/batch=-1")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        events = dedup_ordered(decoded_events(batch), ["event_id"], [asc(name) for name in POSITION])
        before = (session.read.schema("event_id string, batch int").parquet(handled)
                  .where(F.col("batch") < batch_id).select("event_id"))
        fresh = missing_parts(events.join(before, "event_id", "left_anti")).persist()
        try:
            found = f"{output}/messages/batch={batch_id}"
            as_messages(fresh.where("error IS NULL"), topic).write.mode("overwrite").parquet(found)
            if broker is not None:
                session.read.parquet(found).write.format("kafka").options(**broker).save()
            (fresh.where("error IS NOT NULL").select(*REJECTED_COLUMNS)
             .write.mode("overwrite").parquet(f"{rejected_output}/batch={batch_id}"))
            fresh.select("event_id").write.mode("overwrite").parquet(f"{handled}/batch={batch_id}")
        finally:
            fresh.unpersist()

    return settings.apply(checked_topic(messages, source_topic).writeStream.foreachBatch(write_batch)).start()


def read_messages(spark: SparkSession, output: str) -> DataFrame:
    """The published messages: key, value and topic."""
    return spark.read.schema("key binary, value binary, topic string").parquet(f"{output}/messages")


def read_published(spark: SparkSession, output: str) -> DataFrame:
    """The published messages with their value's fields as columns."""
    value = F.from_json(F.col("value").cast("string"), VALUE_SCHEMA).alias("value")
    return (read_messages(spark, output).select(F.col("key").cast("string").alias("message_key"), value)
            .select("message_key", "value.event_id", "value.event_type", "value.source_system", "value.timestamp_ms",
                    "value.processed_at_ms", "value.status", "value.payload"))


def publish_run(spark: SparkSession, root: str) -> DataFrame:
    """Publish all stored messages of the raw topic, and read the processed topic back."""
    out, rejected = work_folder(spark, "published"), work_folder(spark, "rejected")
    await_all(spark, start_publish_stream(message_stream(spark, root), out, rejected, run_settings(spark, "publish")))
    return read_published(spark, out)
