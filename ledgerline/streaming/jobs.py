"""Structured Streaming jobs over broker messages and arriving JSON Lines files.

Every job is a checkpointed streaming query.  Outputs written through
``foreachBatch`` go to one folder per micro-batch id, overwritten when a
batch is replayed after a failure, so a restart neither loses nor repeats
rows.  Every copy of a redelivered event is stored with its place in the
topic, and readers take the earliest one, so storing events needs no state.
Window counts without copies look back no further than their lateness bound.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.columns import utc_date
from ledgerline.functions.masking import DEFAULT_POLICY, mask_map_values
from ledgerline.operators.dedup import asc, dedup_ordered
from ledgerline.plans.activity import ingest_records
from ledgerline.sinks.files import JSON_TIMES, Target, write_partitioned
from ledgerline.sources.files import number_lines, text_lines
from ledgerline.streaming.decode import DECODED_COLUMNS, DEAD_LETTER_COLUMNS, dead_letters, decode_check, \
    decoded_events

MESSAGE_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                  "timestamp timestamp, timestampType int")
RAW_TOPIC = "raw.events"
POSITION = ["kafka_ts", "partition", "offset"]  # the order of copies of one event
LATENESS = "10 minutes"
ALLOWED_TYPES = ["login", "logout", "purchase", "page_view", "click"]
REQUIRED_FIELDS = ["event_id", "event_type", "event_ts"]


@dataclasses.dataclass(frozen=True)
class StreamSettings:
    """How a stream is triggered and where it keeps its progress."""

    checkpoint: str
    trigger_seconds: int = 10
    available_now: bool = False

    def apply(self, writer):
        writer = writer.option("checkpointLocation", self.checkpoint)
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=f"{self.trigger_seconds} seconds")


# ------------------------------------------------------------------ sources

def kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: Sequence[str],
                 starting_offsets: str = "latest", fail_on_data_loss: bool = False) -> DataFrame:
    """Subscribe to broker topics (needs the Kafka connector on the classpath)."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", ",".join(topics))
            .option("startingOffsets", starting_offsets)
            .option("failOnDataLoss", str(fail_on_data_loss).lower())
            .load())


def message_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages with Kafka's columns arriving as Parquet files, oldest first."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def jsonl_file_stream(spark: SparkSession, directory: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of arriving ``*.jsonl`` files under a folder, as ``text_lines`` gives them.

    Each file is picked up once, tracked by the query checkpoint.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return text_lines(reader, directory)


# ------------------------------------------------------------ transformations

def checked_topic(messages: DataFrame, topic: str | None = RAW_TOPIC) -> DataFrame:
    """Decode checks on one topic's messages (all topics when None)."""
    rows = messages if topic is None else messages.where(F.col("topic") == F.lit(topic))
    return decode_check(rows)


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


def read_first_copies(spark: SparkSession, root: str, columns: Sequence[str] = DECODED_COLUMNS) -> DataFrame:
    """Stored events without redeliveries: each id's copy with the earliest broker time, partition and offset.

    This does not depend on how the stream was cut into micro-batches, nor on how late a copy came.  Write the
    result to a table of its own to compact the stored copies.
    """
    copies = spark.read.parquet(root).select(*dict.fromkeys(["event_id", *POSITION, *columns]))
    return dedup_ordered(copies, ["event_id"], [asc(c) for c in POSITION]).select(*columns)


def read_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Stored dead letters, one for each message."""
    return dedup_ordered(spark.read.parquet(root).select(*DEAD_LETTER_COLUMNS),
                         ["original_topic", "original_partition", "original_offset"], [asc("timestamp_ms")])


# --------------------------------------------------------------- event stream

def start_event_stream(messages: DataFrame, output: str, dead_letter_output: str, settings: StreamSettings,
                       topic: str | None = RAW_TOPIC) -> StreamingQuery:
    """Decode messages, and write good rows and dead letters in the same micro-batch.

    Read them with ``read_first_copies`` and ``read_dead_letters``.
    """
    stream = checked_topic(messages, topic)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            decoded_events(batch).select(*DECODED_COLUMNS, "partition", "offset").write.mode("overwrite") \
                .parquet(_batch_path(output, batch_id))
            dead_letters(batch).write.mode("overwrite").parquet(_batch_path(dead_letter_output, batch_id))
        finally:
            batch.unpersist()

    return settings.apply(stream.writeStream.foreachBatch(write_batch)).start()


def start_dead_letter_stream(messages: DataFrame, dead_letter_output: str, settings: StreamSettings) -> StreamingQuery:
    """Dead-letter undecodable messages of every topic."""
    stream = checked_topic(messages, None)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        dead_letters(batch).write.mode("overwrite").parquet(_batch_path(dead_letter_output, batch_id))

    return settings.apply(stream.writeStream.foreachBatch(write_batch)).start()


# ------------------------------------------------------------- window counts

def windowed_counts(events: DataFrame, size: str, slide: str | None = None,
                    lateness: str | None = LATENESS, group_col: str = "event_type") -> DataFrame:
    """Event counts per event-time window and group, with a lateness bound for state eviction.

    Pass ``lateness=None`` when the input already carries a watermark on
    its event time.
    """
    win = F.window("event_ts", size, slide) if slide else F.window("event_ts", size)
    timed = events.withWatermark("event_ts", lateness) if lateness else events
    return (timed
            .groupBy(win.alias("window"), F.col(group_col))
            .agg(F.count(F.lit(1)).alias("event_count"))
            .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    F.col(group_col), "event_count"))


COUNT_COLUMNS = ["window_start", "window_end", "event_type", "event_count"]


def start_count_stream(counts: DataFrame, output: str, settings: StreamSettings) -> StreamingQuery:
    """Write updated window counts per micro-batch (update mode); ``read_counts`` keeps the latest."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite") \
            .parquet(_batch_path(output, batch_id))

    return settings.apply(counts.writeStream.outputMode("update").foreachBatch(write_batch)).start()


def read_counts(spark: SparkSession, output: str) -> DataFrame:
    """The latest count of each window and group from the per-batch update log."""
    log = spark.read.parquet(output)
    latest = log.groupBy("window_start", "window_end", "event_type").agg(
        F.max_by("event_count", "batch_id").alias("event_count"))
    return latest.select(*COUNT_COLUMNS)


def tumbling_count_stream(messages: DataFrame, size: str = "5 minutes") -> DataFrame:
    """Decodable raw-topic events (redeliveries included) with an event time, counted per window."""
    events = decoded_events(checked_topic(messages)).where(F.col("event_ts").isNotNull())
    return windowed_counts(events, size)


def start_configured_count_stream(messages: DataFrame, output: str, settings: StreamSettings,
                                  lateness: str = LATENESS) -> StreamingQuery:
    """Count allowed, complete events in sliding windows, each event once and by its earliest copy.

    Redeliveries are dropped before the fields are checked: within a micro-batch by their place in the topic, and against
    the ids of earlier batches.  An event is left out when it is more than ``lateness`` behind the latest of the earlier
    batches, so only the ids of events since then are read.  Each batch stores the counts that it adds; read them with
    ``read_added_counts``.
    """
    spark = messages.sparkSession
    seen_schema, latest_schema = "event_id string, event_ts timestamp", "latest timestamp"
    spark.createDataFrame([], seen_schema).write.mode("overwrite").parquet(_batch_path(f"{output}/seen", -1))
    spark.createDataFrame([], latest_schema).write.mode("overwrite").parquet(_batch_path(f"{output}/latest", -1))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        def earlier(name: str, schema: str) -> DataFrame:
            stored = batch.sparkSession.read.schema(f"{schema}, batch int").parquet(f"{output}/{name}")
            return stored.where(F.col("batch") < batch_id)

        bound = earlier("latest", latest_schema).agg(
            (F.max("latest") - F.expr(f"INTERVAL {lateness}")).alias("bound")).first()["bound"]
        on_time = F.lit(True) if bound is None else F.col("event_ts").isNull() | (F.col("event_ts") >= F.lit(bound))
        known = earlier("seen", seen_schema).where(on_time).select("event_id")
        first = dedup_ordered(decoded_events(batch), ["event_id"], [asc(c) for c in POSITION])
        fresh = first.where(on_time).join(known, "event_id", "left_anti").persist()
        try:
            kept = fresh.where(F.col("event_ts").isNotNull() & F.col("event_type").isin(ALLOWED_TYPES))
            windowed_counts(kept, "5 minutes", "2 minutes", lateness=None).write.mode("overwrite") \
                .parquet(_batch_path(f"{output}/counts", batch_id))
            fresh.agg(F.max("event_ts").alias("latest")).write.mode("overwrite") \
                .parquet(_batch_path(f"{output}/latest", batch_id))
            fresh.select("event_id", "event_ts").write.mode("overwrite").parquet(_batch_path(f"{output}/seen", batch_id))
        finally:
            fresh.unpersist()

    return settings.apply(checked_topic(messages).writeStream.foreachBatch(write_batch)).start()


def read_added_counts(spark: SparkSession, output: str) -> DataFrame:
    """The count of each window and type, summed over the micro-batches."""
    added = spark.read.parquet(f"{output}/counts")
    return (added.groupBy("window_start", "window_end", "event_type").agg(F.sum("event_count").alias("event_count"))
            .select(*COUNT_COLUMNS))


ON_ERROR_MODES = ("route_to_dlq", "skip", "fail")


def start_configured_row_stream(messages: DataFrame, output: str, dead_letter_output: str,
                                settings: StreamSettings, on_error: str = "route_to_dlq") -> StreamingQuery:
    """Store allowed, complete rows partitioned by event date and type; handle the rest by ``on_error``.

    ``route_to_dlq`` writes undecodable and incomplete rows to the dead
    letters in the same micro-batch; ``skip`` drops them; ``fail`` stops the
    query at the first batch that has any (the batch is not committed, so a
    restart retries it).  No event is too late to be stored; read the rows
    with ``read_first_copies``.
    """
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"unknown on_error mode: {on_error}")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            events = decoded_events(batch)
            complete = F.lit(True)
            for c in REQUIRED_FIELDS:
                complete = complete & F.col(c).isNotNull()
            good = events.where(complete & F.col("event_type").isin(ALLOWED_TYPES))
            missing = events.where(~complete).select(
                F.col("topic").alias("original_topic"), F.col("partition").alias("original_partition"),
                F.col("offset").alias("original_offset"),
                F.to_json(F.struct(*[F.col(c) for c in DECODED_COLUMNS]), JSON_TIMES).alias("original_value"),
                F.lit("missing required field").alias("error"),
                F.unix_millis(F.current_timestamp()).alias("timestamp_ms"))
            bad = dead_letters(batch).unionByName(missing).select(*DEAD_LETTER_COLUMNS)
            if on_error == "fail" and not bad.isEmpty():
                raise ValueError(f"micro-batch {batch_id} holds rows that cannot be loaded")
            rows = good.select(*DECODED_COLUMNS, "partition", "offset").withColumn("event_date", utc_date("event_ts"))
            write_partitioned(rows, _batch_path(output, batch_id), mode="overwrite", partition_by=["event_date", "event_type"])
            if on_error == "route_to_dlq":
                bad.write.mode("overwrite").parquet(_batch_path(dead_letter_output, batch_id))
        finally:
            batch.unpersist()

    return settings.apply(checked_topic(messages).writeStream.foreachBatch(write_batch)).start()


# ------------------------------------------------------------ masked events

def masked_event_stream(messages: DataFrame, policy=DEFAULT_POLICY) -> DataFrame:
    """Decoded events with payload values masked by key, and their place in the topic for ``read_first_copies``."""
    events = decoded_events(checked_topic(messages))
    return events.select("event_id", mask_map_values("payload", policy).alias("payload"), *POSITION)


def start_parquet_sink(stream: DataFrame, output: str, settings: StreamSettings,
                       partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Checkpointed append of a stream to Parquet (the file sink is exactly-once)."""
    return start_sink(stream, "parquet", output, settings, partition_by)


STREAM_SINK_FORMATS = ("parquet", "json", "csv", "orc", "delta", "kafka", "console")


def start_sink(stream: DataFrame, fmt: str, output: str | None, settings: StreamSettings,
               partition_by: Sequence[str] = (), options: Mapping[str, str] | None = None) -> StreamingQuery:
    """Checkpointed append of a stream to a file format, delta or kafka (connectors needed), or the console.

    For kafka, ``options`` name the servers and the topic, and the rows are those of ``encode_messages``.
    """
    if fmt not in STREAM_SINK_FORMATS:
        raise ValueError(f"unsupported stream sink: {fmt}")
    writer = stream.writeStream.format(fmt).outputMode("append").options(**(options or {}))
    if output is not None and fmt not in ("console", "kafka"):
        writer = writer.option("path", output)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return settings.apply(writer).start()


def apply_watermark(events: DataFrame, event_time_col: str = "event_ts", delay: str = LATENESS) -> DataFrame:
    """Bound how late rows may arrive for the stateful steps that follow (no side output for late rows)."""
    return events.withWatermark(event_time_col, delay)


def add_stream_metadata(events: DataFrame, pipeline_version: str = "1.0.0") -> DataFrame:
    """Stamp ``processed_at`` (the micro-batch's time) and ``pipeline_version``."""
    return events.withColumns({"processed_at": F.current_timestamp(), "pipeline_version": F.lit(pipeline_version)})


def sliding_count_stream(messages: DataFrame, size: str = "10 minutes", slide: str = "5 minutes") -> DataFrame:
    """Decodable raw-topic events (redeliveries included) with an event time, counted per sliding window."""
    events = decoded_events(checked_topic(messages)).where(F.col("event_ts").isNotNull())
    return windowed_counts(events, size, slide)


# --------------------------------------------------------------- file ingest

def start_file_ingest_stream(lines: DataFrame, targets: Sequence[Target], settings: StreamSettings) -> StreamingQuery:
    """Per micro-batch of ``jsonl_file_stream``: number the lines, stamp one instant, drop blank user ids, write every target in order."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        instant = _dt.datetime.now(_dt.timezone.utc)
        records = ingest_records(number_lines(batch), instant).persist()
        try:
            for t in targets:
                dataclasses.replace(t, path=_batch_path(t.path, batch_id), mode="overwrite").write(records)
        finally:
            records.unpersist()

    return settings.apply(lines.writeStream.foreachBatch(write_batch)).start()
