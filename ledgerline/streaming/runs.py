"""Runs of the streaming jobs over the stored broker messages, until all of them are read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import work_folder
from ledgerline.streaming import jobs as S


def message_stream(spark: SparkSession, root: str) -> DataFrame:
    """The stored messages as a stream.

    The pattern at the end lets the table be one file or a folder of files.
    """
    return S.message_file_stream(spark, f"{root}/event_messages.parquet*")


IDLE_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


def run_settings(spark: SparkSession, name: str) -> S.StreamSettings:
    """Available-now settings for one run.

    These runs end when the stored messages are read.  The trailing batch that
    only advances the watermark is skipped, since every output here is
    written as it changes (update mode, dedup, plain appends).
    """
    spark.conf.set(IDLE_BATCHES, "false")
    return S.StreamSettings(checkpoint=work_folder(spark, f"{name}-checkpoint"), available_now=True)


def await_all(spark: SparkSession, *queries) -> None:
    try:
        for q in queries:
            q.awaitTermination()
    finally:
        spark.conf.unset(IDLE_BATCHES)


def event_stream_run(spark: SparkSession, root: str) -> DataFrame:
    out, dead = work_folder(spark, "events"), work_folder(spark, "dead_letters")
    q = S.start_event_stream(message_stream(spark, root), out, dead, run_settings(spark, "events"))
    await_all(spark, q)
    return S.read_first_copies(spark, out)


def dead_letter_run(spark: SparkSession, root: str) -> DataFrame:
    out, dead = work_folder(spark, "all_topics"), work_folder(spark, "dead_letters")
    q = S.start_event_stream(message_stream(spark, root), out, dead, run_settings(spark, "dead"), topic=None)
    await_all(spark, q)
    return S.read_dead_letters(spark, dead)


def tumbling_counts_run(spark: SparkSession, root: str) -> DataFrame:
    out = work_folder(spark, "tumbling_counts")
    q = S.start_count_stream(S.tumbling_count_stream(message_stream(spark, root)), out,
                             run_settings(spark, "tumbling"))
    await_all(spark, q)
    return S.read_counts(spark, out)


def _decoded_sink_run(spark: SparkSession, root: str, name: str, shape, fmt: str = "parquet") -> DataFrame:
    out = work_folder(spark, name)
    stream = shape(message_stream(spark, root))
    await_all(spark, S.start_sink(stream, fmt, out, run_settings(spark, name)))
    return spark.read.format(fmt).load(out) if fmt != "json" else spark.read.schema(stream.schema).json(out)


def stream_dedup_run(spark: SparkSession, root: str) -> DataFrame:
    """Decoded raw events appended to a Parquet sink, read as the first copy per id."""
    out = work_folder(spark, "dedup")
    stream = S.decoded_events(S.checked_topic(message_stream(spark, root)))
    await_all(spark, S.start_sink(stream, "parquet", out, run_settings(spark, "dedup")))
    return S.read_first_copies(spark, out, stream.columns)


def stream_watermark_run(spark: SparkSession, root: str) -> DataFrame:
    """Decoded raw events with an event time and a 10-minute lateness bound, appended to Parquet."""
    return _decoded_sink_run(spark, root, "watermark", lambda m: S.apply_watermark(
        S.decoded_events(S.checked_topic(m)).where("event_ts IS NOT NULL")))


def stream_metadata_run(spark: SparkSession, root: str) -> DataFrame:
    """Decoded raw events stamped with the micro-batch time and pipeline version."""
    return _decoded_sink_run(spark, root, "metadata", lambda m: S.add_stream_metadata(
        S.decoded_events(S.checked_topic(m))))


def stream_sink_run(spark: SparkSession, root: str) -> DataFrame:
    """Decoded raw events appended to a checkpointed JSON sink."""
    return _decoded_sink_run(spark, root, "json_sink", lambda m: S.decoded_events(S.checked_topic(m)), "json")


def sliding_counts_run(spark: SparkSession, root: str) -> DataFrame:
    out = work_folder(spark, "sliding_counts")
    q = S.start_count_stream(S.sliding_count_stream(message_stream(spark, root)), out, run_settings(spark, "sliding"))
    await_all(spark, q)
    return S.read_counts(spark, out)


def configured_stream_run(spark: SparkSession, root: str) -> DataFrame:
    rows, dead, counts_out = (work_folder(spark, "configured_rows"), work_folder(spark, "configured_dead"),
                              work_folder(spark, "configured_counts"))
    q1 = S.start_configured_row_stream(message_stream(spark, root), rows, dead, run_settings(spark, "configured_rows"))
    q2 = S.start_configured_count_stream(message_stream(spark, root), counts_out, run_settings(spark, "configured_counts"))
    await_all(spark, q1, q2)
    return S.read_added_counts(spark, counts_out)


def masked_events_run(spark: SparkSession, root: str) -> DataFrame:
    out = work_folder(spark, "masked_events")
    q = S.start_parquet_sink(S.masked_event_stream(message_stream(spark, root)), out,
                             run_settings(spark, "masked"))
    await_all(spark, q)
    return S.read_first_copies(spark, out, ["event_id", "payload"])
