"""Helpers that the corpus operators share: byte-balanced Arrow batches and stored intermediate tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import work_folder

# UTF-8 bytes of text that one step of an Arrow function works on. Working arrays take
# up to about 50 bytes for each byte of text, so this bounds a Python worker's memory.
BLOCK_BYTES = 2 << 20

# Bytes of rows that Spark hands to an Arrow function at a time, while a result is stored.  By default it is 64 MB, which
# both Spark and the Python worker hold for each task.
BATCH_BYTES = 4 << 20

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Stands for a missing document id while rows are ordered: it comes after every real id.
NO_ID = (1 << 63) - 1


def ordered_id(column: str = "doc_id"):
    """The document id as a long, with a missing id placed after all others."""
    return F.coalesce(F.col(column).cast("long"), F.lit(NO_ID))


def original_id(column: str = "doc_id"):
    """Undo ``ordered_id``."""
    return F.when(F.col(column) != NO_ID, F.col(column))


def text_blocks(batches: Iterable[pa.RecordBatch], text: str = "text",
                limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of about ``limit`` text bytes (one longer text stays whole)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes + 64) // limit
        cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(start, end - start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in one array, and each text's start in it (with the end appended).  Null: empty."""
    column = pc.fill_null(column, "")
    column = pa.concat_arrays([column]) if column.offset else column
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], dtype=width)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    blob = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    offsets = offsets.astype(np.int64)
    return blob[offsets[0]:offsets[-1]], offsets - offsets[0]


def pack(found: np.ndarray, bucket: np.ndarray) -> pa.RecordBatch:
    """The entries of each bucket as one binary value, for a shuffle by bucket.

    They stand column by column, and within numbers byte by byte, as that compresses well.
    """
    order = np.argsort(bucket, kind="stable")
    found, bucket = found[order], bucket[order]
    cuts = np.flatnonzero(np.r_[len(bucket) > 0, bucket[1:] != bucket[:-1]])
    packed = [b"".join(np.ascontiguousarray(part[name]).view(np.uint8).reshape(len(part), -1).T.tobytes()
                       for name in found.dtype.names) for part in np.split(found, cuts[1:])] if len(cuts) else []
    return pa.record_batch([pa.array(bucket[cuts]), pa.array(packed, pa.binary())], names=["bucket", "entries"])


def unpack(data: bytes, kind: np.dtype) -> np.ndarray:
    """Undo ``pack`` for one binary value."""
    rows = len(data) // kind.itemsize
    found, at = np.zeros(rows, kind), 0
    for name in kind.names:
        width = kind[name].itemsize
        part = np.frombuffer(data, np.uint8, rows * width, at).reshape(width, rows).T
        found[name] = np.ascontiguousarray(part).view(kind[name]).reshape(rows)
        at += rows * width
    return found


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the shared work folder and read it back.

    This ends the lineage, so a lost executor costs the stage at hand and not the stages before.
    """
    spark = df.sparkSession
    path, before = work_folder(spark, name), spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(BATCH_SETTING, before)
    return spark.read.schema(df.schema).parquet(path)
