"""Remove byte strings that repeat earlier text, keeping the first occurrence.

The longest-previous-factor array of a text tells, for each position, how long a string starting there also
starts earlier; it follows from the suffix array by the previous and next smaller positions.  Here the suffixes
that can repeat are brought together by anchors (see ``repeats``), each group is put in suffix order, its longest
previous factors are computed, and every byte under one of at least ``length`` bytes is removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import original_id, text_blocks, text_bytes
from ledgerline.llm.hashing import byte_values
from ledgerline.llm.repeats import covered, repeated_windows

LENGTH = 100  # bytes
ANCHOR = 32


def _byte_units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(texts)
    return byte_values(data), offsets


def _removals(block: pa.RecordBatch, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's bytes, and which of them a previous factor covers."""
    data, offsets = text_bytes(block.column("text"))
    for text, (start, end) in enumerate(zip(offsets[:-1], offsets[1:])):
        found = block.column("repeated")[text].values
        starts, lengths = (part.to_numpy() for part in found.flatten()) if found is not None else (_NONE, _NONE)
        yield data[start:end], covered(starts, lengths, length, end - start)


_NONE = np.zeros(0, np.int64)


def digest_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """For each document, how much of it repeats earlier text, and a digest of the bytes that stay.

    A byte goes if a string of ``length`` bytes that covers it also starts earlier: in a document with a smaller
    id, or before in the same one.  Strings are judged on the input.  A null text counts as empty; a null id comes
    last.  Rows with equal ids are ordered by a hash of the text, and exact repeats of a row count as one document.
    Other columns are ignored.
    """
    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            rows = [(len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()),
                     hashlib.sha256(data[~gone].tobytes()).hexdigest()) for data, gone in _removals(block, length)]
            yield pa.record_batch([block.column("doc"), *(pa.array(list(column)) for column in zip(*rows))],
                                  names=["doc", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    docs, repeated = repeated_windows(docs, _byte_units, length, ANCHOR)
    return (docs.join(repeated.hint("shuffle_hash"), ["doc", "version"], "left")
            .mapInArrow(digests, "doc long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
            .select(original_id("doc").alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept_sha256"))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents without the strings that ``digest_repeats`` counts as removed, with all their columns.

    A character goes only if all its bytes go.  Documents of which nothing is left are dropped; null and empty
    texts stay, as empty ones.
    """
    columns = docs.columns

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            texts = []
            for data, gone in _removals(block, length):
                if gone.any():
                    opens = np.flatnonzero((data & 0xC0) != 0x80)
                    gone = np.repeat(np.logical_and.reduceat(gone, opens), np.diff(np.r_[opens, len(data)]))
                    data = data[~gone]
                    texts.append(data.tobytes().decode() or None)
                else:
                    texts.append(data.tobytes().decode())
            yield pa.record_batch([block.column("rest"), pa.array(texts, pa.string())], names=["rest", "text"])

    docs, repeated = repeated_windows(docs, _byte_units, length, ANCHOR, carried=True)
    rest = docs.schema["rest"].dataType.simpleString()
    return (docs.join(repeated.hint("shuffle_hash"), ["doc", "version"], "left").mapInArrow(cut, f"rest {rest}, text string")
            .where("text IS NOT NULL")
            .select(*["text" if name == "text" else F.col(f"rest.`{name}`") for name in columns]))


def suffix_dedup_query(spark: SparkSession, root: str) -> DataFrame:
    """Repeated strings of 100 bytes or more in the documents table."""
    return digest_repeats(spark.read.parquet(f"{root}/documents.parquet"))
