"""Remove passages of whole words that repeat earlier text, keeping the first occurrence.

Every document is cut into fixed blocks of words, and these are indexed.  Every rolling window of all documents
probes the index (see ``fixed_blocks``), and hits are extended to the maximal passages that repeat.  Passages around
one block are grouped and put in order, never compared pair by pair, so a passage in thousands of documents costs
no more for each of them than a rare one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.common import original_id, text_blocks
from ledgerline.llm.hashing import Words
from ledgerline.llm.repeats import covered, repeated_windows

WINDOW = 20  # words


def _word_units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words(texts)
    return words.hash, words.first


def digest_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """For each document, how many words repeat earlier passages, and a digest of the words that stay.

    A word goes if ``window`` consecutive words that cover it also start earlier: in a document with a smaller
    id, or before in the same one.  Passages are judged on the input.  A null text has no words; a null id comes
    last.  Rows with equal ids are ordered by a hash of the text, and exact repeats of a row count as one document.
    Other columns are ignored.
    """
    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words, rows = Words(block.column("text")), []
            data = words.data.tobytes()
            for text, count in enumerate(words.count.tolist()):
                found = block.column("repeated")[text].values
                gone = np.zeros(count, bool)
                if found is not None:
                    gone = covered(*(part.to_numpy() for part in found.flatten()), window, count)
                kept = np.flatnonzero(~gone) + words.first[text]
                text_kept = b" ".join([data[a:b] for a, b in zip(words.start[kept].tolist(), words.end[kept].tolist())])
                rows.append((count, int(gone.sum()), hashlib.sha256(text_kept).hexdigest()))
            yield pa.record_batch([block.column("doc"), *(pa.array(list(column)) for column in zip(*rows))],
                                  names=["doc", "n_words", "n_removed", "kept_sha256"])

    docs, repeated = repeated_windows(docs, _word_units, window, (window + 1) // 2, indexed=True)
    return (docs.join(repeated.hint("shuffle_hash"), ["doc", "version"], "left")
            .mapInArrow(digests, "doc long, n_words long, n_removed long, kept_sha256 string")
            .select(original_id("doc").alias("doc_id"), "n_words", "n_removed", "kept_sha256"))


def passage_dedup_query(spark: SparkSession, root: str) -> DataFrame:
    """Repeated passages of 20 words or more in the documents table."""
    return digest_passages(spark.read.parquet(f"{root}/documents.parquet"))
