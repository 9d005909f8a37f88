"""An index of fixed blocks of the documents, probed by every rolling window of theirs.

Each text is cut into blocks of ``size`` units that do not overlap.  A string of ``2 * size - 1`` units or more
holds a whole block wherever it starts, so its other occurrences contain a rolling window equal to that block.  A
rolling window without such a hit belongs to no repeat of that length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import pack, text_blocks, unpack
from ledgerline.llm.hashing import sliding

# The lowest bit of a block's hash tells whether the rolling window is a block of the index as well.
PROBE = np.dtype([("block", "<u4"), ("doc", "<i8")])
INDEXED = np.uint32(1)


def block_keys(values: np.ndarray, size: int, buckets: int) -> np.ndarray:
    """For each rolling window its bucket of the index, in the high half, and its hash there, in the low half."""
    grams = sliding(values, size)
    return ((grams >> np.uint64(32)) % np.uint64(buckets)) << np.uint64(32) | (grams & np.uint64(0xFFFFFFFE))


def block_hits(docs: DataFrame, units: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], size: int,
               buckets: int) -> DataFrame:
    """For each ``doc`` with hits an array of (bucket, blocks): its rolling windows that equal a block elsewhere."""
    def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            values, offsets = units(block.column("text"))
            keys = block_keys(values, size, buckets)
            text = np.repeat(np.arange(block.num_rows), np.diff(offsets))
            place = np.arange(len(keys)) - offsets[text[:len(keys)]]
            whole = text[:len(keys)] == text[len(values) - len(keys):]
            found = np.zeros(int(whole.sum()), PROBE)
            found["block"] = keys[whole].astype(np.uint32) | (place[whole] % size == 0)
            found["doc"] = block.column("doc").to_numpy()[text[:len(keys)][whole]]
            yield pack(found, (keys[whole] >> np.uint64(32)).astype(np.int32))

    def answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[bytes]] = {}
        for batch in batches:
            for bucket, data in zip(batch.column("bucket").to_pylist(), batch.column("entries").to_pylist()):
                held.setdefault(bucket, []).append(data)
        while held:
            bucket, parts = held.popitem()
            found = np.concatenate([unpack(data, PROBE) for data in parts])
            indexed = (found["block"] & INDEXED) > 0
            found["block"] &= ~INDEXED
            found = found[np.isin(found["block"], np.unique(found["block"][indexed]))]
            found = found[np.argsort(found["block"])]
            opens = np.r_[True, found["block"][1:] != found["block"][:-1]][:len(found)]
            alone = opens & np.r_[opens[1:], True][:len(found)]
            found = found[~alone]
            found = found[np.lexsort((found["block"], found["doc"]))]
            found = found[np.r_[True, found[1:] != found[:-1]][:len(found)]]
            for part in np.split(found, range(1_000_000, len(found), 1_000_000)):
                cuts = np.flatnonzero(np.r_[len(part) > 0, part["doc"][1:] != part["doc"][:-1]])
                blocks = pa.ListArray.from_arrays(pa.array(np.r_[cuts, len(part)].astype(np.int32)),
                                                  pa.array(np.ascontiguousarray(part["block"]).view(np.int32)))
                yield pa.record_batch([pa.array(part["doc"][cuts]), pa.array(np.full(len(cuts), bucket, np.int32)), blocks],
                                      names=["doc", "bucket", "blocks"])

    return (docs.select("doc", "text").mapInArrow(probe, "bucket int, entries binary").repartition(buckets, "bucket")
            .mapInArrow(answer, "doc long, bucket int, blocks array<int>")
            .groupBy("doc").agg(F.collect_list(F.struct("bucket", "blocks")).alias("hits")))


def hit_windows(keys: np.ndarray, hits: pa.Array) -> np.ndarray:
    """Which of the rolling windows with these keys have hits."""
    bucket, blocks = hits.flatten().flatten()
    found = np.repeat(bucket.to_numpy().astype(np.uint64), np.diff(blocks.offsets.to_numpy())) << np.uint64(32)
    return np.isin(keys, found | blocks.flatten().to_numpy().view(np.uint32))
