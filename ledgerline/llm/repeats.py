"""Windows of a document that also start earlier in the corpus.

A text is a sequence of units (bytes or words).  Every window of ``window`` units has an anchor: the short
run of units in it whose hash is smallest.  Equal windows have equal anchors, so only stretches that share an
anchor are ever compared, and a stretch whose anchor is unique in the corpus is done.

1. Each document sends one entry for each anchor: its hash, and a hash of the whole stretch of windows that
   have this anchor.  A stretch that occurs earlier as a whole needs no comparison.
2. Only the first of each set of equal stretches goes on, and only if other stretches have the same anchor.
   These are put in suffix order, and a window is repeated if the longest previous factor at its start covers it.

Positions are ordered by document id, then by ``version`` (a hash of the text, which tells rows with the same id or
without one apart), then by start.  Rows with the same id and text count as one document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import BLOCK_BYTES, NO_ID, ordered_id, pack, stored, text_blocks, text_bytes, unpack
from ledgerline.llm.fixed_blocks import block_hits, block_keys, hit_windows
from ledgerline.llm.hashing import scramble, sliding, sliding_minimum

ENTRY = np.dtype([("anchor", "<u8"), ("stretch", "<u8"), ("doc", "<i8"), ("version", "<i8"),
                  ("start", "<u4"), ("length", "u1")])
LOW = np.uint64(0xFFFF)
NO_ANCHOR = np.uint64(0xFFFFFFFFFFFFFFFF)

# UTF-8 bytes of text in which stretches are sought at a time: a byte takes up to 80 bytes of memory there.
SOUGHT_BYTES = BLOCK_BYTES // 4

# Entries that are packed for the shuffle together; fewer would make many small rows.
PACKED = 1 << 16

# How many bytes of stretches are compared at once; a group with one anchor stays together.
COMPARED_BYTES = 4 << 20

Units = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def anchored_stretches(values: np.ndarray, offsets: np.ndarray, docs: np.ndarray, versions: np.ndarray, window: int,
                       size: int, allowed: np.ndarray | None = None) -> np.ndarray:
    """The stretches of windows of a block of texts that share an anchor of ``size`` units.

    With ``allowed``, only these runs of units can be anchors, and windows without any are left out.
    """
    if len(values) < window:
        return np.zeros(0, ENTRY)
    grams = sliding(values, size)
    # The position breaks ties, so that a stretch belongs to one place of its anchor.
    places = np.arange(len(grams), dtype=np.uint64) & LOW
    ranked = (grams & ~LOW) | places
    if allowed is not None:
        ranked[~allowed] = NO_ANCHOR
    lowest = sliding_minimum(ranked, window - size + 1)
    whole = sliding(values, window)
    inside = np.zeros(len(values) + 1, np.int32)
    long = np.diff(offsets) >= window
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - window + 1, -1)
    inside = (np.cumsum(inside)[:len(lowest)] > 0) & (lowest != NO_ANCHOR)
    opens = inside.copy()
    opens[1:] &= (lowest[1:] != lowest[:-1]) | ~inside[:-1]
    opens[offsets[:-1][long]] = inside[offsets[:-1][long]]
    start = np.flatnonzero(opens)
    length = np.bincount(np.cumsum(opens)[inside] - 1, minlength=len(start))
    found = np.zeros(len(start), ENTRY)
    found["anchor"] = lowest[start] >> np.uint64(16)
    found["stretch"] = scramble(whole[start] * np.uint64(3) + whole[start + length - 1]) + length.astype(np.uint64)
    # Where the tie-breaking positions start again, one stretch may hold a window twice: never equal to others.
    wraps = (start >> 16) != ((start + length + window) >> 16)
    found["stretch"][wraps] = scramble(start[wraps].astype(np.uint64) + (docs[:1] ^ versions[:1]).astype(np.uint64))
    text = np.searchsorted(offsets, start, side="right") - 1
    found["doc"], found["version"] = docs[text], versions[text]
    found["start"], found["length"] = start - offsets[text], length
    return found


def find_stretches(batches: Iterable[pa.RecordBatch], units: Units, window: int, size: int, buckets: int,
                   fine: int = 0) -> Iterator[pa.RecordBatch]:
    """The entries of all stretches, packed by the bucket of their anchor.

    Text is searched in small blocks, but the entries of several blocks are packed together.  With ``fine``, the number
    of buckets of the index of fixed blocks, only hits in it can be anchors.
    """
    def packed() -> pa.RecordBatch:
        found = np.concatenate(held)
        return pack(found, (found["anchor"] % np.uint64(buckets)).astype(np.int32))

    held: list[np.ndarray] = []
    for block in text_blocks(batches, limit=SOUGHT_BYTES):
        values, offsets = units(block.column("text"))
        allowed = hit_windows(block_keys(values, size, fine), block.column("hits")) if fine else None
        held.append(anchored_stretches(values, offsets, block.column("doc").to_numpy(), block.column("version").to_numpy(),
                                       window, size, allowed))
        del values, allowed
        if sum(map(len, held)) >= PACKED:
            yield packed()
            held = []
    if held:
        yield packed()


def unpacked_stretches(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    parts = [unpack(data, ENTRY) for batch in batches for data in batch.column("entries").to_pylist()]
    return np.concatenate(parts or [np.zeros(0, ENTRY)])


def judge_stretches(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries that occur earlier as a whole, and first entries that share their anchor with other stretches."""
    if not len(found):
        return found, found
    found = found[np.lexsort((found["start"], found["version"], found["doc"], found["stretch"], found["anchor"]))]
    anchor = np.r_[True, found["anchor"][1:] != found["anchor"][:-1]]
    stretch = anchor | np.r_[True, found["stretch"][1:] != found["stretch"][:-1]]
    first = np.flatnonzero(stretch)[np.cumsum(stretch) - 1]
    earlier = np.zeros(len(found), bool)
    for name in ("doc", "version", "start"):
        earlier |= found[name] != found[name][first]
    shared = np.add.reduceat(stretch, np.flatnonzero(anchor))[np.cumsum(anchor) - 1] > 1
    return found[earlier], found[~earlier & shared]


def dense_ranks(values: np.ndarray) -> np.ndarray:
    """The place of each value among the distinct ones, in half the memory of the values."""
    order = np.argsort(values)
    ordered = values[order]
    ranks = np.empty(len(values), np.uint32)
    ranks[order] = np.cumsum(np.r_[False, ordered[1:] != ordered[:-1]][:len(values)], dtype=np.uint32)
    return ranks


def prefix_ranks(units: np.ndarray, window: int) -> list[tuple[int, np.ndarray]]:
    """For prefixes of 1, 2, 4, ... units, at most ``window``: the rank of each position's prefix among all of them."""
    ranks, size = [(1, dense_ranks(units))], 1
    while size * 2 <= window:
        pair = ranks[-1][1].astype(np.uint64) << np.uint64(32)
        pair[:-size] |= ranks[-1][1][size:]
        size *= 2
        ranks.append((size, dense_ranks(pair)))
    return ranks


def common_prefixes(ranks: list[tuple[int, np.ndarray]], left: np.ndarray, right: np.ndarray, window: int) -> np.ndarray:
    """How many units the suffixes at ``left`` and ``right`` share, up to ``window``."""
    shared, last = np.zeros(len(left), np.int64), len(ranks[0][1]) - 1
    for size, rank in reversed(ranks):
        same = rank[np.minimum(left + shared, last)] == rank[np.minimum(right + shared, last)]
        shared += size * (same & (np.maximum(left, right) + shared <= last))
    return np.minimum(shared, window)


def shared_with_smaller(position: np.ndarray, common: np.ndarray) -> np.ndarray:
    """What each suffix shares with the previous smaller position in suffix order (0 if there is none).

    ``common`` is what each suffix shares with the one before it.  The search skips blocks of 1, 2, 4, ... suffixes
    whose positions are all larger, then halves the first block that holds a smaller one.  It ends where nothing is
    shared any more.
    """
    lowest, shared = [position], [common]
    while len(lowest[-1]) > 1:
        even = len(lowest[-1]) // 2 * 2  # a block without a partner is never a whole block to the left of a suffix
        lowest.append(np.minimum(lowest[-1][:even:2], lowest[-1][1:even:2]))
        shared.append(np.minimum(shared[-1][:even:2], shared[-1][1:even:2]))
    found = np.zeros(len(position), common.dtype)
    entry = np.flatnonzero(common > 0)
    end, reach = entry.copy(), common[entry]  # blocks before ``end`` are left; ``reach`` is shared with the last of them
    for level in range(len(lowest)):
        odd = np.flatnonzero(end & 1)
        block = end[odd] - 1
        smaller = lowest[level][block] < position[entry[odd]]
        inside, at, length = entry[odd[smaller]], block[smaller], reach[odd[smaller]]
        for below in range(level - 1, -1, -1):
            at = 2 * at + 1
            skipped = lowest[below][at] >= position[inside]
            length = np.where(skipped, np.minimum(length, shared[below][at]), length)
            at = at - skipped
        found[inside] = length
        passed = odd[~smaller]
        reach[passed] = np.minimum(reach[passed], shared[level][block[~smaller]])
        open_ = reach > 0
        open_[odd[smaller]] = False
        entry, end, reach = entry[open_], end[open_] >> 1, reach[open_]
        entry, end, reach = entry[end > 0], end[end > 0], reach[end > 0]
    return found


def previous_factors(units: np.ndarray, starts: np.ndarray, docs: np.ndarray, places: np.ndarray,
                     window: int) -> np.ndarray:
    """The longest previous factor at each start: how many units from there on also stand at an earlier position.

    Lengths are counted up to ``window``.  The suffixes are put in order, and each is compared with the previous and the
    next one of smaller position: no other earlier suffix shares more with it.  Equal positions are not earlier.
    """
    ranks = prefix_ranks(units, window)
    size, rank = ranks[-1]
    position = (docs.astype(np.int64) << 32) | places
    order = np.lexsort((position, rank[starts + window - size], rank[starts]))
    starts, position = starts[order], position[order]
    common = np.zeros(len(order), np.int64)
    common[1:] = common_prefixes(ranks, starts[:-1], starts[1:], window)
    before = shared_with_smaller(position, common)
    after = shared_with_smaller(position[::-1], np.r_[0, common[:0:-1]])[::-1]
    factors = np.zeros(len(order), np.int64)
    factors[order] = np.maximum(before, after)
    return factors


def numbered(docs: np.ndarray, versions: np.ndarray) -> np.ndarray:
    """Numbers that order rows by document, then by version; equal ones have one number."""
    order = np.lexsort((versions, docs))
    docs, versions = docs[order], versions[order]
    number = np.zeros(len(order), np.int64)
    number[order[1:]] = np.cumsum((docs[1:] != docs[:-1]) | (versions[1:] != versions[:-1]))
    return number


def runs(docs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join neighbouring places of a document to (document, start, length)."""
    order = np.lexsort((places, docs))
    docs, places = docs[order], places[order]
    opens = np.flatnonzero(np.r_[len(docs) > 0, (docs[1:] != docs[:-1]) | (places[1:] != places[:-1] + 1)])
    return docs[opens], places[opens], np.diff(np.r_[opens, len(docs)])


def repeated_windows(docs: DataFrame, units: Units, window: int, size: int,
                     carried: bool = False, indexed: bool = False) -> tuple[DataFrame, DataFrame]:
    """Find the windows that also start earlier.

    ``units`` turns an array of texts into the 64-bit values of their units and each text's first unit.
    Returns the documents, partitioned by ``doc`` (the id, with null last) and ``version``, and for each of these
    with such windows their runs: an array of (start, length).  With ``carried``, the documents' other columns come
    along in a struct named ``rest``.  With ``indexed``, anchors are hits in an index of fixed blocks of ``size``
    units, so that only text around hits is compared; ``window`` must be at least ``2 * size - 1``.
    """
    if window - size + 1 > np.iinfo(ENTRY["length"]).max:
        raise ValueError(f"a window may have at most {size + np.iinfo(ENTRY['length']).max - 1} units here")
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rest = [F.struct(*[name for name in docs.columns if name != "text"]).alias("rest")] if carried else []
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(ordered_id().alias("doc"), F.xxhash64(text).alias("version"), text.alias("text"), *rest)

    def entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return find_stretches(batches, units, window, size, buckets, fine if indexed else 0)

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole, found in zip((True, False), judge_stretches(unpacked_stretches(batches))):
            for part in np.split(found, range(100_000, len(found), 100_000)):
                yield pa.record_batch([
                    pa.array(part["doc"]), pa.array(part["version"]), pa.array(part["start"].astype(np.int32)),
                    pa.array(part["length"].astype(np.int32)), pa.array(part["anchor"].astype(np.int64)),
                    pa.array(np.full(len(part), whole))], names=["doc", "version", "start", "length", "anchor", "whole"])

    fine = 4 * buckets  # every unit sends a probe, so the index has smaller buckets
    searched = docs.select("doc", "version", "text")
    if indexed:
        # Rows that share a key here may share their hits, as these only depend on the text around them.
        searched = searched.withColumn("key", F.when(F.col("doc") != NO_ID, F.col("doc")).otherwise(F.col("version")))
        hits = block_hits(searched.select(F.col("key").alias("doc"), "text"), units, size, fine)
        searched = searched.join(hits.withColumnRenamed("doc", "key").hint("shuffle_hash"), "key")
    judged = stored(searched.mapInArrow(entries, "bucket int, entries binary").repartition(buckets, "bucket")
                    .mapInArrow(judge, "doc long, version long, start int, length int, anchor long, whole boolean"), "stretches")

    docs = docs.repartition(buckets, "doc", "version")
    asked = (judged.where("NOT whole").groupBy("doc", "version")
             .agg(F.collect_list(F.struct("start", "length", "anchor")).alias("asked")))

    def stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, limit=SOUGHT_BYTES):
            block = block.filter(pa.compute.is_valid(block.column("asked")))
            if not block.num_rows:
                continue
            values, offsets = units(block.column("text"))
            lists = block.column("asked")
            count = np.diff(lists.offsets.to_numpy())
            start, length, anchor = (field.to_numpy() for field in lists.flatten().flatten())
            at = np.repeat(offsets[:-1], count) + start
            doc, version = (np.repeat(block.column(name).to_numpy(), count) for name in ("doc", "version"))
            body = [values[a:a + n + window - 1].tobytes() for a, n in zip(at.tolist(), length.tolist())]
            yield pa.record_batch([pa.array(anchor), pa.array(doc), pa.array(version), pa.array(start), pa.array(length),
                                   pa.array(body, pa.binary())],
                                  names=["anchor", "doc", "version", "start", "length", "body"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            units = text_bytes(table.column("body").chunk(0))[0].view(values_type)
            docs, versions, start, length = (table.column(name).to_numpy() for name in ("doc", "version", "start", "length"))
            number = numbered(docs, versions)
            row = np.zeros(number.max() + 1, np.int64)
            row[number] = np.arange(len(number))
            opens = np.cumsum(np.r_[0, length[:-1] + window - 1])
            within = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
            doc, place = np.repeat(number, length), np.repeat(start, length) + within
            found = previous_factors(units, np.repeat(opens, length) + within, doc, place, window) >= window
            doc, start, length = runs(doc[found], place[found])
            yield pa.record_batch([pa.array(docs[row[doc]]), pa.array(versions[row[doc]]), pa.array(start.astype(np.int32)),
                                   pa.array(length.astype(np.int32))], names=["doc", "version", "start", "length"])

    values_type = units(pa.array(["a"]))[0].dtype
    compared = (docs.join(asked.hint("shuffle_hash"), ["doc", "version"], "left")
                .mapInArrow(stretches, "anchor long, doc long, version long, start int, length int, body binary")
                .repartition(buckets, "anchor").sortWithinPartitions("anchor")
                .mapInArrow(compare, "doc long, version long, start int, length int"))
    repeated = (judged.where("whole").select("doc", "version", "start", "length").unionByName(compared)
                .groupBy("doc", "version").agg(F.collect_list(F.struct("start", "length")).alias("repeated")))
    return docs, repeated


def _whole_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join sorted batches to tables of about ``COMPARED_BYTES``, never cutting between rows of one anchor."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        while batch.num_rows:
            anchor = batch.column("anchor").to_numpy()
            size = sum(part.nbytes for part in held) + batch.nbytes
            if size < COMPARED_BYTES:
                held.append(batch)
                break
            last = held[-1].column("anchor")[-1].as_py() if held else anchor[0]
            cut = int(np.searchsorted(anchor, last, side="right"))  # the rest of the open group
            if cut == batch.num_rows:
                held.append(batch)
                break
            grown = int(cut + (batch.num_rows - cut) * max(0, COMPARED_BYTES - size + batch.nbytes) // batch.nbytes)
            if grown > cut:
                cut = int(np.searchsorted(anchor, anchor[min(grown, batch.num_rows - 1)]))
                cut = cut or int(np.searchsorted(anchor, anchor[0], side="right"))
            held.append(batch.slice(0, cut))
            batch = batch.slice(cut)
            yield _taken(held)
    if held:
        yield _taken(held)


def _taken(held: list[pa.RecordBatch]) -> pa.Table:
    """The batches as one table; the list is emptied, so that they are not kept beside it."""
    table = pa.Table.from_batches(held).combine_chunks()
    held.clear()
    return table


def covered(starts: np.ndarray, lengths: np.ndarray, window: int, total: int) -> np.ndarray:
    """Which of ``total`` units lie in a window of one of the runs of windows."""
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + lengths + window - 1, total), -1)
    return np.cumsum(change[:-1]) > 0
