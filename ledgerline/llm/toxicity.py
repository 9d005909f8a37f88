"""Toxicity of documents from a factorization machine over hashed terms.

A term is a lower-case word or the beginning of one, which also covers inflected and compound forms; terms are hashed
to a fixed number of slots.  Every slot has a weight and a short vector.  The weights of a document's terms add up, and
each pair of terms adds the product of its vectors.  So two terms can be toxic together, such as an insult and the
mention of a group, where neither is by itself.  The machine is fitted on Spark's driver to a bounded sample of labelled
documents, and only to slots that tell the labels apart: all other terms weigh nothing, so long texts gather no noise.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import text_blocks, text_bytes
from ledgerline.llm.hashing import Words, byte_values, scramble, span_hashes

SAMPLE_DOCUMENTS = 2_500  # labelled documents of either label that the machine is fitted to, at most
SAMPLE_CHARACTERS = 20_000  # longer texts are scored like all others, but not learned from
TOXIC_FROM = 0.7
SLOTS = 1 << 20
PREFIXES = (4, 5, 6)  # bytes
FACTORS = 4
CHOSEN_SLOTS = 4_096  # the most telling ones
TELLING_FROM = 4.0  # standard deviations between the labels

# Lower case for ASCII letters; other ASCII characters than letters and digits part words.
_FOLDED = np.array([b if b > 127 or chr(b).isalnum() else 0x20 for b in range(256)], np.uint8)
_FOLDED[ord("A"):ord("Z") + 1] += 32


def document_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text and slot of each word and word beginning, repeats included."""
    data, offsets = text_bytes(texts)
    plain = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(_FOLDED[data]))
    words = Words(plain)
    doc, values = np.repeat(np.arange(len(texts)), words.count), byte_values(words.data)
    found, owner = [words.hash], [doc]
    for size in PREFIXES:
        longer = np.flatnonzero(words.end - words.start > size)
        start = words.start[longer]
        found.append(scramble(span_hashes(values, start, start + size) + np.uint64(size)))
        owner.append(doc[longer])
    return np.concatenate(owner), (np.concatenate(found) % np.uint64(SLOTS)).astype(np.int64)


def _sums(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Sums of the rows between each two cuts."""
    total = np.zeros((len(values) + 1, *values.shape[1:]))
    np.cumsum(values, axis=0, out=total[1:])
    return total[cuts[1:]] - total[cuts[:-1]]


@dataclass
class Machine:
    """The chosen slots with a weight and a vector each, and the log-odds of a text that has none of them."""

    base: float
    slots: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def odds(self, term: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of toxic for texts whose terms are term[cuts[d]:cuts[d + 1]], and their sums of vectors."""
        both = _sums(self.vectors[term], cuts)
        alone = _sums(self.weights[term] - (self.vectors[term]**2).sum(1) / 2, cuts)
        return self.base + alone + (both**2).sum(1) / 2, both

    def terms(self, doc: np.ndarray, slot: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
        """The different chosen slots of each text as positions in ``slots``, and where each text's begin."""
        place = np.full(SLOTS, -1, np.int64)
        place[self.slots] = np.arange(len(self.slots))
        term = place[slot]
        pairs = np.unique(doc[term >= 0] * SLOTS + term[term >= 0])
        return pairs % SLOTS, np.searchsorted(pairs, np.arange(texts + 1) * SLOTS)


def telling_slots(slot: np.ndarray, owner: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """The slots whose share of documents differs most between the labels, if it differs clearly."""
    n = np.array([(toxic == 0).sum(), (toxic == 1).sum()])
    if not n.all():
        return np.zeros(0, np.int64)
    counts = np.stack([np.bincount(slot[toxic[owner] == label], minlength=SLOTS) for label in (0, 1)])
    share = counts.sum(0) / n.sum()
    spread = np.sqrt(np.maximum(share * (1 - share), 1 / n.sum()) * (1 / n).sum())
    distance = np.abs(counts[1] / n[1] - counts[0] / n[0]) / spread
    best = np.argsort(-distance, kind="stable")[:CHOSEN_SLOTS]
    return np.sort(best[distance[best] >= TELLING_FROM])


def fit_machine(slots: list[np.ndarray], toxic: np.ndarray, steps: int = 400, rate: float = 0.05,
                shrink: float = 0.00005) -> Machine:
    """Fit weights and vectors to the labels by gradient steps.  Without both labels every text scores alike.

    ``slots`` holds the different slots of each document.
    """
    owner = np.repeat(np.arange(len(slots)), [len(row) for row in slots])
    slot = np.concatenate([*slots, np.zeros(0, np.int64)]).astype(np.int64)
    share = (toxic.sum() + 0.5) / (len(toxic) + 1 if len(toxic) else 10)
    chosen = telling_slots(slot, owner, toxic)
    start = np.random.default_rng(11).normal(0, 0.02, (len(chosen), FACTORS))
    machine = Machine(float(np.log(share / (1 - share))), chosen, np.zeros(len(chosen)), start)
    if not len(chosen):
        return machine
    term, cuts = machine.terms(owner, slot, len(slots))
    doc = np.repeat(np.arange(len(slots)), np.diff(cuts))
    by_term = np.argsort(term, kind="stable")
    term_cuts = np.searchsorted(term[by_term], np.arange(len(chosen) + 1))
    values = np.c_[machine.weights, machine.vectors]
    mean, spread = np.zeros((len(chosen) + 1, 1 + FACTORS)), np.zeros((len(chosen) + 1, 1 + FACTORS))
    for step in range(1, steps + 1):
        odds, both = machine.odds(term, cuts)
        miss = (toxic - 1 / (1 + np.exp(-np.clip(odds, -50, 50)))) / len(toxic)
        slope = np.c_[miss[doc], miss[doc, None] * (both[doc] - machine.vectors[term])]
        slope = _sums(slope[by_term], term_cuts) - shrink * values
        slope = np.r_[slope, [[miss.sum(), *[0] * FACTORS]]]
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        move = rate * mean / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        values = values + move[:-1]
        machine = Machine(machine.base + float(move[-1, 0]), chosen, values[:, 0], values[:, 1:])
    return machine


def held_out():
    """Documents that no label is learned from: a third, by the checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def learn_machine(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> Machine:
    """Fit the machine to at most ``sample`` documents of either label outside the held-out third, chosen by a hash."""
    usable = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
              .where("doc_id IS NOT NULL").where(~held_out()))
    toxic, clean = (usable.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id")).limit(sample) for label in (1, 0))
    rows = (docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text").where(F.length("text") <= SAMPLE_CHARACTERS)
            .join(F.broadcast(toxic.union(clean)), "doc_id").select("toxic", "text"))

    def slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            doc, slot = document_slots(block.column("text"))
            pairs = np.unique(doc * SLOTS + slot)
            rows = np.split((pairs % SLOTS).astype("<i4"), np.searchsorted(pairs, np.arange(1, block.num_rows) * SLOTS))
            yield pa.record_batch([block.column("toxic"), pa.array([row.tobytes() for row in rows], pa.binary())],
                                  names=["toxic", "slots"])

    found = sorted(rows.mapInArrow(slots, "toxic int, slots binary").collect())
    return fit_machine([np.frombuffer(row.slots, "<i4") for row in found], np.array([row.toxic for row in found], int))


def score_documents(docs: DataFrame, machine: Machine) -> DataFrame:
    """Toxicity of each document from 0 to 1, and whether it counts as toxic.

    A null or empty text has no terms and gets the score of a text without any telling term.  A null id is never held
    out; repeated rows give a row each; columns other than doc_id and text are ignored.
    """
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            odds, _ = machine.odds(*machine.terms(*document_slots(block.column("text")), block.num_rows))
            found = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
            yield pa.record_batch([block.column("doc_id"), block.column("held_out"), pa.array(found),
                                   pa.array((found >= TOXIC_FROM).astype(np.int32))],
                                  names=["doc_id", "held_out", "score", "predicted"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out().alias("held_out"), "text")
            .mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int"))


def toxicity_query(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity scores for the documents table, learned from the labels table."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return score_documents(docs, learn_machine(docs, spark.read.parquet(f"{root}/labels.parquet")))
