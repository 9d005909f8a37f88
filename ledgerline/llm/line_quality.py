"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its own statistics and those of the lines next to it speak for either label, and
neighbouring lines tend to agree.  Forward and backward messages give each line's chance of being good.  The
mean over lines, weighted by length, tells the document's quality; a logistic curve turns it into the chance that
the document is good, as bad documents also have some good lines.  The field is fitted on Spark's driver to a
bounded sample of labelled documents, whose lines all take the document's label.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import text_blocks
from ledgerline.llm.hashing import Words
from ledgerline.llm.quality_trees import CAPITALS, DIGITS, MARKS, SYMBOLS, distinct, span_sums

SAMPLE_DOCUMENTS = 4_000  # labelled documents that the field is fitted to, at most
SAMPLE_CHARACTERS = 20_000  # longer texts are scored like all others, but not learned from
GOOD_FROM = 0.3
LINE_STATISTICS = 8


@dataclass
class Lines:
    """The lines of a block of texts; lines first[d]:first[d + 1] are those of text ``d``."""

    first: np.ndarray
    weight: np.ndarray
    features: np.ndarray


def line_features(texts: pa.Array) -> Lines:
    """Statistics of each line and of the lines before and after it.  An empty text has one empty line."""
    words = Words(texts)
    data, offsets = words.data, words.offsets
    breaks = np.flatnonzero(data == 0x0A)
    doc = np.sort(np.r_[np.arange(len(texts)), np.searchsorted(offsets, breaks, side="right") - 1])
    start = np.sort(np.r_[offsets[:-1], breaks + 1])
    first = np.searchsorted(doc, np.arange(len(texts) + 1))
    end = np.r_[start[1:] - 1, len(data)][:len(start)]
    end[first[1:] - 1] = offsets[1:]
    low, high = np.searchsorted(words.start, start), np.searchsorted(words.start, end)
    count, length = high - low, end - start
    line = np.repeat(np.arange(len(start)), count)
    some, size = np.maximum(count, 1), np.maximum(length, 1)
    own = np.stack([
        np.log1p(length) / 4, length / some / 10, span_sums(SYMBOLS[data], start, end) / some,
        span_sums(MARKS[data], start, end) / some, 3 * span_sums(CAPITALS[data], start, end) / size,
        5 * span_sums(DIGITS[data], start, end) / size, distinct(words.hash, line, len(start)) / some,
        count == 0], 1).clip(0, 4)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first[:-1]], after[first[1:] - 1] = 0, 0
    return Lines(first, length + 1.0, np.hstack([own, before, after, np.ones((len(own), 1))]))


@dataclass
class Field:
    """Weights for a line being good, of each pair of labels of neighbours (row: the first line's), and of the
    share of good lines for the document being good."""

    weights: np.ndarray
    pairs: np.ndarray
    curve: np.ndarray

    def messages(self, lines: Lines) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-odds of good for each line: by itself, by it and all before, and by all after.

        Step t handles line t of every text at once.
        """
        own = lines.features @ self.weights
        count = np.diff(lines.first)
        order = np.argsort(-count, kind="stable")
        first, count = lines.first[:-1][order], count[order]
        live = np.searchsorted(-count, -np.arange(count[0] if len(count) else 0))
        (bb, bg), (gb, gg) = self.pairs
        forward, backward = own.copy(), np.zeros_like(own)
        for t, n in enumerate(live[1:], 1):
            at = first[:n] + t
            odds = forward[at - 1]
            forward[at] += np.logaddexp(gg + odds, bg) - np.logaddexp(gb + odds, bb)
        for t in range(len(live) - 2, -1, -1):
            at = first[:live[t + 1]] + t
            odds = own[at + 1] + backward[at + 1]
            backward[at] = np.logaddexp(gg + odds, gb) - np.logaddexp(bg + odds, bb)
        return own, forward, backward

    def good_share(self, lines: Lines) -> np.ndarray:
        """Length-weighted mean chance of a good line for each text."""
        _, forward, backward = self.messages(lines)
        good = lines.weight / (1 + np.exp(-np.clip(forward + backward, -50, 50)))
        return np.add.reduceat(good, lines.first[:-1]) / np.add.reduceat(lines.weight, lines.first[:-1])

    def score(self, lines: Lines) -> np.ndarray:
        """Chance that each text is good."""
        return 1 / (1 + np.exp(-self.curve[0] - self.curve[1] * self.good_share(lines)))


def fit_field(lines: Lines, good: np.ndarray, steps: int = 150, rate: float = 0.1, shrink: float = 0.002) -> Field:
    """Maximise the likelihood of the labels, each document counting alike, by gradient steps."""
    field = Field(np.zeros(lines.features.shape[1]), np.zeros((2, 2)), np.zeros(2))
    if not len(good):
        return field
    count = np.diff(lines.first)
    label, share = np.repeat(good, count), np.repeat(1 / count / len(good), count)
    follows = np.ones(len(label), bool)
    follows[lines.first[:-1]] = False
    later = np.flatnonzero(follows)
    mean, spread = np.zeros(len(field.weights) + 4), np.zeros(len(field.weights) + 4)
    for step in range(1, steps + 1):
        own, forward, backward = field.messages(lines)
        chance = 1 / (1 + np.exp(-np.clip(forward + backward, -50, 50)))
        slope = lines.features.T @ ((label - chance) * share)
        after = own[later] + backward[later]
        logits = np.stack([field.pairs[i, j] + i * forward[later - 1] + j * after for i in (0, 1) for j in (0, 1)])
        joint = np.exp(logits - np.logaddexp.reduce(logits, axis=0))
        seen = np.stack([(label[later] == i) & (label[later - 1] == i) if i == j else np.zeros(len(later), bool)
                         for i in (0, 1) for j in (0, 1)])
        slope = np.r_[slope, ((seen - joint) * share[later]).sum(1)]
        slope -= shrink * np.r_[field.weights, field.pairs.ravel()]
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        move = rate * mean / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        field = Field(field.weights + move[:-4], field.pairs + move[-4:].reshape(2, 2), field.curve)
    return fit_curve(field, lines, good)


def fit_curve(field: Field, lines: Lines, good: np.ndarray, ridge: float = 0.1) -> Field:
    """Logistic regression of the documents' labels on their share of good lines, by Newton's method."""
    x, curve = np.stack([np.ones(len(good)), field.good_share(lines)], 1), np.zeros(2)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-x @ curve))
        bend = x.T @ (x * (chance * (1 - chance))[:, None]) + ridge * np.eye(2)
        curve = curve + np.linalg.solve(bend, x.T @ (good - chance) - ridge * curve)
    return Field(field.weights, field.pairs, curve)


def held_out():
    """Documents that no label is learned from: a fifth, by the checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn_field(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> Field:
    """Fit the field to at most ``sample`` labelled documents outside the held-out fifth, chosen by a hash."""
    chosen = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("good"))
              .dropna().where(~held_out()).orderBy(F.xxhash64("doc_id"), "good").limit(sample))
    rows = (docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text")
            .where(F.length("text") <= SAMPLE_CHARACTERS).join(F.broadcast(chosen), "doc_id")
            .select("good", "text"))

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            lines = line_features(block.column("text"))
            parts = [(lines.weight[a:b].astype("<f4").tobytes(), lines.features[a:b].astype("<f4").tobytes())
                     for a, b in zip(lines.first[:-1], lines.first[1:])]
            yield pa.record_batch([block.column("good"), *(pa.array(list(part), pa.binary()) for part in zip(*parts))],
                                  names=["good", "weight", "features"])

    found = rows.mapInArrow(features, "good int, weight binary, features binary").collect()
    if not found:
        return fit_field(line_features(pa.array([], pa.string())), np.zeros(0))
    weight = [np.frombuffer(row.weight, "<f4") for row in found]
    matrix = np.frombuffer(b"".join(row.features for row in found), "<f4").reshape(-1, 3 * LINE_STATISTICS + 1)
    lines = Lines(np.cumsum([0, *map(len, weight)]), np.concatenate(weight), matrix.astype(float))
    return fit_field(lines, np.array([row.good for row in found], float))


def score_documents(docs: DataFrame, field: Field) -> DataFrame:
    """Quality of each document from 0 to 1, and whether it counts as good.

    A null or empty text is scored as one empty line.  A null id is never held out; repeated rows give a row
    each; columns other than doc_id and text are ignored.
    """
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            found = field.score(line_features(block.column("text")))
            yield pa.record_batch([block.column("doc_id"), block.column("held_out"), pa.array(found),
                                   pa.array((found >= GOOD_FROM).astype(np.int32))],
                                  names=["doc_id", "held_out", "score", "predicted"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out().alias("held_out"), "text")
            .mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int"))


def line_quality_query(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores for the documents table, learned from the labels table."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return score_documents(docs, learn_field(docs, spark.read.parquet(f"{root}/labels.parquet")))
