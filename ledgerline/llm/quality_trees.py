"""Quality rules learned as gradient-boosted trees over document statistics.

A small booster fits trees to a bounded sample of labelled documents on Spark's driver.  The trees are flattened
into node arrays, which score a whole block of documents by array lookups.  For some statistics the direction is
fixed: more symbols or more repetition can never raise a document's score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import text_blocks
from ledgerline.llm.hashing import Words, byte_values, scramble, sliding, span_hashes

SAMPLE_DOCUMENTS = 20_000  # labelled documents that the trees are fitted to, at most
KEEP_FROM = 0.5  # estimated chance of being a good document

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# What the trees see, and how the score may change as it grows: -1 never up, 0 either way.
STATISTICS = {"log_words": 0, "word_length": 0, "symbols_per_word": -1, "repeated_lines": -1, "repeated_words": -1,
              "distinct_words": 0, "capitals": 0, "digits": 0, "marks": 0, "words_per_line": 0}


def _table(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(characters.encode(), np.uint8))


SYMBOLS, MARKS = _table("#*$%&|<>"), _table("!?;:@=+^~_\\/(){}[]")
CAPITALS, DIGITS = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _table("0123456789")


def span_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[ends] - total[starts]


def distinct(keys: np.ndarray, groups: np.ndarray, size: int) -> np.ndarray:
    """Number of different keys in each of ``size`` groups."""
    firsts = np.unique(keys ^ scramble(groups.astype(np.uint64)), return_index=True)[1]
    return np.bincount(groups[firsts], minlength=size)


def document_statistics(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each text the counts named in ``COUNTS``, and the statistics named in ``STATISTICS``."""
    words = Words(texts)
    data, offsets, size = words.data, words.offsets, len(texts)
    opens, closes = offsets[:-1], offsets[1:]
    doc = np.repeat(np.arange(size), words.count)
    characters = (data & 0xC0) != 0x80  # the first byte of each
    word_chars = np.bincount(doc, span_sums(characters, words.start, words.end), size).astype(np.int64)

    breaks = np.flatnonzero(data == 0x0A)
    line_start = np.sort(np.r_[opens, breaks + 1])
    line_doc = np.sort(np.r_[np.arange(size), np.searchsorted(offsets, breaks, side="right") - 1])
    last = np.r_[line_doc[1:] != line_doc[:-1], True][:len(line_doc)]
    line_end = np.where(last, closes[line_doc], np.r_[line_start[1:], 0][:len(line_doc)] - 1)
    filled = np.searchsorted(words.start, line_end) > np.searchsorted(words.start, line_start)
    lines = np.bincount(line_doc[filled], minlength=size)
    hashes = span_hashes(byte_values(data), line_start[filled], line_end[filled])
    repeated_lines = lines - distinct(hashes, line_doc[filled], size)

    fives = sliding(words.hash, 5)
    whole = np.flatnonzero(doc[:len(fives)] == doc[4:]) if len(fives) else np.zeros(0, np.int64)
    kind, count = np.unique(fives[whole] ^ scramble(doc[whole].astype(np.uint64)), return_inverse=True,
                            return_counts=True)[1:]
    change = np.zeros(len(doc) + 1, np.int64)
    found = whole[count[kind] > 1]
    change[found] += 1
    change[found + 5] -= 1
    repeated = np.bincount(doc[np.cumsum(change[:-1]) > 0], minlength=size)

    symbols = span_sums(SYMBOLS[data], opens, closes)
    counts = np.stack([words.count, word_chars, symbols, repeated_lines, repeated], 1)
    some, letters = np.maximum(words.count, 1), np.maximum(word_chars, 1)
    statistics = np.stack([
        np.log1p(words.count), word_chars / some, symbols / some, repeated_lines / np.maximum(lines, 1),
        repeated / some, distinct(words.hash, doc, size) / some, span_sums(CAPITALS[data], opens, closes) / letters,
        span_sums(DIGITS[data], opens, closes) / letters, span_sums(MARKS[data], opens, closes) / letters,
        words.count / np.maximum(lines, 1)], 1)
    return counts, statistics


@dataclass
class Trees:
    """All trees in one set of node arrays; a leaf leads to itself."""

    base: float
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def score(self, x: np.ndarray) -> np.ndarray:
        """Estimated chance that each row of statistics is a good document's."""
        node = np.tile(self.roots, (len(x), 1))
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            node = np.where(x[rows, self.feature[node]] > self.threshold[node], self.right[node], self.left[node])
        return 1 / (1 + np.exp(-self.base - self.value[node].sum(1)))


def fit_trees(x: np.ndarray, y: np.ndarray, directions: Iterable[int], trees: int = 40, depth: int = 3,
              rate: float = 0.2, bins: int = 64, smooth: float = 5.0) -> Trees:
    """Boost trees for logistic loss.  Without both labels there are none, and every row scores alike."""
    directions = list(directions)
    share = (y.sum() + 1) / (len(y) + 1)  # no labels: 1, nothing is rejected
    base = float(np.log(share / max(1 - share, 1e-6)))
    nodes: list[list[float]] = []
    roots = []
    if len(np.unique(y)) == 2:
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
        binned = np.stack([np.searchsorted(edge, column) for edge, column in zip(edges, x.T)], 1)
        margin = np.full(len(y), base)
        for _ in range(trees):
            chance = 1 / (1 + np.exp(-margin))
            slope, bend = y - chance, chance * (1 - chance)
            roots.append(len(nodes))
            nodes.append([])
            open_nodes = [(roots[-1], np.arange(len(y)), 0, -np.inf, np.inf)]
            while open_nodes:
                node, rows, level, low, high = open_nodes.pop()
                g, h = slope[rows].sum(), bend[rows].sum()
                value = float(np.clip(g / (h + smooth), low, high))
                best = (1e-3, None)
                for k, direction in enumerate(directions if level < depth else []):
                    gl = np.cumsum(np.bincount(binned[rows, k], slope[rows], len(edges[k]) + 1))[:-1]
                    hl = np.cumsum(np.bincount(binned[rows, k], bend[rows], len(edges[k]) + 1))[:-1]
                    if not len(gl):
                        continue
                    left, right = (np.clip(a / (b + smooth), low, high) for a, b in ((gl, hl), (g - gl, h - hl)))
                    gain = gl**2 / (hl + smooth) + (g - gl)**2 / (h - hl + smooth) - g**2 / (h + smooth)
                    gain[direction * (right - left) < 0] = 0
                    at = int(gain.argmax())
                    if gain[at] > best[0]:
                        best = (gain[at], (k, at, (left[at] + right[at]) / 2))
                if best[1] is None:
                    nodes[node] = [0, np.inf, node, node, rate * value]
                    margin[rows] += rate * value
                    continue
                k, at, middle = best[1]
                left, right = len(nodes), len(nodes) + 1
                nodes[node] = [k, edges[k][at], left, right, 0]
                nodes += [[], []]
                goes = binned[rows, k] > at
                sides = {0: [(low, high)] * 2, 1: [(low, middle), (middle, high)], -1: [(middle, high), (low, middle)]}
                for child, part, bounds in zip((left, right), (rows[~goes], rows[goes]), sides[directions[k]]):
                    open_nodes.append((child, part, level + 1, *bounds))
    columns = np.array(nodes or np.zeros((0, 5)), float).T
    feature, left, right = (columns[i].astype(np.int64) for i in (0, 2, 3))
    return Trees(base, np.array(roots, np.int64), feature, columns[1], left, right, columns[4], depth)


def learn_rules(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> Trees:
    """Fit the trees to at most ``sample`` labelled documents, chosen by a hash of their id.

    The bound also makes the chosen ids small enough to broadcast.  Null labels are left out.
    """
    chosen = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("good"))
              .dropna().orderBy(F.xxhash64("doc_id"), "good").limit(sample))

    def statistics(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            x = document_statistics(block.column("text"))[1]
            yield pa.record_batch([block.column("good"), pa.array(list(x), pa.list_(pa.float64()))], names=["good", "x"])

    rows = (docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("good", "text").mapInArrow(statistics, "good int, x array<double>").collect())
    x = np.array([row.x for row in rows], float).reshape(len(rows), len(STATISTICS))
    return fit_trees(x, np.array([row.good for row in rows], float), STATISTICS.values())


def _judge(block: pa.RecordBatch, trees: Trees) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Counts, failures of the fixed rules, scores and verdicts of a block."""
    counts, statistics = document_statistics(block.column("text"))
    failed = (counts[:, 0] < 10) | (100 * counts[:, 4] > 20 * counts[:, 0])
    score = trees.score(statistics)
    return counts, failed, score, ~failed & (score >= KEEP_FROM)


def rate_documents(docs: DataFrame, trees: Trees) -> DataFrame:
    """Counts, score and verdict of each document.

    Documents of under 10 words, or with over a fifth of their words in repeated runs of five, fail at once; the
    trees judge all others.  A null text has no words and fails; null ids and repeated rows give a row each;
    columns other than doc_id and text are ignored.
    """
    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            counts, failed, score, kept = _judge(block, trees)
            yield pa.record_batch([block.column("doc_id"), *map(pa.array, counts.T.astype(np.int64).copy()),
                                   pa.array(failed), pa.array(kept), pa.array(score)],
                                  names=["doc_id", *COUNTS, "base_failed", "kept", "score"])

    return docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text").mapInArrow(
        rate, f"doc_id long, {', '.join(f'{name} long' for name in COUNTS)}, base_failed boolean, kept boolean, score double")


def good_documents(docs: DataFrame, trees: Trees) -> DataFrame:
    """The documents that pass, with all their columns unchanged."""
    def select(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            yield block.filter(pa.array(_judge(block, trees)[3]))

    return docs.mapInArrow(select, docs.schema)


def quality_trees_query(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdicts for the documents table, learned from the labels table."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return rate_documents(docs, learn_rules(docs, spark.read.parquet(f"{root}/labels.parquet")))
