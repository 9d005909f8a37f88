"""Phrases of two and three words that occur together far more often than their parts would by chance.

Texts are split to pieces at punctuation and line ends, and every piece to words.  Each task indexes its texts in shards:
word ids in suffix order, the word before each suffix, and the mapping from there to the longer suffix's place (an
FM-index).  An interval of suffixes stands for a phrase.  Extending all intervals by the words before them gives all
longer phrases with their counts, and the suffix order gives the words after.  Counts are summed over the shards.

A phrase cannot be more frequent than its parts.  So words come first, then pairs of frequent words, then triples of
frequent pairs.  What is frequent reaches the tasks as a bit set of fixed size: at any size of input it may let some rare
phrases through, which the sums drop, but never hides a frequent one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import stored, text_blocks, text_bytes
from ledgerline.llm.hashing import Words, scramble

LEAST_COUNT = 10
COVERED_PERCENT = 50  # a pair is dropped if a triple around it has at least this share of its occurrences
TOP_PHRASES = 2_000  # for each language
SHARD_WORDS = 500_000  # bounds a worker's memory
FILTER_BITS = 1 << 26  # 8 MB

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[ord("A"):ord("Z") + 1] += 32
_FOLDED[np.frombuffer(b".,;:!?\n\v\f\r", np.uint8)] = 0x0A
_FOLDED[0x09] = 0x20


class PieceWords:
    """The words of a block of texts: a key of language and word for each, and whether a piece begins there."""

    def __init__(self, block: pa.RecordBatch):
        data, offsets = text_bytes(block.column("text"))
        data = _FOLDED[data]
        words = Words(pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)))
        doc = np.repeat(np.arange(block.num_rows), words.count)
        piece = np.cumsum(data == 0x0A)[words.start] + doc if len(data) else doc
        self.opens = np.r_[len(doc) > 0, piece[1:] != piece[:-1]][:len(doc)]
        langs = block.column("lang").dictionary_encode()
        marks = np.array([int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest()) for lang in
                          langs.dictionary.to_pylist()], np.uint64)
        self.lang = langs.indices.to_numpy(zero_copy_only=False)[doc]
        self.langs = langs.dictionary
        self.key = scramble(words.hash ^ marks[self.lang]).view(np.int64) if len(doc) else np.zeros(0, np.int64)
        self._words = words

    def texts(self, chosen: np.ndarray) -> pa.Array:
        start, size = self._words.start[chosen], (self._words.end - self._words.start)[chosen]
        offsets = np.r_[0, np.cumsum(size)]
        at = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], size)
        return pa.LargeStringArray.from_buffers(len(chosen), pa.py_buffer(offsets), pa.py_buffer(self._words.data[at]))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        words = PieceWords(block)
        key, first, count = np.unique(words.key, return_index=True, return_counts=True)
        yield pa.record_batch([words.langs.take(pa.array(words.lang[first])), words.texts(first).cast(pa.string()),
                               pa.array(key), pa.array(count)], names=["lang", "word", "key", "count"])


class WordIndex:
    """An FM-index over word ids in which phrases of up to ``depth`` words can be counted.

    ``ids`` are the words, with 0 where no phrase goes on.  ``before`` holds the word before each suffix, and
    ``longer[i]`` the shorter suffix that suffix i extends.  Suffixes are sorted by their first depth - 1 words, all that
    intervals of such phrases need.
    """

    def __init__(self, ids: np.ndarray, depth: int):
        rank = ids
        for _ in range(depth - 2):
            rank = rank.astype(np.int64) * (int(ids.max(initial=0)) + 1) + np.roll(ids, -1)
        order = np.argsort(rank, kind="stable")
        self.first = ids[order]
        self.before = ids[order - 1]
        self.longer = np.argsort(self.before, kind="stable")

    def extend(self, interval: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Extend all intervals to the left at once; ``interval`` has the number of each suffix's, or -1.

        Returns the new intervals: the word put before, the old interval, and where the new one starts and ends.
        """
        word, old = self.before[self.longer], interval[self.longer]
        starts = np.flatnonzero(np.r_[len(word) > 0, (word[1:] != word[:-1]) | (old[1:] != old[:-1])])
        ends = np.r_[starts[1:], len(word)][:len(starts)]
        real = (word[starts] > 0) & (old[starts] >= 0)
        starts, ends = starts[real], ends[real]
        return word[starts], old[starts], starts, ends


def _pair_key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first ^ (second >> 7)


def frequent_bits(keys: DataFrame) -> bytes:
    """A bit set of fixed size with the keys' places set; only these ``FILTER_BITS`` bits leave the cluster."""
    place = F.pmod(F.col("key"), F.lit(FILTER_BITS)) + 1
    rows = (keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    found = bytearray(FILTER_BITS // 8)
    for part, bits in rows:
        found[(part - 1) * len(bits):part * len(bits)] = bits
    return bytes(found)


def _has(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys % FILTER_BITS
    return (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def _shards(batches: Iterable[pa.RecordBatch], words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word keys, and the texts as ids (positions in the keys) with 0 before each piece and for each rare word."""
    parts, size = [], 0

    def shard() -> tuple[np.ndarray, np.ndarray]:
        keys, ids = np.unique(np.concatenate([[0], *parts, [0]]), return_inverse=True)
        zero = int(np.searchsorted(keys, 0))
        ids = np.where(ids == zero, 0, ids + (ids < zero))  # the key 0 comes first, the others keep their order
        return np.r_[0, np.delete(keys, zero)], ids.astype(np.int32)

    for block in text_blocks(batches):
        found = PieceWords(block)
        text = np.zeros(len(found.key) + int(found.opens.sum()), np.int64)
        text[np.arange(len(found.key)) + np.cumsum(found.opens)] = np.where(_has(words, found.key), found.key, 0)
        gap = text == 0
        text = text[~gap | np.r_[True, ~gap[:-1]]] if len(text) else text  # one gap is as good as several
        parts.append(text)
        size += len(text)
        if size >= SHARD_WORDS:
            yield shard()
            parts, size = [], 0
    if size:
        yield shard()


def _count_pairs(words: bytes) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, ids in _shards(batches, np.frombuffer(words, np.uint8)):
            index = WordIndex(ids, 2)
            first, second, start, end = index.extend(np.where(index.first > 0, index.first, -1))
            yield pa.record_batch([pa.array(keys[first]), pa.array(keys[second]), pa.array(end - start)],
                                  names=["first", "second", "count"])
    return count


def _count_triples(words: bytes, pairs: bytes) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = np.frombuffer(pairs, np.uint8)
        for keys, ids in _shards(batches, np.frombuffer(words, np.uint8)):
            index = WordIndex(ids, 3)
            second, third, start, end = index.extend(np.where(index.first > 0, index.first, -1))
            often = np.flatnonzero(_has(frequent, _pair_key(keys[second], keys[third])))
            second, third, start, end = second[often], third[often], start[often], end[often]
            change = np.zeros(len(ids) + 1, np.int64)
            change[start] += np.arange(1, len(start) + 1)
            change[end] -= np.arange(1, len(start) + 1)
            first, pair, start, end = index.extend(np.cumsum(change[:-1]) - 1)
            often = _has(frequent, _pair_key(keys[first], keys[second[pair]]))
            first, pair, size = first[often], pair[often], (end - start)[often]
            yield pa.record_batch([pa.array(keys[first]), pa.array(keys[second[pair]]), pa.array(keys[third[pair]]),
                                   pa.array(size)], names=["first", "second", "third", "count"])
    return count


def mine_phrases(docs: DataFrame, top: int = TOP_PHRASES) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Words are runs of characters other than space and tab, lower-cased for A-Z, within pieces that end at ``.,;:!?`` and
    line ends.  A phrase of two or three words occurs ``a`` times, at least ten.  Cut in two, its parts occur ``l`` and
    ``r`` times, and it scores floor(1000000 * a * a / (l * r)); the cut of lowest score counts, the first of equal ones.
    ``n`` is the language's number of words.  A pair of which at least half the occurrences stand in one and the same
    triple of ten or more is left out.  Phrases rank by score, then ``a``, both descending, then by their UTF-8 bytes.

    A null language is ``und``; null and empty texts have no words; repeated rows count as often as they occur; columns
    other than text and lang are ignored.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    counted = stored(texts.mapInArrow(_count_words, "lang string, word string, key long, count long")
                     .groupBy("lang", "word", "key").agg(F.sum("count").alias("count")), "word-counts")
    totals = counted.groupBy("lang").agg(F.sum("count").alias("n"))
    words = stored(counted.where(F.col("count") >= LEAST_COUNT), "frequent-words")
    word_bits = frequent_bits(words)

    def frequent(found: DataFrame, *parts: str) -> DataFrame:
        return stored(found.groupBy(*parts).agg(F.sum("count").alias("a")).where(F.col("a") >= LEAST_COUNT), "frequent-phrases")

    pairs = frequent(texts.mapInArrow(_count_pairs(word_bits), "first long, second long, count long"), "first", "second")
    pair_bits = frequent_bits(pairs.select(F.expr("first ^ shiftright(second, 7)").alias("key")))
    triples = frequent(texts.mapInArrow(_count_triples(word_bits, pair_bits), "first long, second long, third long, count long"),
                       "first", "second", "third")

    covered = (triples.select("first", "second", "a").union(triples.select("second", "third", "a"))
               .groupBy("first", "second").agg(F.max("a").alias("longer")))
    alone = (pairs.join(covered, ["first", "second"], "left")
             .where(f"longer IS NULL OR 100 * longer < {COVERED_PERCENT} * a").drop("longer"))

    def word(name: str, *more: str) -> DataFrame:
        return words.select(F.col("key").alias(name), F.col("word").alias(f"{name}_word"), F.col("count").alias(f"{name}_count"),
                            *more)

    def score(left: str, right: str) -> str:
        a, left, right = (f"CAST({name} AS DECIMAL(15, 0))" for name in ("a", left, right))
        return f"(1000000 * {a} * {a}) DIV ({left} * {right})"

    of_two = (alone.join(word("first", "lang"), "first").join(word("second"), "second")
              .select("lang", F.concat_ws(" ", "first_word", "second_word").alias("phrase"), "a",
                      F.col("first_count").alias("l"), F.col("second_count").alias("r"))
              .withColumn("score", F.expr(score("l", "r"))))
    begins = pairs.withColumnRenamed("a", "begin_count")
    ends = pairs.select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("a").alias("end_count"))
    of_three = (triples.join(begins, ["first", "second"]).join(ends, ["second", "third"])
                .join(word("first", "lang"), "first").join(word("second"), "second").join(word("third"), "third")
                .withColumn("early", F.expr(score("first_count", "end_count")))
                .withColumn("late", F.expr(score("begin_count", "third_count")))
                .select("lang", F.concat_ws(" ", "first_word", "second_word", "third_word").alias("phrase"), "a",
                        F.expr("IF(early <= late, first_count, begin_count)").alias("l"),
                        F.expr("IF(early <= late, end_count, third_count)").alias("r"),
                        F.least("early", "late").alias("score")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (of_two.unionByName(of_three).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(F.broadcast(totals), "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def phrases_query(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of each language in the documents table."""
    return mine_phrases(spark.read.parquet(f"{root}/documents.parquet"))
