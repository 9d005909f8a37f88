"""SentencePiece ids of whole documents and the texts they decode to.

In a vocabulary where no piece goes on past a white-space marker, a marked word is segmented alike
wherever it stands.  So each block of documents gets a table of its distinct marked words: each is
encoded and decoded once by the library, and ids and texts are joined back by position.  A corpus-wide
table would shuffle every word of every document; the table of a block needs no shuffle.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerline.llm.common import text_blocks

MARK = "▁"  # SentencePiece writes a space as this character
MARKED_WORD = re.compile(" ( *[^ ]*)")

# Distinct words that a Python worker remembers between blocks.
REMEMBERED_WORDS = 700_000


class WordTable(dict):
    """For each marked word: its ids as little-endian 32-bit integers, and the text that they decode to."""

    def __init__(self, path: str):
        super().__init__()
        import sentencepiece
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.whole = any(re.search(f"[^{MARK}]{MARK}", piece) for piece in pieces)
        if self.model.encode("a  b ") != self.model.encode("a") + self.model.encode(" b") + [self._space()]:
            self.whole = True  # white space is changed before pieces are found
        self.start, self.end = (np.array([i], "<u4").tobytes() if i >= 0 else b""
                                for i in (self.model.bos_id(), self.model.eos_id()))

    def _space(self) -> int:
        return self.model.piece_to_id(MARK)

    def words(self, text: str) -> list[str]:
        """Marked words without their first marker, which the library adds itself."""
        if MARK in text:
            text = text.replace(MARK, " ")
        if "  " in text or text[:1] == " " or text[-1:] == " ":
            return MARKED_WORD.findall(" " + text)
        return text.split(" ")

    def learn(self, words: Iterable[str]) -> None:
        new = [word for word in set(words) if word not in self]
        ids = [found if word else [self._space()] for word, found in zip(new, self.model.encode(new, num_threads=1))]
        for word, found, text in zip(new, ids, self.model.decode(ids, num_threads=1) if ids else []):
            self[word] = struct.pack(f"<{len(found)}I", *found), text

    def code(self, texts: list[str]) -> list[tuple[bytes, str]]:
        """Ids with begin and end ids, and the decoded text, of each text."""
        if self.whole:
            ids = self.model.encode(texts, num_threads=1)
            return [(self.start + np.array(i, "<u4").tobytes() + self.end, self.model.decode(i)) for i in ids]
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        words = [self.words(text) if text else [] for text in texts]
        self.learn(word for found in words for word in found)
        out = []
        for found in words:
            rows = list(map(self.__getitem__, found))
            out.append((self.start + b"".join([row[0] for row in rows]) + self.end, " ".join([row[1] for row in rows])))
        return out


@functools.lru_cache(maxsize=2)
def word_table(path: str) -> WordTable:
    return WordTable(path)


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """The documents' columns with ``ids`` (array of int) and ``decoded`` (string) added.

    ``model`` is the path of a SentencePiece model that every executor can read.  A null or empty text
    gives the begin and end ids and an empty decoded text.  Columns named ids or decoded are replaced.
    """
    return _coded(docs.drop("ids", "decoded"), model, "ids array<int>, decoded string",
                  lambda ids, text: (np.frombuffer(ids, "<i4"), text))


def digest_documents(docs: DataFrame, model: str) -> DataFrame:
    """Number of ids of each document, and SHA-256 digests of the ids and of the decoded text.

    Nulls and empty texts are as in ``encode_documents``; a null doc_id stays null, repeated rows give a
    row each, and columns other than doc_id and text are ignored.
    """
    docs = docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text")
    added = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return _coded(docs, model, added, lambda ids, text: (
        len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(text.encode()).hexdigest()), drop="text")


def _coded(docs: DataFrame, model: str, added: str, row, drop: str = "") -> DataFrame:
    """Run the codec over each block and add the columns that ``row`` makes of ids and text."""
    new = StructType.fromDDL(added)
    kept = [field for field in docs.schema if field.name != drop]
    schema = StructType(kept + new.fields)

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(model)
        types = {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}
        for block in text_blocks(batches):
            rows = [row(*coded) for coded in table.code([text or "" for text in block.column("text").to_pylist()])]
            columns = [pa.array(list(values), types[field.dataType.simpleString()])
                       for field, values in zip(new.fields, zip(*rows))]
            yield pa.record_batch([block.column(field.name) for field in kept] + columns, names=schema.names)

    return docs.mapInArrow(code, schema)


def piece_codec_query(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Ids and decoded texts of the documents table under the 32,000-piece vocabulary, as digests."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return digest_documents(spark.read.parquet(f"{root}/documents.parquet"), model)
