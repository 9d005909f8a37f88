"""Token counts of whole documents, without keeping any token.

Texts arrive in Arrow batches and are counted in blocks of equal size in bytes, so that a few
long documents do not make one block much heavier than the others.  A byte-level BPE never joins
a space to the character before it: a text can therefore be cut before every space that precedes
a visible character.  The pieces repeat a lot, so each distinct piece of a block is encoded once,
in one batch call, and only its length is kept.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.common import text_blocks

# A cut before " x" separates tokens in any text: white space joins only what follows it.
SAFE_CUT = re.compile(r"(?= \S)")

# Distinct pieces whose lengths a Python worker remembers between blocks.
REMEMBERED_PIECES = 1_000_000

COUNT_SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"


class PieceLengths(dict):
    """Token count by piece of text; missing pieces are encoded together."""

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker for each core
        if path.endswith(".model"):
            import sentencepiece
            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.encode, self.cuts = lambda texts: model.encode(texts, num_threads=1), False
        else:
            from tokenizers import Tokenizer
            model = Tokenizer.from_file(path)
            model.no_truncation()
            model.no_padding()
            self.encode = lambda texts: model.encode_batch_fast(texts, add_special_tokens=False)
            kind = type(model.pre_tokenizer).__name__
            self.cuts = kind == "ByteLevel" and model.normalizer is None and not model.pre_tokenizer.add_prefix_space

    def pieces(self, text: str) -> list[str]:
        """The text cut at safe boundaries; whole when the tokenizer gives no such guarantee."""
        return SAFE_CUT.split(text) if self.cuts else [text]

    def count(self, texts: list[str]) -> list[int]:
        cut = [self.pieces(text) for text in texts]
        if len(self) > REMEMBERED_PIECES or not self.cuts:
            self.clear()
        new = list({piece for pieces in cut for piece in pieces if piece not in self})
        self.update(zip(new, map(len, self.encode(new))))
        return [sum(map(self.__getitem__, pieces)) for pieces in cut]


@functools.lru_cache(maxsize=2)
def _lengths(path: str) -> PieceLengths:
    return PieceLengths(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of each document's whole text, and whether it has over ``limit`` tokens.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file or a SentencePiece model that every
    executor can read.  No begin, end or other special token is added; special strings inside a text
    count as the library counts them.  A null or empty text has 0 bytes and 0 tokens.  A null doc_id
    stays null, repeated rows are counted each, and columns other than doc_id and text are ignored.
    """
    def lengths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _lengths(tokenizer)
        for block in text_blocks(batches):
            texts = [text or "" for text in block.column("text").to_pylist()]
            tokens = table.count(texts)
            yield pa.record_batch([block.column("doc_id"), pa.array([len(t.encode()) for t in texts], pa.int64()),
                                   pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens], pa.bool_())],
                                  names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text").mapInArrow(lengths, COUNT_SCHEMA)


def token_counts_query(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of the documents table under the 50,257-token byte-level vocabulary."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"), tokenizer)
