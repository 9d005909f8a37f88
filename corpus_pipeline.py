"""From raw documents to token ids for training, stage by stage.

Each stage takes the documents that the one before it kept, and returns them with the same columns; the last adds
token ids.  Between stages the documents are stored as Parquet under the shared work folder.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import piece_codec, prob_minhash, quality_trees, suffix_dedup, template_leaks
from ledgerline.llm.common import BATCH_BYTES, BATCH_SETTING, stored

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """The stage, with its rows handed to Python in small batches, wherever its result is written.

    A result is computed when it is read, so the setting stays with the session.
    """
    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
        return stage(spark, docs, root)

    return run_stage


@in_small_batches
def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return quality_trees.good_documents(docs, quality_trees.learn_rules(docs, labels))


@in_small_batches
def keep_first_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return prob_minhash.first_documents(docs)


@in_small_batches
def cut_repeated_strings(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut strings that repeat earlier text out of the documents."""
    return suffix_dedup.remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return template_leaks.without_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


@in_small_batches
def encode_pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add token ids, and the text that they decode to."""
    return piece_codec.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_first_of_near_duplicates),
    ("repeated strings", cut_repeated_strings),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table in ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
