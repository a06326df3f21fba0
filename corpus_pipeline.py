"""Prepares a document collection for training a language model.

Stages run in order, each on all that the one before kept. Each takes the session, the documents and the folder
of tables, and returns the documents it keeps with their columns; the last returns the encoded collection.

1. Toxic documents go.
2. Of each group of near copies, the document with the smallest id stays.
3. Documents that hold benchmark passages go.
4. The rest is encoded for the model.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import bpe, decontamination, set_join, toxicity
from tripmart.operators.broadcast import bounded_broadcast
from tripmart.session import checkpoint_root, read_table, scratch_dir
from tripmart.sinks.files import arrow_batch_rows

TOXIC_FROM = 0.5
SHINGLE_WORDS = 5
NEAR_COPY_PERCENT = 80
REMOVED_TO_BROADCAST = 2_000_000
SEARCHED_AT_ONCE = 500  # texts handed to Python together, as a batch is held in full on both sides


def _without(documents: DataFrame, removed: DataFrame) -> DataFrame:
    """Documents whose id is not in ``removed``; texts stay where they are unless the list is very long."""
    return documents.join(bounded_broadcast(removed.checkpoint(), REMOVED_TO_BROADCAST), "doc_id", "left_anti").select(documents.columns)


def drop_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    model = toxicity.train(documents, read_table(spark, folder, "labels"))
    return documents.where(toxicity.scorer(model)(F.col("text")) < TOXIC_FROM)


def drop_near_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    groups = set_join.join(documents, scratch_dir(spark, "near-copies"), NEAR_COPY_PERCENT, SHINGLE_WORDS)
    return _without(documents, groups.where("component_id != doc_id").select("doc_id"))


def drop_leaked(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    checkpoint_root(spark)
    with arrow_batch_rows(spark, SEARCHED_AT_ONCE):
        return _without(documents, decontamination.leaks(documents, read_table(spark, folder, "benchmark")).select("doc_id").distinct())


def encode(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return documents.withColumn("token_ids", bpe.encoder(tokenizer)(F.col("text")))


STAGES = [("toxicity", drop_toxic), ("near copies", drop_near_copies), ("benchmark leaks", drop_leaked), ("token ids", encode)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written as Parquet and read by the next stage."""
    documents, scratch = read_table(spark, folder, "documents"), scratch_dir(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, documents, folder).write.parquet(f"{scratch}/{place}")
        documents = spark.read.parquet(f"{scratch}/{place}")
    return documents
