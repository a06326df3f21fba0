"""Jobs over a folder of tables (``documents``, ``pages``, ``embeddings``, ``benchmark``, ``labels``).

Each takes a session and the folder and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import archives, bpe, decontamination, extraction, language_model, licences, pieces, ranking, set_join, sharding, toxicity, vector_links
from tripmart.session import checkpoint_root, read_table, scratch_dir

TOXIC_FROM = 0.3
SHARDS = 40


def _held_out(parts: int):
    """One part in ``parts`` of the documents, by a checksum of the id, is never learnt from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 2


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of toxicity of every document; a quarter of the labels is held out."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~_held_out(4))
    score = toxicity.scorer(toxicity.train(documents, labels))
    scored = documents.select("doc_id", _held_out(4).alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes that each cover a narrow range of language and length."""
    checkpoint_root(spark)
    dimensions = {"language": sharding.category(F.col("lang")), "length": sharding.magnitude(F.octet_length("text"))}
    rows = sharding.measured(read_table(spark, folder, "documents"), dimensions).checkpoint()
    placed = sharding.assign(rows, list(dimensions), SHARDS)
    return placed.select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def token_round_trip(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document with a byte-level vocabulary; counts and digests of both directions."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = read_table(spark, folder, "documents")
    return documents.select("doc_id", bpe.round_trip(path)(F.col("text")).alias("trip")).select("doc_id", "trip.*")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the item and how many of its numbers, names and units changed."""
    return decontamination.leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives, then read all records back through the index."""
    root = scratch_dir(spark, "archives")
    index = archives.write(read_table(spark, folder, "pages"), root)
    return archives.read(index, root, payloads=False).select(F.col("page").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    checkpoint_root(spark)
    return extraction.extract(read_table(spark, folder, "pages"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under the hidden Markov model; a seventh is never learnt from."""
    scratch = scratch_dir(spark, "language-model")
    scored = language_model.score(read_table(spark, folder, "documents"), ~_held_out(7), scratch)
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's component under links of 90 % shared three-word shingles."""
    return set_join.join(read_table(spark, folder, "documents"), scratch_dir(spark, "set-join"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links, component and representative of every embedding, at a cosine of 0.98 within its label."""
    checkpoint_root(spark)
    return vector_links.link(read_table(spark, folder, "embeddings"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents state, as the whole text or in a line of its own."""
    return licences.find(read_table(spark, folder, "documents"), licences.notices(spark))


def piece_round_trip(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Encode and decode every document with a sentencepiece vocabulary; counts and digests of both directions."""
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = read_table(spark, folder, "documents")
    return documents.select("doc_id", pieces.round_trip(path)(F.col("text")).alias("trip")).select("doc_id", "trip.*")


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that answer each benchmark item best, by shared terms."""
    return ranking.rank(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), scratch_dir(spark, "ranking"))
