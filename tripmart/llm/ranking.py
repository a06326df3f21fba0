"""Ranked lexical search: the best documents for each of many items, by exact integer scores.

1. Every document is read once. Only its length and its counts of terms that some item holds are written.
2. Document frequencies and lengths are summed over all documents.
3. Scores are matrix products: the weights of a tile of items, over the terms of that tile alone, times the
   impacts of these terms in a tile of documents. Weights and impacts are integers held in float64, and a
   product covers only as many terms as keep every sum below 2 ** 53, so all scores are exact.
4. Each task keeps the best documents per item, of equal scores those with the smallest ids, and Spark merges
   these short lists.

Terms are runs of ASCII letters and digits and of characters outside ASCII, after lower-casing A to Z. Null and
empty texts have none and are no documents for the statistics. Items without a term that occurs find nothing. Rows
with one item id are one item; repeated documents are ranked each for itself; documents without an id are left out.
Items are looked up in blocks of bounded size, with one pass over the documents for each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm import words
from tripmart.llm.components import in_parts
from tripmart.llm.decontamination import blocks

ITEMS_AT_ONCE = 64
DOCUMENTS_AT_ONCE = 1_024
TERMS_AT_ONCE = 4_096
MOST_IMPACT = 1_000_000


def _term_bytes() -> np.ndarray:
    """Each byte of a text as terms see it: a space for ASCII other than letters and digits, A to Z in lower case."""
    return np.array([byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in bytes(range(256)).lower()], dtype=np.uint8)


TERM_BYTES = _term_bytes()


def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(starts, codes, vocabulary) of the terms of each text, as ``words.encode`` gives them for words."""
    texts = pc.fill_null(texts.take(pa.array(np.arange(len(texts)))), "").cast(pa.large_string())
    data = TERM_BYTES[np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)]
    return words.encode(pa.LargeStringArray.from_buffers(len(texts), texts.buffers()[1], pa.py_buffer(data)), lower=False)


@dataclass(frozen=True)
class Items:
    """A block of items: ``terms[starts[i]:starts[i + 1]]`` are the places of item i's terms in ``vocabulary``."""

    ids: list[int | None]
    starts: np.ndarray
    terms: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, rows: pa.Table) -> Items:
        starts, codes, vocabulary = encode(rows["text"].combine_chunks())
        ids = list(dict.fromkeys(rows["item"].to_pylist()))
        place = {item: index for index, item in enumerate(ids)}
        owner = np.repeat(np.array([place[item] for item in rows["item"].to_pylist()], dtype=np.int64), np.diff(starts))
        own = np.unique(owner * max(1, len(vocabulary)) + codes)
        owner, terms = np.divmod(own, max(1, len(vocabulary)))
        return cls(ids, np.searchsorted(owner, np.arange(len(ids) + 1)), terms, vocabulary)


def _postings(items: Items):
    """Per document its id, its number of terms, and those that some item holds with their counts."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            starts, codes, vocabulary = encode(batch["text"])
            known = pc.fill_null(pc.index_in(vocabulary, value_set=items.vocabulary), -1).to_numpy(zero_copy_only=False).astype(np.int64)[codes]
            owner = np.repeat(np.arange(len(batch)), np.diff(starts))
            pairs, counts = np.unique((owner * max(1, len(items.vocabulary)) + known)[known >= 0], return_counts=True)
            owner, terms = np.divmod(pairs, max(1, len(items.vocabulary)))
            offsets = pa.array(np.searchsorted(owner, np.arange(len(batch) + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(values.astype(np.int32))) for values in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(np.diff(starts)), *lists], ["id", "n", "terms", "counts"])

    return read


@dataclass(frozen=True)
class Scorer:
    """Scores of a block of items; ``weights`` has one integer per term of their vocabulary."""

    items: Items
    weights: np.ndarray
    documents: int
    tokens: int

    def impacts(self, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What each occurrence count in a document of the given number of terms adds to a score, per unit of weight."""
        distinct, place = np.unique(lengths, return_inverse=True)
        damping = np.array([10 + 90 * int(length) * self.documents // self.tokens for length in distinct], dtype=np.int64)[place]
        return 1_000_000_000 * counts // (1_000 * counts + 8 * damping)

    def scores(self, first: int, last: int, owner: np.ndarray, terms: np.ndarray, impacts: np.ndarray, size: int) -> np.ndarray:
        """Scores of items ``first`` to ``last`` for ``size`` documents, given as (owner, term, impact) triples."""
        starts = self.items.starts
        own_terms = self.items.terms[starts[first] : starts[last]]
        own_items = np.repeat(np.arange(last - first), np.diff(starts[first : last + 1]))
        compact = np.intersect1d(own_terms, terms)
        total = np.zeros((last - first, size), dtype=np.int64)
        width = min(TERMS_AT_ONCE, (2**53 - 1) // (MOST_IMPACT * max(1, int(self.weights.max(initial=1)))))
        for begin in range(0, len(compact), width):
            part = compact[begin : begin + width]
            left, right = np.zeros((last - first, len(part))), np.zeros((len(part), size))
            for matrix, rows, wanted, values in ((left.T, own_terms, own_items, self.weights[own_terms]), (right, terms, owner, impacts)):
                place = np.minimum(np.searchsorted(part, rows), len(part) - 1)
                held = part[place] == rows
                matrix[place[held], wanted[held]] = values[held]
            total += (left @ right).astype(np.int64)
        return total


def _best(limit: int, items: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``limit`` highest scores of each item, of equal ones those with the smallest ids."""
    order = np.lexsort((ids, -scores, items))
    items, ids, scores = items[order], ids[order], scores[order]
    kept = np.arange(len(items)) - np.searchsorted(items, items) < limit
    return items[kept], ids[kept], scores[kept]


def _search(scorer, limit: int):
    """Each task's best documents per item; ``scorer`` is a broadcast ``Scorer``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = scorer.value
        count = len(own.items.ids)
        best = tuple(np.zeros(0, dtype=np.int64) for _ in range(3))
        for batch in in_parts(batches, DOCUMENTS_AT_ONCE):
            ids, lengths = batch["id"].to_numpy(), batch["n"].to_numpy()
            owner = np.repeat(np.arange(len(ids)), pc.list_value_length(batch["terms"]).to_numpy())
            terms, counts = (batch[column].flatten().to_numpy().astype(np.int64) for column in ("terms", "counts"))
            impacts = own.impacts(counts, lengths[owner])
            for first in range(0, count, ITEMS_AT_ONCE):
                last = min(first + ITEMS_AT_ONCE, count)
                scores = own.scores(first, last, owner, terms, impacts, len(ids))
                floor = np.partition(scores, -limit, axis=1)[:, -limit] if len(ids) > limit else np.zeros(last - first, dtype=np.int64)
                item, place = np.nonzero(scores >= np.maximum(floor, 1)[:, None])
                best = _best(limit, *map(np.concatenate, zip(best, (item + first, ids[place], scores[item, place]), strict=True)))
        names = pa.array([own.items.ids[item] for item in best[0]], pa.int64())
        yield pa.RecordBatch.from_arrays([names, pa.array(best[1]), pa.array(best[2])], ["item", "id", "score"])

    return search


def rank(documents: DataFrame, items: DataFrame, folder: str, limit: int = 10, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """(item, rank, id, score): up to ``limit`` documents with a score above 0 for each item.

    The counts of items' terms are written below ``folder``, which all executors must reach.
    """
    spark = documents.sparkSession
    texts = documents.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    part = F.pmod(F.xxhash64(item_column), F.lit(1 << 20))
    found = spark.createDataFrame([], "item long, id long, score long")
    for block, (low, high) in enumerate(blocks(items, item_column, item_text_column)):
        rows = items.where(part.between(low, high)).select(F.col(item_column).cast("long").alias("item"), F.col(item_text_column).alias("text"))
        held = Items.of(rows.toArrow())
        texts.mapInArrow(_postings(held), "id long, n long, terms array<int>, counts array<int>").where("n > 0").write.parquet(f"{folder}/terms-{block}")
        postings = spark.read.parquet(f"{folder}/terms-{block}")
        total = postings.agg(F.count("*").alias("documents"), F.sum("n").alias("tokens")).first()
        if not total["documents"]:
            continue
        weights = np.zeros(len(held.vocabulary), dtype=np.int64)
        for row in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weights[row["term"]] = math.floor(1000 * math.log((2 * total["documents"] + 2) / (2 * row["count"] + 1)))
        scorer = spark.sparkContext.broadcast(Scorer(held, weights, total["documents"], total["tokens"]))
        found = found.unionByName(postings.mapInArrow(_search(scorer, limit), "item long, id long, score long"))
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= limit).select(F.col("item").alias(item_column), F.col("rank").cast("int").alias("rank"), F.col("id").alias(id_column), "score")
