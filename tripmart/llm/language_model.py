"""A hidden Markov language model over whole texts, trained and scored in Spark.

Every word has a class: each of the ``OWN_CLASSES`` most frequent words is a class of its own, and the others are
classed by their last two characters. A text's probability is that of its class sequence under the hidden
Markov model, times each word's share of its class by add-one counts. An unseen word takes the share that each
class keeps for it, so the probabilities of all texts sum to one. Every text ends with an end token.

1. Word counts of all training texts are summed over the cluster.
2. Texts become class sequences, written once. Counts of up to ``LISTED_WORDS`` of the most frequent words are sent to all
   tasks; occurrences of rarer words are joined with the full count table.
3. Baum-Welch: each task runs scaled forward and backward recursions over its training texts, and the expected
   counts are summed over the cluster, ``passes`` times over all of them. A short run over a few hundred texts
   gives the starting point.
4. The scaled forward recursion gives the exact likelihood of every text.

Null and empty texts consist of the end token alone. Without training texts all words are unseen and the states
stay alike. Repeated rows score alike; ids must be unique, as scores are joined by them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm import words

STATES = 6
OWN_CLASSES = 15_359
ENDING_CLASSES = 1_024
CLASSES = 1 + OWN_CLASSES + ENDING_CLASSES  # class 0 is the end token
LISTED_WORDS = 200_000
BLOCK_TOKENS = 1_000_000
SMOOTHING = 0.05


@dataclass
class Chain:
    """Hidden Markov model: first state, transitions, and emissions by class and state."""

    first: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Chain:
        first, moves, emits = np.split(counts, [STATES, STATES + STATES**2])
        smooth = lambda table, axis: (table + SMOOTHING) / (table + SMOOTHING).sum(axis=axis, keepdims=True)
        return cls(smooth(first, 0), smooth(moves.reshape(STATES, STATES), 1), smooth(emits.reshape(CLASSES, STATES), 0))


def ending_class(vocabulary: pa.Array) -> np.ndarray:
    endings = pc.dictionary_encode(pc.utf8_slice_codeunits(vocabulary, -2, None))
    classes = np.array([zlib.crc32(ending) % ENDING_CLASSES for ending in endings.dictionary.cast(pa.large_binary()).to_pylist()], dtype=np.int64)
    return classes[np.asarray(endings.indices)] if len(vocabulary) else np.zeros(0, np.int64)


def recursions(chain: Chain, sequences: list[np.ndarray], learn: bool) -> tuple[np.ndarray, np.ndarray]:
    """(log10 likelihood per sequence, expected counts or zeros), all sequences of a block side by side."""
    order = np.argsort([-len(sequence) for sequence in sequences], kind="stable")
    lengths = np.array([len(sequences[i]) for i in order])
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    flat = np.concatenate([sequences[i] for i in order]).astype(np.int64)
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")  # sequences longer than t
    places = np.concatenate([[0], np.cumsum(active)])
    tokens = np.concatenate([flat[starts[:count] + t] for t, count in enumerate(active)])
    seen = chain.emits[tokens]
    scales, ahead = np.empty(len(tokens)), []
    alpha = chain.first
    for t, count in enumerate(active):
        own = slice(places[t], places[t + 1])
        alpha = (alpha if t == 0 else alpha[:count] @ chain.moves) * seen[own]
        scales[own] = total = alpha.sum(axis=1)
        alpha /= total[:, None]
        if learn:
            ahead.append(seen[own].copy())
            seen[own] = alpha
    rank = np.concatenate([np.arange(count) for count in active])
    likelihood = np.empty(len(sequences))
    likelihood[order] = np.bincount(rank, weights=np.log10(scales), minlength=len(sequences))
    counts = np.zeros(STATES + STATES**2 + CLASSES * STATES)
    if learn:
        moves, beta = np.zeros((STATES, STATES)), np.ones((active[-1], STATES))
        for t in range(len(active) - 1, -1, -1):
            own = slice(places[t], places[t + 1])
            later = beta
            beta = np.ones((active[t], STATES))
            if t < len(active) - 1:
                reach = ahead[t + 1] * later / scales[places[t + 1] : places[t + 2], None]
                moves += seen[own][: len(reach)].T @ reach
                beta[: len(reach)] = reach @ chain.moves.T
            seen[own] *= beta
        emits = np.stack([np.bincount(tokens, weights=seen[:, state], minlength=CLASSES) for state in range(STATES)], axis=1)
        counts = np.concatenate([seen[: active[0]].sum(axis=0), (moves * chain.moves).ravel(), emits.ravel()])
    return likelihood, counts


def in_blocks(sequences: list[np.ndarray]) -> Iterator[list[int]]:
    """Places of sequences of like length, so many that they hold about ``BLOCK_TOKENS`` together."""
    block, held = [], 0
    for place in np.argsort([len(sequence) for sequence in sequences], kind="stable"):
        if held + len(sequences[place]) > BLOCK_TOKENS and block:
            yield block
            block, held = [], 0
        block.append(int(place))
        held += len(sequences[place])
    if block:
        yield block


def start(sequences: list[np.ndarray], rounds: int = 12) -> Chain:
    """A first model from a few texts: each state begins as a text unlike those of the states before."""
    counts = np.stack([np.bincount(sequence, minlength=CLASSES) for sequence in sequences]).astype(float) if sequences else np.zeros((0, CLASSES))
    shares = np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True)))
    seeds = [int(np.argmax(counts.sum(axis=1)))] if len(counts) else []
    while seeds and len(seeds) < STATES:
        seeds.append(int(np.argmin((shares @ shares[seeds].T).max(axis=1) - 1e-6 * np.minimum(counts.sum(axis=1), 500))))
    emits = counts[seeds].T + 0.2 * counts.mean(axis=0)[:, None] if seeds else np.zeros((CLASSES, STATES))
    chain = Chain.from_counts(np.concatenate([np.ones(STATES), (np.ones((STATES, STATES)) + 20 * np.eye(STATES)).ravel(), emits.ravel()]))
    for _ in range(rounds if sequences else 0):
        chain = Chain.from_counts(recursions(chain, sequences, True)[1])
    return chain


def _frequent(counts: DataFrame) -> DataFrame:
    """The most frequent words, at most ``LISTED_WORDS``; found by a histogram, so that no other word is moved."""
    steps = counts.groupBy(F.floor(F.log2("n") * 16).alias("step")).agg(F.count("*").alias("held")).orderBy(F.desc("step")).collect()
    least, held = None, 0
    for row in steps:
        held += row["held"]
        if held > LISTED_WORDS:
            break
        least = row["step"]
    return counts.where(F.floor(F.log2("n") * 16) >= least) if least is not None else counts.limit(0)


def _sequence(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(value.as_py(), dtype=np.uint16) for value in column]


def score(documents: DataFrame, learn: Column, folder: str, id_column: str = "doc_id", text_column: str = "text", passes: int = 2, start_texts: int = 400) -> DataFrame:
    """(id, learn, n_tokens, n_known, train_tokens, base_score, score) of every text; scores are log10 probabilities.

    ``learn`` marks the training texts. ``base_score`` is that of add-one word counts alone. Tables of the run
    are written below ``folder``, which all executors must reach.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, codes, vocabulary = words.encode(batch["text"])
            held = np.bincount(codes, minlength=len(vocabulary))
            used = held > 0
            columns = words.hashes(vocabulary).view(np.int64)[used], ending_class(vocabulary)[used], held[used]
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], ["word", "ending", "n"])

    trained = rows.where("learn")
    trained.select("text").mapInArrow(count, "word long, ending long, n long").groupBy("word", "ending").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    ends = trained.count()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = total + ends, distinct + (ends > 0)
    listed = _frequent(counts).toPandas().sort_values(["n", "word"], ascending=[False, True])
    own = listed.iloc[:OWN_CLASSES]
    shares = np.ones(ENDING_CLASSES)
    for ending, mass in counts.groupBy("ending").agg(F.sum(F.col("n") + 1)).collect():
        shares[ending] += mass
    np.subtract.at(shares, own["ending"].to_numpy(), own["n"].to_numpy() + 1)
    classes = np.where(np.arange(len(listed)) < OWN_CLASSES, 1 + np.arange(len(listed)), 1 + OWN_CLASSES + listed["ending"].to_numpy())
    order = np.argsort(listed["word"].to_numpy().view(np.uint64))
    table = spark.sparkContext.broadcast((listed["word"].to_numpy().view(np.uint64)[order], classes[order], np.log10(listed["n"].to_numpy()[order] + 1.0)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, class_of, weight = table.value
        for batch in batches:
            starts, codes, vocabulary = words.encode(batch["text"])
            hashed = words.hashes(vocabulary)
            at = np.minimum(np.searchsorted(known, hashed), max(0, len(known) - 1))
            found = known[at] == hashed if len(known) else np.zeros(len(hashed), bool)
            word_class = 1 + OWN_CLASSES + ending_class(vocabulary)
            word_class[found] = class_of[at[found]]
            logs = np.zeros(len(hashed))
            logs[found] = weight[at[found]]
            sums = np.concatenate([[0.0], np.cumsum(logs[codes])])
            own_sums = np.concatenate([[0.0], np.cumsum(np.where(word_class <= OWN_CLASSES, logs, 0.0)[codes])])
            hits = np.concatenate([[0], np.cumsum(found[codes])])
            sequence, rare = word_class[codes].astype(np.uint16), hashed.view(np.int64)[codes]
            spans = list(zip(starts[:-1], starts[1:]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"], batch["learn"], pa.array(np.diff(starts) + 1), pa.array(hits[starts[1:]] - hits[starts[:-1]]),
                    pa.array(sums[starts[1:]] - sums[starts[:-1]]), pa.array(own_sums[starts[1:]] - own_sums[starts[:-1]]),
                    pa.array([np.append(sequence[a:b], np.uint16(0)).tobytes() for a, b in spans], pa.binary()),
                    pa.array([rare[a:b][~found[codes[a:b]]] for a, b in spans], pa.list_(pa.int64())),
                ],
                ["id", "learn", "n_tokens", "n_listed", "logs", "own_logs", "sequence", "rare"],
            )

    id_type = rows.schema["id"].dataType.simpleString()
    rows.mapInArrow(encode, f"id {id_type}, learn boolean, n_tokens long, n_listed long, logs double, own_logs double, sequence binary, rare array<long>").write.parquet(f"{folder}/sequences")
    encoded = spark.read.parquet(f"{folder}/sequences")

    some = encoded.where("learn").select("id", "sequence").orderBy(F.xxhash64("id"), "id").limit(start_texts).toArrow()
    chain = start(_sequence(some["sequence"]))
    for _ in range(passes):
        model = spark.sparkContext.broadcast(chain)

        def expect(batches: Iterator[pa.RecordBatch], model=model) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(STATES + STATES**2 + CLASSES * STATES)
            for batch in batches:
                sequences = _sequence(batch["sequence"])
                for block in in_blocks(sequences):
                    sums += recursions(model.value, [sequences[i] for i in block], True)[1]
            filled = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(sums[filled])], ["place", "expected"])

        sums = np.zeros(STATES + STATES**2 + CLASSES * STATES)
        gathered = encoded.where("learn").select("sequence").mapInArrow(expect, "place long, expected double").groupBy("place").agg(F.sum("expected").alias("expected")).toArrow()
        sums[gathered["place"].to_numpy()] = gathered["expected"].to_numpy()
        chain = Chain.from_counts(sums)

    final = spark.sparkContext.broadcast((chain, np.concatenate([np.zeros(1 + OWN_CLASSES), np.log10(shares)])))

    @F.arrow_udf("double")
    def likelihood(column: pa.Array) -> pa.Array:
        chain, class_logs = final.value
        sequences = _sequence(column)
        result = np.zeros(len(sequences))
        for block in in_blocks(sequences):
            result[block] = recursions(chain, [sequences[i] for i in block], False)[0] - [class_logs[sequences[i]].sum() for i in block]
        return pa.array(result)

    rare = encoded.select("id", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
    rare = rare.groupBy("id").agg(F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"), F.count("*").alias("n_rare"))
    scored = encoded.select("id", "learn", "n_tokens", "n_listed", "logs", "own_logs", likelihood("sequence").alias("chain")).join(rare, "id", "left").na.fill(0, ["rare_logs", "n_rare"])
    logs = F.col("logs") + F.col("rare_logs")
    end_log = float(np.log10(ends + 1))
    return scored.select(
        F.col("id").alias(id_column), "learn", "n_tokens", (F.col("n_listed") + F.col("n_rare") + int(ends > 0)).alias("n_known"), F.lit(int(total)).cast("long").alias("train_tokens"),
        (logs + end_log - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("chain") + logs - F.col("own_logs")).alias("score"),
    )
