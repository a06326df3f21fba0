"""Exact Jaccard self-join of texts as sets of word n-grams, skipping work by relations between sets.

1. Equal sets are joined once, through one representative.
2. Index: every set lists its rarest shingles, as many as it needs to share one with any set it may link to.
   Lists are ordered by set size, and a set looks only at the block of a list whose sizes can reach the
   threshold.
3. Within a block, the symmetric difference of two sets is at least that of their folded bit patterns, which
   rules out nearly all pairs without touching the sets. Pairs that remain are compared once more by wider
   patterns, and only then by their sets.
4. In a long list, a set is first compared with the most similar set before it alone. If they link, it takes
   over that set's component: links inside a component change nothing. Only pairs between different components
   that step 3 cannot rule out are then compared as well. So thousands of near copies cost a few
   comparisons each, and no link between components is lost.

Shingle frequencies come from counters over all texts. They decide only which shingles are listed first.
Null texts and texts without words have the empty set and link with nothing. Texts with fewer words than a
shingle are one shingle as a whole. Repeated rows link as equal sets. Shingles are counted by 64-bit hashes, and stored and
compared by the upper 48 bits of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm import words
from tripmart.llm.components import components, in_parts, whole_groups
from tripmart.operators.broadcast import bounded_broadcast
from tripmart.sinks.files import arrow_batch_rows

COUNTERS = 1 << 20
COUNTER_BLOCK = 1 << 14
PATTERN_BITS = 512
LONG_SET = 2_000  # larger sets carry a second pattern, of a quarter to half as many bits as shingles
LONG_LIST = 32
BATCH_ROWS = 1_000
PAIRED_TO_BROADCAST = 2_000_000
PACE = 256  # sets of a list that are compared with those before them at once, fewer in a list of thousands
PAIRS_AT_ONCE = 1 << 16  # 4 MB of patterns


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    starts, codes, vocabulary = words.encode(texts)
    hashed = words.hashes(vocabulary)[codes]
    grams = words.windows(hashed, size)
    sets = []
    for begin, end in zip(starts[:-1], starts[1:]):
        if end - begin >= size:
            sets.append(np.unique(grams[begin : end - size + 1]))
        elif end > begin:
            sets.append(words.windows(hashed[begin:end], end - begin) ^ np.uint64(end - begin))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def packed(shingles: np.ndarray) -> bytes:
    """The upper 48 bits of each hash, in the same order."""
    return shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    """Hashes from ``packed``, with zeros for the bits left out."""
    whole = np.zeros((len(data) // 6, 8), dtype=np.uint8)
    whole[:, 2:] = np.frombuffer(data, dtype=np.uint8).reshape(-1, 6)
    return whole.view("<u8").ravel()


def folded(shingles: np.ndarray, bits: int) -> bytes:
    """A pattern whose bit b is set if an odd number of shingles fall on it."""
    return np.packbits((np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).astype(np.uint8)).tobytes()


def pattern(shingles: np.ndarray) -> bytes:
    """The pattern that goes with each list entry; long sets add a wider one behind the first."""
    return folded(shingles, PATTERN_BITS) + (folded(shingles, 1 << (len(shingles) // 4).bit_length()) if len(shingles) > LONG_SET else b"")


def sketch(shingles: np.ndarray) -> bytes:
    """The pattern that is compared once per pair: two to four bits per shingle, a sixteenth to a thirty-second of the set."""
    return folded(shingles, max(PATTERN_BITS, 2 << len(shingles).bit_length()))


def fewest_apart(one: bytes, other: bytes) -> int:
    """A lower bound of the symmetric difference of two sets, from patterns whose sizes are powers of two."""
    size = min(len(one), len(other))
    apart = 0
    for wide in (one, other):
        for start in range(0, len(wide), size):
            apart ^= int.from_bytes(wide[start : start + size], "little")
    return apart.bit_count()


def most_apart(ours: np.ndarray, theirs: np.ndarray, percent: int) -> np.ndarray:
    """The largest symmetric difference that sets of these sizes may have to link."""
    return (ours + theirs) * (100 - percent) // (100 + percent)


def _frequency_classes(sets: DataFrame) -> np.ndarray:
    """A class from 0 (rare) up for each counter that shingles fall on, from counts over all sets."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(COUNTERS, dtype=np.int64)
        for batch in in_parts(batches, 500):
            flat = unpacked(b"".join(batch["shingles"].to_pylist()))
            totals += np.bincount((flat >> np.uint64(44)).astype(np.int64), minlength=COUNTERS)
        blocks = totals.astype(np.uint32).reshape(-1, COUNTER_BLOCK)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(blocks))), pa.array([block.tobytes() for block in blocks], pa.binary())], ["block", "totals"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, totals in zip(batch["block"].to_pylist(), batch["totals"].to_pylist()):
                sums[block] = sums.get(block, 0) + np.frombuffer(totals, dtype=np.uint32).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array([total.tobytes() for total in sums.values()], pa.binary())], ["block", "totals"])

    schema = "block long, totals binary"
    rows = sets.select("shingles").mapInArrow(count, schema).repartition("block").mapInArrow(add, schema).collect()
    totals = np.zeros((COUNTERS // COUNTER_BLOCK, COUNTER_BLOCK), dtype=np.int64)
    for row in rows:
        totals[row["block"]] = np.frombuffer(row["totals"], dtype=np.int64)
    totals = totals.ravel()
    usual = totals.mean()
    above = np.maximum(totals - usual - 4 * np.sqrt(usual) - 2, 0)
    return np.ceil(np.log2(above + 1)).astype(np.uint8)


def _candidates(percent: int, settled: bool):
    """Pairs worth comparing in each list, which comes sorted by token, size and id.

    Once components are ``settled``, these are all pairs between different components; before, a set of a long
    list is paired with its most similar predecessor only.
    """

    def wide_enough(one: bytes, other: bytes, limit: int) -> bool:
        one, other = one[PATTERN_BITS // 8 :], other[PATTERN_BITS // 8 :]
        return not one or not other or fewest_apart(one, other) <= limit

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "token"):
            tokens, ids, sizes, groups = (table[column].to_numpy() for column in ("token", "id", "n", "component"))
            patterns = table["pattern"].to_pylist()
            bits = np.frombuffer(b"".join(value[: PATTERN_BITS // 8] for value in patterns), dtype=np.uint64).reshape(len(ids), -1)
            edges = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1], [True]]))
            found: list[tuple[int, int]] = []
            for begin, end in zip(edges[:-1], edges[1:]):
                pace = max(1, min(PACE, PAIRS_AT_ONCE // (end - begin)))
                for first in range(begin, end, pace):
                    last = min(first + pace, end)
                    block = max(begin, int(np.searchsorted(sizes[begin:end], sizes[first] * percent // 100)) + begin)
                    if last - block < 2:
                        continue
                    apart = np.bitwise_count(bits[first:last, None] ^ bits[None, block:last]).sum(axis=2, dtype=np.int64)
                    limit = most_apart(sizes[first:last, None], sizes[None, block:last], percent)
                    fits = (apart <= limit) & (np.arange(block, last)[None] < np.arange(first, last)[:, None]) & (ids[first:last, None] != ids[None, block:last])
                    fits &= 100 * sizes[None, block:last] >= percent * sizes[first:last, None]
                    if settled:
                        fits &= groups[first:last, None] != groups[None, block:last]
                    elif end - begin > LONG_LIST:
                        apart = np.where(fits, apart, 1 << 40)
                        nearest = np.zeros_like(fits)
                        nearest[np.arange(last - first), apart.argmin(axis=1)] = True
                        fits &= nearest
                    for own, other in zip(*np.nonzero(fits)):
                        if wide_enough(patterns[first + own], patterns[block + other], int(limit[own, other])):
                            found.append((ids[first + own], ids[block + other]))
            pairs = np.unique(np.sort(np.array(found, dtype=np.int64).reshape(-1, 2), axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 1]), pa.array(pairs[:, 0])], ["a", "b"])

    return search


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets reach the threshold. Only sets of pairs that their sketches cannot rule out are moved."""

    @F.arrow_udf("boolean")
    def possible(ours: pa.Array, theirs: pa.Array, our_sizes: pa.Array, their_sizes: pa.Array) -> pa.Array:
        limits = most_apart(our_sizes.to_numpy(), their_sizes.to_numpy(), percent)
        return pa.array([fewest_apart(one.as_py(), other.as_py()) <= limit for one, other, limit in zip(ours, theirs, limits)], pa.bool_())

    @F.arrow_udf("boolean")
    def linked(ours: pa.Array, theirs: pa.Array) -> pa.Array:
        result = []
        for one, other in zip(ours, theirs):
            one, other = unpacked(one.as_py()), unpacked(other.as_py())
            both = len(one) + len(other) - len(np.union1d(one, other))
            result.append(100 * both >= percent * (len(one) + len(other) - both))
        return pa.array(result, pa.bool_())

    def with_both(pairs: DataFrame, column: str) -> DataFrame:
        paired = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().checkpoint()
        needed = sets.select("id", "n", column).join(bounded_broadcast(paired, PAIRED_TO_BROADCAST), "id", "left_semi")
        with_first = pairs.join(needed.select(F.col("id").alias("a"), F.col("n").alias("our_size"), F.col(column).alias("ours")), "a")
        return with_first.join(needed.select(F.col("id").alias("b"), F.col("n").alias("their_size"), F.col(column).alias("theirs")), "b")

    near = with_both(pairs.distinct().checkpoint(), "sketch").where(possible("ours", "theirs", "our_size", "their_size")).select("a", "b").checkpoint()
    return with_both(near, "shingles").where(linked("ours", "theirs")).select("a", "b").checkpoint()


def join(documents: DataFrame, folder: str, percent: int = 90, size: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) of every text: its component under links of ``percent`` or more.

    The shingle sets are written below ``folder``, which all executors must reach. Rows that carry texts or sets go to
    Python in small batches, as a batch is held in full on both sides.
    """
    with arrow_batch_rows(documents.sparkSession, BATCH_ROWS):
        return _join(documents, folder, percent, size, id_column, text_column)


def _join(documents: DataFrame, folder: str, percent: int, size: int, id_column: str, text_column: str) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, 500):
            sets = shingle_sets(batch["text"], size)
            sums = [words.mix(found + np.uint64(len(found))).sum(dtype=np.uint64) if len(found) else np.uint64(0) for found in sets]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array([len(found) for found in sets], pa.int64()), pa.array(np.array(sums, dtype=np.uint64).view(np.int64)), pa.array([packed(found) for found in sets], pa.binary()), pa.array([pattern(found) for found in sets], pa.binary()), pa.array([sketch(found) for found in sets], pa.binary())],
                ["id", "n", "sum", "shingles", "pattern", "sketch"],
            )

    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    texts.mapInArrow(read, "id long, n long, sum long, shingles binary, pattern binary, sketch binary").write.parquet(f"{folder}/sets")
    every = spark.read.parquet(f"{folder}/sets")
    alike = every.where("n > 0").groupBy("sum", "n").agg(F.min("id").alias("first")).checkpoint()
    classes = spark.sparkContext.broadcast(_frequency_classes(every))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, 500):
            tokens, counts = [], []
            for value in batch["shingles"]:
                found = unpacked(value.as_py())
                keep = len(found) - -(-len(found) * percent // 100) + 1
                rarity = classes.value[(found >> np.uint64(44)).astype(np.int64)]
                tokens.append(found[np.argsort(rarity, kind="stable")[:keep]])
                counts.append(len(tokens[-1]))
            flat = np.concatenate(tokens).view(np.int64) if tokens else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(flat), pa.array(np.repeat(batch["id"].to_numpy(), counts)), pa.array(np.repeat(batch["n"].to_numpy(), counts))], ["token", "id", "n"])

    listed = every.select("id", "n", "shingles").where("n > 0").mapInArrow(index, "token long, id long, n long")
    listed = listed.join(alike.select(F.col("first").alias("id")), "id", "left_semi")
    lists = listed.withColumn("length", F.count("*").over(Window.partitionBy("token"))).where("length > 1").checkpoint()
    patterns = every.select("id", "pattern")

    def pairs(chosen: DataFrame, settled: bool) -> DataFrame:
        ordered = chosen.repartition("token").sortWithinPartitions("token", "n", "id")
        return ordered.select("token", "id", "n", "component", "pattern").mapInArrow(_candidates(percent, settled), "a long, b long")

    links = _links(pairs(lists.withColumn("component", F.col("id")).join(patterns, "id"), settled=False), every, percent)
    so_far = components(links).checkpoint()
    long_lists = lists.where(F.col("length") > LONG_LIST).join(so_far.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    more = _links(pairs(long_lists.join(patterns, "id"), settled=True), every, percent)
    final = so_far
    if not more.isEmpty():
        final = components(links.unionByName(more)).checkpoint()
    firsts = alike.join(final.withColumnRenamed("node", "first"), "first", "left").select("sum", "n", F.coalesce("component", "first").alias("component")).checkpoint()
    result = every.select("id", "sum", "n").join(firsts, ["sum", "n"], "left")
    return result.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
