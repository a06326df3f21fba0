"""Groups spelling variants: words one letter apart (inserted, deleted or replaced), found by variable-length grams.

1. Dictionary: grams that many words hold are pruned to a table of bounded size. At each place of a word, the
   gram grows while it is in that table, so every word becomes a few telling grams of two to eight letters.
2. Index: one edit affects only grams near it. The most that an edit anywhere in a word can affect bounds how many
   of its lists must be merged: one more than that, the rarest first, and a word one edit away is on one of them.
3. An unaffected gram keeps its distance from one end of the word, and all letters between are the same, so a list
   holds only words that agree in these too.
4. Within a list, words one letter apart agree once that letter is left out. Sorting what remains finds them
   without comparing all pairs, however long the list is, and every pair found is then checked letter by letter.

A word's form is the most frequent word near it, if that is several times as frequent; its root is the last form in
that chain. Null and empty texts have no words. Words are compared exactly as they are given, whatever their
length; those too short or too rare are left out and are nobody's form.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import whole_groups
from tripmart.llm.words import mix

WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"
MOST_LETTERS = 8  # of a gram
FEWEST_HOLDERS = 64  # words that hold a gram before it is made longer
MOST_GRAMS = 500_000  # frequent grams of one length; the table sent to all tasks takes at most 9 bytes for each
PLACE = np.uint64(0x9E3779B97F4A7C15)
PLACE_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def words_of(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, word): every run of Latin letters of every whole text, with A to Z in lower case."""
    upper, lower = (bytes(range(first, first + 26)).decode() for first in (65, 97))
    runs = F.explode(F.regexp_extract_all(F.col(text_column), F.lit(WORD_PATTERN), F.lit(0)))
    return documents.select(F.col(id_column).alias("id"), runs.alias("word")).select("id", F.translate("word", upper, lower).alias("word"))


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, letters): scattered letter codes of all words of one length, a row for each."""
    strings = np.array(words.to_pylist(), dtype=object)
    lengths = np.array([len(word) for word in strings], dtype=np.int64)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        letters = np.frombuffer("".join(strings[rows]).encode("utf-32-le"), dtype=np.uint32).reshape(len(rows), length)
        yield rows, mix(letters.astype(np.uint64) + np.uint64(1))


def _grams(letters: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(size, hashes of the grams of that size from each place on), from one letter up."""
    hashed = np.zeros_like(letters)
    for size in range(1, min(MOST_LETTERS, letters.shape[1]) + 1):
        hashed = mix(hashed[:, : letters.shape[1] - size + 1] * np.uint64(3) + letters[:, size - 1 :])
        yield size, hashed


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = [hashed.ravel() for _, letters in _by_length(batch["word"]) for size, hashed in _grams(letters) if 1 < size < MOST_LETTERS]
        grams, holders = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(holders)], ["gram", "holders"])


def _running(letters: np.ndarray) -> np.ndarray:
    """Hash of the first 0, 1, ... letters of each row; the letters count by their place."""
    powers = np.cumprod(np.full(letters.shape[1], PLACE), dtype=np.uint64)
    return np.concatenate([np.zeros((len(letters), 1), np.uint64), np.cumsum(letters * powers, axis=1, dtype=np.uint64)], axis=1)


def _chosen(letters: np.ndarray, most: int, grams: np.ndarray, holders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(taken, ends, ranks, hashes) of the variable-length gram from each place on.

    A gram within an earlier one is not taken.
    """
    count, length = letters.shape
    ends = np.arange(length - 1) + np.full((count, 1), 2)
    hashes, ranks, growing = np.zeros((count, length - 1), np.uint64), np.zeros((count, length - 1), np.int64), np.ones((count, length - 1), bool)
    for size, hashed in _grams(letters):
        if not 2 <= size <= most:
            continue
        places = hashed.shape[1]
        growing[:, places:] = False
        own = growing[:, :places]
        ends[:, :places][own] = (np.arange(places) + np.full((count, 1), size))[own]
        hashes[:, :places][own] = hashed[own]
        found = np.minimum(np.searchsorted(grams, hashed[own]), max(0, len(grams) - 1))
        frequent = grams[found] == hashed[own] if len(grams) else np.zeros(int(own.sum()), bool)
        ranks[:, :places][own] = np.where(frequent, holders[found] if len(grams) else 0, 0)
        own[own] = frequent
    before = np.maximum.accumulate(np.concatenate([np.zeros((count, 1), np.int64), ends[:, :-1]], axis=1), axis=1)
    return ends > before, ends, ranks, hashes


def _affected(taken: np.ndarray, ends: np.ndarray, most: int) -> np.ndarray:
    """The most grams that one edit anywhere in each word can change, remove or hide."""
    count, length = len(taken), taken.shape[1] + 1
    starts_to = np.concatenate([np.cumsum(taken, axis=1), taken.sum(axis=1, keepdims=True)], axis=1)
    ended = np.zeros((count, length + 1), dtype=np.int64)
    rows, places = np.nonzero(taken)
    ended[rows, ends[rows, places]] = 1
    ends_to = np.cumsum(ended, axis=1)
    edits = np.arange(length)
    clear = np.where(edits >= most, starts_to[:, np.maximum(edits - most, 0)], 0)
    return (np.maximum(starts_to, ends_to[:, np.minimum(edits + most, length)]) - clear).max(axis=1)


def _index(dictionary, fewest_letters: int):
    """List entries of each word: (list, word, n, first and last place where its letters may differ from a neighbour's)."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, holders = dictionary.value
        for batch in batches:
            for rows, letters in _by_length(batch["word"]):
                length = letters.shape[1]
                left, right = _running(letters), _running(letters[:, ::-1])[:, ::-1]
                # A word meets those of its own length and of one letter more, then those of one letter less.
                for shorter in {length, max(length - 1, fewest_letters)}:
                    most = min(MOST_LETTERS, shorter // 2)
                    taken, ends, ranks, hashes = _chosen(letters, most, grams, holders)
                    order = np.lexsort((hashes, ranks, ~taken))
                    place_in_order = np.argsort(order, axis=1)
                    row, start = np.nonzero(taken & (place_in_order <= _affected(taken, ends, most)[:, None]))
                    end = ends[row, start]
                    from_left = (1, left[row, np.minimum(start + most, length)], start + most <= length, start)
                    from_right = (2, right[row, np.minimum(start, np.maximum(end - most, 0))], end >= most, length - start)
                    for side, same, kept, inner in (from_left, from_right):
                        keys = mix(same + mix(hashes[row, start] + mix((np.uint64(side + 4 * shorter) << np.uint64(32)) + inner.astype(np.uint64))))[kept]
                        own = rows[row[kept]]
                        low = (start + most if side == 1 else np.zeros_like(start))[kept]
                        high = (np.full_like(start, length - 1) if side == 1 else np.minimum(start, end - most) - 1)[kept]
                        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch["word"].take(pa.array(own)), batch["n"].take(pa.array(own)), pa.array(low), pa.array(high)], ["list", "word", "n", "low", "high"])

    return index


def _remainders(table: pa.Table) -> tuple[np.ndarray, ...]:
    """(row, place, hash of the word without the letter there) for all places that may differ, and each whole word's hash."""
    low, high = table["low"].to_numpy(), table["high"].to_numpy()
    whole, parts = np.zeros(len(table), np.uint64), []
    for rows, letters in _by_length(table["word"].combine_chunks()):
        running = _running(letters)
        whole[rows] = running[:, -1]
        places = np.arange(letters.shape[1])
        own, place = np.nonzero((places >= low[rows, None]) & (places <= high[rows, None]))
        rest = running[own, place] + (running[own, -1] - running[own, place + 1]) * PLACE_BACK
        # Of equal letters in a row, leaving out any gives the same word.
        again = (place > 0) & (letters[own, place] == letters[own, np.maximum(place - 1, 0)])
        parts.append((rows[own], place, rest, again, np.full(len(own), letters.shape[1])))
    row, place, rest, again, length = map(np.concatenate, zip(*parts, strict=True))
    return row, place, rest, again, length, whole


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, near, near_n) in both directions for words on one list that are one letter apart."""
    for table in whole_groups(batches, "list"):
        lists = table["list"].to_numpy().view(np.uint64)
        row, place, rest, again, length, whole = _remainders(table)
        pairs = []
        replaced = mix(rest + mix(lists[row] + mix(place.astype(np.uint64) * np.uint64(1 << 20) + length.astype(np.uint64))))
        order = np.argsort(replaced, kind="stable")
        replaced, holders, ahead = replaced[order], row[order], 1
        while ahead < len(order) and (same := replaced[ahead:] == replaced[:-ahead]).any():
            pairs.append((holders[ahead:][same], holders[:-ahead][same]))
            ahead += 1
        complete = mix(whole + mix(lists))
        order = np.argsort(complete, kind="stable")
        shortened = mix(rest + mix(lists[row]))[~again]
        found = np.minimum(np.searchsorted(complete[order], shortened), len(order) - 1)
        same = complete[order][found] == shortened
        pairs.append((row[~again][same], order[found[same]]))
        one, other = map(np.concatenate, zip(*pairs, strict=True))
        one, other = pa.array(np.concatenate([one, other])), pa.array(np.concatenate([other, one]))
        words = table["word"].combine_chunks()
        yield pa.RecordBatch.from_arrays([words.take(one), words.take(other), table["n"].combine_chunks().take(other)], ["word", "near", "near_n"])


def neighbours(words: DataFrame, fewest_letters: int) -> DataFrame:
    """(word, near, near_n): all pairs of distinct ``words`` (word, n) one letter apart, in both directions."""
    letters = words.agg(F.sum(F.length("word"))).first()[0] or 0
    frequent = words.mapInArrow(_count_grams, "gram long, holders long").groupBy("gram").agg(F.sum("holders").alias("holders"))
    table = frequent.where(F.col("holders") > max(FEWEST_HOLDERS, letters // MOST_GRAMS)).toArrow()
    grams = table["gram"].to_numpy().view(np.uint64)
    order = np.argsort(grams)
    dictionary = words.sparkSession.sparkContext.broadcast((grams[order], np.log2(table["holders"].to_numpy()[order]).astype(np.uint8)))
    entries = words.mapInArrow(_index(dictionary, fewest_letters), "list long, word string, n long, low long, high long")
    pairs = entries.repartition("list").sortWithinPartitions("list").mapInArrow(_neighbours, "word string, near string, near_n long")
    return pairs.repartition("word").dropDuplicates(["word", "near"]).where(F.levenshtein("word", "near", 1) == 1)


def group(words: DataFrame, folder: str, fewest_letters: int = 6, fewest_uses: int = 5, ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of all frequent enough words among the rows of ``words`` (word).

    ``folder`` must be in reach of all executors.
    """
    if fewest_letters < 4:
        raise ValueError("words of fewer than four letters hold no gram that every edit leaves alone")
    counted = words.where(F.length("word") >= fewest_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= fewest_uses)
    counted.write.parquet(f"{folder}/words")
    counted = words.sparkSession.read.parquet(f"{folder}/words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = neighbours(counted, fewest_letters).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    strong = -F.col("best.less") >= ratio * F.col("n")
    known = counted.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(strong, F.col("best.near")).alias("form"), F.when(strong, -F.col("best.less")).alias("form_n"))
    known.write.parquet(f"{folder}/forms")
    known = words.sparkSession.read.parquet(f"{folder}/forms")
    roots = known.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    steps = math.log(max(2, known.agg(F.max("n")).first()[0] or 0), ratio)  # a form is ``ratio`` times as frequent, so chains are short
    for _ in range(math.ceil(math.log2(steps + 1))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")).checkpoint()
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
