"""Toxicity of whole texts by a gapped-subsequence string kernel and a linear support vector machine.

The kernel compares two words by the three-letter subsequences they share. A subsequence weighs
``DECAY ** skipped characters``, so ``idxiot`` stays close to ``idiot``. Nyström landmarks
turn the kernel into a short vector per word, on which the machine is trained. As the decision is linear in
the subsequences, the trained machine folds without loss into one weight per subsequence, and scoring a word
is a sum of table look-ups.

Labels belong to whole texts. A toxic text is held to contain at least one offending word in some sentence:
training picks each toxic text's most telling word, fits, and picks again with the fitted machine.
A text's score is the calibrated score of its worst word.

Null and empty texts, and texts without letters, score as texts without any offending word. Repeated rows get
equal scores. Labels that are null, or that name a missing text, are not learnt from.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm import words

SYMBOLS = 32
DECAY = 0.5
REACH = 7  # a subsequence spans at most this many characters after its first
WIDTH = 24  # longer words are read in windows of this width, each overlapping half of the next
WORDS_AT_ONCE = 4_000  # a word takes about 5 KB while it is scored
TEXTS_AT_ONCE = 250
SCORED_AT_ONCE = 2_000


@dataclass(frozen=True)
class Model:
    """``weights``: one per three-symbol subsequence; ``slope`` and ``offset`` turn the worst word into a probability."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float


def _symbol_table() -> np.ndarray:
    """Symbols of the first 1,024 code points: 1 to 26 for letters, 27 to 30 for other letters, 0 for anything else."""
    table = np.zeros(1024, dtype=np.int64)
    for point in range(1024):
        letter = chr(point).lower()
        if "a" <= letter <= "z":
            table[point] = ord(letter[0]) - 96
        elif letter.isalpha():
            table[point] = 27 + ord(letter[0]) % 4
    return table


SYMBOL_OF = _symbol_table()
START = 31


def symbols(vocabulary: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(rows, owner): one row of symbols per window of a word, opened by a start mark, and the word each row belongs to.

    Digits and punctuation are left out, so ``st-upid`` reads as ``stupid``.
    """
    pieces, owner = [], []
    for index, word in enumerate(vocabulary):
        if len(word) <= WIDTH:
            pieces.append(word)
            owner.append(index)
        else:
            for start in range(0, len(word) - WIDTH // 2, WIDTH // 2):
                pieces.append(word[start : start + WIDTH])
                owner.append(index)
    points = np.array(pieces, dtype=f"<U{WIDTH}").view(np.uint32).reshape(len(pieces), WIDTH)
    rows = np.where(points < 1024, SYMBOL_OF[np.minimum(points, 1023)], 27 + points % 4)
    rows = np.take_along_axis(rows, np.argsort(rows == 0, axis=1, kind="stable"), axis=1)
    return np.concatenate([np.full((len(pieces), 1), START), rows], axis=1), np.array(owner, dtype=np.int64)


def _subsequences(rows: np.ndarray):
    """Yields (index of the subsequence per row, decay, whether it is there) for every choice of places."""
    width = int((rows != 0).any(axis=0).nonzero()[0].max(initial=0)) + 1
    for first in range(width - 2):
        for second in range(first + 1, min(width - 1, first + REACH)):
            head = rows[:, first] * SYMBOLS + rows[:, second]
            there = (rows[:, first] > 0) & (rows[:, second] > 0)
            for third in range(second + 1, min(width, first + REACH + 1)):
                yield head * SYMBOLS + rows[:, third], DECAY ** (third - first - 2), there & (rows[:, third] > 0)


def decision(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum of the rows' subsequence weights, scaled as the kernel is; 0 for rows of fewer than two letters."""
    total = np.zeros((len(rows), *weights.shape[1:]))
    if not len(rows):
        return total
    lengths = (rows != 0).cumsum(axis=1).argmax(axis=1)
    for size in np.unique(lengths):
        own = np.flatnonzero(lengths == size)
        part = rows[own, : size + 1]
        sums, norm = np.zeros((len(own), *weights.shape[1:])), np.zeros(len(own))
        for index, decay, there in _subsequences(part):
            found = weights[index] * decay
            sums += found * there.reshape(-1, *[1] * (weights.ndim - 1))
            norm += there * decay * decay
        total[own] = sums / np.sqrt(np.maximum(norm, 1)).reshape(-1, *[1] * (weights.ndim - 1))
    return total


def _features(rows: np.ndarray) -> np.ndarray:
    """Explicit subsequence vectors of a few rows, for the landmarks."""
    vectors, norm = np.zeros((len(rows), SYMBOLS**3)), np.zeros(len(rows))
    for index, decay, there in _subsequences(rows):
        np.add.at(vectors, (np.flatnonzero(there), index[there]), decay)
        norm += there * decay * decay
    vectors /= np.sqrt(np.maximum(norm, 1))[:, None]
    return vectors


def units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Words of each text as ``words.encode`` gives them, with every run of three or more one-letter words also joined."""
    starts, codes, vocabulary = words.encode(texts)
    strings = vocabulary.to_pylist()
    single = np.array([len(word) == 1 for word in strings], dtype=bool)
    if len(codes):
        flags = np.concatenate([[False], single[codes], [False]])
        begins, ends = np.flatnonzero(flags[1:] & ~flags[:-1]), np.flatnonzero(~flags[1:] & flags[:-1])
        long = ends - begins >= 3
        owners, joined = [], []
        for begin, end in zip(begins[long], ends[long], strict=True):
            cuts = starts[np.searchsorted(starts, begin, "right") : np.searchsorted(starts, end)]
            for left, right in zip([begin, *cuts], [*cuts, end], strict=True):
                if right - left >= 3:
                    owners.append(np.searchsorted(starts, left, "right") - 1)
                    joined.append("".join(strings[code] for code in codes[left:right]))
        if joined:
            places = starts[np.array(owners) + 1]
            codes = np.insert(codes, places, np.arange(len(strings), len(strings) + len(joined)))
            starts = starts + np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=len(starts) - 1))])
            strings += joined
    return starts, codes, strings


def worst(texts: pa.Array, score: Callable[[list[str]], np.ndarray], floor: float) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """(highest word score per text, code of that word or -1, words); ``floor`` for texts without words."""
    starts, codes, strings = units(texts)
    scores = np.append(score(strings)[codes] if len(codes) else np.zeros(0), floor)
    filled = np.diff(starts) > 0
    best, which = np.full(len(filled), floor), np.full(len(filled), -1)
    if filled.any():
        best[filled] = np.maximum.reduceat(scores, starts[:-1][filled])
        spread = np.repeat(best, np.diff(starts))
        hits = np.flatnonzero(scores[:-1] == spread)[::-1]
        which[np.searchsorted(starts, hits, "right") - 1] = codes[hits]
    return best, which, strings


def word_scores(weights: np.ndarray, bias: float, strings: list[str]) -> np.ndarray:
    """Kernel decision of each word; a word read in several windows has that of its worst one.

    Words are taken by length, as ``decision`` works on words of one length at a time.
    """
    scores = np.full(len(strings), -np.inf)
    order = np.argsort([len(word) for word in strings], kind="stable")
    for start in range(0, len(strings), WORDS_AT_ONCE):
        own = order[start : start + WORDS_AT_ONCE]
        rows, owner = symbols([strings[index] for index in own])
        np.maximum.at(scores, own[owner], decision(rows, weights) + bias)
    return scores


def _worst_words(texts: pa.Array, score: Callable[[list[str]], np.ndarray], floor: float) -> tuple[np.ndarray, list[str | None]]:
    """(highest word score, that word) of each text, read a few texts at a time; None for texts without words."""
    scores, found = [np.zeros(0)], []
    for start in range(0, len(texts), TEXTS_AT_ONCE):
        best, which, strings = worst(texts.slice(start, TEXTS_AT_ONCE), score, floor)
        scores.append(best)
        found += [strings[code] if code >= 0 else None for code in which]
    return np.concatenate(scores), found


def _telling(texts: pa.Array, labels: np.ndarray) -> dict[str, float]:
    """How much more often a text with a given word opening or four-letter run is toxic, as a z-score."""
    seen: dict[str, list[int]] = {}
    for text, label in zip(texts.to_pylist(), labels, strict=True):
        runs = {padded[i : i + 5] for word in set((text or "").lower().split()) for padded in [f"^{word}"] for i in range(max(1, len(padded) - 4))}
        for run in runs:
            seen.setdefault(run, [0, 0])[label] += 1
    rate = max(labels.mean(), 1e-9)
    return {run: (hits - (hits + misses) * rate) / np.sqrt((hits + misses + 4) * rate * (1 - rate) + 1e-9) for run, (misses, hits) in seen.items()}


def _stuffed(word: str, random: np.random.Generator) -> str:
    """The word with one more letter somewhere inside, as writers do to slip past word lists."""
    place = int(random.integers(1, max(2, len(word))))
    return word[:place] + chr(97 + int(random.integers(26))) + word[place:]


def _machine(vectors: np.ndarray, sides: np.ndarray, costs: np.ndarray, penalty: float = 1e-4, steps: int = 400) -> np.ndarray:
    """Linear support vector machine with squared hinge loss; accelerated gradient steps. The last column is the bias."""
    inputs = np.concatenate([vectors, np.ones((len(vectors), 1))], axis=1)
    costs = costs / costs.sum()
    rate = 1 / (2 * np.linalg.eigvalsh((inputs.T * costs) @ inputs)[-1] + penalty)
    plane = ahead = np.zeros(inputs.shape[1])
    for step in range(steps):
        slack = np.maximum(0, 1 - sides * (inputs @ ahead))
        after = ahead - rate * (penalty * ahead - 2 * inputs.T @ (costs * sides * slack))
        ahead, plane = after + step / (step + 3) * (after - plane), after
    return plane


def fit(texts: pa.Array, labels: np.ndarray, landmarks: int = 160, rounds: int = 2, seed: int = 7) -> Model:
    """Train on labelled texts that fit in memory. With one class only, every text gets that class's smoothed rate."""
    labels = np.asarray(labels, dtype=np.int64)
    if len(set(labels.tolist())) < 2:
        rate = (labels.sum() + 0.5) / (len(labels) + 1) if len(labels) else 0.05
        return Model(np.zeros(SYMBOLS**3), 0.0, 0.0, float(np.log(rate / (1 - rate))))
    telling = _telling(texts, labels)

    def first_guess(strings: list[str]) -> np.ndarray:
        return np.array([max((telling.get(f"^{word}"[i : i + 5], 0.0) for i in range(max(1, len(word) - 3))), default=0.0) for word in strings])

    random, score = np.random.default_rng(seed), first_guess
    weights, bias = np.zeros(SYMBOLS**3), 0.0
    clean = texts.filter(pa.array(labels == 0))
    others = np.array(sorted({word for start in range(0, len(clean), TEXTS_AT_ONCE) for word in units(clean.slice(start, TEXTS_AT_ONCE))[2]}), dtype=object)
    for _ in range(rounds):
        _, telling_words = _worst_words(texts, score, -np.inf)
        guilty = [word for word, label in zip(telling_words, labels, strict=True) if label == 1 and word is not None]
        hard = {word for word, label in zip(telling_words, labels, strict=True) if label == 0 and word is not None}
        innocent = sorted(hard | set(random.choice(others, min(len(others), 6_000), replace=False)))
        shown = sorted(set(guilty))
        guilty += [_stuffed(word, random) for word in guilty]
        if not shown or not innocent:
            return Model(weights, bias, 0.0, float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))))
        marks = [*random.choice(shown, min(len(shown), landmarks // 2), replace=False), *random.choice(innocent, min(len(innocent), landmarks // 2), replace=False)]
        base = _features(symbols([str(mark)[:WIDTH] for mark in marks])[0])
        values, turns = np.linalg.eigh(base @ base.T)
        kept = values > 1e-6 * values.max()
        project = base.T @ (turns[:, kept] / np.sqrt(values[kept]))
        sample = [*guilty, *innocent]
        rows, owner = symbols([word[:WIDTH] for word in sample])
        sides = np.where(np.arange(len(sample)) < len(guilty), 1.0, -1.0)
        vectors = np.concatenate([decision(rows[i : i + 2000], project) for i in range(0, len(rows), 2000)])
        plane = _machine(vectors, sides, np.where(sides > 0, 1 / len(guilty), 1 / len(innocent)))
        weights, bias = project @ plane[:-1], float(plane[-1])
        score = partial(word_scores, weights, bias)
        telling.clear()  # only the first round needs it
    best = np.clip(_worst_words(texts, score, -3.0)[0], -3, 3)
    stuffed = np.clip(word_scores(weights, bias, [_stuffed(word, random) for word in shown]), -3, 3)
    slope, offset = _calibrate(np.concatenate([best, stuffed]), np.concatenate([labels, np.ones(len(stuffed))]))
    return Model(weights.astype(np.float32), bias, slope, offset)


def _calibrate(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic fit of labels on one value by Newton steps, lightly held to small slopes."""
    inputs, line = np.stack([values, np.ones(len(values))], axis=1), np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ line, -30, 30)))
        slope = inputs.T @ (labels - chance) - 1e-2 * line
        line = line + np.linalg.solve((inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-2 * np.eye(2), slope)
    return float(line[0]), float(line[1])


def score_texts(model: Model, texts: pa.Array) -> np.ndarray:
    """Probability of toxicity of each whole text. Only the words of ``SCORED_AT_ONCE`` texts are held at a time."""
    score = partial(word_scores, model.weights, model.bias)
    parts = [texts.slice(start, SCORED_AT_ONCE) for start in range(0, len(texts), SCORED_AT_ONCE)]
    best = np.concatenate([np.zeros(0), *[worst(part, score, -3.0)[0] for part in parts]])
    return 1 / (1 + np.exp(-np.clip(model.slope * np.clip(best, -3, 3) + model.offset, -30, 30)))


def scorer(model: Model) -> Callable[[Column], Column]:
    """The model as a column function over texts."""

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        scores = score_texts(model, texts)
        pa.default_memory_pool().release_unused()  # the process lives on and would keep it through later work
        return pa.array(scores)

    return toxicity


def train(documents: DataFrame, labels: DataFrame, max_texts: int = 6_000, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> Model:
    """Fit on at most ``max_texts`` labelled texts, half of them toxic, drawn by a hash of the id.

    The drawn ids are few enough to broadcast, so the texts are read once and never shuffled.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).where("id IS NOT NULL AND label IN (0, 1)")
    drawn = [known.where(F.col("label") == side).orderBy(F.xxhash64("id"), "id").limit(max_texts // 2) for side in (0, 1)]
    ids = drawn[0].unionByName(drawn[1]).dropDuplicates(["id"])
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    table = texts.join(F.broadcast(ids), "id").select("id", "text", "label").toArrow().sort_by("id")
    return fit(table["text"].combine_chunks(), table["label"].to_numpy())
