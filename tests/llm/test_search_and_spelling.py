"""Ranked search, spelling variants and piece encoding against plain versions of the same thing."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripmart.llm import pieces, ranking, spelling


def syllables(seed: int, count: int) -> list[str]:
    chosen = random.Random(seed)
    return ["".join(chosen.choices(["ba", "na", "ten", "ing", "o", "é", "Ö"], k=chosen.randint(1, 6))) for _ in range(count)]


def plain_ranking(documents, items, limit=10):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))

    counts = [(doc, Counter(terms(text))) for doc, text in documents]
    counts = [(doc, count) for doc, count in counts if count]
    total, length = len(counts), sum(count.total() for _, count in counts)
    holders = Counter(term for _, count in counts for term in count)
    expected = []
    for item, text in items:
        scored = []
        for doc, count in counts:
            damping = 10 + 90 * count.total() * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holders[term] + 1))) * (1000000000 * count[term] // (1000 * count[term] + 8 * damping)) for term in set(terms(text)) if count[term])
            if score:
                scored.append((-score, doc))
        expected += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:limit], 1)]
    return expected


def test_ranking_equals_plain_scores(spark, tmp_path):
    texts = [" ".join(syllables(seed, seed % 90)) for seed in range(3_000)]
    texts += [None, "", "...", "Ba-na_ba", "ba\x7fna", "BA É é", texts[50], texts[50], " ".join(syllables(1, 30_000))]
    documents = list(enumerate(texts))
    items = [(item, " ".join(syllables(7_000 + item, 12))) for item in range(150)] + [(200, None), (201, "zzz"), (202, "ba"), (203, "")]
    table = spark.createDataFrame(documents, "doc_id long, text string").withColumn("id", F.lit("x")).withColumn("n", F.lit(None)).repartition(3)
    searched = spark.createDataFrame(items, "item_id long, text string")
    found = sorted(tuple(row) for row in ranking.rank(table, searched, f"{tmp_path}/ranking").collect())
    assert found == plain_ranking(documents, items)
    assert ranking.rank(table.limit(0), searched, f"{tmp_path}/no-documents").count() == 0
    assert ranking.rank(table, searched.limit(0), f"{tmp_path}/no-items").count() == 0


def test_wide_scores_are_summed_in_exact_parts():
    vocabulary = 9_000
    items = ranking.Items([1], np.array([0, vocabulary]), np.arange(vocabulary), None)
    weights = np.full(vocabulary, 40_001, dtype=np.int64)
    scorer = ranking.Scorer(items, weights, documents=10**12, tokens=10**13)
    impacts = np.full(vocabulary, 999_999, dtype=np.int64)
    assert scorer.scores(0, 1, np.zeros(vocabulary, np.int64), np.arange(vocabulary), impacts, 1).tolist() == [[vocabulary * 40_001 * 999_999]]


def one_letter_apart(one: str, other: str) -> bool:
    one, other = sorted((one, other), key=len)
    if len(one) == len(other):
        return sum(a != b for a, b in zip(one, other)) == 1
    return len(other) == len(one) + 1 and any(other[:i] + other[i + 1 :] == one for i in range(len(other)))


@pytest.fixture(scope="module")
def uses():
    """Made-up words with their number of uses: dense neighbourhoods, runs of equal letters, accents, one very long word."""
    chosen, counts = random.Random(3), {}
    for _ in range(700):
        word = "".join(chosen.choices("ab", k=chosen.randint(6, 9)))
        counts[word] = chosen.choice([5, 6, 7, 40, 300])
    for word in syllables(9, 900):
        if len(word) >= 6:
            place, letter = chosen.randrange(len(word)), chosen.choice("aénß")
            counts |= {word: chosen.choice([30, 200, 1_500]), word[:place] + word[place + 1 :]: 5, word[:place] + letter + word[place:]: 6, word[:place] + letter + word[place + 1 :]: 31}
    counts |= {"x" * 3_000: 5, "x" * 3_001: 25, "rarely": 4, "rarelyy": 5, "short": 90}
    return counts


def test_variants_equal_all_pairs(spark, uses, tmp_path, monkeypatch):
    monkeypatch.setattr(spelling, "FEWEST_HOLDERS", 20)
    rows = spark.createDataFrame(list(uses.items()), "word string, uses int").select("word", F.explode(F.sequence(F.lit(1), "uses")))
    found = {row["word"]: tuple(row)[1:] for row in spelling.group(rows, f"{tmp_path}/variants").collect()}
    words = {word: n for word, n in uses.items() if n >= 5 and len(word) >= 6}
    forms, counts = {}, {}
    for word, n in words.items():
        near = [other for other in words if abs(len(other) - len(word)) <= 1 and one_letter_apart(word, other)]
        best = min(near, key=lambda other: (-words[other], other), default=None)
        forms[word], counts[word] = best if best and words[best] >= 5 * n else None, len(near)

    def root(word):
        while forms[word]:
            word = forms[word]
        return word

    assert found == {word: (forms[word], root(word), n, counts[word], words.get(forms[word])) for word, n in words.items()}


def test_words_of_texts(spark, tmp_path):
    texts = [(1, "Éa-Über Bär\nBAR 12x"), (2, None), (3, ""), (4, "日本 ...")]
    found = sorted(tuple(row) for row in spelling.words_of(spark.createDataFrame(texts, "doc_id long, text string")).collect())
    assert found == sorted([(1, "Éa"), (1, "Über"), (1, "bär"), (1, "bar"), (1, "x")])
    assert spelling.group(spelling.words_of(spark.createDataFrame(texts, "doc_id long, text string")), f"{tmp_path}/none").count() == 0


PARTS = ["a", "b", " ", "  ", "▁", "\n", "é", "1", "12", "!", "日本", "<s>", "<0x41>", "\0", "the", "\t", "ing", "🎉", "   ", " " * 20]


def test_pieces_equal_the_library():
    own, chosen = pieces.codec(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")), random.Random(3)
    texts = ["".join(chosen.choices(PARTS, k=size)) for size in [0, 1, 2, 3, 5, 40] * 100] + ["a" * 20_001, "ab" * 9_000, " " * 9_000, "日" * 5_000]
    expected = own.library.encode(texts, add_bos=True, add_eos=True)
    assert [ids.tolist() for ids in own.encode(texts)] == expected
    for text, ids in zip(texts, expected):
        words = own.words(own.library.normalize(text))
        rows, single = own.merged_words(words), [own.merged(word) for word in words]
        assert [rows[word] for word in words] == single and [1, *sum(single, []), 2] == ids


def test_texts_are_encoded_by_the_merged_words():
    own = pieces.PieceCodec(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    own.merged_words = lambda words: {word: [len(word)] for word in words}
    assert [ids.tolist() for ids in own.encode(["to the", "", None])] == [[1, 3, 4, 2], [1, 2], [1, 2]]


def test_piece_columns(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    own = pieces.codec(path)
    table = spark.createDataFrame([(1, " two  words "), (2, None), (3, ""), (4, "x" * 50_000), (5, " two  words ")], "doc_id long, text string")
    assert table.limit(0).select(pieces.encoder(path)("text")).count() == 0
    for row in table.withColumn("ids", pieces.encoder(path)("text")).withColumn("back", pieces.decoder(path)("ids")).withColumn("trip", pieces.round_trip(path)("text")).collect():
        assert row["ids"] == own.library.encode(row["text"] or "", add_bos=True, add_eos=True)
        assert row["back"] == own.library.decode(row["ids"]) == (row["text"] or "")
        assert row["trip"]["n_tokens"] == len(row["ids"])
        assert row["trip"]["decoded_sha256"] == hashlib.sha256((row["text"] or "").encode()).hexdigest()
        assert row["trip"]["ids_sha256"] == hashlib.sha256(np.array(row["ids"], "<u4").tobytes()).hexdigest()
