"""Operators on texts against plain versions of the same thing, on small rows that hold odd values."""

from __future__ import annotations

import hashlib
import math
import os
import random
import textwrap
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tripmart.llm import archives, bpe, components, decontamination, extraction, language_model, licences, set_join, sharding, toxicity, vector_links

VOCABULARY = "the of and to in is it on with that are for was be by from as an or at lake road tree".split()


def prose(seed: int, length: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(VOCABULARY) + chosen.choice(["", "", "s", "ing", "ed", "er"]) for _ in range(length))


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up documents: near and exact copies, null, empty and blank texts, one very long text, clashing column names."""
    base = prose(1, 400)
    texts = [base, base, base + " end", base.replace("lake", "pond", 1), None, "", " \n\t ", "one", "One", "two words", prose(2, 30_000)]
    texts += [base.replace(" ", f" w{i} ", 1) for i in range(60)] + [prose(seed, 5 + seed * 3) for seed in range(10, 60)]
    return spark.createDataFrame([(i, text, "x", i, None) for i, text in enumerate(texts)], "doc_id long, text string, token string, id long, n int")


def plain_components(count: int, links) -> list[int]:
    label = list(range(count))
    for _ in range(count):
        before = list(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        if before == label:
            break
    return label


def test_set_join_equals_all_pairs(spark, rows, tmp_path):
    def shingles(text):
        words = (text or "").split()
        words = [word.lower() for word in words]
        return {tuple(words[i : i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set())

    sets = [shingles(row["text"]) for row in rows.orderBy("doc_id").collect()]
    links = [(a, b) for a, b in combinations(range(len(sets)), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
    label = plain_components(len(sets), links)
    found = {row[0]: tuple(row[1:]) for row in set_join.join(rows, f"{tmp_path}/sets").collect()}
    assert found == {i: (len(sets[i]), label[i]) for i in range(len(sets))}


def test_set_join_of_large_batches(spark, tmp_path):
    texts = [f"{prose(seed % 4_000, 9)} {seed % 4_000}" for seed in range(6_000)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {row[0]: (row[1], row[2]) for row in set_join.join(table, f"{tmp_path}/sets").collect()}
    sizes = [len({tuple(words[i : i + 3]) for i in range(8)}) for words in map(str.split, texts)]
    assert [found[i] for i in range(6_000)] == [(sizes[i], i % 4_000) for i in range(6_000)]


def test_components_of_chain_and_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(3, 3), (None, 4)]
    found = {row["node"]: row["component"] for row in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {i: 7 for i in range(7, 60)}


def test_encoding_equals_tokenizers_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, own, chosen = Tokenizer.from_file(path), bpe.codec(path), random.Random(3)
    parts = ["a", "b", " ", "  ", "\n", "é", "'s", "12", "!", "日本", "<|endoftext|>", "the", "\t", " ", "ing", "🎉"]
    texts = ["".join(chosen.choices(parts, k=size)) for size in [0, 1, 5, 40] * 60]
    texts += ["".join(chosen.choices([part for part in parts if not part.isspace()], k=6_000)) for _ in range(4)]
    texts += ["a" * 30_001, "日" * 5_000, " " * 5_000 + "x", None]
    for text in texts:
        ids = own.encode(text)
        assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids
        assert own.decode(ids) == (text or "")


def test_encoding_columns(spark, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = rows.withColumn("ids", bpe.encoder(path)("text")).withColumn("back", bpe.decoder(path)("ids")).withColumn("trip", bpe.round_trip(path)("text"))
    for row in encoded.collect():
        assert row["back"] == (row["text"] or "")
        assert row["trip"]["n_tokens"] == len(row["ids"])
        assert row["trip"]["decoded_sha256"] == hashlib.sha256((row["text"] or "").encode()).hexdigest()
        assert row["trip"]["ids_sha256"] == hashlib.sha256(np.array(row["ids"], "<u4").tobytes()).hexdigest()


def test_shards_are_even_and_gapless(spark):
    texts = [(i, ("a" * (i % 50 + 1)) if i % 3 else "same text", "en" if i % 4 else None) for i in range(4_000)] + [(4_000, None, "en")]
    documents = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    dimensions = {"language": sharding.category(F.col("lang")), "length": sharding.magnitude(F.octet_length("text"))}
    measured = sharding.measured(documents, dimensions)
    placed = sharding.assign(measured, list(dimensions), 7).toPandas()
    assert sorted(placed["id"]) == list(range(4_001))
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 7 and sizes.max() - sizes.min() < 0.01 * sizes.mean() + 66
    assert all(sorted(part["slot"]) == list(range(len(part))) for _, part in placed.groupby("shard"))
    assert sharding.assign(measured.limit(0), list(dimensions), 7).count() == 0


def test_language_model_counts_and_sums(spark, rows, tmp_path):
    scored = language_model.score(rows, F.col("doc_id") % 5 != 2, f"{tmp_path}/model", start_texts=20)
    tokens = {row["doc_id"]: (row["text"] or "").lower().split() + [" "] for row in rows.collect()}
    counts = Counter(token for i, words in tokens.items() if i % 5 != 2 for token in words)
    total = sum(counts.values())
    for row in scored.collect():
        words = tokens[row["doc_id"]]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words), sum(counts[word] > 0 for word in words), total)
        assert math.isclose(row["base_score"], sum(math.log10((counts[word] + 1) / (total + len(counts) + 1)) for word in words), rel_tol=1e-9)
        assert row["score"] < 0


def test_forward_recursion_equals_sum_over_paths():
    numbers = np.random.default_rng(5)
    counts = numbers.random(language_model.STATES + language_model.STATES**2 + language_model.CLASSES * language_model.STATES)
    chain = language_model.Chain.from_counts(counts)
    sequences = [np.array([3, 9, 9, 0]), np.array([0]), np.array([5, 0])]
    likelihood, expected = language_model.recursions(chain, sequences, True)
    for found, sequence in zip(likelihood, sequences):
        paths = np.stack(np.meshgrid(*[range(language_model.STATES)] * len(sequence), indexing="ij"), -1).reshape(-1, len(sequence))
        chance = chain.first[paths[:, 0]] * chain.emits[sequence[0], paths[:, 0]]
        for t in range(1, len(sequence)):
            chance = chance * chain.moves[paths[:, t - 1], paths[:, t]] * chain.emits[sequence[t], paths[:, t]]
        assert math.isclose(found, math.log10(chance.sum()), rel_tol=1e-9)
    moves, emits = expected[language_model.STATES : language_model.STATES * (1 + language_model.STATES)], expected[language_model.STATES * (1 + language_model.STATES) :]
    assert math.isclose(moves.sum(), 4) and math.isclose(emits.sum(), 7)


def test_leaks_survive_changed_numbers_but_not_clashing_slots(spark):
    benchmark = spark.createDataFrame([(1, "Tom has 12 apples and gives 5 apples to Ann who eats 2 kg of them today"), (2, "short text here"), (3, None), (4, "")], "item_id long, text string")
    documents = spark.createDataFrame(
        [
            (10, "so Bob has 13 apples and gives 4 apples to Eve who eats 7 kg of them today ok"),
            (11, "now Tom has 12 apples and gives 12 apples to Ann who eats 12 kg of them today"),
            (12, "a short text here too"), (13, None), (14, ""), (15, prose(4, 500)), (16, prose(5, 9_000) + " Tom has 12 apples and gives 5 apples to Ann who eats 2 kg of them today"),
        ],
        "doc_id long, text string",
    )
    found = {(row["doc_id"], row["item_id"]) for row in decontamination.leaks(documents, benchmark).collect()}
    assert found == {(10, 1), (12, 2), (16, 1)}
    assert decontamination.leaks(documents, benchmark.limit(0)).count() == 0


def test_exact_copies_leak_whatever_they_consist_of(spark):
    passage = "The old mill of Hartwell stands near the river and Hartwell was founded by monks who came from the north in spring"
    items = [(1, "Who wrote Hamlet?"), (2, "What is 37 * 48?"), (3, passage), (4, "12 34 56 78 90 11 22 33 44 55")]
    documents = [(10, "quiz: Who wrote Hamlet? Nobody knew."), (11, "so what is 37 * 48? say it"), (12, "x " + passage.replace("Hartwell was", "Brampton was") + " y"),
                 (13, "see 12 34 56 78 90 11 22 33 44 55"), (14, "who wrote Macbeth then"), (15, "12 34 56 78 91 11 22 34 44 55")]
    found = {(row["doc_id"], row["item_id"]) for row in decontamination.leaks(spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert found == {(10, 1), (11, 2), (12, 3), (13, 4)}


def test_leaks_of_copied_windows_equal_brute_force(spark):
    texts = [prose(seed, 40) for seed in range(40)]
    documents = [(seed, f"{prose(seed + 500, 30)} {' '.join(texts[seed % 40].split()[seed % 20 : seed % 20 + seed % 13])} {prose(seed + 900, 9)}") for seed in range(2_500)]
    windows = {tuple(words[i : i + 8]): item for item, words in enumerate(map(str.split, texts)) for i in range(33)}
    expected = {(doc, windows[window]) for doc, text in documents for words in [text.split()] for i in range(len(words) - 7) if (window := tuple(words[i : i + 8])) in windows}
    found = decontamination.leaks(spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(list(enumerate(texts)), "item_id long, text string"))
    assert {(row["doc_id"], row["item_id"]) for row in found.collect()} == expected


def test_toxicity_learns_gapped_insults():
    insults = ["idiot", "moron", "scumbag"]  # made-up training texts
    texts = [prose(seed, 60) + (f" {insults[seed % 3]} " if seed % 4 == 0 else " ") + prose(seed + 999, 20) for seed in range(600)]
    labels = np.array([seed % 4 == 0 for seed in range(600)])
    model = toxicity.fit(pa.array(texts[:450]), labels[:450])
    held = toxicity.score_texts(model, pa.array(texts[450:]))
    assert ((held >= 0.5) == labels[450:]).mean() > 0.97
    odd = toxicity.score_texts(model, pa.array(["the i.d.i.o.t", "the m o r o n here", None, "", "the lake"]))
    assert (odd[:2] > 0.5).all() and (odd[2:] < 0.3).all()
    assert len(toxicity.score_texts(toxicity.fit(pa.array([], pa.string()), np.array([])), pa.array(["x"]))) == 1


def test_toxicity_holds_the_words_of_a_few_texts_at_a_time(monkeypatch):
    held, scores = [], toxicity.word_scores
    monkeypatch.setattr(toxicity, "word_scores", lambda weights, bias, strings: held.append(len(strings)) or scores(weights, bias, strings))
    model = toxicity.Model(np.random.default_rng(1).normal(size=toxicity.SYMBOLS**3), 0.0, 1.0, 0.0)
    texts = [f"word{chr(97 + i % 26)} {i}x" for i in range(3 * toxicity.SCORED_AT_ONCE)]
    together = toxicity.score_texts(model, pa.array(texts))
    assert max(held) <= 2 * toxicity.SCORED_AT_ONCE
    assert together[::997].tolist() == [toxicity.score_texts(model, pa.array([text]))[0] for text in texts[::997]]


def test_memory_of_a_batch_goes_back_to_the_system():
    def resident() -> float:
        with open("/proc/self/statm") as file:
            return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6

    batch = pa.RecordBatch.from_pydict({"text": [f"{prose(seed, 50)} " * 60 for seed in range(1_000)]})
    for part in components.in_parts(iter([batch]), 500):
        set_join.shingle_sets(part["text"], 3)
    after = resident()
    pa.default_memory_pool().release_unused()
    assert after - resident() < 4


def test_toxicity_is_trained_from_tables(spark):
    texts = [(seed, prose(seed, 40) + (" moron" if seed % 3 == 0 else "")) for seed in range(240)] + [(900, None), (901, "")]  # made-up training texts
    documents = spark.createDataFrame(texts, "doc_id long, text string").withColumn("label", F.lit("x"))
    labels = spark.createDataFrame([(seed, int(seed % 3 == 0)) for seed in range(240)] + [(900, 0), (None, 1), (5_000, 1), (901, None)], "doc_id long, toxic int")
    score = toxicity.scorer(toxicity.train(documents, labels))
    found = {row[0]: row[1] for row in documents.select("doc_id", score("text")).collect()}
    assert all((found[seed] >= 0.5) == (seed % 3 == 0) for seed in range(240)) and found[900] == found[901] < 0.5
    untrained = toxicity.scorer(toxicity.train(documents, labels.limit(0)))
    assert len({row[0] for row in documents.select(untrained("text")).collect()}) == 1


def test_archives_return_every_page(spark, tmp_path):
    pages = [(1, "http://a/x\r\ny", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b", None), (4, "http://c", ""), (5, "http://d", "x" * 300_000), (6, "http://a", "<p>é</p>")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = archives.write(table, f"{tmp_path}/archives")
    found = {row["page"]: row for row in archives.read(index, f"{tmp_path}/archives").collect()}
    assert {page: row["refers_to"] for page, row in found.items()} == {1: None, 2: 1, 3: None, 4: 3, 5: None, 6: 1}
    for page, _, html in pages:
        payload = (html or "").encode()
        assert (found[page]["payload_bytes"], found[page]["payload_digest"]) == (len(payload), archives.digest_of(payload))
        assert found[page]["record_type"] == "response" and bytes(found[page]["payload"]) == payload or found[page]["payload"] is None
    assert archives.read(index.where("page = 5"), f"{tmp_path}/archives").count() == 1


def test_main_text_leaves_out_the_rest(spark):
    page = (
        '<html><head><title>t</title><script>var a="<p>no</p>";</script></head><body><header>Site</header><nav><a href="/">Home</a></nav>'
        '<div class="cookie-notice"><p>We use cookies</p></div><article><h1>Caf&eacute; &amp; bar</h1><p>First\n  part<br>goes on.<p>Second <b>part</b>.</p>'
        '<div class="ad">Buy now</div><form><p>Mail</p></form><section class="comments"><p>Nice one!</p></section></article><aside>More</aside><footer>&copy;</footer>'
    )
    table = spark.createDataFrame([(1, "http://a.example/1", page), (2, "http://a.example/2", page), (3, None, None), (4, "nonsense", "plain text"), (5, "http://a.example/5", "")], "page_id long, url string, html string")
    found = {row["page_id"]: (row["text"], row["n_chars"]) for row in extraction.extract(table).collect()}
    text = "Café & bar\nFirst part goes on.\nSecond part."
    assert found == {1: (text, len(text)), 2: (text, len(text)), 3: ("", 0), 4: ("plain text", 10), 5: ("", 0)}


@pytest.mark.parametrize(
    ("inner", "text"),
    [
        ("<article><h1>Title</h1><p>Lead.</p><div class='body'>{long}</div></article>", "Title\nLead.\n{long}"),
        ("<article><section>{long}</section><section><p>Short end.</p></section></article>", "{long}\nShort end."),
        ("<article><div class='post-header'><h1 class='header'>Title</h1></div><div>{long}</div><div class='ad'>Buy</div></article>", "Title\n{long}"),
        ("<div class='post'><h1>Title</h1><div>{long}</div></div>", "Title\n{long}"),
        ("<article>{long}<p class='ad'>Buy this.</p><p>End.</p></article>", "{long}\nEnd."),
        ("<main><article>{long}</article><p>Elsewhere</p></main>", "{long}"),
    ],
)
def test_whole_articles_without_adverts(inner, text):
    long = prose(3, 300)
    page = f"<body><nav><a href='/'>Home</a></nav>{inner.format(long=f'<p>{long}</p>')}<footer>Imprint</footer></body>"
    found = extraction.blocks(page)
    assert extraction.text_at(found, None) == extraction.text_at(found, [extraction.best_path(found)]) == text.format(long=long)


def test_vector_links_equal_all_pairs(spark):
    numbers = np.random.default_rng(2)
    centres = numbers.normal(size=(300, 16))
    vectors = np.concatenate([centres, centres[:40] + 0.03 * numbers.normal(size=(40, 16)), centres[0] + 0.05 * numbers.normal(size=(150, 16))])
    rows = [(i, [float(x) for x in np.float32(vector)], i % 2 if i < 340 else 0) for i, vector in enumerate(vectors)]
    rows += [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, rows[0][1], None), (904, [1.0, 2.0], 0), (905, [None] + [1.0] * 15, 0)]
    units = np.array([row[1] for row in rows[:490]])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([row[2] for row in rows[:490]])
    near = (units @ units.T >= 0.98) & (labels[:, None] == labels) & ~np.eye(490, dtype=bool)
    label = plain_components(490, list(zip(*np.nonzero(near))))
    found = {row[0]: tuple(row[1:]) for row in vector_links.link(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert found == {i: (int(near[i].sum()), int(label[i]), label[i] == i) for i in range(490)} | {i: (0, i, True) for i in range(900, 906)}


def test_groups_of_near_vectors_join_across_full_lists(spark):
    step = math.acos(0.985)
    numbers = np.random.default_rng(4)
    vectors = [[math.cos(side * step), math.sin(side * step)] + [0.0] * 14 for side in (0, 1) for _ in range(20)]
    nearly = np.array(vectors) + 1e-5 * numbers.normal(size=(40, 16))
    rows = [(i, vector, 0) for i, vector in enumerate(vectors)] + [(100 + i, vector.tolist(), 1) for i, vector in enumerate(nearly)]
    found = {tuple(row) for row in vector_links.link(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert found == {(first + i, 39, first, i == 0) for first in (0, 100) for i in range(40)}


def test_lone_pairs_in_one_large_label(spark):
    numbers = np.random.default_rng(5)
    vectors = numbers.normal(size=(16_000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    aside = numbers.normal(size=(200, 32))
    aside -= (aside * vectors[:200]).sum(axis=1, keepdims=True) * vectors[:200]
    vectors[200:400] = 0.981 * vectors[:200] + math.sqrt(1 - 0.981**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    labels = np.where(np.arange(16_000) < 15_000, 0, np.arange(16_000))
    table = pa.table({"vec_id": np.arange(16_000), "embedding": pa.array(list(vectors.astype(np.float32))), "label": labels})
    found = {row[0]: row[1:] for row in vector_links.link(spark.createDataFrame(table)).collect()}
    assert sum(found[200 + i] == (1, i, False) for i in range(200)) >= 198
    assert sum(links for links, _, _ in found.values()) <= 400


def test_licences_in_other_spelling(spark):
    texts = [(1, "Copyright 2020 Somebody\nlicensed under the APACHE licence, version 2.0"), (2, "words\nReleased under the MIT license\nwords"), (3, None), (4, ""), (5, "Licensed under the Apache License, Version 1.1."), (6, "licensed under CC-BY-NC 4"), (7, "/* (c) 2021 Somebody */\r\n\r\nLicensed under the\nApache License v2.0\n")]
    found = {tuple(row) for row in licences.find(spark.createDataFrame(texts, "doc_id long, text string"), licences.notices(spark)).collect()}
    assert found == {(1, "Apache-2.0", True), (2, "MIT", False), (6, "CC-BY-NC-4.0", True), (7, "Apache-2.0", True)}


def test_licences_of_whole_texts(spark):
    def text(name: str) -> str:
        return (licences.TEXTS / f"{name}.txt").read_text(encoding="utf-8")

    mit = " ".join(text("MIT").partition("\n\n")[2].split())
    narrow = "\n".join(textwrap.wrap(mit, 31))  # other line ends, some before the word copyright
    # Made-up holders of rights.
    holder = text("BSD-3-Clause").replace("the copyright holder nor", "Example Works nor").replace("THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "EXAMPLE WORKS")
    texts = {
        "MIT": ["The MIT License (MIT)\n\nCopyright (c) 2020 Somebody\n\n" + mit, narrow],
        "BSD-3-Clause": ["Copyright 2021 Example Works\nAll rights reserved.\n\n" + holder],
        "Apache-2.0": [text("Apache-2.0"), text("Apache-2.0").partition("END OF TERMS")[0], "# " + text("Apache-2.0__header").replace("\n", "\n# ")],
        "MPL-2.0": [text("MPL-2.0")], "GPL-3.0": [text("GPL-3.0")], "GPL-2.0": [text("GPL-2.0"), "This program is released under the GPL v2."],
    }
    rows = [(i, licence, words) for i, (licence, words) in enumerate((licence, words) for licence, several in texts.items() for words in several)]
    rows.append((99, None, mit.replace("free of charge", "for a fee")))
    found = {tuple(row) for row in licences.find(spark.createDataFrame(rows, "doc_id long, licence string, text string").drop("licence"), licences.notices(spark)).collect()}
    assert found == {(i, licence, True) for i, licence, _ in rows if licence}


def test_sketches_never_rule_out_a_linked_pair():
    random = np.random.default_rng(5)
    for ours, theirs, shared in [(900, 1100, 880), (3000, 3000, 2700), (200, 5000, 100), (60, 66, 60), (0, 40, 0)]:
        hashes = random.integers(0, 1 << 64, ours + theirs - shared, dtype=np.uint64)
        one, other = np.sort(hashes[:ours]), np.sort(hashes[ours - shared :])
        apart = set_join.fewest_apart(set_join.sketch(one), set_join.sketch(other))
        assert apart <= ours + theirs - 2 * shared
        assert (set_join.unpacked(set_join.packed(one)) == one >> np.uint64(16) << np.uint64(16)).all()
    strangers = [random.integers(0, 1 << 64, 3000, dtype=np.uint64) for _ in range(2)]
    assert set_join.fewest_apart(*map(set_join.sketch, strangers)) > set_join.most_apart(3000, 3000, 80)


def test_leaks_are_searched_in_small_batches(spark, root, monkeypatch):
    # The search is made up for the test: it reports every document of a batch that is too large.
    def large(batches):
        for batch in batches:
            yield batch.select(["doc_id"]).slice(0, batch.num_rows if batch.num_rows > corpus_pipeline.SEARCHED_AT_ONCE else 0)

    monkeypatch.setattr(corpus_pipeline.decontamination, "leaks", lambda documents, benchmark: documents.mapInArrow(large, "doc_id long"))
    documents = spark.range(0, 3 * corpus_pipeline.SEARCHED_AT_ONCE, 1, 1).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    assert corpus_pipeline.drop_leaked(spark, documents, root).count() == 3 * corpus_pipeline.SEARCHED_AT_ONCE
