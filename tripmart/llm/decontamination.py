"""Documents that hold benchmark passages, also when numbers, names or units were changed.

Texts become templates: numbers turn into ``<num>``, units after a number into ``<unit>``, and capitalised words
inside a sentence into ``<name>``. Windows of template words are hashed and looked up among the windows of the
benchmark. A document leaks an item if matched windows agree on the slots: each value of the item stands
for one value of the document, and no two of them for the same one. Matches that are mere coincidences of the
template, such as two unrelated price lists, fail that check, as do windows with too few plain words.

Windows are also looked up by their literal words. One that is copied word for word needs no check and may consist of
names and numbers alone, so an exact copy is found whatever else was changed around it.

The benchmark is looked up in blocks of at most ``BLOCK_WINDOWS`` windows, each sent to all tasks, so documents
are never shuffled. Null and empty texts leak nothing. Items shorter than a window are matched whole; items
without words are never matched. Repeated items and documents each give their own rows.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm import words
from tripmart.llm.components import in_parts

WINDOW = 8
PLAIN_WORDS = 4  # a window must hold this many words that are no placeholders
BLOCK_WINDOWS = 2_000_000
UNITS = "mm cm m km in ft yd mi mg g kg lb oz ml l s min h hr hrs ms hz khz mhz ghz w kw v kb mb gb tb usd eur gbp dollars euros pounds percent % miles meters metres kilometers hours minutes seconds days weeks months years degrees".split()
NUMBER = r"^[$€£+-]?\d[\d.,:/]*(?:%|st|nd|rd|th)?$"
CLOSING = r"""[.!?:|]["')\]”’»]*$"""  # a word that ends a sentence or cell
EDGES = "\"'()[]{}<>.,;:!?¡¿«»“”‘’|*_-"
NUM, UNIT, NAME = np.uint64(1), np.uint64(2), np.uint64(3)


class Templates:
    """Template hashes of the words of a batch of texts, with the words themselves for the slot check."""

    def __init__(self, texts: pa.Array):
        self.starts, self.codes, vocabulary = words.encode(texts, lower=False)
        plain = pc.utf8_trim(vocabulary, EDGES)
        self.values = pc.utf8_lower(plain)

        def per_word(flags: pa.Array) -> np.ndarray:
            return flags.to_numpy(zero_copy_only=False).astype(bool)[self.codes]

        kept = ~per_word(pc.equal(plain, ""))
        ends = per_word(pc.match_substring_regex(vocabulary, CLOSING))
        is_number = per_word(pc.match_substring_regex(plain, NUMBER))
        is_unit = per_word(pc.is_in(self.values, pa.array(UNITS, self.values.type)))
        capital = per_word(pc.utf8_is_upper(pc.utf8_slice_codeunits(plain, 0, 1)))
        # A mark that stands alone is no word, but may still end a sentence.
        opens = np.concatenate([[True], ends[:-1]]) if len(ends) else ends
        opens[self.starts[:-1][np.diff(self.starts) > 0]] = True
        self.codes, opens, is_number, is_unit, capital = (values[kept] for values in (self.codes, opens, is_number, is_unit, capital))
        self.starts = np.concatenate([[0], np.cumsum(kept)])[self.starts]
        sequence = words.hashes(self.values)[self.codes]
        is_unit[1:] &= is_number[:-1]
        is_unit[:1] = False
        is_name = capital & ~opens & ~is_number & ~is_unit
        self.slots = is_number | is_unit | is_name
        self.literal = sequence
        self.template = np.where(is_number, NUM, np.where(is_unit, UNIT, np.where(is_name, NAME, sequence)))

    def windows(self, size: int, literal: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """(places, hashes) of windows that lie in one text; those of templates have enough plain words."""
        hashed = words.windows(self.literal if literal else self.template, size)
        places = np.arange(len(hashed))
        filled = np.concatenate([[0], np.cumsum(~self.slots)])
        last = np.repeat(self.starts[1:], np.diff(self.starts))[: len(hashed)]
        inside = places + size <= last
        if not literal:
            inside &= (filled[size:] - filled[:-size] >= min(size, PLAIN_WORDS))[: len(hashed)]
        return places[inside], hashed[inside]

    def value(self, place: int) -> str:
        return self.values[int(self.codes[place])].as_py()


class Index:
    """Windows of a block of benchmark items, by hash."""

    def __init__(self, items: list[int], texts: list[str | None]):
        self.items, self.templates = items, Templates(pa.array(texts, pa.string()))
        starts = self.templates.starts
        lengths = np.diff(starts)
        self.sizes = sorted({WINDOW, *(int(length) for length in lengths if 0 < length < WINDOW)}, reverse=True)
        self.tables = {}
        for size, literal in product(self.sizes, (False, True)):
            places, hashed = self.templates.windows(size, literal)
            owner = np.searchsorted(starts, places, "right") - 1
            own = lengths[owner] == size if size < WINDOW else np.ones(len(places), bool)
            order = np.argsort(hashed[own], kind="stable")
            self.tables[size, literal] = hashed[own][order], places[own][order], owner[own][order]

    def matches(self, texts: pa.Array) -> list[tuple[int, int, int, int]]:
        """(text, item, matched windows, changed slots) for every leak."""
        theirs, found = Templates(texts), defaultdict(list)
        for (size, literal), (hashed, places, owner) in self.tables.items():
            if not len(hashed):
                continue
            own_places, own_hashes = theirs.windows(size, literal)
            at = np.searchsorted(hashed, own_hashes)
            hit = hashed[np.minimum(at, len(hashed) - 1)] == own_hashes
            for place, first, key in zip(own_places[hit], at[hit], own_hashes[hit]):
                text = int(np.searchsorted(theirs.starts, place, "right")) - 1
                while first < len(hashed) and hashed[first] == key:
                    found[text, int(owner[first])].append((int(place), int(places[first]), size, literal))
                    first += 1
        leaks = []
        for (text, item), pairs in sorted(found.items()):
            # By alignment: a passage may stand in a text more than once, each time with other values.
            runs, copied = defaultdict(set), defaultdict(set)
            for place, source, size, literal in pairs:
                (copied if literal else runs)[place - source].update(range(source, source + size))
            changed = {shift: self._changed(theirs, run, shift) for shift, run in runs.items()}
            agreeing = [(len(runs[shift]), slots) for shift, slots in changed.items() if slots is not None]
            best = max(agreeing + [(len(run), 0) for shift, run in copied.items() if changed.get(shift) is None], default=None)
            if best:
                leaks.append((text, self.items[item], len({pair[:2] for pair in pairs}), best[1]))
        return leaks

    def _changed(self, theirs: Templates, run: set[int], shift: int) -> int | None:
        """How many slot values differ, or None if the values don't correspond one to one."""
        forth, back = {}, {}
        for source in run:
            if self.templates.slots[source]:
                ours, other = self.templates.value(source), theirs.value(source + shift)
                if forth.setdefault(ours, other) != other or back.setdefault(other, ours) != ours:
                    return None
        return sum(ours != other for ours, other in forth.items())


def blocks(benchmark: DataFrame, item_column: str = "item_id", text_column: str = "text", block_chars: int = BLOCK_WINDOWS * 4) -> list[tuple[int, int]]:
    """Ranges of items, by place in id order, whose texts stay under the block size together."""
    from pyspark.sql import Window

    sized = benchmark.select(F.pmod(F.xxhash64(item_column), F.lit(1 << 20)).alias("part"), F.coalesce(F.length(text_column), F.lit(0)).alias("chars")).groupBy("part").agg(F.sum("chars").alias("chars"))
    running = sized.withColumn("block", F.floor(F.sum("chars").over(Window.orderBy("part")) / block_chars))
    return [(row["low"], row["high"]) for row in running.groupBy("block").agg(F.min("part").alias("low"), F.max("part").alias("high")).orderBy("block").collect()]


def leaks(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """One row per document and benchmark item it holds: (id, item, matched windows, changed slots)."""
    schema = f"{id_column} long, {item_column} long, windows long, changed_slots long"
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    part = F.pmod(F.xxhash64(item_column), F.lit(1 << 20))
    result = documents.sparkSession.createDataFrame([], schema)
    for low, high in blocks(benchmark, item_column, item_text_column):
        held = benchmark.where(part.between(low, high)).select(F.col(item_column).cast("long").alias("item"), F.col(item_text_column).alias("text")).orderBy("item", "text").toArrow()
        index = documents.sparkSession.sparkContext.broadcast(Index(held["item"].to_pylist(), held["text"].to_pylist()))

        def search(batches, index=index):
            for batch in in_parts(batches, 500):
                rows = index.value.matches(batch["text"])
                ids = batch["id"].to_pylist()
                columns = list(zip(*[(ids[text], *rest) for text, *rest in rows])) or [[], [], [], []]
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], [id_column, item_column, "windows", "changed_slots"])

        result = result.unionByName(texts.mapInArrow(search, schema))
    return result
