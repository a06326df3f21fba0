"""Words of whole texts as integer codes, for work on Arrow batches inside tasks.

A word is a longest run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return, after lower-casing A to Z. Null and empty texts have no words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def encode(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(starts, codes, vocabulary): the words of text i are ``vocabulary[codes[starts[i]:starts[i + 1]]]``."""
    texts = texts.take(pa.array(np.arange(len(texts))))  # casting a slice leaves offsets that later kernels misread
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    starts = np.asarray(lists.offsets, dtype=np.int64)
    starts = starts - starts[0]
    encoded = pc.dictionary_encode(lists.flatten())
    codes = np.asarray(encoded.indices, dtype=np.int64)
    vocabulary = encoded.dictionary
    blank = pc.index(vocabulary, pa.scalar("", vocabulary.type)).as_py()
    if blank >= 0:
        kept = codes != blank
        starts = np.concatenate([[0], np.cumsum(kept)])[starts]
        codes = codes[kept]
    return starts, codes, vocabulary


def hashes(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash per word, the same in every task: a sum over its bytes, weighted by place."""
    words = vocabulary.cast(pa.large_binary())
    offsets = np.frombuffer(words.buffers()[1], dtype=np.int64)[words.offset : words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    sizes = np.diff(offsets)
    places = np.arange(len(data)) - np.repeat(offsets[:-1], sizes)
    weights = mix(np.arange(1, sizes.max(initial=0) + 1, dtype=np.uint64) << np.uint64(32)) | np.uint64(1)
    symbols = mix(np.arange(1, 257, dtype=np.uint64))
    with np.errstate(over="ignore"):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(symbols[data] * weights[places], dtype=np.uint64)])
        return mix(sums[offsets[1:]] - sums[offsets[:-1]] + sizes.astype(np.uint64))


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values one to one, so that sums of them make good hashes."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def windows(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words; entry i covers words i to i + size - 1 of the flat sequence."""
    count = max(0, len(word_hashes) - size + 1)
    total = np.zeros(count, dtype=np.uint64)
    with np.errstate(over="ignore"):
        for place in range(size):
            total = mix(total * np.uint64(3) + word_hashes[place : place + count])
    return total
