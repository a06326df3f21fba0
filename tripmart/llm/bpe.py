"""Byte-pair encoding and decoding of whole texts, token for token as the tokenizers library does it.

A long text without spaces (an encoded blob, a script that writes none) is halved until its parts are short;
the parts are encoded one by one and joined again in pairs. Around each join a window of tokens is encoded
anew and grown until its first and last tokens equal those of the two sides. Byte-pair encoding is local: a
token sequence is the right one if every two neighbours are, so from there on both sides stand.

Everything else encodes in linear time as it is. The split pattern always cuts before a single space that
stands between two non-spaces, so what lies between such spaces encodes independently.

Null texts encode as empty ones. Texts that hold a special token's characters get that token, as the library
gives it. Tokenizer files with a byte-level pre-tokenizer without a prefix space can be used.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

LEAF_CHARS = 2_000
WINDOW_TOKENS = 8
TEXTS_AT_ONCE = 500
# How byte-level vocabularies split text before merging bytes.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Codec:
    """One tokenizer file, ready for batches of texts."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        special = {token.content: index for index, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.special = tuple(special)
        byte_of = _byte_symbols()
        symbols = [b""] * self.tokenizer.get_vocab_size(with_added_tokens=True)
        for token, index in self.tokenizer.get_vocab(with_added_tokens=True).items():
            symbols[index] = token.encode() if token in special else bytes(byte_of[mark] for mark in token)
        self.lengths = np.array([len(symbol) for symbol in symbols], dtype=np.int64)
        self.places = np.concatenate([[0], np.cumsum(self.lengths)])
        self.bytes = np.frombuffer(b"".join(symbols), dtype=np.uint8)
        merges = [pair if isinstance(pair, list) else pair.split(" ") for pair in json.loads(self.tokenizer.to_str())["model"]["merges"]]
        if all(self.tokenizer.token_to_id("".join(pair)) == 256 + rank for rank, pair in enumerate(merges)):
            import tiktoken  # several times faster, and the same tokens where ids follow the order of the merges

            ranks = {symbol: index for index, symbol in enumerate(symbols) if index not in special.values()}
            fast = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
            with_special = partial(fast.encode, allowed_special="all")
            self.ids = lambda text: with_special(text) if any(map(text.__contains__, special)) else fast.encode_ordinary(text)
        else:
            self.ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of one whole text."""
        text = text or ""
        fields = text.split(" ")
        if max(map(len, fields)) <= LEAF_CHARS:
            return np.array(self.ids(text), dtype=np.uint32)
        ids, piece = [], fields[0]
        for field in fields[1:]:
            if not piece or piece[-1].isspace() or not field or field[0].isspace():
                piece += " " + field
            else:
                ids += self._piece(piece)
                piece = " " + field
        return np.array(ids + self._piece(piece), dtype=np.uint32)

    def _piece(self, piece: str) -> list[int]:
        if len(piece) <= LEAF_CHARS:
            return self.ids(piece)
        cuts = self._cuts(piece)
        return self._joined([self.ids(piece[begin:end]) for begin, end in zip(cuts, cuts[1:])])

    def _cuts(self, piece: str) -> list[int]:
        """Places that halve the piece until no part is over the leaf length, never inside a special token."""
        parts = 1 << (len(piece) // LEAF_CHARS).bit_length()
        cuts = [len(piece) * i // parts for i in range(parts + 1)]
        for token in self.special:
            for i, cut in enumerate(cuts[1:-1], 1):
                found = piece.find(token, max(0, cut - len(token) + 1), cut + len(token) - 1)
                if 0 <= found < cut:
                    cuts[i] = found
        return sorted(set(cuts))

    def _joined(self, parts: list[list[int]]) -> list[int]:
        while len(parts) > 1:
            parts = [self._join(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        return parts[0]

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        size = WINDOW_TOKENS
        while True:
            start, end = max(0, len(left) - size), min(len(right), size)
            window = self.decode_bytes(np.array(left[start:] + right[:end], dtype=np.int64))
            size *= 2
            whole = start == 0 and end == len(right)
            try:
                text = window.decode()
            except UnicodeDecodeError:  # the window's edge lies within a character
                if not whole:
                    continue
                raise
            middle = self.ids(text)
            if whole or ((start == 0 or middle[:2] == left[start : start + 2]) and (end == len(right) or middle[-2:] == right[end - 2 : end])):
                return left[:start] + middle + right[end:]

    def decode_bytes(self, ids: np.ndarray) -> bytes:
        return _gather(self.bytes, self.places[ids], self.lengths[ids]).tobytes()

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, special tokens included; bytes that form no character become U+FFFD."""
        return self.decode_bytes(np.asarray(ids, dtype=np.int64)).decode(errors="replace")


def _byte_symbols() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + place): byte for place, byte in enumerate(others)}


def _gather(values: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenation of ``values[begin : begin + size]`` for all pairs."""
    shifts = begins - np.concatenate([[0], np.cumsum(sizes)[:-1]]) if len(sizes) else begins
    return values[np.repeat(shifts, sizes) + np.arange(int(sizes.sum()))]


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    return Codec(path)


def encoder(path: str) -> Callable[[Column], Column]:
    """Column function from text to the array of its token ids."""

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        kind, own = pa.list_(pa.int32()), codec(path)
        parts = [texts.slice(start, TEXTS_AT_ONCE) for start in range(0, len(texts), TEXTS_AT_ONCE)]
        ids = pa.concat_arrays([pa.array([], kind), *[pa.array([own.encode(text.as_py()).astype(np.int32) for text in part], kind) for part in parts]])
        pa.default_memory_pool().release_unused()  # the process lives on and would keep it through later work
        return ids

    return token_ids


def decoder(path: str) -> Callable[[Column], Column]:
    """Column function from an array of token ids to text; null for null."""

    @F.arrow_udf("string")
    def text(ids: pa.Array) -> pa.Array:
        return pa.array([None if row is None else codec(path).decode(row) for row in ids.to_pylist()], pa.string())

    return text


def round_trip(path: str) -> Callable[[Column], Column]:
    """Column function: encode, decode again, and keep the count and digests, so that no ids leave the task."""

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pa.Array) -> pa.Array:
        own = codec(path)
        counts, ids_digests, text_digests = [], [], []
        for text in texts:
            ids = own.encode(text.as_py())
            counts.append(len(ids))
            ids_digests.append(hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest())
            text_digests.append(hashlib.sha256(own.decode(ids).encode()).hexdigest())
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())], ["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests
