"""SentencePiece encoding and decoding of whole texts with merge-type vocabularies.

All neighbouring symbols of a text whose joint text is a piece stand on an agenda. The pair with the highest score
(of equal ones the leftmost) is joined, its new neighbours join the agenda, and so on until it is empty. Symbols
that are no piece become their bytes, or the unknown piece where the vocabulary has no bytes.

No piece of such a vocabulary goes on after a word into the next space, so each word with the spaces before it
encodes by itself, and a task keeps the ids of the words that it has met. The words new in an Arrow batch
work off their agendas side by side, one row of pair scores for each. The sentencepiece library reads the model
file, normalises texts and decodes ids.

Null texts encode as empty ones, which have only the begin and end ids. Long texts, with or without spaces, are
encoded whole, in a time that grows little faster than their length. Equal texts get equal ids.
"""

from __future__ import annotations

import hashlib
import re
import sys
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
REMEMBERED_WORDS = 300_000  # about 60 MB a task
ROW_SYMBOLS = 40  # longer words get an agenda of their own
ROWS_AT_ONCE = 8_192
NO_PAIR = np.int32(2**31 - 1)
END = -2


class PieceCodec:
    """One sentencepiece model file of the merge type, ready for batches of texts."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self.library = SentencePieceProcessor(model_file=path)
        model = sentencepiece_model_pb2.ModelProto.FromString(self.library.serialized_model_proto())
        kinds = model.SentencePiece
        if model.trainer_spec.model_type != model.trainer_spec.BPE or any(piece.type in (kinds.USER_DEFINED, kinds.UNUSED) for piece in model.pieces):
            raise ValueError(f"{path} is no plain merge-type vocabulary")
        self.ids = {piece.piece: index for index, piece in enumerate(model.pieces) if piece.type == kinds.NORMAL}
        self.costs = {piece.piece: -piece.score for piece in model.pieces if piece.type == kinds.NORMAL}
        first_byte = next((index for index, piece in enumerate(model.pieces) if piece.type == kinds.BYTE), None)
        self.byte_ids = None if first_byte is None else range(first_byte, first_byte + 256)
        by_word = all(SPACE not in piece.lstrip(SPACE) for piece in self.ids) and model.normalizer_spec.add_dummy_prefix
        self.words = re.compile(f"{SPACE}+[^{SPACE}]*" if by_word else "(?s).+").findall
        self.known: dict[str, bytes] = {}
        splits = sorted((self.ids[piece[:cut]] << 32 | self.ids[piece[cut:]], index) for piece, index in self.ids.items() for cut in range(1, len(piece)) if piece[:cut] in self.ids and piece[cut:] in self.ids)
        self.pairs, self.joints = np.array(splits, dtype=np.int64).reshape(-1, 2).T
        self.ranks = np.full(len(model.pieces), NO_PAIR)
        self.ranks[list(self.ids.values())] = np.unique(list(self.costs.values()), return_inverse=True)[1]
        self.symbol_ids = {piece: index for piece, index in self.ids.items() if len(piece) == 1}
        self.symbol_of = np.full(sys.maxunicode + 1, -1, dtype=np.int64)
        self.symbol_of[[ord(symbol) for symbol in self.symbol_ids]] = list(self.symbol_ids.values())
        self.in_rows = self.byte_ids is not None and all(symbol in self.symbol_ids for piece in self.ids for symbol in piece)

    def _joint(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols makes, or -1."""
        wanted = left << 32 | right
        found = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where((left >= 0) & (right >= 0) & (self.pairs[found] == wanted), self.joints[found], -1)

    def merged_rows(self, words: list[str]) -> list[list[int]]:
        """Ids of short normalised words; each round joins the best pair of every word. Symbols that are no piece are -1."""
        width = max(map(len, words)) + 1
        points = np.array(words, dtype=f"<U{width}").view(np.uint32).reshape(len(words), width)
        symbols = self.symbol_of[points]
        symbols[np.arange(width) >= np.array(list(map(len, words)))[:, None]] = END
        joints = self._joint(symbols[:, :-1], symbols[:, 1:])
        agenda = np.where(joints >= 0, self.ranks[joints], NO_PAIR)
        done: list[list[int]] = [[]] * len(words)
        rows = np.arange(len(words))
        while len(rows):
            best = agenda.argmin(axis=1)
            waiting = agenda[np.arange(len(rows)), best] != NO_PAIR
            for row, ids in zip(rows[~waiting].tolist(), symbols[~waiting].tolist(), strict=True):
                done[row] = ids[: ids.index(END)]
            rows, best, symbols, joints, agenda = rows[waiting], best[waiting], symbols[waiting], joints[waiting], agenda[waiting]
            own, behind = np.arange(len(rows)), np.arange(width - 1) > best[:, None]
            symbols[own, best] = joints[own, best]
            symbols[:, :-1] = np.where(behind, symbols[:, 1:], symbols[:, :-1])
            for values, nothing in ((joints, -1), (agenda, NO_PAIR)):
                values[:, :-1] = np.where(behind[:, :-1], values[:, 1:], values[:, :-1])
                values[:, -1] = nothing
            for place in (np.maximum(best - 1, 0), best):
                joints[own, place] = joint = self._joint(symbols[own, place], symbols[own, place + 1])
                agenda[own, place] = np.where(joint >= 0, self.ranks[joint], NO_PAIR)
        return [self._spelt(word, ids) if -1 in ids else ids for word, ids in zip(words, done, strict=True)]

    def _spelt(self, word: str, ids: list[int]) -> list[int]:
        """``ids`` with the bytes of the symbols that are no piece, in their places."""
        strange = (symbol.encode() for symbol in word if symbol not in self.symbol_ids)
        return [index for own in ids for index in ([own] if own >= 0 else [self.byte_ids[byte] for byte in next(strange)])]

    def merged(self, text: str) -> list[int]:
        """Ids of one normalised piece of text, by the agenda."""
        symbols, costs = list(text), self.costs
        size = len(symbols)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        agenda = [(costs[pair], left, left + 1, pair) for left, pair in enumerate(map(str.__add__, symbols, symbols[1:])) if pair in costs]
        heapify(agenda)
        while agenda:
            _, left, right, joint = heappop(agenda)
            if not symbols[left] or not symbols[right] or len(symbols[left]) + len(symbols[right]) != len(joint):
                continue  # one of the two has been joined with another symbol since
            symbols[left], symbols[right] = joint, ""
            follower = after[left] = after[right]
            if follower < size:
                before[follower] = left
                pair = joint + symbols[follower]
                if pair in costs:
                    heappush(agenda, (costs[pair], left, follower, pair))
            leader = before[left]
            if leader >= 0:
                pair = symbols[leader] + joint
                if pair in costs:
                    heappush(agenda, (costs[pair], leader, left, pair))
        found: list[int] = []
        for symbol in filter(None, symbols):
            if symbol in self.ids:
                found.append(self.ids[symbol])
            elif self.byte_ids:
                found += [self.byte_ids[byte] for byte in symbol.encode()]
            elif not found or found[-1] != self.library.unk_id():
                found.append(self.library.unk_id())
        return found

    def merged_words(self, words: list[str]) -> dict[str, list[int]]:
        """Ids of each normalised word."""
        short = sorted((word for word in words if len(word) <= ROW_SYMBOLS), key=len) if self.in_rows else []
        found: dict[str, list[int]] = {}
        for start in range(0, len(short), ROWS_AT_ONCE):
            part = short[start : start + ROWS_AT_ONCE]
            found.update(zip(part, self.merged_rows(part), strict=True))
        return found | {word: self.merged(word) for word in words if word not in found}

    def learn(self, words: set[str]) -> None:
        """Encode words not met before."""
        fresh = [word for word in words if word not in self.known]
        if len(self.known) + len(fresh) > REMEMBERED_WORDS:
            self.known.clear()
            fresh = list(words)
        self.known.update((word, array("I", ids).tobytes()) for word, ids in self.merged_words(fresh).items())

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each whole text, with the begin and end ids."""
        begin, end = array("I", [self.library.bos_id()]).tobytes(), array("I", [self.library.eos_id()]).tobytes()
        split = [self.words(self.library.normalize(text or "")) for text in texts]
        self.learn(set().union(*split))
        return [np.frombuffer(begin + b"".join(map(self.known.__getitem__, words)) + end, dtype=np.uint32) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())


@lru_cache(maxsize=2)
def codec(path: str) -> PieceCodec:
    return PieceCodec(path)


def encoder(path: str) -> Callable[[Column], Column]:
    """Column function from text to the array of its piece ids, begin and end ids included."""

    @F.arrow_udf("array<int>")
    def piece_ids(texts: pa.Array) -> pa.Array:
        return pa.array([ids.astype(np.int32) for part in _parts(texts) for ids in codec(path).encode(part)], pa.list_(pa.int32()))

    return piece_ids


def decoder(path: str) -> Callable[[Column], Column]:
    """Column function from an array of piece ids to text; null for null."""

    @F.arrow_udf("string")
    def text(ids: pa.Array) -> pa.Array:
        return pa.array([None if row is None else codec(path).library.decode(row) for row in ids.to_pylist()], pa.string())

    return text


def round_trip(path: str) -> Callable[[Column], Column]:
    """Column function: encode, decode again, and keep the count and digests, so that no ids leave the task."""

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pa.Array) -> pa.Array:
        own = codec(path)
        rows = [
            {"n_tokens": len(ids), "ids_sha256": hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(), "decoded_sha256": hashlib.sha256(own.decode(ids).encode()).hexdigest()}
            for part in _parts(texts)
            for ids in own.encode(part)
        ]
        return pa.array(rows, pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]))

    return digests


def _parts(texts: pa.Array) -> Iterator[list[str | None]]:
    """The texts in lists of about 4 MB, so that a batch of long ones is not split into words all at once."""
    part, size = [], 0
    for text in texts:
        part.append(text.as_py())
        size += len(part[-1] or "")
        if size > 4 << 20:
            yield part
            part, size = [], 0
    yield part
