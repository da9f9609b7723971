"""Token ids of whole texts, encoded in batches of distinct pieces.

Texts are cut at safe boundaries, which are places where the tokenizer's own split of a
text into words always has a boundary too: before a space whose left neighbour is not
white space, and between a letter and a comma or the like. The ids of a text are then the ids of its
pieces, one after another, and a piece that comes again (most words do) is encoded once. New pieces
are encoded in batches of about equal bytes, so neither a long text nor a batch of long texts is one
large call.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from mercadito.llm.quotient_filter import first_of_each, sorting
from mercadito.llm.words import hashes_of

#: Tasks run side by side already; threads of the tokenizer would only compete with them.
os.environ["TOKENIZERS_PARALLELISM"] = "false"

SPACE = 32
IS_MARK, IS_LETTER = np.zeros(256, bool), np.zeros(256, bool)
IS_MARK[list(b",.;:!?")] = True
IS_LETTER[65:91] = IS_LETTER[97:123] = True
PIECE_COST = 32  # bytes that a remembered piece takes besides its ids


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def piece_begins(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where pieces begin in texts that lie one behind another from the places ``texts`` on.

    White space beyond ASCII begins with one of four bytes. Behind characters that do, no text is cut.
    """
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    last, second, third = padded[2:-1], padded[1:-2], padded[:-3]
    safe = (data == SPACE) & (last > SPACE) & (last != 127)
    safe &= (last < 128) | ((second != 0xC2) & ((third < 0xE1) | (third > 0xE3)))
    safe |= IS_MARK[data] & IS_LETTER[last]
    safe[texts] = True
    return np.flatnonzero(safe)


class PieceEncoder:
    """Encodes texts with a ``tokenizers`` file, without begin, end or padding tokens.

    Special strings inside a text become their special ids, as the library does by default.
    Pieces are remembered by 64-bit hashes, in sorted arrays. ``memory`` bounds the bytes spent on them:
    when they are full, only pieces that came again since the last time are kept.
    """

    def __init__(self, path: str, call_bytes: int = 2_000, memory: int = 32_000_000) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = self.tokenizer.get_added_tokens_decoder()
        self.added = [token.content for token in added.values()]
        # One special token, which no other piece holds, keeps the pieces of a call apart.
        self.mark = next(((t.content, i) for i, t in added.items() if t.special and not (t.lstrip or t.rstrip)), None)
        self.call_bytes, self.memory = call_bytes, memory
        self.known = np.zeros(0, np.uint64)  # hashes in ascending order, and the places of their ids
        self.begin, self.size, self.used = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
        self.ids = np.zeros(0, "<u4")

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit integers; a null text is empty."""
        raw = [(text or "").encode() for text in texts]
        ends = np.cumsum([len(text) for text in raw], dtype=np.int64)
        joined = b"".join(raw)
        if not joined:
            yield from (b"" for _ in raw)
            return
        data, starts = np.frombuffer(joined, np.uint8), np.append(0, ends[:-1])
        pieces = piece_begins(data, starts[starts < ends])
        order, found = sorting(hashes_of(data, pieces))
        first = first_of_each(found)
        piece = np.empty(len(pieces), np.int64)
        piece[order] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(found))))
        begin, size = self._look_up(found[first], order[first], joined, np.append(pieces, len(data)))
        sizes = size[piece]
        stops = np.cumsum(sizes)
        ids = self.ids[np.repeat(begin[piece] - stops + sizes, sizes) + np.arange(stops[-1])].tobytes()
        # Ids before each text's begin, and before its end.
        before = 4 * np.append(0, stops)[np.searchsorted(pieces, np.append(starts, len(data)))]
        yield from (ids[a:b] for a, b in zip(before[:-1].tolist(), before[1:].tolist()))

    def _look_up(self, hashes: np.ndarray, which: np.ndarray, data: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of pieces lie, and how many they are; ``hashes`` are in ascending order."""
        at = np.minimum(np.searchsorted(self.known, hashes), max(len(self.known) - 1, 0))
        there = self.known[at] == hashes if len(self.known) else np.zeros(len(hashes), bool)
        self.used[at[there]] = True
        if not there.all():
            new = [data[a:b].decode() for a, b in zip(ends[which[~there]].tolist(), ends[which[~there] + 1].tolist())]
            if self.ids.nbytes + PIECE_COST * len(self.known) > self.memory:
                self._forget()
            ids = self._encoded(new)
            size = np.array([len(i) for i in ids], np.int64) // 4
            self._add(hashes[~there], len(self.ids) + np.cumsum(size) - size, size)
            self.ids = np.append(self.ids, np.frombuffer(b"".join(ids), "<u4"))
            at = np.searchsorted(self.known, hashes)
        return self.begin[at], self.size[at]

    def _add(self, hashes: np.ndarray, begin: np.ndarray, size: np.ndarray) -> None:
        place = np.searchsorted(self.known, hashes)
        self.known, self.begin, self.size = (np.insert(a, place, b) for a, b in ((self.known, hashes), (self.begin, begin), (self.size, size)))
        self.used = np.insert(self.used, place, False)

    def _forget(self) -> None:
        """Keep the pieces that came again since this was last done."""
        kept = self.used
        size = self.size[kept]
        ends = np.cumsum(size)
        self.ids = self.ids[np.repeat(self.begin[kept] - ends + size, size) + np.arange(size.sum())]
        self.known, self.begin, self.size = self.known[kept], ends - size, size
        self.used = np.zeros(len(size), bool)

    def _encoded(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece, encoded in calls of about equal bytes."""
        found: dict[str, bytes] = {}
        apart = [p for p in pieces if self.mark is None or any(a in p for a in self.added)]
        for piece in apart:
            found[piece] = np.array(self._ids([piece])[0], "<u4").tobytes()
        calls, size = [[]], 0
        for piece in pieces if not apart else [p for p in pieces if p not in found]:
            if size > self.call_bytes:
                calls.append([])
                size = 0
            calls[-1].append(piece)
            size += len(piece)
        for at in range(0, len(calls) if calls[0] else 0, 64):
            group = calls[at : at + 64]
            for part, ids in zip(group, self._ids([self.mark[0].join(c) for c in group])):
                ids = np.array(ids, "<u4")
                ends = np.append(np.flatnonzero(ids == self.mark[1]), len(ids)) * 4
                raw, begin = ids.tobytes(), 0
                for piece, end in zip(part, ends.tolist()):
                    found[piece] = raw[begin:end]
                    begin = end + 4
        return [found[piece] for piece in pieces]

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(maxsize=1)
def encoder(path: str) -> PieceEncoder:
    """This process's encoder for a file: Spark reuses its Python workers for later tasks."""
    return PieceEncoder(path)


def slices(texts: list[str | None], most: int = 500_000) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` of about ``most`` characters each, and of one text at least."""
    begin, size = 0, 0
    for at, text in enumerate(texts):
        size += len(text or "") + 1
        if size >= most:
            yield begin, at + 1
            begin, size = at + 1, 0
    if begin < len(texts):
        yield begin, len(texts)
