"""Words of many texts at once, as numbers.

The texts of a task are laid one behind another as bytes, so that numpy finds and hashes all words
in a few steps.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import zstandard

from mercadito.llm.similar_sets import mixed

END = 0xFF  # ends a text; the byte occurs in no UTF-8 text
WHITE = b" \t\n\x0b\x0c\r"
POWERS = np.cumprod(np.full(1 << 12, 0x9E3779B97F4A7C15, np.uint64))
WINDOW = 1 << 18  # bytes hashed at a time


@dataclass(frozen=True)
class Words:
    """Words of some texts in order: each one's place in ``data``, and a 64-bit hash; breaks count as words."""

    data: np.ndarray
    begins: np.ndarray
    hashes: np.ndarray
    breaks: np.ndarray  # whether a word is a break: the end of a text, or of a piece of it

    def strings(self, which: np.ndarray) -> list[bytes]:
        """The bytes of some words."""
        inside = KIND[self.data] == 1
        ends = np.flatnonzero(inside & ~np.append(inside[1:], False)) + 1
        begins = self.begins[which]
        ends = ends[np.searchsorted(ends, begins, "right")]
        raw = self.data.tobytes()
        return [raw[a:b] for a, b in zip(begins.tolist(), ends.tolist())]


KIND = np.ones(256, np.uint8)  # 1: in a word, 0: between words, 2: a break
KIND[list(WHITE)] = 0
KIND[END] = 2


def words_of(texts: Iterable[bytes | None], breaks: bytes = b"") -> Words:
    """Words between white space, with A-Z in lower case; each text (null: empty) ends with a break.

    The characters in ``breaks`` are breaks too.
    """
    table = bytearray(range(256))
    table[65:91] = range(97, 123)
    for character in breaks:
        table[character] = END
    raw = b"".join(part for text in texts for part in (text or b"", b"\xff")).translate(bytes(table))
    data = np.frombuffer(raw, np.uint8)
    kind = KIND[data]
    begin = kind == 1
    begin[1:] &= kind[:-1] != 1
    begins = np.flatnonzero(begin | (kind == 2))
    return Words(data, begins, hashes_of(data, begins, kind == 0), kind[begins] == 2)


def hashes_of(data: np.ndarray, begins: np.ndarray, left_out: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of the bytes from each begin to the next one, but for those to be left out."""
    hashes = np.empty(len(begins), np.uint64)
    ends = np.append(begins, len(data))
    low = 0
    while low < len(begins):
        high = max(int(np.searchsorted(begins, begins[low] + WINDOW)), low + 1)
        start, stop = ends[low], ends[high]
        own = begins[low:high] - start
        place = np.arange(stop - start) - np.repeat(own, np.diff(np.append(own, stop - start)))
        value = (data[start:stop].astype(np.uint64) + np.uint64(1)) * POWERS[place % len(POWERS)]
        if left_out is not None:
            value[left_out[start:stop]] = 0
        hashes[low:high] = mixed(np.add.reduceat(value, own))
        low = high
    return hashes


def shrunk(numbers: np.ndarray) -> bytes:
    """Whole numbers compressed byte by byte: first all lowest bytes, then all next ones."""
    return zstandard.compress(np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes(), 3)


def regrown(raw: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(raw), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view("<u8").astype(np.int64)
