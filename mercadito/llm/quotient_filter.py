"""Counting quotient filters: sets of numbers with counts, small enough to shuffle.

The numbers are spread evenly over ``bits`` bits, by an invertible permutation or a hash. In
sorted order, the high bits of each (its quotient) say about where it stands, so they cost about two
bits: a bit string has a one for every number and a zero for every quotient. The low bits (the
remainder) are kept in full. So nothing is lost, filters are read back in order, and merging
them is merging sorted lists.
"""

from __future__ import annotations

import struct

import numpy as np
import zstandard

HEAD = struct.Struct("<QQBB")


def sorting(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A stable order of 64-bit keys, and the keys in it.

    Numbers sort much faster than places do, so places are put into the low bits of the keys. Only if
    keys differ in nothing but those bits is the plain way needed.
    """
    mask = np.uint64((1 << max(len(keys) - 1, 1).bit_length()) - 1)
    order = (np.sort((keys & ~mask) | np.arange(len(keys), dtype=np.uint64)) & mask).astype(np.int64)
    found = keys[order]
    if (found[1:] < found[:-1]).any():
        order = np.argsort(keys, kind="stable")
        found = keys[order]
    return order, found


def first_of_each(found: np.ndarray) -> np.ndarray:
    """Where a new number begins in a sorted array."""
    return np.flatnonzero(np.append(True, found[1:] != found[:-1])[: len(found)])


def packed(counts: np.ndarray) -> bytes:
    """Counts with a byte each, and eight more for those of 255 and over, compressed: most are alike."""
    large = counts[counts >= 255].astype("<u8")
    return zstandard.compress(np.minimum(counts, 255).astype(np.uint8).tobytes() + large.tobytes(), 1)


def unpacked(raw: bytes | memoryview, n: int) -> np.ndarray:
    raw = zstandard.decompress(raw)
    counts = np.frombuffer(raw, np.uint8, n).astype(np.int64) if n else np.zeros(0, np.int64)
    if len(raw) > n:
        counts[counts == 255] = np.frombuffer(raw, "<u8", offset=n)
    return counts


def _bytes(numbers: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of each number."""
    return np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]).tobytes()


def _numbers(raw: memoryview, n: int, width: int) -> np.ndarray:
    out = np.zeros((n, 8), np.uint8)
    if n * width:
        out[:, :width] = np.frombuffer(raw, np.uint8, n * width).reshape(n, width)
    return out.reshape(-1).view("<u8")


def build(keys: np.ndarray, counts: np.ndarray, bits: int, rest: np.ndarray | None = None, rest_bits: int = 0) -> bytes:
    """A filter of different ``keys`` below 2**bits (64 at most) in ascending order.

    Longer numbers have their lower ``rest_bits`` bits in ``rest``.
    """
    n = len(keys)
    # More bytes for each remainder, or twice to 256 times as many quotients: whichever takes less.
    least = -(-max(bits - n.bit_length() - 7, 0) // 8)
    width = min((least, least + 1), key=lambda w: n * w + (1 << max(bits - 8 * w, 0)) / 8)
    quotient = keys >> np.uint64(8 * width) if width < 8 else np.zeros(n, np.uint64)
    marks = np.zeros(n + (1 << max(bits - 8 * width, 0)), bool)
    marks[quotient.astype(np.int64) + np.arange(n)] = True
    tail = _bytes(rest, -(-rest_bits // 8)) if rest is not None else b""
    head = HEAD.pack(n, len(marks), width, -(-rest_bits // 8))
    return head + np.packbits(marks).tobytes() + _bytes(keys, width) + tail + packed(counts)


def read(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The keys of a filter in ascending order, the lower bits of longer numbers (else zeros), and the counts."""
    n, n_marks, width, tail = HEAD.unpack_from(raw)
    view, at = memoryview(raw), HEAD.size
    marks = np.unpackbits(np.frombuffer(view, np.uint8, -(-n_marks // 8), at), count=n_marks)
    at += -(-n_marks // 8)
    keys = _numbers(view[at:], n, width)
    if width < 8:
        keys = keys | (np.flatnonzero(marks) - np.arange(n)).astype(np.uint64) << np.uint64(8 * width)
    at += n * width
    rest = _numbers(view[at:], n, tail)
    return keys, rest, unpacked(view[at + n * tail :], n)
