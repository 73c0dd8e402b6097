"""Words of a batch of texts as flat NumPy arrays.

Operators that look at every word of a corpus work on whole Arrow batches: the
texts become one byte buffer, words are runs of letters, digits and
underscores in it, and each word gets a 64-bit hash from a prefix sum of
``byte * P**position``.  No Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20
_P = np.uint64(0x9E3779B97F4A7C15)
_P_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz"]] = True
_LETTER[128:] = True

_powers = {}


class Words(NamedTuple):
    """Words in text order: hash, row of the text, first byte and end byte in ``data``."""

    hash: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of about ``limit`` bytes with their first row; a longer text stands alone."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    total = np.cumsum(sizes)
    start = 0
    while start < len(texts):
        before = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, before + limit, side="right")))
        yield start, texts.slice(start, stop - start)
        start = stop


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """P**0 .. P**(n-1) modulo 2**64, or the powers of its inverse; kept between batches."""
    have = _powers.get(inverse)
    if have is None or len(have) < n:
        steps = np.full(max(n, CHUNK_BYTES + (CHUNK_BYTES >> 2)), _P_INVERSE if inverse else _P)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= 2 * CHUNK_BYTES:
            _powers[inverse] = have
    return have[:n]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans ``data[start:end]``; equal bytes have equal hashes."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(len(data)), out=sums[1:])
    return mix((sums[end] - sums[start]) * powers(len(data) + 1, inverse=True)[start])


def clean(texts: pa.Array) -> pa.Array:
    """Null becomes empty, and characters beyond ASCII that are neither letter nor digit a blank."""
    texts = pc.fill_null(texts, "")
    return pc.replace_substring_regex(texts, r"[^\pL\pN\pM\x00-\x7F]+", " ")


def buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one byte array, each followed by a blank, and the offsets of the texts."""
    joined = pc.binary_join_element_wise(texts, *(pa.scalar(s, texts.type) for s in (b"", b" ")))
    wide = pa.types.is_large_string(joined.type) or pa.types.is_large_binary(joined.type)
    offsets = np.frombuffer(joined.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[joined.offset : joined.offset + len(joined) + 1].astype(np.int64)
    data = joined.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end byte of every word."""
    letter = _LETTER[data]
    edge = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    if len(letter) and letter[0]:
        edge = np.concatenate(([0], edge))
    return edge[0::2], edge[1::2]


def words(texts: pa.Array) -> Words:
    """The lower-cased words of the texts."""
    data, offsets = buffer(pc.utf8_lower(clean(texts)))
    start, end = bounds(data)
    row = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(start, offsets)))
    return Words(span_hashes(data, start, end), row, start, end, data)


def windows(hashes: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words inside one text, and the index of its first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, dtype=np.uint64)
    for i, factor in enumerate(powers(size + 1)[1:]):
        total += hashes[i : i + n] * factor
    first = np.flatnonzero(row[:n] == row[size - 1 :])
    return mix(total[first]), first
