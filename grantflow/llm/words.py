"""Word and shingle hashes of whole texts, computed on UTF-8 bytes with numpy.

The text operators of this package compare words, word n-grams and windows of
words. Hashing each word in a Python loop would dominate their cost, so a whole
Arrow batch of texts is hashed at once: every byte is looked up in a table of
random 64-bit values, weighted with powers of an odd base, and summed up; the
hash of a word is the difference of two running sums. All hashes are stable
across processes and machines.

A ``ByteClass`` says which bytes belong to words. Non-ASCII characters consist
of bytes from 0x80 up, so a rule over ASCII characters is a rule over bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
# Bytes hashed at once; texts are cut only between words, so this bounds memory, not words.
SLICE = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n-1 modulo 2^64."""
    out = np.ones(n, np.uint64)
    if n > 1:
        np.multiply.accumulate(np.full(n - 1, base & _MASK, np.uint64), out=out[1:])
    return out


@dataclass(frozen=True)
class ByteClass:
    """Word bytes as a 256-entry table: 0 separates, equal positive numbers join into one word."""

    groups: tuple[int, ...]

    @classmethod
    def excluding(cls, *ranges: tuple[int, int]) -> ByteClass:
        """Every byte outside the given closed ranges belongs to a word."""
        return cls(tuple(int(not any(a <= b <= z for a, z in ranges)) for b in range(256)))


#: Words between ASCII white space.
NON_SPACE = ByteClass.excluding((0x20, 0x20), (0x09, 0x0D))
#: Runs of ASCII letters and digits and of all non-ASCII characters.
ALPHANUMERIC = ByteClass.excluding((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
#: The same runs, and runs of ASCII punctuation as words of their own.
WITH_PUNCTUATION = ByteClass(tuple(1 if a else 2 if 0x21 <= b <= 0x7E else 0
                                   for b, a in enumerate(ALPHANUMERIC.groups)))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))[_LOWER]
_BACK = pow(_BASE, -1, 1 << 64)
_cached: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _weights(n: int) -> tuple[np.ndarray, np.ndarray]:
    have = _cached.get(0)
    if have is None or len(have[0]) < n:
        size = max(n, SLICE + 1)
        have = powers(_BASE, size), powers(_BACK, size)
        if n <= 4 * SLICE:
            _cached[0] = have
    return have


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, end to end, and the offsets of its rows; NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if offsets else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray, words: ByteClass,
                prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, ...]:
    """Hashes of all words of all rows in order, with ASCII letters lower-cased, and the offsets of the rows' words.

    For each number in ``prefixes``, another array has the hashes of the words'
    first so many bytes.
    """
    groups = np.array(words.groups, np.uint8)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    found, where, at = [], [], 0
    while at < len(data):
        end = min(at + SLICE, len(data))
        while end < len(data):  # cut at a separator, or else go on
            cut = np.flatnonzero(groups[data[max(at, end - 4096):end]] == 0)
            if len(cut):
                end = max(at, end - 4096) + int(cut[-1]) + 1
                break
            end = min(end + SLICE, len(data))
        piece = data[at:end]
        kind = groups[piece]
        change = np.empty(len(piece) + 1, bool)
        change[0] = change[-1] = True
        np.not_equal(kind[1:], kind[:-1], out=change[1:-1])
        change[:-1] |= edge[at:end]
        bounds = np.flatnonzero(change)
        inside = kind[bounds[:-1]] > 0
        starts, ends = bounds[:-1][inside], bounds[1:][inside]
        up, down = _weights(len(piece) + 1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_VALUES[piece] * up[:len(piece)], out=sums[1:])
        found.append([mix((sums[to] - sums[starts]) * down[starts])
                      for to in (ends, *(np.minimum(ends, starts + p) for p in prefixes))])
        where.append(starts + at)
        at = end
    if not found:
        empty = np.zeros(0, np.uint64)
        return empty, np.zeros(len(offsets), np.int64), *[empty for _ in prefixes]
    hashes, *starts = (np.concatenate(parts) for parts in zip(*found))
    return hashes, np.searchsorted(np.concatenate(where), offsets), *starts


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive words; runs may cross rows, which callers leave out."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(hashes) - n + 1, np.uint64)
    for weight, i in zip(powers(0xD6E8FEB86659FD93, n), range(n)):
        out += hashes[i:len(hashes) - n + 1 + i] * weight
    return mix(out + np.uint64(n))


def row_of(offsets: np.ndarray) -> np.ndarray:
    """The row number of every element under ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
