"""Words of a whole Arrow column of texts as flat numpy arrays.

A word is a maximal run of bytes other than ``[\\x20\\x09-\\x0D]``, with A-Z lower-cased.
Texts are never joined into Python strings: one pass over the column's UTF-8 buffer finds
word limits and a 64-bit polynomial hash of each word, about as fast as memory allows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# ASCII characters other than letters and digits, for words without punctuation.
SIGNS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

# Bytes handled at once; a piece is longer only where a single word is.
PIECE = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(7).integers(1, 1 << 63, 256).astype(np.uint64)
    values[65:91] = values[97:123]
    return values


_VALUES = _byte_values()
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for positions below n."""
    if len(_powers[0]) < n:
        for k, factor in enumerate((_BASE, _INVERSE)):
            table = np.full(n, factor, np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table, dtype=np.uint64)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so distinct values stay distinct)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words(NamedTuple):
    """``hashes[k]``, ``starts[k]`` and ``ends[k]`` describe word k (byte positions in
    ``data``); words of text t are ``bounds[t]:bounds[t + 1]``.  ``heads`` has one row of
    hashes for each length of word beginning that was asked for."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    limits: np.ndarray
    heads: np.ndarray


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _cut(data: np.ndarray, begin: int, blank: np.ndarray) -> int:
    """End of the piece that begins at ``begin``: after white space, or at the very end."""
    end = begin + PIECE
    while end < len(data):
        blanks = np.flatnonzero(blank[data[max(begin, end - 4096):end]])
        if len(blanks):
            return max(begin, end - 4096) + int(blanks[-1]) + 1
        end += 4096
    return len(data)


def words(texts: pa.Array, heads: tuple[int, ...] = (), blank: np.ndarray = SPACE) -> Words:
    """Hash every word of every text, and its first so many bytes for each of ``heads``.
    ``blank`` says which bytes separate words."""
    data, limits = utf8(texts)
    hashes, starts, ends = [], [], []
    begin = 0
    while begin < len(data):
        end = _cut(data, begin, blank)
        piece = data[begin:end]
        inside = ~blank[piece]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        own = limits[np.searchsorted(limits, begin):np.searchsorted(limits, end)] - begin
        first[own] = inside[own]
        last = inside.copy()
        last[:-1] &= ~inside[1:] | first[1:]
        a, z = np.flatnonzero(first), np.flatnonzero(last) + 1
        power, inverse = _power_tables(len(piece))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_VALUES[piece] * power[:len(piece)], out=sums[1:])
        stops = [z, *(np.minimum(z, a + n) for n in heads)]
        hashes.append(np.stack([mix((sums[stop] - sums[a]) * inverse[a]) for stop in stops]))
        starts.append(a + begin)
        ends.append(z + begin)
        begin = end
    if not hashes:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(limits), np.int64), data, limits,
                     np.zeros((len(heads), 0), np.uint64))
    starts, hashes = np.concatenate(starts), np.concatenate(hashes, axis=1)
    return Words(hashes[0], starts, np.concatenate(ends), np.searchsorted(starts, limits), data, limits,
                 hashes[1:])


def word_hash(word: str) -> int:
    """The hash that :func:`words` gives one word."""
    return int(words(pa.array([word])).hashes[0])


def slices(column: pa.Array, most_bytes: int):
    """Zero-copy runs of a text column of about ``most_bytes`` each (or one longer text)."""
    _, limits = utf8(column)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(limits, limits[at] + most_bytes, "right")) - 1)
        yield at, column[at:to]
        at = to
