"""Words of whole texts as 64-bit hashes, computed for an Arrow column at a time.

Texts are read as UTF-8 bytes with A-Z lower-cased. A word is a longest run of word bytes; which bytes count is a
parameter, because jobs differ in whether punctuation belongs to words. Two words are taken as equal when their
64-bit hashes are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20  # texts are hashed about this many bytes at a time, so the power tables stay in cache
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


#: Everything but the space and the control characters from tab to carriage return.
NOT_SPACE = ~_byte_set((0x20, 0x20), (0x09, 0x0D))
#: ASCII letters and digits and every byte of a non-ASCII character.
LETTERS_DIGITS = _byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a one-to-one map)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(2)
def _byte_values(fold: bool) -> np.ndarray:
    """A 64-bit value for each byte; with fold, capital and small ASCII letters share theirs."""
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if fold:
        values[0x41:0x5B] = values[0x61:0x7B]
    return values


@lru_cache(2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the base below n and their inverses modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    up, down = np.full(n, _BASE, np.uint64), np.full(n, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def slice_hashes(block: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """A 64-bit hash of each slice of a byte array, from differences of one running sum."""
    up, down = _powers(max(BLOCK_BYTES, 1 << int(max(len(block), 1) - 1).bit_length()) + 1)
    sums = np.zeros(len(block) + 1, np.uint64)
    np.cumsum(_byte_values(fold)[block] * up[: len(block)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the n + 1 bounds of its texts in them; a null is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def word_hashes(column: pa.Array, word_bytes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of texts as (index of the first text, word hashes of all texts in turn, their n + 1 bounds)."""
    data, offsets = text_bytes(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        bounds = offsets[first : last + 1] - offsets[first]
        block = data[offsets[first] : offsets[last]]
        inside = np.zeros(len(block) + 1, bool)
        inside[:-1] = word_bytes[block]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = bounds[bounds < len(block)]
        begins[edges] = inside[edges]  # a text's first word starts anew even if the text before it ended in a word
        starts = np.flatnonzero(begins)
        ends_in = np.flatnonzero(inside[:-1] & (~inside[1:] | begins[1:])) + 1
        yield first, slice_hashes(block, starts, ends_in), np.searchsorted(starts, bounds)
        first = last


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` words; a text with fewer words, but not none, is one run."""
    if len(hashes) == 0:
        return hashes
    length = min(length, len(hashes))
    n = len(hashes) - length + 1
    out = np.zeros_like(hashes[:n])
    for i in range(length):
        out += hashes[i : i + n] * np.uint64(pow(_BASE, 2 * i + 1, 1 << 64))
    return mix(out ^ np.uint64(length))

