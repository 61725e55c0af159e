"""Words of many texts as 64-bit hashes, and hashes of runs of words.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

SEPARATORS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
# Words hashed at once, which bounds the memory for their bytes.
BLOCK_WORDS = 100_000
BASE = 0x9E3779B97F4A7C15
# Odd factors that tell the words of a run apart by place.
PLACES = np.array([0xBF58476D1CE4E5B9 + (i * 0x9E3779B97F4A7C16) & 0xFFFFFFFFFFFFFFFF for i in range(12)], np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each number over all 64 bits; different numbers stay different."""
    x = x ^ (x >> np.uint64(31))
    x *= np.uint64(0x7FB5D329728EA185)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x81DADEF4BC2DD44D)
    x ^= x >> np.uint64(33)
    return x


@functools.cache
def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if lower:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


@functools.lru_cache(maxsize=4)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE to the powers 0, 1, ... and to the powers 0, -1, ... modulo 2 ** 64."""
    steps = np.array([[BASE], [pow(BASE, -1, 1 << 64)]], np.uint64).repeat(1 << bits, axis=1)
    steps[:, 0] = 1
    return tuple(np.multiply.accumulate(steps, axis=1))


def bytes_of(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts together, and where each starts, with the end of the last. Nulls are empty."""
    texts = texts.cast(pa.large_string())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    return data[starts[0] : starts[-1]], starts - starts[0]


def word_hashes(
    texts: pa.Array | pa.ChunkedArray, lower: bool = False, separators: tuple[int, ...] = SEPARATORS
) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and the number of the first word of each text, with the total at the end.

    ``lower`` takes A-Z as a-z. ``separators`` are the bytes between words.
    """
    data, edges = bytes_of(texts)
    apart = np.zeros(256, bool)
    apart[list(separators)] = True
    inside = ~apart[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = edges[:-1][edges[:-1] < len(data)]
    begins[heads] = inside[heads]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    tails = edges[1:][edges[1:] > 0] - 1
    ends[tails] = inside[tails]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    values, hashes = _byte_values(lower), np.empty(len(begins), np.uint64)
    for first in range(0, len(begins), BLOCK_WORDS):
        some = slice(first, first + BLOCK_WORDS)
        start, end = begins[some], ends[some]
        block = values[data[start[0] : end[-1]]]
        up, down = _powers(max(20, int(len(block)).bit_length()))
        block *= up[: len(block)]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(block, dtype=np.uint64)])
        at = start - start[0]
        hashes[some] = (sums[end - start[0]] - sums[at]) * down[at]
    return mix(hashes), np.searchsorted(begins, edges)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of words[i : i + length] for each i where there are so many."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total, done, power, size, step = None, 0, words, 1, 0
    while True:  # runs of 1, 2, 4, ... words; those in the binary form of the length are joined
        if length & size:
            part = power[done : done + count]
            total = part.copy() if total is None else total * PLACES[step + 1] + part
            done += size
        if done == length:
            return mix(total)
        power = power[:-size] * PLACES[step] + power[size:]
        size, step = 2 * size, step + 1
