"""Encode many texts at once, remembering the ids of pieces between calls."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

from paddock.llm.tokenizer import BREAK, SPAN_CHARS, UNKNOWN, ByteLevelTokenizer, character_classes, piece_starts, spans

# Pieces of up to this many bytes are remembered, by their bytes as three integers.
KEY_BYTES = 24
SLOT_BITS = 21
# Ids held for remembered pieces before the memory starts afresh.
POOL_IDS = 4_000_000
# Odd numbers that spread the three integers of a key over the slots.
SPREAD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
# Of a number of bytes, the part of a little-endian integer that holds them.
LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class TextEncoder:
    """Gives the ids of texts; ``merge`` gives those of distinct pieces that it doesn't remember.

    The memory is a table with one slot for each hash: a piece takes the slot of an
    earlier one, and a hit compares all bytes, so what is forgotten costs time and
    never changes an id. It has 2 ** ``slot_bits`` slots. ``starts`` finds where pieces start.
    """

    def __init__(
        self,
        tokenizer: ByteLevelTokenizer,
        merge: Callable[[list[str]], list[bytes]] | None = None,
        starts: Callable[[np.ndarray, np.ndarray], np.ndarray] = piece_starts,
        slot_bits: int = SLOT_BITS,
    ):
        self.tokenizer = tokenizer
        self._starts, self._slot_bits = starts, slot_bits
        self._merge = merge or tokenizer.merge
        self._keys = np.zeros((3, 1 << self._slot_bits), np.uint64)
        self._forget()

    def _forget(self) -> None:
        self._place = np.zeros(1 << self._slot_bits, np.int64)
        self._count = np.zeros(1 << self._slot_bits, np.int32)
        self._size = np.zeros(1 << self._slot_bits, np.int8)  # bytes of the piece; 0: nothing remembered
        self._pool = np.zeros(1 << 16, np.uint32)
        self._used = 0

    def _store(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Merge pieces and add their ids to the pool; where they start in it and how many they are."""
        merged = self._merge([p.decode() for p in pieces])
        count = np.array([len(m) // 4 for m in merged], np.int64)
        place = self._used + count.cumsum() - count
        end = self._used + int(count.sum())
        if end > len(self._pool):
            self._pool = np.resize(self._pool, max(end, 2 * len(self._pool)))
        self._pool[self._used : end] = np.frombuffer(b"".join(merged), "<u4")
        self._used = end
        return place, count

    def _slots(self, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The keys and slots of pieces in UTF-8 data that ends in KEY_BYTES spare bytes."""
        words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        keys = np.empty((3, len(start)), np.uint64)
        for i in range(3):
            np.take(words, np.minimum(start + 8 * i, len(words) - 1), out=keys[i])
            keys[i] &= LOW_BYTES[np.clip(size - 8 * i, 0, 8)]
        mixed = keys[0] * SPREAD[0] ^ keys[1] * SPREAD[1] ^ keys[2] * SPREAD[2]
        mixed ^= mixed >> np.uint64(29)
        return keys, (mixed * SPREAD[0] >> np.uint64(64 - self._slot_bits)).astype(np.int64)

    def _encode_span(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of texts that hold no special token and no character of class UNKNOWN."""
        joined = "\n".join([*texts, ""])
        codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        kinds = character_classes()[codes]
        lengths = np.array([len(t) + 1 for t in texts])
        breaks = lengths.cumsum() - 1
        kinds[breaks] = BREAK
        if kinds.max() == UNKNOWN:
            return [self._encode_plainly(t) for t in texts]
        cuts = self._starts(codes, kinds)
        real = kinds[cuts] != BREAK
        utf8 = joined.encode() + bytes(KEY_BYTES)
        if len(utf8) - KEY_BYTES > len(codes):
            wide = (codes >= 0x80).view(np.int8) + (codes >= 0x800).view(np.int8) + (codes >= 0x10000).view(np.int8)
            at = cuts + np.concatenate([[0], wide.cumsum(dtype=np.int64)])[cuts]
        else:
            at = cuts
        size = np.diff(at, append=len(utf8) - KEY_BYTES)
        text_of = np.searchsorted(cuts[real], breaks)  # pieces up to the end of each text
        at, size = at[real], size[real]
        keys, slots = self._slots(np.frombuffer(utf8, np.uint8), at, size)
        count = self._count[slots].astype(np.int64)
        hit = self._size[slots] == size
        for mine, known in zip(keys, self._keys):
            hit &= known[slots] == mine
        place = self._place[slots]
        missed = np.flatnonzero(~hit)
        if len(missed):
            pieces = [utf8[a:b] for a, b in zip(at[missed].tolist(), (at[missed] + size[missed]).tolist())]
            first = dict(zip(reversed(pieces), reversed(range(len(pieces)))))
            new_place, new_count = self._store(list(first))
            number = dict(zip(first, range(len(first))))
            of = np.array([number[p] for p in pieces])
            place[missed], count[missed] = new_place[of], new_count[of]
            kept = missed[np.array(list(first.values()))]
            kept = kept[size[kept] <= KEY_BYTES]
            self._keys[:, slots[kept]] = keys[:, kept]
            self._place[slots[kept]], self._count[slots[kept]], self._size[slots[kept]] = place[kept], count[kept], size[kept]
        ends = count.cumsum()
        ids = self._pool[np.repeat(place - ends + count, count) + np.arange(ends[-1] if len(ends) else 0)]
        if self._used > POOL_IDS:
            self._forget()
        edges = np.concatenate([[0], ends])[text_of]
        return np.split(ids, edges[:-1])

    def _encode_plainly(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(self._merge(self.tokenizer.pieces(text))), "<u4")

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text, in order."""
        waiting, size = [], 0
        for text in texts:
            if self.tokenizer.has_special(text):
                yield from self._encode_span(waiting) if waiting else ()
                waiting, size = [], 0
                yield self._encode_plainly(text)
            elif len(text) > SPAN_CHARS:
                yield from self._encode_span(waiting) if waiting else ()
                waiting, size = [], 0
                yield np.concatenate([self._encode_span([s])[0] for s in spans(text, self.tokenizer.safe_cut)])
            else:
                waiting.append(text)
                size += len(text)
                if size >= SPAN_CHARS:
                    yield from self._encode_span(waiting)
                    waiting, size = [], 0
        yield from self._encode_span(waiting) if waiting else ()
