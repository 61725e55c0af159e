"""Exact token counts at every prefix of every text.

A tokenizer's count of a prefix doesn't follow from the count of the whole text: cutting a
word may need more tokens than the word. Here a table for each text holds the count at
every character, so questions about truncation and budgets are lookups.

Within a piece the counts come from dynamic programming over its bytes. The encoding of a
prefix ends in exactly one token, and what stands before that token is encoded as it would
be alone: count[i] = count[i - length of the last token] + 1. A token can follow another
only if merging the bytes of both gives the same two again.
"""

from __future__ import annotations

import functools
from array import array
from collections.abc import Iterator, Sequence
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from paddock.llm.encoder import TextEncoder
from paddock.llm.shared import texts_of
from paddock.llm.tokenizer import SPACE, ByteLevelTokenizer, character_classes, share_tokenizer, tokenizer_of

ENDING = 4
# Endings that are a piece only when complete: cut after the first letter, the apostrophe stands alone.
LONG_ENDINGS = ("'re", "'ve", "'ll")


class PrefixCounter:
    """Token counts at every character of a text, remembering the tables of its pieces."""

    def __init__(self, tokenizer: ByteLevelTokenizer):
        self._tokenizer = tokenizer
        # The longest token with each ending of ENDING bytes, which bounds where a last token can start.
        self._longest: dict[bytes, int] = {}
        for token in tokenizer.id_of_bytes:
            self._longest[token[-ENDING:]] = max(len(token), self._longest.get(token[-ENDING:], ENDING))
        self._follows: dict[int, bool] = {}
        self._steps = TextEncoder(tokenizer, self._piece_steps)

    def _can_follow(self, left: int, right: int) -> bool:
        pair = left << 32 | right
        if pair not in self._follows:
            token = self._tokenizer.bytes_of_id
            self._follows[pair] = self._tokenizer.merge_bytes(token[left] + token[right]) == [left, right]
        return self._follows[pair]

    def _piece_steps(self, pieces: list[str]) -> list[bytes]:
        """How the count changes at each character of each piece, as 32-bit integers.

        In sorted order a piece begins like the one before it, whose counts still hold there.
        """
        id_of, longest, steps = self._tokenizer.id_of_bytes.get, self._longest.get, {}
        before, last, count = b"", [-1], [0]
        for piece in sorted(pieces):
            data = piece.encode()
            same = next((i for i, (a, b) in enumerate(zip(data, before)) if a != b), min(len(data), len(before)))
            del last[same + 1 :], count[same + 1 :]
            for end in range(same + 1, len(data) + 1):
                size = longest(data[end - ENDING : end], ENDING - 1) if end > ENDING else end
                for start in range(max(0, end - size), end):
                    token = id_of(data[start:end])
                    if token is None:
                        continue
                    if not start or self._can_follow(last[start], token):
                        last.append(token)
                        count.append(count[start] + 1)
                        break
            before = data
            counts = count if len(data) == len(piece) else [0, *(c for c, b in zip(count[1:], [*data[1:], 0]) if b & 0xC0 != 0x80)]
            if piece in LONG_ENDINGS:
                counts = [0, 1, 2, counts[3]]
            elif piece in self._tokenizer.special:
                counts = [0] * len(piece) + [1]
            steps[piece] = array("i", map(sub, counts[1:], counts)).tobytes()
        return [steps[p] for p in pieces]

    def counts(self, texts: list[str]) -> Iterator[np.ndarray]:
        """For each text, the tokens of text[:1], text[:2] and so on."""
        for text, steps in zip(texts, self._steps.encode(texts)):
            counts = steps.view("<i4").cumsum()
            self._count_blanks(text, counts)
            if self._tokenizer.has_special(text):
                self._count_cut_specials(text, counts)
            yield counts

    def _count_blanks(self, text: str, counts: np.ndarray) -> None:
        """A run of blanks that ends the prefix is one piece, though its last blank joins a word that follows."""
        blank = character_classes()[np.frombuffer(text.encode("utf-32-le"), "<u4")] == SPACE
        pairs = np.flatnonzero(blank[1:] & blank[:-1]) + 1
        ends = pairs[~np.append(blank, False)[pairs + 1]]
        words = np.flatnonzero(~blank)
        starts = np.append(words, -1)[np.searchsorted(words, ends) - 1] + 1
        for start, end in zip(starts.tolist(), ends.tolist()):
            run = _tokens_of_run(self._tokenizer, text[start : end + 1])
            counts[end] = (counts[start - 1] if start else 0) + run

    def _count_cut_specials(self, text: str, counts: np.ndarray) -> None:
        """A special token that the prefix cuts is ordinary text."""
        start = 0
        for special in self._tokenizer.find_specials(text):
            base = counts[start - 1] if start else 0
            for end in range(special.start() + 1, special.end()):
                counts[end - 1] = base + len(self._tokenizer.merge_text(text[start:end]))
            start = special.end()


@functools.lru_cache(maxsize=10_000)
def _tokens_of_run(tokenizer: ByteLevelTokenizer, run: str) -> int:
    return len(tokenizer.merge([run])[0]) // 4


@functools.lru_cache(maxsize=2)
def _counter(model_json: str) -> PrefixCounter:
    return PrefixCounter(tokenizer_of(model_json))


def counts_from_steps(steps: bytes) -> np.ndarray:
    """The token count at every prefix, from 1 character on, of a value of ``token_steps``."""
    return np.frombuffer(steps, "<i2").cumsum(dtype=np.int64)


def prefix_token_counts(
    spark: SparkSession,
    documents: DataFrame,
    tokenizer_path: str,
    text: str = "text",
    key: str = "doc_id",
    budgets: Sequence[int] = (),
    keep_steps: bool = True,
) -> DataFrame:
    """For every text: ``key``, n_bytes (UTF-8), n_tokens, chars_within and token_steps.

    chars_within has, for each of ``budgets``, the characters of the longest prefix with at
    most so many tokens. token_steps has the change of the count at each character as
    little-endian 16-bit integers (see ``counts_from_steps``), or null without ``keep_steps``.
    A null text counts as empty: no bytes, no tokens, prefixes of length 0. There is one row
    for each row of ``documents``; other columns are left out.
    """
    model = share_tokenizer(spark, tokenizer_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model.value)
        for whole in batches:
            for start in range(0, len(whole), 500):
                batch = whole.slice(start, 500)
                texts = texts_of(batch.column(1))
                totals, within, steps = [], [], []
                for counts in counter.counts(texts):
                    totals.append(int(counts[-1]) if len(counts) else 0)
                    within.append([_longest_within(counts, budget) for budget in budgets])
                    steps.append(np.diff(counts, prepend=0).astype("<i2").tobytes() if keep_steps else None)
                sizes = [len(t.encode()) for t in texts]
                columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(totals, pa.int64()), pa.array(within, pa.list_(pa.int64())), pa.array(steps, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, [key, "n_bytes", "n_tokens", "chars_within", "token_steps"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(
        count, f"`{key}` {kind}, n_bytes long, n_tokens long, chars_within array<long>, token_steps binary"
    )


def _longest_within(counts: np.ndarray, budget: int) -> int:
    fits = np.flatnonzero(counts <= budget)
    return int(fits[-1]) + 1 if len(fits) else 0
