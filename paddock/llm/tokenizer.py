"""Byte-level BPE on whole columns of text: splitting, a per-worker memory, and the model file.

A byte-level tokenizer first cuts a text into pieces (a word with the space before it, a
run of digits, of signs or of white space) and merges bytes only within a piece. Texts
repeat their pieces, so an encoder that cuts fast and remembers what it has merged gives
the ids of whole texts at a fraction of the cost of merging each piece again.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata
from collections.abc import Iterator
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession

LETTER, NUMBER, SPACE, SIGN, BREAK, UNKNOWN = range(6)
# White space as Unicode defines it, which is less than Python's str.isspace() accepts.
WHITE_SPACE = (*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
# Texts are encoded in spans of about this many characters, so memory doesn't grow with the text.
SPAN_CHARS = 500_000
# Cells of the table in which pieces are merged together, which bounds its memory.
MERGE_CELLS = 1_000_000
# Pieces of more bytes are merged by the library, whose queue of pairs suits long ones.
LONG_PIECE = 256
NO_MERGE = np.iinfo(np.int32).max


@functools.cache
def character_classes() -> np.ndarray:
    """The class of each code point. Those that Python's Unicode tables don't assign are UNKNOWN."""
    by_category = {"L": LETTER, "N": NUMBER}
    classes = np.full(0x110000, SIGN, np.uint8)
    for code in range(0x110000):
        category = unicodedata.category(chr(code))
        classes[code] = UNKNOWN if category == "Cn" else by_category.get(category[0], SIGN)
    classes[list(WHITE_SPACE)] = SPACE
    return classes


def spans(text: str, safe_cut: re.Pattern) -> Iterator[str]:
    """The text in parts of about SPAN_CHARS, cut only after ``safe_cut``, where a piece ends in any case."""
    start = 0
    while len(text) - start > SPAN_CHARS:
        cut = safe_cut.search(text, start + SPAN_CHARS)
        if cut is None:
            break
        yield text[start : cut.end()]
        start = cut.end()
    yield text[start:] if start else text


class ByteLevelTokenizer:
    """The vocabulary, merges and splitting rule of a ``tokenizers`` JSON file with a byte-level BPE model.

    Without ``special``, special tokens written in a text are plain text.
    """

    safe_cut = re.compile(r"[A-Za-z0-9](?=[ \n])")

    def __init__(self, model_json: str, special: bool = True):
        model = json.loads(model_json)
        if not special:
            model["added_tokens"] = []
            model_json = json.dumps(model)
        splitter = model["pre_tokenizer"]
        if model["model"]["type"] != "BPE" or splitter["type"] != "ByteLevel" or splitter["add_prefix_space"]:
            raise ValueError("only byte-level BPE models that add no leading space are supported")
        if model["normalizer"]:
            raise ValueError("models that normalize their texts are not supported")
        self.model_json = model_json
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self._special = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self._vocabulary = model["model"]["vocab"]
        self._merges = model["model"]["merges"]

    @functools.cached_property
    def library(self):
        """The same model in the ``tokenizers`` library."""
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.model_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @functools.cached_property
    def byte_of(self) -> dict[str, int]:
        """The byte that each character of the vocabulary's spelling stands for.

        Printable Latin-1 characters stand for themselves, the other bytes for the
        characters from U+0100 on, in order.
        """
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in printable]
        return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}

    @functools.cached_property
    def _character_of(self) -> dict[int, str]:
        return {byte: character for character, byte in self.byte_of.items()}

    @functools.cached_property
    def bytes_of_id(self) -> list[bytes]:
        """The bytes of each token, by id."""
        size = max([*self._vocabulary.values(), *self.special.values()]) + 1
        table = [b""] * size
        for token, token_id in self._vocabulary.items():
            table[token_id] = bytes(self.byte_of[c] for c in token)
        for token, token_id in self.special.items():
            table[token_id] = token.encode()
        return table

    @functools.cached_property
    def id_of_byte(self) -> list[int]:
        """The id of each single byte."""
        table = [0] * 256
        for character, byte in self.byte_of.items():
            table[byte] = self._vocabulary[character]
        return table

    @functools.cached_property
    def _merge_table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The pairs that may merge as sorted keys (left id << 32 | right id), with rank and id of the whole."""
        ids, pairs = self._vocabulary, []
        for rank, pair in enumerate(self._merges):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            pairs.append((ids[left] << 32 | ids[right], rank, ids[left + right]))
        keys, ranks, wholes = np.array(sorted(pairs), np.int64).reshape(-1, 3).T
        return np.ascontiguousarray(keys), ranks.astype(np.int32), wholes.astype(np.int32)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(rank, id of the whole) of pairs of ids; NO_MERGE where they don't merge or an id is -1."""
        keys, ranks, wholes = self._merge_table
        wanted = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        found = (keys[at] == wanted) & (right >= 0)
        return np.where(found, ranks[at], NO_MERGE), wholes[at]

    def merge(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece, as little-endian unsigned 32-bit integers.

        Pieces of similar length are merged together: each step merges, in every piece
        that still has one, the adjacent pair of lowest rank (the leftmost of equals).
        """
        encoded = [p.encode() for p in pieces]
        sizes = np.array([len(p) for p in encoded], np.int64)
        by_size = np.argsort(sizes, kind="stable")
        merged: list = [None] * len(pieces)
        start, short = 0, int(np.searchsorted(sizes[by_size], LONG_PIECE, "right"))
        for i in by_size[short:].tolist():
            merged[i] = self._merge_long(encoded[i])
        by_size = by_size[:short]
        while start < len(by_size):
            width = int(sizes[by_size[start]]) * 5 // 4 + 1
            end = int(np.searchsorted(sizes[by_size], width, "right"))
            end = max(min(end, start + MERGE_CELLS // width), start + 1)
            group = by_size[start:end].tolist()
            for i, ids in zip(group, self._merge_rows([encoded[i] for i in group])):
                merged[i] = ids
            start = end
        for i, piece in enumerate(pieces):
            if piece in self.special:
                merged[i] = self.special[piece].to_bytes(4, "little")
        return merged

    def _merge_long(self, piece: bytes) -> bytes:
        tokens = self.library.model.tokenize("".join(map(self._character_of.__getitem__, piece)))
        return np.array([t.id for t in tokens], "<u4").tobytes()

    def _merge_rows(self, pieces: list[bytes]) -> list[bytes]:
        lengths = np.array([len(p) for p in pieces])
        width = int(lengths.max(initial=0))
        single = np.array(self.id_of_byte, np.int32)
        used = np.arange(width) < lengths[:, None]
        ids = np.full((len(pieces), width + 1), -1, np.int32)
        ids[:, :width][used] = single[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks, wholes = self._ranks(ids[:, :-1], ids[:, 1:])
        result, rows = np.array(ids), np.arange(len(pieces))
        columns = np.arange(width)
        while len(rows) and width:
            at = ranks.argmin(axis=1)
            line = np.arange(len(rows))
            open_ = ranks[line, at] < NO_MERGE
            if not open_.all():
                result[rows[~open_]] = ids[~open_]
                rows, ids, ranks, wholes, at = rows[open_], ids[open_], ranks[open_], wholes[open_], at[open_]
                line = line[: len(rows)]
                if not len(rows):
                    break
            ids[line, at] = wholes[line, at]
            moved = columns > at[:, None]  # what stands after the pair moves one place to the left
            for table, fill in ((ids[:, :-1], ids[:, 1:]), (ranks[:, :-1], ranks[:, 1:]), (wholes[:, :-1], wholes[:, 1:])):
                np.copyto(table, fill.copy(), where=moved[:, : table.shape[1]])
            ids[:, -1] = -1
            ranks[:, -1] = NO_MERGE
            for place in (at - 1, at):
                inside = place >= 0
                r, c = line[inside], place[inside]
                ranks[r, c], wholes[r, c] = self._ranks(ids[r, c], ids[r, c + 1])
        kept = result >= 0
        ends = (4 * kept.sum(axis=1).cumsum()).tolist()
        together = result[kept].astype("<u4").tobytes()
        return [together[a:b] for a, b in zip([0, *ends], ends)]

    @functools.cached_property
    def id_of_bytes(self) -> dict[bytes, int]:
        """The id of each token of the model, by its bytes."""
        return {self.bytes_of_id[i]: i for i in self._vocabulary.values()}

    @functools.cached_property
    def _whole_of_pair(self) -> dict[int, tuple[int, int]]:
        keys, ranks, wholes = (column.tolist() for column in self._merge_table)
        return dict(zip(keys, zip(ranks, wholes)))

    def merge_bytes(self, data: bytes) -> list[int]:
        """The ids of a few bytes; cheaper than ``merge`` for a single short piece."""
        ids, whole_of = [self.id_of_byte[b] for b in data], self._whole_of_pair.get
        while True:
            pairs = [(*whole, i) for i, pair in enumerate(zip(ids, ids[1:])) if (whole := whole_of(pair[0] << 32 | pair[1]))]
            if not pairs:
                return ids
            _, whole, at = min(pairs, key=lambda p: (p[0], p[2]))
            ids[at : at + 2] = [whole]

    def has_special(self, text: str) -> bool:
        return self._special.search(text) is not None

    def find_specials(self, text: str) -> Iterator[re.Match]:
        return self._special.finditer(text)

    def merge_text(self, text: str) -> np.ndarray:
        """The ids of one text."""
        return np.frombuffer(b"".join(self.merge(self.pieces(text))), "<u4")

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text, in order; special tokens in it are pieces of their own."""
        if self.has_special(text):
            found, start = [], 0
            for special in self.find_specials(text):
                found += self.pieces(text[start : special.start()])
                found.append(special[0])
                start = special.end()
            return found + self.pieces(text[start:])
        if not text:
            return []
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        kinds = character_classes()[codes]
        if kinds.max() == UNKNOWN:  # characters newer than Python's tables; the library has its own
            return [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]
        cuts = piece_starts(codes, kinds).tolist()
        return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


def piece_starts(codes: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Where the pieces of a text start, from its code points and their classes.

    A piece is a run of letters, of numbers or of signs together with one plain space
    before it, or a run of other white space. The endings 's 't 'm 'd 're 've 'll are
    pieces of their own where their apostrophe starts a piece. A character of class BREAK
    stands between two texts.
    """
    n = len(codes)
    blank = kinds == SPACE
    start = np.ones(n, bool)
    start[1:] = kinds[1:] != kinds[:-1]
    start[1:] &= blank[1:] | (kinds[1:] == BREAK) | (codes[:-1] != 0x20)
    if n > 1:  # the last blank of a run leaves it when a text follows
        start[1:-1] |= blank[1:-1] & ~blank[2:] & (kinds[2:] != BREAK)
    quotes = np.flatnonzero(start & (codes == 0x27))
    if len(quotes):
        padded = np.append(codes, [0, 0])
        first, second = padded[quotes + 1], padded[quotes + 2]
        for endings, length in (("stmd", 2), (("re", "ve", "ll"), 3)):
            fits = np.zeros(len(quotes), bool)
            for ending in endings:
                fits |= (first == ord(ending[0])) & ((length == 2) or (second == ord(ending[-1])))
            start[quotes[fits] + 1] = False
            after = quotes[fits] + length
            start[after[after < n]] = True
    return np.flatnonzero(start)


@functools.lru_cache(maxsize=2)
def tokenizer_of(model_json: str) -> ByteLevelTokenizer:
    """The tokenizer of a JSON text, made once in a process."""
    return ByteLevelTokenizer(model_json)


def share_tokenizer(spark: SparkSession, path: str):
    """A broadcast of the tokenizer file at ``path`` on the driver (a vocabulary, so bounded)."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))
