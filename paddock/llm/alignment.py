"""Which tokens of two tokenizers cover the same text, and how often each two do in a whole collection.

Where a token of both tokenizers ends at the same byte, the text is cut. The tokens between two
cuts form a group, and each token of one side is linked with each of the other. The distinct
links of the collection get numbers from a minimal perfect hash. Each task counts documents in
a dense array by these numbers, and the arrays are summed in two steps. A last pass aligns the
documents again and looks the counts up.

Tokens are stored once, since making them costs far more than aligning them.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.dense_sums import BLOCKS, blocks_of, numbers_of, sum_blocks
from paddock.llm.encoder import SLOT_BITS, TextEncoder
from paddock.llm.pair_table import pair_table, share_pair_table, share_pieces
from paddock.llm.shared import new_workspace, slices, texts_of
from paddock.llm.tokenizer import BREAK, ByteLevelTokenizer, share_tokenizer, tokenizer_of

# Links held at once. A single group of more is taken by its distinct ids.
HELD_LINKS = 1_000_000
# Lists of ids hardly repeat, so a dictionary of them and large row groups would only take memory.
TOKEN_FILES = {"parquet.enable.dictionary": "false", "parquet.block.size": 16 << 20}
# Distinct links that a task collects before it hands them on.
HELD_PAIRS = 2_000_000
_BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")


class PieceTokenizer:
    """A ``sentencepiece`` model that puts a space before each text.

    No piece goes on after a space that follows other characters. So the ids of a text are
    those of its stretches, each some spaces and what follows up to the next.
    """

    safe_cut = re.compile("[^ ](?= )")

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_proto=model)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.vocab_size())]
        if "▁" not in pieces or any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("only models whose pieces have spaces at their start alone are supported")
        self.bytes_of_id = [bytes([int(m[1], 16)]) if (m := _BYTE_PIECE.fullmatch(p)) else p.replace("▁", " ").encode() for p in pieces]

    def merge(self, stretches: list[str]) -> list[bytes]:
        """The ids of stretches, as little-endian unsigned 32-bit integers."""
        space = np.array([self._model.piece_to_id("▁")], "<u4").tobytes()  # the model puts none before an empty text
        ids = self._model.encode([s[1:] for s in stretches], num_threads=1)
        return [space if s == " " else np.array(i, "<u4").tobytes() for s, i in zip(stretches, ids)]

    def has_special(self, text: str) -> bool:
        return False

    def pieces(self, text: str) -> list[str]:
        return re.findall(" +[^ ]*", text)


def stretch_starts(codes: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Where stretches start in texts that begin with a space each."""
    blank = codes == 0x20
    start = blank | (kinds == BREAK)
    start[1:] &= ~blank[:-1] | ~blank[1:]
    return np.flatnonzero(start)


@functools.lru_cache(maxsize=1)
def _encoders(left_json: str, right_model: bytes) -> tuple[TextEncoder, TextEncoder]:
    """Encoders for which special tokens in a text are plain text; the two take half the memory that one takes elsewhere."""
    left, right = ByteLevelTokenizer(left_json, special=False), PieceTokenizer(right_model)
    return TextEncoder(left, slot_bits=SLOT_BITS - 2), TextEncoder(right, right.merge, stretch_starts, SLOT_BITS - 2)


class Aligned:
    """The tokens of some texts, aligned. Texts without tokens on either side are left out of groups."""

    def __init__(self, left: list[np.ndarray], right: list[np.ndarray], left_sizes: np.ndarray, right_sizes: np.ndarray):
        empty = np.zeros(0, np.int64)
        self._ids = max(len(left_sizes), len(right_sizes))
        self.left, self.right = (np.concatenate([empty, *ids]).astype(np.int64) for ids in (left, right))
        left_ends, right_ends = left_sizes[self.left].cumsum(), right_sizes[self.right].cumsum()
        cuts = np.intersect1d(left_ends, right_ends, assume_unique=True)
        # The first token of each group on both sides, with the number of all tokens at the end.
        self.left_edges = np.concatenate([[0], np.searchsorted(left_ends, cuts) + 1])
        self.right_edges = np.concatenate([[0], np.searchsorted(right_ends, cuts) + 1])
        # The first group of each text, with the number of all groups at the end.
        self.text_edges = np.searchsorted(self.left_edges, np.cumsum([0, *map(len, left)]))

    def links(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | int]]:
        """(number of the text, pair of ids, times) of all links, in parts; a pair is left id << 32 | right id."""
        lefts, rights = np.diff(self.left_edges), np.diff(self.right_edges)
        sizes = lefts * rights
        ends, text_of = sizes.cumsum(), np.repeat(np.arange(len(self.text_edges) - 1), np.diff(self.text_edges))
        first = 0
        while first < len(sizes):
            last = int(np.searchsorted(ends, (ends[first - 1] if first else 0) + HELD_LINKS, "right"))
            if last > first:
                group = np.repeat(np.arange(first, last), sizes[first:last])
                within = np.arange(len(group)) - np.repeat(ends[first:last] - sizes[first:last] - (ends[first - 1] if first else 0), sizes[first:last])
                left, right = np.divmod(within, rights[group])
                yield text_of[group], self.left[self.left_edges[group] + left] << 32 | self.right[self.right_edges[group] + right], 1
                first = last
                continue
            left, left_times = np.unique(self.left[self.left_edges[first] : self.left_edges[first + 1]], return_counts=True)
            right, right_times = np.unique(self.right[self.right_edges[first] : self.right_edges[first + 1]], return_counts=True)
            for one, times in zip(left.tolist(), left_times.tolist()):
                yield np.full(len(right), text_of[first]), one << 32 | right, times * right_times
            first += 1

    def spelled(self) -> list[str]:
        """The groups of each text as ``1,2|3;4|5,6``: ids of the left side, then of the right."""
        n_left, n_right = len(self.left), len(self.right)
        codes = np.empty(n_left + n_right, np.int64)
        for ids, edges, before, mark in ((self.left, self.left_edges, self.right_edges[:-1], 1), (self.right, self.right_edges, self.left_edges[1:], 2)):
            marks = np.zeros(len(ids), np.int64)
            marks[edges[1:] - 1] = mark
            codes[np.arange(len(ids)) + np.repeat(before, np.diff(edges))] = 3 * ids + marks
        parts = _spelled_ids(self._ids)
        ends = (self.left_edges + self.right_edges)[self.text_edges].tolist()
        return ["".join(map(parts.__getitem__, codes[a:b].tolist()))[:-1] for a, b in zip(ends, ends[1:])]


@functools.lru_cache(maxsize=4)
def _spelled_ids(size: int) -> list[str]:
    return [f"{i}{mark}" for i in range(size) for mark in ",|;"]


def _token_sizes(tokens: list[bytes]) -> np.ndarray:
    return np.array([len(t) for t in tokens], np.int64)


def store_tokens(spark: SparkSession, documents: DataFrame, left_path: str, right_path: str) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """doc_id and the ids of both tokenizers for each row, written and read back, and the bytes of each token."""
    left_model = share_tokenizer(spark, left_path)
    with open(right_path, "rb") as file:
        right_model = spark.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = _encoders(left_model.value, right_model.value)
        for batch in slices(batches, 100):
            texts, columns = [f" {t}" for t in texts_of(batch.column(1))], ([], [])
            for text, *both in zip(texts, *(encoder.encode(texts) for encoder in encoders)):
                whole = text.encode()
                fits = text != " " and all(b"".join(map(e.tokenizer.bytes_of_id.__getitem__, ids.tolist())) == whole for e, ids in zip(encoders, both))
                for column, ids in zip(columns, both):
                    column.append(ids.astype("<u4").tobytes() if fits else b"")
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.binary()) for c in columns)], ["doc_id", "left", "right"])

    folder, kind = new_workspace(spark, "aligned-tokens"), documents.schema["doc_id"].dataType.simpleString()
    documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, left binary, right binary").write.options(**TOKEN_FILES).parquet(folder)
    sizes = _token_sizes(tokenizer_of(left_model.value).bytes_of_id), _token_sizes(PieceTokenizer(right_model.value).bytes_of_id)
    return spark.read.parquet(folder), *sizes


def count_links(spark: SparkSession, tokens: DataFrame, left_sizes: np.ndarray, right_sizes: np.ndarray) -> tuple[str, str]:
    """In how many documents each two ids are linked: the files of the table of pairs and of the counts by its numbers."""

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[Aligned]:
        for batch in slices(batches, 200):
            yield Aligned(*_ids_of(batch), left_sizes, right_sizes)

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(0, np.int64)
        for texts in aligned(batches):
            for _, pairs, _ in texts.links():
                held = np.union1d(held, pairs)
                if len(held) > HELD_PAIRS:
                    yield pa.record_batch({"pair": held})
                    held = held[:0]
        yield pa.record_batch({"pair": held})

    table, size = share_pair_table(spark, tokens.select("left", "right").mapInArrow(distinct, "pair long").distinct())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, counts = pair_table(table), np.zeros(size, np.uint32)
        for texts in aligned(batches):
            seen = np.zeros(0, np.int64)
            for text, pairs, _ in texts.links():
                seen = np.union1d(seen, text * size + numbers.numbers(pairs))
            number, times = np.unique(seen % max(size, 1), return_counts=True)
            counts[number] += times.astype(np.uint32)
        yield from blocks_of(counts)

    folder = new_workspace(spark, "link-counts")
    sum_blocks(tokens.select("left", "right").mapInArrow(count, BLOCKS)).write.parquet(folder)
    blocks = spark.read.parquet(folder).orderBy("block").toLocalIterator()

    def pieces() -> Iterator[bytes]:
        for row in blocks:
            yield numbers_of(row.numbers).astype("<u4").tobytes()

    return table, share_pieces(spark, "link-counts", pieces())


def _ids_of(batch: pa.RecordBatch) -> Iterator[list[np.ndarray]]:
    return ([np.frombuffer(v, "<u4") for v in batch.column(side).to_pylist()] for side in ("left", "right"))


@functools.lru_cache(maxsize=1)
def _link_counts(table: str, counts: str) -> tuple[np.ndarray, np.ndarray]:
    """The count of each pair by its number, and the highest of each left id."""
    pairs = pair_table(table).pairs
    found = np.memmap(SparkFiles.get(counts), "<u4", "r", shape=len(pairs)) if len(pairs) else np.zeros(0, np.uint32)
    highest = np.zeros(int(pairs.max(initial=0) >> 32) + 1, np.uint32)
    for start in range(0, len(pairs), HELD_LINKS):
        np.maximum.at(highest, pairs[start : start + HELD_LINKS] >> 32, found[start : start + HELD_LINKS])
    return found, highest


def align_tokens(spark: SparkSession, documents: DataFrame, left_path: str, right_path: str) -> DataFrame:
    """How the tokens of two tokenizers align in each document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups.

    The left tokenizer (a) is a byte-level ``tokenizers`` file and gets a space before the text,
    the right one (b) a ``sentencepiece`` model that adds the space itself. Special tokens in a
    text are plain text. n_links counts all linked pairs of tokens, count_sum adds up in how
    many documents each is linked, and n_best counts the links that are the most frequent of
    their left id, ties included. groups lists the ids as ``1,2|3;4|5,6``. Null and empty texts,
    and texts that either tokenizer doesn't give back unchanged, have no tokens and an empty list.
    Each row is a document of its own, whatever its doc_id; other columns are left out. An empty
    table gives an empty result. The links of a very long text are taken in parts.
    """
    tokens, left_sizes, right_sizes = store_tokens(spark, documents, left_path, right_path)
    table, counts = count_links(spark, tokens, left_sizes, right_sizes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, (count_of, highest) = pair_table(table), _link_counts(table, counts)
        for batch in slices(batches, 200):
            left, right = _ids_of(batch)
            texts = Aligned(left, right, left_sizes, right_sizes)
            n_links, n_best, count_sum = np.zeros((3, len(batch)), np.int64)
            for text, pairs, times in texts.links():
                count = count_of[numbers.numbers(pairs)].astype(np.int64)
                for total, amount in ((n_links, 1), (n_best, count == highest[pairs >> 32]), (count_sum, count)):
                    total += np.bincount(text, np.broadcast_to(amount * times, len(text)), len(batch)).astype(np.int64)
            numbers_of = [[len(i) for i in left], [len(i) for i in right], np.diff(texts.text_edges), n_links, n_best, count_sum]
            columns = [batch.column(0), *(pa.array(n, pa.int64()) for n in numbers_of), pa.array(texts.spelled(), pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.mapInArrow(run, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")
