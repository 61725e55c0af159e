"""Find benchmark items that leaked into documents.

Windows of a document, each as long as an item, get a 64-bit SimHash of their word shingles.
A document shorter than the item is one window.
An index of the items' SimHashes in eight blocks finds all within RADIUS bits: two numbers
that differ in no more bits differ in at most RADIUS // 8 bits of some block. What it finds is
compared exactly by the weighted Jaccard similarity of shingles. A shingle weighs less the
more items have it, so stock phrases make no leak, and weights don't depend on how many
documents an item leaked into.

A similar window shares a shingle with its item, so only windows around such shingles are
hashed; that skips nothing that could match.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import batched, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.shared import slices
from paddock.llm.words import run_hashes, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 18
# Items that are searched for at once. More are taken in several passes, so what executors get stays bounded.
ITEMS_AT_ONCE = 20_000
WEIGHT_STEPS = 64  # of a weight of 1
# Windows of a text that are hashed together start within so many words, and so many pairs of
# fingerprints are compared at once. Both bound the memory for long texts.
STRETCH_WORDS = 10_000
PAIRS_AT_ONCE = 4_000_000


class HammingIndex:
    """Finds which of some 64-bit fingerprints are within RADIUS bits of others."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints
        near = np.bitwise_count(np.arange(256)[:, None] ^ np.arange(256)).astype(int) <= RADIUS // 8
        self._near = [near[:, block] for block in prints[:, None].view(np.uint8).T]

    def search(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of places in ``prints`` and in the index."""
        some = max(1, PAIRS_AT_ONCE // max(1, len(self.prints)))
        parts = [self._search(prints[start : start + some]) for start in range(0, len(prints), some)]
        queries = [query + i * some for i, (query, _) in enumerate(parts)]
        return np.concatenate(queries), np.concatenate([item for _, item in parts])

    def _search(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = np.zeros((len(prints), len(self.prints)), bool)
        for near, block in zip(self._near, prints[:, None].view(np.uint8).T):
            found |= near[block]
        query, item = np.nonzero(found)
        close = np.bitwise_count(prints[query] ^ self.prints[item]) <= RADIUS
        return query[close], item[close]


class Benchmark:
    """Items with their shingles, ready to be looked for."""

    def __init__(self, ids: list, texts: list[str | None]):
        hashes, edges = word_hashes(pa.array(texts, pa.string()), lower=True)
        items = [(i, hashes[a:b]) for i, a, b in zip(ids, edges.tolist(), edges[1:].tolist()) if b > a]
        self.ids = [i for i, _ in items]
        self.length = np.array([len(w) for _, w in items], np.int64)
        # An item of few words is one shingle.
        self.width = np.minimum(self.length, SHINGLE_WORDS)
        self.shingles = [run_hashes(w, int(k)) for (_, w), k in zip(items, self.width)]
        owner = np.repeat(np.arange(len(items)), [len(s) for s in self.shingles])
        every = np.concatenate([np.zeros(0, np.uint64), *self.shingles])
        order = np.argsort(every, kind="stable")
        self.known, first = np.unique(every[order], return_index=True)
        self._owners = np.split(owner[order], first[1:]) if len(first) else []
        self._maybe = np.zeros(1 << 20, bool)
        self._maybe[self.known >> np.uint64(44)] = True

    def counts(self) -> list[int]:
        """How many items have each shingle of ``known``."""
        return [len(np.unique(owners)) for owners in self._owners]

    def weigh(self, shared: dict[int, int], items: int) -> None:
        """Set weights from the number of items that have each shingle, of ``items`` in all; those not in ``shared`` have one."""
        have = np.array([shared.get(h, 1) for h in self.known.view(np.int64).tolist()], np.int64)
        self.weights = np.maximum(1, WEIGHT_STEPS * np.log1p(items / have) / np.log1p(max(items, 1))).astype(np.int64)
        # Shingles that an item lacks weigh as much as its own do on average, so an edit never outweighs what it replaced.
        self.stray = np.array([round(self.weights[self.place(s)].mean()) for s in self.shingles], np.int64)
        self.indexes: dict[int, list[tuple[int, np.ndarray, HammingIndex]]] = {}
        for length, stray in np.unique(np.column_stack([self.length, self.stray]), axis=0).tolist():
            members = np.flatnonzero((self.length == length) & (self.stray == stray))
            prints = [self.simhash(self.shingles[m], np.zeros(1, int), len(self.shingles[m]), stray) for m in members]
            self.indexes.setdefault(length, []).append((stray, members, HammingIndex(np.concatenate(prints))))

    def place(self, shingles: np.ndarray) -> np.ndarray:
        """Where each shingle stands in ``known``; its length for those that no item has."""
        places = np.full(len(shingles), len(self.known))
        maybe = np.flatnonzero(self._maybe[shingles >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.known, shingles[maybe]), len(self.known) - 1)
        same = self.known[at] == shingles[maybe] if len(self.known) else np.zeros(0, bool)
        places[maybe[same]] = at[same]
        return places

    def simhash(self, shingles: np.ndarray, starts: np.ndarray, count: int, stray: int) -> np.ndarray:
        """The fingerprints of windows of ``count`` shingles; those that no item has weigh ``stray``."""
        bits = np.unpackbits(shingles[:, None].view(np.uint8), axis=1).astype(np.int64) * 2 - 1
        weights = np.append(self.weights, stray)[self.place(shingles)]
        sums = np.concatenate([np.zeros((1, 64), np.int64), (bits * weights[:, None]).cumsum(axis=0)])
        return np.packbits(sums[starts + count] > sums[starts], axis=1).view(np.uint64).ravel()

    def similarity(self, item: int, shingles: np.ndarray) -> float:
        """The weighted Jaccard similarity of an item and a window, with repeated shingles counted.

        What only the window has weighs the mean of the item's shingles.
        """
        own, window = Counter(self.shingles[item].tolist()), Counter(shingles.tolist())
        weight = dict(zip(own, self.weights[self.place(np.array(list(own), np.uint64))].tolist()))
        both, size = own & window, own.total()
        return sum(n * weight[s] for s, n in both.items()) * size / (sum(n * weight[s] for s, n in own.items()) * (size + window.total() - both.total()))

    def hits(self, words: np.ndarray, edges: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """For each text that shares shingles with items: its number, the shingles' width, where and which they are."""
        for width in np.unique(self.width).tolist():
            every = run_hashes(words, width)
            places = self.place(every)
            at = np.flatnonzero(places < len(self.known))
            text = np.searchsorted(edges, at, "right") - 1
            inside = at + width <= edges[text + 1]
            at, text = at[inside], text[inside]
            for own in np.split(np.arange(len(at)), np.flatnonzero(np.diff(text)) + 1) if len(at) else ():
                yield int(text[own[0]]), width, at[own] - edges[text[own[0]]], places[at[own]]

    def leaks(self, words: np.ndarray, width: int, at: np.ndarray, places: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """The items in one text, each with the start and similarity of its best window."""
        shingles, best = run_hashes(words, width), {}
        starts: dict[int, list[np.ndarray]] = {}
        for where, place in zip(at.tolist(), places.tolist()):
            for length in {int(self.length[i]) for i in self._owners[place] if self.width[i] == width}:
                size = min(length, len(words))
                starts.setdefault(length, []).append(np.arange(max(0, where + width - size), min(where, len(words) - size) + 1))
        for length, ranges in starts.items():
            every, count = np.unique(np.concatenate(ranges)), min(length, len(words)) - width + 1
            stretches = np.split(every, np.flatnonzero(np.diff(every // STRETCH_WORDS)) + 1)
            for some, (stray, members, index) in product(stretches, self.indexes[length]):
                for query, item in zip(*index.search(self.simhash(shingles[some[0] : some[-1] + count], some - some[0], count, stray))):
                    start, item = int(some[query]), int(members[item])
                    similarity = self.similarity(item, shingles[start : start + count])
                    if similarity >= SIMILARITY and similarity > best.get(item, (0, 0))[1]:
                        best[item] = start, similarity
        yield from ((item, start, similarity) for item, (start, similarity) in best.items())


def find_leaks(spark: SparkSession, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The benchmark items in documents: doc_id, item_id, first_word, n_words, similarity.

    There is a row for each item in each document that has it, with its most similar window:
    the number of its first word and its length. A-Z count as a-z. Null and empty texts, of
    documents and of items, match nothing. Repeated rows of either give repeated results.
    ``documents`` needs doc_id and text, ``benchmark`` item_id and text.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    rows = benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator()
    shared = _shared_shingles(benchmark)
    found = [_leaks_of(spark, texts, Benchmark([r[0] for r in some], [r[1] for r in some]), shared) for some in batched(rows, ITEMS_AT_ONCE)]
    result = spark.createDataFrame([], "doc_id long, item_id long, first_word long, n_words long, similarity double")
    for part in found:
        result = part if len(found) == 1 else result.unionByName(part)
    return result


def _shared_shingles(benchmark: DataFrame) -> dict[int | None, int]:
    """The number of items that have each shingle, for those of several items; None has the number of all items."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column(0).to_pylist()
            items = Benchmark(texts, texts)
            yield pa.record_batch({"shingle": pa.array([None, *items.known.view(np.int64).tolist()], pa.int64()), "n": pa.array([len(items.ids), *items.counts()], pa.int64())})

    totals = benchmark.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    return {r.shingle: r.n for r in totals.where("shingle is null or n > 1").collect()}


def _leaks_of(spark: SparkSession, texts: DataFrame, items: Benchmark, shared: dict[int | None, int]) -> DataFrame:
    items.weigh(shared, shared.get(None, 0))
    weighed = spark.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = weighed.value
        for batch in slices(batches):
            words, edges = word_hashes(batch.column(1), lower=True)
            rows = [
                (batch.column(0)[text].as_py(), own.ids[item], start, min(int(own.length[item]), int(edges[text + 1] - edges[text])), similarity)
                for text, width, at, places in own.hits(words, edges)
                for item, start, similarity in own.leaks(words[edges[text] : edges[text + 1]], width, at, places)
            ]
            if rows:
                kinds = [pa.int64()] * 4 + [pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "item_id", "first_word", "n_words", "similarity"])

    return texts.mapInArrow(search, "doc_id long, item_id long, first_word long, n_words long, similarity double")
