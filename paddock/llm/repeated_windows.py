"""Remove passages that repeat across or within documents, keeping the first copy.

Every window of WINDOW consecutive words is judged. A first pass estimates with a count-min
sketch how often each occurs; those that may repeat (all that do, and a few that don't) are
then grouped exactly by their hash of 96 bits, to find which document has the first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from paddock.llm.shared_keys import SharedKeys, by_range, estimate_shared, from_planes, in_chunks, planes, range_of
from paddock.llm.words import bytes_of, mix, run_hashes, word_hashes

WINDOW = 20
CANDIDATES = "chunk int, part int, windows binary, checks binary, documents binary"
LATER = "chunk int, part int, windows binary"
NULL_ID = -(1 << 63)


class Windows:
    """All windows of a chunk's documents, in order of document and place."""

    def __init__(self, table: pa.Table, length: int):
        keys = table["doc_id"].fill_null(NULL_ID).to_numpy()
        self.order = np.argsort(keys, kind="stable")
        self.table = table.take(self.order)
        self.keys = keys[self.order]
        self.words, self.edges = word_hashes(self.table["text"])
        counts = np.diff(self.edges)
        ends = np.repeat(self.edges[1:], counts)
        every = run_hashes(self.words, length)
        self.start = np.flatnonzero(np.arange(len(every)) + length <= ends[: len(every)])
        self.hashes = every[self.start]
        self.document = np.repeat(np.arange(len(counts)), counts)[self.start]

    def checks(self, some: np.ndarray, length: int) -> np.ndarray:
        """A second hash of some windows, of 32 bits."""
        return (run_hashes(mix(self.words), length)[self.start[some]] >> np.uint64(32)).astype(np.uint32)


def _first_of_each(windows: Windows, some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of some windows, the first of each hash, by ascending hash; and for each window, its place among those."""
    _, first, group = np.unique(windows.hashes[some], return_index=True, return_inverse=True)
    return some[first], group


def _candidates(chunks: int, length: int) -> Callable:
    """Sends the windows of a chunk that may occur elsewhere, each with its first document."""

    def find(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        windows = Windows(table, length)
        may_repeat = np.flatnonzero(SharedKeys(replies, chunks).sizes(windows.hashes))
        first, _ = _first_of_each(windows, may_repeat)
        hashes, checks, documents = windows.hashes[first], windows.checks(first, length), windows.keys[windows.document[first]]
        rows = by_range(range_of(hashes, chunks))
        chunk = key[0].as_py()
        columns = [[chunk] * len(rows), [p for p, _ in rows], *([planes(part[own]) for _, own in rows] for part in (hashes, checks, documents))]
        kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["chunk", "part", "windows", "checks", "documents"])

    return find


def _later(key: tuple, table: pa.Table) -> pa.Table:
    """For each chunk, its windows that a smaller document of another chunk has as well."""
    parts = {name: [from_planes(x, kind) for x in table[name].to_pylist()] for name, kind in (("windows", "u8"), ("checks", "u4"), ("documents", "i8"))}
    hashes, checks, documents = (np.concatenate(parts[name]) for name in ("windows", "checks", "documents"))
    order = np.lexsort((documents, checks, hashes))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(hashes[order]) != 0) | (np.diff(checks[order]) != 0)
    first = np.flatnonzero(new)
    later = np.empty(len(order), bool)
    later[order] = documents[order] > np.repeat(documents[order][first], np.diff(first, append=len(order)))
    ends = np.cumsum([len(w) for w in parts["windows"]])
    found = [planes(w[own]) for w, own in zip(parts["windows"], np.split(later, ends[:-1]))]
    return pa.table([table["chunk"], table["part"], pa.array(found, pa.binary())], ["chunk", "part", "windows"])


def _removed_words(chunks: int, length: int, replies: pa.Table, windows: Windows) -> np.ndarray:
    """Which words of a chunk stand in a window that starts earlier as well."""
    elsewhere = np.sort(np.concatenate([np.zeros(0, np.uint64), *(from_planes(w, "u8") for w in replies["windows"].to_pylist())]))
    everything = np.arange(len(windows.hashes))
    first, group = _first_of_each(windows, everything)
    place = windows.start - windows.edges[windows.document]
    earliest = first[group]
    again = (windows.keys[windows.document] > windows.keys[windows.document[earliest]]) | (place > place[earliest])
    if len(elsewhere):
        at = np.minimum(np.searchsorted(elsewhere, windows.hashes[first]), len(elsewhere) - 1)
        again |= (elsewhere[at] == windows.hashes[first])[group]
    covered = np.zeros(len(windows.words) + 1, np.int64)
    starts = windows.start[again]
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + length, -1)
    return covered.cumsum()[:-1] > 0


def remove_repeats(spark: SparkSession, documents: DataFrame, window: int = WINDOW, carried: Sequence[str] = ()) -> DataFrame:
    """Each document without the words of windows that start earlier too: doc_id, n_words, n_removed, kept, kept_sha256.

    Earlier means in a document of smaller doc_id, or before in the same one. Windows are
    judged on the texts as they come. ``kept`` has the kept words with one space between, or
    the text itself, untouched, where nothing was removed. kept_sha256 is the digest of the
    kept words with one space between in any case.

    A null text counts as empty and stays null; a null doc_id counts as the smallest. Rows
    with the same doc_id stand at the same place: neither is earlier, so repeated rows are
    treated alike. Texts shorter than a window stay whole. Columns named in ``carried``, which
    must be none of the above, follow unchanged; others are left out.
    """
    chunked, chunks = in_chunks(spark, documents, carried)
    shared = estimate_shared(chunked, chunks, lambda table: Windows(table, window).hashes)
    by_chunk = chunked.groupBy("chunk")
    candidates = by_chunk.cogroup(shared.groupBy("chunk")).applyInArrow(_candidates(chunks, window), CANDIDATES)
    later = candidates.groupBy("part").applyInArrow(_later, LATER)

    def remove(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        windows = Windows(table, window)
        gone = _removed_words(chunks, window, replies, windows)
        data, places = bytes_of(windows.table["text"])
        edges, kept, digests, removed = windows.edges.tolist(), [], [], []
        for i, (text, a, b) in enumerate(zip(windows.table["text"], edges, edges[1:])):
            words = data[places[i] : places[i + 1]].tobytes().split()
            removed.append(int(gone[a:b].sum()))
            left = b" ".join(compress(words, (~gone[a:b]).tolist()) if removed[-1] else words)
            digests.append(hashlib.sha256(left).hexdigest())
            kept.append(left.decode() if removed[-1] else text.as_py())
        columns = [windows.table["doc_id"], np.diff(windows.edges), pa.array(removed, pa.int64()), pa.array(kept, pa.string()), pa.array(digests, pa.string())]
        columns += [windows.table[f"carried_{i}"] for i in range(len(carried))]
        return pa.table(columns, ["doc_id", "n_words", "n_removed", "kept", "kept_sha256", *carried])

    kinds = "".join(f", `{name}` {documents.schema[name].dataType.simpleString()}" for name in carried)
    return by_chunk.cogroup(later.groupBy("chunk")).applyInArrow(remove, f"doc_id long, n_words long, n_removed long, kept string, kept_sha256 string{kinds}")
