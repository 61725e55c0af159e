"""Estimate how often keys occur in a whole collection, with memory that no task outgrows.

Documents are dealt into chunks of bounded size. Each chunk counts its keys in a count-min
sketch with one very wide row of counters. A chunk fills few of them, so it sends the full
ones only, as sorted numbers. The counters are merged by range and each chunk gets back those
of its own whose total is above one. Keys may share a counter, so an estimate is never too
low and "occurs once" is certain. What is sent grows with the collection and no table of all
keys is ever in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.shared import text_bytes

CHUNK_BYTES = 8_000_000
COUNTER_BITS = 27  # counters of a range
SENT = "chunk int, part int, counters binary, sizes binary"


def in_chunks(spark: SparkSession, documents: DataFrame, carried: Sequence[str] = ()) -> tuple[DataFrame, int]:
    """Chunk, doc_id and text of each document, and how many chunks there are. Rows of a doc_id share a chunk.

    Columns in ``carried`` come along as carried_0, carried_1 and so on.
    """
    chunks = max(text_bytes(documents) // CHUNK_BYTES + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    chunk = F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).cast("int").alias("chunk")
    others = (documents[name].alias(f"carried_{i}") for i, name in enumerate(carried))
    return documents.select(chunk, F.col("doc_id").cast("long"), "text", *others), chunks


def planes(numbers: np.ndarray) -> bytes:
    """Numbers as their highest bytes, then the next and so on. Sorted numbers so compress well."""
    return numbers.astype(numbers.dtype.newbyteorder(">")).view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def from_planes(data: bytes, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(width, -1).T.copy().view(np.dtype(kind).newbyteorder(">")).ravel().astype(kind)


def range_of(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """The range of each hash; ascending hashes have ascending ranges."""
    return (hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)


def counter_of(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """Range and counter of each hash as one number."""
    return range_of(hashes, ranges) << np.uint64(COUNTER_BITS) | hashes & np.uint64((1 << COUNTER_BITS) - 1)


def by_range(ranges: np.ndarray) -> list[tuple[int, slice]]:
    """The stretch of each range in ascending ranges."""
    cuts = np.flatnonzero(np.diff(ranges)) + 1
    return [(int(ranges[a]), slice(a, b)) for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ranges)])] if len(ranges) else []


def size_class(counts: np.ndarray) -> np.ndarray:
    """The least c with 2 ** c >= count."""
    return np.ceil(np.log2(counts)).astype(np.uint8)


def estimate_shared(chunked: DataFrame, chunks: int, keys_of: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """For each chunk, its counters that hold more than one occurrence in all: chunk, part, counters, sizes.

    ``keys_of`` gives the hashes of a chunk's keys, each as often as it counts. sizes has the
    binary logarithm of the totals, rounded up.
    """

    def count(key: tuple, table: pa.Table) -> pa.Table:
        counters = np.sort(counter_of(keys_of(table), chunks))
        first = np.flatnonzero(np.diff(counters, prepend=np.uint64(1 << 63)))
        sizes, counters = size_class(np.diff(first, append=len(counters))), counters[first]
        rows = [(part, counters[own].astype(np.uint32) & np.uint32((1 << COUNTER_BITS) - 1), sizes[own]) for part, own in by_range(counters >> np.uint64(COUNTER_BITS))]
        return sent(key[0].as_py(), rows)

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        own = [from_planes(c, "u4") for c in table["counters"].to_pylist()]
        together, sizes = np.concatenate(own), np.frombuffer(b"".join(table["sizes"].to_pylist()), np.uint8)
        order = np.argsort(together, kind="stable")
        first = np.flatnonzero(np.diff(together[order], prepend=-1))
        totals = np.add.reduceat(1 << sizes[order].astype(np.int64), first)
        total = np.empty(len(together), np.uint8)
        total[order] = np.repeat(size_class(totals), np.diff(first, append=len(order)))
        ends = np.cumsum([len(c) for c in own])
        rows = [(chunk, c[t > 0], t[t > 0]) for chunk, c, t in zip(table["chunk"].to_pylist(), own, np.split(total, ends[:-1]))]
        part = key[0].as_py()
        return pa.concat_tables([sent(chunk, [(part, c, t)]) for chunk, c, t in rows])

    return chunked.groupBy("chunk").applyInArrow(count, SENT).groupBy("part").applyInArrow(merge, SENT)


def sent(chunk: int, rows: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.Table:
    kinds = [("chunk", pa.int32()), ("part", pa.int32()), ("counters", pa.binary()), ("sizes", pa.binary())]
    columns = [[chunk] * len(rows), [r[0] for r in rows], [planes(r[1]) for r in rows], [r[2].tobytes() for r in rows]]
    return pa.table([pa.array(c, k) for c, (_, k) in zip(columns, kinds)], [n for n, _ in kinds])


class SharedKeys:
    """What ``estimate_shared`` says of one chunk."""

    def __init__(self, replies: pa.Table, chunks: int):
        rows = sorted(zip(*(replies[c].to_pylist() for c in ("part", "counters", "sizes"))))
        self._chunks = chunks
        found = [np.uint64(part << COUNTER_BITS) | from_planes(c, "u4").astype(np.uint64) for part, c, _ in rows]
        self._counters = np.concatenate([*found, [np.uint64((1 << 64) - 1)]]).astype(np.uint64)
        self._sizes = np.frombuffer(b"".join(s for _, _, s in rows) + b"\0", np.uint8)

    def sizes(self, hashes: np.ndarray) -> np.ndarray:
        """The binary logarithm of each key's estimated count, rounded up; 0 is certain."""
        wanted = counter_of(hashes, self._chunks)
        at = np.searchsorted(self._counters, wanted)
        return np.where(self._counters[at] == wanted, self._sizes[at], 0)
