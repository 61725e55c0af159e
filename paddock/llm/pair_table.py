"""Numbers for a set of pairs of ids by a minimal perfect hash, and counts kept in the order of these numbers.

The hash has levels of bits. A pair sets a bit on the first level where no other pair falls on
the same one, and its number is how many bits are set before. That takes a few bits for each
pair. A hash gives strangers a number too, so the pairs themselves are kept in the same order
and looked at. The table is one file that all workers of a machine map into memory.
"""

from __future__ import annotations

import functools
import json
import uuid
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.shared import as_uri, new_workspace
from paddock.llm.words import mix

# Pairs whose part of the hash one task makes.
PART_PAIRS = 500_000
LEVEL_SEED = 0x9E3779B97F4A7C15
HEAD_BYTES = 8


def place_on_level(pairs: np.ndarray, level: np.ndarray | int, size: np.ndarray | int) -> np.ndarray:
    """Where each pair falls among ``size`` bits."""
    seeds = np.asarray(level).astype(np.uint64) * np.uint64(LEVEL_SEED)
    return (mix(pairs.astype(np.uint64) ^ seeds) % np.asarray(size).astype(np.uint64)).astype(np.int64)


def hash_levels(pairs: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """For distinct pairs, the bits of each level, all levels as 64-bit words, and the pairs in the order of their numbers."""
    sizes, words, ordered = [], [], []
    while len(pairs):
        size = 64 * (len(pairs) // 32 + 1)
        at = place_on_level(pairs, len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        words.append(np.packbits(alone, bitorder="little").view("<u8"))
        settled = alone[at]
        ordered.append(pairs[settled][np.argsort(at[settled])])
        sizes.append(size)
        pairs = pairs[~settled]
    return sizes, np.concatenate([np.zeros(0, np.uint64), *words]), np.concatenate([np.zeros(0, np.int64), *ordered])


def _part_of_hash(key: tuple, table: pa.Table) -> pa.Table:
    sizes, words, ordered = hash_levels(table["pair"].to_numpy())
    return pa.table({"part": [key[0].as_py()], "sizes": pa.array([sizes], pa.list_(pa.int64())), "words": [words.tobytes()], "pairs": [ordered.tobytes()]})


def share_pieces(spark: SparkSession, name: str, pieces: Iterable[bytes]) -> str:
    """Write pieces of a file one after the other to the shared folder and have Spark bring it to each executor."""
    file = f"{name}-{uuid.uuid4().hex}.bin"
    uri = as_uri(f"{new_workspace(spark, name)}/{file}")
    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with store.open_output_stream(path) as out:
        for piece in pieces:
            out.write(piece)
    spark.sparkContext.addFile(uri)
    return file


def share_pair_table(spark: SparkSession, pairs: DataFrame) -> tuple[str, int]:
    """The file of the table for distinct ``pair`` numbers (left id << 32 | right id), and how many there are.

    Tasks make the parts of the hash; the driver only copies them into one file, one at a time.
    """
    folder, size = new_workspace(spark, "pairs"), pairs.count()
    parts = size // PART_PAIRS + 1
    part = F.pmod(F.shiftright("pair", 32), F.lit(parts)).alias("part")
    pairs.groupBy(part).applyInArrow(_part_of_hash, "part long, sizes array<long>, words binary, pairs binary").write.parquet(folder)
    made = spark.read.parquet(folder)
    sizes = {row.part: row["sizes"] for row in made.select("part", "sizes").toLocalIterator()}
    head = json.dumps({"pairs": size, "sizes": [sizes.get(i, []) for i in range(parts)]}).encode()
    head += b" " * (-len(head) % 8)

    def pieces() -> Iterable[bytes]:
        yield len(head).to_bytes(HEAD_BYTES, "little") + head
        for column in ("words", "pairs"):
            for row in made.select("part", column).orderBy("part").toLocalIterator():
                yield bytes(row[column])

    return share_pieces(spark, "pair-table", pieces()), size


class PairTable:
    """The numbers of pairs, from a file that ``share_pair_table`` made."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            length = int.from_bytes(file.read(HEAD_BYTES), "little")
            head = json.loads(file.read(length))
        levels = max(map(len, head["sizes"]), default=0)
        self._sizes = np.array([s + [0] * (levels - len(s)) for s in head["sizes"]], np.int64).reshape(len(head["sizes"]), levels)
        self._starts = np.concatenate([[0], self._sizes.ravel().cumsum()])[:-1].reshape(self._sizes.shape) if levels else self._sizes
        words, at = int(self._sizes.sum()) // 64, HEAD_BYTES + length
        self._words = np.memmap(path, "<u8", "r", at, words) if words else np.zeros(0, np.uint64)
        self.pairs = np.memmap(path, "<i8", "r", at + 8 * words, head["pairs"]) if words else np.zeros(0, np.int64)
        self._before = np.concatenate([[0], np.bitwise_count(self._words).cumsum(dtype=np.int64)])

    def numbers(self, pairs: np.ndarray) -> np.ndarray:
        """The number of each pair, -1 for those that the table lacks."""
        found = np.full(len(pairs), -1, np.int64)
        waiting, part = np.arange(len(pairs)), (pairs >> 32) % len(self._sizes)
        for level in range(self._sizes.shape[1]):
            sizes = self._sizes[part, level]
            waiting, part, sizes = waiting[sizes > 0], part[sizes > 0], sizes[sizes > 0]
            at = self._starts[part, level] + place_on_level(pairs[waiting], level, sizes)
            words, bits = self._words[at >> 6], (at & 63).astype(np.uint64)
            hit = (words >> bits & np.uint64(1)).astype(bool)
            below = np.bitwise_count(words[hit] & ((np.uint64(1) << bits[hit]) - np.uint64(1)))
            found[waiting[hit]] = self._before[at[hit] >> 6] + below
            waiting, part = waiting[~hit], part[~hit]
        known = found >= 0
        found[known] = np.where(self.pairs[found[known]] == pairs[known], found[known], -1)
        return found


@functools.lru_cache(maxsize=1)
def pair_table(name: str) -> PairTable:
    """The table of a shared file, opened once in a process."""
    return PairTable(SparkFiles.get(name))
