"""Near-duplicates by SimHash fingerprints, with tables of distances to reference fingerprints.

A fingerprint has 64 bits; each is the majority over the hashes of a text's word shingles, so
similar texts differ in few bits. To find all pairs within a radius of r bits,

1. equal fingerprints are taken once;
2. the bits are cut into r + 2 blocks. Of two fingerprints within the radius, at least two
   blocks are equal, so only fingerprints that share two blocks meet;
3. of those that meet, the distances to a set of reference fingerprints are tabled. Two whose
   distances to any reference are more than r apart are themselves more than r apart, and are
   discarded; the others are compared bit by bit.

A task hands on at most one link for each fingerprint that it holds, however many there are in
a group of near copies.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from paddock.llm.components import components
from paddock.llm.shared import new_workspace, slices
from paddock.llm.words import mix

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
REFERENCES = 16
# Bytes of a text whose words are held at once.
BLOCK_BYTES = 1_000_000
# Fingerprints that a task compares at once, and those with equal blocks before they are dealt over several tasks.
CELL_ROWS = 300_000
GROUP_ROWS = 50_000
# Links found in a task before they are reduced to one for each fingerprint.
HELD_LINKS = 1_000_000
_BLANK = re.compile(rb"[ \t-\r]")


def shingle_hashes(text: bytes, words: int) -> Iterator[np.ndarray]:
    """The hashes of all runs of ``words`` words, a block at a time; of all words if there are fewer."""
    text, start, before, short = text.lower(), 0, [], True
    while start < len(text):
        blank = _BLANK.search(text, start + BLOCK_BYTES)
        end = blank.end() if blank else len(text)
        before += text[start:end].split()
        start = end
        if len(before) >= words or (start == len(text) and short and before):
            joined, run = b" ".join(before), min(words, len(before))
            ends = np.cumsum([len(w) + 1 for w in before]) - 1
            starts = np.concatenate([[0], ends[:-1] + 1])[: len(ends) - run + 1]
            yield np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts.tolist(), ends[run - 1 :].tolist())], np.uint64)
            before, short = before[len(before) - words + 1 :] if words > 1 else [], False


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text in UTF-8: bit i is set if it is in over half of the hashes. No words give 0."""
    ones, total = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes(text, words):
        total += len(hashes)
        for first in range(0, len(hashes), 100_000):
            some = hashes[first : first + 100_000].astype("<u8").view(np.uint8).reshape(-1, 8)
            ones += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (a signed number with the 64 bits) of each row; a null text has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = np.array([fingerprint(text or b"", words) for text in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, f"doc_id {kind}, print long")


def shared_blocks(radius: int) -> list[int]:
    """Masks of which at least one covers only equal bits of any two fingerprints within the radius."""
    edges = [64 * i // (radius + 2) for i in range(radius + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [one | other for one, other in combinations(blocks, 2)]


def _meeting_groups(prints: DataFrame, radius: int, group_rows: int) -> DataFrame:
    """print, and the group that it shares with all others of equal bits under one of the masks.

    A group of over ``group_rows`` is dealt into parts, and each two parts meet in a group of their own.
    """
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in shared_blocks(radius)]
    bits = F.explode(F.array(*(F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(mask))) for i, mask in enumerate(signed))))
    entries = prints.select("print", bits.alias("bits"))
    large = entries.groupBy("bits").count().where(F.col("count") > group_rows).select("bits", F.ceil(F.col("count") / group_rows).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("print"), "parts").cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.xxhash64("bits", F.least(part, other), F.greatest(part, other)))
    groups = F.when(F.col("parts").isNull(), F.array("bits")).otherwise(others)
    return entries.join(large, "bits", "left").select("print", F.explode(groups).alias("met"))


def reference_distances(prints: np.ndarray, references: int = REFERENCES) -> np.ndarray:
    """The table of bits in which each fingerprint differs from each reference; a row for each reference."""
    chosen = mix(np.arange(1, references + 1, dtype=np.uint64))
    return np.bitwise_count(prints[None, :] ^ chosen[:, None]).astype(np.int8)


def close_pairs(met: np.ndarray, prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of fingerprints of equal ``met`` (sorted) that are within the radius, in parts."""
    table = reference_distances(prints)
    left, step = np.arange(len(prints)), 1
    while True:
        left = left[: np.searchsorted(left, len(prints) - step)]
        left = left[met[left] == met[left + step]]
        if not len(left):
            return
        close = left
        for distances in table:
            close = close[np.abs(distances[close] - distances[close + step]) <= radius]
        close = close[np.bitwise_count(prints[close] ^ prints[close + step]) <= radius]
        if len(close):
            yield close, close + step
        step += 1


def first_reachable(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` places the first that the links between places a and b lead to."""
    first = np.arange(size)
    while True:
        low = np.minimum(first[a], first[b])
        for ends in (a, b):
            np.minimum.at(first, first[ends], low)
        first = first[first]
        if (first[a] == first[b]).all():
            return first


def _links(radius: int):
    def find(key: tuple, table: pa.Table) -> pa.Table:
        met, prints = (table[c].to_numpy() for c in ("met", "print"))
        order = np.argsort(met, kind="stable")
        met, prints = met[order], prints[order]
        found, held = [], 0

        def reduced() -> tuple[np.ndarray, np.ndarray]:
            a, b = (np.concatenate([np.zeros(0, np.int64), *side]) for side in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
            first = first_reachable(a, b, len(prints))
            linked = np.flatnonzero(first != np.arange(len(prints)))
            return linked, first[linked]

        for pair in close_pairs(met, prints.view(np.uint64), radius):
            found.append(pair)
            held += len(pair[0])
            if held > HELD_LINKS:
                found, held = [reduced()], 0
        a, b = reduced()
        return pa.table({"a": prints[a], "b": prints[b]})

    return find


def similar_fingerprints(spark: SparkSession, documents: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of each document.

    The fingerprint is taken over all shingles of ``words`` words, repeats included, with A-Z
    as a-z. A shorter text is one shingle; a null text and one without words have fingerprint
    zero, which links like any other. Fingerprints of ``radius`` or fewer different bits link;
    component_id is the smallest doc_id that links lead to, the document's own included. Each
    row is a document of its own, also where doc_ids repeat. A row with a null doc_id takes
    part, and component_id is null only if no id is in its component. Long texts are read in
    blocks. Other columns are left out, and an empty table gives an empty result.
    """
    folder = new_workspace(spark, "simhash")
    fingerprints(documents, words).write.parquet(f"{folder}/documents")
    prints = spark.read.parquet(f"{folder}/documents")
    prints.groupBy("print").agg(F.min("doc_id").alias("first_id")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")

    cells = max(len(shared_blocks(radius)) * distinct.count() // CELL_ROWS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    groups = _meeting_groups(distinct.select("print"), radius, group_rows)
    links = groups.groupBy(F.pmod("met", F.lit(cells))).applyInArrow(_links(radius), "a long, b long")
    linked = components(spark, links)

    merged = distinct.join(linked, F.col("print") == F.col("id"), "left").withColumn("component", F.coalesce("component", "print"))
    smallest = merged.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_print = merged.join(smallest, "component").select("print", "component_id")
    return prints.join(of_print, "print").select("doc_id", _hex(F.col("print")).alias("fingerprint"), "component_id")


def _hex(number: Column) -> Column:
    return F.lower(F.lpad(F.hex(number), 16, "0"))
