"""Fingerprint sums against plain Python, and adding and removing paragraphs."""

from __future__ import annotations

import struct

from xxhash import xxh64_intdigest

from odd_documents import table
from paddock.llm.multiset_fingerprint import text_sums, update_fingerprints


def expected_sums(texts):
    """The sums worked out passage by passage; numbers are signed as in Spark."""
    sums = [0] * 67
    for passage in (line[i : i + 32] for text in texts for line in (text or "").split("\n") for i in range(0, len(line), 32)):
        data, numbers = passage.encode(), [struct.pack("<i", n) for n in range(2)]
        hashes = [xxh64_intdigest(n, xxh64_intdigest(data, 42)) for n in numbers]
        wide = [xxh64_intdigest(data, xxh64_intdigest(n, 42)) for n in numbers]
        bits = [h >> shift & 0x0000000100000001 for h in hashes for shift in range(32)]
        sums = [a + b for a, b in zip(sums, [1, *wide, *bits])]
    return [(s + (1 << 63)) % (1 << 64) - (1 << 63) for s in sums]


def test_sums_equal_plain_python(spark):
    rows = [(1, "one\n" + "é" * 70 + "\n\ntwo"), (2, None), (3, ""), (None, "a"), (None, "b"), (4, "same\n" * 50), (5, "two\n" + "é" * 70 + "\none")]
    found = {r.doc_id: r.sums for r in text_sums(table(spark, rows)).collect()}
    assert found == {i: expected_sums([text for j, text in rows if j == i]) for i in {i for i, _ in rows}}
    assert found[1] == found[5]
    assert text_sums(table(spark, [])).count() == 0


def test_paragraphs_come_and_go(spark):
    before = [(1, "a\nb\nb\nlong " + "x" * 100), (2, "c"), (3, "stays"), (None, "n")]
    added = [(1, "new\nnewer"), (1, "b"), (4, "first"), (None, "m")]
    removed = [(1, "b\nlong " + "x" * 100), (2, "c")]
    after = [(1, "newer\na\nb\nb\nnew"), (2, None), (3, "stays"), (4, "first"), (None, "m\nn")]
    stored = text_sums(table(spark, before))
    found = {r.doc_id: r.sums for r in update_fingerprints(stored, table(spark, added), table(spark, removed)).collect()}
    assert found == {r.doc_id: r.sums for r in text_sums(table(spark, after)).collect()}
    same = update_fingerprints(stored, table(spark, []), table(spark, []))
    assert sorted(same.collect(), key=str) == sorted(stored.collect(), key=str)
