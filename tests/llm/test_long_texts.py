"""Pages of broken markup and leaks in very long texts: results stay right, memory and time bounded."""

from __future__ import annotations

import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from paddock.llm import decontamination, warc
from paddock.llm.words import word_hashes


@pytest.mark.parametrize("opening", ["<!--", "<a ", "<a href ", "<script ", "<script>", "<title>", "<p ", "<template></template "])
def test_unclosed_markup_takes_one_pass(opening):
    page = f"<p>before</p><a href='/x'>link</a>{opening * (1_000_000 // len(opening))}"
    start = time.monotonic()
    text, links = warc.plain_text(page), warc.links_of(page)
    warc.title_of(page)
    assert time.monotonic() - start < 10  # following each opening to the end takes many minutes
    assert text.startswith("before\nlink") and links == ["/x"]


def test_unseen_parts_end_where_their_own_kind_does():
    assert warc.plain_text("a<script>x<!-- y</SCRIPT >b<!-- <script> -->c<style>d</script>e") == "a b cde"
    assert warc.plain_text("1 < 2 <b>and</b> <i") == "1 < 2 and <i"
    assert warc.title_of("<title>One\n&amp; two</title><title>no</title>") == "One & two" and warc.title_of("<title>open") == ""
    assert warc.links_of("<a title='a<b' href=/1>x</a><abbr href=/no><A HREF = \"/2?a&amp;b\"><a name=z>") == ["/1", "/2?a&b"]


def test_the_index_finds_all_fingerprints_within_the_radius(monkeypatch):
    rng = np.random.default_rng(3)
    items = rng.integers(0, 1 << 63, 40, np.uint64)
    flips = [sum(1 << int(bit) for bit in rng.choice(64, n, replace=False)) for n in range(31) for _ in range(10)]
    prints = np.resize(items, len(flips)) ^ np.array(flips, np.uint64)
    expected = {(i, j) for i, a in enumerate(prints.tolist()) for j, b in enumerate(items.tolist()) if (a ^ b).bit_count() <= decontamination.RADIUS}
    for pairs in (decontamination.PAIRS_AT_ONCE, 100, 1):
        monkeypatch.setattr(decontamination, "PAIRS_AT_ONCE", pairs)
        query, item = decontamination.HammingIndex(items).search(prints)
        assert set(zip(query.tolist(), item.tolist())) == expected and len(query) == len(expected)


def test_leaks_far_apart_in_a_long_text():
    item = " ".join(f"item{i}" for i in range(40))
    benchmark = decontamination.Benchmark([1, 2], [item, item.replace("item", "other")])
    benchmark.weigh({}, 2)
    filler = " ".join(f"w{i}" for i in range(500_000))
    words, edges = word_hashes(pa.array([f"{item} {filler} {item.replace('item', 'other')}"]), lower=True)
    tracemalloc.start()
    found = {leak for _, width, at, places in benchmark.hits(words, edges) for leak in benchmark.leaks(words, width, at, places)}
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == {(0, 0, 1.0), (1, 500_040, 1.0)}
    assert peak < 60_000_000  # all hashes between both at once take over 500 MB
