"""Repeated passages, near-duplicates and fingerprints against brute force."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

from odd_documents import odd_rows, table, words

from paddock.llm.components import components
from paddock.llm.multiset_fingerprint import fingerprint_edits, key_ranges, next_ids
from paddock.llm.near_duplicates import near_duplicate_groups
from paddock.llm.repeated_windows import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def without_repeats(rows: list[tuple], window: int) -> Counter:
    """Each row's id, words, removed words and what is left, from a table of all windows."""
    place = lambda doc, start: (doc is not None, doc or 0, start)
    texts, first = [(i, WORD.findall(t or "")) for i, t in rows], {}
    for i, found in texts:
        for start in range(len(found) - window + 1):
            key = tuple(found[start : start + window])
            first[key] = min(first.get(key, place(i, start)), place(i, start))
    result = Counter()
    for i, found in texts:
        gone = set()
        for start in range(len(found) - window + 1):
            if first[tuple(found[start : start + window])] < place(i, start):
                gone.update(range(start, start + window))
        left = " ".join(w for n, w in enumerate(found) if n not in gone)
        result[i, len(found), len(gone), hashlib.sha256(left.encode()).hexdigest()] += 1
    return result


def test_repeats_go_and_first_copies_stay(spark):
    rows = odd_rows()
    found = remove_repeats(spark, table(spark, rows), carried=["lang", "chunk"]).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in found) == without_repeats(rows, 20)
    assert {(r.lang, r.chunk) for r in found} == {("en", "x")}
    assert remove_repeats(spark, table(spark, [])).count() == 0


def similar_groups(rows: list[tuple]) -> Counter:
    """Each row's id, set size and smallest linked id, from all pairs."""
    sets = []
    for _, text in rows:
        found = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
    return Counter((i, len(s), least[g]) for (i, _), s, g in zip(rows, sets, group))


def test_near_duplicates_form_components(spark):
    chain, texts = words(9, 200).split(), []
    for step in range(12):  # each is near the last one, the ends are not near each other
        chain[step * 15] = f"new{step}"
        texts.append((100 + step, " ".join(chain)))
    rows = odd_rows() + texts + [(200 + i, words(9, 200 - 3 * i)) for i in range(9)]
    found = near_duplicate_groups(spark, table(spark, rows)).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == similar_groups(rows)
    assert near_duplicate_groups(spark, table(spark, [])).count() == 0


def test_components_of_long_paths(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)]
    found = {r.id: r.component for r in components(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90}


def test_fingerprints_of_edits(spark):
    rows = [r for r in odd_rows() if r[0] not in (None, 10)] + [(None, "first of all")]
    found = {r.doc_id: r for r in fingerprint_edits(spark, table(spark, rows)).collect()}
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    for (i, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        text, cut = text or "", len(text or "") // 4
        edited = text[: len(text) - cut] + (following or "")[:cut]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= found[i].near_next <= 1 and 0 <= found[i].near_edited <= 1
        assert (found[i].near_edited == 1) == (found[i].fingerprint == found[i].edited_fingerprint)
    assert found[0].fingerprint == found[4].fingerprint != found[5].fingerprint
    assert found[-3].near_edited > 0.6 > 0.4 > found[-3].near_next
    assert len(fingerprint_edits(spark, table(spark, [r for r in odd_rows() if r[0] in (None, 10)])).collect()) == 5
    assert fingerprint_edits(spark, table(spark, [])).count() == 0


def test_an_empty_text_is_like_another_empty_one_only(spark):
    found = {r.doc_id: r for r in fingerprint_edits(spark, table(spark, [(1, ""), (2, None), (3, words(3, 50))])).collect()}
    assert set(found[1].fingerprint) == {"0"} and found[1].fingerprint == found[2].fingerprint
    assert (found[1].near_next, found[2].near_next, found[3].near_next) == (1, 0, 0)


def test_fingerprints_of_many_passages(spark):
    rows = [(1, "a\n" * 70_000), *((i, "\n".join(f"{i}{n:x}" for n in range(140_000))) for i in (2, 3))]
    found = {r.doc_id: r for r in fingerprint_edits(spark, table(spark, rows)).collect()}
    assert found[1].near_edited > 0.9
    assert found[2].near_edited > 0.6 and found[2].near_next < 0.4


def test_sparse_ids_are_ordered_in_few_ranges(spark):
    keys = sorted(i * 0x9E3779B97F4A7C15 % (1 << 64) - (1 << 63) for i in range(2000))
    sizes = spark.createDataFrame([(k, 1) for k in keys], "key long, n_chars int")
    assert key_ranges(spark, sizes).select("block").distinct().count() <= 8
    assert {r.key: r.next_key for r in next_ids(spark, sizes).collect()} == dict(zip(keys, keys[1:] + keys[:1]))
