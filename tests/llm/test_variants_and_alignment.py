"""SimHash groups, spelling variants and aligned tokens against brute force."""

from __future__ import annotations

import os
import re
from bisect import bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers
import xxhash
from odd_documents import odd_rows, table, words

from paddock.llm import alignment, simhash, spelling
from paddock.llm.encoder import SLOT_BITS
from paddock.llm.pair_table import hash_levels, pair_table, share_pair_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_fingerprint(text: str | None) -> int:
    found = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(found[i : i + 4]) for i in range(max(1, len(found) - 3))] if found else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def reachable(count: int, linked) -> list[int]:
    group = list(range(count))
    for i in range(count):
        for j in range(i):
            if group[i] != group[j] and linked(i, j):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return group


@pytest.mark.parametrize("group_rows", [simhash.GROUP_ROWS, 7])
def test_close_fingerprints_form_components(spark, group_rows):
    copies = []
    for i in range(60):  # near copies that fall into several steps of distance
        text = words(9, 80).split()
        text[i] = f"new{i}"
        copies.append((500 + i, " ".join(text[: 80 - i % 3])))
    rows = odd_rows() + copies + [(600 + i, words(600 + i, 3)) for i in range(40)]
    prints = [plain_fingerprint(t) for _, t in rows]
    group = reachable(len(rows), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    least = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
    found = simhash.similar_fingerprints(spark, table(spark, rows), group_rows=group_rows).collect()
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in found) == Counter((i, f"{p:016x}", least[g]) for (i, _), p, g in zip(rows, prints, group))


def test_fingerprints_of_long_texts_and_empty_tables(spark, monkeypatch):
    text = words(1, 3000) + " " + "x" * 900
    whole = simhash.fingerprint(text.encode())
    monkeypatch.setattr(simhash, "BLOCK_BYTES", 50)
    assert whole == plain_fingerprint(text) == simhash.fingerprint(text.encode())
    assert simhash.fingerprint(b"Just TWO") == plain_fingerprint("just two")
    assert simhash.similar_fingerprints(spark, table(spark, [])).count() == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("trie_letters", [12, 8])
def test_spelling_variants(spark, trie_letters):
    counts = {
        "station": 500, "statiom": 9, "sttion": 100, "statioon": 100, "xstation": 7, "stations": 20, "ztation": 499, "abcdef": 30, "abcdeg": 30, "abcdxx": 6,
        "bbcdef": 6, "aaaaaa": 50, "aaaaaaa": 10, "aaaaaaaa": 5, "ÀÉîôûx": 40, "Éîôûxx": 40, "Àîôûx": 99, "Àéîôûx": 8, "rarely": 4, "short": 90, "l" * 40: 80, "l" * 41: 10,
        "l" * 20 + "m" + "l" * 19: 5, "q" * 32: 60, "q" * 33: 9, "unrelated": 5,
    }
    rows = [(1, " ".join(w for w, n in counts.items() for _ in range(n - 1))), (None, "-".join(counts)), (3, None), (4, "")]
    kept = {w.encode().lower().decode(): n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in kept if one_edit(w, v)] for w in kept}
    expected = {}
    for word, n in kept.items():
        best = min(near[word], key=lambda v: (-kept[v], v), default=None)
        expected[word] = best if best and kept[best] >= 5 * n else None
    found = {r.word: r for r in spelling.spelling_variants(spark, table(spark, rows), trie_letters=trie_letters).collect()}
    assert {w: (r.n, r.n_near, r.form, r.form_n) for w, r in found.items()} == {w: (n, len(near[w]), expected[w], kept.get(expected[w])) for w, n in kept.items()}
    for word in kept:
        root = word
        while expected[root]:
            root = expected[root]
        assert found[word].root == root
    assert found["aaaaaaaa"].n_near == 1
    assert spelling.spelling_variants(spark, table(spark, [])).count() == 0


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    """(n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of each text, link by link."""
    folder = os.environ["TOKENIZER_DIR"]
    left = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}

    def piece(i: int) -> bytes:
        name = right.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if re.fullmatch("<0x..>", name) else name.replace("▁", " ").encode()

    documents = []
    for text in texts:
        a, b = (left.encode(f" {text}", add_special_tokens=False).ids, right.encode(text)) if text else ([], [])
        sides = [(i, bytes(byte_of[c] for c in left.id_to_token(i))) for i in a], [(i, piece(i)) for i in b]
        groups = []
        if text and all(b"".join(t for _, t in side) == f" {text}".encode() for side in sides):
            ends = [np.cumsum([len(t) for _, t in side]).tolist() for side in sides]
            start = 0
            for cut in sorted(set(ends[0]) & set(ends[1])):
                groups.append(tuple([i for i, _ in side[bisect_right(own, start) : bisect_right(own, cut)]] for side, own in zip(sides, ends)))
                start = cut
        documents.append(groups)
    holders: Counter = Counter()
    for groups in documents:
        holders.update({(a, b) for left_ids, right_ids in groups for a in left_ids for b in right_ids})
    highest: dict = defaultdict(int)
    for (a, _), n in holders.items():
        highest[a] = max(highest[a], n)
    rows = []
    for groups in documents:
        links = [(a, b) for left_ids, right_ids in groups for a in left_ids for b in right_ids]
        spelled = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        rows.append((sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links), sum(holders[p] == highest[p[0]] for p in links), sum(holders[p] for p in links), spelled))
    return rows


@pytest.mark.parametrize("held_links", [alignment.HELD_LINKS, 3])
def test_tokens_align(spark, monkeypatch, held_links):
    monkeypatch.setattr(alignment, "HELD_LINKS", held_links)  # seen by workers that start with this session only
    more = ["  two  spaces ", " lead", "a▁b", "tabs\t\tand\n\nlines  \n x", "naïve 漢字かな交じり文 🎉🎉 Приве́т мир", "<s> </s> <|endoftext|>", "é" * 300, "▁", "�"]
    rows = odd_rows() + [(900 + i, t) for i, t in enumerate(more)]
    folder = os.environ["TOKENIZER_DIR"]
    found = alignment.align_tokens(spark, table(spark, rows), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model").collect()
    assert Counter(map(tuple, found)) == Counter((i, *r) for (i, _), r in zip(rows, plain_alignment([t for _, t in rows])))
    assert alignment.align_tokens(spark, table(spark, []), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model").count() == 0


def test_large_groups_are_linked_by_distinct_ids(monkeypatch):
    sizes = np.array([1, 2, 3, 6])
    ids = [np.array([0, 0, 1, 1]), np.array([2])], [np.array([3]), np.array([2])]
    whole = alignment.Aligned(*ids, sizes, sizes)
    expected: Counter = Counter()
    for text, pairs, times in whole.links():
        for key in zip(text.tolist(), pairs.tolist()):
            expected[key] += times
    monkeypatch.setattr(alignment, "HELD_LINKS", 1)
    found: Counter = Counter()
    for text, pairs, times in whole.links():
        for key, n in zip(zip(text.tolist(), pairs.tolist()), np.broadcast_to(times, len(text)).tolist()):
            found[key] += n
    assert found == expected and whole.spelled() == ["0,0,1,1|3", "2|2"]


def test_pairs_have_numbers_without_gaps(spark):
    pairs = np.unique(np.random.default_rng(1).integers(0, 1 << 46, 60_000))
    assert sorted(hash_levels(pairs)[2]) == pairs.tolist()
    name, size = share_pair_table(spark, spark.createDataFrame([(int(p),) for p in pairs[:5000]], "pair long"))
    numbers = pair_table(name)
    assert size == 5000 and sorted(numbers.numbers(pairs[:5000])) == list(range(5000))
    assert set(numbers.numbers(pairs[5000:])) == {-1}


def test_two_encoders_take_half_the_memory_of_one():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json") as left, open(f"{folder}/piece_bpe_32k.model", "rb") as right:
        both = alignment._encoders(left.read(), right.read())
    assert sum(e._keys.nbytes for e in both) * 2 <= 3 * 8 << SLOT_BITS
