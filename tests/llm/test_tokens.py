"""Encoding, decoding, prefix counts and token files against the tokenizers library."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from odd_documents import odd_rows, table

from paddock.llm import lexicon, prefix_counts, token_files
from paddock.llm.encoder import TextEncoder
from paddock.llm.tokenizer import ByteLevelTokenizer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made-up parts that meet every rule of the splitting pattern.
PARTS = ["a", "th", "'", "'s", "'re", "'r", "'ll", "'ve", " ", "  ", "\n", "\t", "　", "12", "²", "!", "é", "漢", "🎉", "\x1c", "\x85", "́", "\x00", "tion", "ᲊ"]


@pytest.fixture(scope="module")
def tokenizer() -> ByteLevelTokenizer:
    with open(PATH, encoding="utf-8") as file:
        return ByteLevelTokenizer(file.read())


def random_texts(count: int) -> list[str]:
    draw = random.Random(5)
    return ["".join(draw.choices(PARTS, k=draw.randint(0, 16))) for _ in range(count)]


def ids_of(tokenizer: ByteLevelTokenizer, text: str | None) -> list[int]:
    return tokenizer.library.encode(text or "", add_special_tokens=False).ids


def test_encoder_equals_the_library(tokenizer):
    texts = random_texts(3000) + [t or "" for _, t in odd_rows()]
    encoder = TextEncoder(tokenizer)
    for _ in range(2):  # the second time from memory
        assert [e.tolist() for e in encoder.encode(texts)] == [ids_of(tokenizer, t) for t in texts]


def test_lexicon_finds_its_words_only(tokenizer, tmp_path):
    words = [w.encode() for w in ("a", "ab", "abc", "bc", "tables", "cables", " ", "é")]
    (tmp_path / "words").write_bytes(lexicon.compile_lexicon({w: bytes([i, 0, 0, 0]) for i, w in enumerate(words)}))
    found = lexicon.Lexicon(str(tmp_path / "words")).ids_of([*words, b"", b"abcd", b"able", b"zz"])
    assert found == [bytes([i, 0, 0, 0]) for i in range(len(words))] + [None] * 4
    (tmp_path / "none").write_bytes(lexicon.compile_lexicon({}))
    assert lexicon.Lexicon(str(tmp_path / "none")).ids_of([b"a"]) == [None]


def test_documents_round_trip(spark, tokenizer):
    rows = odd_rows()
    encoded = lexicon.encode_texts(spark, table(spark, rows), PATH)
    found = lexicon.decode_ids(spark, encoded, PATH).collect()
    wanted = Counter((i, tuple(ids_of(tokenizer, t)), t or "") for i, t in rows)
    assert Counter((r.doc_id, tuple(np.frombuffer(r.token_ids, "<u4").tolist()), r.decoded) for r in found) == wanted
    assert lexicon.encode_texts(spark, table(spark, []), PATH).count() == 0


def test_counts_of_every_prefix(spark, tokenizer):
    rows = [(i, t) for i, t in enumerate(random_texts(150))] + [r for r in odd_rows() if len(r[1] or "") < 200]
    found = prefix_counts.prefix_token_counts(spark, table(spark, rows), PATH, budgets=(3, 0)).collect()
    assert len(found) == len(rows)
    texts = Counter()
    for r in found:
        counts = prefix_counts.counts_from_steps(r.token_steps).tolist()
        matching = [t or "" for i, t in rows if i == r.doc_id and len(t or "") == len(counts)]
        brute = [[len(ids_of(tokenizer, t[: n + 1])) for n in range(len(t))] for t in matching]
        assert counts in brute
        assert r.chars_within == [max((n + 1 for n, c in enumerate(counts) if c <= budget), default=0) for budget in (3, 0)]
        assert r.n_tokens == (counts[-1] if counts else 0)
        texts[r.doc_id] += 1
    assert texts == Counter(i for i, _ in rows)


def test_boundaries_of_any_length():
    draw = np.random.default_rng(1)
    for count in (1, 2, 65, 1000):
        for largest in (0, 1, 50, 10_000):
            values = draw.integers(0, largest + 1, count).cumsum()
            assert token_files.EliasFano.of(values).select(np.arange(count)).tolist() == values.tolist()


def test_token_files_hold_documents_in_order(spark, tokenizer):
    rows = [r for r in odd_rows() if r[0] is None or r[0] != 10]
    found = token_files.read_token_files(spark, token_files.write_token_files(spark, table(spark, rows), PATH, end_id=2)).orderBy("start").collect()
    wanted = Counter((i, tuple(ids_of(tokenizer, t)) + (2,)) for i, t in rows)
    assert Counter((r.doc_id, tuple(np.frombuffer(r.token_ids, "<u4").tolist())) for r in found) == wanted
    keys = [r.doc_id for r in found]
    assert keys == sorted(keys, key=lambda k: (k is not None, k))
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    empty = token_files.write_token_files(spark, table(spark, []), PATH, end_id=2)
    assert token_files.read_token_files(spark, empty).count() == 0
