"""BPE encoding and decoding with a shared lexicon of frequent words.

The frequent words of the whole collection and their ids are compiled into one minimal
acyclic transducer: words share the states of equal beginnings and of equal endings, and
the numbers along a word's path add up to its rank among the words, which leads to its
ids. Executors get it as a file and map it into memory, so all workers of a machine share
one copy. Words that it lacks are merged exactly.
"""

from __future__ import annotations

import functools
import json
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.encoder import TextEncoder
from paddock.llm.shared import as_uri, new_workspace, texts_of, write_file
from paddock.llm.tokenizer import ByteLevelTokenizer, share_tokenizer, tokenizer_of

LEXICON_WORDS = 65_536
# Longer words are merged each time, which bounds the lexicon's size.
WORD_LETTERS = 64
# Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 150_000
PARTS = ("edges", "targets", "skips", "final", "starts", "ids")


def count_words(documents: DataFrame, text: str = "text") -> DataFrame:
    """How often each word of up to WORD_LETTERS between white space occurs in all texts: word, count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            for word in [w for w in counts if len(w) > WORD_LETTERS]:
                del counts[word]
            return pa.record_batch({"word": pa.array(counts.keys(), pa.string()), "count": pa.array(counts.values(), pa.int64())})

        counts: Counter[str] = Counter()
        for batch in batches:
            for value in texts_of(batch.column(0)):
                counts.update(value.split())
                if len(counts) > COUNTED_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    return documents.select(text).mapInArrow(count, "word string, count long").groupBy("word").agg(F.sum("count").alias("count"))


def compile_lexicon(words: dict[bytes, bytes]) -> bytes:
    """The transducer file for words and their ids (little-endian unsigned 32-bit integers).

    Words are added in order; the states of a finished ending are merged with an equal
    state that is already there, which keeps the automaton minimal.
    """
    known: dict[tuple, int] = {}
    states: list[tuple[bool, list[tuple[int, int]]]] = []

    def settle(path: list, depth: int) -> None:
        while len(path) > depth:
            final, edges = path.pop()
            key = (final, *edges)
            if key not in known:
                known[key] = len(states)
                states.append((final, edges))
            path[-1][1][-1] = path[-1][1][-1][0], known[key]

    path: list = [[False, []]]
    last = b""
    ordered = sorted(words)
    for word in ordered:
        shared = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        settle(path, shared + 1)
        for byte in word[shared:]:
            path[-1][1].append((byte, -1))
            path.append([False, []])
        path[-1][0] = True
        last = word
    settle(path, 1)
    states.append((path[0][0], path[0][1]))

    below = np.zeros(len(states), np.int64)  # words that end at or below each state
    edges = []
    for state, (final, out) in enumerate(states):
        skip = int(final)
        for byte, target in out:
            edges.append((state << 8 | byte, target, skip))
            skip += int(below[target])
        below[state] = skip
    keys, targets, skips = np.array(edges, np.int64).reshape(-1, 3).T
    ids = [words[w] for w in ordered]
    parts = {
        "edges": keys, "targets": targets, "skips": skips, "final": np.array([f for f, _ in states], np.int64),
        "starts": np.cumsum([0, *(len(i) for i in ids)], dtype=np.int64), "ids": np.frombuffer(b"".join(ids), np.uint8),
    }
    head = json.dumps([len(parts[name]) for name in PARTS]).encode().ljust(128)
    return head + b"".join(np.ascontiguousarray(parts[name]).tobytes() for name in PARTS)


class Lexicon:
    """A transducer file mapped into memory."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            lengths = json.loads(file.read(128))
        at = 128
        for name, length in zip(PARTS, lengths):
            kind = np.dtype(np.uint8 if name == "ids" else np.int64)
            part = np.memmap(path, kind, "r", at, length) if length else np.zeros(0, kind)
            setattr(self, name, part)
            at += length * kind.itemsize

    def ids_of(self, words: list[bytes]) -> list[bytes | None]:
        """The ids of each word, None for those it lacks. All words take each step together."""
        found: list[bytes | None] = [None] * len(words)
        if not words or not len(self.edges):
            return found
        sizes = np.array([len(w) for w in words])
        ends = sizes.cumsum()
        letters = np.frombuffer(b"".join(words), np.uint8)
        alive = np.arange(len(words))
        state = np.full(len(words), len(self.final) - 1)
        rank = np.zeros(len(words), np.int64)
        for step in range(int(sizes.max()) + 1):
            done = sizes[alive] == step
            accepted = done & (self.final[state] == 1)
            starts = self.starts[rank[accepted]], self.starts[rank[accepted] + 1]
            for word, a, b in zip(alive[accepted].tolist(), *(s.tolist() for s in starts)):
                found[word] = self.ids[a:b].tobytes()
            alive, state, rank = alive[~done], state[~done], rank[~done]
            if not len(alive):
                break
            wanted = state << 8 | letters[ends[alive] - sizes[alive] + step]
            edge = np.minimum(np.searchsorted(self.edges, wanted), len(self.edges) - 1)
            follows = self.edges[edge] == wanted
            alive, edge = alive[follows], edge[follows]
            state, rank = self.targets[edge], rank[follows] + self.skips[edge]
        return found


def frequent_words(spark: SparkSession, counts: DataFrame, tokenizer: ByteLevelTokenizer, limit: int) -> dict[bytes, bytes]:
    """The most frequent words that are one piece with the space before them, and their ids.

    ``limit`` bounds what reaches the driver: words are taken down to a count, in steps of a
    twelfth, above which no more than ``limit`` are left. The others are merged, not lost.
    """
    folder = new_workspace(spark, "words")
    counts.where("count > 1").withColumn("level", F.floor(F.log2("count") * 8)).write.parquet(folder)
    counted, total, least = spark.read.parquet(folder), 0, None
    for row in counted.groupBy("level").agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect():
        total += row.words
        if total > limit:
            break
        least = row.level
    rows = counted.where(F.col("level") >= least).select("word").collect() if least is not None else []
    words = [word for row in rows if tokenizer.pieces(word := f" {row.word}") == [word]]
    return {w.encode(): ids for w, ids in zip(words, tokenizer.merge(words))}


def share_lexicon(spark: SparkSession, words: dict[bytes, bytes]) -> str:
    """Compile a lexicon, write it to the shared folder and have Spark bring it to each executor."""
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    uri = as_uri(f"{new_workspace(spark, 'lexicon')}/{name}")
    write_file(uri, compile_lexicon(words))
    spark.sparkContext.addFile(uri)
    return name


@functools.lru_cache(maxsize=2)
def _encoder(model_json: str, lexicon_name: str) -> TextEncoder:
    tokenizer, lexicon = tokenizer_of(model_json), Lexicon(SparkFiles.get(lexicon_name))

    def look_up_or_merge(pieces: list[str]) -> list[bytes]:
        ids = lexicon.ids_of([p.encode() for p in pieces])
        unseen = [i for i, found in enumerate(ids) if found is None]
        for i, merged in zip(unseen, tokenizer.merge([pieces[i] for i in unseen])):
            ids[i] = merged
        return ids

    return TextEncoder(tokenizer, look_up_or_merge)


def decode_batch(tokenizer: ByteLevelTokenizer, ids: list[np.ndarray | None]) -> list[str | None]:
    """The text of each array of ids. Bytes that are no UTF-8 become U+FFFD."""
    token = tokenizer.bytes_of_id.__getitem__
    return [None if i is None else b"".join(map(token, i.tolist())).decode(errors="replace") for i in ids]


def encode_texts(
    spark: SparkSession,
    documents: DataFrame,
    tokenizer_path: str,
    text: str = "text",
    key: str = "doc_id",
    lexicon_words: int = LEXICON_WORDS,
    decode: bool = False,
) -> DataFrame:
    """The token ids of every whole text: ``key``, n_tokens, token_ids, decoded.

    token_ids holds little-endian unsigned 32-bit integers. decoded is null, or with
    ``decode`` the text that the ids give, made in the same pass. A null text counts as empty
    and has no tokens. A special token written in a text gets its own id, as the
    ``tokenizers`` library does. There is one row for each row of ``documents``, whatever its
    key; other columns are left out. An empty table gives an empty result.
    """
    model = share_tokenizer(spark, tokenizer_path)
    lexicon = share_lexicon(spark, frequent_words(spark, count_words(documents, text), tokenizer_of(model.value), lexicon_words))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model.value, lexicon)
        for whole in batches:
            for start in range(0, len(whole), 500):
                batch = whole.slice(start, 500)
                ids = list(encoder.encode(texts_of(batch.column(1))))
                columns = [
                    batch.column(0),
                    pa.array([len(i) for i in ids], pa.int64()),
                    pa.array([i.astype("<u4", copy=False).tobytes() for i in ids], pa.binary()),
                    pa.array(decode_batch(encoder.tokenizer, ids) if decode else [None] * len(ids), pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(columns, [key, "n_tokens", "token_ids", "decoded"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(encode, f"`{key}` {kind}, n_tokens long, token_ids binary, decoded string")


def decode_ids(spark: SparkSession, encoded: DataFrame, tokenizer_path: str, column: str = "token_ids") -> DataFrame:
    """``encoded`` with the column ``decoded``: the text of each row's ids, special tokens included.

    Bytes that are no UTF-8, which only ids from elsewhere can give, become U+FFFD. Null ids
    give a null text. A column that is already called decoded is replaced.
    """
    model = share_tokenizer(spark, tokenizer_path)
    plain = encoded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 500):
                batch = whole.slice(start, 500)
                ids = [None if v is None else np.frombuffer(v, "<u4") for v in batch.column(column).to_pylist()]
                texts = pa.array(decode_batch(tokenizer_of(model.value), ids), pa.string())
                yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in plain.schema)
    return plain.mapInArrow(run, f"{kinds}, decoded string")
