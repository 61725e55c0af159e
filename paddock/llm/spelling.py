"""Spelling variants of words, found by walking all words through a trie at once.

The trie is a table of edges (node, letter, child), where a node is the beginning of a word and
the end of a word counts as a letter. A walk is a row: a word, its letters still to be used, the
node reached and the edits made. Each level joins all walks with the edges and moves them by one
edge, with at most one letter added, left out or replaced in all. Walks that use up their word
with one edit have found a neighbour. An edge lists the letters that follow it, so that walks
which can't go on are not kept.

An edit near the start of a word would open many walks. So each word is walked in both
directions, from its middle on: an edit in the first half is one in the second half of the word
read backwards.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.shared import new_workspace, slices
from paddock.llm.words import BASE, mix

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LETTERS = 6
LEAST_COUNT = 5
TIMES_AS_FREQUENT = 5
# Words of more letters are compared by what is left without one letter, as each level of the trie is a job.
TRIE_LETTERS = 32
END = "."
# Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 200_000


def count_words(documents: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """word and n, its occurrences in all texts: runs of letters, with A-Z as a-z, of ``least_letters`` or more."""
    pattern = re.compile(f"[{LETTERS}]{{{max(least_letters, 1)},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.record_batch({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})

        for batch in slices(batches, 100):
            for text in batch.column(0).to_pylist():
                # Lower-casing bytes changes A-Z only.
                counts.update(pattern.findall((text or b"").lower().decode()))
            if len(counts) > COUNTED_WORDS:
                yield counted()
                counts.clear()
        yield counted()

    return documents.select(F.col("text").cast("binary")).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _trie_neighbours(spark: SparkSession, words: DataFrame) -> DataFrame:
    """word and near: each two words that differ by one edit."""
    folder = new_workspace(spark, "trie")
    ways = F.explode(F.array(F.struct(F.lit(False).alias("back"), F.col("word").alias("letters")), F.struct(F.lit(True).alias("back"), F.reverse("word").alias("letters"))))
    spelled = words.select("word", ways.alias("way")).select("word", "way.back", F.concat("way.letters", F.lit(END)).alias("letters"), F.length("word").alias("size"))

    def node(depth: str) -> Column:
        return F.xxhash64("back", F.expr(f"left(letters, {depth})"))

    # A walk of a word starts at its middle, so nodes nearer the root than that of any neighbour are not needed.
    steps = spelled.withColumn("depth", F.explode(F.expr("sequence((size - 1) div 2, size)")))
    steps = steps.select(node("depth").alias("node"), F.expr("substring(letters, depth + 1, 1)").alias("letter"), node("depth + 1").alias("child")).distinct()
    steps.write.parquet(f"{folder}/steps")
    steps = spark.read.parquet(f"{folder}/steps")
    onward = steps.groupBy(F.col("node").alias("child")).agg(F.concat_ws("", F.collect_set("letter")).alias("onward"))
    steps.join(onward, "child", "left").write.parquet(f"{folder}/edges")
    edges = spark.read.parquet(f"{folder}/edges")

    first, second, letter, edited = F.col("first"), F.col("second"), F.col("letter"), F.col("edits") == 1
    # Most edges lead nowhere for a walk; they go before its moves are made.
    may_move = (letter == first) | (~edited & ((letter == second) | F.contains("onward", first) | F.contains("onward", second)))

    def move(allowed: Column, used: int, edits: Column | int) -> Column:
        """A walk on along the edge with ``used`` more letters of the word, unless no edge goes on from there."""
        rest = F.expr(f"substring(rest, {used + 1})")
        goes_on = (rest == "") | F.contains("onward", F.substring(rest, 1, 1))
        return F.when(allowed & goes_on, F.struct(rest.alias("rest"), F.col("child").alias("node"), F.lit(edits).cast("int").alias("edits")))

    other = ~edited & (letter != first) & (letter != END)
    moves = F.array_compact(F.array(
        move(letter == first, 1, F.col("edits")),
        move(other & (first != END), 1, 1),  # replaced
        move(other, 0, 1),  # added
        move(~edited & (letter == second) & (letter != first), 2, 1),  # left out
    ))
    walks, level = spelled.select(node("size + 1").alias("id"), F.expr("substring(letters, size div 2 + 1)").alias("rest"), node("size div 2").alias("node"), F.lit(0).alias("edits")), 0
    while True:
        heads = {"first": F.substring("rest", 1, 1), "second": F.substring("rest", 2, 1)}
        moved = walks.where("rest != ''").withColumns(heads).join(edges, "node").where(may_move).select("id", F.explode(moves).alias("to")).select("id", "to.*")
        moved.where("rest != '' or edits = 1").write.parquet(f"{folder}/walks/level={level}")
        walks = spark.read.parquet(f"{folder}/walks/level={level}")
        if walks.where("rest != ''").isEmpty():
            break
        level += 1
    done = spark.read.parquet(f"{folder}/walks").where("rest = ''").select("id", F.col("node").alias("near_id")).distinct()
    ends = spelled.select(node("size + 1").alias("id"), "word")
    near = done.join(ends, "id").join(ends.toDF("near_id", "near"), "near_id")
    return near.where(F.levenshtein("word", "near", 1) == 1).select("word", "near").distinct()


def _hashes_without_a_letter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word the hash of what is left without each of its letters, and at place -1 that of the whole word."""
    for batch in batches:
        for number, word in zip(*(column.to_pylist() for column in batch.columns)):
            letters = mix(np.frombuffer(word.encode("utf-32-le"), "<u4").astype(np.uint64) + np.uint64(1))
            powers = np.full(len(letters), BASE, np.uint64)
            powers[:1] = 1
            up_to = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters * np.multiply.accumulate(powers), dtype=np.uint64)])
            rests = up_to[:-1] + (up_to[-1] - up_to[1:]) * np.uint64(pow(BASE, -1, 1 << 64))
            rests = np.concatenate([up_to[-1:], rests]).view(np.int64)
            yield pa.record_batch({"id": np.full(len(rests), number), "place": np.arange(-1, len(letters)), "rest": rests})


def _long_neighbours(words: DataFrame) -> DataFrame:
    """The same for long words: words one edit apart are equal once a letter of one or of both is left out."""
    named = words.select(F.xxhash64("word").alias("id"), "word")
    rests = named.mapInArrow(_hashes_without_a_letter, "id long, place long, rest long")
    letters, whole = rests.where("place >= 0"), rests.where("place < 0").select(F.col("id").alias("near_id"), "rest")
    replaced = letters.join(letters.withColumnRenamed("id", "near_id"), ["place", "rest"]).where("id != near_id").select("id", "near_id")
    left_out = letters.select("id", "rest").distinct().join(whole, "rest").select("id", "near_id")
    pairs = replaced.unionByName(left_out).unionByName(left_out.toDF("near_id", "id")).distinct()
    near = pairs.join(named, "id").join(named.toDF("near_id", "near"), "near_id")
    return near.where(F.levenshtein("word", "near", 1) == 1).select("word", "near")


def neighbours(spark: SparkSession, words: DataFrame, trie_letters: int = TRIE_LETTERS) -> DataFrame:
    """word and near for all words that differ by exactly one added, missing or replaced letter, both ways round.

    ``words`` has distinct words in the column ``word``.
    """
    # A word at the limit can be near one that is a letter longer, so both ways take words of these lengths.
    short = _trie_neighbours(spark, words.where(F.length("word") <= trie_letters))
    return short.unionByName(_long_neighbours(words.where(F.length("word") >= trie_letters))).distinct()


def spelling_variants(
    spark: SparkSession, documents: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, times: int = TIMES_AS_FREQUENT, trie_letters: int = TRIE_LETTERS
) -> DataFrame:
    """word, form, root, n, n_near and form_n of each word that is long and frequent enough.

    Words are runs of Latin letters with A-Z as a-z; n counts them in all texts. A word's form is
    the most frequent of its neighbours, the first in code-point order of equals, if that is
    ``times`` as frequent as the word itself; else it is null. root follows forms to the last and
    is the word itself without one. n_near counts all neighbours. Null and empty texts have no
    words, repeated rows count each time, long texts need memory for their distinct words only,
    and other columns than text are not read. An empty table gives an empty result.
    """
    folder = new_workspace(spark, "spelling")
    count_words(documents, least_letters).where(F.col("n") >= least_count).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    near = neighbours(spark, words, trie_letters).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    form = F.when(-F.col("best.col1") >= times * F.col("n"), F.col("best"))
    found = words.join(best, "word", "left").select(
        "word", form["near"].alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), (-form["col1"]).alias("form_n")
    )
    found.write.parquet(f"{folder}/forms")
    found = spark.read.parquet(f"{folder}/forms")
    return found.join(_roots(spark, found, folder), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(spark: SparkSession, forms: DataFrame, folder: str) -> DataFrame:
    """word and root of the words that have a form. Each turn doubles the steps that a row spans."""
    roots, turn = forms.where("form is not null").select("word", F.col("form").alias("root")), 0
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).write.parquet(f"{folder}/roots-{turn}")
        moved = spark.read.parquet(f"{folder}/roots-{turn}")
        roots, turn = moved.select("word", "root"), turn + 1
        if moved.where("moved").isEmpty():
            return roots
