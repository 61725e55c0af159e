"""Near-duplicate documents by an exact join on the Jaccard similarity of word shingles.

Two sets of similarity t or more share a member among the first (1 - t) of each, in any
order that both follow. The order here puts rare shingles first, by estimated counts over
the whole collection; a shingle that occurs once links nothing, so most documents need no
comparison. Then

1. documents with equal sets become one class;
2. each class is compared with one hub, the class with the fewest shingles of its own among
   those it shares a prefix shingle with, which settles large groups of copies;
3. classes of equal prefix, size and component so far become one group, groups of different
   components that share a prefix shingle are paired and filtered by size and by the shingles
   that they can have in common, and the pairs left are expanded and compared. Bitmaps bound
   what two sets can share: each shingle flips one bit, so sets differ in at least as many
   shingles as their bitmaps do in bits.

No pair that could connect two components is left out, and pairs within a component are not
made, so the work doesn't grow with the square of a group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.components import components
from paddock.llm.shared import new_workspace
from paddock.llm.shared_keys import SharedKeys, estimate_shared, in_chunks
from paddock.llm.words import mix, run_hashes, word_hashes

SHINGLE_WORDS = 5
PERCENT = 80
BITMAP_BITS = 1024


def shingle_sets(table: pa.Table, words: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text; a text of fewer words is one shingle, one without words none."""
    hashes, edges = word_hashes(table["text"], lower=True)
    every, sets = run_hashes(hashes, words), []
    for start, end in zip(edges.tolist(), edges[1:].tolist()):
        whole = end - start < words
        sets.append(run_hashes(hashes[start:end], end - start) if whole and end > start else np.unique(every[start : max(start, end - words + 1)]))
    return sets


def least_shared(size: Column, percent: int) -> Column:
    """The shingles that a set has in common with any that it links to."""
    return F.ceil(size * percent / 100)


def _describe(chunks: int, words: int, percent: int):
    """Size, set id and, for documents that may have partners, prefix and shingles; shingles once for equal sets."""
    kinds = [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("n_shared", pa.int64()), ("set_id", pa.int64()), ("prefix", pa.list_(pa.int64())), ("shingles", pa.list_(pa.int64())), ("bitmap", pa.list_(pa.int64()))]

    def describe(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        shared, seen, rows = SharedKeys(replies, chunks), set(), []
        sets = shingle_sets(table, words)
        ends = np.cumsum([len(s) for s in sets])
        sizes = np.split(shared.sizes(np.concatenate([np.zeros(0, np.uint64), *sets])), ends[:-1])
        for doc, shingles, counts in zip(table["doc_id"].to_pylist(), sets, sizes):
            n, common, prefix, listed, bitmap = len(shingles), int(np.count_nonzero(counts)), None, None, None
            set_id = int(mix(mix(shingles).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])
            least = -(-n * percent // 100)
            if n and common >= least and set_id not in seen:
                seen.add(set_id)
                first = np.lexsort((shingles, counts))[: n - least + 1]
                prefix, listed = shingles[first[counts[first] > 0]].view(np.int64), shingles.view(np.int64)
                flips = np.bincount(shingles & np.uint64(BITMAP_BITS - 1), minlength=BITMAP_BITS)
                bitmap = np.packbits((flips & 1).astype(np.uint8)).view(np.int64)
            rows.append((doc, n, common, set_id, prefix, listed, bitmap))
        return pa.table([pa.array(column, kind) for column, (_, kind) in zip(zip(*rows), kinds)], [name for name, _ in kinds])

    return describe


def _linked(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of classes that are similar enough."""
    sets = classes.select("id", "shingles")
    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    common = F.size(F.array_intersect("left", "right"))
    return both.where(100 * common >= percent * (F.size("left") + F.size("right") - common)).select("a", "b")


def _hub_pairs(classes: DataFrame) -> DataFrame:
    """Each class with the hub among the classes that it shares a prefix shingle with."""
    entries = classes.select(F.explode("prefix").alias("shingle"), "id", (F.col("n") - F.col("n_shared")).alias("own"))
    hubs = entries.groupBy("shingle").agg(F.min(F.struct("own", "id")).alias("hub"))
    best = entries.join(hubs, "shingle").groupBy("id").agg(F.min("hub").alias("hub"))
    return best.select(F.col("id").alias("a"), F.col("hub.id").alias("b")).where("a != b")


def _open_pairs(classes: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes of different components that sizes and prefixes allow to be similar.

    For each prefix shingle, one component is taken as its main one; only groups outside it
    are paired with the rest.
    """
    group = F.xxhash64("n", "prefix", "component").alias("group")
    members = classes.select("id", group, "n", "bitmap")
    only_bitmap = F.when(F.count("*") == 1, F.first("bitmap")).alias("bitmap")
    groups = classes.groupBy(group, "n", "prefix", "component").agg(F.max("n_shared").alias("n_shared"), only_bitmap)
    entries = groups.select(F.explode("prefix").alias("shingle"), "group", "n", "n_shared", "component", "bitmap")
    main = (
        entries.groupBy("shingle")
        .agg(F.min(F.struct(F.col("n") - F.col("n_shared"), "component"))["component"].alias("main"), F.min("n").alias("least_n"), F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low != high")
    )

    def can_share(shared: Column, sizes: Column) -> Column:
        return shared * (100 + percent) >= percent * sizes

    def bitmaps_allow(left: str, right: str) -> Column:
        different = F.aggregate(F.zip_with(left, right, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, bits: total + bits)
        sizes = F.col("n_a") + F.col("n_b")
        return can_share((sizes - F.coalesce(different, F.lit(0))) / 2, sizes)

    other = entries.join(main, "shingle")
    left = other.where((F.col("component") != F.col("main")) & can_share(F.col("n_shared"), F.col("n") + F.greatest("least_n", least_shared(F.col("n"), percent))))
    left = left.select("shingle", *(F.col(c).alias(f"{c}_a") for c in ("group", "n", "n_shared", "component", "bitmap")))
    right = entries.select(F.col("shingle").alias("shingle_b"), *(F.col(c).alias(f"{c}_b") for c in ("group", "n", "n_shared", "component", "bitmap")))
    allowed = (
        (F.col("component_a") != F.col("component_b"))
        & (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
        & can_share(F.least("n_shared_a", "n_shared_b"), F.col("n_a") + F.col("n_b"))
        & bitmaps_allow("bitmap_a", "bitmap_b")
    )
    pairs = left.join(right, (F.col("shingle") == F.col("shingle_b")) & allowed)
    pairs = pairs.select(F.least("group_a", "group_b").alias("group_a"), F.greatest("group_a", "group_b").alias("group_b")).distinct()
    one, other = members.toDF("a", "group_a", "n_a", "bitmap_a"), members.toDF("b", "member_group", "n_b", "bitmap_b")
    expanded = pairs.join(one, "group_a").join(other, (F.col("group_b") == F.col("member_group")) & bitmaps_allow("bitmap_a", "bitmap_b"))
    return expanded.select("a", "b")


def near_duplicate_groups(spark: SparkSession, documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id of each document.

    A document's set has its distinct shingles of ``words`` words, with A-Z as a-z. Documents
    link where their sets have ``percent`` or more of their union in common; component_id is
    the smallest doc_id that links lead to. Null texts and texts without words have no
    shingles and link with nothing, not even with each other. Each row is a document of its
    own, also where doc_ids repeat; a row with a null doc_id takes part, and is null in
    component_id only if no other id is in its component. Other columns are left out.
    """
    folder = new_workspace(spark, "near-duplicates")
    chunked, chunks = in_chunks(spark, documents)
    shared = estimate_shared(chunked, chunks, lambda table: np.concatenate([np.zeros(0, np.uint64), *shingle_sets(table, words)]))
    described = chunked.groupBy("chunk").cogroup(shared.groupBy("chunk")).applyInArrow(
        _describe(chunks, words, percent), "doc_id long, n_shingles long, n_shared long, set_id long, prefix array<long>, shingles array<long>, bitmap array<long>"
    )
    described.write.parquet(f"{folder}/documents")
    described = spark.read.parquet(f"{folder}/documents")

    one_of_each = F.first(F.struct("n_shingles", "n_shared", "prefix", "shingles", "bitmap")).alias("set")
    described.where("prefix is not null").groupBy(F.col("set_id").alias("id")).agg(one_of_each).select(
        "id", F.col("set.n_shingles").alias("n"), "set.n_shared", "set.prefix", "set.shingles", "set.bitmap"
    ).write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    _linked(_hub_pairs(classes), classes, percent).write.parquet(f"{folder}/hub-links")
    first_links = spark.read.parquet(f"{folder}/hub-links")
    so_far = components(spark, first_links)
    known = classes.drop("shingles").join(so_far, "id", "left").withColumn("component", F.coalesce("component", "id"))
    found = components(spark, first_links.unionByName(_linked(_open_pairs(known, percent), classes, percent)))

    ids = described.select("doc_id", "n_shingles", F.col("set_id").alias("id"))
    smallest = ids.where("n_shingles > 0").groupBy("id").agg(F.min("doc_id").alias("first_id"))
    merged = smallest.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    first = merged.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_set = merged.join(first, "component").select("id", "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return ids.join(of_set, "id", "left").select("doc_id", "n_shingles", component.alias("component_id"))
