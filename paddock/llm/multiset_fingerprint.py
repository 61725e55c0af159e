"""Document fingerprints that add up: a homomorphic hash of the multiset of a text's passages.

A text is taken as the multiset of its paragraphs, long ones in passages of PASSAGE
characters from the paragraph's start. Each passage is hashed to a wide vector, and the
fingerprint is the sum of these vectors modulo powers of two. So equal texts have equal
fingerprints in whatever order their paragraphs come, and adding or removing a passage adds
or subtracts its vector without reading the rest (``update_fingerprints``).

The vector has WIDE full 64-bit numbers, which tell different multisets apart, and 128
single bits, whose sums are kept two to a number. Seen as +1 and -1, those sums keep angles:
the cosine of two fingerprints estimates that of the multisets, to about 0.09.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paddock.config import session_conf
from paddock.llm.shared import new_workspace

PASSAGE = 32
WIDE = 2
SHIFTS = 32  # bits of a hash that share the place of a counter
COUNTERS = 0x0000000100000001  # two counters of 32 bits in a number, more than a text can have passages
NULL_ID = -(1 << 63)
NOTHING = [0] * (1 + WIDE + 2 * SHIFTS)  # the sums of an empty text


def passages(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"[^\\n]{{1,{PASSAGE}}}"), F.lit(0))


def passage_sums(passage: Column) -> list[Column]:
    """The sums over passages that make up a fingerprint; the first counts them."""
    hashes = [F.xxhash64(passage, F.lit(seed)) for seed in range(2)]
    bits = [F.shiftrightunsigned(h, s).bitwiseAND(F.lit(COUNTERS)) for h in hashes for s in range(SHIFTS)]
    wide = [F.xxhash64(F.lit(seed), passage) for seed in range(WIDE)]
    return [F.count(passage), *(F.sum(part) for part in [*wide, *bits])]


def combine(left: Column, right: Column, sign: int = 1) -> Column:
    """The fingerprint sums of a text to which another's passages are added (or removed, with sign -1)."""
    return F.zip_with(left, right, lambda a, b: a + sign * b)


def _summed(texts: DataFrame) -> DataFrame:
    ids = texts.select(F.col("doc_id").cast("long"), passages(F.col("text")).alias("passages"))
    # Texts without passages are kept apart, as a null would be hashed too.
    sums = ids.select("doc_id", F.explode("passages").alias("passage")).groupBy("doc_id").agg(F.array(*passage_sums(F.col("passage"))).alias("sums"))
    empty = ids.groupBy("doc_id").agg(F.lit(NOTHING).cast("array<long>").alias("sums"))
    return sums.unionByName(empty).groupBy("doc_id").agg(F.max_by("sums", F.element_at("sums", 1)).alias("sums"))


def text_sums(texts: DataFrame) -> DataFrame:
    """doc_id and sums, the fingerprint sums over all texts of each doc_id.

    Null and empty texts have no passages and give sums of zero; rows without a doc_id form
    one document. Long and frequent texts are added up in parts. Other columns are left out.
    """
    with session_conf(texts.sparkSession, "spark.sql.ansi.enabled", "false"):  # sums wrap around
        return _summed(texts)


def update_fingerprints(stored: DataFrame, added: DataFrame, removed: DataFrame) -> DataFrame:
    """The sums of documents after whole paragraphs were added to and removed from them.

    ``stored`` is a result of ``text_sums`` or of this function; ``added`` and ``removed`` have
    doc_id and text. The result equals ``text_sums`` of the changed documents, whose other
    paragraphs are not read. A document that is not stored yet starts out empty, and one that
    loses everything stays with sums of zero. Only paragraphs that a document has may be removed.
    """
    with session_conf(stored.sparkSession, "spark.sql.ansi.enabled", "false"):
        result = stored.select("doc_id", "sums")
        for texts, sign in ((added, 1), (removed, -1)):
            change = _summed(texts).select(F.col("doc_id").alias("changed_id"), F.col("sums").alias("change"))
            none = F.lit(NOTHING).cast("array<long>")
            sums = combine(F.coalesce("sums", none), F.coalesce("change", none), sign).alias("sums")
            both = result.join(change, F.col("doc_id").eqNullSafe(F.col("changed_id")), "full_outer")
            result = both.select(F.coalesce("doc_id", "changed_id").alias("doc_id"), sums)
        return result


def as_text(sums: Column) -> Column:
    return F.array_join(F.transform(sums, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def directions(sums: Column) -> Column:
    """The 128 sums of +1 and -1."""
    packed = F.slice(sums, WIDE + 2, 2 * SHIFTS)
    counts = F.flatten(F.transform(packed, lambda x: F.array(*(F.shiftrightunsigned(x, 32 * i).bitwiseAND(F.lit(0xFFFFFFFF)) for i in range(2)))))
    return F.transform(counts, lambda c: (2 * c - sums[0]).cast("double"))


def likeness(left: Column, right: Column) -> Column:
    """The cosine of two results of ``directions``, from 0 to 1; two empty texts are alike, an empty one and another aren't."""
    def dot(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)

    length = F.sqrt(dot(left, left) * dot(right, right))
    cosine = F.when(length > 0, dot(left, right) / length).otherwise(0.0)
    return F.when(left == right, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), cosine)))


def key_ranges(spark: SparkSession, sizes: DataFrame) -> DataFrame:
    """``sizes`` with block, the number of the range of keys that a row is in. Ranges have about as many rows each."""
    folder = new_workspace(spark, "ranges")  # written, as the ranges' ends are drawn anew each time
    sizes.repartitionByRange("key").withColumn("block", F.spark_partition_id()).write.parquet(folder)
    return spark.read.parquet(folder)


def next_ids(spark: SparkSession, sizes: DataFrame) -> DataFrame:
    """``sizes`` (distinct key, n_chars) with next_key: the next larger key, after the last the first.

    Keys are ordered within ranges; only the ranges' first keys are ordered as a whole.
    """
    blocks = key_ranges(spark, sizes)
    firsts = blocks.groupBy("block").agg(F.min("key").alias("first_key"))
    follows = firsts.select("block", F.lead("first_key").over(Window.orderBy("block")).alias("next_first"))
    start = firsts.agg(F.min("first_key").alias("start_key"))
    following = F.lead("key").over(Window.partitionBy("block").orderBy("key"))
    return (
        blocks.withColumn("following", following).join(follows, "block").join(F.broadcast(start))
        .select("key", "n_chars", F.coalesce("following", "next_first", "start_key").alias("next_key"))
    )


def fingerprint_edits(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Fingerprints of every text and of the text with its end replaced from the next document.

    The last quarter of the characters gives way to as many from the start of the next
    document by doc_id (after the last: the first). Result: doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next.

    A null text counts as empty. A null doc_id counts as the smallest. Rows that share a
    doc_id stay rows of their own; for the document before them, the smallest text and the
    smallest fingerprint stand for them. Other columns are left out.
    """
    with session_conf(spark, "spark.sql.ansi.enabled", "false"):  # sums wrap around
        keyed = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
        links = next_ids(spark, keyed.groupBy("key").agg(F.max(F.char_length("text")).alias("n_chars")))
        wanted = links.select(F.col("next_key").alias("key"), F.col("key").alias("reader"), F.floor(F.col("n_chars") / 4).cast("int").alias("n_head"))
        heads = keyed.join(wanted, "key").groupBy(F.col("reader").alias("key")).agg(F.min(F.expr("substring(text, 1, n_head)")).alias("head"), F.min("key").alias("next_key"))
        size = F.char_length("text")
        edited = F.expr("concat(substring(text, 1, char_length(text) - char_length(text) div 4), substring(head, 1, cast(char_length(text) div 4 as int)))")
        versions = F.array(F.struct(F.lit(0).alias("edit"), F.col("text")), F.struct(F.lit(1).alias("edit"), edited.alias("text")))
        both = (
            keyed.join(heads, "key").withColumn("row", F.monotonically_increasing_id())
            .select("key", "next_key", "row", size.cast("long").alias("n_chars"), F.explode(versions).alias("version"))
            .select("key", "next_key", "row", "n_chars", "version.edit", "version.text", F.when(F.col("version.edit") == 1, F.sha2("version.text", 256)).alias("sha256"))
            # In a step of its own: beside an explode, a text would be hashed again for each of its passages.
            .select("key", "next_key", "row", "n_chars", "edit", "sha256", F.explode_outer(passages(F.col("text"))).alias("passage"))
        )
        sums = both.groupBy("key", "next_key", "row", "n_chars", "edit", "sha256").agg(F.array(*(F.when(F.count("passage") > 0, s).otherwise(0) for s in passage_sums(F.col("passage")))).alias("sums"))
        folder = new_workspace(spark, "fingerprints")

        def of(edit: int, column: str) -> Column:
            return F.max(F.when(F.col("edit") == edit, F.col(column)))

        sums.groupBy("key", "next_key", "row", "n_chars").agg(
            of(1, "sha256").alias("edited_sha256"), of(0, "sums").alias("own"), of(1, "sums").alias("edited")
        ).drop("row").write.parquet(folder)
        found = spark.read.parquet(folder)
        following = found.groupBy(F.col("key").alias("next_key")).agg(F.min("own").alias("next"))
        return (
            found.join(following, "next_key")
            .select("*", *(directions(F.col(c)).alias(f"{c}_directions") for c in ("own", "edited", "next")))
            .select(
                F.nullif("key", F.lit(NULL_ID)).alias("doc_id"), "n_chars", "edited_sha256",
                as_text(F.col("own")).alias("fingerprint"), as_text(F.col("edited")).alias("edited_fingerprint"),
                likeness(F.col("own_directions"), F.col("edited_directions")).alias("near_edited"),
                likeness(F.col("own_directions"), F.col("next_directions")).alias("near_next"),
            )
        )
