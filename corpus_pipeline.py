"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a text collection.

Each stage takes (spark, docs, sf_dir), where sf_dir is the folder of delivered tables, and
works on all documents that the stage before it kept. All but the last return the columns of
``docs``. Each result is written before the next stage starts, so lost executors cost the
current stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import decontamination, lexicon, near_duplicates, quality, repeated_windows
from paddock.llm.jobs import tokenizer_file
from paddock.llm.shared import new_workspace, read_table

ROW = "pipeline_row"


def _numbered(spark: SparkSession, docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a number of its own for each row in ROW, written so that the numbers stay the same.

    The copy stays while later stages run, so it is packed more tightly than Spark does by default.
    """
    path = f"{new_workspace(spark, name)}/rows"
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of low quality and toxic ones; repeated rows are judged alike, null texts as empty ones."""
    # The classifier sees its own columns only, so columns of any name pass through.
    rows = _numbered(spark, docs, "quality")
    scored = quality.score_quality(spark, rows.select(ROW, "doc_id", "text", "source", "lang"), read_table(spark, sf_dir, "labels"))
    return rows.join(scored.where("not keep").select(ROW), ROW, "left_anti").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: that of smallest doc_id, rows without one last.

    Rows that share a doc_id or have none are documents of their own. Texts without words are
    near-duplicates of nothing and stay.
    """
    rows = _numbered(spark, docs, "one-of-each")
    groups = near_duplicates.near_duplicate_groups(spark, rows.select(F.col(ROW).alias("doc_id"), "text"))
    grouped = rows.select(ROW, "doc_id").join(groups.select(F.col("doc_id").alias(ROW), "component_id"), ROW)
    first = grouped.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW].alias(ROW))
    return rows.join(first.select(ROW), ROW, "left_semi").select(docs.columns)


def remove_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand in an earlier document too; documents of nothing else go, those without words stay."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    numbered = docs.select("doc_id", "text", *(F.col(c).alias(f"{ROW}_{i}") for i, c in enumerate(others)))
    cut = repeated_windows.remove_repeats(spark, numbered, carried=numbered.columns[2:]).where("n_removed = 0 or n_removed < n_words")
    new = {"doc_id": F.col("doc_id"), "text": F.col("kept"), "n_chars": F.char_length("kept").cast("long")}
    new |= {c: F.col(f"{ROW}_{i}") for i, c in enumerate(others)}
    return cut.select(*(new[c].alias(c) for c in docs.columns))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item; of rows that share a doc_id or have none, each is a document."""
    rows = _numbered(spark, docs, "leaks")
    leaks = decontamination.find_leaks(spark, rows.select(F.col(ROW).alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    return rows.join(leaks.select(F.col("doc_id").alias(ROW)).distinct(), ROW, "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each row; a null or empty text has none."""
    return lexicon.encode_texts(spark, docs, tokenizer_file()).select("doc_id", "n_tokens", "token_ids")


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each),
    ("substring dedup", remove_passages),
    ("benchmark decontamination", drop_leaks),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
