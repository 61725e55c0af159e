"""Ready-to-run jobs over a folder of delivered tables; each takes (spark, root) and returns a DataFrame.

Tokenizer files are looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import (
    alignment,
    decontamination,
    lexicon,
    multiset_fingerprint,
    near_duplicates,
    prefix_counts,
    quality,
    repeated_windows,
    simhash,
    token_files,
)
from paddock.llm.shared import read_table

TOKEN_LIMIT = 512
END_OF_DOCUMENT = 2


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    documents = read_table(spark, root, "documents")
    return lexicon.encode_texts(spark, documents, tokenizer_file(), decode=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, whether they exceed TOKEN_LIMIT, and how much of the text fits."""
    documents = read_table(spark, root, "documents")
    counts = prefix_counts.prefix_token_counts(spark, documents, tokenizer_file(), budgets=(TOKEN_LIMIT,), keep_steps=False)
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"), F.col("chars_within")[0].alias("chars_within_limit")
    )


def token_file_contents(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of all documents to token files and list what the files hold."""
    documents = read_table(spark, root, "documents")
    folder = token_files.write_token_files(spark, documents, tokenizer_file(), end_id=END_OF_DOCUMENT)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def fingerprinted_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are."""
    return multiset_fingerprint.fingerprint_edits(spark, read_table(spark, root, "documents"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document repeat earlier passages, and a digest of what is left."""
    return repeated_windows.remove_repeats(spark, read_table(spark, root, "documents")).select("doc_id", "n_words", "n_removed", "kept_sha256")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicates.near_duplicate_groups(spark, read_table(spark, root, "documents"))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """The chance that every document is good, and whether it is worth keeping."""
    scored = quality.score_quality(spark, read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return scored.select("doc_id", "quality_score", "keep")


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items that documents hold, with where they stand."""
    return decontamination.find_leaks(spark, read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group that close fingerprints link it to."""
    return simhash.similar_fingerprints(spark, read_table(spark, root, "documents"))


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer align in every document, with a digest of the groups."""
    documents = read_table(spark, root, "documents")
    aligned = alignment.align_tokens(spark, documents, tokenizer_file(), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
