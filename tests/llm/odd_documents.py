"""Small document tables with the rows that real collections surprise with. All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, chunk string, n_tokens string, kept string"


def words(seed: int, count: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(("ba", "ke", "lo", "mi", "Nu", "é")) for _ in range(draw.randint(1, 4))) for _ in range(count))


def table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (doc_id, text) with other columns, some named like those that operators use."""
    full = [(i, t, "en", "s", len(t or ""), "x", None, "y") for i, t in rows]
    return spark.createDataFrame(full, COLUMNS)


def odd_rows() -> list[tuple]:
    """Nulls, empty and blank texts, copies, near copies, repeated rows and ids, and one long text."""
    base, passage = words(1, 120), words(2, 30)
    near = base.split()
    near[60] = "changed"
    return [
        (0, base), (1, None), (2, ""), (3, " \n\t "), (4, base), (5, " ".join(near)), (6, base.upper().replace("É", "é")), (7, words(3, 50) + " " + passage),
        (8, passage + "\n" + words(4, 40)), (9, "one two"), (10, "one two"), (10, "one two"), (10, words(5, 25)), (None, words(6, 30)), (None, base),
        (-3, words(7, 30_000)), (1 << 60, "x" * 5000), (12, "same " * 60), (13, "a<|endoftext|> b  <|endoftext|>"), (14, "it's we'll 'tis　 漢字🎉 \x00 end  "),
    ]
