"""Add up long arrays of integers that many tasks hold, a block at a time and in two steps."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1 << 16
# Arrays that one task adds up in the first step, which bounds its memory.
TOGETHER = 256
BLOCKS = "block long, branch long, numbers binary"


def _packed(block: int, branch: int, numbers: np.ndarray) -> pa.RecordBatch:
    """A row with the numbers in as few bytes each as the largest needs."""
    kind = np.int64 if numbers.min() < 0 else np.min_scalar_type(int(numbers.max()))
    return pa.record_batch({"block": [block], "branch": [branch], "numbers": pa.array([numbers.astype(kind).tobytes()], pa.binary())})


def numbers_of(data: bytes) -> np.ndarray:
    """The BLOCK numbers of a row."""
    width = len(data) // BLOCK
    return np.frombuffer(data, "<i8" if width == 8 else f"<u{width}").astype(np.int64)


def blocks_of(array: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A task's array as rows of blocks; blocks of zeros are left out."""
    for start in range(0, len(array), BLOCK):
        some = array[start : start + BLOCK].astype(np.int64)
        if some.any():
            yield _packed(start // BLOCK, TaskContext.get().partitionId(), np.pad(some, (0, BLOCK - len(some))))


def sum_blocks(blocks: DataFrame) -> DataFrame:
    """One row for each block, with the sum over all tasks."""

    def add(key: tuple, table: pa.Table) -> pa.Table:
        total = np.zeros(BLOCK, np.int64)
        for numbers in table["numbers"]:
            total += numbers_of(numbers.as_py())
        return pa.Table.from_batches([_packed(key[0].as_py(), key[1].as_py() if len(key) > 1 else 0, total)])

    return blocks.groupBy("block", F.floor(F.col("branch") / TOGETHER)).applyInArrow(add, BLOCKS).groupBy("block").applyInArrow(add, BLOCKS)
