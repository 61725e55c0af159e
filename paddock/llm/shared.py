"""Files in the folder that the driver and all executors share, and other small helpers."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.config import new_workspace

__all__ = ["as_uri", "new_workspace", "read_table", "slices", "text_bytes", "text_or_empty", "texts_of", "write_file"]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def as_uri(path: str) -> str:
    return path if "://" in path or path.startswith("file:") else f"file://{path}"


def write_file(uri: str, data: bytes) -> None:
    """Write a file whole or not at all, so a task that runs twice leaves one good copy."""
    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(path.rsplit("/", 1)[0], recursive=True)
    unfinished = f"{path.rsplit('/', 1)[0]}/.{uuid.uuid4().hex}"
    with store.open_output_stream(unfinished) as out:
        out.write(data)
    store.move(unfinished, path)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches in smaller ones, so that what is made from one stays small."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def texts_of(column: pa.Array) -> list[str]:
    """The texts of a column, with nulls as empty texts."""
    return [t or "" for t in column.to_pylist()]


def text_bytes(documents: DataFrame, column: str = "text") -> int:
    """Bytes of all texts together."""
    return documents.agg(F.sum(F.octet_length(column).cast("long"))).first()[0] or 0
