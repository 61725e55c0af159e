"""Binary files of token ids with compressed document boundaries.

A file holds the concatenated ids of its documents and, as an Elias-Fano code, where each
document starts. The code takes little more than two bits and the bits of the mean document
length for each document, and its select directory finds any boundary without decoding the
others. Layout, all numbers little-endian:

    magic "EFTK1\\0\\0\\0", then 8 unsigned 64-bit integers: documents, ids, bytes of an id, low bits
    of a boundary, bytes of the low part, words of the high part, words between select samples, 0
    document ids (64-bit), one byte for each document that is 1 where its id is null,
    low parts, high part, ids
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.encoder import TextEncoder
from paddock.llm.shared import as_uri, new_workspace, text_bytes, texts_of, write_file
from paddock.llm.tokenizer import share_tokenizer, tokenizer_of

MAGIC = b"EFTK1\0\0\0"
FILE_IDS = 4_000_000  # a file is closed when it has so many ids
TASK_BYTES = 16_000_000  # text that one task encodes


class EliasFano:
    """Ascending numbers from 0 in near-minimal space: low bits as they are, high bits in unary."""

    def __init__(self, low_bits: int, low: np.ndarray, high: np.ndarray, length: int):
        self.low_bits, self.low, self.high, self.length = low_bits, low, high, length
        # Select directory: the ones before each 64-bit word of the high part.
        self._before = np.concatenate([[0], np.bitwise_count(high).cumsum(dtype=np.int64)])

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-empty ascending array."""
        low_bits = max(0, int(values[-1] // len(values)).bit_length() - 1)
        bits = (values[:, None] >> np.arange(low_bits)) & 1
        places = (values >> low_bits) + np.arange(len(values))
        high = np.zeros((int(places[-1]) // 64 + 1) * 64, np.uint8)
        high[places] = 1
        return cls(low_bits, np.packbits(bits.astype(np.uint8).ravel(), bitorder="little"), np.packbits(high, bitorder="little").view("<u8"), len(values))

    def select(self, index: np.ndarray) -> np.ndarray:
        """The numbers at some positions."""
        word = np.searchsorted(self._before, index, "right") - 1
        bits = np.unpackbits(self.high[word].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        wanted = index - self._before[word] + 1
        place = 64 * word + (bits.cumsum(axis=1) == wanted[:, None]).argmax(axis=1)
        at = index[:, None] * self.low_bits + np.arange(self.low_bits)
        low = ((self.low[at >> 3] >> (at & 7).astype(np.uint8)) & 1).astype(np.int64) if self.low_bits else np.zeros((len(index), 0), np.int64)
        return (place - index << self.low_bits) + (low << np.arange(self.low_bits)).sum(axis=1)


def pack(keys: list[int | None], documents: list[np.ndarray], id_type: str) -> bytes:
    """One file for documents and their keys."""
    starts = np.cumsum([0, *map(len, documents)], dtype=np.int64)
    bounds = EliasFano.of(starts)
    head = [len(documents), starts[-1], np.dtype(id_type).itemsize, bounds.low_bits, len(bounds.low), len(bounds.high), 1, 0]
    parts = [
        np.array(head, "<u8"), np.array([k or 0 for k in keys], "<i8"), np.array([k is None for k in keys], np.uint8),
        bounds.low, bounds.high, np.concatenate([np.zeros(0, id_type), *documents]).astype(id_type),
    ]
    return MAGIC + b"".join(part.tobytes() for part in parts)


class TokenFile:
    """The content of one file."""

    def __init__(self, data: bytes):
        if data[:8] != MAGIC:
            raise ValueError("this is no token file")
        documents, ids, width, low_bits, low, high, _, _ = np.frombuffer(data, "<u8", 8, 8).tolist()
        self.length, at = documents, 72
        self.keys = np.frombuffer(data, "<i8", documents, at)
        self.null = np.frombuffer(data, np.uint8, documents, at := at + 8 * documents).astype(bool)
        low_part = np.frombuffer(data, np.uint8, low, at := at + documents)
        high_part = np.frombuffer(data, "<u8", high, at := at + low)
        self.ids = np.frombuffer(data, f"<u{width}", ids, at + 8 * high)
        self.bounds = EliasFano(low_bits, low_part, high_part, documents + 1)

    def document(self, index: int) -> np.ndarray:
        """The ids of one document."""
        start, end = self.bounds.select(np.array([index, index + 1])).tolist()
        return self.ids[start:end]


def write_token_files(
    spark: SparkSession, documents: DataFrame, tokenizer_path: str, end_id: int, text: str = "text", key: str = "doc_id", folder: str | None = None
) -> str:
    """Write the ids of every whole text, each followed by ``end_id``, in ascending order of ``key``.

    Null keys come first and rows of equal keys stay side by side in no fixed order; a null
    text has only the end id. The files' names sort like the keys. They go to ``folder``,
    a URI that all executors reach, or else to a new one in the shared checkpoint folder,
    which is returned. An empty table gives a folder with one file of no documents.
    """
    folder = as_uri(folder or new_workspace(spark, "tokens"))
    model = share_tokenizer(spark, tokenizer_path)
    tasks = max(text_bytes(documents, text) // TASK_BYTES + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(model.value)
        encoder, task, files = TextEncoder(tokenizer), TaskContext.get().partitionId(), []
        id_type = "<u2" if max(len(tokenizer.bytes_of_id) - 1, end_id) < 1 << 16 else "<u4"
        keys, waiting, size = [], [], 0

        def close() -> None:
            name = f"tokens-{task:06d}-{len(files):06d}.bin"
            write_file(f"{folder}/{name}", pack(keys, waiting, id_type))
            files.append(name)

        for whole in batches:
            for start in range(0, len(whole), 500):
                batch = whole.slice(start, 500)
                for doc, ids in zip(batch.column(0).to_pylist(), encoder.encode(texts_of(batch.column(1)))):
                    keys.append(doc)
                    waiting.append(np.append(ids, end_id).astype(id_type))
                    size += len(waiting[-1])
                    if size >= FILE_IDS:
                        close()
                        keys, waiting, size = [], [], 0
        if waiting:
            close()
        yield pa.record_batch({"file": pa.array(files, pa.string())})

    ordered = documents.select(F.col(key).cast("long"), text).repartitionByRange(tasks, key).sortWithinPartitions(key)
    if not ordered.mapInArrow(write, "file string").count():
        write_file(f"{folder}/tokens-000000-000000.bin", pack([], [], "<u2"))
    return folder


def read_token_files(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """The documents of a folder of token files: ``key``, start, n_tokens, token_ids.

    start counts the ids of all documents before this one in the order of the files.
    token_ids holds little-endian unsigned 32-bit integers.
    """

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                yield pa.record_batch({"path": [path], "ids": [len(TokenFile(content.as_buffer()).ids)]})

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for before, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                file = TokenFile(content.as_buffer())
                for first in range(0, file.length, 1000):
                    rows = np.arange(first, min(first + 1000, file.length))
                    bounds = file.bounds.select(np.append(rows, rows[-1] + 1))
                    ids = [file.ids[a:b].astype("<u4").tobytes() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                    columns = [pa.array(file.keys[rows], pa.int64(), mask=file.null[rows]), pa.array(before + bounds[:-1]), pa.array(np.diff(bounds)), pa.array(ids, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, [key, "start", "n_tokens", "token_ids"])

    files = spark.read.format("binaryFile").load(folder)
    # One row for each file, so the running total is over few rows.
    before = files.select("path", "content").mapInArrow(sizes, "path string, ids long").select(
        "path", (F.sum("ids").over(Window.orderBy("path")) - F.col("ids")).alias("before")
    )
    return files.join(before, "path").select("before", "content").mapInArrow(contents, f"`{key}` long, start long, n_tokens long, token_ids binary")
