"""Texts in stored blocks that ask questions of the whole corpus.

A block holds whole documents of about 2 MB together. The blocks are stored bucketed by their number, so
that answers can be joined to a block again and again without moving its text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwise.llm.shared import new_folder, pieces, text_bytes

BLOCK_BYTES = 2 << 20
FILE_BYTES = 24 << 20
BLOCK_SCHEMA = "block long, ids binary, lengths binary, data binary"
#: Stands for a missing doc_id; larger than all others.
NO_ID = (1 << 63) - 1


def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of whole documents, laid end to end."""
    number = TaskContext.get().partitionId() << 32
    for piece in pieces(batches, most_bytes=BLOCK_BYTES):
        data, offsets = text_bytes(piece.column(1))
        ids = piece.column(0).fill_null(NO_ID).to_numpy().astype("<i8")
        yield pa.RecordBatch.from_arrays(
            [pa.array([number]), *(pa.array([x.tobytes()], pa.binary()) for x in (ids, np.diff(offsets), data))],
            ["block", "ids", "lengths", "data"],
        )
        number += 1


def text_blocks(docs: DataFrame, total: int) -> DataFrame:
    """The documents in blocks, stored so that answers reach a block without moving its text."""
    path = new_folder(docs.sparkSession, "text_blocks")
    name = f"text_blocks_{zlib.crc32(path.encode()):08x}"
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    (texts.mapInArrow(to_blocks, BLOCK_SCHEMA).write.format("parquet").option("compression", "zstd").option("path", path)
     .bucketBy(8 + total // FILE_BYTES, "block").sortBy("block").saveAsTable(name))
    return docs.sparkSession.table(name)


def deal(block: pa.Table, dealt: np.ndarray, **columns: np.ndarray | None) -> pa.Table:
    """One row for each task in `dealt` (sorted), with that task's part of every column as bytes."""
    tasks, cuts = np.unique(dealt, return_index=True)
    cuts = [*cuts.tolist(), len(dealt)]
    parts = {
        name: pa.array([None if values is None else values[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:])], pa.binary())
        for name, values in columns.items()
    }
    number = block.column("block")[0].as_py()
    return pa.table({"dealt": pa.array(tasks.astype(np.int64)), "block": pa.array([number] * len(tasks), pa.int64()), **parts})
