"""Reading text columns batch by batch in Python tasks.

Spark hands Arrow batches of up to ``spark.sql.execution.arrow.maxBytesPerBatch``; the helpers here
cut them into slices of bounded text, so a task's memory follows the slice (or the longest single
text), not the partition.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 250_000
MOST_SENT_ROWS = 2_000_000


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def sent_if_small(keys: DataFrame) -> DataFrame:
    """Stored rows of a few numbers, broadcast if there are at most two million (some 50 MB).

    A join with texts then moves no text.  More keys are left to a shuffled join.
    """
    return F.broadcast(keys) if keys.count() <= MOST_SENT_ROWS else keys


def keyed_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                *more: Column) -> DataFrame:
    """The id and text columns alone, NULL texts as empty ones; other columns never clash."""
    return docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"), *more)


def return_memory() -> None:
    """Hand freed memory back to the system; Spark keeps its Python workers for later stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in slices of at most ``limit`` text bytes or one row."""
    for batch in batches:
        ends = np.frombuffer(batch.column(column).buffers()[1], np.int32)
        ends = ends[batch.column(column).offset:][:batch.num_rows + 1].astype(np.int64)
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(ends, ends[start] + limit, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop
    return_memory()


def utf8(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column without NULLs, and where each text begins and ends in them."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:][:len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[ends[0]:ends[-1]], ends - ends[0]
