"""Helpers shared by the operators on text collections."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StructField, StructType

from routewise.config import read_table, ship_package
from routewise.config import staged as staged

DOCUMENTS, BENCHMARK = "documents", "benchmark"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def spelled_bytes() -> dict[str, int]:
    """The byte that each character stands for in byte-level vocabulary files.

    Printable ones are spelled as themselves, the others as the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def documents(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, sf_dir, DOCUMENTS).select(*(columns or ("doc_id", "text")))


def arrow_map(df: DataFrame, function, *fields: tuple[str, DataType]) -> DataFrame:
    """``df.mapInArrow`` with the result's columns given as ``(name, type)``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, StructType([StructField(name, kind) for name, kind in fields]))


def by_range(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values[offsets[i]:offsets[i+1]]``; an empty range gives 0."""
    sums = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def text_slices(texts: pa.Array, limit: int = 1 << 20) -> Iterator[tuple[int, list[str]]]:
    """``(first row, texts)`` of consecutive rows with about ``limit`` bytes; null reads as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        to = min(to, len(texts))
        yield at, texts.slice(at, to - at).to_pylist()
        at = to


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes ``start, start + 1, ...`` of each range, one range after the other."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, dtype=np.int64)
    shift = np.repeat(starts - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths)
    return np.arange(total) + shift


def packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each ``values[bounds[i]:bounds[i+1]]``."""
    offsets, data = pa.py_buffer((bounds * values.itemsize).astype(np.int64)), pa.py_buffer(np.ascontiguousarray(values))
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, offsets, data]).cast(pa.binary())


def unpacked(column: pa.Array, kind: type) -> np.ndarray:
    """The numbers in all rows of a binary column, one row after the other."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or offsets[0] == offsets[-1]:
        return np.zeros(0, dtype=kind)
    return np.frombuffer(data.slice(int(offsets[0]), int(offsets[-1] - offsets[0])), dtype=kind)


def whole_partition(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    kept = list(batches)
    return pa.Table.from_batches(kept).combine_chunks() if kept else None


def id_field(df: DataFrame, name: str = "doc_id") -> tuple[str, DataType]:
    return name, df.schema[name].dataType


def is_held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the third that no model learns from; null ids don't."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


LONG = LongType()
