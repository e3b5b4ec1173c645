"""Drop repeated copies of messages with a state that does not grow with the topic.

Offsets of a partition rise by one, so those that have been seen form a few ranges. The state
keeps the ranges, not the offsets: a new one starts only where the topic has a gap or messages
arrive out of order, and it closes when the gap is filled.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from routewise.schemas import MESSAGE_KEY

#: Offsets of a partition whose ranges are kept, and whose messages are handled, together.
SPAN = 1 << 20

PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

_PLAIN = (T.StringType, T.BinaryType)


def add_offsets(offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which ``offsets`` come for the first time, and the sorted ranges ``starts:ends`` with them."""
    first = np.zeros(len(offsets), dtype=bool)
    first[np.unique(offsets, return_index=True)[1]] = True
    if len(starts):
        before = np.searchsorted(starts, offsets, side="right") - 1
        first &= (before < 0) | (offsets >= ends[before])
    new = offsets[first]
    starts, ends = np.concatenate((starts, new)), np.concatenate((ends, new + 1))
    order = np.argsort(starts)
    starts, ends = starts[order], ends[order]
    apart = starts[1:] > ends[:-1]
    return first, starts[np.concatenate(([True], apart))[: len(starts)]], ends[np.concatenate((apart, [True]))[: len(ends)]]


class SeenOffsets(StatefulProcessor):
    """Passes on each message's first copy; the state of a key is the ranges of its seen offsets."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.ranges = handle.getValueState("ranges", "starts array<long>, ends array<long>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        starts, ends = (np.array(r, dtype=np.int64) for r in (self.ranges.get() if self.ranges.exists() else ([], [])))
        for frame in rows:
            first, starts, ends = add_offsets(frame["offset"].to_numpy(), starts, ends)
            yield frame[first].drop(columns="span")
        self.ranges.update((starts.tolist(), ends.tolist()))

    def close(self) -> None:
        pass


def first_copies(records: DataFrame) -> DataFrame:
    """A stream of ``records`` with one row for each ``(topic, partition, offset)``, which are never null.

    The query must keep its state in RocksDB (see :func:`rocksdb_state`).
    """
    # Spark also loads the processor in a process of its own that has no --py-files, so its code goes along.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    fields = [f for f in records.schema.fields if f.name not in MESSAGE_KEY]

    def packed(field: T.StructField):
        column = F.col(field.name)
        if isinstance(field.dataType, T.TimestampType):
            column = F.unix_micros(column)
        return column if isinstance(field.dataType, _PLAIN) else column.cast("string").alias(field.name)

    def unpacked(field: T.StructField):
        column = F.col(field.name)
        if isinstance(field.dataType, T.TimestampType):
            return F.timestamp_micros(column.cast("long")).alias(field.name)
        return column if isinstance(field.dataType, _PLAIN) else column.cast(field.dataType).alias(field.name)

    # Other types than text and bytes travel as text, so that a null leaves the rest of a column as it is.
    rows = records.select(*MESSAGE_KEY, *map(packed, fields), F.floor(F.col("offset") / SPAN).alias("span"))
    schema = T.StructType([f for f in rows.schema.fields if f.name != "span"])
    kept = rows.groupBy("topic", "partition", "span").transformWithStateInPandas(SeenOffsets(), schema, "Append", "None")
    restored = {f.name: unpacked(f) for f in fields}
    return kept.select(*(restored.get(name, F.col(name)) for name in records.columns))


@contextmanager
def rocksdb_state(spark: SparkSession, needed: bool = True):
    """Queries started inside keep their state in RocksDB, whatever the session's setting."""
    before = spark.conf.get(PROVIDER_CONF, None)
    if needed:
        spark.conf.set(PROVIDER_CONF, ROCKSDB)
    try:
        yield
    finally:
        if needed:
            spark.conf.set(PROVIDER_CONF, before) if before else spark.conf.unset(PROVIDER_CONF)
