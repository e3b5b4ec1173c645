"""CSV exports of any size, each read by many tasks.

Spark cuts a file into ranges and gives each task the lines that start in one. A quoted field
can hold line breaks, so a task can't tell from its own lines where a record starts. But
a line's effect is known for both cases: whether a quoted field is open after it if none was
open before, and if one was. A first pass adds up these effects for each range and counts its lines;
going through the ranges of a file in order then gives the state and line number at which each
one starts. With these, a second pass numbers the lines and joins those of one record.
Only records of several lines are shuffled. The rules are those of :mod:`routewise.sources.csvfile`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.config import materialize, new_run_dir, ship_package
from routewise.sources import csvfile

# A field that is closed at the end of its line, and what closes one that was open before the line.
_CLOSED = '(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'
_STAYS_CLOSED = f"\\A{_CLOSED}(?:,{_CLOSED})*+\\z"
_GETS_CLOSED = f'\\A(?:[^"]++|"")*+"[^,]*+(?:,{_CLOSED})*+\\z'


def open_after(opens: np.ndarray, keeps: np.ndarray, start: bool) -> np.ndarray:
    """Whether a quoted field is open after each line, if it was at ``start`` before the first.

    ``opens`` tells it for a line before which none is open, ``keeps`` for one before which one is.
    """
    flips = np.cumsum(opens & ~keeps)
    settled = np.maximum.accumulate(np.where(opens == keeps, np.arange(len(opens)), -1))
    known = settled >= 0
    state, since = np.where(known, opens[settled], start), np.where(known, flips[settled], 0)
    return state ^ ((flips - since) % 2 == 1)


def _before(after: np.ndarray, start: bool) -> np.ndarray:
    return np.concatenate(([start], after))[: len(after)]


def _range_effects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each range: its lines and bytes, and for both states at its start the one at its end and the last record start."""
    found: dict[tuple[str, int], list] = {}
    for batch in batches:
        frame = batch.to_pandas()
        for key, own in frame.groupby(["path", "range"], sort=False):
            lines, size, ends, starts = found.get(key, (0, 0, [False, True], [-1, -1]))
            for i in (0, 1):
                after = open_after(own["opens"].to_numpy(), own["keeps"].to_numpy(), ends[i])
                first = np.flatnonzero(~_before(after, ends[i]) & own["valid"].to_numpy())
                starts[i] = lines + int(first[-1]) if len(first) else starts[i]
                ends[i] = bool(after[-1])
            found[key] = (lines + len(own), size + int(own["size"].sum()), ends, starts)
    for (path, start), (lines, size, ends, starts) in found.items():
        row = {"path": path, "range": start, "lines": lines, "bytes": size, "ends": ends, "starts": starts}
        yield pa.RecordBatch.from_pylist([row])


def _range_starts(ranges: pd.DataFrame) -> pd.DataFrame:
    """The state, line number and open record with which each range of one file starts."""
    rows, state, line, record = [], 0, 0, 0
    for r in ranges.sort_values("range").itertuples():
        rows.append((r.path, r.range, bool(state), line, record))
        record = line + r.starts[state] + 1 if r.starts[state] >= 0 else record
        state, line = int(r.ends[state]), line + r.lines
    return pd.DataFrame(rows, columns=["path", "range", "open", "before", "record"])


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each valid line with its number, that of its record's first line, and whether it is a record of its own."""
    state: dict[tuple[str, int], tuple[bool, int, int]] = {}
    for batch in batches:
        frame = batch.to_pandas()
        for key, own in frame.groupby(["path", "range"], sort=False):
            start, before, record = state.get(key, (own["open"].iloc[0], own["before"].iloc[0], own["record"].iloc[0]))
            after = open_after(own["opens"].to_numpy(), own["keeps"].to_numpy(), start)
            inside, valid = _before(after, start), own["valid"].to_numpy()
            numbers = before + 1 + np.arange(len(own))
            records = np.maximum.accumulate(np.where(~inside & valid, numbers, record))
            state[key] = (bool(after[-1]), int(numbers[-1]), int(records[-1]))
            kept = pa.array(own.index.to_numpy()[valid])
            columns = [batch.column("path").take(kept), *map(pa.array, (numbers[valid], records[valid], (~inside & ~after)[valid]))]
            yield pa.RecordBatch.from_arrays([*columns, batch.column("line").take(kept)], ["path", "line_no", "record", "alone", "line"])


def read_large_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """One row per record of the CSV files at ``paths``: path, line_no of its first line, fields by header name.

    A line must fit into a task's memory, a file need not. Memory settings apply to ranges
    of ``spark.sql.files.maxPartitionBytes``.
    """
    ship_package(spark)
    lines = spark.read.option("lineSep", "\n").text(list(paths)).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("range"), F.col("value").alias("line")
    )
    valid = F.is_valid_utf8("line")
    lines = lines.select(
        "*",
        valid.alias("valid"),
        # A rejected line changes nothing.
        (valid & ~F.col("line").rlike(_STAYS_CLOSED)).alias("opens"),
        (~valid | ~F.col("line").rlike(_GETS_CLOSED)).alias("keeps"),
    )
    sizes = lines.select("path", "range", "valid", "opens", "keeps", (F.octet_length("line") + 1).alias("size"))
    effects = sizes.mapInArrow(_range_effects, "path string, range long, lines long, bytes long, ends array<boolean>, starts array<long>")
    effects = materialize(effects)
    starts = effects.groupBy("path").applyInPandas(_range_starts, "path string, range long, open boolean, before long, record long")
    totals = effects.groupBy("path").agg(F.sum("lines").alias("lines"), F.sum("bytes").alias("bytes"))

    # Broadcast: one row for each range, which stands for many megabytes of text.
    placed = lines.join(F.broadcast(starts), ["path", "range"]).select("path", "range", "open", "before", "record", "valid", "opens", "keeps", F.col("line").cast("binary").alias("line"))
    numbered = placed.mapInArrow(_numbered, "path string, line_no long, record long, alone boolean, line binary")
    text = F.decode("line", "ISO-8859-1")
    # A carriage return before a line end belongs to it; the last line may have no line end.
    sized = spark.read.format("binaryFile").load(list(paths)).select("path", "length")
    last = totals.join(sized, "path").where("bytes > length").select("path", F.col("lines").alias("unended"))
    numbered = numbered.join(F.broadcast(last), "path", "left")
    text = F.when(F.col("line_no") == F.col("unended"), text).otherwise(F.regexp_replace(text, "\r\\z", ""))
    marked = numbered.select("path", "record", "line_no", "alone", csvfile.marked_line(F.col("line_no"), text).alias("text"))
    several = marked.where("not alone").groupBy("path", "record").agg(F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("lines"))
    records = marked.where("alone").select("path", "record", "text").unionByName(
        several.select("path", "record", F.array_join("lines.text", "").alias("text"))
    )
    stored = f"{new_run_dir(spark, 'large-csv')}/records"
    records.write.parquet(stored)
    return csvfile.records_with_headers(spark.read.parquet(stored))
