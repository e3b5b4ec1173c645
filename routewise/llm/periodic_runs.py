"""Find passages in which the same words come round again and again, and keep one round of each.

A run is a stretch of words in which each equals the one a fixed number of words before it, its
period. Short periods are found by comparing every word with the one at each short distance.
Longer ones are found scale by scale. At a scale of w words, the least hash in each window marks
the sequence of w words that begins there. Inside a run these marks repeat at the distance of one
period, so a mark and the next one with the same words give away a period of up to w. Only around
such pairs are words compared at that distance, which gives the exact ends of the run. The work
grows with the length of the text times its logarithm, however often a passage comes round.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from routewise.llm.common import LONG, arrow_map, id_field, ragged
from routewise.llm.words import SPACES, mixed, numbered_words, text_blocks, word_mask, word_ranges

#: A run has at least this many words, and its period fits in it at least this often.
MIN_WORDS, MIN_ROUNDS = 6, 4
#: Periods up to this are found by comparing all words; a power of two.
DIRECT_PERIODS = 8
#: Words compared at once around suspected runs.
COMPARED_WORDS = 1 << 22

RUN = StructType([StructField(name, LONG) for name in ("start", "length", "period")])
_WORD_BYTES = word_mask(SPACES)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _stretches(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each stretch of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], same, [False])).view(np.int8)))
    return edges[::2], edges[1::2]


def _slid(values: np.ndarray, width: int, choose) -> np.ndarray:
    """``choose`` (minimum or maximum) over each window of ``width`` values, a power of two."""
    step = 1
    while step < width:
        values = choose(values[:-step], values[step:])
        step *= 2
    return values


def _suspects(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places whose ``width`` words come again, and the distance, where it is over half of ``width``.

    Of all places only those are looked at that have the least hash of some window.
    """
    window = width // 2
    least = np.pad(_slid(hashes, window, np.minimum), window - 1)
    marks = np.flatnonzero(hashes == _slid(least, window, np.maximum))
    marks = marks[np.argsort(hashes[marks], kind="stable")]
    distance = np.diff(marks)
    near = (hashes[marks[1:]] == hashes[marks[:-1]]) & (distance > window) & (distance <= width)
    return marks[:-1][near], distance[near]


def _runs_around(words: np.ndarray, at: np.ndarray, period: np.ndarray, width: int) -> list[np.ndarray]:
    """Runs near the places ``at`` with the ``period`` suspected there, as rows of start, length, period."""
    order = np.lexsort((at, period))
    at, period = at[order], period[order]
    low, high = np.maximum(at - width, 0), np.minimum(at + 2 * width, len(words) - period)
    fresh = np.concatenate(([True], (period[1:] != period[:-1]) | (low[1:] > high[:-1])))
    low, high, period = low[fresh], high[np.concatenate((fresh[1:], [True]))], period[fresh]
    found, begin = [], 0
    upto = np.cumsum(high - low)
    while begin < len(low):
        done = upto[begin - 1] if begin else 0
        stop = max(begin + 1, int(np.searchsorted(upto, done + COMPARED_WORDS, side="right")))
        first, last, lag = low[begin:stop], high[begin:stop], period[begin:stop]
        begin = stop
        size = last - first + 1  # the last place of each range is a barrier
        place = ragged(first, size)
        which = np.repeat(np.arange(len(first)), size)
        same = np.zeros(len(place), dtype=bool)
        inner = place < last[which]
        same[inner] = words[place[inner]] == words[place[inner] + lag[which[inner]]]
        start, end = _stretches(same)
        own = which[start]
        start, end = place[start], place[end - 1] + 1
        # A run that was suspected lies inside its range; what a range cuts off is part of another.
        whole = ((start > first[own]) | (start == 0)) & ((end < last[own]) | (end == len(words) - lag[own]))
        long = end - start >= (MIN_ROUNDS - 1) * lag[own]
        keep = whole & long
        found.append(np.stack([start[keep], end[keep] - start[keep] + lag[own[keep]], lag[own[keep]]], axis=1))
    return found


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs in ``words`` as rows of start, length and least period, by start and then period.

    Equal numbers are equal words. Texts in it are parted by a number of their own, so that no
    run crosses from one to the next; ``longest`` is the length of the longest text.
    """
    found = [np.zeros((0, 3), dtype=np.int64)]
    for lag in range(1, min(DIRECT_PERIODS, longest // MIN_ROUNDS) + 1):
        start, end = _stretches(words[lag:] == words[:-lag])
        keep = end - start + lag >= max(MIN_WORDS, MIN_ROUNDS * lag)
        found.append(np.stack([start[keep], end[keep] - start[keep] + lag, np.full(keep.sum(), lag)], axis=1))
    hashes, width = mixed((words.astype(np.uint64) + np.uint64(1)) * _STEP), 1
    while MIN_ROUNDS * (width + 1) <= longest:
        hashes = mixed(hashes[:-width] * _STEP + hashes[width:])
        width *= 2
        if width > DIRECT_PERIODS:
            at, period = _suspects(hashes, width)
            if len(at):
                found += _runs_around(words, at, period, width)
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # The same stretch also has the multiples of its period as periods.
    least = np.concatenate(([True], (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)))[: len(runs)]
    runs = runs[least]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _kept_text(data: np.ndarray, offsets: np.ndarray, first: np.ndarray, end: np.ndarray, owner: np.ndarray, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    first, end, owner = first[keep], end[keep], owner[keep]
    joined = np.concatenate((owner[1:] == owner[:-1], [False])) if len(owner) else np.zeros(0, dtype=bool)
    change = np.zeros(len(data) + 2, dtype=np.int8)
    change[first] += 1
    change[end + joined] -= 1  # a word that another one follows keeps the separator after it
    kept = np.cumsum(change[: len(data)], dtype=np.int8).astype(bool)
    data = data.copy()
    data[end[joined]] = ord(" ")
    bounds = np.concatenate(([0], np.cumsum(kept)))[offsets]
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data[kept])]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, buffers[1], buffers[2]).cast(pa.string())


def _block_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Runs and remaining text of each text in a block."""
    texts = len(offsets) - 1
    first, end = word_ranges(data, offsets, _WORD_BYTES)
    bounds = np.searchsorted(first, offsets)
    owner = np.repeat(np.arange(texts), np.diff(bounds))
    numbers, _ = numbered_words(data, first, end, _WORD_BYTES)
    # A number of its own stands after each text.
    words = np.empty(len(numbers) + texts, dtype=np.int64)
    words[np.arange(len(numbers)) + owner] = numbers
    words[bounds[1:] + np.arange(texts)] = len(numbers) + np.arange(texts)
    runs = find_runs(words, int(np.diff(bounds).max(initial=0)))
    text = np.searchsorted(bounds[1:] + np.arange(texts), runs[:, 0])
    runs[:, 0] -= text  # counts words only
    change = np.zeros(len(numbers) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    keep = np.cumsum(change[:-1]) == 0
    runs[:, 0] -= bounds[text]
    listed = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in range(3)], RUN.names)
    listed = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(texts + 1)), pa.int32()), listed)
    return listed, _kept_text(data, offsets, first, end, owner, keep)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` for each row of ``docs`` (``doc_id, text``).

    Words lie between ASCII white space. ``runs`` are ``start, length, period`` in words, by start
    and then period; ``collapsed`` joins by single spaces the words that no run repeats. A null or
    blank text has no runs and collapses to an empty one; repeated rows give repeated results;
    other columns are ignored.
    """

    def collapse(batches):
        for batch in batches:
            for at, to, data, offsets in text_blocks(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, to - at), *_block_runs(data, offsets)], ["doc_id", "runs", "collapsed"]
                )

    return arrow_map(docs.select("doc_id", "text"), collapse, id_field(docs), ("runs", ArrayType(RUN)), ("collapsed", StringType()))


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs in each document, its longest one, and checksums of all runs and of the remaining text."""
    order = F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (
        collapse_runs(docs)
        .withColumn("top", F.array_max(order))
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            (-F.col("top.start")).alias("start"),
            F.col("top.length").alias("length"),
            (-F.col("top.period")).alias("period"),
            F.floor(1000 * F.col("top.length") / -F.col("top.period")).alias("exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
