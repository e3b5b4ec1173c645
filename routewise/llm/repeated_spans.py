"""Remove long word sequences that occur more than once in a collection.

The windows of ``window`` words are the edges of a de Bruijn graph whose nodes are
word sequences one shorter. An edge is repeated when its words start anywhere else.
Comparing every edge on its own would shuffle a row for each word of the corpus, so
chains of edges are compacted first: consecutive windows that share their minimizer
(the least hash among the shorter k-mers in them) form one path. Equal windows have
equal minimizers, so all copies of an edge travel to the same partition, inside their
paths. Equal paths of one block of documents are merged before the shuffle, so that a
passage found everywhere sends one path a block. The partitions find the repeated
edges and return spans by their source coordinates (document and word number); these
join the documents, where the covered words are cut.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StringType

from routewise.llm.common import LONG, arrow_map, documents, id_field, packed, ragged, unpacked
from routewise.llm.words import SPACES, Words, mixed, split_words, text_blocks, word_mask

WINDOW_WORDS = 35
KMER_WORDS = 8
#: Bytes of text whose equal paths are merged before the shuffle.
MERGE_BYTES = 16 << 20

_WORD_BYTES = word_mask(SPACES)


def _least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours, by doubling."""
    least, have = values, 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    return least


def window_paths(words: Words, window: int, kmer: int) -> tuple[np.ndarray, ...]:
    """``(first window, length, minimizer)`` of the paths, the windows' first words and hashes."""
    at = words.run_starts(window)
    if not len(at):
        none = np.zeros(0, dtype=np.int64)
        return none, none, none.astype(np.uint64), none, none.astype(np.uint64)
    every = np.arange(len(words) - kmer + 1)
    minimizer = _least_of(words.run_hashes(every, every + kmer), window - kmer + 1)[at]
    opening = np.zeros(len(words) + 1, dtype=bool)
    opening[words.bounds] = True
    new = opening[at]
    new[1:] |= minimizer[1:] != minimizer[:-1]
    first = np.flatnonzero(new)
    lengths = np.diff(np.append(first, len(at)))
    return first, lengths, minimizer[first], at, words.run_hashes(at, at + window)


def _send_paths(window: int, kmer: int, parts: int):
    """Paths of the documents, packed by the part that compares them."""

    def send(batches):
        for batch in batches:
            rows = batch.column(0).to_numpy(zero_copy_only=False)
            for low, high, data, offsets in text_blocks(batch.column(1), MERGE_BYTES):
                words = split_words(data, offsets, _WORD_BYTES)
                first, lengths, minimizer, at, hashes = window_paths(words, window, kmer)
                if not len(first):
                    continue
                doc = np.searchsorted(words.bounds, at[first], side="right") - 1
                start = at[first] - words.bounds[doc]
                # Equal paths of this block: the first speaks for all, marked as repeated.
                sums = np.add.reduceat(mixed(hashes) * np.uint64(3), first) ^ (minimizer * np.uint64(5))
                _, lead, group, copies = np.unique(sums, return_index=True, return_inverse=True, return_counts=True)
                again = copies[group] > 1
                leads = np.zeros(len(first), dtype=bool)
                leads[lead] = True
                for chosen, known in ((leads, again), (~leads, None)):
                    pick = np.flatnonzero(chosen)
                    part = (minimizer[pick] % np.uint64(parts)).astype(np.int64)
                    order = np.argsort(part, kind="stable")
                    pick, part = pick[order], part[order]
                    bounds = np.flatnonzero(np.diff(part, prepend=-1, append=-1)) if len(part) else np.zeros(1, dtype=np.int64)
                    if known is None:
                        sent, bounds_sent = np.zeros(0, dtype=np.uint64), np.zeros_like(bounds)
                        flags = np.full(len(pick), 2, dtype=np.uint8)
                    else:
                        sent = hashes[ragged(first[pick], lengths[pick])]
                        bounds_sent = np.concatenate(([0], np.cumsum(lengths[pick])))[bounds]
                        flags = known[pick].astype(np.uint8)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(part[bounds[:-1]], pa.int32()),
                            packed(rows[low:high][doc[pick]], bounds),
                            packed(start[pick].astype(np.int32), bounds),
                            packed(lengths[pick].astype(np.int32), bounds),
                            packed(flags, bounds),
                            packed(sent, bounds_sent),
                        ],
                        ["part", "docs", "starts", "lengths", "flags", "hashes"],
                    )

    return send


def _repeated_edges(window: int):
    """Spans of words covered by repeated windows, from all paths of some parts."""

    def find(batches):
        kinds = (np.int64, np.int32, np.int32, np.uint8, np.uint64)
        columns = [[unpacked(batch.column(i + 1), kind) for i, kind in enumerate(kinds)] for batch in batches]
        if not columns:
            return
        docs, starts, lengths, flags, hashes = (np.concatenate(column) for column in zip(*columns))
        del columns
        sent = np.flatnonzero(flags < 2)  # the others are copies within their block
        bounds = np.concatenate(([0], np.cumsum(lengths[sent], dtype=np.int64)))
        order = np.argsort(hashes)
        ranked = hashes[order]
        same = ranked[1:] == ranked[:-1]
        repeated = np.zeros(len(hashes), dtype=bool)
        repeated[order[1:][same]] = True
        repeated[order[:-1][same]] = True
        repeated |= np.repeat(flags[sent] == 1, lengths[sent])
        del order, ranked, same
        # Runs of repeated windows within a path.
        edge = np.zeros(len(hashes) + 1, dtype=bool)
        edge[bounds] = True
        before = np.concatenate(([False], repeated[:-1])) & ~edge[:-1]
        after = np.concatenate((repeated[1:], [False])) & ~edge[1:]
        low, high = np.flatnonzero(repeated & ~before), np.flatnonzero(repeated & ~after)
        path = np.searchsorted(bounds, low, side="right") - 1
        row = sent[path]
        known = np.flatnonzero(flags == 2)
        doc = np.concatenate((docs[row], docs[known]))
        start = np.concatenate((starts[row] + low - bounds[path], starts[known]))
        end = np.concatenate((starts[row] + high - bounds[path], starts[known] + lengths[known] - 1)) + window
        for at in range(0, len(doc), 100_000):
            to = at + 100_000
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[at:to], pa.int64()), pa.array(start[at:to], pa.int32()), pa.array(end[at:to], pa.int32())],
                ["doc_key", "start", "end"],
            )

    return find


def repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS, kmer: int = KMER_WORDS) -> DataFrame:
    """Word spans (``doc_key, start, end``) that repeated windows cover; they may overlap.

    ``docs`` has ``text`` and a long ``doc_key``, which only rows of equal text may share.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kinds = [("part", IntegerType())] + [(c, BinaryType()) for c in ("docs", "starts", "lengths", "flags", "hashes")]
    paths = arrow_map(docs.select("doc_key", "text"), _send_paths(window, kmer, parts), *kinds)
    return arrow_map(
        paths.repartition("part"), _repeated_edges(window), ("doc_key", LONG), ("start", IntegerType()), ("end", IntegerType())
    )


def _cut(batches):
    """The words that no span covers."""
    for batch in batches:
        n_words, n_removed, kept = [], [], []
        spans = batch.column(2)
        for text, found in zip(batch.column(1), spans):
            words = (text.as_py() or "").encode().split()
            total = len(words)
            if found.is_valid and len(found):
                cover = np.zeros(total + 1, dtype=np.int64)
                flat = found.values
                np.add.at(cover, flat.field(0).to_numpy(), 1)
                np.add.at(cover, flat.field(1).to_numpy(), -1)
                keep = np.flatnonzero(np.cumsum(cover[:-1]) == 0)
                words = [words[i] for i in keep]
            n_words.append(total)
            n_removed.append(total - len(words))
            kept.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
            ["doc_id", "n_words", "n_removed", "text"],
        )


def without_repeats(docs: DataFrame, window: int = WINDOW_WORDS, kmer: int = KMER_WORDS) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` for each row of ``docs`` (``doc_id, text``).

    ``text`` holds the kept words, joined by one space. Every occurrence of a repeated
    sequence goes, the first as well, so a row that is there twice loses all windows.
    A null text has no words; other columns are ignored. ``doc_id`` is of any type, also null.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc_key"))
    spans = repeated_spans(keyed, window, kmer).groupBy("doc_key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    marked = keyed.join(spans, "doc_key", "left").select("doc_id", "text", "spans")
    return arrow_map(marked, _cut, id_field(docs), ("n_words", LONG), ("n_removed", LONG), ("text", StringType()))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document after the removal of repeated passages, as counts and a digest."""
    kept = without_repeats(documents(spark, sf_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
