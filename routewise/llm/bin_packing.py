"""Pack documents into as few training sequences as possible without cutting them.

Only documents longer than a sequence are cut. How the pieces are best combined depends on
their lengths alone, so the plan is made on the number of pieces of each length, which is as
small for a large collection as for a tiny one. First, combinations are fixed that provably
dominate every other use of a piece: whatever else could share its sequence can be swapped for
the chosen companions without needing another sequence. These pieces leave the problem, which
makes further ones dominate. What is left goes into sequences by best fit, longest pieces first.
Spark then numbers the pieces of each length and looks up each one's place in the plan.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left, insort
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType
from tokenizers import Tokenizer

from routewise.llm.common import LONG, arrow_map, by_range, documents, id_field, ragged, spelled_bytes, staged, tokenizer_path
from routewise.llm.words import SPACES, numbered_words, text_blocks, word_mask, word_ranges

WINDOW = 2048
SEPARATOR = 0
#: Words of Latin letters, digits and ASCII marks. An apostrophe can start a part of its own, and
#: a bar occurs in special tokens.
PLAIN_WORD = r"^[0-9A-Za-zÀ-ÖØ-öø-ÿ!-&(-/:-@\[-`{}~]+$"
#: The parts of such a word, in lower case, that the vocabulary encodes each on its own.
PLAIN_PART = r"([a-zß-öø-ÿ]+|[0-9]|[^0-9a-zß-öø-ÿ]+)"
#: How such vocabularies mark the end of a word.
WORD_END = "</w>"

_WORD_BYTES = word_mask(SPACES)


class WordEncoder:
    """Token ids of texts by a byte-level vocabulary that ignores case and white space, word by word.

    No token of such a vocabulary reaches over white space, so the ids of a text are those
    of its words in a row, and each distinct word of a block is encoded once. Plain words need
    no normalising; all of them are encoded at once, with a space for the end of a part.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task a core
        self.tokenizer = Tokenizer.from_file(path)
        special = {token.content for token in self.tokenizer.get_added_tokens_decoder().values()}
        vocabulary = {piece: i for piece, i in self.tokenizer.get_vocab().items() if piece not in special}
        byte_of = spelled_bytes() | {" ": ord(" ")}
        ranks = {bytes(byte_of[c] for c in piece.replace(WORD_END, " ")): i for piece, i in vocabulary.items()}
        self.parts = tiktoken.Encoding(path, pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.last = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.last[[i for piece, i in vocabulary.items() if piece.endswith(WORD_END)]] = True

    def _plain_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of plain words in a row, and how many each has."""
        parts = pc.replace_substring_regex(pc.utf8_lower(words), PLAIN_PART, r"\1 ")
        ids = self.parts.encode_to_numpy("".join(parts.to_pylist()), disallowed_special=())
        ends = np.concatenate(([0], np.flatnonzero(self.last[ids]) + 1))
        return ids, np.diff(ends[np.concatenate(([0], np.cumsum(pc.count_substring(parts, " ").to_numpy())))])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the texts ``data[offsets[i]:offsets[i+1]]``, each with a separator after it, and their bounds."""
        texts = len(offsets) - 1
        first, end = word_ranges(data, offsets, _WORD_BYTES)
        numbers, distinct = numbered_words(data, first, end, _WORD_BYTES)
        distinct = distinct.cast(pa.large_string())
        plain = pc.match_substring_regex(distinct, PLAIN_WORD)
        ids, sizes = self._plain_ids(distinct.filter(plain))
        others = self.tokenizer.encode_batch(distinct.filter(pc.invert(plain)).to_pylist(), add_special_tokens=False)
        others = [x.ids for x in others] + [[SEPARATOR]]
        ids = np.concatenate((ids, np.fromiter(chain.from_iterable(others), dtype=np.uint32)))
        sizes = np.concatenate((sizes, [len(x) for x in others]))
        # Plain words come first, then the others, then the separator; each text ends with it.
        plain = plain.to_numpy(zero_copy_only=False)
        place = np.where(plain, np.cumsum(plain) - 1, plain.sum() + np.cumsum(~plain) - 1)
        bounds = np.searchsorted(first, offsets)
        units = np.full(len(numbers) + texts, len(sizes) - 1, dtype=np.int64)
        units[np.arange(len(numbers)) + np.repeat(np.arange(texts), np.diff(bounds))] = place[numbers]
        lengths = sizes[units]
        totals = by_range(lengths, bounds + np.arange(texts + 1))
        return ids[ragged((np.cumsum(sizes) - sizes)[units], lengths)], np.concatenate(([0], np.cumsum(totals)))


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _dominating(left: list[int], size: int, window: int) -> list[int] | None:
    """Companions for a piece of ``size`` that no others can beat, if there are any.

    ``left`` counts the pieces of each length. A set of companions beats another one if the other's
    pieces can be dealt out to its own so that none gets more than its length: the two can
    then swap places.
    """
    room = window - size
    if not room:
        return []
    left[size] -= 1
    try:
        if left[room]:
            return [room]  # nothing holds more than a full sequence
        fitting = [x for x in range(1, room + 1) if left[x]]
        if not fitting:
            return []
        least = [x for x in fitting[:3] for _ in range(min(3, left[x]))][:3]
        most = fitting[-1]
        if sum(least[:2]) > room or len(least) == 1:
            return [most]  # at most one companion fits, so the longest is best
        if len(least) == 3 and sum(least) <= room:
            return None
        # At most two companions fit. For each shorter one, the longest partner in what is left.
        pairs = []
        for short in fitting:
            at = bisect_left(fitting, room - short + 1) - 1
            if at >= 0 and fitting[at] == short and left[short] == 1:
                at -= 1
            if at >= 0 and fitting[at] >= short:
                pairs.append((short, fitting[at]))
        if all(a + b <= most for a, b in pairs):
            return [most]
        second = max((x for x in fitting if x <= room - most and left[x] > (x == most)), default=0)
        if second and all(a + b <= most for a, b in pairs if a > second):
            return [most, second]
        return None
    finally:
        left[size] += 1


@dataclass
class Plan:
    """``sequences`` is how many sequences hold ``pieces``, the number of pieces of each length."""

    pieces: dict[int, int]
    sequences: int


def reduce_by_dominance(left: list[int], window: int) -> list[Plan]:
    """Takes dominating combinations out of ``left``, the number of pieces of each length, until none is found."""
    fixed, found = [], True
    while found:
        found = False
        for size in range(window, 0, -1):
            while left[size] and (companions := _dominating(left, size, window)) is not None:
                pieces: dict[int, int] = {}
                for x in (size, *companions):
                    pieces[x] = pieces.get(x, 0) + 1
                # With fewer pieces left there are fewer other combinations, so this one stays the best.
                times = min(left[x] // n for x, n in pieces.items())
                for x, n in pieces.items():
                    left[x] -= n * times
                fixed.append(Plan(pieces, times))
                found = True
    return fixed


def best_fit(left: list[int], window: int) -> list[Plan]:
    """Plans for all pieces in ``left``, the longest first, each where the least room is left.

    Equal sequences are filled together, which gives the same plan as piece by piece.
    """
    rooms: list[int] = []
    open_plans: dict[int, list[Plan]] = {}

    def put(plan: Plan, room: int) -> None:
        if room not in open_plans:
            insort(rooms, room)
        open_plans.setdefault(room, []).append(plan)

    for size in range(window, 0, -1):
        count = left[size]
        while count:
            at = bisect_left(rooms, size)
            room = rooms[at] if at < len(rooms) else window
            each = min(room // size, count)
            if at < len(rooms):
                plan = open_plans[room].pop()
                if not open_plans[room]:
                    del open_plans[room], rooms[at]
                filled = min(plan.sequences, count // each)
                if plan.sequences > filled:
                    put(Plan(plan.pieces, plan.sequences - filled), room)
            else:
                plan, filled = Plan({}, 0), count // each
            put(Plan({**plan.pieces, size: each}, filled), room - each * size)
            count -= each * filled
    return [plan for plans in open_plans.values() for plan in plans]


def plan_sequences(counts: dict[int, int], window: int) -> list[Plan]:
    """How to combine ``counts`` pieces of each length into few sequences."""
    left = [counts.get(size, 0) for size in range(window + 1)]
    return reduce_by_dominance(left, window) + best_fit(left, window)


def _places(plans: list[Plan], window: int) -> np.ndarray:
    """One row for each length in each plan: ``length, first piece, pieces a sequence, first sequence, offset``."""
    rows, taken, sequence = [], [0] * (window + 1), 0
    for plan in plans:
        offset = 0
        for size, each in plan.pieces.items():
            rows.append((size, taken[size], each, sequence, offset))
            taken[size] += each * plan.sequences
            offset += each * size
        sequence += plan.sequences
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5).T


def cut_pieces(docs: DataFrame, vocabulary: str, window: int = WINDOW) -> DataFrame:
    """The pieces of each document, numbered (``nth``) within their ``length`` and Spark partition (``part``)."""

    def cut(batches):
        encoder, part = _encoder(vocabulary), TaskContext.get().partitionId()
        seen = np.zeros(window + 1, dtype=np.int64)
        for batch in batches:
            for at, to, data, offsets in text_blocks(batch.column(1)):
                ids, bounds = encoder.encode(data, offsets)
                tokens = np.diff(bounds)
                pieces = -(-tokens // window)
                doc = np.repeat(np.arange(to - at), pieces)
                piece = ragged(np.zeros(to - at, dtype=np.int64), pieces)
                start = piece * window
                length = np.minimum(tokens[doc] - start, window)
                view = memoryview(ids.astype("<u4")).cast("B")
                sums = [crc32(view[4 * a : 4 * b]) for a, b in zip(bounds[doc] + start, bounds[doc] + start + length)]
                order = np.argsort(length, kind="stable")
                found, first = np.unique(length[order], return_index=True)
                nth = np.empty(len(length), dtype=np.int64)
                nth[order] = np.arange(len(length)) - np.repeat(first, np.diff([*first, len(length)]))
                nth += seen[length]
                seen += np.bincount(length, minlength=window + 1)
                ids_of = batch.column(0).slice(at, to - at).take(pa.array(doc))
                columns = [piece.astype(np.int32), start, length, np.array(sums, dtype=np.int64), np.full(len(doc), part), nth]
                yield pa.RecordBatch.from_arrays([ids_of, *map(pa.array, columns)], ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"])

    numbers = ((name, LONG) for name in ("start", "length", "ids_crc32", "part", "nth"))
    return arrow_map(docs.select("doc_id", "text"), cut, id_field(docs), ("piece", IntegerType()), *numbers)


def pack_whole(docs: DataFrame, vocabulary: str, window: int = WINDOW) -> DataFrame:
    """One row for each piece of a document (``doc_id, text``) with its place in a sequence of up to ``window`` tokens.

    ``piece`` counts a document's pieces from 0, ``start`` the ids before it, and ``ids_crc32`` is
    the checksum of its ids as little-endian unsigned 32-bit numbers. It lies at ``offset`` of
    ``sequence_id``. A null text counts as empty and is a separator alone; repeated rows are packed
    each on its own; other columns are ignored. The vocabulary must drop white space.
    """
    pieces = staged(cut_pieces(docs, vocabulary, window), "whole-pieces")
    parts = staged(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "whole-lengths")
    counts = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most a row a length
    shared = docs.sparkSession.sparkContext.broadcast(_places(plan_sequences(counts, window), window))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("nth") + F.col("before")).alias("rank")
    )

    def place(batches):
        length, first, each, sequence, offset = shared.value
        keys = length << 48 | first
        for batch in batches:
            size, rank = (batch[name].to_numpy() for name in ("length", "rank"))
            row = np.searchsorted(keys, size << 48 | rank, side="right") - 1
            rank = rank - first[row]
            columns = [sequence[row] + rank // each[row], offset[row] + rank % each[row] * size]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *map(pa.array, columns)], [*batch.schema.names[:5], "sequence_id", "offset"])

    kept = [(f.name, f.dataType) for f in numbered.schema.fields[:5]]
    return arrow_map(numbered, place, *kept, ("sequence_id", LONG), ("offset", LONG))


def documents_in_few_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in as few sequences of up to 2,048 tokens as possible."""
    return pack_whole(documents(spark, sf_dir), tokenizer_path("word_bpe_49k.json"))
