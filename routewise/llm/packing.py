"""Pack documents into training sequences together with what they resemble.

Whole windows are cut off a long document first; they are sequences of their own. The
remainders are packed by lexical retrieval. Similar ones are sorted next to each other and dealt
into shards, each with an inverted index over its token ids. A remainder that is still
unused seeds a window, the index ranks the other unused ones by BM25, and these fill the
window in that order; the last is cut where the window ends, and its rest stays unused.
What is left of a shard in the end is cut into sequences whose lengths are powers of two,
so nothing is padded.
"""

from __future__ import annotations

import json
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType
from tokenizers import Tokenizer

from routewise.llm.common import LONG, arrow_map, documents, id_field, ragged, spelled_bytes, staged, text_slices, tokenizer_path, unpacked
from routewise.llm.words import mixed

WINDOW = 1024
SEPARATOR = 0
#: Remainders in one inverted index.
SHARD_DOCUMENTS = 1024
K1, B = 1.2, 0.75

#: How byte-level BPE vocabularies split a text before they join bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary of a ``tokenizer.json`` whose ids follow the order of its merges."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    byte_of = spelled_bytes()
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in piece): rank for piece, rank in content["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=1)
def _library(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def encode(text: str, vocabulary: str) -> list[int]:
    """The ids of ``text``; where the faster encoder gives up, as on a million spaces in a row, the library itself makes them."""
    try:
        return load_encoding(vocabulary).encode(text, allowed_special="all")
    except ValueError:
        return _library(vocabulary).encode(text, add_special_tokens=False).ids


def _checksum(ids: np.ndarray) -> int:
    return crc32(ids.astype("<u4").tobytes())


def tokenise(docs: DataFrame, vocabulary: str, window: int = WINDOW) -> DataFrame:
    """Token ids of each document's remainder, and checksums of the whole windows before it.

    ``signature`` is a min-hash of the remainder's token triples: equal for copies, and
    the likelier equal the more two remainders share.
    """

    def encode_rows(batches):
        kind = np.uint16 if load_encoding(vocabulary).n_vocab <= 1 << 16 else np.uint32
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                rows = []
                for text in texts:
                    ids = encode(text, vocabulary)
                    ids.append(SEPARATOR)
                    ids = np.array(ids, dtype=kind)
                    whole = len(ids) // window * window
                    sums = [_checksum(ids[i : i + window]) for i in range(0, whole, window)]
                    rest = ids[whole:]
                    wide = rest.astype(np.uint64)
                    triples = wide[2:] << np.uint64(40) | wide[1:-1] << np.uint64(20) | wide[:-2] if len(wide) > 2 else wide
                    signature = int(mixed(triples).min() >> np.uint64(1)) if len(triples) else 0
                    rows.append((len(ids), np.array(sums, dtype=np.uint32).tobytes(), rest.astype(kind).tobytes(), signature))
                columns = zip(*rows)
                kinds = (pa.int64(), pa.binary(), pa.binary(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                    ["doc_id", "doc_tokens", "whole", "rest", "signature"],
                )

    return arrow_map(
        docs.select("doc_id", "text"), encode_rows, id_field(docs), ("doc_tokens", LONG), ("whole", BinaryType()), ("rest", BinaryType()), ("signature", LONG)
    )


def _terms(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ``(text, term)`` pairs of some texts and how often each occurs, by text."""
    code = np.repeat(np.arange(len(lengths)), lengths) << 32 | ids
    code, counts = np.unique(code, return_counts=True)
    return code >> 32, code & 0xFFFFFFFF, counts


def _term_documents(kind: type):
    """In how many remainders each term occurs."""

    def count(batches):
        for batch in batches:
            rest = batch.column(0)
            lengths = np.array([len(r) for r in rest.to_pylist()]) // np.dtype(kind).itemsize
            _, terms, _ = _terms(unpacked(rest, kind).astype(np.int64), lengths)
            found, n = np.unique(terms, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["term", "n"])

    return count


class Shard:
    """An inverted index over some remainders, which gives each away once."""

    def __init__(self, texts: list[np.ndarray], weight: np.ndarray, mean_length: float):
        self.lengths = np.array([len(t) for t in texts])
        ids = np.concatenate(texts).astype(np.int64) if texts else np.zeros(0, dtype=np.int64)
        text, term, tf = _terms(ids, self.lengths)
        scores = weight[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * self.lengths[text] / mean_length))
        _, self.term = np.unique(term, return_inverse=True)
        self.bounds = np.searchsorted(text, np.arange(len(texts) + 1))
        order = np.argsort(self.term, kind="stable")
        self.posting, self.score = text[order], scores[order]
        self.size = np.bincount(self.term) if len(self.term) else np.zeros(0, dtype=np.int64)
        self.start = np.cumsum(self.size) - self.size

    def neighbours(self, seed: int, unused: np.ndarray):
        """Unused remainders, the most similar first."""
        terms = self.term[self.bounds[seed] : self.bounds[seed + 1]]
        entries = ragged(self.start[terms], self.size[terms])
        scores = np.bincount(self.posting[entries], weights=self.score[entries], minlength=len(self.lengths))
        left = np.flatnonzero(unused)
        scores = scores[left]
        first = np.argpartition(-scores, 15)[:16] if len(left) > 16 else np.arange(len(left))
        yield from left[first[np.lexsort((left[first], -scores[first]))]]
        rest = np.setdiff1d(np.arange(len(left)), first)
        yield from left[rest[np.lexsort((rest, -scores[rest]))]]

    def windows(self, window: int):
        """Lists of ``(remainder, from, to)``, each list one sequence without padding."""
        used = np.zeros(len(self.lengths), dtype=np.int64)
        unused = self.lengths > 0
        for seed in range(len(self.lengths)):
            while unused[seed]:
                pieces, room = [], window
                unused[seed] = False
                chosen, more = seed, None
                while chosen is not None:
                    take = min(room, int(self.lengths[chosen] - used[chosen]))
                    pieces.append((chosen, int(used[chosen]), int(used[chosen]) + take))
                    used[chosen] += take
                    room -= take
                    unused[chosen] = used[chosen] < self.lengths[chosen]
                    if not room:
                        break
                    more = more or self.neighbours(seed, unused)
                    chosen = next(more, None)
                yield from [pieces] if not room else powers_of_two(pieces, window - room)


def powers_of_two(pieces: list[tuple[int, int, int]], total: int):
    """The pieces as sequences whose lengths are the powers of two that make up ``total``."""
    pieces = pieces[::-1]
    for bit in reversed(range(total.bit_length())):
        room = total & 1 << bit
        sequence = []
        while room:
            text, start, end = pieces.pop()
            cut = min(end, start + room)
            sequence.append((text, start, cut))
            room -= cut - start
            if cut < end:
                pieces.append((text, cut, end))
        if sequence:
            yield sequence


def pack(docs: DataFrame, vocabulary: str, window: int = WINDOW) -> DataFrame:
    """One row for each piece of a document (``doc_id, text``) in a sequence of up to ``window`` tokens.

    ``doc_id, start, length`` tell the piece, ``ids_crc32`` is the checksum of its ids as
    little-endian unsigned 32-bit numbers, ``doc_tokens`` counts the document's ids with
    the separator at its end, and the piece lies at ``offset`` of ``sequence_id``.
    A null text counts as empty and is a separator alone; repeated rows are packed
    each on its own. Other columns are ignored.
    """
    spark = docs.sparkSession
    tokens = staged(tokenise(docs, vocabulary, window), "packing-tokens")
    encoding = load_encoding(vocabulary)
    kind = np.uint16 if encoding.n_vocab <= 1 << 16 else np.uint32
    found = arrow_map(tokens.select("rest"), _term_documents(kind), ("term", LONG), ("n", LONG))
    table = found.groupBy("term").agg(F.sum("n").alias("n")).toArrow()  # a row for each id of the vocabulary at most
    total, mean = tokens.agg(F.count("*"), F.avg(F.length("rest") / np.dtype(kind).itemsize)).first()
    holders = np.zeros(encoding.n_vocab)
    holders[table["term"].to_numpy()] = table["n"].to_numpy()
    shared = spark.sparkContext.broadcast((np.log1p((total - holders + 0.5) / (holders + 0.5)), max(1.0, mean or 0)))

    def fill(batches):
        weight, mean_length = shared.value
        number = TaskContext.get().partitionId() << 36
        for batch in _shards(batches):
            ids, tokens_of = batch["doc_id"], batch["doc_tokens"].to_numpy()
            whole = [np.frombuffer(x, dtype=np.uint32) for x in batch["whole"].to_pylist()]
            texts = [np.frombuffer(x, dtype=kind) for x in batch["rest"].to_pylist()]
            rows = []
            for doc, sums in enumerate(whole):
                for i, checksum in enumerate(sums):
                    rows.append((doc, i * window, window, int(checksum), number, 0))
                    number += 1
            for sequence in Shard(texts, weight, mean_length).windows(window):
                offset = 0
                for doc, start, end in sequence:
                    rows.append((doc, len(whole[doc]) * window + start, end - start, _checksum(texts[doc][start:end]), number, offset))
                    offset += end - start
                number += 1
            doc, start, length, checksum, sequence, offset = np.array(rows, dtype=np.int64).reshape(-1, 6).T
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(doc)).combine_chunks(), *map(pa.array, (start, length, checksum, tokens_of[doc], sequence, offset))],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
            )

    # Sorted by all that can differ, so that a repeated task numbers its sequences alike.
    order = ["signature", "doc_id", "rest", "whole"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sharded = tokens.repartitionByRange(parts, "signature", "doc_id").sortWithinPartitions(*order)
    numbers = ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
    return arrow_map(sharded.select("doc_id", "doc_tokens", "whole", "rest"), fill, id_field(docs), *((n, LONG) for n in numbers))


def _shards(batches, size: int = SHARD_DOCUMENTS):
    """The rows of a partition in tables of ``size`` rows."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        while len(batch):
            part = batch.slice(0, size - sum(map(len, kept)))
            kept.append(part)
            batch = batch.slice(len(part))
            if sum(map(len, kept)) == size:
                yield pa.Table.from_batches(kept)
                kept = []
    if kept:
        yield pa.Table.from_batches(kept)


def document_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as pieces of sequences of up to 1,024 tokens."""
    return pack(documents(spark, sf_dir), tokenizer_path("byte_bpe_50k.json"))
