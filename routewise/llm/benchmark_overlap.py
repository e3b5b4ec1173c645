"""Find benchmark questions and answers inside documents.

Items and documents are normalised alike (A-Z lower-cased, words joined by one space).
Every window of consecutive item words is a pattern of one Aho-Corasick automaton, which
reads each document once, however many items there are. Matches are mapped back to word
numbers and to character offsets of the original text.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from routewise.config import read_table
from routewise.llm.common import BENCHMARK, arrow_map, documents, id_field, staged, text_slices
from routewise.llm.words import split_words, word_mask

WINDOW_WORDS = 10
#: Benchmark text in one automaton, which takes about 400 times as much memory. A larger
#: benchmark is searched block by block, each block with a pass over the documents.
BLOCK_BYTES = 400_000

_OTHER = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_NORMAL = bytes.maketrans(_OTHER + bytes(range(65, 91)), b" " * len(_OTHER) + bytes(range(97, 123)))
_WORD_BYTES = word_mask(_OTHER)

SPAN = StructType([StructField("start", IntegerType()), StructField("end", IntegerType())])


def normalised_words(text: str) -> list[bytes]:
    return text.encode().translate(_NORMAL).split()


def build_automaton(items: tuple[tuple[str | None, str], ...], window: int) -> ahocorasick.Automaton | None:
    """Patterns with their number of words and the named items that hold them; None without patterns."""
    patterns: dict[str, tuple[int, set[str]]] = {}
    for item, text in items:
        words = normalised_words(text)
        for at in range(max(1, len(words) - window + 1) if words else 0):
            found = words[at : at + window]
            _, holders = patterns.setdefault(f" {b' '.join(found).decode()} ", (len(found), set()))
            if item is not None:
                holders.add(item)
    if not patterns:
        return None
    automaton = ahocorasick.Automaton()
    for pattern, (length, holders) in patterns.items():
        automaton.add_word(pattern, (length, tuple(holders)))
    automaton.make_automaton()
    return automaton


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Disjoint ranges that cover the same numbers."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def original_spans(text: str, ranges: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Character offsets, in the text as it was, of ranges of words."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    words = split_words(data, np.array([0, len(data)]), _WORD_BYTES)
    characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    return [{"start": int(characters[words.first[a]]), "end": int(characters[words.end[b - 1]])} for a, b in ranges]


def _search(items: tuple[tuple[str | None, str], ...], window: int):
    def search(batches):
        automaton = build_automaton(items, window)
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                part = batch.slice(at, len(texts))
                known = zip(part.column(3).to_pylist(), part.column(4).to_pylist())
                columns: tuple[list, ...] = ([], [], [], [])
                for text, (ranges, holders) in zip(texts, known):
                    words = normalised_words(text)
                    found, names, seen, spaces = [(r["start"], r["end"]) for r in ranges], set(holders), 0, -1
                    normal = f" {b' '.join(words).decode()} "
                    for end, (length, own) in automaton.iter(normal) if automaton else ():
                        spaces += normal.count(" ", seen, end + 1)
                        seen = end + 1
                        found.append((spaces - length, spaces))
                        names.update(own)
                    found = merged(found)
                    for column, value in zip(
                        columns,
                        (
                            len(words),
                            [{"start": a, "end": b} for a, b in found],
                            sorted(names),
                            original_spans(text, found) if found else [],
                        ),
                    ):
                        column.append(value)
                spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
                kinds = (pa.int32(), spans, pa.list_(pa.string()), spans)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), *map(pa.array, columns, kinds)],
                    ["doc_id", "text", "n_words", "hits", "items", "passages"],
                )

    return search


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, text, n_words, hits, items, passages`` for each row of ``docs`` (``doc_id, text``).

    ``hits`` are disjoint ranges of word numbers inside occurrences of a window of
    ``window`` words of an item (``item_id, text``); a shorter item is one window. ``items``
    names the items, as sorted strings, and ``passages`` gives the ranges as character
    offsets. Null texts have no words, items without words are not searched, those without an
    id give hits but no name, and items that share an id count as one. Other columns are ignored.
    """
    benchmark = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("text is not null")
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES) or 1
    none = F.array().cast(ArrayType(SPAN))
    result = docs.select("doc_id", "text", F.lit(0).alias("n_words"), none.alias("hits"), F.array().cast("array<string>").alias("items"))
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        items = tuple(sorted({(row["item"], row["text"]) for row in rows}, key=lambda i: (i[0] or "", i[1])))
        if block:
            result = staged(result, "benchmark-hits")
        result = arrow_map(
            result.select("doc_id", "text", "n_words", "hits", "items"), _search(items, window), id_field(docs), ("text", StringType()),
            ("n_words", IntegerType()), ("hits", ArrayType(SPAN)), ("items", ArrayType(StringType())), ("passages", ArrayType(SPAN)),
        )
    return result


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and a digest of the items in it."""
    found = find_benchmark(documents(spark, sf_dir), read_table(spark, sf_dir, BENCHMARK))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, r: n + (r["end"] - r["start"]))
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
