"""Language identification by prediction by partial matching (PPM).

For each language a tree of byte contexts, up to three bytes deep, counts which byte
follows. A byte's code length in a language comes from the longest context that is in the
tree; a byte never seen there costs an escape, after which the next shorter context
codes it, without the bytes that were already ruled out (method C with exclusion). The
counts are frozen after training, so a text's code length is a sum of table entries, and
the language with the shortest code wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from routewise.llm.common import LONG, arrow_map, documents, id_field, is_held_out
from routewise.llm.words import text_blocks

DEPTH = 3
#: The model learns from about this many distinct texts of each language.
TRAINING_TEXTS = 5_000
#: Contexts that the trees may hold, the most frequent first.
MAX_CONTEXTS = 12_000
UNDETERMINED = "und"
_START = 10  # what stands before the first byte of a text: a line end


def contexts(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The one, two and three bytes before each byte of the texts, nearest first."""
    starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    before, out = data, []
    for _ in range(DEPTH):
        shifted = np.empty_like(before)
        shifted[1:] = before[:-1]
        shifted[starts] = _START
        out.append(shifted)
        before = shifted
    return out


def _gram_counts(batches):
    """How often each run of four bytes occurs in each language."""
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), dtype=object)
        for low, high, data, offsets in text_blocks(batch.column(1)):
            one, two, three = (c.astype(np.uint32) for c in contexts(data, offsets))
            grams = three << 24 | two << 16 | one << 8 | data
            own = np.repeat(np.arange(high - low), np.diff(offsets))
            for lang in sorted(set(langs[low:high])):
                found, counts = np.unique(grams[(langs[low:high] == lang)[own]], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found)), pa.array(found.astype(np.int64)), pa.array(counts)], ["lang", "gram", "n"]
                )


@dataclass
class LanguageModel:
    langs: list[str]
    symbols: np.ndarray  # byte -> symbol; 0 stands for all bytes not seen in training
    nodes: np.ndarray  # three symbols before a byte -> its longest context in the trees
    bits: np.ndarray  # (context, symbol, language) -> code length

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits of each text in each language."""
        size = self.bits.shape[1]
        total = np.zeros((len(offsets) - 1, len(self.langs)))
        full = np.flatnonzero(offsets[:-1] < offsets[1:])
        if len(full):
            one, two, three = (self.symbols[c] for c in contexts(data, offsets))
            node = self.nodes[(three * size + two) * size + one]
            bits = self.bits.reshape(-1, len(self.langs))[node * size + self.symbols[data]]
            total[full] = np.add.reduceat(bits, offsets[full], axis=0, dtype=np.float64)
        return total


def _probabilities(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """PPM probabilities in some contexts, given those of the contexts one byte shorter."""
    n, seen = counts.sum(axis=1, keepdims=True), counts > 0
    kinds = seen.sum(axis=1, keepdims=True)
    left = np.where(seen, 0, shorter).sum(axis=1, keepdims=True)
    escape = np.where(left > 0, kinds, 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        mixed = np.where(seen, counts / (n + escape), escape / (n + escape) * shorter / left)
    return np.where(n > 0, mixed, shorter)


def build_model(langs: list[str], lang: np.ndarray, gram: np.ndarray, n: np.ndarray, max_contexts: int = MAX_CONTEXTS) -> LanguageModel:
    """A model from counts ``n`` of four-byte runs ``gram`` in the languages ``langs[lang]``."""
    parts = [(gram >> shift) & 255 for shift in (24, 16, 8, 0)]
    used = np.unique(np.concatenate([*parts, [_START]]))
    symbols = np.zeros(256, dtype=np.int32)
    symbols[used] = np.arange(1, len(used) + 1)
    size = len(used) + 1
    three, two, one, byte = (symbols[p].astype(np.int64) for p in parts)
    # Node 0 is the empty context; a longer one is kept if its shorter form is.
    nodes = np.zeros(size, dtype=np.int32), np.zeros(size**2, dtype=np.int32), np.zeros(size**3, dtype=np.int32)
    codes = one, two * size + one, (three * size + two) * size + one
    totals = [np.bincount(code, weights=n, minlength=size ** (i + 1)) for i, code in enumerate(codes)]
    weight = np.sort(np.concatenate([t[t > 0] for t in totals]))[::-1]
    least = weight[max_contexts] if len(weight) > max_contexts else 0
    depth = [np.flatnonzero(t > least) for t in totals]
    # A byte that is never seen shares its symbol with the others that aren't.
    table = [np.full((1, size, len(langs)), 1 / 256)]
    table[0][:, 0] = (256 - len(used)) / 256 or 1 / 256
    counts = np.zeros((1, size, len(langs)))
    np.add.at(counts, (0, byte, lang), n)
    table = [_probabilities(counts, table[0])]
    count = 1
    for i, kept in enumerate(depth):
        parent = nodes[i - 1][kept % size**i] if i else np.zeros(len(kept), dtype=np.int32)
        nodes[i][:] = np.tile(nodes[i - 1], size) if i else 0
        nodes[i][kept] = count + np.arange(len(kept))
        place = np.full(len(nodes[i]), -1)
        place[kept] = np.arange(len(kept))
        row = place[codes[i]]
        counts = np.zeros((len(kept), size, len(langs)))
        np.add.at(counts, (row[row >= 0], byte[row >= 0], lang[row >= 0]), n[row >= 0])
        table.append(_probabilities(counts, np.concatenate(table)[parent]))
        count += len(kept)
    return LanguageModel(langs, symbols, nodes[2], -np.log2(np.concatenate(table)).astype(np.float32))


def train(samples: DataFrame, per_language: int = TRAINING_TEXTS) -> LanguageModel | None:
    """A model from ``samples`` (``text, lang``); None if none of them has both.

    Of a language with more than ``per_language`` rows a share is taken, by a hash of the
    text, that gives about as many; equal texts count once.
    """
    samples = samples.select("text", "lang").where("text <> '' and lang is not null")
    sizes = {row["lang"]: row["count"] for row in samples.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.lit(0.0)
    for lang, rows in sizes.items():
        share = F.when(F.col("lang") == lang, F.lit(min(1.0, per_language / rows))).otherwise(share)
    chosen = samples.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30)).distinct()
    grams = arrow_map(chosen.select("lang", "text"), _gram_counts, ("lang", StringType()), ("gram", LONG), ("n", LONG))
    table = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    langs = sorted(sizes)
    order = {lang: i for i, lang in enumerate(langs)}
    lang = np.array([order[x] for x in table["lang"].to_pylist()])
    return build_model(langs, lang, table["gram"].to_numpy(), table["n"].to_numpy())


def identify(docs: DataFrame, model: LanguageModel | None, with_text: bool = False) -> DataFrame:
    """``doc_id, lang_pred, score, bits_per_byte`` for each row of ``docs`` (``doc_id, text``), ``with_text`` also ``text``.

    ``score`` is the predicted language's share of the likelihoods. A null text, one
    without letters, and every text without a model is ``und`` with score 0. Other columns
    are ignored.
    """
    text = [("text", StringType())] if with_text else []
    fields = id_field(docs), ("lang_pred", StringType()), ("score", DoubleType()), ("bits_per_byte", DoubleType()), *text
    if model is None:
        return docs.select(
            "doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("bits_per_byte"), *(n for n, _ in text)
        )
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        own = shared.value
        names = np.array([*own.langs, UNDETERMINED], dtype=object)
        for batch in batches:
            letters = batch.column(2).to_numpy(zero_copy_only=False)
            for low, high, data, offsets in text_blocks(batch.column(1)):
                bits = own.code_lengths(data, offsets)
                best, known = bits.argmin(axis=1), letters[low:high]
                least = bits.min(axis=1)
                score = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(low, high - low),
                        pa.array(names[np.where(known, best, len(own.langs))], pa.string()),
                        pa.array(np.where(known, score, 0.0)),
                        pa.array(least / np.maximum(np.diff(offsets), 1)),
                        *([batch.column(1).slice(low, high - low)] if with_text else []),
                    ],
                    [name for name, _ in fields],
                )

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return arrow_map(docs.select("doc_id", "text", letters.alias("letters")), predict, *fields)


def train_on_documents(docs: DataFrame) -> LanguageModel | None:
    """A model from the documents that are not held out."""
    return train(docs.where(~is_held_out(F.col("doc_id"))))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out from training."""
    docs = documents(spark, sf_dir, "doc_id", "text", "lang")
    found = identify(docs, train_on_documents(docs))
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "bits_per_byte")
