"""Quality rules for documents: repetition, and how a public tokeniser copes with the text.

Fluent text has a typical tokeniser fertility: so many characters per token, few characters
that the vocabulary lacks and must spell in bytes, and tokens of a typical variety. Typical
depends on the language and on the length, since short texts vary more and repeat fewer tokens.
So the bands are set for each language and length from the quartiles over all such documents;
a document outside a band is rejected.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from routewise.llm.common import LONG, arrow_map, by_range, documents, id_field, staged, tokenizer_path
from routewise.llm.words import SPACES, mixed, split_words, text_blocks, word_mask

MIN_WORDS, REPEAT_WINDOW, MAX_REPEAT_PERCENT = 10, 5, 20
SYMBOLS = b"#*$%&|<>"
FERTILITY = ["chars_per_token", "byte_share", "entropy_ratio"]
#: A band reaches this many times the distance from the median to the quartile beyond it,
#: and at least this far. Of the widths tried on labelled documents, this one misjudged the fewest:
#: it rejected 152 of 202 bad and 22 of 2,210 good ones, and 75 of 99 and 12 of 1,120 held-out ones.
BAND_WIDTH = 5.0
BAND_FLOOR = {"chars_per_token": 0.05, "byte_share": 0.02, "entropy_ratio": 0.02}
#: With fewer documents of about its length, a document is held against all of its language.
BAND_DOCUMENTS = 30
#: Standard error of such a distance, as a share of it and times the root of the number of documents
#: (for normally distributed measures). Bands of few documents are wider by it.
QUARTILE_ERROR = 1.8

_WORD_BYTES, _LINE_BYTES, _SYMBOL_BYTES = word_mask(SPACES), word_mask(b"\n"), ~word_mask(SYMBOLS)
BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _again(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, whether its hash occurs more than once in its text, and whether it did before."""
    key = mixed(hashes ^ mixed(text.astype(np.uint64) + np.uint64(1)))
    _, first, group, counts = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(key), dtype=bool)
    later[first] = False
    return counts[group] > 1, later


def repetition_measures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The ``BASE`` measures, one row each, of some texts."""
    n = len(offsets) - 1
    words = split_words(data, offsets, _WORD_BYTES)
    letters = _WORD_BYTES[data] & ((data & 0xC0) != 0x80)
    lines = split_words(data, offsets, _LINE_BYTES)
    filled = np.searchsorted(words.first, lines.end) > np.searchsorted(words.first, lines.first)
    line_text = np.repeat(np.arange(n), lines.counts())[filled]
    _, later = _again(lines.hashes[filled], line_text)
    starts = words.run_starts(REPEAT_WINDOW)
    repeated, _ = _again(words.run_hashes(starts, starts + REPEAT_WINDOW), np.searchsorted(words.bounds, starts, side="right"))
    cover = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(cover, starts[repeated], 1)
    np.add.at(cover, starts[repeated] + REPEAT_WINDOW, -1)
    return np.stack(
        [
            words.counts(),
            by_range(letters, offsets),
            by_range(_SYMBOL_BYTES[data], offsets),
            np.bincount(line_text[later], minlength=n),
            by_range(np.cumsum(cover[:-1]) > 0, words.bounds),
        ]
    )


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> tuple[sentencepiece.SentencePieceProcessor, np.ndarray]:
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return model, np.array([model.is_byte(i) or model.is_unknown(i) for i in range(model.get_piece_size())])


def _fertility(model: sentencepiece.SentencePieceProcessor, is_byte: np.ndarray, texts: list[str]) -> np.ndarray:
    """The ``FERTILITY`` measures of each text; 0 for an empty one.

    The entropy of the tokens is given as a share of the most that so many tokens can have.
    """
    out = np.zeros((3, len(texts)))
    for i, ids in enumerate(model.encode(texts, num_threads=1)):
        if ids:
            counts = np.bincount(ids, minlength=len(is_byte))
            share = counts[counts > 0] / len(ids)
            entropy = -(share * np.log2(share)).sum() / np.log2(max(2, len(ids)))
            out[:, i] = len(texts[i]) / len(ids), counts[is_byte].sum() / len(ids), entropy
    return out


def measure(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id, lang`` and the repetition and fertility measures of each row of ``docs``."""

    def find(batches):
        tokenizer, is_byte = _tokenizer(model)
        for batch in batches:
            texts = batch.column(2).fill_null("")
            for low, high, data, offsets in text_blocks(texts):
                counts = repetition_measures(data, offsets)
                fertility = _fertility(tokenizer, is_byte, texts.slice(low, high - low).to_pylist())
                part = batch.slice(low, high - low)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), *(pa.array(c.astype(np.int64)) for c in counts), *map(pa.array, fertility)],
                    ["doc_id", "lang", *BASE, *FERTILITY],
                )

    fields = id_field(docs), ("lang", StringType()), *((c, LONG) for c in BASE), *((c, DoubleType()) for c in FERTILITY)
    return arrow_map(docs.select("doc_id", F.col("lang").cast("string"), "text"), find, *fields)


def judge(docs: DataFrame, model: str, width: float = BAND_WIDTH) -> DataFrame:
    """Measures of each row of ``docs`` (``doc_id, lang, text``) with ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than ``MIN_WORDS`` words or with over
    ``MAX_REPEAT_PERCENT`` in a hundred inside repeated windows. Of the others, those
    within the bands of their language and length (in doublings of the number of words) are
    kept; documents without a language have bands of their own. A null text has no words.
    Other columns are ignored.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    measured = staged(measure(docs, model).withColumn("base_failed", failed), "quality-measures")
    band_lang, length = F.coalesce("lang", F.lit("")), F.floor(F.log2("n_words"))
    quartiles = F.struct(*(F.percentile_approx(c, [0.25, 0.5, 0.75]).alias(c) for c in FERTILITY))
    typical = measured.where(~F.col("base_failed")).select(band_lang.alias("band_lang"), length.alias("length"), *FERTILITY)
    bands = typical.rollup("band_lang", "length").agg(F.count("*").alias("n"), quartiles.alias("band"))
    bands = staged(bands, "quality-bands")  # read back, its size is known and lets Spark broadcast it
    near = bands.where(F.col("length").isNotNull() & (F.col("n") >= BAND_DOCUMENTS)).select("band_lang", "length", F.struct("n", "band.*").alias("near"))
    every = bands.where("length is null and band_lang is not null").select(F.col("band_lang").alias("every_lang"), F.struct("n", "band.*").alias("every"))
    joined = measured.join(near, (band_lang == F.col("band_lang")) & (length == F.col("length")), "left")
    joined = joined.join(every, band_lang == F.col("every_lang"), "left")
    band = F.coalesce("near", "every")
    reach, inside = width * (1 + QUARTILE_ERROR / F.sqrt(band["n"])), F.lit(True)
    for name in FERTILITY:
        low, middle, high = (band[name][i] for i in range(3))
        below = F.greatest(reach * (middle - low), F.lit(BAND_FLOOR[name]))
        above = F.greatest(reach * (high - middle), F.lit(BAND_FLOOR[name]))
        inside &= F.col(name).between(middle - below, middle + above)
    kept = ~F.col("base_failed") & F.coalesce(inside, F.lit(True))
    return joined.select("doc_id", *BASE, "base_failed", kept.alias("kept"), *FERTILITY)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge(documents(spark, sf_dir, "doc_id", "lang", "text"), tokenizer_path("piece_bpe_32k.model"))
