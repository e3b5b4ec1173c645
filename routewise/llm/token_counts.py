"""Exact token counts of whole texts, huge ones encoded in overlapping chunks.

A SentencePiece BPE model only ever joins characters that stand side by side in
some piece of its vocabulary. Between two characters that no piece has side by
side, nothing on one side can change the tokens of the other: such a place is a
stable boundary. A long text is encoded chunk by chunk; each chunk starts a little
before the last boundary, its tokens are aligned there by their offsets, and the
counts are spliced. If the alignment or the next boundary is missing, the overlap
or the chunk is widened, at worst to the whole text, so the count is always the
one that the library gives for the whole text.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.llm.common import LONG, arrow_map, documents, id_field, text_slices, tokenizer_path

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
CONTEXT_TOKENS = 4_096


class ChunkedCounter:
    """Counts the tokens of texts of any length with one SentencePiece model."""

    def __init__(self, path: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.chunk, self.overlap = chunk, overlap
        self.widened = 0
        pieces = range(self.model.get_piece_size())
        self.joined: set[str] = set()
        # Characters per token. A character spelled in bytes counts with its first byte.
        self.lengths = np.zeros(len(pieces), dtype=np.int64)
        for i in pieces:
            if self.model.is_byte(i):
                value = int(self.model.id_to_piece(i)[3:-1], 16)
                self.lengths[i] = not 0x80 <= value < 0xC0
            elif not self.model.is_control(i) and not self.model.is_unknown(i):
                piece = self.model.id_to_piece(i).replace("▁", " ")
                self.lengths[i] = len(piece)
                self.joined.update(map("".join, zip(piece, piece[1:])))

    def counts(self, texts: list[str]) -> list[int]:
        short = [t if len(t) <= self.chunk else "" for t in texts]
        found = self.model.encode(short, num_threads=1)
        return [len(ids) if len(t) <= self.chunk else self.long_count(t) for t, ids in zip(texts, found)]

    def last_boundary(self, text: str, low: int, high: int) -> int | None:
        """The last stable boundary in ``low < i < high``."""
        return next((i for i in range(high - 1, low, -1) if text[i - 1 : i + 1] not in self.joined), None)

    def long_count(self, text: str) -> int:
        total, done = 0, 0
        chunk, overlap = self.chunk, self.overlap
        while True:
            start, end = max(0, done - overlap), min(len(text), done + chunk)
            splice = end if end == len(text) else self.last_boundary(text, done, end)
            if splice is not None:
                ids = np.asarray(self.model.encode(text[start:end]), dtype=np.int64)
                # The model puts a space before what it encodes, hence the 1.
                ends = np.cumsum(self.lengths[ids]) + start - 1
                first = int(np.searchsorted(ends, done, side="right")) if done else 0
                last = len(ids) if end == len(text) else int(np.searchsorted(ends, splice, side="right"))
                aligned = (not done or first and ends[first - 1] == done) and (end == len(text) or ends[last - 1] == splice)
                if aligned:
                    total += last - first
                    if end == len(text):
                        return total
                    done, chunk, overlap = splice, self.chunk, self.overlap
                    continue
                if not start:
                    return len(self.model.encode(text))
                overlap *= 2
            else:
                chunk *= 2
            self.widened += 1


@lru_cache(maxsize=2)
def _counter(path: str, chunk: int, overlap: int) -> ChunkedCounter:
    return ChunkedCounter(path, chunk, overlap)


def count_tokens(
    docs: DataFrame, model: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS
) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for each row of ``docs`` (``doc_id, text``).

    Begin, end and other added tokens are not counted. A null text counts as empty;
    repeated rows give repeated results; other columns are ignored.
    """

    def count(batches):
        counter = _counter(model, chunk, overlap)
        for batch in batches:
            for at, texts in text_slices(batch.column(2)):
                part = batch.slice(at, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(counter.counts(texts), pa.int64())],
                    ["doc_id", "n_bytes", "n_tokens"],
                )

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return arrow_map(docs.select("doc_id", n_bytes, "text"), count, id_field(docs), ("n_bytes", LONG), ("n_tokens", LONG))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, and whether it is too long for a context of 4,096 tokens."""
    counts = count_tokens(documents(spark, sf_dir), tokenizer_path("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
