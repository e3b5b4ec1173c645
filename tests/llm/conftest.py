"""Small made-up texts for the training-data operators."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

#: Columns whose names operators use for their own results, to see that they don't clash.
CLASHING = ["n_tokens", "text_", "node", "key", "a", "b", "spans", "lang_pred", "group"]


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from ``(doc_id, text)`` rows, with further columns in the way."""

    def make(rows, **columns):
        names = [*columns, *CLASHING]
        schema = StructType(
            [StructField("doc_id", LongType()), StructField("text", StringType()), *(StructField(n, StringType()) for n in names)]
        )
        extra = [list(v) for v in columns.values()]
        data = [(i, t, *(v[n] for v in extra), *["x"] * len(CLASHING)) for n, (i, t) in enumerate(rows)]
        return spark.createDataFrame(data, schema)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Nulls, empty and blank texts, other scripts, control characters, one long word, repeats."""
    rng = random.Random(7)
    words = ["alpha", "Beta", "gamma,", "delta.", "été", "日本語", "ok", "x" * 40]
    long = " ".join(rng.choice(words) for _ in range(9_000))
    texts = [None, "", "   \n\t ", "one", "One two", "\x00\x1f a\x0bb\x0cc", "🙂 🙂 🙂", "z" * 70_000, long, long, long.upper(), "a b c d e f g h i j k " * 9]
    return texts


@pytest.fixture(scope="session")
def odd_rows(odd_texts):
    """The odd texts, then a row twice over and one without an id."""
    return [*enumerate(odd_texts), (3, "one"), (None, "two words")]
