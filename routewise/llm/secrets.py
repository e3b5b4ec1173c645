"""Find passwords, keys and tokens in texts.

Secrets with a tell-tale form are found by rule: an assignment to a name like ``password``,
an access key id, a long run of hexadecimal digits. Others look like nothing but noise.
Two Markov models over characters, one of random strings and one of ordinary identifiers,
score each long unbroken run of identifier characters; where the random model explains it
much better (by the log-likelihood ratio), the run is a secret as well.
"""

from __future__ import annotations

import base64
import hashlib
import re
from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from routewise.llm.common import LONG, arrow_map, documents, id_field, text_slices
from routewise.llm.words import split_words, word_mask

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")
MIN_VALUE, MIN_ACCESS_KEY = 6, 20
KINDS = ["assign", "access", "hex", "random"]

#: Least length of a run that the models judge, and the ratio (in nats) that makes it a secret.
MIN_RANDOM = 20
MIN_RATIO = 15.0
#: The models learn from the labelled strings in about this many documents.
TRAINING_DOCUMENTS = 20_000

_IDENTIFIER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_RUN_BYTES = ~word_mask(_IDENTIFIER)
_SYMBOL = np.zeros(256, dtype=np.int64)
_SYMBOL[list(_IDENTIFIER)] = np.arange(1, len(_IDENTIFIER) + 1)
SYMBOLS = len(_IDENTIFIER) + 1

SPAN = StructType([StructField("start", IntegerType()), StructField("end", IntegerType()), StructField("kind", StringType())])


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, end, kind number)`` of the secrets with a tell-tale form."""
    found = [(m.start(), m.end(), 0) for m in ASSIGNMENT.finditer(text) if m.end(2) - m.start(2) >= MIN_VALUE]
    found += [(m.start(), m.end(), 1) for m in ACCESS_KEY.finditer(text) if m.end() - m.start() >= MIN_ACCESS_KEY]
    return found + [(m.start(), m.end(), 2) for m in HEX_RUN.finditer(text)]


def _transitions(values: list[bytes]) -> np.ndarray:
    """Counts of character pairs; symbol 0 stands before the first character."""
    if not values:
        return np.zeros(SYMBOLS * SYMBOLS, dtype=np.int64)
    symbols = _SYMBOL[np.frombuffer(b" " + b" ".join(values), dtype=np.uint8)]
    keep = symbols[1:] > 0
    return np.bincount((symbols[:-1] * SYMBOLS + symbols[1:])[keep], minlength=SYMBOLS * SYMBOLS)


def _labelled(batches):
    """Labelled strings of some texts: values of secrets found by rule, and all other words.

    The texts' digests are samples of random strings, whatever secrets the texts hold.
    """
    for batch in batches:
        for _, texts in text_slices(batch.column(0)):
            values, labels = [], []
            for text in texts:
                rest, at = [], 0
                for start, end, kind in sorted(rule_spans(text)):
                    value = ASSIGNMENT.match(text, start)[2] if kind == 0 else text[start:end]
                    values.append(value)
                    labels.append(True)
                    rest.append(text[at:start])
                    at = max(at, end)
                rest.append(text[at:])
                digest = hashlib.sha256(text.encode()).digest()
                values += [" ".join(rest), base64.b64encode(digest).decode(), base64.urlsafe_b64encode(digest).decode()]
                labels += [False, True, True]
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.string()), pa.array(labels)], ["text", "secret"])


def _training_texts(docs: DataFrame, documents_used: int) -> DataFrame:
    """A share of the distinct texts of ``docs``, chosen by a hash of the text."""
    texts = docs.select("text").where("text <> ''")
    share = min(1.0, documents_used / max(1, texts.count()))
    return texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30))).distinct()


def labelled_strings(docs: DataFrame, documents_used: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``text, secret``: strings to train on, from about ``documents_used`` of ``docs``."""
    return arrow_map(_training_texts(docs, documents_used), _labelled, ("text", StringType()), ("secret", BooleanType()))


@dataclass
class RandomnessModel:
    """Log-likelihood ratio, random string against identifier, of each character after another."""

    ratio: np.ndarray

    def scores(self, data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The ratio of each run ``data[first:end]``."""
        symbols = _SYMBOL[data]
        after = np.concatenate(([0], symbols[:-1]))
        after[first] = 0
        sums = np.concatenate(([0.0], np.cumsum(self.ratio[after * SYMBOLS + symbols])))
        return sums[end] - sums[first]


def _pair_counts(batches):
    """How often each pair of characters occurs in secrets and in other strings."""
    for batch in batches:
        labels = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        counts = np.zeros((2, SYMBOLS * SYMBOLS), dtype=np.int64)
        for at, texts in text_slices(batch.column(0)):
            for label in (0, 1):
                own = [t.encode() for t, x in zip(texts, labels[at:]) if x == label]
                counts[label] += _transitions(own)
        label, pairs = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(label.astype(bool)), pa.array(pairs), pa.array(counts[label, pairs])], ["secret", "pair", "n"]
        )


def _model(strings: DataFrame, count_pairs) -> RandomnessModel:
    pairs = arrow_map(strings, count_pairs, ("secret", BooleanType()), ("pair", LONG), ("n", LONG))
    counts = np.zeros((2, SYMBOLS * SYMBOLS))
    for row in pairs.groupBy("secret", "pair").agg(F.sum("n").alias("n")).collect():  # at most two rows a pair
        counts[int(row["secret"]), row["pair"]] = row["n"]
    if not counts.any(axis=1).all():
        return RandomnessModel(np.zeros(SYMBOLS * SYMBOLS))
    logs = []
    for own in counts.reshape(2, SYMBOLS, SYMBOLS):
        # A character pair that was never seen falls back on how frequent the character is.
        alone = (own.sum(axis=0) + 1) / (own.sum() + SYMBOLS)
        logs.append(np.log((own + 5 * alone) / (own.sum(axis=1, keepdims=True) + 5)))
    return RandomnessModel((logs[1] - logs[0]).ravel())


def train(samples: DataFrame) -> RandomnessModel:
    """A model from ``samples`` (``text, secret``); a text can hold several words.

    Without samples of both kinds the ratio is 0 everywhere and finds nothing.
    """
    return _model(samples.select("text", "secret").where("text is not null and secret is not null"), _pair_counts)


def train_on_documents(docs: DataFrame, documents_used: int = TRAINING_DOCUMENTS) -> RandomnessModel:
    """A model from the labelled strings in ``docs``, which are counted in the task that labels them."""
    return _model(_training_texts(docs, documents_used), lambda batches: _pair_counts(_labelled(batches)))


def _random_spans(model: RandomnessModel, texts: list[str]) -> list[list[tuple[int, int, int]]]:
    """Runs of identifier characters that the model takes for random, in each text."""
    parts = [t.encode() for t in texts]
    data = np.frombuffer(b"".join(parts), dtype=np.uint8)
    offsets = np.concatenate(([0], np.cumsum([len(p) for p in parts]))).astype(np.int64)
    runs = split_words(data, offsets, _RUN_BYTES)
    long = np.flatnonzero(runs.end - runs.first >= MIN_RANDOM)
    long = long[model.scores(data, runs.first[long], runs.end[long]) >= MIN_RATIO]
    first, end = runs.first[long], runs.end[long]
    own = np.searchsorted(offsets, first, side="right") - 1
    characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    start = characters[first] - characters[offsets[own]]
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for text, a, length in zip(own.tolist(), start.tolist(), (end - first).tolist()):
        found[text].append((a, a + length, 3))
    return found


def _apart(spans: list[tuple[int, int, int]], known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The ``spans`` that touch none of the ``known`` ones."""
    if not spans or not known:
        return spans
    known = sorted(known)
    starts, reach = [k[0] for k in known], list(accumulate((k[1] for k in known), max))
    before = [bisect_left(starts, end) for _, end, _ in spans]
    return [s for s, n in zip(spans, before) if not n or reach[n - 1] <= s[0]]


def secret_spans(model: RandomnessModel, texts: list[str]) -> list[list[tuple[int, int, int]]]:
    """``(start, end, kind number)`` of all secrets in each text, by start and then kind."""
    found = []
    for text, random in zip(texts, _random_spans(model, texts)):
        known = rule_spans(text)
        found.append(sorted(known + _apart(random, known), key=lambda s: (s[0], s[2])))
    return found


def find_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """``doc_id, text, secrets`` for each row of ``docs`` (``doc_id, text``).

    ``secrets`` are ``start, end, kind`` in characters, by start and then kind. A run that
    only looks random is left out where it touches a secret found by rule. A null text has
    none; repeated rows give repeated results; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def find(batches):
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                secrets = [[{"start": a, "end": b, "kind": KINDS[k]} for a, b, k in own] for own in secret_spans(shared.value, texts)]
                part = batch.slice(at, len(texts))
                kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(secrets, kind)], ["doc_id", "text", "secrets"])

    return arrow_map(docs.select("doc_id", "text"), find, id_field(docs), ("text", StringType()), ("secrets", ArrayType(SPAN)))


def masked(text: str, spans: list[tuple[int, int, int]], mask: str) -> str:
    """``text`` with ``mask`` for each of ``spans``, which are sorted; overlapping ones go as one."""
    parts, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_secrets(docs: DataFrame, model: RandomnessModel, mask: str = "[secret]") -> DataFrame:
    """``doc_id, text`` for each row of ``docs``, with ``mask`` in place of each secret; a null text stays null."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def clean(batches):
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                part = batch.slice(at, len(texts))
                known = part.column(1).is_valid().to_pylist()
                clean = [masked(t, own, mask) if k else None for t, own, k in zip(texts, secret_spans(shared.value, texts), known)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(clean, pa.string())], ["doc_id", "text"])

    return arrow_map(docs.select("doc_id", "text"), clean, id_field(docs), ("text", StringType()))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of secrets of each kind in every document, and where they are."""
    docs = documents(spark, sf_dir)
    found = find_secrets(docs, train_on_documents(docs))

    def of(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(secrets):
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    by_rule = F.filter("secrets", lambda s: s["kind"] != KINDS[3])
    return found.select(
        "doc_id", *map(of, KINDS[:3]), F.sha2(listed(by_rule), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"), of(KINDS[3])
    )
