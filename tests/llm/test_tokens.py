"""Token counts, quality measures and packing against the tokeniser libraries."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from routewise.llm import packing, quality, token_counts
from routewise.llm.common import tokenizer_path


@pytest.fixture(scope="module")
def pieces():
    return tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def byte_bpe():
    return tokenizer_path("byte_bpe_50k.json")


def test_counts_equal_those_of_whole_texts(make_docs, odd_rows, pieces):
    model = sentencepiece.SentencePieceProcessor(model_file=pieces)
    got = token_counts.count_tokens(make_docs(odd_rows), pieces, chunk=500, overlap=4).collect()
    want = [(i, len((t or "").encode()), len(model.encode(t or ""))) for i, t in odd_rows]
    assert Counter(map(tuple, got)) == Counter(want)


def test_overlap_widens_where_alignment_fails(pieces):
    counter = token_counts.ChunkedCounter(pieces, chunk=50, overlap=1)
    text = "a" * 700 + " internationalisation" * 30 + " " * 200 + "b"
    assert counter.counts([text]) == [len(counter.model.encode(text))]
    assert counter.widened


def test_no_documents(make_docs, pieces, byte_bpe):
    none = make_docs([])
    assert token_counts.count_tokens(none, pieces).count() == 0
    assert packing.pack(none, byte_bpe).count() == 0
    assert quality.judge(make_docs([], lang=[]), pieces).count() == 0


def test_every_id_is_packed_once_without_padding(make_docs, odd_rows, byte_bpe):
    rows = [*odd_rows, (90, "made up <|endoftext|> marker")]
    tokenizer = Tokenizer.from_file(byte_bpe)
    pieces = [r.asDict() for r in packing.pack(make_docs(rows), byte_bpe, window=64).collect()]
    ids = [(i, np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], dtype="<u4")) for i, t in rows]
    by_doc = defaultdict(Counter)
    for piece in pieces:
        by_doc[piece["doc_id"]][piece["start"], piece["length"], piece["ids_crc32"], piece["doc_tokens"]] += 1
    for doc, own in by_doc.items():
        texts = [x for i, x in ids if i == doc]
        assert sum(length * n for (_, length, _, _), n in own.items()) == sum(map(len, texts))
        for start, length, checksum, tokens in own:
            assert any(len(x) == tokens and crc32(x[start : start + length].tobytes()) == checksum for x in texts)
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece["sequence_id"]].append((piece["offset"], piece["length"]))
    for sequence in sequences.values():
        at = 0
        for offset, length in sorted(sequence):
            assert offset == at
            at += length
        assert at <= 64 and at & (at - 1) == 0


def test_a_long_run_of_spaces_is_packed(make_docs, byte_bpe):
    pieces = packing.pack(make_docs([(1, "a" + " " * 2_000_000 + "b"), (2, "c")]), byte_bpe).collect()
    assert sum(p.length for p in pieces if p.doc_id == 1) == 2_000_002
    assert {p.doc_tokens for p in pieces if p.doc_id == 1} == {2_000_002}


def test_neighbours_share_words():
    """Two topics: a window is filled from the topic of its seed."""
    rng = np.random.default_rng(1)
    texts = [rng.integers(100 * (i % 2), 100 * (i % 2) + 50, 16).astype(np.uint16) for i in range(40)]
    shard = packing.Shard(texts, np.ones(200), 16.0)
    for sequence in shard.windows(64):
        assert len({text % 2 for text, _, _ in sequence}) == 1


def test_quality_measures_against_plain_counts(make_docs, odd_rows, pieces):
    extra = [(50, "# a\n# a\nb | <c>\n\n \n" * 3), (51, "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 w11 w12")]
    rows = [*odd_rows, *extra]
    got = quality.judge(make_docs(rows, lang=[None] * len(rows)), pieces).select("doc_id", *quality.BASE, "base_failed").collect()
    assert Counter(map(tuple, got)) == Counter((i, *plain_measures(t or "")) for i, t in rows)


def plain_measures(text):
    spaces = " \t\n\v\f\r"
    words = "".join(" " if c in spaces else c for c in text).split(" ")
    words = [w for w in words if w]
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if line.strip(spaces)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated), failed


def test_text_that_the_vocabulary_lacks_is_rejected(make_docs, pieces):
    rng, words = random.Random(8), "the door of a house in town was open and nobody could say who had left it so late at night".split()
    usual = [(i, " ".join(rng.choices(words, k=40))) for i in range(60)]
    noise = (99, " ".join(chr(0x12000 + 7 * i) * 2 + chr(0x13000 + 5 * i) for i in range(40)))
    rows = [*usual, noise]
    kept = {r.doc_id: r.kept for r in quality.judge(make_docs(rows, lang=["en"] * len(rows)), pieces).collect()}
    assert not kept.pop(99)
    assert all(kept.values())


def test_symbols_between_words_are_rejected(make_docs, pieces):
    """Junk made up of ordinary words, which the vocabulary has, is still far from fluent text."""
    rng, words = random.Random(9), "the door of a house in town was open and nobody could say who had left it so late at night".split()
    usual = [" ".join(rng.choices(words, k=rng.choice((40, 300)))) for _ in range(120)]
    junk = [" ".join(w + rng.choice(("***", "%%%", "$$$")) for w in rng.choices(words, k=k)) for k in (40, 300)]
    rows = [*enumerate(usual), *enumerate(junk, 900)]
    kept = {r.doc_id: r.kept for r in quality.judge(make_docs(rows, lang=["en"] * len(rows)), pieces).collect()}
    assert not kept.pop(900) and not kept.pop(901)
    assert sum(kept.values()) >= 118
