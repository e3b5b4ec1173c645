"""Runs of repeated words against a search of all periods and places."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np

from routewise.llm.periodic_runs import collapse_runs, find_runs, run_report


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - at + period >= max(6, 4 * period):
                found.setdefault((at, end - at + period), period)
            at = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_report(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = plain_runs(words)
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    top = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
    return (
        len(runs),
        *(top or (None, None, None)),
        1000 * top[1] // top[2] if top else None,
        hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest(),
        hashlib.sha256(" ".join(w for i, w in enumerate(words) if i not in dropped).encode()).hexdigest(),
    )


def looping_words(rng):
    """Random words in which loops start, end, overlap and break."""
    words = []
    while len(words) < rng.choice((5, 40, 300, 900)):
        source = [rng.choice("abc") if rng.random() < 0.5 else str(rng.random()) for _ in range(rng.choice((1, 2, 5, 9, 16, 17, 31, 33, 64, 100)))]
        length = int(len(source) * rng.choice((1, 2, 3.9, 4, 4.1, 7)))
        words += [source[i % len(source)] for i in range(length)]
        if rng.random() < 0.3:
            words += words[-rng.randint(1, 60) :]
    return words


def test_runs_equal_a_search_of_all_periods():
    rng = random.Random(3)
    for _ in range(300):
        texts = [looping_words(rng) for _ in range(rng.randint(1, 3))]
        joined = [w for i, t in enumerate(texts) for w in (*t, ("end", i))]
        _, numbers = np.unique([repr(w) for w in joined], return_inverse=True)
        want, at = [], 0
        for text in texts:
            want += [(start + at, length, period) for start, length, period in plain_runs(text)]
            at += len(text) + 1
        assert list(map(tuple, find_runs(numbers, max(map(len, texts))))) == want


def test_report_on_odd_texts(make_docs, odd_rows):
    rng = random.Random(4)
    short = [(i, t) for i, t in odd_rows if len(t or "") < 1_000 or " " not in t]
    rows = [*short, *((100 + i, rng.choice((" ", "\n\t ")).join(looping_words(rng))) for i in range(60))]
    got = run_report(make_docs(rows)).collect()
    assert Counter(map(tuple, got)) == Counter((i, *plain_report(t)) for i, t in rows)


def test_one_round_of_a_long_loop_is_kept(make_docs):
    """A passage of 700 words that comes round 300 times in one text."""
    passage = [f"w{i}" for i in range(700)]
    text = " ".join(["start", *passage * 300, "end"])
    row = collapse_runs(make_docs([(1, text)])).first()
    assert [tuple(r) for r in row.runs] == [(1, 210_000, 700)]
    assert row.collapsed == " ".join(["start", *passage, "end"])


def test_no_texts(make_docs):
    assert run_report(make_docs([])).count() == 0
