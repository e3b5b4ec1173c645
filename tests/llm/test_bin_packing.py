"""Packing without cuts: the ids against the library, the plan against an exhaustive search."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from functools import lru_cache
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from routewise.llm.bin_packing import best_fit, pack_whole, plan_sequences, reduce_by_dominance
from routewise.llm.common import tokenizer_path


def fewest_sequences(sizes, window):
    @lru_cache(maxsize=None)
    def fewest(left):
        if not left:
            return 0
        first, rest = left[0], left[1:]
        best = len(left)
        seen = set()

        def fill(start, room, kept):
            nonlocal best
            if kept not in seen:
                seen.add(kept)
                best = min(best, 1 + fewest(kept))
                for i, x in enumerate(kept):
                    if x <= room:
                        fill(i, room - x, kept[:i] + kept[i + 1 :])

        fill(0, window - first, rest)
        return best

    return fewest(tuple(sorted(sizes, reverse=True)))


def test_fixed_combinations_cost_no_sequence():
    rng, fixed = random.Random(6), 0
    for _ in range(400):
        window = rng.choice((10, 17, 30))
        low = rng.choice((1, window // 5, window // 4))
        sizes = [rng.randint(max(1, low), window) for _ in range(rng.randint(1, 9))]
        left = [0] * (window + 1)
        for x in sizes:
            left[x] += 1
        plans = reduce_by_dominance(left, window)
        rest = [x for x, n in enumerate(left) for _ in range(n)]
        assert sum(p.sequences for p in plans) + fewest_sequences(rest, window) == fewest_sequences(sizes, window)
        fixed += len(sizes) - len(rest)
    assert fixed > 800


def test_best_fit_equals_placing_piece_by_piece():
    rng = random.Random(7)
    for _ in range(200):
        window = rng.choice((20, 64))
        left = [0] + [rng.choice((0, 0, 1, 2, 9)) for _ in range(window)]
        rooms = []
        for size in range(window, 0, -1):
            for _ in range(left[size]):
                fitting = [r for r in rooms if r >= size]
                if fitting:
                    rooms.remove(min(fitting))
                rooms.append(min(fitting, default=window) - size)
        plans = best_fit(left, window)
        assert sorted(window - sum(x * n for x, n in p.pieces.items()) for p in plans for _ in range(p.sequences)) == sorted(rooms)


def test_plans_for_a_large_collection_are_small():
    rng = np.random.default_rng(8)
    lengths = np.minimum(2048, rng.lognormal(5.5, 1.1, 2_000_000).astype(int) + 1)
    counts = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True))))
    plans = plan_sequences(counts, 2048)
    total = sum(size * n for size, n in counts.items())
    assert sum(p.sequences for p in plans) <= 1.0001 * total / 2048
    assert len(plans) < 10_000
    packed = Counter()
    for plan in plans:
        for size, n in plan.pieces.items():
            packed[size] += n * plan.sequences
    assert packed == Counter(counts)


@pytest.mark.parametrize("window", [64, 2048])
def test_documents_are_packed_whole(make_docs, odd_rows, window):
    path = tokenizer_path("word_bpe_49k.json")
    marks = "a b c ́d é\x85f\x1cg I'Ll ΣΑΣ ΣΑΣ. ǅ <|endoftext|>x <|startoftext|> 12 34"
    rows = [*odd_rows, (90, marks), *((100 + i, "some words " * (i % 50)) for i in range(300))]
    tokenizer = Tokenizer.from_file(path)
    want = Counter()
    for i, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        for n, start in enumerate(range(0, len(ids), window)):
            own = ids[start : start + window]
            want[i, n, start, len(own), crc32(own.tobytes())] += 1
    got = pack_whole(make_docs(rows), path, window).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == want
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for sequence in sequences.values():
        at = 0
        for offset, length in sorted(sequence):
            assert offset == at
            at += length
        assert at <= window


def test_no_documents(make_docs):
    assert pack_whole(make_docs([]), tokenizer_path("word_bpe_49k.json")).count() == 0
