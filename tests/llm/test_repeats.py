"""Repeated passages, near duplicates and benchmark text against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from routewise.llm import benchmark_overlap, components, repeated_spans, shingle_join


def words_of(text):
    return (text or "").encode().split()


@pytest.fixture(scope="module")
def copied_rows(odd_rows):
    """Random texts, copies with a few changed words, and passages that several texts share."""
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(300)}"
    rows, passage = list(odd_rows), [word() for _ in range(60)]
    for i in range(100, 160):
        text = [word() for _ in range(rng.choice((8, 60, 300)))]
        if i % 4 == 0:
            at = rng.randrange(len(text))
            text[at:at] = passage[: rng.choice((34, 35, 60))]
        rows.append((i, " ".join(text)))
        for copy in range(rng.choice((0, 0, 1, 4))):
            for _ in range(1 + len(text) // 60):
                text[rng.randrange(len(text))] = word()
            rows.append((1000 + 10 * i + copy, "\n".join(text).upper() if copy == 2 else " ".join(text)))
    return rows


@pytest.mark.parametrize("window,kmer", [(35, 8), (3, 2), (1, 1)])
def test_repeated_windows_are_cut(make_docs, copied_rows, window, kmer):
    counts = Counter(tuple(w[i : i + window]) for w in map(words_of, dict(enumerate(t for _, t in copied_rows)).values()) for i in range(len(w) - window + 1))
    want = []
    for doc, text in copied_rows:
        words = words_of(text)
        gone = {i + j for i in range(len(words) - window + 1) if counts[tuple(words[i : i + window])] > 1 for j in range(window)}
        want.append((doc, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    got = repeated_spans.without_repeats(make_docs(copied_rows).repartition(5), window, kmer).collect()
    assert Counter(map(tuple, got)) == Counter(want)


def shingles(text):
    words = [re.sub(rb"[A-Z]+", lambda m: m[0].lower(), w) for w in words_of(text)]
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_near_duplicate_groups(make_docs, copied_rows, monkeypatch):
    rows = list(dict(copied_rows).items())
    sets = {i: shingles(t) for i, t in rows if i is not None}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    want = {(i, len(s), group[i]) for i, s in sets.items()} | {(None, len(shingles(dict(rows)[None])), None)}
    assert set(map(tuple, shingle_join.near_duplicate_groups(make_docs(rows)).collect())) == want
    assert sum(i != g for i, g in group.items()) > 20
    # Families and shards that are split into blocks give the same groups.
    monkeypatch.setattr(shingle_join, "BLOCK_ROWS", 3)
    assert set(map(tuple, shingle_join.near_duplicate_groups(make_docs(rows)).collect())) == want


def test_less_similar_pairs_share_a_band():
    """Enough bands for pairs far below the usual similarity: 3,000 pairs with a third in common."""
    rng = np.random.default_rng(4)
    pairs = rng.integers(0, 2**63, (3000, 90)).astype(np.uint64)
    sets = np.stack((pairs[:, :60], pairs[:, 30:]), axis=1).reshape(-1)
    keys = shingle_join.band_keys(sets, np.arange(0, len(sets), 60), shingle_join.band_count(33)).reshape(3000, 2, -1)
    assert (keys[:, 0] == keys[:, 1]).any(axis=1).all()
    assert shingle_join.band_count(75) == 46


def test_many_near_copies_need_few_comparisons(monkeypatch):
    """Copies of one text are joined through it; texts that only a chain links are found as well."""
    rng = np.random.default_rng(6)
    shared = rng.integers(0, 2**63, 200).astype(np.uint64)
    sets = [np.sort(np.append(shared[rng.permutation(200)[:196]], rng.integers(0, 2**63, 4).astype(np.uint64))) for _ in range(3000)]
    line = rng.integers(0, 2**63, 400).astype(np.uint64)
    sets += [np.sort(line[at : at + 100]) for at in range(0, 300, 10)]
    compared = []
    monkeypatch.setattr(shingle_join, "may_link", lambda o, a, b, s, check=shingle_join.may_link: compared.append(np.size(o)) or check(o, a, b, s))
    label = shingle_join.set_components(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), 75)
    assert label.tolist() == [0] * 3000 + [3000] * 30
    assert sum(compared) < 500_000


def test_tree_drops_no_linked_pair():
    """Every pair over the bound comes out of the tree, and no other."""
    rng = np.random.default_rng(5)
    centre = rng.integers(0, 12, (12, shingle_join.GROUPS))
    counts = np.maximum(centre[rng.integers(0, 12, 400)] + rng.integers(-1, 2, (400, shingle_join.GROUPS)), 0).astype(np.uint16)
    sizes = counts.sum(axis=1).astype(np.int64)
    got = {tuple(sorted(p)) for a, b in shingle_join.CountTree(counts, sizes, 75).pairs() for p in zip(a.tolist(), b.tolist())}
    overlap = np.minimum(counts[:, None], counts[None]).sum(axis=2)
    fits = 100 * overlap >= 75 * (sizes[:, None] + sizes[None] - overlap)
    assert got == {(a, b) for a, b in np.argwhere(fits).tolist() if a < b}
    assert 400 < len(got) < 40_000


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(50)] + [(200, i) for i in range(100, 130)] + [(7, 7), (None, 3), (300, 301), (300, 301)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {i: 0 for i in range(51)} | {i: 100 for i in [*range(100, 130), 200]} | {300: 300, 301: 300}
    assert found == want


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("block_bytes", [benchmark_overlap.BLOCK_BYTES, 100])
def test_benchmark_passages(spark, make_docs, copied_rows, monkeypatch, block_bytes):
    monkeypatch.setattr(benchmark_overlap, "BLOCK_BYTES", block_bytes)
    texts = [t for _, t in copied_rows if t]
    items = [(1, "w1 w2"), (2, None), (3, " ?! "), (4, texts[20][:300]), (5, texts[30].upper()[5:400]), (5, "Beta gamma"), (None, "w3"), (10, "w1 w2")]
    windows = {}
    for item, text in items:
        words = WORD.findall(lowered(text))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).update([str(item)] if item else [])
    found = benchmark_overlap.find_benchmark(make_docs(copied_rows), spark.createDataFrame(items, "item_id int, text string")).collect()
    assert len(found) == len(copied_rows)
    for row in found:
        words, hit, names = WORD.findall(lowered(row.text)), set(), set()
        for size in set(map(len, windows)):
            for i in range(len(words) - size + 1):
                if (own := windows.get(tuple(words[i : i + size]))) is not None:
                    hit.update(range(i, i + size))
                    names |= own
        assert {i for r in row.hits for i in range(r.start, r.end)} == hit
        assert (row.n_words, row.items) == (len(words), sorted(names))
        passages = [WORD.findall(lowered(row.text[p.start : p.end])) for p in row.passages]
        assert passages == [words[r.start : r.end] for r in row.hits]
    assert sum(bool(r.hits) for r in found) > 3
