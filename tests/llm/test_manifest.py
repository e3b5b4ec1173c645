"""The manifest against a tree built node by node."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from routewise.llm.manifest import check_copies


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*fields):
    return digest(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def plain_tree(leaves):
    """The root, and for each leaf what stands left and right on each level."""
    paths, place, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for path, i in zip(paths, place):
            run = i // 16 * 16
            path.append(("".join(level[run:i]), "".join(level[i + 1 : run + 16])))
        level = [digest(*level[i : i + 16]) for i in range(0, len(level), 16)]
        place = [i // 16 for i in place]
    return level[0], paths


def plain_check(rows):
    """Expected results for ``(doc_id, source, lang, n_chars, text, copied_text)`` rows."""
    groups = {}
    for row in rows:
        leaf, copied = plain_leaf(*row[:5]), plain_leaf(*row[:4], row[5])
        groups.setdefault(row[1], []).append(((row[0] is not None, row[0] or 0), leaf, copied, row[0]))
    sources = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([r[1] for r in sorted(groups[s])]) for s in sources}
    root, above = plain_tree([trees[s][0] for s in sources]) if rows else (None, [])
    results = []
    for source, upper in zip(sources, above):
        subroot, paths = trees[source]
        for (_, leaf, node, doc), path in zip(sorted(groups[source]), paths):
            for left, right in path + upper:
                node = digest(left, node, right)
            results.append((doc, leaf, subroot, root, digest(*(x for level in path + upper for x in level)), node, node == root))
    return results


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, copied_text string, leaf string, path string, size int, `group` string"


@pytest.mark.parametrize("sizes", [{}, {"a": 1}, {"a": 16, "b": 17}, {None: 1, "": 3, "big": 5_000, "é": 257, "z": 256} | {f"s{i}": 2 for i in range(300)}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rng, rows = random.Random(5), []
    for source, n in sizes.items():
        for _ in range(n):
            text = rng.choice((None, "", "Some text", "été 日本", f"text {rng.random()}"))
            copied = text.lower() if text and rng.random() < 0.3 else text
            rows.append((len(rows), source, rng.choice((None, "en")), rng.choice((None, 7)), text, copied))
    rng.shuffle(rows)
    got = check_copies(spark.createDataFrame([(*r, "x", "x", 1, "x") for r in rows], SCHEMA), "copied_text").collect()
    assert Counter(map(tuple, got)) == Counter(plain_check(rows))


def test_rows_that_repeat_or_have_no_id(spark):
    rows = [(None, "a", None, 1, "x", "x"), (None, "a", None, 1, "y", "y"), *[(4, "a", "en", 1, "z", "z")] * 40, (4, "a", "en", 1, "w", "W")]
    got = check_copies(spark.createDataFrame([(*r, "x", "x", 1, "x") for r in rows], SCHEMA), "copied_text")
    assert got.groupBy("verified").count().orderBy("verified").collect() == [(False, 1), (True, 42)]
    assert got.select(F.count_distinct("root")).first()[0] == 1
    assert Counter(r.leaf for r in got.collect()) == Counter(plain_leaf(*r[:5]) for r in rows)
