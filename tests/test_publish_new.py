"""Publishing only what earlier runs have not sent."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

from routewise.operators.sent import unsent_records


def test_only_the_last_surplus_copies_are_unsent(spark):
    # made-up records: message a fills most of the export
    lines = [("d", "a" if i % 4 else f"m{i}", i) for i in range(1, 60)] + [("e", "a", 1)]
    sent = [("d", "a", 30), ("d", "a", 5), ("d", "m4", 1), ("d", "m8", 7), ("d", "gone", 1)]
    known = Counter()
    for dataset, message, copies in sent:
        known[dataset, message] += copies
    want = set()
    for dataset, message, line in lines:
        if known[dataset, message]:
            known[dataset, message] -= 1
        else:
            want.add((dataset, message, line))
    records = spark.createDataFrame(lines, "dataset string, message string, line_no long")
    ledger = spark.createDataFrame(sent, "dataset string, message string, copies long")
    for span in (1, 7, 1000):
        got = unsent_records(records, ledger, span).select("dataset", "message", "line_no").collect()
        assert len(got) == len(want) and {tuple(r) for r in got} == want
