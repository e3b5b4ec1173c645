"""Erasing customers from stored files, against plain Python over the same lines."""

from __future__ import annotations

import base64
import json
import re
from collections import Counter

from pyspark.sql import functions as F

from routewise.operators.erasure import addresses, stored_keys, unescaped
from routewise.plans import streams

ESCAPE = re.compile(r'\\(?:u([0-9a-fA-F]{4})|(["\\/bfnrt]))')
PLAIN = dict(zip('"\\/bfnrt', '"\\/\b\f\n\r\t'))


def plain_addresses(text):
    words = re.findall(r"(?:[^\W_]|[._%+\-@])+", text)
    return {w.lower() for w in words if "@" in w}


def keys(sink, payload):
    r = json.loads(payload)
    if sink == "valid_files":
        return r.get("id"), set().union(*(plain_addresses(v) for v in r.values()))
    text = base64.b64decode(r.get("value", "")).decode("utf-8", "replace")
    text = ESCAPE.sub(lambda m: chr(int(m[1], 16)) if m[1] else PLAIN[m[2]], text)
    return r.get("id"), plain_addresses(text)


def test_erase_customers(spark, tables):
    stored = streams._sink_payloads(spark, streams._run_strict(spark, tables)).where("sink LIKE '%files'").collect()
    lines = [(r.sink, r.payload, *keys(r.sink, r.payload)) for r in stored]
    asked = {i for _, _, i, _ in lines if i and i.endswith("7")}
    known = set().union(*(found for *_, i, found in lines if i in asked))
    want = Counter((s, json.dumps(json.loads(p), sort_keys=True)) for s, p, i, found in lines if i not in asked and not found & known)
    got = streams.erase_customers(spark, tables, lambda records: records.where("id LIKE '%7'")).collect()
    assert asked and 0 < len(got) < len(lines)
    assert Counter((r.sink, json.dumps(json.loads(r.payload), sort_keys=True)) for r in got) == want


def test_addresses_behind_escapes(spark):
    # made-up texts: escaped letters and signs, an escaped backslash, half a pair, an open escape
    texts = [r"{\"Ann@X.org", r"a\\u0040x.org b@c", r"\ud800 d@é.org\n", "e@f\\", r"\q g@h\u00", "", "no address"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", addresses(unescaped(F.col("t"))).alias("a"))
    got = {r.t: set(r.a) for r in rows.collect()}
    found = [{"ann@x.org"}, {"b@c"}, {"d@é.org"}, {"e@f"}, {"g@h"}, set(), set()]
    assert got == dict(zip(texts, found))


def test_keys_of_stored_lines_are_short(spark):
    line = '{"id":"7","email":"made-up@x.org"}'
    key = stored_keys(spark.createDataFrame([(line,)], "payload string"), alerts=False).first()
    assert (len(key.record), key.id, key.addresses) == (16, "7", ["made-up@x.org"])
