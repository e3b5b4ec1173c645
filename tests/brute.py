"""A brute-force, single-process model of the routing rules, for tests.

It reads the tables with pyarrow and applies the documented rules one
message at a time with the standard library, independently of the Spark
code, so the two can be compared row by row.
"""

from __future__ import annotations

import csv
import json
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

FIELDS = ["id", "first_name", "last_name", "age", "email", "location"]
SEED = "WASHINGTON"

# A payload whose object is followed by more text is left open by the rules;
# the library keeps the leading value, and so does this model.
OPEN = object()
ACCEPT_TRAILING_TEXT = True


class _Num(str):
    pass


def _no_constants(name):
    raise ValueError(f"not JSON: {name}")


_SQ = re.compile(r"'((?:[^'\\]|\\.)*)'")


def _load(text: str):
    dec = json.JSONDecoder(parse_int=_Num, parse_float=_Num, parse_constant=_no_constants)
    s = text.lstrip(" \t\r\n")
    obj, end = dec.raw_decode(s)
    rest = s[end:].strip(" \t\r\n")
    return obj, rest


def _loads(text: str):
    try:
        return _load(text)
    except (ValueError, RecursionError):
        if "'" not in text:
            raise
    # single-quoted names and strings, as the parser accepts them; escape
    # sequences are kept as written, so invalid ones still fail
    return _load(_SQ.sub(lambda m: _double_quoted(m.group(1)), text))


def _double_quoted(inner: str) -> str:
    out, i = ['"'], 0
    while i < len(inner):
        ch = inner[i]
        if ch == "\\" and i + 1 < len(inner):
            nxt = inner[i + 1]
            out.append("'" if nxt == "'" else ch + nxt)
            i += 2
            continue
        out.append('\\"' if ch == '"' else ch)
        i += 1
    out.append('"')
    return "".join(out)


def _field(v):
    if v is None:
        return None
    if isinstance(v, str):
        return str(v)
    if v is True:
        return "true"
    if v is False:
        return "false"
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def parse_object(text):
    """The six fields of a JSON object text, None when it is not one, OPEN when trailing text follows."""
    if text is None or text.strip(" \t\r\n") == "":
        return None
    try:
        obj, rest = _loads(text)
    except (ValueError, RecursionError):
        return None
    if not isinstance(obj, dict):
        return None
    if rest and not ACCEPT_TRAILING_TEXT:
        return OPEN
    return {f: _field(obj.get(f)) for f in FIELDS}


def decode(value):
    return None if value is None else value.decode("utf-8", "replace")


def parse_records(value):
    """[(element, fields or None)] as the JSON-dataset reading gives them, or OPEN."""
    text = decode(value)
    if text is None or text.strip(" \t\r\n") == "":
        return []
    try:
        obj, rest = _loads(text)
    except (ValueError, RecursionError):
        return [(0, None)]
    if rest and not ACCEPT_TRAILING_TEXT:
        return OPEN
    if isinstance(obj, list):
        out = []
        for i, item in enumerate(obj):
            out.append((i, {f: _field(item.get(f)) for f in FIELDS} if isinstance(item, dict) else None))
        return out
    if isinstance(obj, dict):
        return [(0, {f: _field(obj.get(f)) for f in FIELDS})]
    return [(0, None)]


def dictionary_rows(folder):
    t = pq.read_table(f"{folder}/city_lines.parquet").to_pylist()
    out = []
    for r in t:
        if r["line"] == "":
            continue
        fields = next(csv.reader([r["line"]], delimiter="|"), [])
        fields = (fields + [None] * 5)[:5]
        out.append((r["line_no"], *fields))
    return out


def dictionary_keys(folder):
    keys = {row[1].strip().upper() for row in dictionary_rows(folder)}
    keys.discard("")
    keys.add(SEED)
    return keys


def keys_of(location):
    k1 = location.upper().strip()
    k2 = k1.split(",")[0].strip()
    return k1, k2


def matched(location, d):
    if not location:
        return False
    k1, k2 = keys_of(location)
    return k1 in d or k2 in d


class Model:
    """Messages of one table folder under both policies."""

    def __init__(self, folder):
        self.folder = folder
        rows = pq.read_table(f"{folder}/topic_records.parquet").to_pylist()
        self.copies = Counter((r["partition"], r["offset"]) for r in rows)
        seen = {}
        for r in rows:
            seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
        self.messages = list(seen.values())
        self.d = dictionary_keys(folder)
        self.envelope = {}
        self.open = set()
        for m in self.messages:
            key = (m["partition"], m["offset"])
            p = parse_object(decode(m["value"]))
            if p is OPEN:
                self.open.add(key)
                continue
            self.envelope[key] = (m, p)
        self.records = {}
        for m in self.messages:
            key = (m["partition"], m["offset"])
            recs = parse_records(m["value"])
            if recs is OPEN:
                self.open.add(key)
                continue
            self.records[key] = recs
        for key in self.open:
            self.envelope.pop(key, None)
            self.records.pop(key, None)

    def field(self, p, name):
        return None if p is None else p[name]

    def strict_route(self, key):
        _, p = self.envelope[key]
        loc = self.field(p, "location")
        if p is None or loc is None or loc == "":
            return "alert"
        if p["id"] is not None and matched(loc, self.d):
            return "valid"
        return "unrouted"

    def reason(self, key):
        _, p = self.envelope[key]
        if p is None:
            return "unparsed"
        loc = p["location"]
        if loc is None:
            return "no_location"
        if loc == "":
            return "empty_location"
        if loc.strip() == "":
            return "blank_location"
        if not matched(loc, self.d):
            return "unknown_location"
        if p["id"] is None:
            return "no_id"
        return "valid"

    def total_rows(self):
        """(partition, offset, element, route, fields)"""
        out = []
        for key, recs in self.records.items():
            for el, f in recs:
                loc = None if f is None else f["location"]
                out.append((*key, el, "valid" if matched(loc, self.d) else "alert", f))
        return out

    def unmatched_keys(self):
        keys = []
        for key, (_, p) in self.envelope.items():
            loc = self.field(p, "location")
            if loc is None:
                continue
            k1, _ = keys_of(loc)
            if k1 != "" and not matched(loc, self.d):
                keys.append(k1)
        return keys

    def per_customer(self):
        out = defaultdict(lambda: [0, 0, 0])
        for key, (_, p) in self.envelope.items():
            if p is None or p["id"] is None:
                continue
            route = self.strict_route(key)
            c = out[p["id"]]
            c[0] += 1
            c[1] += route == "valid"
            c[2] += route == "alert"
        return {k: tuple(v) for k, v in out.items()}
