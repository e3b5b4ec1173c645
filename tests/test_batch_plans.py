"""Batch plans compared row by row with the brute-force model."""

from __future__ import annotations

import json
import re
from collections import Counter

import pytest

from routewise.plans import batch
from tests.brute import Model, dictionary_keys, dictionary_rows, keys_of, matched


@pytest.fixture(scope="module")
def model(tables):
    return Model(tables)


def _rows(df, cols=None):
    cols = cols or df.columns
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def _drop_open(rows, model, key_len=2):
    return [r for r in rows if tuple(r[:key_len]) not in model.open]


def test_dictionary_scan(spark, tables):
    got = sorted(_rows(batch.dictionary_scan(spark, tables)), key=lambda r: r[0])
    assert got == sorted(dictionary_rows(tables), key=lambda r: r[0])


def test_dictionary_keys_and_size(spark, tables):
    want = dictionary_keys(tables)
    got = [r[0] for r in _rows(batch.dictionary_keys(spark, tables))]
    assert len(got) == len(set(got))
    assert set(got) == want
    assert "WASHINGTON" in got and "CITY" in got
    assert batch.dictionary_size(spark, tables).collect()[0]["keys"] == len(want)


def test_parse_envelope(spark, tables, model):
    got = _drop_open(_rows(batch.parse_envelope(spark, tables)), model)
    assert len(got) == len(model.envelope)
    for row in got:
        m, p = model.envelope[(row[0], row[1])]
        assert row[2] == m["value"]
        if p is None:
            assert row[3] is None and all(v is None for v in row[4:])
        else:
            assert row[3].asDict() == p
            assert list(row[4:10]) == [p[f] for f in ("id", "first_name", "last_name", "age", "email", "location")]
            assert row[10] == p["location"]


def test_parse_records(spark, tables, model):
    got = _drop_open(_rows(batch.parse_records(spark, tables)), model)
    want = []
    for (part, off), recs in model.records.items():
        for el, f in recs:
            want.append((part, off, el, *(None if f is None else f[c] for c in ("id", "first_name", "last_name", "age", "email", "location"))))
    assert Counter(got) == Counter(want)


def test_normalize_location(spark, tables, model):
    got = {r[0]: r[1:] for r in _rows(batch.normalize_location(spark, tables))}
    locs = {p["location"] for _, p in model.envelope.values() if p is not None and p["location"] is not None}
    assert locs <= set(got)
    for loc in locs:
        k1, k2 = keys_of(loc)
        assert got[loc] == (k1, k2, k1 in model.d, k2 in model.d, matched(loc, model.d))


def test_lookup_tag_partitions_messages(spark, tables, model):
    tag = _drop_open(_rows(batch.lookup_tag(spark, tables)), model)
    assert len(tag) == len(model.envelope)
    for part, off, loc, flag in tag:
        _, p = model.envelope[(part, off)]
        assert flag is (matched(p["location"], model.d) if p else False)
    unmatched = _drop_open(_rows(batch.lookup_unmatched(spark, tables)), model)
    assert {(a, b) for a, b, *_ in unmatched} == {(a, b) for a, b, _, f in tag if not f}


def test_lookup_exact_and_prefix(spark, tables, model):
    exact = {(a, b) for a, b, _ in _drop_open(_rows(batch.lookup_exact(spark, tables)), model)}
    prefix = {(a, b) for a, b, _ in _drop_open(_rows(batch.lookup_prefix(spark, tables)), model)}
    for key, (_, p) in model.envelope.items():
        loc = p and p["location"]
        k1, k2 = keys_of(loc) if loc else ("", "")
        assert (key in exact) == bool(loc and k1 in model.d)
        assert (key in prefix) == bool(loc and k2 in model.d)


def test_strict_routes(spark, tables, model):
    valid = _drop_open(_rows(batch.strict_valid(spark, tables)), model)
    alerts = _drop_open(_rows(batch.strict_alerts(spark, tables)), model)
    unrouted = _drop_open(_rows(batch.strict_unrouted(spark, tables)), model)
    keys = lambda rows: [(r[0], r[1]) for r in rows]
    assert sorted(keys(valid) + keys(alerts) + keys(unrouted)) == sorted(model.envelope)
    for route, rows in (("valid", valid), ("alert", alerts), ("unrouted", unrouted)):
        for r in rows:
            assert model.strict_route((r[0], r[1])) == route
    for r in valid:
        _, p = model.envelope[(r[0], r[1])]
        assert list(r[2:]) == [p["id"], p["first_name"], p["last_name"], p["age"], p["email"], p["location"]]


def test_total_routes(spark, tables, model):
    cols = ("id", "first_name", "last_name", "age", "email", "location")
    want = Counter(
        (part, off, el, route, *(None if f is None else f[c] for c in cols)) for part, off, el, route, f in model.total_rows()
    )
    valid = _drop_open(_rows(batch.total_valid(spark, tables)), model)
    alerts = _drop_open(_rows(batch.total_alerts(spark, tables)), model)
    got = Counter([(r[0], r[1], r[2], "valid", *r[3:]) for r in valid] + [(r[0], r[1], r[2], "alert", *r[3:]) for r in alerts])
    assert got == want


def test_route_labels_counts_reasons(spark, tables, model):
    labels = {(r[0], r[1]): r[2:] for r in _drop_open(_rows(batch.route_labels(spark, tables)), model)}
    assert set(labels) == set(model.envelope)
    per_msg = Counter()
    for part, off, _, route, _ in model.total_rows():
        per_msg[(part, off, route)] += 1
    for key, (route, tv, ta) in labels.items():
        assert route == model.strict_route(key)
        assert (tv, ta) == (per_msg[(*key, "valid")], per_msg[(*key, "alert")])
    if not model.open:
        counts = {(r[0], r[1]): r[2] for r in _rows(batch.route_counts(spark, tables))}
        strict = Counter(model.strict_route(k) for k in model.envelope)
        total = Counter(route for *_, route, _ in model.total_rows())
        assert counts == {
            ("strict", "valid"): strict["valid"], ("strict", "alert"): strict["alert"],
            ("strict", "unrouted"): strict["unrouted"], ("total", "valid"): total["valid"], ("total", "alert"): total["alert"],
        }
        reasons = dict(_rows(batch.route_reasons(spark, tables)))
        assert reasons == dict(Counter(model.reason(k) for k in model.envelope))
        diffs = {(r[0], r[1]) for r in _rows(batch.policy_differences(spark, tables))}
        agree = {
            k for k, (route, tv, ta) in labels.items()
            if (route == "valid" and (tv, ta) == (1, 0)) or (route == "alert" and (tv, ta) == (0, 1))
        }
        assert diffs == set(labels) - agree


def test_per_customer_and_partition(spark, tables, model):
    if model.open:
        pytest.skip("messages with trailing text are left open")
    got = {r[0]: tuple(r[1:]) for r in _rows(batch.messages_per_customer(spark, tables))}
    assert got == model.per_customer()
    parts = Counter((k[0], model.strict_route(k)) for k in model.envelope)
    assert {(r[0], r[1]): r[2] for r in _rows(batch.routes_by_partition(spark, tables))} == dict(parts)


def test_top_and_approx_unmatched(spark, tables, model):
    if model.open:
        pytest.skip("messages with trailing text are left open")
    counts = Counter(model.unmatched_keys())
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:100]
    got = sorted(_rows(batch.top_unmatched_locations(spark, tables)), key=lambda r: r[2])
    assert [(k, n, i + 1) for i, (k, n) in enumerate(ranked)] == got
    n = sum(counts.values())
    approx = dict(_rows(batch.approx_top_unmatched_locations(spark, tables)))
    for key, c in counts.items():
        if c >= 0.01 * n:
            assert key in approx
        if c < 0.005 * n:
            assert key not in approx
    for key, est in approx.items():
        assert abs(est - counts[key]) <= 0.05 * counts[key]
    distinct = batch.approx_distinct_unmatched_locations(spark, tables).collect()[0]["distinct_keys"]
    assert abs(distinct - len(counts)) <= 0.05 * len(counts)


def test_approx_distinct_customers(spark, tables, model):
    if model.open:
        pytest.skip("messages with trailing text are left open")
    ids = {}
    for key, (_, p) in model.envelope.items():
        if p is not None and p["id"] is not None:
            ids.setdefault(model.strict_route(key), set()).add(p["id"])
    got = dict(_rows(batch.approx_distinct_customers_by_route(spark, tables)))
    assert set(got) == set(ids)
    for route, s in ids.items():
        assert abs(got[route] - len(s)) <= 0.05 * len(s)


def test_dictionary_coverage(spark, tables, model):
    if model.open:
        pytest.skip("messages with trailing text are left open")
    credit = Counter()
    for key, (_, p) in model.envelope.items():
        if model.strict_route(key) == "valid":
            k1, k2 = keys_of(p["location"])
            credit[k1 if k1 in model.d else k2] += 1
    got = dict(_rows(batch.dictionary_coverage(spark, tables)))
    assert got == {k: credit.get(k, 0) for k in model.d}


def test_encode_clean_and_clean_records(spark, tables, model):
    enc = _drop_open(_rows(batch.encode_clean(spark, tables)), model)
    for part, off, text in enc:
        _, p = model.envelope[(part, off)]
        want = {k: v for k, v in {**{f: p[f] for f in ("id", "first_name", "last_name", "age", "email")}, "country": p["location"]}.items() if v is not None}
        assert json.loads(text) == want
    clean = batch.clean_records(spark, tables)
    assert clean.columns == ["partition", "offset", "element", "id", "first_name", "last_name", "age", "email", "country"]
    assert clean.count() == batch.parse_records(spark, tables).count()


def test_tag_records(spark, tables, model):
    got = _drop_open(_rows(batch.tag_records(spark, tables)), model)
    want = [(p, o, e, None if f is None else f["location"], r == "valid") for p, o, e, r, f in model.total_rows()]
    assert Counter(got) == Counter(want)


def test_dictionary_missing_policy(spark, tables, model):
    df = batch.dictionary_missing_policy(spark, tables)
    rows = _drop_open(_rows(df), model)
    assert {r[3] for r in rows} <= {"alert"}
    assert len(rows) == len(model.total_rows())


def test_missing_dictionary_fails_by_default(spark, tables):
    from pyspark.errors import AnalysisException

    from routewise.sources.dictionary import load_dictionary

    with pytest.raises(AnalysisException):
        load_dictionary(spark, f"{tables}/no_such_dictionary.parquet")
    assert load_dictionary(spark, f"{tables}/no_such_dictionary.parquet", on_missing="empty").count() == 0


def test_redelivered(spark, tables, model):
    got = {(r[0], r[1]): r[2] for r in _rows(batch.redelivered_records(spark, tables))}
    assert got == {k: n for k, n in model.copies.items() if n >= 2}


def test_copies_are_dropped_before_payloads_are_parsed(spark, tables):
    for query in (batch.parse_envelope, batch.strict_alerts):
        plan = query(spark, tables)._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(" in plan and not re.search(r"hashpartitioning\([^)]*location", plan)
