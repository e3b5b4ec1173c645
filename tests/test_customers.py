"""Customer reports against plain Python over the same records."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import duckdb
import pyarrow.parquet as pq
import pytest

from routewise.operators import customers as cu
from routewise.operators import offsets
from routewise.operators.lookup import CityLookup
from routewise.operators.parse import parse_records
from routewise.operators.runs import run_differences
from routewise.plans import batch, outputs, streams
from routewise.plans.tables import Tables
from routewise.sources.topic import TopicSource
from routewise.streaming.customers_job import read_current_customers, start_current_customers
from routewise.streaming.runner import AVAILABLE_NOW, await_all
from tests.brute import dictionary_keys, keys_of, matched

DETAILS = ("first_name", "last_name", "age", "email", "location")


@pytest.fixture(scope="module")
def records(spark, tables):
    """Distinct records with an id, in the order that decides which is later."""
    rows = {tuple(r) for r in parse_records(Tables(spark, tables).records()).collect() if r.id}
    named = [dict(zip(("topic", "partition", "offset", "timestamp", "element", "id", *DETAILS), r)) for r in rows]
    return sorted(named, key=lambda r: (r["timestamp"], r["partition"], r["offset"], r["element"]))


def test_customer_history(spark, tables, records):
    versions = defaultdict(list)
    last = {}
    for r in records:
        details = tuple(r[f] for f in DETAILS)
        if r["id"] not in last or last[r["id"]] != details:
            versions[r["id"]].append((*details, r["timestamp"]))
        last[r["id"]] = details
    want = set()
    for key, rows in versions.items():
        ends = [*[r[-1] for r in rows[1:]], None]
        want |= {(key, i, *row, end) for i, (row, end) in enumerate(zip(rows, ends), 1)}
    got = batch.customer_history(spark, tables).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    parsed = parse_records(Tables(spark, tables).records())
    assert {tuple(r) for r in cu.customer_history(parsed, span_seconds=10**9).collect()} == want


def test_customer_history_of_busy_customers(spark, tables):
    parsed = parse_records(Tables(spark, tables).records())
    whole = Counter(map(tuple, cu.customer_history(parsed).collect()))
    assert Counter(map(tuple, cu.customer_history(parsed, most_records=1).collect())) == whole


def test_current_customers(spark, tables, records):
    keys = dictionary_keys(tables)
    want = {}
    for r in records:
        table = "customers_usa" if matched(r["location"], keys) else "customers_alerts"
        want[r["id"]] = (r["id"], *(r[f] for f in DETAILS), table, r["timestamp"])
    got = streams.current_customers(spark, tables).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == set(want.values())


def test_current_customers_continue_and_keep_the_newer_record(spark, tmp_path):
    # made-up messages for the test
    def land(name, *messages):
        rows = [("t", 0, offset, dt.datetime(2026, 1, day), 0, None, value) for offset, day, value in messages]
        schema = "topic string, partition int, offset long, timestamp timestamp, timestamp_type int, key binary, value binary"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / "topic" / name))

    def run():
        source = TopicSource(path=str(tmp_path / "topic" / "*"))
        await_all([start_current_customers(spark, source, str(tmp_path / "out"), str(tmp_path / "checkpoint"), AVAILABLE_NOW)])
        keys = CityLookup(spark.createDataFrame([("CHICAGO",)], "city string"))
        current = read_current_customers(spark, str(tmp_path / "out"), keys).collect()
        return {r.id: (r.country, r.table_name) for r in current}, spark.read.parquet(str(tmp_path / "out" / "without_id")).count()

    land("a", (0, 5, b'{"id":"1","location":"Chicago"}'), (1, 5, b'{"location":"Chicago"}'), (2, 5, b"broken"))
    assert run() == ({"1": ("Chicago", "customers_usa")}, 2)
    land("b", (3, 4, b'{"id":"1","location":"Late"}'), (4, 6, b'{"id":"2","location":"Paris"}'))
    assert run() == ({"1": ("Chicago", "customers_usa"), "2": ("Paris", "customers_alerts")}, 2)
    land("c", (5, 7, b'{"id":"1"}'))
    assert run() == ({"1": (None, "customers_alerts"), "2": ("Paris", "customers_alerts")}, 2)


def _groups(pairs):
    """Ids joined by shared addresses, by repeated merging of sets."""
    groups = []
    by_address = defaultdict(set)
    for key, address in pairs:
        by_address[address].add(key)
    for ids in by_address.values():
        touching = [g for g in groups if g & ids]
        groups = [g for g in groups if not g & ids] + [ids.union(*touching)]
    return {(i, min(g, key=str.encode), len(g)) for g in groups if len(g) > 1 for i in g}


def test_duplicate_customers(spark, tables, records):
    pairs = [(r["id"], r["email"].strip().lower()) for r in records if r["email"] and "@" in r["email"]]
    assert {tuple(r) for r in batch.duplicate_customers(spark, tables).collect()} == _groups(pairs)


def test_duplicate_customers_over_a_long_chain(spark):
    # made-up addresses: 40 ids in one chain, one pair by case and spaces, one id alone
    pairs = [(str(i), f"c{j}@x") for i in range(40) for j in (i, i + 1)] + [("a", "P@X"), ("b", " p@x "), ("z", "alone@x"), ("y", "none")]
    rows = spark.createDataFrame(pairs, "id string, email string")
    want = {(str(i), "0", 40) for i in range(40)} | {("a", "a", 2), ("b", "a", 2)}
    assert {tuple(r) for r in cu.duplicate_customers(rows).collect()} == want


def test_only_ids_with_several_addresses_link_addresses(spark, monkeypatch):
    # made-up addresses
    pairs = [("a", "1@x"), ("b", "1@x"), ("c", "2@x"), ("c", "3@x"), ("d", "3@x"), ("e", "4@x")]
    search, links = cu.connected_components, []
    monkeypatch.setattr(cu, "connected_components", lambda found: links.extend(map(tuple, found.collect())) or search(found))
    got = cu.duplicate_customers(spark.createDataFrame(pairs, "id string, email string"))
    assert {tuple(r) for r in got.collect()} == {("a", "a", 2), ("b", "a", 2), ("c", "c", 2), ("d", "c", 2)}
    assert links == [("2@x", "3@x")]


def test_merge_customers(spark, tables, records):
    pairs = [(r["id"], r["email"].strip().lower()) for r in records if r["email"] and "@" in r["email"]]
    customer = {key: least for key, least, _ in _groups(pairs)}
    merged = defaultdict(lambda: {"ids": set(), "records": 0})
    for r in records:  # the latest comes last
        best = merged[customer.get(r["id"], r["id"])]
        best["ids"].add(r["id"])
        best["records"] += 1
        best |= {f: r[f] for f in DETAILS if r[f] and r[f].strip()}
    want = {(c, len(b["ids"]), b["records"], *(b.get(f) for f in DETAILS)) for c, b in merged.items()}
    got = batch.merge_customers(spark, tables).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_merge_customers_parses_payloads_once(spark, tables):
    assert "from_json" not in batch.merge_customers(spark, tables)._jdf.queryExecution().toString()


def _anonymous(people, smallest=10):
    """Group sizes over four rounds, by plain counting."""
    want = set()
    for by in ((0, 1), (0,), (1,), ()):
        sizes = Counter(tuple(p[i] if i in by else None for i in (0, 1)) for p in people)
        want |= {(*group, n) for group, n in sizes.items() if n >= smallest}
        people = [p for p in people if sizes[tuple(p[i] if i in by else None for i in (0, 1))] < smallest]
    return want


def _band(age):
    age = (age or "").strip()
    return f"{int(age) // 10 * 10}-{int(age) // 10 * 10 + 9}" if re.fullmatch("[0-9]{1,3}", age) else "unknown"


def test_anonymous_customer_counts(spark, tables):
    keys = dictionary_keys(tables)
    people = []
    for r in streams.current_customers(spark, tables).where("table_name = 'customers_usa'").collect():
        exact, prefix = keys_of(r.country)
        people.append((exact if exact in keys else prefix, _band(r.age)))
    got = [tuple(r) for r in streams.anonymous_customer_counts(spark, tables).collect()]
    assert len(got) == len(set(got)) and set(got) == _anonymous(people)


@pytest.mark.parametrize("left_out", [3, 10])
def test_anonymous_counts_in_every_round(spark, left_out):
    # made-up customers: a cell of ten, a city of ten, an age of ten, and a rest
    people = [("A", "31")] * 10 + [("A", str(i)) for i in range(40, 90, 10) for _ in range(2)]
    people += [(f"C{i}", " 7 ") for i in range(10)] + [(f"D{i}", f"{10 * i + 5}") for i in range(1, left_out + 1)]
    lookup = CityLookup(spark.createDataFrame(sorted({(c,) for c, _ in people}), "city string"))
    got = cu.anonymous_counts(spark.createDataFrame(people, "country string, age string"), lookup).collect()
    assert {tuple(r) for r in got} == _anonymous([(c, _band(a)) for c, a in people])
    assert len(got) == 3 + (left_out == 10)


def test_typed_customers(spark, tables, tmp_path):
    times = {(r.partition, r.offset): r.timestamp for r in Tables(spark, tables).messages().collect()}
    want, unfit = [], []
    for r in batch.strict_valid(spark, tables).collect():
        names = [(v or "").strip() or None for v in (r.id, r.first_name, r.last_name, r.country)]
        age, email = (r.age or "").strip(), (r.email or "").strip()
        number = int(age) if re.fullmatch("[0-9]{1,3}", age) else None
        address = email.lower() if re.fullmatch(r"[^@\s]+@[^@\s]+", email) else None
        bad = [(f, r[f]) for f, text, kept in (("age", age, number), ("email", email, address)) if text and kept is None]
        key = (r.partition, r.offset)
        want.append((*key, *names[:3], number, address, names[3], times[key], [f for f, _ in bad]))
        unfit += [(*key, *b) for b in bad]
    got = outputs.typed_customers(spark, tables, str(tmp_path / "run")).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "run" / "quarantine")).collect())) == sorted(unfit)


def test_run_differences(spark):
    # made-up rows: null and empty text differ, equal counts cancel out
    one = [("1", None), ("1", None), ("1", ""), ("2", "x")]
    other = [("1", None), ("2", "x"), ("3", None)]
    a, b = (spark.createDataFrame(rows, "id string, country string") for rows in (one, other))
    want = {("1", None, 2, 1), ("1", "", 1, 0), ("3", None, 0, 1)}
    assert {tuple(r) for r in run_differences(a, b).collect()} == want
    assert {tuple(r) for r in run_differences(b, a).collect()} == {(i, c, y, x) for i, c, x, y in want}
    assert run_differences(a, a).isEmpty() and run_differences(a.limit(0), a.limit(0)).isEmpty()


def test_field_quality(spark, tables):
    want = defaultdict(Counter)
    for r in batch.parse_envelope(spark, tables).where("p is not null").collect():
        for field in ("id", *DETAILS):
            v = r[field]
            kind = (
                "missing" if v is None else "empty" if v == "" else "blank" if not v.strip()
                else "padded" if v != v.strip() else "clean"
            )
            want[field][kind] += 1
    got = {r.field: r.asDict() for r in batch.field_quality(spark, tables).collect()}
    assert list(got) == ["id", *DETAILS]
    for field, counts in got.items():
        assert {k: v for k, v in counts.items() if k != "field" and v} == want[field]


def _one_error(a, b):
    if len(a) == len(b):
        apart = [i for i in range(len(a)) if a[i] != b[i]]
        return len(apart) == 1 or (
            len(apart) == 2 and apart[1] == apart[0] + 1 and a[apart[0]] == b[apart[1]] and a[apart[1]] == b[apart[0]]
        )
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_suggest_cities(spark, tables):
    keys = dictionary_keys(tables)
    parts = Counter()
    for r in batch.lookup_unmatched(spark, tables).collect():
        if r.location is not None:
            parts[r.location.upper().strip().split(",")[0].strip()] += 1
    want = {(p, k, n) for p, n in parts.items() if p for k in keys if _one_error(p, k)}
    assert {tuple(r) for r in batch.suggest_cities(spark, tables).collect()} == want


def test_suggest_cities_by_each_kind_of_error(spark):
    # made-up locations, each with or without one typing error
    places = ["AB", "ACB", "ABCD", "AXC", "CAB", "A", "ABC, X", "ÀBC", "BCA", "AB\U0001f600"]
    values = [("t", 0, i, f'{{"location":"{p}"}}'.encode()) for i, p in enumerate(places)]
    messages = spark.createDataFrame(values, "topic string, partition int, offset long, value binary")
    keys = CityLookup(spark.createDataFrame([("ABC",), ("Z",)], "city string"))
    got = {(r.city_part, r.suggestion) for r in cu.suggest_cities(messages, keys).collect()}
    assert got == {(p, "ABC") for p in ("AB", "ACB", "ABCD", "AXC", "ÀBC", "AB\U0001f600")} | {("A", "Z")}


def test_suggest_cities_passes_over_very_long_locations(spark):
    rows = [("t", 0, i, f'{{"location":"{p}"}}'.encode()) for i, p in enumerate(("x" * 60_000, "Chicgo"))]
    messages = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    keys = CityLookup(spark.createDataFrame([("CHICAGO",)], "city string"))
    assert [tuple(r) for r in cu.suggest_cities(messages, keys).collect()] == [("CHICGO", "CHICAGO", 1)]


def test_offset_gaps(spark, tables):
    topic_records = pq.read_table(f"{tables}/topic_records.parquet", columns=["partition", "offset"])
    want = set(duckdb.sql(offsets.OFFSET_GAPS_SQL).fetchall())
    assert topic_records.num_rows and {tuple(r) for r in batch.offset_gaps(spark, tables).collect()} == want
    small = offsets.offset_gaps(Tables(spark, tables).topic_records(), bucket_size=5)
    assert sorted(tuple(r) for r in small.collect()) == sorted(want)


def test_fallback_differences(spark, tables):
    copies = defaultdict(list)
    counts = defaultdict(Counter)
    for r in batch.csv_scan(spark, tables).collect():
        counts[r.path][tuple(sorted(r.fields.items()))] += 1
    paths = set(pq.read_table(f"{tables}/landing_files.parquet", columns=["path"])["path"].to_pylist())
    rows = pq.read_table(f"{tables}/source_candidates.parquet").to_pylist()
    for priority, dataset, uri in sorted({(r["priority"], r["dataset"], r["uri"]) for r in rows}):
        if uri in paths:
            copies[dataset].append(uri)
    want = set()
    for dataset, uris in copies.items():
        if len(uris) > 1:
            p, f = counts[uris[0]], counts[uris[1]]
            want.add((dataset, *uris[:2], (p & f).total(), (p - f).total(), (f - p).total()))
    assert {tuple(r) for r in batch.fallback_differences(spark, tables).collect()} == want
