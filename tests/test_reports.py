"""Lag of the sinks, payload styles and states of customers against plain Python and SQL."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict

import duckdb
import pyarrow.parquet as pq

from routewise.operators import offsets
from routewise.operators.customers import customer_states
from routewise.operators.formats import producer_formats
from routewise.operators.lookup import CityLookup
from routewise.operators.parse import parse_records
from routewise.plans import batch
from routewise.schemas import CUSTOMER_FIELDS


def _messages(spark, *values):
    rows = [("t", 0, i, dt.datetime(2026, 1, 1, 0, i), v if v is None else v.encode()) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value binary")


def test_sink_lag_history(spark, tables):
    topic_records = pq.read_table(f"{tables}/topic_records.parquet", columns=["partition", "offset", "timestamp"])
    committed_offsets = pq.read_table(f"{tables}/committed_offsets.parquet")
    assert topic_records.num_rows and committed_offsets.num_rows
    want = duckdb.sql(offsets.SINK_LAG_HISTORY_SQL).df()
    got = batch.sink_lag_history(spark, tables).toPandas()
    assert list(got.columns) == list(want.columns) and len(got) == len(want) > 0

    def rows(frame):
        times = frame[["committed_at", "oldest_waiting"]].apply(lambda c: c.dt.tz_localize(None).astype(str))
        return set(map(tuple, frame.assign(**times).to_numpy().tolist()))

    assert rows(got) == rows(want)


def test_sink_lag_history_when_neither_offsets_nor_times_are_in_order(spark):
    rng = random.Random(5)
    start = dt.datetime(2026, 1, 1)

    def moment():
        return start + dt.timedelta(seconds=rng.randrange(200))

    sent = [(p, o, moment()) for p in range(3) for o in range(0, 300, 2)]
    commits = [("q", b, p, moment(), rng.randrange(-5, 320)) for p in range(1, 5) for b in range(40)]
    records = spark.createDataFrame(sent + sent[:50], "partition int, offset long, timestamp timestamp")
    log = spark.createDataFrame(
        commits + commits[:9], "query_name string, batch_id long, partition int, committed_at timestamp, next_offset long"
    )
    want = set()
    for c in commits:
        waiting = [t for p, o, t in sent if p == c[2] and o >= c[4] and t <= c[3]]
        want.add((*c, len(waiting), min(waiting, default=None)))
    got = offsets.sink_lag_history(records, log, offset_span=16, time_span=7_000_000).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert offsets.sink_lag_history(records, log.limit(0)).count() == 0
    assert {r.waiting for r in offsets.sink_lag_history(records.limit(0), log).collect()} == {0}


def test_producer_formats(spark):
    # made-up payloads, each with the style it has
    payloads = {
        '{"id":"1","location":"a b: {"}': ("lower", "compact", "string", ""),
        '  {"id":"1"} ': ("lower", "compact", "string", ""),
        '{"id":"1"} { "x": 1 }': ("lower", "compact", "string", ""),
        '{"id": 1}': ("lower", "spaced", "number", ""),
        '{"a":{"b":[1,\n2]}}': ("lower", "spaced", "missing", "a"),
        '{"ID":1,"X":2,"X":3}': ("upper", "compact", "missing", "ID,X"),
        '{"id":null,"Ab":"\\" "}': ("mixed", "compact", "null", "Ab"),
        '{"id":"x","id":true}': ("lower", "compact", "boolean", ""),
        "{'id':{'a':1,'a':2}}": ("lower", "compact", "object", ""),
        '{"id":[],"é":1,"z":1}': ("lower", "compact", "array", "z,é"),
        "{}": ("lower", "compact", "missing", ""),
        "[1]": ("none",) * 4,
        "broken": ("none",) * 4,
        None: ("none",) * 4,
    }
    times = defaultdict(list)
    for i, style in enumerate(payloads.values()):
        times[style].append(dt.datetime(2026, 1, 1, 0, i))
    want = {(*style, len(t), min(t), max(t)) for style, t in times.items()}
    messages = _messages(spark, *payloads)
    got = producer_formats(messages.unionByName(messages)).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_producer_formats_cover_all_messages(spark, tables):
    rows = batch.producer_formats(spark, tables).collect()
    parsed = {(r.partition, r.offset): r for r in batch.parse_envelope(spark, tables).collect()}
    assert sum(r.messages for r in rows) == len(parsed)
    assert sum(r.messages for r in rows if r.key_case == "none") == sum(r.p is None for r in parsed.values())
    others = defaultdict(int)
    for r in parsed.values():
        try:
            value = json.loads(r.value)
        except (TypeError, ValueError):
            continue
        if isinstance(value, dict):
            others[",".join(sorted(set(value) - set(CUSTOMER_FIELDS), key=str.encode))] += 1
    got = defaultdict(int)
    for r in rows:
        got[r.other_keys] += r.messages
    assert all(got[keys] >= n for keys, n in others.items())


def test_customer_states(spark):
    dictionary = spark.createDataFrame(
        [("Springfield", "IL", "Illinois"), ("springfield ", "MA", "Massachusetts"), ("Springfield", "IL", "Illinois"),
         ("Paris", "TX", "Texas"), ("Nowhere", " ", "None"), ("Bath, Maine", "ME", None), (None, "AK", "Alaska")],
        "city string, state_short string, state_full string",
    )
    keys = CityLookup(spark.createDataFrame(
        [(c,) for c in ("SPRINGFIELD", "PARIS", "NOWHERE", "BATH, MAINE", "WASHINGTON")], "city string"))
    want = {
        "Paris": ("TX", "only"),
        "Paris, France": (None, "contradicted"),
        "paris , texas, USA": ("TX", "named"),
        "Paris, ,Texas": ("TX", "only"),
        "Springfield": (None, "ambiguous"),
        "Springfield,ma": ("MA", "named"),
        "Bath, Maine": ("ME", "only"),
        "Nowhere": (None, "unlisted"),
        "Washington, DC": (None, "unlisted"),
    }
    valid = spark.createDataFrame([(i, place) for i, place in enumerate(want)], "offset long, country string")
    got = customer_states(valid, keys, dictionary)
    assert got.columns == ["offset", "country", "state", "state_source"]
    assert {r.country: (r.state, r.state_source) for r in got.collect()} == want


def test_customer_states_keep_every_valid_message(spark, tables):
    states = batch.customer_states(spark, tables)
    valid = batch.strict_valid(spark, tables)
    assert sorted(map(str, states.drop("state", "state_source").collect())) == sorted(map(str, valid.collect()))


def test_long_numbers_in_array_items_keep_their_digits(spark):
    # made-up payloads
    messages = _messages(spark, '[{"id":12345678901234567.123,"age":7},"12345678901234567.5",{"id":"1.25"}]')
    got = [(r.element, r.id, r.age) for r in parse_records(messages).orderBy("element").collect()]
    assert got == [(0, "12345678901234567.123", "7"), (1, None, None), (2, "1.25", None)]
