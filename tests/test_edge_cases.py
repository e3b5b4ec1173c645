"""Routing and CSV edge cases on small rows built by the tests.

All names, ids and places here are made up for the tests.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from routewise.operators import routing as rt
from routewise.operators.lookup import CityLookup
from routewise.sources.csvfile import read_names, read_records, read_rejects
from routewise.sources.dictionary import keys_from_fields, scan_lines

DICTIONARY = [
    "City|State short|State full|County|City alias",
    "Chicago|IL|Illinois|COOK|Chicago",
    "New York|NY|New York|NEW YORK|Manhattan",
    " new york |NY|New York|NEW YORK|Brooklyn",
    "",
    "Paris|TX|Texas|LAMAR|Paris",
    "Islamorada, Village of Islands|FL|Florida|MONROE|Islamorada",
]


def loc(value) -> bytes:
    return json.dumps({"id": "1", "location": value}).encode()


# (payload, strict route, total routes as a sorted list)
CASES = [
    (loc("Chicago"), "valid", ["valid"]),
    (loc(" \tchicago\n"), "valid", ["valid"]),
    (loc("\u00a0Chicago"), "valid", ["valid"]),
    (loc("New York, NY"), "valid", ["valid"]),
    (loc("New York , NY, USA"), "valid", ["valid"]),
    (loc("Washington"), "valid", ["valid"]),
    (loc("Islamorada, Village of Islands"), "valid", ["valid"]),
    (loc("Paris, France"), "valid", ["valid"]),
    (loc("City"), "valid", ["valid"]),
    (loc("Lyon"), "unrouted", ["alert"]),
    (loc("Brooklyn, New York"), "unrouted", ["alert"]),
    (loc("Chicago IL"), "unrouted", ["alert"]),
    (loc("New  York"), "unrouted", ["alert"]),
    (loc(", IL"), "unrouted", ["alert"]),
    (loc("   "), "unrouted", ["alert"]),
    (loc(""), "alert", ["alert"]),
    (loc(None), "alert", ["alert"]),
    (b'{"id":"1"}', "alert", ["alert"]),
    (b'{"id":null,"location":"Chicago"}', "unrouted", ["valid"]),
    (b'{"id":"","location":"Chicago"}', "valid", ["valid"]),
    (b'{"id":7,"location":"Chicago","x":1}', "valid", ["valid"]),
    (b'{"ID":"1","LOCATION":"Chicago"}', "alert", ["alert"]),
    (b'{"id":"1","location":"Chicago"', "alert", ["alert"]),
    (b"{}", "alert", ["alert"]),
    (b"", "alert", []),
    (b'[{"id":"1","location":"Chicago"},{"id":"2","location":"Lyon"}]', "alert", ["alert", "valid"]),
    # beyond the table: odd payloads
    (None, "alert", []),
    (b"  \r\n", "alert", []),
    (b'"hello"', "alert", ["alert"]),
    (b"null", "alert", ["alert"]),
    (b"[]", "alert", []),
    (b'[1, {"id":"3","location":"Paris"}]', "alert", ["alert", "valid"]),
    (b"{'id': '5', 'location': 'Chicago'}", "valid", ["valid"]),
    (b"{'id': None, 'location': 'Chicago'}", "alert", ["alert"]),
    (b'{"id":"1","location":"Chi\xffcago"}', "unrouted", ["alert"]),
    (b'{"id":"1","location":{"city":"Chicago"}}', "unrouted", ["alert"]),
    (b'{"id":"1","location":"Chicago","first_name":NaN}', "alert", ["alert"]),
    (b"{'id': '1', 'location': '\\xa0Chicago'}", "alert", ["alert"]),
]


@pytest.fixture(scope="module")
def lookup(spark):
    lines = spark.createDataFrame(list(enumerate(DICTIONARY, 1)), "line_no long, line string")
    return CityLookup(keys_from_fields(scan_lines(lines)))


@pytest.fixture(scope="module")
def messages(spark):
    rows = [("t", 0, i, v) for i, (v, _, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")


def test_dictionary_keys(lookup):
    keys = sorted(r.city for r in lookup.keys.collect())
    assert keys == sorted(["CITY", "CHICAGO", "NEW YORK", "PARIS", "ISLAMORADA, VILLAGE OF ISLANDS", "WASHINGTON"])


def test_strict_policy(messages, lookup):
    got = {r.offset: r.route for r in rt.strict_routed(messages, lookup).collect()}
    assert got == {i: c[1] for i, c in enumerate(CASES)}


def test_total_policy(messages, lookup):
    got = {}
    for r in rt.total_routed(messages, lookup).collect():
        got.setdefault(r.offset, []).append(r.route)
    want = {i: c[2] for i, c in enumerate(CASES) if c[2]}
    assert {k: sorted(v) for k, v in got.items()} == want


def test_numbers_nested_and_case(messages, lookup):
    rows = {r.offset: r for r in rt.strict_routed(messages, lookup).collect()}
    assert rows[20].id == "7"
    assert rows[35].location == '{"city":"Chicago"}'
    assert rows[21].p is not None and rows[21].id is None
    assert rows[22].p is None
    assert rows[23].p is not None
    assert rows[34].location == "Chi\ufffdcago"


def test_route_labels_one_pass(messages, lookup):
    labels = {r.offset: (r.strict_route, r.total_valid, r.total_alert) for r in rt.route_labels(messages, lookup).collect()}
    for i, (_, strict, total) in enumerate(CASES):
        assert labels[i] == (strict, total.count("valid"), total.count("alert"))


def test_route_counts_all_rows(messages, lookup):
    counts = {(r.policy, r.route): r.records for r in rt.route_counts(messages, lookup).collect()}
    assert counts[("strict", "valid")] == sum(c[1] == "valid" for c in CASES)
    assert counts[("strict", "unrouted")] == sum(c[1] == "unrouted" for c in CASES)
    assert counts[("total", "alert")] == sum(c[2].count("alert") for c in CASES)
    empty = rt.route_counts(messages.limit(0), lookup).collect()
    assert len(empty) == 5 and all(r.records == 0 for r in empty)


def test_no_python_or_nested_loop_in_routing_plan(messages, lookup):
    plan = rt.route_labels(messages, lookup)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan


def test_large_dictionary_falls_back_to_shuffle_join(spark, messages, lookup):
    small_limit = CityLookup(lookup.keys, max_broadcast_keys=2)
    plan = rt.strict_routed(messages, small_limit)._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" not in plan.lower()
    got = {r.offset: r.route for r in rt.strict_routed(messages, small_limit).collect()}
    assert got == {i: c[1] for i, c in enumerate(CASES)}


def test_rows_without_a_key_are_spread_in_a_shuffled_lookup(spark, lookup):
    rows = spark.range(2000).withColumn("location", F.lit(None).cast("string"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        tagged = CityLookup(lookup.keys, max_broadcast_keys=0).tag(rows).withColumn("task", F.spark_partition_id())
        sizes = [r["count"] for r in tagged.where("not matched").groupBy("task").count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 2000 and max(sizes) < 1000


def test_dictionary_scan_fields(spark):
    lines = ["a|b", '"x|y"|"q""r"|', "   ", "", "c|d|e|f|g|h|i", "|IL"]
    df = spark.createDataFrame(list(enumerate(lines, 1)), "line_no long, line string")
    got = {r.line_no: tuple(r)[1:] for r in scan_lines(df).collect()}
    assert got == {
        1: ("a", "b", None, None, None),
        2: ("x|y", 'q"r', "", None, None),
        3: ("   ", None, None, None, None),
        5: ("c", "d", "e", "f", "g"),
        6: ("", "IL", None, None, None),
    }


CSV = (
    "id,first_name,last_name,age,email,location\n"
    "1,Ana,Roy,31,a@example.com,Chicago\n"
    '2,Bo,Li,40,b@example.com,"New York, NY"\n'
    '3,"Cy ""C""",Fox,22,c@example.com,Paris\n'
    ",Di,Oz,50,d@example.com,Chicago\n"
    "5,Ed,Wu,19,e@example.com,\n"
    "6,Flo\n"
    "7,Gus,Ng,28,g@example.com,Austin, TX\n"
    "8,Zoé,Py,abc,not-an-email,Chicago\n"
).encode() + b"9,\xff\n\n"


def _decode(spark, content):
    """Header, records as (line_no, values) and rejected lines of one file."""
    files = spark.createDataFrame([("a.csv", content)], "path string, content binary")
    names = [r.names for r in read_names(files).collect()]
    header = names[0] if names else None
    records = sorted((r.line_no, [r.fields[n] for n in header]) for r in read_records(files).collect())
    return header, records, sorted((r.line_no, bytes(r.line)) for r in read_rejects(files).collect())


def test_csv_cases(spark):
    header, records, rejects = _decode(spark, CSV)
    assert header == ["id", "first_name", "last_name", "age", "email", "location"]
    got = dict(records)
    assert got[2] == ["1", "Ana", "Roy", "31", "a@example.com", "Chicago"]
    assert got[3][5] == "New York, NY"
    assert got[4][1] == 'Cy "C"'
    assert got[5][0] == ""
    assert got[6][5] == ""
    assert got[7] == ["6", "Flo", None, None, None, None]
    assert got[8][5] == "Austin"
    assert got[9][1] == "Zoé"
    assert rejects == [(10, b"9,\xff")]
    assert set(got) == {2, 3, 4, 5, 6, 7, 8, 9}


def test_csv_line_ends_bom_and_multiline(spark):
    content = '\ufeffid,"na,me"\r\n1,"two\r\nlines"\r\n\r\n3,x'.encode()
    header, records, rejects = _decode(spark, content)
    assert header == ["id", "na,me"]
    assert records == [(2, ["1", "two\nlines"]), (5, ["3", "x"])]
    assert _decode(spark, b"") == (None, [], [])
    assert _decode(spark, b"a,b\n") == (["a", "b"], [], [])


def test_csv_odd_quotes_and_lines(spark):
    assert _decode(spark, b'a,b\n"x"y"z,"q""r"\nm"n",o\n') == (["a", "b"], [(2, ['xy"z', 'q"r']), (3, ['m"n"', "o"])], [])
    # A rejected line inside a quoted field leaves the field; an empty line there stays.
    assert _decode(spark, b'a,b\n"1\n\xff\n\n2",\n,3\n') == (["a", "b"], [(2, ["1\n\n2", ""]), (6, ["", "3"])], [(3, b"\xff")])
    assert _decode(spark, b"a\nx\ry\r\n") == (["a"], [(2, ["x\ry"])], [])
    assert _decode(spark, b'a,b\n1,"open\nend') == (["a", "b"], [(2, ["1", "open\nend\n"])], [])
    assert _decode(spark, "é,\u00ff\n1,$1\\\n".encode()) == (["é", "\u00ff"], [(2, ["1", "$1\\"])], [])
    assert _decode(spark, b"\n1\n") == ([], [(2, [])], [])
    long = b"x" * 300_000
    assert _decode(spark, b'a,b\n"' + long.replace(b"x", b'x""') + b'",' + long) == (
        ["a", "b"], [(2, [long.decode().replace("x", 'x"'), long.decode()])], []
    )


def test_csv_repeated_names_keep_the_last(spark):
    files = spark.createDataFrame([("a.csv", b"a,b,a\n1,2,3\n4,5\n")], "path string, content binary")
    assert {r.line_no: r.fields for r in read_records(files).collect()} == {2: {"a": "3", "b": "2"}, 3: {"a": None, "b": "5"}}


def test_csv_plans_hold_no_python_and_no_shuffle(spark):
    files = spark.createDataFrame([("a.csv", CSV)], "path string, content binary")
    for df in (read_records(files), read_rejects(files), read_names(files)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "InArrow" not in plan and "Exchange" not in plan


def test_csv_scan_on_spark(spark):
    from routewise.sources.landing import csv_header_names, csv_records, csv_rejects, encode_messages

    files = spark.createDataFrame(
        [("file:///x/a.csv", CSV), ("file:///x/empty.csv", b""), ("s3a://b/h.csv", b"ID, id\r\n")],
        "path string, content binary",
    )
    recs = {(r.path, r.line_no): dict(r.fields) for r in csv_records(files).collect()}
    assert len(recs) == 8
    assert recs[("file:///x/a.csv", 7)] == {"id": "6", "first_name": "Flo", "last_name": None, "age": None, "email": None, "location": None}
    assert [(r.line_no, r.line) for r in csv_rejects(files).collect()] == [(10, bytearray(b"9,\xff"))]
    names = {r.path: (list(r.names), r.matches_schema) for r in csv_header_names(files).collect()}
    assert names == {"file:///x/a.csv": (["id", "first_name", "last_name", "age", "email", "location"], True), "s3a://b/h.csv": (["ID", " id"], False)}
    msgs = {r.line_no: json.loads(r.value) for r in encode_messages(files).collect()}
    assert msgs[7] == {"id": "6", "first_name": "Flo", "last_name": None, "age": None, "email": None, "location": None}


def test_json_parsed_once_per_message(messages, lookup):
    for df in (
        rt.strict_valid_routed(messages, lookup),
        rt.strict_alert_rows(messages),
        rt.strict_routed(messages, lookup).where(F.col("route") == "unrouted"),
    ):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("from_json(") == 1


def test_payload_decoded_once_per_message(messages, lookup):
    for df in (rt.strict_valid_routed(messages, lookup), rt.strict_alert_rows(messages)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("makeValid()") == 1


def test_numbers_found_anywhere_in_a_payload(spark):
    """Made-up payloads: the one number that a double can't hold stands after many others and after white space."""
    from routewise.operators.parse import parse_envelope

    filler = '"a": [1, -2, "x, 3.5 [", {"b": 4}], ' * 5_000
    payloads = [f'{{{filler}"id":{space}{n}}}' for space in ("", " \t\r\n") for n in ("-0", "1.50", "2E3")]
    rows = spark.createDataFrame([(i, p.encode()) for i, p in enumerate(payloads)], "offset int, value binary")
    found = parse_envelope(rows, keep=("offset",)).orderBy("offset").collect()
    assert [r.id for r in found] == ["-0", "1.50", "2E3"] * 2


def test_items_blanks_and_long_numbers(spark):
    """Made-up payloads: strings that hold objects are no records, numbers keep their digits."""
    from routewise.operators.parse import parse_envelope, parse_records

    payloads = [
        r'["{\"id\":\"9\",\"location\":\"Washington\"}", {"id":"8"}]',
        "\u00a0",
        " \u2028",
        '{"id":12345678901234567.123,"location":{"b":1,"a":2}}',
    ]
    rows = spark.createDataFrame([(i, p.encode()) for i, p in enumerate(payloads)], "offset int, value binary")
    records = [(r.offset, r.element, r.id) for r in parse_records(rows, keep=("offset",)).orderBy("offset", "element").collect()]
    assert records == [(0, 0, None), (0, 1, "8"), (3, 0, "12345678901234567.123")]
    envelope = {r.offset: r for r in parse_envelope(rows, keep=("offset",)).collect()}
    assert (envelope[3].id, envelope[3].location) == ("12345678901234567.123", '{"b":1,"a":2}')


def test_numbers_are_read_as_written(spark):
    """Made-up payloads: numbers that a double can't hold, beside strings and broken text that look like them."""
    from routewise.operators.parse import parse_envelope, parse_records

    long = "0." + "1234567890" * 4 + "1234"
    numbers = ["1.00000000000000000001", "0.1000000000000000055", long, "1e400", "-0", "-0.0", "1.50", "12", "-3E-7", "123456789012345678901234567890"]
    read = {f'{{"age": 7, "id" : {n} ,"email":"a:1.5,"}}': (n, "7", "a:1.5,") for n in numbers}
    read |= {
        """{'id':'it\\'s [1.5]',"age":[1.50, {"b":2.5e3,"c":"x\\"2.5"}],"email":-0}""": ("it's [1.5]", '[1.50,{"b":2.5e3,"c":"x\\"2.5"}]', "-0"),
        '{"id":1.5,"age":"' + r'long \" 1.5 ' * 9_000 + '"}': ("1.5", 'long " 1.5 ' * 9_000, None),
        '{"id":"\ufdd0","age":1.5}': ("\ufdd0", "1.5", None),
    }
    broken = ['{"id":01.5}', '{"id":1.}', '{"id":1.5,2.5:3}', '{"id":1.5 2}', '{"id":--1.5}', '{1.5:1.5}', '{"id":x1.5}', "1.5"]
    payloads = [*read, *broken]
    rows = spark.createDataFrame([(i, p.encode()) for i, p in enumerate(payloads)], "offset int, value binary")
    items = spark.createDataFrame([(i, f"[{p}, 1.5]".encode()) for i, p in enumerate(read)], "offset int, value binary")
    want = [*read.values(), *[(None, None, None)] * len(broken)]
    for found in (parse_envelope(rows, keep=("offset",)), parse_records(rows, keep=("offset",))):
        assert [(r.id, r.age, r.email) for r in found.orderBy("offset").collect()] == want
    found = parse_records(items, keep=("offset",)).where("element = 0").orderBy("offset").collect()
    assert [(r.id, r.age, r.email) for r in found] == list(read.values())


def test_open_quotes_in_dictionary_lines(spark):
    from routewise.sources.dictionary import scan_lines

    lines = spark.createDataFrame([('"abc|IL',), ('Salem|"OR|Oregon',), ("Troy",)], "line string")
    assert [tuple(r) for r in scan_lines(lines).collect()] == [
        ("abc|IL", None, None, None, None),
        ("Salem", "OR|Oregon", None, None, None),
        ("Troy", None, None, None, None),
    ]
