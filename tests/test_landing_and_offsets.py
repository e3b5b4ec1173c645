"""Landing exports and topic bookkeeping on the test tables."""

from __future__ import annotations

import csv
import json
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from routewise.operators import offsets
from routewise.plans import batch, publish
from routewise.sources import landing
from tests.brute import dictionary_keys, matched


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    for name in ("topic_records", "committed_offsets", "landing_files", "source_candidates"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _norm(rows):
    def cell(v):
        if isinstance(v, (bytes, bytearray, memoryview)):
            return bytes(v)
        if hasattr(v, "tzinfo") and v.tzinfo is not None:
            return v.replace(tzinfo=None)
        return v

    return Counter(tuple(cell(v) for v in r) for r in rows)


@pytest.mark.parametrize(
    "name,sql",
    [
        ("redelivered_records", offsets.REDELIVERED_RECORDS_SQL),
        ("repeated_payloads", offsets.REPEATED_PAYLOADS_SQL),
        ("lost_offsets", offsets.LOST_OFFSETS_SQL),
        ("pending_offsets", offsets.PENDING_OFFSETS_SQL),
        ("csv_fallback", landing.CHOSEN_SOURCES_SQL),
    ],
)
def test_against_reference_sql(spark, tables, name, sql):
    want = _duck(tables, sql)
    df = getattr(batch, name)(spark, tables)
    assert _norm(df.collect()) == _norm(want)


def _brute_file(content: bytes):
    """Header and {line_no: values} with the csv module over the decoded lines."""
    lines = content.split(b"\n")
    if lines and lines[-1] == b"":
        lines.pop()
    good = []
    for i, raw in enumerate(lines, 1):
        if raw.endswith(b"\r") and (i < len(lines) or content.endswith(b"\n")):
            raw = raw[:-1]
        try:
            good.append((i, raw.decode("utf-8")))
        except UnicodeDecodeError:
            pass
    if good and good[0][1].startswith("\ufeff"):
        good[0] = (good[0][0], good[0][1][1:])
    starts = [n for n, _ in good]
    out = []
    reader = csv.reader(iter([t + "\n" for _, t in good]))
    consumed = 0
    for row in reader:
        first = starts[consumed]
        consumed = reader.line_num
        if row:
            out.append((first, row))
    if not out:
        return None, {}
    header = out[0][1]
    recs = {n: [v[i] if i < len(v) else None for i in range(len(header))] for n, v in out[1:]}
    return header, recs


def test_csv_scan_matches_csv_module(spark, tables):
    files = pq.read_table(f"{tables}/landing_files.parquet").to_pylist()
    want = {}
    for f in files:
        header, recs = _brute_file(f["content"])
        for n, vals in recs.items():
            want[(f["path"], n)] = dict(zip(header, vals))
    got = {(r.path, r.line_no): dict(r.fields) for r in batch.csv_scan(spark, tables).collect()}
    assert got == want
    s3 = {(r.path, r.line_no) for r in batch.object_store_scan(spark, tables).collect()}
    assert s3 == {k for k in want if k[0].startswith("s3a://")}


def test_publish_plans(spark, tables):
    files = {f["path"]: f for f in pq.read_table(f"{tables}/landing_files.parquet").to_pylist()}
    chosen = {r.dataset: r.uri for r in batch.csv_fallback(spark, tables).collect()}
    published = publish.publish_customer_exports(spark, tables).collect()
    want = Counter()
    for ds, uri in chosen.items():
        if uri is None:
            continue
        header, recs = _brute_file(files[uri]["content"])
        for n, vals in recs.items():
            want[(ds, uri, n, json.dumps(dict(zip(header, vals)), sort_keys=True))] += 1
    got = Counter((r.dataset, r.path, r.line_no, json.dumps(json.loads(r.value), sort_keys=True)) for r in published)
    assert got == want
    counts = {r.dataset: (r.uri, r.published, r.rejected_lines) for r in batch.publish_count(spark, tables).collect()}
    assert set(counts) == set(chosen)
    per_ds = Counter(k[0] for k in want.elements())
    rejects = Counter((r.path) for r in batch.csv_rejects(spark, tables).collect())
    for ds, uri in chosen.items():
        assert counts[ds] == (uri, per_ds.get(ds, 0), rejects.get(uri, 0) if uri else 0)


def test_route_csv_exports(spark, tables):
    d = dictionary_keys(tables)
    rows = batch.route_csv_exports_batch(spark, tables).collect()
    pub = {(r.dataset, r.line_no): json.loads(r.value) for r in publish.publish_customer_exports(spark, tables).collect()}
    assert len(rows) == len(pub)
    for r in rows:
        fields = pub[(r.dataset, r.line_no)]
        assert r.route == ("valid" if matched(fields.get("location"), d) else "alert")
        assert r.id == fields.get("id") and r.country == fields.get("location")


def test_header_names(spark, tables):
    files = pq.read_table(f"{tables}/landing_files.parquet").to_pylist()
    got = {r.path: (list(r.names), r.matches_schema) for r in batch.csv_header_names(spark, tables).collect()}
    assert set(got) == {f["path"] for f in files if f["content"]}
    for f in files:
        if f["content"]:
            assert got[f["path"]][0] == (_brute_file(f["content"])[0] or [])
    for path, (names, ok) in got.items():
        assert ok == (sorted(names) == sorted(["id", "first_name", "last_name", "age", "email", "location"]))


def test_late_messages(spark, tables):
    rows = pq.read_table(f"{tables}/topic_records.parquet").to_pylist()
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    want = {}
    by_part = {}
    for (topic, part, off), r in seen.items():
        by_part.setdefault((topic, part), []).append((off, r["timestamp"]))
    for (topic, part), items in by_part.items():
        items.sort()
        best = None
        for off, ts in items:
            if best is not None and ts < best:
                want[(part, off)] = (ts, best)
            best = ts if best is None or ts > best else best
    from routewise.operators.offsets import late_messages
    from routewise.plans.tables import Tables

    for size in (7, 1 << 16):
        got = {(r.partition, r.offset): (r.timestamp, r.latest_earlier, r.late_seconds) for r in late_messages(Tables(spark, tables).messages(), bucket_size=size).collect()}
        assert set(got) == set(want)
        for k, (ts, best) in want.items():
            assert got[k][1].replace(tzinfo=None) == best.replace(tzinfo=None)
            assert abs(got[k][2] - (best - ts).total_seconds()) < 1e-6


def test_object_store_reader_lists_and_reads(spark, tmp_path):
    stored = tmp_path / "a.csv"
    stored.write_bytes(b"id\n1\n")
    files = landing.read_object_store(spark, [str(stored)])
    assert [r.fields for r in landing.csv_records(files).collect()] == [{"id": "1"}]
