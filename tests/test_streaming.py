"""Streaming jobs: outputs equal the batch plans; restarts, replays and delivery policies."""

from __future__ import annotations

import time
import base64
import glob
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from routewise.config import new_run_dir
from routewise.plans import batch, streams
from routewise.plans.tables import Tables
from routewise.schemas import CLEAN_FIELDS
from routewise.sinks.rest import RestTarget
from routewise.sources.topic import TopicSource, read_topic_stream
from routewise.streaming.runner import AVAILABLE_NOW, await_all


@pytest.fixture(scope="module")
def small():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, os.environ.get("ROUTEWISE_STREAM_SCALE", "sf0.001"))


def _clean_json(row) -> str:
    return json.dumps({k: row[k] for k in CLEAN_FIELDS if row[k] is not None}, sort_keys=True)


def test_strict_job_equals_batch(spark, small):
    out = streams.strict_routing_job(spark, small).collect()
    by_sink = {}
    for r in out:
        by_sink.setdefault(r.sink, []).append(r.payload)
    valid = Counter(_clean_json(r) for r in batch.strict_valid(spark, small).collect())
    for sink in ("valid_files", "valid_topic"):
        assert Counter(json.dumps(json.loads(p), sort_keys=True) for p in by_sink[sink]) == valid
    alerts = batch.strict_alerts(spark, small).collect()
    got_alert_values = Counter(
        base64.b64decode(json.loads(p)["value"]) if "value" in json.loads(p) else None for p in by_sink["alert_files"]
    )
    assert got_alert_values == Counter(bytes(r.value) if r.value is not None else None for r in alerts)
    dead = Counter(by_sink["dead_letter"])
    assert dead == Counter(None if r.value is None else bytes(r.value).decode("utf-8", "replace") for r in alerts)


def test_fanout_and_replay(spark, small):
    counts = {r.sink: r.records for r in streams.stream_fanout(spark, small).collect()}
    n_valid = batch.strict_valid(spark, small).count()
    n_alert = batch.strict_alerts(spark, small).count()
    assert counts == {"valid_files": n_valid, "valid_topic": n_valid, "alert_files": n_alert, "dead_letter": n_alert}
    replay = Counter(tuple(r) for r in streams.strict_routing_replay(spark, small).collect())
    assert sum(replay.values()) == 2 * n_valid + 2 * n_alert


def test_alert_files_envelope(spark, small):
    got = streams.stream_alert_files(spark, small)
    want = batch.strict_alerts(spark, small).drop("partition", "offset")
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())


def test_read_values_and_strings(spark, small):
    vals = streams.stream_read_values(spark, small)
    msgs = Tables(spark, small).messages().select("partition", "offset", "timestamp", "value")
    assert Counter(tuple(r) for r in vals.collect()) == Counter(tuple(r) for r in msgs.collect())
    strings = {(r.partition, r.offset): r.text for r in streams.stream_read_strings(spark, small).collect()}
    for r in msgs.collect():
        assert strings[(r.partition, r.offset)] == (None if r.value is None else bytes(r.value).decode("utf-8", "replace"))


def test_routes_by_hour(spark, small):
    got = {(r.hour, r.route): r.records for r in streams.routes_by_hour(spark, small).collect()}
    labels = batch.route_labels(spark, small).alias("l").join(
        Tables(spark, small).messages().select("partition", "offset", "timestamp"), ["partition", "offset"]
    )
    want = labels.groupBy(F.date_trunc("hour", "timestamp").alias("hour"), F.col("strict_route").alias("route")).count()
    assert got == {(r.hour, r.route): r["count"] for r in want.collect()}


def _total_rows(spark, folder):
    v = batch.total_valid(spark, folder).select(F.lit("customers_usa").alias("t"), *CLEAN_FIELDS)
    a = batch.total_alerts(spark, folder).select(F.lit("customers_alerts").alias("t"), *CLEAN_FIELDS)
    return Counter(tuple(r) for r in v.unionByName(a).collect())


def test_total_job_inserts_each_record_once(spark, small):
    got = Counter(tuple(r) for r in streams.total_routing_job(spark, small).collect())
    assert got == _total_rows(spark, small)
    recs = streams.rest_requests(spark, small).collect()
    for r in recs:
        obj = json.loads(r.record)
        assert all(v is not None for v in obj.values())
    assert len(recs) == sum(got.values())


def test_skip_empty(spark, small, tmp_path):
    folder = str(tmp_path / "tables")
    Tables(spark, small).topic_records().repartition(4).write.parquet(f"{folder}/topic_records.parquet")
    spark.read.parquet(f"{small}/city_lines.parquet").write.parquet(f"{folder}/city_lines.parquet")
    rows = streams.rest_skip_empty(spark, folder, files_per_batch=1).collect()
    assert len({r.batch_id for r in rows}) > 1
    assert all(r.records >= 1 for r in rows)
    assert sum(r.records for r in rows) == sum(_total_rows(spark, small).values())


def test_heavy_hitters_over_the_stream(spark, small):
    from routewise.streaming.aggregates import read_latest_snapshot, start_unmatched_heavy_hitters

    t = Tables(spark, small)
    run = new_run_dir(spark, "heavy-test")
    src = TopicSource(path=f"{small}/topic_records.parquet*")
    q = start_unmatched_heavy_hitters(spark, src, t.lookup(), f"{run}/snap", f"{run}/cp", AVAILABLE_NOW)
    await_all([q])
    got = {r.location_key: r.approx_records for r in read_latest_snapshot(spark, f"{run}/snap").collect()}
    want = {r.location_key: r.approx_records for r in batch.approx_top_unmatched_locations(spark, small).collect()}
    assert got == want and got


def test_rest_retries_transient_failures(spark, tmp_path):
    from routewise.sinks.rest import RestError, post_json_records

    class FlakyOnce:
        # made-up endpoint behaviour for the test: the first attempt per chunk fails
        def __init__(self, folder):
            self.folder = folder

        def post(self, url, headers, body, timeout, context):
            import hashlib

            digest = hashlib.sha1(body).hexdigest()
            marker = os.path.join(self.folder, digest)
            if not os.path.exists(marker):
                open(marker, "w").close()
                raise RestError("HTTP 503")
            with open(os.path.join(self.folder, "ok-" + digest), "w") as f:
                f.write(body.decode())

    folder = str(tmp_path)
    target = RestTarget("https://db.example.invalid", "made-up-key", transport=FlakyOnce(folder), chunk_size=3, backoff_seconds=0.01)
    records = spark.createDataFrame([(json.dumps({"id": str(i)}),) for i in range(10)], "json string").coalesce(1)
    post_json_records(records, target, "customers_usa")
    sent = [json.loads(open(os.path.join(folder, f)).read()) for f in os.listdir(folder) if f.startswith("ok-")]
    assert sorted(int(r["id"]) for body in sent for r in body) == list(range(10))


def test_dictionary_from_text_file(spark, tmp_path):
    from routewise.sources.dictionary import load_dictionary

    # made-up dictionary file for the test
    path = tmp_path / "cities.csv"
    path.write_text("City|State short\n Springfield |IL\n\nsalem|OR\n|XX\n")
    keys = sorted(r.city for r in load_dictionary(spark, str(path), fmt="text").collect())
    assert keys == ["CITY", "SALEM", "SPRINGFIELD", "WASHINGTON"]


@pytest.fixture(scope="module")
def part_files(spark, small, tmp_path_factory):
    """The topic table as a folder of several files, as large tables are stored."""
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in ("topic_records", "city_lines"):
        spark.read.parquet(f"{small}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_streams_read_tables_of_several_files(spark, small, part_files):
    for plan in (streams.stream_read_values, streams.stream_valid_files, streams.stream_dead_letter, streams.total_routing_job):
        want = Counter(map(str, plan(spark, small).collect()))
        assert want and Counter(map(str, plan(spark, part_files).collect())) == want, plan.__name__


def test_topic_without_messages(spark, small, tmp_path):
    folder = str(tmp_path)
    Tables(spark, small).topic_records().where("false").write.parquet(f"{folder}/topic_records.parquet")
    spark.read.parquet(f"{small}/city_lines.parquet").write.parquet(f"{folder}/city_lines.parquet")
    for plan in (streams.total_routing_job, streams.rest_skip_empty, streams.routes_by_hour):
        assert plan(spark, folder).count() == 0, plan.__name__


def test_a_failed_sink_stops_the_others(spark, small, tmp_path):
    def fail(batch, batch_id):
        raise ValueError("made-up failure")

    source = TopicSource(path=f"{small}/topic_records.parquet*")
    stream = read_topic_stream(spark, source)
    endless = stream.writeStream.format("noop").option("checkpointLocation", str(tmp_path / "a")).start()
    broken = stream.writeStream.foreachBatch(fail).option("checkpointLocation", str(tmp_path / "b")).start()
    with pytest.raises(RuntimeError, match="made-up failure"):
        await_all([endless, broken])
    assert not endless.isActive and not broken.isActive
