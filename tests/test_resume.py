"""The total job after a crash in mid-batch."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from routewise.plans import batch, streams
from routewise.schemas import ALERT_TABLE, CLEAN_FIELDS, VALID_TABLE
from routewise.sinks.rest import CutOffTransport, DryRunTransport, RestTarget, post_once, read_outbox


def _sent(spark, outbox):
    return Counter(r.record for r in read_outbox(spark, outbox).select(F.explode(F.from_json("body", "array<string>")).alias("record")).collect())


def test_a_repeated_batch_sends_only_what_was_not_accepted(spark, tmp_path):
    """Made-up records; the repeated batch comes with its rows dealt out anew."""
    records = spark.range(1_000).select(F.to_json(F.struct((F.col("id") % 300).alias("id"))).alias("json"))
    want, outbox = Counter(r.json for r in records.collect()), str(tmp_path)

    def target(transport):
        return RestTarget("https://rest.example.invalid", "key", transport, chunk_size=30, retries=0)

    with pytest.raises(Exception, match="lost"):
        post_once(records.repartition(3), target(CutOffTransport("t")), "t", 1, outbox)
    first = _sent(spark, outbox)
    assert 0 < first.total() < 1_000
    post_once(records.repartition(7), target(DryRunTransport()), "t", 1, outbox)
    assert _sent(spark, outbox) == want
    post_once(records.repartition(2), target(DryRunTransport(fail_tables=("t",))), "t", 1, outbox)
    assert _sent(spark, outbox) == want


def test_no_record_is_lost_or_sent_twice_by_a_restart(spark, tables, caplog):
    with caplog.at_level("INFO", logger="routewise.plans"):
        got = Counter(map(tuple, streams.total_routing_resume(spark, tables).collect()))
    assert "broke off" in caplog.text
    want = Counter()
    for table, rows in ((VALID_TABLE, batch.total_valid), (ALERT_TABLE, batch.total_alerts)):
        want += Counter((table, *r) for r in rows(spark, tables).select(*CLEAN_FIELDS).collect())
    assert got == want


def test_a_task_sends_many_requests(spark, tmp_path):
    """Made-up records, one in each request; what a failing task sent before stays in the ledger."""
    records, outbox = spark.range(400).select(F.to_json(F.struct("id")).alias("json")), str(tmp_path)
    for transport in (CutOffTransport("t"), DryRunTransport()):
        target = RestTarget("https://rest.example.invalid", "key", transport, chunk_size=1, retries=0)
        if isinstance(transport, CutOffTransport):
            with pytest.raises(Exception, match="lost"):
                post_once(records, target, "t", 1, outbox)
            assert 350 <= _sent(spark, outbox).total() < 400
        else:
            post_once(records, target, "t", 1, outbox)
    assert _sent(spark, outbox) == Counter(r.json for r in records.collect())
    assert len(read_outbox(spark, outbox).inputFiles()) < 100
