"""Deduplication of landed messages by ranges of seen offsets."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from routewise.config import read_table
from routewise.sources.topic import TopicSource
from routewise.streaming.aggregates import start_read_values
from routewise.streaming.runner import AVAILABLE_NOW, await_all
from routewise.streaming.seen_offsets import add_offsets


def test_ranges_equal_a_set_of_offsets():
    rng = random.Random(2)
    for _ in range(300):
        seen, starts, ends = set(), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for _ in range(rng.randint(1, 6)):
            offsets = [rng.randrange(40) for _ in range(rng.randint(0, 25))]
            first, starts, ends = add_offsets(np.array(offsets, dtype=np.int64), starts, ends)
            want = []
            for offset in offsets:
                want.append(offset not in seen)
                seen.add(offset)
            assert first.tolist() == want
        assert [x for a, b in zip(starts, ends) for x in range(a, b)] == sorted(seen)
        assert all(a > b for a, b in zip(starts[1:], ends))


def test_state_grows_with_gaps_and_survives_a_restart(spark, tables, tmp_path):
    """The topic comes in two runs, the second with copies of messages from the first."""
    records = read_table(spark, tables, "topic_records").where("partition is not null and offset is not null")
    late = F.pmod(F.hash("partition", "offset"), F.lit(2)) == 0
    topic, out, checkpoint = f"{tmp_path}/topic", f"{tmp_path}/values", f"{tmp_path}/checkpoint"
    source = TopicSource(path=topic, seen_ranges=True)
    for part in (records.where(~late), records):
        part.repartition(3).write.mode("append").parquet(topic)
        await_all([start_read_values(spark, source, out, checkpoint, AVAILABLE_NOW)])
    columns = ["partition", "offset", "timestamp", "value"]
    got = [tuple(r) for r in spark.read.parquet(out).select(columns).collect()]
    want = [tuple(r) for r in records.select(columns).distinct().collect()]
    assert len(got) == len(want) and set(got) == set(want)
    state = spark.read.format("statestore").option("stateVarName", "ranges").load(checkpoint)
    ranges = state.select(F.sum(F.size("value.starts"))).first()[0]
    gaps = records.select("partition", "offset").distinct().withColumn("before", F.expr("lag(offset) over (partition by partition order by offset)"))
    assert ranges == gaps.where("before is null or offset > before + 1").count() < len(want) / 10
