"""Streaming aggregates and plain stream reads of the input topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from routewise.operators import routing as rt
from routewise.operators.lookup import CityLookup
from routewise.schemas import MESSAGE_KEY
from routewise.sources.topic import TopicSource, distinct_messages, read_distinct_stream, read_topic_stream
from routewise.streaming.runner import with_trigger
from routewise.streaming.seen_offsets import rocksdb_state


def routes_by_hour_stream(spark: SparkSession, source: TopicSource, lookup: CityLookup) -> DataFrame:
    """Strict routes counted per hour of message time.

    No watermark: a late message counts in its own hour whenever it arrives.
    The state is one counter per (hour, route), which grows with the time
    span, not with the number of messages.
    """
    # Copies are dropped after routing, so the state holds keys and routes but no payloads.
    routed = rt.strict_routed(read_topic_stream(spark, source), lookup)
    routed = routed.select(*MESSAGE_KEY, utc_hour(F.col("timestamp")).alias("hour"), "route")
    routed = distinct_messages(routed, deduplicate=not source.is_kafka)
    return routed.groupBy("hour", "route").agg(F.count(F.lit(1)).alias("records"))


def utc_hour(ts):
    """The UTC hour a timestamp falls in, whatever the session time zone."""
    micros_per_hour = 3_600_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(micros_per_hour)) * F.lit(micros_per_hour))


def start_snapshots(spark: SparkSession, schema: StructType, folder: str) -> None:
    """An empty snapshot, so that the folder can be read before the first batch."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{folder}/batch_id=-1")


def snapshot_writer(folder: str, finish=None):
    """A ``foreachBatch`` function that writes ``finish(batch)`` under its batch id; a repeated batch replaces itself.

    Snapshots of earlier batches are never removed: how long they stay is up to the owner of ``folder``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        result = finish(batch) if finish is not None else batch
        (
            result.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(folder)
        )

    return write


def start_routes_by_hour(
    spark: SparkSession,
    source: TopicSource,
    lookup: CityLookup,
    folder: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Write the complete result after every batch, one snapshot per batch id
    (idempotent when a batch is re-run)."""
    agg = routes_by_hour_stream(spark, source, lookup.snapshot())
    start_snapshots(spark, agg.schema, folder)
    w = agg.writeStream.outputMode("complete").foreachBatch(snapshot_writer(folder)).option(
        "checkpointLocation", checkpoint
    )
    return with_trigger(w, trigger).start()


def start_unmatched_heavy_hitters(
    spark: SparkSession,
    source: TopicSource,
    lookup: CityLookup,
    folder: str,
    checkpoint: str,
    trigger: dict | None = None,
    min_share: float = 0.0075,
    max_items_tracked: int = 65536,
) -> StreamingQuery:
    """Heavy unknown locations over the stream, in bounded memory.

    The streaming state is one frequent-items sketch plus a count; after
    every batch the current heavy keys are written as a snapshot.
    """
    messages = read_distinct_stream(spark, source)
    summary = rt.heavy_key_sketch(rt.unmatched_keys(messages, lookup.snapshot()), max_items_tracked)
    w = summary.writeStream.outputMode("complete").foreachBatch(
        snapshot_writer(folder, lambda b: rt.heavy_keys_from_sketch(b, min_share))
    ).option("checkpointLocation", checkpoint)
    return with_trigger(w, trigger).start()


def read_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The most recent complete result written by :func:`start_routes_by_hour`."""
    snaps = spark.read.parquet(folder)
    latest = snaps.agg(F.max("batch_id").alias("batch_id"))
    return snaps.join(latest, on="batch_id").drop("batch_id")


def start_read_values(
    spark: SparkSession, source: TopicSource, folder: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Land each distinct message's partition, offset, timestamp and raw value."""
    msgs = read_distinct_stream(spark, source)
    w = (
        msgs.select("partition", "offset", "timestamp", "value")
        .writeStream.format("parquet")
        .option("path", folder)
        .option("checkpointLocation", checkpoint)
    )
    with rocksdb_state(spark, source.seen_ranges):
        return with_trigger(w, trigger).start()
