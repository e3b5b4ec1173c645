"""A table of current customers that a stream keeps up to date.

Every micro-batch appends the latest record of each customer it saw, and the
records without an id beside them. Readers take each customer's latest record
over all batches. What is latest depends on the records alone, so late
messages, repeated batches, redelivered copies and a replay of the whole topic
change nothing, and the stream needs no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from routewise.operators.customers import has_id, latest_records
from routewise.operators.lookup import CityLookup
from routewise.operators.parse import parse_records
from routewise.schemas import ALERT_TABLE, VALID_TABLE
from routewise.sources.topic import TopicSource, read_topic_stream
from routewise.streaming.aggregates import snapshot_writer, start_snapshots
from routewise.streaming.runner import with_trigger


def start_current_customers(
    spark: SparkSession, source: TopicSource, folder: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start the stream; ``folder`` gets ``customers`` and ``without_id``, each cut by batch."""
    records = parse_records(read_topic_stream(spark, source))
    start_snapshots(spark, latest_records(records).schema, f"{folder}/customers")
    start_snapshots(spark, records.schema, f"{folder}/without_id")
    write_customers = snapshot_writer(f"{folder}/customers", latest_records)
    write_rest = snapshot_writer(f"{folder}/without_id", lambda batch: batch.where(~has_id()))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_customers(batch, batch_id)
            write_rest(batch, batch_id)
        finally:
            batch.unpersist()

    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def read_current_customers(spark: SparkSession, folder: str, lookup: CityLookup) -> DataFrame:
    """One row per customer: the latest record, and the table its location belongs to."""
    latest = latest_records(spark.read.parquet(f"{folder}/customers"))
    return lookup.tag(latest).select(
        "id",
        "first_name",
        "last_name",
        "age",
        "email",
        F.col("location").alias("country"),
        F.when(F.col("matched"), VALID_TABLE).otherwise(ALERT_TABLE).alias("table_name"),
        F.col("timestamp").alias("updated_at"),
    )
