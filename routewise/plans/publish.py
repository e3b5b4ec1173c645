"""Publishing customer exports onto the input topic.

Each export is read from its first usable source; every CSV record becomes
one keyless JSON message (all header names as keys, missing fields as null).
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.config import new_run_dir
from routewise.functions.jsoncodec import to_json_keep_nulls
from routewise.operators.sent import count_copies, message_id, unsent_records
from routewise.plans.tables import Tables
from routewise.sinks.topics import TopicSink
from routewise.sources import csvfile
from routewise.sources import landing as ld

log = logging.getLogger("routewise.publish")


def _publish(exports: DataFrame, sink: TopicSink, run_dir: str) -> tuple[DataFrame, DataFrame]:
    """Send the records of ``exports`` (dataset, path, content); the messages, and counts per dataset and path.

    Each export is parsed once. What is sent, returned and counted is read from the parsed
    messages in ``run_dir``.
    """
    parsed = f"{run_dir}/messages"
    rows = csvfile.read_files(exports, carry=["dataset"]).withColumn("value", to_json_keep_nulls(F.col("fields"))).drop("fields")
    rows.write.parquet(parsed)
    rows = exports.sparkSession.read.schema(rows.schema).parquet(parsed)
    messages = rows.where("line_no is not null").select("dataset", "path", "line_no", "value")
    log.info("published %d messages to %s", sink.write_batch(messages.select("value")), sink.topic)
    counts = rows.groupBy("dataset", "path").agg(F.count("line_no").alias("published"), F.max("rejected_lines").alias("rejected_lines"))
    return messages, counts


def publish_exports(
    candidates: DataFrame, files: DataFrame, sink: TopicSink, run_dir: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Append one keyless message per record to ``sink``.

    Returns ``(messages, report)``: the published messages with their
    dataset, path and first line number, and per dataset the chosen uri (null
    when no source exists), messages published and lines rejected as invalid
    UTF-8. Both are kept in ``run_dir``, by default a new one.
    """
    messages, counts = _publish(ld.chosen_files(candidates, files), sink, run_dir or new_run_dir(candidates.sparkSession, "publish"))
    report = ld.choose_sources(candidates, files).join(counts.drop("path"), "dataset", "left")
    return messages, report.select("dataset", "uri", "published", "rejected_lines").fillna(0, ["published", "rejected_lines"])


def publish_locations(
    candidates: DataFrame, sink: TopicSink, run_dir: str, read: Callable[[str], bytes] = ld.read_location
) -> tuple[DataFrame, DataFrame]:
    """Publish exports straight from the locations in ``candidates`` (dataset, priority, uri).

    The sources are copied into ``run_dir`` before the first message is sent,
    so a repeated task can't change source midway. Returns ``(messages,
    report)`` as :func:`publish_exports` does; the report also lists the
    locations that failed.
    """
    spark = candidates.sparkSession
    copies = f"{run_dir}/sources"
    ld.fetch_exports(candidates, read).write.parquet(copies)
    exports = spark.read.parquet(copies)
    messages, counts = _publish(exports, sink, run_dir)
    report = counts.join(exports.select("dataset", "failures"), "dataset")
    return messages, report.select("dataset", F.col("path").alias("uri"), "published", "rejected_lines", "failures")


def read_sent(spark: SparkSession, ledger: str) -> DataFrame:
    """What earlier runs noted in the folder ``ledger``: copies sent of each message. A missing folder reads as empty."""
    schema = "dataset string, message string, copies long"
    try:
        return spark.read.schema(schema).parquet(ledger)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def publish_new_records(
    candidates: DataFrame, files: DataFrame, sink: TopicSink, ledger: str, run_dir: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Append to ``sink`` what earlier runs have not sent of each export, and note it in ``ledger``.

    Returns the messages sent, and a report of sent and already known records for each
    dataset. The note is written after the messages: a run that breaks off between the two
    sends them again the next time, but none is ever missed.
    """
    spark = candidates.sparkSession
    run_dir = run_dir or new_run_dir(spark, "publish-new")
    fields = F.col("fields")
    records = csvfile.read_records(ld.chosen_files(candidates, files), carry=["dataset"]).select(
        "dataset", "path", "line_no", to_json_keep_nulls(fields).alias("value"), message_id(fields).alias("message")
    )
    records.write.parquet(f"{run_dir}/records")
    records = spark.read.schema(records.schema).parquet(f"{run_dir}/records")
    new = unsent_records(records, read_sent(spark, ledger))
    new.write.parquet(f"{run_dir}/new")
    new = spark.read.schema(new.schema).parquet(f"{run_dir}/new")

    log.info("published %d new messages to %s", sink.write_batch(new.select("value")), sink.topic)
    count_copies(new).write.mode("append").parquet(ledger)
    sent = new.groupBy("dataset").agg(F.count("*").alias("sent"))
    report = records.groupBy("dataset").agg(F.count("*").alias("records")).join(sent, "dataset", "left").fillna(0, ["sent"])
    return new.select("dataset", "path", "line_no", "value"), report.select("dataset", "sent", (F.col("records") - F.col("sent")).alias("known"))


def publish_customer_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the exports to a topic folder in a new run directory; the messages sent."""
    t = Tables(spark, folder)
    run_dir = new_run_dir(spark, "publish")
    messages, _ = publish_exports(t.source_candidates(), t.landing_files(), TopicSink("customers-raw", path=f"{run_dir}/topic"), run_dir)
    return messages
