"""Plans over the exported tables that also write lasting outputs, each to a new run directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.config import new_run_dir
from routewise.functions.jsoncodec import clean_struct, to_json_omit_nulls
from routewise.operators import dead_letters, typed
from routewise.operators import routing as rt
from routewise.plans.tables import Tables
from routewise.schemas import CLEAN_FIELDS
from routewise.sinks.topics import TopicSink
from routewise.sources.topic import collapse_copies

log = logging.getLogger("routewise.plans")


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def recover_dead_letters(
    spark: SparkSession, folder: str, valid_topic: TopicSink | None = None, run_dir: str | None = None
) -> DataFrame:
    """Customers won back from the strict alerts; the valid ones are appended to the valid topic."""
    t = Tables(spark, folder)
    run_dir = run_dir or new_run_dir(spark, "recovered")
    recovered = _stored(dead_letters.recover_dead_letters(t.records(), t.lookup()), f"{run_dir}/recovered")
    sink = valid_topic or TopicSink("customers-usa", path=f"{run_dir}/valid_topic")
    valid = recovered.where(F.col("route") == rt.VALID)
    sent = sink.write_batch(valid.select(to_json_omit_nulls(clean_struct()).alias("value")))
    log.info("appended %d recovered customers to %s", sent, sink.topic)
    return recovered


def typed_customers(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Strict-valid customers as a typed table; values that do not fit go to a quarantine table.

    ``customers`` and ``quarantine`` (partition, offset, field, text) in ``run_dir`` hold the
    two. The second is made from the first, so messages are parsed once.
    """
    t = Tables(spark, folder)
    run_dir = run_dir or new_run_dir(spark, "typed-customers")
    valid = rt.strict_valid_routed(t.records(), t.lookup()).withColumn("country", F.col("location"))
    rows = collapse_copies(valid.select("topic", "partition", "offset", "timestamp", *CLEAN_FIELDS))
    customers = _stored(typed.typed_customers(rows), f"{run_dir}/customers")
    customers.where(F.size("unfit") > 0).select("partition", "offset", F.inline("unfit")).write.parquet(f"{run_dir}/quarantine")
    return customers.withColumn("unfit", F.col("unfit.field")).withColumnRenamed("unfit", "rejected")
