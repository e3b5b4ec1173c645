"""Streaming plans over the exported tables.

Each plan runs its Structured Streaming job to completion (``availableNow``,
unless the plan is about the trigger itself) in a new run directory under the
session's checkpoint folder, then returns the job's output read back as a
batch DataFrame. The landed topic table stands in for the Kafka topic, and
output topics are folders in the run directory.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.config import materialize, new_run_dir, staged
from routewise.functions.text import decode_utf8
from routewise.operators import erasure
from routewise.operators import offsets as off
from routewise.operators.customers import anonymous_counts
from routewise.operators.parse import parse_envelope
from routewise.plans.tables import TOPIC_RECORDS, Tables
from routewise.schemas import ALERT_TABLE, CLEAN_FIELDS, VALID_TABLE
from routewise.sinks.jdbc import embedded_derby
from routewise.sinks.rest import (
    API_KEY_CONF,
    BASE_URL_CONF,
    CutOffTransport,
    DryRunTransport,
    RestTarget,
    read_outbox,
    read_request_log,
    start_request_log,
)
from routewise.sources.topic import TopicSource
from routewise.streaming import aggregates as agg
from routewise.streaming import strict_job as sj
from routewise.streaming.customers_job import read_current_customers, start_current_customers
from routewise.streaming.runner import AVAILABLE_NOW, await_all
from routewise.streaming.total_job import FIXED_INTERVAL, JdbcRouteWriter, RestRouteWriter, start_total_job

log = logging.getLogger("routewise.plans")

_CLEAN_SCHEMA = ", ".join(f"{c} string" for c in CLEAN_FIELDS)


def _source(t: Tables, **kwargs) -> TopicSource:
    # The pattern fits a table stored as one file and one stored as a folder of files.
    return TopicSource(path=f"{t.path(TOPIC_RECORDS)}*", **kwargs)


# -- strict job ---------------------------------------------------------------


def _run_strict(spark: SparkSession, folder: str, sinks=sj.SINKS, run_dir: str | None = None, **kwargs):
    t = Tables(spark, folder)
    outputs = sj.StrictOutputs(run_dir or new_run_dir(spark, "strict"))
    queries = sj.start_strict_job(spark, _source(t), t.lookup(), outputs, sinks=sinks, trigger=AVAILABLE_NOW, **kwargs)
    await_all(queries)
    return outputs


def _sink_payloads(spark: SparkSession, outputs: sj.StrictOutputs) -> DataFrame:
    valid_files = sj.read_lines(spark, outputs.path("valid_files")).select(
        F.lit("valid_files").alias("sink"), F.col("value").alias("payload")
    )
    valid_topic = spark.read.parquet(outputs.path("valid_topic")).select(
        F.lit("valid_topic").alias("sink"), F.col("value").alias("payload")
    )
    alert_files = sj.read_lines(spark, outputs.path("alert_files")).select(
        F.lit("alert_files").alias("sink"), F.col("value").alias("payload")
    )
    dead_letter = spark.read.parquet(outputs.path("dead_letter")).select(
        F.lit("dead_letter").alias("sink"), decode_utf8(F.col("value")).alias("payload")
    )
    return valid_files.unionByName(valid_topic).unionByName(alert_files).unionByName(dead_letter)


def strict_routing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every record the four strict sinks wrote, as (sink, payload)."""
    return _sink_payloads(spark, _run_strict(spark, folder))


def strict_routing_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Run the strict job, then replay the whole topic in a fresh run directory.

    The replay has no checkpoint, so it starts from the earliest offset; the
    first run's outputs and checkpoints are left as they are.
    """
    _run_strict(spark, folder)
    return _sink_payloads(spark, _run_strict(spark, folder))


def strict_routing_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Restart the four sinks from their committed offsets; rows each appended.

    Restart points come from the commit log (latest batch per sink and
    partition, raised past expired offsets). Each sink writes its normal
    payload plus the source partition and offset.
    """
    t = Tables(spark, folder)
    points = materialize(off.restart_points(t.topic_records(), t.commits()))
    outputs = _run_strict(spark, folder, restart_points=points, audit=True)
    clean = [*CLEAN_FIELDS]
    valid_files = spark.read.schema(f"partition int, offset long, {_CLEAN_SCHEMA}").json(outputs.path("valid_files"))
    valid_topic = spark.read.parquet(outputs.path("valid_topic")).select(
        "partition", "offset", F.from_json("value", _CLEAN_SCHEMA).alias("r")
    ).select("partition", "offset", *[F.col("r").getField(c).alias(c) for c in clean])
    alert_files = spark.read.schema(f"partition int, offset long, {_CLEAN_SCHEMA}").json(outputs.path("alert_files"))
    dead_letter = parse_envelope(spark.read.parquet(outputs.path("dead_letter"))).select("partition", "offset", *clean)
    parts = [
        ("valid_files", valid_files),
        ("valid_topic", valid_topic),
        ("alert_files", alert_files),
        ("dead_letter", dead_letter),
    ]
    out = None
    for sink, df in parts:
        df = df.select(F.lit(sj.COMMIT_NAMES[sink]).alias("query_name"), "partition", "offset", *clean)
        out = df if out is None else out.unionByName(df)
    return out


def _remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling plan has made itself."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def erase_customers(spark: SparkSession, folder: str, requested: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Store the strict job's valid and alert files, then erase customers from them; the lines that stay.

    ``requested`` picks the ids to erase from the stored records (``id``). What stays is
    written in full before the files with erased records are removed, so a run that breaks
    off loses nothing.
    """
    sinks = ("valid_files", "alert_files")
    outputs = _run_strict(spark, folder, sinks=sinks)
    stored = {s: sj.read_lines(spark, outputs.path(s)).select(F.lit(s).alias("sink"), F.col("value").alias("payload")) for s in sinks}
    lines = stored["valid_files"].unionByName(stored["alert_files"])
    keys = [erasure.stored_keys(stored[s], alerts=s == "alert_files") for s in sinks]
    keys = staged(keys[0].unionByName(keys[1]), "stored-keys")
    kept, report = erasure.erase(lines, keys, requested(keys.select("id")))
    cleaned = f"{outputs.run_dir}/cleaned"
    kept.write.partitionBy("sink").option("compression", "gzip").text(cleaned)
    log.info("erased records: %s", {r.sink: r.erased for r in report.collect()})
    for sink in sinks:
        _remove_own(spark, outputs.path(sink))
    return spark.read.schema("value string, sink string").text(cleaned).select("sink", F.col("value").alias("payload"))


def stream_valid_files(spark: SparkSession, folder: str) -> DataFrame:
    outputs = _run_strict(spark, folder, sinks=("valid_files",))
    return sj.read_valid_files(spark, outputs.path("valid_files"))


def stream_alert_files(spark: SparkSession, folder: str) -> DataFrame:
    outputs = _run_strict(spark, folder, sinks=("alert_files",))
    return sj.read_alert_files(spark, outputs.path("alert_files"))


def stream_valid_topic(spark: SparkSession, folder: str) -> DataFrame:
    outputs = _run_strict(spark, folder, sinks=("valid_topic",))
    return spark.read.parquet(outputs.path("valid_topic")).select("value")


def stream_dead_letter(spark: SparkSession, folder: str) -> DataFrame:
    outputs = _run_strict(spark, folder, sinks=("dead_letter",))
    return spark.read.parquet(outputs.path("dead_letter")).select("value")


def stream_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """How many records each of the four independent sink queries wrote."""
    outputs = _run_strict(spark, folder)
    counts = None
    for sink in sj.SINKS:
        reader = sj.read_lines if sink.endswith("_files") else (lambda s, p: s.read.parquet(p))
        c = reader(spark, outputs.path(sink)).agg(F.count(F.lit(1)).alias("records")).select(
            F.lit(sink).alias("sink"), "records"
        )
        counts = c if counts is None else counts.unionByName(c)
    return counts


# -- reads and aggregates -----------------------------------------------------


def _run_read_values(spark: SparkSession, folder: str) -> str:
    t = Tables(spark, folder)
    run = new_run_dir(spark, "read")
    q = agg.start_read_values(spark, _source(t, seen_ranges=True), f"{run}/values", f"{run}/checkpoints/values", AVAILABLE_NOW)
    await_all([q])
    return f"{run}/values"


def stream_read_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct messages read as a stream from the earliest offset."""
    return spark.read.parquet(_run_read_values(spark, folder))


def stream_read_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct messages read as a stream, payload decoded as UTF-8 text."""
    values = spark.read.parquet(_run_read_values(spark, folder))
    return values.select("partition", "offset", decode_utf8(F.col("value")).alias("text"))


def routes_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Strict routes per hour of message time, from a streaming aggregate."""
    t = Tables(spark, folder)
    run = new_run_dir(spark, "routes_by_hour")
    q = agg.start_routes_by_hour(
        spark, _source(t), t.lookup(), f"{run}/snapshots", f"{run}/checkpoints/agg", AVAILABLE_NOW
    )
    await_all([q])
    return agg.read_latest_snapshot(spark, f"{run}/snapshots").select("hour", "route", "records")


# -- total job ----------------------------------------------------------------


def _dry_run_target(spark: SparkSession, run: str, **kwargs) -> RestTarget:
    transport = DryRunTransport(tuple(kwargs.pop("fail_tables", ())))
    base = spark.conf.get(BASE_URL_CONF, None) or "https://rest.example.invalid"
    key = spark.conf.get(API_KEY_CONF, None) or "dry-run"
    log = start_request_log(spark, f"{run}/requests")
    # the dry run refuses a table always or never, so retrying cannot help
    return RestTarget(base_url=base, api_key=key, transport=transport, retries=0, request_log=log, **kwargs)


def _run_total(
    spark: SparkSession, folder: str, trigger=AVAILABLE_NOW, source: TopicSource | None = None, **target_kwargs
) -> str:
    t = Tables(spark, folder)
    run = new_run_dir(spark, "total")
    target = _dry_run_target(spark, run, **target_kwargs)
    q = start_total_job(
        spark, source or _source(t), t.lookup(), RestRouteWriter(target), f"{run}/checkpoints/total", trigger=trigger
    )
    if trigger == AVAILABLE_NOW:
        await_all([q])
    else:
        q.processAllAvailable()
        q.stop()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
    return f"{run}/requests"


def _records_of(requests: DataFrame) -> DataFrame:
    return requests.select("table_name", "batch_id", F.explode(F.from_json("body", "array<string>")).alias("record"))


def _received_records(spark: SparkSession, requests: str) -> DataFrame:
    return _records_of(read_request_log(spark, requests))


def _received_rows(spark: SparkSession, requests: str) -> DataFrame:
    return _rows_of(read_request_log(spark, requests))


def _rows_of(requests: DataFrame) -> DataFrame:
    recs = _records_of(requests).select("table_name", F.from_json("record", _CLEAN_SCHEMA).alias("r"))
    return recs.select("table_name", *[F.col("r").getField(c).alias(c) for c in CLEAN_FIELDS])


def total_routing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Records inserted into the two REST tables by the total job."""
    return _received_rows(spark, _run_total(spark, folder))


#: Batches in which the restarted job reads a topic, and records in each of its requests.
RESUME_BATCHES, RESUME_CHUNK = 4, 500


def _source_in_batches(t: Tables, run: str, batches: int) -> TopicSource:
    """The landed topic, read in ``batches`` micro-batches; a table of fewer files is written anew."""
    files = len(t.topic_records().inputFiles())
    if files >= batches:
        return _source(t, max_files_per_trigger=-(-files // batches))
    t.topic_records().repartitionByRange(batches, "partition", "offset").write.parquet(f"{run}/topic")
    return TopicSource(path=f"{run}/topic", max_files_per_trigger=1)


def total_routing_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Records in the two REST tables after the total job died in mid-batch and was started again.

    In the second batch the connection breaks at the last request of alerts, when others have
    been accepted. The restarted job repeats that batch from its checkpoint and
    sends only the requests that its outbox does not list as accepted.
    """
    t = Tables(spark, folder)
    run = new_run_dir(spark, "total-resume")
    source, lookup = _source_in_batches(t, run, RESUME_BATCHES), t.lookup()

    def start(transport) -> None:
        target = RestTarget("https://rest.example.invalid", "dry-run", transport, chunk_size=RESUME_CHUNK, retries=0)
        writer = RestRouteWriter(target, outbox=f"{run}/outbox")
        await_all([start_total_job(spark, source, lookup, writer, f"{run}/checkpoint", trigger=AVAILABLE_NOW)])

    try:
        start(CutOffTransport(ALERT_TABLE))
    except RuntimeError as broken:
        log.info("the job broke off: %s", str(broken)[:200])
    start(DryRunTransport())
    return _rows_of(read_outbox(spark, f"{run}/outbox"))


def rest_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every record sent, as (table_name, record JSON text)."""
    return _received_records(spark, _run_total(spark, folder)).select("table_name", "record")


def rest_error_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Records received when every request to the valid table fails, under continue-on-error."""
    requests = _run_total(spark, folder, fail_tables=(VALID_TABLE,), on_error="continue")
    return _received_rows(spark, requests)


def rest_skip_empty(spark: SparkSession, folder: str, files_per_batch: int = 100) -> DataFrame:
    """Records sent per micro-batch and table.

    A micro-batch reads up to ``files_per_batch`` files of the topic table. A batch or route
    with no record makes no request, so every row has ``records`` of at least one.
    """
    source = _source(Tables(spark, folder), max_files_per_trigger=files_per_batch)
    requests = _run_total(spark, folder, source=source)
    return (
        _received_records(spark, requests)
        .groupBy("batch_id", "table_name")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def stream_fixed_interval(spark: SparkSession, folder: str) -> DataFrame:
    """The total job on a 5-second processing-time trigger, until the topic is drained."""
    return _received_rows(spark, _run_total(spark, folder, trigger=FIXED_INTERVAL))


def jdbc_route_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Total routes appended to two JDBC tables in an embedded database, read back."""
    import uuid

    from routewise.operators import routing as rt

    t = Tables(spark, folder)
    target = embedded_derby(f"routewise_{uuid.uuid4().hex}")
    routed = rt.total_routed(t.messages(), t.lookup()).withColumn("country", F.col("location"))
    writer = JdbcRouteWriter(target)
    writer(routed, 0)
    tables = [
        target.read(spark, table).select(F.lit(table).alias("table_name"), *CLEAN_FIELDS)
        for table in (VALID_TABLE, ALERT_TABLE)
    ]
    return tables[0].unionByName(tables[1])


def current_customers(spark: SparkSession, folder: str) -> DataFrame:
    """One current record per customer, kept by a stream over the whole topic."""
    t = Tables(spark, folder)
    run = new_run_dir(spark, "current-customers")
    await_all([start_current_customers(spark, _source(t), run, f"{run}/checkpoint", AVAILABLE_NOW)])
    return read_current_customers(spark, run, t.lookup())


def anonymous_customer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current customers in known cities, counted by city and age in groups of ten or more."""
    known = current_customers(spark, folder).where(F.col("table_name") == VALID_TABLE)
    return anonymous_counts(known, Tables(spark, folder).lookup())
