"""Bulk JSON inserts into REST-backed tables, sent from executors.

Each non-empty partition of a route posts its records in chunks of at most
``chunk_size`` to ``{base_url}/rest/v1/{table}`` with the ``apikey``,
``Authorization: Bearer``, ``Content-Type: application/json`` and
``Prefer: return=minimal`` headers. The body is a JSON array of clean records
with null fields left out. An empty partition sends nothing, so an empty
route or batch makes no request.

Delivery is at least once: a failed request is retried ``retries`` times with
exponential backoff; after that, by default, it fails the task and so the
micro-batch, which is retried from the checkpoint on restart; with
``on_error="continue"`` it is logged and its rows are dropped, while the other
route is still sent.

:func:`post_once` keeps a ledger, so that a repeated batch sends only what was not accepted.
"""

from __future__ import annotations

import logging
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routewise.config import ship_package

log = logging.getLogger("routewise.rest")

BASE_URL_CONF = "routewise.rest.baseUrl"
API_KEY_CONF = "routewise.rest.apiKey"

REQUEST_SCHEMA = "url string, table_name string, headers map<string,string>, body string, batch_id long"
LEDGER_SCHEMA = f"{REQUEST_SCHEMA}, chunk long, error string"

#: Most requests that one task sends before its part of the ledger is written.
REQUESTS_PER_TASK = 50


class RestError(RuntimeError):
    """A request the endpoint did not accept."""


class HttpTransport:
    """Posts with ``urllib``; raises :class:`RestError` on any failure."""

    def post(self, url: str, headers: dict[str, str], body: bytes, timeout: float, context: dict) -> None:
        import urllib.error
        import urllib.request

        req = urllib.request.Request(url, data=body, headers=headers, method="POST")
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                if resp.status >= 300:
                    raise RestError(f"HTTP {resp.status} from {url}")
        except urllib.error.HTTPError as e:
            raise RestError(f"HTTP {e.code} from {url}: {e.read()[:500]!r}") from e
        except OSError as e:
            raise RestError(f"request to {url} failed: {e}") from e


@dataclass(frozen=True)
class DryRunTransport:
    """Sends nothing: accepts every request but those to ``fail_tables``."""

    fail_tables: tuple[str, ...] = ()

    def post(self, url: str, headers: dict[str, str], body: bytes, timeout: float, context: dict) -> None:
        if url.rsplit("/", 1)[-1] in self.fail_tables:
            raise RestError(f"HTTP 503 from {url}")


@dataclass(frozen=True)
class CutOffTransport:
    """Accepts every request but, in batch ``batch_id``, the last one to ``table``."""

    table: str
    batch_id: int = 1

    def post(self, url: str, headers: dict[str, str], body: bytes, timeout: float, context: dict) -> None:
        if context["batch_id"] == self.batch_id and url.endswith(f"/{self.table}") and context["chunk"] == context["chunks"] - 1:
            raise RestError(f"connection to {url} lost")


@dataclass(frozen=True)
class RestTarget:
    """Endpoint, credentials and delivery policy of a REST sink.

    ``request_log`` names a folder in which Spark keeps the accepted requests.
    """

    base_url: str
    api_key: str
    transport: object = field(default_factory=HttpTransport)
    chunk_size: int = 500
    timeout: float = 30.0
    on_error: str = "fail"
    retries: int = 2
    backoff_seconds: float = 0.5
    request_log: str | None = None

    def __post_init__(self):
        if self.on_error not in ("fail", "continue"):
            raise ValueError(f"on_error must be 'fail' or 'continue', not {self.on_error!r}")
        if self.chunk_size < 1:
            raise ValueError("chunk_size must be positive")
        if self.retries < 0:
            raise ValueError("retries must not be negative")

    @classmethod
    def from_conf(cls, spark: SparkSession, **kwargs) -> RestTarget:
        """Endpoint and key from the session settings ``routewise.rest.baseUrl``
        and ``routewise.rest.apiKey``."""
        base = spark.conf.get(BASE_URL_CONF, None)
        key = spark.conf.get(API_KEY_CONF, None)
        if not base or not key:
            raise ValueError(f"set {BASE_URL_CONF} and {API_KEY_CONF} to write to REST tables")
        return cls(base_url=base, api_key=key, **kwargs)

    def url(self, table: str) -> str:
        return f"{self.base_url.rstrip('/')}/rest/v1/{table}"

    def headers(self) -> dict[str, str]:
        return {
            "apikey": self.api_key,
            "Authorization": f"Bearer {self.api_key}",
            "Content-Type": "application/json",
            "Prefer": "return=minimal",
        }


def _body(chunk: list[str]) -> str:
    return "[" + ",".join(chunk) + "]"


def _chunk_poster(target: RestTarget, table: str):
    url, headers = target.url(table), target.headers()

    def post_chunk(text: str, context: dict) -> Iterator[str]:
        """The request's body, if it was accepted."""
        import time

        body = text.encode("utf-8")
        for attempt in range(target.retries + 1):
            try:
                target.transport.post(url, headers, body, target.timeout, context)
                yield text
                return
            except Exception as e:
                if attempt < target.retries:
                    time.sleep(target.backoff_seconds * (2**attempt))
                    continue
                log.error("request of %d bytes to %s failed: %s", len(body), table, e)
                if target.on_error == "fail":
                    raise

    return post_chunk


def _partition_poster(target: RestTarget, table: str, context: dict):
    post_chunk = _chunk_poster(target, table)

    def run(records: Iterable[str]) -> Iterator[str]:
        for chunk in batched(records, target.chunk_size):
            yield from post_chunk(_body(chunk), context)

    return run


def post_json_records(json_records: DataFrame, target: RestTarget, table: str, context: dict | None = None) -> None:
    """Post a one-column DataFrame of JSON object texts to ``table`` from the executors.

    With a request log, the posting tasks return the accepted requests and Spark writes
    them; a repeated batch (``batch_id`` in ``context``) replaces its own part of the log.
    """
    ship_package(json_records.sparkSession)
    context = dict(context or {})
    post = _partition_poster(target, table, context)
    if target.request_log is None:
        json_records.foreachPartition(lambda rows: deque(post(row[0] for row in rows), maxlen=0))
        return

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for body in post(record for batch in batches for record in batch.column(0).to_pylist()):
            yield pa.RecordBatch.from_pydict({"body": [body]})

    batch = context.get("batch_id")
    requests = _as_requests(json_records.mapInArrow(send, "body string"), target, table, batch)
    requests.write.mode("overwrite").json(f"{target.request_log}/{table}-{batch}")


def _as_requests(bodies: DataFrame, target: RestTarget, table: str, batch_id: int | None) -> DataFrame:
    headers = F.create_map(*[F.lit(x) for pair in target.headers().items() for x in pair])
    known = {"url": F.lit(target.url(table)), "table_name": F.lit(table), "headers": headers, "batch_id": F.lit(batch_id).cast("long")}
    return bodies.withColumns(known)


def _cut_into_chunks(json_records: DataFrame, chunk_size: int) -> DataFrame:
    """``part, nth, body``: the requests for each partition's records."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for nth, chunk in enumerate(batched((r for b in batches for r in b.column(0).to_pylist()), chunk_size)):
            yield pa.RecordBatch.from_pydict({"part": [part], "nth": [nth], "body": [_body(chunk)]})

    return json_records.mapInArrow(cut, "part long, nth long, body string")


def post_once(json_records: DataFrame, target: RestTarget, table: str, batch_id: int, outbox: str) -> None:
    """Post a batch's JSON object texts to ``table``, leaving out what an earlier try got accepted.

    The first try cuts the records into numbered chunks and keeps them in the ``outbox``. Each
    task then posts up to ``REQUESTS_PER_TASK`` of them. A task whose request fails sends no more,
    but still commits what was accepted before to the ledger; the batch fails when all tasks have
    ended. A repeated batch sends only the chunks that the ledger doesn't list as accepted. Requests
    can be sent twice only if their task's process is lost before the commit. Speculative
    execution must be off, since it runs tasks twice.
    """
    spark = json_records.sparkSession
    ship_package(spark)
    chunks_path, ledger = f"{outbox}/{table}-{batch_id}/chunks", f"{outbox}/{table}-{batch_id}/accepted"
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").json(ledger)
    if _accepted(spark, ledger).isEmpty():  # so nothing depends yet on how the records were cut
        _cut_into_chunks(json_records, target.chunk_size).write.mode("overwrite").parquet(chunks_path)
    chunks = spark.read.schema("part long, nth long, body string").parquet(chunks_path)
    # Numbered across partitions: one row for each of them goes through the window.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = chunks.groupBy("part").agg(F.count("*").alias("n"))
    sizes = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    total = chunks.count()
    if not total:
        return
    numbered = chunks.join(F.broadcast(sizes), "part").select((F.col("nth") + F.col("before")).alias("chunk"), "body")
    tasks = max(-(-total // REQUESTS_PER_TASK), min(total, spark.sparkContext.defaultParallelism))
    left = numbered.join(_accepted(spark, ledger).select("chunk"), "chunk", "left_anti")
    left = left.repartitionById(tasks, (F.col("chunk") % tasks).cast("int"))
    post_chunk = _chunk_poster(target, table)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"chunk": pa.int64(), "body": pa.string(), "error": pa.string()})
        for chunk, body in (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns))):
            try:
                for sent in post_chunk(body, {"batch_id": batch_id, "chunk": chunk, "chunks": total}):
                    yield pa.RecordBatch.from_pydict({"chunk": [chunk], "body": [sent], "error": [None]}, schema)
            except Exception as e:
                yield pa.RecordBatch.from_pydict({"chunk": [chunk], "body": [None], "error": [str(e) or repr(e)]}, schema)
                return

    requests = _as_requests(left.mapInArrow(send, "chunk long, body string, error string"), target, table, batch_id)
    # With this version of the committer a task's output stays when the job fails.
    requests.write.mode("append").option("mapreduce.fileoutputcommitter.algorithm.version", "2").json(ledger)
    errors = spark.read.schema(LEDGER_SCHEMA).json(ledger).where("error is not null")
    failed = errors.join(_accepted(spark, ledger).select("chunk"), "chunk", "left_anti").select("error").first()
    if failed and target.on_error == "fail":
        raise RestError(failed.error)


def _accepted(spark: SparkSession, ledger: str) -> DataFrame:
    return spark.read.schema(LEDGER_SCHEMA).json(ledger).where("error is null").drop("error")


def start_request_log(spark: SparkSession, folder: str) -> str:
    """An empty request log in a new ``folder``, readable before the first request."""
    spark.createDataFrame([], REQUEST_SCHEMA).write.json(f"{folder}/start")
    return folder


def read_request_log(spark: SparkSession, folder: str) -> DataFrame:
    """The accepted requests of a log."""
    return spark.read.schema(REQUEST_SCHEMA).json(f"{folder}/*")


def read_outbox(spark: SparkSession, outbox: str) -> DataFrame:
    """The accepted requests in the ledgers of all batches."""
    return _accepted(spark, f"{outbox}/*/accepted")
