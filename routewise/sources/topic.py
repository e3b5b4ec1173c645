"""The input topic, read in batch or as a stream.

A topic is either a Kafka topic (when bootstrap servers are given) or a folder
of landed topic records with the Kafka source's columns. Landed copies can
hold the same ``(topic, partition, offset)`` more than once; those copies are
identical, so one is kept.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from routewise.schemas import MESSAGE_KEY, TOPIC_SCHEMA


#: Most messages, or files of a landed topic, that one micro-batch reads by default.
MAX_OFFSETS_PER_TRIGGER = 50_000_000
MAX_FILES_PER_TRIGGER = 1_000


@dataclass(frozen=True)
class TopicSource:
    """Where the input messages come from.

    ``path`` names a folder of landed records (``file_filter`` optionally
    selects its files by glob); ``bootstrap_servers`` and ``topic`` name a
    Kafka topic instead. ``max_offsets_per_trigger``
    bounds a micro-batch on Kafka; ``max_files_per_trigger`` does so on a
    landed folder. So the first batch of a new query is not the whole retained
    topic; None lifts the bound. With ``seen_ranges`` a stream over landed
    records remembers the offsets it has seen as ranges, so that its state does
    not grow with the topic; else it remembers each one, which is faster for a
    run that ends soon.
    """

    path: str | None = None
    file_filter: str | None = None
    bootstrap_servers: str | None = None
    topic: str = "customers-raw"
    starting_offsets: str = "earliest"
    fail_on_data_loss: bool = False
    max_offsets_per_trigger: int | None = MAX_OFFSETS_PER_TRIGGER
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER
    min_partitions: int | None = None
    seen_ranges: bool = False
    kafka_options: dict[str, str] = field(default_factory=dict)

    @property
    def is_kafka(self) -> bool:
        return self.bootstrap_servers is not None

    def kafka_reader_options(self) -> dict[str, str]:
        opts = {
            "kafka.bootstrap.servers": self.bootstrap_servers or "",
            "subscribe": self.topic,
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
        }
        if self.max_offsets_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(self.max_offsets_per_trigger)
        if self.min_partitions:
            opts["minPartitions"] = str(self.min_partitions)
        opts.update(self.kafka_options)
        return opts


def read_topic(spark: SparkSession, source: TopicSource) -> DataFrame:
    """Batch read of every retained message."""
    if source.is_kafka:
        opts = source.kafka_reader_options()
        opts.setdefault("endingOffsets", "latest")
        return spark.read.format("kafka").options(**opts).load()
    reader = spark.read.schema(TOPIC_SCHEMA)
    if source.file_filter:
        reader = reader.option("pathGlobFilter", source.file_filter)
    return reader.parquet(source.path)


def read_topic_stream(spark: SparkSession, source: TopicSource) -> DataFrame:
    """Streaming read from the earliest retained offset when no checkpoint exists."""
    if source.is_kafka:
        return spark.readStream.format("kafka").options(**source.kafka_reader_options()).load()
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if source.file_filter:
        reader = reader.option("pathGlobFilter", source.file_filter)
    if source.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(source.max_files_per_trigger))
    return reader.parquet(source.path)


def read_distinct_stream(spark: SparkSession, source: TopicSource) -> DataFrame:
    """Streaming read of each message once; only landed records can hold copies."""
    records = read_topic_stream(spark, source)
    if source.seen_ranges and not source.is_kafka:
        from routewise.streaming.seen_offsets import first_copies

        return first_copies(records)
    return distinct_messages(records, deduplicate=not source.is_kafka)


def distinct_messages(records: DataFrame, deduplicate: bool = True) -> DataFrame:
    """One row per message: landed copies of a ``(topic, partition, offset)`` count once.

    Copies are identical rows, so a batch deduplication is a hash ``distinct``
    with map-side partial aggregation (copies collapse before the shuffle).
    Reports prefer :func:`collapse_copies` on their compact output rows, which
    avoids shuffling payloads at all. On a stream it is a stateful
    deduplication on the key; a Kafka source never repeats an offset within a
    query, so pass ``deduplicate=False`` there to keep the stream stateless.
    """
    if not deduplicate:
        return records
    if records.isStreaming:
        return records.dropDuplicates(list(MESSAGE_KEY))
    return records.distinct()


def collapse_copies(rows: DataFrame, key: tuple[str, ...] = MESSAGE_KEY) -> DataFrame:
    """Keep one of the identical rows derived from landed copies of a message.

    Every column of ``rows`` must be a function of the landed record (parsed
    fields, routes, lookup flags), so the copies of one message give identical
    rows. Routing before this step runs where the records were scanned; only
    the projected columns are shuffled. The ``distinct`` first collapses
    copies inside each map task (partial aggregation), so even a message with
    a huge number of copies sends at most one row per map task to its reducer.
    ``key`` names the columns that identify one message.
    """
    missing = [k for k in key if k not in rows.columns]
    if missing:
        raise ValueError(f"rows lack the message key columns {missing}")
    return rows.distinct()

