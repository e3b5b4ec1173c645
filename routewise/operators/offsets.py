"""Topic bookkeeping: redelivered copies, repeated payloads and restart points.

A sink query's restart point on a partition is the ``next_offset`` of its
commit with the highest ``batch_id``; with no commit it is the earliest
offset still present, and a commit below that (expired by retention) is
raised to it, so a restart skips expired offsets instead of failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routewise.config import DEFAULT_MAX_BROADCAST_ROWS, MAX_BROADCAST_ROWS_CONF, conf_int, materialize


def _maybe_broadcast(df: DataFrame, rows: int) -> DataFrame:
    limit = conf_int(df.sparkSession, MAX_BROADCAST_ROWS_CONF, DEFAULT_MAX_BROADCAST_ROWS)
    return F.broadcast(df) if rows <= limit else df


def redelivered_records(records: DataFrame) -> DataFrame:
    """(partition, offset) landed two or more times, with the number of copies."""
    return (
        records.groupBy("partition", "offset")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def repeated_payloads(messages: DataFrame) -> DataFrame:
    """Byte-identical non-empty payloads carried by two or more distinct messages."""
    return (
        messages.where(F.col("value").isNotNull() & (F.length("value") > 0))
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
        .where(F.col("messages") >= 2)
    )


def latest_commits(commits: DataFrame) -> DataFrame:
    """Per (query_name, partition): ``next_offset`` of the commit with the highest batch_id."""
    return commits.groupBy("query_name", "partition").agg(
        F.max_by("next_offset", "batch_id").alias("next_offset")
    )


def partition_bounds(records: DataFrame) -> DataFrame:
    """Per partition: earliest offset present and the offset after the last one."""
    return records.groupBy("partition").agg(
        F.min("offset").alias("earliest_offset"), (F.max("offset") + 1).alias("end_offset")
    )


def restart_points(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Per (query_name, partition of the topic): the offset a restart begins at.

    The set of sink query names is small and bounded (one per sink), so it is
    attached to every partition row as a scalar subquery and exploded; the
    latest commits are then joined on (query_name, partition).
    """
    bounds = partition_bounds(records)
    query_names = commits.select(F.array_sort(F.collect_set("query_name"))).scalar()
    grid = bounds.select(
        F.explode(query_names).alias("query_name"), "partition", "earliest_offset", "end_offset"
    )
    latest = latest_commits(commits)
    start = F.greatest(F.coalesce(F.col("next_offset"), F.col("earliest_offset")), F.col("earliest_offset"))
    return grid.join(latest, on=["query_name", "partition"], how="left").select(
        "query_name", "partition", start.alias("start_offset"), "end_offset", "earliest_offset", "next_offset"
    )


def pending_offsets(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Per sink query and partition: restart offset, end offset and distinct offsets still to process.

    The restart points (queries x partitions rows) are broadcast after a size
    check; every distinct offset is compared with its partition's few restart
    points and counted with map-side partial aggregation.
    """
    starts = restart_points(records, commits).select("query_name", "partition", "start_offset", "end_offset")
    starts = materialize(starts)
    offsets = records.select("partition", "offset").distinct()
    counted = (
        offsets.join(_maybe_broadcast(starts.select("query_name", "partition", "start_offset"), starts.count()), on="partition")
        .where(F.col("offset") >= F.col("start_offset"))
        .groupBy("query_name", "partition")
        .agg(F.count(F.lit(1)).alias("pending"))
    )
    return starts.join(counted, on=["query_name", "partition"], how="left").select(
        "query_name",
        "partition",
        "start_offset",
        "end_offset",
        F.coalesce(F.col("pending"), F.lit(0)).cast("long").alias("pending"),
    )


def lost_offsets(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Latest commits that point below the earliest offset still in the topic."""
    earliest = records.groupBy("partition").agg(F.min("offset").alias("earliest_offset"))
    return (
        latest_commits(commits)
        .join(earliest, on="partition")
        .where(F.col("next_offset") < F.col("earliest_offset"))
        .select(
            "query_name",
            "partition",
            "next_offset",
            "earliest_offset",
            (F.col("earliest_offset") - F.col("next_offset")).alias("skipped"),
        )
    )


def _next_mark(rows: DataFrame, marks: DataFrame, value: str, mark: str, span: int, down: bool) -> DataFrame:
    """Add to ``rows`` the nearest ``mark`` of their partition at or below (``down``), or at or above, ``value``.

    Both are integers. Rows are sorted with the marks within spans of values, and
    the marks alone give each span the nearest one outside it, so that no task
    holds a whole partition of the topic. Rows with no such mark are dropped.
    """
    sign = 1 if down else -1
    both = rows.withColumn("_at", F.col(value)).unionByName(
        marks.select("partition", F.col(mark).alias("_at"), F.col(mark).alias("_mark")).distinct(), allowMissingColumns=True
    )
    both = both.withColumn("_span", F.floor(F.col("_at") / F.lit(span)))
    ordered = Window.partitionBy("partition", "_span").orderBy(F.col("_at") * sign, F.col("_mark").isNull())
    near = both.withColumn("_near", F.last("_mark", ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, 0)))

    best = F.max if down else F.min
    spans = both.groupBy("partition", "_span").agg(best("_mark").alias("_best"))
    before = Window.partitionBy("partition").orderBy(F.col("_span") * sign).rowsBetween(Window.unboundedPreceding, -1)
    outside = spans.select("partition", "_span", best("_best").over(before).alias("_outside"))
    joined = near.where(F.col("_mark").isNull()).join(outside, ["partition", "_span"])
    found = joined.withColumn(mark, F.coalesce("_near", "_outside")).where(F.col(mark).isNotNull())
    return found.drop("_at", "_mark", "_span", "_near", "_outside")


def sink_lag_history(
    records: DataFrame, commits: DataFrame, offset_span: int = 1 << 16, time_span: int = 60_000_000
) -> DataFrame:
    """Per commit of a sink query: how many messages were waiting, and since when.

    A message waits at a commit if its offset is at or above the committed one and
    its timestamp (in spans of ``time_span`` microseconds) is not after the commit.

    Messages are first counted between neighbouring commits, by offset and by time.
    What is left has the size of the commit log. There, offsets are ranked and the
    ranks from a commit's own upwards are cut into blocks of 1, 2, 4 ... ranks: each
    count goes to its blocks, and a running sum by time in a block answers all
    commits that need it. So no commit is compared with each message or count.
    """
    commits = commits.select("query_name", "batch_id", "partition", "committed_at", "next_offset").distinct()
    marks = commits.select("partition", "next_offset", F.unix_micros("committed_at").alias("_time"))
    messages = records.select("partition", "offset", F.unix_micros("timestamp").alias("_sent")).distinct()
    passed = _next_mark(messages, marks, "offset", "next_offset", offset_span, down=True)
    passed = materialize(passed.groupBy("partition", "next_offset", "_sent").agg(F.count("*").alias("_n")))
    seen = _next_mark(passed, marks, "_sent", "_time", time_span, down=False)
    counts = seen.groupBy("partition", "next_offset", "_time").agg(F.sum("_n").alias("_n"), F.min("_sent").alias("_oldest"))

    partition = Window.partitionBy("partition")
    ranks = marks.select("partition", "next_offset").distinct()
    ranks = ranks.withColumn("_rank", F.row_number().over(partition.orderBy("next_offset")))
    ranks = ranks.withColumn("_levels", F.sequence(F.lit(0), F.length(F.bin(F.count("*").over(partition))) - 1))

    def in_blocks(rows: DataFrame, rank: str) -> DataFrame:
        leveled = rows.join(ranks, ["partition", "next_offset"]).withColumn("_level", F.explode("_levels"))
        return leveled.withColumn("_block", F.expr(f"shiftright({rank}, _level)")).drop("_rank", "_levels")

    # The ranks above r - 1 are the right-hand neighbours of the even blocks that hold it.
    added = in_blocks(counts, "_rank").where("_block % 2 = 1").drop("next_offset")
    asked = in_blocks(commits.withColumn("_time", F.unix_micros("committed_at")), "_rank - 1").where("_block % 2 = 0")
    both = asked.withColumn("_block", F.col("_block") + 1).unionByName(added, allowMissingColumns=True)
    until = Window.partitionBy("partition", "_level", "_block").orderBy("_time")
    sums = both.withColumn("_n", F.sum("_n").over(until)).withColumn("_oldest", F.min("_oldest").over(until))
    return sums.where("query_name is not null").groupBy(*commits.columns).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("waiting"), F.timestamp_micros(F.min("_oldest")).alias("oldest_waiting")
    )


def offset_gaps(records: DataFrame, bucket_size: int = 1 << 16) -> DataFrame:
    """Ranges of offsets missing between the lowest and highest offset of each partition.

    Offsets are compared within buckets of ``bucket_size``; the ends of the
    buckets then show the gaps between them, so no task holds a whole
    partition of the topic.
    """
    bucket = F.floor(F.col("offset") / F.lit(bucket_size)).alias("bucket")
    offsets = records.select("partition", "offset", bucket).distinct()
    in_bucket = Window.partitionBy("partition", "bucket").orderBy("offset")
    within = offsets.select("partition", F.lag("offset").over(in_bucket).alias("before"), F.col("offset").alias("after"))
    ends = records.select("partition", "offset", bucket).groupBy("partition", "bucket").agg(
        F.min("offset").alias("low"), F.max("offset").alias("high")
    )
    over_buckets = Window.partitionBy("partition").orderBy("bucket")
    between = ends.select("partition", F.lag("high").over(over_buckets).alias("before"), F.col("low").alias("after"))
    return (
        within.unionByName(between)
        .where(F.col("after") > F.col("before") + 1)
        .select(
            "partition",
            (F.col("before") + 1).alias("first_missing"),
            (F.col("after") - 1).alias("last_missing"),
            (F.col("after") - F.col("before") - 1).alias("missing"),
        )
    )


# Reference statements in standard SQL over the tables registered under their
# own names; the tests compare the operators above with them.

REDELIVERED_RECORDS_SQL = """
SELECT "partition", "offset", count(*) AS copies
FROM topic_records
GROUP BY "partition", "offset"
HAVING count(*) >= 2
"""

REPEATED_PAYLOADS_SQL = """
SELECT value, count(*) AS messages, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM topic_records) AS m
WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY value
HAVING count(*) >= 2
"""

OFFSET_GAPS_SQL = """
SELECT "partition", before + 1 AS first_missing, "offset" - 1 AS last_missing, "offset" - before - 1 AS missing
FROM (SELECT "partition", "offset", lag("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS before
      FROM (SELECT DISTINCT "partition", "offset" FROM topic_records) AS o) AS pairs
WHERE "offset" - before > 1
"""

SINK_LAG_HISTORY_SQL = """
SELECT c.query_name, c.batch_id, c."partition", c.committed_at, c.next_offset,
       count(m."offset") AS waiting, min(m."timestamp") AS oldest_waiting
FROM (SELECT DISTINCT query_name, batch_id, "partition", committed_at, next_offset FROM committed_offsets) AS c
LEFT JOIN (SELECT DISTINCT "partition", "offset", "timestamp" FROM topic_records) AS m
    ON m."partition" = c."partition" AND m."offset" >= c.next_offset AND m."timestamp" <= c.committed_at
GROUP BY ALL
"""

LOST_OFFSETS_SQL = """
WITH latest AS (
    SELECT query_name, "partition", arg_max(next_offset, batch_id) AS next_offset
    FROM committed_offsets GROUP BY query_name, "partition"),
earliest AS (
    SELECT "partition", min("offset") AS earliest_offset FROM topic_records GROUP BY "partition")
SELECT l.query_name, l."partition", l.next_offset, e.earliest_offset,
       e.earliest_offset - l.next_offset AS skipped
FROM latest AS l JOIN earliest AS e ON l."partition" = e."partition"
WHERE l.next_offset < e.earliest_offset
"""

PENDING_OFFSETS_SQL = """
WITH bounds AS (
    SELECT "partition", min("offset") AS earliest_offset, max("offset") + 1 AS end_offset
    FROM topic_records GROUP BY "partition"),
queries AS (SELECT DISTINCT query_name FROM committed_offsets),
latest AS (
    SELECT query_name, "partition", arg_max(next_offset, batch_id) AS next_offset
    FROM committed_offsets GROUP BY query_name, "partition"),
starts AS (
    SELECT q.query_name, b."partition",
           greatest(coalesce(l.next_offset, b.earliest_offset), b.earliest_offset) AS start_offset,
           b.end_offset
    FROM queries AS q CROSS JOIN bounds AS b
    LEFT JOIN latest AS l ON l.query_name = q.query_name AND l."partition" = b."partition"),
offs AS (SELECT DISTINCT "partition", "offset" FROM topic_records)
SELECT s.query_name, s."partition", s.start_offset, s.end_offset,
       (SELECT count(*) FROM offs AS o
        WHERE o."partition" = s."partition" AND o."offset" >= s.start_offset) AS pending
FROM starts AS s
"""


def late_messages(messages: DataFrame, bucket_size: int = 1 << 16) -> DataFrame:
    """Messages whose timestamp precedes that of an earlier offset in their partition.

    ``latest_earlier`` is the highest timestamp among the partition's lower
    offsets and ``late_seconds`` how far the message lags behind it. The
    running maximum is computed in two levels so that no task holds a whole
    topic partition (partitions are uneven): offsets are cut into buckets of
    ``bucket_size``; a small per-bucket maximum gives each bucket the maximum
    of all earlier buckets, and a window within each bucket (at most
    ``bucket_size`` rows) adds the earlier rows of the same bucket.
    """
    part = ["topic", "partition"]
    m = messages.select(*part, "offset", "timestamp").withColumn(
        "_bucket", F.floor(F.col("offset") / F.lit(bucket_size))
    )
    per_bucket = m.groupBy(*part, "_bucket").agg(F.max("timestamp").alias("_bucket_max"))
    earlier_buckets = Window.partitionBy(*part).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_bucket.select(*part, "_bucket", F.max("_bucket_max").over(earlier_buckets).alias("_prior_max"))
    prior = materialize(prior)
    earlier_rows = Window.partitionBy(*part, "_bucket").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    within = m.withColumn("_run_max", F.max("timestamp").over(earlier_rows))
    joined = within.join(_maybe_broadcast(prior, prior.count()), on=[*part, "_bucket"], how="left")
    latest = F.greatest(F.col("_run_max"), F.col("_prior_max"))
    return (
        joined.withColumn("latest_earlier", latest)
        .where(F.col("timestamp") < F.col("latest_earlier"))
        .select(
            "partition",
            "offset",
            "timestamp",
            "latest_earlier",
            ((F.unix_micros("latest_earlier") - F.unix_micros("timestamp")) / F.lit(1_000_000)).alias("late_seconds"),
        )
    )
