"""Which records of an export were not sent before, when the same records can occur several times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MESSAGE = ["dataset", "message"]


def message_id(fields: Column) -> Column:
    """A digest of a record's names and values, whatever the order of its columns."""
    return F.sha2(F.to_json(F.array_sort(F.map_entries(fields))), 256)


def count_copies(records: DataFrame) -> DataFrame:
    """How often each ``(dataset, message)`` occurs."""
    return records.groupBy(*_MESSAGE).agg(F.count("*").alias("copies"))


def unsent_records(records: DataFrame, sent: DataFrame, span_lines: int = 100_000) -> DataFrame:
    """``records`` (dataset, message, line_no, ...) beyond the ``copies`` that ``sent`` lists for their message.

    Of several copies the last lines are the surplus. A record that fills most of an export
    is ranked in spans of lines, so no task holds all its copies.
    """
    span = [*_MESSAGE, "_span"]
    records = records.withColumn("_span", F.floor(F.col("line_no") / span_lines))
    later = Window.partitionBy(*_MESSAGE).orderBy(F.desc("_span")).rowsBetween(Window.unboundedPreceding, -1)
    counts = records.groupBy(*span).agg(F.count("*").alias("_n"))
    counts = counts.withColumn("_later", F.coalesce(F.sum("_n").over(later), F.lit(0)))
    counts = counts.withColumn("_all", F.sum("_n").over(Window.partitionBy(*_MESSAGE)))
    known = sent.groupBy(*_MESSAGE).agg(F.sum("copies").alias("_sent"))
    room = F.col("_all") - F.coalesce("_sent", F.lit(0)) - F.col("_later")
    due = counts.join(known, _MESSAGE, "left").select(*span, room.alias("_room")).where("_room > 0")
    place = F.row_number().over(Window.partitionBy(*span).orderBy(F.desc("line_no")))
    ranked = records.join(due, span).withColumn("_place", place)
    return ranked.where("_place <= _room").drop("_span", "_room", "_place")
