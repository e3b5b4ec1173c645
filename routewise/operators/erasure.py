"""Erasing customers from stored valid and alert records, also where only an email address names them.

Records are lines of JSON text and stay exactly as they are, or go as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routewise.config import materialize
from routewise.functions.text import decode_utf8
from routewise.schemas import CLEAN_FIELDS

_ESCAPES = r'(?:\\u[0-9a-fA-F]{4}|\\["\\/bfnrt])++'
_PIECES = rf"{_ESCAPES}|[^\\]++|\\"
_ADDRESS = r"[\p{L}\p{Nd}._%+\-@]++"


def unescaped(text: Column) -> Column:
    """``text`` with its JSON escapes replaced by their characters, also where it is no valid JSON."""

    def plain(piece: Column) -> Column:
        read = F.from_json(F.concat(F.lit('{"t":"'), piece, F.lit('"}')), "t string").getField("t")
        return F.when(piece.rlike(rf"^{_ESCAPES}\z"), read).otherwise(piece)

    pieces = F.transform(F.regexp_extract_all(text, F.lit(_PIECES), F.lit(0)), plain)
    return F.when(text.contains("\\"), F.array_join(pieces, "")).otherwise(text)


def addresses(text: Column) -> Column:
    """Distinct email addresses in ``text``, in lower case."""
    words = F.when(text.contains("@"), F.regexp_extract_all(text, F.lit(_ADDRESS), F.lit(0)))
    found = F.transform(F.filter(words, lambda w: w.contains("@")), F.lower)
    return F.coalesce(F.array_distinct(found), F.array().cast("array<string>"))


def digest(text: Column) -> Column:
    """128 bits that stand for ``text`` where it is compared over a shuffle."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def stored_keys(lines: DataFrame, alerts: bool) -> DataFrame:
    """``record`` (a digest of the line), ``id`` and ``addresses`` of stored ``lines`` (payload).

    An alert keeps its original payload, which is searched as a whole; of a valid record each field is.
    """
    fields = ["value"] if alerts else list(CLEAN_FIELDS)
    schema = ", ".join(f"{f} string" for f in dict.fromkeys(["id", *fields]))
    read = lines.select(digest(F.col("payload")).alias("record"), F.from_json("payload", schema).alias("r"))
    if alerts:
        text = unescaped(decode_utf8(F.unbase64("r.value")))
    else:  # a line break is in no address, so fields stay apart
        text = F.concat_ws("\n", *[F.col(f"r.{f}") for f in fields])
    return read.select("record", F.col("r.id").alias("id"), F.explode(F.array(text)).alias("text")).select(
        "record", "id", addresses(F.coalesce("text", F.lit(""))).alias("addresses")
    )


def records_to_erase(keys: DataFrame, ids: DataFrame) -> DataFrame:
    """Distinct ``record`` digests with a requested id, or with an address of a record that has one."""
    named = keys.join(ids.select("id").distinct(), "id", "left_semi")
    known = named.select(F.explode("addresses").alias("address")).distinct()
    holders = keys.select("record", F.explode("addresses").alias("address")).join(known, "address", "left_semi")
    return named.select("record").unionByName(holders.select("record")).distinct()


def erase(lines: DataFrame, keys: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``lines`` (sink, payload) that stay when the customers ``ids`` are erased, and how many go per sink.

    ``keys`` are the :func:`stored_keys` of all lines.
    """
    erased = materialize(records_to_erase(keys, ids))
    record = digest(F.col("payload"))
    digests = lines.select("sink", record.alias("record"))
    report = digests.join(erased, "record", "left_semi").groupBy("sink").agg(F.count("*").alias("erased"))
    return lines.withColumn("record", record).join(erased, "record", "left_anti").drop("record"), report
