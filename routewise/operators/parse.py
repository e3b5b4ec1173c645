"""Parsing topic messages under the two policies.

* The **envelope** (strict policy) keeps one row per message: the raw bytes,
  the parsed struct ``p`` (null when the payload is not one JSON object), the
  six flat fields and ``country``, a copy of ``location``.
* The **records** (total policy) read each message as a JSON dataset: blank
  payloads give no record, a top-level array gives one record per item, and
  anything unparseable gives one all-null record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewise.functions.jsoncodec import marked_numbers, parse_customer, parse_marked, parsed_or_null, split_json_array
from routewise.functions.text import decode_utf8, is_blank_json
from routewise.schemas import CUSTOMER_FIELDS


def _present(df: DataFrame, cols: Sequence[str]) -> list[str]:
    return [c for c in cols if c in df.columns]


def parse_envelope(
    messages: DataFrame,
    keep: Sequence[str] = ("topic", "partition", "offset", "timestamp"),
    keep_text: bool = False,
) -> DataFrame:
    """One row per message: ``keep`` columns, ``value``, ``p``, the six fields, ``country``.

    ``keep_text`` also keeps the decoded payload as ``_text`` for later steps.
    """
    keep = _present(messages, keep)
    extra = ["_text"] if keep_text else []
    # The parse is the output of a generator (one row per message): filters on
    # parsed fields then stay above it instead of being rewritten into the
    # scan-side projection, where the JSON would be parsed once per reference.
    # Generators run without generated code, so the text is made ready before.
    text = messages.select(*keep, "value", decode_utf8(F.col("value")).alias("_text"))
    ready = text.select(*keep, "value", *extra, marked_numbers(F.col("_text")).alias("_json"))
    parsed = ready.select(*keep, "value", *extra, F.explode(F.array(parse_marked(F.col("_json")))).alias("_parsed"))
    p = parsed_or_null(F.col("_parsed"))
    return parsed.select(*keep, "value", *extra, p.alias("p")).select(
        *keep,
        "value",
        *extra,
        "p",
        *[F.col("p").getField(f).alias(f) for f in CUSTOMER_FIELDS],
        F.col("p").getField("location").alias("country"),
    )


def parse_records(
    messages: DataFrame,
    keep: Sequence[str] = ("topic", "partition", "offset", "timestamp"),
    outer: bool = False,
) -> DataFrame:
    """One row per record of the JSON-dataset reading, with its 0-based ``element``.

    With ``outer=True`` a message without records keeps one row whose
    ``element`` is null.
    """
    keep = _present(messages, keep)
    messages = messages.select(*keep, decode_utf8(F.col("value")).alias("_text"))
    messages = messages.select(*keep, "_text", split_json_array(F.col("_text")).alias("_items"))
    text, items = F.col("_text"), F.col("_items")
    sources = (
        F.when(text.isNull() | is_blank_json(text), F.array().cast("array<string>"))
        .when(items.isNotNull(), items)
        .otherwise(F.array(text))
    )
    explode = F.posexplode_outer if outer else F.posexplode
    exploded = messages.select(*keep, explode(sources).alias("element", "_item"))
    parsed = exploded.select(*keep, "element", "_item", parse_customer(F.col("_item")).alias("_parsed"))
    rec = parsed_or_null(F.col("_parsed"))
    return parsed.select(
        *keep,
        F.col("element").cast("int").alias("element"),
        *[rec.getField(f).alias(f) for f in CUSTOMER_FIELDS],
    )
