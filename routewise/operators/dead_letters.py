"""Reading dead letters again: payloads that were cut off, and fields under odd key names.

A payload that ends inside its JSON object is closed again, so that the usual parser
judges it and reads it. What was open at its end is then left out, so no value is guessed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routewise.functions.jsoncodec import object_entries
from routewise.functions.text import strip_unicode
from routewise.operators.lookup import CityLookup
from routewise.operators.parse import parse_envelope
from routewise.operators.routing import strict_alert_condition, strict_route
from routewise.schemas import CUSTOMER_FIELDS
from routewise.sources.topic import collapse_copies

_INSIDE = {quote: rf"{quote}[^{quote}\\]*+(?:\\[\s\S][^{quote}\\]*+)*+" for quote in "\"'"}
# A bracket, colon or comma; a string, which may be open at the end; or a number or word.
_TOKEN = r"[{}\[\]:,]|" + "|".join(rf"{s}(?:{q}|\\?\z)" for q, s in _INSIDE.items()) + r"""|[^ \t\r\n"'{}\[\]:,]++"""
_CLOSED_STRING = "|".join(rf"^{s}{q}\z" for q, s in _INSIDE.items())
_OPEN_ESCAPE = r"^((?:[^\\]|\\[^u]|\\u[0-9a-fA-F]{4})*+)\\(?:u[0-9a-fA-F]{0,3})?\z"
_NUMBER_START = r"^-?(?:(?:0|[1-9][0-9]*)(?:\.(?:[0-9]+(?:[eE][+-]?[0-9]*)?)?|[eE][+-]?[0-9]*)?)?\z"

# What was read last: the start of an object or array, a comma, a colon, a key or a value.
_KEY, _VALUE, _BROKEN = "key", "value", "broken"


def _after(state: Column, token: Column) -> Column:
    """The closing brackets still due, innermost first, and what was read last, after one more token."""
    due, last = state.getField("due"), state.getField("last")

    def to(new_due: Column, new_last: Column | str) -> Column:
        return F.struct(new_due.alias("due"), (F.lit(new_last) if isinstance(new_last, str) else new_last).alias("last"))

    is_key = due.startswith("}") & last.isin("{", ",")
    return (
        F.when((due == "") & (last == "") & (token == "{"), to(F.lit("}"), token))
        .when((due == "") & (last == _VALUE) & (strip_unicode(token) == ""), state)
        .when(due == "", to(due, _BROKEN))
        .when(token == "{", to(F.concat(F.lit("}"), due), token))
        .when(token == "[", to(F.concat(F.lit("]"), due), token))
        .when(token.isin("}", "]") & due.startswith(token), to(F.substring(due, F.lit(2), F.length(due)), _VALUE))
        .when(token.isin("}", "]"), to(F.lit(""), _BROKEN))
        .when(token.isin(",", ":"), to(due, token))
        .otherwise(to(due, F.when(is_key, _KEY).otherwise(_VALUE)))
    )


def with_entries(letters: DataFrame, text: str = "_text") -> DataFrame:
    """Add ``cut_off`` and ``entries``, the complete top-level ``(key, value)`` pairs of the JSON object in ``text``.

    The object may be cut off anywhere after its opening brace. Rows with any other text are
    dropped. A string is complete with its closing quote, an object or array with its closing
    bracket, and anything else when a character follows it.
    """
    columns = letters.columns
    start = F.struct(F.lit("").alias("due"), F.lit("").alias("last"))
    tokens = letters.select(*columns, F.regexp_extract_all(text, F.lit(_TOKEN), F.lit(0)).alias("_tokens"))
    # Generators keep later steps from repeating what they compute.
    read = tokens.select(*columns, "_tokens", F.explode(F.array(F.aggregate("_tokens", start, _after))).alias("_state"))
    read = read.where(~F.col("_state.last").isin("", _BROKEN))

    due, last = F.col("_state.due"), F.col("_state.last")
    token = F.try_element_at("_tokens", F.lit(-1))
    open_string = token.rlike("^[\"']") & ~token.rlike(_CLOSED_STRING)
    open_word = (due != "") & (last == _VALUE) & token.rlike(r"""^[^"'{}\[\]:,]""") & F.col(text).endswith(token)
    word = (
        F.when(F.lit("true").startswith(token) | F.lit("false").startswith(token) | F.lit("null").startswith(token), "null")
        .when(token.rlike(_NUMBER_START), "0")
        .otherwise(token)
    )
    before = F.substring(F.col(text), F.lit(1), F.length(text) - F.length(token))
    closed = (
        F.when(open_string, F.concat(before, F.regexp_replace(token, _OPEN_ESCAPE, "$1"), F.substring(token, 1, 1)))
        .when(open_word, F.concat(before, word))
        .otherwise(F.col(text))
    )
    missing = (
        F.when(last == _KEY, ":null")
        .when(last == ":", "null")
        .when((last == ",") & due.startswith("}"), '"":null')
        .when(last == ",", "null")
        .otherwise("")
    )
    unfinished = (due != "") & ((F.length(due) > 1) | last.isin(_KEY, ":", ",") | open_string | open_word)
    whole = read.select(
        *columns,
        (due != "").alias("cut_off"),
        unfinished.alias("_unfinished"),
        F.explode(F.array(object_entries(F.concat(closed, missing, due)))).alias("_entries"),
    ).where("_entries is not null")
    kept = F.slice("_entries", F.lit(1), F.size("_entries") - F.col("_unfinished").cast("int"))
    return whole.select(*columns, "cut_off", kept.alias("entries"))


def _named(field: str) -> Column:
    """The last value under the exact key ``field``, else under a key that equals it but for case and outer white space."""
    exact = F.filter("entries", lambda e: e.key == field)
    alike = F.filter("entries", lambda e: F.lower(strip_unicode(e.key)) == field)
    return F.try_element_at(F.when(F.size(exact) > 0, exact).otherwise(alike), F.lit(-1)).getField("value")


def recover_dead_letters(records: DataFrame, lookup: CityLookup) -> DataFrame:
    """Strict alerts with a field that a second reading finds: ``cut_off``, the fields and their strict ``route``."""
    alerts = parse_envelope(records, keep_text=True).where(strict_alert_condition())
    first = F.struct(*CUSTOMER_FIELDS).alias("_first")
    again = with_entries(alerts.select("topic", "partition", "offset", first, "_text").where("_text is not null"))
    again = again.select("topic", "partition", "offset", "cut_off", "_first", *[_named(f).alias(f) for f in CUSTOMER_FIELDS])
    found = [F.col(f"_first.{f}").isNull() & F.col(f).isNotNull() for f in CUSTOMER_FIELDS]
    won = again.where(F.array_contains(F.array(*found), True)).drop("_first")
    routed = lookup.tag(won).withColumn("p", F.lit(True)).withColumn("route", strict_route())
    fields = [F.col(f).alias("country" if f == "location" else f) for f in CUSTOMER_FIELDS]
    return collapse_copies(routed.select("topic", "partition", "offset", "cut_off", *fields, "route")).drop("topic")
