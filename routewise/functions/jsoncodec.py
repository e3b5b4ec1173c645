"""JSON parsing and encoding of customer records.

Parsing uses ``from_json`` with a corrupt-record column, so a malformed
payload is told apart from a well-formed ``{}``. Keys are matched exactly and
case-sensitively; numbers, booleans and nested values are read as their JSON
text; single-quoted names and strings are accepted as the publisher's
consumers always did.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routewise.schemas import CLEAN_FIELDS, CUSTOMER_FIELDS

_CORRUPT = "_corrupt_record"

# The parser reads a number with a fraction or an exponent as a double and so may round it. Such
# numbers are handed to it as strings between two marks: a character that Unicode reserves for a
# program's own use. Strings are stepped over, so nothing inside them counts as a number.
_MARK = "\ufdd0"
# Text without such a number matches as a whole, in one pass. A search for the number itself would
# start anew at every character, which takes about twice as long.
_NONE_ROUNDED = r"\A[^:,\[]*(?:[:,\[](?![ \t\r\n]*(?:-0|-?[0-9]+[.eE]))[^:,\[]*)*+\z"
_UP_TO_NUMBER = (
    r"""\G((?:[^"'0-9-]++|"[^"\\]*+(?:\\[\s\S][^"\\]*+)*+"|'[^'\\]*+(?:\\[\s\S][^'\\]*+)*+')*+)"""
)
_NUMBER = r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=[ \t\r\n]*+[,}\]])"
_MARKED = f'"?{_MARK}([^{_MARK}]*){_MARK}"?'

# Parser options: standard JSON plus single quotes; NaN/Infinity are rejected.
_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "true",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}


def _parse_schema(fields: Iterable[str]) -> T.StructType:
    return T.StructType(
        [T.StructField(f, T.StringType(), True) for f in fields] + [T.StructField(_CORRUPT, T.StringType(), True)]
    )


def marked_numbers(text: Column) -> Column:
    """JSON text whose numbers are strings between marks, if it holds a number that the parser may round."""
    exact = F.regexp_replace(text, _UP_TO_NUMBER + _NUMBER, f'$1"{_MARK}$2{_MARK}"')
    return F.when(~text.rlike(_NONE_ROUNDED) & ~text.contains(_MARK), exact).otherwise(text)


def _unmarked(value: Column) -> Column:
    """A parsed value with its numbers as they were written."""
    return F.when(value.contains(_MARK), F.regexp_replace(value, _MARKED, "$1")).otherwise(value)


def parse_customer(text: Column, fields: Iterable[str] = CUSTOMER_FIELDS) -> Column:
    """Parse JSON text into a struct of string fields plus a corrupt-record marker.

    The result is null for null or blank text; otherwise ``_corrupt_record``
    is non-null exactly when the text is not one JSON object. Take the fields from
    :func:`parsed_or_null`, which gives numbers as they were written.
    """
    return parse_marked(marked_numbers(text), fields)


def parse_marked(text: Column, fields: Iterable[str] = CUSTOMER_FIELDS) -> Column:
    """:func:`parse_customer` for text that has been through :func:`marked_numbers`."""
    return F.from_json(text, _parse_schema(fields), _PARSE_OPTIONS)


def parsed_or_null(parsed: Column, fields: Iterable[str] = CUSTOMER_FIELDS) -> Column:
    """The parsed record as a struct, or null when parsing failed."""
    ok = parsed.isNotNull() & parsed.getField(_CORRUPT).isNull()
    return F.when(ok, F.struct(*[_unmarked(parsed.getField(f)).alias(f) for f in fields]))


def split_json_array(text: Column) -> Column:
    """Items of a top-level JSON array as their JSON text; null when not an array.

    A string item comes as an empty JSON string: what it holds is no record, even if it
    looks like one. Numbers stay as they were written.
    """
    options = {"allowNonNumericNumbers": "false"}
    items = F.from_json(marked_numbers(text), T.ArrayType(T.StringType()), options)
    kinds = F.transform(F.from_json(text, T.ArrayType(T.VariantType()), options), F.schema_of_variant)

    def record(item: Column, i: Column) -> Column:
        return F.when(F.get(kinds, i) == "STRING", F.lit('""')).otherwise(item)

    # Only items that hold braces within a string can pass for records.
    records = F.when(text.rlike(r"""["'][ \t\r\n]*\{"""), F.transform(items, record)).otherwise(items)
    return F.when(text.rlike(r"^[ \t\r\n]*\["), F.transform(records, _unmarked))


def key_names(text: Column) -> Column:
    """Names of the top-level keys of a JSON object, repeated ones included."""
    return F.map_keys(F.from_json(text, T.MapType(T.StringType(), T.StringType()), _PARSE_OPTIONS))


def object_entries(text: Column) -> Column:
    """Top-level ``(key, value)`` pairs of a JSON object in their order, repeated keys included; null when it is none."""
    entries = F.map_entries(F.from_json(marked_numbers(text), T.MapType(T.StringType(), T.StringType()), _PARSE_OPTIONS))
    return F.transform(entries, lambda e: F.struct(e.key.alias("key"), _unmarked(e.value).alias("value")))


def id_type(text: Column, value: Column, keys: Column) -> Column:
    """JSON type of the ``id`` of an object, given its ``value`` as text and the object's ``keys``."""
    kind = F.schema_of_variant(F.from_json(text, "struct<id variant>", _PARSE_OPTIONS).getField("id"))
    return (
        F.when(~F.array_contains(keys, "id"), "missing")
        .when(value.isNull(), "null")
        .when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        # An object that repeats a key has no variant.
        .when(kind.startswith("OBJECT") | (kind.isNull() & value.startswith("{")), "object")
        .when(kind.startswith("ARRAY") | kind.isNull(), "array")
        .otherwise("number")
    )


def clean_struct(fields: Iterable[str] = CLEAN_FIELDS) -> Column:
    """Struct of the clean output columns, in output order."""
    return F.struct(*[F.col(f) for f in fields])


def to_json_omit_nulls(struct_col: Column) -> Column:
    """JSON object text with null fields left out (the routed outputs)."""
    return F.to_json(struct_col)


def to_json_keep_nulls(c: Column) -> Column:
    """JSON object text with null fields written as ``null`` (the publisher)."""
    return F.to_json(c, {"ignoreNullFields": "false"})
