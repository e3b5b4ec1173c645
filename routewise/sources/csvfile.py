"""CSV exports as records, with the publisher's conventions, in Spark SQL functions.

* content splits into lines at LF; a CR just before an LF belongs to the line
  end; a missing final line end is fine;
* a line whose bytes are not valid UTF-8 is rejected (neither parsed nor
  published) and reported with its bytes;
* a leading byte-order mark is removed; the first record is the header;
* fields are comma-separated; a field starting with a double quote is quoted
  and may hold commas, doubled quotes (one quote) and line breaks, in which
  case the record spans lines; nothing is trimmed;
* empty lines between records are skipped; an empty field is ``""``, a field
  the record lacks is null, and surplus fields are dropped; of repeated header
  names the last one counts.

Bytes are handled as ISO-8859-1 text, where each byte is one character, until
a record is complete. Byte FF never occurs in UTF-8, so it can mark where a
line starts and which number it has: ``FF number FF line``. One pattern then
cuts the marked text into records. Spark's own CSV reader splits lines before
it looks at their bytes and has no line numbers, so it can't follow these
rules. A file is one value of the listing and so at most 2 GB; its records
leave it row by row, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BYTES = "ISO-8859-1"
_MARK = "\u00ff[0-9]++\u00ff"
_BOM = b"\xef\xbb\xbf".decode(_BYTES)

# A quoted part (its closing quote may be missing at the end of the file), then
# plain text up to the next comma or line end. Possessive, so long fields need
# no stack.
_QUOTED = '"((?:[^"]++|"")*+)"?+'
_FIELD = f"(?:{_QUOTED})?+[^,\\n]*+"
_RECORD = f"{_MARK}{_FIELD}(?:,{_FIELD})*+\\n?+"


def _lines(content: Column) -> Column:
    """Physical lines of ``content`` as byte text, without their line ends."""
    text = F.decode(content, _BYTES)
    ended = F.regexp_replace(text, "\r?\n", "\n")
    return F.when(F.length(content) > 0, F.split(F.regexp_replace(ended, "\n\\z", ""), "\n", -1))


def _to_bytes(text: Column) -> Column:
    return F.encode(text, _BYTES)


def _is_utf8(text: Column) -> Column:
    return F.is_valid_utf8(_to_bytes(text).cast("string"))


def marked_line(number: Column, line: Column) -> Column:
    """A line, as byte text, after a mark with its number."""
    return F.concat(F.lit("\u00ff"), number.cast("string"), F.lit("\u00ff"), line, F.lit("\n"))


def _numbered_lines(content: Column) -> Column:
    """The marked lines of ``content``; null for rejected ones."""
    return F.transform(_lines(content), lambda line, i: F.when(_is_utf8(line), marked_line(i + 1, line)))


def _without_bom(text: Column) -> Column:
    return F.regexp_replace(text, f"\\A({_MARK}){_BOM}", "$1")


def _is_blank(record: Column) -> Column:
    """Whether a marked record is an empty line; only a file's first one counts, as a header without names."""
    return record.rlike(f"\\A{_MARK}\\n\\z") & ~record.startswith("\u00ff1\u00ff")


def _records(numbered: Column) -> Column:
    """The records that numbered lines form, header first, each with the marks of its lines."""
    # array_join leaves out nulls, here the rejected lines.
    records = F.regexp_extract_all(_without_bom(F.array_join(numbered, "")), F.lit(_RECORD), F.lit(0))
    return F.filter(records, lambda r: ~_is_blank(r))


def _marked_records(content: Column) -> Column:
    return _records(_numbered_lines(content))


def _first_line(record: Column) -> Column:
    return F.regexp_extract(record, "\\A\u00ff([0-9]++)", 1).cast("long")


def _values(record: Column) -> Column:
    """The fields of one marked record as text."""
    text = _to_bytes(F.regexp_replace(record, _MARK, "")).cast("string")
    # Each field is found by the comma before it, so an empty one is found too.
    fields = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(f",({_FIELD})"), F.lit(1))
    return F.transform(
        fields,
        lambda f: F.when(
            f.startswith('"'),
            F.concat(
                F.replace(F.regexp_extract(f, _QUOTED, 1), F.lit('""'), F.lit('"')),
                F.regexp_replace(f, f"\\A{_QUOTED}", ""),
            ),
        ).otherwise(f),
    )


def _names(header: Column) -> Column:
    """Field names of a marked header; none when there is no header or its line is empty."""
    empty = F.array().cast("array<string>")
    return F.when(header.isNull() | header.rlike(f"\\A{_MARK}\\n\\z"), empty).otherwise(_values(header))


def _with_columns(headed: DataFrame, carry: Sequence[str], *more: Column) -> DataFrame:
    """``names`` as distinct columns and the place of each; of repeated names the last one counts."""
    columns = F.array_distinct("names")
    places = F.transform(columns, lambda n: F.size("names") - F.array_position(F.reverse("names"), n).cast("int"))
    return headed.select(*carry, "path", columns.alias("columns"), places.alias("places"), *more)


def _record_rows(opened: DataFrame, carry: Sequence[str]) -> DataFrame:
    """One row for each of the ``records`` of a file, its header at 0; a file without any has one, at null."""
    headed = opened.select(*carry, "path", "records", _names(F.get("records", F.lit(0))).alias("names"))
    # The outer form keeps Spark from parsing the file once more in a filter for empty arrays.
    return _with_columns(headed, carry, F.posexplode_outer("records").alias("at", "record"))


def _fields() -> Column:
    """The fields of a record by header name."""
    # Bound to a lambda's argument, the values are split once, not once for each field.
    return F.transform(
        F.array(_values(F.col("record"))),
        lambda values: F.map_from_arrays("columns", F.transform("places", lambda p: F.get(values, p))),
    )[0]


def read_records(files: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per record: ``carry`` columns, path, line_no of its first line, fields by header name."""
    rows = _record_rows(files.select(*carry, "path", _marked_records(F.col("content")).alias("records")), carry)
    return rows.where("at > 0").select(*carry, "path", _first_line(F.col("record")).alias("line_no"), _fields().alias("fields"))


def records_with_headers(records: DataFrame) -> DataFrame:
    """The rows of :func:`read_records` from stored records: path, ``record`` number and marked text, in any order."""
    # Broadcast: one row for each file.
    first = F.broadcast(records.groupBy("path").agg(F.min("record").alias("first")))
    text = F.when(F.col("record") == F.col("first"), _without_bom(F.col("text"))).otherwise(F.col("text"))
    records = records.join(first, "path").select("path", "record", text.alias("text")).where(~_is_blank(F.col("text")))
    headers = records.groupBy("path").agg(F.min("record").alias("header"), F.min_by("text", "record").alias("text"))
    headers = _with_columns(headers.select("path", "header", _names(F.col("text")).alias("names")), ["header"])
    rows = records.join(F.broadcast(headers.drop("text")), "path").where(F.col("record") > F.col("header"))
    rows = rows.select("path", "columns", "places", F.col("text").alias("record"))
    return rows.select("path", _first_line(F.col("record")).alias("line_no"), _fields().alias("fields"))


def read_files(files: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """The rows of :func:`read_records`, and before those of each file one with its ``rejected_lines``.

    Each file is parsed once for both. ``line_no`` and ``fields`` are null in a file's own row,
    ``rejected_lines`` in the others.
    """
    # Bound to a lambda's argument, the lines are decoded once.
    parsed = F.transform(
        F.array(_numbered_lines(F.col("content"))),
        lambda lines: F.struct(_records(lines).alias("records"), F.size(F.filter(lines, lambda x: x.isNull())).alias("rejects")),
    )
    opened = files.select(*carry, "path", F.explode(parsed).alias("parsed"))
    opened = opened.select(*carry, "path", F.col("parsed.records").alias("records"), F.greatest("parsed.rejects", F.lit(0)).cast("long").alias("rejects"))
    is_record = F.coalesce(F.col("at") > 0, F.lit(False))
    return _record_rows(opened, [*carry, "rejects"]).select(
        *carry,
        "path",
        F.when(is_record, _first_line(F.col("record"))).alias("line_no"),
        F.when(is_record, _fields()).alias("fields"),
        F.when(~is_record, F.col("rejects")).alias("rejected_lines"),
    )


def read_rejects(files: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per line that is not valid UTF-8: ``carry`` columns, path, line_no and its bytes."""
    lines = files.select(*carry, "path", F.posexplode_outer(_lines(F.col("content"))).alias("at", "text"))
    return lines.where(~_is_utf8(F.col("text"))).select(
        *carry, "path", (F.col("at") + 1).cast("long").alias("line_no"), _to_bytes(F.col("text")).alias("line")
    )


def read_names(files: DataFrame) -> DataFrame:
    """The header names of every file that is not empty."""
    header = F.get(_marked_records(F.col("content")), F.lit(0))
    opened = files.where(F.length("content") > 0).select("path", header.alias("header"))
    return opened.select("path", _names(F.col("header")).alias("names"))


def count_lines(files: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Per file: ``carry`` columns, path, its number of records and of rejected lines (0 without content)."""
    content = F.col("content")
    records = F.array_size(_marked_records(content)) - 1
    rejects = F.array_size(F.filter(_lines(content), lambda line: ~_is_utf8(line)))
    return files.select(
        *carry,
        "path",
        F.greatest(records, F.lit(0)).cast("long").alias("records"),
        F.coalesce(rejects, F.lit(0)).cast("long").alias("rejected_lines"),
    )
