"""The city dictionary: a pipe-separated file of city, state and alias fields.

Only the first field is looked up. Keys are stripped of Unicode white space
and upper-cased; empty keys are dropped and the seed key ``WASHINGTON`` is
always added. The dictionary is reference data of bounded size, which is what
lets :mod:`routewise.operators.lookup` broadcast it after checking its size.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.functions.text import dictionary_key
from routewise.schemas import DICTIONARY_FIELDS

#: Keys added to every successfully loaded dictionary.
SEED_KEYS = ("WASHINGTON",)

# A field value that cannot occur in text: appended after the last real field,
# its position tells how many fields the line really has, so that an empty
# field ("") is told apart from a field the line lacks (null).
_END = "\u0001END\u0001"
_OPEN_END = r"\|\x01END\x01$"
_WIDTH = len(DICTIONARY_FIELDS) + 1


def scan_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split pipe-separated lines into the five named dictionary fields.

    A field starting with a double quote is quoted: it may hold ``|`` and a
    doubled quote stands for one quote. Characters are kept as they are;
    missing fields are null, surplus fields are dropped, and a zero-length
    line gives no row. Other columns of ``lines`` are kept.
    """
    schema = ", ".join(f"f{i} string" for i in range(_WIDTH))
    parsed = F.from_csv(
        F.concat(F.col(line_col), F.lit("|" + _END)),
        schema,
        {"sep": "|", "quote": '"', "escape": '"', "mode": "PERMISSIVE"},
    )
    raw = [F.col("_raw").getField(f"f{i}") for i in range(_WIDTH)]
    # Index (1-based) of the end marker; _WIDTH + 1 when the line has more
    # fields than are read. An open quote takes the marker into the last field, which ends there.
    ends = [F.when(raw[i] == _END, F.lit(i + 1)).when(raw[i].endswith(f"|{_END}"), F.lit(i + 2)) for i in range(_WIDTH)]
    end_at = F.coalesce(*ends, F.lit(_WIDTH + 1))
    keep = [c for c in lines.columns if c != line_col]
    fields = [
        F.when(F.lit(i + 1) < F.col("_end_at"), F.coalesce(F.regexp_replace(raw[i], _OPEN_END, ""), F.lit(""))).alias(name)
        for i, name in enumerate(DICTIONARY_FIELDS)
    ]
    # The parse is a generator's output so that filters on the fields (such as
    # the empty-key filter) stay above it rather than repeating the parse.
    return (
        lines.where(F.length(F.col(line_col)) > 0)
        .select(*keep, F.explode(F.array(parsed)).alias("_raw"))
        .select(*keep, "_raw", end_at.alias("_end_at"))
        .select(*keep, *fields)
    )


def keys_from_fields(fields: DataFrame, seeds: Iterable[str] = SEED_KEYS) -> DataFrame:
    """Distinct normalized keys of the ``city`` field, plus the seed keys."""
    spark = fields.sparkSession
    keys = fields.select(dictionary_key(F.col("city")).alias("city")).where(F.col("city") != "")
    seed_df = spark.createDataFrame([(s,) for s in seeds], "city string")
    return keys.unionByName(seed_df).distinct()


def empty_keys(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "city string")


def read_dictionary_lines(spark: SparkSession, path: str, fmt: str = "lines") -> DataFrame:
    """Read dictionary lines.

    ``fmt="lines"`` reads a table of ``(line_no, line)``; ``fmt="text"`` reads
    the raw pipe-separated text file, one row per line.
    """
    if fmt == "text":
        return spark.read.text(path).withColumnRenamed("value", "line")
    return spark.read.parquet(path).select("line_no", "line")


def load_dictionary(
    spark: SparkSession,
    path: str,
    fmt: str = "lines",
    on_missing: str = "fail",
    seeds: Iterable[str] = SEED_KEYS,
) -> DataFrame:
    """The key set D, resolved at start.

    When the dictionary cannot be read, ``on_missing="fail"`` (the default)
    raises before any message is read; ``on_missing="empty"`` carries on with
    an empty dictionary, in which nothing matches, not even the seed keys.
    """
    if on_missing not in ("fail", "empty"):
        raise ValueError(f"on_missing must be 'fail' or 'empty', not {on_missing!r}")
    try:
        lines = read_dictionary_lines(spark, path, fmt)
    except AnalysisException:
        if on_missing == "empty":
            return empty_keys(spark)
        raise
    return keys_from_fields(scan_lines(lines), seeds)
