"""How producers write their JSON: a new style among the messages hints at a second producer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routewise.functions.jsoncodec import id_type, key_names
from routewise.operators.parse import parse_envelope
from routewise.schemas import CUSTOMER_FIELDS
from routewise.sources.topic import collapse_copies

STYLE = ("key_case", "spacing", "id_type", "other_keys")

_STRINGS = r"""(?s)"[^"\\]*+(?:\\.[^"\\]*+)*+"|'[^'\\]*+(?:\\.[^'\\]*+)*+'"""


def _key_case(keys: Column) -> Column:
    names = F.array_join(keys, "")
    upper, lower = names.rlike(r"\p{Lu}"), names.rlike(r"\p{Ll}")
    return F.when(upper & lower, "mixed").when(upper, "upper").otherwise("lower")


def _spacing(bare: Column) -> Column:
    """``spaced`` if white space stands between two tokens of the object that the text starts with.

    ``bare`` is the text without its strings.
    """
    marks = F.regexp_extract_all(bare, F.lit(r"[{}\[\]]|[ \t\r\n]+"), F.lit(0))

    def step(state: Column, mark: Column) -> Column:
        opens, closes = mark.isin("{", "["), mark.isin("}", "]")
        depth = state.depth + F.when(opens, 1).when(closes, -1).otherwise(0)
        inside = (state.depth > 0) & ~state.ended
        return F.struct(
            depth.alias("depth"),
            (state.ended | (closes & (depth == 0))).alias("ended"),
            (state.spaced | (inside & ~opens & ~closes)).alias("spaced"),
        )

    start = F.struct(F.lit(0).alias("depth"), F.lit(False).alias("ended"), F.lit(False).alias("spaced"))
    spaced = F.aggregate(marks, start, step, lambda state: state.spaced)
    # Only white space that follows an inner object needs the walk over all brackets.
    return (
        F.when(bare.rlike(r"^[ \t\r\n]*\{[^{} \t\r\n]*[ \t\r\n]"), "spaced")
        .when(bare.rlike(r"[ \t\r\n]") & spaced, "spaced")
        .otherwise("compact")
    )


def producer_formats(records: DataFrame) -> DataFrame:
    """Messages per payload style, with the time each style was first and last seen.

    The style is the case of the top-level keys, white space between tokens, the
    JSON type of ``id`` and the keys beyond the customer fields. Payloads that are
    no JSON object share the style ``none``.
    """
    key = ("topic", "partition", "offset", "timestamp")
    parsed = parse_envelope(records, key, keep_text=True)
    bare = F.regexp_replace("_text", _STRINGS, "s").alias("_bare")
    parsed = parsed.select(*key, "p", "_text", bare, key_names(F.col("_text")).alias("_keys"))
    others = F.array_sort(F.array_distinct(F.array_except("_keys", F.array(*map(F.lit, CUSTOMER_FIELDS)))))
    style = {
        "key_case": _key_case(F.col("_keys")),
        "spacing": _spacing(F.col("_bare")),
        "id_type": id_type(F.col("_text"), F.col("p.id"), F.col("_keys")),
        "other_keys": F.array_join(others, ","),
    }
    is_object = F.col("p").isNotNull()
    styled = parsed.select(*key, *[F.when(is_object, style[c]).otherwise("none").alias(c) for c in STYLE])
    return collapse_copies(styled).groupBy(*STYLE).agg(
        F.count("*").alias("messages"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )
