"""Customers' text fields as typed columns, with the values that do not fit set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routewise.functions.text import UNICODE_SPACE, strip_unicode

_TYPED = ("age", "email")


def _email(text: Column) -> Column:
    """``text`` in lower case if it can be an address: one ``@`` with something on both sides, and no white space."""
    one_at = F.length(text) - F.length(F.translate(text, "@", "")) == 1
    inner = ~text.startswith("@") & ~text.endswith("@")
    return F.when(one_at & inner & (F.translate(text, UNICODE_SPACE, "") == text), F.lower(text))


def typed_customers(valid: DataFrame) -> DataFrame:
    """``valid`` messages (``timestamp``, clean columns) with typed fields.

    ``unfit`` lists ``(field, text)`` for each age and email that is not blank and has no
    typed value; the text is the original one.
    """
    names = [F.nullif(strip_unicode(c), F.lit("")).alias(c) for c in ("id", "first_name", "last_name")]
    age = strip_unicode("age")
    typed = {"age": F.when(age.rlike("^[0-9]{1,3}$"), age).cast("int"), "email": _email(strip_unicode("email"))}
    unfit = [
        F.when(typed[f].isNull() & (strip_unicode(f) != ""), F.struct(F.lit(f).alias("field"), F.col(f).alias("text")))
        for f in _TYPED
    ]
    return valid.select(
        "partition",
        "offset",
        *names,
        *[typed[f].alias(f) for f in _TYPED],
        F.nullif(strip_unicode("country"), F.lit("")).alias("country"),
        F.col("timestamp").alias("received_at"),
        F.array_compact(F.array(*unfit)).alias("unfit"),
    )
