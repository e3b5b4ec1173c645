"""Property checks: Spark's normalization equals Python's string rules on random text."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from routewise.functions.text import UNICODE_SPACE, decode_utf8, lookup_key, prefix_key, strip_unicode

# Letters, commas, accents and every Unicode space, so edges and inner runs both occur.
ALPHABET = st.sampled_from(list(UNICODE_SPACE) + list("aZ,é́ß​  xY") + ["\U0001f600"])
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(TEXTS)
def test_normalization_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select(
        "s", strip_unicode("s").alias("st"), lookup_key("s").alias("k1"), prefix_key(lookup_key("s")).alias("k2")
    ).collect()
    for r in rows:
        assert r.st == r.s.strip()
        k1 = r.s.upper().strip()
        assert r.k1 == k1
        assert r.k2 == k1.split(",")[0].strip()


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.binary(max_size=16), min_size=1, max_size=60))
def test_utf8_repair_matches_python(spark, blobs):
    df = spark.createDataFrame([(b,) for b in blobs], "v binary")
    for r in df.select("v", decode_utf8(F.col("v")).alias("t")).collect():
        assert r.t == bytes(r.v).decode("utf-8", "replace")
