"""Batch plans: parsing, lookup, routing and reports over the exported tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.operators import customers as cu
from routewise.operators import formats
from routewise.operators import offsets as off
from routewise.operators import routing as rt
from routewise.operators.lookup import CityLookup
from routewise.operators import parse as ps
from routewise.plans.tables import Tables
from routewise.sources import landing as ld
from routewise.sources.dictionary import load_dictionary
from routewise.sources.topic import collapse_copies

KEY = ("topic", "partition", "offset")


def _one_per_message(df: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """``columns`` of rows derived from landed records, one row per message (or record)."""
    cols = [c for c in columns if c not in KEY]
    return collapse_copies(df.select(*KEY, *cols)).select(*columns)

# -- dictionary ---------------------------------------------------------------


def dictionary_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The five fields of every non-empty dictionary line."""
    return Tables(spark, folder).dictionary_fields()


def dictionary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct normalized city keys D, seed key included."""
    return Tables(spark, folder).dictionary_keys()


def dictionary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Number of keys in D."""
    return Tables(spark, folder).dictionary_keys().agg(F.count(F.lit(1)).alias("keys"))


def dictionary_missing_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Total-policy routes when the dictionary is unavailable and the job carries on empty.

    The dictionary location given here does not exist; with
    ``on_missing="empty"`` nothing matches, so every record is an alert.
    """
    t = Tables(spark, folder)
    missing = t.path("city_lines_unavailable")
    lookup = CityLookup(load_dictionary(spark, missing, on_missing="empty"))
    routed = rt.total_routed(t.records(), lookup).withColumn("country", F.col("location"))
    return _one_per_message(
        routed, ["partition", "offset", "element", "route", "id", "first_name", "last_name", "age", "email", "country"]
    )


# -- topic --------------------------------------------------------------------


def parse_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct message with its raw bytes, parsed struct and flat fields."""
    # Copies go before the parse, which repeats each payload's content in several columns.
    messages = Tables(spark, folder).messages(("topic", "partition", "offset", "value"))
    return ps.parse_envelope(messages).select(*rt.ENVELOPE_COLUMNS)


def parse_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the JSON-dataset reading of each message."""
    return _one_per_message(
        ps.parse_records(Tables(spark, folder).records()),
        ["partition", "offset", "element", "id", "first_name", "last_name", "age", "email", "location"],
    )


def clean_records(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed records in the clean shape (``location`` renamed ``country``)."""
    recs = ps.parse_records(Tables(spark, folder).records()).withColumn("country", F.col("location"))
    return _one_per_message(
        recs, ["partition", "offset", "element", "id", "first_name", "last_name", "age", "email", "country"]
    )


def redelivered_records(spark: SparkSession, folder: str) -> DataFrame:
    return off.redelivered_records(Tables(spark, folder).topic_records())


def repeated_payloads(spark: SparkSession, folder: str) -> DataFrame:
    records = Tables(spark, folder).records()
    return off.repeated_payloads(collapse_copies(records.select(*KEY, "timestamp", "value")))


def pending_offsets(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return off.pending_offsets(t.topic_records(), t.commits())


def late_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that arrived after a later-timestamped message of their partition."""
    records = Tables(spark, folder).records(columns=(*KEY, "timestamp"))
    return off.late_messages(collapse_copies(records))


def lost_offsets(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return off.lost_offsets(t.topic_records(), t.commits())


def sink_lag_history(spark: SparkSession, folder: str) -> DataFrame:
    """How far each sink query was behind the topic at every commit."""
    t = Tables(spark, folder)
    return off.sink_lag_history(t.topic_records(), t.commits())


def producer_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per style of payload."""
    return formats.producer_formats(Tables(spark, folder).records())


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Ranges of offsets that were lost inside each topic partition."""
    return off.offset_gaps(Tables(spark, folder).topic_records())


# -- customers ----------------------------------------------------------------


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each customer's record with the time it held."""
    return cu.customer_history(ps.parse_records(Tables(spark, folder).records()))


def duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers registered under several ids, by shared email addresses."""
    return cu.duplicate_customers(ps.parse_records(Tables(spark, folder).records()))


def merge_customers(spark: SparkSession, folder: str) -> DataFrame:
    """One best record per customer, over all ids that belong together."""
    return cu.merge_customers(ps.parse_records(Tables(spark, folder).records()))


def field_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, empty, blank, padded and clean values of each customer field."""
    return cu.field_quality(Tables(spark, folder).records())


def customer_states(spark: SparkSession, folder: str) -> DataFrame:
    """Strict-valid messages with the state of their city, and whether the location contradicts it."""
    t = Tables(spark, folder)
    lookup = t.lookup()
    valid = rt.strict_valid_routed(t.records(), lookup).withColumn("country", F.col("location"))
    return cu.customer_states(_one_per_message(valid, ["partition", "offset", *CLEAN]), lookup, t.dictionary_fields())


def suggest_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary cities that unknown locations miss by one typing error."""
    t = Tables(spark, folder)
    return cu.suggest_cities(t.records(), t.lookup())


# -- lookup -------------------------------------------------------------------


def normalize_location(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct location with its two keys and which of them is in D."""
    t = Tables(spark, folder)
    locs = ps.parse_envelope(t.records()).where(F.col("location").isNotNull()).select("location").distinct()
    keyed = t.lookup().with_keys(locs, "location", prefix="_")
    return keyed.select(
        "location",
        F.col("_k1").alias("k1"),
        F.col("_k2").alias("k2"),
        F.col("_exact").alias("exact"),
        F.col("_prefix").alias("prefix"),
        ((F.col("location") != "") & (F.col("_exact") | F.col("_prefix"))).alias("matched"),
    )


def _keyed_envelope(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return t.lookup().with_keys(ps.parse_envelope(t.records()), "location", prefix="_")


def lookup_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose whole normalized location is a key."""
    df = _keyed_envelope(spark, folder)
    hits = df.where(F.col("location").isNotNull() & (F.col("location") != "") & F.col("_exact"))
    return _one_per_message(hits, ["partition", "offset", "location"])


def lookup_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose normalized text before the first comma is a key."""
    df = _keyed_envelope(spark, folder)
    hits = df.where(F.col("location").isNotNull() & (F.col("location") != "") & F.col("_prefix"))
    return _one_per_message(hits, ["partition", "offset", "location"])


def _tagged(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return t.lookup().tag(ps.parse_envelope(t.records()))


def lookup_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Every message with its never-null ``matched`` flag."""
    return _one_per_message(_tagged(spark, folder), ["partition", "offset", "location", "matched"])


def lookup_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose location is not a known city (null and empty included)."""
    return _one_per_message(_tagged(spark, folder).where(~F.col("matched")), ["partition", "offset", "location"])


def tag_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every total-policy record with its ``is_usa`` flag."""
    t = Tables(spark, folder)
    tagged = t.lookup().tag(ps.parse_records(t.records()), out="is_usa")
    return _one_per_message(tagged, ["partition", "offset", "element", "location", "is_usa"])


# -- routing ------------------------------------------------------------------


CLEAN = ["id", "first_name", "last_name", "age", "email", "country"]


def _strict(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rt.strict_routed(t.records(), t.lookup()).withColumn("country", F.col("location"))


def _total(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rt.total_routed(t.records(), t.lookup()).withColumn("country", F.col("location"))


def _strict_valid_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rt.strict_valid_routed(t.records(), t.lookup()).withColumn("country", F.col("location"))


def strict_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Messages the strict policy accepts, in the clean shape."""
    return _one_per_message(_strict_valid_rows(spark, folder), ["partition", "offset", *CLEAN])


def strict_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages the strict policy sends to alerts, as the full envelope."""
    alerts = ps.parse_envelope(Tables(spark, folder).records()).where(rt.strict_alert_condition())
    # As above; the few alerts are parsed once more.
    return ps.parse_envelope(collapse_copies(alerts.select(*KEY, "value"))).select(*rt.ENVELOPE_COLUMNS)


def strict_unrouted(spark: SparkSession, folder: str) -> DataFrame:
    """Messages the strict policy writes nowhere."""
    unrouted = _strict(spark, folder).where(F.col("route") == rt.UNROUTED)
    return _one_per_message(unrouted, ["partition", "offset", "id", "location"])


def total_valid(spark: SparkSession, folder: str) -> DataFrame:
    """Records the total policy accepts."""
    valid = _total(spark, folder).where(F.col("route") == rt.VALID)
    return _one_per_message(valid, ["partition", "offset", "element", *CLEAN])


def total_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Records the total policy sends to alerts."""
    alerts = _total(spark, folder).where(F.col("route") == rt.ALERT)
    return _one_per_message(alerts, ["partition", "offset", "element", *CLEAN])


def encode_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Strict-valid messages as the clean JSON text written to the valid outputs."""
    from routewise.functions.jsoncodec import clean_struct, to_json_omit_nulls

    valid = _strict_valid_rows(spark, folder)
    return _one_per_message(valid.withColumn("json", to_json_omit_nulls(clean_struct())), ["partition", "offset", "json"])


def route_labels(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rt.route_labels(t.records(), t.lookup()).select(
        "partition", "offset", "strict_route", "total_valid", "total_alert"
    )


def policy_differences(spark: SparkSession, folder: str) -> DataFrame:
    return rt.policy_differences(route_labels(spark, folder))


def route_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rt.route_counts(t.records(), t.lookup())


def route_reasons(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rt.route_reasons(t.records(), t.lookup())


def routes_by_partition(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rt.routes_by_partition(t.records(), t.lookup())


def messages_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rt.messages_per_customer(t.records(), t.lookup())


def dictionary_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rt.dictionary_coverage(t.records(), t.lookup())


def top_unmatched_locations(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rt.top_unmatched_locations(t.records(), t.lookup())


def approx_top_unmatched_locations(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rt.approx_top_unmatched_locations(t.records(), t.lookup())


def approx_distinct_unmatched_locations(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rt.approx_distinct_unmatched_locations(t.records(), t.lookup())


def approx_distinct_customers_by_route(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rt.approx_distinct_customers_by_route(t.records(), t.lookup())


# -- landing exports ----------------------------------------------------------


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    return ld.csv_records(Tables(spark, folder).landing_files())


def csv_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return ld.csv_rejects(Tables(spark, folder).landing_files())


def csv_header_names(spark: SparkSession, folder: str) -> DataFrame:
    return ld.csv_header_names(Tables(spark, folder).landing_files())


def csv_fallback(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ld.choose_sources(t.source_candidates(), t.landing_files())


def publish_messages(spark: SparkSession, folder: str) -> DataFrame:
    return ld.encode_messages(Tables(spark, folder).landing_files())


def publish_count(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ld.publish_counts(t.source_candidates(), t.landing_files())


def object_store_scan(spark: SparkSession, folder: str) -> DataFrame:
    return ld.csv_records(ld.object_store_files(Tables(spark, folder).landing_files()))


def route_csv_exports_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Total-policy routes of the export records, straight from the chosen files."""
    t = Tables(spark, folder)
    recs = ld.customer_records(t.source_candidates(), t.landing_files())
    tagged = t.lookup().tag(recs)
    return tagged.select(
        "dataset", "line_no", rt.total_route().alias("route"), "id", "first_name", "last_name", "age", "email",
        F.col("location").alias("country"),
    )


def fallback_differences(spark: SparkSession, folder: str) -> DataFrame:
    """What publishing an export from its fallback copy would lose or add."""
    t = Tables(spark, folder)
    return ld.fallback_differences(t.source_candidates(), t.landing_files())
