"""The two routing policies and the reports built on them.

Strict policy (one route per message, from the envelope):

* ``alert``: the parse failed, or the location is null or exactly ``""``;
* ``valid``: ``id`` is not null (``""`` passes) and the location matches;
* ``unrouted``: everything else, written nowhere.

Total policy (one route per record of the JSON-dataset reading): ``valid``
when the location matches, else ``alert``; ``id`` is not checked.

Each policy is one ``when`` chain yielding a ``route`` column, so the routes
never overlap and every message or record gets exactly one.

The reports take *landed records*, in which a message can appear as several
identical copies. Parsing, lookups and routing run on each record where it
was scanned (narrow work and broadcast joins); copies are collapsed at the
end, on the few columns a report needs, so no raw payload is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routewise.functions.jsoncodec import parse_customer, parsed_or_null, split_json_array
from routewise.functions.text import is_blank_json, strip_unicode
from routewise.operators.lookup import CityLookup, matched_flag
from routewise.operators.parse import parse_envelope, parse_records
from routewise.sources.topic import collapse_copies

KEY = ("topic", "partition", "offset")

VALID, ALERT, UNROUTED = "valid", "alert", "unrouted"
STRICT_ROUTES = (VALID, ALERT, UNROUTED)
TOTAL_ROUTES = (VALID, ALERT)


def strict_alert_condition() -> Column:
    loc = F.col("location")
    return F.col("p").isNull() | loc.isNull() | (loc == "")


def strict_route() -> Column:
    """Strict route of a tagged envelope row (needs ``p``, ``id``, ``location``, ``matched``)."""
    return (
        F.when(strict_alert_condition(), F.lit(ALERT))
        .when(F.col("id").isNotNull() & F.col("matched"), F.lit(VALID))
        .otherwise(F.lit(UNROUTED))
    )


def strict_reason() -> Column:
    """The first rule that decides a message's strict route."""
    loc = F.col("location")
    return (
        F.when(F.col("p").isNull(), F.lit("unparsed"))
        .when(loc.isNull(), F.lit("no_location"))
        .when(loc == "", F.lit("empty_location"))
        .when(strip_unicode(loc) == "", F.lit("blank_location"))
        .when(~F.col("matched"), F.lit("unknown_location"))
        .when(F.col("id").isNull(), F.lit("no_id"))
        .otherwise(F.lit(VALID))
    )


def total_route() -> Column:
    return F.when(F.col("matched"), F.lit(VALID)).otherwise(F.lit(ALERT))


_MESSAGE_COLUMNS = ("topic", "partition", "offset", "timestamp")


def strict_routed(messages: DataFrame, lookup: CityLookup, keep: tuple[str, ...] = _MESSAGE_COLUMNS) -> DataFrame:
    """Envelope rows tagged with ``matched`` and their strict ``route``; ``keep``
    names the message columns carried along."""
    return lookup.tag(parse_envelope(messages, keep)).withColumn("route", strict_route())


def total_routed(messages: DataFrame, lookup: CityLookup, keep: tuple[str, ...] = _MESSAGE_COLUMNS) -> DataFrame:
    """Record rows tagged with ``matched`` and their total ``route``."""
    return lookup.tag(parse_records(messages, keep)).withColumn("route", total_route())


def strict_valid_candidates() -> Column:
    """Envelope rows that can still be strict-valid: parsed, id present, location not empty.

    Filtering on it before the lookup joins spares them every record that is
    an alert or lacks an id.
    """
    return ~strict_alert_condition() & F.col("id").isNotNull()


def strict_valid_routed(
    records: DataFrame, lookup: CityLookup, keep: tuple[str, ...] = _MESSAGE_COLUMNS
) -> DataFrame:
    """Strict-valid envelope rows only, with ``route``; candidates are filtered before the lookup."""
    candidates = parse_envelope(records, keep).where(strict_valid_candidates())
    return lookup.tag(candidates).where(F.col("matched")).withColumn("route", F.lit(VALID))


def strict_alert_rows(records: DataFrame, keep: tuple[str, ...] = _MESSAGE_COLUMNS) -> DataFrame:
    """Strict alerts only, with ``route``; the alert rule needs no lookup."""
    return parse_envelope(records, keep).where(strict_alert_condition()).withColumn("route", F.lit(ALERT))


def strict_valid_records(messages: DataFrame, lookup: CityLookup, keys: tuple[str, ...]) -> DataFrame:
    """Strict-valid messages in the clean shape, keyed by the message columns ``keys``."""
    return clean_columns(strict_valid_routed(messages, lookup, keep=keys), keys)


def clean_columns(df: DataFrame, keys: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Key columns then the clean shape: the five fields and ``country = location``."""
    return df.select(
        *keys, "id", "first_name", "last_name", "age", "email", F.col("location").alias("country")
    )


ENVELOPE_COLUMNS = (
    "partition", "offset", "value", "p", "id", "first_name", "last_name", "age", "email", "location", "country",
)


def labelled_records(records: DataFrame, lookup: CityLookup, keep: tuple[str, ...] = KEY) -> DataFrame:
    """Both policies in one pass: per message its ``strict_route``, then one row
    per total-policy record with its ``route`` (a message without records keeps
    one row with null ``element`` and ``route``).

    A payload that is not a JSON array yields at most one record, and that
    record is the envelope itself, so it reuses the envelope's parse and
    lookup; only array items are parsed and looked up again.
    """
    keep = list(keep)
    env = lookup.with_keys(parse_envelope(records, keep, keep_text=True), "location", prefix="_e_")
    env = env.withColumn("matched", matched_flag(F.col("location"), F.col("_e_exact"), F.col("_e_prefix")))
    env = env.withColumn("strict_route", strict_route())
    text = F.col("_text")
    env = env.withColumn("_items", split_json_array(text))
    items = F.col("_items")
    source_type = "array<struct<from_item:boolean,item:string>>"
    sources = (
        F.when(text.isNull() | is_blank_json(text), F.array().cast(source_type))
        .when(items.isNotNull(), F.transform(items, lambda x: F.struct(F.lit(True).alias("from_item"), x.alias("item"))))
        .otherwise(F.array(F.struct(F.lit(False).alias("from_item"), F.lit(None).cast("string").alias("item"))))
    )
    rows = env.select(
        *keep, "strict_route", F.col("matched").alias("_env_matched"), F.posexplode_outer(sources).alias("element", "_src")
    )
    from_item = F.coalesce(F.col("_src.from_item"), F.lit(False))
    rows = rows.withColumn("_item_parsed", F.when(from_item, parse_customer(F.col("_src.item"))))
    rows = rows.withColumn("_item_location", parsed_or_null(F.col("_item_parsed")).getField("location"))
    keyed = lookup.with_keys(rows, "_item_location", prefix="_i_")
    item_matched = matched_flag(F.col("_item_location"), F.col("_i_exact"), F.col("_i_prefix"))
    rec_matched = F.when(from_item, item_matched).otherwise(F.col("_env_matched"))
    return keyed.select(
        *keep,
        "strict_route",
        F.col("element").cast("int").alias("element"),
        F.when(F.col("element").isNotNull(), F.when(rec_matched, F.lit(VALID)).otherwise(F.lit(ALERT))).alias("route"),
    )


def route_labels(records: DataFrame, lookup: CityLookup, keep: tuple[str, ...] = KEY) -> DataFrame:
    """Per message: strict route and how many valid and alert records the total policy makes.

    One shuffle of counts by message. Each landed copy of a message gives the
    same rows and one first row, so the counts are divided by the first rows.
    """
    copies = F.count_if(F.coalesce(F.col("element"), F.lit(0)) == 0)
    counts = labelled_records(records, lookup, keep).groupBy(*keep, "strict_route").agg(
        F.count_if(F.col("route") == VALID).alias("_valid"),
        F.count_if(F.col("route") == ALERT).alias("_alert"),
        copies.alias("_copies"),
    )
    return counts.select(
        *keep,
        "strict_route",
        F.expr("_valid div _copies").alias("total_valid"),
        F.expr("_alert div _copies").alias("total_alert"),
    )


def policy_differences(labels: DataFrame) -> DataFrame:
    """Messages on which the two policies disagree."""
    agree = ((F.col("strict_route") == VALID) & (F.col("total_valid") == 1) & (F.col("total_alert") == 0)) | (
        (F.col("strict_route") == ALERT) & (F.col("total_alert") == 1) & (F.col("total_valid") == 0)
    )
    return labels.where(~agree)


def _unpivot_counts(counts: DataFrame) -> DataFrame:
    cells = [
        F.struct(F.lit(policy).alias("policy"), F.lit(r).alias("route"), F.col(f"{policy}_{r}").cast("long").alias("records"))
        for policy, routes in (("strict", STRICT_ROUTES), ("total", TOTAL_ROUTES))
        for r in routes
    ]
    return counts.select(F.explode(F.array(*cells)).alias("x")).select("x.policy", "x.route", "x.records")


def route_counts(records: DataFrame, lookup: CityLookup, keep: tuple[str, ...] = KEY) -> DataFrame:
    """Records per (policy, route); all five rows appear, zeros included.

    Copies collapse on compact rows, then one global aggregate with map-side
    partial counts; a message's strict route is counted on its first row only.
    """
    rows = collapse_copies(labelled_records(records, lookup, keep), keep)
    first_row = F.coalesce(F.col("element"), F.lit(0)) == 0
    counts = rows.agg(
        *[F.count_if(first_row & (F.col("strict_route") == r)).alias(f"strict_{r}") for r in STRICT_ROUTES],
        *[F.count_if(F.col("route") == r).alias(f"total_{r}") for r in TOTAL_ROUTES],
    )
    return _unpivot_counts(counts)


def route_reasons(records: DataFrame, lookup: CityLookup) -> DataFrame:
    """Distinct messages per deciding rule; rules with no message are left out."""
    reasons = lookup.tag(parse_envelope(records)).select(*KEY, strict_reason().alias("reason"))
    return collapse_copies(reasons).groupBy("reason").agg(F.count(F.lit(1)).alias("records"))


def routes_by_partition(records: DataFrame, lookup: CityLookup) -> DataFrame:
    """Strict routes per topic partition (map-side partial counts absorb uneven partitions)."""
    routed = strict_routed(records, lookup).select(*KEY, "route")
    return collapse_copies(routed).groupBy("partition", "route").agg(F.count(F.lit(1)).alias("records"))


def messages_per_customer(records: DataFrame, lookup: CityLookup) -> DataFrame:
    """Messages and strict valid/alert counts per exact ``id`` text.

    A hot sender is absorbed by map-side partial aggregation, so no single
    task sees all of its messages.
    """
    routed = strict_routed(records, lookup).where(F.col("id").isNotNull()).select(*KEY, "id", "route")
    return (
        collapse_copies(routed)
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("route") == VALID).alias("valid"),
            F.count_if(F.col("route") == ALERT).alias("alerts"),
        )
    )


def unmatched_keys(records: DataFrame, lookup: CityLookup) -> DataFrame:
    """``location_key = k1`` of every parsed, non-null, non-blank, unmatched location,
    with the message key (copies not yet collapsed)."""
    keyed = lookup.with_keys(parse_envelope(records), "location", prefix="_lk_")
    flag = F.col("location").isNotNull() & (F.col("location") != "") & (F.col("_lk_exact") | F.col("_lk_prefix"))
    return keyed.where(F.col("location").isNotNull() & (F.col("_lk_k1") != "") & ~flag).select(
        *KEY, F.col("_lk_k1").alias("location_key")
    )


def top_unmatched_locations(records: DataFrame, lookup: CityLookup, n: int = 100) -> DataFrame:
    """The ``n`` most frequent unknown location keys, ties by key in byte order.

    Counting is a partial aggregation; the ordering is a distributed top-k
    (each partition keeps ``n`` rows), so only ``n`` rows are ranked at the end.
    """
    from pyspark.sql import Window

    keys = collapse_copies(unmatched_keys(records, lookup))
    counts = keys.groupBy("location_key").agg(F.count(F.lit(1)).alias("records"))
    top = counts.orderBy(F.col("records").desc(), F.col("location_key").asc()).limit(n)
    w = Window.orderBy(F.col("records").desc(), F.col("location_key").asc())
    return top.select("location_key", "records", F.row_number().over(w).cast("int").alias("rank"))


def approx_top_unmatched_locations(
    records: DataFrame,
    lookup: CityLookup,
    min_share: float = 0.0075,
    max_items_tracked: int = 65536,
    has_copies: bool = True,
) -> DataFrame:
    """Heavy unknown location keys from a frequent-items sketch.

    Landed copies of a message must be collapsed first, which shuffles the keys. Where
    the source has none (``has_copies=False``), one pass in bounded memory does it all.

    The sketch tracks at most ``max_items_tracked`` items per partial
    aggregate; its count error is far below ``min_share`` of all messages, so
    keys at 1% or more always pass the ``min_share`` cut and keys under 0.5%
    never do.
    """
    keys = unmatched_keys(records, lookup)
    if has_copies:
        keys = collapse_copies(keys)
    return heavy_keys_from_sketch(heavy_key_sketch(keys, max_items_tracked), min_share)


def heavy_key_sketch(keys: DataFrame, max_items_tracked: int = 65536) -> DataFrame:
    """One row: ``n`` keys seen and a mergeable frequent-items sketch of ``location_key``.

    The sketch's size is bounded by ``max_items_tracked`` whatever the input,
    so it also serves as the state of a streaming aggregation.
    """
    return keys.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k_accumulate(location_key, {max_items_tracked})").alias("sketch"),
    )


def heavy_keys_from_sketch(summary: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Keys whose estimated count reaches ``min_share`` of ``n``, with that estimate."""
    k = max(1, int(1.0 / min_share) + 1)
    return (
        summary.select("n", F.explode(F.expr(f"approx_top_k_estimate(sketch, {k})")).alias("t"))
        .select(F.col("t.item").alias("location_key"), F.col("t.count").cast("double").alias("approx_records"), "n")
        .where(F.col("approx_records") >= F.col("n") * F.lit(min_share))
        .select("location_key", "approx_records")
    )


def approx_distinct_unmatched_locations(records: DataFrame, lookup: CityLookup, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct unknown location keys.

    A distinct-count sketch is not changed by landed copies, so no shuffle is
    needed before the mergeable partial sketches.
    """
    return unmatched_keys(records, lookup).agg(
        F.approx_count_distinct("location_key", rsd).cast("double").alias("distinct_keys")
    )


def approx_distinct_customers_by_route(records: DataFrame, lookup: CityLookup, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ids per strict route (copies change nothing)."""
    return (
        strict_routed(records, lookup)
        .where(F.col("id").isNotNull())
        .groupBy("route")
        .agg(F.approx_count_distinct("id", rsd).cast("double").alias("distinct_ids"))
    )


def dictionary_coverage(records: DataFrame, lookup: CityLookup) -> DataFrame:
    """Strict-valid messages credited to each dictionary key, zero included.

    A message is credited to ``k1`` when it is a key, else to ``k2``. The
    per-key counts are at most |D| rows and join back to D on the key.
    """
    keyed = lookup.with_keys(parse_envelope(records), "location", prefix="_lk_")
    matched = F.col("location").isNotNull() & (F.col("location") != "") & (F.col("_lk_exact") | F.col("_lk_prefix"))
    credited = keyed.where(F.col("p").isNotNull() & F.col("id").isNotNull() & matched).select(
        *KEY, F.when(F.col("_lk_exact"), F.col("_lk_k1")).otherwise(F.col("_lk_k2")).alias("city")
    )
    counts = collapse_copies(credited).groupBy("city").agg(F.count(F.lit(1)).alias("valid_records"))
    return lookup.keys.join(counts, on="city", how="left").select(
        "city", F.coalesce(F.col("valid_records"), F.lit(0)).cast("long").alias("valid_records")
    )
