"""Customers over all their records: versions, duplicates, field quality and likely cities.

Records are those of :func:`routewise.operators.parse.parse_records`. Only
records with an id that is not empty belong to a customer; ids are compared as
exact text.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routewise.config import materialize, staged
from routewise.functions.text import dictionary_key, strip_unicode
from routewise.operators.components import connected_components
from routewise.operators.lookup import CityLookup
from routewise.operators.parse import parse_envelope
from routewise.schemas import CUSTOMER_FIELDS, MESSAGE_KEY
from routewise.sources.topic import collapse_copies

#: What decides which of a customer's records is later.
RECORD_ORDER = ("timestamp", "partition", "offset", "element")

_DETAILS = ("first_name", "last_name", "age", "email", "location")


def has_id() -> Column:
    """True for records that belong to a customer."""
    return F.coalesce(F.col("id") != "", F.lit(False))


def latest_records(records: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Each customer's latest record, whole. Repeated records change nothing."""
    kept = [*RECORD_ORDER, *_DETAILS, *carry]
    latest = records.where(has_id()).groupBy("id").agg(F.max(F.struct(*kept)).alias("latest"))
    return latest.select("id", "latest.*")


def customer_history(records: DataFrame, span_seconds: int = 3600, most_records: int = 100_000) -> DataFrame:
    """Every version of each customer's details with the time it held.

    A version starts where the details differ from the record just before, so a
    repeated record starts none. One task sees all records of a customer, unless
    they are more than ``most_records``: those of such customers are compared
    within spans of ``span_seconds``.
    """
    rows = records.where(has_id()).select("topic", "id", *RECORD_ORDER, F.struct(*_DETAILS).alias("_details"))
    rows = staged(rows, "customer-history")
    # At most one customer for each ``most_records`` records.
    busy = F.broadcast(materialize(rows.groupBy("id").count().where(F.col("count") > most_records).select("id")))
    whole = Window.partitionBy("id").orderBy(*RECORD_ORDER, "topic")
    compared = rows.join(busy, "id", "left_anti").withColumn("_previous", F.lag("_details").over(whole))
    versions = compared.where(~F.col("_details").eqNullSafe(F.col("_previous"))).select(
        "id",
        F.row_number().over(whole).alias("version"),
        "_details",
        F.col("timestamp").alias("valid_from"),
        F.lead("timestamp").over(whole).alias("valid_to"),
    )
    if not busy.isEmpty():
        versions = versions.unionByName(_versions_by_span(rows.join(busy, "id", "left_semi"), span_seconds))
    details = [F.col("_details").getField(f).alias("country" if f == "location" else f) for f in _DETAILS]
    return versions.select("id", "version", *details, "valid_from", "valid_to")


def _versions_by_span(rows: DataFrame, span_seconds: int) -> DataFrame:
    """Versions of customers with so many records that no task can see all of one.

    One row per span carries the last details, the number of versions and the next
    version's start across spans.
    """
    span = ["id", "_span"]
    rows = collapse_copies(rows).withColumn("_span", F.floor(F.unix_seconds("timestamp") / F.lit(span_seconds)))
    in_span = Window.partitionBy(*span).orderBy(*RECORD_ORDER, "topic")
    over_spans = Window.partitionBy("id").orderBy("_span")

    last = rows.groupBy(*span).agg(F.max_by("_details", F.struct(*RECORD_ORDER, "topic")).alias("_last"))
    before = last.select(*span, F.lag("_last").over(over_spans).alias("_before"))
    compared = rows.withColumn("_previous", F.lag("_details").over(in_span)).join(before, span)
    changed = compared.where(~F.col("_details").eqNullSafe(F.coalesce("_previous", "_before")))
    starts = staged(changed.select(*span, "topic", *RECORD_ORDER, "_details"), "customer-versions")

    counts = starts.groupBy(*span).agg(F.count("*").alias("_n"), F.min("timestamp").alias("_first"))
    earlier = over_spans.rowsBetween(Window.unboundedPreceding, -1)
    carried = counts.select(
        *span,
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_versions"),
        F.lead("_first").over(over_spans).alias("_next"),
    )
    return starts.join(carried, span).select(
        "id",
        (F.col("_versions") + F.row_number().over(in_span)).cast("int").alias("version"),
        "_details",
        F.col("timestamp").alias("valid_from"),
        F.coalesce(F.lead("timestamp").over(in_span), F.col("_next")).alias("valid_to"),
    )


def duplicate_customers(records: DataFrame) -> DataFrame:
    """Ids that share an email address, directly or through other ids, with their group's least id.

    Each id belongs to its least address. Only ids with several addresses link addresses to
    each other, so the search for chains goes over those links alone.
    """
    address = F.lower(strip_unicode("email"))
    links = records.where(has_id() & address.contains("@")).select("id", address.alias("address")).distinct()
    links = staged(links, "customer-addresses")
    homes = links.groupBy("id").agg(F.min("address").alias("home"))
    chains = links.join(homes, "id").where("address <> home").select(F.col("home").alias("a"), F.col("address").alias("b"))
    linked = connected_components(chains).select(F.col("node").alias("home"), "component")
    ids = homes.join(linked, "home", "left").select("id", F.coalesce("component", "home").alias("group"))
    groups = ids.groupBy("group").agg(F.min("id").alias("customer"), F.count("*").alias("ids")).where("ids > 1")
    return ids.join(groups, "group").select("id", "customer", "ids")


def merge_customers(records: DataFrame) -> DataFrame:
    """One best record for each customer, over all the ids that belong to it.

    Each field is the latest value that is not blank, so it may come from another record
    than its neighbour. A customer's records are first reduced to one row for each id,
    within the tasks that hold them, and only these rows are joined with the groups of ids.
    """
    rows = staged(records.where(has_id()).select("topic", *RECORD_ORDER, "id", *_DETAILS), "customer-records")
    filled = {f: F.coalesce(strip_unicode(f) != "", F.lit(False)) for f in _DETAILS}
    complete = reduce(and_, filled.values())
    # Records without a blank are kept whole, so that their place in the order is carried once, not for each field.
    latest = [F.max(F.when(complete, F.struct(*RECORD_ORDER, *_DETAILS))).alias("whole")]
    for f in _DETAILS:
        value = F.struct(*RECORD_ORDER, F.col(f).alias("value"))
        latest.append(F.max(F.when(filled[f] & ~complete, value)).alias(f))

    # Copies of a message change no latest value, only the count.
    counts = collapse_copies(rows.select(*MESSAGE_KEY, "element", "id")).groupBy("id").agg(F.count("*").alias("records"))
    groups = duplicate_customers(rows).select("id", "customer")
    named = rows.groupBy("id").agg(*latest).join(counts, "id").join(groups, "id", "left")
    merged = named.groupBy(F.coalesce("customer", "id").alias("customer")).agg(
        F.count("*").alias("ids"), F.sum("records").alias("records"), *[F.max(c).alias(c) for c in ("whole", *_DETAILS)]
    )

    def best(field: str) -> Column:
        parts = [F.col("whole").getField(c).alias(c) for c in RECORD_ORDER]
        whole = F.struct(*parts, F.col("whole").getField(field).alias("value"))
        value = F.greatest(F.when(F.col("whole").isNotNull(), whole), F.col(field)).getField("value")
        return value.alias("country" if field == "location" else field)

    return merged.select("customer", "ids", "records", *map(best, _DETAILS))


def anonymous_counts(customers: DataFrame, lookup: CityLookup, smallest: int = 10) -> DataFrame:
    """Customers (``country``, ``age``) by city and ten years of age, in groups of at least ``smallest``.

    Customers in smaller groups are counted by city alone, those still in smaller ones by
    age alone, then all together; a last group that is too small is left out.
    """
    keyed = lookup.with_keys(customers, "country")
    age = strip_unicode("age")
    decade = F.floor(F.when(age.rlike("^[0-9]{1,3}$"), age).cast("int") / 10) * 10
    band = F.coalesce(F.concat(decade, F.lit("-"), decade + 9), F.lit("unknown"))
    cells = keyed.select(F.when(F.col("_exact"), F.col("_k1")).otherwise(F.col("_k2")).alias("city"), band.alias("age_band"))
    cells = materialize(cells.groupBy("city", "age_band").agg(F.count("*").alias("customers")))

    def published(groups: DataFrame, *by: str) -> DataFrame:
        columns = [F.col(c) if c in by else F.lit(None).cast("string").alias(c) for c in ("city", "age_band")]
        return groups.where(F.col("customers") >= smallest).select(*columns, "customers")

    # A city has one cell for each age band at most, so no window is large.
    small = cells.where(F.col("customers") < smallest)
    small = small.withColumn("in_city", F.sum("customers").over(Window.partitionBy("city")))
    cities = small.groupBy("city").agg(F.sum("customers").alias("customers"))
    bands = small.where(F.col("in_city") < smallest).groupBy("age_band").agg(F.sum("customers").alias("customers"))
    rest = bands.where(F.col("customers") < smallest).agg(F.sum("customers").alias("customers"))
    return (
        published(cells, "city", "age_band")
        .unionByName(published(cities, "city"))
        .unionByName(published(bands, "age_band"))
        .unionByName(published(rest))
    )


def customer_states(valid: DataFrame, lookup: CityLookup, dictionary: DataFrame) -> DataFrame:
    """``valid`` messages (location in ``country``) with the ``state`` of their city, and ``state_source``, what it rests on.

    The place after the city in the location is compared with the states that the
    ``dictionary`` lists for that city:

    * ``unlisted``: it lists none;
    * ``named``: the place is one of them;
    * ``contradicted``: another place is named, so the match is probably false;
    * ``only``: no place is named and the city is in one state;
    * ``ambiguous``: no place is named and several states have such a city.
    """
    state = F.struct(dictionary_key("state_short").alias("short"), dictionary_key("state_full").alias("full"))
    lines = dictionary.select(dictionary_key("city").alias("_city"), state.alias("_state")).where("_state.short <> ''")
    # A city has at most as many entries as there are spellings of states.
    states = lines.groupBy("_city").agg(F.collect_set("_state").alias("_states"))
    if lookup.broadcastable:
        states = F.broadcast(states)

    keyed = lookup.with_keys(valid, "country")
    place = dictionary_key(F.get(F.split("country", ","), F.lit(1)))
    keyed = keyed.withColumn("_city", F.when(F.col("_exact"), F.col("_k1")).otherwise(F.col("_k2")))
    keyed = keyed.withColumn("_place", F.when(~F.col("_exact") & (place != ""), place))
    found = keyed.join(states, "_city", "left")

    named = F.filter("_states", lambda s: (s.short == F.col("_place")) | s.full.eqNullSafe(F.col("_place")))
    shorts = F.array_distinct(F.transform("_states", lambda s: s.short))
    source = (
        F.when(F.col("_states").isNull(), "unlisted")
        .when(F.col("_place").isNotNull() & (F.size(named) > 0), "named")
        .when(F.col("_place").isNotNull(), "contradicted")
        .when(F.size(shorts) == 1, "only")
        .otherwise("ambiguous")
    )
    found = found.withColumn("state_source", source)
    state = F.when(F.col("state_source") == "named", F.array_min(F.transform(named, lambda s: s.short))).when(
        F.col("state_source") == "only", F.get(shorts, F.lit(0))
    )
    return found.withColumn("state", state).select(*valid.columns, "state", "state_source")


_QUALITIES = ("missing", "empty", "blank", "padded", "clean")


def field_quality(records: DataFrame) -> DataFrame:
    """Per customer field: in how many parsed messages it is missing, empty, blank, padded or clean."""

    def quality(field: str) -> Column:
        value, stripped = F.col(field), strip_unicode(field)
        return (
            F.when(value.isNull(), "missing")
            .when(value == "", "empty")
            .when(stripped == "", "blank")
            .when(stripped != value, "padded")
            .otherwise("clean")
        )

    parsed = parse_envelope(records).where(F.col("p").isNotNull())
    rated = collapse_copies(parsed.select("topic", "partition", "offset", *[quality(f).alias(f) for f in CUSTOMER_FIELDS]))
    counts = rated.agg(
        *[
            F.struct(F.lit(f).alias("field"), *[F.count_if(F.col(f) == q).alias(q) for q in _QUALITIES]).alias(f)
            for f in CUSTOMER_FIELDS
        ]
    )
    return counts.select(F.inline(F.array(*CUSTOMER_FIELDS)))


def _without_one(text: str) -> Column:
    """``text`` and every form of it that lacks one character."""
    shorter = F.transform(
        F.sequence(F.lit(1), F.length(text)),
        lambda i: F.concat(F.substring(F.col(text), F.lit(1), i - 1), F.substring(F.col(text), i + 1, F.length(text))),
    )
    return F.array_distinct(F.concat(F.array(text), shorter))


def suggest_cities(records: DataFrame, lookup: CityLookup) -> DataFrame:
    """Dictionary keys that miss an unknown location's city part by one typing error.

    An error is one character too many, missing or replaced, or two neighbours
    swapped. Texts that close have a form in common that lacks at most one
    character, so an equi-join on these forms finds every pair; the distance
    is then checked.
    """
    tagged = lookup.with_keys(lookup.tag(parse_envelope(records)).where(~F.col("matched")), "location")
    # Forms grow with the square of a text's length; one much longer than every key is close to none.
    longest = lookup.keys.agg(F.max(F.length("city"))).first()[0] or 0
    tagged = tagged.where(F.length("_k2") <= longest + 1)
    unknown = collapse_copies(tagged.where("_k2 <> ''").select("topic", "partition", "offset", F.col("_k2").alias("city_part")))
    parts = unknown.groupBy("city_part").agg(F.count("*").alias("messages"))
    keys = lookup.keys.select(F.col("city").alias("suggestion"))
    forms = keys.select("suggestion", F.explode(_without_one("suggestion")).alias("form"))
    pairs = parts.select("city_part", "messages", F.explode(_without_one("city_part")).alias("form")).join(forms, "form")

    a, b = F.col("city_part"), F.col("suggestion")
    swapped = F.exists(
        F.sequence(F.lit(1), F.length(a)),
        lambda i: b
        == F.concat(
            F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)),
            F.substring(a, i + 2, F.length(a)),
        ),
    )
    distance = F.levenshtein(a, b)
    close = pairs.where((distance == 1) | ((distance == 2) & (F.length(a) == F.length(b)) & swapped))
    return close.select("city_part", "suggestion", "messages").distinct()
