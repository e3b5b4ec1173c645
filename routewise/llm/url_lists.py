"""Check page captures against the URL lists that were in force when they were fetched.

A list is a log: at some time a domain was put on it, at a later time taken off. Each entry
holds from its time until the next entry for the same list and domain, and a capture is
judged by the entries that held at its fetch time. An entry covers all subdomains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@\[\]]+)"


def host_of(url: Column) -> Column:
    """The host of an absolute URL in lower case, without a final dot; null if there is none."""
    host = F.lower(F.regexp_replace(F.regexp_extract(url, _HOST, 1), r"\.$", ""))
    return F.when(host != "", host)


def domains_of(host: Column) -> Column:
    """The host and all domains above it."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def _month(time: Column) -> Column:
    return F.year(time) * 12 + F.month(time)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``list, domain, valid_from, valid_to`` from ``entries`` (``list, domain, listed, at``).

    ``listed`` tells whether the domain is put on the list or taken off. ``valid_to`` is
    exclusive and null while the entry still holds. Of entries at the same time, putting
    on wins. Entries with a null are ignored; so are repeated ones.
    """
    entries = entries.select("list", F.lower("domain").alias("domain"), "listed", "at").dropna()
    events = entries.groupBy("list", "domain", "at").agg(F.max("listed").alias("listed")).withColumn("month", _month(F.col("at")))
    # Neighbours are looked up within a month, then among the months that have entries: no
    # task sorts the whole history of a domain.
    months = events.groupBy("list", "domain", "month").agg(F.min("at").alias("first"))
    later = F.lead("first").over(Window.partitionBy("list", "domain").orderBy("month"))
    months = months.select("list", "domain", "month", later.alias("later"))
    following = F.lead("at").over(Window.partitionBy("list", "domain", "month").orderBy("at"))
    events = events.withColumn("following", following).join(months, ["list", "domain", "month"])
    held = events.where("listed").select("list", "domain", F.col("at").alias("valid_from"), F.coalesce("following", "later").alias("valid_to"))
    return held


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` (``page_id, url, fetched_at``) with ``host``, ``lists`` and ``blocked``.

    ``lists`` names, in order, the lists that covered the host when the page was fetched.
    Repeated captures are judged alike; without a host or fetch time nothing applies.
    Other columns are ignored.
    """
    captures = captures.select("page_id", "url", "fetched_at", host_of(F.col("url")).alias("host"))
    # Only distinct hosts and times are judged. Intervals and times meet by domain and
    # month, so neither a busy domain nor a long history forms one large group.
    asked = captures.select("host", "fetched_at").dropna().distinct()
    last = asked.agg(F.max("fetched_at")).first()[0]
    asked = asked.select("*", F.explode(domains_of(F.col("host"))).alias("domain"), _month(F.col("fetched_at")).alias("month"))
    until = F.coalesce(F.least("valid_to", F.lit(last).cast("timestamp")), "valid_to")
    spans = validity_intervals(entries).where(F.col("valid_from") <= F.lit(last).cast("timestamp"))
    spans = spans.withColumn("month", F.explode(F.sequence(_month(F.col("valid_from")), _month(until))))
    holds = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    found = asked.join(spans, ["domain", "month"]).where(holds)
    found = found.groupBy("host", "fetched_at").agg(F.sort_array(F.collect_set("list")).alias("lists"))
    judged = captures.join(found, ["host", "fetched_at"], "left")
    lists = F.coalesce("lists", F.array().cast("array<string>"))
    return judged.select("page_id", "url", "fetched_at", "host", lists.alias("lists"), (F.size(lists) > 0).alias("blocked"))
