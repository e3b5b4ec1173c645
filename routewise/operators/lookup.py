"""The city lookup as two equi-joins against the dictionary key set D.

``matched`` is true exactly when the location is not null, not empty, and
either its whole normalized text (``k1``) or its normalized text before the
first comma (``k2``) is a key of D. One join on ``k1 = city OR k2 = city``
would plan as a nested-loop join, so the lookup is two left equi-joins, each a
broadcast hash join when D is small enough; the row count never changes
because D is distinct.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routewise.config import DEFAULT_MAX_BROADCAST_KEYS, MAX_BROADCAST_KEYS_CONF, conf_int, materialize
from routewise.functions.text import lookup_key, prefix_key


class CityLookup:
    """Lookup against a distinct one-column (``city``) key set.

    D is reference data: it is computed once (cached, recomputed from its
    small source if an executor is lost) and counted in the same job; it is
    broadcast only when it holds at most ``max_broadcast_keys`` keys, and is
    otherwise joined with a shuffle. :meth:`snapshot` instead writes D to the
    checkpoint folder, for streams that must keep the dictionary they
    started with.
    """

    def __init__(self, keys: DataFrame, max_broadcast_keys: int | None = None):
        self._source = keys.select("city")
        self._keys: DataFrame | None = None
        spark = keys.sparkSession
        self.max_broadcast_keys = (
            max_broadcast_keys
            if max_broadcast_keys is not None
            else conf_int(spark, MAX_BROADCAST_KEYS_CONF, DEFAULT_MAX_BROADCAST_KEYS)
        )
        self._size: int | None = None

    @property
    def keys(self) -> DataFrame:
        """D, computed once on first use."""
        if self._keys is None:
            self._keys = self._source.persist(StorageLevel.MEMORY_AND_DISK)
            self._size = self._keys.count()
        return self._keys

    def size(self) -> int:
        if self._size is None:
            self.keys
        return self._size

    @property
    def broadcastable(self) -> bool:
        return self.size() <= self.max_broadcast_keys

    def snapshot(self) -> CityLookup:
        """D as loaded now (a reliable checkpoint), so that a stream keeps the
        dictionary it started with instead of rescanning it every micro-batch."""
        frozen = CityLookup(self._source, self.max_broadcast_keys)
        frozen._keys = materialize(self._keys if self._keys is not None else self._source)
        frozen._size = frozen._keys.count()
        return frozen

    def _flag(self, df: DataFrame, key: str, flag: str) -> DataFrame:
        """Add ``flag``, true where ``key`` is in D and null elsewhere."""
        side = self.keys.select(F.col("city").alias("_known_city"), F.lit(True).alias(flag))
        if self.broadcastable:
            return df.join(F.broadcast(side), F.col(key) == F.col("_known_city"), "left").drop("_known_city")
        # Rows without a key would all meet in one task. No key of D starts with a
        # space, so a space and a hash of the row spreads them and matches nothing.
        spread = F.concat(F.lit(" "), F.xxhash64(*df.columns).cast("string"))
        return df.join(side, F.coalesce(F.col(key), spread) == F.col("_known_city"), "left").drop("_known_city")

    def with_keys(self, df: DataFrame, location: str = "location", prefix: str = "_") -> DataFrame:
        """Add ``k1``, ``k2``, ``exact`` and ``prefix`` lookup columns (named with ``prefix``)."""
        k1, k2, ex, pr = (f"{prefix}k1", f"{prefix}k2", f"{prefix}exact", f"{prefix}prefix")
        keyed = df.withColumn(k1, lookup_key(F.col(location))).withColumn(k2, prefix_key(F.col(k1)))
        joined = self._flag(self._flag(keyed, k1, ex), k2, pr)
        return joined.withColumn(ex, F.coalesce(F.col(ex), F.lit(False))).withColumn(
            pr, F.coalesce(F.col(pr), F.lit(False))
        )

    def tag(self, df: DataFrame, location: str = "location", out: str = "matched") -> DataFrame:
        """Add a never-null boolean ``out``; no row is dropped or repeated."""
        keyed = self.with_keys(df, location, prefix="_lk_")
        flag = matched_flag(F.col(location), F.col("_lk_exact"), F.col("_lk_prefix"))
        return keyed.withColumn(out, flag).drop("_lk_k1", "_lk_k2", "_lk_exact", "_lk_prefix")


def matched_flag(location: Column, exact: Column, prefix: Column) -> Column:
    """The lookup rule given the two join results."""
    return F.coalesce(location.isNotNull() & (location != "") & (exact | prefix), F.lit(False))
