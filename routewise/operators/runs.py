"""Comparing what two runs of a job wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def run_differences(earlier: DataFrame, replay: DataFrame) -> DataFrame:
    """Distinct rows that two runs wrote a different number of times, with both numbers.

    Rows are compared by content, null equal to null. Copies are counted in the tasks that
    read them, so a row that a run wrote many times is no hot key.
    """
    columns = earlier.columns
    both = earlier.select(*columns, F.lit(1).alias("earlier"), F.lit(0).alias("replay")).unionByName(
        replay.select(*columns, F.lit(0).alias("earlier"), F.lit(1).alias("replay"))
    )
    counts = both.groupBy(*columns).agg(F.sum("earlier").alias("earlier"), F.sum("replay").alias("replay"))
    return counts.where("earlier <> replay")
