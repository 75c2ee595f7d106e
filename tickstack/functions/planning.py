"""Plan shapes that keep expensive expressions evaluated once per row.

Catalyst pushes a filter below the projection that computes the columns it tests and
substitutes their definitions, so a JSON payload would be parsed once for the filter
and again for the projection above it. A projection with a non-deterministic column
is not crossed by filters, so :func:`filter_computed` adds one (a random number the
filter also refers to, always true) and drops it after the filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_computed(df: DataFrame, condition: Column) -> DataFrame:
    """``df.filter(condition)`` evaluated on ``df``'s computed columns, without copying
    their expressions into the filter."""
    return df.withColumn("_pin", F.rand(0)).filter(condition & (F.col("_pin") >= 0)).drop("_pin")
