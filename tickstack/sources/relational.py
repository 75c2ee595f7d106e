"""Relational tables read in parallel ranges of a numeric column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstack.sinks.tables import TableRef


def read_ranges(spark: SparkSession, source: TableRef, column: str, partitions: int,
                lower: int | None = None, upper: int | None = None, fetchsize: int = 10000) -> DataFrame:
    """Read ``source`` with one task per range of ``column``.

    For JDBC, Spark issues ``partitions`` range queries; the first and last ranges are
    open-ended, so rows outside ``lower``/``upper`` are still read exactly once. Absent
    bounds are taken from the table's min and max. File tables are already split by
    file ranges and are read as they are.
    """
    if source.fmt != "jdbc":
        return source.read(spark)
    if lower is None or upper is None:
        bounds = (
            spark.read.format("jdbc")
            .options(url=source.url, query=f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {source.table}",
                     **source.options)
            .load().first()
        )
        lower = bounds[0] if lower is None else lower
        upper = bounds[1] if upper is None else upper
    if lower is None:
        return source.read(spark)
    return spark.read.format("jdbc").options(**range_options(source, column, partitions, lower, upper, fetchsize)).load()


def range_options(source: TableRef, column: str, partitions: int, lower: int, upper: int, fetchsize: int = 10000) -> dict[str, str]:
    """Options with which Spark's JDBC reader splits ``source`` into ranges of ``column``. They need
    two different bounds; the source's own options come last."""
    return {
        "url": source.url, "dbtable": source.table, "partitionColumn": column, "lowerBound": str(lower),
        "upperBound": str(max(upper, lower + 1)), "numPartitions": str(partitions), "fetchsize": str(fetchsize), **source.options,
    }
