"""Table writes: overwrite, append, and upserts that rewrite only touched partitions.

A table is a :class:`TableRef`: a file table (Parquet by default) or a JDBC table.
Overwriting a table from a DataFrame that reads it would read an emptied table, so
overwrites refuse a target that is one of their sources before writing anything.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from py4j.java_gateway import is_instance_of
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TableRef:
    """A table: ``fmt`` plus a path (file formats) or ``url`` and ``table`` (JDBC)."""

    path: str | None = None
    fmt: str = "parquet"
    url: str | None = None
    table: str | None = None
    options: dict = field(default_factory=dict, hash=False, compare=False)

    @classmethod
    def jdbc(cls, url: str, table: str, **options: str) -> "TableRef":
        """A JDBC table. For a PostgreSQL JSONB payload column, add
        ``stringtype=unspecified`` to the URL so text is accepted as JSON; pass ``driver``,
        ``user``, ``password`` and ``batchsize`` as options."""
        return cls(fmt="jdbc", url=url, table=table, options=options)

    def identity(self) -> str:
        """A key naming the stored table, equal for equal tables."""
        if self.fmt == "jdbc":
            return f"jdbc|{self.url}|{(self.table or '').lower()}"
        path = (self.path or "").rstrip("/")
        if path.startswith("file:"):
            path = path[len("file:"):]
        if "://" not in path:
            path = os.path.abspath(path)
        return f"files|{path}"

    def read(self, spark: SparkSession) -> DataFrame:
        """The table as a DataFrame."""
        if self.fmt == "jdbc":
            return spark.read.format("jdbc").options(url=self.url, dbtable=self.table, **self.options).load()
        return spark.read.format(self.fmt).options(**self.options).load(self.path)

    def exists(self, spark: SparkSession) -> bool:
        """Whether the table exists."""
        if self.path is None:
            try:
                self.read(spark).schema
                return True
            except Exception as error:
                if says_table_is_missing(spark, error):
                    return False
                raise
        jvm = spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hadoop_path)


# What databases answer to a query of a table that does not exist: PostgreSQL, then MySQL and
# SQL Server, then Derby, then H2.
MISSING_TABLE_STATES = ("42P01", "42S02", "42X05", "42S03")


def says_table_is_missing(spark: SparkSession, error: Exception) -> bool:
    """Whether ``error`` means that the table does not exist, rather than that it cannot be reached."""
    if isinstance(error, PySparkException) and error.getCondition() == "TABLE_OR_VIEW_NOT_FOUND":
        return True
    cause = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    while cause is not None:
        if is_instance_of(spark.sparkContext._gateway, cause, "java.sql.SQLException"):
            return cause.getSQLState() in MISSING_TABLE_STATES
        cause = cause.getCause()
    return False


def as_ref(target: TableRef | str) -> TableRef:
    """``target`` as a :class:`TableRef` (a plain string is a Parquet path)."""
    return target if isinstance(target, TableRef) else TableRef(path=target)


def refuse_same_target(target: TableRef, sources: tuple[TableRef | str, ...]) -> None:
    """Raise before any write when ``target`` is one of ``sources``, or holds one or lies in one."""
    for source in sources:
        ours, theirs = (str(ref.identity()).rstrip("/") + "/" for ref in (target, as_ref(source)))
        if ours.startswith(theirs) or theirs.startswith(ours):
            raise ValueError(f"target {target.identity()} is, holds or lies in a source of the result; refusing to overwrite it")


def _writer(df: DataFrame, target: TableRef, mode: str, partition_by: tuple[str, ...] = ()):
    w = df.write.mode(mode).format(target.fmt).options(**target.options)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w


def overwrite(df: DataFrame, target: TableRef | str, sources: tuple[TableRef | str, ...] = (),
              partition_by: tuple[str, ...] = ()) -> TableRef:
    """Replace ``target`` with ``df``, schema included. Refuses a target among ``sources``."""
    target = as_ref(target)
    refuse_same_target(target, sources)
    if target.fmt == "jdbc":
        _writer(df, target, "overwrite").options(url=target.url, dbtable=target.table).save()
    else:
        _writer(df, target, "overwrite", partition_by).save(target.path)
    return target


def append(df: DataFrame, target: TableRef | str, partition_by: tuple[str, ...] = ()) -> TableRef:
    """Append ``df`` to ``target``, creating it when absent."""
    target = as_ref(target)
    if target.fmt == "jdbc":
        _writer(df, target, "append").options(url=target.url, dbtable=target.table).save()
    else:
        _writer(df, target, "append", partition_by).save(target.path)
    return target


def append_new(spark: SparkSession, rows: DataFrame, path: str, keys: list[str], partition: str) -> DataFrame:
    """Append to the file table at ``path``, partitioned by ``partition``, those of ``rows`` whose
    ``keys`` it lacks, and return the table. Only partitions that ``rows`` have are searched, so
    equal keys must lie in equal partitions. A run that broke off can be repeated."""
    rows = rows.checkpoint()
    if TableRef(path=path).exists(spark):
        touched = [row[0] for row in rows.select(partition).distinct().collect()]
        stored = spark.read.parquet(path).filter(F.col(partition).isin(touched)).select(*keys)
        rows = rows.join(stored, keys, "left_anti")
    append(rows.hint("rebalance", partition), path, (partition,))
    return spark.read.schema(rows.schema).parquet(path)


def upsert_partitions(spark: SparkSession, updates: DataFrame, path: str, keys: list[str], partition: str,
                      combine=None) -> DataFrame:
    """Merge ``updates`` into the file table at ``path``, partitioned by ``partition``,
    rewriting only the partitions the updates touch.

    Without ``combine`` the updates carry the full current rows of their keys and
    replace the stored rows with those keys. With ``combine`` (a function of the union
    of stored and new rows returning one row per key) stored and new rows are merged by
    it. The touched partition values are few per batch and are collected to build the
    partition filter; the merged rows are checkpointed, then written with dynamic
    partition overwrite, so other partitions are neither read nor rewritten. Applying
    the same updates twice gives the same table.
    """
    ref = TableRef(path=path)
    # The updates feed the partition list, the merge and the write: compute them once. A frame
    # that the caller has cached stays so.
    ours = not updates.is_cached
    if ours:
        updates = updates.persist()
    touched = [row[0] for row in updates.select(partition).distinct().collect()]
    if not touched:
        if ours:
            updates.unpersist()
        return spark.read.parquet(path) if ref.exists(spark) else updates
    merged = updates
    exists = ref.exists(spark)
    if exists:
        values = [v for v in touched if v is not None]
        in_touched = F.col(partition).isin(values) if values else F.lit(False)
        if None in touched:
            in_touched = in_touched | F.col(partition).isNull()
        stored = spark.read.parquet(path).filter(in_touched).select(*updates.columns)
        if combine is None:
            merged = stored.join(updates.select(*keys), keys, "left_anti").unionByName(updates)
        else:
            merged = combine(stored.unionByName(updates))
    if exists:
        # The merge reads the partitions it replaces; cut the lineage before writing.
        merged = merged.checkpoint()
    # Rebalancing by the partition column writes few files per partition and splits
    # partitions that are too large for one task.
    (merged.hint("rebalance", partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))
    if ours:
        updates.unpersist()
    return spark.read.parquet(path)


def replace_partitions(rows: DataFrame, path: str, partition: str, touched: list) -> None:
    """Write ``rows`` over the partitions ``touched`` of the file table at ``path``; others stay.

    Spark replaces only partitions that it writes rows to. So each of them also gets a marker, a
    row that is null but for ``partition``, which lets a partition lose its last row;
    :func:`without_markers` leaves them out."""
    markers = rows.sparkSession.createDataFrame([(value,) for value in touched], rows.select(partition).schema)
    # The rows may come from the partitions that they replace.
    rows = rows.unionByName(markers, allowMissingColumns=True).checkpoint()
    (rows.hint("rebalance", partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))


def without_markers(table: DataFrame, key: str) -> DataFrame:
    """A table written by :func:`replace_partitions`, whose rows all have a ``key``."""
    return table.filter(F.col(key).isNotNull())


def read_or_empty(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """The table at ``path`` read with ``schema``; empty when nothing was ever written
    there (a stream with no input, a partitioned write of no rows)."""
    if TableRef(path=path, fmt=fmt).exists(spark):
        return spark.read.format(fmt).schema(schema).load(path)
    return spark.createDataFrame([], schema)
