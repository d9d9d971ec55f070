"""Zone storage: datasets written by path and registered as external tables.

Every table is one folder, readable by path and, once registered, by
``<database>.<name>``.  The format is a parameter (Parquet by default; Delta
or another table format where its package is on the classpath).
Partitioned tables are rewritten with dynamic partition overwrite, which
replaces only the partitions present in the written data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DEFAULT_FORMAT = "parquet"


def ensure_database(spark: SparkSession, db: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")


def _location(spark: SparkSession, db: str, name: str) -> str | None:
    if not spark.catalog.tableExists(f"`{db}`.`{name}`"):
        return None
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED `{db}`.`{name}`").collect():
        if row[0] == "Location":
            return row[1]
    return None


def _same_location(a: str, b: str) -> bool:
    def norm(p: str) -> str:
        return p.replace("file://", "file:").replace("file:", "").rstrip("/")
    return norm(a) == norm(b)


def register_table(spark: SparkSession, db: str, name: str, path: str,
                   fmt: str = DEFAULT_FORMAT, partition_by: Sequence[str] = (),
                   schema: T.StructType | None = None) -> None:
    """Register (or re-point) ``db.name`` as an external table over ``path``.

    With ``schema`` the table is declared rather than inferred, so an empty
    folder registers too.  Columns that a registered table doesn't have yet are
    added to it; its older rows hold NULL there.
    """
    ensure_database(spark, db)
    current = _location(spark, db, name)
    if current is not None:
        before = spark.table(f"`{db}`.`{name}`").schema
        same = _same_location(current, path)
        known = {c.lower() for c in before.names}
        new = [f for f in schema or [] if f.name.lower() not in known]
        if new or not same:
            spark.sql(f"DROP TABLE `{db}`.`{name}`")  # external: the data stays
            current = None
        if new and same:
            parts = {c.lower() for c in partition_by}
            schema = T.StructType([*(f for f in before if f.name.lower() not in parts), *new, *(f for f in before if f.name.lower() in parts)])
    if current is None:
        columns = f"({schema.toDDL()}) " if schema is not None else ""
        parts = (f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)}) "
                 if partition_by and schema is not None else "")
        spark.sql(f"CREATE TABLE `{db}`.`{name}` {columns}USING {fmt} {parts}LOCATION '{path}'")
    if partition_by:
        spark.sql(f"ALTER TABLE `{db}`.`{name}` RECOVER PARTITIONS")
    spark.sql(f"REFRESH TABLE `{db}`.`{name}`")


def write_path(df: DataFrame, path: str, mode: str = "append", fmt: str = DEFAULT_FORMAT,
               partition_by: Sequence[str] = (), replace_partitions: bool = False,
               rebalance: bool = True) -> None:
    """Write a dataset by path.

    ``replace_partitions`` overwrites only the partitions present in ``df``
    (dynamic partition overwrite); other partitions stay as they were.
    Partitioned writes are rebalanced on the partition columns first: adaptive
    execution then gives each partition value few, well-sized files, and
    splits a value holding a large share of the rows over several tasks.
    ``rebalance=False`` when the caller already rebalanced.
    """
    if partition_by and rebalance:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if replace_partitions:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode(mode)
    writer.save(path)


def append_partitioned(df: DataFrame, path: str, partition_by: str = "processDate",
                       fmt: str = DEFAULT_FORMAT) -> None:
    """Append ``df`` to a dataset partitioned by ``partition_by`` (one folder per value)."""
    write_path(df, path, "append", fmt, [partition_by])


def write_table(df: DataFrame, db: str, name: str, path: str, mode: str = "append",
                fmt: str = DEFAULT_FORMAT, partition_by: Sequence[str] = (),
                replace_partitions: bool = False, rebalance: bool = True) -> None:
    """Write by path, then register the folder as ``db.name``."""
    write_path(df, path, mode, fmt, partition_by, replace_partitions, rebalance)
    register_table(df.sparkSession, db, name, path, fmt, partition_by, df.schema)


def empty_partitions(spark: SparkSession, db: str, name: str, column: str, dates: Iterable[dt.date]) -> None:
    """Overwrite the partitions of some dates in ``column`` with no rows; dates without a partition are passed over."""
    if not (wanted := {f"{column}={date}": date for date in dates}):
        return
    stored = {part.split("/")[0] for (part,) in spark.sql(f"SHOW PARTITIONS `{db}`.`{name}`").collect()}
    dates = [date for part, date in wanted.items() if part in stored]
    deeper = [c.name for c in spark.catalog.listColumns(f"`{db}`.`{name}`") if c.isPartition and c.name != column]
    kept = T.StructType([f for f in spark.table(f"`{db}`.`{name}`").schema if f.name != column])
    spark.createDataFrame([], kept).createOrReplaceTempView(f"no_{name}")
    for date in dates:
        target = ", ".join([f"`{column}` = DATE'{date}'", *(f"`{c}`" for c in deeper)])
        spark.sql(f"INSERT OVERWRITE `{db}`.`{name}` PARTITION ({target}) SELECT * FROM no_{name}")


def read_table(spark: SparkSession, db: str, name: str) -> DataFrame:
    return spark.table(f"`{db}`.`{name}`")


def read_path(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT,
              schema: T.StructType | None = None) -> DataFrame:
    """A dataset by path; with ``schema``, an empty dataset reads as no rows."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


LOAD_TYPES = {"FL": "overwrite", "IL": "append"}


def publish(df: DataFrame, db: str, name: str, path: str, load_type: str,
            fmt: str = DEFAULT_FORMAT) -> None:
    """Publish a report: ``FL`` replaces the table, ``IL`` appends the whole result.

    Any other load type is an error, raised before anything is written.
    """
    if load_type not in LOAD_TYPES:
        raise ValueError(f"unknown load type {load_type!r}; expected one of {sorted(LOAD_TYPES)}")
    write_table(df, db, name, path, LOAD_TYPES[load_type], fmt)


def publish_full(df: DataFrame, db: str, name: str, path: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Load type FL: replace the report table."""
    publish(df, db, name, path, "FL", fmt)


def publish_incremental(df: DataFrame, db: str, name: str, path: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Load type IL: append the whole report, with no merge."""
    publish(df, db, name, path, "IL", fmt)
