"""Reading source (bronze) tables stored as Parquet.

A source folder holds one Parquet dataset per table, named ``<table>.parquet``.
Known columns are cast to their declared types; unknown columns pass through
unchanged, in their stored order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroute.schemas import LOAD_CONTROL, PARTITION_COLUMN, SOURCE_TABLES


def conform(df: DataFrame, table: str) -> DataFrame:
    """Cast the known columns of ``table`` to their declared types."""
    declared = {f.name: f.dataType for f in
                (SOURCE_TABLES.get(table) or (LOAD_CONTROL if table == "load_control" else None) or [])}
    out = []
    for field in df.schema.fields:
        target = declared.get(field.name)
        if target is not None and field.dataType != target:
            out.append(F.col(field.name).cast(target).alias(field.name))
        else:
            out.append(F.col(f"`{field.name}`"))
    return df.select(out)


def completed(df: DataFrame, table: str) -> DataFrame:
    """``df`` with all known columns of ``table`` first (NULL where absent), then unknown ones, then ``processDate``."""
    declared = SOURCE_TABLES[table]
    there = {c.lower() for c in df.columns}
    known = [c for c in declared.names if c != PARTITION_COLUMN]
    added = df.withColumns({f.name: F.lit(None).cast(f.dataType) for f in declared if f.name.lower() not in there})
    others = [c for c in df.columns if c.lower() not in {n.lower() for n in declared.names}]
    return conform(added.select(*known, *(F.col(f"`{c}`") for c in others), PARTITION_COLUMN), table)


def source_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One source table from ``source_dir``."""
    return conform(spark.read.parquet(source_path(source_dir, table)), table)
