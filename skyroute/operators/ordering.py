"""Row numbers of a whole table in a given order, without one task that sorts it all.

Rows are dealt out by ranges of the order and sorted within each range.  A row's
number is its place in its range plus the number of rows in all earlier ranges,
which is a sum over one count per range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyroute.session import work_dir

#: ``monotonically_increasing_id`` holds the partition above this bit and the row's place below it.
PARTITION_BIT = 33


def with_positions(df: DataFrame, order: Sequence[Column], group: str, name: str = "position") -> DataFrame:
    """``df`` with the columns ``name`` (1, 2, ... in ``order`` within each ``group``) and ``<name>_count``.

    ``group`` must not be NULL.  The sorted rows are stored once, so that counts
    and places come from the same ranges.  Rows equal in ``order`` stay together
    in one range: where they may be many, collapse them before the call.
    """
    spark = df.sparkSession
    path = work_dir(spark, "ordered")
    keys = [F.col(group).asc(), *order]
    (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .withColumn("_at", F.monotonically_increasing_id()).write.parquet(path))
    rows = spark.read.parquet(path).withColumn("_range", F.shiftright("_at", PARTITION_BIT))
    ranges = rows.groupBy(group, "_range").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(group, "_range", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"),
                           F.sum("_rows").over(whole).alias(f"{name}_count"))
    return (rows.join(ranges, [group, "_range"])
            .select(*df.columns, (F.col("_at") + F.col("_shift")).alias(name), f"{name}_count"))
