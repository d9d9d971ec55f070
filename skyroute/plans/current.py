"""Bronze and silver tables that streams and batch jobs keep current together.

Every load - a batch job's or a stream's micro-batch - adds its rows to bronze as a part
of its own and then recomputes silver for just the load dates it touched.  A silver
date is always the cleansed form of all bronze rows of that date, so repeated rows are
found however far apart they arrive, and no row is too late.  A load that runs again
after a stop replaces its own part.

Loads of the same date must not run at the same time: each would recompute the date
without the other's rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroute.plans import zones as z
from skyroute.schemas import PARTITION_COLUMN
from skyroute.sources import landing


def add_rows(spark: SparkSession, rows: DataFrame, table: str, zones: z.Zones, load_id: str) -> list[dt.date]:
    """Add ``rows`` to bronze under ``load_id`` and bring silver up to date; returns the load dates touched."""
    landing.write_bronze(rows.withColumn(landing.LOAD_ID, F.lit(load_id)), zones.bronze, table, zones.fmt)
    z.register_bronze(spark, zones, table)
    stored = spark.read.format(zones.fmt).load(f"{zones.bronze}/{table}")
    touched = stored.where(F.col(landing.LOAD_ID) == load_id).select(PARTITION_COLUMN).distinct()
    dates = sorted(r[0] for r in touched.collect() if r[0] is not None)
    if dates:
        bronze = landing.read_bronze(spark, zones.bronze, table, zones.fmt)
        z.write_silver(bronze.where(F.col(PARTITION_COLUMN).isin(dates)), table, zones)
    return dates
