"""Count reports kept current from counts stored per load date.

A count over all rows is the sum of the counts of each load date.  Storing these
makes a new date cost only its own rows; a date that is loaded again replaces its own
counts, and dates may come in any order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyroute.operators import sqlref
from skyroute.plans import parallel
from skyroute.plans.zones import Zones
from skyroute.schemas import PARTITION_COLUMN
from skyroute.sources import catalog


@dataclass(frozen=True)
class CountReport:
    """Rows of ``table`` per value of ``columns``, published as ``gold_table`` with columns ``group`` and ``count``."""

    table: str
    columns: tuple[str, ...]
    gold_table: str
    group: str
    count: str


COUNT_REPORTS = {
    "airports_per_country": CountReport("airports", ("country",), "countrywise_num_airports", "country", "num_of_airports"),
    "airlines_per_country": CountReport("airlines", ("country",), "countrywise_num_airlines", "country", "num_of_airlines"),
    "routes_per_airport": CountReport("routes", ("source_airport", "destination_airport"), "num_routes_airport", "airport", "count"),
}


def count_dates(spark: SparkSession, silver: Mapping[str, DataFrame], dates: Iterable[dt.date], zones: Zones) -> None:
    """Count the silver rows of some load dates and store the counts in place of those dates' earlier ones.

    ``silver`` holds the tables to count, with rows of ``dates`` only.
    """
    dates = set(dates)

    def store(name: str, report: CountReport) -> None:
        groups = silver[report.table].select(PARTITION_COLUMN, F.explode(F.array(*report.columns)).alias("group_value"))
        counts = groups.groupBy("group_value", PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("added")).select("group_value", "added", PARTITION_COLUMN)
        table = f"{name}_by_date"
        catalog.write_table(counts, zones.gold_db, table, zones.gold(table), fmt=zones.fmt,
                            partition_by=[PARTITION_COLUMN], replace_partitions=True)
        counted = {r[0] for r in silver[report.table].select(PARTITION_COLUMN).distinct().collect()}
        catalog.empty_partitions(spark, zones.gold_db, table, PARTITION_COLUMN, sorted(dates - counted))

    parallel.run_all([lambda n=n, r=r: store(n, r) for n, r in COUNT_REPORTS.items() if r.table in silver])


def stored_counts(spark: SparkSession, name: str, zones: Zones) -> DataFrame:
    """The counts of a report per group_value and load date (``added``)."""
    return catalog.read_table(spark, zones.gold_db, f"{name}_by_date")


def full_report(spark: SparkSession, name: str, zones: Zones) -> DataFrame:
    """A count report over all load dates counted so far."""
    report = COUNT_REPORTS[name]
    return stored_counts(spark, name, zones).groupBy(F.col("group_value").alias(report.group)).agg(F.sum("added").alias(report.count))


def publish_counts(spark: SparkSession, zones: Zones) -> None:
    """Replace the gold tables of all count reports, without reading any source table."""
    parallel.run_all([lambda n=n, r=r: catalog.publish_full(full_report(spark, n, zones), zones.gold_db, r.gold_table, zones.gold(r.gold_table), zones.fmt)
                      for n, r in COUNT_REPORTS.items()])


def count_growth(spark: SparkSession, zones: Zones) -> DataFrame:
    """How each count grew: report, group_value, processDate, added, and the total up to that date."""
    so_far = Window.partitionBy("group_value").orderBy(PARTITION_COLUMN).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return reduce(DataFrame.unionByName, [
        stored_counts(spark, name, zones).select(F.lit(name).alias("report"), "group_value", PARTITION_COLUMN, "added",
                                                 F.sum("added").over(so_far).alias("total"))
        for name in COUNT_REPORTS])


# --- reference SQL ----------------------------------------------------------

def _growth_sql() -> str:
    parts = []
    for name, report in COUNT_REPORTS.items():
        rows = " UNION ALL ".join(f"SELECT {c} AS group_value, processDate FROM silver_{report.table}" for c in report.columns)
        parts.append(f"SELECT '{name}' AS report, group_value, processDate, count(*) AS added, (sum(count(*)) OVER "
                     f"(PARTITION BY group_value ORDER BY processDate))::BIGINT AS total FROM ({rows}) GROUP BY group_value, processDate")
    return sqlref.with_silver("airports", "airlines", "routes") + " UNION ALL ".join(parts)


COUNT_GROWTH_SQL = _growth_sql()
