"""Zone-to-zone pipelines: landing -> bronze -> silver -> gold.

A ``Zones`` value names where each zone lives and which catalog databases
hold its tables.  Silver tables are partitioned by ``processDate`` and
rewritten with dynamic partition overwrite, so a rerun replaces the dates it
processes instead of appending a second copy.  Gold tables are one folder
per report, replaced (load type ``FL``) or appended to (``IL``).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyroute.operators import cleansing, reports, resolution, sqlref
from skyroute.operators.profiling import column_profile
from skyroute.plans import parallel
from skyroute.schemas import PARTITION_COLUMN
from skyroute.sources import catalog, files, landing

SOURCE_TABLES = ("airlines", "airplanes", "airports", "routes")
# Silver tables the gold reports read.
GOLD_SOURCES = ("airlines", "airports", "routes")


@dataclass(frozen=True)
class Zones:
    """Locations of the zones under one root folder, and their databases."""

    root: str
    bronze_db: str = "skyroute_bronze"
    silver_db: str = "skyroute_silver"
    gold_db: str = "skyroute_gold"
    quarantine_db: str = "skyroute_quarantine"
    fmt: str = "parquet"

    def _path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def landing(self) -> str:
        return self._path("landing")

    @property
    def bronze(self) -> str:
        return self._path("bronze")

    def silver(self, table: str) -> str:
        return self._path("silver", table)

    def gold(self, table: str) -> str:
        return self._path("gold", table)

    def progress(self, stage: str) -> str:
        return self._path("progress", stage)

    def quarantine(self, table: str) -> str:
        return self._path("quarantine", table)


COUNTS_SCHEMA = "table_name string, total_rows bigint, distinct_rows bigint, silver_rows bigint"


#: Rows of a load date that one file of a silver table is made from, about.
FILE_ROWS = 500_000


def write_silver(df: DataFrame, table: str, zones: Zones, clean_values: bool = True) -> Observation:
    """Cleanse one bronze table into its silver table, replacing the dates it holds.

    Rows move once: each load date is dealt out in as many parts as it fills files,
    equal rows to the same part, and a part is made distinct and written where it is.

    Returns an observation with the distinct filled rows and the rows kept.
    They are counted in the job that writes the table, in its final stage
    (after the shuffle), where a task's metrics are applied once
    even if an earlier stage is recomputed after an executor loss.
    """
    filled = cleansing.fill_missing_strings(df)
    dates = filled.groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("rows"), F.max(cleansing.valid_rule(table)).alias("any")).collect()
    parts = df.sparkSession.createDataFrame([(r[PARTITION_COLUMN], -(-r["rows"] // FILE_ROWS)) for r in dates], f"{PARTITION_COLUMN} date, _parts bigint")
    part = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.coalesce("_parts", F.lit(1)))
    parted = filled.join(F.broadcast(parts), PARTITION_COLUMN, "left").select(*[filled[f"`{c}`"] for c in df.columns], part.alias("_part"))
    # where the usual number of tasks would get too many rows, there are four a part, so that few parts share one
    full = 2 * sum(r["rows"] for r in dates) // FILE_ROWS > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    more = [4 * sum(-(-r["rows"] // FILE_ROWS) for r in dates)] if full else []
    dealt = parted.repartition(*more, PARTITION_COLUMN, "_part")
    observed = Observation(f"silver_{table}")
    flagged = (dealt.distinct().drop("_part").withColumn("_valid", cleansing.valid_rule(table))
               .observe(observed, F.count(F.lit(1)).alias("distinct_rows"),
                        F.count_if(F.col("_valid")).alias("silver_rows")))
    kept = flagged.where(F.col("_valid")).drop("_valid")
    silver = cleansing.sanitize_headers(cleansing.sanitize_values(kept) if clean_values else kept)
    catalog.write_table(silver, zones.silver_db, table, zones.silver(table), fmt=zones.fmt,
                        partition_by=[PARTITION_COLUMN], replace_partitions=True, rebalance=False)
    # overwriting by partition leaves dates alone that receive no row: those whose bronze rows are all invalid by now
    stale = [r[PARTITION_COLUMN] for r in dates if not r["any"] and r[PARTITION_COLUMN] is not None]
    catalog.empty_partitions(df.sparkSession, zones.silver_db, table, PARTITION_COLUMN, stale)
    return observed


def bronze_to_silver(spark: SparkSession, bronze: dict[str, DataFrame], zones: Zones,
                     clean_values: bool = True) -> DataFrame:
    """Cleanse every bronze table into silver; report rows before and after.

    One row per table: bronze rows, distinct rows once NULL strings are
    filled, and silver rows written.  ``clean_values=False`` keeps values as
    they are (column names are still sanitized).
    """
    def one(table: str):
        def run():
            total = bronze[table].count()
            metrics = write_silver(bronze[table], table, zones, clean_values).get
            return (table, total, int(metrics.get("distinct_rows", 0)),
                    int(metrics.get("silver_rows", 0)))
        return run

    rows = parallel.run_all([one(t) for t in SOURCE_TABLES if t in bronze])
    return spark.createDataFrame(rows, COUNTS_SCHEMA)


def read_silver(spark: SparkSession, zones: Zones, tables=SOURCE_TABLES) -> dict[str, DataFrame]:
    return {t: catalog.read_table(spark, zones.silver_db, t) for t in tables}


def read_stored_bronze(spark: SparkSession, zones: Zones) -> dict[str, DataFrame]:
    """The bronze tables that hold anything yet, registered in the catalog as well."""
    stored = [t for t in SOURCE_TABLES if files.exists(spark, f"{zones.bronze}/{t}")]
    for table in stored:
        register_bronze(spark, zones, table)
    return {t: landing.read_bronze(spark, zones.bronze, t, zones.fmt) for t in stored}


def register_bronze(spark: SparkSession, zones: Zones, table: str) -> None:
    path = f"{zones.bronze}/{table}"
    schema = spark.read.format(zones.fmt).option("mergeSchema", "true").load(path).schema
    catalog.register_table(spark, zones.bronze_db, table, path, zones.fmt, [PARTITION_COLUMN, landing.LOAD_ID], schema)


def load_exports(spark: SparkSession, zones: Zones) -> DataFrame:
    """Load all waiting exports of the source, each under the date in its name, and profile the silver tables.

    The source's own headers and columns that the tables don't know yet are
    carried into bronze and silver.  Returns one row per silver table and column:
    table_name, column_name (in lower case), silver_rows, filled, distinct_values.
    """
    landing.ingest_landing(spark, zones.landing, zones.bronze, landing.date_in_name, zones.fmt)
    bronze = read_stored_bronze(spark, zones)
    bronze_to_silver(spark, bronze, zones)
    profiles = [column_profile(df).select(F.lit(table).alias("table_name"), F.lower("column_name").alias("column_name"),
                                          F.col("rows").alias("silver_rows"), "filled", "distinct_values")
                for table, df in read_silver(spark, zones, tuple(bronze)).items()]
    return reduce(DataFrame.unionByName, profiles)


def silver_date_backfill(spark: SparkSession, bronze: dict[str, DataFrame], zones: Zones,
                         first: dt.date, last: dt.date) -> DataFrame:
    """Recompute silver for load dates ``first``..``last`` only.

    Bronze is filtered on ``processDate`` (a partition filter on partitioned
    bronze), and only the silver partitions of those dates are replaced.
    Returns one row per table and date in the range that has bronze rows:
    table_name, processDate, silver_rows.
    """
    in_range = F.col(PARTITION_COLUMN).between(F.lit(first), F.lit(last))
    tables = [t for t in SOURCE_TABLES if t in bronze]
    parallel.run_all([lambda t=t: write_silver(bronze[t].where(in_range), t, zones) for t in tables])
    parts = []
    for table in tables:
        window = bronze[table].where(in_range)
        dates = window.select(PARTITION_COLUMN).distinct()
        counts = (catalog.read_table(spark, zones.silver_db, table).where(in_range)
                  .groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("silver_rows")))
        parts.append(dates.join(counts, PARTITION_COLUMN, "left").select(
            F.lit(table).alias("table_name"), PARTITION_COLUMN,
            F.coalesce("silver_rows", F.lit(0)).cast("bigint").alias("silver_rows")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def quarantine_rejected(df: DataFrame, table: str, zones: Zones) -> DataFrame:
    """Write the rows the silver rule rejects to the quarantine table; return it."""
    rejected = cleansing.rejected(df, table)
    catalog.write_table(rejected, zones.quarantine_db, table, zones.quarantine(table), fmt=zones.fmt,
                        partition_by=[PARTITION_COLUMN], replace_partitions=True)
    return catalog.read_path(df.sparkSession, zones.quarantine(table), zones.fmt, rejected.schema)


# The fourteen stored gold reports: table name -> report over the silver tables.
GOLD_REPORTS: dict[str, Callable[[dict[str, DataFrame]], DataFrame]] = {
    "num_flights": lambda s: reports.total_flights(s["routes"]),
    "active_airlines": lambda s: reports.active_airlines(s["airlines"]),
    "routes_distance": lambda s: resolution.route_distances(s["routes"], s["airports"]),
    "airline_num_airplanes": lambda s: reports.airline_fleet_size(s["routes"], s["airlines"]),
    "countrywise_num_airports": lambda s: reports.airports_per_country(s["airports"]),
    "num_routes_airport": lambda s: reports.routes_per_airport(s["routes"]),
    "num_active_airlines": lambda s: reports.active_airline_count(s["airlines"]),
    "routes_no_stop": lambda s: reports.routes_with_stops(s["routes"]),
    "num_airplanes_route": lambda s: reports.aircraft_types_per_route(s["routes"]),
    "callsign_airlines": lambda s: reports.airline_callsigns(s["airlines"]),
    "countrywise_num_airlines": lambda s: reports.airlines_per_country(s["airlines"]),
    "alias_airlines": lambda s: reports.airline_aliases(s["airlines"]),
    "high_altitude_airports": lambda s: reports.high_altitude_airports(s["airports"]),
    "dst_airport": lambda s: reports.dst_airports(s["airports"]),
}


def publish_gold(spark: SparkSession, silver: dict[str, DataFrame], zones: Zones,
                 load_type: str) -> DataFrame:
    """Publish the fourteen gold reports (``FL`` replaces, ``IL`` appends).

    An unknown load type raises before any table is written.  Returns one row
    per gold table with its row count after the load.
    """
    if load_type not in catalog.LOAD_TYPES:
        raise ValueError(f"unknown load type {load_type!r}; expected one of {sorted(catalog.LOAD_TYPES)}")
    parallel.run_all([
        lambda name=name, report=report: catalog.publish(
            report(silver), zones.gold_db, name, zones.gold(name), load_type, zones.fmt)
        for name, report in GOLD_REPORTS.items()])
    return gold_counts(spark, zones)


def gold_counts(spark: SparkSession, zones: Zones) -> DataFrame:
    """Row count of every gold table, read back from storage."""
    parts = [catalog.read_table(spark, zones.gold_db, name)
             .agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
             for name in GOLD_REPORTS]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def zone_counts(spark: SparkSession, zones: Zones) -> DataFrame:
    """Rows of every stored table: zone, table_name, row_count."""
    stored = [t for t in SOURCE_TABLES if files.exists(spark, f"{zones.bronze}/{t}")]
    if not stored:
        return spark.createDataFrame([], "zone string, table_name string, row_count bigint")
    tables = [("bronze", zones.bronze_db, t) for t in stored] + [("silver", zones.silver_db, t) for t in stored] + [
        ("gold", zones.gold_db, t) for t in GOLD_REPORTS]
    return reduce(DataFrame.unionByName, [
        catalog.read_table(spark, db, t).agg(F.lit(zone).alias("zone"), F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for zone, db, t in tables])


def daily_refresh(spark: SparkSession, zones: Zones, run_date: dt.date,
                  load_type: str = "FL") -> DataFrame:
    """Landing -> bronze -> silver -> gold for one day's landing files.

    Stages run in order and an exception stops the run before later stages
    write.  What silver and gold have taken in is recorded per table and load
    date, so a run after a stop also catches up on dates that an earlier run
    brought to bronze or silver only.  With nothing to catch up, nothing is
    written and the current gold counts are returned; before the first landing
    file there are none.
    """
    if load_type not in catalog.LOAD_TYPES:
        raise ValueError(f"unknown load type {load_type!r}")
    landing.ingest_landing(spark, zones.landing, zones.bronze, run_date, zones.fmt)
    if not refresh_silver(spark, zones):
        return spark.createDataFrame([], "table_name string, row_count bigint")
    refresh_gold(spark, zones, load_type)
    return gold_counts(spark, zones)


#: Bronze rows per table and load date.
DateRows = dict[tuple[str, dt.date], int]


def _bronze_rows(bronze: dict[str, DataFrame]) -> DateRows:
    return {(t, r[0]): r["count"] for t, df in bronze.items() for r in df.groupBy(PARTITION_COLUMN).count().collect()}


def refresh_silver(spark: SparkSession, zones: Zones) -> bool:
    """Recompute the silver dates whose bronze rows changed since; False while bronze holds no table."""
    bronze = read_stored_bronze(spark, zones)
    rows, known = _bronze_rows(bronze), _progress(spark, zones, "silver")
    waiting = {k: n for k, n in rows.items() if known.get(k) != n}
    dates = {t: [d for name, d in waiting if name == t] for t in bronze}
    if waiting:
        bronze_to_silver(spark, {t: bronze[t].where(F.col(PARTITION_COLUMN).isin(d)) for t, d in dates.items() if d}, zones)
        _record(spark, zones, "silver", waiting)
    return bool(bronze)


def refresh_gold(spark: SparkSession, zones: Zones, load_type: str = "FL") -> None:
    """Publish the gold reports if silver took in anything since they were last published."""
    silver, known = _progress(spark, zones, "silver"), _progress(spark, zones, "gold")
    unpublished = {k: n for k, n in silver.items() if known.get(k) != n}
    if unpublished:
        publish_gold(spark, read_silver(spark, zones, GOLD_SOURCES), zones, load_type)
        _record(spark, zones, "gold", unpublished)


PROGRESS = "table_name string, load_date date, bronze_rows bigint, turn bigint"


def _progress(spark: SparkSession, zones: Zones, stage: str) -> DateRows:
    """The bronze rows that a stage last took in, per table and load date."""
    path = zones.progress(stage)
    if not files.exists(spark, path):
        return {}
    latest = spark.read.schema(PROGRESS).parquet(path).groupBy("table_name", "load_date").agg(F.max_by("bronze_rows", "turn").alias("n"))
    return {(r["table_name"], r["load_date"]): r["n"] for r in latest.collect()}


def _record(spark: SparkSession, zones: Zones, stage: str, rows: DateRows) -> None:
    """Add what a stage has taken in; of several records for a date the last one counts."""
    path = zones.progress(stage)
    last = spark.read.schema(PROGRESS).parquet(path).agg(F.max("turn")).first()[0] if files.exists(spark, path) else None
    (spark.createDataFrame([(t, d, n, (last or 0) + 1) for (t, d), n in rows.items()], PROGRESS)
     .coalesce(1).write.mode("append").parquet(path))


def retract_load_date(spark: SparkSession, zones: Zones, date: dt.date) -> DataFrame:
    """Take a load date back out of bronze and silver and publish gold as if it had never arrived.

    Silver dates depend on their own bronze rows only, so no other date is touched.
    Returns one row per table: zone, table_name, rows_before and rows_after.  A date that
    was never loaded changes nothing.
    """
    before = {(r["zone"], r["table_name"]): r["row_count"] for r in zone_counts(spark, zones).collect()}
    stored = [(db, t) for zone, db in (("bronze", zones.bronze_db), ("silver", zones.silver_db)) for z, t in before if z == zone]
    parallel.run_all([lambda db=db, t=t: catalog.empty_partitions(spark, db, t, PARTITION_COLUMN, [date]) for db, t in stored])
    for stage in ("silver", "gold"):
        known = _progress(spark, zones, stage)
        gone = {(t, d): 0 for t, d in known if d == date}
        if gone:  # the same number of rows may be delivered anew
            _record(spark, zones, stage, gone)
    publish_gold(spark, read_silver(spark, zones, GOLD_SOURCES), zones, "FL")
    after = [(*r, before[r["zone"], r["table_name"]]) for r in zone_counts(spark, zones).collect()]
    return spark.createDataFrame([(zone, t, was, now) for zone, t, now, was in after],
                                 "zone string, table_name string, rows_before bigint, rows_after bigint")


def recover_missed_rows(spark: SparkSession, source: DataFrame, table: str, zones: Zones, on: dt.date) -> DataFrame:
    """Append to a bronze table the records of its source that it lacks, with load date ``on``; returns them.

    Records compare on all columns of ``source``.  One that the source holds n times and
    bronze m times is appended n - m times, so a second run finds nothing.
    """
    held = landing.read_bronze(spark, zones.bronze, table, zones.fmt).select(*source.columns)
    load_id = f"recovered-{uuid.uuid4().hex}"
    # both sides are dealt out alike, so that no task holds the rows of an input split while they are compared
    rows = 2 * source.count()
    missing = cleansing.dealt_by_value(source, rows).exceptAll(cleansing.dealt_by_value(held, rows)).withColumns({PARTITION_COLUMN: F.lit(on), landing.LOAD_ID: F.lit(load_id)})
    landing.write_bronze(missing, zones.bronze, table, zones.fmt)
    register_bronze(spark, zones, table)
    return catalog.read_table(spark, zones.bronze_db, table).where(F.col(landing.LOAD_ID) == load_id).select(*source.columns, PARTITION_COLUMN)


#: The column of a gold table that counts something, where it has one.
COUNT_COLUMNS = {
    "num_flights": "num_of_flights", "num_active_airlines": "Num_of_Active_Airlines", "airline_num_airplanes": "Num_of_Airplanes",
    "num_airplanes_route": "Num_of_Airplanes", "countrywise_num_airports": "num_of_airports",
    "countrywise_num_airlines": "num_of_airlines", "num_routes_airport": "count",
}


def gold_totals(spark: SparkSession, zones: Zones) -> DataFrame:
    """Rows of every gold table and the sum of its count column (NULL without one): table_name, row_count, total."""
    def total(name: str):
        return F.coalesce(F.sum(COUNT_COLUMNS[name]), F.lit(0)) if name in COUNT_COLUMNS else F.lit(None)
    return reduce(DataFrame.unionByName, [
        catalog.read_table(spark, zones.gold_db, name).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                                                           total(name).cast("bigint").alias("total"))
        for name in GOLD_REPORTS])


# --- reference SQL ----------------------------------------------------------

def _gold_sql() -> dict[str, str]:
    from skyroute.operators import reports as r
    from skyroute.operators import resolution as res
    return {
        "num_flights": r.TOTAL_FLIGHTS_SQL, "active_airlines": r.ACTIVE_AIRLINES_SQL,
        "routes_distance": res.ROUTE_DISTANCES_SQL, "airline_num_airplanes": r.AIRLINE_FLEET_SIZE_SQL,
        "countrywise_num_airports": r.AIRPORTS_PER_COUNTRY_SQL,
        "num_routes_airport": r.ROUTES_PER_AIRPORT_SQL,
        "num_active_airlines": r.ACTIVE_AIRLINE_COUNT_SQL, "routes_no_stop": r.ROUTES_WITH_STOPS_SQL,
        "num_airplanes_route": r.AIRCRAFT_TYPES_PER_ROUTE_SQL,
        "callsign_airlines": r.AIRLINE_CALLSIGNS_SQL,
        "countrywise_num_airlines": r.AIRLINES_PER_COUNTRY_SQL, "alias_airlines": r.AIRLINE_ALIASES_SQL,
        "high_altitude_airports": r.HIGH_ALTITUDE_AIRPORTS_SQL, "dst_airport": r.DST_AIRPORTS_SQL,
    }


GOLD_REPORT_SQL = _gold_sql()


def gold_counts_sql(times: int = 1, prefix: str = "") -> str:
    """SQL: row count of each gold table after ``times`` loads of the reports.

    ``prefix`` is an optional list of common table expressions (without WITH)
    that redefine the source tables the reports read.
    """
    parts = []
    for name, sql in GOLD_REPORT_SQL.items():
        body = sql if not prefix else "WITH " + prefix + ", " + sql[len("WITH "):]
        parts.append(f"SELECT '{name}' AS table_name, ({times} * count(*))::BIGINT AS row_count FROM ({body})")
    return " UNION ALL ".join(parts)


def _without_date_sql(date: str) -> str:
    """Rows of every table before and after a load date is taken out."""
    kept = ", ".join(f"{t} AS (SELECT * FROM {t} WHERE processDate <> DATE '{date}')" for t in SOURCE_TABLES)
    parts = [f"SELECT 'bronze' AS zone, '{t}' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE processDate <> DATE '{date}') "
             f"AS rows_after FROM {t}" for t in SOURCE_TABLES]
    parts += [f"SELECT 'silver', '{t}', count(*), count(*) FILTER (WHERE processDate <> DATE '{date}') FROM "
              f"({sqlref.with_silver(t)} SELECT * FROM silver_{t})" for t in SOURCE_TABLES]
    parts.append(f"SELECT 'gold', table_name, b.row_count, a.row_count FROM ({gold_counts_sql()}) b JOIN ({gold_counts_sql(prefix=kept)}) a "
                 "USING (table_name)")
    return " UNION ALL ".join(parts)


RETRACT_LOAD_DATE_SQL = _without_date_sql("2024-02-10")


def _current_gold_sql() -> str:
    """Gold tables over current airlines and airports; rows without an ID are all current."""
    from skyroute.operators.history import CURRENT_AIRLINES_SQL, CURRENT_AIRPORTS_SQL
    current = (f"airlines AS (({CURRENT_AIRLINES_SQL}) UNION ALL SELECT * FROM airlines WHERE airline_id IS NULL), "
               f"airports AS (({CURRENT_AIRPORTS_SQL}) UNION ALL SELECT * FROM airports WHERE airport_id IS NULL)")
    parts = []
    for name, sql in GOLD_REPORT_SQL.items():
        total = f'coalesce(sum("{COUNT_COLUMNS[name]}"), 0)' if name in COUNT_COLUMNS else "NULL"
        parts.append(f"SELECT '{name}' AS table_name, count(*) AS row_count, {total}::BIGINT AS total "
                     f"FROM (WITH {current}, {sql[len('WITH '):]})")
    return " UNION ALL ".join(parts)


CURRENT_GOLD_SQL = _current_gold_sql()
GOLD_FULL_LOAD_SQL = gold_counts_sql(1)
GOLD_INCREMENTAL_LOAD_SQL = gold_counts_sql(2)
