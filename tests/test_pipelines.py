"""Zone pipelines, landing ingestion, load control and streaming, end to end.

Every test writes under a fresh folder of the session's checkpoint root.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyroute.operators import cleansing, reports
from skyroute.plans import date_counts, jobs, zones
from skyroute.schemas import AIRLINES, ROUTES
from skyroute.sources import catalog
from skyroute.streaming import loads
from tests.compare import assert_same, rows_of_spark
from tests.conftest import duck

RUN = dt.date(2024, 4, 1)


def _bag(df):
    return rows_of_spark(df)


def test_bronze_to_silver_rerun_is_stable(spark, source_dir):
    z = jobs.run_zones(spark, "test_b2s")
    bronze = jobs.sources(spark, source_dir)
    first = {r["table_name"]: tuple(r) for r in zones.bronze_to_silver(spark, bronze, z).collect()}
    before = {t: _bag(catalog.read_table(spark, z.silver_db, t)) for t in zones.SOURCE_TABLES}
    second = {r["table_name"]: tuple(r) for r in zones.bronze_to_silver(spark, bronze, z).collect()}
    assert first == second
    for t in zones.SOURCE_TABLES:
        assert _bag(catalog.read_table(spark, z.silver_db, t)) == before[t]
        assert _bag(spark.read.parquet(z.silver(t))) == before[t]
        assert before[t] == _bag(jobs.silver(spark, source_dir, t))
    con = duck(source_dir)
    assert_same(spark.createDataFrame(list(first.values()), zones.COUNTS_SCHEMA), con,
                cleansing.BRONZE_TO_SILVER_SQL)


def test_silver_date_backfill_touches_only_its_dates(spark, source_dir):
    z = jobs.run_zones(spark, "test_backfill")
    bronze = jobs.sources(spark, source_dir)
    zones.bronze_to_silver(spark, bronze, z)
    before = _bag(spark.read.parquet(z.silver("routes")))
    out = zones.silver_date_backfill(spark, bronze, z, dt.date(2024, 2, 1), dt.date(2024, 2, 29)).collect()
    assert out and all(dt.date(2024, 2, 1) <= r["processDate"] <= dt.date(2024, 2, 29) for r in out)
    assert _bag(spark.read.parquet(z.silver("routes"))) == before


def _routes_df(spark):
    ts = dt.datetime(2024, 1, 1, 8, 30, 0, 123456)
    # made-up rows for the test: odd text, a numeric-looking code, empties and markers
    rows = [
        ("AA", "007", "A (B)", "\\N", " x ", "", None, 0, "E1 E2", ts, ts, dt.date(2024, 1, 1)),
        ("BB", "12", "QHB", "1", "ZZZ", "2", "Y", None, None, None, ts, dt.date(2024, 1, 1)),
        ("C,C", 'quote "q"', "é", "3", "line\nbreak", "4", None, 2, "", ts, None, dt.date(2024, 1, 2)),
    ]
    return spark.createDataFrame(rows, ROUTES)


def _in_parts(df, n):
    """The rows of ``df`` in ``n`` groups of load dates, the latest dates first."""
    days = sorted((r[0] for r in df.select("processDate").distinct().collect()), reverse=True)
    size = -(-len(days) // n)
    return [df.where(F.col("processDate").isin(days[i:i + size])) for i in range(0, len(days), size)]


def test_stream_counts_with_restarts(spark, source_dir):
    z = jobs.run_zones(spark, "test_stream_counts")
    routes = jobs.bronze(spark, source_dir, "routes")
    for part in _in_parts(routes, 2):
        part.write.mode("append").parquet(f"{z.root}/source")
        loads.routes_per_airport_stream(spark, f"{z.root}/source", z, f"{z.root}/ckpt")
    want = reports.routes_per_airport(jobs.silver(spark, source_dir, "routes"))
    assert _bag(date_counts.full_report(spark, "routes_per_airport", z)) == _bag(want)


def test_counts_of_a_date_loaded_again_are_replaced(spark):
    z = jobs.run_zones(spark, "test_date_counts")
    day, other = dt.date(2024, 1, 1), dt.date(2024, 1, 2)

    def airports(*rows):
        return {"airports": spark.createDataFrame(rows, "country string, processDate date")}

    date_counts.count_dates(spark, airports(("A", day), ("A", day), ("B", other)), [day, other], z)
    date_counts.count_dates(spark, airports(("A", day), ("C", day)), [day], z)
    full = {tuple(r) for r in date_counts.full_report(spark, "airports_per_country", z).collect()}
    assert full == {("A", 1), ("B", 1), ("C", 1)}
    date_counts.count_dates(spark, {"airports": airports(("A", day))["airports"].limit(0)}, [day], z)
    assert [tuple(r) for r in date_counts.full_report(spark, "airports_per_country", z).collect()] == [("B", 1)]


def test_daily_changes_drop_late_rows(spark):
    z = jobs.run_zones(spark, "test_daily_changes")
    source, result, ckpt = f"{z.root}/source", f"{z.root}/result", f"{z.root}/ckpt"

    def batch(*mods):
        rows = [("A", "1", "S", "1", "D", "2", None, 0, "E", None, m, dt.date(2024, 1, 1)) for m in mods]
        spark.createDataFrame(rows, ROUTES).write.mode("append").parquet(source)
        loads.daily_changes_stream(spark, source, result, ckpt, lateness="1 day")

    batch(dt.datetime(2024, 1, 10, 5), dt.datetime(2024, 1, 10, 6), None)
    batch(dt.datetime(2024, 1, 20, 1))
    batch(dt.datetime(2024, 1, 20, 2))    # advances nothing; the watermark moved at the batch before
    batch(dt.datetime(2024, 1, 5, 1))     # far too late: dropped
    got = {r["modification_day"]: r["changes"] for r in loads.read_snapshot(spark, result).collect()}
    assert got == {dt.date(2024, 1, 10): 2, dt.date(2024, 1, 20): 2}


def test_plans_have_no_nested_loop_or_python(spark, source_dir):
    plans = []
    for job in (jobs.route_distances, jobs.airline_route_distance, jobs.unresolved_routes,
                jobs.country_totals, jobs.airline_fleet_types, jobs.aircraft_types_per_route):
        plan = job(spark, source_dir)._jdf.queryExecution().executedPlan().toString()
        plans.append(plan)
        for bad in ("NestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan, (job.__name__, bad)


def test_mark_reaches_the_scan(spark, source_dir):
    df = jobs.incremental_extract(spark, source_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "modifiedDate" in plan.split("PushedFilters")[1][:300]


def test_airlines_schema_round_trip(spark):
    assert [f.name for f in AIRLINES.fields][-1] == "processDate"


def test_empty_input_flows_through_silver_and_gold(spark):
    from skyroute.schemas import SOURCE_TABLES
    z = jobs.run_zones(spark, "test_empty")
    bronze = {t: spark.createDataFrame([], schema) for t, schema in SOURCE_TABLES.items()}
    counts = {r["table_name"]: tuple(r)[1:] for r in zones.bronze_to_silver(spark, bronze, z).collect()}
    assert counts == {t: (0, 0, 0) for t in SOURCE_TABLES}
    silver = zones.read_silver(spark, z, zones.GOLD_SOURCES)
    gold = {r["table_name"]: r["row_count"] for r in zones.publish_gold(spark, silver, z, "FL").collect()}
    assert gold == {name: (1 if name in ("num_flights", "num_active_airlines") else 0)
                    for name in zones.GOLD_REPORTS}
    assert catalog.read_table(spark, z.gold_db, "num_flights").first()[0] == 0


def test_dates_without_valid_rows_are_cleared(spark):
    z = jobs.run_zones(spark, "test_cleared")
    df = _routes_df(spark)
    zones.bronze_to_silver(spark, {"routes": df}, z)
    day = df.select(F.min("processDate")).first()[0]
    kept = catalog.read_table(spark, z.silver_db, "routes").where(F.col("processDate") != day).count()
    gone = df.where(F.col("processDate") == day)
    for c in ("source_airport", "destination_airport", "airline"):
        gone = gone.withColumn(c, F.lit(None).cast("string"))
    assert cleansing.rejected(gone, "routes").count() > 0
    zones.silver_date_backfill(spark, {"routes": gone}, z, day, day)
    left = catalog.read_table(spark, z.silver_db, "routes")
    assert (left.where(F.col("processDate") == day).count(), left.count()) == (0, kept)


def test_control_rows_keep_their_own_marks(spark):
    from skyroute.operators import watermark
    from skyroute.schemas import LOAD_CONTROL
    old = dt.datetime(2023, 1, 1)
    rows = [(None, "db", "dbo", "routes", None, None, c, m) for c, m in (("modifiedDate", old), ("createdDate", None))]
    new = [("routes", "modifiedDate", old, dt.datetime(2024, 1, 1)), ("routes", "createdDate", None, dt.datetime(2030, 1, 1))]
    got = watermark.advance_rows(spark.createDataFrame(rows, LOAD_CONTROL), "dbo", new).collect()
    assert {r["watermarkColName"]: (r["Status"], r["waterMarkValue"].year) for r in got} == {"modifiedDate": ("PR", 2024), "createdDate": ("PR", 2030)}


def test_progress_follows_the_last_record(spark):
    z, key = jobs.run_zones(spark, "test_progress"), ("routes", dt.date(2024, 1, 1))
    for rows in (100, 90):
        zones._record(spark, z, "silver", {key: rows})
    assert zones._progress(spark, z, "silver") == {key: 90}
