"""Where the rows of large tables are moved and held."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from skyroute.operators import cleansing, reports
from skyroute.plans import zones
from skyroute.schemas import AIRPORTS, ROUTES

DAY = dt.date(2024, 1, 1)
ROWS = [("AA", "1", "JFK", "1", "LHR", "2", None, 0, equipment, None, None, DAY) for equipment in ("320_321", "321", "321", None)]


def _plan(df) -> str:
    """The plan from the last step down to the scan."""
    return df._jdf.queryExecution().executedPlan().toString()


def test_distinct_holds_no_input_split(spark):
    found = cleansing.distinct_filled(spark.createDataFrame(ROWS, ROUTES))
    plan = _plan(found)
    assert plan.rindex("HashAggregate") < plan.index("Exchange hashpartitioning")
    assert sorted(r.equipment for r in found.collect()) == ["320_321", "321", "NA"]


def test_counting_copies_holds_no_input_split(spark):
    found = cleansing.duplicate_audit({"routes": spark.createDataFrame(ROWS, ROUTES)})
    plan = _plan(found)
    assert plan.rindex("HashAggregate") < plan.index("Exchange hashpartitioning")
    assert [tuple(r) for r in found.collect()] == [("routes", 4, 3)]


def test_larger_tables_are_dealt_out_in_more_parts(spark, monkeypatch):
    monkeypatch.setattr(cleansing, "PART_ROWS", 10)
    rows = [("AA", str(n % 80), "JFK", "1", "LHR", "2", None, 0, "321", None, None, DAY) for n in range(160)]
    found = cleansing.cleanse(spark.createDataFrame(rows, ROUTES), "routes", rows=len(rows))
    assert found.rdd.getNumPartitions() == 16 and found.count() == 80


def test_negative_zero_is_zero(spark):
    rows = [(1, "A", "C", "N", "AAA", "NA", zero, 1.0, 0, 0.0, "E", "NA", None, None, DAY) for zero in (0.0, -0.0)]
    assert cleansing.distinct_filled(spark.createDataFrame(rows, AIRPORTS).repartition(2)).count() == 1


def test_silver_rows_move_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(zones, "FILE_ROWS", 10)
    z = zones.Zones(str(tmp_path), silver_db="silver_shuffles")
    written, write = [], zones.catalog.write_table
    monkeypatch.setattr(zones.catalog, "write_table", lambda df, *args, **options: (written.append((df, options)), write(df, *args, **options)))
    rows = [("AA", str(n % 40), "JFK", "1", "LHR", "2", None, 0, "321", None, None, DAY) for n in range(80)]
    assert zones.write_silver(spark.createDataFrame(rows, ROUTES), "routes", z).get == {"distinct_rows": 40, "silver_rows": 40}
    (df, options), = written
    assert _plan(df).count("Exchange hashpartitioning") == 1 and "REBALANCE" not in _plan(df) and options["rebalance"] is False
    assert zones.read_silver(spark, z, ("routes",))["routes"].count() == 40


def test_types_per_route_move_rows_once(spark):
    found = reports.aircraft_types_per_route(spark.createDataFrame(ROWS, ROUTES).na.fill("NA"))
    assert _plan(found).count("Exchange hashpartitioning") == 1
    assert [r.Num_of_Airplanes for r in found.collect()] == [3]


def test_silver_tasks_follow_the_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(zones, "FILE_ROWS", 10)
    z = zones.Zones(str(tmp_path), silver_db="silver_tasks")
    written, write = [], zones.catalog.write_table
    monkeypatch.setattr(zones.catalog, "write_table", lambda df, *args, **options: (written.append(df), write(df, *args, **options)))
    rows = [("AA", str(n), "JFK", "1", "LHR", "2", None, 0, "321", None, None, DAY) for n in range(80)]
    zones.write_silver(spark.createDataFrame(rows, ROUTES), "routes", z)
    assert "hashpartitioning(processDate" in _plan(written[0]) and ", 32), REPARTITION_BY_NUM" in _plan(written[0])


def test_recovery_holds_no_input_split(spark, tmp_path, monkeypatch):
    z = zones.Zones(str(tmp_path), bronze_db="bronze_recovery")
    routes = spark.createDataFrame(ROWS, ROUTES)
    zones.landing.write_bronze(routes.where("equipment = '321'").limit(1).withColumn("load_id", F.lit("first")), z.bronze, "routes")
    written, write = [], zones.landing.write_bronze
    monkeypatch.setattr(zones.landing, "write_bronze", lambda df, *args: (written.append(df), write(df, *args)))
    found = zones.recover_missed_rows(spark, routes.drop("processDate"), "routes", z, DAY)
    assert sorted(str(r.equipment) for r in found.collect()) == ["320_321", "321", "None"]
    plan = _plan(written[0])
    assert plan.rindex("HashAggregate") < plan.index("Exchange hashpartitioning") and plan.count("Exchange hashpartitioning") == 2


def test_types_per_route_are_made_distinct_once(spark):
    rows = [(*ROWS[0][:8], equipment, None, None, DAY) for equipment in ("320_320", "320_321", "321")]
    found = reports.aircraft_types_per_route(spark.createDataFrame(rows, ROUTES))
    assert _plan(found).count("HashAggregate") == 4  # distinct codes, then their number, each in two steps
    assert [r.Num_of_Airplanes for r in found.collect()] == [2]
