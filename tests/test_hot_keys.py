"""A hub with most of the routes doesn't end up in one task."""

from __future__ import annotations

import datetime as dt

import pytest

from skyroute.operators import resolution
from skyroute.schemas import AIRPORTS, ROUTES

# no broadcasts, and sizes at which the small tables of a test count as large and uneven
LARGE = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture()
def large_tables(spark):
    before = {key: spark.conf.get(key, None) for key in LARGE}
    for key, value in LARGE.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_routes_of_a_hub_are_split(spark, large_tables):
    day, count = dt.date(2024, 1, 1), 20_000
    routes = [("AA", "1", "HUB" if n % 3 else f"A{n % 200}", "x", f"A{n % 150}", "x", None, 0, "E", None, None, day) for n in range(count)]
    codes = ["HUB", *(f"A{n}" for n in range(200))]
    airports = [(n, code, "C", "C", code, "NA", 1.0, 1.0, 0, 0.0, "E", "NA", None, None, day) for n, code in enumerate(codes)]
    found = resolution.source_airport_resolution(spark.createDataFrame(routes, ROUTES).repartition(8), spark.createDataFrame(airports, AIRPORTS))
    assert len(found.collect()) == count
    assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
