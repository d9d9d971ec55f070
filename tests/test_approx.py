"""Approximate queries checked against exact answers computed in Spark."""

from __future__ import annotations

from pyspark.sql import functions as F

from skyroute.operators import analytics, reports
from skyroute.plans import jobs


def _within(est: dict, exact: dict, rel: float) -> None:
    assert set(est) == set(exact)
    for key, want in exact.items():
        got = est[key]
        assert abs(got - want) <= rel * want + 1e-9, (key, got, want)


def test_approx_aircraft_types_per_route(spark, source_dir):
    routes = jobs.silver(spark, source_dir, "routes")
    keys = ["source_airport_id", "source_airport", "destination_airport_id", "destination_airport"]
    est = {tuple(r[:4]): r[4] for r in analytics.approx_aircraft_types_per_route(routes).collect()}
    exact = {tuple(r[:4]): r[4] for r in reports.aircraft_types_per_route(routes).select(*keys, "Num_of_Airplanes").collect()}
    _within(est, exact, 0.05)


def test_approx_distinct_destinations(spark, source_dir):
    routes = jobs.silver(spark, source_dir, "routes")
    est = {r[0]: r[1] for r in analytics.approx_distinct_destinations(routes).collect()}
    conn = analytics.airport_connectivity(routes).where(F.col("destinations") > 0)
    exact = {r[0]: r[1] for r in conn.select("airport", "destinations").collect()}
    _within(est, exact, 0.05)


def test_approx_route_distance_quantiles(spark, source_dir):
    dist = [r[0] for r in jobs.route_distances(spark, source_dir)
            .where(F.col("Distance_in_km").isNotNull()).select("Distance_in_km").collect()]
    n = len(dist)
    out = {r["p"]: r["distance_km"] for r in jobs.approx_route_distance_quantiles(spark, source_dir).collect()}
    assert sorted(out) == [0.5, 0.9, 0.99]
    for p, v in out.items():
        assert sum(1 for d in dist if d <= v) >= (p - 0.01) * n
        assert sum(1 for d in dist if d >= v) >= (1 - p - 0.01) * n
