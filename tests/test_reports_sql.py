"""Jobs compared with their reference SQL over whole test tables."""

from __future__ import annotations

import pytest

from skyroute.operators import cleansing, reports, resolution
from skyroute.plans import jobs
from tests.compare import assert_same
from tests.conftest import duck

CASES = [
    (jobs.silver_airlines, cleansing.SILVER_AIRLINES_SQL),
    (jobs.silver_airplanes, cleansing.SILVER_AIRPLANES_SQL),
    (jobs.silver_airports, cleansing.SILVER_AIRPORTS_SQL),
    (jobs.silver_routes, cleansing.SILVER_ROUTES_SQL),
    (jobs.rejected_airlines, cleansing.REJECTED_AIRLINES_SQL),
    (jobs.rejected_airports, cleansing.REJECTED_AIRPORTS_SQL),
    (jobs.total_flights, reports.TOTAL_FLIGHTS_SQL),
    (jobs.active_airlines, reports.ACTIVE_AIRLINES_SQL),
    (jobs.active_airline_count, reports.ACTIVE_AIRLINE_COUNT_SQL),
    (jobs.routes_with_stops, reports.ROUTES_WITH_STOPS_SQL),
    (jobs.airline_callsigns, reports.AIRLINE_CALLSIGNS_SQL),
    (jobs.airline_aliases, reports.AIRLINE_ALIASES_SQL),
    (jobs.high_altitude_airports, reports.HIGH_ALTITUDE_AIRPORTS_SQL),
    (jobs.dst_airports, reports.DST_AIRPORTS_SQL),
    (jobs.airports_per_country, reports.AIRPORTS_PER_COUNTRY_SQL),
    (jobs.airlines_per_country, reports.AIRLINES_PER_COUNTRY_SQL),
    (jobs.airport_names_by_country, reports.AIRPORT_NAMES_BY_COUNTRY_SQL),
    (jobs.routes_per_airport, reports.ROUTES_PER_AIRPORT_SQL),
    (jobs.aircraft_types_per_route, reports.AIRCRAFT_TYPES_PER_ROUTE_SQL),
    (jobs.aircraft_types_per_route_known, reports.AIRCRAFT_TYPES_PER_ROUTE_KNOWN_SQL),
    (jobs.airline_fleet_types, reports.AIRLINE_FLEET_TYPES_SQL),
    (jobs.airline_fleet_size, reports.AIRLINE_FLEET_SIZE_SQL),
    (jobs.route_distances, resolution.ROUTE_DISTANCES_SQL),
    (jobs.source_airport_resolution, resolution.SOURCE_AIRPORT_RESOLUTION_SQL),
    (jobs.duplicate_audit, cleansing.DUPLICATE_AUDIT_SQL),
    (jobs.validation_audit, cleansing.VALIDATION_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, source_dir, job, sql):
    assert_same(job(spark, source_dir), duck(source_dir), sql)
