"""Analytics jobs compared with their reference SQL over whole test tables."""

from __future__ import annotations

import pytest

from skyroute.operators import analytics, history, neighbours, reports, watermark
from skyroute.plans import date_counts, jobs, zones
from tests.compare import assert_same
from tests.conftest import duck

CASES = [
    (jobs.airline_route_distance, analytics.AIRLINE_ROUTE_DISTANCE_SQL),
    (jobs.country_pair_routes, analytics.COUNTRY_PAIR_ROUTES_SQL),
    (jobs.domestic_route_share, analytics.DOMESTIC_ROUTE_SHARE_SQL),
    (jobs.country_totals, analytics.COUNTRY_TOTALS_SQL),
    (jobs.longest_routes, analytics.LONGEST_ROUTES_SQL),
    (jobs.aircraft_type_usage, analytics.AIRCRAFT_TYPE_USAGE_SQL),
    (jobs.airline_hub_airports, analytics.AIRLINE_HUB_AIRPORTS_SQL),
    (jobs.shared_airline_codes, analytics.SHARED_AIRLINE_CODES_SQL),
    (jobs.routes_per_airline, analytics.ROUTES_PER_AIRLINE_SQL),
    (jobs.airport_connectivity, analytics.AIRPORT_CONNECTIVITY_SQL),
    (jobs.unresolved_routes, analytics.UNRESOLVED_ROUTES_SQL),
    (jobs.ambiguous_route_ends, analytics.AMBIGUOUS_ROUTE_ENDS_SQL),
    (jobs.incremental_extract, watermark.INCREMENTAL_EXTRACT_SQL),
    (jobs.count_reports_by_load_date, date_counts.COUNT_GROWTH_SQL),
    (jobs.routes_as_loaded, history.ROUTES_AS_LOADED_SQL),
    (jobs.ordered_gold_reports, reports.ORDERED_REPORTS_SQL),
    (jobs.alternate_airports, neighbours.ALTERNATE_AIRPORTS_SQL),
    (jobs.missed_by_watermark, watermark.MISSED_BY_WATERMARK_SQL),
    (jobs.current_gold_reports, zones.CURRENT_GOLD_SQL),
    (jobs.codeshare_share, analytics.CODESHARE_SHARE_SQL),
    (jobs.airline_network_overlap, analytics.AIRLINE_NETWORK_OVERLAP_SQL),
    (jobs.current_airports, history.CURRENT_AIRPORTS_SQL),
    (jobs.current_airlines, history.CURRENT_AIRLINES_SQL),
    (jobs.route_equipment_changes, history.ROUTE_EQUIPMENT_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, source_dir, job, sql):
    assert_same(job(spark, source_dir), duck(source_dir), sql)
