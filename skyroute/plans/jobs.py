"""Runnable jobs over a folder of source tables.

Each job takes ``(spark, source_dir)``, where ``source_dir`` holds the bronze
source tables as ``<table>.parquet`` datasets (``airlines``, ``airplanes``,
``airports``, ``routes``, ``load_control``), and returns a DataFrame.  Jobs
that need silver tables cleanse the given bronze tables on the fly; the
stored pipelines in ``skyroute.plans.zones`` write silver once and read it
back instead.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroute.operators import analytics, audit, cleansing, history, neighbours, network, reports, resolution, watermark
from skyroute.plans import date_counts, extract, parallel, zones
from skyroute.schemas import PARTITION_COLUMN
from skyroute.session import checkpoint_root, work_dir
from skyroute.sources import landing
from skyroute.sources.tables import read_source

# Load time used by the audit-column jobs.
AUDIT_NOW = dt.datetime(2024, 4, 1, 0, 0, 0)


def bronze(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return read_source(spark, source_dir, table)


def silver(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    df = bronze(spark, source_dir, table)
    return cleansing.cleanse(df, table, rows=df.count())


# --- silver ---------------------------------------------------------------

def silver_airlines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed airlines: named, real id, at least one code."""
    return silver(spark, source_dir, "airlines")


def silver_airplanes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed aircraft types: named, with an IATA or ICAO code."""
    return silver(spark, source_dir, "airplanes")


def silver_airports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed airports: named, located with an IATA code, or with an ICAO code."""
    return silver(spark, source_dir, "airports")


def silver_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed routes: at least one usable end."""
    return silver(spark, source_dir, "routes")


def run_zones(spark: SparkSession, name: str) -> zones.Zones:
    """Fresh zones (folders and catalog databases) for one run of a job."""
    root = work_dir(spark, name)
    tag = uuid.uuid4().hex[:8]
    return zones.Zones(root, bronze_db=f"bronze_{tag}", silver_db=f"silver_{tag}", gold_db=f"gold_{tag}",
                       quarantine_db=f"quarantine_{tag}")


def rejected_airlines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine the distinct filled airline rows the silver rule drops."""
    return zones.quarantine_rejected(bronze(spark, source_dir, "airlines"), "airlines",
                                     run_zones(spark, "rejected_airlines"))


def rejected_airports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine the distinct filled airport rows the silver rule drops."""
    return zones.quarantine_rejected(bronze(spark, source_dir, "airports"), "airports",
                                     run_zones(spark, "rejected_airports"))


# --- gold reports -----------------------------------------------------------

def total_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.total_flights(silver(spark, source_dir, "routes"))


def active_airlines(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.active_airlines(silver(spark, source_dir, "airlines"))


def route_distances(spark: SparkSession, source_dir: str) -> DataFrame:
    return resolution.route_distances(silver(spark, source_dir, "routes"),
                                      silver(spark, source_dir, "airports"))


def source_airport_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    return resolution.source_airport_resolution(silver(spark, source_dir, "routes"),
                                                silver(spark, source_dir, "airports"))


def airline_fleet_types(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.airline_fleet_types(silver(spark, source_dir, "routes"),
                                       silver(spark, source_dir, "airlines"))


def airline_fleet_size(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.airline_fleet_size(silver(spark, source_dir, "routes"),
                                      silver(spark, source_dir, "airlines"))


def airports_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.airports_per_country(silver(spark, source_dir, "airports"))


def airport_names_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.airport_names_by_country(silver(spark, source_dir, "airports"))


def routes_per_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.routes_per_airport(silver(spark, source_dir, "routes"))


def active_airline_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.active_airline_count(silver(spark, source_dir, "airlines"))


def routes_with_stops(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.routes_with_stops(silver(spark, source_dir, "routes"))


def aircraft_types_per_route(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.aircraft_types_per_route(silver(spark, source_dir, "routes"))


def aircraft_types_per_route_known(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.aircraft_types_per_route(silver(spark, source_dir, "routes"),
                                            count_missing=False)


def airline_callsigns(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.airline_callsigns(silver(spark, source_dir, "airlines"))


def airlines_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.airlines_per_country(silver(spark, source_dir, "airlines"))


def airline_aliases(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.airline_aliases(silver(spark, source_dir, "airlines"))


def high_altitude_airports(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.high_altitude_airports(silver(spark, source_dir, "airports"))


def dst_airports(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.dst_airports(silver(spark, source_dir, "airports"))


def sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The four bronze source tables by name."""
    return {t: bronze(spark, source_dir, t) for t in ("airlines", "airplanes", "airports", "routes")}


def duplicate_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total and distinct filled rows of each bronze table."""
    return cleansing.duplicate_audit(sources(spark, source_dir))


def validation_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct filled rows of each table before and after its validity rule."""
    return cleansing.validation_audit(sources(spark, source_dir))


# --- analytics ---------------------------------------------------------------

def airline_route_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.airline_route_distance(silver(spark, source_dir, "routes"),
                                            silver(spark, source_dir, "airports"))


def country_pair_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.country_pair_routes(silver(spark, source_dir, "routes"),
                                         silver(spark, source_dir, "airports"))


def domestic_route_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.domestic_route_share(silver(spark, source_dir, "routes"),
                                          silver(spark, source_dir, "airports"))


def country_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.country_totals(silver(spark, source_dir, "routes"),
                                    silver(spark, source_dir, "airports"),
                                    silver(spark, source_dir, "airlines"))


def longest_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.longest_routes(silver(spark, source_dir, "routes"),
                                    silver(spark, source_dir, "airports"))


def approx_route_distance_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_route_distance_quantiles(route_distances(spark, source_dir))


def aircraft_type_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.aircraft_type_usage(silver(spark, source_dir, "routes"),
                                         silver(spark, source_dir, "airplanes"))


def airline_hub_airports(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.airline_hub_airports(silver(spark, source_dir, "routes"))


def shared_airline_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.shared_airline_codes(silver(spark, source_dir, "routes"))


def routes_per_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.routes_per_airline(silver(spark, source_dir, "routes"))


def airport_connectivity(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.airport_connectivity(silver(spark, source_dir, "routes"))


def approx_distinct_destinations(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_distinct_destinations(silver(spark, source_dir, "routes"))


def approx_aircraft_types_per_route(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_aircraft_types_per_route(silver(spark, source_dir, "routes"))


def unresolved_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.unresolved_routes(silver(spark, source_dir, "routes"),
                                       silver(spark, source_dir, "airports"))


def ambiguous_route_ends(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.ambiguous_route_ends(silver(spark, source_dir, "routes"),
                                          silver(spark, source_dir, "airports"))


# --- network -----------------------------------------------------------------

HUB = "QHB"


def airport_reachability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fewest flights from the hub to each reachable airport code."""
    return network.airport_reachability(silver(spark, source_dir, "routes"), HUB)


def route_network_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return network.route_network_components(silver(spark, source_dir, "routes"))


def airport_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return network.airport_rank(silver(spark, source_dir, "routes"))


def airport_shortest_km(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shortest great-circle km (and hops) from the hub over resolved legs.

    Edge weights are minima, so the legs are resolved once per distinct end
    combination rather than once per route row.
    """
    legs = analytics.resolved_leg_counts(silver(spark, source_dir, "routes"),
                                         silver(spark, source_dir, "airports"))
    edges = network.weighted_code_edges(legs, "source_airport", "destination_airport", "_km")
    return network.shortest_paths(edges, HUB)


# --- zone pipelines ------------------------------------------------------------

def bronze_to_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleanse the four bronze tables into partitioned silver tables; row counts."""
    return zones.bronze_to_silver(spark, sources(spark, source_dir), run_zones(spark, "bronze_to_silver"))


def _silver_then_gold(spark: SparkSession, source_dir: str, name: str, load_types: list[str]) -> DataFrame:
    """Silver tables derived from the bronze tables, materialized once with a
    reliable checkpoint, then the gold reports published from them."""
    z = run_zones(spark, name)
    checkpoint_root(spark)
    tables = list(zones.GOLD_SOURCES)
    materialized = parallel.run_all([lambda t=t: silver(spark, source_dir, t).checkpoint(eager=True)
                                     for t in tables])
    silver_tables = dict(zip(tables, materialized))
    result = None
    for load_type in load_types:
        result = zones.publish_gold(spark, silver_tables, z, load_type)
    return result


def gold_full_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver from the given bronze tables, then the fourteen gold tables replaced (FL)."""
    return _silver_then_gold(spark, source_dir, "gold_full_load", ["FL"])


def gold_incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver from the given bronze tables, then the gold reports appended twice (IL)."""
    return _silver_then_gold(spark, source_dir, "gold_incremental_load", ["IL", "IL"])


def current_gold_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fourteen gold tables over current airlines and airports, so that an updated record counts once."""
    z = run_zones(spark, "current_gold_reports")
    checkpoint_root(spark)
    current = {t: history.current_rows(bronze(spark, source_dir, t), key) for t, key in (("airlines", "airline_id"), ("airports", "airport_id"))}
    tables = {t: cleansing.cleanse(df, t).checkpoint() for t, df in current.items()} | {"routes": silver(spark, source_dir, "routes").checkpoint()}
    zones.publish_gold(spark, tables, z, "FL")
    return zones.gold_totals(spark, z)


RETRACTED = dt.date(2024, 2, 10)


def retract_load_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all zones, then take one load date back out of them."""
    z = run_zones(spark, "retract_load_date")
    for table, df in sources(spark, source_dir).items():
        landing.write_bronze(df.withColumn(landing.LOAD_ID, F.lit("all")), z.bronze, table)
    zones.refresh_silver(spark, z)
    zones.refresh_gold(spark, z)
    return zones.retract_load_date(spark, z, RETRACTED)


def ordered_gold_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gold reports that have a reading order, in that order, each row with its position."""
    jobs = (active_airlines, airline_fleet_size, airports_per_country, airlines_per_country, aircraft_types_per_route, high_altitude_airports)
    return reports.order_reports({job.__name__: job(spark, source_dir) for job in jobs})


COUNTED_LATER = dt.date(2024, 3, 1)


def count_reports_by_load_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count reports from counts per load date, taken in two runs: dates before March, then the rest."""
    z = run_zones(spark, "count_reports_by_load_date")
    day = F.col(PARTITION_COLUMN)
    for dates in (day < F.lit(COUNTED_LATER), day >= F.lit(COUNTED_LATER)):
        arrived = {t: bronze(spark, source_dir, t).where(dates) for t in zones.GOLD_SOURCES}
        loaded = {r[0] for df in arrived.values() for r in df.select(day).distinct().collect()}
        date_counts.count_dates(spark, {t: cleansing.cleanse(df, t, rows=df.count()) for t, df in arrived.items()}, loaded, z)
        date_counts.publish_counts(spark, z)
    return date_counts.count_growth(spark, z)


# --- load control and audit columns ---------------------------------------------

def register_load_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register routes under schemas dbo and archive in the load-control table."""
    return watermark.register_sources(bronze(spark, source_dir, "load_control"), [
        ("flightnet_source", "dbo", "routes", "modifiedDate"),
        ("flightnet_source", "archive", "routes", None),
    ])


def advance_load_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mark dbo.routes processed at the latest modifiedDate of routes."""
    routes = bronze(spark, source_dir, "routes")
    value = routes.agg(F.max("modifiedDate")).first()[0]
    return watermark.advance_watermark(bronze(spark, source_dir, "load_control"), "routes", "dbo", value)


def incremental_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Routes rows changed since the stored mark of dbo.routes."""
    return watermark.incremental_extract(bronze(spark, source_dir, "routes"),
                                         bronze(spark, source_dir, "load_control"), "routes", "dbo")


def missed_by_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    return watermark.missed_by_watermark(bronze(spark, source_dir, "routes"))


def watermark_extract_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract dbo tables changed since their marks into landing CSV; advance the marks."""
    z = run_zones(spark, "watermark_extract_load")
    control_root = f"{z.root}/load_control"
    watermark.save_control(bronze(spark, source_dir, "load_control"), control_root)
    return extract.watermark_extract_load(spark, control_root, sources(spark, source_dir), z.landing,
                                          "dbo", AUDIT_NOW)


def source_audit_setup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rewrite each source table with both audit columns set to one load time."""
    z = run_zones(spark, "source_audit_setup")
    parts = []
    for table, df in sources(spark, source_dir).items():
        path = f"{z.root}/source/{table}"
        audit.add_audit_columns(df, AUDIT_NOW, "timestamp").write.parquet(path)
        stored = spark.read.parquet(path)
        now = F.lit(AUDIT_NOW).cast("timestamp_ntz")
        parts.append(stored.agg(F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                                F.count_if((F.col("createdDate") == now) & (F.col("modifiedDate") == now))
                                .alias("rows_with_now")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def add_audit_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airports with date-typed audit columns set to the load day."""
    return audit.add_audit_columns(bronze(spark, source_dir, "airports"), AUDIT_NOW, "date")


def update_and_touch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deactivate airlines not flagged exactly 'Y', touching only rows that change."""
    airlines = bronze(spark, source_dir, "airlines")
    return audit.update_and_touch(airlines, ~F.coalesce(F.col("active") == "Y", F.lit(False)),
                                  {"active": "N"}, AUDIT_NOW)


# --- further analytics ----------------------------------------------------------

def codeshare_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per airline code, the share of its cleansed route rows flagged codeshare."""
    return analytics.codeshare_share(silver(spark, source_dir, "routes"))


def airline_network_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every two airlines, how far the airport pairs they fly coincide."""
    return analytics.airline_network_overlap(silver(spark, source_dir, "routes"))


def current_airports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each airport's latest exported record from the bronze load history."""
    return history.current_airports(bronze(spark, source_dir, "airports"))


def current_airlines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each airline's latest exported record from the bronze load history."""
    return history.current_airlines(bronze(spark, source_dir, "airlines"))


def routes_as_loaded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed routes with the airline record that was current when each was loaded."""
    return history.routes_as_loaded(silver(spark, source_dir, "routes"), silver(spark, source_dir, "airlines"))


def alternate_airports(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three nearest other airports of every current airport."""
    return neighbours.alternate_airports(cleansing.cleanse(current_airports(spark, source_dir), "airports"))


def hub_closure_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each airline's network falls apart when its busiest airport closes."""
    return network.hub_closure_impact(silver(spark, source_dir, "routes"))


def route_equipment_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load dates on which a cleansed route's set of aircraft codes changed."""
    return history.route_equipment_changes(silver(spark, source_dir, "routes"))
