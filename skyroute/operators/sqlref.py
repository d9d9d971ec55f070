"""Building blocks for reference SQL (DuckDB dialect) used to test the jobs.

The reference statements run over the raw source tables registered as views
under their own names (``airlines``, ``airplanes``, ``airports``, ``routes``,
``load_control``).  Each statement restates a job's result in plain SQL,
independently of the DataFrame code: the silver tables appear as common
table expressions built here from the declared schemas.
"""

from __future__ import annotations

from pyspark.sql import types as T

from skyroute.functions.columns import sanitize_name
from skyroute.schemas import SOURCE_TABLES

# The sanitized character set as an RE2 class (see functions.columns).
SANITIZE_CLASS = r"[(){},;=\t\n\x0B\f\r ]"


def present(expr: str) -> str:
    """SQL: the value, trimmed of ASCII spaces, is neither 'NA' nor '-'."""
    return f"coalesce(trim({expr}, ' ') NOT IN ('NA', '-'), false)"


def as_integer(expr: str) -> str:
    """SQL: the text read as a 64-bit integer, NULL when it is not one."""
    return (f"(CASE WHEN regexp_full_match({expr}, '\\s*[+-]?[0-9]+\\s*') "
            f"THEN TRY_CAST({expr} AS BIGINT) END)")


def sanitize(expr: str) -> str:
    return f"replace(regexp_replace({expr}, '{SANITIZE_CLASS}', '_', 'g'), chr(92) || 'N', 'NA')"


def haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (f"(sin(radians({lat2} - {lat1}) / 2) * sin(radians({lat2} - {lat1}) / 2) + "
         f"cos(radians({lat1})) * cos(radians({lat2})) * "
         f"sin(radians({lon2} - {lon1}) / 2) * sin(radians({lon2} - {lon1}) / 2))")
    clamped = f"(CASE WHEN {a} > 1 THEN 1.0 WHEN {a} < 0 THEN 0.0 ELSE {a} END)"
    return f"(2 * 6371.0 * atan2(sqrt({clamped}), sqrt(1 - {clamped})))"


RULES = {
    "airlines": (f"coalesce(name <> 'NA', false) AND coalesce(airline_id <> -1, false) "
                 f"AND ({present('iata')} OR {present('icao')})"),
    "airplanes": f"coalesce(name <> 'NA', false) AND ({present('iata_code')} OR {present('icao_code')})",
    "airports": (f"coalesce(name <> 'NA', false) AND ((coalesce(latitude BETWEEN -90 AND 90 "
                 f"AND longitude BETWEEN -180 AND 180, false) AND {present('iata')}) "
                 f"OR {present('icao')})"),
    "routes": f"{present('source_airport')} OR {present('destination_airport')}",
}


def _is_text(field: T.StructField) -> bool:
    return isinstance(field.dataType, T.StringType)


def filled_distinct(table: str) -> str:
    """SQL: the distinct rows of ``table`` after NULL strings become 'NA'."""
    cols = ", ".join(f"coalesce({f.name}, 'NA') AS {f.name}" if _is_text(f) else f.name
                     for f in SOURCE_TABLES[table].fields)
    return f"SELECT DISTINCT {cols} FROM {table}"


def silver_cte(table: str) -> str:
    """A ``silver_<table> AS (...)`` common table expression."""
    cols = ", ".join(
        f"{sanitize(f.name) if _is_text(f) else f.name} AS {sanitize_name(f.name)}"
        for f in SOURCE_TABLES[table].fields)
    return (f"silver_{table} AS (SELECT {cols} FROM ({filled_distinct(table)}) "
            f"WHERE {RULES[table]})")


def with_silver(*tables: str) -> str:
    """A WITH clause defining ``silver_<table>`` for each table."""
    return "WITH " + ", ".join(silver_cte(t) for t in tables) + " "


def end_match(route: str, airport: str, code: str, ident: str) -> str:
    """SQL: a route end matches an airport row by present code or by integer ID."""
    return (f"(({present(f'{route}.{code}')} AND {route}.{code} = {airport}.iata) "
            f"OR {as_integer(f'{route}.{ident}')} = {airport}.airport_id)")


def resolved_legs(select: str, extra_where: str = "") -> str:
    """SQL: ``SELECT <select>`` over every (route, source airport, destination airport) match."""
    return (f"SELECT {select} FROM silver_routes r "
            f"JOIN silver_airports s ON {end_match('r', 's', 'source_airport', 'source_airport_id')} "
            f"JOIN silver_airports d ON "
            f"{end_match('r', 'd', 'destination_airport', 'destination_airport_id')} {extra_where}")
