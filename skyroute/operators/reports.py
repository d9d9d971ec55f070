"""The fifteen gold reports, computed from silver tables.

``airlines``, ``airports`` and ``routes`` below are silver tables: cleansed,
deduplicated per load date and sanitized.  String comparisons are exact
(case-sensitive, untrimmed).  Gold tables are stored unordered;
``order_reports`` delivers them in their reading order.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyroute.functions.columns import as_integer, equipment_tokens
from skyroute.operators import sqlref
from skyroute.operators.ordering import with_positions
from skyroute.schemas import MISSING


def total_flights(routes: DataFrame) -> DataFrame:
    """Q1: number of route rows, as one row (0 for no routes)."""
    return routes.agg(F.count(F.lit(1)).alias("num_of_flights"))


def active_airlines(airlines: DataFrame) -> DataFrame:
    """Q2: airlines whose active flag is exactly 'Y'."""
    return airlines.where(F.col("active") == "Y").select("airline_id", "name")


def active_airline_count(airlines: DataFrame) -> DataFrame:
    """Q8: number of airlines whose active flag is exactly 'Y'."""
    return airlines.agg(F.count_if(F.col("active") == "Y").alias("Num_of_Active_Airlines"))


def routes_with_stops(routes: DataFrame) -> DataFrame:
    """Q9 (stored as ``routes_no_stop``): routes with at least one stop."""
    return routes.where(F.col("stops") > 0)


def airline_callsigns(airlines: DataFrame) -> DataFrame:
    """Q11: airlines with a callsign."""
    return airlines.where(F.col("callsign") != MISSING).select("airline_id", "name", "callsign")


def airline_aliases(airlines: DataFrame) -> DataFrame:
    """Q13: airlines with an alias."""
    return airlines.where(F.col("alias") != MISSING).select("airline_id", "name", "alias")


def high_altitude_airports(airports: DataFrame, above: int = 1524) -> DataFrame:
    """Q14: airports strictly above ``above`` (in the source's altitude unit)."""
    return (airports.where(F.col("altitude") > above)
            .select("airport_id", "name", "city", "country", "altitude"))


def dst_airports(airports: DataFrame, exclude: tuple[str, ...] = (MISSING,)) -> DataFrame:
    """Q15: airports with any daylight-saving code outside ``exclude``."""
    return (airports.where(~F.col("dst").isin(*exclude))
            .select("airport_id", "name", "city", "country", "dst"))


def airports_per_country(airports: DataFrame) -> DataFrame:
    """Q5: airport rows per exact country value."""
    return airports.groupBy("country").agg(F.count(F.lit(1)).alias("num_of_airports"))


def airlines_per_country(airlines: DataFrame) -> DataFrame:
    """Q12: airline rows per exact country value, inactive ones included."""
    return airlines.groupBy("country").agg(F.count(F.lit(1)).alias("num_of_airlines"))


def airport_names_by_country(airports: DataFrame) -> DataFrame:
    """Q6: distinct airport names per country, sorted by code point.

    Names are made distinct per country before grouping, so a country's
    group never carries more than its distinct names.
    """
    names = airports.select("country", "name").distinct()
    return names.groupBy("country").agg(F.sort_array(F.collect_list("name")).alias("Airports"))


def route_endpoints(routes: DataFrame) -> DataFrame:
    """Source and destination codes as one ``airport`` column (a bag union in one scan)."""
    return routes.select(F.explode(F.array("source_airport", "destination_airport")).alias("airport"))


def routes_per_airport(routes: DataFrame) -> DataFrame:
    """Q7: departures plus arrivals per airport value; a self-loop counts twice."""
    return route_endpoints(routes).groupBy("airport").agg(F.count(F.lit(1)).alias("count"))


def _route_tokens(routes: DataFrame, keys: list[str], drop_missing: bool,
                  drop_empty: bool) -> DataFrame:
    """Distinct (keys, token) pairs."""
    tokens = equipment_tokens("equipment", drop_missing=drop_missing, drop_empty=drop_empty, keep_repeats=True)
    return routes.select(*keys, F.explode(tokens).alias("token")).distinct()


ROUTE_GROUP = ["source_airport", "source_airport_id", "destination_airport", "destination_airport_id"]


def aircraft_types_per_route(routes: DataFrame, count_missing: bool = True) -> DataFrame:
    """Q10: distinct equipment tokens per directed route group, across airlines.

    With ``count_missing`` the tokens 'NA' and '' count like codes; without,
    they are left out and a group may count 0.
    """
    # dealt out by route once, rows are where each of the steps below needs them
    routes = routes.select(*ROUTE_GROUP, "equipment").repartition(*ROUTE_GROUP)
    groups = routes.select(*ROUTE_GROUP).distinct()
    tokens = _route_tokens(routes, ROUTE_GROUP, drop_missing=not count_missing,
                           drop_empty=not count_missing)
    counts = tokens.groupBy(*ROUTE_GROUP).agg(F.count(F.lit(1)).alias("Num_of_Airplanes"))
    if count_missing:
        result = counts
    else:
        result = (groups.join(counts, ROUTE_GROUP, "left")
                  .withColumn("Num_of_Airplanes", F.coalesce("Num_of_Airplanes", F.lit(0))))
    return result.select("source_airport_id", "source_airport", "destination_airport_id",
                         "destination_airport",
                         F.col("Num_of_Airplanes").cast("bigint").alias("Num_of_Airplanes"))


def representative_airline_id(airline_id: Column) -> Column:
    """Aggregate: the numerically smallest id text that reads as an integer,
    else the smallest text."""
    numeric = F.min(F.when(as_integer(airline_id).isNotNull(),
                           F.struct(as_integer(airline_id).alias("v"), airline_id.alias("t"))))
    return F.coalesce(numeric.getField("t"), F.min(airline_id))


def _fleet(routes: DataFrame, airlines: DataFrame, types: Column, none: Column) -> DataFrame:
    """Per airline code: representative id, ``types`` over its distinct tokens (``none`` without any), airline name(s)."""
    # the smallest of texts is found by sorting, so repeated ids go first; Spark would drop a distinct right below a minimum
    ids = (routes.select("airline", "airline_id").distinct().repartition("airline")
           .groupBy("airline").agg(representative_airline_id(F.col("airline_id")).alias("airline_id")))
    # an airline has few equipment values for its many routes, so each is split once
    equipment = routes.select("airline", "equipment").distinct()
    tokens = (_route_tokens(equipment, ["airline"], drop_missing=True, drop_empty=False)
              .groupBy("airline").agg(types.alias("_types")))
    named = attach_airline_name(ids.join(tokens, "airline", "left"), airlines)
    return named.select(F.col("airline_id"), F.col("airline").alias("Airline_IATA"),
                        F.col("_airline_name").alias("airline"), F.coalesce("_types", none).alias("_types"))


def attach_airline_name(df: DataFrame, airlines: DataFrame, id_col: str = "airline_id",
                        out_col: str = "_airline_name") -> DataFrame:
    """Left join on the airline ID (text read as an integer); the name, or 'NA'.

    One output row per matching airline row (an airline loaded on several
    dates matches once per row).
    """
    names = airlines.select(F.col("airline_id").alias("_lid"), F.col("name").alias("_lname"))
    joined = df.join(names, as_integer(df[id_col]) == names["_lid"], "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_lname"), F.lit(MISSING))).drop("_lid", "_lname")


def airline_fleet_types(routes: DataFrame, airlines: DataFrame) -> DataFrame:
    """Q4, list form: per airline code, its distinct aircraft codes ('NA' dropped, '' kept)."""
    tokens = F.sort_array(F.collect_list("token"))
    return _fleet(routes, airlines, tokens, F.array().cast("array<string>")).withColumnRenamed("_types", "Airplane_IATA")


def airline_fleet_size(routes: DataFrame, airlines: DataFrame) -> DataFrame:
    """Q4, stored form: the number of distinct aircraft codes (types, not aircraft)."""
    return _fleet(routes, airlines, F.count("token"), F.lit(0)).withColumnRenamed("_types", "Num_of_Airplanes")


#: Reading order of the reports that have one: the column to sort by, and whether the largest comes first.
READING_ORDER = {
    "active_airlines": ("airline_id", False),
    "airline_fleet_size": ("airline_id", False),
    "airports_per_country": ("num_of_airports", True),
    "airlines_per_country": ("num_of_airlines", True),
    "aircraft_types_per_route": ("Num_of_Airplanes", False),
    "high_altitude_airports": ("altitude", True),
}


def order_reports(tables: Mapping[str, DataFrame], order: Mapping[str, tuple[str, bool]] = READING_ORDER) -> DataFrame:
    """Reports in their reading order: report, position (1, 2, ...) and fields, a row's values as text.

    Numbers sort as numbers, text by code point.  Ties are ordered by the fields from
    left to right, NULL first; identical rows take consecutive positions.  All reports are
    sorted together by ranges, so no task has to sort a whole one.
    """
    def keyed(name: str, df: DataFrame) -> DataFrame:
        by, descending = order[name]
        text = isinstance(df.schema[by].dataType, T.StringType)
        number = F.lit(None).cast("bigint") if text else F.col(by).cast("bigint")
        return df.select(F.lit(name).alias("report"), (-number if descending else number).alias("number"),
                         (F.col(by) if text else F.lit(None).cast("string")).alias("text"),
                         F.array(*[F.col(c).cast("string") for c in df.columns]).alias("fields"))

    rows = reduce(DataFrame.unionByName, [keyed(name, df) for name, df in tables.items()])
    ordered = with_positions(rows, [F.col(c).asc() for c in ("number", "text", "fields")], "report")
    return ordered.select("report", "position", "fields")


# --- reference SQL ----------------------------------------------------------

_W = sqlref.with_silver

TOTAL_FLIGHTS_SQL = _W("routes") + "SELECT count(*)::BIGINT AS num_of_flights FROM silver_routes"
ACTIVE_AIRLINES_SQL = _W("airlines") + "SELECT airline_id, name FROM silver_airlines WHERE active = 'Y'"
ACTIVE_AIRLINE_COUNT_SQL = _W("airlines") + (
    "SELECT count(*) FILTER (WHERE active = 'Y')::BIGINT AS Num_of_Active_Airlines FROM silver_airlines")
ROUTES_WITH_STOPS_SQL = _W("routes") + "SELECT * FROM silver_routes WHERE stops > 0"
AIRLINE_CALLSIGNS_SQL = _W("airlines") + (
    "SELECT airline_id, name, callsign FROM silver_airlines WHERE callsign <> 'NA'")
AIRLINE_ALIASES_SQL = _W("airlines") + (
    "SELECT airline_id, name, alias FROM silver_airlines WHERE alias <> 'NA'")
HIGH_ALTITUDE_AIRPORTS_SQL = _W("airports") + (
    "SELECT airport_id, name, city, country, altitude FROM silver_airports WHERE altitude > 1524")
DST_AIRPORTS_SQL = _W("airports") + (
    "SELECT airport_id, name, city, country, dst FROM silver_airports WHERE dst <> 'NA'")
AIRPORTS_PER_COUNTRY_SQL = _W("airports") + (
    "SELECT country, count(*)::BIGINT AS num_of_airports FROM silver_airports GROUP BY country")
AIRLINES_PER_COUNTRY_SQL = _W("airlines") + (
    "SELECT country, count(*)::BIGINT AS num_of_airlines FROM silver_airlines GROUP BY country")
AIRPORT_NAMES_BY_COUNTRY_SQL = _W("airports") + (
    "SELECT country, list_sort(list(DISTINCT name)) AS Airports FROM silver_airports GROUP BY country")
ROUTES_PER_AIRPORT_SQL = _W("routes") + (
    "SELECT airport, count(*)::BIGINT AS count FROM ("
    "SELECT source_airport AS airport FROM silver_routes UNION ALL "
    "SELECT destination_airport FROM silver_routes) GROUP BY airport")

_ROUTE_TOKENS = ("(SELECT source_airport_id, source_airport, destination_airport_id, "
                 "destination_airport, unnest(string_split(equipment, '_')) AS tok FROM silver_routes)")
AIRCRAFT_TYPES_PER_ROUTE_SQL = _W("routes") + (
    "SELECT source_airport_id, source_airport, destination_airport_id, destination_airport, "
    "count(DISTINCT tok)::BIGINT AS Num_of_Airplanes FROM " + _ROUTE_TOKENS +
    " GROUP BY ALL")
AIRCRAFT_TYPES_PER_ROUTE_KNOWN_SQL = _W("routes") + (
    "SELECT source_airport_id, source_airport, destination_airport_id, destination_airport, "
    "count(DISTINCT tok) FILTER (WHERE tok NOT IN ('NA', ''))::BIGINT AS Num_of_Airplanes FROM "
    + _ROUTE_TOKENS + " GROUP BY ALL")

_FLEET = _W("routes", "airlines") + (
    ", ids AS (SELECT airline, airline_id AS t, " + sqlref.as_integer("airline_id") + " AS v "
    "FROM silver_routes), "
    "rep AS (SELECT airline, coalesce(min(t) FILTER (WHERE v = mv), min(t)) AS airline_id "
    "FROM (SELECT *, min(v) OVER (PARTITION BY airline) AS mv FROM ids) GROUP BY airline), "
    "toks AS (SELECT airline, list_sort(list(DISTINCT tok)) AS types FROM "
    "(SELECT airline, unnest(string_split(equipment, '_')) AS tok FROM silver_routes) "
    "WHERE tok <> 'NA' GROUP BY airline), "
    "fleet AS (SELECT rep.airline_id, rep.airline AS Airline_IATA, "
    "coalesce(l.name, 'NA') AS airline, coalesce(toks.types, []::VARCHAR[]) AS Airplane_IATA "
    "FROM rep LEFT JOIN toks ON rep.airline = toks.airline "
    "LEFT JOIN silver_airlines l ON l.airline_id = " + sqlref.as_integer("rep.airline_id") + ") ")
AIRLINE_FLEET_TYPES_SQL = _FLEET + "SELECT * FROM fleet"
AIRLINE_FLEET_SIZE_SQL = _FLEET + (
    "SELECT airline_id, Airline_IATA, airline, len(Airplane_IATA)::BIGINT AS Num_of_Airplanes FROM fleet")


def _ordered_reports_sql() -> str:
    reports = {
        "active_airlines": (ACTIVE_AIRLINES_SQL, "airline_id, name"),
        "airline_fleet_size": (AIRLINE_FLEET_SIZE_SQL, "airline_id, Airline_IATA, airline, Num_of_Airplanes"),
        "airports_per_country": (AIRPORTS_PER_COUNTRY_SQL, "country, num_of_airports"),
        "airlines_per_country": (AIRLINES_PER_COUNTRY_SQL, "country, num_of_airlines"),
        "aircraft_types_per_route": (AIRCRAFT_TYPES_PER_ROUTE_SQL, "source_airport_id, source_airport, destination_airport_id, "
                                                                   "destination_airport, Num_of_Airplanes"),
        "high_altitude_airports": (HIGH_ALTITUDE_AIRPORTS_SQL, "airport_id, name, city, country, altitude"),
    }
    parts = []
    for name, (sql, columns) in reports.items():
        by, descending = READING_ORDER[name]
        texts = [f"{c}::VARCHAR" for c in columns.split(", ")]
        order = ", ".join([f"{by} {'DESC' if descending else 'ASC'}", *(f"{t} ASC NULLS FIRST" for t in texts)])
        parts.append(f"SELECT '{name}' AS report, row_number() OVER (ORDER BY {order}) AS position, [{', '.join(texts)}] AS fields FROM ({sql})")
    return " UNION ALL ".join(parts)


ORDERED_REPORTS_SQL = _ordered_reports_sql()
