"""Resolving route ends to airports.

A route end matches an airport row when its code is present and equals the
airport's IATA code exactly, OR when its airport ID, read as an integer,
equals the airport's ``airport_id``.  One output row per matching pair, so an
end whose code and ID name two different airports yields two rows, and one
whose code and ID name the same airport yields one.

Spark plans an ``a OR b`` join condition as a nested-loop join.  Here each
side is exploded into at most two tagged keys (``c:<code>`` and
``i:<id>``), the sides are equi-joined on the key, and an ID match is dropped
when the code also matched the same airport row.  That is the same bag of
rows as the OR join, planned as a hash join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyroute.functions.columns import as_integer, haversine_km, present
from skyroute.operators import sqlref

ENDS = {
    "source": ("source_airport", "source_airport_id"),
    "destination": ("destination_airport", "destination_airport_id"),
}


def code_key(code: Column, match_placeholders: bool = False) -> Column:
    """Join key of a code: only present codes, unless placeholders may match too."""
    usable = code.isNotNull() if match_placeholders else present(code)
    return F.when(usable, F.concat(F.lit("c:"), code))


def id_key(id_value: Column) -> Column:
    return F.concat(F.lit("i:"), id_value.cast("string"))


def airport_lookup(airports: DataFrame, columns: Mapping[str, str],
                   match_placeholders: bool = False) -> DataFrame:
    """Airport rows keyed for matching: ``_key``, ``_iata`` and the airport
    columns named in ``columns`` (output name -> airport column).

    A row appears once per key it can be matched by (its present IATA code,
    its ID).
    """
    keys = F.array(code_key(F.col("iata"), match_placeholders), id_key(F.col("airport_id")))
    return (airports
            .select(F.explode(keys).alias("_key"), F.col("iata").alias("_iata"),
                    *[F.col(src).alias(out) for out, src in columns.items()])
            .where(F.col("_key").isNotNull()))


def _join_end(routes: DataFrame, lookup: DataFrame, end: str,
              match_placeholders: bool = False) -> DataFrame:
    """Route rows joined with the lookup rows matching one end (see module docstring)."""
    code_col, id_col = ENDS[end]
    code = F.col(code_col)
    keys = F.array(code_key(code, match_placeholders), id_key(as_integer(F.col(id_col))))
    exploded = routes.select("*", F.explode(keys).alias("_key")).where(F.col("_key").isNotNull())
    joined = exploded.join(lookup, "_key")
    usable = code.isNotNull() if match_placeholders else present(code)
    same_airport_by_code = usable & F.coalesce(code == F.col("_iata"), F.lit(False))
    keep = F.col("_key").startswith("c:") | ~same_airport_by_code
    return joined.where(keep).drop("_key", "_iata")


def resolve_end(routes: DataFrame, airports: DataFrame, end: str,
                columns: Mapping[str, str], match_placeholders: bool = False) -> DataFrame:
    """Inner-join each route row with the airport rows matching one end.

    Adds the airport columns named in ``columns`` (output name -> airport
    column).  Unmatched rows drop out.  ``match_placeholders`` lets codes
    such as 'NA' or '-' match airports carrying the same placeholder, which
    multiplies rows quadratically; by default only present codes match.
    """
    lookup = airport_lookup(airports, columns, match_placeholders)
    return _join_end(routes, lookup, end, match_placeholders)


def resolve_both_ends(routes: DataFrame, airports: DataFrame,
                      source_columns: Mapping[str, str],
                      destination_columns: Mapping[str, str],
                      match_placeholders: bool = False) -> DataFrame:
    """One row per (route row, matching source airport, matching destination airport).

    Both ends join the same airport lookup, so one broadcast can serve both
    joins.  Where the airports are too many for that, adaptive execution splits
    the routes of a busy hub over several tasks.
    """
    needed = {**source_columns, **destination_columns}.values()
    generic = {f"_a{i}": src for i, src in enumerate(dict.fromkeys(needed))}
    lookup = airport_lookup(airports, generic, match_placeholders)
    back = {v: k for k, v in generic.items()}
    src = _join_end(routes, lookup, "source", match_placeholders)
    src = src.select(*[c for c in src.columns if c not in generic],
                     *[F.col(back[a]).alias(out) for out, a in source_columns.items()])
    dst = _join_end(src, lookup, "destination", match_placeholders)
    return dst.select(*[c for c in dst.columns if c not in generic],
                      *[F.col(back[a]).alias(out) for out, a in destination_columns.items()])


LEG_COLUMNS_SRC = {"_src_name": "name", "_src_lat": "latitude", "_src_lon": "longitude"}
LEG_COLUMNS_DST = {"_dst_name": "name", "_dst_lat": "latitude", "_dst_lon": "longitude"}


def resolve_source_airport(routes: DataFrame, airports: DataFrame,
                           match_placeholders: bool = False) -> DataFrame:
    """Each route row with the name and coordinates of every matching source airport."""
    return resolve_end(routes, airports, "source",
                       {"Source_Airport_Name": "name", "src_latitude": "latitude",
                        "src_longitude": "longitude"}, match_placeholders)


def resolve_destination_airport(routes: DataFrame, airports: DataFrame,
                                match_placeholders: bool = False) -> DataFrame:
    """Each row with the name and coordinates of every matching destination airport."""
    return resolve_end(routes, airports, "destination",
                       {"Destination_Airport_Name": "name", "dst_latitude": "latitude",
                        "dst_longitude": "longitude"}, match_placeholders)


def source_airport_resolution(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """The first join of the distance report (present codes only)."""
    return resolve_source_airport(routes, airports)


def route_distances(routes: DataFrame, airports: DataFrame, match_placeholders: bool = False) -> DataFrame:
    """Report Q3: both ends resolved, with the great-circle distance in km.

    Not deduplicated: repeated route rows and multiple matches multiply.
    """
    legs = resolve_both_ends(routes, airports, LEG_COLUMNS_SRC, LEG_COLUMNS_DST, match_placeholders)
    return legs.select(
        F.col("source_airport_id"),
        F.col("source_airport").alias("Source_IATA"),
        F.col("_src_name").alias("source_airport"),
        F.col("destination_airport_id"),
        F.col("destination_airport").alias("Destination_IATA"),
        F.col("_dst_name").alias("destination_airport"),
        haversine_km("_src_lat", "_src_lon", "_dst_lat", "_dst_lon").alias("Distance_in_km"),
    )


# --- reference SQL ----------------------------------------------------------

ROUTE_DISTANCES_SQL = sqlref.with_silver("routes", "airports") + sqlref.resolved_legs(
    "r.source_airport_id, r.source_airport AS Source_IATA, s.name AS source_airport, "
    "r.destination_airport_id, r.destination_airport AS Destination_IATA, "
    "d.name AS destination_airport, "
    + sqlref.haversine("s.latitude", "s.longitude", "d.latitude", "d.longitude")
    + " AS Distance_in_km")

SOURCE_AIRPORT_RESOLUTION_SQL = sqlref.with_silver("routes", "airports") + (
    "SELECT r.*, s.name AS Source_Airport_Name, s.latitude AS src_latitude, "
    "s.longitude AS src_longitude FROM silver_routes r JOIN silver_airports s ON "
    + sqlref.end_match("r", "s", "source_airport", "source_airport_id"))
