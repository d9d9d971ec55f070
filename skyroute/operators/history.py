"""Current state of reference tables from their load history.

Bronze keeps every exported version of a record: the full export, later
updates (same key, newer ``modifiedDate``) and unchanged re-exports.  The
current table keeps one row per key: the version modified last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyroute.functions.columns import as_integer, equipment_tokens
from skyroute.schemas import MISSING, PARTITION_COLUMN


def latest_records(df: DataFrame, key: str, order_by: Sequence[str] = ("modifiedDate", PARTITION_COLUMN)) -> DataFrame:
    """One row per non-NULL ``key``: the row greatest in ``order_by``, then in
    its remaining columns (NULL lowest), so the choice is deterministic.

    A grouped maximum over a struct: partial maxima are taken before the
    shuffle, so a key with very many versions costs one row per task.
    """
    rest = [c for c in df.columns if c != key and c not in order_by]
    ordered = F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in rest])
    best = (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.max(ordered).alias("_best")))
    return best.select(*[F.col(key) if c == key else F.col(f"_best.{c}").alias(c) for c in df.columns])


def current_rows(df: DataFrame, key: str) -> DataFrame:
    """``latest_records``, and all rows without a ``key``: they have no identity to share."""
    return latest_records(df, key).unionByName(df.where(F.col(key).isNull()))


def current_from_date(df: DataFrame, key: str, order_by: Sequence[str] = ("modifiedDate", PARTITION_COLUMN)) -> DataFrame:
    """Which record of each ``key`` was current from which load date on.

    One row per key and date on which another record became the greatest in
    ``order_by`` (then in its remaining columns) of those loaded so far: the record's
    columns, ``current_from``, and ``current_until``, the next such date or NULL.
    """
    rest = [c for c in df.columns if c != key and c not in order_by]
    per_date = (df.where(F.col(key).isNotNull()).groupBy(key, F.col(PARTITION_COLUMN).alias("current_from"))
                .agg(F.max(F.struct(*order_by, *rest)).alias("_best")))
    dates = Window.partitionBy(key).orderBy("current_from")
    best = per_date.withColumn("_best", F.max("_best").over(dates.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    changed = best.withColumn("_last", F.lag("_best").over(dates)).where(~F.col("_best").eqNullSafe(F.col("_last")))
    return changed.withColumn("current_until", F.lead("current_from").over(dates)).select(
        key, *[F.col(f"_best.{c}").alias(c) for c in df.columns if c != key], "current_from", "current_until")


AS_LOADED = ("name", "callsign", "country", "active")


def routes_as_loaded(routes: DataFrame, airlines: DataFrame) -> DataFrame:
    """Every route row with the airline record that was current on its load date ('NA' where there is none).

    A record is current from one load date up to the next, so a route row meets one
    record at most, and airline rows loaded later never change it.
    """
    records = current_from_date(airlines, "airline_id").select(
        F.col("airline_id").alias("_id"), "current_from", "current_until", *[F.col(c).alias(f"airline_{c}") for c in AS_LOADED])
    loaded = F.col(PARTITION_COLUMN)
    joined = routes.join(records, (as_integer(routes["airline_id"]) == F.col("_id")) & (loaded >= F.col("current_from"))
                         & (F.col("current_until").isNull() | (loaded < F.col("current_until"))), "left")
    return joined.select(*routes.columns, *[F.coalesce(f"airline_{c}", F.lit(MISSING)).alias(f"airline_{c}") for c in AS_LOADED])


def current_airports(airports: DataFrame) -> DataFrame:
    """Each airport's latest exported record (by modifiedDate, then load date)."""
    return latest_records(airports, "airport_id")


def current_airlines(airlines: DataFrame) -> DataFrame:
    """Each airline's latest exported record (by modifiedDate, then load date)."""
    return latest_records(airlines, "airline_id")


ROUTE_KEY = ["airline", "source_airport", "destination_airport"]


def route_equipment_changes(routes: DataFrame) -> DataFrame:
    """Load dates on which a route's set of aircraft codes changed.

    A route is (airline, source code, destination code).  Its set on a load
    date is the distinct equipment tokens of that date's rows ('NA' and empty
    tokens left out, possibly empty).  A date is a change when its set
    differs from the set of the route's previous load date; the first date
    is not.  Sets are built per (route, date) first, so the window over a
    route's dates sees one row per date however many rows a busy route has.
    """
    days = routes.select(*ROUTE_KEY, PARTITION_COLUMN).distinct()
    tokens = (routes.select(*ROUTE_KEY, PARTITION_COLUMN, "equipment").distinct()
              .select(*ROUTE_KEY, PARTITION_COLUMN,
                      F.explode(equipment_tokens("equipment", drop_missing=True, drop_empty=True)).alias("t"))
              .distinct()
              .groupBy(*ROUTE_KEY, PARTITION_COLUMN).agg(F.sort_array(F.collect_list("t")).alias("types")))
    sets = (days.join(tokens, [*ROUTE_KEY, PARTITION_COLUMN], "left")
            .withColumn("types", F.coalesce("types", F.array().cast("array<string>"))))
    previous = F.lag("types").over(Window.partitionBy(*ROUTE_KEY).orderBy(PARTITION_COLUMN))
    lagged = sets.withColumn("previous_types", previous)
    return (lagged.where(F.col("previous_types").isNotNull() & (F.col("previous_types") != F.col("types")))
            .select(*ROUTE_KEY, PARTITION_COLUMN, "previous_types", F.col("types").alias("current_types")))


# --- reference SQL ----------------------------------------------------------

_AIRPORT_COLS = ["airport_id", "name", "city", "country", "iata", "icao", "latitude", "longitude",
                 "altitude", "timezone", "dst", "tz_database_time_zone", "createdDate",
                 "modifiedDate", "processDate"]
_ORDER = ["modifiedDate", "processDate"] + [c for c in _AIRPORT_COLS
                                            if c not in ("airport_id", "modifiedDate", "processDate")]

CURRENT_AIRPORTS_SQL = (
    f"SELECT {', '.join(_AIRPORT_COLS)} FROM (SELECT *, row_number() OVER (PARTITION BY airport_id "
    f"ORDER BY {', '.join(c + ' DESC NULLS LAST' for c in _ORDER)}) AS rn FROM airports "
    f"WHERE airport_id IS NOT NULL) WHERE rn = 1")

_AIRLINE_COLS = ["airline_id", "name", "alias", "iata", "icao", "callsign", "country", "active",
                 "createdDate", "modifiedDate", "processDate"]
_AIRLINE_ORDER = ["modifiedDate", "processDate"] + [c for c in _AIRLINE_COLS
                                                    if c not in ("airline_id", "modifiedDate", "processDate")]

CURRENT_AIRLINES_SQL = (
    f"SELECT {', '.join(_AIRLINE_COLS)} FROM (SELECT *, row_number() OVER (PARTITION BY airline_id "
    f"ORDER BY {', '.join(c + ' DESC NULLS LAST' for c in _AIRLINE_ORDER)}) AS rn FROM airlines "
    f"WHERE airline_id IS NOT NULL) WHERE rn = 1")


def _route_equipment_changes_sql() -> str:
    from skyroute.operators import sqlref
    key = "airline, source_airport, destination_airport"
    return sqlref.with_silver("routes") + (
        f", days AS (SELECT DISTINCT {key}, processDate FROM silver_routes), "
        f"toks AS (SELECT {key}, processDate, list_sort(list(DISTINCT t)) AS types FROM "
        f"(SELECT {key}, processDate, unnest(string_split(equipment, '_')) AS t FROM silver_routes) "
        f"WHERE t NOT IN ('NA', '') GROUP BY ALL), "
        f"sets AS (SELECT d.airline, d.source_airport, d.destination_airport, d.processDate, "
        f"coalesce(toks.types, []::VARCHAR[]) AS types FROM days d LEFT JOIN toks USING ({key}, processDate)), "
        f"lagged AS (SELECT *, lag(types) OVER (PARTITION BY {key} ORDER BY processDate) AS prev FROM sets) "
        f"SELECT {key}, processDate, prev AS previous_types, types AS current_types FROM lagged "
        f"WHERE prev IS NOT NULL AND prev <> types")


ROUTE_EQUIPMENT_CHANGES_SQL = _route_equipment_changes_sql()


def _routes_as_loaded_sql() -> str:
    from skyroute.operators import sqlref
    newest = ", ".join(f"l.{c} DESC NULLS LAST" for c in _AIRLINE_ORDER)
    return sqlref.with_silver("routes", "airlines") + (
        f", loads AS (SELECT DISTINCT airline_id AS t, {sqlref.as_integer('airline_id')} AS v, processDate AS d FROM silver_routes), "
        f"best AS (SELECT t, d, l.* FROM loads JOIN silver_airlines l ON l.airline_id = v AND l.processDate <= d "
        f"QUALIFY row_number() OVER (PARTITION BY t, d ORDER BY {newest}) = 1) "
        "SELECT r.*, " + ", ".join(f"coalesce(b.{c}, 'NA') AS airline_{c}" for c in AS_LOADED)
        + " FROM silver_routes r LEFT JOIN best b ON r.airline_id = b.t AND r.processDate = b.d")


ROUTES_AS_LOADED_SQL = _routes_as_loaded_sql()
