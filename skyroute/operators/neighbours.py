"""Nearest neighbours on the globe, found in a grid of growing cells.

Places become points on a sphere of radius 1, so the date line and the poles need no
special treatment.  A place meets only the places in its own and the 26 cells around
it; these hold everything within one cell's width.  Where enough neighbours lie
closer than that, they are the nearest; the other places try again with cells twice
as wide.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyroute.functions.columns import EARTH_RADIUS_KM, haversine_km
from skyroute.operators import sqlref
from skyroute.session import work_dir

#: The first cells are so narrow that none holds more places.
CROWD = 64
#: Cells get no narrower than a few metres.
NARROWEST = 20
#: Rounding must not let a neighbour just beyond the cells count as certain.
CERTAIN = 1 - 1e-9


def _cell(level: int) -> list[Column]:
    """Cell of a point in a grid of 2 ** -level width."""
    return [F.floor((F.col(axis) + 1) * 2.0 ** level) for axis in ("x", "y", "z")]


def _finest_level(places: DataFrame) -> int:
    """The widest cells of which none is crowded, by counting only cells that still are at each width."""
    crowded, level = places.select("x", "y", "z"), 0
    while level < NARROWEST:
        counts = crowded.groupBy(*[c.alias(f"c{i}") for i, c in enumerate(_cell(level))]).count()
        if (counts.agg(F.max("count")).first()[0] or 0) <= CROWD:
            break
        level += 1
    return level


def nearest_neighbours(points: DataFrame, k: int, key: str, latitude: str = "latitude", longitude: str = "longitude") -> DataFrame:
    """For every point its ``k`` nearest others: key, rank, neighbour, distance_km.

    ``key`` is a unique number; coordinates are degrees, none NULL.  Equal distances rank by
    the smaller key; with fewer than ``k`` other points all are listed.
    """
    path = work_dir(points.sparkSession, "neighbours")
    spark = points.sparkSession
    at = points.select(F.col(key).alias("key"), F.col(latitude).alias("lat"), F.col(longitude).alias("lon"))
    # of points at one place, only the first k + 1 can be anyone's neighbours
    first = F.row_number().over(Window.partitionBy("lat", "lon").orderBy("key"))
    phi, lam = F.radians("lat"), F.radians("lon")
    (at.withColumn("n", first).where(F.col("n") <= k + 1).groupBy("lat", "lon").agg(F.collect_list("key").alias("keys"))
     .select("*", (F.cos(phi) * F.cos(lam)).alias("x"), (F.cos(phi) * F.sin(lam)).alias("y"), F.sin(phi).alias("z"))
     .write.parquet(f"{path}/places"))
    places = spark.read.parquet(f"{path}/places")
    found, searching, level = [], places.select("lat", "lon", "x", "y", "z"), _finest_level(places)
    while True:
        cells = [c.alias(f"c{i}") for i, c in enumerate(_cell(level))]
        around = searching.select("lat", "lon", *cells)
        for i in range(3):
            around = around.withColumn(f"c{i}", F.explode(F.array(*[F.col(f"c{i}") + step for step in (-1, 0, 1)])))
        others = places.select(*cells, F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), "keys")
        near = (around.join(others, ["c0", "c1", "c2"])
                .select("lat", "lon", haversine_km("lat", "lon", "lat2", "lon2").alias("km"), F.explode("keys").alias("neighbour")))
        rank = F.row_number().over(Window.partitionBy("lat", "lon").orderBy("km", "neighbour"))
        nearest = (near.withColumn("n", rank).where(F.col("n") <= k + 1).groupBy("lat", "lon")
                   .agg(F.sort_array(F.collect_list(F.struct("km", "neighbour"))).alias("nearest")))
        chord = 2 * F.sin(F.element_at("nearest", -1)["km"] / (2 * EARTH_RADIUS_KM))
        certain = F.lit(True) if level <= 0 else (F.size("nearest") > k) & (chord < CERTAIN * 2.0 ** -level)
        nearest.withColumn("certain", certain).write.parquet(f"{path}/level={level}")
        turn = spark.read.parquet(f"{path}/level={level}")
        found.append(turn.where("certain").select("lat", "lon", "nearest"))
        if level <= 0 or turn.where("not certain").isEmpty():
            break
        searching = places.join(turn.where("not certain"), ["lat", "lon"]).select("lat", "lon", "x", "y", "z")
        level -= 1
    lists = at.join(reduce(DataFrame.unionByName, found), ["lat", "lon"])
    others = F.slice(F.filter("nearest", lambda n: n["neighbour"] != F.col("key")), 1, k)
    return lists.select("key", F.posexplode(others).alias("at", "to")).select(
        F.col("key").alias(key), (F.col("at") + 1).alias("rank"), F.col("to.neighbour").alias("neighbour"), F.col("to.km").alias("distance_km"))


def alternate_airports(airports: DataFrame, k: int = 3) -> DataFrame:
    """The nearest other airports of every airport with an ID and valid coordinates."""
    placed = airports.where(F.col("airport_id").isNotNull() & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    return nearest_neighbours(placed, k, "airport_id").withColumnRenamed("neighbour", "alternate_id")


# --- reference SQL ----------------------------------------------------------

def _alternate_airports_sql() -> str:
    from skyroute.operators.history import CURRENT_AIRPORTS_SQL
    distance = sqlref.haversine("a.latitude", "a.longitude", "b.latitude", "b.longitude")
    return (f"WITH airports AS (FROM ({CURRENT_AIRPORTS_SQL})), " + sqlref.silver_cte("airports")
            + ", placed AS (SELECT * FROM silver_airports WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180), "
            f"pairs AS (SELECT a.airport_id, b.airport_id AS alternate_id, {distance} AS distance_km FROM placed a JOIN placed b "
            "ON a.airport_id <> b.airport_id) "
            "SELECT airport_id, (row_number() OVER (PARTITION BY airport_id ORDER BY distance_km, alternate_id))::INT AS rank, "
            "alternate_id, distance_km FROM pairs QUALIFY rank <= 3")


ALTERNATE_AIRPORTS_SQL = _alternate_airports_sql()
