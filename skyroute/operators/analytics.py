"""Network and fleet analytics over silver routes, airports, airlines and aircraft types.

Aggregates over resolved route legs first collapse the routes to distinct
end combinations (code and ID of both ends, plus any grouping key) with a row
count.  Only those combinations are resolved against airports, and the counts
weight the results, so the airport joins see the number of distinct routes
rather than the number of route rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyroute.functions.columns import as_integer, equipment_tokens, haversine_km, present
from skyroute.operators import sqlref
from skyroute.operators.resolution import ENDS, code_key, id_key, airport_lookup, resolve_both_ends
from skyroute.schemas import MISSING

END_COLUMNS = ["source_airport", "source_airport_id", "destination_airport", "destination_airport_id"]

_SRC_POS = {"_src_lat": "latitude", "_src_lon": "longitude", "_src_country": "country"}
_DST_POS = {"_dst_lat": "latitude", "_dst_lon": "longitude", "_dst_country": "country"}


def resolved_leg_counts(routes: DataFrame, airports: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Distinct (keys, both ends) combinations with their route-row count ``_n``,
    resolved to every matching (source airport, destination airport) pair,
    with ``_km`` (great-circle distance) and both airports' countries."""
    keys = keys or []
    combos = routes.groupBy(*keys, *END_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    legs = resolve_both_ends(combos, airports, _SRC_POS, _DST_POS)
    return legs.withColumn("_km", haversine_km("_src_lat", "_src_lon", "_dst_lat", "_dst_lon"))


def airline_route_distance(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Per airline code: resolved legs, their total and mean distance in km."""
    legs = resolved_leg_counts(routes, airports, ["airline"])
    has_km = F.col("_km").isNotNull()
    agg = legs.groupBy("airline").agg(
        F.sum("_n").cast("bigint").alias("resolved_rows"),
        F.coalesce(F.sum(F.when(has_km, F.col("_n") * F.col("_km"))), F.lit(0.0)).alias("total_km"),
        F.sum(F.when(has_km, F.col("_n"))).alias("_with_km"))
    return agg.select("airline", "resolved_rows", "total_km",
                      (F.col("total_km") / F.col("_with_km")).alias("mean_km"))


def country_pair_routes(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Resolved legs per (source airport country, destination airport country)."""
    legs = resolved_leg_counts(routes, airports)
    return (legs.groupBy(F.col("_src_country").alias("source_country"),
                         F.col("_dst_country").alias("destination_country"))
            .agg(F.sum("_n").cast("bigint").alias("routes")))


def domestic_route_share(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Per departure country: resolved legs, domestic ones, and their share."""
    legs = resolved_leg_counts(routes, airports)
    agg = legs.groupBy(F.col("_src_country").alias("country")).agg(
        F.sum("_n").cast("bigint").alias("routes"),
        F.coalesce(F.sum(F.when(F.col("_dst_country") == F.col("_src_country"), F.col("_n"))),
                   F.lit(0)).cast("bigint").alias("domestic"))
    return agg.withColumn("share", F.col("domestic") / F.col("routes"))


def country_totals(routes: DataFrame, airports: DataFrame, airlines: DataFrame) -> DataFrame:
    """Per country: airports, airlines and resolved departing legs, 0 where absent."""
    a = airports.groupBy("country").agg(F.count(F.lit(1)).alias("airports"))
    lines = airlines.groupBy("country").agg(F.count(F.lit(1)).alias("airlines"))
    legs = resolved_leg_counts(routes, airports)
    dep = legs.groupBy(F.col("_src_country").alias("country")).agg(F.sum("_n").alias("departures"))
    out = a.join(lines, "country", "full").join(dep, "country", "left")
    return out.select("country", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                   for c in ("airports", "airlines", "departures")])


def longest_routes(routes: DataFrame, airports: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` airport-code pairs with the longest resolved distance.

    Each pair's distance is the largest among its legs; ties go to the
    smaller codes.  ``orderBy().limit()`` plans as a per-partition top-k
    followed by one merge of k rows per partition.
    """
    legs = resolved_leg_counts(routes, airports).where(F.col("_km").isNotNull())
    pairs = legs.groupBy(F.col("source_airport").alias("Source_IATA"),
                         F.col("destination_airport").alias("Destination_IATA")).agg(
        F.max("_km").alias("Distance_in_km"))
    top = pairs.orderBy(F.col("Distance_in_km").desc(), "Source_IATA", "Destination_IATA").limit(k)
    order = Window.orderBy(F.col("Distance_in_km").desc(), "Source_IATA", "Destination_IATA")
    return top.select(F.row_number().over(order).alias("rank"),
                      "Source_IATA", "Destination_IATA", "Distance_in_km")


def approx_route_distance_quantiles(distances: DataFrame, probabilities=(0.5, 0.9, 0.99),
                                    accuracy: int = 10_000) -> DataFrame:
    """Approximate distance quantiles (rank error about 1/accuracy) of route legs.

    ``distances`` is the route distance report; NULL distances are left out.
    """
    probs = list(probabilities)
    agg = distances.where(F.col("Distance_in_km").isNotNull()).agg(
        F.percentile_approx("Distance_in_km", probs, accuracy).alias("_q"))
    return agg.select(F.explode(F.arrays_zip(
        F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("_q").alias("distance_km"))).alias("z")
    ).select(F.col("z.p").alias("p"), F.col("z.distance_km").alias("distance_km"))


def aircraft_type_usage(routes: DataFrame, airplanes: DataFrame) -> DataFrame:
    """Per aircraft code flown: route rows using it and the type names carrying it."""
    per_value = routes.groupBy("equipment").agg(F.count(F.lit(1)).alias("_n"))
    usage = (per_value
             .select(F.explode(equipment_tokens("equipment", drop_missing=True, drop_empty=True))
                     .alias("equipment_code"), "_n")
             .groupBy("equipment_code").agg(F.sum("_n").cast("bigint").alias("route_rows")))
    names = (airplanes.select(F.col("iata_code").alias("equipment_code"), "name").distinct()
             .groupBy("equipment_code").agg(F.sort_array(F.collect_list("name")).alias("type_names")))
    out = usage.join(names, "equipment_code", "left")
    return out.select("equipment_code", "route_rows",
                      F.coalesce("type_names", F.array().cast("array<string>")).alias("type_names"))


def _present_ends(routes: DataFrame, *extra: str) -> DataFrame:
    """One row per present route end: ``code`` plus the ``extra`` columns."""
    ends = F.array(F.when(present("source_airport"), F.col("source_airport")),
                   F.when(present("destination_airport"), F.col("destination_airport")))
    return (routes.select(*extra, F.explode(ends).alias("code"))
            .where(F.col("code").isNotNull()))


def airline_hub_airports(routes: DataFrame) -> DataFrame:
    """Per airline code: the airport code with most departures plus arrivals."""
    counts = _present_ends(routes, "airline").groupBy("airline", "code").agg(
        F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("airline").agg(
        F.min_by(F.struct("code", "n"), F.struct((-F.col("n")).alias("k"), F.col("code"))).alias("b"))
    return best.select("airline", F.col("b.code").alias("hub_airport"),
                       F.col("b.n").alias("contributions"))


def shared_airline_codes(routes: DataFrame) -> DataFrame:
    """Airline codes carrying two or more distinct numeric airline IDs."""
    ids = (routes.select("airline", as_integer("airline_id").alias("v"))
           .where(F.col("v").isNotNull()).distinct())
    grouped = ids.groupBy("airline").agg(F.sort_array(F.collect_list("v")).alias("airline_ids"),
                                         F.count(F.lit(1)).alias("n_ids"))
    return grouped.where(F.col("n_ids") >= 2)


def routes_per_airline(routes: DataFrame) -> DataFrame:
    """Per airline code: route rows, distinct airport pairs and share of all rows."""
    pairs = routes.groupBy("airline", "source_airport", "destination_airport").agg(
        F.count(F.lit(1)).alias("_n"))
    per = pairs.groupBy("airline").agg(F.sum("_n").cast("bigint").alias("route_rows"),
                                       F.count(F.lit(1)).alias("distinct_pairs"))
    total = per.agg(F.sum("route_rows")).scalar()
    return per.withColumn("share", F.col("route_rows") / total)


def codeshare_share(routes: DataFrame) -> DataFrame:
    """Per airline code: route rows, rows flagged codeshare ('Y' exactly), and their share."""
    return (routes.groupBy("airline").agg(
        F.count(F.lit(1)).alias("route_rows"),
        F.count_if(F.col("codeshare") == "Y").alias("codeshare_rows"))
        .withColumn("share", F.col("codeshare_rows") / F.col("route_rows")))


def _edge_rows(routes: DataFrame) -> DataFrame:
    return routes.where(present("source_airport") & present("destination_airport")
                        & (F.col("source_airport") != F.col("destination_airport")))


def airline_network_overlap(routes: DataFrame) -> DataFrame:
    """Per two airline codes that share airport pairs (either direction): the size of both networks,
    the pairs in common, and their share of the smaller network.

    Airport pairs flown by the same airlines are counted together first, so a
    busy market costs one row however many pairs of airports look like it.
    """
    ends = ("source_airport", "destination_airport")
    flown = (_edge_rows(routes).where(F.col("airline") != MISSING)
             .select("airline", F.least(*ends).alias("end_a"), F.greatest(*ends).alias("end_b")).distinct())
    sizes = flown.groupBy("airline").agg(F.count(F.lit(1)).alias("pairs"))
    markets = (flown.groupBy("end_a", "end_b").agg(F.sort_array(F.collect_list("airline")).alias("airlines"))
               .where(F.size("airlines") > 1).groupBy("airlines").agg(F.count(F.lit(1)).alias("pairs")))
    shared = (markets.select("pairs", "airlines", F.posexplode("airlines").alias("place", "airline_a"))
              .select("pairs", "airline_a", F.explode(F.slice("airlines", F.col("place") + 2, F.size("airlines"))).alias("airline_b"))
              .groupBy("airline_a", "airline_b").agg(F.sum("pairs").alias("shared_pairs")))
    return (shared.join(sizes.toDF("airline_a", "pairs_a"), "airline_a").join(sizes.toDF("airline_b", "pairs_b"), "airline_b")
            .select("airline_a", "airline_b", "pairs_a", "pairs_b", "shared_pairs",
                    (F.col("shared_pairs") / F.least("pairs_a", "pairs_b")).alias("overlap")))


def airport_connectivity(routes: DataFrame) -> DataFrame:
    """Per airport code: distinct destinations, distinct origins, distinct airlines."""
    triples = routes.select("source_airport", "destination_airport", "airline").distinct()
    edges = _edge_rows(triples).select(F.col("source_airport").alias("src"),
                                       F.col("destination_airport").alias("dst")).distinct()
    out_deg = edges.groupBy(F.col("src").alias("airport")).agg(F.count(F.lit(1)).alias("destinations"))
    in_deg = edges.groupBy(F.col("dst").alias("airport")).agg(F.count(F.lit(1)).alias("origins"))
    lines = (_present_ends(triples, "airline").select(F.col("code").alias("airport"), "airline")
             .distinct().groupBy("airport").agg(F.count(F.lit(1)).alias("airlines")))
    out = lines.join(out_deg, "airport", "left").join(in_deg, "airport", "left")
    return out.select("airport",
                      F.coalesce("destinations", F.lit(0)).cast("bigint").alias("destinations"),
                      F.coalesce("origins", F.lit(0)).cast("bigint").alias("origins"),
                      F.col("airlines").cast("bigint").alias("airlines"))


HLL_LG_K = 14


def _hll_count(c) -> F.Column:
    # prefixed so that the empty string is counted like any other value
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("v"), c), HLL_LG_K)).cast("double")


def approx_distinct_destinations(routes: DataFrame) -> DataFrame:
    """Per departure code with an out-edge: estimated distinct destination codes.

    Mergeable HLL sketches are built map-side, so a hub holding a large share
    of the rows only ships one sketch per partition.
    """
    return (_edge_rows(routes).groupBy(F.col("source_airport").alias("airport"))
            .agg(_hll_count(F.col("destination_airport")).alias("est_destinations")))


def approx_aircraft_types_per_route(routes: DataFrame) -> DataFrame:
    """Per directed route group: estimated distinct equipment tokens ('NA', '' included)."""
    tokens = routes.select(*END_COLUMNS, F.explode(equipment_tokens("equipment")).alias("token"))
    return (tokens.groupBy(*END_COLUMNS).agg(_hll_count(F.col("token")).alias("est_num_of_airplanes"))
            .select("source_airport_id", "source_airport", "destination_airport_id",
                    "destination_airport", "est_num_of_airplanes"))


def end_resolution_flags(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Distinct end combinations of ``routes`` with ``source_ok``/``destination_ok``
    telling whether each end matches at least one airport row."""
    combos = routes.select(*END_COLUMNS).distinct()
    keys = airport_lookup(airports, {}).select("_key").distinct()
    out = combos
    for end, (code_col, id_col) in ENDS.items():
        exploded = (combos.select(*END_COLUMNS, F.explode(F.array(
            code_key(F.col(code_col)), id_key(as_integer(F.col(id_col))))).alias("_key"))
            .where(F.col("_key").isNotNull()))
        matched = (exploded.join(keys, "_key").select(*END_COLUMNS).distinct()
                   .withColumn(f"{end}_ok", F.lit(True)))
        out = out.join(matched, END_COLUMNS, "left")
    return out.select(*END_COLUMNS, *[F.coalesce(f"{e}_ok", F.lit(False)).alias(f"{e}_ok") for e in ENDS])


def unresolved_routes(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Route rows with at least one end matching no airport, and which end."""
    flags = end_resolution_flags(routes, airports).where(~(F.col("source_ok") & F.col("destination_ok")))
    flags = flags.select(
        *END_COLUMNS, F.when(~F.col("source_ok") & ~F.col("destination_ok"), "both")
        .when(~F.col("source_ok"), "source").otherwise("destination").alias("unresolved_end"))
    return routes.join(flags, END_COLUMNS).select(*routes.columns, "unresolved_end")


def ambiguous_route_ends(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Route ends whose code and ID name different airports.

    The end is ambiguous when some airport carries its code, its ID names an
    existing airport, and no airport with the code has that ID.  Airports without
    an ID carry codes too; they add nothing to ``code_airport_ids``.  Decided once
    per distinct (code, ID) pair, then joined back to the route ends.
    """
    ends = routes.select("airline", F.explode(F.array(
        F.struct(F.lit("source").alias("end"), F.col("source_airport").alias("airport_code"),
                 F.col("source_airport_id").alias("airport_id")),
        F.struct(F.lit("destination").alias("end"), F.col("destination_airport").alias("airport_code"),
                 F.col("destination_airport_id").alias("airport_id")))).alias("e")
    ).select("airline", "e.end", "e.airport_code", "e.airport_id")
    code_ids = (airports.where(present("iata"))
                .groupBy(F.col("iata").alias("airport_code"))
                .agg(F.sort_array(F.collect_set("airport_id")).alias("code_airport_ids")))
    known = airports.select(F.col("airport_id").alias("_id")).where(F.col("_id").isNotNull()).distinct()
    pairs = ends.select("airport_code", "airport_id").distinct().where(present("airport_code"))
    ambiguous = (pairs.join(code_ids, "airport_code")
                 .join(known, as_integer(F.col("airport_id")) == F.col("_id"))
                 .where(~F.array_contains("code_airport_ids", F.col("_id")))
                 .select("airport_code", "airport_id", "code_airport_ids"))
    return ends.join(ambiguous, ["airport_code", "airport_id"]).select("airline", "end", "airport_code", "airport_id", "code_airport_ids")


# --- reference SQL ----------------------------------------------------------

_P = sqlref.present
_KM = sqlref.haversine("s.latitude", "s.longitude", "d.latitude", "d.longitude")
_W = sqlref.with_silver

AIRLINE_ROUTE_DISTANCE_SQL = _W("routes", "airports") + (
    "SELECT airline, count(*)::BIGINT AS resolved_rows, coalesce(sum(km), 0.0) AS total_km, "
    "CASE WHEN count(km) > 0 THEN sum(km) / count(km) END AS mean_km FROM ("
    + sqlref.resolved_legs(f"r.airline, {_KM} AS km") + ") GROUP BY airline")

COUNTRY_PAIR_ROUTES_SQL = _W("routes", "airports") + (
    "SELECT sc AS source_country, dc AS destination_country, count(*)::BIGINT AS routes FROM ("
    + sqlref.resolved_legs("s.country AS sc, d.country AS dc") + ") GROUP BY ALL")

DOMESTIC_ROUTE_SHARE_SQL = _W("routes", "airports") + (
    "SELECT sc AS country, count(*)::BIGINT AS routes, "
    "count(*) FILTER (WHERE dc = sc)::BIGINT AS domestic, "
    "(count(*) FILTER (WHERE dc = sc)) / count(*) AS share FROM ("
    + sqlref.resolved_legs("s.country AS sc, d.country AS dc") + ") GROUP BY sc")

COUNTRY_TOTALS_SQL = _W("routes", "airports", "airlines") + (
    ", a AS (SELECT country, count(*) AS n FROM silver_airports GROUP BY country), "
    "l AS (SELECT country, count(*) AS n FROM silver_airlines GROUP BY country), "
    "dep AS (SELECT sc AS country, count(*) AS n FROM ("
    + sqlref.resolved_legs("s.country AS sc") + ") GROUP BY sc) "
    "SELECT coalesce(a.country, l.country) AS country, coalesce(a.n, 0)::BIGINT AS airports, "
    "coalesce(l.n, 0)::BIGINT AS airlines, coalesce(dep.n, 0)::BIGINT AS departures "
    "FROM a FULL OUTER JOIN l ON a.country = l.country "
    "LEFT JOIN dep ON dep.country = coalesce(a.country, l.country)")

LONGEST_ROUTES_SQL = _W("routes", "airports") + (
    ", pairs AS (SELECT Source_IATA, Destination_IATA, max(km) AS Distance_in_km FROM ("
    + sqlref.resolved_legs(f"r.source_airport AS Source_IATA, r.destination_airport AS Destination_IATA, "
                           f"{_KM} AS km")
    + ") WHERE km IS NOT NULL GROUP BY ALL) "
    "SELECT * FROM (SELECT row_number() OVER (ORDER BY Distance_in_km DESC, Source_IATA, "
    "Destination_IATA)::INT AS rank, Source_IATA, Destination_IATA, Distance_in_km FROM pairs) "
    "WHERE rank <= 10")

AIRCRAFT_TYPE_USAGE_SQL = _W("routes", "airplanes") + (
    ", toks AS (SELECT rid, unnest(string_split(equipment, '_')) AS tok FROM "
    "(SELECT row_number() OVER () AS rid, equipment FROM silver_routes)), "
    "usage AS (SELECT tok, count(DISTINCT rid) AS n FROM toks WHERE tok NOT IN ('NA', '') GROUP BY tok), "
    "names AS (SELECT iata_code, list_sort(list(DISTINCT name)) AS l FROM silver_airplanes GROUP BY iata_code) "
    "SELECT usage.tok AS equipment_code, usage.n::BIGINT AS route_rows, "
    "coalesce(names.l, []::VARCHAR[]) AS type_names FROM usage LEFT JOIN names ON names.iata_code = usage.tok")

_PRESENT_ENDS = (f"(SELECT airline, source_airport AS code FROM silver_routes WHERE {_P('source_airport')} "
                 f"UNION ALL SELECT airline, destination_airport FROM silver_routes "
                 f"WHERE {_P('destination_airport')})")

AIRLINE_HUB_AIRPORTS_SQL = _W("routes") + (
    f", c AS (SELECT airline, code, count(*) AS n FROM {_PRESENT_ENDS} GROUP BY airline, code) "
    "SELECT airline, code AS hub_airport, n::BIGINT AS contributions FROM (SELECT *, row_number() "
    "OVER (PARTITION BY airline ORDER BY n DESC, code) AS rn FROM c) WHERE rn = 1")

SHARED_AIRLINE_CODES_SQL = _W("routes") + (
    "SELECT airline, list_sort(list(DISTINCT v)) AS airline_ids, count(DISTINCT v)::BIGINT AS n_ids FROM "
    f"(SELECT airline, {sqlref.as_integer('airline_id')} AS v FROM silver_routes) WHERE v IS NOT NULL "
    "GROUP BY airline HAVING count(DISTINCT v) >= 2")

ROUTES_PER_AIRLINE_SQL = _W("routes") + (
    ", p AS (SELECT airline, source_airport, destination_airport, count(*) AS n FROM silver_routes "
    "GROUP BY ALL) SELECT airline, sum(n)::BIGINT AS route_rows, count(*)::BIGINT AS distinct_pairs, "
    "sum(n) / (SELECT count(*) FROM silver_routes) AS share FROM p GROUP BY airline")

AIRLINE_NETWORK_OVERLAP_SQL = _W("routes") + (
    ", f AS (SELECT DISTINCT airline, least(source_airport, destination_airport) AS a, "
    "greatest(source_airport, destination_airport) AS b FROM silver_routes "
    f"WHERE {_P('source_airport')} AND {_P('destination_airport')} AND source_airport <> destination_airport "
    "AND airline <> 'NA'), n AS (SELECT airline, count(*) AS pairs FROM f GROUP BY airline), "
    "s AS (SELECT x.airline AS airline_a, y.airline AS airline_b, count(*) AS shared_pairs FROM f x "
    "JOIN f y ON x.a = y.a AND x.b = y.b AND x.airline < y.airline GROUP BY ALL) "
    "SELECT airline_a, airline_b, p.pairs::BIGINT AS pairs_a, q.pairs::BIGINT AS pairs_b, "
    "shared_pairs::BIGINT AS shared_pairs, shared_pairs / least(p.pairs, q.pairs) AS overlap "
    "FROM s JOIN n p ON p.airline = airline_a JOIN n q ON q.airline = airline_b")

AIRPORT_CONNECTIVITY_SQL = _W("routes") + (
    f", e AS (SELECT DISTINCT source_airport AS s, destination_airport AS d FROM silver_routes "
    f"WHERE {_P('source_airport')} AND {_P('destination_airport')} AND source_airport <> destination_airport), "
    f"n AS (SELECT code, count(DISTINCT airline) AS a FROM {_PRESENT_ENDS} GROUP BY code), "
    "o AS (SELECT s, count(*) AS c FROM e GROUP BY s), i AS (SELECT d, count(*) AS c FROM e GROUP BY d) "
    "SELECT n.code AS airport, coalesce(o.c, 0)::BIGINT AS destinations, coalesce(i.c, 0)::BIGINT AS origins, "
    "n.a::BIGINT AS airlines FROM n LEFT JOIN o ON o.s = n.code LEFT JOIN i ON i.d = n.code")

UNRESOLVED_ROUTES_SQL = _W("routes", "airports") + (
    "SELECT * EXCLUDE (src_ok, dst_ok), CASE WHEN NOT src_ok AND NOT dst_ok THEN 'both' "
    "WHEN NOT src_ok THEN 'source' ELSE 'destination' END AS unresolved_end FROM ("
    "SELECT r.*, EXISTS (SELECT 1 FROM silver_airports a WHERE "
    + sqlref.end_match("r", "a", "source_airport", "source_airport_id") + ") AS src_ok, "
    "EXISTS (SELECT 1 FROM silver_airports a WHERE "
    + sqlref.end_match("r", "a", "destination_airport", "destination_airport_id") + ") AS dst_ok "
    "FROM silver_routes r) WHERE NOT (src_ok AND dst_ok)")

AMBIGUOUS_ROUTE_ENDS_SQL = _W("routes", "airports") + (
    ", ends AS (SELECT airline, 'source' AS \"end\", source_airport AS airport_code, "
    "source_airport_id AS airport_id FROM silver_routes UNION ALL SELECT airline, 'destination', "
    "destination_airport, destination_airport_id FROM silver_routes), "
    f"c AS (SELECT iata, coalesce(list_sort(list(DISTINCT airport_id) FILTER (WHERE airport_id IS NOT NULL)), []) AS ids "
    f"FROM silver_airports WHERE {_P('iata')} GROUP BY iata) "
    "SELECT e.airline, e.\"end\", e.airport_code, e.airport_id, c.ids AS code_airport_ids "
    f"FROM ends e JOIN c ON {_P('e.airport_code')} AND e.airport_code = c.iata "
    f"WHERE {sqlref.as_integer('e.airport_id')} IN (SELECT airport_id FROM silver_airports) "
    f"AND NOT list_contains(c.ids, {sqlref.as_integer('e.airport_id')})")

CODESHARE_SHARE_SQL = _W("routes") + (
    "SELECT airline, count(*)::BIGINT AS route_rows, count(*) FILTER (WHERE codeshare = 'Y')::BIGINT "
    "AS codeshare_rows, (count(*) FILTER (WHERE codeshare = 'Y')) / count(*) AS share "
    "FROM silver_routes GROUP BY airline")
