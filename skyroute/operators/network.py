"""Graph measures over the route network.

Nodes are the present airport codes found at either end of a silver route;
each route with two present, different ends is a directed edge.  The edge
list is deduplicated first (one row per airport pair), so every iteration
works on the network, not on the route rows.

The algorithms are iterative DataFrame jobs.  Each round is a join of the
current state with the edges and an aggregation per node; the state is cut
from its lineage with a reliable ``checkpoint()`` (written under the
session's ``spark.checkpoint.dir``), so plans stay small and a lost executor
only recomputes the current round.  Rounds stop on a convergence test that
reads a single count or maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroute.functions.columns import present
from skyroute.operators import components
from skyroute.operators.analytics import airline_hub_airports
from skyroute.session import checkpoint_root, work_dir


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def network_nodes(routes: DataFrame) -> DataFrame:
    """Distinct present codes at either end: column ``airport``."""
    ends = F.array(F.when(present("source_airport"), F.col("source_airport")),
                   F.when(present("destination_airport"), F.col("destination_airport")))
    return (routes.select(F.explode(ends).alias("airport"))
            .where(F.col("airport").isNotNull()).distinct())


def network_edges(routes: DataFrame) -> DataFrame:
    """Distinct directed edges ``src -> dst`` between present, different codes."""
    return (routes.where(present("source_airport") & present("destination_airport")
                         & (F.col("source_airport") != F.col("destination_airport")))
            .select(F.col("source_airport").alias("src"), F.col("destination_airport").alias("dst"))
            .distinct())


def reachability(nodes: DataFrame, edges: DataFrame, origin: str) -> DataFrame:
    """Breadth-first search: fewest edges from ``origin`` to each reachable node.

    Each round expands only the newest frontier and drops nodes already
    reached (anti-join), so the work per round is bounded by the frontier's
    out-edges.
    """
    edges = _checkpoint(edges)
    frontier = _checkpoint(nodes.where(F.col("airport") == origin)
                           .select("airport", F.lit(0).alias("hops")))
    reached = frontier
    hops = 0
    while not frontier.isEmpty():
        hops += 1
        step = (frontier.join(edges, frontier["airport"] == edges["src"])
                .select(F.col("dst").alias("airport")).distinct()
                .join(reached, "airport", "left_anti")
                .select("airport", F.lit(hops).alias("hops")))
        frontier = _checkpoint(step)
        reached = reached.unionByName(frontier)
    return reached


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Undirected components, labelled by their smallest code (code-point order)."""
    places = components.connected_components(edges).withColumnRenamed("node", "airport")
    placed = _checkpoint(nodes.join(places, "airport", "left")
                         .select("airport", F.coalesce("component", "airport").alias("place")))
    smallest = placed.groupBy("place").agg(F.min("airport").alias("component"))
    return placed.join(smallest, "place").select("airport", "component")


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85,
             tolerance: float = 1e-6, check_every: int = 5,
             max_rounds: int = 500) -> DataFrame:
    """PageRank with uniform teleport and dangling mass spread over all nodes.

    rank(v) = (1 - d)/N + d * (sum of rank(u)/outdeg(u) over edges u -> v
    + dangling mass / N).  Each round turns the state into messages - one
    per edge, plus one per dangling node addressed to every node - sums them
    per target, and checkpoints the new state.  The dangling total is a
    one-row aggregate joined back on a constant key (a broadcast of one
    row).  Every ``check_every`` rounds the largest relative change is read;
    rounds stop once it is below ``tolerance``.  Ranks that have not settled
    after ``max_rounds`` are an error.
    """
    spark = nodes.sparkSession
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "airport string, rank double")
    out_deg = edges.groupBy(F.col("src").alias("airport")).agg(F.count(F.lit(1)).alias("_deg"))
    links = _checkpoint(edges.join(out_deg.withColumnRenamed("airport", "src"), "src")
                        .select("src", "dst", "_deg"))
    teleport = (1.0 - damping) / n
    state = _checkpoint(nodes.join(out_deg, "airport", "left")
                        .select("airport", F.coalesce("_deg", F.lit(0)).alias("_deg"),
                                F.lit(1.0 / n).alias("rank")))
    for done in range(1, max_rounds + 1):
        senders = state.select(F.col("airport").alias("src"), "rank")
        inflow = (links.join(senders, "src")
                  .groupBy(F.col("dst").alias("airport"))
                  .agg(F.sum(F.col("rank") / F.col("_deg")).alias("_in")))
        dangling = (state.where(F.col("_deg") == 0)
                    .agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("_dangling"))
                    .withColumn("_one", F.lit(1)))
        new_state = _checkpoint(
            state.select("airport", "_deg", F.lit(1).alias("_one"))
            .join(inflow, "airport", "left").join(F.broadcast(dangling), "_one")
            .select("airport", "_deg", (F.lit(teleport) + F.lit(damping) * (
                F.coalesce("_in", F.lit(0.0)) + F.col("_dangling") / n)).alias("rank")))
        if done % check_every == 0:
            change = (new_state.join(state.select("airport", F.col("rank").alias("_old")), "airport")
                      .agg(F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("rank")).alias("c"))
                      .first()["c"])
            if change is not None and change < tolerance:
                return new_state.select("airport", "rank")
        state = new_state
    raise RuntimeError(f"ranks still change by more than {tolerance} after {max_rounds} rounds")


def shortest_paths(weighted_edges: DataFrame, origin: str) -> DataFrame:
    """Single-source shortest paths by total weight, ties on fewest edges.

    ``weighted_edges`` has ``src``, ``dst`` and a non-negative ``w``.
    Frontier-based Bellman-Ford: each round relaxes only the out-edges of
    nodes whose (km, hops) improved in the previous round, and keeps the
    lexicographically smallest (km, hops) per node.
    """
    spark = weighted_edges.sparkSession
    edges = _checkpoint(weighted_edges)
    best = _checkpoint(
        edges.select(F.col("src").alias("airport")).unionByName(edges.select(F.col("dst").alias("airport")))
        .where(F.col("airport") == origin).distinct()
        .select("airport", F.lit(0.0).alias("km"), F.lit(0).alias("hops")))
    if best.isEmpty():
        return spark.createDataFrame([], "airport string, km double, hops int")
    frontier = best
    while not frontier.isEmpty():
        offers = (frontier.join(edges, frontier["airport"] == edges["src"])
                  .select(F.col("dst").alias("airport"),
                          F.struct((F.col("km") + F.col("w")).alias("km"),
                                   (F.col("hops") + 1).alias("hops")).alias("o"))
                  .groupBy("airport").agg(F.min("o").alias("o")))
        current = best.select("airport", F.struct("km", "hops").alias("c"))
        improved = (offers.join(current, "airport", "left")
                    .where(F.col("c").isNull() | (F.col("o") < F.col("c")))
                    .select("airport", F.col("o.km").alias("km"), F.col("o.hops").alias("hops")))
        frontier = _checkpoint(improved)
        best = _checkpoint(best.join(frontier.select("airport"), "airport", "left_anti")
                           .unionByName(frontier))
    return best


def network_graph(routes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes and edges from one pass over the routes.

    The distinct (source, destination) code pairs are computed once
    (map-side partial aggregation, then a shuffle of the pairs only) and
    checkpointed; nodes and edges are both read from them.
    """
    pairs = _checkpoint(routes.select("source_airport", "destination_airport").distinct())
    return network_nodes(pairs), network_edges(pairs)


def airport_reachability(routes: DataFrame, origin: str = "QHB") -> DataFrame:
    """Fewest flights from ``origin`` to every reachable airport code."""
    return reachability(*network_graph(routes), origin)


def route_network_components(routes: DataFrame) -> DataFrame:
    """Connected groups of airport codes, ignoring direction."""
    return connected_components(*network_graph(routes))


def hub_closure_impact(routes: DataFrame) -> DataFrame:
    """Per airline: its busiest airport, and into how many groups its network falls before and after that one closes.

    Directions don't matter.  A code that nothing links is a group of its own.  Only the
    networks without their hubs are parted: an open hub joins all groups that it has a link to.
    Airport codes of an airline are numbered first, so that links are pairs of numbers.
    """
    spark, folder = routes.sparkSession, work_dir(routes.sparkSession, "hub-closure")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    flown = stored(routes.select("airline", "source_airport", "destination_airport"), "flown")
    hubs = stored(airline_hub_airports(flown).where("airline is not null").select("airline", "hub_airport"), "hubs")
    ends = [F.when(present(c), F.col(c)) for c in ("source_airport", "destination_airport")]
    links = stored(flown.select("airline", F.least(*ends).alias("a"), F.greatest(*ends).alias("b")).where("a is not null").distinct()
                   .join(hubs, "airline"), "links")
    at_hub = (F.col("a") == F.col("hub_airport")) | (F.col("b") == F.col("hub_airport"))
    codes = stored(links.select("airline", "hub_airport", at_hub.alias("at_hub"), F.explode(F.array("a", "b")).alias("code"))
                   .where("code <> hub_airport").groupBy("airline", "code").agg(F.bool_or("at_hub").alias("at_hub"))
                   .withColumn("node", F.monotonically_increasing_id()), "codes")
    edges = (links.where(~at_hub & (F.col("a") != F.col("b"))).select("airline", "a", "b")
             .join(codes.select("airline", F.col("code").alias("a"), F.col("node").alias("src")), ["airline", "a"])
             .join(codes.select("airline", F.col("code").alias("b"), F.col("node").alias("dst")), ["airline", "b"]).select("src", "dst"))
    groups = (codes.join(components.connected_components(edges), "node", "left")
              .groupBy("airline", F.coalesce("component", "node").alias("group")).agg(F.count(F.lit(1)).alias("codes"), F.bool_or("at_hub").alias("at_hub")))
    impact = groups.groupBy("airline").agg(F.sum("codes").alias("others"), F.count_if(~F.col("at_hub")).alias("apart"),
                                           F.count(F.lit(1)).alias("after"), F.max("codes").alias("largest"))
    number = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return hubs.join(impact, "airline", "left").select(
        "airline", "hub_airport", (number("others") + 1).alias("airports"), (number("apart") + 1).alias("groups_before"),
        number("after").alias("groups_after"), number("largest").alias("largest_after"))


def airport_rank(routes: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of airport codes over the directed route graph."""
    return pagerank(*network_graph(routes), damping)


def weighted_code_edges(distances: DataFrame, src: str = "Source_IATA", dst: str = "Destination_IATA",
                        km: str = "Distance_in_km") -> DataFrame:
    """Directed edges between different route codes, weighted by their smallest known distance."""
    return (distances.where(F.col(km).isNotNull() & (F.col(src) != F.col(dst)))
            .groupBy(F.col(src).alias("src"), F.col(dst).alias("dst"))
            .agg(F.min(km).alias("w")))


def airport_shortest_km(distances: DataFrame, origin: str = "QHB") -> DataFrame:
    """Shortest great-circle total from ``origin`` over resolved route legs.

    ``distances`` holds resolved legs (the route distance report, or its
    distinct end combinations); each (Source_IATA, Destination_IATA) pair
    with a known distance and different codes is an edge weighted by its
    smallest distance.
    """
    return shortest_paths(weighted_code_edges(distances), origin)


# --- reference SQL ----------------------------------------------------------

def _graph_ctes() -> str:
    from skyroute.operators import sqlref
    p = sqlref.present
    return sqlref.with_silver("routes") + (
        f", nodes AS (SELECT source_airport AS airport FROM silver_routes WHERE {p('source_airport')} "
        f"UNION SELECT destination_airport FROM silver_routes WHERE {p('destination_airport')}), "
        f"edges AS (SELECT DISTINCT source_airport AS src, destination_airport AS dst FROM silver_routes "
        f"WHERE {p('source_airport')} AND {p('destination_airport')} AND source_airport <> destination_airport)")


AIRPORT_REACHABILITY_SQL = _graph_ctes().replace("WITH ", "WITH RECURSIVE ", 1) + (
    ", bfs(airport, hops) AS (SELECT airport, 0 FROM nodes WHERE airport = 'QHB' UNION "
    "SELECT e.dst, b.hops + 1 FROM bfs b JOIN edges e ON e.src = b.airport "
    "WHERE b.hops < (SELECT count(*) FROM nodes)) "
    "SELECT airport, min(hops)::INT AS hops FROM bfs GROUP BY airport")

ROUTE_NETWORK_COMPONENTS_SQL = _graph_ctes().replace("WITH ", "WITH RECURSIVE ", 1) + (
    ", und AS (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges), "
    "reach(origin, airport) AS (SELECT airport, airport FROM nodes UNION "
    "SELECT r.origin, u.b FROM reach r JOIN und u ON u.a = r.airport) "
    "SELECT origin AS airport, min(airport) AS component FROM reach GROUP BY origin")
