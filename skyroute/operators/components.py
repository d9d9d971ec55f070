"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroute.session import work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` has ``src`` and ``dst``; returns every node of an edge with its
    ``component``, one node of the component that all of its nodes share.

    Each round every node moves to the one with the most neighbours among its
    neighbours and itself, and edges follow their ends.  Ties are broken in an order
    drawn anew for the round.  An edge between two nodes becomes an edge (or a
    single node) between the places they moved to, so nothing comes apart.  A hub
    takes in all nodes around it at once, and of a path about half of the nodes
    vanish: the number of rounds grows with the logarithm of the graph at most, not
    with its longest path.  A run ends when no edge is left.
    """
    spark, folder = edges.sparkSession, work_dir(edges.sparkSession, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    between = lambda e, a, b: e.where(F.col(a) != F.col(b)).select(F.least(a, b).alias("src"), F.greatest(a, b).alias("dst")).distinct()
    ends = lambda e: e.select("src", "dst").union(e.select("dst", "src")).toDF("node", "other")
    rest, rounds = stored(between(edges, "src", "dst"), "links-0"), []
    while not rest.isEmpty():
        turn = len(rounds) + 1
        order = lambda c, size: F.struct((-F.col(size)).alias("size"), F.hash(F.lit(turn), c).alias("order"), F.col(c).alias("to"))
        sizes = ends(rest).groupBy("node").agg(F.count(F.lit(1)).alias("size"))
        moves = stored(ends(rest).join(sizes.withColumnRenamed("node", "other"), "other")
                       .groupBy("node").agg(F.min(order("other", "size")).alias("first"), F.count(F.lit(1)).alias("own"))
                       .select("node", F.least("first", order("node", "own"))["to"].alias("to")), f"moves-{turn}")
        rounds.append(moves)
        rest = stored(between(rest.join(moves.toDF("src", "s"), "src").join(moves.toDF("dst", "d"), "dst"), "s", "d"), f"links-{turn}")
    # each round holds only the nodes that were left; read backwards, they lead every node to its last place
    places = edges.where("src = dst").select(F.col("src").alias("node"), F.col("src").alias("component")).distinct()
    if rounds:
        last = rounds.pop().toDF("node", "component")
        while rounds:
            last = (rounds.pop().join(last.toDF("to", "component"), "to", "left")
                    .select("node", F.coalesce("component", "to").alias("component")))
        places = last.union(places.join(last, "node", "left_anti"))
    return stored(places, "places")
