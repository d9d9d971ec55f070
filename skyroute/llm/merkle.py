"""A manifest of documents as hash trees, with a proof for every document.

Every document is a leaf.  The leaves of a tree stand in the order of their ids, and
up to ``FAN`` neighbours at a time become one node above them until one is left.
The roots of all trees are in turn the leaves of one tree over them.  Whoever knows
the last root can check a single document with its proof: the digests beside its
path to the root.

Leaves are proved together, a partition of neighbours at a time.  A partition first
works out which nodes it can't derive from its own leaves, at any level and for all
its leaves at once; those few are fetched with one join.  It then hashes the nodes
its leaves share a single time and cuts every document's proof out of them.

Digests are SHA-256 as lower-case hexadecimal text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroute.llm.corpus import documents
from skyroute.operators.ordering import with_positions
from skyroute.session import work_dir

FAN = 8
#: Leaves that are proved together: a whole subtree, so that it lacks only nodes above it.
TOGETHER = FAN ** 4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
DIGEST = 64


def record_digest(columns: Iterable[str | Column]) -> Column:
    """Digest of some values: each as its length in bytes, a colon and its text, or '-' if it is absent."""
    parts = []
    for column in columns:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def widths(leaves: int) -> list[int]:
    """Number of nodes on every level of a tree, from its leaves to its root."""
    levels = [leaves]
    while levels[-1] > 1:
        levels.append(-(-levels[-1] // FAN))
    return levels


def missing_nodes(places: Iterable[int], leaves: int) -> Iterator[tuple[int, int]]:
    """The fewest (level, place) that have to be known besides some leaves to reach their root."""
    known = set(places)
    for level, width in enumerate(widths(leaves)[:-1]):
        runs = {place // FAN for place in known}
        yield from ((level, place) for run in sorted(runs) for place in range(run * FAN, min(width, run * FAN + FAN))
                    if place not in known)
        known = runs


def tree_nodes(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All nodes (tree, level, place, digest), and the root of every tree (tree, root).

    ``leaves`` has tree, place (from 0), leaves (their number in the tree) and digest.
    Each level is stored before the next one is hashed from it.
    """
    spark = leaves.sparkSession
    path = work_dir(spark, "tree")
    level, nodes = 0, leaves.select("tree", "place", F.col("leaves").alias("width"), "digest")
    while True:
        nodes.write.parquet(f"{path}/level={level}")
        nodes = spark.read.schema(nodes.schema).parquet(f"{path}/level={level}")
        if nodes.where("width > 1").isEmpty():
            break
        run = F.sort_array(F.collect_list(F.struct("place", "digest")))
        nodes = (nodes.where("width > 1").groupBy("tree", F.expr(f"place div {FAN}").alias("above"), "width").agg(run.alias("run"))
                 .select("tree", F.col("above").alias("place"), F.expr(f"(width + {FAN - 1}) div {FAN}").alias("width"),
                         F.sha2(F.concat_ws("", "run.digest"), 256).alias("digest")))
        level += 1
    stored = spark.read.schema("tree string, place bigint, width bigint, digest string, level int").parquet(path)
    return stored.select("tree", "level", "place", "digest"), stored.where("width = 1").select("tree", F.col("digest").alias("root"))


def _coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out: dict[str, list] = {"tree": [], "part": [], "level": [], "place": []}
        for row in batch.to_pylist():
            for level, place in missing_nodes(range(row["first"], row["last"] + 1), row["leaves"]):
                for key, value in zip(out, (row["tree"], row["part"], level, place)):
                    out[key].append(value)
        yield pa.RecordBatch.from_pydict(out, pa.schema([("tree", pa.string()), ("part", pa.int64()), ("level", pa.int32()), ("place", pa.int64())]))


def _expand(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """Proofs of one partition's leaves: per level the digests beside the path, and the path's place among them."""
    places = leaves.column("place").to_pylist()
    known = dict(zip(places, leaves.column("digest").to_pylist()))
    given: dict[int, dict[int, str]] = {}
    for level, place, digest in zip(*(fetched.column(c).to_pylist() for c in ("level", "place", "digest"))):
        given.setdefault(level, {})[place] = digest
    beside: list[dict[int, str]] = []
    for level, width in enumerate(widths(leaves.column("leaves")[0].as_py())[:-1]):
        known |= given.get(level, {})
        above, others = {}, {}
        for run in {place // FAN for place in known}:
            members = range(run * FAN, min(width, run * FAN + FAN))
            text = "".join(known[place] for place in members)
            above[run] = hashlib.sha256(text.encode()).hexdigest()
            for i, place in enumerate(members):
                others[place] = text[:i * DIGEST] + text[(i + 1) * DIGEST:]
        beside.append(others)
        known = above
    proofs = [[others[place // FAN ** level] for level, others in enumerate(beside)] for place in places]
    turns = [[place // FAN ** level % FAN for level in range(len(beside))] for place in places]
    return pa.table({"tree": leaves.column("tree"), "place": leaves.column("place"), "key": leaves.column("key"),
                     "digest": leaves.column("digest"), "shown": leaves.column("shown"),
                     "proof": pa.array(proofs, pa.list_(pa.string())), "turns": pa.array(turns, pa.list_(pa.int32()))})


def prove(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The proof of every leaf within its tree, and the trees' roots.

    ``leaves`` has tree, place, leaves, digest, key (of the document) and shown (a
    digest to be checked later); the last two are only handed on.
    """
    nodes, roots = tree_nodes(leaves)
    part = F.expr(f"place div {TOGETHER}").alias("part")
    parts = leaves.groupBy("tree", part, "leaves").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    wanted = parts.mapInArrow(_coordinates, "tree string, part bigint, level int, place bigint")
    fetched = wanted.join(nodes, ["tree", "level", "place"]).select("tree", "part", "level", "place", "digest")
    together = leaves.withColumn("part", part).groupBy("tree", "part").cogroup(fetched.groupBy("tree", "part"))
    return together.applyInArrow(_expand, "tree string, place bigint, key bigint, digest string, shown string, "
                                          "proof array<string>, turns array<int>"), roots


def folded(digest: str, proof: str = "proof", turns: str = "turns") -> Column:
    """The root that a digest and its proof lead to."""
    return F.expr(f"aggregate(arrays_zip({proof}, {turns}), {digest}, (below, at) -> sha2(concat("
                  f"left(at.{proof}, {DIGEST} * at.{turns}), below, substr(at.{proof}, {DIGEST} * at.{turns} + 1)), 256))")


def document_proofs(docs: DataFrame, shown: Column, tree: str = "lang", fields: Sequence[str] = FIELDS) -> DataFrame:
    """Every document's digest and proof: doc_id, leaf, shown, subroot, root, proof and turns.

    ``shown`` is the digest of the document as somebody presents it, which ``folded``
    checks against ``root``.  ``proof`` holds the digests beside the path, one text a
    level, and ``turns`` the path's place among them.

    Absent values have their own mark in a digest, so an absent text differs from an empty
    one.  Documents without ``tree`` form a tree of their own, the first.  Equal ids are
    ordered by their digests; repeated rows are leaves of their own.  An empty table gives no rows.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    leaves = docs.select(named.alias("tree"), F.col("doc_id").cast("bigint").alias("key"),
                         record_digest(fields).alias("digest"), shown.alias("shown"))
    path = work_dir(docs.sparkSession, "leaves")
    leaves.write.parquet(path)  # texts are read and hashed once, then only digests are moved
    leaves = docs.sparkSession.read.parquet(path)
    found, roots = prove(_placed(leaves, [F.col("key").asc(), F.col("digest").asc()]))
    trees = roots.select(F.lit("").alias("tree"), F.lit(None).cast("bigint").alias("key"), F.col("root").alias("digest"), F.col("tree").alias("shown"))
    above, top = prove(_placed(trees, [F.col("shown").asc()]))
    above = above.join(top, "tree").select(F.col("shown").alias("tree"), F.col("digest").alias("subroot"), "root",
                                           F.col("proof").alias("proof_above"), F.col("turns").alias("turns_above"))
    return found.join(above, "tree").select(
        F.col("key").alias("doc_id"), F.col("digest").alias("leaf"), "shown", "subroot", "root",
        F.concat("proof", "proof_above").alias("proof"), F.concat("turns", "turns_above").alias("turns"))


def _placed(leaves: DataFrame, order: list[Column]) -> DataFrame:
    numbered = with_positions(leaves, order, "tree", "place")
    return numbered.withColumn("place", F.col("place") - 1).withColumnRenamed("place_count", "leaves")


def manifest_check(spark: SparkSession, folder: str) -> DataFrame:
    """Proofs of all documents, checked after the texts of a third of them were put in lower case."""
    docs = documents(spark, folder)
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tampered = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.lit(False))
    shown = record_digest([F.when(tampered, lower).otherwise(F.col("text")) if c == "text" else c for c in FIELDS])
    proved = document_proofs(docs, shown).withColumn("folded_root", folded("shown"))
    return proved.select("doc_id", "leaf", "subroot", "root", F.sha2(F.concat_ws("", "proof"), 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
