"""Mixing sources to target weights, by whole documents and in exact block quotas.

Documents are dealt over a fixed number of blocks per source.  A source's target
is met by as many full passes over it as fit, and a partial pass over blocks in
random order that leaves out what is too long for the rest.  A splitting tree then decides how many blocks of each source every
output shard gets: each node halves its shards and draws the left half's blocks
from a multivariate hypergeometric distribution, so quotas add up exactly and
each shard is a fair sample of the mix.  Blocks fill the quotas in their random
order, and rows are shuffled inside the shards.  Everything random hangs on
hashes and a seed: reruns agree.

The plan holds one number per source on Spark's driver, as the weights do.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType

from skyroute.llm.corpus import documents, whole_text, words
from skyroute.session import work_dir

BLOCKS, SHARDS, SEED = 4096, 64, 20240101
WEIGHTS, SHARE, MOST = (3.0, 1.0, 2.0), 1.5, 2.0


def source_targets(sizes: Sequence[int], weights: Sequence[float], share: float = SHARE, most: float = MOST) -> list[float]:
    """Shares ``share`` times all sizes by weight; no source gets more than ``most``
    times its size, and the excess goes to the others by weight."""
    targets, total = [0.0] * len(sizes), share * sum(sizes)
    free = {i for i, n in enumerate(sizes) if n}
    while free:
        unit = total / sum(weights[i] for i in free)
        full = {i for i in free if unit * weights[i] >= most * sizes[i]}
        for i in full or free:
            targets[i] = min(unit * weights[i], most * sizes[i])
        if not full:
            break
        total -= sum(targets[i] for i in full)
        free -= full
    return targets


def shard_quotas(blocks: Sequence[int], shards: int, seed: int = SEED) -> np.ndarray:
    """Blocks of each source (columns) for each shard (rows), by recursive halving."""
    rng = np.random.default_rng(seed)

    def split(counts: np.ndarray, n: int) -> list[np.ndarray]:
        if n == 1:
            return [counts]
        take = int(counts.sum()) * (n // 2) // n
        left = rng.multivariate_hypergeometric(counts, take, method="marginals")
        return split(left, n // 2) + split(counts - left, n - n // 2)

    return np.array(split(np.array(blocks, np.int64), shards))


def drawn_blocks(sizes: Sequence[int], room: float) -> list[bool]:
    """Which blocks a partial pass of ``room`` words takes: in turn each that still fits, then
    the one that fills the gap best, if it brings the sum nearer to ``room``.

    Blocks without a word bring no sum nearer; they are taken until a block is left out.
    """
    drawn, all_fit = [], True
    for size in sizes:
        drawn.append(size <= room and (size > 0 or all_fit))
        all_fit = all_fit and drawn[-1]
        room -= size * drawn[-1]
    miss, best = min(((abs(size - room), i) for i, size in enumerate(sizes) if not drawn[i]), default=(room, 0))
    if miss < room:
        drawn[best] = True
    return drawn


@F.arrow_udf(ArrayType(BooleanType()))
def _drawn(sizes: pa.Array, room: pa.Array) -> pa.Array:
    return pa.array([drawn_blocks(s, r) for s, r in zip(sizes.to_pylist(), room.to_pylist(), strict=True)], pa.list_(pa.bool_()))


def _sized(docs: DataFrame) -> DataFrame:
    """The rows as a struct, with their source, size in words, and block."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    return docs.select(row.alias("row"), F.col("source").alias("from"), F.size(words(whole_text())).cast("long").alias("size"),
                       F.pmod(F.xxhash64("doc_id", "text", F.lit(SEED)), F.lit(BLOCKS)).alias("block"))


def mixture(docs: DataFrame, weights: Sequence[float] = WEIGHTS, shards: int = SHARDS) -> DataFrame:
    """Every row of ``docs`` (as ``row``) with its ``size``, its source's ``source_size`` and
    ``target``, and ``shards``: the output shard of each copy that the mix takes, or none.

    Sources in code-point order, an absent one last, take ``weights`` in turn.
    """
    spark, sized = docs.sparkSession, _sized(docs)
    blocks = sized.groupBy("from", "block").agg(F.sum("size").alias("size"))
    found = sorted(blocks.groupBy("from").agg(F.sum("size").alias("size")).collect(), key=lambda r: (r["from"] is None, (r["from"] or "").encode()))
    targets = source_targets([r["size"] for r in found], [weights[i % len(weights)] for i in range(len(found))])
    rows = [(r["from"], r["size"], t, min(int(t // r["size"]), int(MOST)) if r["size"] else 0) for r, t in zip(found, targets, strict=True)]
    plan = spark.createDataFrame(rows, "`from` string, source_size long, target double, passes int")

    turns = F.sort_array(F.collect_list(F.struct(F.xxhash64("block", F.lit(SEED)).alias("turn"), "block", "size")))
    room = F.when(F.col("passes") < int(MOST), F.col("target") - F.col("passes") * F.col("source_size")).otherwise(-1.0)
    listed = blocks.groupBy("from").agg(turns.alias("turns"))
    drawn = (listed.join(plan, listed["from"].eqNullSafe(plan["from"])).drop(plan["from"])
             .withColumn("drawn", _drawn("turns.size", room))
             .select("from", "source_size", "target", "passes", F.inline(F.arrays_zip(F.col("turns.block").alias("block"), "drawn")))
             .withColumn("copies", F.col("passes") + F.col("drawn").cast("int")))
    copies = drawn.select("from", "block", "source_size", "target", F.explode_outer(F.when(F.col("copies") > 0, F.sequence(F.lit(1), "copies"))).alias("copy"))
    counts = {r["from"]: r["n"] for r in copies.groupBy("from").agg(F.count("copy").alias("n")).collect()}
    quotas = np.cumsum(shard_quotas([counts[r["from"]] for r in found], shards), axis=0).T.tolist() if found else []
    ends = spark.createDataFrame([(r["from"], q) for r, q in zip(found, quotas, strict=True)], "`from` string, ends array<long>")
    place = F.row_number().over(Window.partitionBy("from").orderBy(F.col("copy").isNull(), F.xxhash64("block", "copy", F.lit(SEED)), "block", "copy"))
    dealt = (copies.withColumn("place", place).join(ends, copies["from"].eqNullSafe(ends["from"])).drop(ends["from"])
             .withColumn("shard", F.when(F.col("copy").isNotNull(), F.size(F.filter("ends", lambda end: end < F.col("place")))))
             .groupBy("from", "block", "source_size", "target").agg(F.sort_array(F.collect_list("shard")).alias("shards")))
    # a stored plan has a known size: where it is small, Spark leaves the documents in place to look it up
    path = work_dir(spark, "mixture")
    dealt.write.parquet(path)
    dealt = spark.read.parquet(path)
    return (sized.join(dealt, sized["from"].eqNullSafe(dealt["from"]) & (sized["block"] == dealt["block"]))
            .select("row", "size", "source_size", "target", "shards"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, shards: int = SHARDS) -> DataFrame:
    """The mix itself: rows of ``docs``, once per copy taken, in shard order and shuffled inside each shard."""
    order = F.xxhash64("row.doc_id", "row.text", "copy", F.lit(SEED))
    taken = mixture(docs, weights, shards).select("row", F.posexplode("shards").alias("copy", "shard")).withColumn("order", order)
    return taken.repartitionByRange("shard", "order").sortWithinPartitions("shard", "order").select("row.*")


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size in words, its source's size and target, and the words the mix takes from it."""
    return mixture(documents(spark, folder).select("doc_id", "source", "text")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"))
