"""Exact search for the vectors with the largest inner products, by histogram selection.

Scores are never stored: there are as many as pairs.  A first pass over all of them only
counts, for every query, how many fall into each of about a thousand ranges, which tells the
range that holds its k-th best score.  Further passes count inside that range until few
candidates are left in it, or a single score.  The last pass keeps what reaches the
range; ties are broken by the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyroute.llm.corpus import text_batches
from skyroute.llm.vectors import MOST, Best, Block, embeddings, gathered, lengths, meetings, one_per_id, paired, products, stored
from skyroute.session import work_dir

#: A range isn't counted again once so many times k candidates reach it.
FEW = 4
#: Rows of packed blocks that a Python worker gets at a time, of about 1.5 MB each.
ROWS = 8
QUERIES = 1024


def _counts(bins: int, shift: int, k: int):
    """Per query, how many scores fall into each of ``bins`` ranges of 2 ** ``shift`` from its ``low``, as far down as ``k`` need."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for queries, others in meetings(batches, "vec_id"):
            counts = np.zeros((len(queries["vec_id"]), bins), np.int64)
            for block in others:
                at = (products(queries.vectors, block.vectors) - queries["low"][:, None]) >> shift
                query, other = np.nonzero((at >= 0) & (at < bins) & (queries["vec_id"][:, None] != block["vec_id"]))
                counts += np.bincount(query * bins + at[query, other], minlength=counts.size).reshape(counts.shape)
            above = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
            query, at = np.nonzero((counts > 0) & (above < k))
            yield pa.RecordBatch.from_pydict({"vec_id": queries["vec_id"][query], "bin": at, "n": counts[query, at]})
    return count


def _matches(k: int):
    """Per query, the best ``k`` candidates of a task that score ``low`` or more."""
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for queries, others in meetings(batches, "vec_id"):
            best = Best(len(queries["vec_id"]), k)
            for block in others:
                scores = products(queries.vectors, block.vectors)
                least = np.maximum(best.least, queries["low"])
                query, other = np.nonzero((scores >= least[:, None]) & (queries["vec_id"][:, None] != block["vec_id"]))
                best.add(query, scores[query, other], block["vec_id"][other])
            query, score, candidate = best.found
            yield pa.RecordBatch.from_pydict({"query_id": queries["vec_id"][query], "vec_id": candidate, "score": score})
    return match


def _longest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        most = max((lengths(Block(row).vectors).max(initial=0) for row in batch.to_pylist()), default=0.0)
        yield pa.RecordBatch.from_pydict({"length": pa.array([most], pa.float64())})


def top_matches(vectors: DataFrame, queries: Column, k: int = 20, scale: int = 64, bits: int = 10) -> DataFrame:
    """The ``k`` best other rows of every row that ``queries`` holds for: query_id, rank, vec_id, score.

    A vector's components are first multiplied by ``scale`` and rounded down; the score
    is their inner product.  A pass tells 2 ** ``bits`` ranges of scores apart.  Vectors that are absent or hold an absent or infinite
    component take no part, nor do rows without a vec_id.  A shorter vector counts as
    ending in zeros.  Of rows that share a vec_id the one with the greatest vector counts.
    Equal scores rank by the smaller vec_id.  With fewer than ``k`` candidates all are returned.
    """
    spark = vectors.sparkSession
    path = work_dir(spark, "top-matches")
    one_per_id(vectors).write.parquet(f"{path}/vectors")
    rows = spark.read.parquet(f"{path}/vectors")
    blocks = stored(rows, f"{path}/blocks", scale, ["vec_id"])
    asked = rows.where(queries)

    def against(bounds: DataFrame, name: str) -> DataFrame:
        return paired(stored(gathered(asked.join(bounds, "vec_id")), f"{path}/{name}", scale, ["vec_id", "low"], block=QUERIES), blocks)

    with text_batches(spark, ROWS):
        longest = blocks.mapInArrow(_longest, "length double").agg(F.max("length")).first()[0] or 0.0
    reach = int(min(longest * longest, MOST)) + 1
    span = (2 * reach).bit_length()
    turn, settled = 0, []
    unsettled = asked.select("vec_id", F.lit(-reach).cast("bigint").alias("low"), F.lit(0).cast("bigint").alias("above"))
    while True:
        shift = max(0, span - bits)
        pairs = against(unsettled.select("vec_id", "low"), f"queries-{turn}")
        with text_batches(spark, ROWS):
            counted = pairs.mapInArrow(_counts(2 ** (span - shift), shift, k), "vec_id bigint, bin bigint, n bigint")
            _narrowed(unsettled, counted, shift, k).write.parquet(f"{path}/ranges-{turn}")
        ranges = spark.read.parquet(f"{path}/ranges-{turn}")
        done = F.lit(True) if shift == 0 else F.col("reached") <= FEW * k
        settled.append(ranges.where(done).select("vec_id", "low"))
        unsettled = ranges.where(~done).select("vec_id", "low", "above")
        if shift == 0 or unsettled.isEmpty():
            break
        turn, span = turn + 1, shift
    pairs = against(reduce(DataFrame.unionByName, settled), "queries")
    with text_batches(spark, ROWS):
        pairs.mapInArrow(_matches(k), "query_id bigint, vec_id bigint, score bigint").write.parquet(f"{path}/matches")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (spark.read.parquet(f"{path}/matches").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _narrowed(unsettled: DataFrame, counted: DataFrame, shift: int, k: int) -> DataFrame:
    """Each query's range that holds its k-th best score: where it begins, and how many candidates lie above and reach it."""
    bins = counted.groupBy("vec_id", "bin").agg(F.sum("n").alias("n"))
    down = Window.partitionBy("vec_id").orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = bins.withColumn("upto", F.sum("n").over(down)).join(unsettled, "vec_id")
    kth = (running.where((F.col("above") + F.col("upto") >= k) & (F.col("above") + F.col("upto") - F.col("n") < k))
           .select("vec_id", (F.col("low") + F.col("bin") * 2 ** shift).alias("low"), (F.col("above") + F.col("upto") - F.col("n")).alias("above"),
                   (F.col("above") + F.col("upto")).alias("reached")))
    # queries with fewer than k candidates keep all of them
    few = unsettled.join(kth, "vec_id", "left_anti").withColumn("reached", F.lit(0).cast("bigint"))
    return kth.unionByName(few)


def best_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return top_matches(embeddings(spark, folder), F.col("vec_id") % 20 == 0)
