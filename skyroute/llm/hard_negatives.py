"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Anchors that point in similar directions share one list of all candidates, sorted by
the most that a candidate can score with any of them: its length times the cosine of
the smallest angle it can have to a member.  Every member walks the list from the top
and stops where nothing further down can reach its results, so the results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyroute.llm.corpus import text_batches
from skyroute.llm.vectors import LONG, Best, Block, embeddings, gathered, lengths, meetings, one_per_id, paired, products, stored
from skyroute.session import work_dir

CLUSTERS = 64
#: Anchors that share a list, on average at least.
SHARING = 32
#: Anchors that the clusters are fitted on; every anchor is then dealt to its nearest cluster.
SAMPLE = 20_000
MEMBERS = 1024
#: Candidates taken from a list at a time.
STEP = 512
#: Rows of packed blocks that a Python worker gets at a time, of about 1.5 MB each.
ROWS = 8
#: Cosines are rounded; bounds are raised by so much.
SLACK = 1e-6


def _directions(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(lengths(matrix), 1e-300)[:, None]


def fit_centres(matrix: np.ndarray, clusters: int = CLUSTERS, turns: int = 10) -> np.ndarray:
    """Directions that most rows lie near to, by k-means on the sphere; fewer of them for few rows."""
    units = _directions(matrix)
    centres = units[np.linspace(0, len(units) - 1, min(clusters, -(-len(units) // SHARING))).astype(int)] if len(units) else units
    for _ in range(turns if len(centres) else 0):
        nearest = (units @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        centres = np.where(lengths(sums)[:, None] > 0, _directions(sums), centres)
    return centres


def _by_centre(centres: np.ndarray):
    def groups(matrix: np.ndarray) -> list[np.ndarray]:
        width = min(matrix.shape[1], centres.shape[1])
        nearest = (matrix[:, :width] @ centres[:, :width].T).argmax(axis=1)
        return [np.flatnonzero(nearest == c) for c in np.unique(nearest)]
    return groups


def shared_list(members: np.ndarray, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Candidates by the most that they can score with a member of length 1, and these bounds."""
    width = min(members.shape[1], candidates.shape[1])
    units, length = _directions(members.astype(np.float64))[:, :width], lengths(candidates)
    centre = _directions(units.mean(axis=0, keepdims=True))[0]
    spread = np.arccos(np.clip(units @ centre, -1, 1)).max(initial=0)
    angle = np.arccos(np.clip(_directions(candidates.astype(np.float64))[:, :width] @ centre, -1, 1))
    bound = length * (np.cos(np.maximum(0, angle - spread)) + SLACK)
    order = np.argsort(-bound, kind="stable")
    return order, bound[order]


def _walk(same_label: bool, k: int):
    """The best ``k`` candidates of every member with its label, or with another, that score from ``low`` to ``high``."""
    def visit(members: Block, candidates: Block, best: Best) -> None:
        order, bound = shared_list(members.vectors, candidates.vectors)
        length = lengths(members.vectors)
        for start in range(0, len(order), STEP):
            least = np.maximum(best.least, members["low"])
            walking = np.flatnonzero(length * bound[start] + SLACK >= least)
            if not len(walking):
                return
            at = order[start:start + STEP]
            scores = products(members.vectors[walking], candidates.vectors[at])
            alike = members["label"][walking, None] == candidates["label"][at]
            fits = (scores >= least[walking, None]) & (scores <= members["high"][walking, None]) & (alike == same_label)
            member, other = np.nonzero(fits & (members["anchor_id"][walking, None] != candidates["vec_id"][at]))
            best.add(walking[member], scores[member, other], candidates["vec_id"][at[other]])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members, others in meetings(batches, "member"):
            best = Best(len(members["member"]), k)
            for candidates in others:
                visit(members, candidates, best)
            member, score, candidate = best.found
            yield pa.RecordBatch.from_pydict({"anchor_id": members["anchor_id"][member], "positive_id": members["positive_id"][member],
                                              "positive_score": members["positive_score"][member], "vec_id": candidate, "score": score})
    return search


FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, vec_id bigint, score bigint"


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90,
                   scale: int = 256) -> DataFrame:
    """For every anchor and each of its best positives, the best rows of another label within a window of scores.

    An anchor's positives are the ``positives`` other rows of its label with the highest
    scores.  A negative scores from ``least`` to ``most`` per cent of the positive.  Scores are
    inner products of components multiplied by ``scale`` and rounded down; equal ones rank
    by the smaller vec_id.  Returns anchor_id, positive_id, rank, negative_id, positive_score
    and negative_score.

    Rows without vec_id, label or vector, or with an absent or infinite component, take no
    part.  A shorter vector counts as ending in zeros.  Of rows that share a vec_id the one
    with the greatest vector and label counts.  A positive with a negative score has no window.
    """
    spark = vectors.sparkSession
    path = work_dir(spark, "hard-negatives")
    one_per_id(vectors.where("label is not null"), "label").write.parquet(f"{path}/vectors")
    rows = spark.read.parquet(f"{path}/vectors")
    blocks = stored(rows, f"{path}/blocks", scale, ["vec_id", "label"])
    chosen = rows.where(anchors).select(F.col("vec_id").alias("anchor_id"), "embedding", "label")
    groups = _by_centre(fit_centres(_sample(chosen, f"{path}/sample", scale)))

    def best_of(members: DataFrame, name: str, same_label: bool, k: int) -> DataFrame:
        """The best ``k`` candidates of every member, over all tasks."""
        numbered = gathered(members).withColumn("member", F.monotonically_increasing_id())
        columns = ["member", "anchor_id", "label", "positive_id", "positive_score", "low", "high"]
        packed = stored(numbered, f"{path}/{name}-members", scale, columns, block=MEMBERS, grouped=groups)
        with text_batches(spark, ROWS):
            paired(packed, blocks).mapInArrow(_walk(same_label, k), FOUND).write.parquet(f"{path}/{name}")
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
        return spark.read.parquet(f"{path}/{name}").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    def bounded(members: DataFrame, positive: Column, score: Column, low: Column, high: Column) -> DataFrame:
        return members.select("anchor_id", "embedding", "label", positive.alias("positive_id"), score.alias("positive_score"),
                              low.alias("low"), high.alias("high"))

    none = F.lit(0).cast("bigint")
    alike = best_of(bounded(chosen, none, none, F.lit(int(LONG.min)), F.lit(int(LONG.max))), "positives", True, positives)
    found = alike.where("score >= 0").select("anchor_id", F.col("vec_id").alias("positive"), "score")
    window = bounded(chosen.join(found, "anchor_id"), F.col("positive"), F.col("score"),
                     F.expr(f"({least} * score + 99) div 100"), F.expr(f"({most} * score) div 100"))
    return best_of(window.where("low <= high"), "negatives", False, negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def _sample(chosen: DataFrame, path: str, scale: int) -> np.ndarray:
    """Vectors of at most ``SAMPLE`` anchors, chosen by a hash of their ids."""
    few = chosen.orderBy(F.xxhash64("anchor_id")).limit(SAMPLE)
    blocks = [Block(row.asDict()).vectors for row in stored(few, path, scale, ["anchor_id"]).collect()]
    width = max((b.shape[1] for b in blocks), default=0)
    return np.concatenate([np.zeros((0, width)), *(np.pad(b, ((0, 0), (0, width - b.shape[1]))) for b in blocks)])


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector, with the label of every seventh moved on by one first."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(embeddings(spark, folder).withColumn("label", label), F.col("vec_id") % 100 == 0)
