"""Document quality learned from preferences: a Bradley-Terry model.

A good document should outscore a bad one.  The model is linear in a few
features of the text; its weights maximise the probability, logistic in the
difference of scores, of all sampled pairs of a good and a bad document.  A
quantile of the training scores becomes the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroute.llm.corpus import documents, labels, whole_text
from skyroute.llm.labelled import MOST_ROWS, held_out, training_texts
from skyroute.llm.shingles import shingle_set, word_hashes

MARKS = b"!?.,;:'\"|*#$%&<>@/\\_=+-~(){}[]"
PAIRS, ROUNDS, PENALTY = 200_000, 30, 1e-3
THRESHOLD = 0.7


def features(text: str) -> np.ndarray:
    """Shares of letter kinds, marks, repetition and length; all zero for a text without words."""
    data = np.frombuffer(text.encode(), np.uint8)
    words = word_hashes(text)
    n = len(words)
    if not n:
        return np.zeros(7 + len(MARKS))
    counts = np.bincount(data, minlength=256)
    repeats = np.count_nonzero(words[1:] == words[:-1]) / n
    runs = 1 - len(shingle_set(text, 3)) / max(1, n - 2)
    shape = [np.log1p(n), counts.sum() / n / 10, counts[65:91].sum() / counts.sum(), counts[48:58].sum() / counts.sum(),
             counts[10] / n, repeats, runs]
    return np.concatenate((shape, np.sqrt(counts[np.frombuffer(MARKS, np.uint8)] / n)))


@dataclass(frozen=True)
class Ranking:
    """Weights of the features, and the score at which a document counts as good."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return ((rows - self.centre) / self.scale) @ self.weights

    def chances(self, rows: np.ndarray) -> np.ndarray:
        """Scores as numbers from 0 to 1; the threshold becomes ``THRESHOLD``."""
        odds = np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(self.scores(rows) - self.threshold + odds, -30, 30)))


def fit(rows: np.ndarray, good: np.ndarray, seed: int = 1) -> Ranking:
    """Newton's method on the pairs' logistic loss; without both labels every document is good."""
    width = rows.shape[1]
    if good.all() or not good.any():
        return Ranking(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    centre, scale = rows.mean(axis=0), rows.std(axis=0) + 1e-3
    x, rng = (rows - centre) / scale, np.random.default_rng(seed)
    differences = x[rng.choice(np.flatnonzero(good), PAIRS)] - x[rng.choice(np.flatnonzero(~good), PAIRS)]
    weights = np.zeros(width)
    for _ in range(ROUNDS):
        lost = 1 / (1 + np.exp(np.clip(differences @ weights, -30, 30)))
        slope = differences.T @ lost / PAIRS - PENALTY * weights
        curve = (differences * (lost * (1 - lost))[:, None]).T @ differences / PAIRS + PENALTY * np.eye(width)
        weights = weights + np.linalg.solve(curve, slope)
    # the quantile of the training scores that parts the labels best; midway if several do
    scores = x @ weights
    order = np.argsort(scores)
    errors = np.concatenate(([0], np.cumsum(good[order]))) + np.concatenate((np.cumsum(~good[order][::-1])[::-1], [0]))
    best = np.flatnonzero(errors == errors.min())
    level = (best[len(best) // 2] - 0.5) / max(1, len(scores) - 1)
    return Ranking(centre, scale, weights, float(np.quantile(scores, np.clip(level, 0, 1))))


def learn(docs: DataFrame, marks: DataFrame, most: int = MOST_ROWS) -> Ranking:
    """Fits on at most ``most`` labelled documents that are not held out."""

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([features(t.as_py()).tolist() for t in texts], pa.list_(pa.float64()))

    found = training_texts(docs, marks, "quality", most).select(measured("text").alias("x"), "label").collect()
    rows = np.array([r["x"] for r in found]).reshape(-1, len(features("")))
    return fit(rows, np.array([r["label"] == 1 for r in found], bool))


def quality_score(text: Column, model: Ranking) -> Column:
    """Score of a text from 0 to 1; an absent text scores as an empty one."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.chances(np.array([features(t.as_py()) for t in texts]).reshape(-1, len(model.weights))))

    return score(whole_text(text))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: whether it was held out of training, its score, and the prediction at the threshold."""
    docs = documents(spark, folder)
    model = learn(docs, labels(spark, folder))
    return (docs.select("doc_id", held_out().alias("held_out"), quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
