"""Toxicity as a severity grade: cumulative-link ordinal regression on terms.

Terms are words and their beginnings, which catch inflected and compound forms.
All thresholds between neighbouring grades share one weight per term, so
``P(grade > k) = logistic(terms . weights - threshold[k])``.  The expected
severity is the sum of these probabilities.

Labels only say whether a text is toxic.  Toxic training texts are therefore
graded by how much of them is made of terms that set toxic texts apart: below
the median is grade 1, the rest is grade 2.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroute.llm.corpus import documents, labels, whole_text
from skyroute.llm.labelled import MOST_ROWS, held_out, training_texts

TERMS, LEAST_TEXTS, STEMS, FULL_SHARE = 512, 5, (5, 7), 100
STEPS, RATE, PENALTY = 1500, 0.5, 1e-4
TOXIC = 0.5
PUNCTUATION = "!?.,;:'\"|*#$%&<>@/\\_=+-~(){}[]"
NO_MARKS = str.maketrans(PUNCTUATION, " " * len(PUNCTUATION))


@dataclass(frozen=True)
class Severity:
    """A weight per term and the ordered thresholds between grades."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def expected(self, sums: np.ndarray) -> np.ndarray:
        return (1 / (1 + np.exp(np.clip(self.thresholds[None, :] - sums[:, None], -30, 30)))).sum(axis=1)


def fit(rows: np.ndarray, grades: np.ndarray, n_grades: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds by gradient ascent on the likelihood of the grades.

    Thresholds are a first one and positive steps, so they stay in order.
    """
    n, width = rows.shape
    weights, first, steps = np.zeros(width), 1.0, np.zeros(n_grades - 2)
    for _ in range(STEPS):
        thresholds = first + np.concatenate(([0.0], np.cumsum(np.exp(steps))))
        tail = 1 / (1 + np.exp(np.clip(thresholds[None, :] - (rows @ weights.astype(rows.dtype))[:, None], -30, 30)))
        tail = np.hstack((np.ones((n, 1)), tail, np.zeros((n, 1))))  # P(grade >= k)
        at = np.arange(n)
        chance = np.maximum(tail[at, grades] - tail[at, grades + 1], 1e-12)
        slope = tail * (1 - tail)
        pull = np.zeros_like(tail)
        pull[at, grades] += slope[at, grades] / chance
        pull[at, grades + 1] -= slope[at, grades + 1] / chance
        weights += RATE * (rows.T @ pull.sum(axis=1).astype(rows.dtype) / n - PENALTY * weights)
        by_threshold = -pull[:, 1:-1].sum(axis=0) / n
        first += RATE * by_threshold.sum()
        steps += RATE * np.exp(steps) * by_threshold[::-1].cumsum()[::-1][1:]
    return weights, first + np.concatenate(([0.0], np.cumsum(np.exp(steps))))


def terms(text: str) -> tuple[list[str], int]:
    """The terms of a text, repeated ones too, and its number of words without punctuation."""
    found = text.lower().translate(NO_MARKS).split()
    return [t for w in found for t in ((w,) if len(w) <= STEMS[0] else (w[:STEMS[0]], w) if len(w) <= STEMS[1] else (w[:STEMS[0]], w[:STEMS[1]], w))], len(found)


def shares(text: str, known: dict[str, int]) -> np.ndarray:
    """For each known term how much of the text it makes up; one word in a hundred counts in full."""
    found, n = terms(text)
    row = np.zeros(len(known), np.float32)
    for term, count in Counter(filter(known.__contains__, found)).items():
        row[known[term]] = min(1.0, FULL_SHARE * count / n)
    return row


def learn(docs: DataFrame, marks: DataFrame, most: int = MOST_ROWS) -> Severity:
    """Fits on at most ``most`` labelled documents that are not held out; without toxic ones nothing is toxic."""

    @F.arrow_udf("array<string>")
    def distinct_terms(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(set(terms(t.as_py())[0])) for t in texts], pa.list_(pa.string()))

    sample = training_texts(docs, marks, "toxic", most)
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    share = lambda c, n: (F.col(c) + 0.5) / (n + 1.0)
    gap = (F.log(share("toxic", toxic) / share("clean", clean)) * F.sqrt(F.col("toxic") + F.col("clean"))).alias("gap")
    chosen = [] if not toxic or not clean else (
        sample.select("label", F.explode(distinct_terms("text")).alias("term")).groupBy("term")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).where(F.col("toxic") + F.col("clean") >= LEAST_TEXTS)
        .select("term", gap).orderBy(F.abs("gap").desc(), "term").limit(TERMS).collect())
    if not chosen:
        return Severity({}, np.array([30.0, 31.0]))
    known = {r["term"]: i for i, r in enumerate(chosen)}

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([shares(t.as_py(), known).tobytes() for t in texts], pa.binary())

    found = sample.select("label", packed("text").alias("row")).collect()
    rows = np.frombuffer(b"".join(r["row"] for r in found), np.float32).reshape(len(found), -1)
    label = np.array([r["label"] for r in found], int)
    marked = rows[:, [r["gap"] > 3 for r in chosen]].sum(axis=1)
    grades = np.where(label == 1, 1 + (marked >= np.median(marked[label == 1])), 0)
    weights, thresholds = fit(rows, grades)
    return Severity(dict(zip(known, weights.tolist(), strict=True)), thresholds)


def expected_severity(text: Column, model: Severity) -> Column:
    """Expected grade of a text, from 0 (clean) to 2; an absent text counts as empty."""

    @F.arrow_udf("double")
    def grade(texts: pa.Array) -> pa.Array:
        known, weights = {t: i for i, t in enumerate(model.weights)}, np.array(list(model.weights.values()))
        return pa.array(model.expected(np.array([shares(t.as_py(), known) @ weights for t in texts], float)))

    return grade(whole_text(text))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its expected severity and whether that makes it toxic."""
    docs = documents(spark, folder)
    model = learn(docs, labels(spark, folder))
    return (docs.select("doc_id", held_out().alias("held_out"), expected_severity(F.col("text"), model).alias("severity"))
            .withColumn("toxic", F.col("severity") >= TOXIC))
