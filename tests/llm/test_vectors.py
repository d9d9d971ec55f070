"""Vector searches against plain loops over small made-up vectors."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from skyroute.llm.hard_negatives import hard_negatives
from skyroute.llm.vector_search import top_matches

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string"


def made_up_vectors(seed: int, count: int = 400) -> list[tuple]:
    """Vectors with many ties, and odd ones: absent, with absent or infinite components, short, empty, all zero."""
    rng = random.Random(seed)
    rows = [(i, [rng.choice([-1.0, -0.25, 0.0, 0.25, 0.5, 1.0]) for _ in range(6)], rng.randrange(3), "x") for i in range(count)]
    rows += [(count + i, [0.5, 0.25, 1.0, 0.0, -0.25, 1.0], 1, "same") for i in range(150)]
    odd = [None, [None, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 1.0], [], [0.0] * 6, [50_000.0] * 6]
    rows += [(1000 + 10 * i, v, i % 3, None) for i, v in enumerate(odd)] + [(None, [1.0] * 6, 1, None), (2000, [1.0] * 6, None, None)]
    return rows


def usable(rows: list[tuple], scale: int, labelled: bool) -> dict[int, tuple[list[int], int]]:
    return {i: ([int(scale * x // 1) for x in v], label) for i, v, label, _ in rows
            if i is not None and v is not None and all(x is not None and abs(x) < float("inf") for x in v) and not (labelled and label is None)}


def ranked(vectors: dict, query: int) -> list[tuple[int, int]]:
    """(score, vec_id) of all other vectors, best first."""
    mine = vectors[query][0]
    scores = [(sum(a * b for a, b in zip(mine, v)), i) for i, (v, _) in vectors.items() if i != query]
    return sorted(scores, key=lambda s: (-s[0], s[1]))


@pytest.mark.parametrize("bits", [3, 10])
def test_top_matches(spark, bits):
    rows = made_up_vectors(1)
    found = top_matches(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, k=7, scale=64, bits=bits).collect()
    vectors = usable(rows, 64, labelled=False)
    assert sorted(map(tuple, found)) == sorted((q, n + 1, i, s) for q in vectors if q % 10 == 0 for n, (s, i) in enumerate(ranked(vectors, q)[:7]))


def test_few_or_no_vectors(spark):
    few = [(0, [1.0, 0.0], 1, ""), (1, [1.0, 1.0], 1, ""), (2, [-1.0, 0.0], 2, "")]
    found = top_matches(spark.createDataFrame(few, SCHEMA), F.col("vec_id") == 0, k=5, scale=1)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 1, 1, 1), (0, 2, 2, -1)]
    none = spark.createDataFrame([], SCHEMA)
    assert top_matches(none, F.col("vec_id") == 0).count() == 0
    assert hard_negatives(none, F.col("vec_id") == 0).count() == 0


def test_rows_that_share_an_id_count_once(spark):
    rows = [(0, [1.0], 1, "")] * 3 + [(1, [2.0], 1, ""), (1, [3.0], 1, "")]
    found = top_matches(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0, scale=1).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 3)]


def test_hard_negatives(spark):
    rows = made_up_vectors(2)
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, positives=3, negatives=4, scale=16).collect()
    vectors, expected = usable(rows, 16, labelled=True), []
    for anchor in (i for i in vectors if i % 10 == 0):
        others = ranked(vectors, anchor)
        for score, positive in [o for o in others if vectors[o[1]][1] == vectors[anchor][1]][:3]:
            hard = [o for o in others if vectors[o[1]][1] != vectors[anchor][1] and 30 * score <= 100 * o[0] <= 90 * score][:4]
            expected += [(anchor, positive, n + 1, i, score, s) for n, (s, i) in enumerate(hard)]
    assert sorted(map(tuple, found)) == sorted(expected)
