"""Held-out accuracy of the learned scores, and the mixture's promises."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from skyroute.llm import mixing, quality_ranking, toxicity
from tests.conftest import data_dir

# Made-up rows: no text, no words, no source, repeated rows, a source of one long text.
ODD = [(None, None, None), (1, "", "a"), (2, "a b c", "a"), (2, "a b c", "a"), (3, "x " * 900, "b"), *((i, "w " * (i % 9), "c") for i in range(10, 400))]


def accuracy(rows, labels, label, predicted):
    marks = {r["doc_id"]: r[label] for r in labels.collect()}
    tested = [(r[predicted], marks[r["doc_id"]]) for r in rows if r["held_out"] and r["doc_id"] in marks]
    rate = lambda want: np.mean([int(p) == want for p, y in tested if y == want])
    return rate(0), rate(1)


@pytest.mark.parametrize(("query", "label", "predicted"), [
    (quality_ranking.document_quality_scores, "quality", "predicted"), (toxicity.document_toxicity, "toxic", "toxic")])
def test_held_out_accuracy(spark, query, label, predicted):
    folder = data_dir("sf0.1")
    rows = query(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert min(accuracy(rows, spark.read.parquet(f"{folder}/labels.parquet"), label, predicted)) > 0.93


def test_models_on_odd_rows(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string, source string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    quality, severe = quality_ranking.learn(docs, none), toxicity.learn(docs, none)
    got = docs.select(quality_ranking.quality_score(docs["text"], quality).alias("q"), toxicity.expected_severity(docs["text"], severe).alias("t")).collect()
    assert all(r.q == pytest.approx(0.7) and r.t < 0.01 for r in got)


def test_ordinal_fit_recovers_order():
    rng = np.random.default_rng(3)
    rows = rng.integers(0, 2, (4000, 6)).astype(float)
    grades = np.digitize(rows @ [3, 2, 0, 0, -1, 0] + rng.logistic(size=4000), [1.0, 3.0])
    weights, thresholds = toxicity.fit(rows, grades)
    assert thresholds[0] < thresholds[1] and np.allclose(weights, [3, 2, 0, 0, -1, 0], atol=0.35) and np.allclose(thresholds, [1, 3], atol=0.4)


def test_targets_share_by_weight_up_to_twice_the_size():
    assert mixing.source_targets([100, 100, 100], [3, 1, 2]) == pytest.approx([200, 250 / 3, 500 / 3])
    assert mixing.source_targets([10, 0, 90], [3, 1, 2]) == pytest.approx([20, 0, 130])
    assert mixing.source_targets([], []) == []


def test_quotas_add_up():
    quotas = mixing.shard_quotas([1000, 0, 3, 77], 7)
    assert quotas.shape == (7, 4) and quotas.sum(axis=0).tolist() == [1000, 0, 3, 77]
    assert max(quotas.sum(axis=1)) - min(quotas.sum(axis=1)) <= 3


def test_long_texts_leave_room_to_short_ones():
    # Made-up sizes: the long text comes before the target is met, and does not fit.
    sizes = [1] * 20 + [40] + [1] * 40
    drawn = mixing.drawn_blocks(sizes, 35)
    assert sum(s for s, d in zip(sizes, drawn, strict=True) if d) == 35 and not drawn[20]
    assert mixing.drawn_blocks([0, 9, 0, 2], 6) == [True, False, False, True]
    assert mixing.drawn_blocks([9], 6) == [True] and mixing.drawn_blocks([9], 4) == [False] and mixing.drawn_blocks([0, 1], -1.0) == [False, False]


@pytest.mark.parametrize("scale", [None, "sf0.01"])
def test_mixture_meets_targets(spark, scale):
    docs = spark.createDataFrame(ODD, "doc_id long, text string, source string") if scale is None else spark.read.parquet(data_dir(scale) + "/documents.parquet")
    rows = mixing.mixture(docs).collect()
    assert len(rows) == docs.count()
    block = {str(r["row"]): (r["from"], r["block"]) for r in mixing._sized(docs).collect()}
    taken, target, left_out, largest = defaultdict(int), {}, defaultdict(int), defaultdict(int)
    for r in rows:
        assert len(r.shards) <= 2 and r["size"] == len((r["row"]["text"] or "").split())
        source = r["row"]["source"]
        taken[source] += r["size"] * len(r.shards)
        target[source], largest[source] = r.target, max(largest[source], r["size"])
        if r["size"] and len(r.shards) <= r.target // r.source_size:
            left_out[block[str(r["row"])]] += r["size"]
    # no source misses its target by more than half of the smallest block left out, or of the largest if none is
    for source, wanted in target.items():
        spare = [n for (s, _), n in left_out.items() if s == source] or [largest[source]]
        assert abs(taken[source] - wanted) <= min(spare) / 2 + 1e-6
    again = {(str(r["row"]), tuple(r.shards)) for r in mixing.mixture(docs.repartition(3)).collect()}
    assert again == {(str(r["row"]), tuple(r.shards)) for r in rows}
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(len(r.shards) for r in rows)
    assert mixing.mix_documents(docs.limit(0)).count() == 0
