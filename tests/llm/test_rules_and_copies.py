"""Quality rules and exact duplicates against plain Python over the same rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from skyroute.llm import exact_dedup, mixing, quality_rules
from tests.conftest import data_dir

# Made-up texts with blanks of all kinds, repeated lines and repeated passages.
TEXTS = [None, "", " \n\t ", "one", "a b c a b c", "a a a a a", "x y\nx y\n\nx y\n x y", "a b c d a b c x b c d",
         "## 50% off <b> | & $", "wörter\x0bmit\x0cUmlaut\r\nund\xa0mehr", "same words here " * 400, " ".join(map(str, range(100, 160))),
         "tab\tseparated\n" * 3, "😀 😀 😀 😀"]


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {p + k for p in range(len(words) - 2) if windows[tuple(words[p:p + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


@pytest.mark.parametrize("scale", [None, "odd", "sf0.001"])
def test_measures_match_plain_python(spark, scale):
    docs = (spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string") if scale is None
            else spark.read.parquet(data_dir(scale) + "/documents.parquet").select("doc_id", "text"))
    got = quality_rules.ledger(docs).select("key.doc_id", *quality_rules.MEASURES).collect()
    key = lambda row: tuple(-1 if x is None else x for x in row)
    assert sorted(map(key, got)) == sorted(key((r.doc_id, *measures(r.text))) for r in docs.collect())


def test_policies_and_ablations(spark):
    rows = spark.createDataFrame([(0,), (1,), (1,), (3,), (4,)], "failed int")
    assert rows.where(quality_rules.passes("base")).count() == 2
    got = {r["rule"]: (r.n_failed, r.n_only_this) for r in quality_rules.ablations(rows).collect()}
    assert (got["few_words"], got["repeated_passages"], got["symbols"], got["long_words"]) == ((3, 2), (1, 0), (1, 1), (0, 0))


def test_filter_keeps_columns_and_base_verdict(spark):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, failed string, n_words int")
    kept = quality_rules.keep_good_texts(docs)
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.collect()] == [11]
    assert quality_rules.keep_good_texts(docs.limit(0)).count() == 0


def expected_copies(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r.text or ""].append(-1 if r.doc_id is None else r.doc_id)
    return sorted((i, max(ids), len(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_copies_match_plain_grouping(spark, scale):
    folder = data_dir(scale)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    got = exact_dedup.document_copies(spark, folder).collect()
    none = lambda x: -1 if x is None else x
    assert sorted((none(r.doc_id), none(r.keep_id), r.group_size, r.text_sha256) for r in got) == expected_copies(docs.collect())
    texts = docs.select(F.coalesce("text", F.lit(""))).distinct().count()
    kept = [r for r in got if r.kept]
    assert len(kept) == texts == len({r.text_sha256 for r in kept}) and all(r.doc_id == r.keep_id for r in kept)
    stays = exact_dedup.keep_one_copy(docs)
    assert stays.columns == docs.columns
    assert sorted(none(r.doc_id) for r in stays.collect()) == sorted(none(r.doc_id) for r in kept)


def test_copies_of_odd_rows(spark):
    rows = [(1, "a", 5), (1, "a", 5), (None, "a", 1), (None, None, 2), (None, "", 2), (7, "b", 3), (3, "b", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest int")
    stays = exact_dedup.keep_one_copy(docs).collect()
    assert sorted((r.doc_id or 0, r.text or "", r.digest) for r in stays) == [(0, "", 2), (1, "a", 5), (7, "b", 3)]
    assert exact_dedup.keep_one_copy(docs.limit(0)).count() == 0


def test_only_overfull_buckets_split():
    finest = 1 << exact_dedup.FINEST_DEPTH
    assert set(exact_dedup.directory({}, 10)) == {0}
    assert len(set(exact_dedup.directory({i: 1 for i in range(finest)}, finest // 8))) == 8
    assert set(exact_dedup.directory({0: 5, finest - 1: 5}, 5)) == {0, finest // 2}
    crowded = exact_dedup.directory({0: 50, finest - 1: 1}, 5)
    assert len(set(crowded)) == exact_dedup.FINEST_DEPTH + 1 and crowded.count(finest // 2) == finest // 2


def test_copies_are_found_in_split_buckets(spark, tmp_path):
    rows = [(i, f"text {i % 60}") for i in range(200)]
    exact_dedup.write_index(spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path / "index"), capacity=3)
    assert spark.read.parquet(str(tmp_path / "index" / "entries")).select("bucket").distinct().count() > 10
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.copies(spark, str(tmp_path / "index")).collect()}
    last = {text: i for i, text in rows}
    assert got == {i: (last[t], sum(t == u for _, u in rows), last[t] == i) for i, t in rows}


@pytest.mark.parametrize("stage", [exact_dedup.keep_one_copy, mixing.mix_documents])
def test_texts_move_once(spark, capsys, stage):
    # Made-up documents, with the join of exact duplicates planned as for a corpus too large to send to every task.
    docs = spark.createDataFrame([(i, "ab"[i % 2], f"text {i // 2}") for i in range(20)], "doc_id long, source string, text string")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1" if stage is exact_dedup.keep_one_copy else "1MB")
    try:
        stage(docs).explain()
    finally:
        spark.conf.set(threshold, before)
    plan = capsys.readouterr().out
    # what stands above the scan of the documents works on their texts
    assert plan[:plan.index("Scan ExistingRDD")].count("Exchange") == 1
