"""Hash trees against a plain recursion over small made-up documents."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from skyroute.llm import merkle

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, leaf string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def root_and_proofs(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and per leaf the digests beside its path."""
    if len(leaves) == 1:
        return leaves[0], [[]]
    runs = [leaves[i:i + 8] for i in range(0, len(leaves), 8)]
    root, above = root_and_proofs([digest("".join(run)) for run in runs])
    return root, [[d for j, d in enumerate(run) if j != i] + above[r] for r, run in enumerate(runs) for i in range(len(run))]


def made_up_documents(spark_count: int) -> list[tuple]:
    rows = [(i, "web", "en", i, f"Text {i}", "x") for i in range(spark_count)]
    rows += [(5000 + i, None, None, None, None, None) for i in range(9)]
    rows += [(6000, "ä", "", 0, "", None), (6001, "a", "ß", 1, "long " * 100_000, None)]
    return rows


@pytest.mark.parametrize("together", [8, 4096])
def test_proofs_match_a_plain_tree(spark, monkeypatch, together):
    monkeypatch.setattr(merkle, "TOGETHER", together)
    rows = made_up_documents(70)
    docs = spark.createDataFrame(rows, SCHEMA)
    changed = F.when(F.col("doc_id") == 3, F.lit("forged")).otherwise(F.col("text"))
    shown = merkle.record_digest(["doc_id", "source", "lang", "n_chars", changed])
    found = {r["doc_id"]: r for r in merkle.document_proofs(docs, shown).withColumn("folded", merkle.folded("shown")).collect()}
    trees: dict = {}
    for row in sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0])):
        trees.setdefault(row[2], []).append(row)
    built = {lang: root_and_proofs([leaf(r) for r in members]) for lang, members in trees.items()}
    root, above = root_and_proofs([subroot for subroot, _ in built.values()])
    assert len(found) == len(rows)
    for (lang, members), upper in zip(trees.items(), above):
        for row, proof in zip(members, built[lang][1]):
            got = found[row[0]]
            assert (got["leaf"], got["subroot"], got["root"]) == (leaf(row), built[lang][0], root)
            assert "".join(got["proof"]) == "".join(proof + upper)
            assert (got["folded"] == root) == (row[0] != 3)


def test_a_partition_lacks_only_nodes_beside_its_own():
    assert list(merkle.missing_nodes(range(8, 16), 20)) == [(1, 0), (1, 2)]
    assert list(merkle.missing_nodes([0, 9], 10)) == [(0, p) for p in range(1, 8)] + [(0, 8)]
    assert list(merkle.missing_nodes(range(20), 20)) == []


def test_one_document_none_and_repeated_rows(spark):
    one = spark.createDataFrame([(1, "a", "en", 1, "b", None)], SCHEMA)
    row = merkle.document_proofs(one, merkle.record_digest(merkle.FIELDS)).first()
    assert row["leaf"] == row["subroot"] == row["root"] and row["proof"] == []
    assert merkle.document_proofs(one.limit(0), merkle.record_digest(merkle.FIELDS)).count() == 0
    twice = merkle.document_proofs(one.union(one), merkle.record_digest(merkle.FIELDS)).collect()
    assert [r["root"] for r in twice] == [digest(twice[0]["leaf"] * 2)] * 2
