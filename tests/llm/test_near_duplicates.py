"""Near-duplicate components against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from skyroute.llm import near_duplicates
from skyroute.llm.shingles import word_hashes
from skyroute.operators.components import connected_components
from tests.conftest import data_dir


def expected(rows, size, similarity):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(size, len(words))
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set())
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 10 * min(len(a), len(sets[j])) >= max(len(a), len(sets[j])) and 100 * len(a & sets[j]) >= similarity * len(a | sets[j]):
                group[top(i)] = top(j)
    ids = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            ids[top(i)] = min(ids.get(top(i), doc), doc)
    none = lambda x: -1 if x is None else x
    return sorted((none(rows[i][0]), len(s), none(ids.get(top(i)) if s else rows[i][0])) for i, s in enumerate(sets))


def result(df):
    none = lambda x: -1 if x is None else x
    return sorted((none(r.doc_id), r.n_shingles, none(r.component_id)) for r in df.collect())


def made_up_copies(seed):
    """Texts of all lengths with copies that differ in a few words, in chains and in crowds."""
    rng, texts = random.Random(seed), [None, "", " \n", "One", "one", "one two", "ONE two", "one two three four"]
    for length in (9, 12, 20, 45, 90, 200):
        text = [f"w{rng.randint(0, 5000)}" for _ in range(length)]
        for _ in range(25):
            texts.append(" ".join(text))
            if rng.random() < 0.3:
                text = texts[-rng.randint(1, 5)].split() if texts[-1] else text
            text = text[:]
            for _ in range(rng.randint(0, 1 + length // 60)):
                text[rng.randrange(len(text))] = f"x{rng.randint(0, 9)}"
    rng.shuffle(texts)
    return [(i, t) for i, t in enumerate(texts)] + [(None, texts[5]), (3, texts[3])]


@pytest.mark.parametrize(("size", "similarity"), [(3, 90), (5, 80)])
def test_components_match_all_pairs(spark, size, similarity):
    rows = made_up_copies(size)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component string")
    assert result(near_duplicates.near_duplicates(docs, size, similarity)) == expected(rows, size, similarity)


def test_small_groups_match_all_pairs(spark):
    # Made-up groups of three: two copies only just link to the original, and not to each other.
    rng, rows = random.Random(7), []
    for group in range(250):
        text = [f"g{group}w{i}" for i in range(rng.randint(49, 56))]
        copies = [text, text[:], text[:]]
        copies[1][rng.randint(5, 15)] = copies[2][rng.randint(30, 40)] = "x"
        rows += [(3 * group + i, " ".join(words)) for i, words in enumerate(copies)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert result(near_duplicates.near_duplicates(docs, 5, 80)) == expected(rows, 5, 80)


def test_documents_match_all_pairs(spark):
    folder = data_dir("odd")
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    assert result(near_duplicates.document_near_duplicates(spark, folder)) == expected(rows, 3, 90)


def test_a_word_longer_than_a_piece_is_one_word():
    long = "Ab" * (3 << 18)  # 1.5 MB
    for text in (f"{long} b c", f"a {long} c", f"{long}", f"{long} {long[:-1]} x", "a" * (1 << 20) + " b"):
        hashes = word_hashes(text)
        assert len(hashes) == len(text.split())
    assert list(word_hashes(f"x {long} y")) == [*word_hashes("x"), *word_hashes(long.lower()), *word_hashes("y")]
    assert word_hashes(long)[0] != word_hashes(long[:-1])[0]


def test_one_row_of_a_group_stays_whatever_its_id(spark):
    # Made-up texts: near copies with their own, the same or no id; a clean text shares an id with a copy.
    text = [f"w{i}" for i in range(100)]
    copies = [" ".join([*text[:i], "x", *text[i + 1:]]) for i in (5, 50, 95)]
    clean = " ".join(f"c{i}" for i in range(50))
    rows = [(4, " ".join(text)), (7, copies[0]), (7, clean), (None, copies[1]), (4, copies[2]), (8, ""), (9, None), (None, "alone")]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, component string")
    kept = near_duplicates.keep_one_similar(docs)
    assert kept.columns == docs.columns
    got = [(r.doc_id, r.text) for r in kept.collect()]
    group = [row for row in got if row[1] in (" ".join(text), copies[2])]
    assert len(group) == 1 and sorted(map(str, got)) == sorted(map(str, [*group, (7, clean), (8, ""), (9, None), (None, "alone")]))


def test_no_rows(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901), (950, 950)], "src long, dst long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert len({found[i] for i in range(301)}) == 1 and found[900] == found[901] != found[0] and len(found) == 304
