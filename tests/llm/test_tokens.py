"""Prefix-table encoding against the tokenizer library itself."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyroute.llm import bpe_codec, token_counts, word_bpe
from tests.conftest import data_dir

# Made-up texts: odd letters, special tokens inside words, blanks of all kinds, nothing at all.
ODD = ["", " ", "\n\n", "Hello, World!", "it's we've THEY'LL 'v", "<|endoftext|>", "a<|endoftext|><|startoftext|>b <|endof",
       "Ça déjà vu — straße ĲSSEL İstanbul ΑΣ", "été  x y\x85z\x1cw", "中文没有空格" * 50, "aaaaaaaaaaaaaaab" * 40,
       "😀👩‍👩‍👧 ½ ² 1234", "x" * 5000, "re re're 're"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def library_ids(library, text):
    return library.encode(text, add_special_tokens=False).ids


def test_random_texts_encode_as_the_library_does(path, library):
    bpe, rng = word_bpe.load(path), random.Random(7)
    letters = "aaabcdeehiilmnnoorsstttuéüßñœ'’ .,!?12|<>中😀Ώ\t\n\xa0"
    texts = ODD + ["".join(rng.choice(letters) for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    for text in texts:
        assert np.frombuffer(bpe.encode(text), np.int32).tolist() == library_ids(library, text), text


def test_prefix_counts_are_the_counts_of_the_prefixes(path, library):
    bpe = word_bpe.load(path)
    for word in ("interconnectedness", "aaaaaaaaaaa", "thtionerwh", "x"):
        assert bpe.prefix_counts(word) == [len(library_ids(library, word[:i])) for i in range(len(word) + 1)]


def test_budget_cut_is_the_longest_that_fits(path, library):
    bpe = word_bpe.load(path)
    pieces = "the interconnectedness of thtionerwh things, ondes <|endoftext|> erwhing".split()
    size = lambda text: len(library_ids(library, text))
    for limit in range(25):
        got = token_counts.measure(bpe, " ".join(pieces), limit)
        fit = max(k for k in range(len(pieces) + 1) if size(" ".join(pieces[:k])) <= limit)
        assert (got["n_tokens"], got["pieces_in_limit"]) == (size(" ".join(pieces)), fit)
        if fit < len(pieces) and pieces[fit].isalpha():
            left = limit - size(" ".join(pieces[:fit]))
            assert got["tail_in_limit"] == max(i for i in range(len(pieces[fit])) if size(pieces[fit][:i]) <= left)


def test_round_trip_columns(spark, path, library):
    rows = [(i, t, "kept") for i, t in enumerate([*ODD, None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    out = bpe_codec.encode_documents(docs, path)
    assert out.columns == ["doc_id", "text", "token_ids", "_token_ids"]
    got = {r.doc_id: r for r in out.select("*", bpe_codec.decoded(F.col("_token_ids"), path).alias("back")).collect()}
    for i, text, _ in rows:
        ids = library_ids(library, text or "")
        assert got[i]["_token_ids"] == ids and got[i].back == library.decode(ids, skip_special_tokens=False)
    assert bpe_codec.encode_documents(docs.limit(0), path).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_document_queries(spark, library, scale):
    folder = data_dir(scale)
    texts = sorted((r.doc_id if r.doc_id is not None else -1, r.text or "") for r in spark.read.parquet(f"{folder}/documents.parquet").collect())
    counts = token_counts.document_token_counts(spark, folder).collect()
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.n_bytes, r.n_tokens, r.over_limit) for r in counts) == sorted(
        (i, len(t.encode()), n := len(library_ids(library, t)), n > 2048) for i, t in texts)
    ids = bpe_codec.document_token_ids(spark, folder).collect()
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in ids) == sorted(
        (i, len(x := library_ids(library, t)), digest(" ".join(map(str, x))), digest(library.decode(x, skip_special_tokens=False))) for i, t in texts)
