"""Encoding texts to token ids and decoding them, inside a Spark plan.

Ids come from prefix tables (see ``word_bpe``): the last token of every prefix
is stored and back-pointers are followed from the end of each word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroute.llm import word_bpe
from skyroute.llm.corpus import documents, free_name, tokenizer_file, whole_text


def _lists(packed: list[bytes]) -> pa.ListArray:
    offsets = np.cumsum([0, *(len(p) // 4 for p in packed)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(packed), np.int32))


def _text(tokens: list[str], ids: list[int]) -> str:
    return " ".join(map(tokens.__getitem__, ids))


def encoded(text: Column, tokenizer: str) -> Column:
    """Token ids of a whole text; none for an empty or absent one."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        bpe = word_bpe.load(tokenizer)
        return _lists([bpe.encode(t.as_py()) for t in texts])

    return encode(whole_text(text))


def round_trip(text: Column, tokenizer: str) -> Column:
    """``ids`` as from ``encoded`` and ``decoded``, the text that ``decoded`` makes of them, with the text encoded once."""

    @F.arrow_udf("ids array<int>, decoded string")
    def encode_and_decode(texts: pa.Array) -> pa.Array:
        bpe = word_bpe.load(tokenizer)
        packed = [bpe.encode(t.as_py()) for t in texts]
        back = [_text(bpe.tokens, np.frombuffer(p, np.int32).tolist()) for p in packed]
        return pa.StructArray.from_arrays([_lists(packed), pa.array(back, pa.string())], ["ids", "decoded"])

    return encode_and_decode(whole_text(text))


def decoded(ids: Column, tokenizer: str) -> Column:
    """The text that a list of ids stands for: its tokens, joined by a blank,
    as for any tokenizer file without a decoder.  No ids give an empty text."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        tokens = word_bpe.load(tokenizer).tokens
        return pa.array([_text(tokens, x.as_py() or []) for x in lists], pa.string())

    return decode(ids)


def encode_documents(docs: DataFrame, tokenizer: str | None = None, column: str = "token_ids") -> DataFrame:
    """All columns of ``docs`` plus the ids of its ``text``.

    If ``docs`` already has a column of that name, the new one gets an underscore in front.
    """
    ids = encoded(F.col("text"), tokenizer or tokenizer_file("word_bpe_49k.json"))
    return docs.withColumn(free_name(docs, column), ids)


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: number of tokens, and SHA-256 digests of its ids (decimal,
    joined by blanks) and of the text decoded from them."""
    tried = round_trip(F.col("text"), tokenizer_file("word_bpe_49k.json"))
    return documents(spark, folder).select("doc_id", tried.alias("tried")).select(
        "doc_id", F.size("tried.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tried.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("tried.decoded", 256).alias("decoded_sha256"))
