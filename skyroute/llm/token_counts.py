"""Token counts of whole texts, and how much of a text fits a token budget.

The encoder's prefix tables hold the exact token count of every prefix of a
word, so the place where a text reaches its budget is read off the table of
the one word that crosses it; nothing is encoded again for a truncated text.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroute.llm import word_bpe
from skyroute.llm.corpus import documents, tokenizer_file, whole_text

CONTEXT_TOKENS = 2048
COUNTS = "struct<n_tokens:long,pieces_in_limit:long,tail_in_limit:long>"


def fitting_bytes(bpe: word_bpe.WordBpe, chunk: str, left: int) -> int:
    """Leading bytes of a piece of text that ``left`` tokens can hold, by its words' prefix counts."""
    fits = 0
    for word in bpe.words(chunk):
        counts = [0, 1] if isinstance(word, int) else bpe.prefix_counts(word)
        if counts[-1] > left:
            return fits + max(i for i, n in enumerate(counts) if n <= left)
        fits += len(bpe.tokens[word]) if isinstance(word, int) else len(word)
        left -= counts[-1]
    return fits


def measure(bpe: word_bpe.WordBpe, text: str, limit: int) -> dict[str, int]:
    """Tokens of ``text``, the pieces between blanks that fit whole within ``limit``,
    and the leading (normalised) bytes of the next piece that still fit."""
    total, whole, tail = 0, 0, -1
    for chunk in word_bpe.chunks(text):
        size = len(bpe.encode_chunk(chunk)) // 4
        if tail < 0:
            if total + size > limit:
                tail = fitting_bytes(bpe, chunk, limit - total)
            else:
                whole += 1
        total += size
    return {"n_tokens": total, "pieces_in_limit": whole, "tail_in_limit": max(tail, 0)}


def token_measures(text: Column, tokenizer: str, limit: int) -> Column:
    """Struct of ``n_tokens``, ``pieces_in_limit`` and ``tail_in_limit``; an absent text has no tokens."""

    @F.arrow_udf(COUNTS)
    def measured(texts: pa.Array) -> pa.Array:
        bpe = word_bpe.load(tokenizer)
        return pa.array([measure(bpe, t.as_py(), limit) for t in texts],
                        pa.struct([(n, pa.int64()) for n in ("n_tokens", "pieces_in_limit", "tail_in_limit")]))

    return measured(whole_text(text))


def document_token_counts(spark: SparkSession, folder: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Per document: bytes and tokens of its whole text, whether it exceeds the
    context of ``limit`` tokens, and where it would have to be cut.

    Repeated documents give repeated rows; an absent text counts as empty.
    """
    counts = token_measures(F.col("text"), tokenizer_file("word_bpe_49k.json"), limit)
    return (documents(spark, folder)
            .select("doc_id", F.octet_length(whole_text()).cast("long").alias("n_bytes"), counts.alias("counts"))
            .select("doc_id", "n_bytes", "counts.n_tokens", (F.col("counts.n_tokens") > limit).alias("over_limit"),
                    "counts.pieces_in_limit", "counts.tail_in_limit"))
