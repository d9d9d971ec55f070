"""Labelled documents: which of them a model may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyroute.llm.corpus import whole_text

MOST_ROWS = 20_000


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document is kept for tests: a quarter of all, by its id."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(key.cast("string")) % 4 == 2, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, most: int = MOST_ROWS) -> DataFrame:
    """``text`` and ``label`` of at most ``most`` labelled documents that are not held out.

    The rows are chosen by a hash of their ids, so the sample does not depend on
    the order of the data.  The bound also makes the join with the texts a broadcast.
    """
    rows = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
            .select("doc_id", F.col(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "label").limit(most))
    return docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(rows), "doc_id").select("text", "label")
