"""Vectors with whole-number components, packed into blocks that are multiplied as matrices."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroute.llm.corpus import text_batches

BLOCK = 4096
#: Vectors that one task compares with others, at least where there are so many.
PART = 250_000
LONG = np.iinfo(np.int64)
#: Scores beyond are held at this size.
MOST = 2 ** 61

#: Deals the rows of a matrix into groups, as one row-number array a group.
Grouping = Callable[[np.ndarray], list[np.ndarray]]


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def _matrix(vectors: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """floor(scale * x) of every component, and which vectors have only finite ones; short vectors end in zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    matrix = np.zeros((len(lengths), max(lengths, default=0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.floor(scale * flat)
    return matrix, np.isfinite(matrix).all(axis=1)


def _schema(columns: Sequence[str]) -> pa.Schema:
    return pa.schema([("width", pa.int32()), ("vectors", pa.binary()), *((c, pa.binary()) for c in columns)])


def packed(rows: DataFrame, scale: int, columns: Sequence[str], vector: str = "embedding", block: int = BLOCK,
           grouped: Grouping | None = None) -> DataFrame:
    """One row per block of up to ``block`` vectors: width, vectors, and each of ``columns`` (whole numbers, not NULL).

    Vectors that are absent or have an absent or infinite component are left out.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix, usable = _matrix(batch.column(0), scale)
            held = {c: batch.column(i + 1).to_numpy(zero_copy_only=False) for i, c in enumerate(columns)}
            chosen = np.flatnonzero(usable)
            for group in grouped(matrix[chosen]) if grouped else [np.arange(len(chosen))]:
                for start in range(0, len(group), block):
                    at = chosen[group[start:start + block]]
                    small = np.abs(matrix[at]).max(initial=0) < 2 ** 24
                    values = [[matrix.shape[1]], [matrix[at].astype(np.float32 if small else np.float64).tobytes()],
                              *([held[c][at].astype(np.int64).tobytes()] for c in columns)]
                    yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(values, _schema(columns))], schema=_schema(columns))

    there = rows.where(F.col(vector).isNotNull()).select(vector, *(F.col(c).cast("bigint") for c in columns))
    return there.mapInArrow(pack, "width int, vectors binary, " + ", ".join(f"{c} binary" for c in columns))


def stored(rows: DataFrame, path: str, scale: int, columns: Sequence[str], **how) -> DataFrame:
    """``packed`` rows, written once to be read by every pass over them."""
    with text_batches(rows.sparkSession, how.get("block", BLOCK)):
        packed(rows, scale, columns, **how).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def one_per_id(rows: DataFrame, *columns: str) -> DataFrame:
    """vec_id, embedding and ``columns``, dealt out evenly: of rows that share a vec_id, the greatest in these columns."""
    values = ["embedding", *columns]
    there = rows.where("vec_id is not null and embedding is not null")
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, -(-there.count() // PART))
    return there.groupBy("vec_id").agg(F.max(F.struct(*values)).alias("row")).select("vec_id", "row.*").repartition(parts)


def gathered(queries: DataFrame) -> DataFrame:
    """Queries in as few partitions as ``PART`` allows, so that they fill whole blocks."""
    return queries.repartition(max(1, -(-queries.count() // PART)))


class Block:
    """A packed row as numpy arrays: ``vectors`` and the other columns by name."""

    def __init__(self, row: dict, prefix: str = "") -> None:
        self.columns = {c.removeprefix(prefix): np.frombuffer(v, np.int64) for c, v in row.items()
                        if c.startswith(prefix) and isinstance(v, bytes) and c != f"{prefix}vectors"}
        count, width = len(next(iter(self.columns.values()))), row[f"{prefix}width"]
        data = row[f"{prefix}vectors"]
        kind = np.float64 if len(data) == 8 * count * width else np.float32
        self.vectors = np.frombuffer(data, kind).reshape(count, width)

    def __getitem__(self, column: str) -> np.ndarray:
        return self.columns[column]


def lengths(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", matrix, matrix, dtype=np.float64))


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number rows; those beyond ``MOST`` are held there."""
    width = min(left.shape[1], right.shape[1])
    left, right = left[:, :width], right[:, :width]
    most = lengths(left).max(initial=0) * lengths(right).max(initial=0)
    for kind, exact in ((np.float32, 2 ** 24), (np.float64, 2 ** 53)):
        if most < exact:
            return (left.astype(kind, copy=False) @ right.astype(kind, copy=False).T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(left) @ whole(right).T, -MOST, MOST).astype(np.int64)


def paired(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every block of ``left`` beside every block of ``right``, whose columns get the prefix ``other_``.

    The blocks of a stated set of queries meet all others here, never row by row: a task
    holds one partition of either side, and nothing is sent to all executors.
    """
    others = right.toDF(*(f"other_{c}" for c in right.columns))
    return left.hint("shuffle_replicate_nl").crossJoin(others)


def meetings(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[Block, Iterator[Block]]]:
    """Each left block of ``paired`` with the right blocks that it meets in this task."""
    rows = ({name: batch.column(i)[at].as_py() for i, name in enumerate(batch.schema.names)}
            for batch in batches for at in range(batch.num_rows))
    for _, group in groupby(rows, key=lambda row: row[key]):
        first = next(group)

        def others(first: dict = first, group: Iterator[dict] = group) -> Iterator[Block]:
            yield Block(first, "other_")
            for row in group:
                yield Block(row, "other_")

        yield Block({k: v for k, v in first.items() if not k.startswith("other_")}), others()


class Best:
    """The best ``most`` candidates of every query so far: by score, then by smaller id."""

    def __init__(self, queries: int, most: int) -> None:
        self.queries, self.most = queries, most
        self.found = np.empty((3, 0), np.int64)
        #: A candidate must score this much to count: the last kept one's score once there are enough.
        self.least = np.full(queries, LONG.min)

    def add(self, query: np.ndarray, score: np.ndarray, candidate: np.ndarray) -> None:
        if not len(query):
            return
        found = np.concatenate([self.found, [query, score, candidate]], axis=1)
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        place = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        self.found = found[:, place < self.most]
        last = found[:, place == self.most - 1]
        self.least[last[0]] = last[1]
