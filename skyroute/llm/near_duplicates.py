"""Documents whose word shingles nearly coincide, joined exactly in the Jaccard metric.

Unrelated texts share no shingle, so they lie at distance 1 from each other and
from every pivot: pivots alone cannot part a corpus.  The first regions come from
the sets themselves.  Two sets within distance ``1 - similarity`` differ in a
bounded number of shingles; when shingles are dealt over more classes than that,
some class holds the same shingles in both.  A region is all sets that agree in
one class, and every set enters just enough regions to meet all that it links with.
Bounds on set sizes are windows around the empty set: a set near the edge of a size
range also enters the neighbouring range.

Inside a region one set is the pivot, and members measure their distance to it.
Members within reach of the pivot are one component, which settles a region of near
copies at once, however large.  Regions that still hold several components
are joined again with ever more pivots, until every member has been one.  A new pivot
meets only members of other components whose distance to the first pivot differs
from its own by no more than the reach (the triangle inequality), whose parity bits
differ in no more places than linked sets may (a shingle in just one of two sets turns
one bit).  No pair that could link is left out.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroute.llm.corpus import documents, text_batches, whole_text
from skyroute.llm.shingles import BASE, STEP, mix, shingle_set
from skyroute.operators.components import connected_components
from skyroute.session import work_dir

WORDS, SIMILARITY = 5, 80
RANGE = 1.5
RANGE_BITS = np.uint64(127)
HALF = np.uint64((1 << 32) - 1)
FIRST_PIVOTS = 32
PARITIES = 1024
FILTER_BITS = 1 << 26
SKETCH = "struct<n:long,digest:binary,id:long,regions:array<long>,parity:array<long>>"


#: Lower ends of the size ranges.
BOUNDS = [1]
while BOUNDS[-1] < 1 << 40:
    BOUNDS.append(max(BOUNDS[-1] + 1, int(BOUNDS[-1] * RANGE)))


@lru_cache(maxsize=100_000)
def size_ranges(n: int, similarity: int) -> list[tuple[int, int, int]]:
    """The ranges of a set with ``n`` shingles, each as (number, classes, most shingles that a linked set differs in).

    Two linked sets meet in the range of the smaller one.  If that has ``m``
    shingles, they differ in at most ``m * (100 - similarity) / similarity``.
    """
    differ = lambda m: m * (100 - similarity) // similarity
    own = bisect_right(BOUNDS, n) - 1
    at = [own] + [j for j in range(own - 1, -1, -1) if 100 * (BOUNDS[j + 1] - 1) >= similarity * n]
    tops = [(j, BOUNDS[j + 1] - 1) for j in at]
    return [(j, differ(top) * 5 // 4 + 2, differ(min(n, top))) for j, top in tops if differ(min(n, top))]


def set_regions(shingles: np.ndarray, ranges: list[tuple[int, int, int]]) -> np.ndarray:
    """Regions of a set: numbers of classes, equal for sets that hold the same shingles there; the low bits name the range.

    A shingle in just one of two linked sets spoils one class.  So if more classes hold
    shingles than may be spoiled, the sets agree in one that does, and the smallest
    number they share is among the first of both: one more than may be spoiled are
    enough.  Only sets with fewer such classes also meet in empty ones.
    """
    out, values = [], mix(shingles * BASE + np.uint64(1))
    for number, classes, differ in ranges:
        dealt = ((values >> np.uint64(17)) % np.uint64(classes)).astype(np.int64)
        # sums of 32-bit halves stay exact in doubles
        low, high = (np.bincount(dealt, half, classes).astype(np.uint64) for half in (values & HALF, values >> np.uint64(32)))
        numbers = mix(mix(low + (high << np.uint64(32))) + np.arange(classes, dtype=np.uint64) * STEP) & ~RANGE_BITS | np.uint64(number)
        full = numbers[np.bincount(dealt, minlength=classes) > 0]
        out.append(np.partition(full, differ)[:differ + 1] if len(full) > differ else numbers)
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def set_parity(shingles: np.ndarray) -> np.ndarray:
    """One bit for each of ``PARITIES`` classes of shingles, set if the class is odd; two sets differ in at least as many shingles as bits."""
    dealt = (mix(shingles * STEP + np.uint64(1)) % np.uint64(PARITIES)).astype(np.int64)
    return np.packbits(np.bincount(dealt, minlength=PARITIES) & 1).view(np.int64)


def _sketches(size: int, similarity: int) -> Callable:
    @F.arrow_udf(SKETCH)
    def sketch(texts: pa.Array) -> pa.Array:
        n, digests, regions, parity = [], [], [], []
        for text in texts:
            shingles = shingle_set(text.as_py(), size)
            n.append(len(shingles))
            digests.append(blake2b(shingles.tobytes(), digest_size=16).digest())
            regions.append(set_regions(shingles, size_ranges(len(shingles), similarity)).view(np.int64))
            parity.append(set_parity(shingles))
        lists = [pa.ListArray.from_arrays(np.cumsum([0, *map(len, x)]).astype(np.int32), np.concatenate([np.zeros(0, np.int64), *x]))
                 for x in (regions, parity)]
        ids = np.frombuffer(b"".join(digests), np.int64)[::2]
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(digests, pa.binary()), pa.array(ids), *lists],
                                          names=["n", "digest", "id", "regions", "parity"])

    return sketch


def _distances(size: int) -> Callable:
    @F.arrow_udf("struct<shared:long,total:long>")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        sets = lru_cache(maxsize=4096)(lambda text: shingle_set(text, size))
        shared, total = [], []
        for a, b in zip(left, right, strict=True):
            a, b = sets(a.as_py()), sets(b.as_py())
            shared.append(len(np.intersect1d(a, b, assume_unique=True)))
            total.append(len(a) + len(b) - shared[-1])
        return pa.StructArray.from_arrays([pa.array(shared, pa.int64()), pa.array(total, pa.int64())], names=["shared", "total"])

    return compare


def _may_hold(values: DataFrame) -> Callable:
    """A filter of fixed size (8 MB) that passes every number in the one column of ``values``, and few others."""
    spark, (name,) = values.sparkSession, values.columns
    bit = F.pmod(F.col(name), F.lit(FILTER_BITS)) + 1  # bitmaps count from 1
    parts = (values.select(F.bitmap_bucket_number(bit).alias("part"), F.bitmap_bit_position(bit).alias("at"))
             .groupBy("part").agg(F.bitmap_construct_agg("at").alias("bits")).collect())
    table = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in parts:
        at = (row["part"] - 1) * 4096
        table[at:at + 4096] = np.frombuffer(row["bits"], np.uint8)
    shared = spark.sparkContext.broadcast(table)

    @F.arrow_udf("boolean")
    def passes(numbers: pa.Array) -> pa.Array:
        place = numbers.to_numpy(zero_copy_only=False) % FILTER_BITS
        return pa.array((shared.value[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1)

    return passes


def _joined(places: DataFrame, links: DataFrame) -> DataFrame:
    """Components after more links: only the components and new nodes that these links touch are looked at."""
    ends = (links.join(places.toDF("src", "s"), "src", "left").join(places.toDF("dst", "d"), "dst", "left")
            .select(F.coalesce("s", "src").alias("src"), F.coalesce("d", "dst").alias("dst")))
    moves = connected_components(ends)
    moved = (places.join(moves.toDF("component", "to"), "component", "left")
             .select("node", F.coalesce("to", "component").alias("component")))
    return moved.unionByName(moves.join(places, "node", "left_anti")).checkpoint()


def near_duplicates(docs: DataFrame, size: int = WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two rows link when ``100 * shared >= similarity * total`` over their distinct
    shingles of ``size`` words; ``component_id`` is the smallest ``doc_id`` that
    links reach.  Texts without a word, absent ones included, link with nothing.
    Rows with an absent ``doc_id`` take part but name a component only if none of its rows has an id.
    """
    grouped = similar_rows(docs, size, similarity)
    smallest = grouped.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (grouped.join(smallest, "component", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_similar(docs: DataFrame, size: int = WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """``docs`` with one row of every group of similar texts: that with the smallest ``doc_id``, an absent one last.

    Rows are told apart by id and text, so a text that shares its id with a near copy
    stays.  Rows equal in both count as one: all of them stay or go.  Texts without a word stay.
    """
    rows = similar_rows(docs, size, similarity).where("component is not null").select(
        "component", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash").alias("row"))
    first = rows.groupBy("component").agg(F.min("row").alias("first"))
    later = rows.join(first, "component").where("not (row <=> first)").select("row.doc_id", "row.text_hash").distinct().checkpoint()
    text_hash = F.xxhash64(whole_text(docs["text"]))
    may_go = _may_hold(later.select("text_hash"))(text_hash)
    same = docs["doc_id"].eqNullSafe(later["doc_id"]) & (text_hash == later["text_hash"])
    # only texts that may go are moved to be looked up
    return docs.where(~may_go).union(docs.where(may_go).join(later, same, "left_anti"))


def similar_rows(docs: DataFrame, size: int, similarity: int) -> DataFrame:
    """Per row of ``docs``: doc_id, text_hash, n (shingles) and component, which rows that links connect share; NULL without a word."""
    spark = docs.sparkSession
    folder = work_dir(spark, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select("doc_id", whole_text().alias("text"))
    with text_batches(spark):
        sketches = stored(texts.select("doc_id", F.xxhash64("text").alias("text_hash"), _sketches(size, similarity)("text").alias("s"))
                          .select("doc_id", "text_hash", "s.*"), "sketches")
    cells = sketches.select("id", F.explode("regions").alias("region"))
    pivots = stored(cells.groupBy("region").agg(F.min("id").alias("pivot"), F.count(F.lit(1)).alias("rows")).where("rows > 1").drop("rows"), "pivots")
    shared = _may_hold(pivots.select("region"))
    members = stored(cells.where(shared("region")).join(pivots, "region").distinct(), "members")
    needed = members.where("id <> pivot").select(F.explode(F.array("id", "pivot")).alias("id")).distinct()
    chosen = sketches.join(needed, "id", "left_semi").groupBy("digest", "id", "n").agg(F.min("text_hash").alias("text_hash"), F.first("parity").alias("parity"))
    chosen = stored(chosen, "chosen")
    wanted = _may_hold(chosen.select("text_hash"))
    sources = texts.select(F.xxhash64("text").alias("text_hash"), "text").where(wanted("text_hash"))
    sets = stored(sources.dropDuplicates(["text_hash"]).join(chosen, "text_hash")
                  .select("id", "digest", "text", "n", "parity"), "sets")

    def measured(pairs: DataFrame, name: str) -> DataFrame:
        """Shared and total shingles of stored pairs of set ids; each side moves only the texts that stand on it."""
        left, right = (sets.where(_may_hold(pairs.select(end))(F.col("id"))) for end in ("id", "pivot"))
        both = (pairs.join(left.select("id", "digest", "text"), "id")
                .join(right.select(F.col("id").alias("pivot"), F.col("digest").alias("pivot_digest"), F.col("text").alias("pivot_text")), "pivot"))
        with text_batches(spark):
            return stored(both.select("id", "pivot", "digest", "pivot_digest", _distances(size)("text", "pivot_text").alias("d"))
                          .select("id", "pivot", "digest", "pivot_digest", "d.*"), name)

    links = lambda found: found.where(f"100 * shared >= {similarity} * total").select(F.col("digest").alias("src"), F.col("pivot_digest").alias("dst"))
    # at first every set meets the one pivot that it shares most regions with
    met = (members.where("id <> pivot").groupBy("id", "pivot").count()
           .groupBy("id").agg(F.max(F.struct("count", "pivot"))["pivot"].alias("pivot")))
    first = measured(stored(met, "pairs"), "distances")
    places = connected_components(links(first))
    reach = (100 - similarity) / 100 + 1e-9
    spread = (members.join(first.select("id", "pivot", (1 - F.col("shared") / F.col("total")).alias("away")), ["id", "pivot"], "left")
              .select("region", "id", F.when(F.col("id") == F.col("pivot"), 0.0).otherwise(F.col("away")).alias("away")))
    named = sets.select("id", "digest", "n")
    odd = sum((F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("p_parity")[i])) for i in range(PARITIES // 64)), F.lit(0))
    chance = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    been, upto, turn = 0.0, 0.0, 0  # sets with a chance below these have been pivots, or are now
    while upto < 1:
        turn += 1
        now = (spread.join(named, "id").join(places.withColumnRenamed("node", "digest"), "digest", "left")
               .select("region", "id", "away", "n", F.coalesce("component", "digest").alias("component")))
        # a region of two is settled if they have met; regions with the same members need one look
        open_regions = (now.groupBy("region").agg(F.min("component").alias("a"), F.max("component").alias("b"), F.count(F.lit(1)).alias("members"),
                                                  F.bool_or(F.col("away").isNull()).alias("unmet"), F.min("id").alias("first"), F.expr("bit_xor(xxhash64(id))").alias("all"))
                        .where("a <> b and (members > 2 or unmet)").groupBy("members", "first", "all").agg(F.min("region").alias("region")))
        open_regions = stored(open_regions.select("region", "members"), f"open-{turn}")
        most = open_regions.agg(F.max("members")).first()[0]
        if most is None:
            break
        rest = stored(now.join(open_regions, "region").join(sets.select("id", "parity"), "id"), f"members-{turn}")
        spread = rest.select("region", "id", "away")
        been, upto = upto, FIRST_PIVOTS ** turn / most
        upto = upto if upto * FIRST_PIVOTS < 1 else 1.0
        rest = rest.where(chance >= been)
        again = rest.where(chance < upto).select("region", *[F.col(c).alias(f"p_{c}") for c in ("id", "away", "component", "n", "parity")])
        pairs = (rest.join(again, "region")
                 .where((F.col("component") != F.col("p_component")) & F.coalesce(F.abs(F.col("away") - F.col("p_away")) <= reach, F.lit(True))
                        & (100 * F.least("n", "p_n") >= similarity * F.greatest("n", "p_n"))
                        & (odd * (100 + similarity) <= (F.col("n") + F.col("p_n")) * (100 - similarity)))
                 .select(F.least("id", "p_id").alias("id"), F.greatest("id", "p_id").alias("pivot")).distinct())
        places = _joined(places, links(measured(stored(pairs, f"pairs-{turn}"), f"distances-{turn}")))

    return sketches.join(places.withColumnRenamed("node", "digest"), "digest", "left").select(
        "doc_id", "text_hash", "n", F.when(F.col("n") > 0, F.coalesce("component", "digest")).alias("component"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return near_duplicates(documents(spark, folder), 3, 90)
