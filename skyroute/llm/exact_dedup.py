"""Exact duplicates by an extendible-hash index in shared files.

Every text becomes a posting: its 64-bit key and its SHA-256 digest.  Postings lie in
buckets that share the leading bits of their keys.  A bucket that would hold too many
texts is split in two by one more bit, and so are its halves, while the others stay as
they are; the directory names the bucket of every run of leading bits.  Copies are
found and looked up within buckets only.  Each bucket is one folder of Parquet files,
so a later batch of documents reads only the buckets of its own keys.

Equal texts collapse to one entry on the way to their bucket, so a text that a third of
the corpus repeats is one entry like any other.  Within a key, colliding texts are told
apart by the bytes of their digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyroute.llm.corpus import documents, whole_text
from skyroute.session import work_dir

BUCKET_CAPACITY = 250_000
#: Leading bits of a key that the directory can tell apart; fuller buckets take more files.
FINEST_DEPTH = 12
ENTRY = "key long, digest binary, keep struct<doc_id:long,row:long>, group_size long, bucket int"


def directory(sizes: dict[int, int], capacity: int) -> list[int]:
    """The bucket of every run of ``FINEST_DEPTH`` leading bits, named by the first run in it.

    ``sizes`` counts the texts of each run.  Only buckets with more than ``capacity`` texts are split.
    """
    owners, open_buckets = [0] * (1 << FINEST_DEPTH), [(0, 1 << FINEST_DEPTH)]
    while open_buckets:
        first, width = open_buckets.pop()
        if width > 1 and sum(sizes.get(slot, 0) for slot in range(first, first + width)) > capacity:
            open_buckets += [(first, width // 2), (first + width // 2, width // 2)]
        else:
            owners[first:first + width] = [first] * width
    return owners


def write_index(docs: DataFrame, folder: str, capacity: int = BUCKET_CAPACITY) -> None:
    """Writes ``folder/hashed`` (a posting per document), ``folder/directory`` and ``folder/entries`` (a row per distinct text).

    ``docs`` needs ``doc_id`` and ``text``; an absent text counts as empty.
    """
    spark = docs.sparkSession
    slot = F.shiftrightunsigned("key", 64 - FINEST_DEPTH).cast("int")
    (docs.select("doc_id", whole_text().alias("text"))
     .select("doc_id", F.monotonically_increasing_id().alias("row"), F.xxhash64("text").alias("key"),
             F.unhex(F.sha2("text", 256)).alias("digest"))
     .withColumn("slot", slot).write.parquet(f"{folder}/hashed"))
    hashed = spark.read.parquet(f"{folder}/hashed")
    sizes = {r["slot"]: r["texts"] for r in hashed.groupBy("slot").agg(F.approx_count_distinct("key").alias("texts")).collect()}
    owners = spark.createDataFrame(list(enumerate(directory(sizes, capacity))), "slot int, bucket int")
    owners.write.parquet(f"{folder}/directory")
    (postings(spark, folder).groupBy("bucket", "key", "digest")
     .agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size"))
     .hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{folder}/entries"))


def postings(spark: SparkSession, folder: str) -> DataFrame:
    """Postings of an index with their bucket, by its directory of 2 ** ``FINEST_DEPTH`` rows."""
    owners = spark.read.parquet(f"{folder}/directory")
    return spark.read.parquet(f"{folder}/hashed").join(F.broadcast(owners), "slot").drop("slot")


def copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per posting of an index: the document that stays for its text, and the size of its group.

    Of equal texts the one with the largest ``doc_id`` stays (any other before
    an absent one); of repeated rows with that id, exactly one.
    """
    entries = spark.read.schema(ENTRY).parquet(f"{folder}/entries")
    return (postings(spark, folder).join(entries, ["bucket", "key", "digest"])
            .select("doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, dropped ones too: which document stays for its text, how many share it, and the text's digest."""
    index = work_dir(spark, "text-index")
    write_index(documents(spark, folder), index)
    return copies(spark, index)


def keep_one_copy(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay when of equal texts only the one with the largest ``doc_id`` does.

    Keeps all columns.  Of repeated rows with that id, one stays.
    """
    spark, columns = docs.sparkSession, [F.col(f"`{c}`") for c in docs.columns]
    index = work_dir(spark, "text-index")
    write_index(docs, index)
    # an absent id inside a struct equals another one; join and window share their keys, so that Spark moves the texts once
    who = F.struct("doc_id").alias("who")
    kept = copies(spark, index).where("kept").select(F.unhex("text_sha256").alias("digest"), who)
    found = docs.select(F.struct(*columns).alias("row"), F.unhex(F.sha2(whole_text(), 256)).alias("digest"), who).join(kept, ["digest", "who"])
    one = Window.partitionBy("digest", "who").orderBy(F.xxhash64(F.struct(*[F.col("row")[c] for c in docs.columns])))
    return found.withColumn("place", F.row_number().over(one)).where("place = 1").select("row.*")
