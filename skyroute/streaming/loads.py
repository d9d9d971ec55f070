"""Streaming loads: landing files to bronze, bronze routes to silver, and
running reports kept current as routes arrive."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyroute.plans import current, date_counts
from skyroute.plans.zones import Zones
from skyroute.schemas import PARTITION_COLUMN, ROUTES
from skyroute.sources import catalog, files, landing

DATE_IN_NAME = r"^[^.]+\.(\d{4}-\d{2}-\d{2})\."


def _run(writer, available_now: bool, processing_time: str, path: str | None = None) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    query = writer.start(path) if path else writer.start()
    if available_now:
        query.awaitTermination()
    return query


# --- landing -> bronze ---------------------------------------------------------

def landing_file_stream(spark: SparkSession, landing_dir: str, table: str = "routes",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing CSV files of ``table`` as a stream, stamped with the date in their names.

    A file ``<table>.<yyyy-mm-dd>.csv`` gets that date as ``processDate``.
    """
    reader = (spark.readStream.schema(landing.landing_schema(table))
              .options(**landing.CSV_READ_OPTIONS).option("pathGlobFilter", f"{table}.*"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.csv(landing_dir)
    day = F.to_date(F.regexp_extract(F.col("_metadata.file_name"), DATE_IN_NAME, 1))
    return stream.withColumn(PARTITION_COLUMN, day)


def _load_id(checkpoint: str, batch_id: int) -> str:
    """Names a stream's batch in bronze; the same batch has the same name after a restart."""
    return f"stream-{hashlib.sha256(checkpoint.encode()).hexdigest()[:12]}-{batch_id:09d}"


def landing_stream_to_bronze(spark: SparkSession, landing_dir: str, bronze_root: str,
                             checkpoint: str, table: str = "routes", available_now: bool = True,
                             processing_time: str = "1 minute") -> StreamingQuery:
    """Append each batch of new landing files to the bronze table, partitioned by date.

    The checkpoint records which files each batch read.  A batch is a part of its own
    in bronze, which it replaces if it runs again, so restarts neither skip nor
    repeat a file, and batch jobs can write the same table.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        landing.write_bronze(batch.withColumn(landing.LOAD_ID, F.lit(_load_id(checkpoint, batch_id))), bronze_root, table)

    writer = (landing_file_stream(spark, landing_dir, table).writeStream.foreachBatch(add)
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now, processing_time)


# --- routes -> bronze and silver ---------------------------------------------------

def bronze_routes_stream(spark: SparkSession, source_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of bronze routes in ``source_dir`` as a stream."""
    reader = spark.readStream.schema(ROUTES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def routes_stream_to_silver(spark: SparkSession, source_dir: str, zones: Zones, checkpoint: str,
                            available_now: bool = True, processing_time: str = "1 minute",
                            then: Callable[[list[dt.date]], None] | None = None) -> StreamingQuery:
    """Keep the bronze and silver routes tables current from a stream of route files.

    Rows may arrive in any order of dates and at any time, also next to batch loads
    (see ``skyroute.plans.current``).  ``then`` is called with the load dates that each
    batch touched.
    """
    def take_in(batch: DataFrame, batch_id: int) -> None:
        dates = current.add_rows(spark, batch, "routes", zones, _load_id(checkpoint, batch_id))
        if then is not None and dates:
            then(dates)

    writer = bronze_routes_stream(spark, source_dir).writeStream.foreachBatch(take_in).option("checkpointLocation", checkpoint)
    return _run(writer, available_now, processing_time)


# --- running reports --------------------------------------------------------------

def _snapshot_writer(root: str):
    """foreachBatch sink storing each batch's full result as version ``batch=<id>``.

    A replayed batch rewrites its own version; readers take the newest one.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch={batch_id:012d}")
    return write


def read_snapshot(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The newest committed version written by a snapshot sink, or the newest of a batch earlier than ``before``."""
    versions = [p for p in files.list_dirs(spark, root) if "/batch=" in p
                and files.exists(spark, f"{p}/_SUCCESS") and (before is None or int(p.rsplit("=", 1)[-1]) < before)]
    if not versions:
        raise FileNotFoundError(f"no committed snapshot under {root}")
    return spark.read.parquet(max(versions))


def routes_per_airport_stream(spark: SparkSession, source_dir: str, zones: Zones, checkpoint: str,
                              available_now: bool = True, processing_time: str = "1 minute") -> StreamingQuery:
    """Departure-plus-arrival counts per airport code, kept current per batch.

    Each batch recounts the load dates it touched; ``date_counts.full_report`` adds
    the dates up.
    """
    def recount(dates: list[dt.date]) -> None:
        silver = catalog.read_table(spark, zones.silver_db, "routes").where(F.col(PARTITION_COLUMN).isin(dates))
        date_counts.count_dates(spark, {"routes": silver}, dates, zones)

    return routes_stream_to_silver(spark, source_dir, zones, checkpoint, available_now, processing_time, recount)


def daily_changes_stream(spark: SparkSession, source_dir: str, result_root: str, checkpoint: str,
                         lateness: str = "3 days", available_now: bool = True,
                         processing_time: str = "1 minute") -> StreamingQuery:
    """Route changes per modification day, with bounded lateness.

    Rows are counted in one-day event-time windows of ``modifiedDate``.  A
    row arriving after the watermark (latest ``modifiedDate`` seen minus
    ``lateness``) has passed its day is dropped, and that day's state is
    final.  Rows without ``modifiedDate`` carry no event time and are not
    counted.  Each batch updates the changed days of a snapshot table.
    """
    stream = bronze_routes_stream(spark, source_dir).where(F.col("modifiedDate").isNotNull())
    events = stream.select(F.col("modifiedDate").cast("timestamp").alias("_t"))
    per_day = (events.withWatermark("_t", lateness).groupBy(F.window("_t", "1 day"))
               .agg(F.count(F.lit(1)).alias("changes"))
               .select(F.to_date(F.col("window.start")).alias("modification_day"), "changes"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        try:
            previous = read_snapshot(spark_, result_root, before=batch_id)
        except FileNotFoundError:
            previous = None
        current = batch.withColumn("_batch", F.lit(batch_id))
        if previous is not None:
            current = previous.join(batch.select("modification_day"), "modification_day",
                                    "left_anti").unionByName(current)
        _snapshot_writer(result_root)(current, batch_id)

    writer = (per_day.writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now, processing_time)
