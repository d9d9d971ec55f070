"""Load control: registered source tables and their high-water marks.

The control table has one row per registered source table: pipeline name,
database, schema and table names, status, load type, the column holding the
high-water mark, and the last mark loaded.  A NULL mark means "load
everything".  The functions here return new control DataFrames; the caller
stores them as a new version of the table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyroute.schemas import LOAD_CONTROL, PARTITION_COLUMN
from skyroute.sources import files

DEFAULT_WATERMARK = "modifiedDate"
PROCESSED = "PR"


def register_sources(control: DataFrame, entries: Iterable[tuple]) -> DataFrame:
    """Append one control row per entry ``(dbName, schemaName, tableName[, watermarkColName])``.

    The watermark column defaults to ``modifiedDate``; pipeline name, status,
    load type and mark start NULL.  Entries are added even if already present.
    """
    rows = []
    for entry in entries:
        db, schema, table, *rest = entry
        column = rest[0] if rest and rest[0] is not None else DEFAULT_WATERMARK
        rows.append((None, db, schema, table, None, None, column, None))
    added = control.sparkSession.createDataFrame(rows, LOAD_CONTROL)
    return control.unionByName(added)


def _matches(table: str, schema: str):
    return F.coalesce((F.col("tableName") == table) & (F.col("schemaName") == schema), F.lit(False))


def advance_watermark(control: DataFrame, table: str, schema: str, value) -> DataFrame:
    """Status 'PR' and mark ``value`` on rows naming ``table`` in ``schema``.

    The database name is not compared; the mark may move backwards; with no
    matching row the table comes back unchanged.
    """
    hit = _matches(table, schema)
    mark = value if hasattr(value, "_jc") else F.lit(value).cast("timestamp_ntz")
    return control.select([
        F.when(hit, F.lit(PROCESSED)).otherwise(F.col("Status")).alias("Status") if c == "Status"
        else F.when(hit, mark).otherwise(F.col("waterMarkValue")).alias("waterMarkValue")
        if c == "waterMarkValue" else F.col(c)
        for c in control.columns])


def advance_rows(control: DataFrame, schema: str, marks: Iterable[tuple]) -> DataFrame:
    """Status 'PR' and a new mark on each control row of ``schema`` by its own identity.

    ``marks`` holds ``(table, watermark column, old mark, new mark)``; rows that
    name the same table with another column or mark keep their own.
    """
    status, value = F.col("Status"), F.col("waterMarkValue")
    for table, column, old, new in marks:
        hit = (_matches(table, schema) & F.col("watermarkColName").eqNullSafe(F.lit(column))
               & F.col("waterMarkValue").eqNullSafe(F.lit(old).cast("timestamp_ntz")))
        status = F.when(hit, F.lit(PROCESSED)).otherwise(status)
        value = F.when(hit, F.lit(new).cast("timestamp_ntz")).otherwise(value)
    return control.select([status.alias(c) if c == "Status" else value.alias(c) if c == "waterMarkValue" else F.col(c)
                           for c in control.columns])


def stored_mark(control: DataFrame, table: str, schema: str) -> dt.datetime | None:
    """The mark that ``table`` of ``schema`` is extracted from.

    A table registered more than once has several marks: the earliest holds, and
    None (everything) if any of them is absent, so that no registration misses a
    change.  An unregistered table is an error.
    """
    marks = control.where(_matches(table, schema)).agg(
        F.count(F.lit(1)).alias("rows"), F.count("waterMarkValue").alias("set"), F.min("waterMarkValue").alias("first")).first()
    if not marks["rows"]:
        raise ValueError(f"{schema}.{table} is not registered")
    return marks["first"] if marks["set"] == marks["rows"] else None


def changed_since(df: DataFrame, mark: dt.datetime | None, column: str = DEFAULT_WATERMARK) -> DataFrame:
    """Rows whose ``column`` is strictly after ``mark``; all rows when ``mark`` is None.

    The mark is a literal, so the comparison reaches the Parquet scan as a
    pushed filter.  Rows with a NULL watermark only come with a NULL mark.
    """
    if mark is None:
        return df
    return df.where(F.col(column) > F.lit(mark).cast("timestamp_ntz"))


def incremental_extract(df: DataFrame, control: DataFrame, table: str, schema: str,
                        column: str = DEFAULT_WATERMARK) -> DataFrame:
    """Rows of a registered table changed since its stored mark."""
    return changed_since(df, stored_mark(control, table, schema), column)


def with_missed_flag(routes: DataFrame) -> DataFrame:
    """Route rows with ``missed``: whether a daily high-water-mark extract never picks the row up.

    The mark of a load date is the largest ``modifiedDate`` loaded before it.  A row is
    missed when its ``modifiedDate`` is NULL or not after the mark of its date.  Marks
    come from one row per load date.
    """
    per_day = routes.groupBy(F.col(PARTITION_COLUMN).alias("_day")).agg(F.max("modifiedDate").alias("_max"))
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_day.select("_day", F.max("_max").over(earlier).alias("_mark"))
    late = F.col("_mark").isNotNull() & (F.col("modifiedDate").isNull() | (F.col("modifiedDate") <= F.col("_mark")))
    return routes.join(marks, F.col(PARTITION_COLUMN).eqNullSafe(F.col("_day"))).select(*routes.columns, late.alias("missed"))


def missed_by_watermark(routes: DataFrame) -> DataFrame:
    """Per load date, the rows loaded and those that a daily high-water-mark extract misses."""
    return with_missed_flag(routes).groupBy(PARTITION_COLUMN).agg(
        F.count(F.lit(1)).alias("rows_loaded"), F.count_if("missed").alias("rows_missed"))


# --- versioned control table ------------------------------------------------

def save_control(control: DataFrame, root: str) -> str:
    """Store ``control`` as the next version under ``root``; returns its path.

    Parquet cannot update rows in place, so each change is a new folder
    ``v=<n>``; readers take the highest version.
    """
    spark = control.sparkSession
    versions = [int(p.rsplit("=", 1)[-1]) for p in files.list_dirs(spark, root) if "/v=" in p]
    path = f"{root.rstrip('/')}/v={max(versions, default=0) + 1:08d}"
    control.select(*[f.name for f in LOAD_CONTROL.fields]).write.parquet(path)
    return path


def load_control(spark: SparkSession, root: str) -> DataFrame:
    versions = sorted(p for p in files.list_dirs(spark, root) if "/v=" in p)
    if not versions:
        return spark.createDataFrame([], LOAD_CONTROL)
    return spark.read.schema(LOAD_CONTROL).parquet(versions[-1])


# --- reference SQL ----------------------------------------------------------

_ROUTES_DBO = "tableName = 'routes' AND schemaName = 'dbo'"

REGISTER_LOAD_SOURCES_SQL = (
    "SELECT * FROM load_control UNION ALL "
    "SELECT NULL::VARCHAR, 'flightnet_source', 'dbo', 'routes', NULL::VARCHAR, NULL::VARCHAR, "
    "'modifiedDate', NULL::TIMESTAMP UNION ALL "
    "SELECT NULL::VARCHAR, 'flightnet_source', 'archive', 'routes', NULL::VARCHAR, NULL::VARCHAR, "
    "'modifiedDate', NULL::TIMESTAMP")

ADVANCE_LOAD_WATERMARK_SQL = (
    "SELECT pipelinename, dbName, schemaName, tableName, "
    f"CASE WHEN {_ROUTES_DBO} THEN 'PR' ELSE Status END AS Status, loadType, watermarkColName, "
    f"CASE WHEN {_ROUTES_DBO} THEN (SELECT max(modifiedDate) FROM routes) ELSE waterMarkValue END "
    "AS waterMarkValue FROM load_control")

INCREMENTAL_EXTRACT_SQL = (
    f"SELECT * FROM routes WHERE EXISTS (SELECT * FROM load_control WHERE {_ROUTES_DBO} AND waterMarkValue IS NULL) "
    f"OR modifiedDate > (SELECT min(waterMarkValue) FROM load_control WHERE {_ROUTES_DBO})")

RECOVERED_ROWS_SQL = (
    "WITH d AS (SELECT processDate, max(modifiedDate) AS m FROM routes GROUP BY processDate), "
    "mk AS (SELECT processDate, max(m) OVER (ORDER BY processDate ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM d) "
    "SELECT r.* REPLACE (DATE '2024-04-01' AS processDate) FROM routes r JOIN mk USING (processDate) "
    "WHERE mark IS NOT NULL AND (modifiedDate IS NULL OR modifiedDate <= mark)")

MISSED_BY_WATERMARK_SQL = (
    "WITH d AS (SELECT processDate, count(*) AS n, max(modifiedDate) AS m FROM routes GROUP BY processDate), "
    "mk AS (SELECT processDate, n, max(m) OVER (ORDER BY processDate ROWS BETWEEN UNBOUNDED PRECEDING "
    "AND 1 PRECEDING) AS mark FROM d) "
    "SELECT mk.processDate, mk.n::BIGINT AS rows_loaded, (SELECT count(*) FROM routes r "
    "WHERE r.processDate = mk.processDate AND mk.mark IS NOT NULL AND "
    "(r.modifiedDate IS NULL OR r.modifiedDate <= mk.mark))::BIGINT AS rows_missed FROM mk")
