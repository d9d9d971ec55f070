"""Watermark-driven extraction from source tables into the landing zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyroute.operators import watermark
from skyroute.schemas import PARTITION_COLUMN, SOURCE_TABLES
from skyroute.sources import landing

RESULT_SCHEMA = "tableName string, rows_extracted bigint, new_mark timestamp_ntz"


def _export_columns(df: DataFrame, table: str) -> list[str]:
    schema = landing.landing_schema(table)
    if schema is None:
        return [c for c in df.columns if c != PARTITION_COLUMN]
    return [f.name for f in schema.fields if f.name in df.columns]


def watermark_extract_load(spark: SparkSession, control_root: str, tables: dict[str, DataFrame],
                           landing_dir: str, schema: str = "dbo",
                           run_time: dt.datetime | None = None) -> DataFrame:
    """Extract rows changed since each registered table's mark; advance the marks.

    For each control row of ``schema`` naming one of ``tables``: the mark
    column is the registered one if the table has it, else ``modifiedDate``.
    Rows after the mark (all rows while the mark is NULL) are written to the
    landing folder as ``<table>.extract-<time>-<row>.<n>.csv``; the extract's row
    count and largest mark value are observed in the same write.  Only after
    every extract is written is the control table stored with the new marks
    and status 'PR'.  A rerun with no newer rows extracts nothing.
    """
    control = watermark.load_control(spark, control_root)
    registered = (control.where((F.col("schemaName") == schema) & F.col("tableName").isin(*tables))
                  .select("tableName", "watermarkColName", "waterMarkValue").collect())
    stamp = (run_time or dt.datetime.now()).strftime("%Y%m%dT%H%M%S")
    results, marks = [], []
    for number, row in enumerate(registered):
        df = tables[row["tableName"]]
        column = row["watermarkColName"] if row["watermarkColName"] in df.columns else watermark.DEFAULT_WATERMARK
        mark = row["waterMarkValue"]
        extracted = watermark.changed_since(df, mark, column)
        observed = Observation(f"extract_{row['tableName']}")
        out = extracted.select(*_export_columns(extracted, row["tableName"])) if row["tableName"] in SOURCE_TABLES \
            else extracted
        out = out.observe(observed, F.count(F.lit(1)).alias("n"),
                          F.max(F.col(column).cast("timestamp_ntz")).alias("mx"))
        staging = landing.stage_csv(out, landing_dir)
        metrics = observed.get
        n = int(metrics.get("n", 0))
        if n > 0:
            landing.place_staged(spark, staging, landing_dir, row["tableName"], tag=f"extract-{stamp}-{number}")
        new_mark = metrics.get("mx") if n > 0 else mark
        results.append((row["tableName"], n, new_mark))
        marks.append((row["tableName"], row["watermarkColName"], mark, new_mark))
    updated = watermark.advance_rows(control, schema, marks)
    watermark.save_control(updated, control_root)
    return spark.createDataFrame(results, RESULT_SCHEMA)


# --- reference SQL ----------------------------------------------------------

def _extract_sql(table: str) -> str:
    wm = "(CASE WHEN lc.watermarkColName = 'createdDate' THEN t.createdDate ELSE t.modifiedDate END)"
    cond = f"(lc.waterMarkValue IS NULL OR {wm} > lc.waterMarkValue)"
    return (f"SELECT lc.tableName, (SELECT count(*) FROM {table} t WHERE {cond})::BIGINT AS rows_extracted, "
            f"coalesce((SELECT max({wm}) FROM {table} t WHERE {cond}), lc.waterMarkValue) AS new_mark "
            f"FROM load_control lc WHERE lc.schemaName = 'dbo' AND lc.tableName = '{table}'")


WATERMARK_EXTRACT_LOAD_SQL = " UNION ALL ".join(
    _extract_sql(t) for t in ("airlines", "airplanes", "airports", "routes"))
