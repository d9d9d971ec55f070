"""Audit columns of source tables, as whole-table transforms.

Source tables carry ``createdDate`` (when a row was first written) and
``modifiedDate`` (when it last changed).  Storage formats without in-place
updates get new DataFrames to write as a new version of the table.  Each
transform takes ``now`` explicitly so that results can be reproduced.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


AUDIT_COLUMNS = ("createdDate", "modifiedDate")


def _stamp(now: dt.datetime, as_type: str) -> Column:
    if as_type == "date":
        return F.lit(now.date())
    if as_type in ("timestamp", "datetime", "timestamp_ntz"):
        return F.lit(now).cast("timestamp_ntz")
    raise ValueError(f"unknown audit column type {as_type!r}")


def add_audit_columns(df: DataFrame, now: dt.datetime, as_type: str = "timestamp") -> DataFrame:
    """Set both audit columns to ``now`` on every row (as a date or a datetime).

    Existing audit columns are replaced in place; missing ones are appended.
    """
    stamp = _stamp(now, as_type)
    cols = [stamp.alias(c) if c in AUDIT_COLUMNS else F.col(c) for c in df.columns]
    cols += [stamp.alias(c) for c in AUDIT_COLUMNS if c not in df.columns]
    return df.select(cols)


def insert_with_defaults(target: DataFrame, rows: DataFrame, now: dt.datetime) -> DataFrame:
    """Append ``rows`` to ``target``; audit columns the rows omit default to ``now``.

    Audit columns the rows do supply keep their values, NULLs included.
    """
    stamp = _stamp(now, "timestamp")
    for c in AUDIT_COLUMNS:
        if c in target.columns and c not in rows.columns:
            rows = rows.withColumn(c, stamp)
    return target.unionByName(rows.select(*target.columns))


def update_and_touch(df: DataFrame, where: Column, values: Mapping[str, object],
                     now: dt.datetime) -> DataFrame:
    """Set ``values`` on rows matching ``where``; refresh ``modifiedDate`` only
    where a value actually changed (NULL-safe comparison).  ``createdDate``
    never changes."""
    match = F.coalesce(where, F.lit(False))
    new = {c: (v if isinstance(v, Column) else F.lit(v)) for c, v in values.items()}
    changed = F.lit(False)
    for c, v in new.items():
        changed = changed | ~F.col(c).eqNullSafe(v)
    touched = match & changed
    cols = []
    for c in df.columns:
        if c in new:
            cols.append(F.when(touched, new[c]).otherwise(F.col(c)).alias(c))
        elif c == "modifiedDate":
            cols.append(F.when(touched, _stamp(now, "timestamp")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(cols)


def widen_audit_columns(df: DataFrame) -> DataFrame:
    """Audit columns from date to datetime at midnight; NULL stays NULL."""
    return df.select([F.col(c).cast("timestamp_ntz").alias(c) if c in AUDIT_COLUMNS else F.col(c)
                      for c in df.columns])


# --- reference SQL ----------------------------------------------------------

_AIRPORT_COLUMNS = ("airport_id, name, city, country, iata, icao, latitude, longitude, altitude, "
                    "timezone, dst, tz_database_time_zone")

ADD_AUDIT_COLUMNS_SQL = (f"SELECT {_AIRPORT_COLUMNS}, DATE '2024-04-01' AS createdDate, "
                         "DATE '2024-04-01' AS modifiedDate, processDate FROM airports")

UPDATE_AND_TOUCH_SQL = (
    "SELECT airline_id, name, alias, iata, icao, callsign, country, "
    "CASE WHEN coalesce(active = 'Y', false) THEN active ELSE 'N' END AS active, createdDate, "
    "CASE WHEN NOT coalesce(active = 'Y', false) AND active IS DISTINCT FROM 'N' "
    "THEN TIMESTAMP '2024-04-01 00:00:00' ELSE modifiedDate END AS modifiedDate, processDate "
    "FROM airlines")

SOURCE_AUDIT_SETUP_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS rows, count(*)::BIGINT AS rows_with_now FROM {t}"
    for t in ("airlines", "airplanes", "airports", "routes"))

