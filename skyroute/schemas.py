"""Declared schemas of the source tables and the missing-value conventions.

Bronze tables hold the raw source exports plus the ingest date
``processDate``.  Declaring the schemas keeps code columns such as ``007``
as text instead of letting inference turn them into numbers.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Text that stands for a missing value once NULL strings are filled.
MISSING = "NA"
# Codes that count as "no code" in validity rules, after trimming spaces.
NO_CODE = ("NA", "-")
# The source's literal missing-value marker (two characters: backslash, N).
NULL_MARKER = "\\N"

PARTITION_COLUMN = "processDate"

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_TS, _DATE = T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_AUDIT = (("createdDate", _TS), ("modifiedDate", _TS))

AIRLINES = _schema(("airline_id", _L), ("name", _S), ("alias", _S), ("iata", _S),
                   ("icao", _S), ("callsign", _S), ("country", _S), ("active", _S),
                   *_AUDIT, (PARTITION_COLUMN, _DATE))

AIRPLANES = _schema(("name", _S), ("iata_code", _S), ("icao_code", _S),
                    *_AUDIT, (PARTITION_COLUMN, _DATE))

AIRPORTS = _schema(("airport_id", _L), ("name", _S), ("city", _S), ("country", _S),
                   ("iata", _S), ("icao", _S), ("latitude", _D), ("longitude", _D),
                   ("altitude", _I), ("timezone", _D), ("dst", _S),
                   ("tz_database_time_zone", _S), *_AUDIT, (PARTITION_COLUMN, _DATE))

ROUTES = _schema(("airline", _S), ("airline_id", _S), ("source_airport", _S),
                 ("source_airport_id", _S), ("destination_airport", _S),
                 ("destination_airport_id", _S), ("codeshare", _S), ("stops", _I),
                 ("equipment", _S), *_AUDIT, (PARTITION_COLUMN, _DATE))

LOAD_CONTROL = _schema(("pipelinename", _S), ("dbName", _S), ("schemaName", _S),
                       ("tableName", _S), ("Status", _S), ("loadType", _S),
                       ("watermarkColName", _S), ("waterMarkValue", _TS))

SOURCE_TABLES = {
    "airlines": AIRLINES,
    "airplanes": AIRPLANES,
    "airports": AIRPORTS,
    "routes": ROUTES,
}


def without(schema: T.StructType, *names: str) -> T.StructType:
    """The schema minus the named fields (e.g. the partition column of a CSV export)."""
    return T.StructType([f for f in schema.fields if f.name not in names])
