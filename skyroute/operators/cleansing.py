"""Bronze -> silver cleansing.

The chain runs in a fixed order, and the order changes results:

1. ``fill_missing_strings`` - NULL in a string column becomes 'NA'.
2. ``drop_duplicate_rows`` - whole-row distinct, ``processDate`` included, so
   the same record loaded on two dates keeps both rows.
3. the table's validity rule (``valid_rule``).
4. ``sanitize_values`` - special characters to '_', then ``\\N`` to 'NA'.
5. ``sanitize_headers`` - the same character replacement in column names.

Validation runs before the marker replacement, so ``\\N`` counts as a present
code.  Rows made identical by step 4 are all kept.

Rows are dealt out by their values before the distinct, so the hash tables of a
task hold one shuffle partition.  Without that they would hold an input split,
and a split of a well-compressed table unpacks to any number of rows.  Callers that
know how many rows there are pass ``rows``, and a larger table is dealt out in more
parts.  A group of copies takes one row in them, however large it is.  The validity filter only reads
grouping columns and Catalyst evaluates it below the aggregate and the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyroute.functions.columns import present, sanitize_name, sanitize_text
from skyroute.operators import sqlref
from skyroute.schemas import MISSING, NULL_MARKER, PARTITION_COLUMN


def fill_missing_strings(df: DataFrame, value: str = MISSING) -> DataFrame:
    """NULL -> 'NA' in string columns only; numeric and date NULLs stay."""
    return df.na.fill(value)


#: Rows of one partition, about, where a table of known size is dealt out by its values.
PART_ROWS = 500_000


def dealt_by_value(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Equal rows in one partition; with more than the usual number of partitions if ``rows`` rows need them."""
    columns = [F.col(f"`{c}`") for c in df.columns]
    parts = -(-(rows or 0) // PART_ROWS)
    if parts > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(parts, *columns)
    return df.repartition(*columns)


def drop_duplicate_rows(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Whole-row distinct (bag -> set)."""
    return dealt_by_value(df, rows).distinct()


def _not_missing(c: str) -> Column:
    return F.coalesce(F.col(c) != F.lit(MISSING), F.lit(False))


def airline_rule() -> Column:
    """Named, with a real id (not NULL, not -1) and at least one usable code."""
    return (_not_missing("name")
            & F.coalesce(F.col("airline_id") != F.lit(-1), F.lit(False))
            & (present("iata") | present("icao")))


def airplane_rule() -> Column:
    """Named, with an IATA or an ICAO code."""
    return _not_missing("name") & (present("iata_code") | present("icao_code"))


def airport_rule(strict_coordinates: bool = False) -> Column:
    """Named, and either in-range coordinates with an IATA code, or an ICAO code.

    The ICAO alternative excuses out-of-range or missing coordinates; with
    ``strict_coordinates`` every row must be in range.
    """
    in_range = F.coalesce(F.col("latitude").between(-90.0, 90.0)
                          & F.col("longitude").between(-180.0, 180.0), F.lit(False))
    if strict_coordinates:
        body = in_range & (present("iata") | present("icao"))
    else:
        body = (in_range & present("iata")) | present("icao")
    return _not_missing("name") & body


def route_rule() -> Column:
    """At least one usable end: a source or a destination code."""
    return present("source_airport") | present("destination_airport")


RULES = {
    "airlines": airline_rule,
    "airplanes": airplane_rule,
    "airports": airport_rule,
    "routes": route_rule,
}


def valid_rule(table: str) -> Column:
    """The validity rule of a source table, NULL-safe (NULL counts as failing)."""
    return F.coalesce(RULES[table](), F.lit(False))


def valid_airlines(df: DataFrame) -> DataFrame:
    return df.where(valid_rule("airlines"))


def valid_airplanes(df: DataFrame) -> DataFrame:
    return df.where(valid_rule("airplanes"))


def valid_airports(df: DataFrame, strict_coordinates: bool = False) -> DataFrame:
    return df.where(F.coalesce(airport_rule(strict_coordinates), F.lit(False)))


def valid_routes(df: DataFrame) -> DataFrame:
    return df.where(valid_rule("routes"))


def stamp_process_date(df: DataFrame, on=None) -> DataFrame:
    """Add (or replace) ``processDate``: today's date, or the given date."""
    value = F.current_date() if on is None else F.lit(on).cast("date")
    return df.withColumn(PARTITION_COLUMN, value)


def replace_null_markers(df: DataFrame) -> DataFrame:
    """Replace the marker ``\\N`` by 'NA' inside every string value (no other change)."""
    return df.select([
        F.replace(F.col(f.name), F.lit(NULL_MARKER), F.lit(MISSING)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def sanitize_values(df: DataFrame) -> DataFrame:
    """Sanitize every string value in one projection."""
    return df.select([
        sanitize_text(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType)
        else F.col(f.name)
        for f in df.schema.fields
    ])


def sanitize_headers(df: DataFrame) -> DataFrame:
    """Replace the sanitized characters in column names; refuse collisions."""
    names = [sanitize_name(n) for n in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"sanitized column names collide: {names}")
    return df.toDF(*names)


def distinct_filled(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Steps 1 and 2: filled strings, then whole-row distinct."""
    return drop_duplicate_rows(fill_missing_strings(df), rows)


def cleanse(df: DataFrame, table: str, clean_values: bool = True, rows: int | None = None) -> DataFrame:
    """The full silver chain for one source table, of ``rows`` rows if that is known.

    ``clean_values=False`` skips the value sanitizing of step 4 (headers are
    still sanitized).
    """
    kept = distinct_filled(df, rows).where(valid_rule(table))
    if clean_values:
        kept = sanitize_values(kept)
    return sanitize_headers(kept)


def rejected(df: DataFrame, table: str) -> DataFrame:
    """Distinct filled rows that the validity rule drops, raw names and values."""
    return distinct_filled(df, df.count()).where(~valid_rule(table))


def duplicate_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, and distinct rows once NULL strings are filled.

    One aggregation per table: rows are dealt out by their values and grouped on
    every column, then the group sizes are summed and counted.
    """
    parts = []
    for name, df in tables.items():
        filled = fill_missing_strings(df)
        groups = dealt_by_value(filled, df.count()).groupBy(*filled.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(groups.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
            F.count(F.lit(1)).alias("distinct_rows")))
    return _union_all(parts)


def validation_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: distinct filled rows before and after its validity rule."""
    parts = []
    for name, df in tables.items():
        parts.append(distinct_filled(df, df.count()).agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows_before"),
            F.count_if(valid_rule(name)).alias("rows_after")))
    return _union_all(parts)


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# --- reference SQL ----------------------------------------------------------

SILVER_AIRLINES_SQL = sqlref.with_silver("airlines") + "SELECT * FROM silver_airlines"
SILVER_AIRPLANES_SQL = sqlref.with_silver("airplanes") + "SELECT * FROM silver_airplanes"
SILVER_AIRPORTS_SQL = sqlref.with_silver("airports") + "SELECT * FROM silver_airports"
SILVER_ROUTES_SQL = sqlref.with_silver("routes") + "SELECT * FROM silver_routes"

REJECTED_AIRLINES_SQL = (f"SELECT * FROM ({sqlref.filled_distinct('airlines')}) "
                         f"WHERE NOT ({sqlref.RULES['airlines']})")
REJECTED_AIRPORTS_SQL = (f"SELECT * FROM ({sqlref.filled_distinct('airports')}) "
                         f"WHERE NOT ({sqlref.RULES['airports']})")

SOURCE_TABLE_NAMES = ("airlines", "airplanes", "airports", "routes")

DUPLICATE_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS total_rows, "
    f"(SELECT count(*) FROM ({sqlref.filled_distinct(t)})) AS distinct_rows"
    for t in SOURCE_TABLE_NAMES)

VALIDATION_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_before, "
    f"count(*) FILTER (WHERE {sqlref.RULES[t]}) AS rows_after "
    f"FROM ({sqlref.filled_distinct(t)})"
    for t in SOURCE_TABLE_NAMES)

BRONZE_TO_SILVER_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS total_rows, "
    f"count(*) AS distinct_rows, count(*) FILTER (WHERE {sqlref.RULES[t]}) AS silver_rows "
    f"FROM ({sqlref.filled_distinct(t)})"
    for t in SOURCE_TABLE_NAMES)
