"""Scalar column expressions.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; nothing evaluates row by row in Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyroute.schemas import MISSING, NO_CODE, NULL_MARKER

EARTH_RADIUS_KM = 6371.0

# Characters replaced by '_' in values and column names: ( ) { } , ; = and the
# six ASCII whitespace characters (tab, line feed, vertical tab, form feed,
# carriage return, space).  Written out instead of \s so that every engine
# reads the same set.
SANITIZED = "(){},;=\t\n\x0b\f\r "


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: str | Column) -> Column:
    """True when the value, trimmed of ASCII spaces, is a usable code.

    'NA' and '-' mean "no code"; ``\\N`` and the empty string count as
    present, as the validity rules require.  NULL is not present.
    """
    trimmed = F.trim(_col(c), F.lit(" "))
    return F.coalesce(~trimmed.isin(*NO_CODE), F.lit(False))


def as_integer(c: str | Column) -> Column:
    """The text read as a 64-bit integer, NULL when it is not one."""
    return _col(c).try_cast("bigint")


def haversine_km(lat1: str | Column, lon1: str | Column,
                 lat2: str | Column, lon2: str | Column) -> Column:
    """Great-circle distance in km between two points given in degrees.

    The haversine term is clamped to [0, 1] so that rounding near antipodes
    cannot produce NaN; any NULL coordinate gives NULL.
    """
    phi1, phi2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = F.radians(_col(lat2) - _col(lat1))
    dlmb = F.radians(_col(lon2) - _col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).when(a < 0.0, F.lit(0.0)).otherwise(a)
    return F.lit(2 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def equipment_tokens(c: str | Column, sep: str = "_", drop_missing: bool = False,
                     drop_empty: bool = False, keep_repeats: bool = False) -> Column:
    """Split a packed equipment value into its distinct aircraft codes.

    Empty tokens (from doubled or trailing separators) are kept unless
    ``drop_empty``; the placeholder 'NA' is kept unless ``drop_missing``.
    ``keep_repeats`` saves time where the codes are made distinct later on.
    """
    tokens = F.split(_col(c), re.escape(sep), -1)
    if drop_missing:
        tokens = F.array_remove(tokens, MISSING)
    if drop_empty:
        tokens = F.array_remove(tokens, "")
    return tokens if keep_repeats else F.array_distinct(tokens)


def sanitize_text(c: str | Column) -> Column:
    """Replace the sanitized characters by '_' then the marker ``\\N`` by 'NA'."""
    replaced = F.translate(_col(c), SANITIZED, "_" * len(SANITIZED))
    return F.replace(replaced, F.lit(NULL_MARKER), F.lit(MISSING))


def sanitize_name(name: str) -> str:
    """The same character replacement for a column name."""
    return name.translate(str.maketrans(SANITIZED, "_" * len(SANITIZED)))
