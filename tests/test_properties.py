"""Property tests on generated tables (hypothesis), checked against brute force."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from skyroute.operators import cleansing, reports, resolution
from skyroute.schemas import AIRPORTS, ROUTES

TS = dt.datetime(2024, 1, 1)
DAY = dt.date(2024, 1, 1)
CODES = st.sampled_from(["AAA", "BBB", "CCC", "NA", "-", " - ", "\\N", ""])
IDS = st.sampled_from(["1", "2", "3", "4", "007", "NA", "\\N", "x"])

airport_rows = st.lists(st.tuples(st.integers(1, 4), st.sampled_from(["AAA", "BBB", "CCC", "NA", "-"]),
                                  st.floats(-90, 90), st.floats(-180, 180)), min_size=0, max_size=6)
route_rows = st.lists(st.tuples(CODES, IDS, CODES, IDS), min_size=0, max_size=12)
FAST = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _present(v):
    return v is not None and v.strip(" ") not in ("NA", "-")


def _as_int(v):
    try:
        return int(v) if v.strip() == v and v.lstrip("+-").isdigit() else None
    except ValueError:
        return None


def _tables(spark, ports, routes):
    a = spark.createDataFrame([(i, f"P{i}{c}", "c", "X", c, "K", lat, lon, 1, 0.0, "E", "z", TS, TS, DAY)
                               for i, c, lat, lon in ports], AIRPORTS)
    r = spark.createDataFrame([("AA", "1", s, si, d, di, None, 0, "E1", TS, TS, DAY) for s, si, d, di in routes],
                              ROUTES)
    return a, r


@FAST
@given(ports=airport_rows, routes=route_rows)
def test_either_key_join_equals_or_join(spark, ports, routes):
    a, r = _tables(spark, ports, routes)
    got = Counter((x["source_airport"], x["source_airport_id"], x["Source_Airport_Name"])
                  for x in resolution.source_airport_resolution(r, a).collect())
    want = Counter()
    for s, si, d, di in routes:
        for i, c, _, _ in ports:
            if (_present(s) and s == c) or (_as_int(si) is not None and _as_int(si) == i):
                want[(s, si, f"P{i}{c}")] += 1
    assert got == want


@FAST
@given(ports=airport_rows, routes=route_rows)
def test_distance_symmetric_and_counts_consistent(spark, ports, routes):
    a, r = _tables(spark, ports, routes)
    silver_r = cleansing.cleanse(r, "routes")
    legs = resolution.route_distances(silver_r, a).collect()
    swapped = silver_r.selectExpr(
        "airline", "airline_id", "destination_airport AS source_airport",
        "destination_airport_id AS source_airport_id", "source_airport AS destination_airport",
        "source_airport_id AS destination_airport_id", "codeshare", "stops", "equipment",
        "createdDate", "modifiedDate", "processDate")
    back = resolution.route_distances(swapped, a).collect()
    assert sorted(round(x["Distance_in_km"], 6) for x in legs) == sorted(round(x["Distance_in_km"], 6) for x in back)
    assert all(0 <= x["Distance_in_km"] <= math.pi * 6371.0 + 1e-6 for x in legs)
    n = reports.total_flights(silver_r).first()[0]
    per_airport = reports.routes_per_airport(silver_r).collect()
    assert sum(x["count"] for x in per_airport) == 2 * n


@FAST
@given(rows=st.lists(st.tuples(st.sampled_from(["Y", "y", "N", None, ""]), st.sampled_from(["a", "b", None])),
                     max_size=10))
def test_active_count_matches_list_and_unknown_columns_pass(spark, rows):
    from pyspark.sql import types as T
    from skyroute.schemas import AIRLINES
    schema = T.StructType(AIRLINES.fields + [T.StructField("extra col", T.StringType())])
    df = spark.createDataFrame([(i % 3 + 1, f"Air{i}", None, "AA", "AAA", None, c, act, TS, TS, DAY, "x y")
                                for i, (act, c) in enumerate(rows)], schema)
    silver = cleansing.cleanse(df, "airlines")
    assert silver.columns[-1] == "extra_col"
    assert reports.active_airline_count(silver).first()[0] == reports.active_airlines(silver).count()
    assert sum(x[1] for x in reports.airlines_per_country(silver).collect()) == silver.count()
