"""Hand-written boundary cases on small rows built by the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyroute.functions import as_integer, equipment_tokens, haversine_km, present, sanitize_text
from skyroute.operators import analytics, audit, cleansing, reports, resolution, watermark
from skyroute.schemas import AIRLINES, AIRPORTS, LOAD_CONTROL, ROUTES

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
TS = dt.datetime(2024, 1, 5, 10, 0, 0)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_present(spark):
    values = ["AAA", "NA", "-", " - ", " NA ", "\\N", "", None, " -"]
    got = [r[0] for r in one_col(spark, values).select(present("x")).collect()]
    assert got == [True, False, False, False, False, True, True, False, True]


def test_as_integer(spark):
    got = [r[0] for r in one_col(spark, ["007", "12", "-3", "1.5", "NA", "\\N", "", None,
                                          "99999999999999999999"]).select(as_integer("x")).collect()]
    assert got == [7, 12, -3, None, None, None, None, None, None]


@pytest.mark.parametrize("a,b,km", [
    ((0.0, 0.0), (0.0, 0.0), 0.0),
    ((0.0, 0.0), (0.0, 1.0), 111.195),
    ((0.0, 0.0), (90.0, 0.0), 10007.543),
    ((0.0, 0.0), (0.0, 180.0), 20015.087),
    ((0.0, 179.5), (0.0, -179.5), 111.195),
])
def test_haversine(spark, a, b, km):
    df = spark.createDataFrame([(a[0], a[1], b[0], b[1])], "a double, b double, c double, d double")
    got = df.select(haversine_km("a", "b", "c", "d")).first()[0]
    assert round(got, 3) == km
    back = df.select(haversine_km("c", "d", "a", "b")).first()[0]
    assert back == pytest.approx(got, rel=1e-12)


def test_haversine_null_coordinate(spark):
    df = spark.createDataFrame([(None, 1.0, 2.0, 3.0)], "a double, b double, c double, d double")
    assert df.select(haversine_km("a", "b", "c", "d")).first()[0] is None


def test_haversine_antipode_is_not_nan(spark):
    df = spark.createDataFrame([(45.0, 45.0, -45.0, -135.0)], "a double, b double, c double, d double")
    assert round(df.select(haversine_km("a", "b", "c", "d")).first()[0], 3) == 20015.087


def test_equipment_tokens(spark):
    df = one_col(spark, ["X1_X2", "X1_", "NA", "a__b", "X1_X1"])
    got = [sorted(r[0]) for r in df.select(equipment_tokens("x")).collect()]
    assert got == [["X1", "X2"], ["", "X1"], ["NA"], ["", "a", "b"], ["X1"]]
    kept = [sorted(r[0]) for r in df.select(equipment_tokens("x", drop_missing=True)).collect()]
    assert kept == [["X1", "X2"], ["", "X1"], [], ["", "a", "b"], ["X1"]]


def test_sanitize_text(spark):
    values = ["A (B) C", "\\N", "x\\Ny", "a{b}c,d;e=f", "t\tn\nv\x0bf\x0cr\r", "café x", "Cap"]
    got = [r[0] for r in one_col(spark, values).select(sanitize_text("x")).collect()]
    assert got == ["A__B__C", "NA", "xNAy", "a_b_c_d_e_f", "t_n_v_f_r_", "café x", "Cap"]


def test_sanitize_headers():
    assert cleansing.sanitize_name("Range (km)") == "Range__km_"
    assert cleansing.sanitize_name("Airline ID") == "Airline_ID"


def test_sanitize_headers_refuses_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`a b` int, `a_b` int")
    with pytest.raises(ValueError):
        cleansing.sanitize_headers(df)


def test_fill_only_strings(spark):
    df = spark.createDataFrame([(None, None)], "s string, n int")
    assert tuple(cleansing.fill_missing_strings(df).first()) == ("NA", None)


def _airline(i, name="Air", iata="AA", icao="AAA", day=D1, active="Y"):
    return (i, name, "\\N", iata, icao, None, "Nation", active, TS, TS, day)


def test_airline_rule_and_distinct(spark):
    rows = [
        _airline(1),                      # kept
        _airline(1),                      # exact repeat: collapses
        _airline(1, day=D2),              # same record, other load date: kept
        _airline(-1),                     # placeholder id: dropped
        _airline(None),                   # missing id: dropped
        _airline(2, iata=" - ", icao="NA"),  # no usable code: dropped
        _airline(3, iata="\\N", icao="\\N"),  # marker counts as present: kept
        _airline(4, name=None),           # missing name: dropped
        _airline(5, name="A (B)"),        # kept, sanitized
    ]
    df = spark.createDataFrame(rows, AIRLINES)
    silver = cleansing.cleanse(df, "airlines")
    got = sorted((r["airline_id"], r["name"], r["iata"], r["processDate"]) for r in silver.collect())
    assert got == [(1, "Air", "AA", D1), (1, "Air", "AA", D2), (3, "Air", "NA", D1), (5, "A__B_", "AA", D1)]
    rejected = sorted(r["airline_id"] if r["airline_id"] is not None else -99
                      for r in cleansing.rejected(df, "airlines").collect())
    assert rejected == [-99, -1, 2, 4]


def _airport(i, lat, lon, iata, icao, name="Port", country="C", alt=100, dst="E"):
    return (i, name, "City", country, iata, icao, lat, lon, alt, 1.0, dst, "A/B", TS, TS, D1)


def test_airport_rule(spark):
    rows = [
        _airport(1, 95.0, 0.0, "AAA", "KAAA"),   # bad latitude excused by ICAO: kept
        _airport(2, 95.0, 0.0, "BBB", None),     # bad latitude, IATA only: dropped
        _airport(3, 90.0, 0.0, "CCC", None),     # boundary latitude: kept
        _airport(4, None, None, "DDD", None),    # no coordinates, IATA only: dropped
        _airport(5, None, None, "-", "KEEE"),    # no coordinates, ICAO: kept
    ]
    df = spark.createDataFrame(rows, AIRPORTS)
    assert sorted(r["airport_id"] for r in cleansing.cleanse(df, "airports").collect()) == [1, 3, 5]
    strict = cleansing.distinct_filled(df).where(cleansing.airport_rule(strict_coordinates=True))
    assert sorted(r["airport_id"] for r in strict.collect()) == [3]


def _route(src, src_id, dst, dst_id, equipment="X1", airline="AA", airline_id="1", stops=0):
    return (airline, airline_id, src, src_id, dst, dst_id, None, stops, equipment, TS, TS, D1)


def test_route_rule(spark):
    rows = [_route("AAA", "1", "NA", "2"), _route("NA", "1", "-", "2"), _route(None, "1", " - ", "2")]
    silver = cleansing.cleanse(spark.createDataFrame(rows, ROUTES), "routes")
    assert [r["source_airport"] for r in silver.collect()] == ["AAA"]


@pytest.fixture()
def airports(spark):
    rows = [
        _airport(1, 0.0, 0.0, "AAA", "KAAA"),
        _airport(2, 0.0, 1.0, "BBB", "KBBB"),
        _airport(3, 0.0, 2.0, "NA", "KCCC"),
        _airport(4, 0.0, 3.0, "-", "KDDD"),
    ]
    return cleansing.cleanse(spark.createDataFrame(rows, AIRPORTS), "airports")


def test_resolution_multiplicity(spark, airports):
    rows = [
        _route("AAA", "1", "BBB", "2"),   # code and id name one airport each: 1 row
        _route("AAA", "2", "BBB", "2"),   # source code and id differ: 2 rows
        _route("ZZZ", "9", "BBB", "2"),   # source unresolved: 0 rows
        _route("NA", "NA", "BBB", "2"),   # placeholders never match, no cast error: 0 rows
        _route("-", "3", "BBB", "2"),     # placeholder code, id matches: 1 row
    ]
    routes = cleansing.cleanse(spark.createDataFrame(rows, ROUTES), "routes")
    got = sorted((r["Source_IATA"], r["source_airport_id"], r["source_airport"])
                 for r in resolution.route_distances(routes, airports).collect())
    assert got == [("-", "3", "Port"), ("AAA", "1", "Port"), ("AAA", "2", "Port"), ("AAA", "2", "Port")]
    first = resolution.source_airport_resolution(routes, airports)
    assert first.count() == 4
    assert first.columns[-3:] == ["Source_Airport_Name", "src_latitude", "src_longitude"]


def test_fleet_cases(spark):
    routes = cleansing.cleanse(spark.createDataFrame([
        _route("AAA", "1", "BBB", "2", "X1_X2", airline="AA", airline_id="10"),
        _route("AAA", "1", "BBB", "2", "X2", airline="AA", airline_id="9"),
        _route("AAA", "1", "BBB", "2", None, airline="AA", airline_id="\\N"),
        _route("AAA", "1", "BBB", "2", None, airline="BB", airline_id="77"),
    ], ROUTES), "routes")
    airlines = cleansing.cleanse(spark.createDataFrame([_airline(9, name="Nine")], AIRLINES), "airlines")
    got = {r["Airline_IATA"]: (r["airline_id"], r["airline"], r["Airplane_IATA"])
           for r in reports.airline_fleet_types(routes, airlines).collect()}
    assert got == {"AA": ("9", "Nine", ["X1", "X2"]), "BB": ("77", "NA", [])}
    sizes = {r["Airline_IATA"]: r["Num_of_Airplanes"]
             for r in reports.airline_fleet_size(routes, airlines).collect()}
    assert sizes == {"AA": 2, "BB": 0}


def test_routes_per_airport_self_loop(spark):
    routes = spark.createDataFrame([_route("AAA", "1", "AAA", "1")], ROUTES)
    assert [tuple(r) for r in reports.routes_per_airport(routes).collect()] == [("AAA", 2)]


def test_aircraft_types_per_route_missing_tokens(spark):
    rows = [_route("AAA", "1", "BBB", "2", e) for e in ("X1_X2", None, "X1_")]
    routes = cleansing.cleanse(spark.createDataFrame(rows, ROUTES), "routes")
    assert reports.aircraft_types_per_route(routes).first()["Num_of_Airplanes"] == 4
    assert reports.aircraft_types_per_route(routes, count_missing=False).first()["Num_of_Airplanes"] == 2


def test_report_filters(spark):
    airlines = spark.createDataFrame([_airline(1, active=a) for a in ("Y", "y", "N")], AIRLINES)
    assert [r["airline_id"] for r in reports.active_airlines(airlines).collect()] == [1]
    assert reports.active_airline_count(airlines).first()[0] == 1
    routes = spark.createDataFrame([_route("A", "1", "B", "2", stops=s) for s in (0, 1, None)], ROUTES)
    assert [r["stops"] for r in reports.routes_with_stops(routes).collect()] == [1]
    ports = spark.createDataFrame([_airport(i, 0.0, 0.0, "A", "K", alt=a, dst=d) for i, a, d in
                                   ((1, 1524, "E"), (2, 1525, "N"), (3, None, "NA"))], AIRPORTS)
    assert [r["airport_id"] for r in reports.high_altitude_airports(ports).collect()] == [2]
    assert sorted(r["airport_id"] for r in reports.dst_airports(ports).collect()) == [1, 2]


def test_empty_routes_count_zero(spark):
    empty = spark.createDataFrame([], ROUTES)
    assert reports.total_flights(cleansing.cleanse(empty, "routes")).first()[0] == 0


def _control(spark):
    rows = [("p", "db", "dbo", "routes", None, "IL", "modifiedDate", dt.datetime(2024, 1, 5)),
            ("p", "db", "stage", "routes", None, "FL", "modifiedDate", None)]
    return spark.createDataFrame(rows, LOAD_CONTROL)


def test_advance_watermark(spark):
    control = _control(spark)
    value = dt.datetime(2024, 1, 1)
    got = watermark.advance_watermark(control, "routes", "dbo", value).collect()
    assert (got[0]["Status"], got[0]["waterMarkValue"]) == ("PR", value)
    assert tuple(got[1]) == tuple(control.collect()[1])
    unchanged = watermark.advance_watermark(control, "airports", "dbo", value)
    assert [tuple(r) for r in unchanged.collect()] == [tuple(r) for r in control.collect()]


def test_incremental_extract(spark):
    control = _control(spark)
    mark = dt.datetime(2024, 1, 5)
    routes = spark.createDataFrame([
        ("A", "1", "S", "1", "D", "2", None, 0, "E", TS, mark, D1),
        ("A", "1", "S", "1", "D", "2", None, 0, "E", TS, mark + dt.timedelta(microseconds=1), D1),
        ("A", "1", "S", "1", "D", "2", None, 0, "E", TS, None, D1),
    ], ROUTES)
    got = watermark.incremental_extract(routes, control, "routes", "dbo").collect()
    assert [r["modifiedDate"] for r in got] == [mark + dt.timedelta(microseconds=1)]
    assert watermark.changed_since(routes, None).count() == 3
    with pytest.raises(ValueError):
        watermark.incremental_extract(routes, control, "airports", "dbo")
    earlier = control.withColumn("waterMarkValue", F.lit(mark - dt.timedelta(days=1)).cast("timestamp_ntz"))
    assert watermark.incremental_extract(routes, control.unionByName(earlier), "routes", "dbo").count() == 2
    unset = control.withColumn("waterMarkValue", F.lit(None).cast("timestamp_ntz"))
    assert watermark.incremental_extract(routes, control.unionByName(unset), "routes", "dbo").count() == 3


def test_code_of_an_airport_without_id_is_ambiguous(spark):
    # made-up airports: XXX is carried only by one without an ID
    airports = spark.createDataFrame([(None, "XXX"), (7, "YYY")], "airport_id bigint, iata string")
    route = ("A", "1", "XXX", "7", "YYY", "7", None, 0, "E", TS, TS, D1)
    got = analytics.ambiguous_route_ends(spark.createDataFrame([route], ROUTES), airports).collect()
    assert [tuple(r) for r in got] == [("A", "source", "XXX", "7", [])]


def test_register_sources(spark):
    control = _control(spark)
    out = watermark.register_sources(control, [("db", "dbo", "routes", None)]).collect()
    assert len(out) == 3
    assert tuple(out[2]) == (None, "db", "dbo", "routes", None, None, "modifiedDate", None)


def test_update_and_touch(spark):
    now = dt.datetime(2024, 4, 1)
    rows = [_airline(1, active="y"), _airline(2, active="N"), _airline(3, active="Y"), _airline(4, active=None)]
    df = spark.createDataFrame(rows, AIRLINES)
    out = {r["airline_id"]: r for r in audit.update_and_touch(
        df, ~F.coalesce(F.col("active") == "Y", F.lit(False)), {"active": "N"}, now).collect()}
    assert (out[1]["active"], out[1]["modifiedDate"]) == ("N", now)
    assert (out[2]["active"], out[2]["modifiedDate"]) == ("N", TS)
    assert (out[3]["active"], out[3]["modifiedDate"]) == ("Y", TS)
    assert (out[4]["active"], out[4]["modifiedDate"]) == ("N", now)
    assert all(r["createdDate"] == TS for r in out.values())


def test_widen_audit_columns(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 2), None)], "createdDate date, modifiedDate date")
    row = audit.widen_audit_columns(df).first()
    assert (row[0], row[1]) == (dt.datetime(2024, 1, 2, 0, 0), None)


def test_insert_with_defaults(spark):
    now = dt.datetime(2024, 4, 1, 12)
    target = spark.createDataFrame([("a", TS, TS)], "name string, createdDate timestamp_ntz, modifiedDate timestamp_ntz")
    batch = spark.createDataFrame([("b",)], "name string")
    out = audit.insert_with_defaults(target, batch, now).collect()
    assert [tuple(r) for r in out] == [("a", TS, TS), ("b", now, now)]
    explicit = spark.createDataFrame([("c", None, None)], "name string, createdDate timestamp_ntz, modifiedDate timestamp_ntz")
    assert tuple(audit.insert_with_defaults(target, explicit, now).collect()[1]) == ("c", None, None)


def test_add_audit_columns_keeps_positions(spark):
    df = spark.createDataFrame([("a", TS, TS, D1)], "name string, createdDate timestamp_ntz, "
                                                    "modifiedDate timestamp_ntz, processDate date")
    out = audit.add_audit_columns(df, dt.datetime(2024, 4, 1), "date")
    assert out.columns == df.columns
    assert tuple(out.first()) == ("a", dt.date(2024, 4, 1), dt.date(2024, 4, 1), D1)


def test_match_placeholders_option(spark, airports):
    rows = [_route("NA", "NA", "BBB", "2")]
    routes = cleansing.cleanse(spark.createDataFrame(rows, ROUTES), "routes")
    assert resolution.route_distances(routes, airports).count() == 0
    literal = resolution.route_distances(routes, airports, match_placeholders=True)
    assert [r["Source_IATA"] for r in literal.collect()] == ["NA"]
    dst = resolution.resolve_destination_airport(routes, airports)
    assert dst.columns[-3:] == ["Destination_Airport_Name", "dst_latitude", "dst_longitude"]


def test_replace_markers_and_stamp(spark):
    df = spark.createDataFrame([("x\\Ny", 1)], "s string, n int")
    assert tuple(cleansing.replace_null_markers(df).first()) == ("xNAy", 1)
    stamped = cleansing.stamp_process_date(df, dt.date(2024, 4, 1))
    assert stamped.first()["processDate"] == dt.date(2024, 4, 1)
