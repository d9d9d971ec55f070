"""Neighbour search, hub closures, ordered reports and as-loaded records against plain loops."""

from __future__ import annotations

import datetime as dt
import math
import random
from pathlib import Path

import pytest

from skyroute.operators import history, neighbours, network, reports
from skyroute.schemas import AIRLINES, ROUTES


def _km(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371.0 * math.atan2(math.sqrt(h), math.sqrt(max(0.0, 1 - h)))


def _made_up_places(seed):
    """Points all over the globe, a dense town, a crowd at one place, and some at the poles and the date line."""
    rng = random.Random(seed)
    spots = [(math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for _ in range(80)]
    spots += [(48 + rng.random() / 100, 11 + rng.random() / 100) for _ in range(120)]
    spots += [(0.0, 0.0)] * 90 + [(90.0, 0.0), (89.9, 120.0), (-90.0, 5.0), (10.0, 179.99), (10.0, -179.99), (10.01, 180.0)]
    return {i: spot for i, spot in enumerate(spots)}


@pytest.mark.parametrize("count", [None, 3, 1, 0])
def test_nearest_neighbours(spark, count):
    places = dict(list(_made_up_places(1).items())[:count])
    found = neighbours.nearest_neighbours(
        spark.createDataFrame([(i, *at) for i, at in places.items()], "id bigint, latitude double, longitude double"), 3, "id").collect()
    got: dict = {}
    for row in sorted(found):
        got.setdefault(row["id"], []).append((row["neighbour"], row["distance_km"]))
    assert set(got) == (set(places) if len(places) > 1 else set())
    for i, nearest in got.items():
        want = sorted((round(_km(places[i], at), 6), j) for j, at in places.items() if j != i)[:3]
        assert [round(km, 6) for _, km in nearest] == pytest.approx([km for km, _ in want], abs=1e-5)
        assert [j for j, km in nearest if km == 0] == [j for km, j in want if km == 0]


def _route(airline, source, destination, airline_id="1", day=dt.date(2024, 1, 1)):
    return (airline, airline_id, source, "1", destination, "2", None, 0, "E", None, None, day)


def _groups(links, codes):
    left, sizes = set(codes), []
    while left:
        group, todo = set(), [left.pop()]
        while todo:
            code = todo.pop()
            group.add(code)
            todo += [c for pair in links if code in pair for c in pair if c in left and not left.discard(c)]
        sizes.append(len(group))
    return sizes


def test_hub_closure(spark):
    rng = random.Random(3)
    rows = [_route(f"L{n % 6}", *(rng.choice(["NA", *(f"A{c}" for c in range(4 + 3 * (n % 6)))]) for _ in "sd")) for n in range(90)]
    rows += [_route("ONE", "X", "-"), _route("SELF", "X", "X"), _route("NONE", "NA", "-"), *[_route("STAR", "H", c) for c in "abc"]]
    got = {r["airline"]: tuple(r)[1:] for r in network.hub_closure_impact(spark.createDataFrame(rows, ROUTES)).collect()}
    want = {}
    for airline in {r[0] for r in rows}:
        pairs = [[c for c in (r[2], r[4]) if c not in ("NA", "-")] for r in rows if r[0] == airline]
        ends = [c for pair in pairs for c in pair]
        if ends:
            hub = min(set(ends), key=lambda c: (-ends.count(c), c))
            links = [p for p in pairs if len(p) == 2]
            after = _groups([p for p in links if hub not in p], set(ends) - {hub})
            want[airline] = (hub, len(set(ends)), len(_groups(links, ends)), len(after), max(after, default=0))
    assert got == want and want["ONE"] == ("X", 1, 1, 0, 0) and want["STAR"] == ("H", 4, 1, 3, 1)


def test_hub_closure_stores_little(spark):
    # Made-up network of 20,000 links, each of which may take 60 bytes of the shared folder over all rounds.
    rng = random.Random(4)
    routes = spark.createDataFrame([_route(f"L{n % 10}", f"A{rng.randrange(900)}", f"A{rng.randrange(900)}") for n in range(20_000)], ROUTES)
    shared = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    stored = lambda: sum(f.stat().st_size for f in shared.rglob("*") if f.is_file())
    before = stored()
    assert network.hub_closure_impact(routes).count() == 10
    assert stored() - before < 60 * 20_000


def test_later_airline_updates_leave_loaded_routes_alone(spark):
    first, second, third = (dt.date(2024, 1, day) for day in (1, 5, 9))
    changed = [dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 8)]

    def airline(name, modified, day):
        return (7, name, "NA", "AA", "AAA", "NA", "NA", "Y", None, modified, day)

    # made-up history: renamed on the second date, and an older record exported again on the third
    airlines = [airline("Old", None, first), airline("New", changed[0], second), airline("Old", None, third)]
    routes = spark.createDataFrame([_route("AA", "X", "Y", "7", day) for day in (dt.date(2023, 12, 31), first, second, third)]
                                   + [_route("AA", "X", "Y", "\\N", third)], ROUTES)
    def names(known):
        loaded = history.routes_as_loaded(routes, spark.createDataFrame(known, AIRLINES))
        return sorted((r["processDate"], r["airline_name"]) for r in loaded.collect())
    want = [(dt.date(2023, 12, 31), "NA"), (first, "Old"), (second, "New"), (third, "NA"), (third, "New")]
    assert names(airlines) == want
    assert names([*airlines, airline("Newest", changed[1], dt.date(2024, 1, 20))]) == want


def test_reading_order(spark):
    airlines = spark.createDataFrame([(10, "b"), (9, "b"), (9, "a"), (9, "a"), (9, None)], "airline_id bigint, name string")
    counts = spark.createDataFrame([("A", 2), ("B", 10), (None, 2)], "country string, num_of_airports bigint")
    got = sorted(map(tuple, reports.order_reports({"active_airlines": airlines, "airports_per_country": counts}).collect()))
    assert got == [("active_airlines", i + 1, f) for i, f in enumerate([["9", None], ["9", "a"], ["9", "a"], ["9", "b"], ["10", "b"]])] + [
        ("airports_per_country", i + 1, f) for i, f in enumerate([["B", "10"], [None, "2"], ["A", "2"]])]
    assert reports.order_reports({"active_airlines": airlines.limit(0)}).count() == 0
