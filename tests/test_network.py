"""Graph jobs checked against straightforward single-machine algorithms."""

from __future__ import annotations

import heapq
from collections import defaultdict, deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyroute.operators import network
from skyroute.plans import jobs


@pytest.fixture(scope="module")
def graph(spark, source_dir):
    routes = jobs.silver(spark, source_dir, "routes")
    nodes = sorted(r[0] for r in network.network_nodes(routes).collect())
    edges = sorted((r[0], r[1]) for r in network.network_edges(routes).collect())
    return routes, nodes, edges


def _origin(nodes):
    return "QHB" if "QHB" in nodes else nodes[0]


def test_reachability_matches_bfs(graph):
    routes, nodes, edges = graph
    origin = _origin(nodes)
    adj = defaultdict(list)
    for s, d in edges:
        adj[s].append(d)
    want = {origin: 0}
    queue = deque([origin])
    while queue:
        u = queue.popleft()
        for v in adj[u]:
            if v not in want:
                want[v] = want[u] + 1
                queue.append(v)
    got = {r["airport"]: r["hops"] for r in network.airport_reachability(routes, origin).collect()}
    assert got == want


def test_unknown_origin_gives_no_rows(graph):
    routes, _, _ = graph
    assert network.airport_reachability(routes, "NO SUCH CODE").count() == 0


def test_components_match_union_find(graph):
    routes, nodes, edges = graph
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d in edges:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    want = {n: min(members) for members in groups.values() for n in members}
    got = {r["airport"]: r["component"] for r in network.route_network_components(routes).collect()}
    assert got == want


def test_pagerank_matches_power_iteration(graph):
    routes, nodes, edges = graph
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for s, _ in edges:
        out[idx[s]] += 1
    rank = np.full(n, 1.0 / n)
    for _ in range(2000):
        new = np.zeros(n)
        for s, d in edges:
            new[idx[d]] += rank[idx[s]] / out[idx[s]]
        new = 0.15 / n + 0.85 * (new + rank[out == 0].sum() / n)
        if np.abs(new - rank).max() < 1e-15:
            rank = new
            break
        rank = new
    got = {r["airport"]: r["rank"] for r in network.airport_rank(routes).collect()}
    assert set(got) == set(nodes)
    for node, i in idx.items():
        assert abs(got[node] - rank[i]) <= 1e-4 * rank[i], node
    assert abs(sum(got.values()) - 1.0) < 1e-6


def test_shortest_km_matches_dijkstra(spark, source_dir):
    dist = jobs.route_distances(spark, source_dir)
    rows = (dist.where(F.col("Distance_in_km").isNotNull() & (F.col("Source_IATA") != F.col("Destination_IATA")))
            .groupBy("Source_IATA", "Destination_IATA").agg(F.min("Distance_in_km")).collect())
    adj = defaultdict(list)
    for s, d, w in rows:
        adj[s].append((d, w))
    codes = {r[0] for r in rows} | {r[1] for r in rows}
    origin = "QHB" if "QHB" in codes else min(codes)
    best = {origin: (0.0, 0)}
    heap = [(0.0, 0, origin)]
    while heap:
        km, hops, u = heapq.heappop(heap)
        if (km, hops) > best[u]:
            continue
        for v, w in adj[u]:
            cand = (km + w, hops + 1)
            if v not in best or cand < best[v]:
                best[v] = cand
                heapq.heappush(heap, (cand[0], cand[1], v))
    got = {r["airport"]: (r["km"], r["hops"]) for r in network.airport_shortest_km(dist, origin).collect()}
    assert set(got) == set(best)
    for node, (km, hops) in best.items():
        assert abs(got[node][0] - km) <= 1e-9 * max(km, 1.0), node
        assert got[node][1] == hops, node


def test_reachability_and_components_match_reference_sql(spark, source_dir):
    from tests.compare import assert_same
    from tests.conftest import duck
    con = duck(source_dir)
    assert_same(jobs.airport_reachability(spark, source_dir), con, network.AIRPORT_REACHABILITY_SQL)
    assert_same(jobs.route_network_components(spark, source_dir), con, network.ROUTE_NETWORK_COMPONENTS_SQL)


def test_shortest_km_job_uses_same_edges_as_distance_report(spark, source_dir):
    dist = jobs.route_distances(spark, source_dir)
    codes = {r[0] for r in dist.select("Source_IATA").collect()}
    if "QHB" not in codes:
        return
    want = {r["airport"]: (round(r["km"], 6), r["hops"]) for r in network.airport_shortest_km(dist, "QHB").collect()}
    got = {r["airport"]: (round(r["km"], 6), r["hops"]) for r in jobs.airport_shortest_km(spark, source_dir).collect()}
    assert got == want
