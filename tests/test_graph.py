"""Graph operators against plain-Python statements on small generated graphs.

Connected components are checked with union-find, PageRank with a dense power
iteration in numpy, and pointer chains with a step-by-step walk that detects
cycles.  The graphs include isolated vertices, self loops, hubs and cycles.
"""

from __future__ import annotations

import random

import numpy as np
import pytest

from postlens.operators import graph


def _random_edges(n: int, m: int, seed: int) -> list[tuple[int, int]]:
    rnd = random.Random(seed)
    edges = {(rnd.randrange(n), rnd.randrange(n)) for _ in range(m)}
    # A hub linked to a run of vertices, and a long path, to stress the rounds.
    edges |= {(0, v) for v in range(1, n, 7)}
    edges |= {(v, v + 1) for v in range(n, n + 30)}
    return sorted(edges)


def _union_find(vertices: list[int], edges: list[tuple[int, int]]) -> dict[int, int]:
    parent = {v: v for v in vertices}

    def find(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in vertices}


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_components_match_union_find(spark, seed):
    n = 120
    edges = _random_edges(n, 60, seed)
    vertices = sorted({v for e in edges for v in e} | set(range(n + 40)))
    v_df = spark.createDataFrame([(v,) for v in vertices], "v bigint")
    e_df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r["v"]: r["label"] for r in graph.connected_components(v_df, e_df).collect()}
    assert got == _union_find(vertices, edges)


def _power_iteration(vertices: list[int], edges: list[tuple[int, int]], d: float = 0.85) -> dict[int, float]:
    idx = {v: i for i, v in enumerate(vertices)}
    n = len(vertices)
    out = np.zeros(n)
    for a, _ in edges:
        out[idx[a]] += 1
    m = np.zeros((n, n))
    for a, b in edges:
        m[idx[b], idx[a]] += 1.0 / out[idx[a]]
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        nxt = (1 - d) / n + d * dangling / n + d * (m @ r)
        if np.abs(nxt - r).sum() < 1e-13:
            r = nxt
            break
        r = nxt
    return {v: r[idx[v]] for v in vertices}


def test_pagerank_matches_power_iteration(spark):
    edges = [(a, b) for a, b in _random_edges(50, 120, 3) if a != b]
    vertices = sorted({v for e in edges for v in e} | {500, 501})
    v_df = spark.createDataFrame([(v,) for v in vertices], "v bigint")
    e_df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r["v"]: r["rank"] for r in graph.pagerank(v_df, e_df).collect()}
    want = _power_iteration(vertices, edges)
    assert set(got) == set(want)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for v in vertices:
        assert got[v] == pytest.approx(want[v], abs=1e-9)


def _walk(links: dict[int, int], start: int) -> tuple[int | None, int | None]:
    seen, cur, depth = {start}, links[start], 1
    while cur in links:
        if cur in seen:
            return None, None
        seen.add(cur)
        cur, depth = links[cur], depth + 1
    return cur, depth


def test_follow_pointers_matches_walk(spark):
    links = {i: i + 1 for i in range(1, 40)}            # one chain of 39 links
    links.update({100: 101, 101: 102, 102: 100})        # a cycle
    links.update({200: 100})                            # a chain that enters the cycle
    links.update({300: 5, 301: 5, 302: 999})            # branches into the chain, a dangling pointer
    df = spark.createDataFrame(list(links.items()), "id bigint, next bigint")
    got = {r["id"]: (r["root"], r["depth"]) for r in graph.follow_pointers(df).collect()}
    assert got == {i: _walk(links, i) for i in links}
